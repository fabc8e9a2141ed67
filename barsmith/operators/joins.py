"""Partitioning and column helpers for grouped kernels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fresh_columns(df: DataFrame) -> DataFrame:
    """The same rows with newly aliased columns.

    Grouped co-processing (``cogroup``) refers to each side's columns by
    DataFrame; when both sides derive from one source those references are
    ambiguous, and re-aliasing one side gives its columns their own identity.
    """
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` ahead of a compute-heavy grouped kernel.

    The rows feeding a model fit are few but each group costs seconds of CPU.
    Left to itself, adaptive execution would merge such a small shuffle into
    one or two tasks and run the groups one after another.  An explicit
    partition count (at least four per core) keeps groups on separate tasks,
    and the following ``groupBy(keys)`` reuses this partitioning without
    another shuffle.  The count differs from the session's own: rows that a join
    or window has already partitioned by ``keys`` would otherwise stay as they
    are, free to be merged.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")) + 1, 4 * spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)
