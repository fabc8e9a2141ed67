"""Gapless row numbers of tables and groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import cut_lineage


def number_rows(df: DataFrame, group: str, order: list[str], name: str, parts: int | None = None) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in a column ``name``.

    A group is dealt over ``parts`` hashed parts (default: the number of
    shuffle partitions).  Rows are numbered inside a part by ``order``, and
    each part starts where the parts before it end.  So a group that holds
    most rows is still numbered by many tasks.  Rows equal in ``order`` should
    be equal altogether; they get neighbouring numbers.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at")).count()
              .withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    numbered = dealt.withColumn("_row", F.row_number().over(inside))
    return (numbered.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_at")))
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_part", "_group", "_at", "_start", "_row"))


def number_sorted(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number all rows of ``df`` from 0 in a sort order, in a column ``name``.

    The sorted rows are checkpointed, so that their partitions stay as they
    are.  Each partition then starts where those before it end.
    """
    placed = cut_lineage(df.orderBy(*order)).withColumn("_at", F.monotonically_increasing_id())
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)      # one row per partition
    starts = placed.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (placed.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_start"))
