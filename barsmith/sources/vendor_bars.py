"""Hourly bars as downloaded in overlapping batches: parse, de-duplicate, write, merge.

The raw table holds one row per bar per download batch, with every value as
vendor text.  Cleaning keeps, for each ``(symbol, ts)``, the row of the
earliest batch (later downloads never replace it), parses the text and drops
bars missing a price.  A missing volume is kept.

Scale notes: parsing is a narrow projection done before the shuffle, so the
shuffle carries doubles rather than multi-kilobyte error pages.  The
de-duplication is a ``groupBy`` on the fine-grained key ``(symbol, ts)`` with a
``min`` over a struct led by ``batch_id``; Spark combines repeated loads and
overlapping windows map-side, so a symbol downloaded many times over does not
land its copies in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.parsing import parse_decimal_text

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "batch_id"]


def parse_vendor_rows(raw: DataFrame) -> DataFrame:
    """Raw batch rows with the price and volume text parsed to doubles."""
    return raw.select(
        "symbol", "ts", "batch_id",
        *[parse_decimal_text(c).alias(c) for c in PRICE_COLUMNS + ["volume"]],
    )


def earliest_batch(parsed: DataFrame) -> DataFrame:
    """One row per (symbol, ts): the values of the smallest ``batch_id``.

    Each value is taken with ``min_by(value, batch_id)``; rows sharing a
    batch_id for one (symbol, ts) are copies, so the values come from one row.
    All buffers are fixed-width, so Spark runs a hash aggregate with a
    map-side combine instead of sorting the raw rows.
    """
    values = PRICE_COLUMNS + ["volume"]
    return parsed.groupBy("symbol", "ts").agg(
        *[F.min_by(c, "batch_id").alias(c) for c in values], F.min("batch_id").alias("batch_id"))


def drop_incomplete(bars: DataFrame, subset=PRICE_COLUMNS) -> DataFrame:
    """Drop bars missing any of ``subset`` (by default the four prices)."""
    return bars.dropna(subset=list(subset))


def clean_vendor_bars(raw: DataFrame) -> DataFrame:
    """The clean bar table: ``symbol, ts, open, high, low, close, volume, batch_id``."""
    return drop_incomplete(earliest_batch(parse_vendor_rows(raw))).select(*BAR_COLUMNS)


def write_ordered(df: DataFrame, path: str, keys=("symbol", "ts"), fmt: str = "parquet",
                  options: dict | None = None) -> None:
    """Overwrite ``path`` with ``df`` ordered by ``keys`` across and within files.

    A range partitioning on all keys (not on ``symbol`` alone) lets a busy
    symbol spread over several files, and overwrite mode makes a rerun after
    a failure replace the table instead of adding to it.
    """
    writer = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .write.mode("overwrite").format(fmt))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def merge_new_batches(spark, table_path: str, new_raw: DataFrame) -> int:
    """Upsert later batches into the clean bar table at ``table_path`` in place.

    Bars already in the table keep their values.  For every ``(symbol, ts)``
    the table lacks, the new row of the smallest batch is parsed and filtered
    exactly as in :func:`clean_vendor_bars` and appended if it survives.
    Running the same merge again appends nothing.  Returns the rows appended.
    """
    existing_keys = spark.read.parquet(table_path).select("symbol", "ts")
    candidates = earliest_batch(parse_vendor_rows(new_raw))
    additions = drop_incomplete(candidates.join(existing_keys, ["symbol", "ts"], "left_anti")).select(*BAR_COLUMNS)
    additions = additions.repartitionByRange("symbol", "ts").sortWithinPartitions("symbol", "ts")
    before = spark.read.parquet(table_path).count()
    additions.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).count() - before
