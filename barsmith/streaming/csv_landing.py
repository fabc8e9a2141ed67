"""A bar table that grows as the vendor's CSV downloads land, and a ledger of what each file brought.

:func:`start_csv_landing` takes in the files that have landed since its last
run.  Its table folder holds:

* ``bars``: the first delivery of every bar, one partition per month and
  micro-batch (``epoch``).  Bars without a price are kept apart
  (``complete=false``), as they too bar later deliveries of the same hour.
* ``files``: one row per file, one partition per micro-batch.

A micro-batch looks for known bars only in the months that its files cover, and
overwrites only its own partitions, so that a batch repeated after a failure
neither loses nor doubles a bar.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.session import cut_lineage, ship_package
from barsmith.sources.csv_files import first_bars, read_vendor_files, vendor_lines
from barsmith.sources.vendor_bars import PRICE_COLUMNS

BARS = ("symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double, file_id long, "
        "month date, complete boolean, epoch long")
FILES = ("file_id long, file_name string, fetched_at timestamp_ntz, symbol string, bar_lines long, bad_lines long, new_bars long, "
         "epoch long")


def _replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))


def take_in_files(files: DataFrame, path: str, epoch: int) -> None:
    """Add micro-batch number ``epoch`` of downloads to the tables at ``path``."""
    spark = files.sparkSession
    bars_path = os.path.join(path, "bars")
    lines = vendor_lines(files)
    bars = cut_lineage(first_bars(lines).withColumn("month", F.trunc("ts", "month")))
    months = [r[0] for r in bars.select("month").distinct().collect()]      # bounded by the calendar
    if epoch and months:
        known = spark.read.schema(BARS).parquet(bars_path).filter(F.col("month").isin(months) & (F.col("epoch") < epoch))
        bars = bars.join(known.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
    complete = F.forall(F.array(*PRICE_COLUMNS), lambda price: price.isNotNull())
    bars = cut_lineage(bars.withColumns({"complete": complete, "epoch": F.lit(epoch).cast("long")}))
    _replace_partitions(bars.repartitionByRange("month", "symbol", "ts").sortWithinPartitions("month", "complete", "symbol", "ts"),
                        bars_path, "month", "complete", "epoch")

    brought = bars.filter("complete").groupBy("file_id").agg(F.count("*").alias("new_bars"))
    readable = F.col("symbol").isNotNull()
    counts = lines.groupBy("file_id").agg(
        F.max("symbol").alias("symbol"), F.count_if(readable & F.col("ts").isNotNull()).alias("bar_lines"),
        F.count_if(readable & F.col("ts").isNull() & F.col("line").rlike(r"\S")).alias("bad_lines"))
    ledger = (files.select("file_id", "file_name", "fetched_at").join(counts, "file_id").join(brought, "file_id", "left")
              .withColumns({"new_bars": F.coalesce("new_bars", F.lit(0)), "epoch": F.lit(epoch).cast("long")}))
    _replace_partitions(ledger, os.path.join(path, "files"), "epoch")


def start_csv_landing(spark: SparkSession, source_dir: str, path: str, checkpoint_dir: str, available_now: bool = True,
                      interval: str = "1 minute", files_per_batch: int | None = None) -> StreamingQuery:
    """Take in the downloads that land below ``source_dir``; returns the running query.

    Where several files deliver a bar, the micro-batch that lands first counts,
    and within it the earliest fetch.
    """
    ship_package(spark)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (read_vendor_files(reader, source_dir).writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda files, epoch: take_in_files(files, path, epoch)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_landed_bars(spark: SparkSession, path: str) -> DataFrame:
    """The clean bar table: ``symbol, ts``, prices, ``volume`` and the ``file_id`` a bar came from."""
    return spark.read.schema(BARS).parquet(os.path.join(path, "bars")).filter("complete").drop("month", "complete", "epoch")


def read_file_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed file with its ``status`` and, for a bad one, the good download that replaced it.

    ``status`` is ``unreadable`` without a symbol, ``empty`` without lines below
    the preamble, ``damaged`` with lines that are not bars, else ``ok``.  A file
    that is not ``ok`` and has no ``replaced_by`` must be requested again.
    Files without a name are never replaced.
    """
    status = (F.when(F.col("symbol").isNull(), "unreadable").when(F.col("bar_lines") + F.col("bad_lines") == 0, "empty")
              .when(F.col("bad_lines") > 0, "damaged").otherwise("ok"))
    files = spark.read.schema(FILES).parquet(os.path.join(path, "files")).withColumn("status", status)
    unnamed = F.when(F.col("file_name").isNull(), F.col("file_id"))
    later = Window.partitionBy("file_name", unnamed).orderBy("fetched_at", "file_id").rowsBetween(1, Window.unboundedFollowing)
    good = F.first(F.when(F.col("status") == "ok", F.col("file_id")), ignorenulls=True).over(later)
    return (files.withColumn("replaced_by", F.when(F.col("status") != "ok", good))
            .select("file_id", "file_name", "symbol", "bar_lines", "bad_lines", "new_bars", "status", "replaced_by"))
