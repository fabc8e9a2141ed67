"""Readers for the CSV layouts market data arrives in.

* Vendor bar downloads: a three-line preamble (field names, ticker, index
  name), then one bar per line with columns by position -- time, close, high,
  low, open, volume.  Every bar line is kept; the preamble lines fall out
  because their first field is not a timestamp.
* Headed series files whose first column is the time.
* Daily quote exports (``Date, Price, Open, High, Low, Vol., Change %``) and
  the wide monthly currency panel (``Date, USD, EUR, JPY, CNY, RUB``), read
  into the same text columns as the corresponding tables so the table
  cleaners apply unchanged.

All reads use explicit string schemas (no inference) and are lazy scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from barsmith.functions.parsing import parse_decimal_text
from barsmith.operators.grids import utc_wall_clock
from barsmith.session import ship_package
from barsmith.sources.vendor_bars import PRICE_COLUMNS

VENDOR_FIELDS = ["ts_text", "close", "high", "low", "open", "volume"]


def read_vendor_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bars from vendor CSV downloads: ``symbol, ts, open, high, low, close, volume``.

    The symbol comes from each file's ticker line.  Times carry a UTC offset
    and become UTC wall-clock ``timestamp_ntz``.  Unparsable prices make the
    bar incomplete and it is dropped; a missing volume is kept.
    """
    ship_package(spark)
    schema = ", ".join(f"{c} string" for c in VENDOR_FIELDS)
    raw = spark.read.schema(schema).option("header", False).csv(path).withColumn("_file", F.input_file_name())
    tickers = (raw.filter(F.col("ts_text") == "Ticker").groupBy("_file")
               .agg(F.first("close").alias("symbol")))
    stamp = F.coalesce(utc_wall_clock(F.try_to_timestamp("ts_text", F.lit("yyyy-MM-dd HH:mm:ssXXX"))),
                       F.col("ts_text").try_cast("timestamp_ntz"))
    bars = raw.withColumn("_stamp", stamp).filter(F.col("_stamp").isNotNull())
    typed = bars.join(tickers, "_file", "left").select(
        "symbol", F.col("_stamp").alias("ts"),
        *[parse_decimal_text(c).alias(c) for c in ["open", "high", "low", "close", "volume"]])
    return typed.dropna(subset=["open", "high", "low", "close"])


OFFSET_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def vendor_lines(files: DataFrame) -> DataFrame:
    """The lines below the preamble of downloads kept as rows ``file_id, fetched_at, content``.

    ``symbol`` comes from the preamble and is null if missing or blank.  ``ts``
    is null for lines that are not bars, such as cut lines and error pages, and
    ``bar`` holds a line's place and numbers.  Every file has at least one row;
    ``line`` is null if the file ends with its preamble.
    """
    lines = files.select("file_id", "fetched_at", F.split("content", "\r?\n").alias("lines"))
    ticker = F.regexp_replace(F.get(F.split(F.get("lines", F.lit(1)), ","), F.lit(1)), r"^\s+|\s+$", "")
    rows = lines.select("file_id", "fetched_at", F.nullif(ticker, F.lit("")).alias("symbol"),
                        F.posexplode_outer(F.slice("lines", 4, F.greatest(F.size("lines"), F.lit(0)))).alias("line_no", "line"))
    fields = F.split("line", ",")
    time = F.when((F.size(fields) == len(VENDOR_FIELDS)) & fields[0].rlike(OFFSET_TIME), fields[0])
    return rows.select(
        "file_id", "symbol", "line", utc_wall_clock(F.try_to_timestamp(time, F.lit("yyyy-MM-dd HH:mm:ssXXX"))).alias("ts"),
        F.struct("fetched_at", "file_id", "line_no", *[
            parse_decimal_text(F.get(fields, F.lit(i))).alias(c) for i, c in enumerate(VENDOR_FIELDS) if i]).alias("bar"))


def first_bars(lines: DataFrame) -> DataFrame:
    """The first delivery of each (symbol, ts) among :func:`vendor_lines`: earliest fetch, then smallest file_id, then first line."""
    first = (lines.filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
             .groupBy("symbol", "ts").agg(F.min("bar").alias("bar")))
    return first.select("symbol", "ts", *[f"bar.{c}" for c in ("open", "high", "low", "close", "volume", "file_id")])


def clean_vendor_files(files: DataFrame) -> DataFrame:
    """One clean bar per (symbol, ts) from downloads kept as rows ``file_id, fetched_at, content``.

    The first delivery of a bar counts, even if it proves unreadable; bars
    without a price are then dropped.  Cut lines, error pages and files without
    a symbol give no bars.  ``file_id`` names the file a bar came from.
    """
    return first_bars(vendor_lines(files)).dropna(subset=PRICE_COLUMNS)


def read_vendor_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Whole vendor downloads below ``path`` as rows ``file_id, file_name, fetched_at, content``.

    ``reader`` is ``spark.read`` for a finished folder and ``spark.readStream``
    for one that still fills.  Every download lies in a folder of its own, named
    ``fetched_at=<UTC time>/file_id=<number>/file_name=<name>``, as the same
    name may be downloaded again.
    """
    files = (reader.schema("content string, fetched_at string, file_id long, file_name string")
             .option("wholetext", True).format("text").load(path))
    return files.select("file_id", "file_name", F.col("fetched_at").try_cast("timestamp_ntz").alias("fetched_at"), "content")


def read_series_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headed CSV with an explicit schema, e.g. ``"ts timestamp_ntz, value double"``."""
    ship_package(spark)
    return spark.read.option("header", True).schema(schema).csv(path)


def read_daily_quotes_csv(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """A daily quote export as the ``daily_quotes`` table's text columns."""
    ship_package(spark)
    schema = "quote_date string, price string, open string, high string, low string, vol string, change_pct string"
    raw = spark.read.option("header", True).schema(schema).csv(path)
    return raw.select(F.lit(symbol).alias("symbol"), *raw.columns)


def read_currency_panel_csv(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """The wide monthly panel CSV as the ``currency_panel`` table's text columns."""
    ship_package(spark)
    schema = "month_date string, usd string, eur string, jpy string, cny string, rub string"
    raw = spark.read.option("header", True).schema(schema).csv(path)
    return raw.select(F.lit(symbol).alias("symbol"), *raw.columns)
