"""Shared inputs of the named jobs: each is a lazy DataFrame derived from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.indicators import add_indicators
from barsmith.operators.scan import blocked_indicators
from barsmith.session import read_table
from barsmith.sources.currency_panel import panel_to_long
from barsmith.sources.daily_quotes import clean_daily_quotes
from barsmith.sources.vendor_bars import clean_vendor_bars

OHLCV = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def clean_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean bar per (symbol, ts), earliest download winning."""
    return clean_vendor_bars(read_table(spark, base_dir, "vendor_bars"))


def indicator_bars(spark: SparkSession, base_dir: str, block_hours: int | None = None) -> DataFrame:
    """Clean bars with EMA20, RSI14, ATR14 and MACD 12/26/9.

    By default each symbol's series is one kernel group, which suits hourly
    bars (a series is bounded by its calendar span).  For series too long for
    one task (fine-grained bars, decades of history) pass ``block_hours`` to
    compute the same values with blocked parallel scans.
    """
    bars = clean_bars(spark, base_dir).select(*OHLCV)
    if block_hours:
        return blocked_indicators(bars, block_hours=block_hours)
    return add_indicators(bars)


def daily_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_daily_quotes(read_table(spark, base_dir, "daily_quotes"))


def currency_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel_to_long(read_table(spark, base_dir, "currency_panel"))


def usd_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's monthly USD price: ``symbol, date, value``, nulls dropped."""
    return (currency_long(spark, base_dir).filter((F.col("currency") == "USD") & F.col("value").isNotNull())
            .select("symbol", "date", "value"))
