"""Daily quote exports: text columns to typed rows with imputed volume and daily move.

The export is newest first and may repeat rows; order never matters here
because every step orders by date itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.calendar import weekday0
from barsmith.functions.parsing import (parse_grouped_number, parse_percent, parse_suffixed_volume,
                                        parse_us_date)
from barsmith.operators.windows import pct_change

QUOTE_COLUMNS = ["symbol", "quote_date", "price", "open", "high", "low", "vol", "change_pct",
                 "price_change_pct", "day_of_week", "month"]


def one_row_per_day(raw: DataFrame) -> DataFrame:
    """One raw row per (symbol, date): exact repeats collapse; among distinct rows the
    one with the smallest ``quote_date`` text wins (then the smallest row, for determinism)."""
    parsed = raw.withColumn("_date", parse_us_date("quote_date"))
    others = ["price", "open", "high", "low", "vol", "change_pct"]
    kept = F.min(F.struct("quote_date", *others)).alias("k")
    return (parsed.groupBy("symbol", "_date").agg(kept)
            .select("symbol", F.col("_date").alias("quote_date"), *[F.col(f"k.{c}").alias(c) for c in others]))


def clean_daily_quotes(raw: DataFrame) -> DataFrame:
    """Typed daily quotes: prices, volume (missing filled with the symbol mean),
    vendor change, our own percent move, weekday (Monday 0) and month."""
    rows = one_row_per_day(raw).select(
        "symbol", "quote_date",
        parse_grouped_number("price").alias("price"),
        parse_grouped_number("open").alias("open"),
        parse_grouped_number("high").alias("high"),
        parse_grouped_number("low").alias("low"),
        parse_suffixed_volume("vol").alias("vol_raw"),
        parse_percent("change_pct").alias("change_pct"),
    )
    mean_vol = rows.groupBy("symbol").agg(F.avg("vol_raw").alias("_mean_vol"))
    filled = (rows.join(mean_vol, "symbol", "left")
              .withColumn("vol", F.coalesce("vol_raw", "_mean_vol")).drop("vol_raw", "_mean_vol"))
    moved = pct_change(filled, "price", "price_change_pct", ts="quote_date")
    return moved.select(*QUOTE_COLUMNS[:-2], weekday0("quote_date").alias("day_of_week"),
                        F.month("quote_date").cast("int").alias("month"))
