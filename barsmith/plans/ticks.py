"""Batch jobs on the tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.session import read_table
from barsmith.streaming.ticks import tick_bars


def tick_hourly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly OHLCV bars per symbol from the whole tick table, for rebuilding history.

    It is the streaming bar definition applied to a table: each tick_id counts
    once, prints without a positive price are ignored, and open and close
    follow (ts, tick_id).  The shuffles are a de-duplication on tick_id and a
    partial aggregate on (symbol, hour), so busy symbols combine map-side.
    """
    return tick_bars(read_table(spark, base_dir, "ticks"))


# DuckDB statement of the same bars over the raw ticks view.
TICK_BARS_SQL = """
with once as (
  select * from (select *, row_number() over (partition by tick_id order by received_at) as rn from ticks)
  where rn = 1 and price > 0)
select symbol, date_trunc('hour', ts) as ts, arg_min(price, (ts, tick_id)) as open, max(price) as high,
       min(price) as low, arg_max(price, (ts, tick_id)) as close, coalesce(sum(size), 0) as volume, count(*) as tick_count
from once group by symbol, date_trunc('hour', ts)"""
