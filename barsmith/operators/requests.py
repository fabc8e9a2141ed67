"""Validation of forecast requests and their hourly horizons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accepted horizon units after trimming and lower-casing, and their length in hours.
HOUR_UNITS = ["h", "hour", "hours"]
DAY_UNITS = ["d", "day", "days"]
MAX_HORIZON_HOURS = 366 * 24


def validate_requests(requests: DataFrame, last_bars: DataFrame) -> DataFrame:
    """Requests with ``symbol`` normalised, ``horizon_hours`` and a rejection ``reason``.

    Repeated request rows count once.  ``last_bars`` has ``symbol, last_ts``
    for every symbol with clean bars; unknown symbols are rejected.  A NULL
    reason marks a valid request.
    """
    reqs = requests.dropDuplicates(["request_id"])
    unit = F.lower(F.trim(F.col("horizon_unit")))
    value = F.col("horizon_value").cast("long")
    hours = (F.when(unit.isin(HOUR_UNITS), value).when(unit.isin(DAY_UNITS), value * F.lit(24)))
    staged = reqs.select("request_id", F.upper(F.trim("symbol")).alias("symbol"), "requested_at",
                         F.col("horizon_value"), F.col("horizon_unit"), hours.alias("horizon_hours"))
    staged = staged.join(last_bars.select("symbol", "last_ts"), "symbol", "left")
    reason = (F.when(F.col("symbol").isNull(), "missing symbol")
              .when(F.col("last_ts").isNull(), "unknown symbol")
              .when(F.col("horizon_value").isNull(), "missing horizon")
              .when(~unit.isin(HOUR_UNITS + DAY_UNITS) | F.col("horizon_unit").isNull(), "unsupported unit")
              .when(F.col("horizon_value") < 1, "horizon below 1")
              .when(F.col("horizon_hours") > MAX_HORIZON_HOURS, "horizon above 366 days"))
    return staged.withColumn("reason", reason)


def request_horizons(validated: DataFrame) -> DataFrame:
    """``request_id, symbol, step, ts`` for each valid request: steps 0..H hours after
    the symbol's last bar, starting one hour after it (24 hours gives 25 rows)."""
    ok = validated.filter(F.col("reason").isNull())
    rows = ok.select("request_id", "symbol", "last_ts",
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("horizon_hours"))).alias("step"))
    return rows.select("request_id", "symbol", F.col("step").cast("int"),
                       F.expr("timestampadd(HOUR, step + 1, last_ts)").alias("ts"))
