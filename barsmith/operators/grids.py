"""Regular time grids, time-weighted interpolation and forecast horizons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A timestamp_ntz literal, e.g. ``ntz('2024-01-01 00:00:00')``."""
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_micros(ts) -> Column:
    """Microseconds since 1970 of a timestamp_ntz read as UTC wall-clock time.

    Built from the value's date and time fields, which never depend on the
    session time zone (a cast to timestamp does, and so does a timestamp
    difference across a daylight-saving gap of the session zone).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.unix_date(c.cast("date")).cast("long") * F.lit(86_400_000_000)
    clock = (F.hour(c).cast("long") * F.lit(3_600_000_000) + F.minute(c).cast("long") * F.lit(60_000_000)
             + (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long"))
    return day + clock


def epoch_seconds(ts) -> Column:
    """Seconds since 1970 of a timestamp_ntz (read as UTC) as a double."""
    return epoch_micros(ts).cast("double") / F.lit(1e6)


def as_instant(ts) -> Column:
    """The instant (timestamp) of a UTC wall-clock timestamp_ntz, whatever the session zone."""
    return F.timestamp_micros(epoch_micros(ts))


def utc_wall_clock(instant) -> Column:
    """The UTC wall-clock timestamp_ntz of an instant, whatever the session zone."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(EPOCH_NTZ))


def start_of_hour(ts) -> Column:
    """The whole hour that a timestamp_ntz lies in, whatever the session zone."""
    micros = epoch_micros(ts)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(3_600_000_000)), F.expr(EPOCH_NTZ))


def on_the_hour(ts) -> Column:
    return (epoch_micros(ts) % F.lit(3_600_000_000)) == 0


def hourly_grid(df: DataFrame, value_cols: list[str], keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Every whole hour from each series' first to last on-the-hour row, holes NULL.

    The grid is generated per key with ``sequence`` (its length is the series'
    time span in hours) and matched to the rows by an equi-join on (key, ts);
    off-the-hour rows are dropped.  ``observed`` tells whether a row exists.
    """
    hourly = df.filter(on_the_hour(ts)).select(*keys, ts, *value_cols)
    bounds = hourly.groupBy(*keys).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    grid = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias(ts))
    return (grid.join(hourly.withColumn("observed", F.lit(True)), [*keys, ts], "left")
            .withColumn("observed", F.coalesce("observed", F.lit(False))))


def interpolate_time(df: DataFrame, col: str, out: str, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Fill NULLs of ``col`` linearly in elapsed time between the nearest earlier and
    later non-null values of the same series.  Leading NULLs stay NULL; trailing
    NULLs take the last value.

    The later neighbour is found with ``last(ignorenulls)`` over a *descending*
    running frame, which avoids a quadratic frame ending at unboundedFollowing.
    """
    secs = epoch_seconds(ts)
    known_t = F.when(F.col(col).isNotNull(), secs)
    up = Window.partitionBy(*keys).orderBy(F.col(ts).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    staged = (df.withColumn("_t", secs)
              .withColumn("_t0", F.last(known_t, ignorenulls=True).over(up))
              .withColumn("_v0", F.last(col, ignorenulls=True).over(up))
              .withColumn("_t1", F.last(known_t, ignorenulls=True).over(down))
              .withColumn("_v1", F.last(col, ignorenulls=True).over(down)))
    between = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.try_divide(F.col("_t") - F.col("_t0"),
                                                                          F.col("_t1") - F.col("_t0"))
    filled = (F.when(F.col(col).isNotNull(), F.col(col))
              .when(F.col("_v0").isNull(), F.lit(None).cast("double"))
              .when(F.col("_v1").isNull(), F.col("_v0"))
              .otherwise(between))
    return staged.withColumn(out, filled).drop("_t", "_t0", "_v0", "_t1", "_v1")


def horizon_steps(last: DataFrame, steps: int | str, keys=("symbol",), last_ts: str = "last_ts",
                  first_offset_hours: int = 1) -> DataFrame:
    """Rows ``step = 0..H`` at ``last_ts + first_offset + step`` hours for each key.

    ``steps`` is either a fixed count H+1 or the name of a column holding H.
    """
    top = F.lit(steps - 1) if isinstance(steps, int) else F.col(steps)
    return (last.select(*keys, last_ts, F.explode(F.sequence(F.lit(0), top)).alias("step"))
            .withColumn("ts", F.expr(f"timestampadd(HOUR, step + {first_offset_hours}, {last_ts})"))
            .withColumn("step", F.col("step").cast("int")))
