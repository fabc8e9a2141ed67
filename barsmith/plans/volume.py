"""Jobs on hourly volume: outlier fences, cleaning, seasonal profiles and calendar inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.calendar import cyclical, is_weekend, one_hot, season, weekday0
from barsmith.operators.grids import interpolate_time
from barsmith.plans.bars import clean_bars_cte
from barsmith.plans.common import clean_bars

# Accuracy of approximate quartiles: rank error at most n / accuracy.
APPROX_QUARTILE_ACCURACY = 10_000


def iqr_fences(df: DataFrame, col: str, k: float = 1.5, keys=("symbol",), approximate: bool = False) -> DataFrame:
    """Flag values strictly outside k interquartile ranges of each key's quartiles.

    Exact quartiles interpolate linearly between order statistics at position
    p*(n-1) (Spark's ``percentile``; it holds a key's distinct values, bounded
    here by one value per bar).  ``approximate`` uses ``percentile_approx``
    instead, whose memory does not grow with the series and whose quartiles
    are actual values of rank within n/accuracy of the exact position.
    Adds q1, q3, lower_fence, upper_fence and is_outlier (NULL values: false).
    """
    if approximate:
        q = F.percentile_approx(col, [0.25, 0.75], APPROX_QUARTILE_ACCURACY)
    else:
        q = F.percentile(col, F.array(F.lit(0.25), F.lit(0.75)))
    quartiles = (df.filter(F.col(col).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
                 .select(*keys, F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("q3")))
    out = df.join(quartiles, list(keys), "left")
    iqr = F.col("q3") - F.col("q1")
    out = (out.withColumn("lower_fence", F.col("q1") - F.lit(k) * iqr)
           .withColumn("upper_fence", F.col("q3") + F.lit(k) * iqr))
    flag = (F.col(col) < F.col("lower_fence")) | (F.col(col) > F.col("upper_fence"))
    return out.withColumn("is_outlier", F.coalesce(flag, F.lit(False)))


def volume_outlier_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars whose volume lies strictly outside 1.5 IQR of the symbol's exact quartiles."""
    b = clean_bars(spark, base_dir).select("symbol", "ts", "volume")
    return iqr_fences(b, "volume").select("symbol", "ts", "volume", "q1", "q3", "lower_fence", "upper_fence", "is_outlier")


def approx_volume_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the exact flags, from approximate quartiles that need bounded memory per symbol."""
    b = clean_bars(spark, base_dir).select("symbol", "ts", "volume")
    return iqr_fences(b, "volume", approximate=True).select("symbol", "ts", "volume", "q1", "q3", "is_outlier")


def clean_volume(bars: DataFrame) -> DataFrame:
    """Outlying and missing volumes replaced by time-weighted interpolation between neighbours."""
    flagged = iqr_fences(bars.select("symbol", "ts", "volume"), "volume")
    masked = flagged.withColumn("_kept", F.when(~F.col("is_outlier"), F.col("volume")))
    filled = interpolate_time(masked, "_kept", "clean_volume")
    return filled.select("symbol", "ts", "volume", "clean_volume", F.col("is_outlier").alias("was_outlier"))


def volume_outlier_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bar's volume with outliers and holes filled linearly in elapsed time."""
    return clean_volume(clean_bars(spark, base_dir))


def profile_groupings(ts: str = "ts") -> dict:
    """Calendar groupings of the volume profile: name and bucket expression."""
    return {"year": F.year(ts), "season": season(ts), "weekday": weekday0(ts), "month": F.month(ts), "hour": F.hour(ts)}


# Groupings that list every bucket, empty ones included.
COMPLETE_DOMAINS = {"weekday": (0, 6), "month": (1, 12)}


def calendar_profile(df: DataFrame, value: str, groupings: dict, complete: dict, keys=("symbol",),
                     mean_name: str = "mean", count_name: str = "count") -> DataFrame:
    """Mean of ``value`` and row count per key, grouping and bucket.

    Each row is expanded once per grouping (a fixed, small factor) and the
    whole profile is one partial aggregate.  Groupings in ``complete`` also
    get their empty buckets (NULL mean, count 0), generated per key from the
    declared domain rather than joined from a cross product.
    """
    stacked = df.select(*keys, value, F.explode(F.array(*[
        F.struct(F.lit(name).alias("grouping"), expr.cast("int").alias("bucket")) for name, expr in groupings.items()
    ])).alias("_g")).select(*keys, value, "_g.grouping", "_g.bucket")
    agg = stacked.groupBy(*keys, "grouping", "bucket").agg(F.avg(value).alias(mean_name), F.count("*").alias(count_name))
    if not complete:
        return agg
    domain_keys = df.select(*keys).distinct()
    domain = domain_keys.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("grouping"), F.sequence(F.lit(lo), F.lit(hi)).alias("buckets"))
        for name, (lo, hi) in complete.items()])).alias("_d"))
    domain = domain.select(*keys, "_d.grouping", F.explode("_d.buckets").alias("bucket"))
    filled = (domain.join(agg, [*keys, "grouping", "bucket"], "left")
              .withColumn(count_name, F.coalesce(F.col(count_name), F.lit(0)).cast("long")))
    rest = agg.filter(~F.col("grouping").isin(list(complete)))
    return filled.unionByName(rest)


def hourly_volume_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cleaned volume and bar count by year, season, weekday, month and hour."""
    cleaned = clean_volume(clean_bars(spark, base_dir))
    prof = calendar_profile(cleaned, "clean_volume", profile_groupings(), COMPLETE_DOMAINS,
                            mean_name="mean_volume", count_name="bar_count")
    return prof.select("symbol", "grouping", F.col("bucket").cast("int"), "mean_volume", "bar_count")


# Names of the 17 calendar inputs of the volume model, in model order.
VOLUME_FEATURE_NAMES = (["year", "month_sin", "month_cos", "is_weekend", "hour_sin", "hour_cos"]
                        + [f"dow_{d}" for d in range(7)] + [f"season_{s}" for s in range(1, 5)])
SCALED_VOLUME_FEATURES = ["year", "month_sin", "month_cos", "hour_sin", "hour_cos"]


def calendar_inputs(df: DataFrame, ts: str = "ts") -> DataFrame:
    """The unscaled calendar inputs of the volume model as separate columns."""
    month_sin, month_cos = cyclical(F.month(ts), 12)
    hour_sin, hour_cos = cyclical(F.hour(ts), 24)
    return df.select("*", F.year(ts).cast("double").alias("year"), month_sin.alias("month_sin"),
                     month_cos.alias("month_cos"), is_weekend(ts).alias("is_weekend"),
                     hour_sin.alias("hour_sin"), hour_cos.alias("hour_cos"),
                     *one_hot(weekday0(ts), range(7), "dow_"), *one_hot(season(ts), range(1, 5), "season_"))


def scale_with_ranges(df: DataFrame, ranges: DataFrame, cols: list[str], keys=("symbol",)) -> DataFrame:
    """(x - min)/(max - min) with stored per-key ranges ``min_<c>``, ``max_<c>``; 0 when constant."""
    out = df.join(ranges, list(keys), "left")
    for c in cols:
        lo, hi = F.col(f"min_{c}"), F.col(f"max_{c}")
        out = out.withColumn(c, F.when(hi == lo, F.lit(0.0)).otherwise(F.try_divide(F.col(c) - lo, hi - lo)))
    return out.drop(*[f"{p}_{c}" for c in cols for p in ("min", "max")])


def calendar_ranges(df: DataFrame, keys=("symbol",)) -> DataFrame:
    """Per-key min and max of the scaled calendar inputs (stored with a fitted model)."""
    aggs = [f(c).alias(f"{name}_{c}") for c in SCALED_VOLUME_FEATURES for name, f in (("min", F.min), ("max", F.max))]
    return df.groupBy(*keys).agg(*aggs)


def volume_features(cleaned: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """``symbol, ts, clean_volume, features`` with the 17 inputs in model order."""
    raw = calendar_inputs(cleaned)
    ranges = calendar_ranges(raw) if ranges is None else ranges
    scaled = scale_with_ranges(raw, ranges, SCALED_VOLUME_FEATURES)
    feats = F.array(*[F.col(c).cast("double") for c in VOLUME_FEATURE_NAMES])
    return scaled.select("symbol", "ts", "clean_volume", feats.alias("features"))


def volume_calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The volume model's 17 calendar inputs per bar, scaled with per-symbol ranges."""
    return volume_features(clean_volume(clean_bars(spark, base_dir)))



# ----------------------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over the raw tables registered as views.
# ----------------------------------------------------------------------------------------

def _flags_cte() -> str:
    return f"""{clean_bars_cte()},
quart as (select symbol, quantile_cont(volume, 0.25) as q1, quantile_cont(volume, 0.75) as q3
          from clean_bars where volume is not null group by symbol),
flags as (select b.symbol, b.ts, b.volume, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) as lower_fence,
                 q.q3 + 1.5 * (q.q3 - q.q1) as upper_fence,
                 coalesce(b.volume < q.q1 - 1.5 * (q.q3 - q.q1) or b.volume > q.q3 + 1.5 * (q.q3 - q.q1), false) as is_outlier
          from clean_bars b left join quart q on b.symbol = q.symbol),
masked as (select *, case when not is_outlier then volume end as kept, epoch(ts) as t from flags),
nb as (select *, last_value(case when kept is not null then t end ignore nulls) over w_up as t0,
              last_value(kept ignore nulls) over w_up as v0,
              first_value(case when kept is not null then t end ignore nulls) over w_down as t1,
              first_value(kept ignore nulls) over w_down as v1
       from masked
       window w_up as (partition by symbol order by ts rows between unbounded preceding and current row),
              w_down as (partition by symbol order by ts rows between current row and unbounded following)),
cleaned as (select symbol, ts, volume, is_outlier as was_outlier,
                   case when kept is not null then kept when v0 is null then null when v1 is null then v0
                        else v0 + (v1 - v0) * (t - t0) / (t1 - t0) end as clean_volume from nb)"""


VOLUME_FLAGS_SQL = f"with {_flags_cte()} select symbol, ts, volume, q1, q3, lower_fence, upper_fence, is_outlier from flags"

VOLUME_CLEANING_SQL = f"with {_flags_cte()} select symbol, ts, volume, clean_volume, was_outlier from cleaned"

VOLUME_PROFILE_SQL = f"""with {_flags_cte()},
g as (select symbol, 'year' as grouping, year(ts) as bucket, clean_volume from cleaned
      union all select symbol, 'season', cast(floor((month(ts) % 12) / 3) + 1 as integer), clean_volume from cleaned
      union all select symbol, 'weekday', isodow(ts) - 1, clean_volume from cleaned
      union all select symbol, 'month', month(ts), clean_volume from cleaned
      union all select symbol, 'hour', hour(ts), clean_volume from cleaned),
a as (select symbol, grouping, bucket, avg(clean_volume) as mean_volume, count(*) as bar_count from g group by all),
dom as (select s.symbol, d.grouping, d.bucket from (select distinct symbol from cleaned) s,
        (select 'weekday' as grouping, range as bucket from range(0, 7) union all select 'month', range from range(1, 13)) d)
select dom.symbol, dom.grouping, cast(dom.bucket as integer) as bucket, a.mean_volume, coalesce(a.bar_count, 0) as bar_count
from dom left join a on a.symbol = dom.symbol and a.grouping = dom.grouping and a.bucket = dom.bucket
union all select symbol, grouping, cast(bucket as integer), mean_volume, bar_count from a where grouping in ('year', 'season', 'hour')"""

_SCALED = ["year", "month_sin", "month_cos", "hour_sin", "hour_cos"]

VOLUME_FEATURES_SQL = f"""with {_flags_cte()},
c as (select symbol, ts, clean_volume, cast(year(ts) as double) as year, sin(2 * pi() * month(ts) / 12) as month_sin,
             cos(2 * pi() * month(ts) / 12) as month_cos, case when isodow(ts) >= 6 then 1.0 else 0.0 end as is_weekend,
             sin(2 * pi() * hour(ts) / 24) as hour_sin, cos(2 * pi() * hour(ts) / 24) as hour_cos,
             isodow(ts) - 1 as wd, cast(floor((month(ts) % 12) / 3) + 1 as integer) as se from cleaned),
s as (select *, {", ".join(f"case when max({x}) over p = min({x}) over p then 0.0 else ({x} - min({x}) over p) / (max({x}) over p - min({x}) over p) end as s_{x}" for x in _SCALED)}
      from c window p as (partition by symbol))
select symbol, ts, clean_volume,
       list_value(s_year, s_month_sin, s_month_cos, is_weekend, s_hour_sin, s_hour_cos,
                  {", ".join(f"(wd = {d})::double" for d in range(7))}, {", ".join(f"(se = {k})::double" for k in range(1, 5))}) as features
from s"""
