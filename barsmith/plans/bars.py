"""Jobs over the clean hourly bar table: ingest, export, catalog, slices, splits and features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.calendar import calendar_columns, cyclical, one_hot
from barsmith.operators.grids import epoch_seconds, hourly_grid, interpolate_time, ntz, start_of_hour
from barsmith.operators.windows import first_difference, head_tail, integrate, ordered
from barsmith.plans.common import clean_bars
from barsmith.session import cut_lineage, output_path, read_table
from barsmith.sources.csv_files import clean_vendor_files
from barsmith.sources.vendor_bars import (BAR_COLUMNS, clean_vendor_bars, merge_new_batches,
                                          write_ordered)


def vendor_bars_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the downloaded batches into one bar per (symbol, ts) and write the bar table.

    The table is written ordered by symbol and ts and replaced on every run.
    """
    path = output_path(spark, "bars", base_dir)
    write_ordered(clean_bars(spark, base_dir), path)
    return spark.read.parquet(path)


# Batches fetched before this time form the existing table of the merge job.
MERGE_FETCH_CUTOFF = "2025-01-08 00:00:00"


def bars_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the bar table from early batches, then upsert the later batches in place.

    Existing bars keep their values; a (symbol, ts) the table lacks is taken
    from the smallest new batch if it parses.  Re-running the merge adds nothing.
    """
    raw = read_table(spark, base_dir, "vendor_bars")
    early = F.col("fetched_at") < ntz(MERGE_FETCH_CUTOFF)
    path = output_path(spark, "bars_merged", base_dir)
    write_ordered(clean_vendor_bars(raw.filter(early)), path)
    merge_new_batches(spark, path, raw.filter(~early))
    return spark.read.parquet(path).select(*BAR_COLUMNS)


CSV_COLUMNS = ["ts", "symbol", "open", "high", "low", "close", "volume"]
CSV_READ_SCHEMA = "ts string, symbol string, open double, high double, low double, close double, volume double"


def ts_text(ts: str = "ts"):
    """``yyyy-MM-dd HH:mm:ss``, with the fraction of a second only when there is one."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), frac))


def export_bars_csv(bars: DataFrame, path: str) -> None:
    """Write headed CSV files, time first, each file sorted by symbol then ts; a rerun overwrites."""
    out = bars.select(ts_text("ts").alias("ts_text"), *CSV_COLUMNS)
    (out.repartitionByRange("symbol", "ts").sortWithinPartitions("symbol", "ts")
     .select(F.col("ts_text").alias("ts"), *CSV_COLUMNS[1:])
     .write.mode("overwrite").option("header", True).csv(path))


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.option("header", True).schema(CSV_READ_SCHEMA).csv(path)
    return raw.withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def bars_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export clean bars as headed CSV and return the export read back."""
    path = output_path(spark, "bars_csv", base_dir)
    export_bars_csv(clean_bars(spark, base_dir), path)
    return read_bars_csv(spark, path).select(*CSV_COLUMNS)


def instrument_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every instrument with its bar coverage (instruments without bars included)."""
    inst = read_table(spark, base_dir, "instruments")
    stats = clean_bars(spark, base_dir).groupBy("symbol").agg(
        F.count("*").alias("bar_count"), F.count("volume").alias("volume_count"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg("close").alias("mean_close"), F.stddev_samp("close").alias("std_close"))
    name = F.regexp_replace(F.regexp_replace("display_name", r"^\s+|\s+$", ""), r"\s+", " ")
    return (inst.select("symbol", name.alias("display_name"), "asset_class", "is_active")
            .join(stats, "symbol", "left")
            .select("symbol", "display_name", "asset_class", "is_active",
                    F.coalesce("bar_count", F.lit(0)).alias("bar_count"),
                    F.coalesce("volume_count", F.lit(0)).alias("volume_count"),
                    "first_ts", "last_ts", "mean_close", "std_close"))


def backfill_windows(instruments: DataFrame, end: str, lookback_days: int = 730, step_days: int = 60) -> DataFrame:
    """Consecutive download windows covering ``lookback_days`` before ``end`` per symbol.

    Window k runs from start + k*step to min(start + (k+1)*step, end); windows
    of zero length are not produced.
    """
    count = -(-lookback_days // step_days)
    rows = instruments.select("symbol", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("window_no"))
    rows = (rows.withColumn("window_start", F.expr(f"timestampadd(DAY, window_no * {step_days}, "
                                                   f"timestampadd(DAY, -{lookback_days}, TIMESTAMP_NTZ '{end}'))"))
            .withColumn("window_end", F.least(F.expr(f"timestampadd(DAY, (window_no + 1) * {step_days}, "
                                                     f"timestampadd(DAY, -{lookback_days}, TIMESTAMP_NTZ '{end}'))"),
                                              ntz(end))))
    return (rows.filter(F.col("window_start") < F.col("window_end"))
            .select("symbol", F.col("window_no").cast("int"), "window_start", "window_end"))


def backfill_window_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """13 windows of 60 days covering the 730 days before 2025-01-01 for each active instrument."""
    inst = read_table(spark, base_dir, "instruments").filter(F.col("is_active"))
    return backfill_windows(inst, "2025-01-01 00:00:00")


def bar_time_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars with lo <= ts <= hi, flagged when strictly inside (lo < ts < hi)."""
    lo, hi = ntz("2024-01-01 00:00:00"), ntz("2024-07-01 00:00:00")
    return (clean_bars(spark, base_dir).filter(F.col("ts").between(lo, hi))
            .select("symbol", "ts", "close", ((F.col("ts") > lo) & (F.col("ts") < hi)).alias("open_range")))


def price_spread_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open, high and low minus close for every bar."""
    b = clean_bars(spark, base_dir)
    return b.select("symbol", "ts", (F.col("open") - F.col("close")).alias("open_spread"),
                    (F.col("high") - F.col("close")).alias("high_spread"),
                    (F.col("low") - F.col("close")).alias("low_spread"))


def spread_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute and mean relative gap of open, high and low from close, per symbol."""
    b = clean_bars(spark, base_dir)
    long = b.select("symbol", "close", F.expr("stack(3, 'open', open, 'high', high, 'low', low) as (kind, x)"))
    gap = F.abs(F.col("x") - F.col("close"))
    return long.groupBy("symbol", "kind").agg(
        F.avg(gap).alias("mean_abs_spread"),
        F.avg(F.when(F.col("close") != 0, F.try_divide(gap, F.col("close")))).alias("mean_rel_spread"),
        F.count("*").alias("bar_count"))


def series_head_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five and last five bars of every symbol."""
    return head_tail(clean_bars(spark, base_dir), 5, ["ts", "close"])


# Bars before this time train a model; later bars test it.
SPLIT_CUTOFF = "2024-07-01 00:00:00"


def date_cutoff_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label each bar 'train' before the cutoff and 'test' from it on."""
    role = F.when(F.col("ts") < ntz(SPLIT_CUTOFF), "train").otherwise("test")
    return clean_bars(spark, base_dir).select("symbol", "ts", role.alias("role"))


def with_position(df: DataFrame, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Adds ``row_no`` (1..n in time order) and the series length ``n``.

    ``n`` comes from an aggregate joined back, so the count is combined map-side.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias("n"))
    return df.withColumn("row_no", F.row_number().over(ordered(keys, ts))).join(counts, list(keys))


def split_by_fraction(df: DataFrame, frac: float = 0.8, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """First floor(frac*n) rows of each series 'train', the rest 'test'; never random."""
    pos = with_position(df, keys, ts)
    return pos.withColumn("role", F.when(F.col("row_no") <= F.floor(F.lit(frac) * F.col("n")), "train")
                          .otherwise("test"))


def fraction_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 80% of each symbol's bars train, the rest test."""
    out = split_by_fraction(clean_bars(spark, base_dir))
    return out.select("symbol", "ts", F.col("row_no").cast("long"), "role")


def gap_fold_roles(df: DataFrame, k: int = 20, test_size: int = 240, gap: int = 24,
                   keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Time-ordered folds with a gap: rows ``(keys, fold, ts, role)``.

    Fold j (0..k-1) tests positions n-(k-j)*test_size .. n-(k-1-j)*test_size-1
    and trains on positions 0 .. n-(k-j)*test_size-gap-1.  Instead of joining
    rows to a fold table, each row computes the folds it belongs to: it is a
    test row of exactly one fold and a training row of every fold from
    ``k - floor((n - gap - 1 - pos)/test_size)`` on.
    """
    pos = with_position(df, keys, ts).withColumn("pos", F.col("row_no") - 1)
    pos = pos.filter(F.col("n") >= k * test_size + gap + 1)
    remaining = F.col("n") - F.col("pos")
    test_fold = F.lit(k) - F.ceil(remaining / F.lit(test_size))
    first_train = F.greatest(F.lit(0), F.lit(k) - F.floor((F.col("n") - gap - 1 - F.col("pos")) / F.lit(test_size)))
    test = (pos.filter(remaining <= k * test_size)
            .select(*keys, test_fold.cast("int").alias("fold"), ts, F.lit("test").alias("role"), "pos"))
    train = (pos.filter(first_train <= k - 1)
             .select(*keys, ts, "pos", F.explode(F.sequence(first_train.cast("int"), F.lit(k - 1))).alias("fold"))
             .select(*keys, F.col("fold").cast("int"), ts, F.lit("train").alias("role"), "pos"))
    return test.unionByName(train)


def gap_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """20 test blocks of 240 bars per symbol, training on bars up to 24 before each block."""
    return gap_fold_roles(clean_bars(spark, base_dir)).select("symbol", "fold", "ts", "role")


def first_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar-over-bar change of close, counting rows."""
    return first_difference(clean_bars(spark, base_dir).select("symbol", "ts", "close"), "close")


def level_integration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the last 20% of each symbol's closes from their differences and the last earlier level."""
    b = first_difference(clean_bars(spark, base_dir).select("symbol", "ts", "close"), "close")
    pos = with_position(b).filter(F.col("n") >= 2).withColumn("cut", F.floor(F.lit(0.8) * F.col("n")))
    anchors = (pos.filter(F.col("row_no") <= F.col("cut")).groupBy("symbol")
               .agg(F.max_by("close", "row_no").alias("anchor")))
    later = pos.filter(F.col("row_no") > F.col("cut")).select("symbol", "ts", "close_diff")
    return integrate(later, "close_diff", anchors, "anchor", "level").select("symbol", "ts", "level")


def calendar_dummies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar fields plus one-hot weekday (dow_0..6) and season (season_1..4) columns."""
    b = clean_bars(spark, base_dir).select("symbol", "ts")
    cal = b.select("symbol", "ts", *calendar_columns("ts"))
    return cal.select("*", *one_hot("weekday", range(7), "dow_"), *one_hot("season", range(1, 5), "season_"))


def cyclical_calendar_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sine and cosine of month (period 12) and hour (period 24)."""
    b = clean_bars(spark, base_dir)
    month_sin, month_cos = cyclical(F.month("ts"), 12)
    hour_sin, hour_cos = cyclical(F.hour("ts"), 24)
    return b.select("symbol", "ts", month_sin.alias("month_sin"), month_cos.alias("month_cos"),
                    hour_sin.alias("hour_sin"), hour_cos.alias("hour_cos"))


def minmax_columns(df: DataFrame, cols: list[str], keys=("symbol",), suffix: str = "_scaled") -> DataFrame:
    """(x - min)/(max - min) per key, 0 for a constant column, NULL stays NULL.

    Ranges come from one aggregate joined back to the rows.
    """
    aggs = [f(c).alias(f"_{f.__name__}_{c}") for c in cols for f in (F.min, F.max)]
    ranges = df.groupBy(*keys).agg(*aggs)
    out = df.join(ranges, list(keys), "left")
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        out = out.withColumn(f"{c}{suffix}", F.when(F.col(c).isNull(), None)
                             .when(hi == lo, F.lit(0.0))
                             .otherwise(F.try_divide(F.col(c) - lo, hi - lo)))
    return out.drop(*[f"_{f}_{c}" for c in cols for f in ("min", "max")])


def minmax_feature_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close and volume of each symbol scaled to [0, 1]."""
    b = clean_bars(spark, base_dir).select("symbol", "ts", "close", "volume")
    return minmax_columns(b, ["close", "volume"]).select("symbol", "ts", "close_scaled", "volume_scaled")


def periodic_windows(df: DataFrame, first_start: str, length_days: int, every_days: int, count: int,
                     ts: str = "ts") -> DataFrame:
    """Rows inside recurring windows (both ends open), with ``window_no`` and ``window_start``.

    Each row computes the one window it can fall in, so no row-to-window join is needed
    (windows are shorter than their spacing and never overlap).
    """
    if length_days > every_days:
        raise ValueError("windows longer than their spacing overlap")
    since = epoch_seconds(ts) - epoch_seconds(ntz(first_start))
    k = F.floor(since / F.lit(every_days * 86400.0)).cast("int")
    start = F.expr(f"timestampadd(DAY, window_no * {every_days}, TIMESTAMP_NTZ '{first_start}')")
    staged = df.withColumn("window_no", k).filter((F.col("window_no") >= 0) & (F.col("window_no") < count))
    staged = staged.withColumn("window_start", start)
    end = F.expr(f"timestampadd(DAY, {length_days}, window_start)")
    return staged.filter((F.col(ts) > F.col("window_start")) & (F.col(ts) < end))


def periodic_window_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five 29-day windows, 150 days apart from 2023-01-15, sampled from every symbol."""
    out = periodic_windows(clean_bars(spark, base_dir), "2023-01-15 00:00:00", 29, 150, 5)
    return out.select("symbol", "window_no", "window_start", "ts", "close", "volume")


def hourly_regular_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's bars on a complete hourly grid, holes left NULL."""
    g = hourly_grid(clean_bars(spark, base_dir), ["close", "volume"])
    return g.select("symbol", "ts", "close", "volume", "observed")


def missing_bar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges of market hours that a symbol lacks between two of its bars.

    The market is open in an hour when any symbol has a bar in it.  Only the
    hours between neighbouring bars are laid out, so complete stretches cost nothing.
    """
    hours = cut_lineage(clean_bars(spark, base_dir).select("symbol", start_of_hour("ts").alias("hour")).distinct())
    holes = (hours.withColumn("_after", F.lag("hour").over(ordered(ts="hour")))
             .filter(F.col("hour") > F.expr("timestampadd(HOUR, 1, _after)"))
             .select("symbol", "_after", F.explode(F.expr(
                 "sequence(timestampadd(HOUR, 1, _after), timestampadd(HOUR, -1, hour), interval 1 hour)")).alias("hour")))
    missing = holes.join(hours.select("hour").distinct(), "hour", "left_semi")
    return missing.groupBy("symbol", "_after").agg(
        F.min("hour").alias("gap_start"), F.expr("timestampadd(HOUR, 1, max(hour))").alias("gap_end"),
        F.count("*").alias("missing_hours")).drop("_after")


def vendor_csv_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the bar table read from the vendor's CSV downloads, ordered by symbol and time."""
    path = output_path(spark, "csv_bars", base_dir)
    write_ordered(clean_vendor_files(read_table(spark, base_dir, "vendor_csv_files")), path)
    return spark.read.parquet(path)


def time_interpolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holes of the hourly close grid filled linearly in elapsed time."""
    g = hourly_grid(clean_bars(spark, base_dir), ["close"])
    return interpolate_time(g, "close", "close_filled").select("symbol", "ts", "close", "close_filled")


def score_forecast(df: DataFrame, y: str, yhat: str, keys=("symbol",), *more: Column) -> DataFrame:
    """n, MSE, MAE, MAPE (fraction; denominator max(|y|, 2.2e-16)) and R^2 per key, and ``more`` aggregates.

    R^2 is 1 - SSE/SST with SST around the mean of y; when SST is 0 it is 1
    for a perfect fit and 0 otherwise.
    """
    err = F.col(y) - F.col(yhat)
    scored = df.filter(F.col(y).isNotNull() & F.col(yhat).isNotNull())
    agg = scored.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(err) / F.greatest(F.abs(F.col(y)), F.lit(2.220446049250313e-16))).alias("mape"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count("*")).alias("_sst"), *more)
    r2 = (F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst")))
    return agg.withColumn("r2", r2).drop("_sse", "_sst")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the previous-close forecast of each symbol's close."""
    b = clean_bars(spark, base_dir)
    pred = b.select("symbol", "close", F.lag("close").over(ordered()).alias("yhat"))
    return score_forecast(pred, "close", "yhat").select("symbol", "n", "mse", "mae", "mape", "r2")


# ----------------------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over the raw tables registered as views.
# ----------------------------------------------------------------------------------------

def _parsed(col: str) -> str:
    trimmed = rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"
    return (rf"case when regexp_matches({trimmed}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') "
            rf"then try_cast({trimmed} as double) end")


def clean_bars_cte(where: str = "true") -> str:
    """``clean_bars`` CTE: earliest batch per (symbol, ts), parsed, incomplete bars dropped."""
    return f"""clean_bars as (
  select symbol, ts, open, high, low, close, volume, batch_id from (
    select symbol, ts, batch_id, {_parsed('open')} as open, {_parsed('high')} as high,
           {_parsed('low')} as low, {_parsed('close')} as close, {_parsed('volume')} as volume,
           row_number() over (partition by symbol, ts order by batch_id) as rn
    from vendor_bars where {where})
  where rn = 1 and open is not null and high is not null and low is not null and close is not null)"""


CLEAN_BARS_SQL = f"with {clean_bars_cte()} select * from clean_bars"

BARS_CSV_SQL = f"with {clean_bars_cte()} select ts, symbol, open, high, low, close, volume from clean_bars"

MERGED_BARS_SQL = f"""with {clean_bars_cte("fetched_at < TIMESTAMP '2025-01-08 00:00:00'")},
fresh as (
  select symbol, ts, batch_id, {_parsed('open')} as open, {_parsed('high')} as high, {_parsed('low')} as low,
         {_parsed('close')} as close, {_parsed('volume')} as volume,
         row_number() over (partition by symbol, ts order by batch_id) as rn
  from vendor_bars v
  where fetched_at >= TIMESTAMP '2025-01-08 00:00:00'
    and not exists (select 1 from clean_bars c where c.symbol = v.symbol and c.ts = v.ts))
select symbol, ts, open, high, low, close, volume, batch_id from clean_bars
union all
select symbol, ts, open, high, low, close, volume, batch_id from fresh
where rn = 1 and open is not null and high is not null and low is not null and close is not null"""

INSTRUMENT_CATALOG_SQL = f"""with {clean_bars_cte()},
stats as (select symbol, count(*) as bar_count, count(volume) as volume_count, min(ts) as first_ts,
                 max(ts) as last_ts, avg(close) as mean_close, stddev_samp(close) as std_close
          from clean_bars group by symbol)
select i.symbol, trim(regexp_replace(i.display_name, '\\s+', ' ', 'g')) as display_name, i.asset_class, i.is_active,
       coalesce(s.bar_count, 0) as bar_count, coalesce(s.volume_count, 0) as volume_count,
       s.first_ts, s.last_ts, s.mean_close, s.std_close
from instruments i left join stats s on i.symbol = s.symbol"""

BACKFILL_WINDOW_PLAN_SQL = """
select symbol, k as window_no,
       TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 730 DAY + to_days(60 * k) as window_start,
       least(TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 730 DAY + to_days(60 * (k + 1)), TIMESTAMP '2025-01-01 00:00:00') as window_end
from instruments, range(0, 13) r(k)
where is_active"""

BAR_TIME_SLICE_SQL = f"""with {clean_bars_cte()}
select symbol, ts, close, ts > TIMESTAMP '2024-01-01 00:00:00' and ts < TIMESTAMP '2024-07-01 00:00:00' as open_range
from clean_bars where ts between TIMESTAMP '2024-01-01 00:00:00' and TIMESTAMP '2024-07-01 00:00:00'"""

PRICE_SPREAD_SQL = f"""with {clean_bars_cte()}
select symbol, ts, open - close as open_spread, high - close as high_spread, low - close as low_spread from clean_bars"""

SPREAD_ERROR_SQL = f"""with {clean_bars_cte()},
long as (select symbol, close, 'open' as kind, open as x from clean_bars
         union all select symbol, close, 'high', high from clean_bars
         union all select symbol, close, 'low', low from clean_bars)
select symbol, kind, avg(abs(x - close)) as mean_abs_spread,
       avg(case when close <> 0 then abs(x - close) / close end) as mean_rel_spread, count(*) as bar_count
from long group by symbol, kind"""

HEAD_TAIL_SQL = f"""with {clean_bars_cte()},
r as (select symbol, ts, close, row_number() over (partition by symbol order by ts) as a,
             row_number() over (partition by symbol order by ts desc) as d from clean_bars)
select symbol, 'head' as "end", a as pos, ts, close from r where a <= 5
union all select symbol, 'tail', d, ts, close from r where d <= 5"""

DATE_SPLIT_SQL = f"""with {clean_bars_cte()}
select symbol, ts, case when ts < TIMESTAMP '2024-07-01 00:00:00' then 'train' else 'test' end as role from clean_bars"""

FRACTION_SPLIT_SQL = f"""with {clean_bars_cte()},
r as (select symbol, ts, row_number() over (partition by symbol order by ts) as row_no,
             count(*) over (partition by symbol) as n from clean_bars)
select symbol, ts, row_no, case when row_no <= floor(0.8 * n) then 'train' else 'test' end as role from r"""

GAP_FOLDS_SQL = f"""with {clean_bars_cte()},
p as (select symbol, ts, row_number() over (partition by symbol order by ts) - 1 as pos,
             count(*) over (partition by symbol) as n from clean_bars),
f as (select p.*, j from p, range(0, 20) r(j) where n >= 20 * 240 + 25)
select symbol, j as fold, ts, 'test' as role from f
where pos between n - (20 - j) * 240 and n - (19 - j) * 240 - 1
union all
select symbol, j, ts, 'train' from f where pos <= n - (20 - j) * 240 - 25"""

FIRST_DIFFERENCES_SQL = f"""with {clean_bars_cte()}
select symbol, ts, close, close - lag(close) over (partition by symbol order by ts) as close_diff from clean_bars"""

LEVEL_INTEGRATION_SQL = f"""with {clean_bars_cte()},
d as (select symbol, ts, close, close - lag(close) over (partition by symbol order by ts) as close_diff,
             row_number() over (partition by symbol order by ts) as rn, count(*) over (partition by symbol) as n
      from clean_bars),
a as (select symbol, close as anchor from d where rn = floor(0.8 * n) and n >= 2)
select d.symbol, d.ts, a.anchor + sum(d.close_diff) over (partition by d.symbol order by d.ts) as level
from d join a on d.symbol = a.symbol where d.rn > floor(0.8 * d.n)"""

CALENDAR_DUMMIES_SQL = f"""with {clean_bars_cte()},
c as (select symbol, ts, year(ts) as year, month(ts) as month, hour(ts) as hour, isodow(ts) - 1 as weekday,
             dayname(ts) as day_name, monthname(ts) as month_name,
             cast(floor((month(ts) % 12) / 3) + 1 as integer) as season from clean_bars)
select *, case when weekday >= 5 then 1 else 0 end as is_weekend,
       (weekday = 0)::int as dow_0, (weekday = 1)::int as dow_1, (weekday = 2)::int as dow_2, (weekday = 3)::int as dow_3,
       (weekday = 4)::int as dow_4, (weekday = 5)::int as dow_5, (weekday = 6)::int as dow_6,
       (season = 1)::int as season_1, (season = 2)::int as season_2, (season = 3)::int as season_3, (season = 4)::int as season_4
from c"""

CYCLICAL_SQL = f"""with {clean_bars_cte()}
select symbol, ts, sin(2 * pi() * month(ts) / 12) as month_sin, cos(2 * pi() * month(ts) / 12) as month_cos,
       sin(2 * pi() * hour(ts) / 24) as hour_sin, cos(2 * pi() * hour(ts) / 24) as hour_cos from clean_bars"""

MINMAX_SQL = f"""with {clean_bars_cte()},
r as (select symbol, min(close) as c0, max(close) as c1, min(volume) as v0, max(volume) as v1 from clean_bars group by symbol)
select b.symbol, b.ts,
       case when c1 = c0 then 0.0 else (close - c0) / (c1 - c0) end as close_scaled,
       case when volume is null then null when v1 = v0 then 0.0 else (volume - v0) / (v1 - v0) end as volume_scaled
from clean_bars b join r on b.symbol = r.symbol"""

PERIODIC_WINDOWS_SQL = f"""with {clean_bars_cte()},
w as (select k as window_no, TIMESTAMP '2023-01-15 00:00:00' + to_days(150 * k) as window_start from range(0, 5) r(k))
select symbol, window_no, window_start, ts, close, volume from clean_bars, w
where ts > window_start and ts < window_start + INTERVAL 29 DAY"""

HOURLY_GRID_SQL = f"""with {clean_bars_cte()},
h as (select * from clean_bars where ts = date_trunc('hour', ts)),
b as (select symbol, min(ts) as lo, max(ts) as hi from h group by symbol),
g as (select symbol, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) as ts from b)
select g.symbol, g.ts, h.close, h.volume, h.ts is not null as observed
from g left join h on g.symbol = h.symbol and g.ts = h.ts"""

TIME_INTERPOLATION_SQL = f"""with {clean_bars_cte()},
h as (select * from clean_bars where ts = date_trunc('hour', ts)),
b as (select symbol, min(ts) as lo, max(ts) as hi from h group by symbol),
g as (select symbol, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) as ts from b),
j as (select g.symbol, g.ts, h.close, epoch(g.ts) as t from g left join h on g.symbol = h.symbol and g.ts = h.ts),
n as (select *, last_value(case when close is not null then t end ignore nulls) over (partition by symbol order by ts rows between unbounded preceding and current row) as t0,
             last_value(close ignore nulls) over (partition by symbol order by ts rows between unbounded preceding and current row) as v0,
             first_value(case when close is not null then t end ignore nulls) over (partition by symbol order by ts rows between current row and unbounded following) as t1,
             first_value(close ignore nulls) over (partition by symbol order by ts rows between current row and unbounded following) as v1
      from j)
select symbol, ts, close,
       case when close is not null then close when v0 is null then null when v1 is null then v0
            else v0 + (v1 - v0) * (t - t0) / (t1 - t0) end as close_filled
from n"""

REGRESSION_METRICS_SQL = f"""with {clean_bars_cte()},
p as (select symbol, close as y, lag(close) over (partition by symbol order by ts) as yhat from clean_bars),
s as (select * from p where yhat is not null)
select symbol, count(*) as n, avg((y - yhat) ^ 2) as mse, avg(abs(y - yhat)) as mae,
       avg(abs(y - yhat) / greatest(abs(y), 2.220446049250313e-16)) as mape,
       case when var_pop(y) * count(*) = 0 then (case when sum((y - yhat) ^ 2) = 0 then 1.0 else 0.0 end)
            else 1 - sum((y - yhat) ^ 2) / (var_pop(y) * count(*)) end as r2
from s group by symbol"""

MISSING_GAPS_SQL = f"""with {clean_bars_cte()},
h as (select distinct symbol, date_trunc('hour', ts) as hour from clean_bars),
spans as (select symbol, min(hour) as lo, max(hour) as hi from h group by symbol),
missing as (select s.symbol, o.hour from spans s join (select distinct hour from h) o on o.hour between s.lo and s.hi
            where not exists (select 1 from h where h.symbol = s.symbol and h.hour = o.hour)),
placed as (select *, (select max(h.hour) from h where h.symbol = missing.symbol and h.hour < missing.hour) as prev from missing)
select symbol, min(hour) as gap_start, max(hour) + interval 1 hour as gap_end, count(*) as missing_hours
from placed group by symbol, prev"""

VENDOR_CSV_SQL = r"""with f as (
  select file_id, fetched_at, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) as lines from vendor_csv_files),
l as (select file_id, fetched_at, trim(string_split(lines[2], ',')[2]) as symbol, unnest(lines) as line,
             generate_subscripts(lines, 1) as line_no from f),
b as (select *, string_split(line, ',') as c from l where line_no > 3 and symbol <> ''),
t as (select *, try_strptime(c[1][:19], '%Y-%m-%d %H:%M:%S')
                - to_minutes(cast(c[1][20:20] || '1' as integer) * (60 * cast(c[1][21:22] as integer) + cast(c[1][24:25] as integer))) as ts
      from b where len(c) = 6 and regexp_full_match(c[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')),
k as (select * from t where ts is not null qualify row_number() over (partition by symbol, ts order by fetched_at, file_id, line_no) = 1),
v as (select symbol, ts, list_transform(c, lambda x: case when regexp_full_match(trim(x), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                                     then try_cast(trim(x) as double) end) as n, file_id from k)
select symbol, ts, n[5] as open, n[3] as high, n[4] as low, n[2] as close, n[6] as volume, file_id
from v where n[2] is not null and n[3] is not null and n[4] is not null and n[5] is not null"""
