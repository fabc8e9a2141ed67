"""Jobs on the monthly currency panel: long table, normalisation, grids, smoothing,
autoregression fits and their backtests, and unit-root reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.linear import fit_least_squares, predict_linear
from barsmith.operators.stats import adf_table
from barsmith.operators.windows import lag_embed, moving_average, ordered
from barsmith.plans.bars import score_forecast
from barsmith.plans.common import currency_long, usd_series
from barsmith.session import output_path, read_table
from barsmith.sources.currency_panel import panel_to_long

SERIES = ("symbol", "currency")


def currency_panel_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the long panel: one row per symbol, month row and currency."""
    path = output_path(spark, "currency_long", base_dir)
    long = panel_to_long(read_table(spark, base_dir, "currency_panel"))
    long.repartitionByRange("symbol", "currency", "date").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def zscore(df: DataFrame, value: str, keys=SERIES, out: str = "z") -> DataFrame:
    """(x - mean)/sample std per series; NULL for NULL values, n < 2 or std 0."""
    stats = df.groupBy(*keys).agg(F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s"), F.count(value).alias("_n"))
    z = F.when((F.col("_n") >= 2) & (F.col("_s") > 0), (F.col(value) - F.col("_m")) / F.col("_s"))
    return df.join(stats, list(keys), "left").withColumn(out, z).drop("_m", "_s", "_n")


def zscore_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every monthly series standardised to zero mean and unit sample deviation."""
    return zscore(currency_long(spark, base_dir), "value").select("symbol", "currency", "date", "value", "z")


def monthly_differences(long: DataFrame) -> DataFrame:
    """Month-to-month differences per series (NULL values dropped), with the later date's year."""
    s = long.filter(F.col("value").isNotNull())
    d = s.withColumn("diff", F.col("value") - F.lag("value").over(ordered(SERIES, "date")))
    return d.filter(F.col("diff").isNotNull()).select(*SERIES, "date", F.year("date").cast("int").alias("year"), "diff")


def yearly_diff_std(diffs: DataFrame) -> DataFrame:
    return diffs.groupBy(*SERIES, "year").agg(F.count("*").alias("diff_count"), F.stddev_samp("diff").alias("diff_std"))


def annual_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample standard deviation of month-to-month differences per series and calendar year."""
    return yearly_diff_std(monthly_differences(currency_long(spark, base_dir)))


def normalized_differences(long: DataFrame) -> DataFrame:
    diffs = monthly_differences(long)
    vol = yearly_diff_std(diffs)
    out = diffs.join(vol, [*SERIES, "year"], "left")
    norm = F.when(F.col("diff_std") != 0, F.col("diff") / F.col("diff_std"))
    return out.select(*SERIES, "date", "diff", norm.alias("normalized"))


def volatility_normalized_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each monthly difference divided by its calendar year's standard deviation of differences."""
    return normalized_differences(currency_long(spark, base_dir))


def month_end_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series on every calendar month-end between its first and last month."""
    long = currency_long(spark, base_dir)
    per_month = long.groupBy(*SERIES, "month_end").agg(F.max_by("value", "date").alias("value"))
    bounds = long.groupBy(*SERIES).agg(F.min("month_end").alias("_lo"), F.max("month_end").alias("_hi"))
    grid = bounds.select(*SERIES, F.explode(F.sequence(F.trunc("_lo", "MM"), F.trunc("_hi", "MM"),
                                                       F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    grid = grid.select(*SERIES, F.last_day("_m").alias("month_end"))
    return grid.join(per_month, [*SERIES, "month_end"], "left").select(*SERIES, "month_end", "value")


MA_ALIGNMENTS = ["reference", "trailing", "center"]


def moving_average_smoothing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eleven-month moving averages of each USD series, labelled three ways."""
    usd = usd_series(spark, base_dir)
    parts = [moving_average(usd, "value", 11, align, ts="date").select("symbol", F.lit(align).alias("align"), "date", "ma")
             for align in MA_ALIGNMENTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lag_embedding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine-lag autoregression design rows of each USD series."""
    return lag_embed(usd_series(spark, base_dir), "value", 9, ts="date").select("symbol", "date", "features", "label")


def year_folds(series: DataFrame, first_year: int = 2010, k: int = 10, ts: str = "date") -> DataFrame:
    """Every row in each of ``k`` expanding folds: 'train' before 1 January of
    first_year + fold, 'validate' from then on.  Rows generate their fold
    copies themselves (no join to a fold table)."""
    rows = series.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    cutoff = F.make_date(F.lit(first_year) + F.col("fold"), F.lit(1), F.lit(1))
    rows = rows.withColumn("fold", F.col("fold").cast("int")).withColumn("cutoff", cutoff)
    return rows.withColumn("role", F.when(F.col(ts) < F.col("cutoff"), "train").otherwise("validate"))


def expanding_year_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten expanding year folds (cutoffs 2010-2019) over each USD series."""
    return year_folds(usd_series(spark, base_dir)).select("symbol", "fold", "cutoff", "date", "role")


def ar_fit_table(series: DataFrame, h: int, value: str = "value", keys=("symbol",), ts: str = "date") -> DataFrame:
    design = lag_embed(series, value, h, keys=keys, ts=ts)
    return fit_least_squares(design, keys)


def ar_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine-lag autoregression with a constant per USD series: coefficients and in-sample RMSE."""
    return ar_fit_table(usd_series(spark, base_dir), 9).select("symbol", "n_rows", "coefficients", "rmse")


def split_embed_score(series: DataFrame, h: int, keys: list[str], role_col: str, train: str, test: str,
                      min_train: int, value: str = "value", ts: str = "date") -> DataFrame:
    """Embed each role separately, fit on ``train`` rows per key, score ``test`` rows.

    Returns score_forecast's columns per key; keys lacking ``min_train``
    training rows or any test row give none.
    """
    design = lag_embed(series, value, h, keys=[*keys, role_col], ts=ts)
    train_rows = design.filter(F.col(role_col) == train)
    counts = train_rows.groupBy(*keys).agg(F.count("*").alias("_n_train"))
    fits = fit_least_squares(train_rows.join(counts.filter(F.col("_n_train") >= min_train), keys, "left_semi"), keys)
    tested = predict_linear(design.filter(F.col(role_col) == test), fits, keys)
    return score_forecast(tested, "label", "prediction", keys)


def holdout(series: DataFrame, h: int, cutoff: str = "2020-01-01") -> DataFrame:
    roles = series.withColumn("role", F.when(F.col("date") < F.to_date(F.lit(cutoff)), "train").otherwise("test"))
    return split_embed_score(roles, h, ["symbol"], "role", "train", "test", min_train=h + 1)


def holdout_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine-lag autoregression fitted before 2020 and scored one step ahead from 2020 on."""
    return holdout(usd_series(spark, base_dir), 9).select("symbol", F.col("n").alias("n_test"), "mse", "mae", "mape", "r2")


def year_fold_cv(series: DataFrame, h: int, first_year: int = 2010, k: int = 10) -> DataFrame:
    folds = year_folds(series, first_year, k)
    per_fold = split_embed_score(folds, h, ["symbol", "fold"], "role", "train", "validate", min_train=h + 1)
    return per_fold.groupBy("symbol").agg(F.count("*").cast("int").alias("folds_used"), F.avg("mse").alias("mse"),
                                          F.avg("mae").alias("mae"), F.avg("mape").alias("mape"), F.avg("r2").alias("r2"))


def monthly_ar_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine-lag autoregression cross-validated over ten expanding year folds; mean fold scores."""
    return year_fold_cv(usd_series(spark, base_dir), 9)


def smoothed_ar_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 11-month average, then an 11-lag autoregression by year folds and a 2020 holdout."""
    usd = usd_series(spark, base_dir)
    smooth = moving_average(usd, "value", 11, "trailing", out="value", ts="date").select("symbol", "date", "value")
    cv = year_fold_cv(smooth, 11).select("symbol", F.col("mse").alias("cv_mse"), F.col("mape").alias("cv_mape"))
    ho = holdout(smooth, 11).select("symbol", F.col("mse").alias("holdout_mse"), F.col("mape").alias("holdout_mape"))
    symbols = smooth.select("symbol").distinct()
    return (symbols.join(cv, "symbol", "left").join(ho, "symbol", "left")
            .select("symbol", "cv_mse", "cv_mape", "holdout_mse", "holdout_mape"))


def stationarity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADF tests of every monthly series as z-scored level, difference and volatility-normalised difference.

    Every series has a row for each of the three; where too few values are left, its statistics are NULL.
    """
    long = currency_long(spark, base_dir)
    z = zscore(long, "value").select(*SERIES, "date", F.lit("zscore_level").alias("stage"), F.col("z").alias("x"))
    nd = normalized_differences(long)
    d = nd.select(*SERIES, "date", F.lit("difference").alias("stage"), F.col("diff").alias("x"))
    v = nd.select(*SERIES, "date", F.lit("vol_normalized").alias("stage"), F.col("normalized").alias("x"))
    stages = z.unionByName(d).unionByName(v)
    keys = ["symbol", "currency", "stage"]
    names = F.explode(F.array(*[F.lit(n) for n in ("zscore_level", "difference", "vol_normalized")])).alias("stage")
    res = long.select(*SERIES).distinct().select(*SERIES, names).join(adf_table(stages, "x", keys=keys, ts="date"), keys, "left")
    return res.select("symbol", "currency", "stage", "adf_stat", "p_value", "used_lag",
                      (F.col("p_value") < 0.05).alias("stationary"))


# ----------------------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over the raw tables registered as views.
# ----------------------------------------------------------------------------------------

def _panel_value(col: str) -> str:
    return rf"try_cast(regexp_replace(replace(replace({col}, chr(160), ''), ',', '.'), '^\s+|\s+$', '', 'g') as double)"


_DATE = ("make_date(try_cast(split_part(month_date, '/', 3) as integer), try_cast(split_part(month_date, '/', 1) as integer), "
         "try_cast(split_part(month_date, '/', 2) as integer))")

LONG_CTE = "long as (" + " union all ".join(
    f"select symbol, {_DATE} as date, last_day({_DATE}) as month_end, '{c.upper()}' as currency, {_panel_value(c)} as value "
    f"from currency_panel" for c in ["usd", "eur", "jpy", "cny", "rub"]) + ")"

CURRENCY_LONG_SQL = f"with {LONG_CTE} select * from long"

ZSCORE_SQL = f"""with {LONG_CTE}
select symbol, currency, date, value,
       case when count(value) over s >= 2 and stddev_samp(value) over s > 0
            then (value - avg(value) over s) / stddev_samp(value) over s end as z
from long window s as (partition by symbol, currency)"""

DIFFS_CTE = f"""{LONG_CTE},
diffs as (select * from (select symbol, currency, date, cast(year(date) as integer) as year,
                                value - lag(value) over (partition by symbol, currency order by date) as diff
                         from long where value is not null) where diff is not null)"""

ANNUAL_VOLATILITY_SQL = f"""with {DIFFS_CTE}
select symbol, currency, year, count(*) as diff_count, stddev_samp(diff) as diff_std from diffs group by all"""

NORMALIZED_DIFFS_SQL = f"""with {DIFFS_CTE},
v as (select symbol, currency, year, stddev_samp(diff) as s from diffs group by all)
select d.symbol, d.currency, d.date, d.diff, case when v.s <> 0 then d.diff / v.s end as normalized
from diffs d join v using (symbol, currency, year)"""

MONTH_END_GRID_SQL = f"""with {LONG_CTE},
per_month as (select symbol, currency, month_end, arg_max(value, date) as value from long group by all),
b as (select symbol, currency, min(month_end) as lo, max(month_end) as hi from long group by all),
g as (select symbol, currency, last_day(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH))) as month_end from b)
select g.symbol, g.currency, cast(g.month_end as date) as month_end, p.value
from g left join per_month p on g.symbol = p.symbol and g.currency = p.currency and cast(g.month_end as date) = p.month_end"""

USD_CTE = f"{LONG_CTE}, usd as (select symbol, date, value from long where currency = 'USD' and value is not null)"

MOVING_AVERAGE_SQL = f"""with {USD_CTE},
m as (select symbol, date,
             avg(value) over (partition by symbol order by date rows between 6 preceding and 4 following) as ref_ma,
             count(value) over (partition by symbol order by date rows between 6 preceding and 4 following) as ref_n,
             avg(value) over (partition by symbol order by date rows between 10 preceding and current row) as tr_ma,
             count(value) over (partition by symbol order by date rows between 10 preceding and current row) as tr_n,
             avg(value) over (partition by symbol order by date rows between 5 preceding and 5 following) as ce_ma,
             count(value) over (partition by symbol order by date rows between 5 preceding and 5 following) as ce_n
      from usd)
select symbol, 'reference' as align, date, ref_ma as ma from m where ref_n = 11
union all select symbol, 'trailing', date, tr_ma from m where tr_n = 11
union all select symbol, 'center', date, ce_ma from m where ce_n = 11"""

LAG_EMBEDDING_SQL = f"""with {USD_CTE},
e as (select symbol, date, value as label,
             list_value({", ".join(f"lag(value, {k}) over w" for k in range(9, 0, -1))}, 1.0) as features,
             row_number() over w as rn
      from usd window w as (partition by symbol order by date))
select symbol, date, features, label from e where rn > 9"""

YEAR_FOLDS_SQL = f"""with {USD_CTE}
select symbol, cast(f as integer) as fold, make_date(2010 + cast(f as integer), 1, 1) as cutoff, date,
       case when date < make_date(2010 + cast(f as integer), 1, 1) then 'train' else 'validate' end as role
from usd, range(0, 10) r(f)"""
