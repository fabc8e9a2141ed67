"""Jobs on single trade prints: screening, serial dependence and walk-forward forecasts.

A busy instrument's trades may not fit on one machine, so no step gathers a series in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.linear import fit_walk_forward, merge_factors, predict_linear, triangular_factors
from barsmith.operators.long_series import BLOCK_ROWS, cut_blocks, exact_quantiles, number_series
from barsmith.operators.stats import acf_rows, lag_product_sums, ljung_box
from barsmith.operators.windows import first_difference, lag_embed
from barsmith.plans.bars import score_forecast
from barsmith.session import cut_lineage, output_path, read_table
from barsmith.streaming.ticks import first_deliveries

LAGS = 20                 # of the dependence report
PAST = 9                  # prices that a walk-forward forecast rests on
LEAST_CASES = 10
BLOCK = ("symbol", "block")


def screen_trades(ticks: DataFrame) -> DataFrame:
    """Each trade's earliest delivery with ``reason``, null for a good print, and ``is_large``.

    A price is a misprint if it is over twice or under half the median of the
    symbol's prices in that month.  A size is large beyond 1.5 interquartile
    ranges above the symbol's upper quartile.
    """
    trades = cut_lineage(first_deliveries(ticks).select("tick_id", "symbol", "ts", "price", "size")
                         .withColumn("month", F.trunc("ts", "month")))
    medians = exact_quantiles(trades.filter("price > 0"), "price", {"median": 0.5}, ("symbol", "month"))
    quartiles = exact_quantiles(trades, "size", {"q1": 0.25, "q3": 0.75})
    reason = (F.when(~F.coalesce(F.col("price") > 0, F.lit(False)), "no price")
              .when((F.col("price") > 2 * F.col("median")) | (F.col("price") < F.col("median") / 2), "misprint"))
    large = F.coalesce(F.col("size") > F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")), F.lit(False))
    return (trades.join(medians, ["symbol", "month"], "left").join(quartiles, "symbol", "left")
            .select("tick_id", "symbol", "ts", "price", "size", reason.alias("reason"), large.alias("is_large")))


def trade_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write good prints to the table ``trades`` and the others, with their reason, to ``quarantine``; return both."""
    path = output_path(spark, "screened", base_dir)
    place = F.when(F.col("reason").isNull(), "trades").otherwise("quarantine")
    (screen_trades(read_table(spark, base_dir, "ticks")).withColumn("table", place).repartitionByRange("table", "symbol", "ts")
     .sortWithinPartitions("table", "symbol", "ts", "tick_id").write.mode("overwrite").partitionBy("table").parquet(path))
    schema = "tick_id long, symbol string, ts timestamp_ntz, price double, size double, reason string, is_large boolean"
    return spark.read.schema(schema).parquet(path).select("tick_id", "symbol", "ts", "price", "size", "reason", "is_large")


def good_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good prints with their place in the symbol's series, ordered by time, then tick_id."""
    good = screen_trades(read_table(spark, base_dir, "ticks")).filter("reason IS NULL").select("symbol", "ts", "tick_id", "price")
    return cut_lineage(number_series(good, ["ts", "tick_id"], span="hour"))


def dependence_report(trades: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Autocorrelation of trade-to-trade price changes, and whether all lags up to each one show a pattern (Ljung-Box, 5 %)."""
    moves = (first_difference(cut_blocks(trades, 1, block_rows), "price", "move", BLOCK, "position").filter("NOT is_edge AND move IS NOT NULL")
             .select("symbol", "position", "move"))
    sums = cut_lineage(lag_product_sums(moves, "move", LAGS, position="position", block_rows=block_rows))
    tests = ljung_box(sums, LAGS).select("symbol", F.col("max_lag").alias("lag"), "q_stat", (F.col("p_value") < 0.05).alias("has_pattern"))
    return acf_rows(sums, LAGS).join(tests, ["symbol", "lag"])


def trade_dependence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each symbol's trade-to-trade price changes follow a pattern that a forecast could use."""
    return dependence_report(good_trades(spark, base_dir))


def walk_forward(trades: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Score, month by month, least-squares forecasts of the next price fitted on all earlier months.

    Every block of trades gives one small factor a month.  The factors of
    earlier months stand for their rows, so no fit goes back to them.
    """
    blocks = cut_blocks(trades.withColumn("at", F.struct("position", "ts")), PAST, block_rows)
    cases = lag_embed(blocks, "price", PAST, BLOCK, "at").withColumn("month", F.trunc("at.ts", "month"))
    width = PAST + 2
    factors = merge_factors(triangular_factors(cases, ["symbol", "month"], F.col("block")), ["symbol", "month"], width)
    fits = fit_walk_forward(factors, "symbol", "month", width, LEAST_CASES)
    predicted = predict_linear(cases, fits.drop("n_train"), ("symbol", "month"))
    naive = F.avg(F.abs(F.col("label") - F.element_at("features", PAST))).alias("naive_mae")
    return (score_forecast(predicted, "label", "prediction", ("symbol", "month"), naive).withColumnRenamed("n", "n_test")
            .join(fits.select("symbol", "month", "n_train"), ["symbol", "month"])
            .select("symbol", "month", "n_train", "n_test", "mse", "mae", "mape", "r2", "naive_mae"))


def trade_price_walk_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the next trade's price follows from the nine before it, refitted every month."""
    return walk_forward(good_trades(spark, base_dir))


# DuckDB statements of the same results over the raw ticks view.
SCREENED_CTE = """
once as (select * from (select *, date_trunc('month', ts) as month, row_number() over (partition by tick_id order by received_at) as rn from ticks) where rn = 1),
medians as (select symbol, month, median(price) as median from once where price > 0 group by all),
quartiles as (select symbol, quantile_cont(size, 0.25) as q1, quantile_cont(size, 0.75) as q3 from once where size is not null group by all),
screened as (
  select tick_id, symbol, ts, price, size,
         case when price is null or price <= 0 then 'no price' when price > 2 * median or price < median / 2 then 'misprint' end as reason,
         coalesce(size > q3 + 1.5 * (q3 - q1), false) as is_large
  from once left join medians using (symbol, month) left join quartiles using (symbol))"""

TRADE_SCREENING_SQL = f"with {SCREENED_CTE} select * from screened"

TRADE_DEPENDENCE_SQL = f"""with {SCREENED_CTE},
moves as (select * from (select symbol, ts, tick_id, price - lag(price) over (partition by symbol order by ts, tick_id) as x from screened where reason is null)
          where x is not null),
dev as (select symbol, row_number() over (partition by symbol order by ts, tick_id) as i, x - avg(x) over (partition by symbol) as d,
               count(*) over (partition by symbol) as n, min(x) over (partition by symbol) < max(x) over (partition by symbol) as moves
        from moves),
acf as (select a.symbol, cast(k as integer) as lag, a.n,
               case when any_value(a.moves) then coalesce(sum(a.d * b.d), 0) / any_value(s.total) end as acf
        from dev a cross join range(1, {LAGS + 1}) r(k) join (select symbol, sum(d * d) as total from dev group by symbol) s on s.symbol = a.symbol
             left join dev b on b.symbol = a.symbol and b.i = a.i - k
        where k < a.n group by a.symbol, k, a.n),
q as (select *, 1.96 * sqrt((1 + 2 * coalesce(sum(acf * acf) over (w rows between unbounded preceding and 1 preceding), 0)) / n) as band,
             n * (n + 2) * sum(acf * acf / (n - lag)) over w as q_stat
      from acf window w as (partition by symbol order by lag))
select symbol, lag, n, acf, case when acf is not null then band end as band, q_stat,
       q_stat > [3.841458820694124, 5.991464547107979, 7.814727903251179, 9.487729036781154, 11.070497693516351, 12.591587243743977,
                 14.067140449340169, 15.50731305586545, 16.918977604620448, 18.307038053275146, 19.67513757268249, 21.02606981748307,
                 22.362032494826934, 23.684791304840576, 24.995790139728616, 26.29622760486423, 27.58711163827534, 28.869299430392623,
                 30.14352720564616, 31.410432844230918][lag] as has_pattern       -- 95 % points of chi-squared
from q"""
