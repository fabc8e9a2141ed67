"""Jobs built on the indicator table: enrichment, carried inputs and close-model designs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.indicators import INDICATOR_COLUMNS
from barsmith.operators.windows import carry_forward, first_difference, lag_embed_tabular, ordered
from barsmith.plans.bars import clean_bars_cte
from barsmith.plans.common import indicator_bars
from barsmith.session import output_path

INDICATOR_TABLE = ["symbol", "ts", "open", "high", "low", "close", "volume", *INDICATOR_COLUMNS]
# Row layout of the close model: the target first, then the ten inputs.
CLOSE_MODEL_COLUMNS = ["close_diff", "high", "low", "open", "volume", *INDICATOR_COLUMNS]


def indicator_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the indicator table: clean bars plus EMA20, RSI14, ATR14 and MACD 12/26/9."""
    return write_indicators(indicator_bars(spark, base_dir), output_path(spark, "indicators", base_dir))


def write_indicators(indicators: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, each file sorted by symbol and time.

    The rows keep the kernel's partitioning by symbol: range-partitioning them
    would first sample them, and so run the kernel twice.
    """
    indicators.select(*INDICATOR_TABLE).sortWithinPartitions("symbol", "ts").write.mode("overwrite").parquet(path)
    return indicators.sparkSession.read.parquet(path)


def carry_forward_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inputs known before each hour: the previous close as open and the previous indicators."""
    mapping = {"open_carried": "close", **{f"prev_{c}": c for c in INDICATOR_COLUMNS}}
    return carry_forward(indicator_bars(spark, base_dir), mapping)


def close_model_rows(indicators: DataFrame, lag_indicators: bool = False) -> DataFrame:
    """The close model's rows: close replaced by its difference, incomplete rows dropped.

    With ``lag_indicators`` the six indicators are taken from the previous row,
    so no input is computed from the close being predicted.
    """
    rows = first_difference(indicators, "close", "close_diff")
    if lag_indicators:
        w = ordered()
        rows = rows.select("symbol", "ts", "close", "close_diff", "high", "low", "open", "volume",
                           *[F.lag(c).over(w).alias(c) for c in INDICATOR_COLUMNS])
    return rows.dropna(subset=CLOSE_MODEL_COLUMNS)


def close_design(indicators: DataFrame, h: int, lag_indicators: bool = False) -> DataFrame:
    """Design rows of the close model with ``h`` previous whole rows."""
    return lag_embed_tabular(close_model_rows(indicators, lag_indicators), CLOSE_MODEL_COLUMNS, "close_diff", h)


def tabular_lag_embedding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-model design rows: 25 previous indicator rows, current inputs and a constant (286 values)."""
    return close_design(indicator_bars(spark, base_dir), 25).select("symbol", "ts", "features", "label")


def scoring_frame(rows: DataFrame, h: int) -> DataFrame:
    """One scoring row per series for the hour after its last row.

    Stand-in next-step inputs: open is the last close level; high, low, volume
    and the indicators repeat the last row.  Features are the last ``h`` rows'
    values oldest first, the next step's inputs, then 1.0.  Only the last ``h``
    rows of each series are gathered (a bounded per-key top-k), never the history.
    """
    inputs = CLOSE_MODEL_COLUMNS[1:]
    w_desc = F.row_number().over(ordered().orderBy(F.col("ts").desc()))
    tail = rows.withColumn("_rk", w_desc).filter(F.col("_rk") <= h)
    gathered = tail.groupBy("symbol").agg(
        F.count("*").alias("_n"),
        F.sort_array(F.collect_list(F.struct("ts", *CLOSE_MODEL_COLUMNS, "close"))).alias("_rows"),
        F.max("ts").alias("_last_ts"))
    gathered = gathered.filter(F.col("_n") == h)
    last = F.element_at("_rows", -1)
    past = F.flatten(F.transform("_rows", lambda r: F.array(*[r[c] for c in CLOSE_MODEL_COLUMNS])))
    nxt = F.array(*[(last["close"] if c == "open" else last[c]) for c in inputs], F.lit(1.0))
    return gathered.select("symbol", F.expr("timestampadd(HOUR, 1, _last_ts)").alias("ts"),
                           F.concat(past, nxt).alias("features"))


def forecast_scoring_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The close model's scoring row for the hour after each symbol's last bar."""
    return scoring_frame(close_model_rows(indicator_bars(spark, base_dir)), 25)


# ----------------------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over the raw tables registered as views.
# The indicators are stated as one recursive CTE that steps every symbol a bar at a time.
# ----------------------------------------------------------------------------------------

def _indicator_cte() -> str:
    tr = "greatest(b.high - b.low, abs(b.high - r.close), abs(b.low - r.close))"
    e12 = "(r.e12 + (b.close - r.e12) * 2.0 / 13)"
    e26 = "(r.e26 + (b.close - r.e26) * 2.0 / 27)"
    return f"""{clean_bars_cte()},
b as (select symbol, ts, open, high, low, close, volume, row_number() over (partition by symbol order by ts) as rn from clean_bars),
r as (
  select symbol, rn, close, close as e12, close as e20, close as e26, 0.0::double as gain, 0.0::double as loss,
         (high - low)::double as tr_sum, 0.0::double as atr, 0.0::double as sig
  from b where rn = 1
  union all
  select b.symbol, b.rn, b.close, {e12}, r.e20 + (b.close - r.e20) * 2.0 / 21, {e26},
         r.gain + (greatest(b.close - r.close, 0) - r.gain) / 14, r.loss + (greatest(r.close - b.close, 0) - r.loss) / 14,
         case when b.rn < 14 then r.tr_sum + {tr} else r.tr_sum end,
         case when b.rn < 14 then 0.0 when b.rn = 14 then (r.tr_sum + {tr}) / 14 else r.atr + ({tr} - r.atr) / 14 end,
         case when b.rn = 26 then {e12} - {e26} when b.rn > 26 then r.sig + (({e12} - {e26}) - r.sig) * 0.2 else 0.0 end
  from r join b on b.symbol = r.symbol and b.rn = r.rn + 1),
ind as (
  select b.symbol, b.ts, b.open, b.high, b.low, b.close, b.volume,
         case when r.rn >= 20 then r.e20 end as ema20,
         case when r.rn >= 14 then (case when r.loss = 0 then 100.0 else 100 - 100 / (1 + r.gain / r.loss) end) end as rsi14,
         r.atr as atr14,
         case when r.rn >= 26 then r.e12 - r.e26 end as macd,
         case when r.rn >= 34 then r.sig end as macd_signal,
         case when r.rn >= 34 then r.e12 - r.e26 - r.sig end as macd_hist
  from b join r on b.symbol = r.symbol and b.rn = r.rn)"""


INDICATORS_SQL = f"with recursive {_indicator_cte()} select * from ind"

CARRY_FORWARD_SQL = f"""with recursive {_indicator_cte()}
select symbol, ts, lag(close) over w as open_carried, {", ".join(f"lag({c}) over w as prev_{c}" for c in INDICATOR_COLUMNS)}
from ind window w as (partition by symbol order by ts)"""

_MODEL_ROWS = f"""{_indicator_cte()},
diffs as (select symbol, ts, close, close - lag(close) over (partition by symbol order by ts) as close_diff,
                 high, low, open, volume, {", ".join(INDICATOR_COLUMNS)} from ind),
kept as (select * from diffs where {" and ".join(f"{c} is not null" for c in CLOSE_MODEL_COLUMNS)})"""


def _lagged(k: int, col: str) -> str:
    return col if k == 0 else f"lag({col}, {k}) over w"


TABULAR_EMBEDDING_SQL = f"""with recursive {_MODEL_ROWS},
e as (select symbol, ts, close_diff as label,
             list_value({", ".join(_lagged(k, c) for k in range(25, 0, -1) for c in CLOSE_MODEL_COLUMNS)},
                        {", ".join(CLOSE_MODEL_COLUMNS[1:])}, 1.0) as features,
             row_number() over w as rn
      from kept window w as (partition by symbol order by ts))
select symbol, ts, features, label from e where rn > 25"""

_NEXT_INPUTS = ", ".join("close" if c == "open" else c for c in CLOSE_MODEL_COLUMNS[1:])

SCORING_FRAME_SQL = f"""with recursive {_MODEL_ROWS},
e as (select symbol, ts,
             list_value({", ".join(_lagged(k, c) for k in range(24, -1, -1) for c in CLOSE_MODEL_COLUMNS)},
                        {_NEXT_INPUTS}, 1.0) as features,
             row_number() over (partition by symbol order by ts desc) as back,
             count(*) over (partition by symbol) as n
      from kept window w as (partition by symbol order by ts))
select symbol, ts + INTERVAL 1 HOUR as ts, features from e where back = 1 and n >= 25"""
