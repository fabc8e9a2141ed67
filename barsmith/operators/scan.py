"""Blocked linear scans: first-order recurrences over series too long for one task.

A recurrence z_r = c * z_{r-1} + u_r (z_0 = 0) over one series' rows is split
into time blocks.  Each block is scanned from a zero state in parallel
(``applyInPandas`` per symbol and block, bounded by the block length).  The
blocks' end values are then chained per symbol on a table with one row per
block, and every row is corrected with z_r = c^p * C_b + L_r, where p is its
position in block b, C_b the state entering the block and L_r its zero-state
value -- a native column expression.

:func:`blocked_indicators` expresses EMA, RSI, ATR and MACD this way and
gives the same columns as :func:`barsmith.operators.indicators.add_indicators`
without ever placing a whole series in one task:

* EMA(a) seeded with x_1: e_r = z_r + c^r x_1 with u_r = a x_r.
* RSI: gain and loss EMAs with zero seeds (both 0 on row 1).
* ATR: u_r = TR_r/14 from row 15 on, plus the seed (13/14)^(r-14) * mean(TR_1..14).
* MACD signal: a second scan over u_26 = macd_26, u_r = 0.2 macd_r after it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from barsmith.operators.grids import epoch_seconds
from barsmith.operators.indicators import INDICATOR_COLUMNS

BLOCK_HOURS = 24 * 30


def _zero_state(u: np.ndarray, c: float) -> np.ndarray:
    """z_r = c z_{r-1} + u_r from z_0 = 0 (compiled exponential smoothing)."""
    a = 1.0 - c
    x = np.concatenate([[0.0], u / a])
    return pd.Series(x).ewm(alpha=a, adjust=False).mean().to_numpy()[1:]


def linear_scan(rows: DataFrame, inputs: dict[str, tuple[str, float]], keys=("symbol",), ts: str = "ts",
                block: str = "_block") -> DataFrame:
    """Add z columns for recurrences ``{out: (u_column, c)}`` over each series in ``ts`` order.

    ``rows`` must carry the ``block`` number (non-decreasing in ts within a
    series).  Adds ``_pos`` (1-based position within the block).
    """
    key_list, outs = list(keys), list(inputs)
    local_names = [f"_local_{o}" for o in outs]

    def local(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts, kind="stable").reset_index(drop=True)
        pdf["_pos"] = np.arange(1, len(pdf) + 1, dtype=np.int64)
        for o, name in zip(outs, local_names):
            u_col, c = inputs[o]
            pdf[name] = _zero_state(pdf[u_col].to_numpy(dtype=float), c)
        return pdf

    schema = StructType(list(rows.schema.fields) + [StructField("_pos", LongType())]
                        + [StructField(n, DoubleType()) for n in local_names])
    scanned = rows.groupBy(*key_list, block).applyInPandas(local, schema)

    ends = scanned.groupBy(*key_list, block).agg(
        F.max("_pos").alias("_len"), *[F.max_by(n, "_pos").alias(f"_end_{o}") for o, n in zip(outs, local_names)])

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(block, kind="stable").reset_index(drop=True)
        lengths = pdf["_len"].to_numpy(dtype=float)
        for o in outs:
            c = inputs[o][1]
            end = pdf[f"_end_{o}"].to_numpy(dtype=float)
            carry = np.zeros(len(pdf))
            for i in range(1, len(pdf)):
                carry[i] = c ** lengths[i - 1] * carry[i - 1] + end[i - 1]
            pdf[f"_in_{o}"] = carry
        return pdf[key_list + [block] + [f"_in_{o}" for o in outs]]

    in_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in key_list + [block])
    carries = ends.groupBy(*key_list).applyInPandas(chain, in_schema + ", " + ", ".join(f"_in_{o} double" for o in outs))
    joined = scanned.join(carries, [*key_list, block])
    for o, name in zip(outs, local_names):
        c = inputs[o][1]
        joined = joined.withColumn(o, F.pow(F.lit(c), F.col("_pos")) * F.col(f"_in_{o}") + F.col(name))
    return joined.drop(*local_names, *[f"_in_{o}" for o in outs])


def _pow(c: float, exponent: Column) -> Column:
    return F.pow(F.lit(c), exponent.cast("double"))


def blocked_indicators(bars: DataFrame, block_hours: int = BLOCK_HOURS, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """The six indicators of ``add_indicators`` computed by blocked scans (same columns).

    Row numbers come from per-block counts; the previous close across a block
    edge comes from the block table.  Only a block (``block_hours`` of bars)
    or a series' list of blocks is ever held by one task.
    """
    key_list = list(keys)
    base_cols = bars.columns
    blk = F.floor(epoch_seconds(ts) / F.lit(block_hours * 3600.0)).cast("long")
    rows = bars.withColumn("_block", blk)
    bw = Window.partitionBy(*key_list).orderBy("_block")
    blocks = (rows.groupBy(*key_list, "_block").agg(F.count("*").alias("_count"), F.max_by("close", ts).alias("_last"))
              .withColumn("_offset", F.coalesce(F.sum("_count").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_edge_close", F.lag("_last").over(bw))
              .select(*key_list, "_block", "_offset", "_edge_close"))
    inner = Window.partitionBy(*key_list, "_block").orderBy(ts)
    rows = (rows.join(blocks, [*key_list, "_block"])
            .withColumn("_rn", F.col("_offset") + F.row_number().over(inner))
            .withColumn("_prev", F.coalesce(F.lag("close").over(inner), F.col("_edge_close"))))
    change = F.col("close") - F.col("_prev")
    tr = F.when(F.col("_rn") == 1, F.col("high") - F.col("low")).otherwise(
        F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - F.col("_prev")), F.abs(F.col("low") - F.col("_prev"))))
    rows = (rows.withColumn("_tr", tr)
            .withColumn("_u12", F.col("close") * (2.0 / 13)).withColumn("_u20", F.col("close") * (2.0 / 21))
            .withColumn("_u26", F.col("close") * (2.0 / 27))
            .withColumn("_ug", F.when(F.col("_rn") > 1, F.greatest(change, F.lit(0.0)) / 14.0).otherwise(0.0))
            .withColumn("_ul", F.when(F.col("_rn") > 1, F.greatest(-change, F.lit(0.0)) / 14.0).otherwise(0.0))
            .withColumn("_ua", F.when(F.col("_rn") >= 15, F.col("_tr") / 14.0).otherwise(0.0)))
    seeds = rows.filter(F.col("_rn") <= 14).groupBy(*key_list).agg(
        F.min_by("close", "_rn").alias("_x1"), F.avg("_tr").alias("_atr_seed"), F.count("*").alias("_seed_n"))
    scanned = linear_scan(rows, {"_z12": ("_u12", 11.0 / 13), "_z20": ("_u20", 19.0 / 21), "_z26": ("_u26", 25.0 / 27),
                                 "_zg": ("_ug", 13.0 / 14), "_zl": ("_ul", 13.0 / 14), "_za": ("_ua", 13.0 / 14)},
                          keys, ts).drop("_pos")
    s = scanned.join(seeds, key_list)
    rn = F.col("_rn")
    ema = {w: F.col(f"_z{w}") + _pow((w - 1.0) / (w + 1.0), rn) * F.col("_x1") for w in (12, 20, 26)}
    rsi = F.when(F.col("_zl") == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_zg") / F.col("_zl")))
    atr = F.when(rn < 14, F.lit(0.0)).otherwise(F.col("_za") + _pow(13.0 / 14, rn - 14) * F.col("_atr_seed"))
    s = (s.withColumn("ema20", F.when(rn >= 20, ema[20])).withColumn("rsi14", F.when(rn >= 14, rsi))
         .withColumn("atr14", F.when(F.col("_seed_n") == 14, atr).otherwise(F.lit(0.0)))
         .withColumn("_macd_all", ema[12] - ema[26])
         .withColumn("macd", F.when(rn >= 26, F.col("_macd_all")))
         .withColumn("_us", F.when(rn == 26, F.col("_macd_all")).when(rn > 26, F.col("_macd_all") * 0.2).otherwise(0.0)))
    signal = linear_scan(s, {"_zs": ("_us", 0.8)}, keys, ts)
    out = (signal.withColumn("macd_signal", F.when(rn >= 34, F.col("_zs")))
           .withColumn("macd_hist", F.col("macd") - F.col("macd_signal")))
    return out.select(*base_cols, *INDICATOR_COLUMNS)
