"""Which inputs a symbol's close forecast rests on."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators.linear import merge_factors, triangular_factors
from barsmith.operators.windows import ordered
from barsmith.plans.common import indicator_bars
from barsmith.plans.indicators import CLOSE_MODEL_COLUMNS, INDICATOR_TABLE, close_model_rows
from barsmith.plans.model_comparison import PAST_ROWS, past_design
from barsmith.session import output_path

DRIVERS = {"close": ["close_diff"], **{c: [c] for c in ("open", "high", "low", "volume", "ema20", "rsi14", "atr14")},
           "macd": ["macd", "macd_signal", "macd_hist"]}
INPUTS = PAST_ROWS * len(CLOSE_MODEL_COLUMNS) + 1          # the constant comes last


def write_bucketed(indicators: DataFrame, name: str, path: str) -> DataFrame:
    """Save the indicator table ``name`` at ``path`` in buckets by symbol, each sorted by time.

    Jobs per symbol then read it without a shuffle.  There is a bucket for each shuffle partition.
    """
    spark = indicators.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (indicators.select(*INDICATOR_TABLE).repartition(buckets, "symbol").write.bucketBy(buckets, "symbol").sortBy("symbol", "ts")
     .option("path", path).saveAsTable(name))
    return spark.table(name)


def driver_scores(table: DataFrame) -> DataFrame:
    """Test errors of linear forecasts with all inputs, without each driver, with it alone, and with none.

    The first 80 % of a symbol's rows train.  Its cases are read once: a small
    triangular factor of the training cases gives every fit, and one of the
    test cases gives every error.
    """
    late = F.row_number().over(ordered()) > F.floor(0.8 * F.count("*").over(Window.partitionBy("symbol")))
    design = past_design(close_model_rows(table), late).withColumn("features", F.concat("past", F.array(F.lit(1.0))))
    month = 12 * F.year("ts") + F.month("ts")
    factors = merge_factors(triangular_factors(design, ["symbol", "is_test"], month), ["symbol", "is_test"], INPUTS + 1)

    def score(sides: pd.DataFrame) -> pd.DataFrame:
        by_side = {bool(r.is_test): (np.reshape(r.factor, (-1, INPUTS + 1)), int(r.n_rows)) for r in sides.itertuples()}
        columns = ["symbol", "driver", "n_test", "mse_all", "mse_without", "mse_only", "mse_none"]
        if len(by_side) < 2 or by_side[False][1] < INPUTS:
            return pd.DataFrame(columns=columns)
        (train, n_train), (test, n_test) = by_side[False], by_side[True]

        def error(used: np.ndarray) -> float:
            at = np.append(np.flatnonzero(used), INPUTS - 1)
            fit = np.linalg.lstsq(train[:, at], train[:, -1], rcond=np.finfo(float).eps * max(n_train, len(at)))[0]
            return float(((test[:, at] @ fit - test[:, -1]) ** 2).sum()) / n_test
        rows = []
        for driver, names in DRIVERS.items():
            own = np.tile(np.isin(CLOSE_MODEL_COLUMNS, names), PAST_ROWS)
            rows.append((sides["symbol"].iloc[0], driver, n_test, error(own | True), error(~own), error(own), error(own & False)))
        return pd.DataFrame(rows, columns=columns)

    return factors.groupBy("symbol").applyInPandas(
        score, "symbol string, driver string, n_test long, mse_all double, mse_without double, mse_only double, mse_none double")


def forecast_driver_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each symbol's close forecast does without each of its inputs, and with that one alone."""
    run = uuid.uuid4().hex
    return driver_scores(write_bucketed(indicator_bars(spark, base_dir), f"indicators_{run}", f"{output_path(spark, 'bucketed-indicators', base_dir)}/{run}"))
