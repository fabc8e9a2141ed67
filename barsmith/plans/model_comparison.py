"""Comparisons of forecast models: user-defined ones called from SQL, and one pooled model for all instruments."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators.joins import spread_groups
from barsmith.operators.linear import fit_least_squares, predict_linear
from barsmith.operators.sql_models import MODELS, register_models
from barsmith.operators.windows import ordered, past_rows
from barsmith.plans.bars import score_forecast
from barsmith.plans.common import indicator_bars
from barsmith.plans.indicators import CLOSE_MODEL_COLUMNS, close_model_rows
from barsmith.plans.monthly import SERIES, month_end_grid
from barsmith.session import cut_lineage, output_path

TEST_MONTHS_FROM = "2022-01-01"
TEST_HOURS_FROM = "2024-07-01"
PAST_ROWS = 3
TIE = 1e-9


def compare_models(series: DataFrame, test_from: str = TEST_MONTHS_FROM) -> DataFrame:
    """Score every registered model on each monthly series; ``is_best`` marks the lowest mean absolute error.

    ``series`` has symbol, currency, month_end and value.  Models see only the months before ``test_from``.
    """
    spark = series.sparkSession
    register_models(spark)
    known = series.filter("value IS NOT NULL")
    asked = known.withColumn("value", F.when(F.col("month_end") < F.lit(test_from).cast("date"), F.col("value")))
    calls = [spark.sql(f"SELECT *, '{name}' AS model FROM {name}(TABLE({{asked}}) PARTITION BY (symbol, currency))", asked=asked) for name in MODELS]
    forecasts = reduce(DataFrame.unionByName, calls).join(known, [*SERIES, "month_end"])
    scores = score_forecast(forecasts, "value", "forecast", (*SERIES, "model"))
    whole = Window.partitionBy(*SERIES)                    # one row a model
    near = F.when(F.col("mae") <= F.min("mae").over(whole) * (1 + TIE), F.col("model"))
    return (scores.withColumn("near", near).withColumn("is_best", F.col("model") == F.min("near").over(whole))
            .select(*SERIES, "model", F.col("n").alias("n_test"), "mae", "mape", "is_best"))


def user_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the models that analysts call from SQL suits each monthly price series best."""
    return compare_models(month_end_grid(spark, base_dir))


def past_design(rows: DataFrame, is_test: Column | None = None) -> DataFrame:
    """``symbol, ts, is_test, past, label``: the close difference and the values of the three rows before it.

    Training and test rows (default: those from TEST_HOURS_FROM on) are embedded apart, so no case has rows of both.
    """
    side = rows.withColumn("is_test", F.col("ts") >= F.lit(TEST_HOURS_FROM).cast("timestamp_ntz") if is_test is None else is_test)
    w = ordered(("symbol", "is_test"))
    return (side.select("symbol", "ts", "is_test", past_rows(F.array(*[F.col(c).cast("double") for c in CLOSE_MODEL_COLUMNS]), PAST_ROWS, w).alias("past"),
                        F.col("close_diff").alias("label"), F.row_number().over(w).alias("_row")).filter(F.col("_row") > PAST_ROWS).drop("_row"))


def pooled_pipeline(max_trees: int = 40, seed: int = 7) -> Pipeline:
    """One close model for instruments of any price level: data preparation, boosted trees, and back to price units.

    Prices are taken relative to the newest moving average and in units of the
    newest true range, so that instruments can learn from each other.  All
    stages run in the JVM and are saved as one unit.  Trees are added until
    rows with ``is_stop`` set are no longer forecast better.
    """
    width = len(CLOSE_MODEL_COLUMNS)
    newest = lambda column: f"past[{(PAST_ROWS - 1) * width + CLOSE_MODEL_COLUMNS.index(column)}]"
    columns = []
    for i in range(PAST_ROWS * width):
        name, value = CLOSE_MODEL_COLUMNS[i % width], f"past[{i}]"
        if name in ("high", "low", "open", "ema20"):
            value = f"({value} - {newest('ema20')}) / unit"
        elif name == "volume":
            value = f"{value} / (1 + {newest('volume')})"
        elif name != "rsi14":
            value = f"{value} / unit"
        columns.append(f"{value} AS x{i}")
    unit = f"SELECT *, IF({newest('atr14')} > 0, {newest('atr14')}, 1) AS unit FROM __THIS__"
    return Pipeline(stages=[
        SQLTransformer(statement=unit), SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__"),
        VectorAssembler(inputCols=[f"x{i}" for i in range(PAST_ROWS * width)], outputCol="inputs"),
        GBTRegressor(featuresCol="inputs", labelCol="moves", predictionCol="moved", validationIndicatorCol="is_stop",
                     maxIter=max_trees, maxDepth=3, stepSize=0.1, seed=seed),
        SQLTransformer(statement="SELECT symbol, ts, label, moved * unit AS forecast FROM __THIS__")])


def train_pooled(train: DataFrame, path: str) -> None:
    """Fit one model on the cases of all symbols and save it at ``path``; the last fifth of each symbol's cases stops the training."""
    place = F.row_number().over(ordered()) > 0.8 * F.count("*").over(Window.partitionBy("symbol"))
    atr = F.get("past", F.lit((PAST_ROWS - 1) * len(CLOSE_MODEL_COLUMNS) + CLOSE_MODEL_COLUMNS.index("atr14")))
    cases = train.withColumn("is_stop", place).withColumn("moves", F.col("label") / F.when(atr > 0, atr).otherwise(1.0))
    pooled_pipeline().fit(cut_lineage(cases)).write().save(path)


def pooled_cases(rows: DataFrame) -> DataFrame:
    """The cases of :func:`past_design`, stored in parts of a few symbols each.

    A case is some ten times as wide as the row it ends on, so parts that are
    right for the rows would be far too large for the tasks that read the cases.
    """
    return cut_lineage(past_design(spread_groups(rows, "symbol")))


def compare_pooled(rows: DataFrame, path: str) -> DataFrame:
    """Test scores per symbol of the pooled model, saved at ``path`` and read back, and of one least-squares fit per symbol."""
    cases = pooled_cases(rows)
    train, test = cases.filter("NOT is_test"), cases.filter("is_test")
    train_pooled(train, path)
    pooled = score_forecast(PipelineModel.load(path).transform(test), "label", "forecast", ("symbol",), F.avg(F.abs("label")).alias("naive_mae"))
    with_constant = lambda df: df.withColumn("features", F.concat("past", F.array(F.lit(1.0))))
    counts = train.groupBy("symbol").agg(F.count("*").alias("n_train"))
    enough = with_constant(train).join(counts.filter(F.col("n_train") > PAST_ROWS * len(CLOSE_MODEL_COLUMNS)), "symbol")
    linear = score_forecast(predict_linear(with_constant(test), fit_least_squares(enough)), "label", "prediction")
    return (pooled.select("symbol", F.col("n").alias("n_test"), F.col("mse").alias("pooled_mse"), F.col("mae").alias("pooled_mae"), "naive_mae")
            .join(linear.select("symbol", F.col("mse").alias("linear_mse"), F.col("mae").alias("linear_mae")), "symbol", "left").join(counts, "symbol", "left")
            .select("symbol", F.coalesce("n_train", F.lit(0).cast("long")).alias("n_train"), "n_test", "pooled_mse", "pooled_mae",
                    "linear_mse", "linear_mae", "naive_mae"))


def pooled_close_forecaster(spark: SparkSession, base_dir: str) -> DataFrame:
    """One close model for all instruments, young ones included, compared with a separate linear model for each."""
    path = os.path.join(output_path(spark, "pooled-close-model", base_dir), uuid.uuid4().hex)
    return compare_pooled(close_model_rows(indicator_bars(spark, base_dir)), path)
