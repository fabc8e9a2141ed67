"""The per-symbol forecaster: fit, save, load and roll forward models of high, low, volume and close.

High and low follow ARIMA(1,1,1), volume and the close difference boosted trees.
The close model is stepped hour by hour, fed by the forecasts of the other three.
A fitted forecaster is a handful of small tables, so rollouts, the saved store and
request serving all run the same code on them.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.boosting import BoostedTrees
from barsmith.operators.forecasting import CLOSE_ROW, close_rollout, split_embed_fit, trainable, volume_rollout
from barsmith.operators.grids import horizon_steps, interpolate_time, start_of_hour
from barsmith.operators.indicators import INDICATOR_COLUMNS, IndicatorState, add_indicators, indicator_frame
from barsmith.operators.joins import fresh_columns, spread_groups
from barsmith.operators.plugin import LastValueModel, SeriesModel
from barsmith.operators.requests import request_horizons, validate_requests
from barsmith.plans.arima import fit_grids, forecast_grids, target_grids
from barsmith.plans.common import OHLCV, clean_bars
from barsmith.plans.forecasting import BOOST, HORIZON, close_rows, last_bars, volume_rows, write_rejections
from barsmith.plans.indicators import write_indicators
from barsmith.plans.volume import (SCALED_VOLUME_FEATURES, VOLUME_FEATURE_NAMES, calendar_inputs, calendar_ranges,
                                   iqr_fences, scale_with_ranges, volume_features)
from barsmith.session import cut_lineage, output_path, read_table
from barsmith.sources.csv_files import clean_vendor_files
from barsmith.sources.vendor_bars import write_ordered

TARGETS = ["high", "low", "volume", "close"]
LAG = 25
TREES = ["base_score", "learning_rate", "depth", "tree_features", "tree_thresholds", "tree_leaves", "best_round"]
TREES_SCHEMA = ("symbol string, model string, n_train bigint, validation_mse double, base_score double, "
                "learning_rate double, depth int, tree_features array<array<bigint>>, "
                "tree_thresholds array<array<double>>, tree_leaves array<array<double>>, best_round int")


# ----------------------------------------------------------------------------------------
# Fitting
# ----------------------------------------------------------------------------------------

def volume_prep(bars: DataFrame) -> DataFrame:
    """Outlier fences and calendar scaling ranges per symbol, kept with the volume model."""
    fences = iqr_fences(bars.select("symbol", "ts", "volume"), "volume").groupBy("symbol").agg(
        *[F.first(c).alias(c) for c in ("lower_fence", "upper_fence")])
    return fences.join(calendar_ranges(calendar_inputs(bars)), "symbol")


def _ranges(prep: DataFrame) -> DataFrame:
    return prep.select("symbol", *[f"{p}_{c}" for c in SCALED_VOLUME_FEATURES for p in ("min", "max")])


def volume_history(bars: DataFrame, prep: DataFrame) -> DataFrame:
    """Clean volume and calendar inputs of every bar, by the fences and ranges in ``prep``."""
    fenced = bars.select("symbol", "ts", "volume").join(prep.select("symbol", "lower_fence", "upper_fence"), "symbol", "left")
    outlier = (F.col("volume") < F.col("lower_fence")) | (F.col("volume") > F.col("upper_fence"))
    masked = fenced.withColumn("_kept", F.when(~F.coalesce(outlier, F.lit(False)), F.col("volume")))
    return volume_features(interpolate_time(masked, "_kept", "clean_volume"), _ranges(prep))


def _trees(symbol: str, name: str, values: np.ndarray) -> pd.DataFrame:
    """One row with the fitted model, or none where the training side has no embedded row."""
    rows = []
    if trainable(values, LAG):
        model, cut, X_stop, y_stop = split_embed_fit(values, LAG, **BOOST)
        score = float(np.mean((model.predict(X_stop) - y_stop) ** 2)) if len(y_stop) else None
        rows = [{"symbol": symbol, "model": name, "n_train": cut, "validation_mse": score, **model.to_record()}]
    return pd.DataFrame(rows, columns=["symbol", "model", "n_train", "validation_mse", *TREES])


def _fit_volume(pdf: pd.DataFrame) -> pd.DataFrame:
    return _trees(pdf["symbol"].iloc[0], "volume", volume_rows(pdf)[0])


def _fit_close(pdf: pd.DataFrame) -> pd.DataFrame:
    return _trees(pdf["symbol"].iloc[0], "close", close_rows(pdf, lag_indicators=True)[CLOSE_ROW].to_numpy(dtype=float))


def fit_models(bars: DataFrame, targets=TARGETS) -> dict[str, DataFrame]:
    """Model tables of the given targets: ``arima``, ``volume``, ``volume_prep`` and ``close``.

    A symbol too short for a model has no row for it.
    """
    models = {}
    prices = [t for t in targets if t in ("high", "low")]
    if prices:
        fits = fit_grids(target_grids(bars, prices)).filter(F.col("phi").isNotNull())
        models["arima"] = fits.select("symbol", "target", "n_obs", "phi", "theta", "sigma2")
    if "volume" in targets:
        models["volume_prep"] = volume_prep(bars)
        history = spread_groups(volume_history(bars, models["volume_prep"]), "symbol")
        models["volume"] = history.groupBy("symbol").applyInPandas(_fit_volume, TREES_SCHEMA)
    if "close" in targets:
        models["close"] = spread_groups(bars, "symbol").groupBy("symbol").applyInPandas(_fit_close, TREES_SCHEMA)
    return models


# ----------------------------------------------------------------------------------------
# Forecasting.  ``steps`` lists the hours wanted: symbol, step (from 0), ts.
# ----------------------------------------------------------------------------------------

def price_forecasts(bars: DataFrame, arima: DataFrame, steps: DataFrame, targets: list[str]) -> DataFrame:
    """ARIMA forecasts of ``targets`` for the hour in which each step lies (the last bar may be off the hour)."""
    until = steps.groupBy("symbol").agg(F.max(start_of_hour("ts")).alias("until"))
    hourly = forecast_grids(target_grids(bars, targets), arima, until).groupBy("symbol", F.col("ts").alias("_hour")).agg(
        *[F.max(F.when(F.col("target") == t, F.col("forecast"))).alias(t) for t in targets])
    return (steps.withColumn("_hour", start_of_hour("ts")).join(hourly, ["symbol", "_hour"], "left")
            .select("symbol", "step", *targets))


def _roll_volume(history: pd.DataFrame, plan: pd.DataFrame) -> pd.DataFrame:
    if len(plan) == 0:
        return pd.DataFrame(columns=["symbol", "step", "forecast"])
    plan = plan.iloc[0]
    future = np.vstack(plan["future"])
    values = volume_rows(history)[0] if len(history) else []
    if plan["model"] is None or len(values) < LAG:
        forecast = np.full(len(future), np.nan)
    else:
        forecast = volume_rollout(BoostedTrees.from_record(plan["model"]), values, future, LAG)
    return pd.DataFrame({"symbol": plan["symbol"], "step": np.arange(len(future), dtype="int32"), "forecast": forecast})


def _in_order(column: str, name: str):
    """The column's values by step; a symbol's steps are bounded by the longest horizon allowed."""
    return F.transform(F.sort_array(F.collect_list(F.struct("step", column))), lambda r: r[column]).alias(name)


def volume_forecasts(bars: DataFrame, volume: DataFrame, prep: DataFrame, steps: DataFrame) -> DataFrame:
    """Boosted volume forecasts, each prediction feeding the lags of the next step."""
    scaled = scale_with_ranges(calendar_inputs(steps.select("symbol", "step", "ts")), _ranges(prep), SCALED_VOLUME_FEATURES)
    inputs = scaled.select("symbol", "step", F.array(*[F.col(c).cast("double") for c in VOLUME_FEATURE_NAMES]).alias("inputs"))
    plan = (inputs.groupBy("symbol").agg(_in_order("inputs", "future"))
            .join(volume.select("symbol", F.struct(*TREES).alias("model")), "symbol", "left"))
    return (spread_groups(volume_history(bars, prep), "symbol").groupBy("symbol")
            .cogroup(spread_groups(fresh_columns(plan), "symbol").groupBy("symbol"))
            .applyInPandas(_roll_volume, "symbol string, step int, forecast double"))


def _roll_close(bars: pd.DataFrame, plan: pd.DataFrame) -> pd.DataFrame:
    if len(plan) == 0 or len(bars) == 0:
        return pd.DataFrame(columns=["symbol", "step", "forecast"])
    plan = plan.iloc[0]
    high, low, volume = (np.asarray(plan[c], dtype=float) for c in ("high", "low", "volume"))
    known = indicator_frame(bars)
    values = close_rows(bars, lag_indicators=True)[CLOSE_ROW].to_numpy(dtype=float)
    if plan["model"] is None or len(values) < LAG:
        forecast = np.full(len(high), np.nan)
    else:
        state = IndicatorState.from_history(known["close"], known["high"], known["low"])
        forecast = close_rollout(BoostedTrees.from_record(plan["model"]), values, known["close"].iloc[-1], state,
                                 known[INDICATOR_COLUMNS].iloc[-1].to_dict(), high, low, volume, LAG)
    return pd.DataFrame({"symbol": plan["symbol"], "step": np.arange(len(high), dtype="int32"), "forecast": forecast})


def close_forecasts(bars: DataFrame, close: DataFrame, inputs: DataFrame) -> DataFrame:
    """Close levels from the boosted difference model; ``inputs`` has ``symbol, step, high, low, volume``."""
    plan = (inputs.groupBy("symbol").agg(*[_in_order(c, c) for c in ("high", "low", "volume")])
            .join(close.select("symbol", F.struct(*TREES).alias("model")), "symbol", "left"))
    return (spread_groups(bars, "symbol").groupBy("symbol")
            .cogroup(spread_groups(fresh_columns(plan), "symbol").groupBy("symbol"))
            .applyInPandas(_roll_close, "symbol string, step int, forecast double"))


def forecast_steps(bars: DataFrame, models: dict[str, DataFrame], steps: DataFrame,
                   plugins: dict[str, SeriesModel] | None = None) -> DataFrame:
    """``symbol, step, ts, forecast`` and the inputs ``high, low, volume`` of the close model.

    ``plugins`` replace the built-in model of a target.  The forecasts of a
    plugged-in close model are passed on unchanged, without inputs.
    """
    plugins = plugins or {}
    if "close" in plugins:
        return plugins["close"].predict(steps).select("symbol", "step", "ts", "forecast")
    parts = [model.predict(steps).select("symbol", "step", F.col("forecast").alias(target)) for target, model in plugins.items()]
    prices = [t for t in ("high", "low") if t not in plugins]
    if prices:
        parts.append(price_forecasts(bars, models["arima"], steps, prices))
    if "volume" not in plugins:
        parts.append(volume_forecasts(bars, models["volume"], models["volume_prep"], steps).withColumnRenamed("forecast", "volume"))
    inputs = steps
    for part in parts:
        inputs = inputs.join(part, ["symbol", "step"], "left")
    inputs = cut_lineage(inputs)
    return inputs.join(close_forecasts(bars, models["close"], inputs), ["symbol", "step"], "left")


def next_hours(bars: DataFrame, count: int = HORIZON) -> DataFrame:
    """``count`` hourly steps after each symbol's last bar."""
    return horizon_steps(bars.groupBy("symbol").agg(F.max("ts").alias("last_ts")), count).select("symbol", "step", "ts")


def volume_forecast_rollout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted volume model rolled forward 25 hours, each prediction feeding the next step's lags."""
    bars = cut_lineage(clean_bars(spark, base_dir).select(*OHLCV))
    models, steps = fit_models(bars, ["volume"]), next_hours(bars)
    forecasts = volume_forecasts(bars, models["volume"], models["volume_prep"], steps)
    return steps.join(forecasts.withColumnRenamed("forecast", "volume_forecast"), ["symbol", "step"], "left").select(
        "symbol", "step", "ts", "volume_forecast")


def close_forecast_rollout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close levels for the 25 hours after each symbol's last bar from the boosted difference
    model, fed by ARIMA high/low and boosted volume forecasts and indicators updated from
    forecast levels."""
    bars = cut_lineage(clean_bars(spark, base_dir).select(*OHLCV))
    out = forecast_steps(bars, fit_models(bars), next_hours(bars))
    return out.select("symbol", "step", "ts", F.col("forecast").alias("close_forecast"))


# ----------------------------------------------------------------------------------------
# Saving and loading
# ----------------------------------------------------------------------------------------

def _published(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """Number and folder name of the store's newest complete version."""
    try:
        versions = spark.read.parquet(os.path.join(store, "published"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = versions.orderBy(F.desc("number")).first()
    return (row["number"], row["version"]) if row else None


class Forecaster:
    """Every symbol's models, fitted on bar history, saved as one unit and loaded again.

    ``Forecaster.train(bars, store)`` writes all models into a new version
    folder and then publishes it with one appended row, so a stopped run never
    leaves old and new models mixed.  ``Forecaster(spark, store)`` loads the
    newest published version; forecasting never fits anything.

    ``plugins`` maps targets (high, low, volume, close) to user-defined models:
    instances for training, their classes for loading.
    """

    def __init__(self, spark: SparkSession, store: str, plugins: dict[str, type[SeriesModel]] | None = None):
        newest = _published(spark, store)
        if newest is None:
            raise FileNotFoundError(f"no model store at {store}")
        self.folder = os.path.join(store, newest[1])
        self.spark = spark
        self.plugins = {t: kind.load(spark, os.path.join(self.folder, f"plugin_{t}")) for t, kind in (plugins or {}).items()}
        self.models = {name: spark.read.parquet(os.path.join(self.folder, name)) for name in self._tables(self.plugins)}

    @staticmethod
    def _targets(plugins) -> list[str]:
        return [] if "close" in plugins else [t for t in TARGETS if t not in plugins]

    @classmethod
    def _tables(cls, plugins) -> list[str]:
        targets = cls._targets(plugins)
        return ((["arima"] if {"high", "low"} & set(targets) else [])
                + (["volume", "volume_prep"] if "volume" in targets else []) + (["close"] if "close" in targets else []))

    @classmethod
    def train(cls, bars: DataFrame, store: str, plugins: dict[str, SeriesModel] | None = None) -> "Forecaster":
        spark, plugins = bars.sparkSession, plugins or {}
        bars = cut_lineage(bars.select(*OHLCV))
        version = uuid.uuid4().hex
        for name, table in fit_models(bars, cls._targets(plugins)).items():
            table.write.parquet(os.path.join(store, version, name))
        for target, model in plugins.items():
            model.fit(bars).save(os.path.join(store, version, f"plugin_{target}"))
        newest = _published(spark, store)
        number = 1 + (newest[0] if newest else 0)
        (spark.range(1).select(F.lit(number).alias("number"), F.lit(version).alias("version"))
         .coalesce(1).write.mode("append").parquet(os.path.join(store, "published")))
        return cls(spark, store, {t: type(m) for t, m in plugins.items()})

    def summary(self) -> DataFrame:
        """``symbol, model, n_train, validation_mse`` of the built-in models.

        The error of a high or low model is its estimated one-step variance,
        that of a boosted model is measured on its stopping rows.
        """
        parts = [self.models[n].select("symbol", "model", "n_train", "validation_mse") for n in ("volume", "close") if n in self.models]
        if "arima" in self.models:
            parts.append(self.models["arima"].select("symbol", F.col("target").alias("model"), F.col("n_obs").alias("n_train"),
                                                     F.col("sigma2").alias("validation_mse")))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def forecast(self, bars: DataFrame, steps: DataFrame) -> DataFrame:
        """Forecast close at ``steps`` (symbol, step, ts), continuing from the newest of ``bars``."""
        return forecast_steps(bars.select(*OHLCV), self.models, steps, self.plugins)

    def create_forecast(self, bars: DataFrame, value: int, unit: str = "h", symbols: list[str] | None = None) -> DataFrame:
        """Close forecasts ``symbol, step, ts, forecast`` for ``value`` hours or days after each last bar."""
        hours = value * {"h": 1, "d": 24}[unit]
        bars = cut_lineage(bars.select(*OHLCV) if symbols is None else bars.select(*OHLCV).filter(F.col("symbol").isin(symbols)))
        return self.forecast(bars, next_hours(bars, hours + 1)).select("symbol", "step", "ts", "forecast")

    def answer(self, bars: DataFrame, validated: DataFrame) -> DataFrame:
        """Forecast close at every step of each valid request.

        Each symbol is rolled forward once, over its longest requested horizon,
        and every request reads its steps from that path, so equal requests get
        equal numbers.
        """
        horizons = request_horizons(validated)
        path = self.forecast(bars, horizons.select("symbol", "step", "ts").distinct())
        return horizons.join(path.select("symbol", "step", "forecast"), ["symbol", "step"], "left").select(
            "request_id", "symbol", "step", "ts", "forecast")


def store_path(spark: SparkSession, base_dir: str) -> str:
    return output_path(spark, "forecaster", base_dir)


def forecast_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train ARIMA high/low, boosted volume and boosted close models per symbol and save the store."""
    return Forecaster.train(clean_bars(spark, base_dir), store_path(spark, base_dir)).summary()


def forecast_request_serving(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer each valid request with close forecasts from the store that ``forecast_model_training`` saved.

    Nothing is fitted here: without a saved store this raises FileNotFoundError.
    Rejected requests are written with their reason.
    """
    forecaster = Forecaster(spark, store_path(spark, base_dir))
    bars = cut_lineage(clean_bars(spark, base_dir).select(*OHLCV))
    validated = validate_requests(read_table(spark, base_dir, "forecast_requests"), last_bars(bars))
    write_rejections(spark, base_dir, validated)
    return forecaster.answer(bars, validated)


def forecaster_with_custom_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close forecasts with last-value models plugged in: once for high, low and volume, once for close itself."""
    bars = cut_lineage(clean_bars(spark, base_dir).select(*OHLCV))
    steps = next_hours(bars)
    store = output_path(spark, "custom_forecasters", base_dir)
    helpers = Forecaster.train(bars, os.path.join(store, "inputs"), {t: LastValueModel(t) for t in ("high", "low", "volume")})
    main = Forecaster.train(bars, os.path.join(store, "main"), {"close": LastValueModel("close")})
    fed = helpers.forecast(bars, steps).select(
        "symbol", "step", "ts", *[F.col(c).alias(f"{c}_input") for c in ("high", "low", "volume")],
        F.col("forecast").alias("close_forecast"))
    own = main.forecast(bars, steps).select("symbol", "step", F.col("forecast").alias("custom_forecast"))
    return fed.join(own, ["symbol", "step"], "left").select(
        "symbol", "step", "ts", "high_input", "low_input", "volume_input", "close_forecast", "custom_forecast")


# Files fetched before this time are the history that the models are fitted on.
BACKFILL_END = "2024-12-22 00:00:00"


def forecast_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in CSV downloads that came after the backfill and forecast the next 24 hours with the saved models.

    The backfill's bars are written and the models fitted on them.  Later files
    only add bars that are not yet there; lags, indicators and forecasts then
    continue from each symbol's newest bar.
    """
    files = read_table(spark, base_dir, "vendor_csv_files")
    later = F.col("fetched_at") >= F.expr(f"TIMESTAMP_NTZ '{BACKFILL_END}'")
    backfill_table, bar_table = output_path(spark, "csv_backfill", base_dir), output_path(spark, "csv_refreshed", base_dir)
    write_ordered(clean_vendor_files(files.filter(~later)), backfill_table)
    known = spark.read.parquet(backfill_table)
    store = output_path(spark, "csv_forecaster", base_dir)
    Forecaster.train(known, store)
    write_ordered(known.unionByName(clean_vendor_files(files.filter(later)).join(known, ["symbol", "ts"], "left_anti")), bar_table)
    bars = spark.read.parquet(bar_table)
    write_indicators(add_indicators(bars.select(*OHLCV)), output_path(spark, "csv_indicators", base_dir))
    path = output_path(spark, "csv_forecasts", base_dir)
    forecasts = Forecaster(spark, store).forecast(bars, next_hours(bars))
    (forecasts.join(last_bars(bars).select("symbol", "last_close"), "symbol")
     .select("symbol", "step", "ts", "last_close", "forecast").write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)
