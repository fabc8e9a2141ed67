"""Forecast jobs without a saved store: request horizons, auxiliary alignment, a plug-in
model, and fits, cross-validation and holdout scores of the close and volume models."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.boosting import fit_boosted
from barsmith.operators.forecasting import CLOSE_ROW, gap_fold_slices, lag_design, least_squares_gap_cv, scores, split_embed_fit
from barsmith.operators.grids import horizon_steps
from barsmith.operators.indicators import INDICATOR_COLUMNS, indicator_frame
from barsmith.operators.joins import spread_groups
from barsmith.operators.linear import fit_least_squares, predict_linear
from barsmith.operators.plugin import LastValueModel
from barsmith.operators.requests import request_horizons, validate_requests
from barsmith.operators.windows import ordered
from barsmith.plans.bars import clean_bars_cte
from barsmith.plans.common import OHLCV, clean_bars, indicator_bars
from barsmith.plans.indicators import close_design, close_model_rows
from barsmith.plans.volume import VOLUME_FEATURE_NAMES, clean_volume, volume_features
from barsmith.session import cut_lineage, output_path, read_table

HORIZON = 25
VOLUME_LAG = 25
BOOST = {"depth": 3, "learning_rate": 0.05, "rounds": 100, "patience": 10, "base_score": 0.5}
FOLD_SCHEMA = "symbol string, fold int, n_test bigint, mse double, mae double, mape double, r2 double"


def last_bars(bars: DataFrame) -> DataFrame:
    """``symbol, last_ts`` and the last bar's values."""
    return bars.groupBy("symbol").agg(F.max("ts").alias("last_ts"),
                                      F.max_by("high", "ts").alias("last_high"),
                                      F.max_by("low", "ts").alias("last_low"),
                                      F.max_by("close", "ts").alias("last_close"),
                                      F.max_by("volume", F.when(F.col("volume").isNotNull(), F.col("ts"))).alias("last_volume"))


# ----------------------------------------------------------------------------------------
# Requests, horizons and the plug-in model
# ----------------------------------------------------------------------------------------

def validated_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    lb = last_bars(clean_bars(spark, base_dir)).select("symbol", "last_ts")
    return validate_requests(read_table(spark, base_dir, "forecast_requests"), lb)


def write_rejections(spark: SparkSession, base_dir: str, validated: DataFrame) -> str:
    """Write every rejected request with its reason; returns the table path."""
    path = output_path(spark, "rejected_requests", base_dir)
    (validated.filter(F.col("reason").isNotNull())
     .select("request_id", "symbol", "requested_at", "horizon_value", "horizon_unit", "reason")
     .write.mode("overwrite").parquet(path))
    return path


def forecast_horizon_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly points covered by each valid request after its symbol's last bar.

    Rejected requests are written with their reason beside the job's other tables.
    """
    validated = validated_requests(spark, base_dir)
    write_rejections(spark, base_dir, validated)
    return request_horizons(validated)


def aligned_auxiliary_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """High, low and volume forecasts side by side on each symbol's 25-step horizon.

    The stand-in forecasts repeat the last bar's high and low and the last
    known volume; each is matched to the horizon on (symbol, ts) by a left
    join, so a missing forecast leaves NULL and never drops a step.
    """
    lb = last_bars(clean_bars(spark, base_dir))
    horizon = horizon_steps(lb.select("symbol", "last_ts"), HORIZON)
    high = horizon.join(lb.select("symbol", "last_high"), "symbol").select("symbol", "ts", F.col("last_high").alias("high_forecast"))
    low = horizon.join(lb.select("symbol", "last_low"), "symbol").select("symbol", "ts", F.col("last_low").alias("low_forecast"))
    vol = (horizon.join(lb.select("symbol", "last_volume"), "symbol")
           .select("symbol", "ts", F.col("last_volume").alias("volume_forecast")).filter(F.col("volume_forecast").isNotNull()))
    out = horizon.select("symbol", "step", "ts")
    for part in (high, low, vol):
        out = out.join(part, ["symbol", "ts"], "left")
    return out.select("symbol", "step", "ts", "high_forecast", "low_forecast", "volume_forecast")


def custom_model_last_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serve requests with a plug-in model that repeats the last close; the model is
    saved and reloaded before it predicts."""
    bars = clean_bars(spark, base_dir)
    path = output_path(spark, "plugin_last_value", base_dir)
    LastValueModel("close").fit(bars).save(path)
    model = LastValueModel.load(spark, path)
    validated = validate_requests(read_table(spark, base_dir, "forecast_requests"),
                                  last_bars(bars).select("symbol", "last_ts"))
    return model.predict(request_horizons(validated)).select("request_id", "symbol", "step", "ts", "forecast")


# ----------------------------------------------------------------------------------------
# Close-difference models
# ----------------------------------------------------------------------------------------

def close_rows(pdf: pd.DataFrame, lag_indicators: bool) -> pd.DataFrame:
    """One symbol's bars to close-model rows (CLOSE_ROW order plus ts), incomplete rows dropped."""
    ind = indicator_frame(pdf)
    ind["close_diff"] = ind["close"].diff()
    if lag_indicators:
        ind[INDICATOR_COLUMNS] = ind[INDICATOR_COLUMNS].shift(1)
    return ind.dropna(subset=CLOSE_ROW).reset_index(drop=True)


def arx_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares of the close difference on three previous indicator rows, with in-sample predictions."""
    design = close_design(indicator_bars(spark, base_dir), 3)
    fits = fit_least_squares(design)
    return predict_linear(design, fits).select("symbol", "ts", "label", "prediction")


def _boosted_fit_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    symbol = pdf["symbol"].iloc[0]
    rows = close_rows(pdf.sort_values("ts", kind="stable").reset_index(drop=True), lag_indicators=False)
    cols = ["symbol", "ts", "label", "prediction", "rounds_used"]
    model, cut, X_st, y_st = split_embed_fit(rows[CLOSE_ROW].to_numpy(dtype=float), 3, **BOOST)
    if len(y_st) == 0:
        return pd.DataFrame(columns=cols)
    return pd.DataFrame({"symbol": symbol, "ts": rows["ts"].to_numpy()[cut + 3:], "label": y_st,
                         "prediction": model.predict(X_st), "rounds_used": np.int32(model.best_round)})


def boosted_tree_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees per symbol on three lagged indicator rows, early-stopped on the last fifth."""
    bars = clean_bars(spark, base_dir).select(*OHLCV)
    schema = "symbol string, ts timestamp_ntz, label double, prediction double, rounds_used int"
    return spread_groups(bars, "symbol").groupBy("symbol").applyInPandas(_boosted_fit_rows, schema)


CV_FOLDS, CV_TEST, CV_GAP, CV_LAG = 20, 240, 24, 3


def _boosted_fold_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    values = close_rows(pdf, lag_indicators=False)[CLOSE_ROW].to_numpy(dtype=float)
    X, y = lag_design(values, CV_LAG), values[CV_LAG:, 0]
    out = []
    for fold, train_end, lo, hi in gap_fold_slices(len(y), CV_FOLDS, CV_TEST, CV_GAP):
        cut = int(np.floor(0.8 * train_end))
        model = fit_boosted(X[:cut], y[:cut], X[cut:train_end], y[cut:train_end], **BOOST)
        out.append({"fold": fold, "n_test": hi - lo, **scores(y[lo:hi], model.predict(X[lo:hi]))})
    out = pd.DataFrame(out, columns=["fold", "n_test", "mse", "mae", "mape", "r2"])
    out.insert(0, "symbol", pdf["symbol"].iloc[0])
    return out


def _linear_fold_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    values = close_rows(pdf, lag_indicators=False)[CLOSE_ROW].to_numpy(dtype=float)
    out = pd.DataFrame(least_squares_gap_cv(lag_design(values, CV_LAG), values[CV_LAG:, 0]),
                       columns=["fold", "n_test", "mse", "mae", "mape", "r2"])
    out.insert(0, "symbol", pdf["symbol"].iloc[0])
    return out


def linear_close_gap_fold_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares close-difference model scored on the same 20 gap folds as the boosted one."""
    bars = clean_bars(spark, base_dir).select(*OHLCV)
    return spread_groups(bars, "symbol").groupBy("symbol").applyInPandas(_linear_fold_rows, FOLD_SCHEMA)


def boosted_gap_fold_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted close-difference model scored on the 20 gap folds of each symbol.

    A symbol's folds are fitted in one task, a few seconds of work: its bars
    then move once, not once for every fold that trains on them.
    """
    bars = clean_bars(spark, base_dir).select(*OHLCV)
    return spread_groups(bars, "symbol").groupBy("symbol").applyInPandas(_boosted_fold_rows, FOLD_SCHEMA)


# ----------------------------------------------------------------------------------------
# Volume models
# ----------------------------------------------------------------------------------------

def volume_rows(pdf: pd.DataFrame) -> np.ndarray:
    """(n, 18) rows: clean_volume then the 17 calendar inputs, NULL volumes dropped, in time order."""
    pdf = pdf.sort_values("ts", kind="stable")
    pdf = pdf[pdf["clean_volume"].notna()]
    if len(pdf) == 0:
        return np.empty((0, 1 + len(VOLUME_FEATURE_NAMES))), pdf
    feats = np.vstack(pdf["features"].to_numpy()).astype(float)
    return np.column_stack([pdf["clean_volume"].to_numpy(dtype=float), feats]), pdf


def _volume_cv_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    values, _ = volume_rows(pdf)
    out = pd.DataFrame(least_squares_gap_cv(lag_design(values, VOLUME_LAG), values[VOLUME_LAG:, 0]),
                       columns=["fold", "n_test", "mse", "mae", "mape", "r2"])
    out.insert(0, "symbol", pdf["symbol"].iloc[0])
    return out


def volume_model_gap_fold_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares volume model (25 lagged rows of volume and calendar inputs) on the 20 gap folds."""
    feats = volume_features(clean_volume(clean_bars(spark, base_dir)))
    return spread_groups(feats, "symbol").groupBy("symbol").applyInPandas(_volume_cv_rows, FOLD_SCHEMA)


HOLDOUT_START = "2024-07-01 00:00:00"
HOLDOUT_SCHEMA = ("symbol string, target string, n_train bigint, n_test bigint, "
                  + ", ".join(f"{m}_{s} double" for m in ("linear", "boosted") for s in ("mse", "mae", "mape", "r2")))


def _holdout(symbol: str, target: str, values: np.ndarray, ts: pd.Series, h: int) -> pd.DataFrame:
    """Fit both models on the rows before the cutoff and score them on the rest; no row if a side is too short."""
    early = (ts < pd.Timestamp(HOLDOUT_START)).to_numpy()
    train, test = values[early], values[~early]
    X, y, X_test, y_test = lag_design(train, h), train[h:, 0], lag_design(test, h), test[h:, 0]
    rows = []
    if len(X) and len(X_test):
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        cut = int(np.floor(0.8 * len(X)))
        found = {"linear": X_test @ beta}
        if cut:
            found["boosted"] = fit_boosted(X[:cut], y[:cut], X[cut:], y[cut:], **BOOST).predict(X_test)
        rows = [{"symbol": symbol, "target": target, "n_train": len(X), "n_test": len(X_test),
                 **{f"{m}_{k}": v for m, forecast in found.items() for k, v in scores(y_test, forecast).items()}}]
    return pd.DataFrame(rows, columns=[field.split()[0] for field in HOLDOUT_SCHEMA.split(", ")])


def _close_holdout(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = close_rows(pdf, lag_indicators=False)
    return _holdout(pdf["symbol"].iloc[0], "close", rows[CLOSE_ROW].to_numpy(dtype=float), rows["ts"], CV_LAG)


def _volume_holdout(pdf: pd.DataFrame) -> pd.DataFrame:
    values, rows = volume_rows(pdf)
    return _holdout(pdf["symbol"].iloc[0], "volume", values, rows["ts"], VOLUME_LAG)


def hourly_model_holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear and boosted models of hourly close and volume, fitted before July 2024 and scored after."""
    bars = cut_lineage(clean_bars(spark, base_dir).select(*OHLCV))
    close = spread_groups(bars, "symbol").groupBy("symbol").applyInPandas(_close_holdout, HOLDOUT_SCHEMA)
    volume = spread_groups(volume_features(clean_volume(bars)), "symbol").groupBy("symbol").applyInPandas(_volume_holdout, HOLDOUT_SCHEMA)
    return close.unionByName(volume)


# ----------------------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, over the raw tables registered as views.
# ----------------------------------------------------------------------------------------

def _horizon_cte() -> str:
    return f"""{clean_bars_cte()},
last as (select symbol, max(ts) as last_ts, arg_max(close, ts) as last_close from clean_bars group by symbol),
req as (select distinct on (request_id) * from forecast_requests),
v as (select request_id, upper(trim(symbol)) as sym, lower(trim(horizon_unit)) as u, horizon_value as hv from req),
h as (select v.*, l.last_ts, l.last_close,
             case when u in ('h', 'hour', 'hours') then cast(hv as bigint) when u in ('d', 'day', 'days') then cast(hv as bigint) * 24 end as hours
      from v join last l on l.symbol = v.sym),
steps as (select request_id, sym as symbol, last_ts, last_close, unnest(generate_series(0, hours)) as step
          from h where hv is not null and hv >= 1 and hours is not null and hours <= 366 * 24)"""


HORIZON_GRID_SQL = f"with {_horizon_cte()} select request_id, symbol, step, last_ts + to_hours(step + 1) as ts from steps"

LAST_VALUE_SQL = f"""with {_horizon_cte()}
select request_id, symbol, step, last_ts + to_hours(step + 1) as ts, last_close as forecast from steps"""


def _aligned_sql() -> str:
    return f"""with {clean_bars_cte()},
l as (select symbol, max(ts) as last_ts, arg_max(high, ts) as hi, arg_max(low, ts) as lo,
             arg_max(volume, ts) filter (where volume is not null) as vol from clean_bars group by symbol)
select symbol, cast(s as integer) as step, last_ts + to_hours(s + 1) as ts, hi as high_forecast, lo as low_forecast, vol as volume_forecast
from l, range(0, 25) r(s)"""


ALIGNED_SQL = _aligned_sql()
