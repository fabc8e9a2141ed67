"""ARIMA jobs on each symbol's hourly high and low grids: fit, in-sample residuals,
multi-step forecasts, and a rolling-origin ARMA(2,2) backtest of close."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import arima as model
from barsmith.operators.grids import hourly_grid, interpolate_time
from barsmith.operators.joins import spread_groups
from barsmith.plans.bars import score_forecast
from barsmith.plans.common import clean_bars
from barsmith.session import cut_lineage

TARGETS = ["high", "low"]
FIT_SCHEMA = ("symbol string, target string, n_obs bigint, phi double, theta double, sigma2 double, "
              "loglik double, aic double, converged boolean")


def target_grids(bars: DataFrame, targets=TARGETS) -> DataFrame:
    """``symbol, target, ts, y``: each target column on the symbol's hourly grid, holes NULL."""
    grid = hourly_grid(bars, list(targets))
    pairs = ", ".join(f"'{t}', {t}" for t in targets)
    return grid.select("symbol", "ts", F.expr(f"stack({len(targets)}, {pairs}) as (target, y)"))


def _series(pdf: pd.DataFrame) -> tuple[str, str, pd.DataFrame]:
    pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
    return pdf["symbol"].iloc[0], pdf["target"].iloc[0], pdf


def _fit_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    symbol, target, pdf = _series(pdf)
    res = model.fit_arima111(pdf["y"].to_numpy(dtype=float))
    cols = ["symbol", "target", "n_obs", "phi", "theta", "sigma2", "loglik", "aic", "converged"]
    if res is None:
        return pd.DataFrame([[symbol, target, int(pdf["y"].notna().sum()), None, None, None, None, None, False]], columns=cols)
    phi, theta, sigma2, ll, n_obs, conv = res
    return pd.DataFrame([[symbol, target, n_obs, phi, theta, sigma2, ll, -2.0 * ll + 6.0, conv]], columns=cols)


def fit_grids(grids: DataFrame) -> DataFrame:
    """Maximum-likelihood ARIMA(1,1,1) per (symbol, target)."""
    return spread_groups(grids, "symbol", "target").groupBy("symbol", "target").applyInPandas(_fit_rows, FIT_SCHEMA)


def arima_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARIMA(1,1,1) fitted by exact maximum likelihood to each symbol's hourly high and low."""
    return fit_grids(target_grids(clean_bars(spark, base_dir)))


def _with_parameters(grids: DataFrame, fits: DataFrame) -> DataFrame:
    return spread_groups(grids.join(fits.select("symbol", "target", "phi", "theta"), ["symbol", "target"], "left"),
                         "symbol", "target")


def _residual_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    symbol, target, pdf = _series(pdf)
    y = pdf["y"].to_numpy(dtype=float)
    phi, theta = pdf["phi"].iloc[0], pdf["theta"].iloc[0]
    pred = np.full(len(y), np.nan) if pd.isna(phi) else model.one_step_predictions(y, phi, theta)
    out = pd.DataFrame({"symbol": symbol, "target": target, "ts": pdf["ts"], "actual": y, "predicted": pred,
                        "residual": y - pred})
    return out[~np.isnan(y)]


def arima_in_sample_residuals(spark: SparkSession, base_dir: str, fits: DataFrame | None = None) -> DataFrame:
    """In-sample one-step predictions and residuals of each high and low model.

    ``fits`` holds the rows of an earlier :func:`arima_fit`; without it the models are fitted here.
    """
    grids = target_grids(cut_lineage(clean_bars(spark, base_dir)))
    schema = "symbol string, target string, ts timestamp_ntz, actual double, predicted double, residual double"
    return (_with_parameters(grids, fits or fit_grids(grids)).groupBy("symbol", "target")
            .applyInPandas(_residual_rows, schema))


FORECAST_STEPS = 25


def _forecast_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    symbol, target, pdf = _series(pdf)
    phi, theta = pdf["phi"].iloc[0], pdf["theta"].iloc[0]
    hours = pd.date_range(pdf["ts"].iloc[-1], pdf["until"].iloc[0], freq="h")[1:]
    if pd.isna(phi):
        forecast = np.full(len(hours), np.nan)
    else:
        state = model.final_state(pdf["y"].to_numpy(dtype=float), phi, theta)
        forecast = model.forecast_from_state(state, phi, len(hours))
    return pd.DataFrame({"symbol": symbol, "target": target, "step": np.arange(1, len(hours) + 1, dtype="int32"),
                         "ts": hours, "forecast": forecast})


def _fitted_forecast_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    fit = _fit_rows(pdf).iloc[0]
    until = pdf["ts"].max() + pd.Timedelta(hours=FORECAST_STEPS)
    return _forecast_rows(pdf.assign(phi=fit["phi"], theta=fit["theta"], until=until))


FORECAST_SCHEMA = "symbol string, target string, step int, ts timestamp_ntz, forecast double"


def forecast_grids(grids: DataFrame, fits: DataFrame, until: DataFrame) -> DataFrame:
    """Forecasts for every hour after each grid's end up to the symbol's ``until``.

    The fitted parameters filter the grid as it is now, so forecasts start
    from its newest value however old the fit is.
    """
    return (_with_parameters(grids.join(until.select("symbol", "until"), "symbol"), fits)
            .groupBy("symbol", "target").applyInPandas(_forecast_rows, FORECAST_SCHEMA))


def arima_multi_step_forecast(spark: SparkSession, base_dir: str, fits: DataFrame | None = None) -> DataFrame:
    """High and low forecasts for the 25 hours after each symbol's last grid hour.

    ``fits`` holds the rows of an earlier :func:`arima_fit`; without it each series is fitted and forecast in one go.
    """
    if fits is None:
        grids = target_grids(clean_bars(spark, base_dir)).filter(F.col("symbol").isNotNull())
        return spread_groups(grids, "symbol", "target").groupBy("symbol", "target").applyInPandas(_fitted_forecast_rows, FORECAST_SCHEMA)
    grids = target_grids(cut_lineage(clean_bars(spark, base_dir)))
    until = grids.groupBy("symbol").agg(F.expr(f"timestampadd(HOUR, {FORECAST_STEPS}, max(ts))").alias("until"))
    return forecast_grids(grids, fits, until)


ROLLING_WINDOW = 240
ROLLING_ORIGINS = 250


def _rolling_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
    x = pdf["close_filled"].to_numpy(dtype=float)
    actual = pdf["close"].to_numpy(dtype=float)
    n = len(x)
    first = max(ROLLING_WINDOW, n - ROLLING_ORIGINS)
    origins = np.arange(first, n)
    cols = ["symbol", "target", "origin_ts", "actual", "forecast", "fitted"]
    if len(origins) == 0:
        return pd.DataFrame(columns=cols)
    positions = origins[:, None] + np.arange(-ROLLING_WINDOW, 0)
    # a hole that reaches up to the origin has no later neighbour yet: it keeps the last value before it
    last_seen = np.maximum.accumulate(np.where(np.isnan(actual), 0, np.arange(n)))[origins - 1][:, None]
    windows = x[np.minimum(positions, last_seen)]
    fc, ok = model.hannan_rissanen_one_step(windows)
    out = pd.DataFrame({"symbol": pdf["symbol"].iloc[0], "target": "close", "origin_ts": pdf["ts"].to_numpy()[origins],
                        "actual": actual[origins], "forecast": fc, "fitted": ok})
    return out[~np.isnan(out["actual"].to_numpy(dtype=float))]


def arima_rolling_origin_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARMA(2,2) with a constant refitted on the 240 grid hours before each of the last
    250 grid hours of every symbol's close; one-step forecasts beside the observed close.

    Holes inside a window are filled by time interpolation before fitting, using
    only values from before the origin;
    origins whose close is missing are not scored; ``fitted`` is false where
    the refit failed (its forecast is NULL).
    """
    return rolling_forecasts(clean_bars(spark, base_dir))


def rolling_forecasts(bars: DataFrame) -> DataFrame:
    """The rolling-origin refits and one-step forecasts of close on ``bars``."""
    grid = hourly_grid(bars, ["close"])
    filled = interpolate_time(grid, "close", "close_filled")
    schema = "symbol string, target string, origin_ts timestamp_ntz, actual double, forecast double, fitted boolean"
    return (spread_groups(filled.select("symbol", "ts", "close", "close_filled"), "symbol")
            .groupBy("symbol").applyInPandas(_rolling_rows, schema))


def rolling_origin_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """MSE, MAE, MAPE and R^2 of the rolling-origin one-step forecasts per symbol and target.

    Only origins whose refit succeeded and whose close was observed count;
    ``origins`` is their number.
    """
    scored = arima_rolling_origin_backtest(spark, base_dir).filter(F.col("fitted"))
    out = score_forecast(scored, "actual", "forecast", keys=("symbol", "target"))
    return out.select("symbol", "target", F.col("n").alias("origins"), "mse", "mae", "mape", "r2")
