"""Statistics jobs recomputed with NumPy and pandas on the same inputs."""

import math

import numpy as np
import pandas as pd
import pytest

from barsmith.operators.forecasting import scores
from barsmith.plans import arima, bars, monthly
from barsmith.plans.common import clean_bars, usd_series


@pytest.fixture(scope="module")
def series(spark, sf001):
    bars = clean_bars(spark, sf001).toPandas().sort_values(["symbol", "ts"])
    return dict(list(bars.groupby("symbol")))


def test_smoothed_backtest(spark, sf001):
    out = monthly.smoothed_ar_backtest(spark, sf001).toPandas().set_index("symbol")
    for symbol, g in usd_series(spark, sf001).toPandas().sort_values(["symbol", "date"]).groupby("symbol"):
        smooth = g["value"].astype(float).rolling(11).mean().to_numpy()
        dates = pd.to_datetime(g["date"]).to_numpy()[~np.isnan(smooth)]
        x = smooth[~np.isnan(smooth)]

        def score(cut):
            parts = []
            for side in (x[dates < np.datetime64(cut)], x[dates >= np.datetime64(cut)]):
                rows = [[*side[t - 11:t], 1.0] for t in range(11, len(side))]
                parts.append((np.array(rows), side[11:]))
            (X, y), (X_test, y_test) = parts
            if len(y) < 12 or not len(y_test):
                return None
            return scores(y_test, X_test @ np.linalg.lstsq(X, y, rcond=None)[0])

        folds = [s for s in (score(f"{year}-01-01") for year in range(2010, 2020)) if s]
        assert np.isclose(out.loc[symbol, "cv_mse"], np.mean([s["mse"] for s in folds]), rtol=1e-5)
        assert np.isclose(out.loc[symbol, "holdout_mse"], score("2020-01-01")["mse"], rtol=1e-5)


def test_arima_residuals_follow_the_recursion(spark, tmp_path):
    """On a series without holes the one-step errors settle into e = w - phi w' - theta e'."""
    rng = np.random.default_rng(5)
    e = rng.normal(0, 1, 400)
    w = np.zeros(400)
    for t in range(1, 400):
        w[t] = 0.6 * w[t - 1] + e[t] + 0.3 * e[t - 1]
    level = np.round(500 + np.cumsum(w), 4)
    text = [str(v) for v in level]
    bars = pd.DataFrame({"symbol": "A", "ts": pd.date_range("2024-01-01", periods=400, freq="h"), "batch_id": 1,
                         **dict.fromkeys(("open", "high", "low", "close", "volume"), text)})
    spark.createDataFrame(bars, "symbol string, ts timestamp_ntz, batch_id long, open string, high string, low string, "
                                "close string, volume string").write.parquet(str(tmp_path / "vendor_bars.parquet"))
    fits = arima.arima_fit(spark, str(tmp_path))
    phi, theta = fits.filter("target = 'high'").select("phi", "theta").first()
    assert abs(phi - 0.6) < 0.2 and abs(theta - 0.3) < 0.2
    out = arima.arima_in_sample_residuals(spark, str(tmp_path), fits).filter("target = 'high'").toPandas().sort_values("ts")
    step, error = np.diff(level), 0.0
    expected = []
    for t in range(1, len(step)):
        error = step[t] - phi * step[t - 1] - theta * error
        expected.append(error)
    np.testing.assert_allclose(out["residual"].to_numpy(float)[-300:], expected[-300:], atol=1e-6)


def test_written_bars_are_ordered_by_symbol_and_time(spark, sf001):
    files = sorted(bars.vendor_bars_ingest(spark, sf001).inputFiles())
    parts = [pd.read_parquet(f.removeprefix("file://"))[["symbol", "ts"]].apply(tuple, axis=1).tolist() for f in files]
    assert sum(map(len, parts)) > 1000 and sum(parts, []) == sorted(sum(parts, []))
