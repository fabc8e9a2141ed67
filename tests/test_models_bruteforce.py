"""Least-squares jobs recomputed series by series with NumPy on the same inputs."""

import numpy as np
import pandas as pd

from barsmith.operators.forecasting import CLOSE_ROW, lag_design, gap_fold_slices, scores
from barsmith.plans import forecasting, monthly
from barsmith.plans.common import OHLCV, clean_bars, usd_series


def _usd(spark, base):
    return usd_series(spark, base).toPandas().sort_values(["symbol", "date"])


def _embed(x, h):
    X = np.column_stack([x[h - k:len(x) - k] for k in range(h, 0, -1)] + [np.ones(len(x) - h)])
    return X, x[h:]


def test_ar_fit_holdout_and_year_folds(spark, sf001):
    usd = _usd(spark, sf001)
    fit = monthly.ar_fit(spark, sf001).toPandas().set_index("symbol")
    hold = monthly.holdout_score(spark, sf001).toPandas().set_index("symbol")
    cv = monthly.monthly_ar_cross_validation(spark, sf001).toPandas().set_index("symbol")
    for sym, g in usd.groupby("symbol"):
        x, dates = g["value"].to_numpy(float), pd.to_datetime(g["date"]).to_numpy()
        X, y = _embed(x, 9)
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        assert fit.loc[sym, "n_rows"] == len(y)
        assert np.isclose(fit.loc[sym, "rmse"], np.sqrt(np.mean((y - X @ beta) ** 2)), rtol=1e-8)
        np.testing.assert_allclose(X @ np.asarray(fit.loc[sym, "coefficients"]), X @ beta, rtol=1e-7)
        train = dates < np.datetime64("2020-01-01")
        Xt, yt = _embed(x[train], 9)
        Xv, yv = _embed(x[~train], 9)
        b, *_ = np.linalg.lstsq(Xt, yt, rcond=None)
        expected = scores(yv, Xv @ b)
        for k in ("mse", "mae", "mape", "r2"):
            assert np.isclose(hold.loc[sym, k], expected[k], rtol=1e-7)
        folds = []
        for j in range(10):
            cut = np.datetime64(f"{2010 + j}-01-01")
            Xt, yt = _embed(x[dates < cut], 9)
            Xv, yv = _embed(x[dates >= cut], 9)
            if len(yt) >= 10 and len(yv) >= 1:
                b, *_ = np.linalg.lstsq(Xt, yt, rcond=None)
                folds.append(scores(yv, Xv @ b))
        assert cv.loc[sym, "folds_used"] == len(folds)
        for k in ("mse", "mae", "mape", "r2"):
            assert np.isclose(cv.loc[sym, k], np.mean([f[k] for f in folds]), rtol=1e-7)


def test_arx_predictions(spark, sf001):
    got = forecasting.arx_fit(spark, sf001).toPandas()
    bars = clean_bars(spark, sf001).select(*OHLCV).toPandas()
    for sym, g in bars.groupby("symbol"):
        rows = forecasting.close_rows(g.sort_values("ts").reset_index(drop=True), lag_indicators=False)
        values = rows[CLOSE_ROW].to_numpy(float)
        X, y = lag_design(values, 3), values[3:, 0]
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        mine = got[got.symbol == sym].sort_values("ts")
        np.testing.assert_allclose(mine["label"].to_numpy(float), y)
        np.testing.assert_allclose(mine["prediction"].to_numpy(float), X @ beta, rtol=1e-6, atol=1e-6 * np.abs(y).max())


def test_volume_model_folds(spark, sf001):
    from barsmith.plans.volume import clean_volume, volume_features
    got = forecasting.volume_model_gap_fold_cv(spark, sf001).toPandas()
    feats = volume_features(clean_volume(clean_bars(spark, sf001))).toPandas()
    checked = 0
    for sym, g in feats.groupby("symbol"):
        g = g.sort_values("ts")
        g = g[g["clean_volume"].notna()]
        values = np.column_stack([g["clean_volume"].to_numpy(float), np.vstack(g["features"].to_numpy())])
        X, y = lag_design(values, 25), values[25:, 0]
        mine = got[got.symbol == sym].set_index("fold")
        for fold, train_end, lo, hi in gap_fold_slices(len(y)):
            beta, *_ = np.linalg.lstsq(X[:train_end], y[:train_end], rcond=None)
            expected = scores(y[lo:hi], X[lo:hi] @ beta)
            assert np.isclose(mine.loc[fold, "mse"], expected["mse"], rtol=1e-5)
            checked += 1
    assert checked == len(got)
