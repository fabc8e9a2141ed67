"""Unit tests of the per-series kernels against hand-worked values and brute force."""

import math
import time

import numpy as np
import pandas as pd
import pytest
from barsmith.operators import arima
from barsmith.operators.boosting import BoostedTrees, _Histograms, fit_boosted
from barsmith.operators.forecasting import lag_design, gap_fold_slices, least_squares_gap_cv
from barsmith.operators.indicators import (IndicatorState, atr_column, ema_column, indicator_frame, rsi_column,
                                           true_range)

CLOSE = np.array([10, 11, 13, 12, 15, 14], dtype=float)


def test_ema_rsi_atr_worked_example():
    np.testing.assert_allclose(ema_column(CLOSE, 3), [np.nan, np.nan, 11.75, 11.875, 13.4375, 13.71875])
    np.testing.assert_allclose(rsi_column(CLOSE, 3), [np.nan, np.nan, 100, 64, 86.259542, 65.889213], rtol=1e-7)
    np.testing.assert_allclose(true_range(CLOSE + 1, CLOSE - 1, CLOSE), [2, 2, 3, 2, 4, 2])
    np.testing.assert_allclose(atr_column(CLOSE + 1, CLOSE - 1, CLOSE, 3),
                               [0, 0, 2.333333, 2.222222, 2.814815, 2.543210], rtol=1e-6)


def test_warm_up_rows():
    rng = np.random.default_rng(3)
    c = 100 + np.cumsum(rng.normal(size=60))
    out = indicator_frame(pd.DataFrame({"ts": np.arange(60), "close": c, "high": c + 1, "low": c - 1}))
    assert out["ema20"].isna().sum() == 19 and out["rsi14"].isna().sum() == 13
    assert (out["atr14"][:13] == 0).all() and out["macd"].isna().sum() == 25
    assert out["macd_signal"].isna().sum() == 33 and out["macd_hist"].isna().sum() == 33
    assert out["rsi14"].dropna().between(0, 100).all()


def test_constant_series_rsi_is_100():
    c = np.full(30, 5.0)
    assert (rsi_column(c, 14)[13:] == 100).all()


def test_incremental_state_equals_batch_kernel():
    rng = np.random.default_rng(7)
    c = 50 + np.cumsum(rng.normal(size=200))
    h, lo = c + rng.random(200), c - rng.random(200)
    batch = indicator_frame(pd.DataFrame({"ts": np.arange(200), "close": c, "high": h, "low": lo}))
    state = IndicatorState()
    rows = pd.DataFrame([state.update(a, b, d) for a, b, d in zip(c, h, lo)]).astype(float)
    for col in rows.columns:
        np.testing.assert_allclose(rows[col].to_numpy(), batch[col].to_numpy(), rtol=1e-10, atol=1e-9, equal_nan=True)


def test_future_row_does_not_change_past_indicators():
    rng = np.random.default_rng(11)
    c = 20 + np.cumsum(rng.normal(size=80))
    base = pd.DataFrame({"ts": np.arange(80), "close": c, "high": c + 1, "low": c - 1})
    changed = base.copy()
    changed.loc[79, ["close", "high", "low"]] = [999.0, 1000.0, 998.0]
    a, b = indicator_frame(base), indicator_frame(changed)
    pd.testing.assert_frame_equal(a.iloc[:79], b.iloc[:79])


def _dense_loglik(y, phi, theta):
    d = np.diff(y)
    m = len(d)
    g0 = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    g1 = (phi + theta) * (1 + phi * theta) / (1 - phi ** 2)
    g = np.r_[g0, g1 * phi ** np.arange(m - 1)]
    S = g[np.abs(np.subtract.outer(np.arange(m), np.arange(m)))]
    s2 = d @ np.linalg.solve(S, d) / m
    return -0.5 * m * (np.log(2 * np.pi) + 1 + np.log(s2)) - 0.5 * np.linalg.slogdet(S)[1]


def _simulate_arima(n, phi, theta, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 1)
    w = np.zeros(n + 1)
    for t in range(1, n + 1):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1]
    return 100 + np.cumsum(w[1:])


def test_kalman_likelihood_equals_dense_gaussian_likelihood():
    y = _simulate_arima(150, 0.4, -0.2, 1)
    ll, _ = arima.concentrated_loglik(y, np.array([0.4, -0.3]), np.array([-0.2, 0.6]))
    assert ll[0] == pytest.approx(_dense_loglik(y, 0.4, -0.2), rel=1e-10)
    assert ll[1] == pytest.approx(_dense_loglik(y, -0.3, 0.6), rel=1e-10)


def test_arima_recovers_parameters_with_holes():
    y = _simulate_arima(3000, 0.6, -0.3, 2)
    rng = np.random.default_rng(4)
    y[1:][rng.random(2999) < 0.1] = np.nan
    phi, theta, sigma2, ll, n_obs, converged = arima.fit_arima111(y)
    assert abs(phi - 0.6) < 0.1 and abs(theta + 0.3) < 0.1 and abs(sigma2 - 1) < 0.1
    assert converged and n_obs == int((~np.isnan(y)).sum())
    grid = np.linspace(-0.9, 0.9, 7)
    P, T = np.meshgrid(grid, grid)
    others, _ = arima.concentrated_loglik(y, P.ravel(), T.ravel())
    assert ll >= others.max()


def test_arima_likelihood_equals_the_plain_filter_on_runs_of_any_length():
    y = _simulate_arima(900, 0.7, -0.5, 4)
    rng = np.random.default_rng(4)
    y[rng.random(900) < 0.2] = np.nan
    y[300:380] = np.nan
    phi, theta = rng.uniform(-0.95, 0.95, (2, 100))
    for few in (slice(0, 20), slice(None)):
        ll, _ = arima.concentrated_loglik(y, phi[few], theta[few])
        for p, t, value in zip(phi[few], theta[few], ll):
            ss, logf, m, *_ = arima._scalar_filter(y.tolist(), p, t)
            assert value == pytest.approx(-0.5 * m * (np.log(2 * np.pi * ss / m) + 1) - 0.5 * logf, rel=1e-11)


def test_arima_fit_costs_few_passes_over_the_series():
    y = _simulate_arima(17500, 0.5, -0.4, 8)
    y[np.arange(17500) % 24 > 20] = np.nan

    def seconds(call):
        start = time.process_time()
        call()
        return time.process_time() - start
    one = min(seconds(lambda: arima._scalar_filter(y.tolist(), 0.5, -0.4)) for _ in range(3))
    assert min(seconds(lambda: arima.fit_arima111(y)) for _ in range(2)) < 150 * one


def test_arima_forecast_continues_filtered_state():
    y = _simulate_arima(300, 0.5, 0.2, 6)
    state = arima.final_state(y, 0.5, 0.2)
    fc = arima.forecast_from_state(state, 0.5, 3)
    assert state[0] == pytest.approx(y[-1])
    assert fc[0] == pytest.approx(y[-1] + 0.5 * state[1] + state[2])
    assert fc[1] - fc[0] == pytest.approx(0.5 * (fc[0] - y[-1]))


def test_lag_design_layout():
    values = np.arange(12, dtype=float).reshape(4, 3)       # rows [0,1,2], [3,4,5], ...
    X, y = lag_design(values, 2), values[2:, 0]
    np.testing.assert_array_equal(X[0], [0, 1, 2, 3, 4, 5, 7, 8, 1])
    np.testing.assert_array_equal(y, [6, 9])
    assert X.shape == (2, 9)


def test_gap_cv_equals_direct_fits():
    rng = np.random.default_rng(8)
    X = np.column_stack([rng.normal(size=(600, 3)), np.ones(600)])
    y = X @ np.array([1.0, -2.0, 0.5, 3.0]) + rng.normal(size=600) * 0.1
    rows = least_squares_gap_cv(X, y, k=3, test_size=50, gap=5)
    for row, (fold, train_end, lo, hi) in zip(rows, gap_fold_slices(600, 3, 50, 5)):
        beta, *_ = np.linalg.lstsq(X[:train_end], y[:train_end], rcond=None)
        assert row["mse"] == pytest.approx(np.mean((y[lo:hi] - X[lo:hi] @ beta) ** 2), rel=1e-8)
    assert gap_fold_slices(600, 3, 50, 5)[0] == (0, 445, 450, 500)


def test_boosting_learns_and_stops_early():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(2000, 4))
    y = np.where(X[:, 0] > 0, 3.0, -1.0) + 0.5 * X[:, 1] + rng.normal(size=2000) * 0.1
    model = fit_boosted(X[:1600], y[:1600], X[1600:], y[1600:], rounds=100)
    pred = model.predict(X[1600:])
    assert np.mean((pred - y[1600:]) ** 2) < 0.5 * np.var(y[1600:])
    assert 1 <= model.best_round <= 100 and len(model.leaves) == model.best_round
    noisy = fit_boosted(X[:200], rng.normal(size=200), X[200:400], rng.normal(size=200), rounds=100, patience=10)
    assert noisy.best_round < 100


def test_boosting_round_trip_through_record():
    rng = np.random.default_rng(2)
    X = rng.normal(size=(300, 3))
    y = X[:, 0] * 2
    model = fit_boosted(X, y, rounds=20)
    again = BoostedTrees.from_record(model.to_record())
    np.testing.assert_array_equal(model.predict(X), again.predict(X))


def test_hannan_rissanen_one_step_accuracy_on_held_out_points():
    rng = np.random.default_rng(12)
    n = 3000
    e = rng.normal(size=n)
    x = np.zeros(n)
    for t in range(2, n):
        x[t] = 0.6 * x[t - 1] - 0.2 * x[t - 2] + e[t] + 0.4 * e[t - 1]
    x += 50.0
    origins = np.arange(2500, 2900)
    windows = np.stack([x[o - 240:o] for o in origins])
    fc, ok = arima.hannan_rissanen_one_step(windows)
    assert ok.all()
    err = x[origins] - fc
    naive = x[origins] - x[origins - 1]
    assert np.mean(err ** 2) < 1.25                      # innovation variance is 1
    assert np.mean(err ** 2) < 0.8 * np.mean(naive ** 2)


def test_arima_finds_global_maximum_near_cancellation():
    y = _simulate_arima(2500, 0.9, -0.93, 21)
    phi, theta, sigma2, ll, n_obs, converged = arima.fit_arima111(y)
    axis = np.linspace(-0.99, 0.99, 67)
    P, T = np.meshgrid(axis, axis, indexing="ij")
    grid, _ = arima.concentrated_loglik(y, P.ravel(), T.ravel())
    assert ll >= grid.max() - 1e-9
    assert ll == pytest.approx(arima.concentrated_loglik(y, np.array([phi]), np.array([theta]))[0][0], rel=1e-12)


def test_boosting_costs_few_passes_over_the_design():
    rng = np.random.default_rng(12)
    X = rng.integers(0, 24, (6000, 200)).astype(float)
    y = np.where(X[:, 3] > 20, 5.0, 0.0) + rng.normal(size=6000)
    cells = (X.astype(np.int64) + 24 * np.arange(200)).ravel()

    def seconds(call):
        start = time.process_time()
        call()
        return time.process_time() - start
    one = min(seconds(lambda: np.bincount(cells, np.repeat(y, 200))) for _ in range(5))
    fit = min(seconds(lambda: fit_boosted(X, y, rounds=40)) for _ in range(2))
    assert fit < 170 * one


def test_arima_fit_with_a_long_memory_costs_few_filter_passes():
    rng = np.random.default_rng(5)
    n, phi, theta = 12000, 0.94, -0.96
    e = rng.normal(size=n)
    w = np.zeros(n)
    for t in range(1, n):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1]
    y = 100.0 + np.cumsum(w)
    y[np.arange(n) % 24 >= 20] = np.nan                # closed hours

    def seconds(call):
        start = time.process_time()
        call()
        return time.process_time() - start
    one = min(seconds(lambda: arima.final_state(y, phi, theta)) for _ in range(5))
    assert min(seconds(lambda: arima.fit_arima111(y)) for _ in range(2)) < 220 * one


def test_boosting_counts_columns_with_few_values_together():
    rng = np.random.default_rng(14)
    X = np.column_stack([rng.integers(0, 2, (5000, 240)), rng.normal(size=5000)]).astype(float)
    X[:, 1:240] = X[:, :1]                             # one flag, many times
    y = 3.0 * X[:, 0] + X[:, 240] + 0.1 * rng.normal(size=5000)
    cells = (X[:, :240].astype(np.int64) + 2 * np.arange(240)).ravel()

    def seconds(call):
        start = time.process_time()
        call()
        return time.process_time() - start
    one = min(seconds(lambda: np.bincount(cells, np.repeat(y, 240))) for _ in range(5))
    assert min(seconds(lambda: fit_boosted(X, y, rounds=60)) for _ in range(2)) < 90 * one
    assert np.mean((fit_boosted(X, y).predict(X) - y) ** 2) < 0.1


def test_boosting_takes_counts_and_sums_in_one_pass():
    rng = np.random.default_rng(7)
    X, grad = np.column_stack([rng.normal(size=5000), rng.integers(0, 9, 5000), np.ones(5000)]), rng.normal(size=5000)
    hist, rows = _Histograms(X, X[:0]), np.flatnonzero(rng.random(5000) < 0.3)
    counts, sums = hist.counts_and_sums(rows, hist.joined(grad))
    for f, edges in enumerate(hist.edges):
        below = X[rows, f][:, None] < edges
        at = slice(hist.first[f], hist.first[f] + len(edges))
        np.testing.assert_array_equal(counts[at], below.sum(axis=0))
        np.testing.assert_allclose(sums[at], grad[rows] @ below, atol=1e-4)


def test_likelihood_is_joined_in_few_rounds_however_long_the_memory(monkeypatch):
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(size=3000))
    y[rng.random(3000) < 0.4] = np.nan                       # made-up holes, many with a single value between them
    y[1000:1200:2] = np.nan
    phi, theta = np.array([0.9998, -0.5, 0.97, 0.0]), np.array([-0.9999, 0.3, -0.98, 0.0])
    rounds, join = [], arima._join_known
    monkeypatch.setattr(arima, "_join_known", lambda *pair: rounds.append(1) or join(*pair))
    ss, logf = arima._Runs(y).sums(phi, theta)
    assert 0 < len(rounds) <= 12
    for i, (p, t) in enumerate(zip(phi, theta)):
        assert (ss[i], logf[i]) == pytest.approx(arima._scalar_filter(y.tolist(), p, t)[:2], rel=1e-9)
