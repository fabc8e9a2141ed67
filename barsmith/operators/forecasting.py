"""Per-series forecasting kernels: design matrices, fold scoring and recursive rollouts.

These functions work on one series' rows in NumPy and are called from
``applyInPandas``/``cogroup`` kernels keyed by symbol; a series is bounded by
the calendar.  Rows cross into Python narrow (the c values of each row), and
the (h+1)*c wide design matrices are built here rather than shuffled.
"""

from __future__ import annotations

import numpy as np

from barsmith.operators.boosting import BoostedTrees, fit_boosted
from barsmith.operators.indicators import INDICATOR_COLUMNS, IndicatorState

EPS_MAPE = 2.220446049250313e-16
# Row layout of the close model (target first) and of the volume model.
CLOSE_ROW = ["close_diff", "high", "low", "open", "volume", *INDICATOR_COLUMNS]


def lag_design(rows: np.ndarray, h: int) -> np.ndarray:
    """Model inputs of every row that has ``h`` rows before it, one design row each.

    ``rows`` holds the target in its first column.  A design row lists the h
    previous rows whole, oldest first, then the row's own inputs (all but the
    target), then 1.0.  Training, scoring and rollouts all build inputs here.
    """
    n, c = rows.shape
    count = max(n - h, 0)
    design = np.ones((count, (h + 1) * c))
    for k in range(h):
        design[:, k * c:(k + 1) * c] = rows[k:k + count]
    design[:, h * c:-1] = rows[h:, 1:]
    return design


def scores(y: np.ndarray, yhat: np.ndarray) -> dict:
    """MSE, MAE, MAPE (fraction) and R^2 (1 - SSE/SST; 1 or 0 when SST is 0)."""
    err = y - yhat
    sse = float(err @ err)
    sst = float(((y - y.mean()) ** 2).sum()) if len(y) else 0.0
    r2 = (1.0 if sse == 0 else 0.0) if sst == 0 else 1.0 - sse / sst
    return {"mse": float(np.mean(err ** 2)), "mae": float(np.mean(np.abs(err))),
            "mape": float(np.mean(np.abs(err) / np.maximum(np.abs(y), EPS_MAPE))), "r2": r2}


def gap_fold_slices(n: int, k: int = 20, test_size: int = 240, gap: int = 24):
    """(fold, train_end, test_start, test_end) position bounds (end exclusive); none when n is too short."""
    if n < k * test_size + gap + 1:
        return []
    out = []
    for j in range(k):
        test_start = n - (k - j) * test_size
        out.append((j, test_start - gap, test_start, test_start + test_size))
    return out


def least_squares_gap_cv(X: np.ndarray, y: np.ndarray, k: int = 20, test_size: int = 240, gap: int = 24):
    """Score a minimum-norm least-squares fit on every gap fold.

    Training sets are growing prefixes, so one QR factor of [X | y] is updated
    fold by fold with only the rows added since the previous fold.  Each fold
    then solves the small triangular system by SVD with the same cut-off as
    ``numpy.linalg.lstsq`` on the full training matrix, which gives the same
    minimum-norm solution.
    """
    rows = []
    n_feat = X.shape[1]
    R = None
    done = 0
    for fold, train_end, lo, hi in gap_fold_slices(len(y), k, test_size, gap):
        block = np.column_stack([X[done:train_end], y[done:train_end]])
        R = np.linalg.qr(block if R is None else np.vstack([R, block]), mode="r")
        done = train_end
        cutoff = np.finfo(float).eps * max(train_end, n_feat)
        beta, *_ = np.linalg.lstsq(R[:, :n_feat], R[:, n_feat], rcond=cutoff)
        rows.append({"fold": fold, "n_test": hi - lo, **scores(y[lo:hi], X[lo:hi] @ beta)})
    return rows


def trainable(values: np.ndarray, h: int, train_fraction: float = 0.8) -> bool:
    """Whether the training side of ``split_embed_fit`` has at least one embedded row; else there is no model."""
    return int(np.floor(train_fraction * len(values))) > h


def split_embed_fit(values: np.ndarray, h: int, train_fraction: float = 0.8, **params):
    """First floor(f*n) rows train and the rest stop early; each side embedded separately.

    Returns (model, n_train_rows, X_stop, y_stop).
    """
    cut = int(np.floor(train_fraction * len(values)))
    train, stop = values[:cut], values[cut:]
    X_stop, y_stop = lag_design(stop, h), stop[h:, 0]
    return fit_boosted(lag_design(train, h), train[h:, 0], X_stop, y_stop, **params), cut, X_stop, y_stop


def _predict_next(model: BoostedTrees, window: np.ndarray, inputs) -> float:
    """Predict the target that goes with ``inputs`` and move ``window`` (h + 1 rows) on by that row."""
    window[:-1] = window[1:]
    window[-1, 1:] = inputs
    window[-1, 0] = model.predict(lag_design(window, len(window) - 1)[0])[0]
    return float(window[-1, 0])


def volume_rollout(model: BoostedTrees, history: np.ndarray, future_features: np.ndarray, h: int) -> np.ndarray:
    """Recursive volume forecasts.

    ``history`` holds the last rows (clean_volume then the 17 calendar inputs),
    ``future_features`` one row of 17 scaled calendar inputs per step.  Each
    step's prediction becomes the newest lag of the next; nothing is clipped.
    """
    window = np.vstack([history[-h:][:1], history[-h:]]).astype(float)
    return np.array([_predict_next(model, window, inputs) for inputs in future_features])


def close_rollout(model: BoostedTrees, history_rows: np.ndarray, last_close: float, state: IndicatorState,
                  last_indicators: dict, high: np.ndarray, low: np.ndarray, volume: np.ndarray, h: int) -> np.ndarray:
    """Recursive close forecasts with indicators updated from forecast levels.

    ``history_rows`` are the last model rows in CLOSE_ROW order (indicators of
    the previous row).  At each step the inputs are the auxiliary high, low and
    volume forecasts, open = the previous close level and the indicators as of
    the previous step; the predicted difference is added to the previous level,
    and the indicator state is advanced with the new level.
    """
    window = np.vstack([history_rows[-h:][:1], history_rows[-h:]]).astype(float)
    level, indicators = float(last_close), last_indicators
    levels = np.empty(len(high))
    for s in range(len(high)):
        known = [np.nan if indicators[c] is None else indicators[c] for c in INDICATOR_COLUMNS]
        level += _predict_next(model, window, [high[s], low[s], level, volume[s], *known])
        levels[s] = level
        indicators = state.update(level, float(high[s]), float(low[s]))
    return levels
