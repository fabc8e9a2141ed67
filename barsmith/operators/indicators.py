"""Technical indicators: EMA, RSI, ATR and MACD over each symbol's bars.

Each indicator is a first-order recurrence (every value depends on the
previous output), which no Spark window frame can express.  They therefore
share one kernel run by ``groupBy(symbol).applyInPandas``: Spark shuffles the
bars by symbol, sorts each symbol's rows by time inside the task, and the
kernel runs the recurrences with pandas' compiled exponential smoothing.

A group is one symbol's clean bar series, at most one bar per hour, so its
size is bounded by the calendar (about 8,800 bars a year) and not by the data
volume: more data means more symbols, hence more groups spread across tasks.
Only the columns the kernel needs cross into Python.

Definitions (rows counted per symbol in time order, not hours):

* EMA(n): e1 = x1, e_t = e_{t-1} + a (x_t - e_{t-1}), a = 2/(n+1).
* RSI(n): gains and losses of close (both 0 on row 1) smoothed with a = 1/n
  from their first value; 100 - 100/(1 + gain/loss), 100 when loss is 0.
* ATR(n): true range is the largest of high - low and the distances of high
  and low from the previous close (row 1: high - low).  Rows 1..n-1 are 0,
  row n is the mean of the first n ranges, then (prev*(n-1) + range)/n.
* MACD(f, s, g): EMA_f - EMA_s of close; signal is EMA_g of MACD started at
  row s; histogram is MACD - signal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

INDICATOR_COLUMNS = ["ema20", "rsi14", "atr14", "macd", "macd_signal", "macd_hist"]


def ema_values(x: np.ndarray, alpha: float) -> np.ndarray:
    """e1 = x1; e_t = (1 - alpha) e_{t-1} + alpha x_t."""
    if len(x) == 0:
        return np.array([], dtype=float)
    return pd.Series(x, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy()


def ema_column(close: np.ndarray, window: int) -> np.ndarray:
    """EMA with a = 2/(window+1), null on the first window-1 rows."""
    out = ema_values(close, 2.0 / (window + 1))
    out[: window - 1] = np.nan
    return out


def rsi_column(close: np.ndarray, window: int = 14) -> np.ndarray:
    n = len(close)
    change = np.diff(close, prepend=np.nan)
    if n:
        change[0] = 0.0
    gain = ema_values(np.clip(change, 0.0, None), 1.0 / window)
    loss = ema_values(np.clip(-change, 0.0, None), 1.0 / window)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(loss == 0.0, 100.0, 100.0 - 100.0 / (1.0 + gain / np.where(loss == 0.0, 1.0, loss)))
    rsi = rsi.astype(float)
    rsi[: window - 1] = np.nan
    return rsi


def true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    prev = np.concatenate([[np.nan], close[:-1]]) if len(close) else close
    spread = high - low
    with np.errstate(invalid="ignore"):
        tr = np.fmax(spread, np.fmax(np.abs(high - prev), np.abs(low - prev)))
    if len(tr):
        tr[0] = spread[0]
    return tr


def atr_column(high: np.ndarray, low: np.ndarray, close: np.ndarray, window: int = 14) -> np.ndarray:
    tr = true_range(high, low, close)
    out = np.zeros(len(tr))
    if len(tr) >= window:
        seeded = tr[window - 1:].copy()
        seeded[0] = tr[:window].mean()
        out[window - 1:] = ema_values(seeded, 1.0 / window)
    return out


def macd_columns(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    n = len(close)
    line = ema_values(close, 2.0 / (fast + 1)) - ema_values(close, 2.0 / (slow + 1))
    line[: slow - 1] = np.nan
    sig = np.full(n, np.nan)
    if n >= slow:
        sig[slow - 1:] = ema_values(line[slow - 1:], 2.0 / (signal + 1))
        sig[: slow + signal - 2] = np.nan
    return line, sig, line - sig


def indicator_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    """Kernel: one symbol's bars (any order) to the same rows plus six indicators."""
    pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
    close = pdf["close"].to_numpy(dtype=float)
    high = pdf["high"].to_numpy(dtype=float)
    low = pdf["low"].to_numpy(dtype=float)
    macd, signal, hist = macd_columns(close)
    return pdf.assign(
        ema20=ema_column(close, 20),
        rsi14=rsi_column(close, 14),
        atr14=atr_column(high, low, close, 14),
        macd=macd, macd_signal=signal, macd_hist=hist,
    )


def add_indicators(bars: DataFrame, keys=("symbol",), ts: str = "ts") -> DataFrame:
    """Add ema20, rsi14, atr14, macd, macd_signal and macd_hist to clean bars.

    ``bars`` needs ``keys``, ``ts``, ``high``, ``low`` and ``close``; every
    other column passes through unchanged.  Time filters belong *after* this
    step: filtering first would change each recurrence's seed.
    """
    schema = StructType(list(bars.schema.fields) + [StructField(c, DoubleType()) for c in INDICATOR_COLUMNS])
    out = bars.groupBy(*keys).applyInPandas(indicator_frame, schema)
    # NaN produced in pandas is a missing value in this library.
    return out.select(*[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in INDICATOR_COLUMNS else F.col(c)
                        for c in out.columns])


class IndicatorState:
    """The recurrence state of all six indicators for one series, updated a bar at a time.

    It reproduces :func:`indicator_frame` exactly (same seeds and warm-up
    rules) without the series' history, so forecasts and streams can extend
    the indicators of a series by carrying this small state.
    """

    FIELDS = ["n", "prev_close", "ema12", "ema20", "ema26", "gain", "loss", "atr", "tr_sum", "signal"]

    def __init__(self, **values):
        for f in self.FIELDS:
            setattr(self, f, values.get(f, 0.0 if f != "n" else 0))

    def as_dict(self) -> dict:
        return {f: getattr(self, f) for f in self.FIELDS}

    def update(self, close: float, high: float, low: float) -> dict:
        """Add one bar; returns its indicator values (None during warm-up)."""
        self.n += 1
        n = self.n
        if n == 1:
            self.ema12 = self.ema20 = self.ema26 = close
            self.gain = self.loss = 0.0
            tr = high - low
        else:
            self.ema12 += (close - self.ema12) * (2.0 / 13.0)
            self.ema20 += (close - self.ema20) * (2.0 / 21.0)
            self.ema26 += (close - self.ema26) * (2.0 / 27.0)
            change = close - self.prev_close
            self.gain += (max(change, 0.0) - self.gain) / 14.0
            self.loss += (max(-change, 0.0) - self.loss) / 14.0
            tr = max(high - low, abs(high - self.prev_close), abs(low - self.prev_close))
        if n < 14:
            self.tr_sum += tr
            atr = 0.0
        elif n == 14:
            self.atr = (self.tr_sum + tr) / 14.0
            atr = self.atr
        else:
            self.atr += (tr - self.atr) / 14.0
            atr = self.atr
        macd = self.ema12 - self.ema26
        if n == 26:
            self.signal = macd
        elif n > 26:
            self.signal += (macd - self.signal) * 0.2
        self.prev_close = close
        rsi = 100.0 if self.loss == 0 else 100.0 - 100.0 / (1.0 + self.gain / self.loss)
        return {
            "ema20": self.ema20 if n >= 20 else None,
            "rsi14": rsi if n >= 14 else None,
            "atr14": atr,
            "macd": macd if n >= 26 else None,
            "macd_signal": self.signal if n >= 34 else None,
            "macd_hist": (macd - self.signal) if n >= 34 else None,
        }

    @classmethod
    def from_history(cls, close, high, low) -> "IndicatorState":
        state = cls()
        for c, h, lo in zip(close, high, low):
            state.update(float(c), float(h), float(lo))
        return state
