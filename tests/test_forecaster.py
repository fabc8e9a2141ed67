"""Forecaster, rolling backtest and monthly report on small series made up here."""

import os
import uuid

import numpy as np
import pandas as pd
import pytest

from barsmith.operators.forecasting import CLOSE_ROW, close_rollout, volume_rollout
from barsmith.operators.indicators import INDICATOR_COLUMNS, IndicatorState
from barsmith.operators.plugin import LastValueModel
from barsmith.plans.common import OHLCV
from barsmith.plans.forecaster import Forecaster, fit_models, forecast_steps, next_hours
from barsmith.session import work_root

BAR_SCHEMA = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double"


def made_up_bars(symbol, n, level=100.0, start="2024-01-01", seed=0):
    rng = np.random.default_rng(seed)
    close = level + np.cumsum(rng.normal(0, 0.2, n))
    return pd.DataFrame({"symbol": symbol, "ts": pd.date_range(start, periods=n, freq="h"), "open": close - 0.1, "high": close + 0.5,
                         "low": close - 0.5, "close": close, "volume": rng.integers(100, 200, n).astype(float)})[OHLCV]


@pytest.fixture
def store(spark):
    return os.path.join(work_root(spark), "test-forecaster-" + uuid.uuid4().hex)


class Recorder:
    """Stands in for a fitted model: keeps what it is asked and answers with a fixed number."""

    def __init__(self):
        self.seen = []

    def predict(self, x):
        self.seen.append(np.array(x))
        return np.array([2.0])


def test_rollouts_feed_predictions_back():
    model, history = Recorder(), np.arange(12.0).reshape(4, 3)
    out = volume_rollout(model, history, np.array([[20.0, 21.0], [30.0, 31.0]]), 2)
    assert out.tolist() == [2.0, 2.0]
    assert model.seen[0].tolist() == [6, 7, 8, 9, 10, 11, 20, 21, 1]
    assert model.seen[1].tolist() == [9, 10, 11, 2, 20, 21, 30, 31, 1]

    model, rows = Recorder(), np.arange(3.0 * len(CLOSE_ROW)).reshape(3, -1)
    state, known = IndicatorState(), dict.fromkeys(INDICATOR_COLUMNS, 7.0)
    levels = close_rollout(model, rows, 50.0, state, known, np.array([60.0, 61.0]), np.array([40.0, 41.0]), np.array([5.0, 6.0]), 1)
    assert levels.tolist() == [52.0, 54.0]
    assert model.seen[0].tolist() == [*rows[-1], 60, 40, 50, 5, *[7.0] * 6, 1]
    assert model.seen[1][:5].tolist() == [2, 60, 40, 50, 5] and model.seen[1][11:15].tolist() == [61, 41, 52, 6]


def test_short_histories_have_no_model_and_no_forecast(spark, store):
    lengths = [1, 25, 32, 33, 50, 60, 66, 67, 68, 90]
    bars = spark.createDataFrame(pd.concat([made_up_bars(f"S{n}", n) for n in lengths]), BAR_SCHEMA)
    saved = Forecaster.train(bars, store)
    models = saved.summary().toPandas()
    steps = next_hours(bars, 2)
    served = saved.forecast(bars, steps).toPandas()
    direct = forecast_steps(bars, fit_models(bars), steps).toPandas()
    key = ["symbol", "step"]
    pd.testing.assert_frame_equal(served.sort_values(key).reset_index(drop=True), direct.sort_values(key).reset_index(drop=True))
    assert len(served) == 2 * len(lengths)
    for model, column in (("volume", "volume"), ("close", "forecast")):
        have = set(models[models.model == model]["symbol"])
        assert have == set(served[served[column].notna()]["symbol"])
        assert "S90" in have and "S25" not in have
    assert "S33" in set(models[models.model == "volume"]["symbol"]) and "S32" not in set(models[models.model == "volume"]["symbol"])


def test_serving_starts_from_current_bars_and_newest_store(spark, store):
    early = made_up_bars("A", 120)
    later = made_up_bars("A", 60, level=300.0, start="2024-01-06", seed=1)
    old = spark.createDataFrame(early, BAR_SCHEMA)
    Forecaster.train(old, store)
    now = spark.createDataFrame(pd.concat([early, later]), BAR_SCHEMA)
    first = Forecaster(spark, store).forecast(now, next_hours(now, 1)).toPandas().iloc[0]
    last = later.iloc[-1]
    assert abs(first["high"] - last["high"]) < 5 and abs(first["low"] - last["low"]) < 5
    assert first["ts"] == last["ts"] + pd.Timedelta(hours=1)
    # a version that was never published does not count; a newly published one replaces the old
    fit_models(old, ["close"])["close"].limit(0).write.parquet(os.path.join(store, "stopped", "close"))
    assert Forecaster(spark, store).summary().count() == 4
    Forecaster.train(spark.createDataFrame(made_up_bars("B", 120), BAR_SCHEMA), store)
    assert {r["symbol"] for r in Forecaster(spark, store).summary().collect()} == {"B"}


def test_custom_models(spark, store):
    bars = spark.createDataFrame(made_up_bars("A", 90), BAR_SCHEMA)
    last = made_up_bars("A", 90).iloc[-1]
    Forecaster.train(bars, store, {t: LastValueModel(t) for t in ("high", "low", "volume")})
    fed = Forecaster(spark, store, dict.fromkeys(("high", "low", "volume"), LastValueModel)).forecast(bars, next_hours(bars)).toPandas()
    assert len(fed) == 25 and fed["forecast"].notna().all()
    for column in ("high", "low", "volume"):
        assert (fed[column] == last[column]).all()
    Forecaster.train(bars, store, {"close": LastValueModel("close")})
    own = Forecaster(spark, store, {"close": LastValueModel}).create_forecast(bars, 24).toPandas()
    assert len(own) == 25 and (own["forecast"] == last["close"]).all()


def test_rolling_forecast_does_not_see_its_own_value(spark):
    from barsmith.plans.arima import rolling_forecasts
    rows = made_up_bars("A", 300)
    rows = rows.drop(index=[100, 101, 296, 297, 298])       # the last value follows a hole
    changed = rows.copy()
    changed.loc[299, "close"] += 500
    a, b = (rolling_forecasts(spark.createDataFrame(r, BAR_SCHEMA)).toPandas().sort_values("origin_ts") for r in (rows, changed))
    assert len(a) == 57 and a["fitted"].all()
    np.testing.assert_array_equal(a["forecast"], b["forecast"])
    assert b["actual"].iloc[-1] == a["actual"].iloc[-1] + 500


def test_stationarity_report_keeps_short_series(spark, tmp_path):
    from barsmith.plans.monthly import stationarity_report
    panel = pd.DataFrame([["A", "1/1/2020", "1,5", "2", "3", "4", "5"]], columns=["symbol", "month_date", "usd", "eur", "jpy", "cny", "rub"])
    spark.createDataFrame(panel).write.parquet(str(tmp_path / "currency_panel.parquet"))
    out = stationarity_report(spark, str(tmp_path)).toPandas()
    assert len(out) == 15 and set(out.groupby("currency")["stage"].nunique()) == {3}
    assert out[["adf_stat", "p_value", "used_lag", "stationary"]].isna().all().all()
