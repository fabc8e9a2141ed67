"""Models called from SQL and the pooled close model, on made-up series."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from barsmith.operators.sql_models import MODELS, forecast_series, register_models
from barsmith.plans.indicators import CLOSE_MODEL_COLUMNS
from barsmith.plans.model_comparison import compare_models, compare_pooled, past_design, pooled_cases, train_pooled


@pytest.fixture(scope="module")
def monthly(spark):
    """A line, a yearly pattern, a single known month, a series without any, and holes."""
    rows = []
    for i in range(60):
        month = (pd.Timestamp("2018-01-31") + pd.offsets.MonthEnd(i)).date()
        rows += [("A", "EUR", month, 10.0 + 2 * i), ("A", "USD", month, None if i % 11 == 5 else float(i % 12)), ("B", "USD", month, 7.0 if i > 47 else None)]
    return spark.createDataFrame(rows, "symbol string, currency string, month_end date, value double").persist()


def test_sql_call_equals_library_call(spark, monthly):
    register_models(spark, {"doubled": lambda months, values, month: 2 * values[-1], **MODELS})
    for name, model in MODELS.items():
        in_sql = spark.sql(f"SELECT * FROM {name}(TABLE({{t}}) PARTITION BY (symbol, currency))", t=monthly)
        assert sorted(map(str, in_sql.collect())) == sorted(map(str, forecast_series(monthly, ["symbol", "currency"], model).collect()))
    other = spark.sql("SELECT * FROM doubled(TABLE(SELECT 1L AS id, d, v FROM VALUES (date'2020-01-31', 3.0D), (date'2020-02-29', null) AS t(d, v)) PARTITION BY id)")
    assert [tuple(r) for r in other.collect()] == [(1, date(2020, 2, 29), 6.0)]


def test_best_model_of_each_series(monthly):
    found = {(r.symbol, r.currency, r.model): r for r in compare_models(monthly).collect()}
    assert {k for k, r in found.items() if r.is_best} == {("A", "EUR", "drift"), ("A", "USD", "seasonal")}        # B has no month to learn from
    assert found["A", "EUR", "drift"].mae < 1e-9 and found["A", "USD", "seasonal"].mae == 0 and found["A", "EUR", "last_value"].mae == 13.0
    assert {r.n_test for r in found.values() if r.currency == "EUR"} == {12}


def model_rows(spark, symbols, shift=0.0):
    rng, frames = np.random.default_rng(6), []
    for symbol, (start, n) in symbols.items():
        ts = pd.date_range(start, periods=n, freq="h")
        values = pd.DataFrame(rng.normal(0, 1, (n, len(CLOSE_MODEL_COLUMNS))), columns=CLOSE_MODEL_COLUMNS).assign(atr14=2.0, volume=5.0)
        values["close_diff"] = np.where(values["macd"].shift(1) > 0, 3.0, -3.0) + np.where(ts >= "2024-07-01", shift, 0.0)
        frames.append(values.assign(symbol=symbol, ts=ts))
    types = ", ".join(f"{c} double" for c in CLOSE_MODEL_COLUMNS)
    return spark.createDataFrame(pd.concat(frames), f"{types}, symbol string, ts timestamp_ntz")


def test_pooled_model_also_forecasts_young_symbols(spark, tmp_path):
    rows = model_rows(spark, {"A": ("2024-06-15", 600), "B": ("2024-06-20", 600), "NEW": ("2024-07-02", 60), "SHORT": ("2024-06-30 20:00", 60)})
    found = {r.symbol: r for r in compare_pooled(rows, str(tmp_path / "model")).collect()}
    assert found["NEW"].n_train == 0 and found["NEW"].linear_mse is None and found["NEW"].n_test == 57
    assert found["SHORT"].n_train == 1 and found["SHORT"].linear_mae is None
    for symbol in ("A", "B", "NEW"):
        assert found[symbol].pooled_mse < 0.3 * found[symbol].naive_mae ** 2
    assert found["A"].n_train == 16 * 24 - 3 and found["A"].pooled_mse < found["A"].linear_mse


def test_test_rows_change_no_model_and_reloading_no_forecast(spark, tmp_path):
    forecasts = []
    for name, shift in (("one", 0.0), ("two", 50.0)):
        cases = past_design(model_rows(spark, {"A": ("2024-06-15", 600)}, shift))
        train_pooled(cases.filter("NOT is_test"), str(tmp_path / name))
        model = PipelineModel.load(str(tmp_path / name))
        model.write().save(str(tmp_path / f"{name}-again"))
        seen = past_design(model_rows(spark, {"A": ("2024-06-15", 300)}))
        forecasts += [m.transform(seen).orderBy("ts").toPandas().forecast.tolist() for m in (model, PipelineModel.load(str(tmp_path / f"{name}-again")))]
    assert forecasts[0] == forecasts[1] == forecasts[2] == forecasts[3]


def test_no_part_of_the_pooled_cases_holds_most_symbols(spark):
    cases = pooled_cases(model_rows(spark, {f"S{i}": ("2024-06-15", 50) for i in range(24)}))
    parts = [r["count"] for r in cases.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 24 * 47 and max(parts) <= sum(parts) // 4
