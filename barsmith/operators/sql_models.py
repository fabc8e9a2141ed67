"""Forecast models that analysts call from SQL, one series at a time.

A model is a plain function ``model(months, values, month) -> forecast``.
``months`` numbers the known months (year * 12 + month) in ascending order.
Registered as ``drift``, it is called on any table whose last two columns are
a date and a value, and whose other columns name the series::

    SELECT * FROM drift(TABLE(prices) PARTITION BY symbol, currency)

Rows without a value are the months to forecast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import AnalyzeArgument, AnalyzeResult, udtf
from pyspark.sql.types import DoubleType, StructType

from barsmith.session import ship_package

Model = Callable[[list[int], list[float], int], float]


def last_value(months: list[int], values: list[float], month: int) -> float:
    return values[-1]


def drift(months: list[int], values: list[float], month: int) -> float:
    """The last value, moved on by the mean monthly change since the first."""
    span = months[-1] - months[0]
    return values[-1] + ((values[-1] - values[0]) * (month - months[-1]) / span if span else 0.0)


def seasonal(months: list[int], values: list[float], month: int) -> float:
    """The latest value of the same month of the year, or the last value if there is none."""
    return next((v for m, v in zip(reversed(months), reversed(values)) if (m - month) % 12 == 0), values[-1])


MODELS: dict[str, Model] = {"drift": drift, "last_value": last_value, "seasonal": seasonal}


def table_function(model: Model):
    """A table function that forecasts with ``model``: series columns, date, ``forecast``.

    A series without any value gets null forecasts.  Months may come in any order.
    """
    class Forecast:
        @staticmethod
        def analyze(series: AnalyzeArgument) -> AnalyzeResult:
            return AnalyzeResult(StructType(series.dataType.fields[:-1]).add("forecast", DoubleType()))

        def __init__(self):
            self.known, self.asked = [], []

        def eval(self, row):
            *_, date, value = row
            month = date.year * 12 + date.month
            if value is None:
                self.asked.append((month, tuple(row)[:-1]))
            else:
                self.known.append((month, float(value)))

        def terminate(self):
            months, values = map(list, zip(*sorted(self.known))) if self.known else ([], [])
            for month, key in self.asked:
                yield *key, float(model(months, values, month)) if months else None

    return udtf(Forecast)


def register_models(spark: SparkSession, models: dict[str, Model] | None = None) -> None:
    """Make ``models`` (default: the three above) callable in SQL by their names."""
    ship_package(spark)
    for name, model in (models or MODELS).items():
        spark.udtf.register(name, table_function(model))


def forecast_series(series: DataFrame, keys: list[str], model: Model) -> DataFrame:
    """The library call of the same function: ``series`` has ``keys``, a date and a value."""
    ship_package(series.sparkSession)
    return table_function(model)(series.asTable().partitionBy(*keys))
