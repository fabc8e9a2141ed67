"""Plug-in forecast models: fit on bar history, save, reload, predict on a horizon.

A plug-in implements :class:`SeriesModel`.  Fitting produces a per-symbol
parameter table (a DataFrame), so saving and loading are plain Parquet writes
and reads of that table, and prediction is a join of the horizon to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SeriesModel:
    """Interface of a plug-in forecaster keyed by ``symbol``."""

    name = "model"

    def fit(self, history: DataFrame) -> "SeriesModel":
        raise NotImplementedError

    def predict(self, horizon: DataFrame) -> DataFrame:
        """``horizon`` rows (with ``symbol``) plus a ``forecast`` column."""
        raise NotImplementedError

    def save(self, path: str) -> None:
        raise NotImplementedError

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeriesModel":
        raise NotImplementedError


class LastValueModel(SeriesModel):
    """Forecasts every step with the last observed value of ``column``."""

    name = "last_value"

    def __init__(self, column: str = "close", params: DataFrame | None = None):
        self.column = column
        self.params = params

    def fit(self, history: DataFrame) -> "LastValueModel":
        last = history.filter(F.col(self.column).isNotNull()).groupBy("symbol").agg(
            F.max_by(self.column, "ts").alias("last_value"), F.max("ts").alias("fitted_through"))
        return LastValueModel(self.column, last)

    def predict(self, horizon: DataFrame) -> DataFrame:
        return (horizon.join(self.params.select("symbol", "last_value"), "symbol", "left")
                .withColumnRenamed("last_value", "forecast"))

    def save(self, path: str) -> None:
        self.params.withColumn("column", F.lit(self.column)).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LastValueModel":
        params = spark.read.parquet(path)
        column = params.select("column").first()
        return LastValueModel(column[0] if column else "close", params.drop("column"))
