"""Least-squares models fitted per series (or per series and fold) and scored in Spark.

Fitting groups design rows by key and solves each small system in NumPy
(``lstsq``: the minimum-norm solution when the design is singular, so
predictions are unique).  A group is one series' design rows, bounded by the
series' calendar length.  Scoring joins the coefficient row back and forms the
dot product with native array functions, so prediction never leaves the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.operators.joins import spread_groups


def _key_schema(df: DataFrame, keys) -> str:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return ", ".join(f"{k} {types[k]}" for k in keys)


def fit_least_squares(design: DataFrame, keys=("symbol",), features: str = "features", label: str = "label") -> DataFrame:
    """Per key: ``n_rows``, ``coefficients`` (feature order) and in-sample ``rmse``."""
    key_list = list(keys)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        X = np.vstack(pdf[features].to_numpy()).astype(float)
        y = pdf[label].to_numpy(dtype=float)
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        resid = y - X @ beta
        row = {k: pdf[k].iloc[0] for k in key_list}
        row.update(n_rows=len(y), coefficients=beta.tolist(), rmse=float(np.sqrt(np.mean(resid ** 2))))
        return pd.DataFrame([row], columns=key_list + ["n_rows", "coefficients", "rmse"])

    schema = _key_schema(design, key_list) + ", n_rows bigint, coefficients array<double>, rmse double"
    return spread_groups(design.select(*keys, features, label), *keys).groupBy(*keys).applyInPandas(kernel, schema)


def dot(a, b) -> Column:
    """Dot product of two array<double> columns of equal length."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def predict_linear(design: DataFrame, fits: DataFrame, keys=("symbol",), features: str = "features",
                   out: str = "prediction") -> DataFrame:
    """Add ``out`` = features . coefficients, matching each row to its key's fit."""
    return (design.join(fits.select(*keys, "coefficients"), list(keys), "inner")
            .withColumn(out, dot(features, "coefficients")).drop("coefficients"))


# ---------------------------------------------------------------------------
# Designs of any length: small triangular factors that can be merged
# ---------------------------------------------------------------------------

def triangular_factors(design: DataFrame, keys, part: Column, features: str = "features", label: str = "label") -> DataFrame:
    """``keys, part, n_rows, factor``: the R factor of [features | label], row by row, for each part of the design.

    A part should fit into one task.  R stands for its rows in every least-squares fit.
    """
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = np.column_stack([np.vstack(pdf[features].to_numpy()).astype(float), pdf[label].to_numpy(float)])
        factor = np.linalg.qr(rows, mode="r")
        return pd.DataFrame({**{k: pdf[k].iloc[:1] for k in keys}, "part": pdf["part"].iloc[:1], "n_rows": len(rows), "factor": [factor.ravel()]})

    parts = design.select(*keys, part.cast("long").alias("part"), features, label)
    return parts.groupBy(*keys, "part").applyInPandas(kernel, _key_schema(design, keys) + ", part long, n_rows long, factor array<double>")


def _stack(factors: pd.Series, width: int) -> np.ndarray:
    return np.concatenate([np.asarray(f, float).reshape(-1, width) for f in factors])


def merge_factors(factors: DataFrame, keys, width: int, fan_in: int = 64) -> DataFrame:
    """One factor per key from those of its parts, merged ``fan_in`` parts at a time and then altogether."""
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        factor = np.linalg.qr(_stack(pdf["factor"], width), mode="r")
        return pd.DataFrame({**{k: pdf[k].iloc[:1] for k in keys}, "part": pdf["part"].iloc[:1], "n_rows": pdf["n_rows"].sum(), "factor": [factor.ravel()]})

    schema = _key_schema(factors, keys) + ", part long, n_rows long, factor array<double>"
    some = factors.withColumn("part", F.floor(F.col("part") / fan_in).cast("long")).groupBy(*keys, "part").applyInPandas(kernel, schema)
    return some.groupBy(*keys).applyInPandas(kernel, schema).drop("part")


def solve_factor(factor: np.ndarray, n_rows: int) -> np.ndarray:
    """The minimum-norm coefficients that ``lstsq`` finds on the ``n_rows`` rows behind ``factor``."""
    return np.linalg.lstsq(factor[:, :-1], factor[:, -1], rcond=np.finfo(float).eps * max(n_rows, factor.shape[1] - 1))[0]


def fit_walk_forward(factors: DataFrame, key: str, period: str, width: int, least_rows: int) -> DataFrame:
    """``key, period, n_train, coefficients``: for every period a fit on all earlier ones, given one factor per key and period.

    Periods with under ``least_rows`` earlier rows have no fit.  A key's factors are few: one small matrix a period.
    """
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, rows, total, n = pdf.sort_values(period), [], np.zeros((0, width)), 0
        for at, factor, more in zip(pdf[period], pdf["factor"], pdf["n_rows"]):
            if n >= least_rows:
                rows.append((pdf[key].iloc[0], at, n, solve_factor(total, n)))
            total, n = np.linalg.qr(np.vstack([total, _stack([factor], width)]), mode="r"), n + more
        return pd.DataFrame(rows, columns=[key, period, "n_train", "coefficients"])

    return factors.groupBy(key).applyInPandas(kernel, _key_schema(factors, [key, period]) + ", n_train long, coefficients array<double>")
