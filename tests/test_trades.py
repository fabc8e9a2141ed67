"""Trade jobs on made-up series that are cut into many small blocks."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.operators.linear import merge_factors, solve_factor, triangular_factors
from barsmith.plans.trades import screen_trades

TICKS = "tick_id long, symbol string, ts timestamp_ntz, price double, size double, received_at timestamp_ntz"


def test_merged_factors_of_a_singular_design(spark):
    rng = np.random.default_rng(4)
    X = rng.normal(0, 1, (90, 4)) * [1, 100, 0.01, 1]
    X[:, 3] = X[:, 0] + X[:, 1]
    y = rng.normal(0, 1, 90)
    design = spark.createDataFrame([("A", i, x.tolist(), float(v)) for i, (x, v) in enumerate(zip(X, y))], "symbol string, i long, features array<double>, label double")
    row = merge_factors(triangular_factors(design, ["symbol"], F.floor(F.col("i") / 7)), ["symbol"], 5, fan_in=3).first()
    expected = np.linalg.lstsq(X, y, rcond=None)[0]
    assert row.n_rows == 90
    np.testing.assert_allclose(solve_factor(np.reshape(row.factor, (-1, 5)), 90), expected, rtol=1e-6)


def test_first_delivery_decides_whether_a_trade_is_good(spark):
    day = lambda n: datetime(2024, 3, n)
    rows = [(i, "A", day(i), 10.0 + i / 10, 5.0, day(i)) for i in range(1, 10)]
    rows += [(20, "A", day(5), 99.0, 5.0, day(6)), (20, "A", day(5), 10.0, 5.0, day(7)), (21, "A", day(5), 0.0, 500.0, day(6)), (22, "B", day(5), None, None, day(6))]
    found = {r.tick_id: (r.reason, r.is_large) for r in screen_trades(spark.createDataFrame(rows, TICKS)).collect()}
    assert {k: v for k, v in found.items() if k > 9} == {20: ("misprint", False), 21: ("no price", True), 22: ("no price", False)}
    assert all(found[i] == (None, False) for i in range(1, 10))
