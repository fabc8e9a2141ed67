"""Number text that only looks like a number gives NULL; short histories give no model."""

import numpy as np
import pytest

from barsmith.functions.parsing import parse_grouped_number, parse_locale_number, parse_percent
from barsmith.operators.forecasting import lag_design, trainable


@pytest.mark.parametrize("parse, good, value", [
    (parse_locale_number, "28 147,1", 28147.1), (parse_grouped_number, "1,010.25", 1010.25), (parse_percent, " -0.61%", -0.61)])
def test_words_and_suffixes_give_null(spark, parse, good, value):
    texts = [good, "nan", "Infinity", "5d", "", None]          # made up for this test
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse("t")).collect()
    assert [r[0] for r in found] == [value] + [None] * 5


def test_a_model_needs_one_embedded_training_row():
    for n in range(25, 61):
        values = np.arange(n, dtype=float)[:, None]
        assert trainable(values, 25) == (len(lag_design(values[:int(0.8 * n)], 25)) > 0)
