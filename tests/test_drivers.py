"""The driver report compared with direct least-squares fits, and the layout of the table it reads."""

import numpy as np

from barsmith.operators.windows import first_difference
from barsmith.plans.common import indicator_bars
from barsmith.plans.drivers import DRIVERS, driver_scores, write_bucketed
from barsmith.plans.indicators import CLOSE_MODEL_COLUMNS, close_model_rows


def test_scores_equal_direct_fits(spark, sf001, tmp_path):
    table = write_bucketed(indicator_bars(spark, sf001), "bucketed_bars", str(tmp_path / "bars"))
    plan = first_difference(table, "close")._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    found = driver_scores(table).toPandas().set_index(["symbol", "driver"])
    rows = close_model_rows(table).toPandas().sort_values(["symbol", "ts"])
    checked = 0
    for symbol, part in rows.groupby("symbol"):
        values = part[CLOSE_MODEL_COLUMNS].to_numpy(float)
        cut = int(0.8 * len(values))
        (X, y), (X_test, y_test) = ((np.hstack([side[k:len(side) - 3 + k] for k in range(3)]), side[3:, 0]) for side in (values[:cut], values[cut:]))

        def error(used):
            design = lambda m: np.column_stack([m[:, used], np.ones(len(m))])
            return ((y_test - design(X_test) @ np.linalg.lstsq(design(X), y, rcond=None)[0]) ** 2).mean()
        for driver, names in DRIVERS.items():
            own = np.tile([c in names for c in CLOSE_MODEL_COLUMNS], 3)
            row = found.loc[(symbol, driver)]
            np.testing.assert_allclose([row.n_test, row.mse_all, row.mse_without, row.mse_only, row.mse_none],
                                       [len(y_test), error(own | True), error(~own), error(own), error(own & False)], rtol=1e-6)
            checked += 1
    assert checked == len(found) > 0
