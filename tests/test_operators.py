"""Spark operators on small tables built here, including awkward rows."""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith.functions.parsing import (parse_decimal_text, parse_locale_number, parse_percent,
                                        parse_suffixed_volume, parse_us_date)
from barsmith.operators.boosting import fit_boosted
from barsmith.operators.forecasting import gap_fold_slices, lag_design, scores
from barsmith.operators.indicators import INDICATOR_COLUMNS, add_indicators, indicator_frame
from barsmith.operators.requests import request_horizons, validate_requests
from barsmith.operators.windows import lag_embed, lag_embed_tabular, moving_average
from barsmith.plans.bars import gap_fold_roles
from barsmith.plans.volume import clean_volume
from barsmith.sources.vendor_bars import clean_vendor_bars

T0 = dt.datetime(2024, 1, 2, 0, 0)


def hours(n, start=T0):
    return [start + dt.timedelta(hours=i) for i in range(n)]


def test_text_parsers(spark):
    rows = [("101.5",), (" 2.5 ",), ("oops",), ("",), ("nan",), ("-",), ("#N/A",), (None,), ("-3",), ("1.",),
            (".5",), ("<html><body>error</body></html>",), ("1.2.3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_decimal_text("s")).collect()]
    assert got == [101.5, 2.5, None, None, None, None, None, None, -3.0, 1.0, 0.5, None, None]
    vols = spark.createDataFrame([("1.5K",), ("0.5M",), ("229,976",), ("",), (None,), ("12",)], "v string")
    assert [r[0] for r in vols.select(parse_suffixed_volume("v")).collect()] == [1500.0, 500000.0, 229976.0, None, None, 12.0]
    other = spark.createDataFrame([("28 147,1", "-0.61%", "01/04/2022"), ("", "1.00%", "1/4/2022")], "a string, b string, c string")
    r = other.select(parse_locale_number("a"), parse_percent("b"), parse_us_date("c")).collect()
    assert r[0][0] == pytest.approx(28147.1) and r[1][0] is None
    assert r[0][1] == -0.61 and r[0][2] == r[1][2] == dt.date(2022, 1, 4)


def test_earliest_batch_wins_even_when_junk(spark):
    # made-up vendor rows: a junk first download, a revised re-download, a repeated load
    rows = [
        (1, "AAA", T0, "oops", "11", "9", "10", "100"),
        (2, "AAA", T0, "10.5", "11", "9", "10", "100"),
        (1, "AAA", T0 + dt.timedelta(hours=1), " 10.7 ", "11", "9", "10", None),
        (1, "AAA", T0 + dt.timedelta(hours=1), " 10.7 ", "11", "9", "10", None),
        (3, "AAA", T0 + dt.timedelta(hours=1), "99", "99", "99", "99", "1"),
        (2, "BBB", T0, "5", "6", "4", "5", "nan"),
    ]
    raw = spark.createDataFrame(rows, "batch_id long, symbol string, ts timestamp_ntz, close string, high string, "
                                      "low string, open string, volume string")
    out = {(r.symbol, r.ts): r for r in clean_vendor_bars(raw).collect()}
    assert set(out) == {("AAA", T0 + dt.timedelta(hours=1)), ("BBB", T0)}
    kept = out[("AAA", T0 + dt.timedelta(hours=1))]
    assert kept.close == 10.7 and kept.volume is None and kept.batch_id == 1
    assert out[("BBB", T0)].volume is None


def test_indicators_ignore_row_order_and_other_symbols(spark):
    rng = np.random.default_rng(1)
    frames = []
    for sym, n in (("AAA", 70), ("BBB", 40), ("CCC", 5)):
        c = 100 + np.cumsum(rng.normal(size=n))
        frames.append(pd.DataFrame({"symbol": sym, "ts": hours(n), "open": c, "high": c + 1, "low": c - 1,
                                    "close": c, "volume": 1.0}))
    bars = pd.concat(frames).sample(frac=1.0, random_state=3)
    got = add_indicators(spark.createDataFrame(bars).repartition(5)).toPandas()
    for sym, g in got.groupby("symbol"):
        ref = indicator_frame(bars[bars.symbol == sym])
        g = g.sort_values("ts").reset_index(drop=True)
        for col in INDICATOR_COLUMNS:
            np.testing.assert_allclose(g[col].to_numpy(float), ref[col].to_numpy(float), equal_nan=True, rtol=1e-12)
    alone = add_indicators(spark.createDataFrame(frames[1])).toPandas().sort_values("ts").reset_index(drop=True)
    mixed = got[got.symbol == "BBB"].sort_values("ts").reset_index(drop=True)
    pd.testing.assert_frame_equal(alone[INDICATOR_COLUMNS], mixed[INDICATOR_COLUMNS])


def series(spark, values, symbol="AAA"):
    return spark.createDataFrame(pd.DataFrame({"symbol": symbol, "ts": hours(len(values)), "x": values}))


def test_moving_average_alignments(spark):
    s = series(spark, [10.0, 11, 13, 12, 15, 14])
    expect = [11.333333, 12, 13.333333, 13.666667]
    for align, first in (("reference", 2), ("trailing", 2), ("center", 1)):
        got = moving_average(s, "x", 3, align).orderBy("ts").toPandas()
        np.testing.assert_allclose(got["ma"], expect, rtol=1e-6)
        assert got["ts"].iloc[0] == pd.Timestamp(hours(6)[first])


def test_lag_embedding_worked_example(spark):
    got = lag_embed(series(spark, [10.0, 11, 13, 12, 15, 14]), "x", 2).orderBy("ts").collect()
    assert [list(r.features) for r in got] == [[10, 11, 1], [11, 13, 1], [13, 12, 1], [12, 15, 1]]
    assert [r.label for r in got] == [13, 12, 15, 14]


def test_tabular_embedding_matches_numpy_layout(spark):
    rng = np.random.default_rng(2)
    vals = rng.normal(size=(12, 3))
    pdf = pd.DataFrame({"symbol": "AAA", "ts": hours(12), "a": vals[:, 0], "b": vals[:, 1], "c": vals[:, 2]})
    got = lag_embed_tabular(spark.createDataFrame(pdf), ["a", "b", "c"], "a", 3).orderBy("ts").toPandas()
    X, y = lag_design(vals, 3), vals[3:, 0]
    np.testing.assert_allclose(np.vstack(got["features"].to_numpy()), X)
    np.testing.assert_allclose(got["label"], y)


def test_volume_cleaning_worked_example(spark):
    at = [0, 1, 2, 4, 5, 6, 7, 8]
    pdf = pd.DataFrame({"symbol": "AAA", "ts": [T0 + dt.timedelta(hours=h) for h in at],
                        "volume": [10.0, 12, 500, 18, 11, 13, 14, 900]})
    got = clean_volume(spark.createDataFrame(pdf)).orderBy("ts").toPandas()
    np.testing.assert_allclose(got["clean_volume"], [10, 12, 14, 18, 11, 13, 14, 14])
    assert got["was_outlier"].tolist() == [False, False, True, False, False, False, False, True]


def test_volume_cleaning_edges(spark):
    # leading gap stays empty, trailing gap takes the last value, no volumes at all stays empty
    pdf = pd.DataFrame({"symbol": ["AAA"] * 4 + ["BBB"] * 2, "ts": hours(4) + hours(2),
                        "volume": [None, 5.0, 7.0, None, None, None]})
    got = clean_volume(spark.createDataFrame(pdf, "symbol string, ts timestamp_ntz, volume double")).orderBy("symbol", "ts").toPandas()
    assert got["clean_volume"].isna().tolist() == [True, False, False, False, True, True]
    assert got["clean_volume"].iloc[3] == 7.0


def test_gap_fold_roles_match_positions(spark):
    pdf = pd.DataFrame({"symbol": "AAA", "ts": hours(200), "x": 1.0})
    got = gap_fold_roles(spark.createDataFrame(pdf), k=3, test_size=40, gap=5).toPandas()
    for fold, train_end, lo, hi in gap_fold_slices(200, 3, 40, 5):
        f = got[got.fold == fold]
        assert sorted(f[f.role == "test"]["pos"]) == list(range(lo, hi))
        assert sorted(f[f.role == "train"]["pos"]) == list(range(0, train_end))


def test_request_validation(spark):
    # made-up client requests, including retries and malformed horizons
    reqs = spark.createDataFrame([
        (1, " aaa ", T0, 24, "h"), (1, " aaa ", T0, 24, "h"), (2, "AAA", T0, 1, " D "), (3, "AAA", T0, 5, "m"),
        (4, "AAA.OLD", T0, 5, "h"), (5, None, T0, 5, "h"), (6, "AAA", T0, 0, "h"), (7, "AAA", T0, 367, "days"),
        (8, "AAA", T0, None, "h"), (9, "AAA", T0, 3, None), (10, "AAA", T0, 366, "days"),
    ], "request_id long, symbol string, requested_at timestamp_ntz, horizon_value int, horizon_unit string")
    last = spark.createDataFrame([("AAA", T0)], "symbol string, last_ts timestamp_ntz")
    v = validate_requests(reqs, last)
    reasons = {r.request_id: r.reason for r in v.collect()}
    assert reasons[1] is None and reasons[2] is None and reasons[10] is None
    assert all(reasons[i] is not None for i in (3, 4, 5, 6, 7, 8, 9))
    grid = request_horizons(v).toPandas()
    assert (grid.groupby("request_id").size().to_dict()) == {1: 25, 2: 25, 10: 8785}
    first = grid[(grid.request_id == 1) & (grid.step == 0)]["ts"].iloc[0]
    assert first == pd.Timestamp(T0 + dt.timedelta(hours=1))


def test_vendor_csv_download(spark):
    from barsmith.sources.csv_files import read_daily_quotes_csv, read_vendor_bars_csv
    from barsmith.sources.daily_quotes import clean_daily_quotes
    folder = tempfile.mkdtemp(prefix="barsmith-csv-")
    # made-up download in the vendor layout: preamble, then bars by position
    with open(os.path.join(folder, "aaa.csv"), "w") as fh:
        fh.write("Price,Close,High,Low,Open,Volume\nTicker,AAA,AAA,AAA,AAA,AAA\nDatetime,,,,,\n"
                 "2024-01-02 05:00:00+00:00,101.5,102.0,100.5,101.0,1200\n"
                 "2024-01-02 06:00:00+00:00,oops,102.5,101.0,101.5,900\n"
                 "2024-01-02 07:00:00+00:00,102.0,103.0,101.5,102.2,\n")
    got = read_vendor_bars_csv(spark, folder).orderBy("ts").collect()
    assert [r.ts.hour for r in got] == [5, 7] and got[0].symbol == "AAA"
    assert got[0].close == 101.5 and got[1].volume is None
    quotes = os.path.join(tempfile.mkdtemp(prefix="barsmith-csv-"), "q.csv")
    # made-up quote export, newest first
    with open(quotes, "w") as fh:
        fh.write('Date,Price,Open,High,Low,Vol.,Change %\n01/06/2022,"1,005.00",999.90,"1,006.00",999.00,0.5M,0.51%\n'
                 '01/05/2022,999.90,"1,010.00","1,011.00",995.00,,-1.00%\n'
                 '01/04/2022,"1,010.00","1,000.00","1,012.50",998.00,1.5K,1.00%\n')
    typed = clean_daily_quotes(read_daily_quotes_csv(spark, quotes, "AAA")).orderBy("quote_date").collect()
    assert [r.vol for r in typed] == [1500.0, 250750.0, 500000.0]
    assert typed[0].price == 1010.0 and typed[1].price_change_pct == pytest.approx(-1.0)


def test_merge_and_export_reruns(spark, data_dir):
    from barsmith.plans.bars import bars_csv_export, bars_incremental_merge
    from barsmith.session import output_path, read_table
    from barsmith.sources.vendor_bars import merge_new_batches
    tiny = os.path.join(data_dir, "sf0.001")
    merged = bars_incremental_merge(spark, tiny)
    before = merged.count()
    raw = read_table(spark, tiny, "vendor_bars")
    late = raw.filter(F.col("fetched_at") >= F.lit(dt.datetime(2025, 1, 8)))
    assert merge_new_batches(spark, output_path(spark, "bars_merged", tiny), late) == 0
    assert spark.read.parquet(output_path(spark, "bars_merged", tiny)).count() == before
    first = bars_csv_export(spark, tiny).count()
    assert bars_csv_export(spark, tiny).count() == first


def test_decimal_parser_matches_python_rule(spark):
    import re
    from hypothesis import given, settings, strategies as st

    pattern = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")

    def python_rule(text):
        if text is None:
            return None
        t = re.sub(r"^\s+|\s+$", "", text)
        return float(t) if pattern.match(t) else None

    alphabet = st.sampled_from(list("0123456789.+- eE,nNaA#/\t"))
    samples = []

    @settings(max_examples=300, deadline=None)
    @given(st.one_of(st.none(), st.text(alphabet, max_size=8)))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(parse_decimal_text("s")).collect()]
    assert got == [python_rule(s) for s in samples]


@pytest.mark.parametrize("block_hours", [24 * 7, 24 * 90])
def test_blocked_indicators_equal_grouped_kernel(spark, sf001, block_hours):
    from barsmith.operators.scan import blocked_indicators
    from barsmith.plans.common import OHLCV, clean_bars
    bars = clean_bars(spark, sf001).select(*OHLCV)
    a = add_indicators(bars).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    b = blocked_indicators(bars, block_hours=block_hours).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    assert list(a.columns) == list(b.columns) and len(a) == len(b)
    for c in INDICATOR_COLUMNS:
        np.testing.assert_allclose(b[c].to_numpy(float), a[c].to_numpy(float), rtol=1e-9, atol=1e-9, equal_nan=True)


def test_blocked_indicators_short_series(spark):
    from barsmith.operators.scan import blocked_indicators
    rng = np.random.default_rng(5)
    frames = []
    for sym, n in (("AAA", 40), ("BBB", 10), ("CCC", 1)):
        c = 50 + np.cumsum(rng.normal(size=n))
        frames.append(pd.DataFrame({"symbol": sym, "ts": hours(n), "open": c, "high": c + 1, "low": c - 1,
                                    "close": c, "volume": 1.0}))
    bars = spark.createDataFrame(pd.concat(frames))
    a = add_indicators(bars).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    b = blocked_indicators(bars, block_hours=5).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    for c in INDICATOR_COLUMNS:
        np.testing.assert_allclose(b[c].to_numpy(float), a[c].to_numpy(float), rtol=1e-9, atol=1e-9, equal_nan=True)


def test_forecaster_facade(spark, data_dir):
    import uuid
    from barsmith.plans.common import clean_bars
    from barsmith.plans.forecaster import Forecaster
    from barsmith.session import work_root
    tiny = os.path.join(data_dir, "sf0.001")
    bars = clean_bars(spark, tiny)
    store = os.path.join(work_root(spark), "test-facade-" + uuid.uuid4().hex)
    with pytest.raises(FileNotFoundError):
        Forecaster(spark, store)
    Forecaster.train(bars, store)
    loaded = Forecaster(spark, store)
    out = loaded.create_forecast(bars, 1, "d").toPandas()
    per_symbol = out.groupby("symbol").size()
    assert len(per_symbol) > 0 and (per_symbol == 25).all()
    again = Forecaster(spark, store).create_forecast(bars, 1, "d").toPandas()
    key = ["symbol", "step"]
    pd.testing.assert_frame_equal(out.sort_values(key).reset_index(drop=True), again.sort_values(key).reset_index(drop=True))


def boosted_gap_cv(X: np.ndarray, y: np.ndarray, k: int = 20, test_size: int = 240, gap: int = 24,
                   stop_fraction: float = 0.2, **params):
    """Boosted trees per gap fold, early-stopped on the last part of each fold's training rows."""
    rows = []
    for fold, train_end, lo, hi in gap_fold_slices(len(y), k, test_size, gap):
        cut = int(np.floor((1.0 - stop_fraction) * train_end))
        model = fit_boosted(X[:cut], y[:cut], X[cut:train_end], y[cut:train_end], **params)
        rows.append({"fold": fold, "n_test": hi - lo, **scores(y[lo:hi], model.predict(X[lo:hi]))})
    return rows


def test_fold_parallel_boosted_cv_equals_per_symbol_loop(spark, sf001):
    from barsmith.operators.forecasting import CLOSE_ROW, lag_design
    from barsmith.plans.common import OHLCV, clean_bars
    from barsmith.plans.forecasting import BOOST, boosted_gap_fold_cv, close_rows
    got = boosted_gap_fold_cv(spark, sf001).toPandas().sort_values(["symbol", "fold"]).reset_index(drop=True)
    bars = clean_bars(spark, sf001).select(*OHLCV).toPandas()
    expected = []
    for sym, g in bars.groupby("symbol"):
        rows = close_rows(g.sort_values("ts").reset_index(drop=True), lag_indicators=False)
        values = rows[CLOSE_ROW].to_numpy(float)
        X, y = lag_design(values, 3), values[3:, 0]
        expected += [{"symbol": sym, **r} for r in boosted_gap_cv(X, y, **BOOST)]
    expected = pd.DataFrame(expected, columns=got.columns).sort_values(["symbol", "fold"]).reset_index(drop=True)
    assert len(got) == len(expected) > 0
    np.testing.assert_allclose(got[["mse", "mae", "mape", "r2"]].to_numpy(float),
                               expected[["mse", "mae", "mape", "r2"]].to_numpy(float), rtol=1e-6)


def test_fold_cv_moves_each_bar_once(spark, sf001, capsys):
    from barsmith.plans.forecasting import boosted_gap_fold_cv
    boosted_gap_fold_cv(spark, sf001).explain()
    assert "Generate" not in capsys.readouterr().out, "bars are copied into every fold that trains on them"


def test_spread_groups_keeps_its_tasks_after_a_window(spark):
    from pyspark.sql import Window
    from barsmith.operators.joins import spread_groups
    before = spark.conf.get("spark.sql.shuffle.partitions")
    many = 4 * spark.sparkContext.defaultParallelism + 8
    spark.conf.set("spark.sql.shuffle.partitions", str(many))
    try:
        rows = spark.range(1000).select((F.col("id") % 200).alias("symbol"), "id")
        ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy("symbol").orderBy("id")))
        fits = spread_groups(ranked, "symbol").groupBy("symbol").applyInPandas(lambda group: group, ranked.schema)
        assert fits.rdd.getNumPartitions() >= many
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from barsmith.plans import bars, ticks
    jobs = [(bars.hourly_regular_grid, ["symbol", "ts"]), (bars.time_interpolation, ["symbol", "ts"]),
            (bars.periodic_window_samples, ["symbol", "window_no", "ts"]), (ticks.tick_hourly_bars, ["symbol", "ts"])]
    utc = [job(spark, sf001).toPandas().sort_values(keys).reset_index(drop=True) for job, keys in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [job(spark, sf001).toPandas().sort_values(keys).reset_index(drop=True) for job, keys in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for a, b in zip(utc, other):
        pd.testing.assert_frame_equal(a, b)


def test_approximate_quartiles_meet_rank_tolerance(spark, sf001):
    from barsmith.plans.volume import approx_volume_outliers
    out = approx_volume_outliers(spark, sf001).toPandas()
    for sym, g in out.groupby("symbol"):
        vols = np.sort(g["volume"].dropna().to_numpy(float))
        n = len(vols)
        for q, p in (("q1", 0.25), ("q3", 0.75)):
            value = g[q].iloc[0]
            ranks = np.nonzero(vols == value)[0]
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n
        lo = g["q1"] - 1.5 * (g["q3"] - g["q1"])
        hi = g["q3"] + 1.5 * (g["q3"] - g["q1"])
        expected = ((g["volume"] < lo) | (g["volume"] > hi)).fillna(False)
        assert (g["is_outlier"] == expected).all()
