"""Vendor downloads that land one after another; all files and prices are made up for the test."""

import datetime as dt

from barsmith.sources.csv_files import clean_vendor_files, read_vendor_files
from barsmith.streaming.csv_landing import read_file_ledger, read_landed_bars, start_csv_landing, take_in_files

HEAD = "Price,Close,High,Low,Open,Volume\nTicker,{0},{0},{0},{0},{0}\nDatetime,,,,,\n"
A = HEAD.format("AAA")
FILES = [       # number, name, content
    (1, "a.csv", A + "2024-01-02 10:00:00+00:00,1,2,0,1,5\n2024-01-02 11:00:00+00:00,oops,2,0,1,5\n2024-01-02 12:0"),
    (2, "b.csv", "<html>busy</html>"),
    (3, "c.csv", A),
    (4, "a.csv", (A + "2024-01-02 10:00:00+00:00,9,9,9,9,9\n2024-01-02 06:00:00-05:00,9,9,9,9,9\n"
                  "2024-01-02 12:00:00+00:00,3,3,3,3,\n\n").replace("\n", "\r\n")),
    (5, "c.csv", A + "2024-02-01 00:00:00+00:00,4,4,4,4,4\n 2024,1"),
    (6, "c.csv", A + "2024-02-01 00:00:00+00:00,5,5,5,5,5"),
    (7, "d.csv", HEAD.format(" ") + "2024-02-01 00:00:00+00:00,5,5,5,5,5"),
]
LEDGER = {1: ("AAA", 2, 1, 1, "damaged", 4), 2: (None, 0, 0, 0, "unreadable", None), 3: ("AAA", 0, 0, 0, "empty", 6),
          4: ("AAA", 3, 0, 1, "ok", None), 5: ("AAA", 1, 1, 1, "damaged", 6), 6: ("AAA", 1, 0, 0, "ok", None),
          7: (None, 0, 0, 0, "unreadable", None)}


def land(folder, files):
    for number, name, content in files:
        place = folder / f"fetched_at=2024-03-01 00%3A00%3A{number:02d}" / f"file_id={number}" / f"file_name={name}"
        place.mkdir(parents=True)
        (place / "download.csv").write_bytes(content.encode())


def test_bars_and_ledger_after_any_stop(spark, tmp_path):
    for stop in (0, 1, 4, 7):
        landing, tables, progress = (tmp_path / str(stop) / n for n in ("landing", "tables", "progress"))
        for part in filter(None, (FILES[:stop], FILES[stop:])):
            land(landing, part)
            start_csv_landing(spark, str(landing), str(tables), str(progress)).awaitTermination()
        start_csv_landing(spark, str(landing), str(tables), str(progress)).awaitTermination()        # nothing new
        assert {r[0]: tuple(r)[2:] for r in read_file_ledger(spark, str(tables)).collect()} == LEDGER
        bars = read_landed_bars(spark, str(tables))
        finished = clean_vendor_files(read_vendor_files(spark.read, str(landing)))
        assert sorted(map(tuple, bars.select(finished.columns).collect()), key=str) == sorted(map(tuple, finished.collect()), key=str)
        assert {(r.ts, r.close, r.volume, r.file_id) for r in bars.collect()} == {
            (dt.datetime(2024, 1, 2, 10), 1.0, 5.0, 1), (dt.datetime(2024, 1, 2, 12), 3.0, None, 4), (dt.datetime(2024, 2, 1), 4.0, 4.0, 5)}


def test_repeated_batch_replaces_its_own_rows(spark, tmp_path):
    rows = [(number, name, dt.datetime(2024, 3, 1, 0, 0, number), content) for number, name, content in FILES]
    schema = "file_id long, file_name string, fetched_at timestamp_ntz, content string"
    for epoch, part in ((0, rows[:3]), (1, rows[3:]), (1, rows[3:])):
        take_in_files(spark.createDataFrame(part, schema), str(tmp_path), epoch)
    assert {r[0]: tuple(r)[2:] for r in read_file_ledger(spark, str(tmp_path)).collect()} == LEDGER
    assert read_landed_bars(spark, str(tmp_path)).count() == 3
