"""Streaming jobs over a landing folder: exactly-once ingest across restarts,
day counts that follow late lines, and the latest run per experiment."""

import datetime as dt

from tidemark.operators import tables as TB
from tidemark.streaming import lines as LN
from tidemark.streaming import runs as SR


def _lines(spark, rows):
    return spark.createDataFrame(rows, LN.LANDING_SCHEMA)


def _line(file, no, date, store="S1", at=dt.datetime(2023, 1, 5, 9)):
    # Delivery lines made up for this test.
    return ("451", store, "1.00", "1", date, file, no, at)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_takes_each_line_once_across_restarts(spark, tmp_path):
    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    spec = TB.TableSpec("s_" + tmp_path.name.replace("-", "_"), "lines", str(tmp_path / "t"),
                        LN.STORED_LINES_SCHEMA, ("date",))
    first = [_line("a.csv", 1, "20230105"), _line("a.csv", 2, "20230105"), _line("a.csv", 3, None)]
    _lines(spark, first).coalesce(1).write.mode("append").parquet(landing)
    _run(LN.ingest_lines(spark, landing, spec, ck))
    # The same file taken in again, plus a new file with a late line.
    later = [_line("b.csv", 1, "20221201", at=dt.datetime(2023, 1, 6))]
    _lines(spark, first).coalesce(1).write.mode("append").parquet(landing)
    _lines(spark, later).coalesce(1).write.mode("append").parquet(landing)
    _run(LN.ingest_lines(spark, landing, spec, ck))
    _run(LN.ingest_lines(spark, landing, spec, ck))
    got = sorted((r["source_file"], r["line_no"], r["date"]) for r in TB.read_by_name(spark, spec).collect())
    assert got == [("a.csv", 1, "20230105"), ("a.csv", 2, "20230105"), ("a.csv", 3, None),
                   ("b.csv", 1, "20221201")]


def test_daily_counts_follow_late_lines(spark, tmp_path):
    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    ns = "d_" + tmp_path.name.replace("-", "_")
    lines = TB.TableSpec(ns, "lines", str(tmp_path / "lines"), LN.STORED_LINES_SCHEMA, ("date",))
    counts = TB.TableSpec(ns, "counts", str(tmp_path / "counts"), LN.DAILY_COUNTS_SCHEMA, ("date",))
    _lines(spark, [_line("a.csv", 1, "20230105"), _line("a.csv", 2, "20230104")]) \
        .coalesce(1).write.mode("append").parquet(landing)
    _run(LN.count_daily_store_lines(spark, landing, lines, counts, ck))
    late = [_line("c.csv", 1, "20230105", at=dt.datetime(2023, 1, 20)), _line("a.csv", 1, "20230105")]
    _lines(spark, late).coalesce(1).write.mode("append").parquet(landing)
    _run(LN.count_daily_store_lines(spark, landing, lines, counts, ck))
    got = {r["date"]: (r["lines"], r["late_lines"]) for r in TB.read_by_name(spark, counts).collect()}
    assert got == {"20230105": (2, 1), "20230104": (1, 0)}


def test_daily_counts_of_many_days_are_written_side_by_side(spark, tmp_path):
    landing = str(tmp_path / "landing")
    ns = "m_" + tmp_path.name.replace("-", "_")
    lines = TB.TableSpec(ns, "lines", str(tmp_path / "lines"), LN.STORED_LINES_SCHEMA, ("date",))
    counts = TB.TableSpec(ns, "counts", str(tmp_path / "counts"), LN.DAILY_COUNTS_SCHEMA, ("date",))
    days = [f"202301{day:02d}" for day in range(1, 29)]
    _lines(spark, [_line("a.csv", no, day) for no, day in enumerate(days)]).coalesce(1).write.parquet(landing)
    _run(LN.count_daily_store_lines(spark, landing, lines, counts, str(tmp_path / "ck")))
    assert sorted(tuple(r) for r in TB.read_by_name(spark, counts).select("date", "lines").collect()) == [(d, 1) for d in days]
    files = list((tmp_path / "counts").glob("date=*/part-*"))
    # One file a day, and more than one task that wrote them.
    assert len(files) == len(days) and len({file.name.split("-")[1] for file in files}) > 1


def test_daily_counts_take_a_line_without_file_name_once(spark, tmp_path):
    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    ns = "n_" + tmp_path.name.replace("-", "_")
    lines = TB.TableSpec(ns, "lines", str(tmp_path / "lines"), LN.STORED_LINES_SCHEMA, ("date",))
    counts = TB.TableSpec(ns, "counts", str(tmp_path / "counts"), LN.DAILY_COUNTS_SCHEMA, ("date",))
    for _ in range(2):
        _lines(spark, [_line(None, 1, "20230105"), _line("a.csv", 1, "20230105")]).coalesce(1).write.mode("append").parquet(landing)
        _run(LN.count_daily_store_lines(spark, landing, lines, counts, ck))
    assert [r["lines"] for r in TB.read_by_name(spark, counts).collect()] == [2]


def test_latest_run_ignores_arrival_order(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "latest"), str(tmp_path / "ck")
    # Run records made up for this test.
    newer = ("r2", "T", "/e", dt.datetime(2023, 2, 1), "FINISHED", {}, {}, {"avg_bar": 2.0})
    older = ("r1", "T", "/e", dt.datetime(2023, 1, 1), "FINISHED", {}, {}, {"avg_bar": 1.0})
    failed = ("r3", "T", "/e", dt.datetime(2023, 3, 1), "FAILED", {}, {}, {"avg_bar": 3.0})
    for rec in (newer, older, failed):
        spark.createDataFrame([rec], SR.RUN_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        _run(SR.track_latest_runs(spark, landing, out, ck, 1))
    got = SR.read_latest_runs(spark, out).collect()
    assert [(r["experiment"], r["run_id"], r["avg_bar"]) for r in got] == [("/e", "r2", 2.0)]


def test_hourly_windows_close_after_the_watermark(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    base = dt.datetime(2023, 1, 5, 9, 10)
    waves = [[_line("a.csv", 1, "20230105", at=base), _line("a.csv", 2, "20230105", store=" s1", at=base)],
             [_line("b.csv", 1, "20230105", at=base + dt.timedelta(hours=3))],
             # Arrives after the first hour closed: dropped.
             [_line("c.csv", 1, "20230105", at=base + dt.timedelta(minutes=5))],
             [_line("d.csv", 1, "20230105", at=base + dt.timedelta(hours=6))]]
    for wave in waves:
        _lines(spark, wave).coalesce(1).write.mode("append").parquet(landing)
        _run(LN.count_hourly_arrivals(spark, landing, out, ck, 1))
    got = sorted(tuple(r) for r in LN.read_hourly_arrivals(spark, out).select("window_start", "store", "lines").collect())
    # The last window is still open.
    assert got == [(dt.datetime(2023, 1, 5, hour), "S1", lines) for hour, lines in ((9, 2), (12, 1), (15, 1))]


def test_hourly_state_has_no_more_parts_than_cores(spark, tmp_path):
    landing, ck = str(tmp_path / "landing"), tmp_path / "ck"
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    _lines(spark, [_line("a.csv", 1, "20230105")]).coalesce(1).write.parquet(landing)
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        _run(LN.count_hourly_arrivals(spark, landing, str(tmp_path / "out"), str(ck)))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [part for part in (ck / "state" / "0").iterdir() if part.name.isdigit()]
    assert 0 < len(parts) <= spark.sparkContext.defaultParallelism
