"""Store sales, target versions and forecasts on small made-up lines, with results worked out by hand."""

import datetime as dt
import decimal
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import forecast, launches, ordering
from tidemark.operators import store_sales as SS
from tidemark.operators.runs import run_table
from tidemark.operators.tables import TableSpec, read_by_name, register_table
from tidemark.operators.transactions import dedupe_lines
from tidemark.plans import store_sales
from tidemark.plans.job import Warehouse, apply_launches, read_targets, run_task
from tidemark.sources.tables import SNAPSHOT_SCHEMA
from tidemark.storage import new_namespace, new_work_dir

LINES = "sku string, store string, sales string, units string, date string, source_file string, line_no long, received_at timestamp"
LAUNCHES = ("launch_id long, task_name string, env string, execution_date string, database string, output_table string, "
            "sku_filter array<string>, store_filter array<string>, model_kwargs struct<max_iter int, learning_rate double, "
            "tol double>, experiment string, batch_id long, requested_at timestamp")
DAY = dt.date(2023, 3, 1)


def line(number, sku, store, units, day=DAY, days_later=0, sales="2.50", file="f.csv"):
    arrived = dt.datetime.combine(day, dt.time(22)) + dt.timedelta(days=days_later)
    return sku, store, sales, str(units), day.strftime("%Y%m%d"), file, number, arrived


def launch(number, skus=None, stores=None, day="2023-03-01", table="t", env="prod", batch=None):
    return (number, "Task", env, day, env, table, skus, stores, (10, 0.1, None), "/x", batch or number,
            dt.datetime(2023, 4, 1) + dt.timedelta(hours=number))


def warehouse(spark):
    return Warehouse(new_work_dir(spark, "test"), new_namespace("test") + "_")


def test_each_target_keeps_the_last_launch_with_rows(spark):
    lines = spark.createDataFrame([
        line(1, "7", "S1", 2), line(2, " 7", "s1", 3), line(3, "7", "S2", -1), line(4, "8", "S2", 5),
        line(4, "8", "S2", 5), line(5, "8", "S2", "n/a"), line(6, "7", "S1", 9, dt.date(2023, 3, 2))], LINES)
    requests = spark.createDataFrame([
        launch(1, ["7"]), launch(2, ["7", "7"], ["S2", None]), launch(3, ["none"]), launch(4, []),
        launch(5, None, ["S2"], table="u"), launch(6, table="v"), launch(7, env="qa", table="w"), launch(8, day="2023-2-30", table="x")],
        LAUNCHES)
    place = warehouse(spark)
    runs = store_sales.replay_sales(spark, requests, lines, place).count()

    def stored():
        rows = spark.read.parquet(place.targets_root).collect()
        return sorted((r.output_table, r.store, r.sku, r.lines, r.units, r.sales) for r in rows)

    amount = decimal.Decimal
    expected = [("t", "S2", "7", 1, -1, amount("2.50")),
                ("u", "S2", "7", 1, -1, amount("2.50")), ("u", "S2", "8", 1, 5, amount("2.50")),
                ("v", "S1", "7", 2, 5, amount("5.00")), ("v", "S2", "7", 1, -1, amount("2.50")),
                ("v", "S2", "8", 1, 5, amount("2.50"))]
    assert stored() == expected and runs == 6
    store_sales.replay_sales(spark, requests, lines, place)  # as after a stop
    assert stored() == expected and spark.table(place.runs().qualified).count() == 6
    totals = {int(r.tags["launch_id"]): r.metrics for r in spark.table(place.runs().qualified).collect()}
    assert totals[1] == {"lines": 2.0, "units": 1.0, "sales": 5.0} and totals[3] == {"lines": 0.0, "units": 0.0, "sales": 0.0}
    more = spark.createDataFrame([launch(9, day="2023-03-02")], LAUNCHES)
    store_sales.replay_sales(spark, more, lines, place)
    assert read_by_name(spark, place.target("prod", "t", store_sales.STORE_SALES_SCHEMA)).count() == 2


def test_a_later_replay_shows_its_dates_by_name(spark):
    seed = spark.createDataFrame([(1.0, "a", dt.date(2023, 1, 3))], "bar double, foo string, dt date")
    batches = spark.createDataFrame([(1, "b", 2.0), (2, "c", 3.0)], "batch_id long, foo string, bar double")
    place = warehouse(spark)
    for number in (1, 2):
        request = spark.createDataFrame([launch(number, day=f"2023-03-0{number}")], LAUNCHES)
        apply_launches(spark, request, batches, seed, place)
    by_name = read_by_name(spark, place.target("prod", "t"))
    assert sorted(r.foo for r in by_name.collect()) == ["a", "b", "c"]
    assert read_targets(spark, place).count() == 3


def test_versions_list_what_each_load_removed_and_added(spark):
    seed = spark.createDataFrame([(1.0, "a", DAY)] * 3 + [(1.0, "a", dt.date(2023, 1, 3))], "bar double, foo string, dt date")
    sizes = {1: 2, 2: 5, 3: 1, 5: 4}
    batches = spark.createDataFrame([(b, "x", 1.0) for b, n in sizes.items() for _ in range(n)] + [(4, None, 1.0)],
                                    "batch_id long, foo string, bar double")
    requests = spark.createDataFrame([launch(1), launch(2, day="2023-05-05"), launch(3), launch(4), launch(5, table="u"),
                                      launch(6), launch(7, table="empty")], LAUNCHES)
    rows = launches.target_versions(requests, batches, seed).collect()
    assert sorted((r.output_table, r.version, r.launch_id, r.rows_removed, r.rows_added, r.table_rows) for r in rows) == [
        ("empty", 0, None, 0, 4, 4), ("t", 0, None, 0, 4, 4), ("t", 1, 1, 3, 2, 3), ("t", 2, 2, 0, 5, 8), ("t", 3, 3, 2, 1, 7),
        ("u", 0, None, 0, 4, 4), ("u", 1, 5, 3, 4, 5)]


@pytest.mark.parametrize("slices", [1, 7])
def test_running_totals_span_slices(spark, slices):
    rows = [("a" if n % 5 else "b", n, n * n) for n in range(60)]
    found = ordering.sequence_in_groups(spark.createDataFrame(rows, "g string, n long, v long"), "g", ["n"], slices=slices,
                                        totals=["v"]).collect()
    assert {(r.g, r.n): r.total_v for r in found} == {
        (g, n): sum(v for h, m, v in rows if h == g and m <= n) for g, n, _ in rows}


def test_restating_in_many_runs_equals_one_and_spares_other_days(spark):
    days = [DAY + dt.timedelta(days=n) for n in range(3)]
    lines = spark.createDataFrame([
        ("S1", days[0], 4, decimal.Decimal("1.00"), 6), ("S1", days[0], 2, decimal.Decimal("2.00"), 7),
        ("S1", days[0], 1, decimal.Decimal("3.00"), 60), ("S2", days[0], 9, decimal.Decimal("4.00"), 30),
        ("S1", days[1], 5, decimal.Decimal("5.00"), 0), ("S1", days[2], -1, decimal.Decimal("6.00"), 20)],
        "store string, sale_date date, units int, sales decimal(18,2), after int").withColumn(
        "received_at", F.expr("cast(date_add(sale_date, after) as timestamp)")).drop("after")

    def closed():
        spec = TableSpec(new_namespace("days"), "days", new_work_dir(spark, "days"), store_sales.STORE_DAYS_SCHEMA, ("sale_date",))
        register_table(spark, spec)
        SS.close_days(spark, lines, spec)
        return spec

    def files(spec):
        return {f for f in read_by_name(spark, spec).inputFiles() if str(days[1]) in f}

    def rows(spec):
        return sorted((r.sale_date, r.store, r.closed_units, r.units, r.late_lines) for r in read_by_name(spark, spec).collect())

    once, often = closed(), closed()
    before = files(often)
    SS.restate_days(spark, lines, once)
    moment = None
    for month in range(3, 7):
        until = dt.datetime(2023, month, 25)
        SS.restate_days(spark, lines, often, moment, until)
        SS.restate_days(spark, lines, often, moment, until)  # repeated after a stop
        moment = until
    assert rows(once) == rows(often) == [(days[0], "S1", 4, 7, 2), (days[0], "S2", 0, 9, 1), (days[1], "S1", 5, 5, 0),
                                         (days[2], "S1", 0, -1, 1)]
    assert before and files(often) == before


def test_forecasts_ignore_what_arrives_later(spark):
    draw, run_date = random.Random(1), dt.date(2023, 6, 1)
    rows = [("S1", run_date + dt.timedelta(days=n), draw.randint(18, 22) + 10 * (n % 7 == 0)) for n in range(-200, 14)]
    lines = spark.createDataFrame(rows, "store string, sale_date date, units int").withColumn(
        "received_at", F.col("sale_date").cast("timestamp"))
    found = {r.day: r.forecast for r in forecast.forecast_units(lines, run_date).collect()}
    assert sorted(found) == [run_date + dt.timedelta(days=n) for n in range(14)]
    sold = {day: units for _, day, units in rows}
    naive = sum((sold[day - dt.timedelta(days=14)] - sold[day]) ** 2 for day in found)
    assert sum((value - sold[day]) ** 2 for day, value in found.items()) <= naive
    late = spark.createDataFrame([("S1", run_date - dt.timedelta(days=20), 900, dt.datetime(2023, 6, 1)),
                                  ("S9", run_date - dt.timedelta(days=20), 900, dt.datetime(2023, 7, 1))], lines.schema)
    again = {r.day: r.forecast for r in forecast.forecast_units(lines.union(late), run_date).collect()}
    assert again == pytest.approx(found)
    few = forecast.forecast_units(lines.filter(F.col("sale_date") == "2023-05-01"), run_date).collect()
    assert len(few) == 14 and all(r.forecast >= 0 for r in few)


@pytest.mark.parametrize("values,stored,mean", [([2.0, None, 4.0], [2.0, 4.0, None], 3.0), ([None, None], [None, None], 1.0),
                                                ([], [], 1.0)])
def test_the_task_takes_pandas_frames_with_missing_values(spark, values, stored, mean):
    root, database = new_work_dir(spark, "frames"), new_namespace("frames")
    target = TableSpec(database, "t", f"{root}/t", SNAPSHOT_SCHEMA)
    runs = run_table(database, "runs", f"{root}/runs")
    frame = pd.DataFrame({"bar": values, "foo": ["x"] * len(values)})
    run_task(spark, frame, target, runs, task_name="t", experiment="/t", metric_column="bar", execution_date="2023-03-14")
    rows = [r.bar for r in read_by_name(spark, target).collect()]
    assert sorted(rows, key=lambda v: (v is None, v)) == stored
    assert spark.table(runs.qualified).first().metrics == {"avg_bar": mean}


def test_delivered_lines_are_shuffled_once_to_find_those_delivered_twice(spark):
    # Delivery lines made up for this test: a file taken in twice, and one re-sent twice with a new line each time.
    rows = [("1", None, "2.00", "1", "20230105", file, no) for file, no in (
        ("a.csv", 1), ("a.csv", 1), ("a_resend.csv", 7), ("a_resend_resend.csv", 9), ("b_resend.csv", 1), ("c.csv", 1))]
    rows += [("2", "S1", "2.00", "1", "20230105", file, 8) for file in ("a_resend.csv", "a_resend_resend.csv")]
    txns = spark.createDataFrame(rows, "sku string, store string, sales string, units string, date string, "
                                       "source_file string, line_no bigint")
    kept = dedupe_lines(txns)
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["source_file"], r["line_no"]) for r in kept.collect()) == [
        ("a.csv", 1), ("a_resend.csv", 8), ("b_resend.csv", 1), ("c.csv", 1)]
