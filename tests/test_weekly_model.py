"""Matched returns and the weekly store model, on small made-up rows with results worked out by hand."""

import datetime as dt
import decimal
import math

import numpy as np
import pytest

from tests.test_store_sales import LINES, line, warehouse
from tidemark.operators import weekly_model
from tidemark.operators.returns import matched_returns
from tidemark.operators.runs import PARENT_RUN_TAG
from tidemark.operators.tables import read_by_name
from tidemark.operators.transactions import sales_lines
from tidemark.plans import forecast

MONDAY = dt.date(2023, 3, 6)
WEEKS = "dt date, store string, units_7 long, units_28 long, sales_28 decimal(28,2), next_units long"


def day(number):
    return MONDAY + dt.timedelta(days=number)


def test_returns_find_the_latest_sale_before_them(spark):
    lines = spark.createDataFrame([
        line(1, "7", "S1", 1, day(0)), line(2, "7", "S1", 2, day(2)), line(3, "7", "S1", 2, day(2), 1),
        line(4, "7", "S1", 2, day(2), 1, file="e.csv"), line(4, "7", "S1", 5, day(9)),
        line(5, "7", "s1 ", -1, day(3)), line(5, "7", "s1 ", -1, day(3)), line(6, "7", "S1", -2, day(1)),
        line(7, "7", "S1", -1, day(9)), line(8, "7", "S2", -1, day(9)), line(9, "7", "S1", 0, day(3)),
        line(10, "7", "S1", -1, day(-1))], LINES)
    found = {r.line_no: (r.sold_file, r.sold_line_no, r.sold_date, r.days) for r in matched_returns(sales_lines(lines)).collect()}
    none = (None, None, None, None)
    assert found == {5: ("e.csv", 4, day(2), 1), 6: ("f.csv", 1, day(0), 1), 7: ("f.csv", 4, day(9), 0), 8: none, 10: none}
    assert matched_returns(sales_lines(lines.limit(0))).count() == 0


def test_training_rows_hold_what_was_known(spark):
    lines = spark.createDataFrame([
        line(1, "7", "S1", 3, day(0)), line(2, "8", "S1", 4, day(-7)), line(3, "7", "S1", 5, day(0), 1),
        line(4, "7", "S1", -1, day(1)), line(5, "7", "S1", 9, day(-40))], LINES)
    place = warehouse(spark)
    target = forecast.build_training_set(spark, lines, place, day(-34), day(36))
    rows = {r.dt: (r.units_7, r.units_28, r.next_units) for r in read_by_name(spark, target).collect()}
    # The third line arrives on the first run date after its sale, so that date doesn't know it yet.
    assert rows == {day(-34): (9, 9, 0), day(-27): (0, 9, 0), day(-20): (0, 9, 0), day(-13): (0, 9, 4), day(-6): (4, 4, 8),
                    day(1): (3, 7, -1), day(8): (-1, 11, 0), day(15): (0, 11, 0), day(22): (0, 7, 0), day(29): (0, -1, 0),
                    day(36): (0, 0, 0)}


def stepwise(rows, max_iter, learning_rate, tol):
    """The same model by taking every step on the rows themselves."""
    inputs, target = rows[:, :-1], rows[:, -1] - rows[:, 0]
    scaled = np.column_stack([np.ones(len(rows)), (inputs - inputs.mean(axis=0)) / inputs.std(axis=0)])
    weights, unit = np.zeros(scaled.shape[1]), target.std()
    gram, slope = scaled.T @ scaled / len(rows), scaled.T @ target / len(rows) / unit
    for _ in range(max_iter):
        after = np.linalg.solve(np.eye(len(gram)) + learning_rate * gram, weights + learning_rate * slope)
        length = np.linalg.norm(after - weights)
        weights = after
        if length < tol:
            break
    return rows[:, 0] + scaled @ weights * unit


@pytest.mark.parametrize("args", [(1, 0.1, 0.0), (40, 0.1, 1e-4), (500, 0.3, 1e-3), (200, 50.0, 0.0)])
def test_sums_of_products_train_like_single_steps(args):
    draw = np.random.default_rng(4)
    rows = draw.normal(50, 9, (60, 4)) + draw.normal(0, 20, (60, 1))
    columns = np.column_stack([np.ones(60), rows[:, :-1], rows[:, -1] - rows[:, 0]])
    factors = weekly_model.fit(columns.T @ columns, *args)
    expected = stepwise(rows, *args)
    assert np.allclose(rows[:, 0] + columns[:, :-1] @ factors, expected)
    assert math.isclose(weekly_model.error(columns.T @ columns, factors), np.sqrt(np.mean((expected - rows[:, -1]) ** 2)))


def test_sweep_keeps_the_best_setting_and_logs_all(spark):
    draw = np.random.default_rng(5)
    rows = []
    for week in range(20):
        for store in "ab":
            level = int(draw.integers(50, 90))
            rows.append((day(7 * week), store, level, 240, 100, 20 + level // 2))
    weeks = spark.createDataFrame([(*r[:4], decimal.Decimal(r[4]), r[5]) for r in rows], WEEKS)
    settings = spark.createDataFrame(
        [(None, None, None), (100, 0.1, 1e-4), (1, 0.1, 1e-4), (0, 0.1, 1e-4), (5, math.nan, 1e-4), (5, 0.1, -1.0),
         (5, math.inf, 0.1), (2**31 - 1, 0.3, 0.0)], "max_iter int, learning_rate double, tol double")
    place = warehouse(spark)
    tried = forecast.tune_forecast(spark, weeks, settings, place, day(70)).collect()
    assert len(tried) == 7 and [r.max_iter for r in tried if r.best] == [2**31 - 1]
    assert sorted(r.max_iter for r in tried if r.error is None) == [0, 5, 5, 5]
    runs = read_by_name(spark, place.runs()).collect()
    assert len(runs) == 7 and len({r.tags[PARENT_RUN_TAG] for r in runs}) == 1 and len({r.run_id for r in runs}) == 7
    best, = [r for r in runs if "model_path" in r.tags]
    later = weekly_model.predicted(weeks.filter(f"dt >= '{day(70)}'"), forecast.load_model(spark, best.tags["model_path"]))
    errors = [(r.predicted - r.next_units) ** 2 for r in later.collect()]
    assert math.isclose(math.sqrt(sum(errors) / len(errors)), best.metrics["rmse"], rel_tol=1e-6)
    nothing = forecast.tune_forecast(spark, weeks.limit(0), settings, warehouse(spark))
    assert nothing.filter("best OR error IS NOT NULL").count() == 0
