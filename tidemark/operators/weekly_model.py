"""A linear model of a store's next week of sales, and the sweep over its training arguments.

The model starts from "next week sells what last week sold" and learns a
correction by gradient steps.  These steps, and the error on any set of rows,
depend on the rows only through the sums of products of their columns.  Spark
adds these up in one pass, and every setting then trains on a small matrix.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INPUTS = ("units_7", "units_28", "sales_28")
SETTING = ("max_iter", "learning_rate", "tol")


def training_set(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What was known of each store's sales on every weekly run date, and what it sold in the week from then on.

    ``lines`` are typed sales lines with their arrival.  A line is known on a
    run date if it was both sold and received before that day; a store has
    rows from the first run date with a known line on.  ``next_units`` counts
    all lines of its week, whenever they were received.  Lines are summed per
    store, sale day and first day known before they meet the run dates.
    """
    runs = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    known = F.date_add(F.greatest("sale_date", F.to_date("received_at")), 1)
    sums = lines.groupBy("store", "sale_date", known.alias("known")).agg(
        F.sum("units").alias("units"), F.sum("sales").alias("sales"))

    def days_before(run: Column) -> Column:
        return F.datediff(run, F.col("sale_date"))

    near = sums.withColumn("dt", F.explode(F.filter(runs, lambda run: days_before(run).between(-6, 28))))
    before, seen = days_before(F.col("dt")), F.col("known") <= F.col("dt")

    def total(column: str, kept: Column, kind: str) -> Column:
        return F.sum(F.when(kept, F.col(column))).cast(kind)

    figures = near.groupBy("store", "dt").agg(
        total("units", seen & (before <= 7), "bigint").alias("units_7"), total("units", seen, "bigint").alias("units_28"),
        total("sales", seen, "decimal(28,2)").alias("sales_28"), total("units", before <= 0, "bigint").alias("next_units"))
    stores = sums.groupBy("store").agg(F.min("known").alias("since"))
    rows = stores.select("store", F.explode(F.filter(runs, lambda run: run >= F.col("since"))).alias("dt"))
    return rows.join(figures, ["store", "dt"], "left").select(
        "dt", "store", *[F.coalesce(c, F.lit(0).cast(figures.schema[c].dataType)).alias(c) for c in (*INPUTS, "next_units")])


def products(rows: DataFrame) -> np.ndarray:
    """The sums of products of 1, the inputs, and how far the next week lies from the last one."""
    columns = [F.lit(1.0), *[F.col(c).cast("double") for c in INPUTS], (F.col("next_units") - F.col("units_7")).cast("double")]
    size = len(columns)
    upper = np.triu_indices(size)
    sums = rows.agg(*[F.coalesce(F.sum(columns[i] * columns[j]), F.lit(0.0)) for i, j in zip(*upper)]).first()
    table = np.zeros((size, size))
    table[upper] = sums
    return table + np.triu(table, 1).T


def can_train(max_iter: int, learning_rate: float, tol: float) -> bool:
    return max_iter > 0 and 0 < learning_rate < np.inf and 0 <= tol < np.inf


def fit(sums: np.ndarray, max_iter: int, learning_rate: float, tol: float) -> np.ndarray:
    """The factors of 1 and the inputs in the correction to last week's units.

    Inputs are brought to mean 0 and deviation 1.  Each step takes the slope
    at its end, not at its start, so that no learning rate overshoots.  Steps
    end after ``max_iter``, or with the first one shorter than ``tol`` times
    the deviation of what is learned.  In the directions of the matrix's
    eigenvectors every step leaves a fixed share of the slope, which gives the
    sum of all steps without taking them one by one.
    """
    size = len(sums) - 1
    if not sums[0, 0]:
        return np.zeros(size)
    mean = sums[0] / sums[0, 0]
    deviation = np.sqrt(np.maximum(np.diag(sums) / sums[0, 0] - mean ** 2, 0))
    deviation[deviation <= 1e-9 * np.abs(mean)] = 0
    scale = np.divide(1, deviation, out=np.zeros(size + 1), where=deviation > 0)
    to_inputs = np.diag(scale[:size])
    to_inputs[:, 0] = -mean[:size] * scale[:size]
    to_inputs[0, 0] = 1
    unit = deviation[size] or abs(mean[size]) or 1.0
    gram = to_inputs @ sums[:size, :size] @ to_inputs.T / sums[0, 0]
    slope = to_inputs @ sums[:size, size] / sums[0, 0] / unit
    values, vectors = np.linalg.eigh(gram)
    slope = vectors.T @ slope
    moves = values > 1e-9
    values, slope, vectors = values[moves], slope[moves], vectors[:, moves]
    with np.errstate(over="ignore", under="ignore"):
        left = 1 / (1 + learning_rate * values)

        def short(step: int) -> bool:
            return bool(np.linalg.norm((1 - left) / values * left ** (step - 1) * slope) < tol)

        steps = 1 + bisect_left(range(1, max_iter), True, key=short)
        weights = vectors @ ((1 - left ** steps) / values * slope)
    return to_inputs.T @ weights * unit


def error(sums: np.ndarray, factors: np.ndarray) -> float | None:
    """The root of the mean squared error of a fitted correction on the rows behind ``sums``; None without rows."""
    if not sums[0, 0]:
        return None
    rest = np.append(-factors, 1.0)
    return float(np.sqrt(max(rest @ sums @ rest / sums[0, 0], 0.0)))


def sweep(settings: DataFrame, learned: np.ndarray, judged: np.ndarray) -> DataFrame:
    """Train one model per row of ``settings`` (max_iter, learning_rate, tol); adds its ``error`` and ``factors``.

    ``learned`` and ``judged`` are the ``products`` of the rows to learn from
    and to judge by.  Settings that can't train have nulls in both.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = zip(*[batch.column(c).to_pylist() for c in SETTING])
            fitted = [fit(learned, *args) if can_train(*args) else None for args in given]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([None if f is None else error(judged, f) for f in fitted], pa.float64()),
                 pa.array([None if f is None else f.tolist() for f in fitted], pa.list_(pa.float64()))],
                names=[*SETTING, "error", "factors"])

    return settings.select(*SETTING).mapInArrow(
        train, "max_iter int, learning_rate double, tol double, error double, factors array<double>")


def predicted(rows: DataFrame, factors: list[float]) -> DataFrame:
    """Add ``predicted``, the units that a model with these factors expects of the next week."""
    terms = [F.lit(f) * F.col(c) for f, c in zip(factors[1:], INPUTS)]
    return rows.withColumn("predicted", sum(terms, F.col("units_7") + F.lit(factors[0])))
