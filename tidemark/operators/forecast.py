"""Forecasting each store's daily units from what was known on the run date.

A line counts as known once it has arrived, so lines that come in later never
change a forecast.  The inputs of a day are sums of days at least the horizon
before it: the same for a day to learn from and a day to forecast.  The model
learns how far a day lies from the store's recent level, so a store with few
lines starts from that level.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import FMRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.model import DEFAULT_KWARGS
from tidemark.operators.tables import stage

#: The level is the mean of so many weeks; days with less history aren't learned from.
LEVEL_WEEKS = 8


def known_units(lines: DataFrame, run_date: dt.date) -> DataFrame:
    """Units per store and sale day before ``run_date``, from the lines received before it."""
    return (lines.filter((F.col("received_at") < F.lit(run_date)) & (F.col("sale_date") < F.lit(run_date)))
            .groupBy("store", F.col("sale_date").alias("day")).agg(F.sum("units").alias("units")))


def lagged_inputs(units: DataFrame, run_date: dt.date, horizon: int) -> DataFrame:
    """Every store on every day up to the last one to forecast, with its units and inputs.

    ``level`` is the mean of the weeks that end ``horizon`` days before the
    day, ``month`` that of the last four of them, and ``same_day`` the mean of
    the same weekday in these four.  A day without lines has no units sold.
    Only sums per store and day take part, a few hundred rows for a year.
    """
    first = units.agg(F.min("day")).first()[0] or run_date
    last = run_date + dt.timedelta(days=horizon - 1)
    calendar = units.select("store").distinct().withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    days = Window.partitionBy("store").orderBy("day")
    lag = -(-horizon // 7) * 7  # whole weeks, for the same weekday
    same_day = [F.coalesce(F.lag("units", lag + 7 * week).over(days), F.lit(0)) for week in range(4)]

    def mean(weeks: int):
        return F.coalesce(F.avg("units").over(days.rowsBetween(-horizon - 7 * weeks + 1, -horizon)), F.lit(0.0))

    return (calendar.join(units, ["store", "day"], "left").fillna(0, ["units"])
            .select("store", "day", F.col("units").cast("double").alias("units"), mean(LEVEL_WEEKS).alias("level"),
                    mean(4).alias("month"), (sum(same_day[1:], same_day[0]) / 4).alias("same_day"),
                    (F.datediff("day", F.lit(first)) >= horizon + 7 * LEVEL_WEEKS).alias("has_history")))


def forecast_units(lines: DataFrame, run_date: dt.date, horizon: int = 14, max_iter: int | None = None,
                   learning_rate: float | None = None, tol: float | None = None, seed: int = 7) -> DataFrame:
    """Forecast each known store's units for ``horizon`` days from ``run_date`` on: store, day, forecast.

    ``lines`` are typed sales lines with their arrival.  Model arguments that
    are absent take their defaults.  Where no day has enough history to learn
    from, the forecast is the store's level.
    """
    args = {"max_iter": max_iter, "learning_rate": learning_rate, "tol": tol}
    args = {k: DEFAULT_KWARGS[k] if v is None else v for k, v in args.items()}
    rows = stage(lagged_inputs(known_units(lines, run_date), run_date, horizon))
    learned = rows.filter(F.col("has_history") & (F.col("day") < F.lit(run_date)))
    spread = learned.agg(F.stddev(F.col("units") - F.col("level"))).first()[0]
    coming = rows.filter(F.col("day") >= F.lit(run_date))
    if not spread:
        return coming.select("store", "day", F.col("level").alias("forecast"))
    inputs = {"month": (F.col("month") - F.col("level")) / spread, "same_day": (F.col("same_day") - F.col("level")) / spread,
              **{f"weekday_{n}": (F.weekday("day") == n).cast("double") for n in range(7)}}
    assembler = VectorAssembler(inputCols=[f"in_{c}" for c in inputs], outputCol="features")

    def assembled(days: DataFrame) -> DataFrame:
        return assembler.transform(days.select("*", *[c.alias(f"in_{name}") for name, c in inputs.items()]))

    # The order of the rows is fixed, so the same lines give the same model.
    examples = learned.withColumn("label", (F.col("units") - F.col("level")) / spread).repartition("store")
    model = FMRegressor(maxIter=int(args["max_iter"]), stepSize=float(args["learning_rate"]), tol=float(args["tol"]),
                        factorSize=2, solver="adamW", seed=seed).fit(
        assembled(examples.sortWithinPartitions("store", "day")).select("features", "label"))
    return model.transform(assembled(coming)).select(
        "store", "day", F.round(F.col("level") + spread * F.col("prediction"), 6).alias("forecast"))
