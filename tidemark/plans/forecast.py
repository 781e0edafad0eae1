"""Forecasts of store units: trained, stored as the run date's snapshot and logged with their errors.

One forecasts the days ahead of a run date.  The other predicts whole weeks
from a training table with one partition per past run date, and is trained
under every setting that launches asked for, to keep the best.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import weekly_model as W
from tidemark.operators.forecast import forecast_units
from tidemark.operators.model import DEFAULT_KWARGS
from tidemark.operators.runs import FINISHED, PARENT_RUN_TAG, append_runs, new_run_token, run_id_for, run_record
from tidemark.operators.tables import TableSpec, overwrite_partitions, read_by_name, register_table, stage
from tidemark.operators.transactions import sales_lines
from tidemark.plans.job import Warehouse
from tidemark.plans.store_sales import SALES_LINES_CTE
from tidemark.sources.tables import read_table
from tidemark.storage import new_namespace, new_work_dir, shared_root

RUN_DATE = dt.date(2023, 12, 12)
HORIZON = 14
MODEL_ARGS = {"max_iter": 100, "learning_rate": 0.1, "tol": 0.0001}
FORECAST_SCHEMA = T.StructType([
    T.StructField("store", T.StringType(), False),
    T.StructField("day", T.DateType(), False),
    T.StructField("forecast", T.DoubleType(), False),
    T.StructField("actual", T.LongType(), False),
    T.StructField("dt", T.DateType(), False),
])

FIRST_WEEK, LAST_WEEK, JUDGED_FROM = dt.date(2022, 2, 1), dt.date(2023, 12, 19), dt.date(2023, 10, 3)
TRAINING_SCHEMA = T.StructType([
    T.StructField("store", T.StringType(), False),
    T.StructField("units_7", T.LongType(), False),
    T.StructField("units_28", T.LongType(), False),
    T.StructField("sales_28", T.DecimalType(28, 2), False),
    T.StructField("next_units", T.LongType(), False),
    T.StructField("dt", T.DateType(), False),
])


def run_forecast(spark: SparkSession, txns: DataFrame, warehouse: Warehouse, run_date: dt.date = RUN_DATE,
                 horizon: int = HORIZON, model_args: dict | None = None) -> TableSpec:
    """Train on the lines known on ``run_date``, store the forecasts as its partition and log the run.

    ``actual`` and the logged errors come from all lines there are: ``rmse``
    of the forecast, and ``naive_rmse`` of repeating each store's units of
    ``horizon`` days before.  They are for judging past run dates.
    """
    model_args = MODEL_ARGS if model_args is None else model_args
    shared_root(spark)
    lines = stage(sales_lines(txns).select("store", "sale_date", "units", "received_at"))
    forecast = forecast_units(lines, run_date, horizon, **model_args)
    sold = lines.groupBy("store", F.col("sale_date").alias("day")).agg(F.sum("units").alias("sold"))
    earlier = sold.select("store", F.date_add("day", horizon).alias("day"), F.col("sold").alias("before"))
    rows = stage(forecast.join(sold, ["store", "day"], "left").join(earlier, ["store", "day"], "left")
                 .fillna(0, ["sold", "before"])
                 .select("store", "day", "forecast", F.col("sold").alias("actual"), "before", F.lit(run_date).alias("dt")))
    target = TableSpec(warehouse.prefix + "prod", "store_forecast", f"{warehouse.root}/store_forecast", FORECAST_SCHEMA)
    register_table(spark, target)
    overwrite_partitions(spark, rows, target)
    errors = rows.agg(*[F.sqrt(F.avg(F.pow(F.col(c) - F.col("actual"), 2))).alias(name)
                        for c, name in (("forecast", "rmse"), ("before", "naive_rmse"))]).first().asDict()
    append_runs(spark, run_record(spark, "store_forecast", "/prod/store_forecast",
                                  {k: str(v) for k, v in model_args.items()}, {"execution_date": run_date.isoformat()},
                                  {k: v for k, v in errors.items() if v is not None}), warehouse.runs())
    return target


def forecast_store_units(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every store's daily units for two weeks; returns the stored forecasts with what was sold."""
    warehouse = Warehouse(new_work_dir(spark, "forecast"), new_namespace("forecast") + "_")
    target = run_forecast(spark, read_table(spark, folder, "store_txns"), warehouse)
    return read_by_name(spark, target).select("dt", "store", "day", "forecast", "actual")


def build_training_set(spark: SparkSession, txns: DataFrame, warehouse: Warehouse, first: dt.date = FIRST_WEEK,
                       last: dt.date = LAST_WEEK) -> TableSpec:
    """Write what was known of each store on every weekly run date, one partition per date."""
    target = TableSpec(warehouse.prefix + "prod", "store_weeks", f"{warehouse.root}/store_weeks", TRAINING_SCHEMA)
    register_table(spark, target)
    shared_root(spark)
    overwrite_partitions(spark, stage(W.training_set(sales_lines(txns), first, last)), target)
    return target


def tune_forecast(spark: SparkSession, weeks: DataFrame, settings: DataFrame, warehouse: Warehouse,
                  judged_from: dt.date = JUDGED_FROM) -> DataFrame:
    """Train one weekly model per distinct setting, judge all by the weeks from ``judged_from`` on, keep the best.

    ``settings`` has max_iter, learning_rate and tol; nulls take the defaults.
    Every setting logs a run with its arguments and, where it could train, its
    error.  All runs name one parent run.  The best model's factors are stored
    where its run's ``model_path`` says; ``load_model`` reads them.
    """
    learned, judged = W.products(weeks.filter(F.col("dt") < F.lit(judged_from))), W.products(
        weeks.filter(F.col("dt") >= F.lit(judged_from)))
    given = settings.select(*[F.coalesce(c, F.lit(DEFAULT_KWARGS[c])).cast(kind).alias(c) for c, kind in
                              zip(W.SETTING, ("int", "double", "double"))]).distinct()
    shared_root(spark)
    tried = stage(W.sweep(given, learned, judged))
    best = tried.filter("error IS NOT NULL").agg(F.min(F.struct("error", *W.SETTING, "factors")).alias("first"))  # one row
    is_best = F.coalesce(F.struct(*W.SETTING) == F.struct(*[F.col(f"first.{c}") for c in W.SETTING]), F.lit(False))
    result = stage(tried.crossJoin(F.broadcast(best)).select(*W.SETTING, "error", "factors", is_best.alias("best")))
    parent = new_run_token()
    path = f"{warehouse.root}/models/{parent}"
    result.filter("best").select(*W.SETTING, "error", "factors").write.parquet(path)
    tags = [F.lit(PARENT_RUN_TAG), F.lit(parent)]
    append_runs(spark, result.select(
        run_id_for(parent, F.to_json(F.struct(*W.SETTING))).alias("run_id"), F.lit("tune_store_forecast").alias("run_name"),
        F.current_timestamp().alias("logged_at"), F.lit(FINISHED).alias("status"),
        F.create_map(*[x for c in W.SETTING for x in (F.lit(c), F.col(c).cast("string"))]).alias("params"),
        F.when(F.col("best"), F.create_map(*tags, F.lit("model_path"), F.lit(path))).otherwise(F.create_map(*tags)).alias("tags"),
        F.when(F.col("error").isNotNull(), F.create_map(F.lit("rmse"), F.col("error")))
        .otherwise(F.create_map().cast("map<string,double>")).alias("metrics"),
        F.lit("/prod/tune_store_forecast").alias("experiment")), warehouse.runs())
    return result.select(*W.SETTING, "error", "best")


def load_model(spark: SparkSession, path: str) -> list[float]:
    """The factors of a stored weekly model, for ``weekly_model.predicted``."""
    return spark.read.parquet(path).first()["factors"]


def store_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly model's training table: each store as known on every past run date, and what it then sold."""
    warehouse = Warehouse(new_work_dir(spark, "store_weeks"), new_namespace("store_weeks") + "_")
    target = build_training_set(spark, read_table(spark, folder, "store_txns"), warehouse)
    return read_by_name(spark, target).select("dt", "store", *W.INPUTS, "next_units")


def tune_store_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train a weekly store forecast under every setting that launches asked for; returns the errors and the best."""
    warehouse = Warehouse(new_work_dir(spark, "tuning"), new_namespace("tuning") + "_")
    weeks = read_by_name(spark, build_training_set(spark, read_table(spark, folder, "store_txns"), warehouse))
    return tune_forecast(spark, weeks, read_table(spark, folder, "task_launches").select("model_kwargs.*"), warehouse)


# ---- the training table stated in SQL over the delivered tables --------------

TRAINING_SET_SQL = f"""WITH {SALES_LINES_CTE},
runs AS (SELECT CAST(unnest(generate_series(TIMESTAMP '{FIRST_WEEK}', TIMESTAMP '{LAST_WEEK}', INTERVAL 7 DAY)) AS DATE) AS dt),
l AS (SELECT dt, s.*, sale_date < dt AND received_at < CAST(dt AS TIMESTAMP) AS known FROM runs, sales_lines s)
SELECT dt, store, CAST(coalesce(sum(units) FILTER (WHERE known AND sale_date >= dt - 7), 0) AS BIGINT) AS units_7,
  CAST(coalesce(sum(units) FILTER (WHERE known AND sale_date >= dt - 28), 0) AS BIGINT) AS units_28,
  CAST(coalesce(sum(sales) FILTER (WHERE known AND sale_date >= dt - 28), 0) AS DECIMAL(28,2)) AS sales_28,
  CAST(coalesce(sum(units) FILTER (WHERE sale_date BETWEEN dt AND dt + 6), 0) AS BIGINT) AS next_units
FROM l GROUP BY dt, store HAVING bool_or(known)"""
