"""Store sales built from the raw lines: the replay of all launches, and days restated as late lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import resolve_run_date
from tidemark.operators import launches as L
from tidemark.operators import store_sales as SS
from tidemark.operators.returns import matched_returns
from tidemark.operators.schema import enforce_schema
from tidemark.operators.tables import TableSpec, read_by_name, register_table, stage
from tidemark.operators.transactions import sales_lines
from tidemark.plans.job import Warehouse, log_launches, publish_targets
from tidemark.plans.launches import RUN_DATE_SQL
from tidemark.plans.transactions import DEDUPED_LINES_SQL, PARSED_COLUMNS_SQL
from tidemark.sources.tables import read_table
from tidemark.storage import new_namespace, new_work_dir, shared_root

STORE_SALES_SCHEMA = T.StructType([
    T.StructField("store", T.StringType(), False),
    T.StructField("sku", T.StringType(), False),
    T.StructField("lines", T.LongType(), False),
    T.StructField("units", T.LongType(), False),
    T.StructField("sales", T.DecimalType(28, 2), False),
    T.StructField("dt", T.DateType(), False),
])
STORE_DAYS_SCHEMA = T.StructType([
    T.StructField("store", T.StringType(), False),
    T.StructField("closed_units", T.LongType(), False),
    T.StructField("closed_sales", T.DecimalType(28, 2), False),
    T.StructField("units", T.LongType(), False),
    T.StructField("sales", T.DecimalType(28, 2), False),
    T.StructField("late_lines", T.LongType(), False),
    T.StructField("sale_date", T.DateType(), False),
])
TARGET_FIELDS = [T.StructField("database", T.StringType(), False), T.StructField("output_table", T.StringType(), False)]


def replay_sales(spark: SparkSession, launches: DataFrame, txns: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the store sales of every valid launch into its target; returns the logged runs.

    Same outcome as running the launches one by one in request order: the
    last launch with rows for a target and run date decides that partition,
    and all partitions go out in one write.  Every valid launch logs one run
    with its totals.  Writing and logging again changes nothing, so a replay
    that was stopped is simply repeated.
    """
    shared_root(spark)
    sums = stage(SS.sums_by_code(sales_lines(txns)))
    valid = (launches.withColumn("run_date", resolve_run_date("execution_date", "requested_at"))
             .filter(L.env_ok("env") & F.col("run_date").isNotNull()))
    measured = stage(SS.with_sales_totals(valid, sums))
    last = F.max(F.struct("requested_at", "launch_id", "sku_filter", "store_filter"))
    winners = (measured.filter(F.col("lines") > 0).groupBy("database", "output_table", "run_date")
               .agg(last.alias("last")).select("database", "output_table", "run_date", "last.*"))
    rows = SS.summed(SS.selected_sales(winners, sums, sums, sums), "database", "output_table", "run_date", "store", "sku")
    layout = T.StructType(TARGET_FIELDS + STORE_SALES_SCHEMA.fields)
    parts = ("database", "output_table", "dt")
    (enforce_schema(rows.withColumnRenamed("run_date", "dt"), layout).hint("rebalance", *parts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(warehouse.targets_root))
    targets = L.distinct_targets(launches)
    publish_targets(spark, winners, {(d, t): warehouse.target(d, t, STORE_SALES_SCHEMA) for d, t in targets})
    return log_launches(spark, measured, warehouse, {c: F.col(c) for c in SS.SUMS})


def store_sales_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all launches over the raw lines; returns the store sales that each target ends up with."""
    warehouse = Warehouse(new_work_dir(spark, "store_sales"), new_namespace("store_sales") + "_")
    replay_sales(spark, read_table(spark, folder, "task_launches"), read_table(spark, folder, "store_txns"), warehouse)
    names = ["database", "output_table", "dt", "store", "sku", *SS.SUMS]
    layout = T.StructType(TARGET_FIELDS + STORE_SALES_SCHEMA.fields)
    return spark.read.schema(layout).parquet(warehouse.targets_root).select(*names)


def restate_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Close every sale day, then restate those that late lines touch; returns how far each store's figures moved."""
    shared_root(spark)
    lines = stage(sales_lines(read_table(spark, folder, "store_txns"))
                  .select("sale_date", "store", "units", "sales", "received_at"))
    spec = TableSpec(new_namespace("store_days"), "store_days", new_work_dir(spark, "store_days"), STORE_DAYS_SCHEMA,
                     ("sale_date",))
    register_table(spark, spec)
    SS.close_days(spark, lines, spec)
    SS.restate_days(spark, lines, spec)
    return read_by_name(spark, spec).select("sale_date", "store", "closed_units", "closed_sales", "units", "sales",
                                            "late_lines")


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Every returned item with the sale it most likely takes back, or none where it was never sold."""
    shared_root(spark)
    lines = sales_lines(read_table(spark, folder, "store_txns"))
    return matched_returns(stage(lines.select("source_file", "line_no", "store", "sku", "units", "sale_date", "received_at")))


# ---- the same results stated in SQL over the delivered tables ---------------

SALES_LINES_CTE = f"""sales_lines AS (SELECT * FROM (
  SELECT {PARSED_COLUMNS_SQL}, received_at, source_file, line_no, kept.sku AS raw_sku, kept.store AS raw_store FROM ({DEDUPED_LINES_SQL}) kept)
  WHERE sku IS NOT NULL AND store IS NOT NULL AND sales IS NOT NULL AND units IS NOT NULL AND sale_date IS NOT NULL)"""

REPLAYED_SALES_SQL = f"""WITH {SALES_LINES_CTE},
valid AS (SELECT * FROM (SELECT *, {RUN_DATE_SQL} AS run_date FROM task_launches)
  WHERE env IN ('dev', 'staging', 'prod') AND run_date IS NOT NULL),
picked AS (SELECT v."database", v.output_table, v.run_date, v.requested_at, v.launch_id, s.store, s.sku, s.units, s.sales
  FROM valid v JOIN sales_lines s ON s.sale_date = v.run_date
  WHERE (v.sku_filter IS NULL OR list_contains(v.sku_filter, s.raw_sku))
    AND (v.store_filter IS NULL OR list_contains(v.store_filter, s.raw_store))),
last AS (SELECT "database", output_table, run_date, arg_max(launch_id, (requested_at, launch_id)) AS launch_id
  FROM picked GROUP BY ALL)
SELECT "database", output_table, run_date AS dt, store, sku, count(*) AS lines, CAST(sum(units) AS BIGINT) AS units,
  CAST(sum(sales) AS DECIMAL(28,2)) AS sales
FROM picked SEMI JOIN last USING ("database", output_table, run_date, launch_id)
GROUP BY "database", output_table, run_date, store, sku"""


RESTATED_DAYS_SQL = f"""WITH {SALES_LINES_CTE},
l AS (SELECT *, CAST(received_at AS DATE) - sale_date > 6 AS late FROM sales_lines)
SELECT sale_date, store, CAST(coalesce(sum(units) FILTER (WHERE NOT late), 0) AS BIGINT) AS closed_units,
  CAST(coalesce(sum(sales) FILTER (WHERE NOT late), 0) AS DECIMAL(28,2)) AS closed_sales,
  CAST(sum(units) AS BIGINT) AS units, CAST(sum(sales) AS DECIMAL(28,2)) AS sales,
  count(*) FILTER (WHERE late) AS late_lines
FROM l GROUP BY sale_date, store"""

MATCHED_RETURNS_SQL = f"""WITH {SALES_LINES_CTE},
r AS (SELECT * FROM sales_lines WHERE units < 0), s AS (SELECT * FROM sales_lines WHERE units > 0),
pairs AS (SELECT r.source_file, r.line_no, r.store, r.sku, r.units, r.sale_date AS return_date,
    s.source_file AS sold_file, s.line_no AS sold_line_no, s.sale_date AS sold_date, r.sale_date - s.sale_date AS days,
    row_number() OVER (PARTITION BY r.source_file, r.line_no
      ORDER BY s.sale_date DESC, s.received_at DESC, s.line_no DESC, s.source_file DESC) AS place
  FROM r LEFT JOIN s ON s.store = r.store AND s.sku = r.sku AND s.sale_date <= r.sale_date)
SELECT * EXCLUDE (place) FROM pairs WHERE place = 1"""
