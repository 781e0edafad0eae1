"""Yearly customer snapshots, backfilled through the snapshot task."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.compare import changed_values
from tidemark.operators.tables import TableSpec, read_by_name
from tidemark.plans.job import Warehouse, run_task
from tidemark.sources.tables import read_table
from tidemark.storage import new_namespace, new_work_dir

CUSTOMER_ORDERS_SCHEMA = T.StructType([
    T.StructField("c_custkey", T.LongType(), False),
    T.StructField("c_mktsegment", T.StringType(), True),
    T.StructField("orders", T.LongType(), False),
    T.StructField("spend", T.DoubleType(), False),
    T.StructField("last_order", T.DateType(), True),
    T.StructField("dt", T.DateType(), False),
])
NEW_YEARS = tuple(dt.date(year, 1, 1) for year in range(1996, 2003))


def orders_before(customers: DataFrame, orders: DataFrame, day: dt.date) -> DataFrame:
    """Every customer with the number, value and last date of their orders before ``day``."""
    # Orders are summed per customer before they meet the customers, so a busy one moves as a few rows.
    sums = (orders.filter(F.col("o_orderdate") < F.lit(day)).groupBy("o_custkey")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("spend"),
                 F.max("o_orderdate").cast("date").alias("last_order")))
    return (customers.join(sums, customers["c_custkey"] == sums["o_custkey"], "left")
            .select("c_custkey", "c_mktsegment", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("spend", F.lit(0.0)).alias("spend"), "last_order"))


def customer_orders_backfill(spark: SparkSession, folder: str, days: Iterable[dt.date] = NEW_YEARS) -> DataFrame:
    """Run the snapshot task once per day of ``days``; returns the customers as each day found them."""
    customers = read_table(spark, folder, "customer")
    warehouse = Warehouse(new_work_dir(spark, "customer_orders"), new_namespace("customer_orders") + "_")
    target = TableSpec(warehouse.prefix + "prod", "customer_orders", f"{warehouse.root}/customer_orders",
                       CUSTOMER_ORDERS_SCHEMA)
    for day in days:
        run_task(spark, read_table(spark, folder, "orders"), target, warehouse.runs(), task_name="customer_orders",
                 experiment="/prod/customer_orders", metric_column="spend", execution_date=day,
                 compute=lambda orders, run_date: orders_before(customers, orders, run_date))
    return read_by_name(spark, target).select("dt", "c_custkey", "c_mktsegment", "orders", "spend", "last_order")


def snapshot_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of the customer snapshots that changed from one snapshot to the next."""
    snapshots = customer_orders_backfill(spark, folder)
    days = sorted(r["dt"] for r in snapshots.select("dt").distinct().collect())  # one per partition
    following = spark.createDataFrame(list(zip(days, days[1:])), "dt date, next date")
    before = snapshots.join(F.broadcast(following), "dt").withColumn("dt", F.col("next")).select(*snapshots.columns)
    after = snapshots.filter(F.col("dt") > F.lit(days[0])) if days else snapshots
    return changed_values(before, after, ["dt", "c_custkey"]).filter(F.col("status") == "changed").drop("status")


# ---- the same results stated in SQL over the delivered tables ---------------

CUSTOMER_ORDERS_SQL = """WITH d AS (SELECT make_date(y, 1, 1) AS dt FROM range(1996, 2003) AS t(y))
SELECT d.dt, c.c_custkey, c.c_mktsegment, count(o.o_orderkey) AS orders,
  coalesce(sum(o.o_totalprice), 0) AS spend, CAST(max(o.o_orderdate) AS DATE) AS last_order
FROM d CROSS JOIN customer c LEFT JOIN orders o ON o.o_custkey = c.c_custkey AND o.o_orderdate < d.dt
GROUP BY d.dt, c.c_custkey, c.c_mktsegment"""


SNAPSHOT_CHANGES_SQL = f"""WITH t AS ({CUSTOMER_ORDERS_SQL}),
p AS (SELECT a.*, e.c_mktsegment AS e_segment, e.orders AS e_orders, e.spend AS e_spend, e.last_order AS e_last
  FROM t a JOIN t e ON e.c_custkey = a.c_custkey AND year(e.dt) = year(a.dt) - 1)
SELECT dt, c_custkey, 'c_mktsegment' AS field, CAST(NULL AS DOUBLE) AS expected_number, CAST(NULL AS DOUBLE) AS actual_number,
  e_segment AS expected_text, c_mktsegment AS actual_text FROM p WHERE e_segment IS DISTINCT FROM c_mktsegment
UNION ALL SELECT dt, c_custkey, 'orders', e_orders, orders, NULL, NULL FROM p WHERE abs(orders - e_orders) > 1e-5 * e_orders
UNION ALL SELECT dt, c_custkey, 'spend', e_spend, spend, NULL, NULL FROM p WHERE abs(spend - e_spend) > 1e-5 * abs(e_spend)
UNION ALL SELECT dt, c_custkey, 'last_order', NULL, NULL, CAST(e_last AS VARCHAR), CAST(last_order AS VARCHAR)
FROM p WHERE e_last IS DISTINCT FROM last_order"""
