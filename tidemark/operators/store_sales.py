"""Store sales from the raw lines: what each launch selects, and days that are closed and then restated.

Lines are summed by day and raw codes before they meet a launch, so a hot SKU
or a busy day moves as a few rows.  A launch finds its sums by the codes in
its lists, never by trying all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.tables import TableSpec, overwrite_partitions
from tidemark.operators.transactions import LATE_AFTER_DAYS

SUMS = {"lines": "bigint", "units": "bigint", "sales": "decimal(28,2)"}


def summed(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(*[F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items()])


def sums_by_code(lines: DataFrame) -> DataFrame:
    """Lines, units and sales per sale day and code, as written in the raw lines and as typed."""
    return summed(lines.withColumn("lines", F.lit(1)), "sale_date", "raw_sku", "raw_store", "sku", "store")


def selected_sales(launches: DataFrame, by_sku: DataFrame, by_store: DataFrame, by_day: DataFrame) -> DataFrame:
    """Join launches (run_date, sku_filter, store_filter) with the sums they select.

    A launch with a SKU list reads ``by_sku``, one with only a store list
    ``by_store`` and one without lists ``by_day``, each on the run date.  An
    absent list selects everything, an empty one nothing, and codes match
    exactly as written.
    """
    allowed = F.col("store_filter").isNull() | F.array_contains("store_filter", F.col("raw_store"))
    skus, stores = F.col("sku_filter").isNotNull(), F.col("store_filter").isNotNull()
    listed = (launches.filter(skus).withColumn("raw_sku", F.explode(F.array_distinct("sku_filter")))
              .join(by_sku.withColumnRenamed("sale_date", "run_date"), ["run_date", "raw_sku"]).filter(allowed))
    in_stores = (launches.filter(~skus & stores).withColumn("raw_store", F.explode(F.array_distinct("store_filter")))
                 .join(by_store.withColumnRenamed("sale_date", "run_date"), ["run_date", "raw_store"]))
    whole_days = launches.filter(~skus & ~stores).join(by_day.withColumnRenamed("sale_date", "run_date"), "run_date")
    columns = [*launches.columns, *[c for c in by_day.columns if c not in ("sale_date", "raw_sku", "raw_store")]]
    return listed.select(*columns).union(in_stores.select(*columns)).union(whole_days.select(*columns))


def with_sales_totals(launches: DataFrame, sums: DataFrame) -> DataFrame:
    """Launches with the total lines, units and sales that they select; zeros where there is none."""
    totals = summed(selected_sales(launches, summed(sums, "sale_date", "raw_sku", "raw_store"),
                                   summed(sums, "sale_date", "raw_store"), summed(sums, "sale_date")), "launch_id")
    return launches.join(totals, "launch_id", "left").fillna(0, ["lines", "units"]).withColumn(
        "sales", F.coalesce("sales", F.lit(0).cast(SUMS["sales"])))


def _late() -> Column:
    return F.datediff(F.to_date("received_at"), F.col("sale_date")) > LATE_AFTER_DAYS


def day_figures(lines: DataFrame) -> DataFrame:
    """Per sale day and store: units and sales of the lines in time, those of all lines, and the late lines."""
    def total(c: str, kind: str, lines_in_time: bool) -> Column:
        value = F.when(~_late(), F.col(c)) if lines_in_time else F.col(c)
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    return lines.groupBy("sale_date", "store").agg(
        *[total(c, SUMS[c], True).alias(f"closed_{c}") for c in ("units", "sales")],
        *[total(c, SUMS[c], False).alias(c) for c in ("units", "sales")], F.count_if(_late()).alias("late_lines"))


def close_days(spark: SparkSession, lines: DataFrame, spec: TableSpec) -> None:
    """Write the figures of each sale day as its lines in time give them."""
    overwrite_partitions(spark, day_figures(lines.filter(~_late())), spec)


def restate_days(spark: SparkSession, lines: DataFrame, spec: TableSpec, after: dt.datetime | None = None,
                 until: dt.datetime | None = None) -> None:
    """Restate the closed days that late lines touched which arrived ``after`` one moment and ``until`` another.

    The days are summed anew from all their ``lines`` up to ``until``, so a
    repeated restatement changes nothing and the runs may be of any length.
    Other days aren't written, nor are their files read.
    """
    if until is not None:
        lines = lines.filter(F.col("received_at") <= F.lit(until))
    arrived = lines.filter(_late()) if after is None else lines.filter(_late() & (F.col("received_at") > F.lit(after)))
    touched = arrived.select("sale_date").distinct()
    overwrite_partitions(spark, day_figures(lines.join(touched, "sale_date", "left_semi")), spec)
