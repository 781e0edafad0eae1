"""Returned items and the sales that they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCH_KEYS = ("store", "sku", "sale_date")


def matched_returns(lines: DataFrame) -> DataFrame:
    """One row per return (a line with units below 0) with the latest earlier sale of its store and SKU.

    A sale of the return's own day counts.  Of several sales on that day the
    one that arrived last is taken, then the greatest line number and file
    name.  Returns of goods never sold there keep their row, with nulls.

    Sales are first reduced to the last one per store, SKU and day.  What is
    then put in order per store and SKU is one row per day, however often the
    item sells.
    """
    amount, last = F.col("units"), F.struct("received_at", "line_no", "source_file")
    days = lines.filter(amount != 0).groupBy(*MATCH_KEYS).agg(
        F.max(F.when(amount > 0, last)).alias("sale"), F.max(amount < 0).alias("returned"))
    until = Window.partitionBy("store", "sku").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("sale").isNotNull(), F.struct("sale.*", F.col("sale_date").alias("day"))), True)
    matches = days.withColumn("match", latest.over(until)).filter("returned").select(*MATCH_KEYS, "match")
    return lines.filter(amount < 0).join(matches, list(MATCH_KEYS)).select(
        "source_file", "line_no", "store", "sku", "units", F.col("sale_date").alias("return_date"),
        F.col("match.source_file").alias("sold_file"), F.col("match.line_no").alias("sold_line_no"),
        F.col("match.day").alias("sold_date"), F.datediff("sale_date", "match.day").alias("days"))
