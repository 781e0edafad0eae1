"""Raw point-of-sale lines: deduplication, typing, quarantine and audits.

Lines land as all-text files.  A file taken in twice repeats its lines
exactly (same file name and line number); a file re-sent later as
``<name>_resend.csv`` repeats business content under new line numbers.
Everything here is grouped aggregates and joins on the Spark side; one SKU
may hold a large share of all lines, so each aggregate combines map-side
before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import compact_sale_date, sale_date_from_text
from tidemark.functions.text import (TXN_FIELDS, canonical_sku, canonical_store,
                                     parsed_txn_columns)
from tidemark.operators.runs import top_k_per_group

RESEND_SUFFIX = "_resend.csv"
LATE_AFTER_DAYS = 6


def dedupe_lines(txns: DataFrame) -> DataFrame:
    """Remove lines delivered twice.

    One row is kept per (source_file, line_no): such rows are identical
    copies of a file taken in twice.  A line of a re-sent file is dropped
    when its original file, which may be a re-sent one too, holds a line
    with the same business content (null equal to null).  Copies, re-sent
    lines and originals agree in the five fields and in their file's first
    name, so one shuffle by these brings them together, and lines of one
    file spread over all tasks.
    """
    name = F.col("source_file")
    stem = F.expr(f"left(source_file, length(source_file) - {len(RESEND_SUFFIX)})")
    original = F.when(name.endswith(RESEND_SUFFIX), F.concat(stem, F.lit(".csv")))
    alike = ["_first_name", *TXN_FIELDS]
    files = F.collect_set(name).over(Window.partitionBy(*alike))
    return (txns.withColumn("_first_name", F.regexp_replace(name, r"(_resend)+\.csv$", ".csv"))
            .withColumn("_files", files)
            .filter(~F.coalesce(F.array_contains("_files", original), F.lit(False)))
            .dropDuplicates([*alike, "source_file", "line_no"]).drop("_first_name", "_files"))


def parse_lines(txns: DataFrame) -> DataFrame:
    """Type every line; ``ok`` is true when all five fields parse."""
    parsed = parsed_txn_columns()
    ok = F.lit(True)
    for c in parsed.values():
        ok = ok & c.isNotNull()
    return txns.select("source_file", "line_no", *[c.alias(n) for n, c in parsed.items()], ok.alias("ok"))


def first_failing_field(prefix: str = "") -> Column:
    """The first field, in declared order, that does not parse; null when all do."""
    parsed = parsed_txn_columns(prefix)
    reason = F.lit(None).cast("string")
    for name, out in reversed(list(zip(TXN_FIELDS, parsed.values()))):
        reason = F.when(out.isNull(), F.lit(name)).otherwise(reason)
    return reason


def quarantine_reasons(txns: DataFrame) -> DataFrame:
    """Each line's first failing field, null for lines fit to load."""
    return txns.select("source_file", "line_no", first_failing_field().alias("reason"))


def late_arrivals(txns: DataFrame) -> DataFrame:
    """Per sale day: lines, lines that arrived more than six days late, and the latest."""
    day = sale_date_from_text("date")
    late = F.datediff(F.to_date("received_at"), F.col("sale_date"))
    return (txns.select(day.alias("sale_date"), "received_at")
            .filter(F.col("sale_date").isNotNull())
            .withColumn("days_late", late)
            .groupBy("sale_date").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("days_late") > LATE_AFTER_DAYS).alias("late_rows"),
                F.max("days_late").cast("int").alias("max_days_late")))


def partition_profile(txns: DataFrame) -> DataFrame:
    """Per date text (null its own group): rows, nulls per field and distinct stores."""
    return txns.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("sku", "store", "sales", "units")],
        F.count_distinct("store").alias("stores"))


def key_variants(txns: DataFrame) -> DataFrame:
    """SKU and store codes written in a non-canonical form, with their row counts."""
    pairs = txns.select(F.explode(F.array(
        F.struct(F.lit("sku").alias("field"), F.col("sku").alias("raw"),
                 F.trim("sku").alias("canonical")),
        F.struct(F.lit("store").alias("field"), F.col("store").alias("raw"),
                 F.upper(F.trim("store")).alias("canonical")))).alias("p")).select("p.*")
    return (pairs.filter(F.col("raw").isNotNull() & (F.col("raw") != F.col("canonical")))
            .groupBy("field", "raw", "canonical").agg(F.count(F.lit(1)).alias("rows")))


def delivery_files(txns: DataFrame) -> DataFrame:
    """Per landing file: rows, distinct lines, copies, arrival span, dates covered."""
    return (txns.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count_distinct("date").alias("dates"))
        .select("source_file", "rows", "lines", (F.col("rows") - F.col("lines")).alias("copies"),
                "first_received", "last_received", "dates",
                F.col("source_file").endswith(RESEND_SUFFIX).alias("resent")))


def scoped_row_counts(launches: DataFrame, txns: DataFrame) -> DataFrame:
    """For every launch: how many lines its SKU and store allow lists select.

    Lines are first counted per exact (sku, store) pair, which collapses any
    hot SKU.  Each launch's SKU list is exploded and joined to those counts
    on the SKU; the store list is then a membership test on the joined row.
    Launches without a SKU list use per-store counts the same way, and
    launches with no list at all take the total count.  No launch is ever paired
    with every line.
    """
    pair_counts = txns.groupBy("sku", "store").agg(F.count(F.lit(1)).alias("n"))
    store_counts = pair_counts.groupBy("store").agg(F.sum("n").alias("n"))
    base = launches.select("launch_id", "sku_filter", "store_filter")

    by_sku = (base.filter(F.col("sku_filter").isNotNull())
              .select("launch_id", "store_filter", F.explode(F.array_distinct("sku_filter")).alias("sku"))
              .join(pair_counts, "sku")
              .filter(F.col("store_filter").isNull()
                      | F.coalesce(F.array_contains("store_filter", F.col("store")), F.lit(False)))
              .groupBy("launch_id").agg(F.sum("n").alias("rows")))
    by_store = (base.filter(F.col("sku_filter").isNull() & F.col("store_filter").isNotNull())
                .select("launch_id", F.explode(F.array_distinct("store_filter")).alias("store"))
                .join(store_counts, "store")
                .groupBy("launch_id").agg(F.sum("n").alias("rows")))
    # Without any list a launch reads every line: one scalar count.
    total = txns.count()
    unfiltered = (base.filter(F.col("sku_filter").isNull() & F.col("store_filter").isNull())
                  .select("launch_id", F.lit(total).cast("bigint").alias("rows")))
    counted = by_sku.unionByName(by_store).unionByName(unfiltered)
    return (base.select("launch_id").join(counted, "launch_id", "left")
            .select("launch_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def approx_distinct_skus(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct canonical SKUs per date text (HyperLogLog++)."""
    sku = canonical_sku("sku")
    return (txns.filter(F.col("date").isNotNull())
            .groupBy("date").agg(F.approx_count_distinct(sku, rsd).cast("double").alias("skus")))


def top_skus_per_store(txns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with most lines in each store.

    Lines are counted per (store, SKU) with map-side combining, which is
    exact and no dearer than a sketch; the top ``k`` of each store is then
    taken in two salted stages so a large store is not ranked in one task.
    """
    store = canonical_store("store")
    sku = canonical_sku("sku")
    counts = (txns.select(store.alias("store"), sku.alias("sku"))
              .filter(F.col("store").isNotNull() & F.col("sku").isNotNull())
              .groupBy("store", "sku").agg(F.count(F.lit(1)).cast("double").alias("lines")))
    ranked = top_k_per_group(counts, ["store"], [F.col("lines").desc(), F.col("sku").asc()], k)
    return ranked.select("store", "rank", "sku", "lines")


def daily_store_lines(lines: DataFrame) -> DataFrame:
    """Per (date, store) exact texts: distinct lines and lines more than six days late."""
    return count_store_lines(lines.dropDuplicates(["source_file", "line_no"]))


def count_store_lines(once: DataFrame) -> DataFrame:
    """The counts of ``daily_store_lines`` for lines that hold no copies."""
    day = compact_sale_date("date")
    late = F.coalesce(F.datediff(F.to_date("received_at"), day) > LATE_AFTER_DAYS, F.lit(False))
    return once.groupBy("date", "store").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"))


def sales_lines(txns: DataFrame) -> DataFrame:
    """Lines fit to count: without those delivered twice, typed, and with their origin, arrival and raw codes."""
    parsed = parsed_txn_columns()
    typed = dedupe_lines(txns).select(F.col("sku").alias("raw_sku"), F.col("store").alias("raw_store"), "received_at",
                                      "source_file", "line_no", *[c.alias(name) for name, c in parsed.items()])
    return typed.dropna(subset=list(parsed))


def daily_sales(lines: DataFrame) -> DataFrame:
    """Per (sale day, store, SKU): lines, units and sales of clean lines.

    Lines are deduplicated first, then typed; lines that do not parse are
    left out (they belong in quarantine).  This is the batch a snapshot task
    builds from its scoped input before stamping it.
    """
    parsed = parse_lines(dedupe_lines(lines)).filter(F.col("ok"))
    return parsed.groupBy("sale_date", "store", "sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("sales").cast("decimal(18,2)").alias("sales"))

