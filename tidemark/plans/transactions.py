"""Jobs over the raw transaction lines: loading, scanning, cleaning and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import batch as B
from tidemark.operators import tables as TB
from tidemark.operators import transactions as X
from tidemark.sources.tables import TXN_PARTITIONS, TXN_SCHEMA, read_declared, table_path
from tidemark.storage import new_namespace, new_work_dir

INPUT_TABLE = "store_txns"
WINDOW_START = "20230101"
WINDOW_END = "20230131"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, INPUT_TABLE))


def load_input_table(spark: SparkSession, source_path: str, spec: TB.TableSpec, staging_path: str) -> TB.TableSpec:
    """Load raw lines into the date-partitioned input table, replacing its content.

    The source is read under the declared all-text contract, never inferred:
    values keep their zeros, blanks and case.  The batch is staged in full
    before the old table is replaced, so a failed load keeps the old table.
    Rows are grouped by date before the write, so each date becomes a few
    files instead of one file per task, and a very large date is split.
    """
    lines = spark.read.schema(TXN_SCHEMA).parquet(source_path)
    return TB.replace_table(spark, lines, spec, staging_path)


def _ingested(spark: SparkSession, folder: str) -> TB.TableSpec:
    root = new_work_dir(spark, "ingest")
    spec = TB.TableSpec(new_namespace("ingest"), INPUT_TABLE, f"{root}/{INPUT_TABLE}", TXN_SCHEMA, TXN_PARTITIONS)
    return load_input_table(spark, table_path(folder, INPUT_TABLE), spec, spec.path)


def ingest_store_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw lines into the input table and read it back by name."""
    spec = _ingested(spark, folder)
    return TB.read_by_name(spark, spec).select(*TXN_SCHEMA.fieldNames())


def scan_table(spark: SparkSession, folder: str, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """A window of sale-day texts from the input table, read by path.

    The window is a filter on the partition column, so only its partitions
    are listed and read.
    """
    spec = _ingested(spark, folder)
    df = read_declared(spark, spec.path, TXN_SCHEMA, TXN_PARTITIONS)
    return df.filter((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of rows of the loaded input table."""
    spec = _ingested(spark, folder)
    return B.row_count(TB.read_by_name(spark, spec))


def dedupe_store_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines without copies of files taken in twice or re-sent duplicates."""
    return X.dedupe_lines(_raw(spark, folder))


def parse_store_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line typed, with an ``ok`` flag."""
    return X.parse_lines(_raw(spark, folder))


def quarantine_store_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Split lines into a load table and a quarantine table; return every line's reason.

    Passing lines go typed to the load table and failing ones, raw, with
    their first failing field to the quarantine table; the result is read
    back from both tables.
    """
    root = new_work_dir(spark, "quarantine")
    raw = _raw(spark, folder)
    with_reason = raw.withColumn("reason", X.first_failing_field())
    parsed = X.parse_lines(with_reason.filter(F.col("reason").isNull()))
    parsed.drop("ok").write.mode("overwrite").parquet(f"{root}/load")
    (with_reason.filter(F.col("reason").isNotNull())
     .write.mode("overwrite").partitionBy("reason").parquet(f"{root}/quarantine"))
    keys = "source_file string, line_no bigint"
    passed = spark.read.schema(keys).parquet(f"{root}/load").select("source_file", "line_no",
                                                      F.lit(None).cast("string").alias("reason"))
    failed = spark.read.schema(f"{keys}, reason string").parquet(f"{root}/quarantine").select("source_file", "line_no", "reason")
    return passed.unionByName(failed)


def late_txns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale day: lines, late lines and the latest arrival."""
    return X.late_arrivals(_raw(spark, folder))


def input_partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per date text: rows, missing values and distinct stores."""
    return X.partition_profile(_raw(spark, folder))


def key_variants_report(spark: SparkSession, folder: str) -> DataFrame:
    """SKU and store codes written in a non-canonical form."""
    return X.key_variants(_raw(spark, folder))


def delivery_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: lines, copies, arrival span and dates covered."""
    return X.delivery_files(_raw(spark, folder))


def approx_distinct_skus_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct SKUs sold per date text."""
    return X.approx_distinct_skus(_raw(spark, folder))


def approx_top_skus_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """The ten SKUs with most lines in each store."""
    return X.top_skus_per_store(_raw(spark, folder), 10)


def store_sales_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lines, units and sales per store and SKU from clean, deduplicated lines."""
    return X.daily_sales(_raw(spark, folder))


# ---- the same results stated in SQL over the delivered tables ---------------

# A sale day written yyyyMMdd or yyyy-MM-dd that names a real day.
_SALE_DAY_SQL = r"""CASE WHEN regexp_full_match({c}, '\d{{8}}')
    THEN TRY_CAST(substr({c}, 1, 4) || '-' || substr({c}, 5, 2) || '-' || substr({c}, 7, 2) AS DATE)
  WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({c} AS DATE) END"""

_TRIMMED_SQL = "CASE WHEN trim({c}) <> '' THEN trim({c}) END"

INGESTED_LINES_SQL = 'SELECT sku, store, sales, units, "date" FROM store_txns'

SCANNED_WINDOW_SQL = """SELECT sku, store, sales, units, "date" FROM store_txns
WHERE "date" BETWEEN '20230101' AND '20230131'"""

INPUT_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM store_txns"

DEDUPED_LINES_SQL = r"""WITH once AS (SELECT DISTINCT ON (source_file, line_no) * FROM store_txns),
orig AS (SELECT * FROM once WHERE NOT suffix(source_file, '_resend.csv'))
SELECT * FROM orig
UNION ALL
SELECT r.* FROM once r WHERE suffix(r.source_file, '_resend.csv') AND NOT EXISTS (
  SELECT 1 FROM orig o WHERE o.source_file = left(r.source_file, length(r.source_file) - 11) || '.csv'
    AND o.sku IS NOT DISTINCT FROM r.sku AND o.store IS NOT DISTINCT FROM r.store
    AND o.sales IS NOT DISTINCT FROM r.sales AND o.units IS NOT DISTINCT FROM r.units
    AND o."date" IS NOT DISTINCT FROM r."date")"""

PARSED_COLUMNS_SQL = (
    "{sku} AS sku, upper({store}) AS store, "
    r"""CASE WHEN regexp_full_match({sales}, '-?(\d+|\d{{1,3}}(,\d{{3}})+)(\.\d{{1,2}})?')
      THEN TRY_CAST(replace({sales}, ',', '') AS DECIMAL(18,2)) END AS sales, """
    r"""CASE WHEN regexp_full_match({units}, '-?\d+(\.0+)?')
      THEN TRY_CAST(regexp_replace({units}, '\.0+$', '') AS INTEGER) END AS units, """
    "{day} AS sale_date"
).format(sku=_TRIMMED_SQL.format(c="sku"), store=_TRIMMED_SQL.format(c="store"),
         sales=_TRIMMED_SQL.format(c="sales"), units=_TRIMMED_SQL.format(c="units"),
         day=_SALE_DAY_SQL.format(c=_TRIMMED_SQL.format(c='"date"')))

PARSED_LINES_SQL = f"""WITH p AS (SELECT source_file, line_no, {PARSED_COLUMNS_SQL} FROM store_txns)
SELECT *, sku IS NOT NULL AND store IS NOT NULL AND sales IS NOT NULL AND units IS NOT NULL
  AND sale_date IS NOT NULL AS ok FROM p"""

QUARANTINE_REASONS_SQL = f"""WITH p AS (SELECT source_file, line_no, {PARSED_COLUMNS_SQL} FROM store_txns)
SELECT source_file, line_no, CASE WHEN sku IS NULL THEN 'sku' WHEN store IS NULL THEN 'store'
  WHEN sales IS NULL THEN 'sales' WHEN units IS NULL THEN 'units' WHEN sale_date IS NULL THEN 'date' END AS reason
FROM p"""

LATE_ARRIVALS_SQL = f"""WITH d AS (SELECT {_SALE_DAY_SQL.format(c='"date"')} AS sale_date, received_at FROM store_txns)
SELECT sale_date, count(*) AS rows,
  count(*) FILTER (WHERE CAST(received_at AS DATE) - sale_date > 6) AS late_rows,
  CAST(max(CAST(received_at AS DATE) - sale_date) AS INTEGER) AS max_days_late
FROM d WHERE sale_date IS NOT NULL GROUP BY sale_date"""

PARTITION_PROFILE_SQL = """SELECT "date", count(*) AS rows, count(*) FILTER (WHERE sku IS NULL) AS null_sku,
  count(*) FILTER (WHERE store IS NULL) AS null_store, count(*) FILTER (WHERE sales IS NULL) AS null_sales,
  count(*) FILTER (WHERE units IS NULL) AS null_units, count(DISTINCT store) AS stores
FROM store_txns GROUP BY "date\""""

KEY_VARIANTS_SQL = """SELECT 'sku' AS field, sku AS raw, trim(sku) AS canonical, count(*) AS rows FROM store_txns
WHERE sku IS NOT NULL AND sku <> trim(sku) GROUP BY sku
UNION ALL
SELECT 'store', store, upper(trim(store)), count(*) FROM store_txns
WHERE store IS NOT NULL AND store <> upper(trim(store)) GROUP BY store"""

DELIVERY_FILES_SQL = """SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS lines,
  count(*) - count(DISTINCT line_no) AS copies, min(received_at) AS first_received,
  max(received_at) AS last_received, count(DISTINCT "date") AS dates,
  suffix(source_file, '_resend.csv') AS resent
FROM store_txns GROUP BY source_file"""

STORE_SALES_SQL = f"""WITH once AS (SELECT DISTINCT ON (source_file, line_no) * FROM store_txns),
orig AS (SELECT * FROM once WHERE NOT suffix(source_file, '_resend.csv')),
kept AS (SELECT * FROM orig UNION ALL
  SELECT r.* FROM once r WHERE suffix(r.source_file, '_resend.csv') AND NOT EXISTS (
    SELECT 1 FROM orig o WHERE o.source_file = left(r.source_file, length(r.source_file) - 11) || '.csv'
      AND o.sku IS NOT DISTINCT FROM r.sku AND o.store IS NOT DISTINCT FROM r.store
      AND o.sales IS NOT DISTINCT FROM r.sales AND o.units IS NOT DISTINCT FROM r.units
      AND o."date" IS NOT DISTINCT FROM r."date")),
p AS (SELECT {PARSED_COLUMNS_SQL} FROM kept)
SELECT sale_date, store, sku, count(*) AS lines, CAST(sum(units) AS BIGINT) AS units,
  CAST(sum(sales) AS DECIMAL(18,2)) AS sales
FROM p WHERE sku IS NOT NULL AND store IS NOT NULL AND sales IS NOT NULL AND units IS NOT NULL
  AND sale_date IS NOT NULL
GROUP BY sale_date, store, sku"""
