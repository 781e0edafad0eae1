"""Jobs over the snapshot table and its batches.

Each function takes a session and the folder holding the delivered tables,
and returns the job's result as a DataFrame.  Jobs that write (register,
overwrite, evolve, replace, restate) use a fresh folder under the shared
checkpoint folder and a fresh catalog database, and return the table as read
back after the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.metrics import mean_or_fallback, used_fallback
from tidemark.operators import batch as B
from tidemark.operators import compare as C
from tidemark.operators import launches as L
from tidemark.operators import schema as S
from tidemark.operators import sketches as Q
from tidemark.operators import tables as TB
from tidemark.plans.params import DEFAULT_RUN_DATE, clean_batch
from tidemark.sources.contracts import load_contract
from tidemark.sources.tables import SNAPSHOT_SCHEMA, read_table
from tidemark.storage import new_namespace, new_work_dir

SNAPSHOT_TABLE = "daily_snapshot"
PROMO_LABEL = "promo"


def _batch(spark: SparkSession, folder: str) -> DataFrame:
    batches = read_table(spark, folder, "metric_batches")
    return batches.filter(F.col("batch_id") == F.lit(clean_batch(batches)))


def _fresh_snapshot_table(spark: SparkSession, folder: str, label: str,
                          schema=SNAPSHOT_SCHEMA) -> TB.TableSpec:
    """A new snapshot table holding the stored snapshot rows, registered by name."""
    path = new_work_dir(spark, label)
    spec = TB.TableSpec(new_namespace(label), SNAPSHOT_TABLE, f"{path}/{SNAPSHOT_TABLE}", schema, ("dt",))
    seed = read_table(spark, folder, "snapshot_rows")
    TB.overwrite_partitions(spark, seed, spec)
    return TB.register_table(spark, spec, discover=False)


def typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A batch's plain (bar, foo, dt) rows typed under the snapshot schema."""
    rows = _batch(spark, folder).select("bar", "foo", "dt")
    return S.typed_rows(spark, rows, SNAPSHOT_SCHEMA)


def stamp_execution_date(spark: SparkSession, folder: str) -> DataFrame:
    """A batch with every row stamped with the run date."""
    return B.stamp_execution_date(_batch(spark, folder), DEFAULT_RUN_DATE)


def project_to_schema(spark: SparkSession, folder: str, table_name: str = SNAPSHOT_TABLE,
                      version: int = 1) -> DataFrame:
    """Every batch row, projected to a contract version's columns."""
    contract = load_contract(read_table(spark, folder, "field_contracts"), table_name, version)
    return S.project_to_schema(read_table(spark, folder, "metric_batches"), contract.schema)


def enforce_schema(spark: SparkSession, folder: str) -> DataFrame:
    """A stamped batch held to contract version 1 of the snapshot table."""
    contract = load_contract(read_table(spark, folder, "field_contracts"), SNAPSHOT_TABLE, 1)
    stamped = B.stamp_execution_date(_batch(spark, folder), DEFAULT_RUN_DATE)
    return S.enforce_schema(stamped, contract.schema)


def register_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the table twice over written files; read it by name."""
    path = new_work_dir(spark, "register")
    spec = TB.TableSpec(new_namespace("register"), SNAPSHOT_TABLE, f"{path}/{SNAPSHOT_TABLE}",
                        SNAPSHOT_SCHEMA, ("dt",))
    read_table(spark, folder, "snapshot_rows").select("bar", "foo", "dt") \
        .hint("rebalance", "dt").write.partitionBy("dt").parquet(spec.path)
    TB.register_table(spark, spec)
    TB.register_table(spark, spec)
    return TB.read_by_name(spark, spec).select("bar", "foo", "dt")


def overwrite_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the dates a batch holds; every other date keeps its rows."""
    spec = _fresh_snapshot_table(spark, folder, "overwrite")
    batch = (read_table(spark, folder, "metric_batches")
             .filter(F.col("foo").isNotNull() & F.col("dt").isNotNull())
             .select("bar", "foo", "dt"))
    TB.overwrite_partitions(spark, batch, spec)
    return TB.read_by_name(spark, spec).select("bar", "foo", "dt")


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write a stamped batch under contract version 2, which adds ``weight``."""
    contracts = read_table(spark, folder, "field_contracts")
    v1 = load_contract(contracts, SNAPSHOT_TABLE, 1)
    v2 = load_contract(contracts, SNAPSHOT_TABLE, 2)
    spec = _fresh_snapshot_table(spark, folder, "evolve", v1.schema)
    stamped = B.stamp_execution_date(_batch(spark, folder), DEFAULT_RUN_DATE)
    TB.evolve_schema(spark, stamped, spec.with_schema(v2.schema))
    return TB.read_by_name(spark, spec).select(*v2.schema.fieldNames())


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the table from its own three latest dates under a narrower contract."""
    contracts = read_table(spark, folder, "field_contracts")
    narrow = load_contract(contracts, "returns_snapshot", 2)
    spec = _fresh_snapshot_table(spark, folder, "replace")
    stored = TB.read_by_name(spark, spec)
    # Three dates: a bounded list, which then prunes partitions at the scan.
    last_days = [r["dt"] for r in stored.select("dt").distinct().orderBy(F.col("dt").desc()).limit(3).collect()]
    batch = S.project_to_schema(stored.filter(F.col("dt").isin(last_days)), narrow.schema)
    staging = new_work_dir(spark, "replace_staging")
    out = TB.replace_table(spark, batch, spec.with_schema(narrow.schema, narrow.partitions), staging)
    return TB.read_by_name(spark, out).select(*narrow.schema.fieldNames())


def restate_one_day(spark: SparkSession, folder: str, day: str = DEFAULT_RUN_DATE,
                    label: str = PROMO_LABEL) -> DataFrame:
    """Restate one day from the table's own rows labelled ``label``, of any date."""
    spec = _fresh_snapshot_table(spark, folder, "restate")
    chosen = TB.read_by_name(spark, spec).filter(F.col("foo") == F.lit(label))
    # The batch is read in full before its source partition is replaced.
    batch = TB.stage(B.stamp_execution_date(chosen, day))
    TB.overwrite_partitions(spark, batch, spec)
    return TB.read_by_name(spark, spec).select("bar", "foo", "dt")


def mean_metric(spark: SparkSession, folder: str) -> DataFrame:
    """The avg_bar metric of one batch."""
    return B.mean_metric(_batch(spark, folder), "bar")


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The avg_bar metric of every batch some launch names, empty batches included."""
    launches = read_table(spark, folder, "task_launches").select("batch_id").distinct()
    stats = L.with_batch_stats(launches, read_table(spark, folder, "metric_batches"))
    return stats.select("batch_id", "rows", "avg_bar", "used_fallback")


def partition_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, null measures and distinct labels per stored date."""
    return read_table(spark, folder, "snapshot_rows").groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("bar").isNull()).alias("null_bar"),
        F.count_distinct("foo").alias("labels"))


def _partition_means(df: DataFrame) -> DataFrame:
    return df.groupBy("dt").agg(mean_or_fallback("bar").alias("avg_bar"),
                                used_fallback("bar").alias("used_fallback"))


def partition_means(spark: SparkSession, folder: str) -> DataFrame:
    """The avg_bar metric, with its fallback, per stored date."""
    return _partition_means(read_table(spark, folder, "snapshot_rows"))


def approx_bar_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of the measure per stored date, NaN and null left out."""
    df = read_table(spark, folder, "snapshot_rows").filter(F.col("bar").isNotNull() & ~F.isnan("bar"))
    return Q.group_quantiles(df, "dt", "bar", [0.5, 0.95], ["p50", "p95"])


def partition_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """An order-free 64-bit fingerprint and row count of each stored date."""
    df = read_table(spark, folder, "snapshot_rows").select("bar", "foo", "dt")
    return C.partition_fingerprints(df, "dt")


def _replayed(spark: SparkSession, folder: str, with_launch: bool = False) -> DataFrame:
    return L.replay_state(read_table(spark, folder, "task_launches"),
                          read_table(spark, folder, "metric_batches"),
                          read_table(spark, folder, "snapshot_rows").select("bar", "foo", "dt"),
                          with_launch=with_launch)


def _target(state: DataFrame, database: str, table: str) -> DataFrame:
    return (state.filter((F.col("database") == database) & (F.col("output_table") == table))
            .select("bar", "foo", "dt"))


def compare_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stored snapshot rows against the production target after the replay."""
    expected = read_table(spark, folder, "snapshot_rows").select("bar", "foo", "dt")
    actual = _target(_replayed(spark, folder), "prod", SNAPSHOT_TABLE)
    return C.compare_tables(expected, actual, partition_col="dt")


def compare_tables_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Partition means of the stored snapshot against those of the production target."""
    expected = _partition_means(read_table(spark, folder, "snapshot_rows"))
    actual = _partition_means(_target(_replayed(spark, folder), "prod", SNAPSHOT_TABLE))
    return C.compare_keyed(expected, actual, ["dt"], "avg_bar", flag="used_fallback",
                           atol=1e-6, rtol=1e-3)


def compare_env_targets(spark: SparkSession, folder: str, table: str = SNAPSHOT_TABLE) -> DataFrame:
    """Staging against production copies of a target after the replay, date by date.

    The replayed targets are materialised once, as stored targets would be;
    equal dates are then settled from per-date fingerprints and only dates
    that differ are compared row by row.
    """
    state = TB.stage(_replayed(spark, folder).filter(
        F.col("database").isin("staging", "prod") & (F.col("output_table") == table)))
    diffs = C.partition_differences(_target(state, "staging", table), _target(state, "prod", table), "dt")
    return diffs.withColumn("same", F.col("differing") == 0)


# ---- the same results stated in SQL over the delivered tables ---------------
# Each constant is a DuckDB query over views named after the tables; tests
# compare it with the job above.

# The batch the jobs above pick: largest without null labels or dates.
_CLEAN_BATCH_SQL = """(SELECT batch_id FROM metric_batches GROUP BY batch_id
   HAVING count(*) FILTER (WHERE foo IS NULL OR dt IS NULL) = 0
   ORDER BY count(*) DESC, batch_id LIMIT 1)"""

TYPED_ROWS_SQL = f"SELECT bar, foo, dt FROM metric_batches WHERE batch_id = {_CLEAN_BATCH_SQL}"

STAMPED_BATCH_SQL = f"""SELECT batch_id, foo, DATE '2023-03-14' AS dt, bar, src, weight
FROM metric_batches WHERE batch_id = {_CLEAN_BATCH_SQL}"""

PROJECTED_BATCHES_SQL = "SELECT bar, foo, dt FROM metric_batches"

ENFORCED_BATCH_SQL = f"""SELECT bar, foo, DATE '2023-03-14' AS dt
FROM metric_batches WHERE batch_id = {_CLEAN_BATCH_SQL}"""

REGISTERED_SNAPSHOT_SQL = "SELECT bar, foo, dt FROM snapshot_rows"

OVERWRITTEN_SNAPSHOT_SQL = """WITH b AS (SELECT bar, foo, dt FROM metric_batches WHERE foo IS NOT NULL AND dt IS NOT NULL)
SELECT bar, foo, dt FROM snapshot_rows WHERE dt NOT IN (SELECT dt FROM b)
UNION ALL SELECT bar, foo, dt FROM b"""

EVOLVED_SNAPSHOT_SQL = f"""WITH b AS (SELECT bar, foo, weight, DATE '2023-03-14' AS dt
  FROM metric_batches WHERE batch_id = {_CLEAN_BATCH_SQL})
SELECT bar, foo, CAST(NULL AS INTEGER) AS weight, dt FROM snapshot_rows
WHERE dt <> DATE '2023-03-14' OR NOT EXISTS (SELECT 1 FROM b)
UNION ALL SELECT bar, foo, weight, dt FROM b"""

REPLACED_SNAPSHOT_SQL = """SELECT foo, dt FROM snapshot_rows
WHERE dt IN (SELECT DISTINCT dt FROM snapshot_rows ORDER BY dt DESC LIMIT 3)"""

RESTATED_DAY_SQL = """WITH b AS (SELECT bar, foo, DATE '2023-03-14' AS dt FROM snapshot_rows WHERE foo = 'promo')
SELECT bar, foo, dt FROM snapshot_rows WHERE dt <> DATE '2023-03-14' OR NOT EXISTS (SELECT 1 FROM b)
UNION ALL SELECT bar, foo, dt FROM b"""

BATCH_MEAN_SQL = f"""SELECT 'avg_bar' AS metric,
  CASE WHEN count(bar) = 0 THEN 1.0 ELSE avg(bar) END AS value, count(bar) = 0 AS used_fallback
FROM metric_batches WHERE batch_id = {_CLEAN_BATCH_SQL}"""

BATCH_METRICS_SQL = """SELECT l.batch_id, count(m.batch_id) AS rows,
  CASE WHEN count(m.bar) = 0 THEN 1.0 ELSE avg(m.bar) END AS avg_bar, count(m.bar) = 0 AS used_fallback
FROM (SELECT DISTINCT batch_id FROM task_launches) l LEFT JOIN metric_batches m ON m.batch_id = l.batch_id
GROUP BY l.batch_id"""

PARTITION_ROW_COUNTS_SQL = """SELECT dt, count(*) AS rows, count(*) FILTER (WHERE bar IS NULL) AS null_bar,
  count(DISTINCT foo) AS labels FROM snapshot_rows GROUP BY dt"""

PARTITION_MEANS_SQL = """SELECT dt, CASE WHEN count(bar) = 0 THEN 1.0 ELSE avg(bar) END AS avg_bar,
  count(bar) = 0 AS used_fallback FROM snapshot_rows GROUP BY dt"""

# Every target's rows after all launches, as in ``replay_state``.
REPLAY_STATE_CTE = r"""l AS (
  SELECT *, CASE WHEN execution_date IS NULL THEN CAST(requested_at AS DATE)
                 WHEN regexp_full_match(execution_date, '\d{4}-\d{1,2}-\d{1,2}')
                 THEN TRY_CAST(execution_date AS DATE) END AS run_date
  FROM task_launches),
st AS (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE foo IS NULL) AS null_foo
       FROM metric_batches GROUP BY batch_id),
ok AS (SELECT l.*, coalesce(st.n, 0) AS n FROM l LEFT JOIN st ON st.batch_id = l.batch_id
       WHERE env IN ('dev', 'staging', 'prod') AND run_date IS NOT NULL AND coalesce(st.null_foo, 0) = 0),
win AS (SELECT * FROM (SELECT "database", output_table, run_date, batch_id, launch_id,
          row_number() OVER (PARTITION BY "database", output_table, run_date
                             ORDER BY requested_at DESC, launch_id DESC) AS rn
        FROM ok WHERE n > 0) WHERE rn = 1),
targets AS (SELECT DISTINCT "database", output_table FROM task_launches),
state AS (
  SELECT w."database", w.output_table, m.bar, m.foo, w.run_date AS dt, w.launch_id
  FROM win w JOIN metric_batches m ON m.batch_id = w.batch_id
  UNION ALL
  SELECT t."database", t.output_table, s.bar, s.foo, s.dt, CAST(NULL AS BIGINT) AS launch_id
  FROM targets t CROSS JOIN snapshot_rows s
  WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w."database" = t."database"
                    AND w.output_table = t.output_table AND w.run_date = s.dt))"""

COMPARED_TABLES_SQL = f"""WITH {REPLAY_STATE_CTE},
a AS (SELECT bar, foo, dt FROM state WHERE "database" = 'prod' AND output_table = 'daily_snapshot'),
e AS (SELECT bar, foo, dt FROM snapshot_rows),
w AS (SELECT bar, foo, dt, -1 AS w FROM e UNION ALL SELECT bar, foo, dt, 1 FROM a)
SELECT bar, foo, dt, CAST(sum(w) AS BIGINT) AS diff,
  (SELECT count(*) FROM e) AS expected_rows, (SELECT count(*) FROM a) AS actual_rows
FROM w GROUP BY bar, foo, dt HAVING sum(w) <> 0"""

COMPARED_MEANS_SQL = f"""WITH {REPLAY_STATE_CTE},
e AS (SELECT dt, CASE WHEN count(bar) = 0 THEN 1.0 ELSE avg(bar) END AS v, count(bar) = 0 AS f
      FROM snapshot_rows GROUP BY dt),
a AS (SELECT dt, CASE WHEN count(bar) = 0 THEN 1.0 ELSE avg(bar) END AS v, count(bar) = 0 AS f
      FROM state WHERE "database" = 'prod' AND output_table = 'daily_snapshot' GROUP BY dt),
j AS (SELECT coalesce(e.dt, a.dt) AS dt, e.v AS ev, a.v AS av, e.f AS ef, a.f AS af,
        e.dt IS NOT NULL AS ein, a.dt IS NOT NULL AS ain
      FROM e FULL OUTER JOIN a ON e.dt = a.dt)
SELECT dt, CASE WHEN NOT ain THEN 'missing' WHEN NOT ein THEN 'extra' ELSE 'changed' END AS status,
  ev AS expected_avg_bar, av AS actual_avg_bar
FROM j WHERE NOT (ein AND ain AND ef = af AND
  ((isnan(ev) AND isnan(av)) OR (NOT isnan(ev) AND NOT isnan(av) AND abs(av - ev) <= 1e-6 + 1e-3 * abs(ev))))"""

COMPARED_ENV_TARGETS_SQL = f"""WITH {REPLAY_STATE_CTE},
r AS (SELECT dt, bar, foo, count(*) FILTER (WHERE "database" = 'staging') AS a,
        count(*) FILTER (WHERE "database" = 'prod') AS b
      FROM state WHERE "database" IN ('staging', 'prod') AND output_table = 'daily_snapshot'
      GROUP BY dt, bar, foo)
SELECT dt, CAST(sum(a) AS BIGINT) AS rows_a, CAST(sum(b) AS BIGINT) AS rows_b,
  CAST(sum(abs(a - b)) AS BIGINT) AS differing, sum(abs(a - b)) = 0 AS same FROM r GROUP BY dt"""
