"""Jobs over launch requests: validation, single runs, the full replay and run logging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import resolve_run_date, sale_date_from_text
from tidemark.functions.metrics import metric
from tidemark.operators import batch as B
from tidemark.operators import compare as C
from tidemark.operators import launches as L
from tidemark.operators import model as M
from tidemark.operators import runs as R
from tidemark.operators import tables as TB
from tidemark.operators import transactions as X
from tidemark.plans.job import Warehouse, apply_launches, read_targets, run_snapshot_job
from tidemark.plans.params import last_effective_launch, scoped_launch
from tidemark.plans.snapshot import REPLAY_STATE_CTE
from tidemark.plans.transactions import DEDUPED_LINES_SQL
from tidemark.sources.tables import read_table
from tidemark.storage import new_namespace, new_work_dir


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, folder, "task_launches"),
            read_table(spark, folder, "metric_batches"),
            read_table(spark, folder, "snapshot_rows").select("bar", "foo", "dt"))


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(new_work_dir(spark, label), new_namespace(label) + "_")


def resolve_launch_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Every launch request as validated job parameters or a rejection reason."""
    return L.resolve_launches(read_table(spark, folder, "task_launches"))


def validate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each launch's load would succeed, with its batch's row and null counts."""
    launches, batches, _ = _tables(spark, folder)
    return L.validate_launches(launches, batches)


def launch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and run date: how many valid launches asked for it and which came last."""
    launches = read_table(spark, folder, "task_launches")
    run_date = resolve_run_date("execution_date", "requested_at")
    valid = launches.withColumn("run_date", run_date).filter(L.env_ok("env") & F.col("run_date").isNotNull())
    return (valid.groupBy("database", "output_table", "run_date").agg(
                F.count(F.lit(1)).alias("launches"),
                F.min("requested_at").alias("first_requested"),
                F.max(F.struct("requested_at", "launch_id")).alias("_l"))
            .select("database", "output_table", "run_date", "launches", "first_requested",
                    F.col("_l.requested_at").alias("last_requested"),
                    F.col("_l.launch_id").alias("last_launch_id"),
                    (F.col("launches") > 1).alias("rerun")))


def filter_allow_lists(spark: SparkSession, folder: str, launch_id: int | None = None) -> DataFrame:
    """Transaction lines narrowed to one launch's SKU and store allow lists."""
    launches = read_table(spark, folder, "task_launches")
    lid = scoped_launch(launches) if launch_id is None else launch_id
    p = launches.filter(F.col("launch_id") == F.lit(lid)).select("sku_filter", "store_filter").first()
    txns = read_table(spark, folder, "store_txns").select("sku", "store", "sales", "units", "date")
    return B.filter_allow_lists(txns, p["sku_filter"], p["store_filter"])


def scoped_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For every launch with a known environment: lines its allow lists select."""
    launches = read_table(spark, folder, "task_launches").filter(L.env_ok("env"))
    txns = read_table(spark, folder, "store_txns").select("sku", "store")
    return X.scoped_row_counts(launches, txns)


def snapshot_job(spark: SparkSession, folder: str, launch_id: int | None = None) -> DataFrame:
    """Run one launch end to end on a target that starts as the stored snapshot."""
    launches, batches, seed = _tables(spark, folder)
    lid = last_effective_launch(launches, batches) if launch_id is None else launch_id
    wh = _warehouse(spark, "snapshot_job")
    spec = run_snapshot_job(spark, launches.filter(F.col("launch_id") == F.lit(lid)), batches, wh, seed)
    return TB.read_by_name(spark, spec).select("bar", "foo", "dt")


def launch_change_diff(spark: SparkSession, folder: str, launch_id: int | None = None) -> DataFrame:
    """Rows one launch removes from and adds to its target, as signed copy counts."""
    launches, batches, seed = _tables(spark, folder)
    lid = last_effective_launch(launches, batches) if launch_id is None else launch_id
    one = launches.filter(F.col("launch_id") == F.lit(lid))
    # The launch changes at most its run date, so only that date is read and compared.
    day = L.resolve_launches(one).first()["run_date"]
    before = seed.filter(F.col("dt") == F.lit(day))
    after = L.replay_state(one, batches, before).select("bar", "foo", "dt")
    return C.copy_count_changes(before, after, "change")


def replay_launches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every launch to its own target and return each target's final rows."""
    launches, batches, seed = _tables(spark, folder)
    wh = _warehouse(spark, "replay")
    apply_launches(spark, launches, batches, seed, wh)
    return read_targets(spark, wh)


def partition_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """For every target and date after the replay: the launch that wrote it, or null."""
    launches, batches, seed = _tables(spark, folder)
    state = L.replay_state(launches, batches, seed, with_launch=True)
    return state.groupBy("database", "output_table", "dt").agg(
        F.max("launch_id").alias("launch_id"), F.count(F.lit(1)).alias("rows"))


def target_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every target: the launch that wrote it, and the rows it removed and added."""
    return L.target_versions(*_tables(spark, folder))


def run_partition_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled dates without a successful launch, so that they can be run."""
    return L.schedule_gaps(read_table(spark, folder, "job_schedules"), *_tables(spark, folder))


def log_launch_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all launches, logging one run per successful launch; return those runs."""
    launches, batches, seed = _tables(spark, folder)
    wh = _warehouse(spark, "log_runs")
    _, logged = apply_launches(spark, launches, batches, seed, wh)
    return logged.select(
        "run_id",
        metric("tags", "launch_id").cast("bigint").alias("launch_id"),
        "run_name", "experiment",
        metric("tags", "run_date").cast("date").alias("run_date"),
        metric("metrics", "row_count").cast("bigint").alias("row_count"),
        metric("metrics", "avg_bar").alias("avg_bar"),
        (metric("metrics", "used_fallback") == 1.0).alias("used_fallback"))


def log_run(spark: SparkSession, folder: str, launch_id: int | None = None) -> DataFrame:
    """Append one run record for a launch to a run table that starts as the history."""
    launches, batches, _ = _tables(spark, folder)
    lid = last_effective_launch(launches, batches) if launch_id is None else launch_id
    wh = _warehouse(spark, "log_run")
    runs = wh.runs()
    R.seed_run_table(spark, read_table(spark, folder, "run_history"), runs)
    one = L.with_batch_stats(launches.filter(F.col("launch_id") == F.lit(lid)), batches)
    token = R.new_run_token()
    record = R.launch_run_records(one, token, {"avg_bar": F.col("avg_bar")})
    R.append_runs(spark, record, runs)
    run_id = record.select("run_id").first()["run_id"]
    return (TB.read_by_name(spark, runs).filter(F.col("run_id") == F.lit(run_id))
            .select("run_id", "run_name", "experiment", "logged_at", "params", "tags", "metrics"))


def fit_model_from_kwargs(spark: SparkSession, folder: str, launch_id: int | None = None) -> DataFrame:
    """Train a launch's logged model on its scoped lines; log and return the fit.

    The launch's allow lists select the input lines, its model arguments
    configure the regressor, the fitted pipeline is saved next to the run
    table and one run records its arguments, fit metrics and model path.
    """
    launches = read_table(spark, folder, "task_launches")
    lid = scoped_launch(launches) if launch_id is None else launch_id
    one = launches.filter(F.col("launch_id") == F.lit(lid))
    p = one.select("sku_filter", "store_filter", "model_kwargs").first()
    txns = read_table(spark, folder, "store_txns")
    scoped = B.filter_allow_lists(txns, p["sku_filter"], p["store_filter"])
    kwargs = p["model_kwargs"] or {}
    fitted = M.fit_units_model(M.training_rows(scoped), kwargs["max_iter"], kwargs["learning_rate"],
                               kwargs["tol"])
    wh = _warehouse(spark, "fit_model")
    model_path = f"{wh.root}/models/launch={lid}"
    fitted.model.write().overwrite().save(model_path)
    record = R.launch_run_records(
        one, R.new_run_token(),
        metrics={"rmse": F.lit(fitted.rmse), "r2": F.lit(fitted.r2), "train_rows": F.lit(fitted.rows)},
        extra_tags={"model_path": F.lit(model_path)})
    R.append_runs(spark, record, wh.runs())
    return (TB.read_by_name(spark, wh.runs())
            .select("run_id", metric("tags", "launch_id").cast("bigint").alias("launch_id"),
                    F.col("params").alias("model_kwargs"),
                    metric("metrics", "train_rows").cast("bigint").alias("train_rows"),
                    metric("metrics", "rmse").alias("rmse"), metric("metrics", "r2").alias("r2"),
                    metric("tags", "model_path").alias("model_path")))


def restatement_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored partitions loaded before the last line of their sale day arrived.

    For every (target, date) written by a launch in the replay, the load time
    is that launch's request time; a partition is stale when a line for that
    sale day arrived later, and ``lines_after`` counts such lines.  Lines
    delivered twice count once, by their first delivery.  A scheduler restates
    stale partitions with a rerun of their date.
    """
    launches, batches, _ = _tables(spark, folder)
    txns = X.dedupe_lines(read_table(spark, folder, "store_txns"))
    winners = L.winning_launches(L.successful_launches(launches, batches))
    loads = (winners.join(launches.select("launch_id", "requested_at"), "launch_id")
             .select("database", "output_table", F.col("run_date").alias("dt"), "launch_id",
                     F.col("requested_at").alias("loaded_at")))
    # A line is placed once among the load times of its day, and only the counts
    # between load times meet the targets.
    times = loads.groupBy("dt").agg(F.sort_array(F.collect_set("loaded_at")).alias("times"))
    lines = txns.select(sale_date_from_text("date").alias("dt"), "received_at")
    loads_before = F.size(F.filter("times", lambda t: t < F.col("received_at")))
    arrivals = (lines.join(times, "dt").groupBy("dt", loads_before.alias("loads_before"))
                .agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("last")))
    late = F.col("loads_before") >= F.array_position("times", F.col("loaded_at"))
    return (loads.join(times, "dt").join(arrivals, "dt", "left")
            .groupBy("database", "output_table", "dt", "launch_id", "loaded_at").agg(
                F.max("last").alias("last_arrival"),
                F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("lines_after"))
            .withColumn("stale", F.col("lines_after") > 0))


# ---- the same results stated in SQL over the delivered tables ---------------

# The run date of a launch: execution date as year-month-day, else launch day.
RUN_DATE_SQL = r"""CASE WHEN execution_date IS NULL THEN CAST(requested_at AS DATE)
  WHEN regexp_full_match(execution_date, '\d{4}-\d{1,2}-\d{1,2}') THEN TRY_CAST(execution_date AS DATE) END"""

RESOLVED_LAUNCHES_SQL = f"""WITH l AS (SELECT *, {RUN_DATE_SQL} AS run_date FROM task_launches)
SELECT launch_id,
  coalesce(env IN ('dev', 'staging', 'prod'), false) AND run_date IS NOT NULL AS valid,
  CASE WHEN coalesce(env IN ('dev', 'staging', 'prod'), false) AND run_date IS NOT NULL THEN NULL
       WHEN NOT coalesce(env IN ('dev', 'staging', 'prod'), false) THEN 'bad_env' ELSE 'bad_date' END AS reason,
  run_date, "database" || '.' || output_table AS target, sku_filter, store_filter,
  model_kwargs.max_iter AS max_iter, model_kwargs.learning_rate AS learning_rate, model_kwargs.tol AS tol,
  experiment
FROM l"""

VALIDATED_LAUNCHES_SQL = r"""WITH st AS (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE foo IS NULL) AS null_foo,
    count(*) FILTER (WHERE bar IS NULL) AS null_bar, count(*) FILTER (WHERE isnan(bar)) AS nan_bar
  FROM metric_batches GROUP BY batch_id),
j AS (SELECT l.launch_id, l.env, l.execution_date, coalesce(n, 0) AS n, coalesce(null_foo, 0) AS null_foo,
        coalesce(null_bar, 0) AS null_bar, coalesce(nan_bar, 0) AS nan_bar
      FROM task_launches l LEFT JOIN st ON st.batch_id = l.batch_id)
SELECT launch_id,
  CASE WHEN NOT coalesce(env IN ('dev', 'staging', 'prod'), false) THEN 'bad_env'
       WHEN execution_date IS NOT NULL AND NOT (regexp_full_match(execution_date, '\d{4}-\d{1,2}-\d{1,2}')
            AND TRY_CAST(execution_date AS DATE) IS NOT NULL) THEN 'bad_date'
       WHEN null_foo > 0 THEN 'null_foo' WHEN n = 0 THEN 'empty' WHEN null_bar = n THEN 'no_values'
       ELSE 'ok' END AS status,
  n AS rows, null_foo, null_bar, nan_bar
FROM j"""

LAUNCH_AUDIT_SQL = f"""WITH l AS (SELECT *, {RUN_DATE_SQL} AS run_date FROM task_launches),
v AS (SELECT * FROM l WHERE env IN ('dev', 'staging', 'prod') AND run_date IS NOT NULL)
SELECT "database", output_table, run_date, count(*) AS launches, min(requested_at) AS first_requested,
  max(requested_at) AS last_requested, arg_max(launch_id, (requested_at, launch_id)) AS last_launch_id,
  count(*) > 1 AS rerun
FROM v GROUP BY "database", output_table, run_date"""

_SCOPED_LAUNCH_SQL = """(SELECT coalesce(
   (SELECT min(launch_id) FROM task_launches WHERE len(sku_filter) > 0 AND len(store_filter) > 0),
   (SELECT min(launch_id) FROM task_launches)))"""

ALLOW_LISTED_LINES_SQL = f"""WITH p AS (SELECT sku_filter, store_filter FROM task_launches WHERE launch_id = {_SCOPED_LAUNCH_SQL})
SELECT t.sku, t.store, t.sales, t.units, t."date" FROM store_txns t, p
WHERE (p.sku_filter IS NULL OR list_contains(p.sku_filter, t.sku))
  AND (p.store_filter IS NULL OR list_contains(p.store_filter, t.store))"""

SCOPED_ROW_COUNTS_SQL = """WITH l AS (SELECT launch_id, sku_filter, store_filter FROM task_launches
           WHERE env IN ('dev', 'staging', 'prod'))
SELECT l.launch_id, (SELECT count(*) FROM store_txns t
  WHERE (l.sku_filter IS NULL OR coalesce(list_contains(l.sku_filter, t.sku), false))
    AND (l.store_filter IS NULL OR coalesce(list_contains(l.store_filter, t.store), false))) AS rows
FROM l"""

# The launch the single-launch jobs pick: the last requested that succeeds with rows.
_EFFECTIVE_LAUNCH_SQL = f"""(SELECT arg_max(l.launch_id, (l.requested_at, l.launch_id))
  FROM (SELECT *, {RUN_DATE_SQL} AS run_date FROM task_launches) l
  JOIN (SELECT batch_id, count(*) FILTER (WHERE foo IS NULL) AS null_foo FROM metric_batches GROUP BY batch_id) st
    ON st.batch_id = l.batch_id
  WHERE l.env IN ('dev', 'staging', 'prod') AND l.run_date IS NOT NULL AND st.null_foo = 0)"""

SNAPSHOT_JOB_SQL = f"""WITH l AS (SELECT *, {RUN_DATE_SQL} AS run_date FROM task_launches
           WHERE launch_id = {_EFFECTIVE_LAUNCH_SQL}),
b AS (SELECT m.bar, m.foo, l.run_date AS dt FROM metric_batches m JOIN l ON m.batch_id = l.batch_id)
SELECT bar, foo, dt FROM snapshot_rows WHERE dt NOT IN (SELECT dt FROM b)
UNION ALL SELECT bar, foo, dt FROM b"""

LAUNCH_CHANGE_SQL = f"""WITH l AS (SELECT *, {RUN_DATE_SQL} AS run_date FROM task_launches
           WHERE launch_id = {_EFFECTIVE_LAUNCH_SQL}),
b AS (SELECT m.bar, m.foo, l.run_date AS dt FROM metric_batches m JOIN l ON m.batch_id = l.batch_id),
after AS (SELECT bar, foo, dt FROM snapshot_rows WHERE dt NOT IN (SELECT dt FROM b)
          UNION ALL SELECT bar, foo, dt FROM b),
w AS (SELECT bar, foo, dt, -1 AS w FROM snapshot_rows UNION ALL SELECT bar, foo, dt, 1 FROM after)
SELECT bar, foo, dt, CAST(sum(w) AS BIGINT) AS change FROM w GROUP BY bar, foo, dt HAVING sum(w) <> 0"""


REPLAYED_TARGETS_SQL = f'''WITH {REPLAY_STATE_CTE}
SELECT "database", output_table, bar, foo, dt FROM state'''

PARTITION_LINEAGE_SQL = f'''WITH {REPLAY_STATE_CTE}
SELECT "database", output_table, dt, max(launch_id) AS launch_id, count(*) AS rows
FROM state GROUP BY "database", output_table, dt'''

TARGET_HISTORY_SQL = f'''WITH {REPLAY_STATE_CTE},
v AS (SELECT "database", output_table, requested_at, launch_id, run_date, n,
  coalesce(lag(n) OVER (PARTITION BY "database", output_table, run_date ORDER BY requested_at, launch_id),
    (SELECT count(*) FROM snapshot_rows s WHERE s.dt = ok.run_date)) AS removed
  FROM ok WHERE n > 0)
SELECT "database", output_table, 0 AS version, CAST(NULL AS BIGINT) AS launch_id,
  CAST(NULL AS TIMESTAMP) AS requested_at, CAST(NULL AS DATE) AS dt, 0 AS rows_removed,
  (SELECT count(*) FROM snapshot_rows) AS rows_added, (SELECT count(*) FROM snapshot_rows) AS table_rows FROM targets
UNION ALL SELECT "database", output_table, row_number() OVER w, launch_id, requested_at, run_date, removed, n,
  (SELECT count(*) FROM snapshot_rows) + CAST(sum(n - removed) OVER w AS BIGINT)
FROM v WINDOW w AS (PARTITION BY "database", output_table ORDER BY requested_at, launch_id)'''

PARTITION_GAPS_SQL = f'''WITH {REPLAY_STATE_CTE},
h AS (SELECT CAST(max(requested_at) AS DATE) AS horizon FROM task_launches),
days AS (SELECT "database", run_days, CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP),
    CAST(least(coalesce(last_day, horizon), horizon) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS dt
  FROM job_schedules, h WHERE NOT paused),
due AS (SELECT DISTINCT t."database", t.output_table, dt FROM days JOIN targets t ON t."database" = days."database"
  WHERE list_contains(list_transform(run_days, lambda x: lower(x)), lower(strftime(dt, '%a'))))
SELECT d.*, (SELECT count(*) FROM l WHERE l."database" = d."database" AND l.output_table = d.output_table
             AND l.run_date = d.dt) AS failed_launches,
  (SELECT count(*) FROM state s WHERE s."database" = d."database" AND s.output_table = d.output_table
   AND s.dt = d.dt) AS rows
FROM due d WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok."database" = d."database"
  AND ok.output_table = d.output_table AND ok.run_date = d.dt)'''

RESTATEMENT_PLAN_SQL = rf"""WITH {REPLAY_STATE_CTE},
loads AS (SELECT w."database", w.output_table, w.run_date AS dt, w.launch_id, t.requested_at AS loaded_at
          FROM win w JOIN task_launches t ON t.launch_id = w.launch_id),
lines AS (SELECT CASE WHEN regexp_full_match("date", '\d{{8}}') THEN TRY_CAST(substr("date", 1, 4) || '-' ||
            substr("date", 5, 2) || '-' || substr("date", 7, 2) AS DATE)
          WHEN regexp_full_match("date", '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST("date" AS DATE) END AS dt,
          received_at FROM ({DEDUPED_LINES_SQL}) kept)
SELECT l."database", l.output_table, l.dt, l.launch_id, l.loaded_at, max(x.received_at) AS last_arrival,
  count(x.received_at) FILTER (WHERE x.received_at > l.loaded_at) AS lines_after,
  count(x.received_at) FILTER (WHERE x.received_at > l.loaded_at) > 0 AS stale
FROM loads l LEFT JOIN (SELECT * FROM lines WHERE dt IS NOT NULL) x ON x.dt = l.dt
GROUP BY l."database", l.output_table, l.dt, l.launch_id, l.loaded_at"""
