"""Jobs over the run log: searches, series, alerts and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.metrics import metric
from tidemark.operators import runs as R
from tidemark.sources.tables import read_table

DEV_EXPERIMENT = "/Shared/jobs/snapshot/dev_snapshot"
PROD_EXPERIMENT = "/Shared/jobs/snapshot/prod_snapshot"


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_history")


def search_runs(spark: SparkSession, folder: str, experiment: str = DEV_EXPERIMENT) -> DataFrame:
    """The runs of one experiment with their avg_bar."""
    return R.search_runs(_runs(spark, folder), experiment)


def search_runs_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with max_iter 100, tagged prod, whose avg_bar exceeds 50."""
    return R.search_runs_filtered(_runs(spark, folder), params={"max_iter": "100"},
                                  tags={"env": "prod"}, metrics_above={"avg_bar": 50.0})


def latest_run_per_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """The latest finished run of each experiment with its parameters and metric."""
    return R.latest_runs(_runs(spark, folder), {"max_iter": metric("params", "max_iter"),
                                                "learning_rate": metric("params", "learning_rate")})


def top_runs_by_metric(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The best ``k`` finished runs of each experiment by avg_bar."""
    return R.top_runs_by_metric(_runs(spark, folder), k)


def run_metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """Finished runs per experiment in order, with the change from the previous run."""
    return R.run_metric_series(_runs(spark, folder))


def metric_change_alert(spark: SparkSession, folder: str, threshold: float = 0.2) -> DataFrame:
    """Finished runs whose avg_bar moved more than the threshold from the previous run."""
    return R.metric_change_alert(_runs(spark, folder), threshold)


def suspect_metric_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose avg_bar is exactly the fallback or NaN."""
    return R.suspect_metric_runs(_runs(spark, folder))


def explode_run_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per logged parameter, tag and metric."""
    return R.explode_run_records(_runs(spark, folder))


def experiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per experiment: runs by status, time span, mean metric."""
    return R.experiment_summary(_runs(spark, folder))


def param_sweep_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Metric outcomes per model-argument setting within each experiment."""
    return R.param_sweep_summary(_runs(spark, folder))


def parent_run_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Runs grouped by their multitask parent run."""
    return R.parent_run_groups(_runs(spark, folder))


def runs_by_execution_date(spark: SparkSession, folder: str) -> DataFrame:
    """Non-production runs per written date, with reruns counted."""
    return R.runs_by_execution_date(_runs(spark, folder))


def compare_runs(spark: SparkSession, folder: str, experiment: str = PROD_EXPERIMENT) -> DataFrame:
    """How the earliest and latest run of an experiment differ in params and tags."""
    return R.compare_runs(_runs(spark, folder), experiment)


# ---- the same results stated in SQL over the delivered tables ---------------

SEARCHED_RUNS_SQL = """SELECT run_id, run_name, experiment, logged_at, status, metrics['avg_bar'] AS avg_bar
FROM run_history WHERE experiment = '/Shared/jobs/snapshot/dev_snapshot'"""

FILTERED_RUNS_SQL = """SELECT run_id, experiment, logged_at, status, metrics['avg_bar'] AS avg_bar FROM run_history
WHERE coalesce(params['max_iter'] = '100', false) AND coalesce(tags['env'] = 'prod', false)
  AND coalesce(NOT isnan(metrics['avg_bar']) AND metrics['avg_bar'] > 50, false)"""

LATEST_RUNS_SQL = """SELECT experiment, run_id, logged_at, metrics['avg_bar'] AS avg_bar,
  params['max_iter'] AS max_iter, params['learning_rate'] AS learning_rate
FROM (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY logged_at DESC, run_id DESC) AS rn
      FROM run_history WHERE status = 'FINISHED') WHERE rn = 1"""

TOP_RUNS_SQL = """SELECT experiment, CAST(rn AS INTEGER) AS rank, run_id, avg_bar FROM (
  SELECT experiment, run_id, metrics['avg_bar'] AS avg_bar,
    row_number() OVER (PARTITION BY experiment ORDER BY metrics['avg_bar'] DESC, run_id) AS rn
  FROM run_history WHERE status = 'FINISHED' AND metrics['avg_bar'] IS NOT NULL AND NOT isnan(metrics['avg_bar']))
WHERE rn <= 5"""

METRIC_SERIES_SQL = """WITH f AS (SELECT experiment, run_id, logged_at, metrics['avg_bar'] AS avg_bar
  FROM run_history WHERE status = 'FINISHED')
SELECT experiment, run_id, logged_at,
  row_number() OVER (PARTITION BY experiment ORDER BY logged_at, run_id) AS seq, avg_bar,
  lag(avg_bar) OVER (PARTITION BY experiment ORDER BY logged_at, run_id) AS prev_avg_bar,
  avg_bar - lag(avg_bar) OVER (PARTITION BY experiment ORDER BY logged_at, run_id) AS change
FROM f"""

METRIC_ALERTS_SQL = """WITH f AS (SELECT experiment, run_id, metrics['avg_bar'] AS avg_bar,
    lag(run_id) OVER (PARTITION BY experiment ORDER BY logged_at, run_id) AS previous_run_id,
    lag(metrics['avg_bar']) OVER (PARTITION BY experiment ORDER BY logged_at, run_id) AS previous_avg_bar
  FROM run_history WHERE status = 'FINISHED')
SELECT experiment, run_id, previous_run_id, avg_bar, previous_avg_bar,
  abs(avg_bar - previous_avg_bar) / abs(previous_avg_bar) AS ratio
FROM f WHERE previous_run_id IS NOT NULL AND avg_bar IS NOT NULL AND NOT isnan(avg_bar)
  AND previous_avg_bar IS NOT NULL AND NOT isnan(previous_avg_bar) AND previous_avg_bar <> 0
  AND abs(avg_bar - previous_avg_bar) / abs(previous_avg_bar) > 0.2"""

SUSPECT_RUNS_SQL = """SELECT run_id, experiment, logged_at,
  CASE WHEN isnan(metrics['avg_bar']) THEN 'nan' ELSE 'fallback' END AS kind
FROM run_history WHERE isnan(metrics['avg_bar']) OR metrics['avg_bar'] = 1.0"""

EXPLODED_RUNS_SQL = """SELECT run_id, 'params' AS section, e.key AS key, e.value AS value_text,
  CAST(NULL AS DOUBLE) AS value_num FROM run_history, unnest(map_entries(params)) AS u(e)
UNION ALL
SELECT run_id, 'tags', e.key, e.value, NULL FROM run_history, unnest(map_entries(tags)) AS u(e)
UNION ALL
SELECT run_id, 'metrics', e.key, NULL, e.value FROM run_history, unnest(map_entries(metrics)) AS u(e)"""

EXPERIMENT_SUMMARY_SQL = """SELECT experiment, count(*) AS runs, count(*) FILTER (WHERE status = 'FINISHED') AS finished,
  count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'KILLED') AS killed,
  min(logged_at) AS first_logged, max(logged_at) AS last_logged,
  avg(metrics['avg_bar']) FILTER (WHERE status = 'FINISHED' AND NOT isnan(metrics['avg_bar'])) AS mean_avg_bar
FROM run_history GROUP BY experiment"""

PARAM_SWEEP_SQL = """WITH f AS (SELECT experiment, run_id, params['max_iter'] AS max_iter,
    params['learning_rate'] AS learning_rate, params['tol'] AS tol,
    CASE WHEN NOT isnan(metrics['avg_bar']) THEN metrics['avg_bar'] END AS avg_bar
  FROM run_history WHERE status = 'FINISHED')
SELECT experiment, max_iter, learning_rate, tol, count(*) AS runs, avg(avg_bar) AS mean_avg_bar,
  arg_min(run_id, (-avg_bar, run_id)) FILTER (WHERE avg_bar IS NOT NULL) AS best_run_id
FROM f GROUP BY experiment, max_iter, learning_rate, tol"""

PARENT_GROUPS_SQL = """SELECT tags['multitaskParentRunId'] AS parent_run_id, count(*) AS runs,
  count(*) FILTER (WHERE status <> 'FINISHED') AS failed, count(DISTINCT experiment) AS experiments,
  min(logged_at) AS first_logged, max(logged_at) AS last_logged
FROM run_history WHERE tags['multitaskParentRunId'] IS NOT NULL GROUP BY tags['multitaskParentRunId']"""

RUNS_BY_DATE_SQL = """SELECT experiment, tags['execution_date'] AS execution_date, count(*) AS runs,
  arg_max(run_id, (logged_at, run_id)) AS last_run_id, arg_max(status, (logged_at, run_id)) AS last_status
FROM run_history WHERE tags['execution_date'] IS NOT NULL GROUP BY experiment, tags['execution_date']"""

COMPARED_RUNS_SQL = """WITH r AS (SELECT * FROM run_history WHERE experiment = '/Shared/jobs/snapshot/prod_snapshot'),
r1 AS (SELECT * FROM r ORDER BY logged_at, run_id LIMIT 1),
r2 AS (SELECT * FROM r ORDER BY logged_at DESC, run_id DESC LIMIT 1),
e1 AS (SELECT 'params' AS section, e.key, e.value FROM r1, unnest(map_entries(params)) u(e)
       UNION ALL SELECT 'tags', e.key, e.value FROM r1, unnest(map_entries(tags)) u(e)),
e2 AS (SELECT 'params' AS section, e.key, e.value FROM r2, unnest(map_entries(params)) u(e)
       UNION ALL SELECT 'tags', e.key, e.value FROM r2, unnest(map_entries(tags)) u(e))
SELECT coalesce(e1.section, e2.section) AS section, coalesce(e1.key, e2.key) AS key,
  e1.value AS value_1, e2.value AS value_2
FROM e1 FULL OUTER JOIN e2 ON e1.section = e2.section AND e1.key = e2.key
WHERE e1.value IS DISTINCT FROM e2.value"""
