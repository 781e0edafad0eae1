"""Every job with a stated result matches its SQL, run by DuckDB over the same tables."""

import pytest

from tests.rows import assert_same
from tidemark.plans import contracts as pc
from tidemark.plans import customers as pk
from tidemark.plans import forecast as pf
from tidemark.plans import launches as pl
from tidemark.plans import runs as pr
from tidemark.plans import snapshot as ps
from tidemark.plans import store_sales as pss
from tidemark.plans import transactions as pt

CASES = [
    (ps.typed_rows, ps.TYPED_ROWS_SQL),
    (ps.stamp_execution_date, ps.STAMPED_BATCH_SQL),
    (ps.project_to_schema, ps.PROJECTED_BATCHES_SQL),
    (ps.enforce_schema, ps.ENFORCED_BATCH_SQL),
    (ps.register_table, ps.REGISTERED_SNAPSHOT_SQL),
    (ps.overwrite_partitions, ps.OVERWRITTEN_SNAPSHOT_SQL),
    (ps.evolve_schema, ps.EVOLVED_SNAPSHOT_SQL),
    (ps.replace_table, ps.REPLACED_SNAPSHOT_SQL),
    (ps.restate_one_day, ps.RESTATED_DAY_SQL),
    (ps.mean_metric, ps.BATCH_MEAN_SQL),
    (ps.batch_metrics, ps.BATCH_METRICS_SQL),
    (ps.partition_row_counts, ps.PARTITION_ROW_COUNTS_SQL),
    (ps.partition_means, ps.PARTITION_MEANS_SQL),
    (ps.compare_tables, ps.COMPARED_TABLES_SQL),
    (ps.compare_tables_keyed, ps.COMPARED_MEANS_SQL),
    (ps.compare_env_targets, ps.COMPARED_ENV_TARGETS_SQL),
    (pl.resolve_launch_parameters, pl.RESOLVED_LAUNCHES_SQL),
    (pl.validate_batches, pl.VALIDATED_LAUNCHES_SQL),
    (pl.launch_audit, pl.LAUNCH_AUDIT_SQL),
    (pl.filter_allow_lists, pl.ALLOW_LISTED_LINES_SQL),
    (pl.scoped_row_counts, pl.SCOPED_ROW_COUNTS_SQL),
    (pl.snapshot_job, pl.SNAPSHOT_JOB_SQL),
    (pl.launch_change_diff, pl.LAUNCH_CHANGE_SQL),
    (pl.replay_launches, pl.REPLAYED_TARGETS_SQL),
    (pl.partition_lineage, pl.PARTITION_LINEAGE_SQL),
    (pl.target_history, pl.TARGET_HISTORY_SQL),
    (pl.run_partition_gaps, pl.PARTITION_GAPS_SQL),
    (pk.customer_orders_backfill, pk.CUSTOMER_ORDERS_SQL),
    (pk.snapshot_change_log, pk.SNAPSHOT_CHANGES_SQL),
    (pl.restatement_plan, pl.RESTATEMENT_PLAN_SQL),
    (pt.ingest_store_txns, pt.INGESTED_LINES_SQL),
    (pt.scan_table, pt.SCANNED_WINDOW_SQL),
    (pt.row_count, pt.INPUT_ROW_COUNT_SQL),
    (pt.dedupe_store_txns, pt.DEDUPED_LINES_SQL),
    (pt.parse_store_txns, pt.PARSED_LINES_SQL),
    (pt.quarantine_store_txns, pt.QUARANTINE_REASONS_SQL),
    (pt.late_txns_report, pt.LATE_ARRIVALS_SQL),
    (pt.input_partition_profile, pt.PARTITION_PROFILE_SQL),
    (pt.key_variants_report, pt.KEY_VARIANTS_SQL),
    (pt.delivery_file_summary, pt.DELIVERY_FILES_SQL),
    (pt.store_sales_snapshot, pt.STORE_SALES_SQL),
    (pss.store_sales_replay, pss.REPLAYED_SALES_SQL),
    (pss.restate_closed_days, pss.RESTATED_DAYS_SQL),
    (pss.match_returns, pss.MATCHED_RETURNS_SQL),
    (pf.store_training_set, pf.TRAINING_SET_SQL),
    (pr.search_runs, pr.SEARCHED_RUNS_SQL),
    (pr.search_runs_filtered, pr.FILTERED_RUNS_SQL),
    (pr.latest_run_per_experiment, pr.LATEST_RUNS_SQL),
    (pr.top_runs_by_metric, pr.TOP_RUNS_SQL),
    (pr.run_metric_series, pr.METRIC_SERIES_SQL),
    (pr.metric_change_alert, pr.METRIC_ALERTS_SQL),
    (pr.suspect_metric_runs, pr.SUSPECT_RUNS_SQL),
    (pr.explode_run_records, pr.EXPLODED_RUNS_SQL),
    (pr.experiment_summary, pr.EXPERIMENT_SUMMARY_SQL),
    (pr.param_sweep_summary, pr.PARAM_SWEEP_SQL),
    (pr.parent_run_groups, pr.PARENT_GROUPS_SQL),
    (pr.runs_by_execution_date, pr.RUNS_BY_DATE_SQL),
    (pr.compare_runs, pr.COMPARED_RUNS_SQL),
    (pc.schema_diff, pc.SCHEMA_DIFF_SQL),
    (pc.schema_evolution_check, pc.EVOLUTION_CHECK_SQL),
    (pc.contract_ddl, pc.CONTRACT_DDL_SQL),
    (pc.effective_table_schema, pc.EFFECTIVE_SCHEMA_SQL),
    (pc.batch_contract_conformance, pc.BATCH_CONFORMANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, job, sql):
    """The small copy with nulls, repeats and repeated keys."""
    folder = f"{data_root}/odd"
    assert_same(job(spark, folder), folder, sql)
