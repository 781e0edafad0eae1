"""The snapshot task: one launch end to end, and a whole launch history at once.

``run_task`` is the scheduled task for any batch, schema and metric: it stamps
the batch with the run date, holds it to the contract, replaces that date's
partition of the target table and then records the run.  ``run_snapshot_job``
runs it with a launch's parameters.  ``apply_launches`` brings many targets up to date in one pass with the
same outcome as running every launch in request order.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import parse_run_date
from tidemark.functions.metrics import FALLBACK_MEAN
from tidemark.operators import launches as L
from tidemark.operators.batch import filter_allow_lists, stamp_execution_date
from tidemark.operators.runs import (PARENT_RUN_TAG, RUN_SCHEMA, append_runs, launch_params, launch_run_records,
                                     launch_tags, run_record, run_table)
from tidemark.operators.schema import enforce_schema, typed_rows
from tidemark.operators.tables import TableSpec, add_partitions, overwrite_partitions, register_table
from tidemark.sources.tables import SNAPSHOT_PARTITIONS, SNAPSHOT_SCHEMA
from tidemark.storage import path_exists


class LaunchRejected(ValueError):
    """A launch whose parameters fail validation; nothing was written."""


@dataclass(frozen=True)
class Warehouse:
    """Where targets and the run table live for one deployment.

    Each (database, table) of a launch is stored under ``root`` and
    registered in the catalog database ``prefix + database``.
    """

    root: str
    prefix: str = ""

    @property
    def targets_root(self) -> str:
        """All targets live under one folder, partitioned by database and table."""
        return f"{self.root}/_targets"

    @property
    def seeded_path(self) -> str:
        """The targets whose first write has been committed."""
        return f"{self.root}/_seeded"

    def target(self, database: str, table: str, schema: T.StructType = SNAPSHOT_SCHEMA) -> TableSpec:
        path = (f"{self.targets_root}/database={_escape_partition_value(database)}"
                f"/output_table={_escape_partition_value(table)}")
        return TableSpec(self.prefix + database, table, path, schema, SNAPSHOT_PARTITIONS)

    def runs(self) -> TableSpec:
        return run_table(self.prefix + "tracking", "runs", f"{self.root}/_runs")


SEEDED_SCHEMA = "database string, output_table string"


def _seeded(spark: SparkSession, warehouse: Warehouse) -> set[tuple[str, str]]:
    if not path_exists(spark, warehouse.seeded_path):
        return set()
    return {tuple(r) for r in spark.read.schema(SEEDED_SCHEMA).parquet(warehouse.seeded_path).collect()}


def _mark_seeded(spark: SparkSession, warehouse: Warehouse, targets: list[tuple[str, str]]) -> None:
    spark.createDataFrame(targets, SEEDED_SCHEMA).coalesce(1).write.mode("append").parquet(warehouse.seeded_path)


def _seed_if_new(spark: SparkSession, warehouse: Warehouse, database: str, table: str,
                 seed: DataFrame | None) -> TableSpec:
    """Register a target; a target seen for the first time starts from ``seed``.

    A start that was cut off before its commit is made again in full.
    """
    spec = warehouse.target(database, table)
    if seed is not None and (database, table) not in _seeded(spark, warehouse):
        overwrite_partitions(spark, seed, spec)
        _mark_seeded(spark, warehouse, [(database, table)])
        return register_table(spark, spec, discover=False)
    return register_table(spark, spec)


def _from_pandas(spark: SparkSession, frame: pd.DataFrame, declared: T.StructType) -> DataFrame:
    """A pandas frame as a DataFrame: missing values are nulls, and columns without values get a declared type or text.

    A number column with missing values comes as doubles, and is turned back
    into integers where the declared type asks for them.
    """
    known = {field.name: field.dataType for field in declared.fields}
    fields = []
    for name in frame.columns:
        values = frame[name].dropna()
        own = spark.createDataFrame(values.to_frame()).schema[0].dataType if len(values) else T.NullType()
        whole = isinstance(own, T.DoubleType) and isinstance(known.get(name), T.IntegralType) and (values % 1 == 0).all()
        fields.append(T.StructField(name, known.get(name, T.StringType()) if isinstance(own, T.NullType)
                                    else T.LongType() if whole else own))
        if whole:
            frame = frame.assign(**{name: frame[name].astype("Int64")})
    return typed_rows(spark, frame, T.StructType(fields))


def run_task(spark: SparkSession, source: DataFrame | str | pd.DataFrame, target: TableSpec, runs: TableSpec, *,
             task_name: str, experiment: str, metric_column: str,
             execution_date: str | dt.date | None = None,
             compute: Callable[[DataFrame, dt.date], DataFrame] | None = None,
             sku_filter: Sequence[str] | None = None, store_filter: Sequence[str] | None = None,
             params: dict[str, str] | None = None, tags: dict[str, str] | None = None,
             parent_run_id: str | None = None) -> TableSpec:
    """Load one date's snapshot of ``target`` and log the run.

    ``source`` is a DataFrame, a table's name or a pandas frame.  It is
    narrowed to the allow lists that are given, ``compute(source, run_date)``
    turns it into the batch (which is the source itself without it), and the
    batch is stamped with the run date, held to the target's schema and
    replaces that date's partition.  Then one run is logged with the mean of
    ``metric_column``, and with ``parent_run_id`` if a parent job started it.

    An empty batch leaves the table as it is and logs the fallback mean.  A
    batch that breaks the schema leaves it too, and logs no run.
    """
    day = parse_run_date(execution_date)
    if isinstance(source, str):
        source = spark.table(source)
    elif not isinstance(source, DataFrame):
        source = _from_pandas(spark, source, target.schema)
    scoped = filter_allow_lists(source, sku_filter, store_filter)
    batch = compute(scoped, day) if compute else scoped
    register_table(spark, target)
    stamped = stamp_execution_date(batch, day, target.partition_cols[0]).persist()
    try:
        overwrite_partitions(spark, stamped, target)
        mean = stamped.agg(F.avg(metric_column)).first()[0]
    finally:
        stamped.unpersist()
    tags = {"execution_date": day.isoformat(), **(tags or {})}
    if parent_run_id is not None:
        tags[PARENT_RUN_TAG] = parent_run_id
    metrics = {f"avg_{metric_column}": FALLBACK_MEAN if mean is None else float(mean)}
    append_runs(spark, run_record(spark, task_name, experiment, params or {}, tags, metrics), runs)
    return target


def run_snapshot_job(spark: SparkSession, launch: DataFrame, batches: DataFrame, warehouse: Warehouse,
                     seed: DataFrame | None = None, parent_run_id: str | None = None) -> TableSpec:
    """Run the snapshot task for one launch, with the launch's parameters.

    ``launch`` is a one-row DataFrame of the launch table.  An invalid
    environment or date is rejected before anything is written.  Rerunning
    the same launch leaves the same table and records one more run.
    """
    rows = launch.limit(2).collect()
    if len(rows) != 1:
        raise LaunchRejected("expected exactly one launch")
    p = rows[0].asDict(recursive=True)
    if p["env"] not in L.VALID_ENVS:
        raise LaunchRejected(f"launch {p['launch_id']}: unknown environment {p['env']!r}")
    try:
        run_date = parse_run_date(p["execution_date"]) if p["execution_date"] is not None \
            else p["requested_at"].date()
    except ValueError as e:
        raise LaunchRejected(f"launch {p['launch_id']}: {e}") from None

    target = _seed_if_new(spark, warehouse, p["database"], p["output_table"], seed)
    logged = launch.select(launch_params().alias("params"),
                           launch_tags(launch, {"execution_date": F.lit(run_date.isoformat())}).alias("tags")).first()
    run_task(spark, batches.filter(F.col("batch_id") == F.lit(p["batch_id"])), target.with_schema(SNAPSHOT_SCHEMA),
             warehouse.runs(), task_name=p["task_name"], experiment=p["experiment"], metric_column="bar",
             execution_date=run_date, params=logged["params"], tags=logged["tags"], parent_run_id=parent_run_id)
    return target


def _token(path: str) -> str:
    """Run ids are fixed per run table and launch, so a restart logs nothing twice."""
    return hashlib.sha256(path.encode()).hexdigest()


def _escape_partition_value(value: str) -> str:
    """Escape a partition value the way Spark names partition folders."""
    out = []
    for ch in value:
        if ord(ch) < 0x20 or ch in '"#%\'*/:=?\\\x7f{[]^':
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return "".join(out)


def apply_launches(spark: SparkSession, launches: DataFrame, batches: DataFrame, seed: DataFrame,
                   warehouse: Warehouse) -> tuple[list[TableSpec], DataFrame]:
    """Bring every target named by ``launches`` up to date in one pass.

    Equivalent to running each launch in request order: targets seen for the
    first time start from ``seed``; each (target, run date) touched by a
    successful launch with rows is replaced by the last such batch, in one
    dynamic partition overwrite over all targets; then one run record per
    successful launch is appended.  Run ids are fixed per launch and run
    table, and already-recorded runs are skipped, so a restarted or repeated
    replay changes nothing.  Returns the target specs and the run records of
    this call.
    """
    root = warehouse.targets_root
    targets = L.distinct_targets(launches)
    layout = T.StructType([T.StructField("database", T.StringType(), False),
                           T.StructField("output_table", T.StringType(), False)] + SNAPSHOT_SCHEMA.fields)
    parts = ("database", "output_table", "dt")
    specs = [warehouse.target(d, t) for d, t in targets]
    # A target is new until its first write was committed and noted, so a run
    # that was stopped half-way is made again in full.
    seeded = _seeded(spark, warehouse)
    new = [target for target in targets if target not in seeded]
    ok = L.successful_launches(launches, batches)
    winners = L.winning_launches(ok)
    # Targets seen for the first time get their whole final state; existing
    # targets get only the partitions a launch replaces.  Both go out in one
    # dynamic partition overwrite.
    rows = L.replay_rows(winners, batches).drop("launch_id")
    if new:
        keys = winners.select("database", "output_table", F.col("run_date").alias("dt"))
        kept = L.seed_for_targets(seed, spark.createDataFrame(new, SEEDED_SCHEMA)).join(keys, ["database", "output_table", "dt"], "left_anti")
        rows = rows.unionByName(kept)
    (enforce_schema(rows, layout).hint("rebalance", *parts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(root))
    if new:
        _mark_seeded(spark, warehouse, new)
    publish_targets(spark, winners, dict(zip(targets, specs)), new)
    return specs, log_launches(spark, ok, warehouse, {
        "avg_bar": F.col("avg_bar"), "row_count": F.col("rows"), "used_fallback": F.col("used_fallback").cast("double")})


def publish_targets(spark: SparkSession, winners: DataFrame, specs: dict[tuple[str, str], TableSpec],
                    new: Iterable[tuple[str, str]] = ()) -> None:
    """Register the targets and make the partitions that ``winners`` wrote visible by name.

    ``new`` targets hold nothing but what was just written under their contract.
    """
    written = defaultdict(list)
    for database, table, day in winners.select("database", "output_table", F.col("run_date").cast("string")).collect():
        written[database, table].append((day,))
    new = set(new)
    for target, spec in specs.items():
        register_table(spark, spec, discover=target not in new)
        add_partitions(spark, spec, written[target])


def log_launches(spark: SparkSession, launches: DataFrame, warehouse: Warehouse, metrics: dict[str, Column]) -> DataFrame:
    """Record one run per launch with its ``run_date`` and metrics, unless it is recorded already; returns the runs."""
    runs = warehouse.runs()
    register_table(spark, runs)
    records = launch_run_records(launches, _token(runs.path), metrics, {"run_date": F.col("run_date").cast("string")})
    existing = spark.table(runs.qualified).select("run_id")
    fresh = records.join(existing, "run_id", "left_anti")
    append_runs(spark, fresh.select(*RUN_SCHEMA.fieldNames()), runs)
    return spark.table(runs.qualified).join(records.select("run_id"), "run_id", "left_semi")


def read_targets(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """All target rows written by ``apply_launches``, read back by path."""
    layout = T.StructType([T.StructField("bar", T.DoubleType()), T.StructField("foo", T.StringType()),
                           T.StructField("database", T.StringType()),
                           T.StructField("output_table", T.StringType()), T.StructField("dt", T.DateType())])
    return (spark.read.schema(layout).parquet(warehouse.targets_root)
            .select("database", "output_table", "bar", "foo", "dt"))
