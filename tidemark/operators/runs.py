"""The run table: an append-only log of job runs with parameters, tags and metrics.

Each launch that writes its table adds one run record.  The table is
partitioned by experiment and has this schema:

``run_id`` string, ``run_name`` string, ``logged_at`` timestamp, ``status`` string,
``params`` map<string,string>, ``tags`` map<string,string>,
``metrics`` map<string,double>, ``experiment`` string.

Records are built and appended as DataFrames, and searched with column
expressions over the maps, so nothing passes through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.metrics import metric, usable
from tidemark.operators.ordering import sequence_in_groups
from tidemark.operators.tables import TableSpec, append_rows, register_table

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("run_name", T.StringType(), True),
    T.StructField("logged_at", T.TimestampType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("params", T.MapType(T.StringType(), T.StringType(), True), True),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType(), True), True),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType(), True), True),
    T.StructField("experiment", T.StringType(), False),
])
RUN_PARTITIONS = ("experiment",)

FINISHED = "FINISHED"
PARENT_RUN_TAG = "multitaskParentRunId"

# The job parameters of a launch that a run records as tags, in this order.
LAUNCH_TAG_COLUMNS = ("launch_id", "task_name", "env", "execution_date", "database", "input_table",
                      "input_path", "output_table", "output_path", "sku_filter", "store_filter",
                      "model_kwargs", "experiment", "batch_id")


def run_table(database: str, name: str, path: str) -> TableSpec:
    return TableSpec(database, name, path, RUN_SCHEMA, RUN_PARTITIONS)


def _text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def _map_of_present(entries: list[tuple[str, Column]]) -> Column:
    """A map of the entries whose value is not null."""
    arr = F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in entries])
    return F.map_from_entries(F.filter(arr, lambda e: e["value"].isNotNull()))


def launch_params(kwargs_col: str = "model_kwargs") -> Column:
    """The model arguments of a launch as text parameters; null fields are left out."""
    return _map_of_present([(k, F.col(f"{kwargs_col}.{k}").cast("string"))
                            for k in ("max_iter", "learning_rate", "tol")])


def launch_tags(launches: DataFrame, extra: dict[str, Column] | None = None) -> Column:
    """Every job parameter of a launch as a text tag, nested values as JSON."""
    entries = [(c, _text(F.col(c), launches.schema[c].dataType))
               for c in LAUNCH_TAG_COLUMNS if c in launches.columns]
    for k, v in (extra or {}).items():
        entries = [(n, e) for n, e in entries if n != k] + [(k, v)]
    return _map_of_present(entries)


def new_run_token() -> str:
    """A token that makes the run ids of one logging call unique."""
    return uuid.uuid4().hex


def run_id_for(token: str, key: Column) -> Column:
    """A 32-hex-character run id, fixed for a given token and key.

    Deterministic, so a task retried after a lost executor writes the same id.
    """
    return F.substring(F.sha2(F.concat_ws("|", F.lit(token), key.cast("string")), 256), 1, 32)


def launch_run_records(launches: DataFrame, token: str, metrics: dict[str, Column],
                       extra_tags: dict[str, Column] | None = None) -> DataFrame:
    """One run record per launch row, in the run table's schema."""
    return launches.select(
        run_id_for(token, F.col("launch_id")).alias("run_id"),
        F.col("task_name").alias("run_name"),
        F.current_timestamp().alias("logged_at"),
        F.lit(FINISHED).alias("status"),
        launch_params().alias("params"),
        launch_tags(launches, extra_tags).alias("tags"),
        F.create_map(*[x for k, v in metrics.items() for x in (F.lit(k), v.cast("double"))]).alias("metrics"),
        "experiment",
    )


def run_record(spark: SparkSession, run_name: str, experiment: str, params: dict[str, str],
               tags: dict[str, str], metrics: dict[str, float]) -> DataFrame:
    """The record of one finished run, from plain values."""
    row = (new_run_token(), run_name, None, FINISHED, params, tags, metrics, experiment)
    return spark.createDataFrame([row], RUN_SCHEMA).withColumn("logged_at", F.current_timestamp())


def append_runs(spark: SparkSession, records: DataFrame, spec: TableSpec) -> None:
    """Append run records, never rewriting earlier ones, partitioned by experiment."""
    register_table(spark, spec)
    append_rows(spark, records.select(*RUN_SCHEMA.fieldNames()), spec)


def seed_run_table(spark: SparkSession, history: DataFrame, spec: TableSpec) -> None:
    """Start a run table from earlier records."""
    rows = history.select(
        "run_id", "run_name", F.col("logged_at").cast("timestamp").alias("logged_at"),
        "status", "params", "tags", "metrics", "experiment")
    register_table(spark, spec)
    append_rows(spark, rows, spec)


# ---- searching the run log -------------------------------------------------


def search_runs(runs: DataFrame, experiment: str) -> DataFrame:
    """The runs of one experiment, matched by exact name, with their main metric."""
    return (runs.filter(F.col("experiment") == F.lit(experiment))
            .select("run_id", "run_name", "experiment", "logged_at", "status",
                    metric("metrics", "avg_bar").alias("avg_bar")))


def search_runs_filtered(runs: DataFrame, params: dict[str, str] | None = None,
                         tags: dict[str, str] | None = None,
                         metrics_above: dict[str, float] | None = None) -> DataFrame:
    """Runs whose parameters and tags equal given texts and whose metrics exceed
    given values.  A missing key or a NaN metric fails its condition."""
    cond = F.lit(True)
    for k, v in (params or {}).items():
        cond = cond & F.coalesce(metric("params", k) == F.lit(v), F.lit(False))
    for k, v in (tags or {}).items():
        cond = cond & F.coalesce(metric("tags", k) == F.lit(v), F.lit(False))
    for k, v in (metrics_above or {}).items():
        m = metric("metrics", k)
        cond = cond & F.coalesce(usable(m) & (m > F.lit(v)), F.lit(False))
    return runs.filter(cond).select("run_id", "experiment", "logged_at", "status",
                                    metric("metrics", "avg_bar").alias("avg_bar"))


def latest_runs(runs: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """The finished run with the greatest (logged_at, run_id) of each experiment.

    A grouped ``max`` over a struct: partial aggregation per task, no sort.
    """
    payload = {"avg_bar": metric("metrics", "avg_bar"), **(extra or {})}
    last = F.max(F.struct(F.col("logged_at"), F.col("run_id"),
                          *[v.alias(k) for k, v in payload.items()]))
    return (runs.filter(F.col("status") == FINISHED)
            .groupBy("experiment").agg(last.alias("_l"))
            .select("experiment", "_l.run_id", "_l.logged_at", *[F.col(f"_l.{k}").alias(k) for k in payload]))


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in the given order, with a ``rank`` from 1.

    Two stages keep a hot group from landing in one task: rows are first
    ranked within (group, salt) slices, keeping ``k`` per slice, then the
    at most ``k * salt_buckets`` survivors of each group are ranked again.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    local = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return local.withColumn("rank", F.row_number().over(w2).cast("int")).filter(F.col("rank") <= k)


def top_runs_by_metric(runs: DataFrame, k: int = 5) -> DataFrame:
    """Best finished runs of each experiment by avg_bar, ties by run_id."""
    cands = (runs.filter(F.col("status") == FINISHED)
             .select("experiment", "run_id", metric("metrics", "avg_bar").alias("avg_bar"))
             .filter(usable("avg_bar")))
    ranked = top_k_per_group(cands, ["experiment"], [F.col("avg_bar").desc(), F.col("run_id").asc()], k)
    return ranked.select("experiment", "rank", "run_id", "avg_bar")


def _finished_series(runs: DataFrame) -> DataFrame:
    """Finished runs numbered within their experiment by (logged_at, run_id), each
    with its predecessor's run id and avg_bar; skew-safe for large experiments."""
    fin = runs.filter(F.col("status") == FINISHED).select(
        "experiment", "run_id", "logged_at", metric("metrics", "avg_bar").alias("avg_bar"))
    return sequence_in_groups(fin, "experiment", ["logged_at", "run_id"], ["run_id", "avg_bar"])


def run_metric_series(runs: DataFrame) -> DataFrame:
    """Finished runs of each experiment in order, with the change of avg_bar from
    the previous run."""
    return (_finished_series(runs)
            .withColumn("change", F.col("avg_bar") - F.col("prev_avg_bar"))
            .select("experiment", "run_id", "logged_at", "seq", "avg_bar", "prev_avg_bar", "change"))


def metric_change_alert(runs: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Finished runs whose avg_bar moved more than ``threshold`` (a share) from the
    previous finished run of the same experiment."""
    prev = (_finished_series(runs).withColumnRenamed("prev_run_id", "previous_run_id")
            .withColumnRenamed("prev_avg_bar", "previous_avg_bar"))
    ok = (F.col("previous_run_id").isNotNull() & usable("avg_bar") & usable("previous_avg_bar")
          & (F.col("previous_avg_bar") != 0))
    ratio = F.abs(F.col("avg_bar") - F.col("previous_avg_bar")) / F.abs(F.col("previous_avg_bar"))
    return (prev.filter(ok).withColumn("ratio", ratio).filter(F.col("ratio") > F.lit(threshold))
            .select("experiment", "run_id", "previous_run_id", "avg_bar", "previous_avg_bar", "ratio"))


def suspect_metric_runs(runs: DataFrame) -> DataFrame:
    """Runs whose avg_bar is exactly the 1.0 fallback or NaN."""
    m = metric("metrics", "avg_bar")
    kind = F.when(F.isnan(m), F.lit("nan")).when(m == 1.0, F.lit("fallback"))
    return (runs.select("run_id", "experiment", "logged_at", kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def explode_run_records(runs: DataFrame) -> DataFrame:
    """One row per logged parameter, tag and metric of every run."""
    def section(name: str, value_text: bool) -> DataFrame:
        e = runs.select("run_id", F.explode(name).alias("key", "value"))
        if value_text:
            return e.select("run_id", F.lit(name).alias("section"), "key",
                            F.col("value").cast("string").alias("value_text"),
                            F.lit(None).cast("double").alias("value_num"))
        return e.select("run_id", F.lit(name).alias("section"), "key",
                        F.lit(None).cast("string").alias("value_text"),
                        F.col("value").cast("double").alias("value_num"))
    return section("params", True).unionByName(section("tags", True)).unionByName(section("metrics", False))


def experiment_summary(runs: DataFrame) -> DataFrame:
    """Per experiment: runs by status, first and last logging time, mean avg_bar of finished runs."""
    m = metric("metrics", "avg_bar")
    st = F.col("status")
    return runs.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(st == "FINISHED").alias("finished"),
        F.count_if(st == "FAILED").alias("failed"),
        F.count_if(st == "KILLED").alias("killed"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
        F.avg(F.when((st == FINISHED) & usable(m), m)).alias("mean_avg_bar"),
    )


def param_sweep_summary(runs: DataFrame) -> DataFrame:
    """Outcomes of finished runs per (experiment, max_iter, learning_rate, tol)."""
    m = metric("metrics", "avg_bar")
    fin = runs.filter(F.col("status") == FINISHED).select(
        "experiment", "run_id",
        metric("params", "max_iter").alias("max_iter"),
        metric("params", "learning_rate").alias("learning_rate"),
        metric("params", "tol").alias("tol"),
        F.when(usable(m), m).alias("avg_bar"))
    # Best run: greatest avg_bar, least run_id on ties; rows without a usable
    # value have no ordering key and are skipped.
    best_key = F.when(F.col("avg_bar").isNotNull(), F.struct(-F.col("avg_bar"), F.col("run_id")))
    return fin.groupBy("experiment", "max_iter", "learning_rate", "tol").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("avg_bar").alias("mean_avg_bar"),
        F.min(best_key).alias("_b"),
    ).select("experiment", "max_iter", "learning_rate", "tol", "runs", "mean_avg_bar",
             F.col("_b.run_id").alias("best_run_id"))


def parent_run_groups(runs: DataFrame) -> DataFrame:
    """Runs grouped by the multitask parent run that launched them."""
    parent = metric("tags", PARENT_RUN_TAG)
    return (runs.filter(parent.isNotNull())
            .groupBy(parent.alias("parent_run_id")).agg(
                F.count(F.lit(1)).alias("runs"),
                F.count_if(F.col("status") != FINISHED).alias("failed"),
                F.count_distinct("experiment").alias("experiments"),
                F.min("logged_at").alias("first_logged"),
                F.max("logged_at").alias("last_logged")))


def runs_by_execution_date(runs: DataFrame) -> DataFrame:
    """Runs tied to the partition date they wrote, with reruns counted."""
    day = metric("tags", "execution_date")
    last = F.max(F.struct("logged_at", "run_id", "status"))
    return (runs.filter(day.isNotNull())
            .groupBy("experiment", day.alias("execution_date"))
            .agg(F.count(F.lit(1)).alias("runs"), last.alias("_l"))
            .select("experiment", "execution_date", "runs",
                    F.col("_l.run_id").alias("last_run_id"), F.col("_l.status").alias("last_status")))


def compare_runs(runs: DataFrame, experiment: str) -> DataFrame:
    """How the earliest and latest run of an experiment differ in params and tags."""
    ends = (runs.filter(F.col("experiment") == F.lit(experiment))
            .agg(F.min_by(F.struct("params", "tags"), F.struct("logged_at", "run_id")).alias("r1"),
                 F.max_by(F.struct("params", "tags"), F.struct("logged_at", "run_id")).alias("r2")))

    def entries(side: str) -> DataFrame:
        return (ends.select(F.explode(F.array(
                    F.struct(F.lit("params").alias("section"), F.col(f"{side}.params").alias("m")),
                    F.struct(F.lit("tags").alias("section"), F.col(f"{side}.tags").alias("m")))).alias("s"))
                .select("s.section", F.explode("s.m").alias("key", "value")))

    one = entries("r1").withColumnRenamed("value", "value_1")
    two = entries("r2").withColumnRenamed("value", "value_2")
    return (one.join(two, ["section", "key"], "full_outer")
            .filter(~F.col("value_1").eqNullSafe(F.col("value_2")))
            .select("section", "key", "value_1", "value_2"))
