"""Launch requests of the snapshot task: parameters, pre-flight checks and replay.

A launch names an environment, a run date, a target table and a batch.  It
succeeds when its environment is one of the three known ones, its run date
resolves and no row of its batch has a null label.  A successful launch with
rows replaces the run date's partition of its target; an empty batch changes
nothing.

Applying launches one at a time in request order is equivalent to a
last-writer-wins rule per (target, run date): the final partition holds the
batch of the last successful non-empty launch for that date.  The replay
here computes that rule with one grouped aggregate and one join, so the
whole history is applied in a single distributed pass instead of one Spark
job per launch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import bad_execution_date, resolve_run_date
from tidemark.functions.metrics import FALLBACK_MEAN
from tidemark.operators.ordering import sequence_in_groups

VALID_ENVS = ("dev", "staging", "prod")


def env_ok(env: Column | str = "env") -> Column:
    """True when the environment is exactly one of the known names."""
    c = F.col(env) if isinstance(env, str) else env
    return F.coalesce(c.isin(*VALID_ENVS), F.lit(False))


def resolve_launches(launches: DataFrame) -> DataFrame:
    """Turn launch requests into validated job parameters or a rejection reason.

    The run date is resolved once per launch; the input rows are not changed.
    """
    run_date = resolve_run_date("execution_date", "requested_at")
    ok_env = env_ok("env")
    valid = ok_env & run_date.isNotNull()
    return launches.select(
        "launch_id",
        valid.alias("valid"),
        F.when(valid, F.lit(None).cast("string"))
        .when(~ok_env, F.lit("bad_env"))
        .otherwise(F.lit("bad_date")).alias("reason"),
        run_date.alias("run_date"),
        F.concat_ws(".", "database", "output_table").alias("target"),
        "sku_filter",
        "store_filter",
        F.col("model_kwargs.max_iter").alias("max_iter"),
        F.col("model_kwargs.learning_rate").alias("learning_rate"),
        F.col("model_kwargs.tol").alias("tol"),
        "experiment",
    )


def batch_stats(batches: DataFrame) -> DataFrame:
    """Per batch: rows, null and NaN counts and the mean of ``bar`` with fallback.

    A grouped aggregate with map-side partial aggregation, so a batch that
    holds a third of all rows costs one partial row per task.
    """
    bar = F.col("bar")
    return batches.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("foo").isNull()).alias("null_foo"),
        F.count_if(bar.isNull()).alias("null_bar"),
        F.count_if(F.isnan(bar)).alias("nan_bar"),
        F.count(bar).alias("values"),
        F.avg(bar).alias("_mean"),
    ).select(
        "batch_id", "rows", "null_foo", "null_bar", "nan_bar", "values",
        F.when(F.col("values") == 0, F.lit(FALLBACK_MEAN)).otherwise(F.col("_mean")).alias("avg_bar"),
        (F.col("values") == 0).alias("used_fallback"),
    )


def with_batch_stats(launches: DataFrame, batches: DataFrame) -> DataFrame:
    """Launch rows joined with the statistics of their batch; empty batches get zeros."""
    # Batches are measured before the join, so a large one never moves row by row.
    joined = launches.join(batch_stats(batches), "batch_id", "left")
    zeros = {c: 0 for c in ("rows", "null_foo", "null_bar", "nan_bar", "values")}
    return joined.fillna(zeros).withColumn(
        "avg_bar", F.coalesce(F.col("avg_bar"), F.lit(FALLBACK_MEAN))
    ).withColumn("used_fallback", F.coalesce(F.col("used_fallback"), F.lit(True)))


def validate_launches(launches: DataFrame, batches: DataFrame) -> DataFrame:
    """Say for every launch whether its load would succeed, and why not."""
    df = with_batch_stats(launches, batches)
    status = (
        F.when(~env_ok("env"), F.lit("bad_env"))
        .when(bad_execution_date("execution_date"), F.lit("bad_date"))
        .when(F.col("null_foo") > 0, F.lit("null_foo"))
        .when(F.col("rows") == 0, F.lit("empty"))
        .when(F.col("null_bar") == F.col("rows"), F.lit("no_values"))
        .otherwise(F.lit("ok"))
    )
    return df.select("launch_id", status.alias("status"), "rows", "null_foo", "null_bar", "nan_bar")


def successful_launches(launches: DataFrame, batches: DataFrame) -> DataFrame:
    """Launches whose load succeeds, with their run date and batch statistics.

    Empty batches are included: such a launch succeeds and records a run,
    but writes nothing.
    """
    run_date = resolve_run_date("execution_date", "requested_at")
    df = with_batch_stats(launches, batches).withColumn("run_date", run_date)
    return df.filter(env_ok("env") & F.col("run_date").isNotNull() & (F.col("null_foo") == 0))


def winning_launches(successful: DataFrame) -> DataFrame:
    """Per (database, output_table, run_date): the last successful non-empty launch.

    Ordered by ``requested_at`` with ``launch_id`` breaking ties.  A grouped
    ``max`` of a struct, so no group is ever sorted or collected.
    """
    last = F.max(F.struct("requested_at", "launch_id", "batch_id"))
    return (successful.filter(F.col("rows") > 0)
            .groupBy("database", "output_table", "run_date")
            .agg(last.alias("_w"))
            .select("database", "output_table", "run_date",
                    F.col("_w.launch_id").alias("launch_id"), F.col("_w.batch_id").alias("batch_id")))


def target_versions(launches: DataFrame, batches: DataFrame, seed: DataFrame) -> DataFrame:
    """Every version of every target: the load that made it and the rows it removed and added.

    Version 0 is the start with the ``seed`` rows.  Each successful launch
    with rows makes the next version: it removes what the target held for its
    run date, which is the batch of the last such launch for that date or the
    seed's rows, and adds its batch.  Loads are measured first; from then on
    only launches and counts move, and a target's launches may span many tasks.
    """
    seeded = seed.groupBy(F.col("dt").alias("run_date")).agg(F.count(F.lit(1)).alias("seed_rows"))
    loads = (successful_launches(launches, batches).filter(F.col("rows") > 0)
             .select("database", "output_table", "run_date", "requested_at", "launch_id", "rows",
                     F.struct("database", "output_table", "run_date").alias("partition")))
    loads = (sequence_in_groups(loads, "partition", ["requested_at", "launch_id"], carry=["rows"])
             .join(seeded, "run_date", "left")
             .withColumn("removed", F.when(F.col("seq") > 1, F.col("prev_rows"))
                         .otherwise(F.coalesce("seed_rows", F.lit(0)))))
    versions = sequence_in_groups(
        loads.select("database", "output_table", "run_date", "requested_at", "launch_id", "rows", "removed",
                     F.struct("database", "output_table").alias("target"), (F.col("rows") - F.col("removed")).alias("change")),
        "target", ["requested_at", "launch_id"], totals=["change"])
    start = seed.agg(F.count(F.lit(1)).alias("start"))  # one row
    later = versions.crossJoin(F.broadcast(start)).select(
        "database", "output_table", F.col("seq").alias("version"), "launch_id", "requested_at",
        F.col("run_date").alias("dt"), F.col("removed").alias("rows_removed"), F.col("rows").alias("rows_added"),
        (F.col("start") + F.col("total_change")).alias("table_rows"))
    first = launches.select("database", "output_table").distinct().crossJoin(F.broadcast(start)).select(
        "database", "output_table", F.lit(0).cast("bigint").alias("version"), F.lit(None).alias("launch_id"),
        F.lit(None).alias("requested_at"), F.lit(None).alias("dt"), F.lit(0).cast("bigint").alias("rows_removed"),
        F.col("start").alias("rows_added"), F.col("start").alias("table_rows"))
    return later.union(first)


def schedule_gaps(schedules: DataFrame, launches: DataFrame, batches: DataFrame, seed: DataFrame) -> DataFrame:
    """Dates for which a target was due to run and no launch succeeded.

    A schedule makes its weekdays due for all targets of its database, from
    its first to its last day and no later than the last request.  ``rows``
    is what the target holds for that date: without a successful launch,
    the rows it started with.
    """
    last_request = F.broadcast(launches.agg(F.to_date(F.max("requested_at")).alias("horizon")))  # one row
    weekdays = F.array(*map(F.lit, ("mon", "tue", "wed", "thu", "fri", "sat", "sun")))
    due = (schedules.filter(~F.col("paused")).crossJoin(last_request)
           .withColumn("end", F.least("last_day", "horizon")).filter(F.col("first_day") <= F.col("end"))
           .select("database", F.transform("run_days", F.lower).alias("run_days"),
                   F.explode(F.sequence("first_day", "end")).alias("dt"))
           .filter(F.array_contains("run_days", F.element_at(weekdays, F.weekday("dt") + 1)))
           .select("database", "dt").distinct()
           .join(launches.select("database", "output_table").distinct(), "database"))
    succeeded = env_ok("env") & (F.col("null_foo") == 0)
    tried = (with_batch_stats(launches, batches)
             .withColumn("dt", resolve_run_date("execution_date", "requested_at"))
             .groupBy("database", "output_table", "dt")
             .agg(F.count_if(succeeded).alias("succeeded"), F.count_if(~succeeded).alias("failed")))
    return (due.join(tried, ["database", "output_table", "dt"], "left")
            .filter(F.coalesce("succeeded", F.lit(0)) == 0)
            .join(seed.groupBy("dt").agg(F.count(F.lit(1)).alias("rows")), "dt", "left")
            .select("database", "output_table", "dt", F.coalesce("failed", F.lit(0)).alias("failed_launches"),
                    F.coalesce("rows", F.lit(0)).alias("rows")))


def distinct_targets(launches: DataFrame) -> list[tuple[str, str]]:
    """The (database, output_table) pairs that launches name: tables to register, one by one."""
    rows = launches.select("database", "output_table").distinct().collect()
    return sorted((r["database"], r["output_table"]) for r in rows)


def seed_for_targets(seed: DataFrame, targets: DataFrame) -> DataFrame:
    """The seed rows once per target (database, output_table), which is how every target starts."""
    return (targets.select("database", "output_table").distinct().crossJoin(seed.select("bar", "foo", "dt"))
            .select("database", "output_table", "bar", "foo", "dt"))


def replay_rows(winners: DataFrame, batches: DataFrame) -> DataFrame:
    """The rows each winning launch writes: its batch, stamped with its run date."""
    return (batches.select("batch_id", "bar", "foo")
            .join(winners.select("batch_id", "database", "output_table", "run_date", "launch_id"), "batch_id")
            .select("database", "output_table", "bar", "foo", F.col("run_date").alias("dt"), "launch_id"))


def replay_state(launches: DataFrame, batches: DataFrame, seed: DataFrame,
                 with_launch: bool = False) -> DataFrame:
    """Final rows of every target after applying all launches in request order.

    Every target named by a launch starts as ``seed``.  Dates that a
    successful launch with rows touched hold the last such batch; all other
    dates keep the seed rows.
    """
    winners = winning_launches(successful_launches(launches, batches))
    new_rows = replay_rows(winners, batches)
    keys = winners.select("database", "output_table", F.col("run_date").alias("dt"))
    kept = seed_for_targets(seed, launches).join(keys, ["database", "output_table", "dt"], "left_anti")
    if with_launch:
        kept = kept.withColumn("launch_id", F.lit(None).cast("bigint"))
        return new_rows.unionByName(kept)
    return new_rows.drop("launch_id").unionByName(kept)
