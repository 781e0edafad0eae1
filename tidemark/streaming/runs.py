"""Streaming the run log: the latest finished run of each experiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.metrics import metric
from tidemark.operators.runs import FINISHED
from tidemark.streaming.state import start_with_small_state

# Run records as they land in the tracking log's export folder.
RUN_RECORD_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("run_name", T.StringType(), True),
    T.StructField("experiment", T.StringType(), True),
    T.StructField("logged_at", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("params", T.MapType(T.StringType(), T.StringType(), True), True),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType(), True), True),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType(), True), True),
])

LATEST_SCHEMA = "experiment string, run_id string, logged_at timestamp_ntz, avg_bar double"


def latest_finished(runs: DataFrame) -> DataFrame:
    """Per experiment, the finished run with the greatest (logged_at, run_id).

    A ``max`` over a struct is order-insensitive, so the answer does not
    depend on the order in which records arrive, and the streaming state
    holds one row per experiment.
    """
    last = F.max(F.struct("logged_at", "run_id", metric("metrics", "avg_bar").alias("avg_bar")))
    return (runs.filter(F.col("status") == FINISHED)
            .groupBy("experiment").agg(last.alias("_l"))
            .select("experiment", "_l.run_id", "_l.logged_at", "_l.avg_bar"))


def track_latest_runs(spark: SparkSession, landing_path: str, out_path: str, checkpoint: str,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Keep a small table of each experiment's latest finished run as records land.

    The aggregate runs in update mode; each micro-batch stores the experiments
    it changed in a folder of its own, which only a repeat of the same batch
    replaces.  ``read_latest_runs`` takes the greatest record per experiment,
    so a stop at any point loses nothing.
    """
    reader = spark.readStream.schema(RUN_RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    updates = latest_finished(reader.parquet(landing_path))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    # The state holds one row per experiment.
    return start_with_small_state(spark, updates.writeStream.outputMode("update")
                                  .foreachBatch(store)
                                  .option("checkpointLocation", checkpoint)
                                  .trigger(availableNow=True))


def read_latest_runs(spark: SparkSession, path: str) -> DataFrame:
    """One row per experiment from the table that ``track_latest_runs`` keeps."""
    last = F.max(F.struct("logged_at", "run_id", "avg_bar"))
    return (spark.read.schema(LATEST_SCHEMA).parquet(path).groupBy("experiment").agg(last.alias("_l"))
            .select("experiment", "_l.run_id", "_l.logged_at", "_l.avg_bar"))
