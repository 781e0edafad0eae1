"""Streaming launch requests: apply each as it arrives, targets always current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.job import Warehouse, apply_launches

# Launch requests as they land, with their resolved configuration.
LAUNCH_SCHEMA = T.StructType([
    T.StructField("launch_id", T.LongType(), True),
    T.StructField("task_name", T.StringType(), True),
    T.StructField("env", T.StringType(), True),
    T.StructField("execution_date", T.StringType(), True),
    T.StructField("database", T.StringType(), True),
    T.StructField("input_table", T.StringType(), True),
    T.StructField("input_path", T.StringType(), True),
    T.StructField("output_table", T.StringType(), True),
    T.StructField("output_path", T.StringType(), True),
    T.StructField("sku_filter", T.ArrayType(T.StringType(), True), True),
    T.StructField("store_filter", T.ArrayType(T.StringType(), True), True),
    T.StructField("model_kwargs", T.StructType([
        T.StructField("max_iter", T.IntegerType(), True),
        T.StructField("learning_rate", T.DoubleType(), True),
        T.StructField("tol", T.DoubleType(), True)]), True),
    T.StructField("experiment", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampNTZType(), True),
])


def replay_launch_stream(spark: SparkSession, landing_path: str, batches: DataFrame, seed: DataFrame,
                         warehouse: Warehouse, checkpoint: str,
                         files_per_batch: int | None = 1) -> StreamingQuery:
    """Apply launch requests as they land, one micro-batch at a time, in arrival order.

    Each micro-batch is applied with ``apply_launches``: within the batch
    the last successful launch per target and date wins, and later batches
    overwrite earlier ones, which is the request order when files land in
    that order.  A replayed batch after a restart rewrites the same
    partitions with the same rows and skips runs already logged.
    """
    reader = spark.readStream.schema(LAUNCH_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    launches = reader.parquet(landing_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                apply_launches(spark, batch, batches, seed, warehouse)
        finally:
            batch.unpersist()

    return (launches.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())
