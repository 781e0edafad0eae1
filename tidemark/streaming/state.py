"""Starting streams that keep little state."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_with_small_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state is split into no more parts than there are cores.

    Each micro-batch writes files for every part of the state, even for empty
    ones, so with many parts a small state takes longer than the rows.  A
    stream takes the session's number of shuffle partitions when it first
    starts and its checkpoint keeps it; the session's own setting stays.
    """
    usual = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(usual), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)
