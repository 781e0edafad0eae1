"""Streaming the landing folder of transaction files.

Delivery files land in a folder; a file stream picks them up in arrival
order and a checkpoint records which files were taken, so a stopped job
resumes where it left off.  Each micro-batch is written by a
``foreachBatch`` function whose effect is idempotent: lines already stored
(from an earlier batch, or from this very batch before a crash) are skipped
by an anti join on their (source_file, line_no) key, and derived counts are
recomputed from the stored lines for the days a batch touches.  Replaying a
batch after a restart therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.text import canonical_store
from tidemark.operators import tables as TB
from tidemark.operators.transactions import count_store_lines
from tidemark.storage import path_exists
from tidemark.streaming.state import start_with_small_state

# Raw delivery lines as they land: the declared text fields plus the
# delivery file, the line's position in it and its arrival time.
LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("sku", "store", "sales", "units", "date")]
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("line_no", T.LongType(), True),
       T.StructField("received_at", T.TimestampNTZType(), True)])

# The stored input table: text fields and line key, partitioned by date text.
STORED_LINES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("sku", "store", "sales", "units")]
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("line_no", T.LongType(), True),
       T.StructField("received_at", T.TimestampNTZType(), True),
       T.StructField("date", T.StringType(), True)])

HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, store string, lines bigint"
DAILY_COUNTS_SCHEMA = T.StructType([
    T.StructField("store", T.StringType(), True),
    T.StructField("lines", T.LongType(), False),
    T.StructField("late_lines", T.LongType(), False),
    T.StructField("date", T.StringType(), True),
])

# Lines are sorted by this key: numbers compare faster than file names that begin alike.
KEY = ["line_no", "source_file"]


def landing_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream, under the declared schema, oldest files first."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)


def _days(batch: DataFrame) -> tuple[list[str], bool]:
    days = [r["date"] for r in batch.select("date").distinct().collect()]
    return [d for d in days if d is not None], any(d is None for d in days)


def _on_days(df: DataFrame, days: list[str], with_null: bool) -> DataFrame:
    """Rows of the given date texts; a literal list, so only their partitions are read."""
    cond = F.col("date").isin(days) if days else F.lit(False)
    if with_null:
        cond = cond | F.col("date").isNull()
    return df.filter(cond)


def store_new_lines(spark: SparkSession, batch: DataFrame, spec: TB.TableSpec) -> tuple[list[str], bool]:
    """Append the lines of a micro-batch not yet stored; return the days it touched.

    Copies within the batch collapse to one line, and lines already stored
    on the same days are skipped, so a line lands exactly once however
    often its file is taken in or its batch is replayed.
    """
    days, with_null = _days(batch)
    # Few lines have copies: brought together by key first, they are sorted once, for this and for the join.
    lines = batch.select(*STORED_LINES_SCHEMA.fieldNames()).repartition(*KEY).dropDuplicates(KEY)
    if path_exists(spark, spec.path):
        stored = _on_days(TB.read_declared_table(spark, spec), days, with_null).select(*KEY)
        lines = lines.join(stored, KEY, "left_anti")
    TB.append_rows(spark, lines, spec)
    return days, with_null


def _stored_once(stored: DataFrame) -> DataFrame:
    """Stored lines without copies: ``store_new_lines`` leaves none but of lines whose key has a null."""
    no_key = F.col("source_file").isNull() | F.col("line_no").isNull()
    return stored.filter(~no_key).unionByName(stored.filter(no_key).dropDuplicates(KEY))


def ingest_lines(spark: SparkSession, landing_path: str, spec: TB.TableSpec, checkpoint: str,
                 files_per_batch: int | None = None) -> StreamingQuery:
    """Ingest everything now in the landing folder into the partitioned input table.

    Runs as an available-now stream: it takes the files not yet recorded in
    ``checkpoint``, in micro-batches, and stops.  Started again later with
    the same checkpoint, it takes only files that landed since.
    """
    TB.register_table(spark, spec, discover=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_new_lines(spark, batch, spec)

    return (landing_stream(spark, landing_path, files_per_batch).writeStream
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def count_daily_store_lines(spark: SparkSession, landing_path: str, lines_spec: TB.TableSpec,
                            counts_spec: TB.TableSpec, checkpoint: str,
                            files_per_batch: int | None = None) -> StreamingQuery:
    """Keep line counts per (sale day text, store text) current as files land.

    Each micro-batch stores its new lines, then recomputes the counts of only
    the days it touched from the stored lines and replaces those days'
    partitions of the counts table.  Late lines simply update their own day.
    """
    TB.register_table(spark, lines_spec, discover=False)
    TB.register_table(spark, counts_spec, discover=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        days, with_null = store_new_lines(spark, batch, lines_spec)
        touched = _on_days(TB.read_declared_table(spark, lines_spec), days, with_null)
        counts = count_store_lines(_stored_once(touched)).select(*DAILY_COUNTS_SCHEMA.fieldNames())
        TB.overwrite_partitions(spark, counts, counts_spec, small=True)

    return (landing_stream(spark, landing_path, files_per_batch).writeStream
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def hourly_store_arrivals(lines: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Arrival counts per hour and store; a window closes one hour after its end.

    Lines arriving later than the watermark allows are dropped by Spark's
    state cleanup, so state stays bounded by the open windows.
    """
    # Event time must be a zoned timestamp; arrival times are wall-clock
    # values, read here in the session time zone and written back the same way.
    timed = lines.withColumn("_at", F.col("received_at").cast("timestamp"))
    return (timed.withWatermark("_at", watermark)
            .groupBy(F.window("_at", "1 hour").alias("w"), canonical_store("store").alias("store"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "store", "lines"))


def count_hourly_arrivals(spark: SparkSession, landing_path: str, out_path: str, checkpoint: str,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Keep hourly counts current in a Parquet folder, windows still open included.

    Each micro-batch stores the windows it changed in a folder of its own,
    which only a repeat of the same batch replaces; ``read_hourly_arrivals``
    takes the last count of each window.
    """
    counts = hourly_store_arrivals(landing_stream(spark, landing_path, files_per_batch))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    # The state holds one row per store and open hour, however many lines arrive.
    return start_with_small_state(spark, counts.writeStream.outputMode("update")
                                  .foreachBatch(store)
                                  .option("checkpointLocation", checkpoint)
                                  .trigger(availableNow=True))


def read_hourly_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """One row per window and store from the folder that ``count_hourly_arrivals`` keeps; counts only grow."""
    return (spark.read.schema(HOURLY_SCHEMA).parquet(path)
            .groupBy("window_start", "window_end", "store").agg(F.max("lines").alias("lines")))
