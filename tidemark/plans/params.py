"""Default parameters of the packaged jobs, chosen from the data itself.

A job such as "stamp batch B" needs a batch or a launch to act on.  When the
caller gives none, these helpers pick one deterministically with a small
aggregate, so every job runs over the tables it is given at any scale.
Each returns one scalar to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import launches as L

DEFAULT_RUN_DATE = "2023-03-14"


def clean_batch(batches: DataFrame) -> int:
    """The largest batch with no null label and no null date (smallest id on ties)."""
    row = (batches.groupBy("batch_id").agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(F.col("foo").isNull() | F.col("dt").isNull()).alias("bad"))
           .filter(F.col("bad") == 0)
           .orderBy(F.col("n").desc(), F.col("batch_id").asc())
           .select("batch_id").first())
    if row is None:
        raise ValueError("no batch without null labels and dates")
    return int(row["batch_id"])


def scoped_launch(launches: DataFrame) -> int:
    """The first launch with both allow lists present and not empty, else the first launch."""
    row = (launches.filter((F.size("sku_filter") > 0) & (F.size("store_filter") > 0))
           .agg(F.min("launch_id").alias("l")).first())
    if row is None or row["l"] is None:
        row = launches.agg(F.min("launch_id").alias("l")).first()
    return int(row["l"])


def last_effective_launch(launches: DataFrame, batches: DataFrame) -> int:
    """The last requested launch that succeeds and writes rows."""
    ok = L.successful_launches(launches, batches).filter(F.col("rows") > 0)
    row = ok.agg(F.max(F.struct("requested_at", "launch_id")).alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("no launch succeeds with rows")
    return int(row["m"]["launch_id"])
