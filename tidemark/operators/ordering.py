"""Row numbers, previous rows and running totals within ordered groups, without one task per group.

A window ``partitionBy(group).orderBy(...)`` sends a whole group to one
task, so a group holding a third of the rows becomes a third of the job in
one task.  Here the rows are instead range-partitioned on (group, order):
every slice is a bounded, contiguous run of the global order, and a large
group spans many slices.  Rows are numbered and paired with their
predecessor inside each slice; a small summary per (group, slice) then
gives each slice its offset and the last row of the slice before it, which
fixes up the first row of every slice.  The sliced rows are stored once, since
a second evaluation may draw other slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.storage import shared_root


def sequence_in_groups(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str] = (),
                       slices: int | None = None, totals: Sequence[str] = ()) -> DataFrame:
    """Add ``seq`` (1, 2, ... within each group in ``order``), ``prev_<c>`` for
    each column in ``carry`` (null on a group's first row) and ``total_<c>``,
    the running sum up to and with the row, for each column in ``totals``."""
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    shared_root(df.sparkSession)
    columns = list(dict.fromkeys([*keys, *carry, *totals, *df.columns]))
    sliced = (df.select(*columns).repartitionByRange(n, *keys)
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    w = Window.partitionBy("_slice", group).orderBy(*order)
    local = sliced.withColumn("_r", F.row_number().over(w))
    for c in carry:
        local = local.withColumn(f"_p_{c}", F.lag(c).over(w))

    for c in totals:
        local = local.withColumn(f"_t_{c}", F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)))

    last = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_l_{c}") for c in carry]))
    summary = sliced.groupBy(group, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), last.alias("_last"), *[F.sum(c).alias(f"_s_{c}") for c in totals])
    # At most one row per (group, slice): small enough to order per group.
    ws = Window.partitionBy(group).orderBy("_slice")
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        group, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.lag("_last").over(ws).alias("_before"), *[F.sum(f"_s_{c}").over(earlier).alias(f"_e_{c}") for c in totals])

    out = local.join(summary, [group, "_slice"])
    out = out.withColumn("seq", (F.col("_offset") + F.col("_r")).cast("bigint"))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_r") == 1, F.col(f"_before._l_{c}"))
                             .otherwise(F.col(f"_p_{c}")))
    for c in totals:
        out = out.withColumn(f"total_{c}", F.coalesce(f"_e_{c}", F.lit(0)) + F.coalesce(f"_t_{c}", F.lit(0)))
    return out.drop("_slice", "_r", "_offset", "_before", *[f"_p_{c}" for c in carry],
                    *[f"_{x}_{c}" for x in "te" for c in totals])
