"""Quantiles per group, exact and bounded in memory for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.storage import shared_root


def group_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str],
                    slices: int | None = None) -> DataFrame:
    """Per group: the value count and, for each probability q, the value at the
    nearest rank to ``q * n`` (ranks from 1, clamped to 1..n).

    Equal values are counted first, then the counts are summed up in slices
    of the order by group and value.  A large group spans many slices, and a
    total per group and slice gives each slice its first rank.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
               .repartitionByRange(n, group, value).withColumn("_slice", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices_of = (counted.groupBy(group, "_slice").agg(F.sum("_n").alias("_total"))
                 .select(group, "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"),
                         F.sum("_total").over(Window.partitionBy(group)).alias("rows")))
    upto = Window.partitionBy("_slice", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counted.withColumn("_upto", F.sum("_n").over(upto)).join(slices_of, [group, "_slice"])
              .withColumn("_last", F.col("_before") + F.col("_upto")))

    def at(q: float):
        rank = F.least(F.col("rows"), F.greatest(F.lit(1), F.round(F.col("rows") * F.lit(q))))
        return F.max(F.when((F.col("_last") >= rank) & (F.col("_last") - F.col("_n") < rank), F.col(value)))

    return ranked.groupBy(group, "rows").agg(*[at(q).alias(name) for q, name in zip(probs, names)])
