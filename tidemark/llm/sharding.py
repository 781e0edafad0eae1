"""Splitting a corpus into shards of near equal bytes by sampled splitters.

Documents are ordered by a hash of their text.  A sample of keys, drawn with
odds in proportion to their bytes, gives quantiles that cut the key space
into many ranges of like size; ranges that turn out overfull are sampled and
cut again.  The measured ranges are then dealt to the shards, largest first.
Equal texts share a key and so a shard.  Only a text whose copies alone would
make a shard too large is split, into as few parts as even shards allow.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import numbered, staged
from tidemark.sources.tables import read_table

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
#: How far the copies of one text may raise their shard above its share of the bytes before they are split.
LEEWAY = 1.05


def _range_of(splitters: np.ndarray) -> Callable[[Column], Column]:
    """The number of the range that a key falls into; a splitter starts its range."""
    @F.pandas_udf("int")
    def find(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int32))
    return find


def _sample(keys: DataFrame, count: int) -> np.ndarray:
    """``count`` distinct keys, drawn with odds in proportion to their bytes; the same for the same keys."""
    uniform = (F.abs(F.xxhash64(F.lit(17), "key") % (1 << 40)) + 1) / float((1 << 40) + 1)
    drawn = keys.select("key").orderBy(-F.log(uniform) / F.col("bytes")).limit(count).collect()
    return np.sort(np.array([r["key"] for r in drawn], np.int64))


def _splitters(keys: DataFrame, shards: int, total: int) -> tuple[np.ndarray, dict[int, int]]:
    """Splitters of ranges that are not overfull, with the measured bytes of each range."""
    ranges = shards * RANGES_PER_SHARD
    target = total / ranges
    sample = _sample(keys, ranges * SAMPLES_PER_RANGE)
    splitters = np.unique(sample[::SAMPLES_PER_RANGE])
    while True:
        located = keys.withColumn("range", _range_of(splitters)("key"))
        found = located.groupBy("range").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("keys"),
                                             F.max_by("key", "bytes").alias("heaviest")).collect()
        overfull = [r for r in found if r["keys"] > 1 and r["bytes"] > 2 * target]
        if not overfull:
            return splitters, {r["range"]: r["bytes"] for r in found}
        # The heaviest key of each gets a range of its own; a sample cuts up the rest.
        alone = [k for r in overfull for k in (r["heaviest"], min(r["heaviest"] + 1, (1 << 63) - 1))]
        inside = located.filter(F.col("range").isin([r["range"] for r in overfull]))
        parts = int(sum(r["bytes"] for r in overfull) / target) + 1
        again = _sample(inside, parts * SAMPLES_PER_RANGE)[::SAMPLES_PER_RANGE]
        splitters = np.unique(np.concatenate([splitters, np.array(alone, np.int64), again]))


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put documents into ``shards`` shards of near equal bytes: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 1; null texts have none.  Slots
    number each shard's documents from 0.  An empty table gives an empty
    result; repeated rows are separate documents.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
        F.monotonically_increasing_id().alias("row")), "shard_sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    most = LEEWAY * total / shards
    heavy = rows.groupBy("key").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > most)
    for text_key, held in heavy.collect():  # fewer than there are shards
        part = F.pmod("row", F.lit(math.ceil(held / most)))
        rows = rows.withColumn("key", F.when(F.col("key") == text_key, F.xxhash64(F.lit(text_key), part))
                               .otherwise(F.col("key")))
    rows = rows.drop("row")
    keys = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    splitters, sizes = _splitters(keys, shards, total)

    shard_of = np.zeros(len(splitters) + 1, np.int32)
    loads = [(0, s) for s in range(shards)]
    for number, held in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, s = heapq.heappop(loads)
        shard_of[number] = s
        heapq.heappush(loads, (load + held, s))

    @F.pandas_udf("int")
    def shard(key: pd.Series) -> pd.Series:
        return pd.Series(shard_of[np.searchsorted(splitters, key.to_numpy(), side="right")])

    return (numbered(rows.withColumn("shard", shard("key")).drop("key"), "shard", "shard_slots")
            .select("doc_id", "size", "text_crc32", "shard", F.col("number").alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents of ``folder`` into eight shards of near equal bytes."""
    dealt = shard_by_bytes(read_table(spark, folder, "documents"), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
