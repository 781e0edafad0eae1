"""Exact deduplication of texts with an extendible-hash index on shared files.

A text's hash leads through a directory to a bucket.  The directory starts
with one entry and doubles while a bucket holds more than its share of
bytes; only overfull buckets are split, by the next bit of the hash.  Every
owner task takes a range of buckets, walks its entries in hash order, and
chains texts whose hashes collide by comparing them byte for byte.  The index
is written to the shared store, from where groups are counted and read back.

Copies are gathered into one entry per batch of input rows before anything is
shuffled, so a text that a third of all rows repeat is moved once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import staged, tidy
from tidemark.sources.tables import read_table

BUCKET_BYTES = 8 << 20
#: The directory has up to 2 to this power entries, and more only where a bucket would outgrow LARGEST_BUCKET.
DEPTH = 16
LARGEST_BUCKET = 256 << 20
IDS = "ids array<struct<doc_id: bigint, row: bigint>>"


def directory(sizes: np.ndarray, bucket_bytes: int) -> np.ndarray:
    """The bucket of every directory entry, given the bytes under each hash prefix of the greatest depth.

    Buckets are numbered in hash order.
    """
    deepest = len(sizes).bit_length() - 1
    depth, buckets = 0, [(0, 0, int(sizes.sum()))]  # (prefix, own depth, bytes)
    while depth < deepest and any(own == depth and held > bucket_bytes for _, own, held in buckets):
        depth += 1  # the directory doubles
        split = []
        for prefix, own, held in buckets:
            if own < depth - 1 or held <= bucket_bytes:
                split.append((prefix, own, held))
                continue
            for half in (2 * prefix, 2 * prefix + 1):
                width = deepest - depth
                split.append((half, depth, int(sizes[half << width:(half + 1) << width].sum())))
        buckets = split
    return np.repeat(np.arange(len(buckets)), [1 << (depth - own) for _, own, _ in buckets])


def greatest_depth(total: int) -> int:
    """How many bits of the hash the directory may use for ``total`` bytes of distinct texts."""
    return max(DEPTH, (total * 4 // LARGEST_BUCKET).bit_length())


def duplicate_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group equal texts: doc_id, keep_id, group_size, kept, text_sha256, one row per document.

    Texts are equal when identical byte for byte; null counts as empty.  The
    largest ``doc_id`` of a group stays; of rows that repeat it, one.  An empty
    table gives an empty result.
    """
    rows = _grouped_rows(docs.withColumn("_row", F.monotonically_increasing_id()), bucket_bytes)
    return rows.select("id.doc_id", "keep.doc_id", "group_size", "kept", "text_sha256").toDF(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _grouped_rows(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group rows told apart by ``_row``: id and keep (each doc_id and row), group_size, kept, text_sha256."""
    texts = docs.select(F.struct("doc_id", F.col("_row").alias("row")).alias("id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    # Written once: a few bytes per distinct text, from which the directory's depth and entries follow.
    held = staged(texts.groupBy("hash").agg(F.max(F.octet_length("text")).cast("bigint").alias("bytes")), "text_sizes")
    total = held.agg(F.sum("bytes")).first()[0] or 0
    deepest = greatest_depth(total)
    prefixes = (held.groupBy(F.shiftrightunsigned("hash", 64 - deepest).alias("prefix"))
                .agg(F.sum("bytes").alias("bytes")).toArrow())
    sizes = np.zeros(1 << deepest, np.int64)
    sizes[prefixes.column("prefix").to_numpy()] = prefixes.column("bytes").to_numpy()
    buckets = directory(sizes, max(bucket_bytes, total * 4 >> deepest))
    depth = len(buckets).bit_length() - 1
    owners = int(buckets[-1]) + 1

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").dictionary_encode()
            codes = text.indices.to_numpy()
            if not len(codes):
                continue
            order = np.argsort(codes, kind="stable")
            counts = np.bincount(codes)
            starts = np.cumsum(counts) - counts
            hashes = batch.column("hash").to_numpy()[order[starts]]
            entry = (hashes.view(np.uint64) >> np.uint64(64 - depth)) if depth else np.zeros(len(hashes), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets[entry.astype(np.int64)], pa.int32()), pa.array(hashes), text.dictionary,
                 pa.ListArray.from_arrays(pa.array(np.append(starts, len(codes)), pa.int32()),
                                          batch.column("id").take(pa.array(order)))],
                names=["bucket", "hash", "text", "ids"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, chained = None, []
        for batch in batches:
            hashes = batch.column("hash").to_numpy()
            place = np.zeros(len(hashes), np.int32)
            shared = np.zeros(len(hashes), bool)
            shared[1:] = hashes[1:] == hashes[:-1]
            shared[:-1] |= shared[1:]
            shared[:1] |= hashes[:1] == last
            shared[-1:] = True  # the next batch may go on with this hash
            for row in np.flatnonzero(shared).tolist():
                text = batch.column("text")[row].as_py()
                if hashes[row] != last:
                    last, chained = hashes[row], []
                if text not in chained:
                    chained.append(text)
                place[row] = chained.index(text)
            names = ["bucket", "hash", "text_sha256", "ids"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(place)],
                                             names=[*names, "place"])

    entries = texts.mapInArrow(tidy(gather), f"bucket int, hash bigint, text string, {IDS}")
    owned = (entries.repartitionById(owners, F.col("bucket")).sortWithinPartitions("hash")
             .withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256)))
    index = staged(owned.mapInArrow(
        tidy(chain), f"bucket int, hash bigint, text_sha256 string, {IDS}, place int"), "text_index")

    groups = index.groupBy("hash", "place").agg(F.max(F.array_max("ids")).alias("keep"),
                                                F.sum(F.size("ids")).alias("group_size"))
    return (index.join(groups, ["hash", "place"])
            .select(F.explode("ids").alias("id"), "keep", "group_size", "text_sha256")
            .withColumn("kept", F.col("id.row") == F.col("keep.row")))


def deduplicated(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, also where ids are missing or repeated."""
    # Written first, so that rows keep their numbers.
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_rows")
    dropped = _grouped_rows(rows).filter(~F.col("kept")).select(F.col("id.row").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of ``folder`` by identical text and mark the one of each group that stays."""
    return duplicate_groups(read_table(spark, folder, "documents"))
