"""Joining near-duplicate documents by the Jaccard similarity of their word n-grams.

1. Documents with the same set of n-grams become one member with copies.
2. MinHash bands link members that may be similar; linked members form clusters.
3. Within a cluster, pairs are compared a few MinHash values at a time.  A
   pair is dropped once the posterior probability that it reaches the
   threshold, given the matches so far, falls below a tolerance.
4. What is left is verified exactly on the n-gram sets.

Large clusters are cut into blocks, and every pair of blocks is a task of its
own, so neither a cluster nor its pairs are ever gathered.  Tasks return the
number of links per member and a few links that hold the linked together, not
the pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import WordTable, components, cut, kept_table, release_memory, staged, text_groups
from tidemark.sources.tables import read_table

WORDS = 5
#: Members are linked for certain comparison if all hashes of any band agree.
BANDS, ROWS = 24, 5
HASHES = BANDS * ROWS
STEP = 15
TOLERANCE = 1e-4
#: Blocks of a cluster have about so many members, or fewer if these have more n-grams than that.
BLOCK, BLOCK_GRAMS = 512, 1_000_000
WORD = re.compile(r"\w+")
SIGNED = "doc_id bigint, member bigint, grams int, hashes binary"


class _HashedWords(WordTable):
    """A 64-bit hash for each distinct word."""

    limit = 200_000

    def __init__(self) -> None:
        super().__init__()
        self.hashes = np.empty(0, np.uint64)

    def learn(self, new: list[str]) -> None:
        hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new))
        self.hashes = np.concatenate([self.hashes, hashed])

    def keep(self, numbers: np.ndarray) -> None:
        self.hashes = self.hashes[numbers]


@kept_table
def _hashed_words() -> _HashedWords:
    return _HashedWords()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def gram_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct hashed word n-grams of each text.

    Words are runs of letters, digits and underscores, lowered.  A text with
    fewer words than an n-gram has one n-gram of all its words; one without
    words has none.
    """
    split = [WORD.findall(text.lower()) for text in texts]
    table = _hashed_words()
    codes = table.codes(split)  # learns new words
    hashes = table.hashes[codes]
    sets, at = [], 0
    for own in map(len, split):
        part = hashes[at:at + own]
        at += own
        size = min(own, words)
        mixed = np.zeros(max(0, own - size + 1) if own else 0, np.uint64)
        for k in range(size):
            mixed = _mix(mixed + part[k:k + len(mixed)])
        sets.append(np.unique(mixed))
    return sets


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    return (draw.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1),
            draw.integers(0, 1 << 63, HASHES, np.uint64))


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """The MinHash signature of a set, as 32-bit values."""
    factors, shifts = _permutations()
    least = np.full(HASHES, ~np.uint64(0))
    for at in range(0, len(grams), 512):
        least = np.minimum(least, (grams[at:at + 512, None] * factors + shifts).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


@lru_cache(maxsize=4)
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """For 0, STEP, 2 * STEP, ... values compared, the fewest matches with which a pair stays.

    With a uniform prior, the similarity after m matches of n has a beta
    distribution; its tail beyond the threshold is a sum of binomial terms.
    """
    fewest = []
    for n in range(0, HASHES + 1, STEP):
        below = np.cumsum([comb(n + 1, i) * threshold ** i * (1 - threshold) ** (n + 1 - i) for i in range(n + 2)])
        fewest.append(int(np.argmax(below[:n + 1] >= tolerance)))  # P(similarity >= t | m of n) = below[m]
    return np.array(fewest)


def surviving_pairs(left: np.ndarray, right: np.ndarray, same: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of signatures that stay in after comparing them step by step; each once if both sides are the ``same``."""
    fewest = least_matches(threshold)
    matches = np.zeros((len(left), len(right)), np.uint8)
    for k in range(STEP):
        matches += left[:, k, None] == right[None, :, k]
    stay = matches >= fewest[1]
    a, b = np.nonzero(np.triu(stay, 1) if same else stay)
    found = matches[a, b].astype(np.int64)
    for step in range(1, HASHES // STEP):
        for at in range(0, len(a), 1 << 16):
            own = slice(at, at + (1 << 16))
            cut = slice(step * STEP, (step + 1) * STEP)
            found[own] += (left[a[own], cut] == right[b[own], cut]).sum(axis=1)
        stay = found >= fewest[step + 1]
        a, b, found = a[stay], b[stay], found[stay]
    return a, b


def shared_grams(left: list[np.ndarray], right: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many n-grams the sets of each pair (a, b) have in common, exactly."""
    if len(a) < 4 * (len(left) + len(right)):
        return np.array([len(np.intersect1d(left[i], right[j], assume_unique=True)) for i, j in zip(a, b)], np.int64)
    # Many pairs: multiply 0/1 matrices, a slice of the common n-grams at a time.
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    found = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), 4096):
        part = common[at:at + 4096]
        sides = []
        for sets in (left, right):
            grid = np.zeros((len(sets), len(part)), np.float32)
            for row, own in enumerate(sets):
                own = own[np.searchsorted(own, part[0]):np.searchsorted(own, part[-1], side="right")]
                place = np.searchsorted(part, own)
                grid[row, place[part[place] == own]] = 1
            sides.append(grid)
        found += sides[0] @ sides[1].T
    return found[a, b].astype(np.int64)


def _forest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id linked to each of ``ids``, directly or not, through links (a, b) between places."""
    root = ids.copy()
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        if (least == root).all():
            return root
        root = least


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents whose word 5-grams are similar: doc_id, class_id, member_id, links, copies.

    Every document has one row.  ``member_id`` is the smallest document with
    the same n-grams and ``copies`` their number.  ``links`` counts the other
    members with a Jaccard similarity of at least ``threshold``; documents
    joined by links, however many, share a ``class_id``, their smallest
    document.  Texts without words (null and empty ones too) link to nothing
    and stay alone.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches, chars=500_000):
            sets = gram_sets(texts)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"),
                pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets],
                         pa.int64()),
                pa.array(list(map(len, sets)), pa.int32()),
                pa.array([min_hashes(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "member", "grams", "hashes"])

    signed = staged(docs.select("doc_id", "text").mapInArrow(sign, SIGNED), "signed_documents")
    members = signed.filter("grams > 0").groupBy("member").agg(
        F.min("doc_id").alias("member_id"), F.count(F.lit(1)).alias("copies"))
    first = staged(signed.join(members, (signed["doc_id"] == members["member_id"]) &
                               (signed["member"] == members["member"]), "left_semi")
                   .select("doc_id", "grams", "hashes").dropDuplicates(["doc_id"]), "members")

    # Bands: the members of a bucket are linked to its smallest.
    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.uint32).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
            for k in range(ROWS):
                keys = _mix(keys + values[:, :, k])
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("doc_id").to_numpy(), BANDS)),
                                              pa.array(keys.ravel().view(np.int64))], names=["doc_id", "bucket"])

    buckets = first.mapInArrow(banded, "doc_id bigint, bucket bigint")
    least = (buckets.groupBy("bucket").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").select("bucket", "b"))
    clusters = components(buckets.join(least, "bucket").select(F.col("doc_id").alias("a"), "b"), "clusters")

    # Clusters in blocks; each pair of blocks of a cluster is compared on its own.
    linked = clusters.join(first, F.col("node") == F.col("doc_id")).drop("node")
    sizes = linked.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK, F.sum("grams") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    placed = (linked.join(sizes, "component")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")))
    texts = staged(docs.select("doc_id", "text").join(placed, "doc_id").dropDuplicates(["doc_id"])
                   .select("doc_id", "text", "hashes", "component", "block", "blocks"), "clustered_texts")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (texts.withColumn("other", other)
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .withColumn("whole", F.col("blocks") == 1).drop("other", "blocks"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in ("component", "low", "high")])
            edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
                key = keys[:, start:start + 1].tolist()
                if held and key != last:
                    yield _compared(pa.Table.from_batches(held), threshold)
                    held = []
                held.append(batch.slice(start, end - start))
                last = key
            release_memory()
        if held:
            yield _compared(pa.Table.from_batches(held), threshold)

    found = staged(dealt.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
                   .mapInArrow(compare, "doc_id bigint, links bigint, root bigint, whole boolean"), "links")
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    # A cluster compared in one go has its classes; only those in several blocks are joined up.
    linked = found.filter("doc_id <> root")
    classes = components(linked.filter("NOT whole").select(F.col("doc_id").alias("a"), F.col("root").alias("b")), "classes")
    classes = classes.union(linked.filter("whole").select("doc_id", "root"))
    known = (members.join(links, F.col("member_id") == links["doc_id"], "left")
             .join(classes, F.col("member_id") == F.col("node"), "left")
             .select("member", "member_id", "copies", F.coalesce("links", F.lit(0)).alias("links"),
                     F.coalesce("component", "member_id").alias("class_id")))
    return (signed.join(known, "member", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("member_id", "doc_id").alias("member_id"),
                    F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
                    F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies")))


def _compared(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links within one block, or between two: per member their number and the smallest member they lead to."""
    low, high, block = (rows.column(name).to_numpy() for name in ("low", "high", "block"))
    same = low[0] == high[0]
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    ids = rows.column("doc_id").to_numpy()
    hashes = np.frombuffer(b"".join(rows.column("hashes").to_pylist()), np.uint32).reshape(-1, HASHES)
    a, b = surviving_pairs(hashes[left], hashes[right], same, threshold)
    if len(a):
        # Only texts in surviving pairs are read.
        needed = np.unique(np.concatenate([left[a], right[b]]))
        sets = [np.empty(0, np.uint64)] * len(ids)
        read = (own for batch in rows.select(["text"]).take(pa.array(needed)).to_batches()
                for _, texts in cut(batch, chars=500_000) for own in gram_sets(texts))
        for place, own in zip(needed.tolist(), read):
            sets[place] = own
        shared = shared_grams([sets[n] for n in left], [sets[n] for n in right], a, b)
        a, b = left[a], right[b]
        sizes = np.array(list(map(len, sets)))
        linked = shared >= threshold * (sizes[a] + sizes[b] - shared) - 1e-9
        a, b = a[linked], b[linked]
    counts = np.bincount(np.concatenate([a, b]).astype(np.int64), minlength=len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(_forest(ids, a, b)),
                                       rows.column("whole").combine_chunks()],
                                      names=["doc_id", "links", "root", "whole"])


def one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stay when the first row of each group of near duplicates is kept.

    Rows are told apart by their place, so missing and repeated ids lose no text.
    """
    # Written first, so that rows keep their numbers.
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_rows")
    dropped = (near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), threshold)
               .filter("doc_id <> class_id").select(F.col("doc_id").alias("_row")))
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of ``folder`` whose word 5-grams have a Jaccard similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, folder, "documents"))
