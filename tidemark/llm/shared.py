"""What the corpus operators share: staging, Arrow tasks over texts, numbering and components."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.storage import new_work_dir

# Texts are worked on in groups of about so many characters, which bounds the
# memory of a task whatever the size of the Arrow batches it gets.
GROUP_CHARS = 1_000_000


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared store and read it back.

    What follows starts from these files, so a lost executor repeats reads
    and not the work before them.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(batch: pa.RecordBatch, column: str = "text",
        chars: int = GROUP_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into runs of rows with about ``chars`` bytes of text; null texts read as empty."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // chars
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            rows = batch.slice(start, end - start)
            yield rows, [text or "" for text in rows.column(column).to_pylist()]


def release_memory() -> None:
    """Give memory that is free, but still held, back to the system: Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # also trims the C heap, which numpy uses


_kept: dict[tuple, Any] = {}


def kept_table(make: Callable) -> Callable:
    """Keep what ``make`` returns for later tasks of this Python process, until any other such table is made.

    Workers go on from one operator to the next, so tables of earlier work
    would add up in them.
    """
    @wraps(make)
    def table(*args):
        key = (make, *args)
        if key not in _kept:
            _kept.clear()
            _kept[key] = make(*args)
        return _kept[key]

    return table


def forget_tables() -> None:
    _kept.clear()


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` for ``mapInArrow``, without tables of earlier work; its own memory goes back when the task ends."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_tables()
        yield from run(batches)
        gc.collect()
        release_memory()

    return whole


def text_groups(batches: Iterator[pa.RecordBatch], column: str = "text",
                chars: int = GROUP_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """``cut`` every batch, and release the memory of those finished."""
    for batch in batches:
        yield from cut(batch, column, chars)
        release_memory()


class WordTable(dict):
    """Numbers distinct words as they are met, so that work on a word is done once.

    Subclasses keep what they compute per word in arrays, by word number:
    ``learn`` adds new words and ``keep`` reduces the arrays to some of them.
    Beyond ``limit`` words, the table forgets those met once since it last
    did so; this bounds its memory and doesn't alter results.
    """

    limit = 400_000

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []
        self.uses = np.zeros(0, np.int64)

    def learn(self, new: list[str]) -> None:
        raise NotImplementedError

    def keep(self, numbers: np.ndarray) -> None:
        raise NotImplementedError

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def codes(self, texts: list[list[str]]) -> np.ndarray:
        """The word numbers of all texts, end to end."""
        if len(self) > self.limit:
            self._forget()
        codes = np.fromiter((self[word] for words in texts for word in words), np.int64)
        for at in range(0, len(self.new), 20_000):
            self.learn(self.new[at:at + 20_000])
        self.new = []
        uses = np.bincount(codes, minlength=len(self))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        return codes

    def _forget(self) -> None:
        numbers = np.flatnonzero(self.uses > 1)
        if len(numbers) > self.limit // 2:
            numbers = numbers[:0]
        stay = np.zeros(len(self), bool)
        stay[numbers] = True
        words = [word for word, stays in zip(self, stay.tolist()) if stays]
        self.clear()
        self.update(zip(words, range(len(words))))
        self.uses = self.uses[numbers] // 2
        self.keep(numbers)


class TokenTable(WordTable):
    """The ids of each distinct word; ``encode`` turns a list of words into a list of id lists."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        super().__init__()
        self.encode = encode
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def learn(self, new: list[str]) -> None:
        lists = self.encode(new)
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter((i for ids in lists for i in ids), np.int32, int(lengths.sum()))
        self.ids = np.concatenate([self.ids, flat])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def keep(self, numbers: np.ndarray) -> None:
        self.ids, ends = self.gather(numbers)
        self.starts = np.concatenate([[0], ends])

    def gather(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in ``codes``, end to end, and where each word's ids end."""
        lengths = self.starts[codes + 1] - self.starts[codes]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[codes] - (ends - lengths), lengths)
        return self.ids[places + np.arange(len(places))], ends

    def ids_of(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts given as lists of words, end to end, and where each text starts and ends."""
        ids, ends = self.gather(self.codes(texts))
        per_text = np.fromiter(map(len, texts), np.int64, len(texts))
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])]


def numbered(df: DataFrame, group: str, label: str) -> DataFrame:
    """Stage ``df`` with ``number``: 0, 1, 2, ... within each value of the integer column ``group``.

    Each task numbers its own rows, and the counts per task and group give
    every task its offset, so a group with most of the rows is never in one
    task.  The order is that of the tasks, fixed once the rows are written.
    """
    schema = T.StructType([*[T.StructField(f.name, f.dataType) for f in df.schema],
                           T.StructField("_part", T.IntegerType()), T.StructField("_place", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            keys, codes, counts = np.unique(batch.column(group).to_numpy(zero_copy_only=False),
                                            return_inverse=True, return_counts=True)
            order = np.argsort(codes, kind="stable")
            places = np.empty(len(codes), np.int64)
            places[order] = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
            places += np.fromiter((seen.get(k, 0) for k in keys.tolist()), np.int64, len(keys))[codes]
            for key, count in zip(keys.tolist(), counts.tolist()):
                seen[key] = seen.get(key, 0) + count
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(codes), part, np.int32)), pa.array(places)],
                names=[*batch.schema.names, "_part", "_place"])

    rows = staged(df.mapInArrow(place, schema), label)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
               .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (rows.join(offsets, [group, "_part"])
            .withColumn("number", F.col("_before") + F.col("_place")).drop("_part", "_place", "_before"))


def ranked(df: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """Stage ``df`` with ``number``: 0, 1, 2, ... within each value of ``group``, ascending by ``order``.

    Rows are sorted over all tasks by ranges of (group, order), so a group may
    span many of them.  The counts per task and group then give every task its
    offset.  ``group`` holds no nulls; ties are numbered as stored.  ``df`` is
    read twice, once to find the ranges, so a costly one should be staged.
    """
    keys = [group, *order, "_row"]
    place = F.monotonically_increasing_id()  # the task, then the row within it
    rows = staged(df.withColumn("_row", place).repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .drop("_row").withColumn("_place", place).withColumn("_part", F.shiftright("_place", 33)), label)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
               .select(group, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (rows.join(offsets, [group, "_part"])
            .withColumn("number", F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift"))


def components(edges: DataFrame, label: str) -> DataFrame:
    """Connected components of ``edges`` (a, b: bigint): one row per node, ``component`` its smallest node.

    Alternates two star steps, each linking a node's neighbours to the
    smallest of them, until every node is linked to its component's smallest
    alone.  Only minima are gathered per node, never lists of neighbours.
    """
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.select("a", "b").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both if larger else both.filter("b < a")
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = near.join(least, "a")
        if larger:
            out = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b")))
        return out.filter("a <> b").distinct()

    pairs = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), label)
    mark = None
    while True:
        count, total = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, total) == mark or not count:
            break
        mark = (count, total)
        pairs = staged(star(star(pairs, True), False), label)
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
