"""Drawing the documents of a corpus that are most like a target corpus, with odds by importance weights.

Words, and pairs of words if wanted, are hashed into buckets.  A bucket that
the target fills more than the corpus does adds to a document's weight, and
random noise on the weights turns the highest scores into a draw without
replacement.

A feature's bucket is the CRC of its bytes.  Most words of any text are among
a few thousand frequent ones, so tasks get a table of the CRC states of these,
and of frequent pairs; only the rare rest is hashed.  What is in the table
changes the time taken and never a bucket.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import ranked, staged, text_groups
from tidemark.sources.tables import read_table

BUCKETS = 10_000
#: At most so many words, and so many pairs, are sent to the tasks; longer ones than ``LONGEST`` bytes aren't.
FREQUENT, LONGEST = 50_000, 64
#: Small letters, digits and bytes of other characters stay; capitals become small and the rest blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
FEATURES = "doc_id bigint, n_words bigint, buckets binary"


def text_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def frequent_features(texts: DataFrame, pairs: bool = False, size: int = FREQUENT) -> list[bytes]:
    """The most frequent words of ``texts``, and pairs, each at most ``size``.

    Each task counts all its texts and hands on its most frequent ones, which
    are added up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for _, group in text_groups(batches):
            for words in map(text_words, group):
                counts[0].update(words)
                if pairs:
                    counts[1].update(map(b" ".join, zip(words, words[1:])))
            for table in counts:
                if len(table) > 10 * size:  # what is rare so far isn't frequent in the end
                    kept = table.most_common(5 * size)
                    table.clear()
                    table.update(dict(kept))
        for pair, table in enumerate(counts):
            top = [(feature, n) for feature, n in table.most_common(size) if len(feature) <= LONGEST]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in top], pa.binary()), pa.array([bool(pair)] * len(top), pa.bool_()),
                 pa.array([n for _, n in top], pa.int64())], names=["feature", "pair", "n"])

    counted = (texts.select("text").mapInArrow(count, "feature binary, pair boolean, n bigint")
               .groupBy("feature", "pair").agg(F.sum("n").alias("n")))
    tops = [counted.filter(F.col("pair") == wanted).orderBy(F.desc("n"), "feature").limit(size).collect()
            for wanted in ((False, True) if pairs else (False,))]
    return [bytes(row["feature"]) for row in chain(*tops)]


def hashed_features(docs: DataFrame, frequent: list[bytes], pairs: bool = False, buckets: int = BUCKETS) -> DataFrame:
    """The bucket of every word of every text, then of every pair: doc_id, n_words, buckets (32-bit numbers)."""
    states = {feature: crc32(feature) for feature in frequent}

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches):
            hashed, sizes = [], []
            for words in map(text_words, texts):
                own = list(map(states.get, words))
                if None in own:
                    own = [crc32(word) if state is None else state for word, state in zip(words, own)]
                sizes.append(len(words))
                hashed.append(own)
                if pairs:
                    # The second word goes on from the state of the first.
                    found = map(states.get, map(b" ".join, zip(words, words[1:])))
                    hashed.append([crc32(b" " + word, state) if known is None else known
                                   for known, state, word in zip(found, own, words[1:])])
            lengths = np.fromiter(map(len, hashed), np.int64, len(hashed))
            places = np.fromiter(chain.from_iterable(hashed), np.uint32, int(lengths.sum())) % np.uint32(buckets)
            ends = 4 * np.cumsum(lengths)[1 if pairs else 0::2 if pairs else 1]
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(places)])],
                names=["doc_id", "n_words", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(hash_texts, FEATURES)


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all rows, end to end, and where each row's end."""
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False)) // 4
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32), ends


def bucket_totals(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features each bucket holds."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            totals += np.bincount(_numbers(batch.column("buckets"))[0], minlength=buckets)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in (features.select("buckets").mapInArrow(add, "bucket bigint, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: 1000 times the log of how much more the target has of it."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighted(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """The sum of the gains of each document's features."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, ends = _numbers(batch.column("buckets"))
            sums = np.concatenate([[0], np.cumsum(gains[numbers])])[np.concatenate([[0], ends])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(ends, prepend=0)),
                 pa.array(np.diff(sums))], names=["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(add, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, pairs: bool = False,
              seed: int = 2024) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw the highest ``percent`` of all long enough ones.

    Returns doc_id, n_features, weight, score and rank, which is null for
    documents not drawn; those of under ``least_words`` words never are.  Both
    tables need a ``text``; null texts count as empty, and a null id as an
    empty one in the noise.  Repeated rows are documents of their own, with
    the same score.  Equal scores rank by id.
    """
    frequent = frequent_features(docs, pairs)
    features = staged(hashed_features(docs, frequent, pairs), "importance_features")
    aims = hashed_features(target.select(F.lit(None).cast("bigint").alias("doc_id"), "text"), frequent, pairs)
    gains = bucket_gains(bucket_totals(features), bucket_totals(aims))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    rows = staged(_weighted(features, gains)
                  .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
                  .withColumn("behind", -F.col("score"))
                  .withColumn("long_enough", F.col("n_words") >= least_words), "importance_scores")
    drawn = percent * rows.filter("long_enough").count() // 100
    rank = F.when(F.col("long_enough") & (F.col("number") < drawn), F.col("number") + 1)
    return (ranked(rows, "long_enough", ["behind", "doc_id"], "importance_order")
            .select("doc_id", "n_features", "weight", "score", rank.alias("rank")))


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the tenth of the documents of ``folder`` that is most like its benchmark texts."""
    return draw_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
