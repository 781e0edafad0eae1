"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are searched in blocks.  A block keeps one list per dimension, sorted
by value.  For a query the lists are read from their best end, as many places
at a time in each; every vector met is scored in full.  No vector still
unmet can score above the sum of the values at the places reached, so a
block is left once its kth best score is above that bound.  The best of all
blocks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
BLOCK_SCHEMA = "block bigint, dims int, ids binary, vectors binary"
EXACT_DOUBLE = 1 << 53


def integer_vectors(vectors: DataFrame, column: str, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component.

    Vectors that are null or empty, or hold a null or non-finite component, are left out.
    """
    def usable(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.col(column).cast("array<double>")
    return (vectors.filter((F.size(values) > 0) & F.forall(values, usable))
            .select("vec_id", F.transform(values, lambda x: F.floor(x * scale)).alias("vector")))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors into blocks of up to ``rows`` with as many dimensions each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, lists = batch.column("vec_id").to_numpy(), batch.column("vector")
            dims = np.diff(lists.offsets.to_numpy())
            for d in np.unique(dims).tolist():
                own = np.flatnonzero(dims == d)
                for start in range(0, len(own), rows):
                    part = pa.array(own[start:start + rows])
                    flat = lists.take(part).flatten().to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([d], pa.int32()), pa.array([ids[part].tobytes()]),
                         pa.array([flat.tobytes()])], names=["block", "dims", "ids", "vectors"])
                    number += 1

    count = vectors.count()
    return vectors.repartition(max(1, -(-count // rows)), "vec_id").mapInArrow(pack, BLOCK_SCHEMA)


class SortedLists:
    """A block of vectors with one list of rows per dimension, in descending order of value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(-self.vectors, axis=0, kind="stable")
        self.most = int(np.abs(self.vectors).max(initial=0))
        self.doubles = self.vectors.astype(np.float64)

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best vectors, ties to the smaller id, without the query's own."""
        exact = self.most * int(np.abs(query).max(initial=0)) * len(query) < EXACT_DOUBLE
        vectors, weights = (self.doubles, query.astype(np.float64)) if exact else (self.vectors, query)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        rows, dims = len(self.ids), np.concatenate([up, down])
        met = self.ids == own_id
        best, scores = np.empty(0, np.int64), np.empty(0, weights.dtype)
        reached, depth = 0, 4 * k
        while reached < rows:
            depth = min(depth, rows)
            new = np.zeros(rows, bool)
            new[self.order[reached:depth, up]] = True
            new[self.order[rows - depth:rows - reached, down]] = True
            if depth == rows:
                new[:] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            best = np.concatenate([best, new])
            scores = np.concatenate([scores, vectors[new] @ weights])
            if len(best) > k:
                keep = np.lexsort((best, -scores))[:k]
                best, scores = best[keep], scores[keep]
            edge = np.concatenate([self.order[depth - 1, up], self.order[rows - depth, down]])
            if len(best) == k and scores.min() > vectors[edge, dims] @ weights[dims]:
                break
            reached, depth = depth, 4 * depth
        keep = np.lexsort((best, -scores))
        return self.ids[best[keep]], scores[keep].astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``vector`` (array<bigint>).  Ties go to
    the smaller id; a row with the query's own id isn't a candidate, nor are
    vectors of another length.  Fewer candidates give fewer rows.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lists = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != last:
                    last, lists = row["block"], SortedLists(
                        np.frombuffer(row["ids"], np.int64),
                        np.frombuffer(row["vectors"], np.int64).reshape(-1, row["dims"]))
                if row["dims"] != row["query_dims"]:
                    continue
                ids = np.frombuffer(row["query_ids"], np.int64)
                for own, query in zip(ids.tolist(), np.frombuffer(row["queries"], np.int64).reshape(len(ids), -1)):
                    found, scores = lists.top(query, own, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), own)), pa.array(found), pa.array(scores)],
                        names=["query_id", "vec_id", "score"])

    asked = _blocks(queries, QUERY_ROWS).select(
        F.col("dims").alias("query_dims"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    # Every block of queries meets every block of vectors: few, large rows.
    found = (_blocks(vectors, BLOCK_ROWS).crossJoin(asked)
             .mapInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all embeddings of ``folder`` for every hundredth one."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), "embedding")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
