"""Scoring text quality without labels: a weak-label model and a hashed linear scorer.

Simple labellers each judge a text as good, bad or not at all.  From how they
agree over the whole corpus, expectation-maximisation estimates the accuracy
of each and the share of good texts, which gives every pattern of votes a
posterior.  These posteriors are the labels on which a linear scorer over
hashed byte sequences and a few shape features is trained; it then scores
every text, also those on which no labeller had a say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import staged, text_groups
from tidemark.sources.tables import read_table

BUCKETS = 1 << 16
SEQUENCE = 4
MAX_TRAINING_DOCS = 6000


def labellers() -> dict[str, Column]:
    """The votes: 1 good, -1 bad, 0 none.  Shares are of the text's characters or lines."""
    text = F.coalesce("text", F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))

    def share(kept: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kept}]", "")) / length

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) > 0)
    fresh = F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1))
    letters, capitals, signs = share(r"\p{L}"), share(r"\p{Lu}"), share(r"#$%&*|~^<>{}\[\]\\!")
    stops = F.length(F.regexp_replace(text, "[^.?!]", ""))
    blanks = F.length(F.regexp_replace(text, "[^ ]", ""))
    return {
        "letters": vote(letters < 0.65, letters > 0.75),
        "signs": vote(signs > 0.02, signs < 0.002),
        "capitals": vote(capitals > 0.3, capitals < 0.1),
        "lines": vote(fresh < 0.7, (F.size(lines) > 3) & (fresh > 0.95)),
        "words": vote((length / (blanks + 1) > 14) | (length / (blanks + 1) < 3), F.lit(False)),
        "sentences": vote((length > 300) & (stops < length / 1500), (stops > length / 200) & (stops < length / 15)),
        "size": vote(length < 40, length > 200),
    }


def fit_labellers(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The posterior probability of a good text for each pattern of votes.

    ``votes`` (patterns, labellers) holds -1, 0 and 1, ``counts`` how many
    texts have a pattern.  Labellers are taken as independent given the
    truth; each has its own rates of votes for good and for bad texts.
    """
    good = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    kinds = np.stack([votes == v for v in (-1, 0, 1)])  # (3, patterns, labellers)
    for _ in range(rounds):
        weights = np.stack([counts * (1 - good), counts * good])
        rates = np.einsum("ip,kpl->ikl", weights, kinds) + 1
        rates /= rates.sum(axis=1, keepdims=True)
        prior = weights.sum(axis=1) / counts.sum()
        logs = np.log(np.maximum(prior, 1e-9))[:, None] + np.einsum("ikl,kpl->ip", np.log(rates), kinds)
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def hashed_inputs(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the buckets of its byte sequences, each once, and the root of their share."""
    for text in texts:
        data = np.frombuffer(f"\n{text.strip()}\n".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
        if len(data) < SEQUENCE:
            data = np.zeros(SEQUENCE, np.uint32)
        size = len(data) - SEQUENCE + 1
        mixed = np.zeros(size, np.uint32)
        for k in range(SEQUENCE):
            mixed = (mixed ^ data[k:k + size]) * np.uint32(0x01000193)
        buckets, counts = np.unique((mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1), return_counts=True)
        yield buckets, np.sqrt(counts / size)


def train_scorer(inputs: list[tuple[np.ndarray, np.ndarray]], posteriors: list[float],
                 passes: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer of ``hashed_inputs``, fitted to soft labels."""
    if not inputs:
        return np.zeros(BUCKETS, np.float32), 0.0
    owners = np.repeat(np.arange(len(inputs)), [len(buckets) for buckets, _ in inputs])
    rows, shares = (np.concatenate(column) for column in zip(*inputs))
    target = np.asarray(posteriors)
    weight = np.where(target >= 0.5, 0.5 / max(1, (target >= 0.5).sum()), 0.5 / max(1, (target < 0.5).sum()))
    weights, squares, bias = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8), 0.0
    for _ in range(passes):
        score = np.bincount(owners, shares * weights[rows], minlength=len(inputs)) + bias
        error = (1 / (1 + np.exp(-score)) - target) * weight
        slope = np.bincount(rows, shares * error[owners], minlength=BUCKETS) + 1e-6 * weights
        squares += slope * slope
        weights -= 0.5 * slope / np.sqrt(squares)
        bias -= error.sum()
    return weights.astype(np.float32), float(bias)


def score_quality(docs: DataFrame, limit: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Score whole texts: doc_id, posterior (of the labellers), score, keep.

    Scores run from 0 (bad) to 1 (good).  A text is kept if its score is at
    least a half.  Null texts count as empty.  The labellers are judged by all
    texts; the scorer learns from at most ``limit`` of them, of which only the
    hashed inputs leave the executors.  Every row gets its result, also where
    ids are missing or repeated.
    """
    votes = labellers()
    # Texts are written with their votes, so that these are cast once and need no join by id.
    judged = staged(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                                F.concat_ws(",", *[v.cast("string") for v in votes.values()]).alias("votes"),
                                F.monotonically_increasing_id().alias("row")), "labeller_votes")
    # At most 3 votes to the power of the number of labellers.
    found = {r["votes"]: r["count"] for r in judged.groupBy("votes").count().collect()}
    patterns = np.array([list(map(int, p.split(","))) for p in found], np.int64).reshape(-1, len(votes))
    posterior = dict(zip(found, fit_labellers(patterns, np.array(list(found.values()), float)).tolist())) if found else {}

    drawn = judged.select("doc_id", "row").orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("row")).limit(limit)

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in text_groups(batches):
            buckets, shares = zip(*hashed_inputs(group))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("votes"), pa.array([b.astype("<u2").tobytes() for b in buckets]),
                 pa.array([s.astype("<f4").tobytes() for s in shares])], names=["row", "votes", "buckets", "shares"])

    sample = (judged.join(F.broadcast(drawn.select("row")), "row").select("row", "votes", "text")
              .mapInArrow(inputs, "row bigint, votes string, buckets binary, shares binary").collect())
    sample.sort(key=lambda r: r["row"])
    weights, bias = train_scorer([(np.frombuffer(r["buckets"], "<u2"), np.frombuffer(r["shares"], "<f4")) for r in sample],
                                 [posterior[r["votes"]] for r in sample])
    del sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group in text_groups(batches):
            scores = np.empty(len(group))
            for n, (buckets, shares) in enumerate(hashed_inputs(group)):
                scores[n] = shares @ weights[buckets]
            scores = 1 / (1 + np.exp(-np.clip(scores + bias, -50, 50)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("votes"), pa.array(scores)],
                                             names=["doc_id", "votes", "score"])

    scored = judged.select("doc_id", "text", "votes").mapInArrow(run, "doc_id bigint, votes string, score double")
    believed = docs.sparkSession.createDataFrame(list(posterior.items()), "votes string, posterior double")
    return (scored.join(F.broadcast(believed), "votes")
            .select("doc_id", "posterior", "score", (F.col("score") >= 0.5).alias("keep")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of ``folder``, learned from heuristic labellers alone."""
    return score_quality(read_table(spark, folder, "documents"))
