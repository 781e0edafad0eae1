"""The corpus pipeline: from stored documents to packed training sequences.

Each stage takes what the one before kept, and its result is written and read
again before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, ngram_join, packing, secret_scan, toxicity
from tidemark.llm.shared import staged
from tidemark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a network trained on the labels of ``folder`` finds toxic."""
    return toxicity.without_toxic(docs, toxicity.fitted(docs, read_table(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dedup.deduplicated(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose word 5-grams are at least 0.8 similar."""
    return ngram_join.one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts by a mark; no document goes."""
    return secret_scan.redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of at most 2048 tokens."""
    tokenizer = packing.tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns where each piece of each document went."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
