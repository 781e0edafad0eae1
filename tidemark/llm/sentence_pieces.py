"""Encoding texts to SentencePiece ids and decoding them, one segmentation per distinct word.

In the vocabularies meant here a piece has the white-space marker at its
start only, so no piece crosses from one marked word into the next and a
text's ids are those of its marked words in order.  Every Python process keeps
a table of the distinct marked words it has met, segments each once, and joins
the ids back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.packing import tokenizer_file
from tidemark.llm.shared import TokenTable, kept_table, text_groups
from tidemark.sources.tables import read_table

MARK = "▁"
ENCODED_SCHEMA = "doc_id bigint, ids array<int>, decoded string"


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker.

    A text gets one marker in front, as the library gives it.  A run of
    blanks belongs to the word after it.
    """
    if not text:
        return []
    text = text.replace(MARK, " ")
    if text[0] == " " or "  " in text:
        return [word[1:] for word in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


def check_model(processor) -> None:
    """Fail for a model whose pieces can cross a marker, or that alters texts before segmenting them."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
        raise ValueError("the model has pieces that cross a white-space marker")
    if processor.decode(processor.encode(" a  b ")) != " a  b " or processor.normalize("Ａ ") != f"{MARK}Ａ{MARK}":
        raise ValueError("the model normalises texts, so words can't be segmented on their own")


@kept_table
def _segmenter(model: bytes):
    """The processor and the table of marked words that this Python process has segmented."""
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_proto=model)
    lone = [processor.piece_to_id(MARK)]  # a marker with no word after it
    return processor, TokenTable(lambda words: [
        ids if word else lone for word, ids in zip(words, processor.encode(words, num_threads=1))])


def encode_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode whole texts with an end id and decode the ids again: doc_id, ids, decoded.

    ``model`` is the content of a SentencePiece model file.  Ids and decoded
    texts equal those of the library on the whole text.  Null texts count as
    empty, which gives the end id alone and an empty decoded text.
    """
    check_model(_segmenter(model)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, table = _segmenter(model)
        end = np.int32(processor.eos_id())
        for rows, texts in text_groups(batches):
            ids, bounds = table.ids_of([marked_words(text) for text in texts])
            ids = np.insert(ids, bounds[1:], end)
            bounds = bounds + np.arange(len(bounds))
            lists = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                 pa.array(processor.decode(lists, num_threads=1), pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED_SCHEMA)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document of ``folder``: token counts and digests of ids and decoded text."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers).read_bytes()
    encoded = encode_decode(read_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
