"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest.  The
pieces are then packed by length alone: the instance is a table of how many
pieces have each length, at most ``capacity`` numbers whatever the corpus
size.  On that table

1. dominance reduction fixes piece sets that are at least as good as any
   other set holding their longest piece, so some optimal packing has them;
2. best-fit decreasing packs the lengths that are left.

Both work on all equal pieces at once and give runs of like sequences.  Each
piece then finds its sequence and offset from its number among the pieces of
its length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shared import TokenTable, kept_table, numbered, text_groups
from tidemark.sources.tables import read_table
from tidemark.storage import quote_ident

CAPACITY = 2048
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


@kept_table
def _token_table(tokenizer: str) -> TokenTable:
    """The distinct words that this Python process has tokenized, kept from one task to the next."""
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_str(tokenizer)
    return TokenTable(lambda words: [e.ids for e in model.encode_batch_fast(words, add_special_tokens=False)])


def spaced_words(text: str) -> list[str]:
    """Cut a text at blanks and line ends, for a tokenizer that ignores case and white space.

    Commas and full stops after a word are cut off as well, and letters
    lowered, where the tokenizer would do just that; so more words are alike.
    """
    text = text.replace("\n", " ")
    try:
        text.encode("latin-1")  # elsewhere, lower case can add marks that join with punctuation
    except UnicodeEncodeError:
        return text.split(" ")
    text = text.lower()
    if not re.search(r"(?:[^\w ]|_)[.,] ", text):
        text = text.replace(", ", " , ").replace(". ", " . ")
    return text.split(" ")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``capacity`` ids into pieces.

    ``tokenizer`` is the JSON text of a tokenizer that lowers its input,
    drops white space and keeps runs of letters apart from punctuation; each
    distinct word is then tokenized once and its ids are used again.  Null
    and empty texts give one piece with the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_table(tokenizer)
        for rows, texts in text_groups(batches):
            ids, bounds = table.ids_of([spaced_words(text) for text in texts])
            out = []
            for doc_id, start, end in zip(rows.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                own = np.append(ids[start:end], end_id).astype("<u4")
                out += [(doc_id, k, at, len(part := own[at:at + capacity]), zlib.crc32(part.tobytes()))
                        for k, at in enumerate(range(0, len(own), capacity))]
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[2:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES_SCHEMA)


class _Plan:
    """Runs of like sequences, as they are filled.

    A run says where pieces of one length go: from the ``first``-th piece of
    that length on, ``each`` pieces per sequence, from sequence ``sequence``
    and place ``offset`` on.
    """

    def __init__(self) -> None:
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.placed: dict[int, int] = defaultdict(int)
        self.sequences = 0

    def put(self, length: int, each: int, sequences: int, first_sequence: int, offset: int) -> None:
        self.runs.append((length, self.placed[length], each, first_sequence, offset))
        self.placed[length] += each * sequences

    def close(self, lengths: list[int], sequences: int) -> None:
        """Fill new sequences with one piece of each of ``lengths``, for good."""
        offset = 0
        for length in lengths:
            self.put(length, 1, sequences, self.sequences, offset)
            offset += length
        self.sequences += sequences


def _largest(lengths: list[int], at_most: int) -> int | None:
    at = bisect_left(lengths, at_most + 1)
    return lengths[at - 1] if at else None


def dominating_set(counts: dict[int, int], lengths: list[int], length: int, capacity: int) -> list[int] | None:
    """The set of lengths to fix with a piece of ``length``, or None where none provably dominates.

    ``lengths`` are the sorted lengths of all pieces not yet placed.  A set
    dominates another if the other's pieces can be swapped against its own
    without any sequence overflowing.
    """
    room = capacity - length
    others = lengths if counts[length] > 1 else [n for n in lengths if n != length]
    best = _largest(others, room)
    if best is None:
        return [length]
    least = [n for n in others[:3] for _ in range(min(3, counts[n] - (n == length)))][:3]
    if best == room or len(least) < 2 or least[0] + least[1] > room:
        return [length, best]  # an exact fit, or only one more piece fits
    if len(least) == 3 and sum(least) <= room:
        return None
    # At most two more pieces fit: the best single piece or the best pair may dominate.
    pairs = []
    for larger in others[:bisect_left(others, room)]:
        smaller = _largest(others, min(room - larger, larger))
        if smaller == larger and counts[larger] - (larger == length) < 2:
            smaller = _largest(others, larger - 1)
        if smaller is not None:
            pairs.append((larger + smaller, larger, smaller))
    total, larger, smaller = max(pairs)
    if best >= total:
        return [length, best]
    if larger == best and smaller == max(p[2] for p in pairs):
        return [length, larger, smaller]
    return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[np.ndarray, int]:
    """Pack ``counts[length]`` pieces of each length; returns the runs, sorted, and the number of sequences.

    Work and result depend on the number of distinct lengths, not on the
    number of pieces.
    """
    counts = {n: c for n, c in counts.items() if c}
    plan, lengths, fixed = _Plan(), sorted(counts), True
    while fixed:
        fixed = False
        for length in sorted(counts, reverse=True):
            while length in counts and (chosen := dominating_set(counts, lengths, length, capacity)):
                fixed = True
                times = min(counts[n] // chosen.count(n) for n in chosen)
                if len(chosen) == 3:  # the choice is the same as long as four pieces of each length are there
                    times = max(1, min((counts[n] - 4) // chosen.count(n) + 1 for n in chosen))
                plan.close(chosen, times)
                for n in set(chosen):
                    counts[n] -= times * chosen.count(n)
                    if not counts[n]:
                        del counts[n]
                        lengths.pop(bisect_left(lengths, n))

    # Best-fit decreasing on what is left: open sequences by the room they have.
    rooms: list[int] = []
    opened: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, sequences)

    def leave(room: int, first: int, sequences: int) -> None:
        if sequences and room:
            if not opened[room]:
                insort(rooms, room)
            opened[room].append((first, sequences))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, sequences = opened[room].pop()
                if not opened[room]:
                    rooms.pop(at)
            else:
                room, first, sequences = capacity, plan.sequences, -(-left // (capacity // length))
                plan.sequences += sequences
            each = room // length  # a sequence that takes one stays the best fit while there is room
            full = min(sequences, left // each)
            if full:
                plan.put(length, each, full, first, capacity - room)
                leave(room - each * length, first, full)
                left -= each * full
            if full < sequences:
                some = min(left, each)
                if some:
                    plan.put(length, some, 1, first + full, capacity - room)
                    leave(room - some * length, first + full, 1)
                    left -= some
                leave(room, first + full + bool(some), sequences - full - bool(some))
    return np.array(sorted(plan.runs), np.int64).reshape(-1, 5), plan.sequences


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` (with a ``length`` from 1 to ``capacity``) its ``sequence_id`` and ``offset``.

    An empty table gives an empty result.  All other columns are kept; earlier
    ones of these two names are replaced.
    """
    kept = F.struct(*[quote_ident(c) for c in pieces.columns if c not in ("sequence_id", "offset")])
    rows = numbered(pieces.select("length", kept.alias("piece")), "length", "packing_pieces")
    counts = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs, _ = plan_sequences(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.int64(1) << 48
        keys = runs[:, 0] * span + runs[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            run = runs[np.searchsorted(keys, length * span + number, side="right") - 1]
            ahead = number - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece"), pa.array(run[:, 3] + ahead // run[:, 2]),
                 pa.array(run[:, 4] + ahead % run[:, 2] * length)], names=["piece", "sequence_id", "offset"])

    placed = T.StructType([rows.schema["piece"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return rows.select("piece", "length", "number").mapInArrow(place, placed).select("piece.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every document of ``folder`` into sequences of at most 2048 tokens, one row per piece."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizers).read_text(encoding="utf-8")
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer)
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
