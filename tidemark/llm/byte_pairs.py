"""Byte-level BPE over rank files: encoding texts to token ids and decoding them.

A split pattern cuts a text into words, and each Python process merges every
distinct word once.  Words of like length form the rows of a padded matrix of
ids.  In each round every row merges its leftmost pair of least rank, found
in a hashed table of pairs, and the rows close up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.packing import tokenizer_file
from tidemark.llm.shared import TokenTable, kept_table, text_groups
from tidemark.sources.tables import read_table

#: The split pattern of the common English rank file of 50 thousand tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED_SCHEMA = "doc_id bigint, ids array<int>, decoded binary"
#: Fills up rows, and marks pairs that don't merge.
NONE = np.int32(2**31 - 1)
CELLS = 2_000_000


def read_ranks(content: bytes) -> list[bytes]:
    """The tokens of a rank file by id: each line has a token in base 64 and its rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    tokens = [ranks.get(n, b"") for n in range(max(ranks) + 1)]
    if not {bytes([n]) for n in range(256)} <= set(tokens):
        raise ValueError("the rank file lacks tokens for single bytes")
    return tokens


class PairTable:
    """Merged ids of pairs of ids, in a hash table with open addresses."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([left << 32 | right for left, right in pairs] or [0], np.int64)
        merged = np.array(list(pairs.values()) or [NONE], np.int32)
        self.bits = int(len(keys)).bit_length() + 2
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NONE, np.int32)
        self.probes = 0
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            taken, first = np.unique(slots[free], return_index=True)
            self.keys[taken], self.merged[taken] = keys[free[first]], merged[free[first]]
            rest = np.ones(len(keys), bool)
            rest[free[first]] = False
            keys, merged, slots = keys[rest], merged[rest], slots[rest] + 1 & len(self.keys) - 1
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or ``NONE``."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.merged[slots], NONE)
        open_ = np.flatnonzero((held != keys) & (held != -1))
        for _ in range(1, self.probes):
            slots[open_] = slots[open_] + 1 & len(self.keys) - 1
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return found.reshape(left.shape)


class BytePairs:
    """Merges words into the ids of a vocabulary given as tokens by rank."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        ids = {token: n for n, token in enumerate(tokens) if token}
        self.single = np.array([ids[bytes([n])] for n in range(256)], np.int32)
        pairs, self.touching = {}, np.zeros((256, 256), bool)
        # A token is early if a token of lower rank can be made with it.
        self.early = np.zeros(len(tokens), bool)
        for token, n in ids.items():
            for at in range(1, len(token)):
                self.touching[token[at - 1], token[at]] = True
                left, right = ids.get(token[:at]), ids.get(token[at:])
                if left is not None and right is not None:
                    pairs[left, right] = n
                    for part in (left, right):
                        self.early[part] |= n < part
        self.pairs = PairTable(pairs)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, end to end, and how many each has.

        A word is first cut where no token has its two bytes side by side, as
        no merge ever joins these.  This keeps the rows of long words short.
        """
        data = np.frombuffer("".join(words).encode(), np.uint8)
        ends = np.cumsum(np.fromiter((len(word.encode()) for word in words), np.int64, len(words)))
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self.touching[data[:-1], data[1:]]
        cut[ends] = True
        starts = np.flatnonzero(cut[:-1])
        lengths = np.diff(np.append(starts, len(data)))
        ids = self.single[data]
        bucket = np.ceil(np.log2(lengths)).astype(int)
        for width in np.unique(bucket[lengths > 1]).tolist():
            rows = np.flatnonzero(bucket == width)
            for some in np.array_split(rows, (len(rows) << width) // CELLS + 1):
                self._merge(ids, starts[some], lengths[some])
        used = ids != NONE
        before = np.concatenate([[0], np.cumsum(used)])[np.concatenate([[0], ends])]
        return ids[used], np.diff(before)

    def _merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Merge parts of ``data`` in place, one per row of a matrix; what merging frees is filled up."""
        columns = np.arange(lengths.max())
        places = starts[:, None] + columns
        filled = columns < lengths[:, None]
        ids = np.full(filled.shape, NONE, np.int32)
        ids[filled] = data[places[filled]]
        data[places[filled]] = NONE
        while len(ids):
            merged = self.pairs.find(ids[:, :-1], ids[:, 1:])
            least = merged.min(axis=1, initial=NONE)
            going = least != NONE
            if not going.all():
                done = ids[~going]
                filled = done != NONE
                data[(starts[~going, None] + np.arange(ids.shape[1]))[filled]] = done[filled]
                starts, ids, merged, least = starts[going], ids[going], merged[going], least[going]
            if len(ids):
                ids = self._close_up(ids, merged, least)

    def _close_up(self, ids: np.ndarray, merged: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Put in each row's least merge at its leftmost place, and the same merge further right.

        The places further right would come next anyway, unless the new token
        is an early one.  Of overlapping places every other one merges.
        """
        places = merged == least[:, None]
        first = places.argmax(axis=1)
        columns = np.arange(merged.shape[1])
        places &= (columns == first[:, None]) | ~self.early[least][:, None]
        run_start = np.maximum.accumulate(np.where(places, -1, columns), axis=1)
        places &= (columns - run_start) % 2 == 1
        ids[:, :-1][places] = merged[places]
        stays = ids != NONE
        stays[:, 1:] &= ~places
        lengths = stays.sum(axis=1)
        closed = np.full((len(ids), lengths.max()), NONE, np.int32)
        closed[np.arange(closed.shape[1]) < lengths[:, None]] = ids[stays]
        return closed


def newer_characters() -> str:
    """Letters and numbers that the splitting library here knows and the usual encoder's doesn't know yet.

    The two follow different versions of Unicode.
    """
    import tiktoken
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    newer = ""
    for kind in (r"\p{L}", r"\p{N}"):
        encoder = tiktoken.Encoding("kind", pat_str=kind, special_tokens={},
                                    mergeable_ranks={bytes([n]): n for n in range(256)})
        known = set(bytes(encoder.encode_ordinary(every)).decode())
        newer += "".join(c for c in regex.findall(kind, every) if c not in known)
    return newer


class Splitter:
    """Cuts texts into words by a pattern; ``newer`` characters count as signs."""

    def __init__(self, pattern: str, newer: str):
        self.find = regex.compile(pattern).findall
        self.newer = frozenset(newer)
        self.signs = dict.fromkeys(map(ord, newer), "￿")

    def words(self, text: str) -> list[str]:
        if text.isascii() or self.newer.isdisjoint(text):
            return self.find(text)
        ends = [0, *accumulate(map(len, self.find(text.translate(self.signs))))]
        return [text[a:b] for a, b in zip(ends, ends[1:])]


class MergedWords(TokenTable):
    """The ids of each distinct word."""

    def learn(self, new: list[str]) -> None:
        ids, counts = self.encode(new)
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])


@kept_table
def _encoder(ranks: bytes, pattern: str, newer: str) -> tuple[Splitter, BytePairs, MergedWords]:
    """The vocabulary and the table of words that this Python process has merged."""
    pairs = BytePairs(read_ranks(ranks))
    return Splitter(pattern, newer), pairs, MergedWords(pairs.encode)


def encode_decode(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """Encode whole texts without special tokens and decode the ids again: doc_id, ids, decoded.

    ``ranks`` is the content of a rank file; ``pattern`` has to match every
    character of a text.  Ids equal those of the tiktoken library.  Null texts
    count as empty, which gives no ids and no bytes.
    """
    newer = newer_characters()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, pairs, table = _encoder(ranks, pattern, newer)
        for rows, texts in text_groups(batches):
            ids, bounds = table.ids_of([splitter.words(text) for text in texts])
            token = pairs.tokens.__getitem__
            decoded = [b"".join(map(token, ids[a:b].tolist())) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                 pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED_SCHEMA)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document of ``folder``: token counts and digests of ids and decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers).read_bytes()
    encoded = encode_decode(read_table(spark, folder, "documents"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
