"""Counting tokens under a unigram vocabulary, one trie pass per set of distinct words.

A unigram tokenizer splits a word into the pieces with the highest summed
score.  The best score of a word's beginning depends on these characters
alone, so distinct words are put into a trie and every shared beginning is
scored once.  Terminal nodes give each word its token count, and a text's
count is the sum over its words.

A vocabulary of merges has no probabilities.  They are then estimated from the
corpus.  The first ones are the shares of the pieces in the merged words; then
every distinct word is split by the current ones, and the shares of the pieces
in these splits are the next ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.packing import tokenizer_file
from tidemark.llm.sentence_pieces import MARK, marked_words
from tidemark.llm.shared import WordTable, kept_table, staged, text_groups
from tidemark.sources.tables import read_table


Scores = tuple[tuple[str, float], ...]
#: Splits of all distinct words after the first shares.  More of them move a corpus's count by about 1 %.
ESTIMATION_PASSES = 1
#: What an unknown byte scores below the rarest piece.
UNKNOWN_PENALTY = 10.0


@lru_cache(maxsize=1)
def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_proto=model)


COUNTED_SCHEMA = "doc_id bigint, n_words bigint, n_tokens bigint, n_chars bigint"


class PieceTrie:
    """The vocabulary by character: each node is a dict of next characters, with a piece's score under ``None``."""

    def __init__(self, pieces: Scores, unknown: float | None = None):
        self.root: dict = {}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY if unknown is None else unknown
        for piece, score in pieces:
            node = self.root
            for character in piece:
                node = node.setdefault(character, {})
            node[None] = score

    def counts(self, words: list[str]) -> list[int]:
        """The token count of each of the distinct ``words``."""
        result = [0] * len(words)
        for place, path in self._walk(words):
            result[place] = path[-1][1]
        return result

    def pieces(self, words: list[str]) -> Iterator[tuple[int, list[str]]]:
        """For each of the distinct ``words`` its place and the pieces of its best split, without unknown characters."""
        for place, path in self._walk(words):
            word, end, found = words[place], len(path) - 1, []
            while end:
                start = path[end][3]
                if start is None:
                    end -= 1
                else:
                    found.append(word[start:end])
                    end = start
            yield place, found

    def _walk(self, words: list[str]) -> Iterator[tuple[int, list[tuple]]]:
        """Score the distinct ``words``: each one's place with the ``path`` of nodes that spell it.

        Words are visited in order, which walks their trie from node to node:
        ``path`` holds the nodes from the root to the current one, each with
        its best score, the token count behind it, the pieces that are still
        open there, and where the last piece of its best split starts (None
        for an unknown character).  A word starts from the node it shares with
        the one before.  An unknown character counts one token per byte; of
        equally good splits the one with fewer tokens counts.
        """
        path = [(0.0, 0, [(self.root, 0.0, 0, 0)], None)]
        last = ""
        for place in sorted(range(len(words)), key=words.__getitem__):
            word = words[place]
            same = 0
            for x, y in zip(word, last):
                if x != y:
                    break
                same += 1
            del path[same + 1:]
            for character in word[same:]:
                score, count, opened, _ = path[-1]
                size = len(character.encode("utf-8", "surrogatepass"))
                best, fewest, going, first = score + size * self.unknown, count + size, [], None
                for node, before, tokens, start in opened:
                    node = node.get(character)
                    if node is None:
                        continue
                    going.append((node, before, tokens, start))
                    own = node.get(None)
                    if own is not None:
                        total = before + own
                        if total > best or total == best and tokens + 1 < fewest:
                            best, fewest, first = total, tokens + 1, start
                going.append((self.root, best, fewest, len(path)))
                path.append((best, fewest, going, first))
            last = word
            yield place, path


class _CountedWords(WordTable):
    """The token count of each distinct marked word."""

    def __init__(self, trie: PieceTrie):
        super().__init__()
        self.trie = trie
        self.tokens = np.empty(0, np.int64)

    def learn(self, new: list[str]) -> None:
        counts = self.trie.counts([MARK + word.replace(" ", MARK) for word in new])
        self.tokens = np.concatenate([self.tokens, np.array(counts, np.int64)])

    def keep(self, numbers: np.ndarray) -> None:
        self.tokens = self.tokens[numbers]


@kept_table
def _counted_words(scores: Scores) -> _CountedWords:
    return _CountedWords(PieceTrie(scores))


@lru_cache(maxsize=1)
def _trie(scores: Scores) -> PieceTrie:
    return PieceTrie(scores)


def word_uses(docs: DataFrame) -> DataFrame:
    """How often each distinct marked word occurs in all texts: word, uses."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for _, texts in text_groups(batches):
            for text in texts:
                found.update(marked_words(text))
            if len(found) > WordTable.limit:
                yield _uses_batch(found, "word")
                found.clear()
        yield _uses_batch(found, "word")

    return docs.select("text").mapInArrow(count, "word string, uses bigint").groupBy("word").agg(F.sum("uses").alias("uses"))


def _shares(pieces: Iterable[str], uses: DataFrame) -> Scores:
    """Log shares of ``pieces`` in ``uses`` (piece, uses), each with one use more than found, so none is impossible."""
    used = dict(uses.groupBy("piece").agg(F.sum("uses")).collect())  # at most one row per piece
    found = [(piece, used.get(piece, 0) + 1) for piece in pieces]
    total = math.log(sum(n for _, n in found))
    return tuple((piece, math.log(n) - total) for piece, n in found)


def _uses_batch(found: Counter[str], name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                      names=[name, "uses"])


def merged_scores(words: DataFrame, model: bytes, pieces: Iterable[str]) -> Scores:
    """Log shares of the pieces in ``words`` (word, uses) as the merges of ``model`` split them."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model)
        totals = np.zeros(processor.get_piece_size(), np.int64)
        for batch in batches:
            ids = processor.encode(batch.column("word").to_pylist(), num_threads=1)
            uses = np.repeat(batch.column("uses").to_numpy(), [len(own) for own in ids])
            np.add.at(totals, np.fromiter(chain.from_iterable(ids), np.int64, len(uses)), uses)
        yield _uses_batch(Counter({processor.id_to_piece(i): int(totals[i]) for i in np.flatnonzero(totals).tolist()}), "piece")

    return _shares(pieces, words.mapInArrow(split, "piece string, uses bigint"))


def estimated_scores(words: DataFrame, scores: Scores, passes: int = ESTIMATION_PASSES) -> Scores:
    """Log shares of the pieces in the best splits of ``words`` (word, uses), starting from ``scores``.

    Every pass splits all distinct words and brings one count per piece to the driver.
    """
    for _ in range(passes):
        def split(batches: Iterator[pa.RecordBatch], current: Scores = scores) -> Iterator[pa.RecordBatch]:
            trie, found = _trie(current), Counter()
            for batch in batches:
                uses = batch.column("uses").to_pylist()
                marked = [MARK + word.replace(" ", MARK) for word in batch.column("word").to_pylist()]
                for place, pieces in trie.pieces(marked):
                    for piece in pieces:
                        found[piece] += uses[place]
            yield _uses_batch(found, "piece")

        scores = _shares([piece for piece, _ in scores], words.mapInArrow(split, "piece string, uses bigint"))
    return scores


def piece_scores(docs: DataFrame, model: bytes, passes: int = ESTIMATION_PASSES) -> Scores:
    """The pieces of a SentencePiece model with their log probabilities: its own, or estimates from ``docs``."""
    processor = _processor(model)
    pieces = {processor.id_to_piece(i): processor.get_score(i) for i in range(processor.get_piece_size())
              if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}
    if any(score != int(score) for score in pieces.values()):  # the scores of merges are ranks
        return tuple(pieces.items())
    # In order, words share longer beginnings with the ones before.
    words = staged(word_uses(docs).sortWithinPartitions("word"), "word_uses")
    return estimated_scores(words, merged_scores(words, model, pieces), passes)


def count_tokens(docs: DataFrame, model: bytes, passes: int = ESTIMATION_PASSES) -> DataFrame:
    """Token counts of whole texts: doc_id, n_words, n_tokens, n_chars.

    ``model`` is the content of a SentencePiece model file.  Where it has no
    probabilities, they are estimated from ``docs`` in ``passes`` passes.
    Words are split off before each run of blanks.  Null and empty texts count
    nothing.
    """
    scores = piece_scores(docs, model, passes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _counted_words(scores)
        for rows, texts in text_groups(batches):
            words = [marked_words(text) for text in texts]
            codes = table.codes(words)  # learns new words
            tokens = np.concatenate([[0], np.cumsum(table.tokens[codes])])
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), pa.array(tokens[ends] - tokens[ends - sizes]),
                 pa.array(np.fromiter(map(len, texts), np.int64, len(texts)))],
                names=["doc_id", "n_words", "n_tokens", "n_chars"])

    return docs.select("doc_id", "text").mapInArrow(run, COUNTED_SCHEMA)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The number of unigram tokens of every document of ``folder``."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers).read_bytes()
    return count_tokens(read_table(spark, folder, "documents"), model)
