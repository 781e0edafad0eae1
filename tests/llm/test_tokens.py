"""Packing, piece encoding and token counts against the tokenizer libraries and brute force."""

import hashlib
import itertools
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from tidemark.llm import packing, sentence_pieces, token_counts

DOCS = "doc_id long, text string, ids string"
TEXTS = ["The cat, the CAT and the cats.", "", None, "  two  blanks ", "tab\tand\nline ends.\n", "déjà Ünïcode ▁ mark 中文",
         "a<|endoftext|>b", "!!, ... it's", "word " * 3000, "x" * 5000, "The cat, the CAT and the cats."]


@pytest.fixture(scope="module")
def tokenizers_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def docs(spark):
    # "ids" is a column of the input's own, with the name of one that operators make.
    return spark.createDataFrame([(n, t, "own") for n, t in enumerate(TEXTS)], DOCS)


def test_pieces_equal_the_tokenizer_and_fill_sequences(docs, tokenizers_dir):
    from tokenizers import Tokenizer
    file = tokenizers_dir / "word_bpe_49k.json"
    model = Tokenizer.from_file(str(file))
    rows = packing.pack(packing.token_pieces(docs, file.read_text(encoding="utf-8"))).collect()
    expected = {}
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start:start + 2048]
            expected[doc_id, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 2048


def fewest(lengths, capacity):
    """The least number of sequences, by trying all placements."""
    best = len(lengths)

    def place(rest, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for n, room in enumerate(rooms):
            if room >= rest[0] and room not in rooms[:n]:
                place(rest[1:], [*rooms[:n], room - rest[0], *rooms[n + 1:]])
        place(rest[1:], [*rooms, capacity - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_reduction_and_best_fit_stay_near_the_optimum():
    draw = random.Random(3)
    over = 0
    for _ in range(300):
        lengths = [draw.randint(1, 20) for _ in range(draw.randint(1, 9))]
        counts = {n: lengths.count(n) for n in lengths}
        runs, sequences = packing.plan_sequences(counts, 20)
        filled = {}
        for length, (first, each, sequence, offset) in ((r[0], r[1:]) for r in runs.tolist()):
            later = [r[1] for r in runs.tolist() if r[0] == length and r[1] > first]
            for k in range((min(later) if later else counts[length]) - first):
                filled.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
        assert sum(len(x) for x in filled.values()) == len(lengths) and len(filled) == sequences
        for placed in filled.values():
            ends = list(itertools.accumulate(n for _, n in sorted(placed)))
            assert [at for at, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 20
        over += sequences - fewest(lengths, 20)
    assert over <= 3


def test_dominance_fixes_only_sets_of_an_optimal_packing():
    draw = random.Random(5)
    for _ in range(300):
        lengths = sorted(draw.randint(2, 20) for _ in range(draw.randint(1, 8)))
        counts = {n: lengths.count(n) for n in lengths}
        chosen = packing.dominating_set(counts, sorted(counts), draw.choice(lengths), 20)
        if chosen:
            rest = list(lengths)
            for n in chosen:
                rest.remove(n)
            assert 1 + fewest(rest, 20) == fewest(lengths, 20), (lengths, chosen)


def test_encoding_and_decoding_equal_the_library(docs, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor
    model = (tokenizers_dir / "piece_bpe_32k.model").read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    rows = {r.doc_id: r for r in sentence_pieces.encode_decode(docs, model).collect()}
    assert len(rows) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS):
        ids = processor.encode(text or "", add_eos=True)
        assert rows[doc_id].ids == ids and rows[doc_id].decoded == processor.decode(ids)


def test_encoded_documents_digests(spark, data_root):
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_file=os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    for row in sentence_pieces.encoded_documents(spark, f"{data_root}/sf0.001").collect():
        ids = processor.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(processor.decode(ids).encode()).hexdigest()


def test_word_table_forgets_without_changing_ids():
    from tidemark.llm.shared import TokenTable
    table = TokenTable(lambda words: [[ord(c) for c in word] for word in words])
    table.limit = 5
    for texts in (["ab", "c"], ["ab", "d", "e", "f", "g"], ["ab", "c", "xyz"], ["", "ab"]):
        ids, bounds = table.ids_of([texts, []])
        assert ids.tolist() == [ord(c) for word in texts for c in word]
        assert bounds.tolist() == [0, len("".join(texts)), len("".join(texts))]


def split_counts(word, pieces, unknown):
    """Token counts of a word's best splits, by trying all of them."""
    found = {}

    def go(at, score, tokens):
        if at == len(word):
            found.setdefault(round(score, 9), set()).add(tokens)
            return
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in pieces:
                go(end, score + pieces[word[at:end]], tokens + 1)
        size = len(word[at].encode())
        go(at + 1, score + size * unknown, tokens + size)

    go(0, 0.0, 0)
    return found[max(found)]


def test_trie_counts_equal_trying_all_splits():
    draw = random.Random(7)
    pieces = {"".join(draw.choices("abé", k=draw.randint(1, 4))): -draw.random() * 9 for _ in range(25)}
    words = list({"".join(draw.choices("abéz", k=draw.randint(0, 8))) for _ in range(300)})
    for word, count in zip(words, token_counts.PieceTrie(tuple(pieces.items()), -20.0).counts(words)):
        assert count in split_counts(word, pieces, -20.0), word


def test_best_pieces_spell_their_words():
    draw = random.Random(8)
    pieces = {"".join(draw.choices("abé", k=draw.randint(1, 4))): -draw.random() * 9 for _ in range(25)}
    words = list({"".join(draw.choices("abé", k=draw.randint(0, 8))) for _ in range(300)})
    trie = token_counts.PieceTrie((*pieces.items(), *((c, -9.0) for c in "abé" if c not in pieces)), -50.0)
    counts = trie.counts(words)
    for place, found in trie.pieces(words):
        assert "".join(reversed(found)) == words[place] and len(found) == counts[place]
    assert dict(token_counts.PieceTrie((("a", -1.0),)).pieces(["za", "z"])) == {0: ["a"], 1: []}


def test_estimated_probabilities_follow_the_texts(spark):
    texts = ["ab ab ab", "ab", None, "", "ab c", "ab" + " ab" * 4000]
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    assert {r.word: r.uses for r in token_counts.word_uses(docs).collect()} == {"ab": 4006, "c": 1}
    mark = token_counts.MARK
    start = ((mark, -1.0), ("a", -1.0), ("b", -1.0), ("c", -1.0), (f"{mark}ab", -2.5), ("xyz", -1.0))
    found = dict(token_counts.estimated_scores(token_counts.word_uses(docs), start))
    total = 4006 + 2 + len(start)  # the whole word, and a mark with "c"
    expected = {mark: 2, "a": 1, "b": 1, "c": 2, f"{mark}ab": 4007, "xyz": 1}
    assert found == {piece: pytest.approx(np.log(uses / total)) for piece, uses in expected.items()}


def test_first_probabilities_follow_the_merges(docs, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor
    model = (tokenizers_dir / "piece_bpe_32k.model").read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    used = [piece for text in TEXTS if text for piece in processor.encode(text, out_type=str)]
    pieces = ["▁the", "▁word", "▁cat", "zzzz"]
    found = dict(token_counts.merged_scores(token_counts.word_uses(docs), model, pieces))
    total = sum(used.count(piece) + 1 for piece in pieces)
    assert found == {piece: pytest.approx(np.log((used.count(piece) + 1) / total)) for piece in pieces}


def test_text_counts_equal_trying_all_splits(docs, tokenizers_dir):
    model = (tokenizers_dir / "piece_bpe_32k.model").read_bytes()
    scores = token_counts.piece_scores(docs, model)
    unknown = min(score for _, score in scores) - token_counts.UNKNOWN_PENALTY
    rows = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model).collect()}
    for doc_id in (0, 1, 2, 4, 7, 10):
        words = [token_counts.MARK + w.replace(" ", token_counts.MARK) for w in token_counts.marked_words(TEXTS[doc_id] or "")]
        least, most = (sum(pick(split_counts(w, dict(scores), unknown)) for w in words) for pick in (min, max))
        assert least <= rows[doc_id] <= most


def test_plan_and_columns_of_packing_do_not_depend_on_the_number_of_pieces(spark):
    def plan(pieces):
        return packing.plan_sequences({1100: pieces, **{n: pieces // 30 for n in range(400, 471)}})

    (few, some), (many, more) = plan(10_000), plan(100_000)
    assert len(many) < 1.2 * len(few) < 5000 and more == pytest.approx(10 * some, rel=0.01)
    rows = spark.createDataFrame([(1, 2000, 7, "a"), (2, 48, 8, "b")], "number long, length long, offset long, `odd name` string")
    assert sorted(tuple(r) for r in packing.pack(rows).collect()) == [(1, 2000, "a", 0, 0), (2, 48, "b", 0, 2000)]


def test_empty_tables(spark, tokenizers_dir):
    none = spark.createDataFrame([], DOCS)
    model = (tokenizers_dir / "piece_bpe_32k.model").read_bytes()
    assert packing.pack(packing.token_pieces(none, (tokenizers_dir / "word_bpe_49k.json").read_text("utf-8"))).count() == 0
    assert sentence_pieces.encode_decode(none, model).count() == 0
    assert token_counts.count_tokens(none, model).count() == 0
