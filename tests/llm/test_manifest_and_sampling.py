"""The Merkle manifest, byte-level BPE and importance resampling against brute-force versions and the library."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tidemark.llm import byte_pairs, importance_sampling, merkle_manifest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(leaves):
    """The root over a list of digests, and the siblings of each on its way up."""
    steps, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, place in zip(steps, at):
            first = place // 16 * 16
            path.append(("".join(level[first:place]), "".join(level[place + 1:first + 16])))
        at = [place // 16 for place in at]
        level = [digest(*level[n:n + 16]) for n in range(0, len(level), 16)]
    return level[0], steps


def expected_manifest(rows):
    """(source, id, digest) -> (subroot, root, steps)."""
    sources = {}
    for row in rows:
        sources.setdefault(row[0], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        members = sorted(sources[name], key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees.append((members, *climb([r[2] for r in members])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    return [(*row, subroot, root, path + top) for (members, subroot, steps), top in zip(trees, tops)
            for row, path in zip(members, steps)]


def plain(rows):
    return sorted(((*r[:5], [tuple(step) for step in r[5]]) for r in rows), key=repr)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300, "b": 17, None: 16, "é": 1, "B": 2, "": 5},
                                   {f"s{n}": n % 3 + 1 for n in range(40)}])
def test_manifest_equals_climbing_each_tree(spark, sizes):
    rows = [(source, n, digest(f"{source} {n}")) for source, size in sizes.items() for n in range(size)]
    rows += rows[:3] + [(None, None, digest("no id"))] * 2  # repeated rows and ids that are null
    leaves = spark.createDataFrame([(*r, "own") for r in rows], "source string, id long, leaf string, steps string")
    built = merkle_manifest.manifest(leaves.drop("steps").repartition(5), "source", "id", "leaf")
    assert plain(built.collect()) == plain(expected_manifest(rows))
    assert built.filter(merkle_manifest.folded("leaf") != built.root).count() == 0


def test_manifest_keeps_columns_with_names_of_its_own(spark):
    leaves = spark.createDataFrame([("a", 1, "x", 5, "t"), ("a", 2, "y", 6, "u")],
                                   "source string, id long, leaf string, size long, tree string")
    rows = merkle_manifest.manifest(leaves, "source", "id", "leaf").collect()
    assert {(r.id, r.size, r.tree) for r in rows} == {(1, 5, "t"), (2, 6, "u")}


def test_altered_documents_miss_the_root(spark, data_root):
    folder = f"{data_root}/odd"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    def leaf(doc, text):
        return digest(*map(field, (doc.doc_id, doc.source, doc.lang, doc.n_chars, text)))

    rows = merkle_manifest.verified_documents(spark, folder).collect()
    want = {r[1]: r for r in expected_manifest([(d.source, d.doc_id, leaf(d, d.text)) for d in docs.values()])}
    assert len(rows) == len(docs)
    for row in rows:
        doc, (_, _, own, subroot, root, steps) = docs[row.doc_id], want[row.doc_id]
        assert (row.leaf, row.subroot, row.root) == (own, subroot, root)
        assert row.proof_sha256 == digest(*(left + right for left, right in steps))
        altered = zlib.crc32(str(row.doc_id).encode()) % 5 == 0 and doc.text and doc.text.translate(LOWER) != doc.text
        assert row.verified == (row.folded_root == root) == (not altered)


@pytest.mark.parametrize("file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_byte_pairs_equal_the_library(spark, file):
    import tiktoken
    content = (Path(os.environ["TOKENIZER_DIR"]) / file).read_bytes()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    encoder = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(2)
    texts = [None, "", "It's  two\n\n lines ", "<|endoftext|>", "x" * 5000, " " * 70_001, "ab" * 3001, "中文字" * 900,
             "\U00010940꟎ newer letters", "".join(draw.choices("thequickbrownfox", k=9000))]
    texts += ["".join(chr(draw.choice([draw.randint(0, 0x17F), draw.randint(0xE000, 0x10FFFF), 32, 97, 10]))
                      for _ in range(draw.randint(1, 60))) for _ in range(400)]
    texts += ["".join(draw.choices("abctheroin 'st", k=draw.randint(1, 90))) for _ in range(400)]
    docs = spark.createDataFrame([(n, t, "own") for n, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_pairs.encode_decode(docs.repartition(3), content).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == encoder.encode_ordinary(text), text[:60]
        assert bytes(row.decoded) == text.encode()


def test_rank_files_without_single_bytes_are_refused():
    with pytest.raises(ValueError):
        byte_pairs.read_ranks(base64.b64encode(b"a") + b" 0\n")


def expected_draw(docs, target, pairs):
    """Every document's features, weight, score and rank, one feature at a time."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        both = words + [f"{a} {b}" for a, b in zip(words, words[1:]) if pairs]
        return len(words), [zlib.crc32(f.encode()) % 10_000 for f in both]

    held = [(doc_id, *features(text)) for doc_id, text in docs]
    s = Counter(bucket for _, _, buckets in held for bucket in buckets)
    t = Counter(bucket for text in target for bucket in features(text)[1])
    gains = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
             for b in s}
    rows = []
    for doc_id, words, buckets in held:
        h = int(digest("2024:", "" if doc_id is None else str(doc_id))[:8], 16)
        weight = sum(gains[b] for b in buckets)
        rows.append((doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2**32))), words))
    drawn = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {id(r): n for n, r in enumerate(drawn[:len(drawn) * 10 // 100], 1)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=repr)


@pytest.mark.parametrize("pairs,frequent", [(False, 50_000), (True, 50_000), (True, 3)])
def test_draw_equals_hashing_one_feature_at_a_time(spark, monkeypatch, pairs, frequent):
    original = importance_sampling.frequent_features
    monkeypatch.setattr(importance_sampling, "frequent_features", lambda texts, both: original(texts, both, frequent))
    draw = random.Random(4)
    words = ["The", "cat", "ÉTÉ", "été", "a1", "x" * 90, "don't", "中文", "-", "far", "off", "tail"]
    docs = [(n, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for n in range(200)]
    docs += [(None, "the cat " * 30), (500, None), (501, ""), (502, "far off " * 9000)]
    target = ["far off tail " * 5, None, "cat"]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, weight long").repartition(4)
    rows = importance_sampling.draw_like(frame, spark.createDataFrame([(t,) for t in target], "text string"), pairs=pairs)
    assert sorted(map(tuple, rows.collect()), key=repr) == expected_draw(docs, target, pairs)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, leaf string")
    content = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()
    assert merkle_manifest.manifest(none.drop("text"), "source", "doc_id", "leaf").count() == 0
    assert byte_pairs.encode_decode(none, content).count() == 0
    assert importance_sampling.draw_like(none, none).count() == 0
