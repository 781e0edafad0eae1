"""Deduplication, joins, search, sharding and the learned filters on small made-up rows."""

import hashlib
import random
import weakref
import zlib

import numpy as np
import pytest

from tidemark.llm import exact_dedup, ngram_join, packing, secret_scan, sharding, text_quality, toxicity, vector_search
from tidemark.llm.shared import tidy

DOCS = "doc_id long, text string, size long, secret string"  # the last two clash with names that operators use


def frame(spark, texts):
    return spark.createDataFrame([(n, t, 1, "own") for n, t in enumerate(texts)], DOCS).repartition(3)


def sentence(draw, words):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(words))


def test_a_worker_keeps_only_the_word_table_of_its_latest_work():
    tokenizer = packing.tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    hashed = weakref.ref(ngram_join._hashed_words())
    assert ngram_join._hashed_words() is hashed()  # kept from task to task
    tokens = weakref.ref(packing._token_table(tokenizer))
    assert hashed() is None and packing._token_table(tokenizer) is tokens()
    held = []
    run = tidy(lambda batches: (held.append(tokens()) or batch for batch in batches))
    assert list(run(iter([1, 2]))) == [1, 2] and held == [None, None]


def test_directory_deepens_with_the_corpus():
    assert exact_dedup.greatest_depth(0) == exact_dedup.greatest_depth(1 << 40) == exact_dedup.DEPTH
    for total in (1 << 43, 10 ** 14, 10 ** 15):
        assert total * 4 >> exact_dedup.greatest_depth(total) <= exact_dedup.LARGEST_BUCKET
    assert len(set(exact_dedup.directory(np.full(1 << 18, 3), 3).tolist())) == 1 << 18


def test_directory_splits_only_overfull_buckets():
    sizes = np.zeros(1 << exact_dedup.DEPTH, np.int64)
    sizes[:4], sizes[-1] = 30, 10
    buckets = exact_dedup.directory(sizes, 60)
    width = len(sizes) // len(buckets)
    held = np.bincount(buckets, sizes.reshape(-1, width).sum(axis=1))
    assert held.max() <= 60 and held.sum() == 130
    assert (np.diff(buckets) >= 0).all() and buckets[-1] == len(held) - 1
    assert exact_dedup.directory(np.zeros_like(sizes), 60).tolist() == [0]


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 50])
def test_equal_texts_form_groups(spark, bucket_bytes):
    texts = ["same", "Same", None, "", "same", "a much longer text " * 200, "same ", "same"]
    rows = exact_dedup.duplicate_groups(frame(spark, texts), bucket_bytes).collect()
    expected = {}
    for n, text in enumerate(texts):
        group = [m for m, other in enumerate(texts) if (other or "") == (text or "")]
        expected[n] = (max(group), len(group), n == max(group), hashlib.sha256((text or "").encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    kept = exact_dedup.deduplicated(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "size", "secret"]
    assert {r.doc_id for r in kept.collect()} == {n for n, e in expected.items() if e[2]}


def test_one_row_per_text_stays_whatever_its_id(spark):
    rows = [(1, "twice"), (1, "twice"), (2, "copy"), (2, "unique"), (3, "copy"), (None, "no id"), (None, "no id"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = exact_dedup.deduplicated(docs).collect()
    assert sorted(r.text for r in kept) == ["copy", "no id", "twice", "unique", "x"]
    groups = exact_dedup.duplicate_groups(docs).collect()
    assert len(groups) == len(rows) and sum(r.kept for r in groups) == 5


def test_colliding_hashes_are_told_apart_by_their_bytes(spark, monkeypatch):
    from pyspark.sql import functions as F
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *columns: F.lit(7).cast("long"))
    rows = exact_dedup.duplicate_groups(frame(spark, ["a", "b", "a", "c"])).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {0: 2, 1: 1, 2: 2, 3: 3}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)  # a cluster then spans several blocks
    draw = random.Random(1)
    texts = [None, "", "short one", "Short, one!", "!!"]
    for _ in range(6):
        base = sentence(draw, 60).split()
        texts.append(" ".join(base))
        for changes in (0, 1, 1, 2, 3, 8):
            words = list(base)
            for at in draw.sample(range(60), changes):
                words[at] = "changed"
            texts.append(" ".join(words))
    sets = ngram_join.gram_sets([t or "" for t in texts])
    members = {}
    for n, own in enumerate(sets):
        members.setdefault(own.tobytes() or n, []).append(n)
    first = {n: group[0] for group in members.values() for n in group}
    heads = sorted({first[n] for n in first if len(sets[n])})
    links = [(a, b) for a in heads for b in heads if a < b and
             len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))]
    root = {n: n for n in range(len(texts))}
    for _ in texts:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    rows = ngram_join.near_duplicates(frame(spark, texts)).collect()
    assert links and len(rows) == len(texts)
    for row in rows:
        n = row.doc_id
        assert (row.member_id, row.class_id) == (first[n], root[first[n]])
        assert row.links == sum(first[n] in pair for pair in links)
    assert ngram_join.one_of_each(frame(spark, texts)).count() == len({root[first[n]] for n in first})


def test_one_near_copy_stays_whatever_the_ids(spark):
    draw = random.Random(6)
    base, other = sentence(draw, 80), sentence(draw, 80)
    rows = [(1, base), (2, base + " end"), (2, other), (None, base + " last"), (None, "short"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = [r.text for r in ngram_join.one_of_each(docs).collect()]
    assert sorted(map(str, kept)) == sorted(["None", "short", other, base])
    assert ngram_join.one_of_each(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_that_may_reach_the_threshold():
    fewest = ngram_join.least_matches(0.8)
    assert fewest[0] == 0 and (np.diff(fewest) >= 0).all()
    assert 0.55 * ngram_join.HASHES < fewest[-1] < 0.75 * ngram_join.HASHES


def test_top_k_matches_scoring_all(spark):
    draw = np.random.default_rng(2)
    values = draw.normal(size=(400, 6)).round(1)
    values[7:12] = values[6]  # ties
    rows = [(n, v.tolist(), "own") for n, v in enumerate(values)]
    rows += [(400, None, ""), (401, [1.0, None], ""), (402, [float("nan")] * 6, ""), (403, [float("inf")] * 6, ""), (404, [], "")]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>, rank string"), "v")
    found = vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5).collect()
    whole, ids = np.floor(values * 1024).astype(np.int64), np.arange(400)
    expected = []
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [n for n in np.lexsort((ids, -scores)) if n != q][:5]
        expected += [(q, k + 1, n, scores[n]) for k, n in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_shards_are_even_and_whole(spark):
    draw = random.Random(4)
    texts = [None, "", *(sentence(draw, draw.randint(1, 40)) for _ in range(600)), *["copied text"] * 40]
    rows = sharding.shard_by_bytes(frame(spark, texts), 4).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        n: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for n, t in enumerate(texts)}
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(loads) - min(loads) < 0.05 * sum(loads) / 4
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if texts[r.doc_id] == "copied text"}) == 1


def test_frequent_texts_stay_together_where_shards_can_be_even(spark):
    # 13 % of the bytes is 4 % more than one of eight shards; 30 % fits three of them.
    texts = ["copy"] * 130 + ["many"] * 300 + [f"t{n:03}" for n in range(570)]
    rows = sharding.shard_by_bytes(frame(spark, texts), 8).collect()
    assert len({r.shard for r in rows if texts[r.doc_id] == "copy"}) == 1
    assert len({r.shard for r in rows if texts[r.doc_id] == "many"}) == 3
    assert max(sum(r["size"] for r in rows if r.shard == s) for s in range(8)) <= 1.05 * 5 * 1000 / 8


def test_copies_that_outweigh_a_shard_are_spread(spark):
    rows = sharding.shard_by_bytes(frame(spark, ["the same words"] * 300 + ["other"]), 4).collect()
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(loads) < 1.2 * min(loads)
    assert sharding.shard_by_bytes(frame(spark, []), 4).count() == 0


# Made-up credentials and look-alikes, for the test alone.
FINDINGS = [('login token = "{}" goes here', True), ("api_key: {} and more", True), ("see {} for the build", False)]


def test_secrets_are_found_in_place_and_hidden(spark):
    draw = random.Random(6)
    texts, secrets = [None, "", "no candidate here"], set()
    for n in range(120):
        form, secret = FINDINGS[n % 3]
        value = "".join(draw.choices("0123456789abcdef", k=40)) if secret else f"user{n}@mail.example.com"
        texts.append(form.format(value))
        if secret:
            secrets.add((len(texts) - 1, form.index("{"), value))
    docs = frame(spark, texts)
    found = secret_scan.scan(docs).collect()
    assert {(r.doc_id, r.start, r.value) for r in found if r.secret} == secrets
    assert all(texts[r.doc_id][r.start:].startswith(r.value) for r in found)
    hidden = {r.doc_id: r.text for r in secret_scan.redacted(docs).collect()}
    assert len(hidden) == len(texts) and hidden[0] is None and hidden[2] == texts[2]
    assert hidden[3] == 'login token = "[SECRET]" goes here'
    assert secret_scan.scan(docs.limit(0)).count() == 0


# Made-up assignments without blanks, for the test alone.
UNSPACED = ["API_KEY={}", "export DEPLOYMENT_2_TOKEN={}", "token={}=="]


@pytest.mark.parametrize("forms", [UNSPACED, [*UNSPACED, *(form for form, secret in FINDINGS if secret)]])
@pytest.mark.parametrize("others", [0, 40])
def test_names_are_not_part_of_their_values(spark, forms, others):
    draw = random.Random(7)
    texts, secrets = [f"see user{n}@mail.example.com" for n in range(others)], set()
    for n in range(60):
        form = forms[n % len(forms)]
        value = "".join(draw.choices("0123456789abcdef", k=40))
        secrets.add((len(texts), form.index("{"), value + "==" * form.endswith("==")))
        texts.append(form.format(value))
    docs = frame(spark, texts)
    assert {(r.doc_id, r.start, r.value) for r in secret_scan.scan(docs).collect() if r.secret} == secrets
    hidden = {r.doc_id: r.text for r in secret_scan.redacted(docs).collect()}
    assert all(hidden[n] == texts[n].replace(value, "[SECRET]") for n, _, value in secrets)


# Made-up passwords and look-alikes, for the test alone.
ASSIGNED = [('password = "Tr0ub4dor&3" in the file', "Tr0ub4dor&3"), ("pwd: correcthorsebattery", "correcthorsebattery"),
            ("PASSWD=ab,12;cd, then", "ab,12;cd"), ("{'secret': 'two words 42'}", "two words 42"),
            ("go?token=a1b2c3&page=2", "a1b2c3"), ("password = get_password(user)", None), ("the key: value of it", None)]


@pytest.mark.parametrize("others", [0, 60])
def test_whatever_is_assigned_to_a_credential_is_judged(spark, others):
    texts = [f"see user{n}@mail.example.com or a value" for n in range(others)]
    texts += [form for form, _ in ASSIGNED for _ in range(8)]
    docs = frame(spark, texts)
    expected = {(others + n * 8 + k, form.index(value), value)
                for n, (form, value) in enumerate(ASSIGNED) if value for k in range(8)}
    assert {(r.doc_id, r.start, r.value) for r in secret_scan.scan(docs).collect() if r.secret} == expected


def test_secrets_are_found_behind_any_number_of_blanks(spark):
    # Made-up credentials in aligned columns.
    values, texts = [], []
    for n in range(40):
        values.append(f"hunter{n}x{n}")
        texts.append(("é user" + " " * n + "= someone\nmy_password" + " " * n + "=" + " " * (3 * n % 50) + values[-1] + "\nend"))
    quoted = "a token          :          b7"
    texts.append(f'secret = "{quoted}"')
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.start, r.value) for r in secret_scan.scan(docs).collect() if r.secret}
    assert found >= {(n, texts[n].index(value), value) for n, value in enumerate(values)}
    assert all(texts[n][start:start + len(value)] == value for n, start, value in found)
    assert (40, 10, quoted) in {(r.doc_id, r.start, r.value) for r in secret_scan.candidates(docs).collect()}


def test_short_secrets_are_hidden_only_in_their_place(spark):
    # Made-up passwords; the rows share an id or have none.
    rows = [(1, "at 4b2 pwd=4b2"), (1, "pwd=7c1d and 4b2"), (None, "pwd=Tr0ub4dor&3, so Tr0ub4dor&3"), (None, None)]
    hidden = secret_scan.redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text or "" for r in hidden) == [
        "", "at 4b2 pwd=[SECRET]", "pwd=[SECRET] and 4b2", "pwd=[SECRET], so [SECRET]"]


def test_labeller_accuracies_are_recovered():
    draw = np.random.default_rng(8)
    truth = draw.random(20_000) < 0.7
    right = np.array([0.9, 0.8, 0.7, 0.55])
    votes = np.where(draw.random((len(truth), 4)) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    votes[draw.random(votes.shape) < 0.2] = 0
    patterns, back, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = text_quality.fit_labellers(patterns, counts.astype(float))[back.ravel()]
    assert ((good > 0.5) == truth).mean() > 0.87
    assert abs(good.mean() - 0.7) < 0.06


def test_quality_scores_every_text(spark):
    draw = random.Random(9)
    prose = [". ".join(sentence(draw, 12).capitalize() for _ in range(8)) + "." for _ in range(80)]
    junk = [" ".join(f"{w}$$$#" for w in sentence(draw, 40).split()) for _ in range(20)]
    rows = {r.doc_id: r for r in text_quality.score_quality(frame(spark, [*prose, *junk, None, ""])).collect()}
    assert len(rows) == 102
    assert all(rows[n].keep for n in range(80)) and not any(rows[n].keep for n in range(80, 100))
    assert text_quality.score_quality(frame(spark, [])).count() == 0
    # Without ids, or with one for all, every row is still scored by its own text.
    for shared in (None, 7):
        docs = spark.createDataFrame([(shared, t) for t in [*prose, *junk]], "doc_id long, text string")
        assert sorted(r.keep for r in text_quality.score_quality(docs).collect()) == [False] * 20 + [True] * 80


def test_gradients_match_finite_differences():
    net = toxicity.Network(size=4, hidden=3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    draw = np.random.default_rng(1)
    inputs, mask = draw.normal(size=(5, 2, 4)), np.array([[1, 1], [1, 1], [1, 1], [1, 0], [1, 0]], float)

    def loss():
        return net.forward(net.project(inputs), mask).sum()

    grads, _ = net.backward(np.ones(2), mask, net.forward(net.project(inputs), mask, keep=True))
    for key in ("uf", "ub", "attend", "out", "bf", "bb"):
        at = (0,) * net.weights[key].ndim
        net.weights[key][at] += 1e-4
        above = loss()
        net.weights[key][at] -= 2e-4
        slope = (above - loss()) / 2e-4
        net.weights[key][at] += 1e-4
        assert abs(slope - grads[key][at]) < 1e-3, key


def test_windows_cover_every_word():
    lengths = np.array([0, 1, 32, 33, 56, 57, 500])
    starts, owner = toxicity.windows(lengths)
    for n, length in enumerate(lengths):
        seen = {w for s in starts[owner == n] for w in range(s, min(s + toxicity.WINDOW, length))}
        assert seen == set(range(length))


def test_held_out_texts_are_judged(spark):
    # Made-up insults in made-up prose.
    draw = random.Random(10)
    texts, labels = [], []
    for n in range(500):
        words = sentence(draw, draw.choice([20, 60, 150])).split()
        if n % 3 == 0:
            for at in draw.sample(range(len(words)), 3):
                words[at] = draw.choice(["zurkhead", "zurkface", "plimpwit", "vropling"])
        texts.append(" ".join(words))
        labels.append(int(n % 3 == 0))
    net = toxicity.train(texts[:400], labels[:400], steps=250)
    rows = {r.doc_id: r.score for r in toxicity.score_texts(frame(spark, [*texts[400:], None, ""]), net).collect()}
    right = [(rows[n] >= 0.5) == bool(labels[400 + n]) for n in range(100)]
    assert np.mean(right) > 0.95
    assert rows[100] < 0.5 and rows[101] < 0.5
    kept = toxicity.without_toxic(frame(spark, texts[400:]), net)
    assert kept.columns == ["doc_id", "text", "size", "secret"]
    assert {r.doc_id for r in kept.collect()} == {n for n in range(100) if rows[n] < 0.5}
