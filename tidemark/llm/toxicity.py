"""Scoring texts for toxicity with a bidirectional gated recurrent network.

A text is read in overlapping windows of words.  Each word enters as the sum
of an embedding of the word and embeddings of its character sequences, so
unseen forms of a known stem are still recognised.  A gated recurrent unit
reads every window in both directions, attention pools its states, and a
logistic output scores the window.  A text scores as its worst window.

The network is small and trained in numpy on labelled documents; each
distinct word's input is computed once and kept while the task lasts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import TokenTable, WordTable, text_groups, tidy
from tidemark.sources.tables import read_table

WINDOW, STRIDE = 32, 24
WORD = re.compile(r"[^\W_]+")
#: Hashed inputs: words and character sequences share one table of embeddings.
BUCKETS = 1 << 17
SEQUENCE = 5
#: At most so many documents of either label are learned from.
MAX_TRAINING_DOCS = 1500


def word_inputs(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The embedding rows of each word, end to end, and how many each has.

    A word has a row for itself and one for each of its sequences of
    ``SEQUENCE`` characters, with its edges marked.
    """
    sizes = np.fromiter(map(len, new), np.int64, len(new)) + 2
    marked = np.frombuffer("".join(f"<{word}>" for word in new).encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = np.zeros(max(0, len(marked) - SEQUENCE + 1), np.uint64)
    for k in range(SEQUENCE):
        mixed = (mixed + marked[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    ends = np.cumsum(sizes)
    counts = np.maximum(0, sizes - SEQUENCE + 1)
    starts = np.cumsum(counts) - counts
    places = np.arange(int(counts.sum())) + np.repeat(ends - sizes - starts, counts)
    own = np.fromiter((zlib.crc32(word.encode()) for word in new), np.int64, len(new)) % BUCKETS
    return np.insert((mixed[places] % np.uint64(BUCKETS)).astype(np.int64), starts, own), counts + 1


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window within its text, and its text; the last one of a text may be shorter."""
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    counts[lengths == 0] = 0
    owner = np.repeat(np.arange(len(lengths)), counts)
    return (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE, owner


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights by name: ``embed`` (rows, size), and for both directions input ``w``, state ``u`` and bias ``b``."""

    size: int = 16
    hidden: int = 8
    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.weights:
            return
        draw = np.random.default_rng(self.seed)
        e, h = self.size, self.hidden
        self.weights = {"embed": draw.normal(0, 0.1, (BUCKETS, e)),
                        "attend": draw.normal(0, 0.3, (2 * h, 1)), "out": draw.normal(0, 0.3, (2 * h, 1)),
                        "base": np.full(1, -1.0)}
        for way in "fb":
            self.weights |= {f"w{way}": draw.normal(0, e ** -0.5, (e, 3 * h)),
                             f"u{way}": draw.normal(0, h ** -0.5, (h, 3 * h)), f"b{way}": np.zeros(3 * h)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def project(self, embedded: np.ndarray) -> dict[str, np.ndarray]:
        """What each word adds to the gates of either direction."""
        w = self.weights
        return {way: embedded @ w[f"w{way}"] + w[f"b{way}"] for way in "fb"}

    def forward(self, gates: dict[str, np.ndarray], mask: np.ndarray, keep: bool = False):
        """Score windows: ``gates`` are (steps, windows, 3 * hidden) and ``mask`` (steps, windows)."""
        w, h = self.weights, self.hidden
        steps, count = mask.shape
        states = np.zeros((steps, count, 2 * h), np.float32)
        trace = {}
        for way, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
            state, u, kept = np.zeros((count, h), np.float32), w[f"u{way}"], []
            at = slice(0, h) if way == "f" else slice(h, 2 * h)
            for t in order:
                x = gates[way][t]
                both = sigmoid(x[:, :2 * h] + state @ u[:, :2 * h])
                update, reset = both[:, :h], both[:, h:]
                inner = reset * state
                new = np.tanh(x[:, 2 * h:] + inner @ u[:, 2 * h:])
                step = update * mask[t][:, None]
                if keep:
                    kept.append((t, state, update, reset, inner, new, step))
                state = state + step * (new - state)
                states[t, :, at] = state
            trace[way] = kept
        energy = np.tanh(states) @ w["attend"]
        energy = np.where(mask[:, :, None] > 0, energy, -1e9)
        share = np.exp(energy - energy.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share * states).sum(axis=0)
        score = (pooled @ w["out"])[:, 0] + w["base"][0]
        return (score, states, share, pooled, trace) if keep else score

    def backward(self, error: np.ndarray, mask: np.ndarray, passed) -> tuple[dict, dict]:
        """Gradients of the weights and of ``gates``, given those of the window scores."""
        _, states, share, pooled, trace = passed
        w, h = self.weights, self.hidden
        grads = {"out": pooled.T @ error[:, None], "base": np.array([error.sum()])}
        to_pooled = error[:, None] * w["out"][:, 0]
        to_energy = share * (((states - pooled) * to_pooled).sum(axis=2, keepdims=True))
        bent = np.tanh(states)
        grads["attend"] = np.einsum("tbh,tbo->ho", bent, to_energy)
        to_states = share * to_pooled + to_energy * w["attend"][:, 0] * (1 - bent * bent)
        to_gates = {}
        for way in "fb":
            u, at = w[f"u{way}"], slice(0, h) if way == "f" else slice(h, 2 * h)
            out = np.zeros((*mask.shape, 3 * h), np.float32)
            grad_u, back = np.zeros_like(u), np.zeros((mask.shape[1], h), np.float32)
            for t, state, update, reset, inner, new, step in reversed(trace[way]):
                back = back + to_states[t, :, at]
                to_new = back * step * (1 - new * new)
                to_inner = to_new @ u[:, 2 * h:].T
                to_update = back * (new - state) * mask[t][:, None] * update * (1 - update)
                to_reset = to_inner * state * reset * (1 - reset)
                both = np.concatenate([to_update, to_reset], axis=1)
                grad_u[:, :2 * h] += state.T @ both
                grad_u[:, 2 * h:] += inner.T @ to_new
                out[t, :, :2 * h], out[t, :, 2 * h:] = both, to_new
                back = back * (1 - step) + to_inner * reset + both @ u[:, :2 * h].T
            grads[f"u{way}"], grads[f"b{way}"], to_gates[way] = grad_u, out.sum(axis=(0, 1)), out
        return grads, to_gates


class Lexicon:
    """Distinct words of the texts to learn from, with their embedding rows."""

    def __init__(self, texts: list[list[str]]):
        self.table = TokenTable(lambda new: np.split((rows := word_inputs(new))[0], np.cumsum(rows[1])[:-1]))
        self.codes = np.split(self.table.codes(texts), np.cumsum([len(text) for text in texts])[:-1])

    def embedded(self, embed: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mean embedding of each word in ``codes``, the rows behind it and their words."""
        rows, ends = self.table.gather(codes)
        counts = np.diff(ends, prepend=0)
        means = np.add.reduceat(embed[rows], ends - counts, axis=0) / np.sqrt(counts)[:, None].astype(np.float32)
        return means, rows, np.repeat(np.arange(len(codes)), counts)


def _laid_out(codes: list[np.ndarray], chosen: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Windows (text, start) side by side: word codes and mask, both (WINDOW, windows)."""
    grid, mask = np.zeros((WINDOW, len(chosen)), np.int64), np.zeros((WINDOW, len(chosen)), np.float32)
    for n, (text, start) in enumerate(chosen):
        own = codes[text][start:start + WINDOW]
        grid[:len(own), n], mask[:len(own), n] = own, 1
    return grid, mask


def summed(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` for each slot 0, 1, 2, ...; every slot occurs."""
    order = np.argsort(slots, kind="stable")
    counts = np.bincount(slots)
    return np.add.reduceat(values[order], np.cumsum(counts) - counts, axis=0)


def row_odds(lexicon: Lexicon, target: np.ndarray, least: int = 3) -> np.ndarray:
    """Log odds of each embedding row to be in a toxic text; 0 for those that fewer than ``least`` texts have."""
    having = np.zeros((2, BUCKETS))
    for codes, label in zip(lexicon.codes, target):
        having[int(label), np.unique(lexicon.table.gather(np.unique(codes))[0])] += 1
    share = (having + 0.5) / (np.array([[(target == 0).sum()], [(target > 0).sum()]]) + 1)
    return np.where(having.sum(axis=0) >= least, np.log(share[1] / share[0]), 0).astype(np.float32)


def train(texts: list[str], labels: list[int], steps: int = 500, batch: int = 48, rate: float = 0.01,
          seed: int = 7) -> Network:
    """Fit a network to labelled texts.

    A text is toxic if any window is, so each pass learns from the worst
    window of every text, as scored just before, and one more at random.
    """
    net, draw = Network(seed=seed), np.random.default_rng(seed)
    split = [words(text) for text in texts]
    lexicon = Lexicon(split)
    places = [windows(np.array([len(text)]))[0] for text in split]
    del texts, split  # their words have numbers now
    usable = np.flatnonzero([len(p) > 0 for p in places])
    target = np.asarray(labels, np.float32)
    if not len(usable) or len(set(target[usable].tolist())) < 2:
        return net
    weight = np.where(target > 0, 0.5 / target[usable].mean(), 0.5 / (1 - target[usable].mean())).astype(np.float32)
    weight = np.sqrt(weight)
    # Embeddings start with how much more often toxic texts have a row, and learning with the most telling windows.
    telling = row_odds(lexicon, target)
    net.weights["embed"][:, 0] = 0.5 * telling
    odds = lexicon.embedded(telling[:, None], np.arange(len(lexicon.table)))[0][:, 0]
    worst = [int(p[min(np.argmax(odds[own]) // STRIDE, len(p) - 1)]) if len(p) else 0
             for p, own in zip(places, lexicon.codes)]
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.weights.items()}
    step, learned = 0, steps // 4
    for epoch in range(-(-steps * batch // len(usable))):
        if step >= learned:
            learned = step + steps // 4
            scores = score_windows(net, lexicon, places)
            worst = [int(p[np.argmax(s)]) if len(p) else 0 for p, s in zip(places, scores)]
        order = draw.permutation(usable)
        for at in range(0, len(order), batch):
            own = order[at:at + batch].tolist()
            # A toxic text may have clean windows, a clean one has no toxic window.
            extra = [t for t in own if target[t] == 0]
            chosen = [(t, worst[t]) for t in own] + [(t, int(draw.choice(places[t]))) for t in extra]
            who = np.array(own + extra)
            grid, mask = _laid_out(lexicon.codes, chosen)
            distinct, back = np.unique(grid, return_inverse=True)
            means, rows, behind = lexicon.embedded(net.weights["embed"], distinct)
            gates = {way: g[back.reshape(grid.shape)] for way, g in net.project(means).items()}
            passed = net.forward(gates, mask, keep=True)
            error = ((sigmoid(passed[0]) - target[who]) * weight[who] / len(who)).astype(np.float32)
            grads, to_gates = net.backward(error, mask, passed)
            to_means = np.zeros_like(means)
            for way in "fb":
                per_word = summed(back.ravel(), to_gates[way].reshape(-1, 3 * net.hidden))
                grads[f"w{way}"] = means.T @ per_word
                to_means += per_word @ net.weights[f"w{way}"].T
            counts = np.bincount(behind)
            touched, slots = np.unique(rows, return_inverse=True)
            to_embed = summed(slots, (to_means / np.sqrt(counts)[:, None].astype(np.float32))[behind])
            step += 1
            for key, grad in [*grads.items(), ("embed", to_embed)]:
                rows_of = touched if key == "embed" else slice(None)
                first, second = moments[key]
                first[rows_of] = 0.9 * first[rows_of] + 0.1 * grad
                second[rows_of] = 0.99 * second[rows_of] + 0.01 * grad * grad
                net.weights[key][rows_of] -= (rate * (first[rows_of] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[rows_of] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return net


def score_windows(net: Network, lexicon: Lexicon, places: list[np.ndarray], at_once: int = 2048) -> list[np.ndarray]:
    """The score of every window of every text in ``lexicon``."""
    means = np.concatenate([lexicon.embedded(net.weights["embed"], part)[0] for part in
                            np.array_split(np.arange(len(lexicon.table)), len(lexicon.table) // 20_000 + 1)])
    gates = net.project(means)
    chosen = [(t, int(s)) for t, starts in enumerate(places) for s in starts]
    scores = []
    for at in range(0, len(chosen), at_once):
        grid, mask = _laid_out(lexicon.codes, chosen[at:at + at_once])
        scores.append(net.forward({way: g[grid] for way, g in gates.items()}, mask))
    scores = np.concatenate(scores) if scores else np.empty(0)
    return np.split(scores, np.cumsum([len(p) for p in places])[:-1])


class Scorer(WordTable):
    """Scores whole texts with a trained network; keeps the gates of each distinct word."""

    limit = 200_000

    def __init__(self, net: Network):
        super().__init__()
        self.net = net
        self.gates = {way: np.empty((0, 3 * net.hidden), np.float32) for way in "fb"}

    def learn(self, new: list[str]) -> None:
        flat, counts = word_inputs(new)
        means = np.add.reduceat(self.net.weights["embed"][flat], np.cumsum(counts) - counts, axis=0)
        gates = self.net.project(means / np.sqrt(counts)[:, None].astype(np.float32))
        self.gates = {way: np.concatenate([self.gates[way], gates[way]]) for way in "fb"}

    def keep(self, numbers: np.ndarray) -> None:
        self.gates = {way: held[numbers] for way, held in self.gates.items()}

    def __call__(self, texts: list[str], at_once: int = 2048) -> np.ndarray:
        """The toxicity of each text from 0 to 1; texts without words score as an empty window."""
        split = [words(text) for text in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        result = np.full(len(texts), float(self.net.weights["base"][0]) - 5)
        if not lengths.sum():
            return sigmoid(result)
        codes = self.codes(split)
        starts, owner = windows(lengths)
        first = (np.cumsum(lengths) - lengths)[owner] + starts
        held = np.minimum(lengths[owner] - starts, WINDOW)
        ladder = np.arange(WINDOW)[:, None]
        scores = np.empty(len(first), np.float32)
        for at in range(0, len(first), at_once):
            own = slice(at, at + at_once)
            mask = (ladder < held[own]).astype(np.float32)
            grid = codes[np.minimum(first[own] + ladder, len(codes) - 1)]
            scores[own] = self.net.forward({way: g[grid] for way, g in self.gates.items()}, mask)
        np.maximum.at(result, owner, scores)
        return sigmoid(result)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Texts and labels to learn from, at most ``limit`` of each label, chosen by a hash of the document's number."""
    known = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1)).dropDuplicates(["doc_id"])
    drawn = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
             for label in (0, 1)]
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").dropDuplicates(["doc_id"]))


def score_texts(docs: DataFrame, net: Network) -> DataFrame:
    """Score whole texts: doc_id, score.  Null texts count as empty and score low."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(net)
        for rows, texts in text_groups(batches, chars=250_000):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scorer(texts), pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(tidy(run), "doc_id bigint, score double")


def without_toxic(docs: DataFrame, net: Network, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose whole text scores below ``limit``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(net)
        for rows, texts in text_groups(batches, chars=250_000):
            yield rows.filter(pa.array(scorer(texts) < limit))

    return docs.mapInArrow(tidy(run), docs.schema)


def held_out(doc_id: str = "doc_id"):
    """One document in five is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fitted(docs: DataFrame, labels: DataFrame) -> Network:
    """A network trained on the labelled documents that aren't held out.

    One task reads the sample and trains; only the weights, whose size is
    fixed, come back to the session.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, known = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            known += map(int, batch.column("toxic").to_pylist())
        weights = train(texts, known).weights
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(weights)), pa.array([list(w.shape) for w in weights.values()], pa.list_(pa.int64())),
             pa.array([w.tobytes() for w in weights.values()])], names=["name", "shape", "cells"])

    sample = labelled_sample(docs, labels.filter(~held_out())).repartition(1).sortWithinPartitions("doc_id")
    rows = sample.mapInArrow(tidy(run), "name string, shape array<bigint>, cells binary").collect()
    return Network(weights={r["name"]: np.frombuffer(r["cells"], np.float32).reshape(r["shape"]) for r in rows})


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder`` for toxicity, with a network trained on its labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, fitted(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
