"""Fluency scores: masked pseudo-likelihood of a text under a small bidirectional network.

The network sees two words on either side of a position and predicts the word there: first its class, then the word within
the class.  Frequent words have ids of their own.  All others are predicted as one of many buckets, and then by their exact share
of the bucket, which comes from a table with the counts of the whole corpus's words.  A text's score is the sum of these
conditional log-probabilities over all of its words.  Training predicts every word of every text in each round and is spread out: every task takes gradient steps on its own part of
the corpus, and the parameters are averaged after each round, weighted by the positions seen.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import extended, pieces, read_corpus_table, written

VOCABULARY = 8000  # words with ids of their own
RARE = 1024  # buckets for all other words
CLASSES = 96
RARE_CLASSES = 8  # of these, classes of buckets
WIDTH = 16
OFFSETS = (-2, -1, 1, 2)
ROUNDS = 2
BATCH = 2048
CHUNK = 4096


class Vocabulary(NamedTuple):
    """Ids of words and buckets in order of class, their classes and log-shares within these, and the buckets' words."""

    ids: dict[str, int]
    class_of: np.ndarray
    within: np.ndarray
    mass: np.ndarray  # log of a bucket's word count, with one more for words never seen; 0 for single words
    rare: DataFrame | None  # ``word`` and ``log_n`` of the words in buckets that occur more than once

    @property
    def edge(self) -> int:
        """The id of positions beyond the text's ends."""
        return len(self.class_of)

    def encode(self, words: list[str]) -> np.ndarray:
        first = len(self.class_of) - RARE
        found = np.fromiter(map(self.ids.get, words, repeat(-1)), dtype=np.int32, count=len(words))
        rare = np.flatnonzero(found < 0)
        found[rare] = [first + zlib.crc32(words[i].encode()) % RARE for i in rare.tolist()]
        return found


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def emit() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
    for batch in pieces(batches):
        for text in batch.column(0).to_pylist():
            counts.update(_words(text))
        if len(counts) > 500_000:
            yield emit()
            counts.clear()
    yield emit()


def fit_vocabulary(texts: DataFrame) -> Vocabulary:
    """All words of the corpus with their counts; the most frequent get ids and classes of about equal mass."""
    counted = written(texts.mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    top = counted.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    last = top[-1] if top else None
    others = counted.where((F.col("n") < last.n) | ((F.col("n") == last.n) & (F.col("word") > last.word))) if top else counted
    masses = np.ones(RARE)
    for bucket, n in others.groupBy(F.crc32(F.col("word").cast("binary")) % RARE).agg(F.sum("n")).collect():
        masses[bucket] += n
    n = np.concatenate(([float(r.n) for r in top], masses))
    # Frequent words get classes of their own, the long tail is grouped.
    reached, own = np.cumsum(np.sqrt(n[:len(top)])), CLASSES - RARE_CLASSES
    class_of = np.concatenate(((reached / (reached[-1] if top else 1) * (own - 1)).astype(int), own + np.arange(RARE) * RARE_CLASSES // RARE))
    within = np.log(n / np.bincount(class_of, n, CLASSES)[class_of]).astype(np.float32)
    return Vocabulary({r.word: i for i, r in enumerate(top)}, class_of, within, np.concatenate((np.zeros(len(top)), np.log(masses))),
                      others.where("n > 1").select("word", F.log("n").alias("log_n")))


class Network:
    """Context words to probabilities: weighted word vectors, one bend, a linear layer for classes and one for each class's words."""

    def __init__(self, vocabulary: Vocabulary, flat: np.ndarray | None = None):
        self.class_of = vocabulary.class_of
        self.starts = np.searchsorted(self.class_of, np.arange(CLASSES + 1))
        size = len(self.class_of)
        shapes = {"words": (size + 1, WIDTH), "place": (len(OFFSETS), WIDTH), "out": (WIDTH, CLASSES), "bias": (1, CLASSES), "inner": (size, WIDTH)}
        if flat is None:
            rng = np.random.default_rng(3)
            # A class without words is never predicted.
            bias = np.where(np.diff(self.starts) > 0, 0.0, -1e4)
            parts = [rng.normal(0, 0.3, shapes["words"]), np.ones(shapes["place"]),
                     rng.normal(0, 0.1, shapes["out"]), bias, np.zeros(shapes["inner"])]
            flat = np.concatenate([p.ravel() for p in parts])
        at = 0
        for name, shape in shapes.items():
            setattr(self, name, flat[at:at + shape[0] * shape[1]].reshape(shape).astype(np.float32))
            at += shape[0] * shape[1]
        # Each word's weights, log-share and a one lie side by side, so that one product gives its score, another the sums.
        self.table = np.hstack([self.inner, vocabulary.within[:, None], np.ones((size, 1))]).astype(np.float32)
        self.inner = self.table[:, :WIDTH]

    @property
    def flat(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([part.ravel() for part in (self.words, self.place, self.out, self.bias, self.inner)])

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Hidden values, class probabilities and the vectors of the words around, for rows of context word ids."""
        near = [self.words.take(around[:, k], axis=0) for k in range(len(OFFSETS))]
        hidden = np.tanh(sum(x * weight for x, weight in zip(near, self.place)))
        shares = _powers(hidden @ self.out + self.bias)
        shares /= shares.sum(axis=1, keepdims=True)
        return hidden, shares, near

    def in_classes(self, hidden: np.ndarray, target: np.ndarray) -> list[tuple[slice, slice, np.ndarray]]:
        """For each class in ``target``, which is sorted: its rows, its ids, and these ids' shares of the class before scaling."""
        ends = np.searchsorted(target, self.starts).tolist()
        starts = self.starts.tolist()
        present = [c for c in range(CLASSES) if ends[c] < ends[c + 1]]
        values = np.empty(sum((ends[c + 1] - ends[c]) * (starts[c + 1] - starts[c]) for c in present), dtype=np.float32)
        with_one = np.zeros((len(hidden), WIDTH + 2), dtype=np.float32)
        with_one[:, :WIDTH], with_one[:, WIDTH] = hidden, 1
        found, at = [], 0
        for c in present:
            rows, ids = slice(ends[c], ends[c + 1]), slice(starts[c], starts[c + 1])
            shape = rows.stop - rows.start, ids.stop - ids.start
            part = values[at:at + shape[0] * shape[1]].reshape(shape)
            np.matmul(with_one[rows], self.table[ids].T, out=part)
            found.append((rows, ids, part))
            at += part.size
        _powers(values)
        return found

    def log_probabilities(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Of each target id, given the ids around it."""
        order = _sorted_places(target)
        around, target = around[order], target[order]
        hidden, shares, _ = self.forward(around)
        inner = np.empty(len(target), dtype=np.float32)
        for rows, ids, part in self.in_classes(hidden, target):
            inner[rows] = part[np.arange(len(part)), target[rows] - ids.start] / part.sum(axis=1)
        found = np.empty(len(target), dtype=np.float32)
        found[order] = np.log(shares[np.arange(len(target)), self.class_of[target]]) + np.log(inner)
        return found

    def learn(self, around: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One step down the gradient of the cross-entropy."""
        order = _sorted_places(target)
        around, target = around[order], target[order]
        hidden, error, near = self.forward(around)
        error[np.arange(len(target)), self.class_of[target]] -= 1
        classes = self.in_classes(hidden, target)
        sums, scale = np.empty((len(target), WIDTH + 2), dtype=np.float32), np.empty((len(target), 1), dtype=np.float32)
        for rows, ids, part in classes:
            np.matmul(part, self.table[ids], out=sums[rows])
            # Only a class's own positions move its words, so the step follows their number.
            scale[rows] = rate / max(32, len(part))
        total = sums[:, -1:]
        back = error @ self.out.T + sums[:, :WIDTH] / total - self.inner[target]
        wanted, expected = hidden * scale, hidden * (scale / total)
        moves = np.zeros((len(self.class_of), WIDTH), dtype=np.float32)
        for rows, ids, part in classes:
            np.matmul(part.T, expected[rows], out=moves[ids])
        self.inner -= moves
        first = _firsts(target)
        self.inner[target[first]] += np.add.reduceat(wanted, first)
        back *= 1 - hidden**2
        step = rate / len(target)
        self.out -= step * (hidden.T @ error)
        self.bias -= step * error.sum(axis=0)
        # Word vectors are touched rarely, so they take larger steps than the shared layers.
        steps = np.concatenate([back * (-8 * step * weight) for weight in self.place])
        self.place -= step * np.stack([np.einsum("ij,ij->j", back, x) for x in near])
        ids = around.T.ravel()
        order = _sorted_places(ids)
        ids = ids[order]
        first = _firsts(ids)
        self.words[ids[first]] += np.add.reduceat(steps.take(order, axis=0), first)


def _powers(scores: np.ndarray) -> np.ndarray:
    """``exp`` in place, kept within what single precision can add up."""
    return np.exp(np.clip(scores, -80, 80, out=scores), out=scores)


def _sorted_places(ids: np.ndarray) -> np.ndarray:
    """Places of the ids in rising order; short integers are sorted fastest."""
    return np.argsort(ids.astype(np.uint16) if VOCABULARY + RARE < 1 << 16 else ids, kind="stable")


def _firsts(ids: np.ndarray) -> np.ndarray:
    """Where each distinct id starts in sorted ones."""
    return np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))


def windows(ids: np.ndarray, edge: int) -> np.ndarray:
    """For each position the ids around it."""
    padded = np.concatenate((np.full(2, edge), ids, np.full(2, edge)))
    return np.stack([padded[2 + o:2 + o + len(ids)] for o in OFFSETS], axis=1)


def _train(vocabulary: Vocabulary, start: np.ndarray, rate: float):
    """Arrow function: one task's texts to its trained parameters, in chunks, with the positions seen."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network(vocabulary, start), 0
        around, target, waiting = [], [], 0
        for batch in pieces(batches):
            for text in batch.column(0).to_pylist():
                ids = vocabulary.encode(_words(text))
                if len(ids):
                    around.append(windows(ids, vocabulary.edge))
                    target.append(ids)
                    waiting += len(ids)
                if waiting >= BATCH:
                    x, y = np.concatenate(around), np.concatenate(target)
                    for k in range(0, len(x), BATCH):
                        network.learn(x[k:k + BATCH], y[k:k + BATCH], rate)
                    seen += waiting
                    around, target, waiting = [], [], 0
        if waiting:
            network.learn(np.concatenate(around), np.concatenate(target), rate)
            seen += waiting
        if seen:
            flat = network.flat
            parts = [flat[k:k + CHUNK].tobytes() for k in range(0, len(flat), CHUNK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([seen] * len(parts), pa.int64()),
                                              pa.array(parts, pa.binary())], ["chunk", "seen", "values"])
    return run


def _average(parts: pd.DataFrame) -> pd.DataFrame:
    weights = parts["seen"].to_numpy() / parts["seen"].sum()
    total = sum(w * np.frombuffer(v, dtype=np.float32) for w, v in zip(weights, parts["values"]))
    return pd.DataFrame({"chunk": parts["chunk"].iloc[:1], "values": [total.astype(np.float32).tobytes()]})


def fit_network(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Network:
    """Train on every text; an empty corpus leaves the network as it starts."""
    plain = vocabulary._replace(rare=None)
    network = Network(plain)
    for k in range(rounds):
        tasks = texts.mapInArrow(_train(plain, network.flat, 0.5 / (k + 1)), "chunk int, seen bigint, values binary")
        averaged = tasks.groupBy("chunk").applyInPandas(_average, "chunk int, values binary").collect()
        if averaged:
            network = Network(plain, np.concatenate([np.frombuffer(values, dtype=np.float32) for _, values in sorted(map(tuple, averaged))]))
    return network


def _score(vocabulary: Vocabulary, flat: np.ndarray):
    """Arrow function: the last column's texts to their size, their sum as if each rare word were new, and their rare words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, first = Network(vocabulary, flat), len(vocabulary.class_of) - RARE
        for batch in pieces(batches):
            texts, rare = [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                words = _words(text)
                texts.append(vocabulary.encode(words))
                rare.append([words[i] for i in np.flatnonzero(texts[-1] >= first)])
            # All texts in one row, with edges between them, so that short ones are scored together.
            gap = np.full(2, vocabulary.edge, dtype=np.int32)
            ids = np.concatenate([gap, *(part for t in texts for part in (t, gap))])
            at, sizes = np.flatnonzero(ids != vocabulary.edge), np.array([len(t) for t in texts])
            found = np.zeros(len(at) + 1)
            for k in range(0, len(at), 4 * BATCH):
                here = at[k:k + 4 * BATCH]
                target = ids[here]
                found[k:k + len(here)] = network.log_probabilities(ids[here[:, None] + OFFSETS], target) - vocabulary.mass[target]
            sums = np.where(sizes > 0, np.add.reduceat(found, np.cumsum(sizes) - sizes), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(sums, pa.float64()), pa.array(rare, pa.list_(pa.string()))],
                [*batch.schema.names[:-1], "n_words", "_sum", "_rare"])
    return run


def with_fluency(docs: DataFrame, vocabulary: Vocabulary, network: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``log_likelihood`` (the sum over all words) and ``fluency`` (its mean per word).

    Null and blank texts have no words, a sum of 0 and a null fluency.  Existing columns of these names are replaced.
    """
    rows = docs.drop("n_words", "log_likelihood", "fluency").withColumn("_row", F.monotonically_increasing_id())
    scored = written(rows.withColumn("_body", F.col(text)).mapInArrow(
        _score(vocabulary._replace(rare=None), network.flat), extended(rows, "n_words bigint, _sum double, _rare array<string>")), "scored-texts")
    # A rare word seen n times is n times as likely as a new one.
    more = (scored.select("_row", F.explode("_rare").alias("word")).join(vocabulary.rare, "word")
            .groupBy("_row").agg(F.sum("log_n").alias("_more")))
    total = scored.join(more, "_row", "left").withColumn("log_likelihood", F.col("_sum") + F.coalesce("_more", F.lit(0.0)))
    return (total.withColumn("fluency", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
            .drop("_row", "_sum", "_rare", "_more"))


def fluency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pseudo-likelihood under a network trained on all documents."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    texts = docs.select("text")
    vocabulary = fit_vocabulary(texts)
    return with_fluency(docs, vocabulary, fit_network(texts, vocabulary)).drop("text")
