"""Toxicity scores by weak supervision.

1. A lexicon of words and word beginnings is mined from labelled texts: those found far more often in toxic ones.
2. The lexicon is dealt out to many voters; further voters look for patterns, such as several different words with one
   listed beginning.  Each voter fires or not.
3. A generative label model estimates how often each voter fires on toxic and on clean texts from nothing but
   how often the voters fire together over the whole corpus, and finds the pairs that agree more than
   their common cause explains; such voters share their weight.
4. Its posterior labels train a linear classifier on the lexicon entries, which scores every text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import crc_remainder, from_texts, pieces, read_corpus_table

MOST_LABELLED = 20_000  # labelled texts that the lexicon, classifier and threshold are fitted on
MOST_ENTRIES = 600
LEXICON_VOTERS = 12
HELD_FORMS = 100_000  # forms counted in a task before they are sent on
KNOWN_WORDS = 200_000  # words whose entries a task remembers at a time
BEGINNINGS = (4, 5, 6)
MARKS = ".,;:!?#$%&*|\"'()<>[]{}=+-_/\\~`^@"
FEATURE_SCHEMA = "doc_id bigint, entries array<int>"


class Lexicon(NamedTuple):
    """Mined entries (a word, or a beginning ending in ``*``) and the fitted classifier."""

    entries: dict[str, int]
    weights: np.ndarray
    bias: float


def _forms(word: str) -> list[str]:
    word = word.strip(MARKS)
    return [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) >= k)] if len(word) > 2 else []


def _entries_of(text: str | None, entries: dict[str, int], known: dict[str, tuple]) -> Counter:
    """How many different words of the text match each entry."""
    found: Counter = Counter()
    if len(known) > KNOWN_WORDS:
        known.clear()
    for word in set((text or "").lower().split()):
        hits = known.get(word)
        if hits is None:
            hits = known[word] = tuple(entries[f] for f in _forms(word) if f in entries)
        if hits:
            found.update(hits)
    return found


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their labels to the number of toxic and clean texts that hold each form."""
    counts: dict[str, list[int]] = {}

    def emit() -> pa.RecordBatch:
        toxic, clean = zip(*counts.values())
        return pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())],
                                          ["form", "toxic", "clean"])
    for batch in pieces(batches):
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for form in {f for w in set((text or "").lower().split()) for f in _forms(w)}:
                counts.setdefault(form, [0, 0])[0 if toxic else 1] += 1
        if len(counts) > HELD_FORMS:
            yield emit()
            counts.clear()
    if counts:
        yield emit()


def mine_lexicon(labelled: DataFrame) -> dict[str, int]:
    """Forms that mark toxic texts in ``text``, ``toxic``; the most widespread ``MOST_ENTRIES``."""
    totals = labelled.agg(F.sum(F.col("toxic").cast("long")), F.count("*")).first()
    toxic_texts, texts = int(totals[0] or 0), totals[1]
    if not toxic_texts or toxic_texts == texts:
        return {}
    counted = (labelled.mapInArrow(_count_forms, "form string, toxic bigint, clean bigint").groupBy("form")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = F.col("toxic") / toxic_texts
    lift = F.log((share + 0.5 / toxic_texts) / ((F.col("clean") + 0.5) / (texts - toxic_texts)))
    least = max(3, toxic_texts // 500)
    rows = (counted.where((F.col("toxic") >= least) & (lift > 3.5)).withColumn("gain", share * lift)
            .orderBy(F.desc("gain"), "form").limit(MOST_ENTRIES).collect())
    return {r.form: i for i, r in enumerate(rows)}


def _votes(found: Counter, names: list[str]) -> np.ndarray:
    """Which voters fire: the lexicon's shares, then the patterns."""
    votes = np.zeros(LEXICON_VOTERS + len(BEGINNINGS) + 1)
    for entry in found:
        if names[entry][-1] != "*":
            votes[entry % LEXICON_VOTERS] = 1
    for entry, words in found.items():
        if names[entry][-1] == "*" and words > 1:
            votes[LEXICON_VOTERS + BEGINNINGS.index(len(names[entry]) - 1)] = 1
    votes[-1] = sum(1 for e in found if names[e][-1] != "*") > 2
    return votes


def _count_votes(entries: dict[str, int]):
    """Arrow function: texts to the sums of votes and of joint votes, one row per task."""
    names = list(entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        width = LEXICON_VOTERS + len(BEGINNINGS) + 1
        together, n = np.zeros((width, width)), 0
        for batch in pieces(batches):
            n += batch.num_rows
            votes = [_votes(f, names) for t in batch.column(0).to_pylist() if (f := _entries_of(t, entries, known))]
            if votes:
                stacked = np.stack(votes)
                together += stacked.T @ stacked
        cells = [(i, j, together[i, j]) for i in range(width) for j in range(i, width)] + [(-1, -1, float(n))]
        i, j, value = zip(*cells)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(value)], ["i", "j", "value"])
    return run


class LabelModel(NamedTuple):
    """Voters' firing rates on toxic and clean texts, their weights, and the share of toxic texts."""

    toxic_rate: np.ndarray
    clean_rate: np.ndarray
    weight: np.ndarray
    prior: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        for_toxic = np.log(self.toxic_rate / self.clean_rate)
        against = np.log((1 - self.toxic_rate) / (1 - self.clean_rate))
        odds = math.log(self.prior / (1 - self.prior)) + (votes * for_toxic + (1 - votes) * against) @ self.weight
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(together: np.ndarray, n: float, prior: float) -> LabelModel:
    """The latent-class model whose joint firing rates match the corpus.

    Voters that only share the hidden label have a covariance of rank one off the diagonal.  Pairs that stick out
    from the best rank-one fit depend on each other; they are left out of it, and the fit is repeated.
    """
    joint = (together + together.T - np.diag(np.diag(together))) / max(n, 1)
    rate = np.diag(joint).copy()
    cov = joint - np.outer(rate, rate)
    size = len(rate)
    used = ~np.eye(size, dtype=bool)
    common = np.sqrt(np.maximum(np.diag(cov), 1e-12)) * 0.7
    for _ in range(3):
        for _ in range(100):
            common = np.maximum((used * cov) @ common / np.maximum(used @ common**2, 1e-15), 0) * 0.5 + common * 0.5
        rest = (cov - np.outer(common, common)) / np.sqrt(np.outer(np.diag(cov), np.diag(cov)) + 1e-15)
        used = (rest < 0.25) & ~np.eye(size, dtype=bool)
        lonely = used.sum(axis=1) < 3
        used[lonely] = used[:, lonely] = True
        np.fill_diagonal(used, False)
    toxic_rate = np.clip(rate + common * math.sqrt((1 - prior) / prior), 1e-4, 0.999)
    clean_rate = np.clip(rate - common * math.sqrt(prior / (1 - prior)), 1e-5, 0.5)
    shared = np.clip(np.where(used, 0, rest), 0, 1)
    np.fill_diagonal(shared, 0)
    return LabelModel(np.maximum(toxic_rate, clean_rate), clean_rate, 1 / (1 + shared.sum(axis=1)), prior)


def _find_entries(entries: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        for batch in pieces(batches):
            found = [sorted(_entries_of(t, entries, known).elements()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "entries"])
    return run


def _fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps."""
    # One precision throughout: mixed ones would copy the whole table at every step.
    w, v, y = np.zeros(x.shape[1], x.dtype), np.zeros(x.shape[1], x.dtype), y.astype(x.dtype)
    b = c = 0.0
    rate = 4 / (1 + float((x**2).sum(axis=1).max(initial=0)))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ (w + 0.9 * v) + b + 0.9 * c, -30, 30)))
        v = 0.9 * v - rate * (x.T @ (p - y) / len(y) * 10 + penalty * w)
        c = 0.9 * c - rate * float((p - y).mean()) * 10
        w, b = w + v, b + c
    return w, b


def fit_toxicity(train: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit on ``train`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Words and the classifier come from at most about ``MOST_LABELLED`` labelled texts; the label model
    counts votes over all of ``train``.  Without toxic and clean labels, nothing is toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        (F.avg(F.col("toxic").cast("double")) >= 0.5).alias("toxic"))
    share = min(1.0, MOST_LABELLED / max(1, known.count()))
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    labelled = train.join(chosen, "doc_id").select("doc_id", "text", "toxic")
    entries = mine_lexicon(labelled.select("text", "toxic", F.xxhash64("text").alias("h")).dropDuplicates(["h"]).drop("h"))
    if not entries:
        return Lexicon({}, np.zeros(0), -5.0)
    width = LEXICON_VOTERS + len(BEGINNINGS) + 1
    sums = train.select("text").mapInArrow(_count_votes(entries), "i int, j int, value double").groupBy("i", "j").sum("value")
    together, n = np.zeros((width, width)), 0.0
    for i, j, value in sums.collect():
        if i < 0:
            n = value
        else:
            together[i, j] = value
    found = labelled.select("doc_id", "text").mapInArrow(_find_entries(entries), FEATURE_SCHEMA)
    rows = found.join(chosen, "doc_id").select("entries", "toxic").collect()
    truth = np.array([r.toxic for r in rows], dtype=float)
    model = fit_label_model(together, n, float(np.clip(truth.mean(), 0.01, 0.5)))
    names = list(entries)
    counts = [Counter(r.entries) for r in rows]
    soft = model.posterior(np.stack([_votes(c, names) for c in counts]))
    x = np.zeros((len(rows), len(entries)), dtype=np.float32)
    for row, c in zip(x, counts):
        row[list(c)] = np.log1p(list(c.values()))
    weights, bias = _fit_linear(x, soft)
    # The labelled texts set the threshold: the cut with the fewest errors gets a score of one half.
    scores = x @ weights + bias
    order = np.argsort(scores)
    errors = np.concatenate(([0], np.cumsum(truth[order]))) + np.concatenate((np.cumsum((1 - truth[order])[::-1])[::-1], [0]))
    values = np.concatenate(([scores.min() - 1], scores[order], [scores.max() + 1]))
    best = np.flatnonzero((errors == errors.min()) & (values[1:] > values[:-1]))
    if len(best):
        at = int(best[np.argmax(values[best + 1] - values[best])])
        bias -= (values[at] + values[at + 1]) / 2
    return Lexicon(entries, weights, float(bias))


def _scores(fitted: Lexicon):
    known: dict[str, tuple] = {}

    def run(texts: list[str | None]) -> list[float]:
        odds = [fitted.bias + sum(fitted.weights[e] * math.log1p(n) for e, n in _entries_of(t, fitted.entries, known).items())
                for t in texts]
        return (1 / (1 + np.exp(-np.clip(np.array(odds, dtype=float), -30, 30)))).tolist()
    return run


def with_toxicity(docs: DataFrame, fitted: Lexicon, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; null and empty texts get the score of a text without any listed word.

    An existing column of that name is replaced.
    """
    return docs.withColumn("toxicity", from_texts(text, lambda: _scores(fitted), "double"))


def training_rows(docs: DataFrame) -> DataFrame:
    """The four fifths of documents that labels may be learned from."""
    return docs.where(crc_remainder("doc_id", 5) != 0).select("doc_id", "text")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, with the held-out fifth marked."""
    docs = read_corpus_table(spark, folder, "documents")
    fitted = fit_toxicity(training_rows(docs), read_corpus_table(spark, folder, "labels"))
    scored = with_toxicity(docs.select("doc_id", "text"), fitted)
    return scored.select("doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
