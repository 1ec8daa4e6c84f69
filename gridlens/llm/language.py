"""Language identification in two steps: the family, then the language within it.

Texts become vectors of hashed byte trigrams.  Linear support vector machines, one for each pair of classes, vote first
on the language family and then between the languages of that family only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import crc_remainder, extended, pieces, read_corpus_table

MOST_TRAINING_TEXTS = 4000
SIZE = 4096
# Families of common language codes; any other language is a family of its own.
FAMILIES = {
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language.lower()[:2] in codes), language)


class Machines(NamedTuple):
    """Pairs of classes, each with the weights of its separating plane."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    planes: np.ndarray

    def decide(self, x: np.ndarray) -> tuple[str, float]:
        """The class with the most votes, ties by margin, and how surely it beats its closest rival."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.planes[:, :-1] @ x + self.planes[:, -1]
        votes, least = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(self.pairs, margins):
            sure = 1 / (1 + np.exp(-4 * np.clip(margin, -8, 8)))
            votes[a] += (margin >= 0) + 1e-3 * sure
            votes[b] += (margin < 0) + 1e-3 * (1 - sure)
            least[a], least[b] = min(least[a], sure), min(least[b], 1 - sure)
        best = int(votes.argmax())
        return self.classes[best], float(least[best])


def trigrams(text: str) -> np.ndarray:
    """Square roots of the trigram shares of the whole lower-cased text, as a vector of unit length."""
    b = np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8).astype(np.uint32)
    h = (b[:-2] * np.uint32(2654435761) ^ b[1:-1] * np.uint32(40503) * np.uint32(65599) ^ b[2:] * np.uint32(2246822519))
    counts = np.bincount((h * np.uint32(3266489917)) >> np.uint32(20), minlength=SIZE)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def _plane(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """A linear support vector machine (squared hinge loss, classes weighed equally) by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w, v = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        ahead = w + 0.9 * v
        slack = np.maximum(0, 1 - y * (x @ ahead)).astype(np.float32)
        v = 0.9 * v - 0.2 * (penalty * ahead - 2 * x.T @ (share * y * slack))
        w = w + v
    return w


def fit_machines(x: np.ndarray, names: list[str]) -> Machines:
    classes = sorted(set(names))
    of = np.array([classes.index(n) for n in names])
    pairs = list(combinations(range(len(classes)), 2))
    planes = [_plane(x[(of == a) | (of == b)], np.where(of[(of == a) | (of == b)] == a, 1, -1).astype(np.float32))
              for a, b in pairs]
    return Machines(classes, pairs, np.array(planes) if planes else np.zeros((0, x.shape[1] + 1)))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array([trigrams(t).tobytes() for t in batch.column(0).to_pylist()], pa.binary()), batch.column(1)], ["x", "lang"])


def fit_languages(train: DataFrame) -> tuple[Machines, dict[str, Machines]] | None:
    """Fit on ``text`` and ``lang``: at most about ``MOST_TRAINING_TEXTS`` texts, evenly over the languages.

    Texts without letters and null languages are left out; None without any text.
    """
    usable = train.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    each = MOST_TRAINING_TEXTS / len(counts)
    chance = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, each / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    rows = usable.where(draw < chance[F.col("lang")]).select("text", "lang").mapInArrow(_vectors, "x binary, lang string").collect()
    if not rows:
        return None
    x, names = np.stack([np.frombuffer(r.x, dtype=np.float32) for r in rows]), [r.lang for r in rows]
    families = [family_of(n) for n in names]
    inside = {f: fit_machines(x[np.array(families) == f], [n for n, g in zip(names, families) if g == f]) for f in set(families)}
    return fit_machines(x, families), inside


def _identify(fitted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            names, scores = [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                name, score = "und", 0.0
                if fitted and text and any(map(str.isalpha, text)):
                    x = trigrams(text)
                    family, sure = fitted[0].decide(x)
                    name, score = fitted[1][family].decide(x)
                    score *= sure
                names.append(name)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "lang_score"])
    return run


def with_language(docs: DataFrame, fitted, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1); ``und`` for null texts and those without a letter."""
    rows = docs.drop("lang_pred", "lang_score").withColumn("_body", F.col(text))
    return rows.mapInArrow(_identify(fitted), extended(rows, "lang_pred string, lang_score double")).drop("_body")


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = crc_remainder("doc_id", 4) == 2
    fitted = fit_languages(docs.where(~held_out).select("text", "lang"))
    return with_language(docs.select("doc_id", "text"), fitted).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
