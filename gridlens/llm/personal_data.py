"""Personal data: strict formats always count, and boosted trees judge further candidates.

Exact rules find e-mail addresses, IP addresses, payment cards and phone numbers.  High-recall generators propose more
spans, which may overlap: numbers in looser groupings, addresses with a spelt-out at sign, and assigned credentials.  Each
candidate is described by its format and by what stands around it.  Boosted trees learn, from strict spans rewritten in looser
formats where they stand, how likely one is real; a threshold for each kind, calibrated on candidates kept out of
the fit, decides which ones join the strict spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.boosting import Tree, fit_trees, log_odds
from gridlens.llm.common import extended, from_texts, pieces, read_corpus_table

KINDS = ("email", "ip", "card", "phone", "secret")
MOST_TRAINING_TEXTS = 20_000
MOST_CANDIDATES = 40_000
PRECISION = 0.99

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){8,}")
DIGITS = re.compile(r"[0-9]+")
# Digits of a phone or card number, and the characters up to which a stretch of them is taken for one number.
LEAST_DIGITS, MOST_DIGITS, LONGEST_NUMBER = 9, 19, 40
SPELT_ADDRESS = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]+(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]+)+")
CREDENTIAL = re.compile(r"(?i)(?:password|passwd|pwd|token|secret|api_?key)[ \t]{0,3}[=:][ \t]{0,3}[\"']?([^\s\"',;]{6,})")
CONTEXT = {"phone": ("tel", "phone", "call", "fax", "mobile"), "card": ("card", "visa", "credit", "payment"),
           "email": ("mail", "contact", "write"), "ip": ("ip", "host", "address", "server"), "secret": ("=", ":")}

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        # The local part can't reach over an earlier @, so a failed one frees the text up to it.
        free = at + 1
        if start < at and domain:
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """Spans of the exact rules by start, then kind; for each kind the leftmost that don't overlap."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return sorted(found, key=_place)


def _place(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _numbers(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of digits that may be one number.  A long row of numbers is proposed piece by piece: from each of its
    digit groups, the longest stretch of whole groups that a number can have."""
    for found in NUMBER.finditer(text):
        if found.end() - found.start() <= LONGEST_NUMBER:
            yield found.span()
            continue
        groups = [group.span() for group in DIGITS.finditer(text, *found.span())]
        for first, (start, _) in enumerate(groups):
            digits, end = 0, start
            for begin, stop in groups[first:first + MOST_DIGITS]:
                if digits + stop - begin > MOST_DIGITS:
                    break
                digits, end = digits + stop - begin, stop
            if digits >= LEAST_DIGITS:
                yield start, end


def candidate_spans(text: str) -> list[Span]:
    """Proposals of the high-recall generators; one number may be proposed as several kinds."""
    found = [(kind, start, end) for start, end in _numbers(text) for kind in ("card", "phone")]
    if "at]" in text or "at)" in text:
        found += [("email", *m.span()) for m in SPELT_ADDRESS.finditer(text)]
    if "=" in text or ":" in text:
        found += [("secret", *m.span(1)) for m in CREDENTIAL.finditer(text)]
    return found


def features(text: str, span: Span) -> list[float]:
    """Format of the span and its surroundings, as numbers."""
    kind, start, end = span
    body, before, after = text[start:end], text[max(0, start - 24):start].lower(), text[end:end + 1]
    groups = re.findall(r"[0-9]+", body)
    digits = "".join(groups)
    letters = sum(c.isalpha() for c in body)
    return [
        KINDS.index(kind), len(body), len(digits), letters, len(groups), max(map(len, groups), default=0),
        min(map(len, groups), default=0), len(set(body) - set(digits)), len(set(body)) / len(body),
        float(body[0] == "+"), float("(" in body), float(passes_luhn(digits)) if digits else -1.0,
        float(before[-1:].isalnum()), float(after.isalnum()), float(any(word in before for word in CONTEXT[kind])),
        sum(a.isdigit() != b.isdigit() for a, b in zip(body, body[1:])) / len(body),
    ]


def _looks_random(body: str) -> bool:
    """Whether an assigned value is a real credential: those look drawn at random."""
    return len(body) >= 12 and any(c.isdigit() for c in body) and any(c.isalpha() for c in body) and len(set(body)) > 6


def loose_forms(kind: str, body: str) -> list[str]:
    """A strict span's text as people also write it, in forms that the strict rules don't find."""
    if kind == "email":
        name, _, host = body.partition("@")
        return [f"{name} [at] {host.replace('.', ' [dot] ')}", f"{name}(at){host}"]
    if kind == "phone":
        return [body[1:], "00" + body[1:]]
    if kind == "card":
        digits = re.sub("[ -]", "", body)
        groups = [digits[k:k + 4] for k in range(0, len(digits), 4)]
        return [".".join(groups), "  ".join(groups)]
    return []


def training_examples(text: str) -> Iterator[tuple[list[float], bool | None]]:
    """Features of candidates, and whether they are real: true, false, or null where the text doesn't tell.

    Real ones are strict spans rewritten in loose forms where they stand.  The same places proposed as another kind are false.
    """
    strict = strict_spans(text)
    for kind, start, end in strict:
        before, after = text[max(0, start - 80):start], text[end:end + 80]
        for body in loose_forms(kind, text[start:end]):
            changed, last = before + body + after, len(before) + len(body)
            for span in candidate_spans(changed):
                if span[0] != "secret" and span[1] < last and len(before) < span[2]:
                    yield features(changed, span), span[0] == kind
    for span in candidate_spans(text):
        if span[0] == "secret":
            yield features(text, span), _looks_random(text[span[1]:span[2]])
        elif span[0] != "email" and all(span[2] <= s or e <= span[1] for _, s, e in strict):
            yield features(text, span), None


class Judge(NamedTuple):
    """Fitted trees and the least log-odds at which each kind is accepted."""

    trees: list[Tree]
    least: dict[str, float]


def _training_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        rows, truth = [], []
        for text in batch.column(0).to_pylist():
            for x, real in training_examples(text or ""):
                rows.append(x)
                truth.append(real)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(truth, pa.bool_())], ["x", "real"])


def fit_judge(docs: DataFrame, text: str = "text") -> Judge:
    """Fit on the candidates of at most about ``MOST_TRAINING_TEXTS`` texts, and at most ``MOST_CANDIDATES`` of them.

    A kind is accepted from the lowest score at which candidates kept out of the fit were right with ``PRECISION``; with too few
    examples of a kind, none is.
    """
    total = docs.count()
    share = min(1.0, MOST_TRAINING_TEXTS / max(1, total))
    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1_000_000)).select(text)
    found = sample.mapInArrow(_training_candidates, "x array<double>, real boolean")
    rows = found.orderBy(F.xxhash64("x"), "x").limit(MOST_CANDIDATES).collect()
    if len(rows) < 40 or not any(r.real for r in rows):
        return Judge([], {})
    x, y = np.array([r.x for r in rows]), np.array([bool(r.real) for r in rows], dtype=float)
    kept_out, unknown = np.arange(len(rows)) % 4 == 0, np.array([r.real is None for r in rows])
    trees = fit_trees(x[~kept_out], y[~kept_out])
    if unknown.any():
        # Unknown candidates count as false, except those that a first fit can't tell from real ones.
        odds, clear = log_odds(trees, x), np.ones(len(x), dtype=bool)
        for number in range(len(KINDS)):
            own = x[:, 0] == number
            if (real := own & (y == 1)).any():
                clear &= ~(own & unknown & (odds >= np.median(odds[real])))
        x, y, kept_out = x[clear], y[clear], kept_out[clear]
        trees = fit_trees(x[~kept_out], y[~kept_out])
    odds, least = log_odds(trees, x), {}
    for number, kind in enumerate(KINDS):
        own = kept_out & (x[:, 0] == number)
        if own.sum() >= 10:
            order = np.argsort(-odds[own], kind="stable")
            right = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
            good = np.flatnonzero(right >= PRECISION)
            if len(good):
                least[kind] = max(0.0, float(odds[own][order][good[-1]]))
    return Judge(trees, least)


def all_spans(texts: list[str], judge: Judge) -> list[tuple[list[Span], list[Span]]]:
    """For each text its strict spans, and these with the accepted candidates; added ones overlap with nothing."""
    strict = [strict_spans(t) for t in texts]
    proposed = [(i, s) for i, t in enumerate(texts) if judge.trees for s in candidate_spans(t) if s[0] in judge.least]
    spans = [list(s) for s in strict]
    if proposed:
        odds = log_odds(judge.trees, np.array([features(texts[i], s) for i, s in proposed]))
        taken: dict[int, list[Span]] = {}
        for k in np.argsort(-odds, kind="stable"):
            i, span = proposed[k]
            others = taken.setdefault(i, list(strict[i]))
            if odds[k] >= judge.least[span[0]] and all(span[2] <= s or e <= span[1] for _, s, e in others):
                others.append(span)
        for i, others in taken.items():
            spans[i] = sorted(others, key=_place)
    return list(zip(strict, spans))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _find(judge: Judge):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = all_spans([t or "" for t in batch.column(batch.num_columns - 1).to_pylist()], judge)
            columns = [pa.array([_joined(strict) for strict, _ in found], pa.string()),
                       pa.array([_joined(spans) for _, spans in found], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "strict_spans", "spans"])
    return run


def with_personal_data(docs: DataFrame, judge: Judge, text: str = "text") -> DataFrame:
    """``docs`` with ``strict_spans`` and ``spans``: ``kind:start:end`` in characters, end exclusive, comma-joined.

    Null and empty texts have none.  Existing columns of these names are replaced.
    """
    rows = docs.drop("strict_spans", "spans").withColumn("_body", F.col(text))
    return rows.mapInArrow(_find(judge), extended(rows, "strict_spans string, spans string")).drop("_body")


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _mask(texts: list[str | None], judge: Judge) -> list[str | None]:
    found = all_spans([t or "" for t in texts], judge)
    return [t and masked(t, spans) for t, (_, spans) in zip(texts, found)]


def mask_personal_data(docs: DataFrame, judge: Judge, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null stays null, all other columns stay as they are."""
    return docs.withColumn(text, from_texts(text, lambda: lambda texts: _mask(texts, judge), "string"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a checksum of the strict spans, and all spans."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = with_personal_data(docs, fit_judge(docs))
    count = [F.regexp_count("strict_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *count, F.sha2("strict_spans", 256).alias("base_sha256"), "spans")
