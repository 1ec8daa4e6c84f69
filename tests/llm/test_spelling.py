"""Spelling variants against every edit of every word tried in turn."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from gridlens.llm.spelling import spelling_variants


def _expected(docs, slips):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            check = zlib.crc32(f"{doc_id}:{word}".encode())
            if slips and check % 31 == 0:
                word = word[:check % len(word)] + word[check % len(word) + 1:]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    letters = {c for w in words for c in w}

    def edits(w):
        for i in range(len(w) + 1):
            yield from (w[:i] + c + w[i:] for c in letters)
            if i < len(w):
                yield w[:i] + w[i + 1:]
                yield from (w[:i] + c + w[i + 1:] for c in letters)

    near = {w: {e for e in edits(w) if e in words and e != w} for w in words}
    form = {w: min(near[w], key=lambda e: (-words[e], e), default=None) for w in words}
    form = {w: f if f and words[f] >= 10 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def _rows(spark, docs, **options):
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    return [tuple(r) for r in spelling_variants(table, **options).collect()]


def test_equals_all_edits_tried(spark):
    rng = random.Random(5)
    pool = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 13))) for _ in range(150)]
    pool += [w[:3] + w[4:] for w in pool[:60]] + [w[:-1] + "b" for w in pool[:60]]
    docs = [(i, " ".join(rng.choices(pool, weights=[1 + 300 * (k % 17 == 0) for k in range(len(pool))], k=900)))
            for i in range(12)]
    for slips in (False, True):
        rows = _rows(spark, docs, with_slips=slips)
        assert len(rows) == len(set(rows)) and set(rows) == _expected(docs, slips)
    assert any(r[1] for r in rows)


def test_chain_of_forms_leads_to_one_root(spark):
    text = "colourful " * 2 + "colorful " * 20 + "colorfull " * 300 + "ÉTRANGERS Étrangers 9colorful"
    rows = {r[0]: r[1:] for r in _rows(spark, [(1, text)])}
    assert rows["colourful"] == ("colorful", "colorfull", 2, 1, 21)
    assert rows["colorful"][:2] == ("colorfull", "colorfull")
    assert rows["Étrangers"] == (None, "Étrangers", 2, 0, None)


def test_odd_texts(spark):
    assert _rows(spark, []) == []
    assert _rows(spark, [(1, None), (None, ""), (2, "short words only")]) == []
    long_run = "ab" * 30_000
    rows = _rows(spark, [(1, f"{long_run} {long_run} {long_run[1:]} {long_run[1:]}"), (None, "repeated repeated")])
    assert sorted((len(r[0]), r[4]) for r in rows) == [(8, 0), (59_999, 1), (60_000, 1)]
