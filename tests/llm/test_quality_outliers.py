"""Outliers by a single text statistic."""

from __future__ import annotations

from gridlens.llm import quality


def test_repeated_words_alone_can_reject(spark):
    def text(i):
        return [f"w{i * 60 + k:05}" for k in range(60)]
    odd = text(100)
    odd[30:35] = odd[:5]
    rows = [(i, " ".join(text(i)), "en", "s") for i in range(100)] + [(100, " ".join(odd), "en", "s")]
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert [(r.doc_id, r.base_failed) for r in found if not r.kept] == [(100, False)]
