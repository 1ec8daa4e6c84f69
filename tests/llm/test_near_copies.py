"""Removal of near copies where ids repeat or are missing."""

from __future__ import annotations

from gridlens.llm import similarity
from gridlens.llm.components import connected_components


def test_documents_that_share_an_id_are_judged_by_their_own_text(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, one), (2, one + " more"), (2, two), (2, two), (None, three), (None, four), (None, None), (None, None), (3, four)]
    kept = similarity.drop_similar(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, one), (2, two), (None, three), (3, four), (None, None), (None, None)]))


def test_texts_with_a_passage_each_in_common_form_no_cluster(spark, monkeypatch):
    """Every text shares much with all others together, but too little with any one of them to link."""
    monkeypatch.setattr(similarity, "SLACK", 0.2)
    monkeypatch.setattr(similarity, "SAMPLE_TEXTS", 0)
    found = []

    def record(edges):
        found.append({(a, b) for a, b in edges.collect() if a != b})
        return connected_components(edges)

    monkeypatch.setattr(similarity, "connected_components", record)
    texts = [" ".join(f"w{min(i, j)}x{max(i, j)}n{k}" for j in range(8) if j != i for k in range(7)) for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in similarity.similar_text_components(docs).collect()} == {(i, i) for i in range(8)}
    assert found[0] == set()
