"""Personal data in formats that the strict rules don't cover."""

from __future__ import annotations

import random

from gridlens.llm import personal_data


def test_loose_formats_are_found(spark):
    # All numbers and addresses are made up for the test.
    rng = random.Random(2)

    def number(n):
        return "".join(rng.choice("123456789") for _ in range(n))
    rows = []
    for i in range(300):
        rows += [f"Please call me: +49 {number(3)} {number(7)} today", f"write to user{i}@host{i % 9}.example.org soon",
                 f"The order {number(14)} has been sent"]
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    judge = personal_data.fit_judge(docs)
    texts = ["Please call me: 49 371 5550123 today", "write to jane.roe [at] mail [dot] example [dot] org soon", "The order 48151623421234 has been sent"]
    found = [[(kind, t[start:end]) for kind, start, end in spans] for t, (_, spans) in zip(texts, personal_data.all_spans(texts, judge))]
    assert found[0] == [("phone", "49 371 5550123")]
    assert [kind for kind, _ in found[1]] == ["email"] and found[1][0][1].startswith("jane.roe [at] mail [dot] example [dot] org")
    assert found[2] == []


def test_long_credentials_and_rows_of_numbers_are_proposed_whole():
    # The credential and the numbers are made up for the test.
    secret = "k3Yx" * 150
    assert [(k, s, e) for k, s, e in personal_data.candidate_spans(f"token={secret} end") if k == "secret"] == [("secret", 6, 606)]
    row = " ".join(["4929 1234 5678 9012", "030 5550123", "0711 5550199"] * 2)
    proposed = {row[s:e] for kind, s, e in personal_data.candidate_spans(row) if kind == "phone"}
    assert "4929 1234 5678 9012 030" in proposed and all(9 <= sum(c.isdigit() for c in p) <= 19 for p in proposed)
    assert {s for _, s, _ in personal_data.candidate_spans(row)} >= {0, row.index("0711")}


def test_masking_keeps_other_columns_whatever_their_names(spark):
    docs = spark.createDataFrame([(1, "mail a@b.example now", "x"), (2, None, "y"), (3, "", None)], "doc_id int, text string, _body string")
    masked = personal_data.mask_personal_data(docs, personal_data.Judge([], {}))
    assert masked.schema == docs.schema
    assert [tuple(r) for r in masked.orderBy("doc_id").collect()] == [(1, "mail [EMAIL] now", "x"), (2, None, "y"), (3, "", None)]
