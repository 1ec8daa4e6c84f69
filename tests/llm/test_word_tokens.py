"""Word by word, a text gets the ids that the tokenizer gives to the whole, and new words are tokenised together."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from gridlens.llm import packing


@pytest.fixture
def tokenizer():
    return packing.WordTokenizer((Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8"))


def test_new_words_are_tokenised_together(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "WORDS_REMEMBERED", 400)  # so that words are forgotten and found again
    letters = "abcdeéßı"
    texts = [" ".join(f"{a}{b}{c}{end}" for b in letters for c in letters for end in ("", ",", ".")) for a in letters] * 2
    texts += ["Don't, stop... 3.14,5 (a.b) x,, É. ,", "", " \n\t", "İstanbul and ſ", "a\x1cb <|endoftext|> c", "漢字, é", "\x85a\xa0b"]
    expected = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    given, tokenise = [], tokenizer._tokenise
    monkeypatch.setattr(tokenizer, "_tokenise", lambda some: given.extend(some) or tokenise(some))
    found = [ids for k in range(0, len(texts), 3) for ids in tokenizer.encode(texts[k:k + 3])]
    assert [list(memoryview(ids).cast("I")) for ids in found] == expected
    assert len(given) < 60  # 512 different words


def test_token_ids_are_shuffled_once_at_most(spark, capsys):
    docs = spark.createDataFrame([(i % 7, "some words " * i) for i in range(30)], "doc_id long, text string")
    packed = packing.pack_documents(docs, str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"), length=512)
    assert packed.count() == 30 and packed.where("size(ids) != length").count() == 0
    packed.explain("formatted")
    windows = [part for part in capsys.readouterr().out.split("\n\n") if ") Window" in part]
    assert windows and not any(" ids#" in part or "[ids#" in part for part in windows)
