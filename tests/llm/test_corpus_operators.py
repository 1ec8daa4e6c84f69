"""Corpus operators on small made-up tables: brute-force versions, exact round trips and odd rows."""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridlens.llm import (archives, boosting, fluency, language, mixing, neighbours, packing, personal_data, quality, similarity,
                          toxicity)

WORDS = [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in ("n", "r", "st", "lo", "mi")]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, count bigint, n bigint, id bigint"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, nulls, blanks, a very long one, repeated rows, and columns with clashing names."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(20, 120)) for _ in range(120)]
    texts += [t.replace(" ", "  ", 1).upper() for t in texts[:5]]
    texts += [t + " " + sentence(rng, 2) for t in texts[:30]]
    texts += [None, None, "", " \n\t", "one two", "One  two", "x", sentence(rng, 30_000), "été  naïve İ ﬁ"]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{min(i % 5, 2)}", 0, i, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[-8]], SCHEMA)


def brute_components(rows, percent, width):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent,width,block", [(85, 4, 2_000_000), (80, 5, 500)])
def test_similarity_equals_all_pairs(docs, percent, width, block, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", block)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = similarity.similar_text_components(docs, percent, width).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows, percent, width)


def test_packing_keeps_every_token_once(docs):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, tokenizer_file, length=512).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 512
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        expected.update((row.doc_id, k, tuple(ids[k:k + 512])) for k in range(0, len(ids), 512))
    assert Counter((r.doc_id, r.start, tuple(r.ids)) for r in pieces.itertuples()) == expected
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in pieces.itertuples())


def test_filling_patterns_place_every_piece():
    demand = {100: 7, 156: 7, 60: 5, 3: 40, 256: 2}
    plan = packing.filling_patterns(demand)
    placed = Counter()
    for pattern, times in plan:
        assert sum(s * n for s, n in pattern.items()) <= 256
        placed.update({s: n * times for s, n in pattern.items()})
    assert placed == demand and packing.filling_patterns({}) == []


def test_quality_statistics_equal_plain_counting(docs):
    repeated = docs.limit(1).withColumn("text", F.lit("a b c d e f a b c d e\nx $\nx $\n \n \n"))
    for row in quality.text_statistics(docs.union(repeated)).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_quality_rejects_the_odd_one_out(spark, docs):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 60), "en", "s") for i in range(100)] + [(100, " ".join("$#%" + w for w in WORDS[:60]), "en", "s")]
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert [r.doc_id for r in found if not r.kept] == [100]
    assert quality.quality_verdicts(docs).count() == docs.count()


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 8))
    x[100:140] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("id") % 50 == 0, 10)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 900, 50):
        score = (x * x[q]).sum(axis=1)
        hits += len(set([i for i in np.lexsort((np.arange(900), -score)) if i != q][:10]) & set(by_query[q]))
    assert len(by_query) == 18 and all(len(v) == 10 for v in by_query.values()) and hits >= 0.9 * 180


def test_toxicity_learns_listed_words(spark):
    # Invented insults stand for toxic text.
    rng = random.Random(3)
    rows = [(i, sentence(rng, 50) + (" zugfoo zugbar blarg" if i % 8 == 0 else "")) for i in range(800)] + [(800, None), (801, "")]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 400)], "doc_id bigint, toxic int")
    scored = toxicity.with_toxicity(texts, toxicity.fit_toxicity(texts, labels)).collect()
    assert {r.doc_id for r in scored if r.toxicity >= 0.5} == set(range(0, 800, 8))
    unlabelled = toxicity.fit_toxicity(texts, labels.limit(0))
    assert toxicity.with_toxicity(texts, unlabelled).where("toxicity >= 0.5").isEmpty()


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    sounds = {"en": "the wh sh ing", "de": "sch ung ein ich", "fr": "eau oux que ille", "es": "cion ado llo que"}
    rows = [(f"{''.join(rng.choices(sounds[k].split(), k=40))}", k) for k in sounds for _ in range(60)]
    fitted = language.fit_languages(spark.createDataFrame(rows[::2] + [(None, "en"), ("x", None)], "text string, lang string"))
    found = language.with_language(spark.createDataFrame(rows[1::2] + [(None, "und"), ("12 !", "und"), ("½ ²", "und")], "text string, lang string"), fitted)
    assert found.where("lang <> lang_pred").isEmpty()


def test_strict_personal_data_equals_its_rules():
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choice("a1@.-+ _9(") for _ in range(rng.randint(0, 30)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[1:] for s in personal_data.strict_spans(text) if s[0] == "email"] == emails
    long = "a" * 300_000 + "1" * 300_000
    assert personal_data.strict_spans(long) == []


def test_masking_keeps_everything_else(spark, docs):
    row = docs.limit(1).withColumn("text", F.lit("mail ann.b@c.example now"))
    masked = personal_data.mask_personal_data(docs.union(row), personal_data.Judge([], {}))
    assert masked.columns == docs.columns and masked.where("text = 'mail [EMAIL] now'").count() == 1
    assert masked.intersectAll(docs).count() == docs.count()


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(0).uniform(-1, 1, (2000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    assert ((boosting.log_odds(boosting.fit_trees(x, y), x) > 0) == (y > 0)).mean() > 0.9


def test_mixture_keeps_all_and_meets_the_limit(spark, docs):
    mixed = mixing.mix_sources(docs, most_repeats=1.5)
    assert mixed.where("mix_copy = 0").count() == docs.count() and mixed.agg(F.max("mix_copy")).first()[0] <= 1
    plan = mixing.source_plan(docs, most_repeats=100.0, target_entropy=0.95).collect()
    weights = np.array([r.weight for r in plan])
    assert -(weights * np.log(weights)).sum() / np.log(len(weights)) >= 0.949 and abs(weights.sum() - 1) < 1e-9


def test_fluency_prefers_the_corpus_order(spark):
    rng = random.Random(8)
    cycle = WORDS[:40]
    rows = [(i, " ".join(cycle[(k + s) % 40] for k in range(200))) for i in range(200) for s in [rng.randrange(40)]]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    vocabulary = fluency.fit_vocabulary(texts.select("text"))
    network = fluency.fit_network(texts.select("text"), vocabulary, rounds=4)
    tests = spark.createDataFrame([(0, " ".join(cycle)), (1, " ".join(sorted(cycle, key=hash))), (2, None)], "doc_id bigint, text string")
    score = {r.doc_id: r.fluency for r in fluency.with_fluency(tests, vocabulary, network).collect()}
    assert score[0] > score[1] and score[2] is None


def test_fluency_step_follows_the_whole_gradient():
    """A step moves the words' weights by the gradient worked out over every word of every class at once."""
    rng, size = np.random.default_rng(2), 40 + fluency.RARE
    class_of = np.sort(np.concatenate((rng.integers(0, 5, 40), np.full(fluency.RARE, 5))))
    within = np.log(1 / np.bincount(class_of)[class_of])
    network = fluency.Network(fluency.Vocabulary({}, class_of, within, np.zeros(size), None))
    network.inner += rng.normal(0, 0.3, network.inner.shape)
    around, target = rng.integers(0, size, (300, 4)), rng.integers(0, 60, 300)
    hidden = np.tanh((network.words[around] * network.place).sum(axis=1))
    shares = np.exp(hidden @ network.inner.T + within) * (class_of == class_of[target][:, None])
    shares /= shares.sum(axis=1, keepdims=True)
    classes = np.exp(hidden @ network.out + network.bias)
    classes /= classes.sum(axis=1, keepdims=True)
    at = np.arange(len(target))
    assert np.allclose(network.log_probabilities(around, target), np.log(shares[at, target] * classes[at, class_of[target]]), atol=1e-4)
    shares[at, target] -= 1
    rate = 0.5 / np.maximum(32, np.bincount(class_of[target], minlength=6))
    expected = network.inner - rate[class_of][:, None] * (shares.T @ hidden)
    network.learn(around, target, 0.5)
    assert np.allclose(network.inner, expected, atol=1e-4)


def test_fluency_learns_from_every_word(spark):
    rng = random.Random(9)
    texts = [sentence(rng, n) for n in range(1, 30)]
    vocabulary = fluency.fit_vocabulary(spark.createDataFrame([(t,) for t in texts], "text string"))
    train = fluency._train(vocabulary, fluency.Network(vocabulary).flat, 0.5)
    trained = next(train(iter([pa.RecordBatch.from_arrays([pa.array([None, "", *texts])], ["text"])])))
    assert set(trained.column("seen").to_pylist()) == {sum(range(1, 30))}


def test_fluency_knows_every_word(spark, monkeypatch):
    monkeypatch.setattr(fluency, "VOCABULARY", 3)
    bucket = {}
    for word in WORDS * 2 + [a + b for a in WORDS[:60] for b in WORDS[:60]]:
        bucket.setdefault(zlib.crc32(word.encode()) % fluency.RARE, []).append(word)
    often, once, new = next(list(dict.fromkeys(b))[:3] for b in bucket.values() if len(set(b)) > 2)
    texts = spark.createDataFrame([("a b c " * 20,)] + [(f"a {often} b",)] * 8 + [(f"a {once} b",)], "text string")
    vocabulary = fluency.fit_vocabulary(texts)
    tests = spark.createDataFrame([(w, f"a {w} b") for w in (often, once, new)], "word string, text string")
    score = {r.word: r.log_likelihood for r in fluency.with_fluency(tests, vocabulary, fluency.Network(vocabulary)).collect()}
    assert score[often] - score[once] == pytest.approx(np.log(8)) and score[once] == pytest.approx(score[new])


def test_fluency_context_predicts_the_word_within_its_class():
    # Ids 2 and 3 share a class; 2 stands between zeros, 3 between ones.
    size = 4 + fluency.RARE
    class_of = np.concatenate(([0, 1, 2, 2], np.full(fluency.RARE, 3)))
    within = np.log(1 / np.bincount(class_of)[class_of]).astype(np.float32)
    network = fluency.Network(fluency.Vocabulary({}, class_of, within, np.zeros(size), None))
    around, target = np.repeat([[0] * 4, [1] * 4], 50, axis=0), np.repeat([2, 3], 50)
    for _ in range(50):
        network.learn(around, target, 0.5)
    right, wrong = network.log_probabilities(around, target), network.log_probabilities(around, 5 - target)
    assert (right > wrong + 1).all()
    assert np.exp(network.log_probabilities(np.zeros((size, 4), int), np.arange(size))).sum() == pytest.approx(1, abs=1e-3)


def test_arc_to_warc_round_trip(spark, tmp_path):
    # Two made-up archives, one of each version of the format; the second is compressed.
    def document(fetch, body, more=b""):
        content = b"HTTP/1.0 200 OK\r\nX-Fetch-Id: %d\r\n\r\n%s" % (fetch, body)
        return b"http://a.example/x y 192.0.2.1 20010203040506 text/html%s %d\n%s\n" % (more, len(content), content)
    opening = b"filedesc://a.arc 0.0.0.0 20010101000000 text/plain 10\n%d 0 test.\n\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(opening % 1 + document(1, b"same\r\n\r\nWARC/1.0\r\n") + document(2, b"") + b"damaged line\n")
    more = b" 200 - - 0 a.arc"
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(
        opening % 2 + document(3, b"same\r\n\r\nWARC/1.0\r\n", more) + document(4, "é\n".encode(), more)))
    archives.convert_arc_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    records = archives.read_warc_archives(spark, str(tmp_path / "warc"))
    assert {r.fetch_id: r.payload for r in records.collect()} == {
        1: None, 2: b"", 3: b"same\r\n\r\nWARC/1.0\r\n", 4: "é\n".encode()}
    pages = {r.fetch_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archives.archived_pages(records).collect()}
    assert pages == {1: ("revisit", 3, 18), 2: ("response", None, 0), 3: ("response", None, 18), 4: ("response", None, 3)}
    assert records.first().date == "2001-02-03T04:05:06Z"


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    vocabulary = fluency.fit_vocabulary(none.select("text"))
    for result in (similarity.similar_text_components(none), packing.pack_documents(none, tokenizer_file), quality.quality_verdicts(none),
                   neighbours.nearest_neighbours(vectors, F.col("id") > 0), mixing.mix_sources(none),
                   fluency.with_fluency(none, vocabulary, fluency.fit_network(none.select("text"), vocabulary)),
                   language.with_language(none, language.fit_languages(none)),
                   personal_data.with_personal_data(none, personal_data.fit_judge(none))):
        assert result.isEmpty()
