"""Spelling variants: every word of a corpus grouped with the frequent word that it differs from by one character.

The vocabulary is an acceptor, a minimal automaton of all words.  Composing it with a transducer that makes one edit and
with the acceptor again gives a machine that accepts exactly the pairs of near words.  The work is split by its initial
states: two near words agree before the edit or after it, so each word goes, read forwards and read backwards, to the
partition of the state that its first half leads to, and each partition's pairs are enumerated on their own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import cut, pieces, read_corpus_table, written

# Words are maximal runs of these letters; only A-Z have a lower-case form here.
LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT = 7, 2
# A form is at least so many times as frequent as the word it stands for.
FORM_RATIO = 10
# One run in so many loses a character: typing errors that the grouping has to find again.
SLIP_EVERY = 31
# Different words counted in a task before they are sent on.
HELD_WORDS = 200_000


def _runs_of(text: str, pattern: re.Pattern) -> Counter:
    # Lower-casing bytes changes A-Z alone.
    return Counter(pattern.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))


def _with_slip(run: str, check: int) -> str:
    if check % SLIP_EVERY:
        return run
    place = check % len(run)
    return run[:place] + run[place + 1:]


def word_counts(docs: DataFrame, with_slips: bool = False, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least that length and count; null texts have none.

    ``with_slips`` drops one character from about every 31st run, chosen by a checksum of ``doc_id`` and the run.
    """
    pattern = re.compile(LETTERS + "{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in pieces(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, n in _runs_of(text.as_py() or "", pattern).items():
                    if with_slips:
                        run = _with_slip(run, zlib.crc32(run.encode(), start))
                    if len(run) >= min_length:
                        held[run] += n
                if len(held) >= HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.string()), "n": pa.array(list(held.values()), pa.int64())})

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _first_halves(min_length: int) -> Column:
    """The partitions of a word: one per length band and reading direction.

    Band ``b`` pairs words of ``min_length + 2b`` or one more characters with words as long or one longer.  Near words
    agree on the first ``head`` characters, or on all that follow the edit, hence on the last ``tail`` ones.
    """
    length, word = F.length("word"), F.col("word")

    def both(band: Column) -> list[Column]:
        head = band + min_length // 2
        tail = band + (min_length - min_length // 2)
        return [F.struct(band.alias("band"), F.lit(False).alias("backwards"), F.substring(word, F.lit(1), head).alias("half")),
                F.struct(band.alias("band"), F.lit(True).alias("backwards"), F.substring(word, -tail, tail).alias("half"))]

    own = F.floor((length - min_length) / 2).cast("int")
    longer = ((length - min_length) % 2 == 0) & (length > min_length)
    return F.when(longer, F.array(*both(own), *both(own - 1))).otherwise(F.array(*both(own)))


class Acceptor:
    """The minimal automaton of a sorted list of words: ``arcs`` per state by character, and the states that accept."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = [{}]
        self.accepts = [False]
        known: dict[tuple, int] = {}
        # States of the last word that may still change, as (state before, character, state).
        path: list[tuple[int, str, int]] = []
        last = ""
        for word in words:
            shared = 0
            while shared < len(last) and shared < len(word) and last[shared] == word[shared]:
                shared += 1
            self._settle(path, shared, known)
            state = path[-1][2] if path else 0
            for character in word[shared:]:
                self.arcs.append({})
                self.accepts.append(False)
                self.arcs[state][character] = len(self.arcs) - 1
                path.append((state, character, len(self.arcs) - 1))
                state = len(self.arcs) - 1
            self.accepts[state] = True
            last = word
        self._settle(path, 0, known)

    def _settle(self, path: list, length: int, known: dict) -> None:
        """Replace states beyond ``length`` by equal ones seen before."""
        while len(path) > length:
            before, character, state = path.pop()
            key = (self.accepts[state], tuple(self.arcs[state].items()))
            self.arcs[before][character] = known.setdefault(key, state)

    def common(self, a: int, b: int, but: str = "") -> list[str]:
        """The strings accepted from both states, without those that begin with ``but``."""
        found = [""] if self.accepts[a] and self.accepts[b] else []
        open_states = [(self.arcs[a][c], self.arcs[b][c], c) for c in self.arcs[a] if c in self.arcs[b] and c != but]
        while open_states:
            a, b, text = open_states.pop()
            way = [text]
            while True:
                if self.accepts[a] and self.accepts[b]:
                    found.append("".join(way))
                further = self.arcs[b]
                shared = [c for c in self.arcs[a] if c in further]
                if len(shared) != 1:
                    break
                way.append(shared[0])
                a, b = self.arcs[a][shared[0]], further[shared[0]]
            open_states += [(self.arcs[a][c], further[c], "".join(way) + c) for c in shared]
        return found

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words that differ by one replaced or one inserted character, once each."""
        open_states = [(0, "")]
        while open_states:
            state, text = open_states.pop()
            way = [text]
            while len(self.arcs[state]) == 1 and not self.accepts[state]:  # no edit can start here
                (character, state), = self.arcs[state].items()
                way.append(character)
            text = "".join(way)
            arcs = list(self.arcs[state].items())
            for i, (character, after) in enumerate(arcs):
                # Of a run of equal characters only the last one counts as the inserted one.
                for rest in self.common(after, state, but=character):
                    yield text + character + rest, text + rest
                for other, other_after in arcs[:i]:
                    for rest in self.common(after, other_after):
                        yield text + character + rest, text + other + rest
                open_states.append((after, text + character))


def _agree_before(a: str, b: str, length: int) -> bool:
    return a[:length] == b[:length]


def _nearest(band: int, backwards: bool, words: dict[str, int], min_length: int) -> Iterator[tuple[str, int, int, str]]:
    """Per word of one partition that has near words in it: their number, and the most frequent one's count and text."""
    turned = sorted(word[::-1] for word in words) if backwards else sorted(words)
    start = commonprefix([turned[0], turned[-1]])
    best: dict[str, tuple[int, int, str]] = {}
    head, shortest = band + min_length // 2, min_length + 2 * band
    for a, b in Acceptor([word[len(start):] for word in turned]).near_pairs():
        a, b = start + a, start + b
        if min(len(a), len(b)) > shortest + 1:
            continue  # both belong to the next band
        if backwards:
            a, b = a[::-1], b[::-1]
            if _agree_before(a, b, head):
                continue  # found when reading forwards
        for word, near in ((a, b), (b, a)):
            number, count, form = best.get(word, (0, 0, ""))
            n = words[near]
            if n > count or (n == count and near < form):
                count, form = n, near
            best[word] = (number + 1, count, form)
    for word, (number, count, form) in best.items():
        yield word, number, count, form


def near_words(vocabulary: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``n_near`` and the most frequent near word (``near_n``, ``near``) of each word that has any.

    ``vocabulary`` holds different words of at least ``min_length`` characters, each with its count ``n``.
    """
    keys = ["band", "backwards", "half"]
    placed = vocabulary.select("word", "n", F.explode(_first_halves(min_length)).alias("k")).select("k.*", "word", "n")

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def partitions():
            key, words = None, {}
            for batch in batches:
                columns = [column.to_pylist() for column in batch.columns]
                for band, backwards, half, word, n in zip(*columns):
                    if (band, backwards, half) != key:
                        if len(words) > 1:
                            yield key, words
                        key, words = (band, backwards, half), {}
                    words[word] = n
            if len(words) > 1:
                yield key, words

        rows: list[tuple] = []
        for (band, backwards, _), words in partitions():
            rows += _nearest(band, backwards, words, min_length)
            if len(rows) >= HELD_WORDS:
                yield _as_batch(rows)
                rows = []
        yield _as_batch(rows)

    found = placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        enumerate_pairs, "word string, number long, count long, form string")
    most = F.max("count")
    return (found.groupBy("word").agg(F.sum("number").alias("n_near"), most.alias("near_n"),
                                      F.min(F.struct((-F.col("count")).alias("c"), "form")).alias("first"))
            .select("word", "n_near", "near_n", F.col("first.form").alias("near")))


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), (), ()]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "number", "count", "form"])


def with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, for the words with a ``form``.

    Counts grow tenfold with every step, so chains are short; each round doubles the steps taken.
    """
    reached = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = further.drop("moved")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, with_slips: bool = False, ratio: int = FORM_RATIO) -> DataFrame:
    """Every word of the corpus with its count, its number of near words, its form and its root.

    A word's form is its most frequent near word (ties: the smallest), if that is at least ``ratio`` times as frequent;
    its root is where the forms lead in the end, the word itself without a form.  An empty corpus gives no rows.
    """
    vocabulary = written(word_counts(docs, with_slips), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    accepted = F.col("near_n") >= ratio * F.col("n")
    rows = written(near.select(
        "word", F.when(accepted, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(accepted, F.col("near_n")).alias("form_n")), "word-forms")
    roots = with_roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    return spelling_variants(read_corpus_table(spark, folder, "documents"), with_slips=True)
