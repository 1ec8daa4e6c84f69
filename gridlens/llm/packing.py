"""Packing tokenised documents into fixed-length training sequences by cutting-stock column generation.

Documents are tokenised and cut at multiples of the sequence length; what is left are pieces of many
lengths.  Their length histogram (rounded up to units, so at most 256 classes) is the demand of a cutting-stock
problem: which combinations of piece lengths fill the fewest sequences?  A linear program over filling
patterns is solved by column generation, a knapsack dynamic program pricing new patterns.  The solution is
rounded down, the few left-over pieces are packed greedily, and every ranked piece then looks up its sequence.
Only the histogram and the patterns pass through the driver; both are bounded by the number of classes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.common import pieces, read_corpus_table, worker_cache, written

CLASSES = 256
MOST_COLUMNS = 20_000  # pricing rounds; the patterns found so far are always a valid plan
END_OF_DOCUMENT = 1
# Pieces ranked together in one task.
RANKED_TOGETHER = 50_000
# Words whose ids are looked up, not worked out again; in two halves, the newer of which keeps what is still in use.
WORDS_REMEMBERED = 300_000
# Words given to the tokenizer as one text.
WORDS_TOGETHER = 1000
# UTF-8 bytes of the characters for which composing and lower-casing work letter by letter and white space means the same
# to Python and to the tokenizer (up to U+017F, but for U+0130), so a text of these can be tokenised word by word.
USUAL = bytes([*range(9, 14), *range(32, 192), *range(0xC2, 0xC6)])
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids array<int>, ids_crc32 bigint, doc_tokens bigint"


def _is_usual(text: str) -> bool:
    raw = text.encode()
    return not raw.translate(None, USUAL) and "İ".encode() not in raw and b"<|" not in raw


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes; repeated words are looked up, not tokenised again."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Ids that end a word, if the tokenizer marks them.
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _tokenise(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokenise_letters(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of nothing but letters: many are tokenised as one text, and cut apart where a word ends."""
        for k in range(0, len(words), WORDS_TOGETHER):
            some = words[k:k + WORDS_TOGETHER]
            ids, = self._tokenise([" ".join(some)])
            stops = (4 * np.flatnonzero(self.ends[np.frombuffer(ids, dtype="<u4")]) + 4).tolist()
            if len(stops) == len(some) and stops[-1] == len(ids):
                yield from (ids[start:stop] for start, stop in zip([0, *stops], stops))
            else:
                yield from self._tokenise(some)

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > WORDS_REMEMBERED // 2:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        new = words.difference(known)
        again = new.intersection(older)
        known.update((w, older[w]) for w in again)
        new -= again
        # "word," is the word and its comma; a run of several marks is one token and stays whole.
        marked = [w for w in new if w[-1] in ",." and w[-2:-1].isalpha()]
        parts = new.difference(marked).union([w[:-1] for w in marked], [w[-1] for w in marked]).difference(known)
        letters = [w for w in parts if w.isalpha()]
        others = list(parts.difference(letters))
        known.update(zip(letters, self._tokenise_letters(letters)))
        known.update(zip(others, self._tokenise(others)))
        known.update([(w, known[w[:-1]] + known[w[-1]]) for w in marked])

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.lower().split() if _is_usual(t) else None for t in texts]
        self._learn(set().union(*filter(None, split)))
        whole = iter(self._tokenise([t for t, words in zip(texts, split) if words is None]))
        return [next(whole) if words is None else b"".join(map(self.known.__getitem__, words)) for words in split]


def _cut_documents(definition: str, length: int):
    """Arrow function: documents to pieces of at most ``length`` ids."""
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache("tokenizers")
        key = zlib.crc32(definition.encode())
        tokenizer = cache.get(key) or cache.setdefault(key, WordTokenizer(definition))
        for batch in pieces(batches):
            rows, values = [], []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(texts)):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    part = ids[at:at + 4 * length]
                    values.append(part)
                    rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            doc, start, size, crc, total = (pa.array(c, pa.int64()) for c in zip(*rows))
            offsets = np.concatenate(([0], np.cumsum(size.to_numpy()))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), dtype="<i4")))
            yield pa.RecordBatch.from_arrays([doc, start, size, ids, crc, total],
                                             ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"])
    return run


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits: an unbounded knapsack by dynamic programming."""
    price = np.full(capacity + 1, -np.inf)  # by size
    price[sizes] = prices
    place = dict(zip(sizes.tolist(), range(len(sizes))))
    # From the largest room to none, so that the rooms left by pieces of rising size lie in a row.
    worth, choice, best = np.zeros(capacity + 1), [0] * (capacity + 1), 0.0
    for c in range(1, capacity + 1):
        options = worth[capacity + 1 - c:] + price[1:c + 1]
        k = options.argmax()
        value = options.item(k)
        if value > best + 1e-12:
            best, choice[c] = value, int(k) + 1
        worth[capacity - c] = best
    pattern, c = np.zeros(len(sizes)), capacity
    while c > 0:
        if choice[c]:
            pattern[place[choice[c]]] += 1
        c -= choice[c] or 1
    return best, pattern


def filling_patterns(demand: dict[int, int], capacity: int = CLASSES) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces by size) and how often to use each, so that every piece of ``demand`` is placed once.

    The linear program's solution rounded down; left-over pieces are packed largest first.
    """
    sizes = np.array(sorted(k for k, n in demand.items() if n), dtype=np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[int(k)] for k in sizes], dtype=float)
    basis = np.diag((capacity // sizes).astype(float))
    inverse, used = np.diag(1 / np.diag(basis)), wanted / np.diag(basis)
    for _ in range(MOST_COLUMNS):
        value, pattern = _best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + 1e-7:
            break
        direction = inverse @ pattern
        ratios = np.where(direction > 1e-9, used / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratios.argmin())
        used = np.maximum(used - ratios[out] * direction, 0)
        used[out] = ratios[out]
        basis[:, out] = pattern
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
    left, plan = wanted.astype(np.int64), []
    for column, times in zip(basis.T.astype(np.int64), np.floor(used + 1e-9).astype(np.int64)):
        has = column > 0
        times = min(int(times), int((left[has] // column[has]).min()))
        if times:
            left -= times * column
            plan.append(({int(s): int(n) for s, n in zip(sizes, column) if n}, times))
    while left.any():
        room, pattern = capacity, {}
        for i in range(len(sizes) - 1, -1, -1):
            n = min(int(left[i]), room // int(sizes[i]))
            if n:
                pattern[int(sizes[i])] = n
                room -= n * int(sizes[i])
        times = min(int(left[np.searchsorted(sizes, s)]) // n for s, n in pattern.items())
        for s, n in pattern.items():
            left[np.searchsorted(sizes, s)] -= times * n
        plan.append((pattern, times))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each size and pattern: the ranks served, the first sequence and the pieces per sequence."""
    rows, served, sequence = [], {}, 0
    for pattern, times in plan:
        for size, n in pattern.items():
            first = served.get(size, 0)
            served[size] = first + n * times
            rows.append((size, first, served[size], sequence, n))
        sequence += times
    return rows


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, id_column: str = "doc_id",
                   text: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece: where it comes from, its token ids, and its place in a training sequence.

    A document's ids are those of its whole text and a closing id; a null or empty text is that id alone.  Columns:
    ``doc_id``, ``start`` and ``length`` within the document, ``ids``, ``ids_crc32`` (of little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.  No sequence exceeds ``length`` ids.
    Repeated rows are packed as separate documents; other columns are ignored.  ``with_ids=False`` leaves out ``ids``.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    unit = -(-length // CLASSES)
    cut = written(texts.mapInArrow(_cut_documents(definition, length), PIECE_SCHEMA)
                  .withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    # Places are found without the token ids, which are by far the largest column and join last.
    sized = cut.drop("ids").withColumn("_size", F.ceil(F.col("length") / unit).cast("int"))
    demand = {r["_size"]: r["count"] for r in sized.groupBy("_size").count().collect()}
    groups = max(1, sum(demand.values()) // RANKED_TOGETHER)
    places = spark.createDataFrame(_places(filling_patterns(demand, length // unit)),
                                   "_size int, _first bigint, _end bigint, _sequence bigint, _each bigint")

    # Ranks within a size, counted group by group so that a very common size is no single task's work.
    sized = sized.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("_size").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sized.groupBy("_size", "_group").count().select(
        "_size", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_size", "_group").orderBy("doc_id", "start", "ids_crc32")
    ranked = (sized.withColumn("_rank", F.row_number().over(within) - 1).join(bases, ["_size", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_base")))
    placed = ranked.join(F.broadcast(places), "_size").where("_rank >= _first and _rank < _end").withColumns({
        "sequence_id": F.expr("_sequence + (_rank - _first) div _each"), "_slot": F.expr("(_rank - _first) % _each")})
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_slot")
               .rowsBetween(Window.unboundedPreceding, -1))
    packed = placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    if with_ids:
        packed = packed.join(cut.select("_piece", "ids"), "_piece")
    return packed.select("doc_id", "start", "length", *(["ids"] if with_ids else []), "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; ids are given by their checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_corpus_table(spark, folder, "documents"), tokenizer, with_ids=False)
