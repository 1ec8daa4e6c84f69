"""Exact Jaccard join on word shingles by T-occurrence search.

Two texts link when their shingle sets overlap enough.  The join never compares texts at random:

1. equal sets collapse into one;
2. shingles have one global order.  Two linked sets must share several shingles near its start, so each
   set shows only that prefix, and pairs that share too little of it can't link at all;
3. the few remaining pairs form clusters.  Inside a cluster, and in blocks of
   bounded size if it is large, inverted lists are searched by DivideSkip: the short lists of a set's
   shingles are merged and counted, the long ones are probed by binary search, and the sets that reach
   the required overlap are its partners.

Only the spanning links of a block leave it, so large groups of near copies don't grow quadratically.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import cut, give_back_memory, pieces, read_corpus_table, utf8, worker_cache, written
from gridlens.llm.components import connected_components

# Share of a set's size by which its prefix is longer than one common shingle needs; linked sets then
# have about this share of their shingles in common within the prefixes.
SLACK = 0.05
# Sets that show a shingle, up to which all pairs of them are counted.
FEW = 8
# Shingles in one block of a cluster, so that a search takes the same memory for short and long texts.
BLOCK = 2_000_000
# Texts whose repeated shingles count as frequent; these come last in the global order.  Only speed depends on it.
SAMPLE_TEXTS = 2000
MOST_FREQUENT = 200_000
# Clustered texts are fetched by a broadcast of their ids up to this many, by a shuffled join beyond.
MOST_BROADCAST_IDS = 1_000_000


def _hash_tables(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values for bytes, and the powers and inverse powers of an odd base modulo 2**64."""
    cache = worker_cache("shingle hashes")
    if len(cache.get("powers", ())) < length:
        size = 1 << max(17, (length - 1).bit_length())
        base = 0x9E3779B97F4A7C15 | 1
        cache["bytes"] = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for name, factor in (("powers", base), ("inverses", pow(base, -1, 2**64))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            cache[name] = np.cumprod(steps, dtype=np.uint64)
    return cache["bytes"], cache["powers"], cache["inverses"]


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer words than ``width`` has its
    whole word sequence as its one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    joined = np.frombuffer(b" ".join(words), dtype=np.uint8)
    values, powers, inverses = _hash_tables(len(joined) + 1)
    total = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(values[joined] * powers[:len(joined)], dtype=np.uint64, out=total[1:])
    gaps = np.flatnonzero(joined == 32)
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(joined)]))
    n = max(1, len(words) - width + 1)
    first, last = starts[:n], ends[-n:]
    h = (total[last] - total[first]) * inverses[first]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return np.unique(h)


def _fingerprints(percent: int, width: int, frequent: np.ndarray, kind: str):
    """Arrow function: per text its set's size and id, with its prefix (``prefix``) or whole set (``set``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, names, shown = [], [], []
            for text in utf8(batch.column(1)):
                found = shingle_set(text, width)
                n = len(found)
                sizes.append(n)
                names.append(int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True))
                if kind == "prefix" and n:
                    if len(frequent):
                        common = frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] == found
                        found = np.concatenate((found[~common], found[common]))
                    found = found[:n + math.ceil(-percent * n / 100) + 1 + int(SLACK * n)]
                shown.append(found)
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in shown]))).astype(np.int32)
            values = np.concatenate(shown).view(np.int64) if shown else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["id", "n", "set_id", "shingles"])
    return run


def _frequent_shingles(texts: DataFrame, percent: int, width: int) -> np.ndarray:
    """Shingles found in at least two of a bounded sample of different texts."""
    sample = texts.limit(SAMPLE_TEXTS).mapInArrow(_fingerprints(percent, width, np.empty(0, np.uint64), "set"), _SCHEMA)
    shared = (sample.dropDuplicates(["set_id"]).select(F.explode("shingles").alias("s")).groupBy("s").count()
              .where("count > 1").orderBy(F.desc("count"), "s").limit(MOST_FREQUENT))
    return np.sort(np.array([r.s for r in shared.collect()], dtype=np.int64).view(np.uint64))


_SCHEMA = "id bigint, n bigint, set_id bigint, shingles array<bigint>"


def _inverted_lists(sets: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles found in two sets or more, where each one's list starts and ends, and the lists: places of sets, rising."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order
    same = tokens[1:] == tokens[:-1]
    shared = np.append(same, False)
    shared[1:] |= same
    tokens, owners = tokens[shared], owners[shared]
    starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])[:len(tokens)])
    return tokens[starts], starts, np.append(starts[1:], len(tokens))[:len(starts)], owners


def divide_skip(sets: list[np.ndarray], percent: int, groups: list[int]) -> list[tuple[int, int]]:
    """Spanning links between the given sets (of different groups, if there are two): T-occurrence search.

    Sets come in order of size.  Each one looks for smaller ones, skipping those it is already connected with.
    """
    sizes = np.array([len(s) for s in sets])
    keys, starts, ends, owners = _inverted_lists(sets, sizes)
    if not len(keys):
        return []
    parent = list(range(len(sets)))
    across = len(set(groups)) == 2

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for q in range(1, len(sets)):
        n = len(sets[q])
        smallest = int(np.searchsorted(sizes, math.ceil(percent * n / 100)))
        if smallest >= q:
            continue
        at = np.minimum(np.searchsorted(keys, sets[q]), len(keys) - 1)
        at = at[keys[at] == sets[q]]
        lengths = ends[at] - starts[at]
        # Least overlap with any smaller partner: percent * (n + m) / (100 + percent) for the least size m.
        need = -(-percent * (n + int(sizes[smallest])) // (100 + percent))
        if len(at) < need:
            continue
        order = np.argsort(lengths, kind="stable")
        long = min(need - 1, int(need / (0.01 * math.log2(int(lengths.max()) + 1) + 1)))
        short = order[:len(order) - long]
        merged = np.concatenate([owners[starts[i]:ends[i]] for i in at[short]])
        counts = np.bincount(merged[(merged >= smallest) & (merged < q)], minlength=q)
        for c in np.flatnonzero(counts >= max(1, need - long)):
            if across and groups[c] == groups[q] or root(int(c)) == root(q):
                continue
            overlap = int(counts[c])
            if long:
                wanted = keys[at[order[len(order) - long:]]]
                place = np.minimum(np.searchsorted(sets[c], wanted), len(sets[c]) - 1)
                overlap += int((sets[c][place] == wanted).sum())
            if 100 * overlap >= percent * (n + int(sizes[c]) - overlap):
                parent[root(q)] = root(int(c))
                links.append((int(c), q))
    return links


def _search(percent: int):
    def run(unit: pa.Table) -> pa.Table:
        # Sets stay views of the Arrow buffers: a large unit is not copied into objects.
        sets = [np.asarray(chunk.values)[start:end].view(np.uint64) for chunk in unit["shingles"].chunks
                for start, end in zip(chunk.offsets[:-1].to_pylist(), chunk.offsets[1:].to_pylist())]
        names, blocks = np.asarray(unit["set_id"]), np.asarray(unit["block"])
        order = np.lexsort((names, np.asarray(unit["n"])))
        found = divide_skip([sets[i] for i in order], percent, blocks[order].tolist())
        ends = names[order][np.array(found, dtype=np.int64).reshape(-1, 2)]
        if len(sets) > 1000:
            give_back_memory()
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})
    return run


def _units(clusters: DataFrame, percent: int) -> DataFrame:
    """Sets with the search units they belong to: a whole small cluster, or pairs of blocks of a large one.

    Blocks follow set size, and only blocks whose sizes allow a link meet.  They are laid out from the count of sets of
    each size; sets of one size are spread by hash over the blocks that these take, so no task sorts a cluster.
    """
    of_size = clusters.groupBy("root", "n").agg((F.count("*") * F.col("n")).alias("length"))
    before = F.sum("length").over(_window("root", "n")) - F.col("length")
    of_size = cut(of_size.withColumn("before", before))
    if of_size.count() <= MOST_BROADCAST_IDS:
        of_size = F.broadcast(of_size)
    place = F.col("before") + F.col("length") * (F.pmod(F.xxhash64("set_id"), F.lit(1 << 20)) / (1 << 20))
    by_size = cut(clusters.join(of_size, ["root", "n"]).select("set_id", "n", "root", F.floor(place / BLOCK).cast("int").alias("block")))
    blocks = by_size.groupBy("root", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    other = blocks.select("root", F.col("block").alias("next"), F.col("low").alias("next_low"))
    meet = (blocks.join(other, "root")
            .where((F.col("next") >= F.col("block")) & (100 * F.col("high") >= percent * F.col("next_low")))
            .select("root", F.col("block").alias("first"), "next"))
    sides = meet.select("root", "first", "next", F.explode(F.array_distinct(F.array("first", "next"))).alias("block"))
    return by_size.join(sides, ["root", "block"])


def _window(key: str, *order: str):
    from pyspark.sql import Window
    return Window.partitionBy(key).orderBy(*order)


def _possible_links(shared: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``-``b`` that connect all sets with enough prefix shingles in common.

    For shingles that few sets show, each pair's common ones are counted.  What two sets have in common beyond that is at most
    what either shows of the frequent ones.  Pairs that meet in frequent shingles alone are connected through these.
    """
    least = 1 + F.floor(SLACK * F.ceil(percent * F.ceil(percent * F.col("n") / 100) / 100))
    able = cut(shared.groupBy("set_id", "n").agg(F.count("*").alias("all"), F.count_if(F.col("size") > FEW).alias("often"))
               .withColumn("least", least).where(F.col("all") >= F.col("least")).select("set_id", "often", "least"))
    sides = [able.select(F.col("set_id").alias(x), F.col("often").alias(f"often_{x}"), F.col("least").alias(f"least_{x}")) for x in "ab"]
    busy = able.where(F.col("often") >= F.col("least")).select("set_id")
    if able.count() <= MOST_BROADCAST_IDS:
        sides, busy = [F.broadcast(side) for side in sides], F.broadcast(busy)
    pairs = shared.where(F.size("next") > 0).select(F.col("set_id").alias("a"), F.explode("next").alias("b"))
    for side, x in zip(sides, "ab"):
        pairs = pairs.join(side.select(x), x, "left_semi")
    pairs = pairs.groupBy("a", "b").count()
    for side, x in zip(sides, "ab"):
        pairs = pairs.join(side, x)
    pairs = pairs.where(F.col("count") + F.least("often_a", "often_b") >= F.greatest("least_a", "least_b")).select("a", "b")
    through = (shared.where(F.col("size") > FEW).join(busy, "set_id", "left_semi")
               .select(F.col("set_id").alias("a"), F.min("set_id").over(_all_rows("s")).alias("b")))
    return pairs.unionByName(through)


def similar_text_components(docs: DataFrame, percent: int = 85, width: int = 4, id_column: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the least id reachable over links.

    Two texts link when ``100 * |intersection| >= percent * |union|`` of their sets of ``width``-word shingles.
    Null, empty and blank texts have no shingles, link with nothing and are their own component.  Repeated rows
    each get a row; equal texts always share a component.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    frequent = _frequent_shingles(texts, percent, width)
    prints = written(texts.mapInArrow(_fingerprints(percent, width, frequent, "prefix"), _SCHEMA), "shingle-prefixes")

    different = prints.where("n > 0").select("set_id", "n", "shingles").dropDuplicates(["set_id"])
    shown = different.select("set_id", "n", F.explode("shingles").alias("s"))
    ids = _all_rows("s")
    shared = shown.withColumn("size", F.count("*").over(ids)).where("size > 1")
    shared = written(shared.withColumn("next", F.when(F.col("size") <= FEW, F.collect_list("set_id").over(
        _window("s", "set_id").rowsBetween(1, FEW - 1)))), "shared-shingles")
    clusters = connected_components(_possible_links(shared, percent))
    clusters = clusters.select(F.col("node").alias("set_id"), "root")

    chosen = cut(prints.select("id", "n", "set_id").join(clusters, "set_id").groupBy("set_id", "n", "root")
                 .agg(F.min("id").alias("id")))
    wanted = chosen.select("id").distinct()
    if chosen.count() <= MOST_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = (texts.join(wanted, "id").mapInArrow(_fingerprints(percent, width, frequent, "set"), _SCHEMA)
            .dropDuplicates(["set_id"]).select("set_id", "shingles"))
    units = _units(chosen.select("set_id", "n", "root"), percent).join(sets, "set_id")
    links = units.groupBy("root", "first", "next").applyInArrow(_search(percent), "a bigint, b bigint")
    linked = connected_components(links)

    rows = prints.select("id", "n", "set_id").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
    # A text without shingles is alone: its own id, kept apart from the ids of sets.
    rows = rows.withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "set_id")))
    smallest = rows.where("n > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return rows.join(smallest, "root", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def drop_similar(docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that with the least id, of each component.

    Rows are told apart by id and text, so documents that share an id, or have none, are judged each by its own text.
    Texts without words link with nothing and stay.
    """
    keyed = docs.withColumn("_key", F.xxhash64(id_column, text))
    found = written(similar_text_components(keyed, percent, width, "_key", text), "components").where("n_shingles > 0")
    named = keyed.select("_key", F.col(id_column).alias("id")).distinct()
    members = cut(found.select("_key", "component_id").distinct().join(named, "_key"))
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "_key")).alias("least"))
    extra = members.join(first.select(F.col("least._key").alias("_key")), "_key", "left_anti").select("_key")
    if extra.count() <= MOST_BROADCAST_IDS:
        extra = F.broadcast(extra)
    kept = keyed.join(extra, "_key", "left_anti")
    if not found.groupBy("_key").count().where("count > 1").isEmpty():
        # Of rows with the same id and text one stays.
        kept = kept.withColumn("_own", F.when(F.col(text).rlike(r"[^\x20\x09-\x0D]"), 0).otherwise(F.monotonically_increasing_id()))
        kept = kept.dropDuplicates(["_key", "_own"])
    return kept.select(*docs.columns)


def _all_rows(key: str):
    from pyspark.sql import Window
    return Window.partitionBy(key)


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-equal documents: four-word shingles, similarity of 0.85 or more."""
    return similar_text_components(read_corpus_table(spark, folder, "documents"))
