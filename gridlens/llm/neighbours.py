"""Nearest neighbours by inner product over balanced posting lists.

Vectors are grouped around centroids into posting lists.  A vector near a boundary is copied to the lists on the other side, so
few lists have to be read for a query.  The centroids sit in memory as a graph: a query walks it from the nearest
found so far and selects every list whose centroid is at most a fixed ratio farther than the closest one, and the next closest
until the lists surely hold enough vectors.  That ratio is the smallest that reaches the wanted recall on a sample.

An exact check follows, since a sample can't tell where every query's neighbours lie.  No vector of a list has a larger inner product
than its centroid's plus the list's radius times the query's length; every list that could hold one of the nearest by this bound is
read too.  Lists are stored in shelves of bounded size.  A query goes to each shelf once, and brings back one short table of matches.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.common import ROWS_AT_A_TIME, give_back_memory, read_corpus_table, written

MOST_FITTED = 20_000  # vectors that the centroids and the ratio are fitted on
MOST_LISTS = 2048
LIST_SIZE = 200
COPIES = 4
BOUNDARY = 1.1  # a vector is copied to lists at most this many times farther than its own
LINKS = 16
SHELF_VALUES = 2_000_000  # vector components that one task holds of either side


class Centroids(NamedTuple):
    """Centroids in the space where the closest point has the largest inner product, their graph, the ratio, and the lists' lengths."""

    points: np.ndarray
    links: np.ndarray
    longest: float
    ratio: float
    sizes: np.ndarray
    enough: int = 0  # entries that a query's lists hold together at least, if there are as many


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """One more coordinate gives every vector the same length, so nearness follows the inner product."""
    return np.hstack([x, np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0))[:, None]])


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T, 0)


def _cluster(x: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """K-means with a penalty on crowded clusters, for lists of similar length."""
    rng = np.random.default_rng(11)
    points = x[rng.choice(len(x), lists, replace=False)].copy()
    crowd = np.zeros(lists)
    for _ in range(rounds):
        distance = _squares(x, points)
        own = (distance + crowd * distance.min(axis=1).mean()).argmin(axis=1)
        sizes = np.bincount(own, minlength=lists)
        crowd = 0.5 * crowd + 0.1 * np.clip(sizes * lists / len(x) - 1, -1, 3)
        sums = np.zeros_like(points)
        np.add.at(sums, own, x)
        points[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return points


def _graph(points: np.ndarray) -> np.ndarray:
    """Each centroid's nearest others and its successor in a ring, which keeps the graph connected."""
    near = np.argsort(_squares(points, points), axis=1)[:, 1:LINKS + 1]
    return np.hstack([near, (np.arange(len(points))[:, None] + 1) % len(points)])


def select_lists(query: np.ndarray, index: Centroids) -> list[int]:
    """Lists within the index's ratio of the closest centroid, and more if these are short, by a best-first walk over the graph."""
    def measure(nodes: np.ndarray) -> np.ndarray:
        return np.sqrt(((index.points[nodes] - query) ** 2).sum(axis=1))

    start = np.arange(0, len(index.points), max(1, len(index.points) // 16))
    seen = np.zeros(len(index.points), dtype=bool)
    seen[start] = True
    waiting = list(zip(measure(start).tolist(), start.tolist()))
    heapq.heapify(waiting)
    found, closest, beyond, held = [], waiting[0][0], 0, 0
    while waiting and (beyond < 2 * LINKS or held < index.enough):
        distance, node = heapq.heappop(waiting)
        closest = min(closest, distance)
        beyond = beyond + 1 if distance > index.ratio * closest else 0
        found.append((distance, node))
        held += index.sizes[node]
        new = index.links[node][~seen[index.links[node]]]
        if len(new):
            new = np.unique(new)
            seen[new] = True
            for pair in zip(measure(new).tolist(), new.tolist()):
                heapq.heappush(waiting, pair)
    chosen, held = [], 0
    for distance, node in sorted(found):
        if distance > index.ratio * closest and held >= index.enough:
            break
        chosen.append(node)
        held += index.sizes[node]
    return chosen


def assign_lists(x: np.ndarray, points: np.ndarray, between: np.ndarray | None = None) -> list[list[int]]:
    """Lists of each lifted vector: the closest, and others nearly as close that lie in another direction."""
    distance = _squares(x, points)
    between = _squares(points, points) if between is None else between
    order = np.argpartition(distance, min(4 * COPIES, len(points)) - 1, axis=1)[:, :4 * COPIES]
    order = np.take_along_axis(order, np.argsort(np.take_along_axis(distance, order, axis=1), axis=1), axis=1)
    chosen = []
    for row, candidates in zip(distance, order):
        mine = [int(candidates[0])]
        for c in candidates[1:]:
            if len(mine) == COPIES or row[c] > BOUNDARY**2 * row[mine[0]]:
                break
            if all(between[c, m] > 0.5 * row[c] for m in mine):
                mine.append(int(c))
        chosen.append(mine)
    return chosen


def fit_centroids(sample: np.ndarray, total: int, longest: float, k: int, recall: float) -> Centroids:
    """Centroids for ``total`` vectors from a sample, with the least ratio that finds ``recall`` of its neighbours."""
    lists = int(np.clip(total // LIST_SIZE, 1, min(MOST_LISTS, max(1, len(sample) // 8))))
    x = _lifted(sample, longest)
    points = _cluster(x, lists)
    index = Centroids(points, _graph(points), longest, 1.0, np.zeros(lists, dtype=int))
    if lists == 1:
        return index
    asked = sample[np.random.default_rng(5).choice(len(sample), min(200, len(sample)), replace=False)]
    nearest = np.argsort(-(asked @ sample.T), axis=1)[:, 1:k + 1]
    members = assign_lists(x, points)
    distance = np.sqrt(_squares(np.hstack([asked, np.zeros((len(asked), 1))]), points))
    relative = distance / distance.min(axis=1)[:, None]
    # The ratio at which each true neighbour is found, by the best placed of its lists.
    needed = np.array([min(relative[q][members[n]]) for q, row in enumerate(nearest) for n in row])
    return index._replace(ratio=float(np.quantile(needed, recall)) + 1e-9)


def _usable(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Finite, non-zero vectors of the most common length, in double precision."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()
                      & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists("v", lambda x: x != 0))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (lengths.n if lengths else 0))


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of vectors of one length as a matrix, without a Python object for each."""
    joined = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(joined.flatten()).reshape(len(joined), -1)


def _post(index: Centroids):
    """Arrow function: vectors to an entry for each of their lists; ``reach`` is the distance to the first one's centroid, null in copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between = _squares(index.points, index.points)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                x = _rows(part.column(1))
                lists = assign_lists(_lifted(x, index.longest), index.points, between)
                reach = np.sqrt(((x - index.points[[mine[0] for mine in lists], :-1]) ** 2).sum(axis=1))
                entries = part.take(pa.array(np.repeat(np.arange(len(x)), [len(mine) for mine in lists])))
                yield pa.RecordBatch.from_arrays(
                    [*entries.columns, pa.array([c for mine in lists for c in mine], pa.int32()),
                     pa.array([r if c == mine[0] else None for r, mine in zip(reach.tolist(), lists) for c in mine], pa.float64())],
                    ["id", "v", "list", "reach"])
    return run


def _ask(index: Centroids, sample: np.ndarray, k: int):
    """Arrow function: queries with the lists that they select, and ``least``, which their ``k`` nearest surely reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                x = _rows(part.column(1))
                lists = [select_lists(q, index) for q in np.hstack([x, np.zeros((len(x), 1))])]
                # The sample may hold the query itself, so one more is counted.
                least = np.full(len(x), -np.inf)
                if len(sample) > k:
                    least = np.concatenate([np.partition(x[i:i + 64] @ sample.T, len(sample) - k - 1, axis=1)[:, len(sample) - k - 1]
                                            for i in range(0, len(x), 64)])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(lists, pa.list_(pa.int32())), pa.array(least)],
                                                 ["id", "v", "lists", "least"])
        give_back_memory()
    return run


def best_matches(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` largest scores among the matches found, ties to the smaller id, each id once."""
    order = np.lexsort((ids, -scores, query))
    # The copies of a vector have the same score, so they follow each other.
    repeated = np.append(False, (query[order][1:] == query[order][:-1]) & (ids[order][1:] == ids[order][:-1]))[:len(order)]
    order = order[~repeated]
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _search(k: int, index: Centroids, radius: np.ndarray):
    """Arrow function: some queries and a shelf of lists to each query's best matches there."""
    most = 4_000_000  # matches kept before only the best of them stay

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if queries.num_rows and vectors.num_rows:
            q, own, least = _rows(queries["v"]), np.asarray(queries["id"]), np.asarray(queries["least"]).copy()
            x, ids = _rows(vectors["v"]), np.asarray(vectors["id"])
            lists, first = np.asarray(vectors["list"]), np.asarray(vectors["reach"].is_valid())
            length = np.sqrt((q**2).sum(axis=1))
            selected = np.zeros((len(q), len(radius)), dtype=bool)
            chosen = queries["lists"].combine_chunks()
            selected[np.repeat(np.arange(len(q)), np.asarray(chosen.value_lengths())), np.asarray(chosen.flatten())] = True
            order = np.argsort(lists, kind="stable")
            waiting, held = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))], 0
            for entries in np.split(order, np.flatnonzero(np.diff(lists[order])) + 1):
                number = lists[entries[0]]
                # Rounding differs between ways to sum, so the bounds leave some room.
                room = 1e-9 * length * (index.longest + 1e-300)
                able = q @ index.points[number, :-1] + length * radius[number] >= least - room
                # A list read only for the check need not repeat the copies that lie first in another one.
                for asking, here in ((np.flatnonzero(selected[:, number]), entries),
                                     (np.flatnonzero(able & ~selected[:, number]), entries[first[entries]])):
                    for at in range(0, len(asking), 1024):
                        some = asking[at:at + 1024]
                        for start in range(0, len(here), 256):
                            near = here[start:start + 256]
                            a, b = np.divmod(np.flatnonzero(q[some] @ x[near].T >= (least - room)[some, None]), len(near))
                            a, b = some[a], near[b]
                            a, b = a[own[a] != ids[b]], b[own[a] != ids[b]]
                            waiting.append((a, ids[b], (q[a] * x[b]).sum(axis=1)))
                            held += len(a)
                            if held > most:
                                waiting, held = [_best(waiting, k, least)], 0
            a, b, scores = _best(waiting, k, least)
            found = [own[a], b, scores]
        give_back_memory()
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))
    return run


def _best(found: list[tuple], k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best matches of all tables; queries with ``k`` of them need no worse ones, so ``least`` rises."""
    query, ids, scores = (np.concatenate(part) for part in zip(*found))
    best = best_matches(query, ids, scores, k)
    query, ids, scores = query[best], ids[best], scores[best]
    full = np.flatnonzero(np.bincount(query, minlength=len(least)) == k)
    last = np.searchsorted(query, full, side="right") - 1
    least[full] = np.maximum(least[full], scores[last])
    return query, ids, scores


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.1, id_column: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest of all vectors for each row with ``is_query`` (a condition on the column ``id``), nearest first.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision.  Ties go to the
    smaller id.  A row is no candidate for itself.  Null and zero vectors, and those with null or non-finite components, take no part;
    of repeated ids one row counts.  Other columns are ignored.  ``recall`` is the share of neighbours expected in the lists that a
    query selects; the check finds the others, so it changes the speed and not the result.
    """
    usable = written(_usable(vectors, id_column, vector).dropDuplicates(["id"]), "vectors")
    total, width, longest = usable.agg(F.count("*"), F.max(F.size("v")),
                                       F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    equal = Window.partitionBy("v").orderBy("id")
    kept = usable.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k + 1).drop("_n")
    share = min(1.0, MOST_FITTED / max(1, total))
    rows = kept.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).orderBy("id").select("v").collect()
    if not rows:
        rows = kept.orderBy("id").select("v").limit(MOST_FITTED).collect()
    if not rows:
        return usable.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"),
                             F.lit(0.0).alias("score")).limit(0)
    sample = np.array([r.v for r in rows])
    index = fit_centroids(sample, total, longest, k, recall)
    posted = written(kept.mapInArrow(_post(index), "id bigint, v array<double>, list int, reach double"), "posting-lists")
    radius = np.zeros(len(index.points))
    for number, n, reach in posted.groupBy("list").agg(F.count("*"), F.max("reach")).collect():
        index.sizes[number], radius[number] = n, reach or 0.0
    # A vector is in at most COPIES lists, so these hold more than k others.
    index = index._replace(enough=2 * COPIES * (k + 1))
    asked = written(usable.where(is_query).mapInArrow(_ask(index, sample, k), "id bigint, v array<double>, lists array<int>, least double"),
                    "queries")
    # Lists lie on the shelves in order, a long one on several; every block of queries meets every shelf once.
    size = max(1, SHELF_VALUES // width)
    before = np.cumsum(index.sizes) - index.sizes
    shelves, blocks = -(-int(index.sizes.sum()) // size), max(1, -(-asked.count() // size))
    places = posted.sparkSession.createDataFrame(
        [(i, int(b), int(n)) for i, (b, n) in enumerate(zip(before, index.sizes))], "list int, _before bigint, _size bigint")
    place = F.col("_before") + F.pmod(F.xxhash64("id"), F.col("_size"))
    left = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "shelf", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))))
    right = posted.join(F.broadcast(places), "list").withColumn("shelf", F.floor(place / size).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    unit = ["shelf", "block"]
    found = (left.select(*unit, "id", "v", "lists", "least").groupBy(*unit)
             .cogroup(right.select(*unit, "id", "v", "list", "reach").groupBy(*unit))
             .applyInArrow(_search(k, index, radius), "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_corpus_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)
