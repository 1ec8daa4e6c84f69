"""Neighbours of vectors that are spread unevenly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gridlens.llm import neighbours


def test_small_tight_groups_still_give_k_neighbours(spark):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(200, 16)), 5, axis=0) + rng.normal(size=(1000, 16)) * 1e-6
    x /= np.sqrt((x**2).sum(axis=1))[:, None]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    index = neighbours.Centroids(x[::5], neighbours._graph(x[::5]), 1.0, 1.1, np.full(200, 5), 168)
    assert 5 * len(neighbours.select_lists(x[0], index)) >= 168
    found = neighbours.nearest_neighbours(vectors, F.col("id") % 50 == 0).groupBy("query_id").count().collect()
    assert len(found) == 20 and all(r["count"] == 20 for r in found)


def test_queries_unlike_most_vectors_find_their_neighbours(spark):
    # Nearly all vectors lie in tight groups, most queries between them, and lengths differ a lot.
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(60, 24)), 100, axis=0) + rng.normal(size=(6000, 24)) * 0.01
    x[::50] = rng.normal(size=(120, 24))
    x *= rng.lognormal(0, 0.7, size=(6000, 1))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, F.col("id") % 50 == 0, 10).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 6000, 50):
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        expected += [(q, int(i)) for i in np.argsort(-score)[:10]]
    assert [(r.query_id, r.vec_id) for r in found] == expected
