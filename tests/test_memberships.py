"""Model database jobs against expected SQL and built graphs."""

from __future__ import annotations

from collections import deque
from pathlib import Path

import pytest

import gridlens.plans.memberships as jobs
from gridlens.operators import memberships as M
from row_checks import MEDIUM, ODD, SMALL, assert_same_rows, duck_connection, spark_rows, sql_file

PLANS = str(Path(jobs.__file__).parent)
JOBS = {
    "membership_export": jobs.membership_export_job,
    "membership_dangling_edges": jobs.membership_dangling_edges_job,
}


@pytest.mark.parametrize("folder", [SMALL, ODD, MEDIUM], ids=["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_memberships_match_expected_sql(spark, folder, name):
    expected = duck_connection(folder).execute(sql_file(PLANS, name)).df()
    assert_same_rows(spark_rows(JOBS[name](spark, folder)), expected)


def _bfs_closure(edges):
    parents = {}
    for p, c in edges:
        parents.setdefault(c, set()).add(p)
    out = {}
    for obj in parents:
        seen = {}
        queue = deque((p, 1) for p in parents[obj])
        while queue:
            node, d = queue.popleft()
            if node in seen:
                continue
            seen[node] = d
            queue.extend((p, d + 1) for p in parents.get(node, ()))
        for anc, d in seen.items():
            out[(obj, anc)] = d
    return out


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_ancestors_equal_brute_force(spark, folder):
    db = jobs.read_model_database(spark, folder)
    ids = {r.object_id for r in db.objects.select("object_id").collect()}
    edges = {(r.parent_object_id, r.child_object_id) for r in db.memberships.collect()
             if r.parent_object_id in ids and r.child_object_id in ids and r.parent_object_id != r.child_object_id}
    got = {(r.object_id, r.ancestor_id): r.depth for r in M.membership_ancestors(db.memberships, db.objects).collect()}
    assert got == _bfs_closure(edges)
    depth_one = {k for k, d in got.items() if d == 1}
    assert depth_one == {(c, p) for p, c in edges}


def test_ancestors_handle_cycles(spark):
    m = spark.createDataFrame([(1, 0, 0, 0, 1, 2), (2, 0, 0, 0, 2, 3), (3, 0, 0, 0, 3, 1), (4, 0, 0, 0, 3, 3),
                               (5, 0, 0, 0, 1, 2)],
                              "membership_id bigint, parent_class_id bigint, child_class_id bigint, "
                              "collection_id bigint, parent_object_id bigint, child_object_id bigint")
    o = spark.createDataFrame([(1, 0, "a"), (2, 0, "b"), (3, 0, "c")], "object_id bigint, class_id bigint, Name string")
    got = {(r.object_id, r.ancestor_id): r.depth for r in M.membership_ancestors(m, o).collect()}
    assert got == {(2, 1): 1, (3, 2): 1, (1, 3): 1, (3, 1): 2, (1, 2): 2, (2, 3): 2,
                   (1, 1): 3, (2, 2): 3, (3, 3): 3}


@pytest.mark.parametrize("folder", [SMALL, ODD, MEDIUM], ids=["sf0.001", "odd", "sf0.01"])
def test_ancestors_match_expected_sql(spark, folder):
    expected = duck_connection(folder).execute(sql_file(PLANS, "membership_ancestors")).df()
    assert_same_rows(spark_rows(jobs.membership_ancestors_job(spark, folder)), expected)
