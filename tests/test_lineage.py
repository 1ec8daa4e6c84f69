"""Input lineage and delivery audit: expected SQL, and as-of versions against trying every version."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest

import gridlens.plans.runs as jobs
from gridlens.operators.lineage import versions_in_force
from row_checks import MEDIUM, ODD, SMALL, assert_same_rows, duck_connection, plan_text, spark_rows, sql_file

PLANS = str(Path(jobs.__file__).parent)
JOBS = {"solution_input_lineage": jobs.solution_input_lineage_job, "run_delivery_audit": jobs.run_delivery_audit_job}


@pytest.mark.parametrize("folder", [SMALL, ODD, MEDIUM], ids=["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sql(spark, folder, name):
    assert_same_rows(spark_rows(JOBS[name](spark, folder)), duck_connection(folder).execute(sql_file(PLANS, name)).df())


def test_versions_in_force_equal_trying_every_version(spark):
    rng = random.Random(4)

    def moment():
        return dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 12))

    # Later versions may be committed before earlier ones; "busy" has many.
    versions = [(path, v, moment()) for path, n in (("busy", 200), ("rare", 3)) for v in range(n)]
    asked = [(path, moment()) for path in ("busy", "rare", "unknown") for _ in range(60)] + [(versions[5][0], versions[5][2])] * 2
    got = versions_in_force(spark.createDataFrame(asked, "path string, at timestamp_ntz"),
                            spark.createDataFrame(versions, "path string, version int, committed_at timestamp_ntz"))
    expected = {(p, at, max(v for q, v, t in versions if q == p and t <= at))
                for p, at in asked if any(q == p and t <= at for q, _, t in versions)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_lineage_has_no_nested_loop_join(spark):
    assert "NestedLoop" not in plan_text(jobs.solution_input_lineage_job(spark, SMALL))
