"""Status-change detection against a plain Python walk, on generated poll logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridlens.functions.status import TERMINAL_STATUSES
from gridlens.operators import runs

STATUSES = ["Queued", "Running", *TERMINAL_STATUSES]
T0 = dt.datetime(2026, 1, 1)
SCHEMA = ("simulation_id string, execution_id string, observed_at timestamp_ntz, seq bigint, status string, "
          "solution_ids array<string>, received_at timestamp_ntz")

polls = st.lists(
    st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.integers(0, 400), st.sampled_from(STATUSES),
              st.booleans()),
    min_size=1, max_size=40)


def brute_force(rows):
    """Walk each simulation's distinct polls in (observed_at, seq) order."""
    by_sim = {}
    for row in set(rows):
        by_sim.setdefault(row[0], []).append(row)
    out = []
    for sim, items in by_sim.items():
        prev = None
        for sim_id, observed, seq, status in sorted(items, key=lambda r: (r[1], r[2])):
            if prev is None or status != prev:
                out.append((sim_id, observed, seq, status))
            prev = status
            if status in TERMINAL_STATUSES:
                break
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(polls)
def test_changes_match_walk(spark, generated):
    rows, seq = [], 0
    for sim, minute, status, copy in generated:
        seq += 1
        # Polls land in many hours and some share a timestamp; a copy repeats the whole row.
        observed = T0 + dt.timedelta(minutes=minute * 7 % 1500)
        rows.append((sim, observed, seq, status))
        if copy:
            rows.append((sim, observed, seq, status))
    df = spark.createDataFrame([(s, "e", o, q, st_, [], o) for s, o, q, st_ in rows], SCHEMA)
    got = sorted((r.simulation_id, r.observed_at, r.seq, r.status)
                 for r in runs.run_status_changes(df, bucket="hour").collect())
    assert got == brute_force(rows)
