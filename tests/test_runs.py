"""Run-status jobs against expected SQL, plus edge cases on hand-built logs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

import gridlens.plans.runs as jobs
from gridlens.operators import runs
from row_checks import MEDIUM, assert_same_rows, spark_rows

PLANS = str(Path(jobs.__file__).parent)

JOBS = {
    "run_status_changes": jobs.run_status_changes_job,
    "run_current_status": jobs.run_current_status_job,
    "execution_progress": jobs.execution_progress_job,
    "successful_solutions": jobs.successful_solutions_job,
    "finished_execution_solutions": jobs.finished_execution_solutions_job,
    "new_runs": jobs.new_runs_job,
    "run_status_durations": jobs.run_status_durations_job,
}


def _log(spark, rows):
    schema = ("simulation_id string, execution_id string, observed_at timestamp_ntz, seq bigint, status string, "
              "solution_ids array<string>, received_at timestamp_ntz")
    t0 = dt.datetime(2026, 1, 1)
    data = [(s, e, t0 + dt.timedelta(minutes=m), q, st, ids, t0 + dt.timedelta(minutes=m)) for s, e, m, q, st, ids in rows]
    return spark.createDataFrame(data, schema)


def test_changes_edge_cases(spark):
    log = _log(spark, [
        # repeated status, A -> B -> A, a copy, equal timestamps ordered by seq, polls after the terminal
        ("s1", "e1", 0, 1, "Queued", []), ("s1", "e1", 1, 2, "Queued", []), ("s1", "e1", 2, 3, "Running", []),
        ("s1", "e1", 2, 3, "Running", []), ("s1", "e1", 3, 4, "Queued", []), ("s1", "e1", 3, 5, "Running", []),
        ("s1", "e1", 70, 6, "Failed", None), ("s1", "e1", 71, 7, "Running", []), ("s1", "e1", 72, 8, "Failed", None),
        # a run whose polls span several hours, finishing in a later hour
        ("s2", "e1", 0, 10, "Running", []), ("s2", "e1", 59, 11, "Running", []), ("s2", "e1", 61, 12, "Running", []),
        ("s2", "e1", 185, 13, "CompletedSuccess", ["sol-a", "sol-b"]),
        # unfinished, and a success with an empty list
        ("s3", "e2", 0, 20, "Queued", []), ("s4", "e2", 0, 21, "CompletedSuccess", []),
    ])
    got = [(r.simulation_id, r.seq, r.status) for r in runs.run_status_changes(log).orderBy("simulation_id", "seq").collect()]
    assert got == [("s1", 1, "Queued"), ("s1", 3, "Running"), ("s1", 4, "Queued"), ("s1", 5, "Running"),
                   ("s1", 6, "Failed"), ("s2", 10, "Running"), ("s2", 13, "CompletedSuccess"),
                   ("s3", 20, "Queued"), ("s4", 21, "CompletedSuccess")]
    current = {r.simulation_id: r for r in runs.run_current_status(log).collect()}
    assert current["s1"].status == "Failed" and current["s1"].solution_ids is None and current["s1"].finished
    assert current["s2"].solution_ids == ["sol-a", "sol-b"]
    assert not current["s3"].finished
    progress = {r.execution_id: r for r in runs.execution_progress(runs.run_current_status(log)).collect()}
    assert (progress["e1"].simulations, progress["e1"].pending, progress["e1"].succeeded, progress["e1"].finished) == (2, 0, 1, True)
    assert (progress["e2"].pending, progress["e2"].finished) == (1, False)
    ok = {r.simulation_id: r.solution_id for r in runs.successful_solutions(runs.run_current_status(log)).collect()}
    assert ok == {"s2": "sol-a", "s4": None}


def test_changes_do_not_depend_on_bucket_width(spark):
    log = spark.read.parquet(f"{MEDIUM}/run_status.parquet")
    a = spark_rows(runs.run_status_changes(log, bucket="hour"))
    b = spark_rows(runs.run_status_changes(log, bucket="minute"))
    c = spark_rows(runs.run_status_changes(log, bucket="year"))
    assert_same_rows(a, b)
    assert_same_rows(a, c)


def test_single_new_run_is_reported(spark):
    log = _log(spark, [("old", "e", 0, 1, "Running", []), ("new", "e", 90, 2, "Running", [])])
    got = runs.new_runs(log, dt.datetime(2026, 1, 1, 1), dt.datetime(2026, 1, 2)).collect()
    assert [r.simulation_id for r in got] == ["new"]
