"""Clean values and the results built on them: expected SQL, laws, and small inputs worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import gridlens.plans.values as jobs
from gridlens.operators import values as V
from gridlens.sources.table_sets import load_tables
from gridlens.sources.tables import Solution, read_solution
from row_checks import MEDIUM, ODD, SMALL, assert_same_rows, duck_connection, spark_rows, sql_file

PLANS = str(Path(jobs.__file__).parent)
JOBS = {
    "clean_solution_values": jobs.clean_solution_values_job,
    "fuel_capture_prices": jobs.fuel_capture_prices_job,
    "tightest_supply_hours": jobs.tightest_supply_hours_job,
    "series_coverage_gaps": jobs.series_coverage_gaps_job,
}
SERIES = ("SeriesId bigint, SolutionId string, PhaseName string, BandId int, PeriodTypeName string, ParentClassName string,"
          " ChildClassName string, PropertyName string, ChildObjectCategoryName string, SampleId int")


@pytest.mark.parametrize("folder", [SMALL, ODD, MEDIUM], ids=["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sql(spark, folder, name):
    assert_same_rows(spark_rows(JOBS[name](spark, folder)), duck_connection(folder).execute(sql_file(PLANS, name)).df())


def _solution(spark, series, values, hours=48):
    """A made-up solution: series as (id, class, property, category), values as (series, period, value, file)."""
    start = dt.datetime(2030, 1, 1)
    periods = [(h, start + dt.timedelta(hours=h), start + dt.timedelta(hours=h + 1)) for h in range(1, hours + 1)]
    rows = [(i, "S", "ST", 1, "Interval", "System", cls, prop, category, 0) for i, cls, prop, category in series]
    return Solution(
        spark.createDataFrame(rows, SERIES),
        spark.createDataFrame([("S", *v) for v in values], "SolutionId string, SeriesId bigint, PeriodId bigint, Value double, dataFileId int"),
        spark.createDataFrame(periods, "PeriodId bigint, StartDate timestamp_ntz, EndDate timestamp_ntz"))


def test_newest_value_wins_and_every_row_is_accounted_for(spark, tmp_path):
    nan = float("nan")
    solution = _solution(spark, [(1, "Region", "Load", None)], [
        (1, 1, 5.0, 1), (1, 1, 7.0, 2), (1, 1, 6.0, 2), (1, 1, None, 3), (1, 2, None, 1), (1, 2, None, 1),
        (1, 3, 1.0, 1), (1, 3, nan, 1), (1, 4, 2.0, 1), (1, 4, 2.0, 9), (9, 1, 1.0, 1), (9, 99, 1.0, 1), (1, 99, 1.0, 1)])
    stored = jobs.store_clean_values(solution, str(tmp_path))
    found = {r.PeriodId: (repr(r.Value), r.source_rows, r.restated) for r in stored["values"].collect()}
    assert found == {1: ("7.0", 4, True), 2: ("None", 2, False), 3: ("nan", 2, True), 4: ("2.0", 2, False)}
    reasons = sorted((r.SeriesId, r.PeriodId, r.reason) for r in stored["rejected"].collect())
    assert reasons == [(1, 99, "unknown_period"), (9, 1, "unknown_series"), (9, 99, "unknown_series")]


def test_a_stop_between_the_two_tables_leaves_the_old_pair(spark, tmp_path):
    root, schemas = str(tmp_path), {"values": "Value double", "rejected": "reason string"}
    old = _solution(spark, [(1, "Region", "Load", None)], [(1, 1, 5.0, 1), (2, 1, 5.0, 1)])
    jobs.store_clean_values(old, root)
    broken = old._replace(datapoints=old.datapoints.withColumn(
        "SolutionId", F.when(F.col("SeriesId") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("SolutionId"))))
    with pytest.raises(Exception, match="stopped"):
        jobs.store_clean_values(broken, root)
    assert len(list(tmp_path.glob("state-2-*/values"))) == 1
    kept = load_tables(spark, root, schemas)
    assert [kept["values"].count(), kept["rejected"].count()] == [1, 1]
    jobs.store_clean_values(old, root)
    assert load_tables(spark, root, schemas)["values"].count() == 1


def test_equal_prices_are_every_capture_price(spark):
    values = [(1, p, 40.0, 1) for p in range(1, 6)] + [(2, p, float(p), 1) for p in range(1, 8)] + [(3, 1, 0.0, 1), (4, 2, 3.0, 1)]
    solution = _solution(spark, [(1, "Region", "Price", None), (2, "Generator", "Generation", "Wind"),
                                 (3, "Generator", "Generation", "Idle"), (4, "Generator", "Generation", None)], values)
    found = {r.ChildObjectCategoryName: tuple(r)[2:] for r in V.fuel_capture_prices(solution).collect()}
    assert found == {"Wind": (15.0, 600.0, 40.0), "Idle": (0.0, 0.0, None), None: (3.0, 120.0, 40.0)}


def test_covered_and_missing_hours_make_up_the_horizon(spark):
    solution = read_solution(spark, SMALL)
    series = solution.fullkeyinfo.where("PeriodTypeName = 'Interval'").select("SeriesId", "SolutionId")
    hours = (solution.datapoints.drop("SolutionId").join(series, "SeriesId").join(solution.periods, "PeriodId")
             .withColumn("hour", F.unix_timestamp(F.col("StartDate").cast("timestamp")) / 3600).withColumn("hour", F.floor("hour")))
    horizon = hours.groupBy("SolutionId").agg((F.max("hour") - F.min("hour") + 1).alias("all"))
    covered = hours.where("Value is not null").groupBy("SeriesId").agg(F.count_distinct("hour").alias("covered"))
    missing = V.series_coverage_gaps(solution).groupBy("SeriesId").agg(F.sum("missing_hours").alias("missing"))
    rows = (series.join(horizon, "SolutionId").join(covered, "SeriesId", "left").join(missing, "SeriesId", "left")
            .fillna(0, ["covered", "missing"]).collect())
    assert rows and all(r.covered + r.missing == r["all"] for r in rows)


def test_no_swap_of_a_typical_day_helps():
    rng = np.random.default_rng(7)
    for days in (5, 9, 14):
        loads = rng.normal(size=(days, 24)) + 6 * rng.integers(0, 4, size=(days, 1))
        between = V._distances(loads, loads)
        chosen = V._choose_days(loads, 4)
        total = between[chosen].min(axis=0).sum()
        swaps = [sorted({*chosen} - {old} | {new}) for old, new in itertools.product(chosen, range(days))]
        assert len(set(chosen)) == 4 and all(between[swap].min(axis=0).sum() >= total * (1 - 1e-5) for swap in swaps)


def test_typical_days_of_equal_and_of_few_days(spark):
    rows = [("same", dt.date(2030, 1, d), [1.0] * 24) for d in range(1, 8)] + [("few", dt.date(2030, 1, d), [float(d)] * 24) for d in (1, 2)]
    profiles = spark.createDataFrame(rows, "SolutionId string, day date, loads array<double>")
    found = V.typical_days(profiles).collect()
    assert {r.day for r in found if r.SolutionId == "few" and r.representative == r.day} == {dt.date(2030, 1, 1), dt.date(2030, 1, 2)}
    same = [r for r in found if r.SolutionId == "same"]
    chosen = {r.representative for r in same}
    assert len(same) == 7 and len(chosen) == 4 and all(r.distance == 0 for r in same)
    assert all(r.representative == (r.day if r.day in chosen else min(chosen)) for r in same)


def test_days_that_lack_an_hour_do_not_count(spark):
    values = [(1, p, 1.0, 1) for p in range(1, 48) if p != 30] + [(2, p, 2.0, 1) for p in range(23, 47)]
    solution = _solution(spark, [(1, "Region", "Load", None), (2, "Region", "Load", None)], values)
    days = V.daily_load_profiles(solution).collect()
    assert [(r.day, r.loads) for r in days] == [(dt.date(2030, 1, 2), [3.0] * 6 + [2.0] + [3.0] * 16 + [1.0])]


def test_larger_value_tables_are_merged_in_more_tasks(spark, monkeypatch):
    values = [(1, h, float(h), f) for h in range(1, 401) for f in (1, 2)]
    solution = _solution(spark, [(1, "Region", "Price", None)], values, hours=400)
    monkeypatch.setattr(V, "MERGED_TOGETHER", 20)
    merged = V.merged_values(solution)
    assert merged.rdd.getNumPartitions() == 40
    assert {(r.PeriodId, r.Value, r.source_rows) for r in merged.collect()} == {(h, float(h), 2) for h in range(1, 401)}
