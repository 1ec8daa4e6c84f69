"""Run-request jobs: horizon overrides, payload checks and task files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import gridlens.plans.run_requests as jobs
from gridlens.operators import horizon as H
from gridlens.operators import payloads as P
from row_checks import MEDIUM, assert_same_rows, spark_rows

PLANS = str(Path(jobs.__file__).parent)
JOBS = {
    "horizon_overrides": jobs.horizon_overrides_job,
    "horizon_rejects": jobs.horizon_rejects_job,
    "payload_rejects": jobs.payload_rejects_job,
    "payload_tasks": jobs.payload_tasks_job,
    "task_file_versions": jobs.task_file_versions_job,
    "unresolved_task_files": jobs.unresolved_task_files_job,
}


def _requests(spark, rows):
    return spark.createDataFrame(
        [(sid, "e", dt.datetime(2026, 1, 1), name, text, "{}") for sid, name, text in rows],
        "simulation_id string, execution_id string, submitted_at timestamp_ntz, model_name string, "
        "horizon_date string, payload string")


def test_horizon_values(spark):
    reqs = _requests(spark, [("a", "M & Co", "12/31/24"), ("b", "m", "TODAY"), ("c", "m", "1/1/68"),
                             ("d", "m", "1/1/69"), ("e", "m", "2/30/24"), ("f", "m", " 1/7/31 "),
                             ("g", "m", "2029-09-17"), ("h", "m", ""), ("i", "m", None), ("j", "m", "13/1/24")])
    now = dt.datetime(2026, 9, 1, 18, 0, 0, 900000)
    got = {(r.simulation_id, r.Attribute): (r.Name, r.Value) for r in H.horizon_overrides(reqs, now).collect()}
    assert got[("a", "Date From")] == ("M & Co", 45657.0) and got[("a", "Chrono Date From")] == ("M & Co", 45657.0)
    assert got[("b", "Date From")][1] == pytest.approx(46266.75)
    assert got[("c", "Date From")][1] == float((dt.date(2068, 1, 1) - dt.date(1899, 12, 30)).days)
    assert got[("d", "Date From")][1] == float((dt.date(1969, 1, 1) - dt.date(1899, 12, 30)).days)
    rejected = {r.simulation_id for r in H.horizon_rejects(reqs, now).collect()}
    assert rejected == {"e", "f", "g", "h", "i", "j"}
    assert len(got) == 8


def test_ole_date_before_epoch(spark):
    from gridlens.functions.dates import ole_date
    df = spark.createDataFrame([(dt.datetime(1899, 12, 29, 6, 0),), (dt.datetime(2024, 12, 31, 18, 0, 0, 900000),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(ole_date(F.col("t"))).collect()] == [-0.75, 45657.75]


def test_xml_round_trip(spark, tmp_path):
    reqs = _requests(spark, [("a", "Quotes \"x\" & <y>", "12/31/24"), ("b", "plain", "1/2/30")])
    rows = H.horizon_overrides(reqs, dt.datetime(2026, 9, 1))
    target = str(tmp_path / "xml")
    H.write_overrides_xml(rows, target)
    assert_same_rows(spark_rows(H.read_overrides_xml(spark, target)), spark_rows(rows))
    text = "".join(p.read_text() for p in Path(target).rglob("*.xml"))
    assert 'xmlns="http://tempuri.org/UndocumentedParam.xsd"' in text and "&amp;" in text


def test_payload_validity(spark):
    # Made-up payload texts for the test, some deliberately broken.
    texts = ['{"a": 1}', '{"a": 1,}', '{"a": 1} x', '{"a": 1', '[1]', '  {\n "a": 2\n}\n', '', None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    assert [r[0] for r in df.select(P.is_json_object(F.col("p"))).collect()] == [
        True, False, False, False, False, True, False, False]


def test_rejected_payloads_have_no_tasks(spark):
    reqs = spark.read.parquet(f"{MEDIUM}/sim_requests.parquet")
    rejected = P.payload_rejects(reqs).select("simulation_id")
    assert P.payload_tasks(reqs).join(rejected, "simulation_id", "left_semi").count() == 0
    assert rejected.count() > 0


def test_ole_dates_match_calendar_arithmetic(spark):
    """Days and whole seconds since 1899-12-30, for instants on both sides of it."""
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from gridlens.functions.dates import ole_date

    instants = st.lists(st.datetimes(min_value=dt.datetime(1800, 1, 1), max_value=dt.datetime(2200, 1, 1)),
                        min_size=1, max_size=30)

    @settings(max_examples=5, deadline=None)
    @given(instants)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
        got = [r[0] for r in df.select(ole_date(F.col("t"))).collect()]
        zero = dt.datetime(1899, 12, 30)
        expected = [(v - zero).days + (v - zero).seconds / 86400 for v in values]
        assert got == pytest.approx(expected, abs=1e-9)

    check()


def test_deep_and_long_payloads_are_judged_by_the_json_rules():
    deep = '{"a": ' * 50_000 + "[1, \"}\"]" + "}" * 50_000
    assert P._one_object(deep) and P._one_object('{"n": ' + "9" * 5_000 + "}") and P._one_object("{\n}")
    broken = [deep[:-1], deep + "}", deep + "1", deep.replace("[1,", "[1 2,"), deep.replace("[1,", "[,"), "[" * 50_000 + "]" * 50_000]
    assert not any(map(P._one_object, [*broken, None, "", "[]", '{"a": NaN}', '{"a": 1,}', "{} {}"]))
