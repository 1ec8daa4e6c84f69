"""Exact text handling, complete file inventories, schema checks and withdrawn reports, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from gridlens.functions.dates import ntz_literal, parse_horizon_date
from gridlens.functions.globs import matches_any, regex_column
from gridlens.operators import runs
from gridlens.operators.horizon import read_overrides_xml, write_overrides_xml
from gridlens.operators.payloads import is_json_object
from gridlens.plans import collect
from gridlens.plans.reports import unserved_energy_summary
from gridlens.sources.inventory import scan_file_inventory
from gridlens.sources.tables import SchemaError, Solution, read_solution, read_table
from gridlens.streaming import status as S
from row_checks import SMALL

NOON = dt.datetime(2030, 1, 1, 12)


def test_horizon_date_refuses_a_trailing_line_break(spark):
    rows = spark.createDataFrame([("1/2/24",), ("1/2/24\n",)], "t string")
    parsed = [r[0] for r in rows.select(parse_horizon_date(F.col("t"), ntz_literal(NOON))).collect()]
    assert parsed == [dt.datetime(2024, 1, 2), None]


def test_globs_cross_line_breaks(spark):
    rows = spark.createDataFrame([("a/x\ny/b",), ("a/b\n",), ("a/b",)], "p string")
    assert [r[0] for r in rows.select(matches_any(F.col("p"), ["a/**/b"])).collect()] == [True, False, False]
    column = rows.select(F.regexp_like("p", regex_column(F.lit("a/b"))))
    assert [r[0] for r in column.collect()] == [False, False, True]


def test_payload_constants_outside_json_are_refused(spark):
    rows = spark.createDataFrame([('{"a":NaN}',), ('{"a":-Infinity}',), ('{"a":1}',)], "t string")
    assert [r[0] for r in rows.select(is_json_object("t")).collect()] == [False, False, True]


def test_override_documents_keep_edge_spaces(spark, tmp_path):
    rows = [("s1", "Horizon", " edge name ", "Date From", 45292.0)]
    df = spark.createDataFrame(rows, "simulation_id string, Class string, Name string, Attribute string, Value double")
    write_overrides_xml(df, str(tmp_path / "x"))
    assert [tuple(r) for r in read_overrides_xml(spark, str(tmp_path / "x")).collect()] == rows


def test_inventory_lists_hidden_empty_and_very_large_files(spark, tmp_path):
    contents = {"a.txt": b"a", ".hidden": b"h", "_meta": b"m", "deep/er/empty": b""}
    for name, data in contents.items():
        (tmp_path / "d" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "d" / name).write_bytes(data)
    with open(tmp_path / "d" / "large", "wb") as sparse:
        sparse.truncate((2 << 30) + 5)
    found = {r.rel_path: r for r in scan_file_inventory(spark, str(tmp_path / "d")).collect()}
    assert set(found) == {*contents, "large"} and found["large"].size_bytes == (2 << 30) + 5
    assert all(found[n].checksum == hashlib.sha256(data).hexdigest() for n, data in contents.items())


def test_a_table_that_loses_a_column_fails(spark, tmp_path):
    # Rewritten within the same process, under the same folder.
    path = tmp_path / "periods.parquet"
    periods = read_table(spark, SMALL, "periods").limit(5).toPandas()
    path.mkdir()
    periods.to_parquet(path / "part.parquet", coerce_timestamps="us")
    read_table(spark, str(tmp_path), "periods", check=False)
    periods.drop(columns=["EndDate"]).to_parquet(path / "part.parquet", coerce_timestamps="us")
    with pytest.raises(SchemaError):
        read_table(spark, str(tmp_path), "periods")


def test_unserved_hours_are_lengths_of_different_periods(spark):
    series = read_table(spark, SMALL, "fullkeyinfo").limit(1).withColumns({
        "SeriesId": F.lit(1).cast("long"), "PeriodTypeName": F.lit("Interval"), "PhaseName": F.lit("ST"), "BandId": F.lit(1),
        "ParentClassName": F.lit("System"), "ChildClassName": F.lit("Region"), "PropertyName": F.lit("Unserved Energy")})
    values = spark.createDataFrame([("s", 1, 1, 2.0, 0), ("s", 1, 1, 2.0, 0), ("s", 1, 2, 3.0, 0), ("s", 1, 3, 0.0, 0)],
                                   "SolutionId string, SeriesId bigint, PeriodId bigint, Value double, dataFileId int")
    periods = spark.createDataFrame(
        [(1, NOON, NOON + dt.timedelta(hours=1)), (2, NOON, NOON + dt.timedelta(minutes=90)), (3, NOON, NOON + dt.timedelta(hours=1))],
        "PeriodId bigint, StartDate timestamp_ntz, EndDate timestamp_ntz")
    row = unserved_energy_summary(Solution(series, values, periods)).first()
    assert (row.hours_unserved, row.unserved_total, row.peak_unserved) == (2.5, 5.0, 3.0)


def _polls(spark, rows):
    return spark.createDataFrame([("sim", "exe", NOON + dt.timedelta(minutes=seq), seq, status, ids, NOON) for seq, status, ids in rows],
                                 S.STATUS_SCHEMA)


def test_a_late_failure_withdraws_a_report(spark, tmp_path):
    solution = read_solution(spark, SMALL)
    name = collect.category_report(solution).first().SolutionId
    first, late = _polls(spark, [(5, "CompletedSuccess", [name])]), _polls(spark, [(3, "Failed", None)])
    root = str(tmp_path / "rounds")
    collect.collect_new_run_reports(spark, first, solution, root)
    assert collect.read_collected_reports(spark, root).count() > 0
    collect.collect_new_run_reports(spark, first.union(late), solution, root)
    assert collect.read_collected_reports(spark, root).count() == 0

    tables = S.StatusStreamTables(str(tmp_path / "stream"), ["reports"],
                                  report_for=lambda ids: collect.category_report(solution, solution_ids=ids))
    # The first batch has no finished run.
    for number, batch in enumerate([_polls(spark, [(1, "Running", None)]), first, late]):
        tables(batch, number)
        assert (S.collected_reports_table(spark, tables).count() > 0) == (number == 1)


def test_status_changes_need_one_scan_and_no_join(spark, tmp_path):
    from row_checks import plan_text
    plan = plan_text(runs.run_status_changes(read_table(spark, SMALL, "run_status")), "simple")
    assert plan.count("FileScan") == 1 and "Join" not in plan
