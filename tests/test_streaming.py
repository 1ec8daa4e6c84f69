"""Streamed status tables equal the batch results for any batch split, across restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlens.operators import runs
from gridlens.plans.reports import REPORT_AT, CategoryReports, category_report
from gridlens.sources.tables import read_solution
from gridlens.streaming import status as S
from gridlens.streaming.segments import SegmentedTable
from row_checks import ODD, SMALL, assert_same_rows, spark_rows


def _stage(spark, log, folder: Path, files: int, shuffle: bool):
    """Write the log as ``files`` Parquet files; in receive order, or cut by a hash when ``shuffle``."""
    if shuffle:
        parts = log.repartition(files, F.xxhash64("seq"))
    else:
        parts = log.repartitionByRange(files, "received_at", "seq")
    parts.write.parquet(str(folder))
    staged = sorted(folder.glob("part-*.parquet"))
    for i, f in enumerate(staged):
        os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    return staged


def _run(spark, staged, tmp_path, outputs, report_for=None, cut=None):
    source = tmp_path / "source"
    source.mkdir()
    tables = S.StatusStreamTables(str(tmp_path / "tables"), outputs, report_for=report_for)
    checkpoint = str(tmp_path / "checkpoint")
    cut = len(staged) // 2 if cut is None else cut
    for chunk in (staged[:cut], staged[cut:]):
        for f in chunk:
            stat = f.stat()
            target = source / f.name
            f.rename(target)
            os.utime(target, (stat.st_mtime, stat.st_mtime))
        S.run_status_stream(S.read_status_stream(spark, str(source)), tables, checkpoint).awaitTermination()
    return tables


@pytest.mark.parametrize("shuffle", [False, True], ids=["in-order", "out-of-order"])
def test_status_tables_equal_batch(spark, tmp_path, shuffle):
    log = spark.read.parquet(f"{ODD}/run_status.parquet")
    staged = _stage(spark, log, tmp_path / "staged", 6, shuffle)
    tables = _run(spark, staged, tmp_path, ["changes", "current", "progress"])
    assert_same_rows(spark_rows(S.status_changes_table(spark, tables)), spark_rows(runs.run_status_changes(log)))
    current = runs.run_current_status(log)
    assert_same_rows(spark_rows(S.current_status_table(spark, tables)), spark_rows(current))
    assert_same_rows(spark_rows(S.execution_progress_table(spark, tables)),
                     spark_rows(runs.execution_progress(current)))


def test_announced_once_with_first_receive_time(spark, tmp_path):
    log = spark.read.parquet(f"{ODD}/run_status.parquet")
    staged = _stage(spark, log, tmp_path / "staged", 5, False)
    tables = _run(spark, staged, tmp_path, ["announced"], cut=2)
    got = spark_rows(S.announced_runs_table(spark, tables))
    expected = spark_rows(log.groupBy("simulation_id").agg(
        F.min_by("execution_id", F.struct("received_at", "seq")).alias("execution_id"),
        F.min("received_at").alias("first_received_at")))
    assert_same_rows(got, expected)


def test_rerun_of_a_batch_does_not_repeat_rows(spark, tmp_path):
    """A batch handled twice (as after a stop before its commit) leaves each report row once."""
    log = spark.read.parquet(f"{SMALL}/run_status.parquet")
    solution = read_solution(spark, SMALL)
    tables = S.StatusStreamTables(str(tmp_path / "tables"), ["reports"],
                                  report_for=lambda ids: category_report(solution, at=REPORT_AT, solution_ids=ids))
    tables(log, 0)
    tables(log, 0)
    tables(log, 1)
    from gridlens.plans.collect import run_solutions
    ready = run_solutions(log).where("SolutionId is not null")
    expected = ready.join(category_report(solution, at=REPORT_AT), "SolutionId").select(
        "simulation_id", *category_report(solution, at=REPORT_AT).columns)
    assert_same_rows(spark_rows(S.collected_reports_table(spark, tables)), spark_rows(expected))


def test_stored_reports_equal_those_of_the_tables(spark):
    """Runs may be asked for in any order and again; the values are summed on the first call only."""
    solution = read_solution(spark, SMALL)
    reports = CategoryReports(solution, at=REPORT_AT)
    runs = [r.SolutionId for r in solution.fullkeyinfo.select("SolutionId").distinct().orderBy("SolutionId").collect()]
    for some in (runs[1:3], runs[:2], ["no such run"]):
        ids = spark.createDataFrame([(run,) for run in some], "SolutionId string")
        assert_same_rows(spark_rows(reports(ids)), spark_rows(category_report(solution, at=REPORT_AT, solution_ids=some)))
        reports.solution = solution._replace(datapoints=solution.datapoints.limit(0))


def test_a_batch_adds_one_file_to_a_folder(spark, tmp_path):
    table = SegmentedTable(str(tmp_path), partition_by=["bucket"], schema="v bigint, batch_id int, bucket int")
    table.write(spark.range(400, numPartitions=8).selectExpr("id as v", "cast(id % 5 as int) as bucket"), 0)
    assert [len(list(folder.glob("part-*"))) for folder in tmp_path.glob("segment=*/bucket=*")] == [1] * 5
    assert table.read(spark).where("v % 5 = bucket").count() == 400


def test_segments_stay_few_and_a_stopped_merge_loses_nothing(spark, tmp_path):
    table = SegmentedTable(str(tmp_path), keys=["k"], schema="k int, v int, batch_id int", fanout=2)
    expected = {}
    for batch in range(9):
        rows = [(batch % 5, batch), (100 + batch, batch)]
        expected |= dict(rows)
        table.write(spark.createDataFrame(rows, "k int, v int"), batch)
        if batch == 3:  # the merge of the first four batches stopped before it was marked as done
            table.merge(spark, batch)
            (tmp_path / "segment=level2-0" / "_SUCCESS").unlink()
            assert {r.k: r.v for r in table.read(spark).collect()} == expected
        table.merge(spark, batch)
        assert len(table.segments(spark)) <= 3
    assert [p.removeprefix(f"{tmp_path}/") for p in table.segments(spark)] == ["segment=level3-0", "segment=level0-8"]
    assert {r.k: r.v for r in table.read(spark).collect()} == expected
    assert {r.k: r.v for r in table.read(spark, before=5).collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, **{100 + b: b for b in range(5)}}


@pytest.mark.parametrize("shuffle", [False, True], ids=["in-order", "out-of-order"])
def test_archive_holds_every_poll_once(spark, tmp_path, shuffle):
    log = spark.read.parquet(f"{ODD}/run_status.parquet")
    archive = S.StatusLogArchive(str(tmp_path / "archive"), fanout=2)
    assert archive.read(spark).count() == 0
    part = F.pmod(F.xxhash64("seq", "received_at"), F.lit(5)) if shuffle else F.ntile(5).over(Window.orderBy("received_at"))
    marked = log.withColumn("part", part).cache()
    for batch, number in enumerate([0, 1, 2, 3, 4, 5, 2]):  # one part is delivered twice
        archive(marked.where(F.col("part") == number), batch)
        if batch == 3:
            archive(marked.where(F.col("part") == number), batch)  # run again after a stop
    got = archive.read(spark)
    assert_same_rows(spark_rows(got.drop("observed_day")), spark_rows(log.dropDuplicates(["seq"]).select(*got.columns[:-1])))
    assert got.where("observed_day != to_date(observed_at)").count() == 0
