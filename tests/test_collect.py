"""Collecting run reports exactly once."""

from __future__ import annotations

from pathlib import Path

import pytest

import gridlens.plans.collect as collect
from gridlens.sources.tables import read_solution, read_table
from row_checks import MEDIUM, ODD, SMALL, assert_same_rows, duck_connection, spark_rows, sql_file

PLANS = str(Path(collect.__file__).parent)


@pytest.mark.parametrize("folder", [SMALL, ODD, MEDIUM], ids=["sf0.001", "odd", "sf0.01"])
def test_collect_matches_expected_sql(spark, folder):
    expected = duck_connection(folder).execute(sql_file(PLANS, "collect_new_run_reports")).df()
    assert_same_rows(spark_rows(collect.collect_new_run_reports_job(spark, folder)), expected)


def test_collect_in_two_steps_and_after_a_stop(spark, tmp_path):
    from pyspark.sql import functions as F
    log = read_table(spark, ODD, "run_status")
    solution = read_solution(spark, ODD)
    root = str(tmp_path / "combined")
    # The first round sees only the earlier half of the polls.
    cut = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    collect.collect_new_run_reports(spark, log.where(F.col("seq") <= cut), solution, root)
    # A stopped round: rows written, ledger missing; the next run redoes that round.
    spark.read.parquet(f"{root}/reports/round=0").write.parquet(f"{root}/reports/round=1")
    collect.collect_new_run_reports(spark, log, solution, root)
    collect.collect_new_run_reports(spark, log, solution, root)
    expected = duck_connection(ODD).execute(sql_file(PLANS, "collect_new_run_reports")).df()
    assert_same_rows(spark_rows(collect.read_collected_reports(spark, root)), expected)
