"""Plan shape checks: pushed filters, pruned columns, shuffle counts, no nested-loop joins."""

from __future__ import annotations

import re

import gridlens.plans.catalog as catalog_jobs
import gridlens.plans.reports as report_jobs
import gridlens.plans.run_requests as request_jobs
import gridlens.plans.runs as run_jobs
from gridlens.operators.values import merged_values, rejected_values
from gridlens.sources.tables import read_solution
from row_checks import SMALL, plan_text


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|rangepartitioning|SinglePartition)", plan)


def test_status_changes_collapse_copies_then_slice(spark):
    """Copies collapse map-side before the first shuffle; windows run per (simulation, slice)."""
    plan = plan_text(run_jobs.run_status_changes_job(spark, SMALL), "simple")
    sliced = [e for e in _exchanges(plan) if "_slice" in e]
    assert 1 <= len(sliced) <= 2, sliced
    lines = plan.splitlines()
    by_seq = [i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(simulation_id#\d+, seq", line)]
    assert by_seq
    assert all("Aggregate" in lines[i + 1] and "partial_" in lines[i + 1] for i in by_seq)
    plan = plan_text(run_jobs.run_status_changes_job(spark, SMALL))
    assert "ReadSchema: struct<simulation_id:string,execution_id:string,observed_at:timestamp_ntz,seq:bigint," \
           "status:string>" in plan


def test_integrity_check_collapses_copies_before_shuffling(spark):
    plan = plan_text(report_jobs.solution_integrity_check_job(spark, SMALL), "simple")
    assert "REPARTITION_BY_COL" not in plan
    lines = plan.splitlines()
    by_row = [i for i, line in enumerate(lines)
              if "Exchange hashpartitioning(SolutionId" in line and "dataFileId" in line]
    assert by_row
    for i in by_row:
        assert "partial_count" in lines[i + 1], lines[i + 1]


def test_glob_joins_avoid_nested_loops(spark):
    for job in (request_jobs.task_file_versions_job, request_jobs.unresolved_task_files_job,
                catalog_jobs.catalog_resolve_manifest_job, catalog_jobs.catalog_sync_diff_job):
        plan = plan_text(job(spark, SMALL))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, job.__name__


def test_series_filters_reach_the_scan(spark):
    plan = plan_text(report_jobs.detail_report(read_solution(spark, SMALL)))
    assert "EqualTo(PeriodTypeName,Interval)" in plan and "EqualTo(ParentClassName,System)" in plan
    assert "ReadSchema: struct<SeriesId:bigint,PeriodId:bigint,Value:double>" in plan


def test_no_python_in_report_plans(spark):
    for job in (report_jobs.category_report_job, report_jobs.monthly_totals_job, report_jobs.detail_report_job,
                run_jobs.run_current_status_job, catalog_jobs.catalog_upload_apply_job):
        plan = plan_text(job(spark, SMALL))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_series_meet_the_values_before_periods_do(spark):
    """Without broadcasts, values are shuffled by series first; only those of the report's series go on to the periods."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (report_jobs.detail_report(read_solution(spark, SMALL)), report_jobs.period_range_report_job(spark, SMALL)):
            lines = plan_text(report, "simple").splitlines()
            scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "Value#" in line)
            shuffle = next(line for line in reversed(lines[:scan]) if "Exchange" in line)
            assert "hashpartitioning(SeriesId#" in shuffle, shuffle
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_integrity_check_looks_up_periods_without_shuffling_values(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")  # the period table counts as large
    try:
        plan = plan_text(report_jobs.solution_integrity_check_job(spark, SMALL), "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not [e for e in _exchanges(plan) if e.startswith("hashpartitioning(PeriodId")]


def test_clean_values_are_shuffled_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        solution = read_solution(spark, SMALL)
        plan = plan_text(merged_values(solution, solution.fullkeyinfo.hint("broadcast")), "simple")
        rejected = plan_text(rejected_values(solution._replace(fullkeyinfo=solution.fullkeyinfo.hint("broadcast"))), "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(_exchanges(plan)) == 1 and not _exchanges(rejected)
