"""Jobs over the run-status log of a dataset folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import lineage, runs
from gridlens.session import ensure_checkpoint_dir
from gridlens.sources.tables import read_solution, read_table

# Default folder below which each run's solution is downloaded.
SOLUTIONS_ROOT = "/data/solutions"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_status")


def run_status_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_status_changes(_log(spark, root))


def run_current_status_job(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_current_status(_log(spark, root))


def execution_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return runs.execution_progress(runs.run_current_status(_log(spark, root)))


def successful_solutions_job(spark: SparkSession, root: str) -> DataFrame:
    return runs.successful_solutions(runs.run_current_status(_log(spark, root)), SOLUTIONS_ROOT)


def finished_execution_solutions_job(spark: SparkSession, root: str) -> DataFrame:
    # The current-status table (one row per simulation) is read twice; checkpoint it once.
    ensure_checkpoint_dir(spark)
    current = runs.run_current_status(_log(spark, root)).checkpoint()
    return runs.finished_execution_solutions(current, SOLUTIONS_ROOT)


def new_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return runs.new_runs(_log(spark, root), dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1))


def run_status_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_status_durations(runs.run_status_changes(_log(spark, root)))


def solution_input_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    # The current status is read twice, and is small next to the log.
    ensure_checkpoint_dir(spark)
    current = runs.run_current_status(_log(spark, root)).checkpoint()
    return lineage.solution_input_lineage(read_table(spark, root, "sim_requests"), current, read_table(spark, root, "file_versions"))


def run_delivery_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage.run_delivery_audit(read_table(spark, root, "sim_requests"), runs.run_current_status(_log(spark, root)),
                                      read_solution(spark, root))
