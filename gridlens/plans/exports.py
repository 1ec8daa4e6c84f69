"""Exports: report files per run, the consolidated CSV of all runs, and CSV loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators.memberships import EXPORT_COLUMNS
from gridlens.sources.files import REPORT_SCHEMA, scan_run_reports
from gridlens.sources.sinks import (
    detail_report_name, report_name, scan_csv_table, write_category_reports, write_parquet_report, write_single_csv,
)

MEMBERSHIP_FILE = "memberships_data.csv"


def publish_category_report(spark: SparkSession, report: DataFrame, root: str, day: dt.date,
                            with_csv: bool = False) -> DataFrame:
    """Write the day's report of every solution below ``root`` and return them as read back from the files.

    With ``with_csv``, each gets a CSV copy beside it, made from the written Parquet.
    """
    write_category_reports(report, root, day)
    written = scan_run_reports(spark, root, prefix=report_name(day))
    if with_csv:
        write_category_reports(written, root, day, as_csv=True)
    return written


def publish_detail_report(report: DataFrame, root: str, at: dt.datetime | None = None) -> str:
    """Write the detail export as ``Report_<yyyyMMdd-HHmmss>.parquet`` stamped with the real time."""
    path = f"{root.rstrip('/')}/{detail_report_name(at or dt.datetime.now())}"
    write_parquet_report(report, path)
    return path


def consolidate_runs_csv(spark: SparkSession, runs_root: str, dst: str) -> str:
    """All runs' ``solution_data*`` reports written as one CSV file with a header."""
    return write_single_csv(scan_run_reports(spark, runs_root).select(*_report_columns()), dst)


def load_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Report CSV files read with the report schema; blank and empty fields are NULL, malformed rows fail."""
    return scan_csv_table(spark, path, REPORT_SCHEMA, empty_as_null=True)


def write_membership_csv(memberships: DataFrame, folder: str) -> str:
    """The pre-run membership export as ``<folder>/memberships_data.csv``."""
    return write_single_csv(memberships, f"{folder.rstrip('/')}/{MEMBERSHIP_FILE}")


def read_membership_csv(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv_table(spark, path, ", ".join(f"{column} string" for column in EXPORT_COLUMNS))


def _report_columns() -> list[str]:
    return [part.strip().split(" ")[0] for part in REPORT_SCHEMA.split(",")]


# Jobs over a dataset folder: write the export into a fresh shared folder and read it back.

def category_report_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the category report (one zstd Parquet report per solution, CSV copy beside) and read it back."""
    from gridlens.plans.reports import REPORT_AT, category_report
    from gridlens.session import fresh_dir
    from gridlens.sources.tables import read_solution
    return publish_category_report(spark, category_report(read_solution(spark, root), at=REPORT_AT),
                                   fresh_dir(spark, "category-reports"), REPORT_AT.date(), with_csv=True)
