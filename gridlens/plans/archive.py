"""The report archive job: publish category reports day by day and total the whole archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.dates import month_start, ntz_literal
from gridlens.plans.reports import category_report
from gridlens.session import ensure_checkpoint_dir, fresh_dir
from gridlens.sources.report_archive import publish_reports, read_archive
from gridlens.sources.tables import read_solution

# A morning run, its repetition on the same day, and the next morning's run.
PUBLISHED_AT = (dt.datetime(2026, 9, 1, 8), dt.datetime(2026, 9, 1, 18), dt.datetime(2026, 9, 2, 8))


def archive_totals(reports: DataFrame, band: int = 1) -> DataFrame:
    """Rows and summed values of each solution's reports by run time and month."""
    return (reports.where(F.col("BandId") == band)
            .groupBy("SolutionId", "SolutionDate", month_start(F.col("StartDate")).alias("Month"))
            .agg(F.count("*").alias("report_rows"), F.sum("TotalValue").alias("TotalGeneration")))


def daily_report_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the category report at each of the run times, then total the archive from its files."""
    ensure_checkpoint_dir(spark)
    archive = fresh_dir(spark, "report-archive")
    report = category_report(read_solution(spark, root), at=PUBLISHED_AT[0]).checkpoint()
    for at in PUBLISHED_AT:
        publish_reports(report.withColumn("SolutionDate", ntz_literal(at)), archive, at.date())
    return archive_totals(read_archive(spark, archive))
