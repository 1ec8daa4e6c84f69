"""An archive of dated reports: one per solution and day, the latest publication of a day counting.

Every publication is one parallel write into folders of its own,
``publication=<number>/run=<SolutionId>/report=solution_data_<day>``, and counts once its commit mark exists.  So a stop
while publishing leaves every report as it was, no file is ever moved, and solutions that a publication doesn't hold
keep theirs.  Replaced reports stay on disk.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import fresh_name
from gridlens.sources.files import REPORT_SCHEMA, list_dir, path_in
from gridlens.sources.sinks import report_name, write_parquet_report
from gridlens.sources.table_sets import COMMITTED

PLACE = ["publication", "run", "report"]


def _publications(spark: SparkSession, root: str) -> list[str]:
    """Folders of the complete publications, oldest first."""
    fs, folder = path_in(spark, root)
    found = list_dir(spark, root) if fs.exists(folder) else []
    return [entry.path for entry in found
            if entry.name.startswith("publication=") and fs.exists(path_in(spark, f"{entry.path}/{COMMITTED}")[1])]


def publish_reports(report: DataFrame, root: str, day: dt.date) -> None:
    """Add every solution's report of ``day`` to the archive; a solution's earlier report of that day no longer counts."""
    spark = report.sparkSession
    earlier = _publications(spark, root)
    number = int(earlier[-1].rsplit("publication=", 1)[1].split("-")[0]) + 1 if earlier else 1
    folder = f"{root.rstrip('/')}/{fresh_name(f'publication={number:09d}')}"
    placed = (report.withColumn("run", F.when(F.length("SolutionId") > 0, F.col("SolutionId")).otherwise("unknown"))
              .withColumn("report", F.lit(report_name(day).removesuffix(".parquet"))))
    write_parquet_report(placed.hint("rebalance", "run").sortWithinPartitions("run", "StartDate"), folder, partition_by=["run", "report"])
    fs, mark = path_in(spark, f"{folder}/{COMMITTED}")
    fs.create(mark, False).close()


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the reports that count, repeated ones included; empty before the first publication."""
    folders = _publications(spark, root)
    if not folders:
        return spark.createDataFrame([], REPORT_SCHEMA)
    schema = REPORT_SCHEMA + "".join(f", {column} string" for column in PLACE)
    rows = spark.read.schema(schema).option("basePath", root).parquet(*folders)
    # Only folder names are read for this; numbers have a fixed width, so text order is their order.
    newest = rows.select(*PLACE).distinct().groupBy("run", "report").agg(F.max("publication").alias("publication"))
    return rows.join(newest, PLACE, "left_semi").drop(*PLACE)
