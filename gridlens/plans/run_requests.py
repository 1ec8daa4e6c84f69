"""Jobs over submitted run requests: horizon overrides and payload checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import horizon as H
from gridlens.operators import payloads as P
from gridlens.session import fresh_dir
from gridlens.sources.tables import read_catalog, read_table

# Fixed "now" for the registered jobs, so TODAY resolves the same way on every run.
HORIZON_NOW = dt.datetime(2026, 9, 1, 12, 0, 0)


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sim_requests")


def horizon_overrides_job(spark: SparkSession, root: str) -> DataFrame:
    return H.horizon_overrides(_requests(spark, root), HORIZON_NOW)


def horizon_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return H.horizon_rejects(_requests(spark, root), HORIZON_NOW)


def horizon_overrides_xml_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the parameter documents into a fresh shared folder and read them back."""
    target = fresh_dir(spark, "horizon-xml")
    H.write_overrides_xml(H.horizon_overrides(_requests(spark, root), HORIZON_NOW), target)
    return H.read_overrides_xml(spark, target)


def quarantine_payloads(requests: DataFrame, path: str) -> None:
    """Write request rows with unreadable payloads to a quarantine table."""
    P.payload_rejects(requests).write.mode("errorifexists").parquet(path)


def payload_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    target = fresh_dir(spark, "payload-quarantine")
    quarantine_payloads(_requests(spark, root), target)
    return spark.read.parquet(target).select("simulation_id").distinct()


def payload_tasks_job(spark: SparkSession, root: str) -> DataFrame:
    return P.payload_tasks(_requests(spark, root))


def task_file_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return P.task_file_versions(_requests(spark, root), *read_catalog(spark, root))


def unresolved_task_files_job(spark: SparkSession, root: str) -> DataFrame:
    return P.unresolved_task_files(_requests(spark, root), *read_catalog(spark, root))
