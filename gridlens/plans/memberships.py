"""Model database jobs: the pre-run membership export and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import memberships as M
from gridlens.plans.exports import read_membership_csv, write_membership_csv
from gridlens.session import fresh_dir
from gridlens.sources.tables import ModelDatabase, read_model_database


def export_memberships(spark: SparkSession, database: ModelDatabase, folder: str) -> DataFrame:
    """Write the model's memberships by name as ``<folder>/memberships_data.csv`` and return them as read back."""
    return read_membership_csv(spark, write_membership_csv(M.resolve_memberships(*database), folder))


def membership_export_job(spark: SparkSession, root: str) -> DataFrame:
    return export_memberships(spark, read_model_database(spark, root), fresh_dir(spark, "memberships"))


def membership_dangling_edges_job(spark: SparkSession, root: str) -> DataFrame:
    return M.dangling_memberships(*read_model_database(spark, root))


def membership_ancestors_job(spark: SparkSession, root: str) -> DataFrame:
    db = read_model_database(spark, root)
    return M.membership_ancestors(db.memberships, db.objects)
