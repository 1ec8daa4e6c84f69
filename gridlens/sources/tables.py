"""Named Parquet tables and up-front schema checks.

Each table of a dataset folder is stored as ``<root>/<name>.parquet`` (a file or
a folder of part files).  Jobs declare the columns and types they read; a
missing column or a wrong type fails before any work is scheduled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Columns each job reads, with their Spark SQL types.
SERIES_COLUMNS = {
    "SeriesId": "bigint", "SolutionId": "string", "PhaseName": "string", "BandId": "int",
    "PeriodTypeName": "string", "ParentObjectCategoryName": "string", "ParentObjectName": "string",
    "ParentClassName": "string", "ChildObjectName": "string", "ChildObjectCategoryName": "string",
    "CollectionName": "string", "ChildClassName": "string", "PropertyName": "string", "UnitValue": "string",
    "TimesliceName": "string", "ModelName": "string", "SampleId": "int", "SampleName": "string",
}
VALUE_COLUMNS = {"SolutionId": "string", "SeriesId": "bigint", "PeriodId": "bigint", "Value": "double",
                 "dataFileId": "int"}
PERIOD_COLUMNS = {"PeriodId": "bigint", "StartDate": "timestamp_ntz", "EndDate": "timestamp_ntz"}

STATUS_COLUMNS = {"simulation_id": "string", "execution_id": "string", "observed_at": "timestamp_ntz",
                  "seq": "bigint", "status": "string", "solution_ids": "array<string>",
                  "received_at": "timestamp_ntz"}
REQUEST_COLUMNS = {"simulation_id": "string", "execution_id": "string", "submitted_at": "timestamp_ntz",
                   "model_name": "string", "horizon_date": "string", "payload": "string"}
ENTRY_COLUMNS = {"path": "string", "is_versioned": "boolean", "is_deleted": "boolean",
                 "created_at": "timestamp_ntz"}
VERSION_COLUMNS = {"path": "string", "version": "int", "committed_at": "timestamp_ntz", "checksum": "string",
                   "size_bytes": "bigint"}
LOCAL_COLUMNS = {"local_root": "string", "remote_root": "string", "rel_path": "string", "checksum": "string",
                 "base_version": "int", "size_bytes": "bigint", "modified_at": "timestamp_ntz"}
MEMBERSHIP_COLUMNS = {"membership_id": "bigint", "parent_class_id": "bigint", "child_class_id": "bigint",
                      "collection_id": "bigint", "parent_object_id": "bigint", "child_object_id": "bigint"}
OBJECT_COLUMNS = {"object_id": "bigint", "class_id": "bigint", "Name": "string"}
COLLECTION_COLUMNS = {"collection_id": "bigint", "Name": "string"}
CLASS_COLUMNS = {"class_id": "bigint", "Name": "string"}

TABLE_COLUMNS = {
    "fullkeyinfo": SERIES_COLUMNS, "datapoints": VALUE_COLUMNS, "periods": PERIOD_COLUMNS,
    "run_status": STATUS_COLUMNS, "sim_requests": REQUEST_COLUMNS, "catalog_entries": ENTRY_COLUMNS,
    "file_versions": VERSION_COLUMNS, "local_files": LOCAL_COLUMNS, "t_membership": MEMBERSHIP_COLUMNS,
    "t_object": OBJECT_COLUMNS, "t_collection": COLLECTION_COLUMNS, "t_class": CLASS_COLUMNS,
}


class SchemaError(ValueError):
    """A table lacks a column a job needs, or holds it with another type."""


def require_columns(df: DataFrame, columns: dict[str, str], table: str) -> DataFrame:
    """Fail fast unless ``df`` has every column of ``columns`` with its type."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in columns if c not in actual]
    if missing:
        raise SchemaError(f"{table}: missing column(s) {', '.join(missing)}")
    wrong = [f"{c} is {actual[c]}, expected {t}" for c, t in columns.items() if actual[c] != t]
    if wrong:
        raise SchemaError(f"{table}: {'; '.join(wrong)}")
    return df


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and check the columns jobs rely on."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return require_columns(df, TABLE_COLUMNS[name], name) if check and name in TABLE_COLUMNS else df


class Solution(NamedTuple):
    """The three tables of a solution star."""

    fullkeyinfo: DataFrame
    datapoints: DataFrame
    periods: DataFrame


def read_solution(spark: SparkSession, root: str) -> Solution:
    return Solution(read_table(spark, root, "fullkeyinfo"), read_table(spark, root, "datapoints"),
                    read_table(spark, root, "periods"))


class ModelDatabase(NamedTuple):
    """The four membership tables of a model database."""

    memberships: DataFrame
    objects: DataFrame
    collections: DataFrame
    classes: DataFrame


def read_model_database(spark: SparkSession, root: str) -> ModelDatabase:
    return ModelDatabase(read_table(spark, root, "t_membership"), read_table(spark, root, "t_object"),
                         read_table(spark, root, "t_collection"), read_table(spark, root, "t_class"))


class Catalog(NamedTuple):
    """Catalog entries and their versions."""

    entries: DataFrame
    versions: DataFrame


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(read_table(spark, root, "catalog_entries"), read_table(spark, root, "file_versions"))
