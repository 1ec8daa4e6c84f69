"""Solution folders on any Hadoop-compatible file system.

A solution is a folder with one subfolder per table.  Tables are Parquet files
at any depth, or a value table split into ``dataFileId=<n>`` partition folders.
Folder listings are metadata only, done by Spark's file index; every read of rows is a
distributed Spark scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The category report's twenty columns, in file order.
REPORT_SCHEMA = (
    "SolutionId string, PhaseName string, BandId int, PeriodTypeName string, ParentObjectCategoryName string, "
    "ParentObjectName string, ChildObjectCategoryName string, ParentClassName string, CollectionName string, "
    "ChildClassName string, PropertyName string, UnitValue string, TimesliceName string, ModelName string, "
    "SampleId int, SampleName string, StartDate timestamp_ntz, EndDate timestamp_ntz, SolutionDate timestamp_ntz, "
    "TotalValue double"
)


class Entry(NamedTuple):
    """One listed file or folder."""

    path: str
    name: str
    is_dir: bool


def path_in(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system's object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Direct children of a folder, hidden names (``.`` or ``_`` prefix) left out."""
    fs, hpath = path_in(spark, path)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        out.append(Entry(status.getPath().toString(), name, status.isDirectory()))
    return sorted(out)


def scan_parquet_tree(spark: SparkSession, path: str) -> DataFrame:
    """Every ``*.parquet`` file at any depth below ``path`` as one table.

    Recursive lookup reads nested files that a ``dir/**/*.parquet`` pattern
    would miss; other files and empty folders are ignored.  Partition folder
    names are not turned into columns (use ``scan_partitioned_data`` for those).
    """
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .parquet(path))


def scan_partitioned_data(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A table stored as ``key=value`` partition folders, the keys restored as columns.

    With ``schema`` the partition column gets the declared type (for example
    ``dataFileId int``) instead of an inferred one.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


_PARTITION_DIR = re.compile(r"^[^=]+=.*$")


def _is_partition_dir(name: str) -> bool:
    return bool(_PARTITION_DIR.match(name))


# The tables a solution folder holds, one subfolder each.
STANDARD_TABLES = (
    "aggregatedseries", "attribute", "attributedata", "category", "class", "classgroup", "collection", "config",
    "customcolumn", "data", "fullkeyinfo", "membershipinfo", "memoobject", "object", "objectmeta", "period",
    "phase", "property", "sampleweight", "unit",
)


def _table_frame(spark: SparkSession, folder: str) -> DataFrame:
    has_parts = any(e.is_dir and _is_partition_dir(e.name) for e in list_dir(spark, folder))
    return scan_partitioned_data(spark, folder) if has_parts else scan_parquet_tree(spark, folder)


def register_solution_views(spark: SparkSession, root: str, tables: Sequence[str] = STANDARD_TABLES,
                            persistent: bool = False) -> list[str]:
    """One view per named table folder below ``root``; returns their names.  A missing folder is an error.

    Temporary views replace earlier ones of the same name and see the files as
    listed now (register again, or refresh, after new files arrive).  With
    ``persistent`` each table becomes an external table in the session catalog
    over the same folder, so later sessions sharing the metastore can query it.
    """
    fs, _ = path_in(spark, root)
    folders = {table: f"{root.rstrip('/')}/{table}" for table in tables}
    missing = [table for table, folder in folders.items() if not fs.exists(path_in(spark, folder)[1])]
    if missing:
        raise FileNotFoundError(f"{root} has no folder for {', '.join(missing)}")
    for table, folder in folders.items():
        if persistent:
            partitioned = any(e.is_dir and _is_partition_dir(e.name) for e in list_dir(spark, folder))
            lookup = "" if partitioned else ", recursiveFileLookup 'true', pathGlobFilter '*.parquet'"
            spark.sql(f"DROP TABLE IF EXISTS `{table}`")
            location = folder.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE `{table}` USING parquet OPTIONS (path '{location}'{lookup})")
            if partitioned:
                spark.catalog.recoverPartitions(table)
        else:
            _table_frame(spark, folder).createOrReplaceTempView(f"`{table}`")
    return list(folders)


def view_row_counts(spark: SparkSession, views: Sequence[str]) -> DataFrame:
    """``view_name`` and ``row_count``, one distributed count per view in a single small result."""
    counts = [spark.table(f"`{view}`").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(view).alias("view_name"), "row_count")
              for view in views]
    return reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame([], "view_name string, row_count bigint")


def _parquet_files(spark: SparkSession, root: str) -> tuple[str, list[str]]:
    """The qualified root and every ``*.parquet`` file below it, listed by Spark's file index."""
    jvm = spark.sparkContext._jvm
    base_path = jvm.org.apache.hadoop.fs.Path(root)
    base = base_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(
        base_path).toString().rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root).inputFiles())
    return base, [jvm.org.apache.hadoop.fs.Path(uri).toString() for uri in files]


def discover_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """View name -> folder for every folder of a solution that holds a table.

    A folder holds a table when it has Parquet files of its own or partition
    folders below it: each file's folder, with trailing ``key=value`` partition
    folders stripped, is a table folder.  The view name is that folder's path
    relative to ``root`` with separators removed.  Partition folders get no view
    of their own, but folders below them do.  Two folders giving one name is an
    error.  The tree is listed once by Spark's file index.
    """
    base, files = _parquet_files(spark, root)
    folders = set()
    for path in files:
        if not path.startswith(base + "/"):
            continue
        parts = path[len(base) + 1:].split("/")[:-1]
        while parts and _is_partition_dir(parts[-1]):
            parts.pop()
        if parts:
            folders.add("/".join(parts))
    found: dict[str, str] = {}
    for rel in sorted(folders):
        view = rel.replace("/", "")
        if view in found:
            raise ValueError(f"folders {found[view]} and {base}/{rel} both give view name {view!r}")
        found[view] = f"{base}/{rel}"
    return found


def discover_solution_views(spark: SparkSession, root: str) -> DataFrame:
    """Register (or replace) one temporary view per table folder; return view names and row counts."""
    tables = discover_tables(spark, root)
    for view, folder in tables.items():
        _table_frame(spark, folder).createOrReplaceTempView(f"`{view}`")
    return view_row_counts(spark, sorted(tables))


def scan_run_reports(spark: SparkSession, root: str, prefix: str = "solution_data", schema: str = REPORT_SCHEMA) -> DataFrame:
    """All runs' reports named ``<prefix>*`` at any depth, files and folders alike, as one table.

    Every report counts, so a report copied twice counts twice; without any, the table is empty.  Reports are told by
    their paths, a condition that Spark applies to its file listing, so other files are never opened.
    """
    fs, folder = path_in(spark, root)
    above = len([part for part in fs.makeQualified(folder).toString().split("/") if part])
    named = F.col("_metadata.file_path").rlike(f"^([^/]+/+){{{above}}}([^/]+/)*{re.escape(prefix)}")
    return (spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .parquet(root).where(named))


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = path_in(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def directory_mapping(spark: SparkSession, mapping_path: str) -> list[tuple[str, str]]:
    """The (Name, ParquetPath) entries of a JSON directory mapping, in file order.

    The mapping is a small control file listing one folder per model, read
    through the file system API because its name may start with a dot, which
    Spark's file sources treat as hidden.
    """
    entries = json.loads(_read_text(spark, mapping_path))
    if not isinstance(entries, list):
        raise ValueError(f"{mapping_path}: expected a JSON array of {{Name, ParquetPath}} entries")
    return [(e.get("Name"), e.get("ParquetPath")) for e in entries]


def locate_model_solution(spark: SparkSession, mapping_path: str, model: str) -> str:
    """The solution folder of ``model``: the first mapping entry whose Name equals it exactly."""
    for name, folder in directory_mapping(spark, mapping_path):
        if name == model:
            return folder
    raise KeyError(f"model {model!r} not in {mapping_path}")


def scan_model_solution(spark: SparkSession, mapping_path: str, model: str, table: str) -> DataFrame:
    """Read one table of a model's solution, found through the directory mapping."""
    folder = locate_model_solution(spark, mapping_path, model).rstrip("/") + "/" + table
    children = list_dir(spark, folder)
    if any(e.is_dir and _is_partition_dir(e.name) for e in children):
        return scan_partitioned_data(spark, folder)
    return scan_parquet_tree(spark, folder)
