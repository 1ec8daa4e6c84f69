"""Catalog jobs over a dataset folder, with the workflow's standard patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import catalog as C
from gridlens.session import fresh_dir
from gridlens.sources.catalog_store import run_commands, save_catalog
from gridlens.sources.sinks import CSV_TIMESTAMP_FORMAT, scan_csv_table, write_single_csv
from gridlens.sources.tables import read_catalog, read_table

# Patterns the workflow uses: scripts to run, archived results, results to clear, models.
SEARCH_GLOBS = ("Projects/*/Scripts/*.py", "Projects/**/Archive/**")
DELETE_GLOBS = ("Projects/**/Results/**",)
UNDELETE_GLOBS = ("Projects/**/Models/**",)
MODEL_FOLDER_GLOB = "Projects/*/Models/**"
SCRIPT_GLOBS = ("Projects/*/Scripts/**",)
SNAPSHOT_AT = dt.datetime(2026, 1, 1)
# Inputs cleared before a new study, and those brought back for it.
INPUT_GLOBS = ("Projects/**/Inputs/**",)
DEMAND_GLOBS = ("Projects/*/Inputs/Demand/**",)

# A download manifest: row number, glob, local folder, pinned version, snapshot time.
MANIFEST_ROWS = [
    (1, "Projects/*/Scripts/*.py", "./scripts", None, None),
    (2, "Projects/**/Models/*.xml", "./models", None, dt.datetime(2026, 1, 1)),
    (3, "Projects/**/Inputs/**", "./inputs", 0, None),
]
MANIFEST_SCHEMA = "manifest_row int, glob string, local_folder string, version int, snapshot timestamp_ntz"


def manifest_frame(spark: SparkSession, rows=MANIFEST_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


# Columns of a download manifest CSV file.
MANIFEST_CSV_SCHEMA = "DatahubPath string, LocalPath string, Version int, SnapshotDateUtc timestamp_ntz"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A download manifest CSV (glob, local folder, optional version and UTC snapshot) as manifest rows.

    ``manifest_row`` is the line's place in the file after its header; blank lines count but give no row.  A line with
    another number of fields, or with a version or time that can't be read, fails the job.  Fields hold no line breaks.
    """
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split("value", r"\r?\n")).alias("manifest_row", "line")).where(
        (F.col("manifest_row") > 0) & (F.trim("line") != ""))
    fields = F.from_csv("line", MANIFEST_CSV_SCHEMA, {"mode": "FAILFAST", "timestampNTZFormat": CSV_TIMESTAMP_FORMAT})
    return lines.select("manifest_row", fields.alias("f")).select(
        "manifest_row", F.col("f.DatahubPath").alias("glob"), F.col("f.LocalPath").alias("local_folder"),
        F.col("f.Version").alias("version"), F.col("f.SnapshotDateUtc").alias("snapshot"))


def download_metadata(spark: SparkSession, root: str, manifest_path: str) -> DataFrame:
    """Resolve a manifest file against the catalog and store the result as the download's metadata file."""
    rows = C.manifest_files(*read_catalog(spark, root), read_manifest(spark, manifest_path))
    path = write_single_csv(rows, f"{fresh_dir(spark, 'download')}/download_metadata.csv")
    return scan_csv_table(spark, path, "line int, path string, version int, local_file string, failure string")


def catalog_search_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_search(read_table(spark, root, "catalog_entries"), SEARCH_GLOBS)


def catalog_version_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_version_summary(*read_catalog(spark, root))


def catalog_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_version_history(*read_catalog(spark, root))


def catalog_folder_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_folder_listing(*read_catalog(spark, root), MODEL_FOLDER_GLOB)


def catalog_resolve_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_resolve_latest(*read_catalog(spark, root), SCRIPT_GLOBS)


def catalog_snapshot_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_snapshot_as_of(read_table(spark, root, "file_versions"), SNAPSHOT_AT)


def catalog_delete_job(spark: SparkSession, root: str) -> DataFrame:
    """Delete matching files and store the catalog's next state."""
    state = save_catalog(C.catalog_delete(*read_catalog(spark, root), DELETE_GLOBS), fresh_dir(spark, "catalog"))
    return state.entries.select("path", "is_versioned", "is_deleted")


def catalog_undelete_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_undelete(read_table(spark, root, "catalog_entries"), UNDELETE_GLOBS).select(
        "path", "is_versioned", "is_deleted")


def catalog_map_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_map_paths(read_table(spark, root, "local_files"))


def catalog_revert_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_revert(read_table(spark, root, "local_files"), read_table(spark, root, "file_versions"),
                            (MODEL_FOLDER_GLOB,), target=0)


def catalog_verify_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_verify(read_table(spark, root, "local_files"), read_table(spark, root, "file_versions"))


def catalog_upload_actions_job(spark: SparkSession, root: str) -> DataFrame:
    cat = read_catalog(spark, root)
    return C.catalog_upload_actions(read_table(spark, root, "local_files"), cat.entries, cat.versions).select(
        "local_root", "rel_path", "path", "action", "new_version")


def catalog_upload_apply_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply one upload round and store the catalog's next state."""
    after = C.catalog_upload_apply(read_table(spark, root, "local_files"), *read_catalog(spark, root))
    return C.catalog_state_summary(save_catalog(after, fresh_dir(spark, "catalog")))


def upload_refusals_job(spark: SparkSession, root: str) -> DataFrame:
    """The local files that an upload round does not store, and why."""
    return C.upload_refusals(read_table(spark, root, "local_files"), *read_catalog(spark, root))


def catalog_stored_rounds_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep a stored catalog through an upload, a delete, a restore and the same upload again."""
    entries, versions = read_catalog(spark, root)
    known = C.distinct_versions(versions).join(entries.select("path"), "path", "left_semi")
    local = read_table(spark, root, "local_files")

    def upload(state: C.CatalogState) -> C.CatalogState:
        return C.catalog_upload_apply(local, *state)

    state = run_commands(spark, fresh_dir(spark, "catalog"), C.CatalogState(entries, known), [
        upload,
        lambda state: C.catalog_delete(*state, INPUT_GLOBS),
        lambda state: C.CatalogState(C.catalog_undelete(state.entries, DEMAND_GLOBS), state.versions),
        upload,
    ])
    counts = state.versions.groupBy("path").agg(F.count("*").alias("version_count"))
    return C.catalog_state_summary(state).join(counts, "path", "left").select(
        "path", "is_versioned", "is_deleted", F.coalesce("version_count", F.lit(0)).alias("version_count"),
        "latest_version", "latest_checksum")


def catalog_resolve_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_resolve_manifest(*read_catalog(spark, root), manifest_frame(spark))


def manifest_download_plan_job(spark: SparkSession, root: str) -> DataFrame:
    resolved = C.catalog_resolve_manifest(*read_catalog(spark, root), manifest_frame(spark))
    return C.manifest_download_plan(resolved, read_table(spark, root, "local_files"))


def catalog_sync_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return C.catalog_sync_diff(read_table(spark, root, "local_files"), *read_catalog(spark, root),
                               replace_on_conflict=False)
