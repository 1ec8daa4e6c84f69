"""Versioned file catalog as tables: search, summaries, uploads, deletes, syncs.

The catalog is two tables: ``entries`` (path, is_versioned, is_deleted,
created_at) and ``versions`` (path, version, committed_at, checksum,
size_bytes).  Local mirrors are ``local_files`` rows: a local folder mapped to a
catalog folder and a path below both.  Every operator returns DataFrames
describing decisions or the next state; none moves file contents.

Repeated version rows are copies, so "per path, the row with the largest
version" is an aggregate (``max_by``) rather than a window, and a path with many
versions is reduced in partial aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.dates import ntz_literal
from gridlens.functions.globs import anchor_column, matches_any, regex_column, with_ancestors

ACTIONS_WITH_NEW_VERSION = ("new_version", "undelete_new_version")
ACTIONS_CLEARING_DELETE = ("undelete", "new_version", "undelete_new_version", "overwrite")


class CatalogState(NamedTuple):
    """The catalog after an operation."""

    entries: DataFrame
    versions: DataFrame


def _path(df_remote_root: Column, rel_path: Column) -> Column:
    return F.concat(df_remote_root, F.lit("/"), rel_path)


def with_catalog_path(local: DataFrame) -> DataFrame:
    """Add ``path``: the catalog path of each local file (remote_root + '/' + rel_path)."""
    return local.withColumn("path", _path(F.col("remote_root"), F.col("rel_path")))


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per (path, version); repeated rows are copies."""
    return versions.dropDuplicates(["path", "version"])


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per path, the row of its largest version number."""
    return (versions.groupBy("path")
            .agg(F.max_by(F.struct("version", "checksum", "size_bytes", "committed_at"), "version").alias("v"))
            .select("path", "v.version", "v.checksum", "v.size_bytes", "v.committed_at"))


def catalog_search(entries: DataFrame, globs: Sequence[str], include_deleted: bool = False) -> DataFrame:
    """Paths matching any glob; deleted entries hidden unless asked for."""
    rows = entries.where(matches_any(F.col("path"), globs))
    if not include_deleted:
        rows = rows.where(~F.col("is_deleted"))
    return rows.select("path", "is_versioned")


def catalog_version_summary(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Every live path with its number of distinct versions (0 if none) and its latest version."""
    live = entries.where(~F.col("is_deleted")).select("path")
    counts = (versions.join(live, "path", "left_semi").groupBy("path")
              .agg(F.count_distinct("version").alias("version_count"), F.max("version").alias("latest_version")))
    return live.join(counts, "path", "left").select(
        "path", F.coalesce(F.col("version_count"), F.lit(0).cast("bigint")).alias("version_count"),
        "latest_version")


def catalog_folder_listing(entries: DataFrame, versions: DataFrame, glob: str) -> DataFrame:
    """The version summary of the live files matching one folder glob."""
    return catalog_version_summary(entries.where(matches_any(F.col("path"), [glob])), versions)


def catalog_resolve_latest(entries: DataFrame, versions: DataFrame, globs: Sequence[str]) -> DataFrame:
    """Latest version, checksum and size of every live path matching the globs."""
    live = entries.where(~F.col("is_deleted") & matches_any(F.col("path"), globs)).select("path")
    return latest_versions(versions.join(live, "path", "left_semi")).select("path", "version", "checksum",
                                                                              "size_bytes")


def catalog_snapshot_as_of(versions: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of each path current at ``at``: its largest version committed at or before then."""
    return latest_versions(versions.where(F.col("committed_at") <= ntz_literal(at))).select(
        "path", "version", "checksum")


def catalog_delete(entries: DataFrame, versions: DataFrame, globs: Sequence[str]) -> CatalogState:
    """Flag matching versioned entries as deleted; drop matching unversioned ones and their versions."""
    hit = matches_any(F.col("path"), globs)
    removed = entries.where(hit & ~F.col("is_versioned")).select("path")
    kept = entries.where(~(hit & ~F.col("is_versioned"))).withColumn(
        "is_deleted", F.when(hit & F.col("is_versioned"), F.lit(True)).otherwise(F.col("is_deleted")))
    return CatalogState(kept, versions.join(removed, "path", "left_anti"))


def catalog_undelete(entries: DataFrame, globs: Sequence[str]) -> DataFrame:
    """Clear the deleted flag of matching versioned entries; others are unchanged."""
    hit = matches_any(F.col("path"), globs) & F.col("is_versioned")
    return entries.withColumn("is_deleted", F.when(hit, F.lit(False)).otherwise(F.col("is_deleted")))


def catalog_map_paths(local: DataFrame) -> DataFrame:
    """Local file path (with the local folder's own separator) and catalog path of each mirror file."""
    windows = F.col("local_root").contains("\\")
    sep = F.when(windows, F.lit("\\")).otherwise(F.lit("/"))
    rel = F.when(windows, F.replace(F.col("rel_path"), F.lit("/"), F.lit("\\"))).otherwise(F.col("rel_path"))
    return local.select("local_root", "rel_path", F.concat(F.col("local_root"), sep, rel).alias("local_path"),
                        _path(F.col("remote_root"), F.col("rel_path")).alias("path"))


def catalog_revert(local: DataFrame, versions: DataFrame, globs: Sequence[str], target: int = 0) -> DataFrame:
    """Point matching mirror files at version ``target``'s content where that version exists."""
    lp = with_catalog_path(local)
    hit = matches_any(F.col("path"), globs)
    targets = (versions.where((F.col("version") == target) & hit).dropDuplicates(["path"])
               .select("path", F.col("checksum").alias("_target_checksum")))
    joined = lp.join(targets, "path", "left")
    found = F.col("_target_checksum").isNotNull()
    return joined.select(
        "local_root", "rel_path",
        F.when(found, F.col("_target_checksum")).otherwise(F.col("checksum")).alias("checksum"),
        F.when(found, F.lit(target)).otherwise(F.col("base_version")).cast("int").alias("base_version"))


def catalog_verify(local: DataFrame, versions: DataFrame) -> DataFrame:
    """``ok``, ``mismatch`` or ``missing`` for each mirror file against the latest catalog content."""
    latest = latest_versions(versions).select("path", F.col("checksum").alias("_latest"))
    joined = with_catalog_path(local).join(latest, "path", "left")
    status = (F.when(F.col("_latest").isNull(), "missing")
              .when(F.col("checksum") == F.col("_latest"), "ok").otherwise("mismatch"))
    return joined.select("local_root", "rel_path", status.alias("status"))


def catalog_upload_actions(local: DataFrame, entries: DataFrame, versions: DataFrame) -> DataFrame:
    """What an upload of each hashed mirror file does to the catalog, judged row by row.

    Keeps the incoming checksum, size and time for ``catalog_upload_apply``.
    ``skip`` rows are the uploads the service reports as errors.
    """
    incoming = with_catalog_path(local.where(F.col("checksum").isNotNull()))
    latest = latest_versions(versions).select("path", F.col("version").alias("_latest_version"),
                                              F.col("checksum").alias("_latest_checksum"))
    j = (incoming.join(entries.select("path", "is_versioned", "is_deleted"), "path", "left")
         .join(latest, "path", "left"))
    identical = F.coalesce(F.col("checksum") == F.col("_latest_checksum"), F.lit(False))
    action = (F.when(F.col("is_versioned").isNull(), "create")
              .when(identical & ~F.col("is_deleted"), "skip")
              .when(identical & F.col("is_deleted"), "undelete")
              .when(F.col("is_versioned") & ~F.col("is_deleted"), "new_version")
              .when(F.col("is_versioned") & F.col("is_deleted"), "undelete_new_version")
              .otherwise("overwrite"))
    j = j.withColumn("action", action)
    new_version = (F.when(F.col("action").isin(*ACTIONS_WITH_NEW_VERSION),
                          F.coalesce(F.col("_latest_version") + 1, F.lit(0)))
                   .when(F.col("action") == "create", F.lit(0)))
    return j.select("local_root", "rel_path", "path", "action", new_version.cast("int").alias("new_version"),
                    "checksum", "size_bytes", "modified_at", F.col("_latest_version").alias("latest_version"))


def catalog_version_history(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Every version of each catalog path, with the seconds since the version before it.

    ``predated`` marks a version that a later one was committed before.  Repeated rows count once; versions of paths missing from the
    catalog are left out.
    """
    known = (versions.select("path", "version", "committed_at").distinct()
             .join(entries.select("path").distinct(), "path", "left_semi"))
    by_version = Window.partitionBy("path").orderBy("version")
    later = F.min("committed_at").over(by_version.rowsBetween(1, Window.unboundedFollowing))
    seconds = F.timestamp_diff("MICROSECOND", F.lag("committed_at").over(by_version), F.col("committed_at")) / 1e6
    return known.select("path", "version", "committed_at", seconds.alias("seconds_since_previous"),
                        F.coalesce(later < F.col("committed_at"), F.lit(False)).alias("predated"))


def upload_errors(actions: DataFrame) -> DataFrame:
    """The uploads the catalog refuses as unchanged, with a message per file."""
    return actions.where(F.col("action") == "skip").select(
        "local_root", "rel_path", "path", F.lit("file already exists with identical content").alias("error"))


def _offer_place() -> Column:
    """The rank of each file among those offered for its path; the first one is stored."""
    newest_first = [F.desc("modified_at"), F.asc("local_root"), F.asc("rel_path")]
    return F.row_number().over(Window.partitionBy("path").orderBy(*newest_first))


def upload_refusals(local: DataFrame, entries: DataFrame, versions: DataFrame) -> DataFrame:
    """The offered files that an upload round does not store, each with the first reason that holds.

    ``no_checksum``: the file was never hashed; ``superseded``: another file offered for the same path is stored
    instead; ``identical``: the catalog holds that content already.
    """
    offered = with_catalog_path(local)
    latest = latest_versions(versions).select("path", F.col("checksum").alias("_latest"))
    live = entries.where(~F.col("is_deleted")).select("path").join(latest, "path")
    hashed = offered.where("checksum is not null").withColumn("_place", _offer_place()).join(live, "path", "left")
    reason = F.when(F.col("_place") > 1, "superseded").when(F.col("checksum") == F.col("_latest"), "identical")
    columns = ["local_root", "rel_path", "path", "reason"]
    return (hashed.withColumn("reason", reason).where("reason is not null").select(*columns)
            .unionByName(offered.where("checksum is null").withColumn("reason", F.lit("no_checksum")).select(*columns)))


def catalog_upload_apply(local: DataFrame, entries: DataFrame, versions: DataFrame) -> CatalogState:
    """The catalog after one upload round.

    When several files are offered for a path, the latest ``modified_at`` wins, ties to the
    smallest ``local_root``, then ``rel_path``.  Each applied upload names the version row it writes:
    a new version for create, new_version and undelete_new_version, the latest
    version for overwrite, or version 0 if the path has none.  One full outer join per table then applies every
    change at once.  Applying the same round again changes nothing: each applied
    file is then identical to the latest version and is skipped.
    """
    actions = catalog_upload_actions(local, entries, versions)
    target = (F.when(F.col("action").isin("create", *ACTIONS_WITH_NEW_VERSION), F.col("new_version"))
              .when(F.col("action") == "overwrite", F.coalesce(F.col("latest_version"), F.lit(0))))
    chosen = (actions.withColumn("_rn", _offer_place())
              .where((F.col("_rn") == 1) & (F.col("action") != "skip"))
              .select("path", F.col("action").alias("_action"), F.col("checksum").alias("_checksum"),
                      F.col("size_bytes").alias("_size"), F.col("modified_at").alias("_at"),
                      target.cast("int").alias("version")))
    next_entries = (entries.join(chosen.select("path", "_action", "_at"), "path", "full_outer")
                    .select("path",
                            F.coalesce(F.col("is_versioned"), F.lit(True)).alias("is_versioned"),
                            F.when(F.col("_action").isin("create", *ACTIONS_CLEARING_DELETE), F.lit(False))
                            .otherwise(F.col("is_deleted")).alias("is_deleted"),
                            F.coalesce(F.col("created_at"), F.col("_at")).alias("created_at")))
    writes = chosen.where(F.col("version").isNotNull()).drop("_action")
    changed = F.col("_checksum").isNotNull()
    next_versions = (distinct_versions(versions).join(writes, ["path", "version"], "full_outer")
                     .select("path", "version", F.coalesce(F.col("committed_at"), F.col("_at")).alias("committed_at"),
                             F.when(changed, F.col("_checksum")).otherwise(F.col("checksum")).alias("checksum"),
                             F.when(changed, F.col("_size")).otherwise(F.col("size_bytes")).alias("size_bytes")))
    return CatalogState(next_entries, next_versions)


def catalog_state_summary(state: CatalogState) -> DataFrame:
    """Each entry with its latest version number and checksum (NULL when it has none)."""
    latest = latest_versions(state.versions).select("path", F.col("version").alias("latest_version"),
                                                    F.col("checksum").alias("latest_checksum"))
    return state.entries.join(latest, "path", "left").select("path", "is_versioned", "is_deleted",
                                                               "latest_version", "latest_checksum")


def anchored_glob_join(patterns: DataFrame, glob_col: str, paths: DataFrame, path_col: str = "path") -> DataFrame:
    """Pair each pattern row with every path it matches, without a nested-loop join.

    Each path is expanded to its ancestor folders, at the depths that patterns
    use, and equi-joined to the pattern's wildcard-free leading folder; only those
    candidates are tested with the regular expression.  Pattern and path
    columns of both inputs are kept.
    """
    pats = (patterns.withColumn("_anchor", anchor_column(F.col(glob_col)))
            .withColumn("_regex", regex_column(F.col(glob_col))))
    cands = with_ancestors(paths, path_col, pats, "_anchor", "_anchor")
    return (pats.join(cands, "_anchor", "inner").where(F.regexp_like(F.col(path_col), F.col("_regex")))
            .drop("_anchor", "_regex"))


def catalog_resolve_manifest(entries: DataFrame, versions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Expand manifest rows (manifest_row, glob, local_folder, version, snapshot) into file versions.

    Per manifest row and live matching path: a pinned version if it exists, else
    the largest version committed at or before the snapshot, else the largest
    version; NULL version when nothing qualifies.  Paths meet patterns through their folders.
    """
    live = entries.where(~F.col("is_deleted")).select("path")
    matched = anchored_glob_join(manifest, "glob", live, "path")
    cands = matched.join(distinct_versions(versions).select(
        "path", F.col("version").alias("_v"), F.col("checksum").alias("_c"), F.col("committed_at").alias("_t")),
        "path", "inner")
    eligible = (F.when(F.col("version").isNotNull(), F.col("_v") == F.col("version"))
                .when(F.col("snapshot").isNotNull(), F.col("_t") <= F.col("snapshot"))
                .otherwise(F.lit(True)))
    chosen = (cands.where(eligible).groupBy("manifest_row", "path")
              .agg(F.max_by(F.struct(F.col("_v").alias("v"), F.col("_c").alias("c")), F.col("_v")).alias("pick")))
    out = matched.join(chosen, ["manifest_row", "path"], "left")
    return out.select(
        F.col("manifest_row").cast("int").alias("manifest_row"), "path",
        F.col("pick.v").cast("int").alias("version"), F.col("pick.c").alias("checksum"),
        F.concat(F.col("local_folder"), F.lit("/"), F.element_at(F.split(F.col("path"), "/"), -1)).alias("local_path"))


def manifest_files(entries: DataFrame, versions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every manifest line with the files that it names: the version to fetch and its destination, or the ``failure``.

    ``no_version``: the file has no such version; ``no_match``: the line names no live file, and gives one row.
    """
    found = catalog_resolve_manifest(entries, versions, manifest)
    failure = (F.when(F.col("path").isNull(), "no_match").when(F.col("version").isNull(), "no_version"))
    return (manifest.select("manifest_row").join(found, "manifest_row", "left")
            .select(F.col("manifest_row").alias("line"), "path", "version", F.col("local_path").alias("local_file"), failure.alias("failure")))


def manifest_download_plan(resolved: DataFrame, local: DataFrame) -> DataFrame:
    """Resolved versions that must be downloaded: no mirror file holds that content yet."""
    held = (with_catalog_path(local).where(F.col("checksum").isNotNull())
            .select("path", "checksum").distinct().withColumn("_held", F.lit(True)))
    return (resolved.where(F.col("version").isNotNull()).join(held, ["path", "checksum"], "left")
            .select("manifest_row", "path", "version", "local_path",
                    F.col("_held").isNull().alias("download")))


def conflict_path(path: Column) -> Column:
    """``.conflict`` inserted before the last extension of the file name, or appended."""
    has_ext = path.rlike(r"\.[^./]*$")
    return F.when(has_ext, F.regexp_replace(path, r"(\.[^./]*)$", ".conflict$1")).otherwise(
        F.concat(path, F.lit(".conflict")))


def catalog_sync_diff(local: DataFrame, entries: DataFrame, versions: DataFrame,
                      replace_on_conflict: bool = False) -> DataFrame:
    """Per mirror and path, the sync action: upload, download, none, replace_local or conflict_copy.

    Catalog files are matched to mirrors by folder: each catalog path is expanded
    to its ancestor folders, at the depths that mirrors map, and equi-joined on
    the mirror's remote root, so no nested-loop join is needed.  A conflict copy keeps the local entry and writes
    the catalog content beside it.
    """
    lp = with_catalog_path(local).select("local_root", "remote_root", "path",
                                         F.col("checksum").alias("_local"), "base_version")
    mirrors = local.select("local_root", "remote_root").distinct()
    latest = latest_versions(versions).select("path", F.col("version").alias("_latest"),
                                              F.col("checksum").alias("_remote"))
    live = entries.where(~F.col("is_deleted")).select("path").join(latest, "path", "inner")
    catalog_side = (with_ancestors(live, "path", mirrors.where(F.col("remote_root") != ""), "remote_root", "remote_root")
                    .join(mirrors, "remote_root", "inner")
                    .select("local_root", "path", "_latest", "_remote"))
    both = lp.join(catalog_side, ["local_root", "path"], "full_outer")
    base_sum = distinct_versions(versions).select("path", F.col("version").alias("base_version"),
                                                  F.col("checksum").alias("_base"))
    both = both.join(base_sum, ["path", "base_version"], "left")
    local_only = F.col("_latest").isNull()
    remote_only = F.col("remote_root").isNull()
    gap = F.col("_latest") - F.col("base_version")
    unedited = F.coalesce(F.col("_local") == F.col("_base"), F.lit(False))
    action = (F.when(local_only, "upload")
              .when(remote_only, "download")
              .when(F.coalesce(F.col("_local") == F.col("_remote"), F.lit(False)), "none")
              .when(F.col("base_version").isNull(), "download")
              .when(gap == 0, "upload")
              .when((gap == 1) & unedited, "download")
              .when(F.lit(replace_on_conflict), "replace_local")
              .otherwise("conflict_copy"))
    both = both.withColumn("action", action)
    target = F.when(F.col("action") == "conflict_copy", conflict_path(F.col("path"))).otherwise(F.col("path"))
    return both.select("local_root", "path", "action", target.alias("target_path"))
