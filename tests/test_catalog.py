"""Catalog jobs against expected SQL, plus decision-table and law checks on built rows."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import gridlens.plans.catalog as jobs
from gridlens.functions.globs import glob_to_regex, with_ancestors
from gridlens.operators import catalog as C
from gridlens.sources.catalog_store import load_catalog, save_catalog
from row_checks import MEDIUM, ODD, assert_same_rows, spark_rows

PLANS = str(Path(jobs.__file__).parent)

JOBS = {
    "catalog_search": jobs.catalog_search_job,
    "catalog_version_summary": jobs.catalog_version_summary_job,
    "catalog_version_history": jobs.catalog_version_history_job,
    "catalog_folder_listing": jobs.catalog_folder_listing_job,
    "catalog_resolve_latest": jobs.catalog_resolve_latest_job,
    "catalog_snapshot_as_of": jobs.catalog_snapshot_as_of_job,
    "catalog_delete": jobs.catalog_delete_job,
    "catalog_undelete": jobs.catalog_undelete_job,
    "catalog_map_paths": jobs.catalog_map_paths_job,
    "catalog_revert": jobs.catalog_revert_job,
    "catalog_verify": jobs.catalog_verify_job,
    "catalog_upload_actions": jobs.catalog_upload_actions_job,
    "catalog_upload_apply": jobs.catalog_upload_apply_job,
    "catalog_resolve_manifest": jobs.catalog_resolve_manifest_job,
    "manifest_download_plan": jobs.manifest_download_plan_job,
    "catalog_sync_diff": jobs.catalog_sync_diff_job,
}


def test_glob_translation():
    import re
    rx = re.compile(glob_to_regex("Projects/*/Scripts/*.py"))
    assert rx.match("Projects/A/Scripts/run.py")
    assert not rx.match("Projects/A/B/Scripts/run.py")
    assert not rx.match("Projects/A/Scripts/runXpy")
    deep = re.compile(glob_to_regex("Projects/**/Archive/**"))
    assert deep.match("Projects/A/B/Archive/x/y.csv")
    assert not deep.match("projects/A/Archive/x")
    assert re.compile(glob_to_regex("a+b (1)/[x].txt")).match("a+b (1)/[x].txt")


def test_anchored_glob_join_equals_brute_force(spark):
    entries = spark.read.parquet(f"{ODD}/catalog_entries.parquet").select("path")
    pats = spark.createDataFrame([("Projects/*/Models/**",), ("Projects/**",), ("**/Inputs/**",), ("*",),
                                  ("Projects/*/Scripts/*.py",)], "glob string")
    fast = C.anchored_glob_join(pats, "glob", entries).select("glob", "path")
    brute = [(g, p) for (g,) in pats.collect() for (p,) in entries.collect()
             if __import__("re").match(glob_to_regex(g), p)]
    assert sorted(map(tuple, fast.collect())) == sorted(brute)


def _catalog(spark, entries, versions):
    e = spark.createDataFrame(entries, "path string, is_versioned boolean, is_deleted boolean, created_at timestamp_ntz")
    v = spark.createDataFrame(versions, "path string, version int, committed_at timestamp_ntz, checksum string, size_bytes bigint")
    return e, v


T0 = dt.datetime(2026, 1, 1)


def test_upload_decision_table(spark):
    e, v = _catalog(spark, [
        ("P/live_same", True, False, T0), ("P/del_same", True, True, T0), ("P/live_diff", True, False, T0),
        ("P/del_diff", True, True, T0), ("P/unver_diff", False, False, T0)],
        [(p, 0, T0, "c0", 1) for p in ("P/live_same", "P/del_same", "P/live_diff", "P/del_diff", "P/unver_diff")]
        + [("P/live_diff", 1, T0, "c1", 1), ("P/live_same", 1, T0, "same", 1), ("P/del_same", 1, T0, "same", 1)])
    local = spark.createDataFrame(
        [("L", "P", name, chk, 0, 1, T0) for name, chk in
         [("new", "x"), ("live_same", "same"), ("del_same", "same"), ("live_diff", "y"), ("del_diff", "y"),
          ("unver_diff", "y"), ("unhashed", None)]],
        "local_root string, remote_root string, rel_path string, checksum string, base_version int, "
        "size_bytes bigint, modified_at timestamp_ntz")
    got = {r.rel_path: (r.action, r.new_version) for r in C.catalog_upload_actions(local, e, v).collect()}
    assert got == {"new": ("create", 0), "live_same": ("skip", None), "del_same": ("undelete", None),
                   "live_diff": ("new_version", 2), "del_diff": ("undelete_new_version", 1),
                   "unver_diff": ("overwrite", None)}
    once = C.catalog_upload_apply(local, e, v)
    twice = C.catalog_upload_apply(local, once.entries, once.versions)
    assert_same_rows(spark_rows(C.catalog_state_summary(once)), spark_rows(C.catalog_state_summary(twice)))
    summary = {r.path: r for r in C.catalog_state_summary(once).collect()}
    assert summary["P/new"].latest_version == 0 and summary["P/new"].is_versioned
    assert summary["P/unver_diff"].latest_checksum == "y" and summary["P/unver_diff"].latest_version == 0
    assert not summary["P/del_diff"].is_deleted and summary["P/del_diff"].latest_version == 1


def test_delete_is_idempotent_and_undelete_restores(spark):
    cat = jobs.read_catalog(spark, MEDIUM)
    globs = ("Projects/**/Models/**",)
    once = C.catalog_delete(cat.entries, cat.versions, globs)
    twice = C.catalog_delete(once.entries, once.versions, globs)
    cols = ["path", "is_versioned", "is_deleted"]
    assert_same_rows(spark_rows(once.entries.select(cols)), spark_rows(twice.entries.select(cols)))
    restored = C.catalog_undelete(once.entries, globs)
    live_versioned = cat.entries.where(F.col("is_versioned") & ~F.col("is_deleted")).select(cols)
    back = restored.join(live_versioned.select("path"), "path", "left_semi").select(cols)
    assert_same_rows(spark_rows(back), spark_rows(live_versioned))
    removed = cat.entries.where(~F.col("is_versioned")).where(F.col("path").rlike(glob_to_regex(globs[0])))
    assert once.versions.join(removed, "path", "left_semi").count() == 0


def test_folder_listing_equals_summary_restricted(spark):
    cat = jobs.read_catalog(spark, ODD)
    listing = spark_rows(C.catalog_folder_listing(cat.entries, cat.versions, jobs.MODEL_FOLDER_GLOB))
    summary = C.catalog_version_summary(cat.entries, cat.versions).where(
        F.col("path").rlike(glob_to_regex(jobs.MODEL_FOLDER_GLOB)))
    assert_same_rows(listing, spark_rows(summary))


def test_conflict_path_names(spark):
    df = spark.createDataFrame([("a/b/file.csv",), ("a/b.d/file",), ("a/x.tar.gz",)], "path string")
    got = [r[0] for r in df.select(C.conflict_path(F.col("path"))).collect()]
    assert got == ["a/b/file.conflict.csv", "a/b.d/file.conflict", "a/x.tar.conflict.gz"]


def test_manifest_pins_snapshots_and_latest(spark):
    t = dt.datetime
    e, v = _catalog(spark, [("P/a.xml", True, False, T0), ("P/b.xml", True, False, T0), ("P/gone.xml", True, True, T0)],
                    [("P/a.xml", 0, t(2025, 6, 1), "a0", 1), ("P/a.xml", 1, t(2026, 1, 1), "a1", 1),
                     ("P/a.xml", 2, t(2026, 3, 1), "a2", 1), ("P/b.xml", 0, t(2026, 2, 1), "b0", 1),
                     ("P/gone.xml", 0, t(2025, 1, 1), "g0", 1)])
    manifest = spark.createDataFrame([
        (1, "P/*.xml", "./pinned", 1, None), (2, "P/*.xml", "./unknown", 7, None),
        (3, "P/*.xml", "./snap", None, t(2026, 1, 1)), (4, "P/*.xml", "./latest", None, None)],
        "manifest_row int, glob string, local_folder string, version int, snapshot timestamp_ntz")
    got = {(r.manifest_row, r.path): (r.version, r.checksum, r.local_path)
           for r in C.catalog_resolve_manifest(e, v, manifest).collect()}
    assert got == {
        (1, "P/a.xml"): (1, "a1", "./pinned/a.xml"), (1, "P/b.xml"): (None, None, "./pinned/b.xml"),
        (2, "P/a.xml"): (None, None, "./unknown/a.xml"), (2, "P/b.xml"): (None, None, "./unknown/b.xml"),
        # exactly on the snapshot counts; a path first committed after it has none
        (3, "P/a.xml"): (1, "a1", "./snap/a.xml"), (3, "P/b.xml"): (None, None, "./snap/b.xml"),
        (4, "P/a.xml"): (2, "a2", "./latest/a.xml"), (4, "P/b.xml"): (0, "b0", "./latest/b.xml"),
    }


def test_sync_decision_table(spark):
    e, v = _catalog(spark, [(f"R/{n}", True, False, T0) for n in
                            ("same", "never", "gap0", "gap1clean", "gap1edited", "gap2", "remote_only")]
                    + [("R/deleted", True, True, T0), ("Other/x", True, False, T0)],
                    [("R/same", 0, T0, "s", 1), ("R/never", 0, T0, "n0", 1), ("R/gap0", 0, T0, "g0", 1),
                     ("R/gap1clean", 0, T0, "c0", 1), ("R/gap1clean", 1, T0, "c1", 1),
                     ("R/gap1edited", 0, T0, "e0", 1), ("R/gap1edited", 1, T0, "e1", 1),
                     ("R/gap2", 0, T0, "h0", 1), ("R/gap2", 1, T0, "h1", 1), ("R/gap2", 2, T0, "h2", 1),
                     ("R/remote_only", 0, T0, "r0", 1), ("R/deleted", 0, T0, "d0", 1), ("Other/x", 0, T0, "x", 1)])
    local = spark.createDataFrame(
        [("L", "R", name, chk, base, 1, T0) for name, chk, base in
         [("same", "s", 0), ("never", "mine", None), ("gap0", "edited", 0), ("gap1clean", "c0", 0),
          ("gap1edited", "mine", 0), ("gap2", "mine", 0), ("local_only.csv", "l", None), ("deleted", "d0", 0),
          ("nohash", None, 0)]],
        "local_root string, remote_root string, rel_path string, checksum string, base_version int, "
        "size_bytes bigint, modified_at timestamp_ntz")
    got = {r.path: (r.action, r.target_path) for r in C.catalog_sync_diff(local, e, v).collect()}
    assert got == {
        "R/same": ("none", "R/same"), "R/never": ("download", "R/never"), "R/gap0": ("upload", "R/gap0"),
        "R/gap1clean": ("download", "R/gap1clean"), "R/gap1edited": ("conflict_copy", "R/gap1edited.conflict"),
        "R/gap2": ("conflict_copy", "R/gap2.conflict"), "R/local_only.csv": ("upload", "R/local_only.csv"),
        "R/remote_only": ("download", "R/remote_only"), "R/deleted": ("upload", "R/deleted"),
        "R/nohash": ("upload", "R/nohash"),
    }
    replaced = {r.path: r.action for r in C.catalog_sync_diff(local, e, v, replace_on_conflict=True).collect()}
    assert replaced["R/gap1edited"] == "replace_local" and replaced["R/gap2"] == "replace_local"


def test_stored_catalog_survives_a_stop_and_a_rerun(spark, tmp_path):
    root = str(tmp_path / "catalog")
    e, v = _catalog(spark, [("P/a", True, False, T0), ("P/b", False, False, T0)], [("P/a", 0, T0, "a0", 1), ("P/b", 0, T0, "b0", 1)])
    start = save_catalog(C.CatalogState(e, v), root)
    local = spark.createDataFrame([("L", "P", "a", "a1", 0, 2, T0), ("L", "P", "b", "b0", 0, 1, T0)],
                                  "local_root string, remote_root string, rel_path string, checksum string, base_version int, "
                                  "size_bytes bigint, modified_at timestamp_ntz")
    refused = C.upload_errors(C.catalog_upload_actions(local, *start)).collect()
    assert [(r.path, r.error) for r in refused] == [("P/b", "file already exists with identical content")]
    changes = [lambda s: C.catalog_upload_apply(local, *s), lambda s: C.catalog_delete(*s, ("P/*",)),
               lambda s: C.CatalogState(C.catalog_undelete(s.entries, ("P/*",)), s.versions)]
    for change in changes:
        before = load_catalog(spark, root)
        expected = change(before)
        # Stopped between its tables: the state before it stays in force.
        expected.entries.write.parquet(f"{root}/state-99-stopped/entries")
        assert_same_rows(spark_rows(load_catalog(spark, root).entries), spark_rows(before.entries))
        once = save_catalog(expected, root)
        twice = save_catalog(change(load_catalog(spark, root)), root)
        for a, b in zip(once, twice):
            assert_same_rows(spark_rows(a), spark_rows(b))
        (tmp_path / "catalog" / "state-99-stopped").rename(tmp_path / f"stopped-{changes.index(change)}")
    assert [tuple(r) for r in load_catalog(spark, root).versions.select("path", "version", "checksum").orderBy("version").collect()] == [
        ("P/a", 0, "a0"), ("P/a", 1, "a1")]


def test_root_folder_gathers_paths_only_for_patterns_that_start_there(spark):
    paths = spark.createDataFrame([("a/b/c",), ("a/d",), ("e",)], "path string")
    def anchors(*folders):
        found = with_ancestors(paths, "path", spark.createDataFrame([(f,) for f in folders], "f string"), "f", "folder")
        return sorted(map(tuple, found.collect()))
    assert anchors("a", "x") == [("a/b/c", "a"), ("a/d", "a")]
    assert anchors("", "a/b") == [("a/b/c", ""), ("a/b/c", "a/b"), ("a/d", ""), ("e", "")]
