"""A stored catalog through several commands, replayed in plain Python; stops, reruns and refused uploads."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import gridlens.plans.catalog as jobs
from gridlens.functions.globs import glob_to_regex
from gridlens.operators import catalog as C
from gridlens.sources.catalog_store import load_catalog, run_commands
from gridlens.sources.tables import read_catalog, read_table
from row_checks import MEDIUM, ODD, SMALL, assert_same_rows, duck_connection, spark_rows, sql_file

FOLDERS = pytest.mark.parametrize("folder", [SMALL, ODD, MEDIUM], ids=["sf0.001", "odd", "sf0.01"])


def _replayed(local, entries, versions):
    """path -> [is_versioned, is_deleted, {version: checksum}] after upload, delete, restore and upload."""
    state = {e.path: [e.is_versioned, e.is_deleted, {}] for e in entries}
    for v in versions:
        if v.path in state:
            state[v.path][2][v.version] = v.checksum

    def upload():
        offered = {}
        for f in sorted(local, key=lambda f: (-f.modified_at.timestamp(), f.local_root, f.rel_path)):
            if f.checksum is not None:
                offered.setdefault(f"{f.remote_root}/{f.rel_path}", f.checksum)
        for path, checksum in offered.items():
            entry = state.setdefault(path, [True, False, {}])
            latest = max(entry[2], default=None)
            if latest is None or entry[2][latest] != checksum:
                adds = entry[0] or latest is None
                entry[2][(-1 if latest is None else latest) + 1 if adds else latest] = checksum
            entry[1] = False

    def matching(glob):
        return [path for path in state if re.search(glob_to_regex(glob), path)]

    upload()
    for path in matching("Projects/**/Inputs/**"):
        if state[path][0]:
            state[path][1] = True
        else:
            del state[path]
    for path in matching("Projects/*/Inputs/Demand/**"):
        if state[path][0]:
            state[path][1] = False
    upload()
    return {(path, versioned, deleted, len(found), max(found, default=None), found[max(found)] if found else None)
            for path, (versioned, deleted, found) in state.items()}


@FOLDERS
def test_stored_rounds_equal_a_replay(spark, folder):
    tables = [read_table(spark, folder, t).collect() for t in ("local_files", "catalog_entries", "file_versions")]
    rows = [tuple(r) for r in jobs.catalog_stored_rounds_job(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _replayed(*tables)


@FOLDERS
def test_refused_uploads(spark, folder):
    expected = duck_connection(folder).execute(sql_file(str(Path(jobs.__file__).parent), "upload_refusals")).df()
    assert_same_rows(spark_rows(jobs.upload_refusals_job(spark, folder)), expected)


def _catalog(spark, entries, versions):
    at = dt.datetime(2026, 1, 1)
    return C.CatalogState(
        spark.createDataFrame([(*e, at) for e in entries], "path string, is_versioned boolean, is_deleted boolean, created_at timestamp_ntz"),
        spark.createDataFrame([(p, v, at, c, 1) for p, v, c in versions],
                              "path string, version int, committed_at timestamp_ntz, checksum string, size_bytes bigint"))


def test_a_stopped_command_is_run_again_and_stored_ones_are_not(spark, tmp_path):
    start = _catalog(spark, [("a", True, False), ("b", False, False)], [("a", 0, "x"), ("b", 0, "y")])
    runs = []

    def remove(state):
        runs.append("remove")
        return C.catalog_delete(*state, ["b"])

    def stop(state):
        return state._replace(versions=state.versions.withColumn("checksum", F.raise_error(F.lit("stopped")).cast("string")))

    with pytest.raises(Exception, match="stopped"):
        run_commands(spark, str(tmp_path), start, [remove, stop])
    # The new entries were written, but readers still see both tables of the command before.
    assert [r.path for r in load_catalog(spark, str(tmp_path)).versions.collect()] == ["a"]
    final = run_commands(spark, str(tmp_path), start, [remove, lambda state: C.catalog_delete(*state, ["a"])])
    assert runs == ["remove"] and [tuple(r)[:3] for r in final.entries.collect()] == [("a", True, True)]


def test_overwriting_a_path_without_versions_keeps_the_content(spark):
    state = _catalog(spark, [("r/f", False, False)], [])
    local = spark.createDataFrame([("l", "r", "f", "new", None, 5, dt.datetime(2026, 2, 1))],
                                  "local_root string, remote_root string, rel_path string, checksum string, base_version int,"
                                  " size_bytes bigint, modified_at timestamp_ntz")
    after = C.catalog_upload_apply(local, *state)
    assert [tuple(r) for r in C.catalog_state_summary(after).collect()] == [("r/f", False, False, 0, "new")]
