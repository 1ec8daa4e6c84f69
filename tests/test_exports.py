"""Writers and readers: report files, CSV round trips, single-file CSV, folder sources and SQLite."""

from __future__ import annotations

import datetime as dt
import sqlite3
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import gridlens.plans.exports as exports
from gridlens.plans.archive import daily_report_archive_job
from gridlens.plans.reports import REPORT_AT, category_report
from gridlens.sources import files, sinks
from gridlens.sources.sqlite import scan_sqlite_table
from gridlens.sources.tables import read_solution
from row_checks import ODD, SMALL, assert_same_rows, spark_rows

PLANS = str(Path(exports.__file__).parent)
JOBS = {
    "category_report_files": exports.category_report_files_job,
    "daily_report_archive": daily_report_archive_job,
}


def test_reports_of_two_days_are_one_table(spark, tmp_path):
    report = category_report(read_solution(spark, SMALL), at=REPORT_AT)
    first = exports.publish_category_report(spark, report, str(tmp_path), dt.date(2026, 9, 1), with_csv=True)
    assert_same_rows(spark_rows(first), spark_rows(report))
    exports.publish_category_report(spark, report, str(tmp_path), dt.date(2026, 9, 2))
    assert_same_rows(spark_rows(files.scan_run_reports(spark, str(tmp_path))), spark_rows(report.unionByName(report)))
    assert {p.name for p in tmp_path.iterdir()} == {r[0] for r in report.select("SolutionId").distinct().collect()}
    for run in tmp_path.iterdir():
        assert {p.name for p in run.iterdir()} == {
            "solution_data_2026-09-01.parquet", "solution_data_2026-09-01.csv", "solution_data_2026-09-02.parquet"}
    meta = pq.ParquetFile(next(tmp_path.rglob("part-*.parquet"))).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"
    assert all(meta.row_group(i).num_rows <= 100_000 for i in range(meta.num_row_groups))
    with pytest.raises(FileExistsError):
        exports.publish_category_report(spark, report, str(tmp_path), dt.date(2026, 9, 2))


def test_single_csv_quoting_and_round_trip(spark, tmp_path):
    # Made-up names for the test, with commas, quotes, edge spaces and a line break.
    rows = [("a,b", 'say "hi"', "  padded  ", None, 1.5, dt.datetime(2030, 1, 1, 0, 0)),
            ("line\nbreak", "", "-", "x", None, dt.datetime(2030, 1, 1, 0, 30, 0, 250000))]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, v double, t timestamp_ntz")
    target = sinks.write_single_csv(df.repartition(2), str(tmp_path / "one.csv"))
    text = Path(target).read_text()
    assert text.startswith("a,b,c,d,v,t\n")
    assert '"a,b","say ""hi""",  padded  ,,1.5,2030-01-01 00:00:00' in text
    assert not any(p.name.startswith("one.csv.parts") for p in tmp_path.iterdir())
    back = sinks.scan_csv_table(spark, target, "a string, b string, c string, d string, v double, t timestamp_ntz")
    assert_same_rows(spark_rows(back), spark_rows(df))


def test_csv_load_fails_on_malformed_rows(spark, tmp_path):
    bad = tmp_path / "bad.csv"
    bad.write_text("SolutionId,PhaseName\nx,ST,extra\n")
    with pytest.raises(Exception):
        exports.load_report_csv(spark, str(bad)).collect()
    wrong = tmp_path / "wrong.csv"
    header = ",".join(exports._report_columns())
    wrong.write_text(header + "\n" + ",".join(["s", "ST", "one"] + [""] * 17) + "\n")
    with pytest.raises(Exception):
        exports.load_report_csv(spark, str(wrong)).collect()


def test_tree_scan_reads_every_depth(spark, tmp_path):
    dp = spark.read.parquet(f"{SMALL}/datapoints.parquet")
    root = tmp_path / "tree"
    dp.where("dataFileId = 0").write.parquet(str(root / "a" / "b"))
    dp.where("dataFileId = 1").write.mode("append").parquet(str(root / "a"))
    dp.where("dataFileId > 1").write.mode("append").parquet(str(root))
    (root / "stray.txt").write_text("not parquet")
    (root / "empty").mkdir()
    got = files.scan_parquet_tree(spark, str(root)).select(*dp.columns)
    assert_same_rows(spark_rows(got), spark_rows(dp))


def test_view_discovery_names_and_collisions(spark, tmp_path):
    root = tmp_path / "sol"
    spark.range(3).write.parquet(str(root / "period"))
    spark.range(5).withColumn("dataFileId", F.col("id") % 2).write.partitionBy("dataFileId").parquet(
        str(root / "data"))
    spark.range(2).write.parquet(str(root / "extra" / "nested"))
    got = {r.view_name: r.row_count for r in files.discover_solution_views(spark, str(root)).collect()}
    assert got == {"period": 3, "data": 5, "extranested": 2}
    assert spark.table("extranested").count() == 2
    spark.range(1).write.parquet(str(root / "extran" / "ested"))
    with pytest.raises(ValueError):
        files.discover_tables(spark, str(root))


def test_model_mapping_first_exact_match(spark, tmp_path):
    folder = tmp_path / "sol"
    spark.range(4).write.parquet(str(folder / "period"))
    mapping = tmp_path / ".mapping.json"
    mapping.write_text('[{"Name": "m ", "ParquetPath": "/no"}, {"Name": "m", "ParquetPath": "%s"},'
                       ' {"Name": "m", "ParquetPath": "/no2"}]' % folder)
    assert files.scan_model_solution(spark, str(mapping), "m", "period").count() == 4
    with pytest.raises(KeyError):
        files.locate_model_solution(spark, str(mapping), "M")


def test_run_reports_scan_files_and_folders(spark, tmp_path):
    report = category_report(read_solution(spark, SMALL), at=REPORT_AT)
    root = tmp_path / "runs"
    report.coalesce(1).write.parquet(str(root / "r1" / "tmp"))
    part = next((root / "r1" / "tmp").glob("part-*.parquet"))
    part.rename(root / "r1" / "solution_data_2026-09-01.parquet")
    report.write.parquet(str(root / "r2" / "deeper" / "solution_data_copy.parquet"))
    # A file of another name is never opened: this one is no Parquet.
    (root / "x").mkdir()
    (root / "x" / "Report_1.parquet").write_text("other")
    got = files.scan_run_reports(spark, str(root)).select(*report.columns)
    expected = spark_rows(report.unionByName(report))
    assert_same_rows(spark_rows(got), expected)


def test_sqlite_source_reads_all_rows_in_slices(spark, tmp_path):
    db = tmp_path / "model.db"
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE t_membership (membership_id INTEGER, parent_object_id INTEGER, note TEXT)")
    con.executemany("INSERT INTO t_membership VALUES (?, ?, ?)",
                    [(i, 2**40 + i, None if i % 3 else f"n{i}") for i in range(1000)])
    con.commit()
    con.close()
    df = scan_sqlite_table(spark, str(db), "t_membership", partitions=7)
    assert df.rdd.getNumPartitions() > 1
    assert df.schema.simpleString() == "struct<membership_id:bigint,parent_object_id:bigint,note:string>"
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(i, 2**40 + i, None if i % 3 else f"n{i}") for i in range(1000)]


def test_file_inventory_checksums(spark, tmp_path):
    import hashlib
    (tmp_path / "d" / "e").mkdir(parents=True)
    (tmp_path / "d" / "empty" / "deeper").mkdir(parents=True)
    (tmp_path / "d" / "a.csv").write_bytes(b"x,y\n1,2\n")
    (tmp_path / "d" / "e" / "b.bin").write_bytes(bytes(range(256)))
    from gridlens.sources.inventory import scan_file_inventory
    got = {r.rel_path: (r.size_bytes, r.checksum) for r in scan_file_inventory(spark, str(tmp_path / "d")).collect()}
    assert got == {"a.csv": (8, hashlib.sha256(b"x,y\n1,2\n").hexdigest()),
                   "e/b.bin": (256, hashlib.sha256(bytes(range(256))).hexdigest())}


def test_register_named_views_temporary_and_persistent(spark, tmp_path):
    root = tmp_path / "sol"
    spark.range(3).write.parquet(str(root / "period" / "nested"))
    spark.range(4).withColumn("dataFileId", F.col("id") % 2).write.partitionBy("dataFileId").parquet(
        str(root / "data"))
    assert files.register_solution_views(spark, str(root), ("data", "period")) == ["data", "period"]
    assert [tuple(r) for r in files.view_row_counts(spark, ["data", "period"]).collect()] == [("data", 4), ("period", 3)]
    with pytest.raises(FileNotFoundError, match="aggregatedseries"):
        files.register_solution_views(spark, str(root))
    assert spark.table("period").count() == 3 and spark.table("data").count() == 4
    assert files.register_solution_views(spark, str(root), ("data",), persistent=True) == ["data"]
    assert spark.sql("SELECT count(*) FROM spark_catalog.default.data").first()[0] == 4
    spark.sql("DROP TABLE spark_catalog.default.data")


def test_manifest_csv_rows(spark, tmp_path):
    from gridlens.plans.catalog import read_manifest
    path = tmp_path / "manifest.csv"
    path.write_text("DatahubPath,LocalPath,Version,SnapshotDateUtc\n"
                    "Projects/*/Scripts/*.py,./scripts,,\n"
                    "Projects/**/Models/*.xml,./models,,2026-01-01 00:00:00\n"
                    "Projects/**/Inputs/**,./inputs,0,\n")
    got = [tuple(r) for r in read_manifest(spark, str(path)).orderBy("manifest_row").collect()]
    from gridlens.plans.catalog import MANIFEST_ROWS
    assert got == [tuple(r) for r in MANIFEST_ROWS]


def test_membership_export_from_sqlite_equals_parquet(spark, tmp_path):
    from gridlens.operators.memberships import resolve_memberships
    from gridlens.sources.sqlite import read_model_database_sqlite
    from gridlens.sources.tables import read_model_database
    db = tmp_path / "model.db"
    con = sqlite3.connect(db)
    parquet = read_model_database(spark, ODD)
    for name, df in zip(("t_membership", "t_object", "t_collection", "t_class"), parquet):
        pdf = df.toPandas()
        pdf.to_sql(name, con, index=False)
    con.close()
    got = resolve_memberships(*read_model_database_sqlite(spark, str(db)))
    assert_same_rows(spark_rows(got), spark_rows(resolve_memberships(*parquet)))


def test_archive_keeps_the_last_report_of_a_day_whole(spark, tmp_path):
    from gridlens.sources.report_archive import publish_reports, read_archive
    root, day = str(tmp_path / "archive"), dt.date(2026, 9, 1)
    assert read_archive(spark, root).count() == 0
    report = category_report(read_solution(spark, SMALL), at=REPORT_AT).withColumn("TotalValue", F.lit(1.0))
    runs = sorted(r[0] for r in report.select("SolutionId").distinct().collect())
    publish_reports(report, root, day)
    again = report.where(F.col("SolutionId") == runs[0]).withColumn("TotalValue", F.lit(2.0))
    stopped = again.withColumn("TotalValue", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        publish_reports(stopped, root, day)
    assert_same_rows(spark_rows(read_archive(spark, root)), spark_rows(report))
    publish_reports(again, root, day)
    publish_reports(again, root, dt.date(2026, 9, 2))
    expected = report.where(F.col("SolutionId") != runs[0]).unionByName(again).unionByName(again)
    assert_same_rows(spark_rows(read_archive(spark, root)), spark_rows(expected))


def test_manifest_lines_keep_their_numbers_and_bad_ones_fail(spark, tmp_path):
    from gridlens.operators.catalog import manifest_files
    from gridlens.plans.catalog import read_manifest
    path = tmp_path / "manifest.csv"
    path.write_text('glob,folder,version,at\r\na/*,./a,,\r\n\r\nnone/**,./n,,\r\n"a/*","./b, c",7,\r\n')
    at = dt.datetime(2026, 1, 1)
    entries = spark.createDataFrame([("a/x", True, False, at), ("a/y", True, True, at)],
                                    "path string, is_versioned boolean, is_deleted boolean, created_at timestamp_ntz")
    versions = spark.createDataFrame([("a/x", 0, at, "c", 1)] * 2,
                                     "path string, version int, committed_at timestamp_ntz, checksum string, size_bytes bigint")
    rows = manifest_files(entries, versions, read_manifest(spark, str(path))).orderBy("line").collect()
    assert [tuple(r) for r in rows] == [(1, "a/x", 0, "./a/x", None), (3, None, None, None, "no_match"),
                                        (4, "a/x", None, "./b, c/x", "no_version")]
    for broken in ("a,b,c", "a,b,,,", "a,b,one,", "a,b,,yesterday"):
        path.write_text(f"glob,folder,version,at\na/*,./a,,\n{broken}\n")
        with pytest.raises(Exception):
            read_manifest(spark, str(path)).collect()


def test_large_csv_file_is_read_by_many_tasks(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "concat('a,\"', id, '\"') AS name", "IF(id % 3 = 0, NULL, '') AS note")
    target = sinks.write_single_csv(rows, str(tmp_path / "large.csv"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        back = sinks.scan_csv_table(spark, target, "id bigint, name string, note string")
        assert back.rdd.getNumPartitions() > 4
        assert back.exceptAll(rows).isEmpty() and back.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
