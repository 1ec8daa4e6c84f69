"""Report writers: Parquet report files, CSV exports and single-file CSV.

Report files use zstd compression and row groups of at most 100,000 rows, so
readers can skip row groups by their statistics.  CSV follows RFC 4180: comma
delimiter, header, quotes only around fields holding a comma, quote or line
break, quotes doubled, NULL as an empty field, nothing trimmed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import fresh_name
from gridlens.sources.files import path_in

# Largest number of rows per Parquet row group in report files.
REPORT_ROW_GROUP_ROWS = 100_000
FILE_CALLS_AT_ONCE = 32
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT, "timestampFormat": CSV_TIMESTAMP_FORMAT,
}
# Read-side marker for NULL that never occurs in text: an unquoted blank field still reads as NULL,
# while a quoted empty field ("") stays an empty string.
_NO_NULL_TEXT = "\u0000"


def report_name(day: dt.date) -> str:
    """``solution_data_<yyyy-MM-dd>.parquet``, the name of a day's category report."""
    return f"solution_data_{day:%Y-%m-%d}.parquet"


def detail_report_name(at: dt.datetime) -> str:
    """``Report_<yyyyMMdd-HHmmss>.parquet``, with the real time of day."""
    return f"Report_{at:%Y%m%d-%H%M%S}.parquet"


def write_parquet_report(df: DataFrame, path: str, mode: str = "errorifexists",
                         partition_by: list[str] | None = None) -> None:
    """Write zstd Parquet with at most 100,000 rows per row group."""
    writer = (df.write.mode(mode).option("compression", "zstd")
              .option("parquet.block.row.count.limit", str(REPORT_ROW_GROUP_ROWS)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_category_reports(report: DataFrame, root: str, day: dt.date, as_csv: bool = False) -> None:
    """One report per solution, ``<root>/<SolutionId>/solution_data_<day>.parquet`` (or ``.csv``), with SolutionId kept inside.

    All solutions are written by one parallel job into a staging folder; each solution's folder then moves to
    its place, so an unfinished report is never seen.  A report that exists already is an error, found before
    anything moves.  Rows are rebalanced by solution: each one's rows meet in few tasks (few files per report),
    while adaptive execution splits a solution too large for one task and packs small ones together.  Files are
    sorted by StartDate, so row groups can be skipped by time.
    """
    spark, root = report.sparkSession, root.rstrip("/")
    name = report_name(day).removesuffix(".parquet") + ".csv" if as_csv else report_name(day)
    run = F.when(F.length("SolutionId") > 0, F.col("SolutionId")).otherwise("unknown")
    ordered = report.withColumn("_run", run).hint("rebalance", "_run").sortWithinPartitions("_run", "StartDate")
    staged = f"{root}/{fresh_name('_staged')}"
    (write_csv_report if as_csv else write_parquet_report)(ordered, staged, partition_by=["_run"])
    fs, folder = path_in(spark, staged)
    try:
        moves = []
        for status in fs.listStatus(folder):
            if status.isDirectory():
                source = status.getPath()
                moves.append((source, path_in(spark, f"{root}/{source.getName().partition('=')[2]}/{name}")[1]))
        def move(source, target) -> None:
            fs.mkdirs(target.getParent())
            if not fs.rename(source, target):
                raise OSError(f"could not move {source.toString()} to {target.toString()}")

        # File-system calls wait for a server most of the time, so many are made at once.
        with ThreadPoolExecutor(FILE_CALLS_AT_ONCE) as pool:
            for (_, target), exists in zip(moves, pool.map(lambda m: fs.exists(m[1]), moves)):
                if exists:
                    raise FileExistsError(target.toString())
            list(pool.map(lambda m: move(*m), moves))
    finally:
        fs.delete(folder, True)


def write_csv_report(df: DataFrame, path: str, mode: str = "errorifexists",
                     partition_by: list[str] | None = None) -> None:
    """Write a folder of CSV part files with a header each (one subfolder per partition value if asked)."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def parquet_to_csv(spark: SparkSession, src: str, dst: str | None = None) -> str:
    """Re-read a written Parquet report and write it as CSV beside it (``.parquet`` suffix -> ``.csv``)."""
    dst = dst or src.removesuffix(".parquet") + ".csv"
    write_csv_report(spark.read.parquet(src), dst)
    return dst


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV file with a header at ``path``.

    Rows are encoded by parallel tasks into part files without headers.  The
    header goes into the target file, and the parts are appended in order: by the
    file system's metadata-only ``concat`` where it has one (HDFS), otherwise by
    copying the bytes once, streamed inside the JVM.  The part folder is created by this call
    and removed once merged.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        raise FileExistsError(path)
    parts_dir = f"{path}.parts-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").options(**dict(CSV_OPTIONS, header="false")).csv(parts_dir)
    parts_path = jvm.org.apache.hadoop.fs.Path(parts_dir)
    parts = sorted((s.getPath() for s in fs.listStatus(parts_path)
                    if s.getPath().getName().startswith("part-") and s.getLen() > 0), key=lambda p: p.getName())
    out = fs.create(target, False)
    try:
        out.write(bytearray((",".join(_csv_field(c) for c in df.columns) + "\n").encode("utf-8")))
    finally:
        out.close()
    if parts and not _concat(jvm, fs, target, parts):
        _rewrite_with_parts(jvm, fs, conf, target, parts)
    fs.delete(parts_path, True)
    return path


def _concat(jvm, fs, target, parts) -> bool:
    """Append ``parts`` to ``target`` without copying bytes, where the file system allows it."""
    try:
        array = jvm.java.lang.reflect.Array.newInstance(jvm.org.apache.hadoop.fs.Path, len(parts))
        for i, part in enumerate(parts):
            array[i] = part
        fs.concat(target, array)
        return True
    except Exception:
        return False


def _copy_into(jvm, fs, conf, part, out) -> None:
    stream = fs.open(part)
    try:
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
    finally:
        stream.close()


def _rewrite_with_parts(jvm, fs, conf, target, parts) -> None:
    """Without ``concat``: copy the header and the parts into a new file that replaces ``target``."""
    staged = jvm.org.apache.hadoop.fs.Path(target.toString() + ".merging")
    out = fs.create(staged, False)
    try:
        _copy_into(jvm, fs, conf, target, out)
        for part in parts:
            _copy_into(jvm, fs, conf, part, out)
    finally:
        out.close()
    fs.delete(target, False)
    fs.rename(staged, target)


def _csv_field(text: str) -> str:
    if any(ch in text for ch in ',"\n\r'):
        return '"' + text.replace('"', '""') + '"'
    return text


def _must_read_whole(spark: SparkSession, path: str) -> bool:
    """Whether a line break lies inside a field of these CSV files, or a line holds nothing but white space.

    Quotes come in pairs within each record, so a line with an odd number of them ends inside a field.
    """
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not lines.where((quotes % 2 == 1) | F.col("value").rlike(r"\A[\x00-\x20]+\z")).isEmpty()


def scan_csv_table(spark: SparkSession, path: str, schema: str, empty_as_null: bool = False,
                   multi_line: bool | None = None) -> DataFrame:
    """Read CSV with an explicit schema; a malformed row fails the job instead of becoming NULLs.

    Blank fields read as NULL, white space is kept and blank lines are skipped.
    A quoted empty field (``""``) reads as an empty string, so files written here
    round-trip exactly, unless ``empty_as_null`` turns it into NULL as well.
    With ``multi_line`` quoted fields may hold line breaks, and each file is read by one task; without, many tasks
    share a large file.  By default a first parallel pass over the lines finds out whether any field holds one.
    """
    whole = _must_read_whole(spark, path) if multi_line is None else multi_line
    options = dict(CSV_OPTIONS, emptyValue="", multiLine=str(whole).lower())
    if not empty_as_null:
        options["nullValue"] = _NO_NULL_TEXT
    return spark.read.options(**options).option("mode", "FAILFAST").schema(schema).csv(path)
