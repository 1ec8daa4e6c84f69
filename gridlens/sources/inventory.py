"""File inventories: path, size and content checksum of every file below a folder.

The inventory is the input of catalog uploads, so every file counts: hidden and empty ones, and files of any size.  Folders
are listed level by level and files hashed block by block, both on the executors.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import sys
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.session import fresh_dir

# Folder listing and hashing run on executors, which need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 8 << 20
ENTRY_SCHEMA = "path string, is_dir boolean, size_bytes bigint, modified_at timestamp_ntz"


def _list_folders(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs
    for frame in frames:
        for folder in frame["path"]:
            store, path = fs.FileSystem.from_uri(folder)
            scheme = folder[:len(folder) - len(path)]
            found = store.get_file_info(fs.FileSelector(path))
            # Types are given, as an empty folder has no values that tell them.
            yield pd.DataFrame({
                "path": pd.Series([scheme + e.path for e in found], dtype=object),
                "is_dir": pd.Series([e.type == fs.FileType.Directory for e in found], dtype=bool),
                "size_bytes": pd.Series([e.size or 0 for e in found], dtype="int64"),
                "modified_at": pd.Series([e.mtime and e.mtime.astimezone(dt.timezone.utc).replace(tzinfo=None) for e in found],
                                         dtype="datetime64[us]")})


@F.pandas_udf(T.StringType())
def content_checksum(paths: pd.Series) -> pd.Series:
    """Hex SHA-256 of each file's content."""
    from pyarrow import fs

    def checksum(uri: str) -> str:
        store, path = fs.FileSystem.from_uri(uri)
        digest = hashlib.sha256()
        with store.open_input_stream(path, compression=None) as stream:
            while block := stream.read(BLOCK_BYTES):
                digest.update(block)
        return digest.hexdigest()
    return paths.map(checksum)


def scan_file_inventory(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``rel_path``, ``path``, ``size_bytes``, ``checksum`` (hex SHA-256) and ``modified_at`` (UTC) per file.

    ``glob`` keeps files whose name matches.  The folder must be readable by every executor.
    """
    root = root.rstrip("/")
    start = root if "://" in root else "file://" + root.removeprefix("file:")
    levels, work = 0, fresh_dir(spark, "inventory")
    folders = spark.createDataFrame([(start,)], "path string")
    while not folders.isEmpty():
        folders.mapInPandas(_list_folders, ENTRY_SCHEMA).write.parquet(f"{work}/level={levels}")
        folders = (spark.read.schema(ENTRY_SCHEMA).parquet(f"{work}/level={levels}").where("is_dir").select("path")
                   .repartition(spark.sparkContext.defaultParallelism))
        levels += 1
    files = spark.read.schema(ENTRY_SCHEMA).parquet(work).where("not is_dir")
    if glob:
        matches = F.udf(lambda path: fnmatchcase(path.rsplit("/", 1)[-1], glob), "boolean")
        files = files.where(matches("path"))
    spread = files.repartition(4 * spark.sparkContext.defaultParallelism)
    return spread.select(F.expr(f"substring(path, {len(start) + 2})").alias("rel_path"), "path", "size_bytes",
                         content_checksum("path").alias("checksum"), "modified_at")
