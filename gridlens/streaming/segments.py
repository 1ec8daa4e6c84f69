"""Tables written batch by batch that stay quick to read: earlier batches are merged into ever larger segments.

Every batch is a segment of its own.  After each tenth batch the last ten are merged into one segment, after each
hundredth the last ten of those, and so on, so a reader opens at most nine segments of each size.  Where a segment lies
follows from its size and number, and it counts once Spark has marked its write as successful.  A merge that stopped
half-way is therefore simply not there yet: its parts still are, and running the batch again repeats it.  Readers and
later batches go on during a merge, since merged batches stay on disk.

Batches are numbered from 0 without gaps, as Structured Streaming does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.files import path_in

FANOUT = 10


def latest_by_key(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the rows written by the latest batch that wrote the key."""
    newest = versions.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return versions.join(newest, [*keys, "batch_id"], "left_semi")


class SegmentedTable:
    """A table below ``root`` whose rows carry the ``batch_id`` that wrote them.

    With ``keys``, a batch replaces all earlier rows of the keys it writes.  ``schema`` (with ``batch_id``) is needed
    where a batch may leave a partitioned table empty, since no file tells it then.
    """

    def __init__(self, root: str, keys: Sequence[str] = (), partition_by: Sequence[str] = (), schema: str | None = None,
                 fanout: int = FANOUT):
        self.root, self.keys, self.partition_by, self.schema, self.fanout = root.rstrip("/"), keys, partition_by, schema, fanout

    def _path(self, level: int, number: int) -> str:
        return f"{self.root}/segment=level{level}-{number}"

    def _complete(self, spark: SparkSession, level: int, number: int) -> bool:
        fs, mark = path_in(spark, f"{self._path(level, number)}/_SUCCESS")
        return fs.exists(mark)

    def segments(self, spark: SparkSession, start: int = 0, end: int | None = None) -> list[str]:
        """The fewest complete segments that hold the batches from ``start`` on, before ``end`` if given."""
        level, found = 0, []
        while self._complete(spark, level + 1, start // self.fanout ** (level + 1)):
            level += 1
        for level in range(level, -1, -1):
            size = self.fanout ** level
            while (start % size == 0 and (end is None or start + size <= end) and self._complete(spark, level, start // size)):
                found.append(self._path(level, start // size))
                start += size
        return found

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        return reader.option("basePath", self.root).parquet(*folders).drop("segment")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The table's current rows, or those before a batch; None if no batch has written any."""
        folders = self.segments(spark, end=before)
        if not folders:
            return None
        rows = self._read(spark, folders)
        return latest_by_key(rows, self.keys) if self.keys else rows

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.partition_by:
            # A folder's rows meet before they are written: else every task would add a small file to every folder.
            rows.hint("rebalance", *self.partition_by).write.mode("overwrite").partitionBy(*self.partition_by).parquet(path)
        else:
            rows.write.mode("overwrite").parquet(path)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch; a batch that runs again replaces what it wrote before."""
        self._write(rows.withColumn("batch_id", F.lit(batch_id)), self._path(0, batch_id))

    def merge(self, spark: SparkSession, batch_id: int) -> None:
        """Merge the segments that this batch completes a group of; merges that an earlier run of it finished stay."""
        for level in range(1, batch_id + 2):
            size = self.fanout ** level
            if (batch_id + 1) % size:
                return
            if self._complete(spark, level, batch_id // size):
                continue
            rows = self._read(spark, self.segments(spark, batch_id + 1 - size, batch_id + 1))
            self._write(latest_by_key(rows, self.keys) if self.keys else rows, self._path(level, batch_id // size))
