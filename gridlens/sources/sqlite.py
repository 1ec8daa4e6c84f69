"""Model databases in SQLite files, read in parallel.

A Spark Python data source: the driver reads the table's columns and rowid
range, and each task opens the file read-only and reads one rowid slice.  Every
executor must see the file at the same path (a shared or replicated file
system).  Nothing is ever written to the database.

Usage::

    register_sqlite_source(spark)
    spark.read.format("sqlite").option("path", db).option("table", "t_membership").load()
"""

from __future__ import annotations

import sys
import sqlite3
from urllib.parse import quote

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# The Python code here runs on executors; ship it with each task by value so the
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# SQLite declared type affinity -> Spark SQL type.
_AFFINITY = (("INT", "bigint"), ("CHAR", "string"), ("CLOB", "string"), ("TEXT", "string"),
             ("BLOB", "binary"), ("REAL", "double"), ("FLOA", "double"), ("DOUB", "double"))


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{quote(path)}?mode=ro", uri=True)


def _spark_type(declared: str) -> str:
    upper = (declared or "").upper()
    for marker, spark_type in _AFFINITY:
        if marker in upper:
            return spark_type
    return "string" if not upper else "double"


def _quote_ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class RowidRange(InputPartition):
    def __init__(self, low: int, high: int):
        super().__init__((low, high))
        self.low = low
        self.high = high


class SQLiteReader(DataSourceReader):
    def __init__(self, options: dict[str, str], columns: list[str]):
        self.path = options["path"]
        self.table = options["table"]
        self.slices = int(options.get("numPartitions", "8"))
        self.columns = columns

    def partitions(self):
        with _connect(self.path) as con:
            low, high = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote_ident(self.table)}").fetchone()
        if low is None:
            return [RowidRange(0, -1)]
        step = max(1, -(-(high - low + 1) // self.slices))
        return [RowidRange(start, min(start + step - 1, high)) for start in range(low, high + 1, step)]

    def read(self, partition: RowidRange):
        cols = ", ".join(_quote_ident(c) for c in self.columns)
        sql = f"SELECT {cols} FROM {_quote_ident(self.table)} WHERE rowid BETWEEN ? AND ?"
        con = _connect(self.path)
        try:
            cursor = con.execute(sql, (partition.low, partition.high))
            while True:
                batch = cursor.fetchmany(10_000)
                if not batch:
                    break
                yield from batch
        finally:
            con.close()


class SQLiteDataSource(DataSource):
    """``format("sqlite")`` with options ``path``, ``table`` and ``numPartitions``."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def _columns(self) -> list[tuple[str, str]]:
        with _connect(self.options["path"]) as con:
            info = con.execute(f"PRAGMA table_info({_quote_ident(self.options['table'])})").fetchall()
        if not info:
            raise ValueError(f"table {self.options['table']!r} not found in {self.options['path']}")
        return [(row[1], _spark_type(row[2])) for row in info]

    def schema(self) -> str:
        return ", ".join(f"`{name}` {spark_type}" for name, spark_type in self._columns())

    def reader(self, schema):
        return SQLiteReader(dict(self.options), [f.name for f in schema.fields])


def register_sqlite_source(spark: SparkSession) -> None:
    spark.dataSource.register(SQLiteDataSource)


def scan_sqlite_table(spark: SparkSession, path: str, table: str, partitions: int = 8) -> DataFrame:
    """One table of a SQLite database file, split into ``partitions`` rowid slices."""
    register_sqlite_source(spark)
    return (spark.read.format("sqlite").option("path", path).option("table", table)
            .option("numPartitions", str(partitions)).load())


def read_model_database_sqlite(spark: SparkSession, path: str, partitions: int = 8):
    """The four membership tables of a model database file, for the membership export."""
    from gridlens.sources.tables import ModelDatabase
    return ModelDatabase(*(scan_sqlite_table(spark, path, t, partitions)
                           for t in ("t_membership", "t_object", "t_collection", "t_class")))
