"""Helpers shared by the corpus operators: table access, written intermediates, worker caches, row batches."""

from __future__ import annotations

import ctypes
import sys
import types
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlens.session import ensure_checkpoint_dir, fresh_dir

# Rows turned into Python objects at a time; keeps memory flat for batches with long texts.
ROWS_AT_A_TIME = 512


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, each only the columns it needs, and a
    lost executor costs no recomputation.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the shared folder: for small tables that loops build on."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def crc_remainder(column: str, modulus: int) -> Column:
    """crc32 of an id written as text, modulo ``modulus``: the fixed hold-out rule."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def crc_of(value) -> int:
    return zlib.crc32(str(value).encode())


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches in slices of at most ``ROWS_AT_A_TIME`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
            yield batch.slice(start, ROWS_AT_A_TIME)
    give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system at the end of a task: Python workers live on, and would keep what texts once took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def answers(batches: Iterator[pa.Array], function: Callable[[list], list], kind: pa.DataType) -> Iterator[pa.Array]:
    """What ``function`` makes of all values, ``ROWS_AT_A_TIME`` at a time, so that no whole batch of long texts is held again."""
    for batch in batches:
        for start in range(0, max(1, len(batch)), ROWS_AT_A_TIME):  # an empty batch has an empty answer
            yield pa.array(function(batch.slice(start, ROWS_AT_A_TIME).to_pylist()) if len(batch) else [], kind)


def from_texts(texts: Column | str, make: Callable[[], Callable[[list], list]], returns: str) -> Column:
    """A column worked out in Python from a text column: each text is sent there once, and only the results come back.

    ``make`` is called once per task and gives a function from some texts (null ones as None) to as many values.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from answers(batches, make(), {"double": pa.float64(), "string": pa.string()}[returns])
        give_back_memory()

    return F.arrow_udf(run, returns)(texts)


def utf8(array: pa.Array) -> list[bytes | None]:
    """The raw UTF-8 bytes of a string column."""
    return array.cast(pa.binary() if pa.types.is_string(array.type) else pa.large_binary()).to_pylist()


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with further columns, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, across its tasks.

    Functions sent with a task get fresh module globals each time, so anything worth keeping
    (a loaded tokenizer, word lookups) is kept on a module of its own.
    """
    holder = sys.modules.setdefault("gridlens_worker_cache", types.ModuleType("gridlens_worker_cache"))
    return holder.__dict__.setdefault(name, {})
