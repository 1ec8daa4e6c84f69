"""Tables that change together: every change writes all of them anew and then takes effect at once.

A change is a folder with one Parquet table per name.  It counts once its commit mark exists, so a change that stops
half-way leaves the tables before it in force, and readers never see tables of different changes.  Earlier changes
stay readable.  One writer at a time is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import fresh_name
from gridlens.sources.files import list_dir, path_in

COMMITTED = "_COMMITTED"


def newest_change(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """The number and folder of the newest change in force; 0 and None without one."""
    newest = (0, None)
    fs, folder = path_in(spark, root)
    for entry in list_dir(spark, root) if fs.exists(folder) else []:
        named = re.fullmatch(r"state-(\d+)-\w+", entry.name)
        if named and int(named[1]) > newest[0] and fs.exists(path_in(spark, f"{entry.path}/{COMMITTED}")[1]):
            newest = (int(named[1]), entry.path)
    return newest


def load_tables(spark: SparkSession, root: str, schemas: Mapping[str, str]) -> dict[str, DataFrame]:
    """The tables named in ``schemas`` as the newest change left them."""
    _, folder = newest_change(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed tables in {root}")
    return {name: spark.read.schema(schema).parquet(f"{folder}/{name}") for name, schema in schemas.items()}


def save_tables(tables: Mapping[str, DataFrame], root: str, number: int | None = None) -> dict[str, DataFrame]:
    """Store ``tables`` as the next change (or as change ``number``) and return them as read from their files."""
    spark = next(iter(tables.values())).sparkSession
    number = newest_change(spark, root)[0] + 1 if number is None else number
    folder = f"{root.rstrip('/')}/{fresh_name(f'state-{number}')}"
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    fs, mark = path_in(spark, f"{folder}/{COMMITTED}")
    fs.create(mark, False).close()
    return {name: spark.read.schema(table.schema).parquet(f"{folder}/{name}") for name, table in tables.items()}
