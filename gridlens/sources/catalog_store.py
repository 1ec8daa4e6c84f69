"""A lasting file catalog: every change stores a new state of both catalog tables, in force once it is complete.

Commands can be numbered: a command whose number is stored already is not run again, so a list of commands that
stopped anywhere is simply run once more from its start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from gridlens.operators.catalog import CatalogState
from gridlens.sources.table_sets import load_tables, newest_change, save_tables

SCHEMAS = {
    "entries": "path string, is_versioned boolean, is_deleted boolean, created_at timestamp_ntz",
    "versions": "path string, version int, committed_at timestamp_ntz, checksum string, size_bytes bigint",
}


def load_catalog(spark: SparkSession, root: str) -> CatalogState:
    """The newest committed state of the catalog stored in ``root``."""
    return CatalogState(**load_tables(spark, root, SCHEMAS))


def save_catalog(state: CatalogState, root: str, number: int | None = None) -> CatalogState:
    """Store ``state`` as the catalog's next one and return it as read from its files."""
    return CatalogState(**save_tables(state._asdict(), root, number))


def run_commands(spark: SparkSession, root: str, start: CatalogState,
                 commands: list[Callable[[CatalogState], CatalogState]]) -> CatalogState:
    """Store ``start`` and then what each command makes of the state stored before it; returns the last state.

    The start has number 1 and the commands follow.  Those that ``root`` holds already are skipped.
    """
    done, _ = newest_change(spark, root)
    for number, command in enumerate([lambda _: start, *commands], start=1):
        if number > done:
            save_catalog(command(load_catalog(spark, root) if number > 1 else start), root, number)
    return load_catalog(spark, root)
