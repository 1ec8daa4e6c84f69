"""Dataset folders, a DuckDB reader for expected SQL, and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
SMALL = str(DATA_ROOT / "sf0.001")
MEDIUM = str(DATA_ROOT / "sf0.01")
ODD = str(DATA_ROOT.parent / "odd") if (DATA_ROOT.parent / "odd").exists() else str(DATA_ROOT / "odd")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for file in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')")
    return con


def sql_file(module_dir: str, name: str) -> str:
    return (Path(module_dir) / "sql" / f"{name}.sql").read_text()


def _normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if type(value) is dt.date:
        return dt.datetime(value.year, value.month, value.day)
    return value


def _sort_key(row):
    return tuple((v is None, round(v, 4) if isinstance(v, float) else (str(v) if v is not None else "")) for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_normalise(v) for v in r) for r in df.itertuples(index=False, name=None)), key=_sort_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Equal as multisets of rows, columns by position and name, floats within a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df) -> pd.DataFrame:
    """Collect a small result for comparison; arrays and timestamps become plain Python values."""
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns)


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan of ``df``, untruncated."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)
