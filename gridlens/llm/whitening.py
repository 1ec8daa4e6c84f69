"""Whitening of embeddings: uncorrelated components of unit variance, fitted by shifted CholeskyQR.

Entries are first rounded down to a fixed-point grid, so the sums that centre the rows are exact however the table is
split.  Each pass over the centred rows adds up their Gram matrix, takes its Cholesky factor and divides the rows by
it (a triangular solve).  The first factor is shifted to stay positive; two more passes remove what that left.  The
product of the factors is the R of the centred table's QR factorisation, and its singular value decomposition gives
the components.  The driver holds matrices of the vectors' length only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import extended, read_corpus_table

# Fixed-point grid: steps per unit, and the value that stands for zero.
SCALE, OFFSET = 64, 1_000_000
# Fixed-point entries are held within this bound, where doubles are exact.
LARGEST = 2.0 ** 50
MAX_COMPONENTS = 32
# Passes after the shifted one.
FURTHER_PASSES = 2
# A component whose standard deviation is below this share of the largest holds rounding errors only.
LEAST_DEVIATION = 1e-12


class Whitening(NamedTuple):
    """A fitted transformation; ``n`` and ``totals`` are the number of vectors and their exact sums per entry."""

    n: int
    totals: list[int]
    factors: list[np.ndarray]
    rotation: np.ndarray
    components: np.ndarray
    explained: list[float]


def _finite_rows(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and fixed-point matrix of the vectors of ``size`` entries that are all present and finite."""
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(lengths == size)
    values = vectors.take(pa.array(places)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    matrix = values.reshape(len(places), size)
    finite = np.isfinite(matrix).all(axis=1)
    grid = np.clip(np.floor(matrix[finite] * SCALE) + OFFSET, -LARGEST, LARGEST)
    return places[finite], grid.astype(np.int64)


def _centred(grid: np.ndarray, n: int, totals: list[int]) -> np.ndarray:
    """Grid entries minus their mean; whole parts are subtracted first, so nothing is lost to the offset."""
    whole = np.array([total // n for total in totals])
    return (grid - whole) - np.array([total % n for total in totals]) / n


def _divided(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, by forward substitution."""
    solved = np.empty_like(rows)
    for j in range(factor.shape[0]):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def _orthogonalised(grid: np.ndarray, n: int, totals: list[int], factors: list[np.ndarray]) -> np.ndarray:
    rows = _centred(grid, n, totals)
    for factor in factors:
        rows = _divided(rows, factor)
    return rows


def _entry_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number and exact entry sums of the vectors of the most common length (the longer one on a tie)."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            column = batch.column(0)
            for size in set(column.value_lengths().drop_null().to_pylist()) - {0}:
                _, grid = _finite_rows(column, size)
                known = sums.setdefault(size, [0, np.zeros(size, dtype=object)])
                known[0] += len(grid)
                known[1] = known[1] + grid.sum(axis=0).astype(object)
        for size, (n, totals) in sums.items():
            if n:
                yield pa.RecordBatch.from_pydict({
                    "size": [size] * size, "entry": list(range(size)), "n": [n] * size, "total": [str(t) for t in totals]})

    parts = vectors.mapInArrow(partial, "size long, entry long, n long, total string")
    table = (parts.groupBy("size", "entry").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
             .groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("entry", "total"))).alias("totals")))
    best = table.orderBy(F.desc("n"), F.desc("size")).first()
    return (best["n"], [int(t["total"]) for t in best["totals"]]) if best else (0, [])


def _gram(vectors: DataFrame, size: int, rows_of) -> np.ndarray:
    """The Gram matrix of ``rows_of(grid)`` over all vectors: one matrix per task, added up row by row in Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = 0.0
        for batch in batches:
            _, grid = _finite_rows(batch.column(0), size)
            if len(grid):
                rows = rows_of(grid)
                gram = gram + rows.T @ rows
        if not np.isscalar(gram):
            yield pa.RecordBatch.from_pydict({"line": list(range(len(gram))), "entries": gram.tolist()})

    parts = vectors.mapInArrow(partial, "line long, entries array<double>")
    added = F.reduce(F.slice("all", 2, F.greatest(F.size("all") - 1, F.lit(0))), F.col("all")[0],
                     lambda total, entries: F.zip_with(total, entries, lambda a, b: a + b))
    lines = parts.groupBy("line").agg(F.collect_list("entries").alias("all")).select("line", added.alias("entries"))
    return np.array([line["entries"] for line in sorted(lines.collect())])


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of ``gram`` plus ``shift`` on its diagonal; the shift grows until the factor exists."""
    smallest = np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, smallest)


def fit_whitening(table: DataFrame, column: str = "embedding", max_components: int = MAX_COMPONENTS) -> Whitening:
    """Fit on every vector of ``column``; those that are null, empty, not finite or of an unusual length take no part.

    Vectors that are all equal, or none at all, give no components.  Components are in falling order of variance.
    """
    vectors = table.select(column)
    n, totals = _entry_sums(vectors)
    size, factors = len(totals), []
    nothing = Whitening(n, totals, [], np.zeros((size, 0)), np.zeros((0, size)), [])
    if not n:
        return nothing
    for number in range(1 + FURTHER_PASSES):
        gram = _gram(vectors, size, lambda grid: _orthogonalised(grid, n, totals, factors))
        if number == 0 and not gram.any():
            return nothing
        # The shift that keeps the first factor positive whatever the rounding errors of the Gram matrix.
        shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
        factors.append(_cholesky(gram, shift if number == 0 else 0.0))
    combined = factors[0]
    for factor in factors[1:]:
        combined = factor @ combined
    left, deviations, components = np.linalg.svd(combined)
    kept = int(np.sum(deviations[:max_components] > LEAST_DEVIATION * deviations[0]))
    explained = deviations ** 2 / np.sum(deviations ** 2)
    return Whitening(n, totals, factors, left[:, :kept] * np.sqrt(n), components[:kept], explained[:kept].tolist())


def _squared_deviations(grid: np.ndarray, n: int, totals: list[int]) -> list[int | None]:
    """Exact sums over entries of ``(n * entry - total) ** 2``; None where a long cannot hold one."""
    whole = np.array([total // n for total in totals])
    near, rest = grid - whole, np.array([total % n for total in totals])
    if len(grid) and (float(np.abs(near).max()) + 1) * n * np.sqrt(len(totals)) < 2.0 ** 31:
        return ((n * near - rest) ** 2).sum(axis=1).tolist()
    exact = (((n * near.astype(object) - rest.astype(object)) ** 2).sum(axis=1)).tolist()
    return [value if value < 2 ** 63 else None for value in exact]


def with_whitened(table: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """The rows with a usable vector, with ``whitened`` (its components) and ``deviation`` (its exact squared distance
    from the mean, times ``n`` squared, on the grid; null beyond a long).  Columns of these names are replaced."""
    n, totals, factors, rotation = fitted.n, fitted.totals, fitted.factors, fitted.rotation
    rows = table.drop("whitened", "deviation")
    place = rows.columns.index(column)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, grid = _finite_rows(batch.column(place), len(totals))
            turned = _orthogonalised(grid, n, totals, factors) @ rotation
            kept = batch.take(pa.array(places))
            names = [*kept.schema.names, "whitened", "deviation"]
            values = pa.array(turned.tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, values, pa.array(_squared_deviations(grid, n, totals), pa.int64())], names)

    schema = extended(rows, "whitened array<double>, deviation long")
    return rows.mapInArrow(transform, schema) if n and factors else rows.where("false").selectExpr(
        "*", "cast(null as array<double>) as whitened", "cast(null as long) as deviation")


def identity_error(table: DataFrame, fitted: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest absolute difference of an entry."""
    if not fitted.explained:
        return 0.0
    n, totals, factors, rotation = fitted.n, fitted.totals, fitted.factors, fitted.rotation
    covariance = _gram(table.select(column), len(totals),
                       lambda grid: _orthogonalised(grid, n, totals, factors) @ rotation) / n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whitened_components(table: DataFrame) -> DataFrame:
    """Every vector's whitened components, one row each, with the share of variance that the component explains."""
    fitted = fit_whitening(table)
    error = identity_error(table, fitted)
    shares = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    rows = with_whitened(table.select("vec_id", "embedding"), fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    return whitened_components(read_corpus_table(spark, folder, "embeddings"))
