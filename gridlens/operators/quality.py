"""Checks and inventories of solution stars before reporting.

Both jobs reduce the large value table to a few counts per solution.  The
integrity check first finds the different rows with a grouping on all five
columns, whose partial aggregation collapses copies before any shuffle (so a
row copied millions of times is no hot spot), and then compares the values of each
(SolutionId, SeriesId, PeriodId) key.  All other counts come straight from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.series import period_copies
from gridlens.sources.tables import Solution

INTEGRITY_COLUMNS = ["SolutionId", "data_rows", "repeated_rows", "conflicting_keys", "orphan_series_rows",
                     "orphan_period_rows", "null_values", "series", "series_without_data"]
INVENTORY_COLUMNS = ["SolutionId", "models", "series", "data_rows", "first_start", "last_end"]
_KEY = ["SolutionId", "SeriesId", "PeriodId"]


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)


def solution_integrity_check(solution: Solution) -> DataFrame:
    """Per solution: value rows, exact repeats, restated keys, orphans, NULL values and empty series."""
    dp = solution.datapoints.select(*_KEY, "Value", "dataFileId")
    # Both uses of the different rows need their number of copies, so they share one shuffle.
    different = dp.groupBy(*_KEY, "Value", "dataFileId").agg(F.count(F.lit(1)).alias("_n")).where("_n > 0")
    per_key = different.groupBy(*_KEY).agg((F.min("Value") < F.max("Value")).alias("_conflict"))
    unknown_series = F.broadcast(dp.select("SeriesId").distinct().join(solution.fullkeyinfo.select("SeriesId"), "SeriesId", "left_anti")
                                 .select(F.col("SeriesId").alias("_series")))
    rows = (dp.join(unknown_series, F.col("SeriesId").eqNullSafe(F.col("_series")), "left")
            .withColumn("_no_series", F.col("_series").isNotNull() | F.col("SeriesId").isNull())
            .join(period_copies(solution), "PeriodId", "left")
            .withColumn("_no_period", F.col("PeriodId").isNull() | F.coalesce(F.col("_times") == 0, F.lit(False))))
    parts = [
        rows.groupBy("SolutionId").agg(
            F.count(F.lit(1)).alias("data_rows"), F.count_if("_no_series").alias("orphan_series_rows"),
            F.count_if("_no_period").alias("orphan_period_rows"), F.count_if(F.col("Value").isNull()).alias("null_values")),
        different.groupBy("SolutionId").agg(F.count(F.lit(1)).alias("_different")),
        per_key.groupBy("SolutionId").agg(F.count_if("_conflict").alias("conflicting_keys")),
    ]
    values = parts[0]
    for part in parts[1:]:
        part = part.withColumnRenamed("SolutionId", "_solution")
        values = values.join(part, F.col("SolutionId").eqNullSafe(F.col("_solution"))).drop("_solution")
    values = values.withColumn("repeated_rows", F.col("data_rows") - F.col("_different"))
    # Distinct series ids straight from the scan: deduplicated map-side, so only the ids are shuffled.
    with_data = solution.datapoints.select("SeriesId").distinct().withColumn("_has_data", F.lit(True))
    series = (solution.fullkeyinfo.select("SolutionId", "SeriesId").join(with_data, "SeriesId", "left")
              .groupBy("SolutionId")
              .agg(F.count(F.lit(1)).alias("series"),
                   F.count_if(F.col("_has_data").isNull()).alias("series_without_data")))
    both = values.join(series, "SolutionId", "full_outer")
    return both.select("SolutionId", *[_zero(c) for c in INTEGRITY_COLUMNS[1:]])


def solution_inventory(solution: Solution) -> DataFrame:
    """Per solution of the series table: models, series, value rows and simulated time range."""
    series = solution.fullkeyinfo.groupBy("SolutionId").agg(
        F.count_distinct("ModelName").alias("models"), F.count(F.lit(1)).alias("series"))
    periods = solution.periods.select("PeriodId", "StartDate", "EndDate")
    values = (solution.datapoints.select("SolutionId", "PeriodId").join(periods, "PeriodId", "left")
              .groupBy("SolutionId")
              .agg(F.count(F.lit(1)).alias("data_rows"), F.min("StartDate").alias("first_start"),
                   F.max("EndDate").alias("last_end")))
    return series.join(values, "SolutionId", "left").select(
        "SolutionId", "models", "series", _zero("data_rows"), "first_start", "last_end")
