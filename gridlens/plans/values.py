"""Jobs on clean solution values over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import values as V
from gridlens.session import fresh_dir
from gridlens.sources.table_sets import save_tables
from gridlens.sources.tables import Solution, read_solution


def store_clean_values(solution: Solution, root: str) -> dict[str, DataFrame]:
    """Write the merged ``values`` and the ``rejected`` rows below ``root``; both replace the pair before them at once."""
    return save_tables({"values": V.merged_values(solution), "rejected": V.rejected_values(solution)}, root)


def clean_solution_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Store every solution's values merged, and the rows that fit no series or period beside them."""
    return store_clean_values(read_solution(spark, root), fresh_dir(spark, "clean-values"))["values"]


def fuel_capture_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return V.fuel_capture_prices(read_solution(spark, root))


def tightest_supply_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return V.tightest_periods(read_solution(spark, root))


def typical_load_days_job(spark: SparkSession, root: str) -> DataFrame:
    return V.typical_days(V.daily_load_profiles(read_solution(spark, root)))


def series_coverage_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return V.series_coverage_gaps(read_solution(spark, root))
