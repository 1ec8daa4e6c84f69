"""Solution reports: category report, detail export, monthly totals and friends.

The category report is the post-run job of every simulation: generator
Generation and Available Capacity summed over each category's objects, per
solution, label group and period, stamped with the run time.  Sums are taken by
PeriodId first and only then joined to the period table, so the period lookup
runs once per group and period rather than once per value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.dates import month_start, ntz_literal
from gridlens.operators.series import (
    DEFAULT_FUEL_CATEGORIES, DETAIL_PROPERTIES, GROUP_KEYS, SERIES_COLUMNS, category_totals, fact_values,
    group_period_sums, join_series_values, select_series, series_condition,
)
from gridlens.session import ensure_checkpoint_dir, fresh_dir
from gridlens.sources.tables import Solution, read_solution, read_table

REPORT_COLUMNS = [*GROUP_KEYS, "StartDate", "EndDate", "SolutionDate", "TotalValue"]
DETAIL_COLUMNS = [
    "SolutionId", "PhaseName", "BandId", "PeriodTypeName", "ChildObjectName", "ChildObjectCategoryName",
    "ParentClassName", "CollectionName", "ChildClassName", "PropertyName", "UnitValue", "TimesliceName",
    "ModelName", "SampleId", "SampleName", "PeriodId", "Value",
]
# Fixed run stamp used by the registered jobs, so their output is repeatable.
REPORT_AT = dt.datetime(2026, 9, 1)
# The shared base-case run that scenario runs are compared with.
BASE_SOLUTION = "5e0b7c1a-9d42-4f6e-b8a3-00000000b45e"
# Folders that stored sums are split into by run.
RUN_FOLDERS = 64


def _run_folder():
    return F.pmod(F.xxhash64("SolutionId"), F.lit(RUN_FOLDERS)).cast("int")


def _stamp(at: dt.datetime | None):
    return F.localtimestamp() if at is None else ntz_literal(at)


def generation_capacity(solution: Solution, categories: Sequence[str] | None = None) -> DataFrame:
    """Every generator Generation / Available Capacity value with its full series description."""
    series = select_series(solution.fullkeyinfo, series_condition(categories=categories))
    return join_series_values(series.select(*SERIES_COLUMNS), solution.datapoints)


def category_report(solution: Solution, at: dt.datetime | None = None, categories: Sequence[str] | None = None,
                    band: int | None = None, start: dt.datetime | None = None,
                    end: dt.datetime | None = None,
                    solution_ids: DataFrame | Sequence[str] | None = None,
                    values_of_listed_runs_only: bool = False) -> DataFrame:
    """Category totals per solution, label group and period, with period bounds and run stamp.

    ``categories`` and ``band`` narrow the series; ``start``/``end`` keep periods
    with ``start <= StartDate < end`` and are applied to the series' values before summing;
    ``solution_ids`` (a list, or a DataFrame with a ``SolutionId`` column) limits
    the report to some runs; a list reaches the series scan as a pushed filter.
    Values are matched to series by SeriesId alone, so by default the whole value
    table is scanned.  Where every value row carries its own run's SolutionId
    (the service's layout, one folder per run), ``values_of_listed_runs_only``
    also filters the value table by the listed runs, which prunes its partitions.
    Groups whose PeriodId has no period row are dropped.  ``at=None`` stamps the
    local time of the query.
    """
    series = select_series(solution.fullkeyinfo, series_condition(categories=categories, band=band))
    if isinstance(solution_ids, DataFrame):
        series = series.join(solution_ids.select("SolutionId").distinct(), "SolutionId", "left_semi")
    elif solution_ids is not None:
        series = series.where(F.col("SolutionId").isin(*solution_ids))
    periods = solution.periods.select("PeriodId", "StartDate", "EndDate")
    if start is not None:
        periods = periods.where(F.col("StartDate") >= ntz_literal(start))
    if end is not None:
        periods = periods.where(F.col("StartDate") < ntz_literal(end))
    datapoints = solution.datapoints
    if values_of_listed_runs_only and solution_ids is not None and not isinstance(solution_ids, DataFrame):
        datapoints = datapoints.where(F.col("SolutionId").isin(*solution_ids))
    sums, labels = group_period_sums(series, datapoints, None if start is None and end is None else periods)
    return _report_rows(sums, labels, periods, at)


def _report_rows(sums: DataFrame, labels: DataFrame, periods: DataFrame, at: dt.datetime | None) -> DataFrame:
    return (sums.join(periods, "PeriodId", "inner")
            .join(labels, "group_id", "inner")
            .withColumn("SolutionDate", _stamp(at))
            .select(*REPORT_COLUMNS))


class CategoryReports:
    """``category_report`` for a few runs at a time, called with a table of their ``SolutionId``.

    The first call sums the values of all runs and stores the sums by run; every call then reads those of its own runs,
    so many calls read the value table once.  Values that are loaded after the first call are not seen.
    """

    def __init__(self, solution: Solution, at: dt.datetime | None = None):
        self.solution, self.at, self.stored = solution, at, None

    def _store(self) -> tuple[DataFrame, DataFrame]:
        spark = self.solution.datapoints.sparkSession
        path = fresh_dir(spark, "category-sums")
        sums, labels = group_period_sums(select_series(self.solution.fullkeyinfo, series_condition()), self.solution.datapoints)
        labels.write.parquet(f"{path}/labels")
        labels = spark.read.schema(labels.schema).parquet(f"{path}/labels")
        by_run = sums.join(labels.select("group_id", _run_folder().alias("folder")), "group_id")
        by_run.hint("rebalance", "folder").write.partitionBy("folder").parquet(f"{path}/sums")
        return spark.read.schema(by_run.schema).parquet(f"{path}/sums"), labels

    def __call__(self, solution_ids: DataFrame) -> DataFrame:
        self.stored = self.stored or self._store()
        sums, labels = self.stored
        # At most RUN_FOLDERS small integers.
        folders = [row.folder for row in solution_ids.select(_run_folder().alias("folder")).distinct().collect()]
        labels = labels.join(solution_ids.select("SolutionId").distinct(), "SolutionId", "left_semi")
        periods = self.solution.periods.select("PeriodId", "StartDate", "EndDate")
        return _report_rows(sums.where(F.col("folder").isin(folders)).drop("folder"), labels, periods, self.at)


def detail_report(solution: Solution, properties: Sequence[str] = DETAIL_PROPERTIES) -> DataFrame:
    """Series-by-series system values; values whose period is unknown are dropped, NULLs kept."""
    cond = series_condition(child_class=None, properties=properties)
    series = select_series(solution.fullkeyinfo, cond)
    # Series first: an inner join stays where it is written, a semi-join would move below and meet every value.
    return join_series_values(series, solution.datapoints).join(solution.periods.select("PeriodId"), "PeriodId").select(*DETAIL_COLUMNS)


def monthly_totals(report: DataFrame, band: int = 1, properties: Sequence[str] | None = None) -> DataFrame:
    """Band totals by calendar month of StartDate over every run, sample and property given."""
    rows = report.where(F.col("BandId") == band)
    if properties is not None:
        rows = rows.where(F.col("PropertyName").isin(*properties))
    return (rows.groupBy(month_start(F.col("StartDate")).alias("Month"))
            .agg(F.sum("TotalValue").alias("TotalGeneration")))


def monthly_totals_by_run(report: DataFrame, band: int = 1) -> DataFrame:
    """Monthly band totals per solution, model and property, for side-by-side comparison."""
    return (report.where(F.col("BandId") == band)
            .groupBy("SolutionId", "ModelName", "PropertyName", month_start(F.col("StartDate")).alias("Month"))
            .agg(F.sum("TotalValue").alias("Total")))


def monthly_category_totals(report: DataFrame, band: int = 1) -> DataFrame:
    """Monthly band totals per solution, fuel category and property."""
    return (report.where(F.col("BandId") == band)
            .groupBy("SolutionId", "ChildObjectCategoryName", "PropertyName",
                     month_start(F.col("StartDate")).alias("Month"))
            .agg(F.sum("TotalValue").alias("Total")))


def scenario_delta_vs_base(category_months: DataFrame, base: str = BASE_SOLUTION,
                           prop: str = "Generation") -> DataFrame:
    """Each scenario run's monthly totals by category against the base run.

    One row per scenario solution and (category, month) found in that solution or
    in the base.  The monthly totals are computed once and checkpointed to the
    shared folder (they are read four times below, and are small: solutions x
    categories x months).  The base side is one solution's categories x months,
    a size fixed by the fuel list and the simulated horizon, so it is broadcast;
    the scenario side is never shuffled for the product.
    """
    ensure_checkpoint_dir(category_months.sparkSession)
    totals = category_months.where(F.col("PropertyName") == prop).select(
        "SolutionId", "ChildObjectCategoryName", "Month", "Total").checkpoint()
    base_rows = totals.where(F.col("SolutionId") == base).select(
        "ChildObjectCategoryName", "Month", F.col("Total").alias("base_total"))
    scenarios = totals.where(F.col("SolutionId") != base)
    solutions = scenarios.select("SolutionId").distinct()
    keys = (scenarios.select("SolutionId", "ChildObjectCategoryName", "Month")
            .unionByName(solutions.crossJoin(F.broadcast(base_rows.select("ChildObjectCategoryName", "Month"))))
            .distinct())
    on_key = ["SolutionId", "Month"]
    joined = (keys.alias("k")
              .join(scenarios.alias("s"),
                    [F.col(f"k.{c}") == F.col(f"s.{c}") for c in on_key]
                    + [F.col("k.ChildObjectCategoryName").eqNullSafe(F.col("s.ChildObjectCategoryName"))], "left")
              .join(F.broadcast(base_rows).alias("b"),
                    [F.col("k.Month") == F.col("b.Month"),
                     F.col("k.ChildObjectCategoryName").eqNullSafe(F.col("b.ChildObjectCategoryName"))], "left"))
    return joined.select(
        F.col("k.SolutionId").alias("SolutionId"), F.col("k.ChildObjectCategoryName").alias("ChildObjectCategoryName"),
        F.col("k.Month").alias("Month"), F.col("s.Total").alias("total"), F.col("b.base_total").alias("base_total"),
        (F.col("s.Total") - F.col("b.base_total")).alias("delta"))


def series_preview(fullkeyinfo: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` smallest SeriesId rows of every solution.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so a solution with millions of series sends only ``n`` rows per task.
    """
    w = Window.partitionBy("SolutionId").orderBy("SeriesId")
    return (fullkeyinfo.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .select(*SERIES_COLUMNS))


# Percentiles of a price duration curve.
PRICE_PERCENTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def price_duration_percentiles(solution: Solution, accuracy: int = 10000) -> DataFrame:
    """Approximate hourly price percentiles per solution, every region and sample pooled.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large solution
    is summarised in partial aggregates on every task; its rank error is below
    ``n / accuracy``.
    """
    series = select_series(solution.fullkeyinfo, series_condition(
        phase=None, parent_class=None, child_class=None, properties=("Price",)))
    values = fact_values(solution.datapoints).join(series.select("SeriesId", "SolutionId"), "SeriesId")
    q = F.percentile_approx("Value", list(PRICE_PERCENTILES), accuracy)
    agg = (values.where(F.col("Value").isNotNull()).groupBy("SolutionId")
           .agg(F.count("Value").alias("values"), q.alias("_q")))
    return agg.select("SolutionId", "values",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(("p01", "p05", "p50", "p95", "p99"))])


# Jobs over a dataset folder: each takes the session and the folder of the tables.

def generation_capacity_job(spark: SparkSession, root: str) -> DataFrame:
    return generation_capacity(read_solution(spark, root))


def category_totals_job(spark: SparkSession, root: str) -> DataFrame:
    solution = read_solution(spark, root)
    return category_totals(select_series(solution.fullkeyinfo, series_condition()), solution.datapoints)


def category_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every run's report file and return all of them, read back as one table."""
    from gridlens.plans.exports import publish_category_report
    return publish_category_report(spark, category_report(read_solution(spark, root), at=REPORT_AT),
                                   fresh_dir(spark, "category-reports"), REPORT_AT.date())


def category_report_by_fuel_job(spark: SparkSession, root: str) -> DataFrame:
    return category_report(read_solution(spark, root), at=REPORT_AT, categories=DEFAULT_FUEL_CATEGORIES)


def period_range_report_job(spark: SparkSession, root: str) -> DataFrame:
    return category_report(read_solution(spark, root), at=REPORT_AT, start=dt.datetime(2030, 6, 1),
                           end=dt.datetime(2030, 9, 1))


def detail_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the detail export as a report file stamped with the time of day, and return it as read back."""
    from gridlens.plans.exports import publish_detail_report
    report = detail_report(read_solution(spark, root))
    return spark.read.schema(report.schema).parquet(publish_detail_report(report, fresh_dir(spark, "detail-report")))


def _band_one_report(spark: SparkSession, root: str) -> DataFrame:
    # The monthly jobs read band 1 only; narrowing the series early gives the same rows.
    return category_report(read_solution(spark, root), at=REPORT_AT, band=1)


def monthly_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals over the report files of all runs."""
    return monthly_totals(category_report_job(spark, root))


def monthly_generation_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_totals(_band_one_report(spark, root), properties=("Generation",))


def monthly_totals_by_run_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_totals_by_run(_band_one_report(spark, root))


def monthly_category_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_category_totals(_band_one_report(spark, root))


def scenario_delta_vs_base_job(spark: SparkSession, root: str) -> DataFrame:
    return scenario_delta_vs_base(monthly_category_totals(_band_one_report(spark, root)))


def series_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return series_preview(read_table(spark, root, "fullkeyinfo"))


def price_duration_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return price_duration_percentiles(read_solution(spark, root))


def solution_integrity_check_job(spark: SparkSession, root: str) -> DataFrame:
    from gridlens.operators.quality import solution_integrity_check
    return solution_integrity_check(read_solution(spark, root))


def solution_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    from gridlens.operators.quality import solution_inventory
    return solution_inventory(read_solution(spark, root))


def monthly_capacity_factor(report: DataFrame, band: int = 1) -> DataFrame:
    """Monthly generation over available capacity per solution and fuel category.

    Both properties are hourly MW values, so the ratio of their sums is the share
    of available energy that was generated.  One aggregation with conditional
    sums; NULL when the category has no capacity (or zero) that month.
    """
    gen = F.sum(F.when(F.col("PropertyName") == "Generation", F.col("TotalValue")))
    cap = F.sum(F.when(F.col("PropertyName") == "Available Capacity", F.col("TotalValue")))
    agg = (report.where(F.col("BandId") == band)
           .groupBy("SolutionId", "ChildObjectCategoryName", month_start(F.col("StartDate")).alias("Month"))
           .agg(gen.alias("generation"), cap.alias("available_capacity")))
    ratio = F.when(F.col("available_capacity") != 0, F.col("generation") / F.col("available_capacity"))
    return agg.withColumn("capacity_factor", ratio)


def unserved_energy_summary(solution: Solution, band: int = 1) -> DataFrame:
    """Per solution, region and sample: hours with unserved energy, the total and the peak.

    Interval ST series of regions' Unserved Energy; only values whose period is known count.  Hours are the
    lengths of the different periods with a positive value.  Exact repeats of a value row count once; a
    second, different value for the same series and period adds to the total.  NULL values are ignored.
    """
    series = select_series(solution.fullkeyinfo, series_condition(
        child_class="Region", parent_class=None, properties=("Unserved Energy",), band=band))
    values = join_series_values(series.select("SeriesId", "SolutionId", "ChildObjectName", "SampleName"),
                                solution.datapoints).distinct()
    hours = F.timestamp_diff("SECOND", F.col("StartDate"), F.col("EndDate")) / 3600
    periods = solution.periods.select("PeriodId", hours.alias("_hours"))
    keys = ["SolutionId", F.col("ChildObjectName").alias("Region"), "SampleName"]
    by_period = values.join(periods, "PeriodId").groupBy(*keys, "PeriodId", "_hours").agg(
        F.sum("Value").alias("_total"), F.max("Value").alias("_peak"))
    return by_period.groupBy("SolutionId", "Region", "SampleName").agg(
        F.coalesce(F.sum(F.when(F.col("_peak") > 0, F.col("_hours"))), F.lit(0.0)).alias("hours_unserved"),
        F.sum("_total").alias("unserved_total"), F.max("_peak").alias("peak_unserved"))


def monthly_capacity_factor_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_capacity_factor(_band_one_report(spark, root))


def unserved_energy_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return unserved_energy_summary(read_solution(spark, root))
