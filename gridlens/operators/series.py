"""Series selection, value labelling and category totals over a solution star.

A solution is a star: ``fullkeyinfo`` describes each output series, the large
``datapoints`` fact holds one value per series and period, and ``periods`` maps
period ids to start and end times.  Every predicate here is on the series
dimension, so it reaches the dimension's Parquet scan; the fact scan reads only
the three columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir
from gridlens.sources.tables import Solution

# Periods are looked up by a broadcast of their ids up to this many, by a shuffled join beyond.
MOST_BROADCAST_IDS = 1_000_000
# The fifteen series labels a category report keeps, in report order.
REPORT_LABELS = [
    "PhaseName", "BandId", "PeriodTypeName", "ParentObjectCategoryName", "ParentObjectName",
    "ChildObjectCategoryName", "ParentClassName", "CollectionName", "ChildClassName", "PropertyName",
    "UnitValue", "TimesliceName", "ModelName", "SampleId", "SampleName",
]
# A category group: the solution and the fifteen labels.
GROUP_KEYS = ["SolutionId", *REPORT_LABELS]
# The series dimension's own column order.
SERIES_COLUMNS = [
    "SeriesId", "SolutionId", "PhaseName", "BandId", "PeriodTypeName", "ParentObjectCategoryName",
    "ParentObjectName", "ParentClassName", "ChildObjectName", "ChildObjectCategoryName", "CollectionName",
    "ChildClassName", "PropertyName", "UnitValue", "TimesliceName", "ModelName", "SampleId", "SampleName",
]

# Properties of the generation and capacity report.
GENERATION_PROPERTIES = ("Generation", "Available Capacity")
# Properties of the series-by-series system report.
DETAIL_PROPERTIES = ("Load", "Generation", "Dump Energy", "Price", "Generation Capacity")
# Fuel categories of the generation report's optional category filter.
DEFAULT_FUEL_CATEGORIES = ("Solar PV", "Wind Onshore", "Wind Offshore", "Run of River", "Reservoir Hydro",
                           "Biomass")


def series_condition(period_type: str | None = "Interval", phase: str | None = "ST",
                     parent_class: str | None = "System", child_class: str | None = "Generator",
                     properties: Sequence[str] | None = GENERATION_PROPERTIES,
                     categories: Sequence[str] | None = None, band: int | None = None) -> Column:
    """AND of exact, case-sensitive equalities on the series labels; ``None`` skips one."""
    cond = F.lit(True)
    for column, value in (("PeriodTypeName", period_type), ("PhaseName", phase),
                          ("ParentClassName", parent_class), ("ChildClassName", child_class),
                          ("BandId", band)):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    if properties is not None:
        cond = cond & F.col("PropertyName").isin(*properties)
    if categories is not None:
        cond = cond & F.col("ChildObjectCategoryName").isin(*categories)
    return cond


def select_series(fullkeyinfo: DataFrame, condition: Column) -> DataFrame:
    return fullkeyinfo.where(condition)


def fact_values(datapoints: DataFrame) -> DataFrame:
    """The three fact columns the reports read (the scan prunes the rest)."""
    return datapoints.select("SeriesId", "PeriodId", "Value")


def join_series_values(series: DataFrame, datapoints: DataFrame) -> DataFrame:
    """Label every value with its series: all series columns, then PeriodId and Value.

    An inner equi-join on SeriesId: values without a series drop out and a repeated
    value row stays repeated.
    """
    return series.join(fact_values(datapoints), "SeriesId", "inner").select(
        *[F.col(c) for c in series.columns], "PeriodId", "Value")


def series_groups(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label each series with its category group, and give each group a compact id.

    Returns ``(series_labels, groups)``: SeriesId with its labels packed in one
    struct, and one row per group with its id (the smallest SeriesId in it) and
    labels.  The ids come from an aggregate with partial aggregation, so a group
    holding most series is no hot spot.  A struct is never NULL, so NULL labels
    match each other, as they group together in GROUP BY.
    """
    series_labels = series.select("SeriesId", F.struct(*GROUP_KEYS).alias("_labels"))
    groups = series_labels.groupBy("_labels").agg(F.min("SeriesId").alias("group_id"))
    return series_labels, groups


def group_period_sums(series: DataFrame, datapoints: DataFrame, periods: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Sum Value by category group and PeriodId; returns ``(sums, labels)``.

    Each series finds its group within the series table, so a value row only meets
    a pair of longs, and the sum shuffles two longs and a partial sum per group
    and period instead of sixteen label strings.  ``sum`` skips NULL values and gives NULL for a group whose values
    are all NULL.  Labels are joined back once per group and period.  ``periods`` (one row per PeriodId) limits the sums
    to some periods; it meets the values after the series did, which leave far fewer.
    """
    series_labels, groups = series_groups(series)
    group_of = series_labels.join(groups, "_labels", "inner").select("SeriesId", "group_id")
    values = fact_values(datapoints).join(group_of, "SeriesId", "inner")
    if periods is not None:
        values = values.join(periods.select("PeriodId"), "PeriodId", "inner")
    sums = values.groupBy("group_id", "PeriodId").agg(F.sum("Value").alias("TotalValue"))
    return sums, groups.select("group_id", "_labels.*")


def category_totals(series: DataFrame, datapoints: DataFrame) -> DataFrame:
    """Totals of a category's objects per solution, labels and PeriodId, before any period lookup."""
    sums, labels = group_period_sums(series, datapoints)
    return sums.join(labels, "group_id", "inner").select(*GROUP_KEYS, "PeriodId", "TotalValue")


def period_copies(solution: Solution) -> DataFrame:
    """``PeriodId`` and ``_times`` of the value rows' periods that the period table doesn't hold exactly once: unknown ones 0 times.

    There are few, so looking them up spares a shuffle of all value rows by period.
    """
    held = solution.periods.groupBy("PeriodId").agg(F.count("*").alias("_times"))
    used = solution.datapoints.select("PeriodId").distinct()
    odd = used.join(held, "PeriodId", "left").select("PeriodId", F.coalesce("_times", F.lit(0)).alias("_times")).where("_times <> 1")
    ensure_checkpoint_dir(odd.sparkSession)
    odd = odd.checkpoint()
    return F.broadcast(odd) if odd.count() <= MOST_BROADCAST_IDS else odd
