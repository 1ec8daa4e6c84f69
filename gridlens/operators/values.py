"""Clean solution values and what planners read from them: gaps, capture prices, tight hours, typical days.

Value files overlap: rows are repeated, and a later file restates values of an earlier one.  ``merged_values`` settles
each series' value per period once; the other operators build on it.  All of them select series first, so the filter
reaches the series scan and other series' values are dropped by the first join.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.series import period_copies, select_series, series_condition
from gridlens.sources.tables import Solution

# The search for typical days runs on executors, which need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIGHTEST_PERIODS = 10
TYPICAL_DAYS = 4
# A swap of typical days counts as better only beyond this share of the summed distance, so rounding can't go on for ever.
LEAST_GAIN = 1e-6
# Value rows whose periods are merged in one task; larger value tables are dealt out to more tasks.
MERGED_TOGETHER = 2_000_000
# Candidate days compared with all days at a time.
BLOCK_DAYS = 512


def merged_values(solution: Solution, series: DataFrame | None = None) -> DataFrame:
    """One row per series and period that both exist, whatever the number of value rows.

    ``Value`` is that of the newest file (largest ``dataFileId``) with a non-NULL one, the largest if it has several
    (NaN counts as larger than any number).  ``source_rows`` counts the merged rows; ``restated`` tells whether they
    disagree.  ``series`` (rows of the series table) limits the work to some series.
    """
    series = solution.fullkeyinfo if series is None else series
    times = F.when(F.col("PeriodId").isNotNull(), F.coalesce("_times", F.lit(1))).otherwise(0)
    known = (solution.datapoints.select("SeriesId", "PeriodId", "Value", "dataFileId")
             .join(series.select("SeriesId", "SolutionId"), "SeriesId")
             .join(period_copies(solution), "PeriodId", "left").withColumn("_times", times).where("_times > 0"))
    # Value rows are narrower than partial sums, and few of them merge, so they are shuffled as they are;
    # by period alone, which also serves later sums per period.
    tasks = solution.datapoints.count() // MERGED_TOGETHER
    usual = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = known.repartition(tasks, "PeriodId") if tasks > usual else known.repartition("PeriodId")
    newest = F.max(F.when(F.col("Value").isNotNull(), F.struct("dataFileId", "Value")))
    return (known.groupBy("SolutionId", "SeriesId", "PeriodId")
            .agg(newest.alias("_newest"), F.sum("_times").alias("source_rows"),
                 F.coalesce(F.min("Value") != F.max("Value"), F.lit(False)).alias("restated"))
            .select("SolutionId", "SeriesId", "PeriodId", F.col("_newest.Value").alias("Value"), "source_rows", "restated"))


def rejected_values(solution: Solution) -> DataFrame:
    """The value rows that ``merged_values`` leaves out, unchanged, with the ``reason``: unknown_series or unknown_period."""
    no_series = solution.datapoints.join(solution.fullkeyinfo.select("SeriesId"), "SeriesId", "left_anti")
    unknown = period_copies(solution).where("_times = 0").select(F.col("PeriodId").alias("_unknown"))
    no_period = (solution.datapoints.join(solution.fullkeyinfo.select("SeriesId"), "SeriesId", "left_semi")
                 .join(unknown, F.col("PeriodId").eqNullSafe(F.col("_unknown")), "left_semi"))
    return (no_series.withColumn("reason", F.lit("unknown_series"))
            .unionByName(no_period.withColumn("reason", F.lit("unknown_period"))))


def _labelled_values(solution: Solution, labels: list[str], classes_properties: list[tuple[str, str]]) -> DataFrame:
    """Non-NULL merged values of hourly system series (first band, short-term phase) with some of their series' labels."""
    wanted = F.lit(False)
    for child_class, prop in classes_properties:
        wanted = wanted | ((F.col("ChildClassName") == child_class) & (F.col("PropertyName") == prop))
    series = select_series(solution.fullkeyinfo, series_condition(child_class=None, properties=None, band=1) & wanted)
    values = merged_values(solution, series).where("Value is not null").select("SeriesId", "PeriodId", "Value")
    return values.join(series.select("SeriesId", "SolutionId", *labels), "SeriesId")


def fuel_capture_prices(solution: Solution) -> DataFrame:
    """Generation, revenue and revenue per unit of each solution's fuel categories.

    The price of a period is the mean over the regions.  Prices and generation are added up per period before they
    meet, so the join carries one row per category and period.  Generation without a price is left out.
    """
    keys = ["SolutionId", "SampleId", "PeriodId"]
    prices = _labelled_values(solution, ["SampleId"], [("Region", "Price")]).groupBy(*keys).agg(F.avg("Value").alias("price"))
    generation = (_labelled_values(solution, ["SampleId", "ChildObjectCategoryName"], [("Generator", "Generation")])
                  .groupBy(*keys, "ChildObjectCategoryName").agg(F.sum("Value").alias("_generation")))
    return (generation.join(prices, keys).groupBy("SolutionId", "ChildObjectCategoryName")
            .agg(F.sum("_generation").alias("generation"), F.sum(F.col("_generation") * F.col("price")).alias("revenue"))
            .withColumn("capture_price", F.when(F.col("generation") != 0, F.col("revenue") / F.col("generation"))))


def tightest_periods(solution: Solution, count: int = TIGHTEST_PERIODS) -> DataFrame:
    """Per solution and sample, the periods with the least available capacity above load, tightest first.

    Periods without load or without capacity are left out; ties go to the smaller PeriodId.
    """
    is_load = F.col("ChildClassName") == "Region"
    margins = (_labelled_values(solution, ["SampleId", "ChildClassName"], [("Region", "Load"), ("Generator", "Available Capacity")])
               .groupBy("SolutionId", "SampleId", "PeriodId")
               .agg(F.sum(F.when(is_load, F.col("Value"))).alias("load"), F.sum(F.when(~is_load, F.col("Value"))).alias("capacity"))
               .withColumn("margin", F.col("capacity") - F.col("load")).where("margin is not null"))
    order = Window.partitionBy("SolutionId", "SampleId").orderBy("margin", "PeriodId")
    first = margins.withColumn("position", F.row_number().over(order)).where(F.col("position") <= count)
    return first.join(solution.periods.select("PeriodId", "StartDate"), "PeriodId").select(
        "SolutionId", "SampleId", "position", "PeriodId", "StartDate", "load", "capacity", "margin")


def daily_load_profiles(solution: Solution) -> DataFrame:
    """``SolutionId``, ``day`` and ``loads``, the summed regional load of its 24 hours; days that lack an hour are left out."""
    hours = (_labelled_values(solution, [], [("Region", "Load")]).where(~F.isnan("Value"))
             .join(solution.periods.select("PeriodId", "StartDate"), "PeriodId")
             .groupBy("SolutionId", F.to_date("StartDate").alias("day"), F.hour("StartDate").alias("hour"))
             .agg(F.sum("Value").alias("load")))
    days = hours.groupBy("SolutionId", "day").agg(F.sort_array(F.collect_list(F.struct("hour", "load"))).alias("_hours"))
    return days.where(F.size("_hours") == 24).select("SolutionId", "day", F.col("_hours.load").alias("loads"))


def _distances(loads: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(((loads[:, None, :] - others[None, :, :]) ** 2).sum(axis=2))


def _choose_days(loads: np.ndarray, count: int) -> list[int]:
    """Places of the days with a summed distance that no swap of one of them lowers: greedy choice, then best swaps."""
    to_chosen = np.zeros((len(loads), 0))
    chosen: list[int] = []
    total = np.inf
    while True:
        # The nearest chosen day if one is given up, for each of them; nothing is given up while days are still missing.
        growing = len(chosen) < count
        rests = ([to_chosen.min(axis=1, initial=np.inf)] if growing else
                 [np.delete(to_chosen, k, axis=1).min(axis=1, initial=np.inf) for k in range(count)])
        best = (np.inf, 0, 0)
        for start in range(0, len(loads), BLOCK_DAYS):
            block = _distances(loads[start:start + BLOCK_DAYS], loads)
            for k, rest in enumerate(rests):
                sums = np.minimum(block, rest).sum(axis=1)
                best = min(best, (float(sums.min()), k, start + int(sums.argmin())))
        if not growing and not best[0] < total * (1 - LEAST_GAIN):
            return sorted(chosen)
        total, given_up, day = best
        if growing and day in chosen:  # all days equal a chosen one
            day = next(d for d in range(len(loads)) if d not in chosen)
        chosen = [*chosen, day] if growing else [*chosen[:given_up], *chosen[given_up + 1:], day]
        to_chosen = _distances(loads, loads[chosen])


def typical_days(profiles: DataFrame, count: int = TYPICAL_DAYS) -> DataFrame:
    """The ``count`` days per solution that best stand for all its days, and the one that represents each day.

    Chosen by k-medoids: the summed distance of all days to their nearest chosen one (root of the summed squared
    differences of the hours) can't be lowered by swapping a chosen day.  A solution's days fit one task: a year of
    them is under 100 KB.
    """
    def assign(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        loads = np.array(days["loads"].tolist(), dtype=float)
        chosen = list(range(len(days))) if len(days) <= count else _choose_days(loads, count)
        distances = _distances(loads, loads[chosen])
        nearest = distances.argmin(axis=1)
        nearest[chosen] = range(len(chosen))
        return pd.DataFrame({"SolutionId": days["SolutionId"], "day": days["day"],
                             "representative": days["day"].to_numpy()[np.array(chosen)[nearest]],
                             "distance": distances[range(len(days)), nearest]})

    return profiles.groupBy("SolutionId").applyInPandas(
        assign, "SolutionId string, day date, representative date, distance double")


def series_coverage_gaps(solution: Solution) -> DataFrame:
    """The stretches of each solution's horizon in which an Interval series has no value.

    The horizon runs over the clock hours from the first to the last one that any of the solution's series reaches, and
    an hour is covered by a non-NULL value of a period that starts in it.  Gaps are read off neighbouring covered hours,
    so no hour is ever listed; a series without values has one gap, the whole horizon.
    """
    series = solution.fullkeyinfo.where(F.col("PeriodTypeName") == "Interval").select("SeriesId", "SolutionId")
    hours = solution.periods.select("PeriodId", F.date_trunc("hour", "StartDate").cast("timestamp_ntz").alias("hour"))
    reached = (solution.datapoints.select("SeriesId", "PeriodId", "Value").join(series, "SeriesId").join(hours, "PeriodId"))
    horizon = reached.groupBy("SolutionId").agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))
    one_hour = F.expr("interval 1 hour")
    covered = reached.where("Value is not null").select("SeriesId", "hour").distinct()
    # One more row per series, an hour after the horizon, closes its last gap.
    limits = series.join(horizon, "SolutionId")
    rows = covered.withColumn("closes", F.lit(False)).unionByName(
        limits.select("SeriesId", (F.col("last_hour") + one_hour).alias("hour"), F.lit(True).alias("closes")))
    before = F.lag(F.col("hour") + one_hour).over(Window.partitionBy("SeriesId").orderBy("hour"))
    stretches = rows.withColumn("after_previous", before).where(
        F.col("after_previous").isNull() | (F.col("after_previous") < F.col("hour")))
    gaps = stretches.join(limits, "SeriesId").select(
        "SolutionId", "SeriesId", F.coalesce("after_previous", "first_hour").alias("gap_start"), F.col("hour").alias("gap_end"))
    return gaps.where("gap_start < gap_end").withColumn(
        "missing_hours", F.timestamp_diff("HOUR", F.col("gap_start"), F.col("gap_end")).cast("bigint"))
