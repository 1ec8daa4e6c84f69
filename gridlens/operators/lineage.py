"""From a run's request to its result: the input versions it was given, and how far its delivery came."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.status import SUCCESS_STATUS
from gridlens.operators.catalog import distinct_versions, latest_versions
from gridlens.operators.payloads import referenced_paths, task_file_refs
from gridlens.operators.runs import successful_solutions
from gridlens.sources.tables import Solution

# Width of the time slices in which a path's versions are ordered (a date_trunc unit).
SLICE = "day"


def versions_in_force(moments: DataFrame, versions: DataFrame, slice_unit: str = SLICE) -> DataFrame:
    """For each ``path`` and time ``at``, the largest ``version`` committed at or before then; pairs without one are left out.

    An as-of join without pairing times and versions: both are ordered together, within slices of time, so a path with
    very many versions is spread over many tasks.  Each slice then takes over the largest version of the ones before it.
    """
    marks = (versions.select("path", F.col("committed_at").alias("at"), "version", F.lit(False).alias("asked"))
             .unionByName(moments.select("path", "at").distinct().withColumns({"version": F.lit(None).cast("int"), "asked": F.lit(True)}))
             .withColumn("_slice", F.date_trunc(slice_unit, "at")))
    so_far = Window.partitionBy("path", "_slice").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("path").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marks.groupBy("path", "_slice").agg(F.max("version").alias("_last"))
               .select("path", "_slice", F.max("_last").over(earlier).alias("_carried")))
    return (marks.withColumn("_within", F.max("version").over(so_far)).where("asked").join(carried, ["path", "_slice"])
            .select("path", "at", F.greatest("_within", "_carried").alias("version")).where("version is not null"))


def given_versions(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """The file versions that each simulation's tasks were given when it was submitted.

    One row per ``simulation_id``, ``ref_path`` (the reference as written), ``requested_version``, ``path`` and
    ``version``: the requested version if it exists, else, where none is requested, the one in force at submission.
    References that lead to no version are left out.  Whether a path was deleted since doesn't matter.
    """
    submitted = requests.dropDuplicates(["simulation_id"]).select("simulation_id", F.col("submitted_at").alias("at"))
    refs = task_file_refs(requests).drop("execution_order").distinct()
    found = referenced_paths(refs, versions.select("path").distinct())
    exact = found.where("requested_version is not null").join(
        distinct_versions(versions).select("path", F.col("version").alias("requested_version")), ["path", "requested_version"], "left_semi")
    floating = found.where("requested_version is null").join(submitted, "simulation_id")
    resolved = floating.join(versions_in_force(floating, versions), ["path", "at"])
    columns = ["simulation_id", "ref_path", "requested_version", "path"]
    return exact.select(*columns, F.col("requested_version").alias("version")).unionByName(resolved.select(*columns, "version"))


def solution_input_lineage(requests: DataFrame, current: DataFrame, versions: DataFrame) -> DataFrame:
    """The input file versions of each successful run, and whether their content has changed since.

    ``current`` is the current status of every simulation.
    """
    succeeded = successful_solutions(current).select("simulation_id", "solution_id")
    asked = requests.join(succeeded, "simulation_id", "left_semi")
    used = given_versions(asked, versions).select("simulation_id", "path", F.col("version").alias("used_version")).distinct()
    content = distinct_versions(versions).select("path", F.col("version").alias("used_version"), F.col("checksum").alias("_used"))
    latest = latest_versions(versions).select("path", F.col("version").alias("latest_version"), F.col("checksum").alias("_latest"))
    return (used.join(succeeded, "simulation_id").join(content, ["path", "used_version"]).join(latest, "path")
            .select("simulation_id", "solution_id", "path", "used_version", "latest_version", (F.col("_used") != F.col("_latest")).alias("outdated")))


def run_delivery_audit(requests: DataFrame, current: DataFrame, solution: Solution) -> DataFrame:
    """Every submitted simulation with the number of its solution's loaded value rows and the ``stage`` it reached.

    never_polled, unfinished, unsuccessful, no_solution (none named), not_loaded (no series), no_values, or delivered.
    Values are counted per series first, so a large solution is no hot spot.
    """
    submitted = requests.dropDuplicates(["simulation_id"]).select("simulation_id", "execution_id", "model_name")
    polled = current.select("simulation_id", "status", "finished",
                            F.when(F.col("status") == SUCCESS_STATUS, F.get("solution_ids", F.lit(0))).alias("solution_id"))
    per_series = solution.datapoints.groupBy("SeriesId").agg(F.count("*").alias("_rows"))
    loaded = (solution.fullkeyinfo.select("SeriesId", F.col("SolutionId").alias("solution_id")).join(per_series, "SeriesId", "left")
              .groupBy("solution_id").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_loaded")))
    stage = (F.when(F.col("status").isNull(), "never_polled").when(~F.col("finished"), "unfinished")
             .when(F.col("status") != SUCCESS_STATUS, "unsuccessful").when(F.col("solution_id").isNull(), "no_solution")
             .when(F.col("_loaded").isNull(), "not_loaded").when(F.col("_loaded") == 0, "no_values").otherwise("delivered"))
    return (submitted.join(polled, "simulation_id", "left").join(loaded, "solution_id", "left")
            .select("simulation_id", "execution_id", "model_name", "status", "solution_id",
                    F.coalesce("_loaded", F.lit(0)).alias("data_rows"), stage.alias("stage")))
