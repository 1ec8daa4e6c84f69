"""Run-status tables: status changes, current status, execution progress.

The status log holds one row per poll of a simulation.  Rows may be repeated,
arrive late, or continue after the run finished.  Every operator here orders a
simulation's rows by ``(observed_at, seq)`` and stops at its first terminal
status.

Scale: a single simulation may own a large share of all polls.  Change
detection therefore never sorts all polls of a simulation in one task: rows are
cut into (simulation, time bucket) slices, each slice is ordered on its own, and
only its changes are ordered per simulation.  Per-simulation
results use aggregates with partial aggregation (``min_by``/``max_by``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.dates import ntz_literal
from gridlens.functions.status import SUCCESS_STATUS, is_terminal

CHANGE_COLUMNS = ["simulation_id", "execution_id", "observed_at", "seq", "status"]
CURRENT_COLUMNS = ["simulation_id", "execution_id", "status", "observed_at", "seq", "solution_ids", "finished"]
PROGRESS_COLUMNS = ["execution_id", "simulations", "pending", "succeeded", "finished"]
# Width of the time slices used to order a simulation's polls in parallel (a date_trunc unit).
DEFAULT_BUCKET = "hour"


def distinct_polls(log: DataFrame) -> DataFrame:
    """One row per poll: rows with equal (simulation_id, seq) are copies."""
    return log.dropDuplicates(["simulation_id", "seq"])


def _order_key():
    return F.struct(F.col("observed_at"), F.col("seq"))


def run_status_changes(log: DataFrame, bucket: str = DEFAULT_BUCKET, keep: list[str] | None = None) -> DataFrame:
    """First status and every change per simulation, up to and including its first terminal status.

    Copies are dropped first, by an aggregate that collapses them map-side, so a
    poll delivered a million times is no hot spot.  The distinct polls are then
    shuffled by (simulation, time slice of ``bucket`` width); inside a slice only
    changes stay.  One window per simulation over these few rows drops repeats at
    the slices' edges and everything after the first terminal status.
    """
    sliced = distinct_polls(log).withColumn("_slice", F.date_trunc(bucket, F.col("observed_at")))
    inside = Window.partitionBy("simulation_id", "_slice").orderBy("observed_at", "seq")
    changes = (sliced.withColumn("_prev", F.lag("status").over(inside))
               .where(F.col("_prev").isNull() | (F.col("status") != F.col("_prev"))))
    whole = Window.partitionBy("simulation_id").orderBy("observed_at", "seq")
    ended = F.max(is_terminal(F.col("status"))).over(whole.rowsBetween(Window.unboundedPreceding, -1))
    return (changes.withColumns({"_prev": F.lag("status").over(whole), "_ended": ended})
            .where(F.col("_prev").isNull() | (F.col("status") != F.col("_prev")))
            .where(~F.coalesce("_ended", F.lit(False))).select(*CHANGE_COLUMNS, *(keep or [])))


def run_current_status(log: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """The last status-change row of each simulation, with that poll's solution_ids as stored."""
    changes = run_status_changes(log, bucket, keep=["solution_ids"])
    last = (changes.groupBy("simulation_id")
            .agg(F.max_by(F.struct("execution_id", "status", "observed_at", "seq", "solution_ids"),
                          _order_key()).alias("r")))
    return last.select("simulation_id", "r.execution_id", "r.status", "r.observed_at", "r.seq", "r.solution_ids",
                       is_terminal(F.col("r.status")).alias("finished"))


def execution_progress(current: DataFrame) -> DataFrame:
    """Per execution: simulations, those still pending, those succeeded, and whether all finished."""
    return (current.groupBy("execution_id")
            .agg(F.count(F.lit(1)).alias("simulations"),
                 F.count_if(~F.col("finished")).alias("pending"),
                 F.count_if(F.col("status") == SUCCESS_STATUS).alias("succeeded"))
            .withColumn("finished", F.col("pending") == 0)
            .select(*PROGRESS_COLUMNS))


def successful_solutions(current: DataFrame, root: str = "/data/solutions") -> DataFrame:
    """Successful simulations, the first solution id they produced, and the folder to fetch it into."""
    return (current.where(F.col("status") == SUCCESS_STATUS)
            .select("simulation_id", "execution_id",
                    F.get(F.col("solution_ids"), 0).alias("solution_id"),
                    F.concat(F.lit(root.rstrip("/") + "/"), F.col("simulation_id")).alias("download_dir")))


def finished_execution_solutions(current: DataFrame, root: str = "/data/solutions") -> DataFrame:
    """The successful solutions of executions whose simulations have all finished.

    Progress is an aggregate per execution (partial aggregation, so one very
    large execution is no hot spot); its finished executions then filter the
    successful simulations with a semi-join.
    """
    done = execution_progress(current).where(F.col("finished")).select("execution_id")
    return (successful_solutions(current, root).join(done, "execution_id", "left_semi")
            .select("execution_id", "simulation_id", "solution_id", "download_dir"))


def new_runs(log: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Simulations present in the log as received before ``after`` but absent before ``before``."""
    late = log.where(F.col("received_at") < ntz_literal(after))
    early = log.where(F.col("received_at") < ntz_literal(before)).select("simulation_id")
    firsts = (late.groupBy("simulation_id")
              .agg(F.min_by("execution_id", _order_key()).alias("execution_id"),
                   F.min("observed_at").alias("first_observed_at")))
    return firsts.join(early, "simulation_id", "left_anti")


def run_status_durations(changes: DataFrame) -> DataFrame:
    """Seconds from a simulation's first observation to its first terminal status; finished runs only."""
    terminal_key = F.when(is_terminal(F.col("status")), _order_key())
    per_sim = (changes.groupBy("simulation_id")
               .agg(F.min_by("execution_id", _order_key()).alias("execution_id"),
                    F.min("observed_at").alias("first_seen"),
                    F.min_by(F.struct("observed_at", "status"), terminal_key).alias("t")))
    done = per_sim.where(F.col("t").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("first_seen"), F.col("t.observed_at"))
    return done.select("simulation_id", "execution_id", "first_seen", F.col("t.observed_at").alias("finished_at"),
                       F.col("t.status").alias("final_status"), (micros / 1e6).alias("seconds"))
