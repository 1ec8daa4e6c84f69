"""Collecting the reports of finished runs into one combined table, exactly once.

After runs finish, the category report of every newly successful run is
appended to a combined report table, tagged with its simulation id.  Each
collection round writes its rows to ``reports/round=<k>`` and then records the
simulations in ``collected/round=<k>``; readers follow each simulation's latest
ledger entry.  A round stopped half way is simply redone under the same
number, so reruns and restarts never add a row twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.status import SUCCESS_STATUS
from gridlens.operators.runs import run_current_status
from gridlens.plans.reports import REPORT_AT, REPORT_COLUMNS, category_report
from gridlens.session import fresh_dir
from gridlens.sources.tables import Solution, read_solution, read_table

LEDGER_SCHEMA = "simulation_id string, SolutionId string, round int"
COLLECTED_COLUMNS = ["simulation_id", *REPORT_COLUMNS]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_solutions(log: DataFrame) -> DataFrame:
    """Each simulation with the first solution id of its current status, or null unless that is a success."""
    solution = F.when(F.col("status") == SUCCESS_STATUS, F.get(F.col("solution_ids"), 0))
    return run_current_status(log).select("simulation_id", solution.alias("SolutionId"))


def _latest(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("simulation_id").agg(F.max_by("SolutionId", "round").alias("_known"), F.max("round").alias("round"))


def collect_new_run_reports(spark: SparkSession, log: DataFrame, solution: Solution, table_root: str,
                            at: dt.datetime | None = REPORT_AT) -> int:
    """Append the reports of runs not collected yet; returns the round number used.

    A run whose current status is no longer a success, because an earlier failure was polled late, gets a ledger
    entry without a solution, which withdraws its report.
    """
    ledger_path = f"{table_root.rstrip('/')}/collected"
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path) if _exists(spark, ledger_path) else None
    changed, round_id = run_solutions(log), 0
    if ledger is None:
        changed = changed.where(F.col("SolutionId").isNotNull())
    else:
        round_id = (ledger.agg(F.max("round")).first()[0] or 0) + 1
        changed = (changed.join(_latest(ledger).drop("round"), "simulation_id", "left")
                   .where(~F.col("SolutionId").eqNullSafe(F.col("_known"))).drop("_known"))
    changed = changed.cache()
    try:
        collected = changed.where(F.col("SolutionId").isNotNull())
        report = category_report(solution, at=at, solution_ids=collected.select("SolutionId"))
        rows = collected.join(report, "SolutionId", "inner").select(*COLLECTED_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/reports/round={round_id}")
        changed.write.mode("overwrite").parquet(f"{ledger_path}/round={round_id}")
    finally:
        changed.unpersist()
    return round_id


def read_collected_reports(spark: SparkSession, table_root: str) -> DataFrame:
    """The combined report table: for each run the rows of the committed round that last collected it."""
    root = table_root.rstrip("/")
    counting = _latest(spark.read.schema(LEDGER_SCHEMA).parquet(f"{root}/collected")).where("_known is not null")
    return (spark.read.parquet(f"{root}/reports").join(counting, ["simulation_id", "round"], "left_semi")
            .select(*COLLECTED_COLUMNS))


def collect_new_run_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Collect into a fresh combined table, then run again: the second round adds nothing."""
    table_root = fresh_dir(spark, "combined-reports")
    log = read_table(spark, root, "run_status")
    solution = read_solution(spark, root)
    collect_new_run_reports(spark, log, solution, table_root)
    collect_new_run_reports(spark, log, solution, table_root)
    return read_collected_reports(spark, table_root)
