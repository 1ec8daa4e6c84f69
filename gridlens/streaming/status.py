"""Streaming run-status tables, kept exactly once across restarts.

Status polls arrive as a stream (files, or any source with the same schema) in
receive order, with late and repeated rows in any micro-batch split.  Each
micro-batch is handled by ``foreachBatch``:

1. the batch's distinct polls are appended to a poll log, split into ``bucket``s
   (a hash of simulation_id);
2. for the simulations the batch touched, the batch operators of
   ``gridlens.operators.runs`` are re-run over their whole logged history, so
   the streamed tables always equal the batch results, whatever the split and
   however late a row arrives;
3. the recomputed rows are written as that batch's version of each keyed
   table; readers take, per key, the rows of the latest batch;
4. segments of earlier batches are merged now and then (``gridlens.streaming.segments``),
   so what a batch or a reader opens doesn't grow with the number of batches.

Every write is replaced if the batch runs again, and Spark records a batch as done in its checkpoint only
after the handler returns.  A stop at any point therefore neither loses nor
repeats output.  Work per batch is bounded by the touched simulations: the log
read is pruned to their buckets and semi-joined to their ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.status import SUCCESS_STATUS
from gridlens.operators import runs
from gridlens.streaming.segments import FANOUT, SegmentedTable

STATUS_SCHEMA = T.StructType([
    T.StructField("simulation_id", T.StringType()), T.StructField("execution_id", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()), T.StructField("seq", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("solution_ids", T.ArrayType(T.StringType())),
    T.StructField("received_at", T.TimestampNTZType()),
])
# Number of hash buckets the poll log is split into by simulation_id.
LOG_BUCKETS = 64
POLLS = ("simulation_id string, execution_id string, observed_at timestamp_ntz, seq bigint, status string,"
         " solution_ids array<string>, received_at timestamp_ntz")
OUTPUTS = ("changes", "current", "progress", "announced", "reports")


def read_status_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The status log as a stream of Parquet files, with an explicit schema."""
    return (spark.readStream.schema(STATUS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def _bucket(col):
    return F.pmod(F.xxhash64(col), F.lit(LOG_BUCKETS)).cast("int")


# How each table is kept: its key if later batches replace rows, the folders it is split into, and its columns.
TABLES = {
    "log": {"partition_by": ["bucket"], "schema": POLLS + ", batch_id int, bucket int"},
    "changes": {"keys": ["simulation_id"],
                "schema": "simulation_id string, execution_id string, observed_at timestamp_ntz, seq bigint, status string, batch_id int"},
    "current": {"keys": ["simulation_id"], "partition_by": ["ebucket"],
                "schema": "simulation_id string, execution_id string, status string, observed_at timestamp_ntz, seq bigint,"
                          " solution_ids array<string>, finished boolean, batch_id int, ebucket int"},
    "progress": {"keys": ["execution_id"], "schema": "execution_id string, simulations bigint, pending bigint, succeeded bigint,"
                                                     " finished boolean, batch_id int"},
    "announced": {"partition_by": ["bucket"],
                  "schema": "simulation_id string, execution_id string, first_received_at timestamp_ntz, batch_id int, bucket int"},
    "collected": {"keys": ["simulation_id"], "partition_by": ["bucket"],
                  "schema": "simulation_id string, SolutionId string, batch_id int, bucket int"},
    "reports": {},
}


class StatusStreamTables:
    """``foreachBatch`` handler maintaining the chosen status tables below ``root``.

    Tables: ``changes`` (status changes, replaced per simulation), ``current``
    (one row per simulation), ``progress`` (one row per execution), ``announced``
    (each simulation once, when first seen) and ``reports`` (category report rows
    of each successful run).  Both parts of ``reports`` only grow: the rows, and a ``collected`` ledger whose
    latest entry for a simulation says which solution counts, or none after a late poll showed that it failed.
    ``reports`` needs ``report_for`` (a table of ``SolutionId`` -> report rows).
    """

    def __init__(self, root: str, outputs: Sequence[str] = OUTPUTS, report_for=None):
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}")
        if "reports" in outputs and report_for is None:
            raise ValueError("the reports table needs report_for")
        self.root = root.rstrip("/")
        self.outputs = tuple(outputs)
        self.report_for = report_for
        self.tables = {name: SegmentedTable(f"{self.root}/{name}", **layout) for name, layout in TABLES.items()}

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        self.tables[table].write(df, batch_id)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The current rows of a table, with the ``batch_id`` that wrote them."""
        rows = self.tables[table].read(spark)
        if rows is None:
            raise FileNotFoundError(f"no batch has written {self.root}/{table} yet")
        return rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        polls = runs.distinct_polls(batch.select(*STATUS_SCHEMA.fieldNames())).withColumn(
            "bucket", _bucket(F.col("simulation_id")))
        self._write(polls, "log", batch_id)
        logged = self.tables["log"].read(spark, batch_id + 1).where(F.col("batch_id") == batch_id)
        touched = logged.select("simulation_id", "bucket").distinct().cache()
        try:
            self._update(spark, touched, batch_id)
        finally:
            touched.unpersist()
        written = {"log", *self.outputs} | ({"current"} if {"progress", "reports"} & set(self.outputs) else set()) | (
            {"collected"} if "reports" in self.outputs else set())
        for table in sorted(written):
            self.tables[table].merge(spark, batch_id)

    def _buckets(self, touched: DataFrame) -> list[int]:
        # At most LOG_BUCKETS small integers.
        return [r.bucket for r in touched.select("bucket").distinct().collect()]

    def _earlier(self, spark: SparkSession, table: str, batch_id: int, touched: DataFrame) -> DataFrame | None:
        """Rows of ``table`` written by earlier batches, in the touched simulations' buckets only."""
        earlier = self.tables[table].read(spark, batch_id)
        return None if earlier is None else earlier.where(F.col("bucket").isin(self._buckets(touched)))

    def _history(self, spark: SparkSession, touched: DataFrame, batch_id: int) -> DataFrame:
        log = self.tables["log"].read(spark, batch_id + 1).where(F.col("bucket").isin(self._buckets(touched)))
        return log.join(touched.select("simulation_id"), "simulation_id", "left_semi").select(
            *STATUS_SCHEMA.fieldNames())

    def _update(self, spark: SparkSession, touched: DataFrame, batch_id: int) -> None:
        # The touched simulations' history feeds every output; read it from the log once.
        history = self._history(spark, touched, batch_id).cache()
        try:
            self._update_outputs(spark, history, touched, batch_id)
        finally:
            history.unpersist()

    def _update_outputs(self, spark: SparkSession, history: DataFrame, touched: DataFrame, batch_id: int) -> None:
        if "changes" in self.outputs:
            self._write(runs.run_status_changes(history), "changes", batch_id)
        current = None
        if {"current", "progress", "reports"} & set(self.outputs):
            current = runs.run_current_status(history).withColumn("ebucket", _bucket(F.col("execution_id")))
            self._write(current, "current", batch_id)
            current = current.drop("ebucket")
        if "progress" in self.outputs:
            executions = history.select("execution_id").distinct().withColumn(
                "ebucket", _bucket(F.col("execution_id"))).cache()
            try:
                ebuckets = [r.ebucket for r in executions.select("ebucket").distinct().collect()]
                members = (self.tables["current"].read(spark, batch_id + 1).where(F.col("ebucket").isin(ebuckets))
                           .join(executions.select("execution_id"), "execution_id", "left_semi"))
                self._write(runs.execution_progress(members), "progress", batch_id)
            finally:
                executions.unpersist()
        if "announced" in self.outputs:
            firsts = (history.groupBy("simulation_id")
                      .agg(F.min_by("execution_id", F.struct("received_at", "seq")).alias("execution_id"),
                           F.min("received_at").alias("first_received_at"))
                      .withColumn("bucket", _bucket(F.col("simulation_id"))))
            earlier = self._earlier(spark, "announced", batch_id, touched)
            if earlier is not None:
                firsts = firsts.join(earlier.select("simulation_id"), "simulation_id", "left_anti")
            self._write(firsts, "announced", batch_id)
        if "reports" in self.outputs:
            self._collect_reports(spark, current, touched, batch_id)

    def _collect_reports(self, spark: SparkSession, current: DataFrame, touched: DataFrame, batch_id: int) -> None:
        solution = F.when(F.col("status") == SUCCESS_STATUS, F.get(F.col("solution_ids"), 0))
        now = current.select("simulation_id", solution.alias("SolutionId"), _bucket(F.col("simulation_id")).alias("bucket"))
        earlier = self._earlier(spark, "collected", batch_id, touched)
        if earlier is None:
            changed = now.where(F.col("SolutionId").isNotNull())
        else:
            known = earlier.select("simulation_id", F.col("SolutionId").alias("_known"))
            changed = (now.join(known, "simulation_id", "left").where(~F.col("SolutionId").eqNullSafe(F.col("_known")))
                       .drop("_known"))
        changed = changed.cache()
        try:
            collected = changed.where(F.col("SolutionId").isNotNull())
            report = self.report_for(collected.select("SolutionId").distinct())
            rows = collected.join(report, "SolutionId", "inner")
            self._write(rows.select("simulation_id", *report.columns), "reports", batch_id)
            self._write(changed, "collected", batch_id)
        finally:
            changed.unpersist()


def run_status_stream(stream: DataFrame, tables: StatusStreamTables | StatusLogArchive, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None):
    """Start the stream with ``tables`` as its batch handler; returns the StreamingQuery."""
    writer = stream.writeStream.foreachBatch(tables).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def status_changes_table(spark: SparkSession, tables: StatusStreamTables) -> DataFrame:
    return tables.read(spark, "changes").select(*runs.CHANGE_COLUMNS)


def current_status_table(spark: SparkSession, tables: StatusStreamTables) -> DataFrame:
    return tables.read(spark, "current").select(*runs.CURRENT_COLUMNS)


def execution_progress_table(spark: SparkSession, tables: StatusStreamTables) -> DataFrame:
    return tables.read(spark, "progress").select(*runs.PROGRESS_COLUMNS)


def announced_runs_table(spark: SparkSession, tables: StatusStreamTables) -> DataFrame:
    return tables.read(spark, "announced").select("simulation_id", "execution_id", "first_received_at")


def collected_reports_table(spark: SparkSession, tables: StatusStreamTables) -> DataFrame:
    """Report rows that still count: those written with the latest ledger entry of their simulation."""
    ledger = tables.read(spark, "collected").where("SolutionId is not null")
    return tables.read(spark, "reports").join(ledger, ["simulation_id", "batch_id"], "left_semi").drop("batch_id")


class StatusLogArchive:
    """``foreachBatch`` handler that keeps every poll once, under the day on which it was observed.

    Rows with equal ``seq`` are copies, also when they arrive in different batches.  A batch is compared with the
    archive of its own days only, so late polls are as cheap as others.
    """

    def __init__(self, root: str, fanout: int = FANOUT):
        self.table = SegmentedTable(root, partition_by=["observed_day"], fanout=fanout,
                                    schema=POLLS + ", batch_id int, observed_day date")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        polls = (batch.select(*STATUS_SCHEMA.fieldNames()).dropDuplicates(["seq"])
                 .withColumn("observed_day", F.to_date("observed_at"))).cache()
        try:
            earlier = self.table.read(spark, batch_id)
            if earlier is not None:
                # A batch spans few days, however many polls it brings.
                days = [row.observed_day for row in polls.select("observed_day").distinct().collect()]
                new = polls.join(earlier.where(F.col("observed_day").isin(days)).select("seq"), "seq", "left_anti")
            self.table.write(polls if earlier is None else new, batch_id)
        finally:
            polls.unpersist()
        self.table.merge(spark, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every archived poll with its ``observed_day``; filters on the day read only its folders."""
        rows = self.table.read(spark)
        return (spark.createDataFrame([], self.table.schema) if rows is None else rows).select(
            "seq", "simulation_id", "execution_id", "observed_at", "status", "solution_ids", "received_at", "observed_day")
