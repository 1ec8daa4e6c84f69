"""Run payloads: validation, task lists and the catalog files each task receives.

A payload is the JSON document submitted with a simulation: study and change
set ids, models and ``SimulationOptions.SimulationTasks``, each task with a
name, type (Pre/Post), arguments, order and optional ``Files`` references
``{Path, Version}``.  A NULL version means the latest; a path ending in ``/**``
is a folder glob.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators.catalog import anchored_glob_join, distinct_versions, latest_versions

# The Python code here runs on executors; ship it with each task by value so the
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_TYPE = T.StructType([T.StructField("Path", T.StringType()), T.StructField("Version", T.IntegerType())])
TASK_TYPE = T.StructType([
    T.StructField("Name", T.StringType()), T.StructField("TaskType", T.StringType()),
    T.StructField("Arguments", T.StringType()), T.StructField("ContinueOnError", T.BooleanType()),
    T.StructField("ExecutionOrder", T.IntegerType()), T.StructField("Files", T.ArrayType(FILE_TYPE)),
])
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("StudyId", T.StringType()), T.StructField("ChangeSetId", T.StringType()),
    T.StructField("Models", T.ArrayType(T.StringType())),
    T.StructField("SimulationOptions", T.StructType([
        T.StructField("SimulationTasks", T.ArrayType(TASK_TYPE))])),
])
TASK_COLUMNS = ["simulation_id", "task_name", "task_type", "execution_order", "arguments", "continue_on_error",
                "file_count"]


# A bracket, a string, or anything else between them, with the white space around it.
JSON_TOKEN = re.compile(r'[ \t\r\n]*([\[\]{}:,]|"(?:[^"\\]|\\.)*"|[^\[\]{}:,"\s]+)[ \t\r\n]*', re.DOTALL)


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _one_object(text: str | None) -> bool:
    if text is None:
        return False
    try:
        # Numbers stay text: Python refuses to convert very long ones.
        return isinstance(json.loads(text, parse_constant=_refuse, parse_int=str), dict)
    except ValueError:
        return False
    except RecursionError:
        return _one_deep_object(text)


def _one_deep_object(text: str) -> bool:
    """The same check for text nested too deeply for the parser: innermost objects and arrays are taken out one by one."""
    if JSON_TOKEN.sub("", text):
        return False
    open_parts: list[list[str]] = [[]]
    for token in (found[1] for found in JSON_TOKEN.finditer(text)):
        if token in ("{", "["):
            open_parts.append([token])
        elif token in ("}", "]"):
            part = " ".join([*open_parts.pop(), token])
            if not open_parts or not _parses(part):
                return False
            # What it held is right, so an empty one stands for it.
            open_parts[-1].append("{}" if token == "}" else "[]")
        else:
            open_parts[-1].append(token)
    return open_parts == [["{}"]]


def _parses(part: str) -> bool:
    try:
        json.loads(part, parse_constant=_refuse, parse_int=str)
        return True
    except ValueError:
        return False


@F.pandas_udf(T.BooleanType())
def is_json_object(texts: pd.Series) -> pd.Series:
    """True when the whole text is exactly one JSON object (no trailing tokens or commas).

    Spark's JSON readers stop after the first value and accept trailing text, so
    the check runs in Python, batch by batch over Arrow.
    """
    return texts.map(_one_object).astype(bool)


def _requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["simulation_id"]).withColumn("_valid", is_json_object(F.col("payload")))


def payload_rejects(requests: DataFrame) -> DataFrame:
    """Raw request rows whose payload is not one valid JSON object."""
    return _requests(requests).where(~F.col("_valid")).drop("_valid")


def payload_tasks(requests: DataFrame) -> DataFrame:
    """One row per task of every valid payload, in the payload's own fields."""
    valid = _requests(requests).where(F.col("_valid"))
    parsed = valid.select("simulation_id", F.from_json("payload", PAYLOAD_SCHEMA).alias("p"))
    tasks = parsed.select("simulation_id", F.explode("p.SimulationOptions.SimulationTasks").alias("t"))
    files = F.col("t.Files")
    return tasks.select("simulation_id", F.col("t.Name").alias("task_name"), F.col("t.TaskType").alias("task_type"),
                        F.col("t.ExecutionOrder").alias("execution_order"), F.col("t.Arguments").alias("arguments"),
                        F.col("t.ContinueOnError").alias("continue_on_error"),
                        F.when(files.isNull(), F.lit(0)).otherwise(F.size(files)).alias("file_count"))


def task_file_refs(requests: DataFrame) -> DataFrame:
    """Every file reference of every task: simulation, task order, Path text and requested version."""
    valid = _requests(requests).where(F.col("_valid"))
    parsed = valid.select("simulation_id", F.from_json("payload", PAYLOAD_SCHEMA).alias("p"))
    tasks = parsed.select("simulation_id", F.explode("p.SimulationOptions.SimulationTasks").alias("t"))
    refs = tasks.select("simulation_id", F.col("t.ExecutionOrder").alias("execution_order"),
                        F.explode("t.Files").alias("f"))
    return refs.select("simulation_id", "execution_order", F.col("f.Path").alias("ref_path"),
                       F.col("f.Version").alias("requested_version")).distinct()


def _is_glob(path):
    return path.endswith("/**")


def _glob_matches(refs: DataFrame, live: DataFrame) -> DataFrame:
    """(ref_path, path) for every distinct folder glob among ``refs`` and each live path it matches.

    Many simulations reference the same globs, so each distinct pattern is
    expanded once and joined back to its references by text.
    """
    patterns = refs.where(_is_glob(F.col("ref_path"))).select("ref_path").distinct()
    return anchored_glob_join(patterns, "ref_path", live, "path")


def referenced_paths(refs: DataFrame, paths: DataFrame) -> DataFrame:
    """``refs`` with each ``path`` of ``paths`` that they name, by a folder glob or exactly."""
    by_glob = refs.join(_glob_matches(refs, paths), "ref_path")
    exact = refs.where(~_is_glob(F.col("ref_path"))).withColumn("path", F.col("ref_path")).join(paths, "path", "left_semi")
    return by_glob.unionByName(exact)


def _resolved_paths(refs: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(glob matches, literal refs flagged live) for a set of file references."""
    live = entries.where(~F.col("is_deleted")).select("path")
    globs = refs.where(_is_glob(F.col("ref_path")))
    matches = globs.join(_glob_matches(refs, live), "ref_path", "inner")
    literals = (refs.where(~_is_glob(F.col("ref_path"))).withColumn("path", F.col("ref_path"))
                .join(live.withColumn("_live", F.lit(True)), "path", "left")
                .withColumn("_live", F.coalesce(F.col("_live"), F.lit(False))))
    return matches.withColumn("_live", F.lit(True)), literals


def task_file_versions(requests: DataFrame, entries: DataFrame, versions: DataFrame) -> DataFrame:
    """The catalog version each task file reference resolves to.

    NULL requested version means the latest; a requested version that does not
    exist, a literal path that is missing or deleted, or a path without versions
    gives NULL version and checksum.
    """
    refs = task_file_refs(requests)
    matches, literals = _resolved_paths(refs, entries)
    cands = matches.unionByName(literals)
    latest = latest_versions(versions).select("path", F.col("version").alias("_lv"), F.col("checksum").alias("_lc"))
    exact = distinct_versions(versions).select("path", F.col("version").alias("requested_version"),
                                               F.col("checksum").alias("_ec"), F.lit(True).alias("_exists"))
    j = cands.join(latest, "path", "left").join(exact, ["path", "requested_version"], "left")
    by_latest = F.col("requested_version").isNull()
    version = F.when(~F.col("_live"), F.lit(None)).when(by_latest, F.col("_lv")).when(
        F.col("_exists"), F.col("requested_version"))
    checksum = F.when(~F.col("_live"), F.lit(None)).when(by_latest, F.col("_lc")).when(F.col("_exists"), F.col("_ec"))
    return j.select("simulation_id", "execution_order", "path", "requested_version",
                    version.cast("int").alias("version"), checksum.alias("checksum")).distinct()


def unresolved_task_files(requests: DataFrame, entries: DataFrame, versions: DataFrame) -> DataFrame:
    """File references the catalog cannot satisfy, with the reason."""
    refs = task_file_refs(requests)
    live = entries.where(~F.col("is_deleted")).select("path")
    key = ["simulation_id", "execution_order", "ref_path", "requested_version"]
    matched_patterns = _glob_matches(refs, live).select("ref_path").distinct()
    empty = (refs.where(_is_glob(F.col("ref_path"))).join(matched_patterns, "ref_path", "left_anti")
             .select(*key, F.lit("empty_glob").alias("reason")))
    _, literals = _resolved_paths(refs.where(~_is_glob(F.col("ref_path"))), entries)
    counts = distinct_versions(versions).groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    exact = distinct_versions(versions).select("path", F.col("version").alias("requested_version"),
                                               F.lit(True).alias("_exists"))
    lit = literals.join(counts, "path", "left").join(exact, ["path", "requested_version"], "left")
    reason = (F.when(~F.col("_live"), "missing_path")
              .when(F.col("_n").isNull(), "no_versions")
              .when(F.col("requested_version").isNotNull() & F.col("_exists").isNull(), "unknown_version"))
    bad = lit.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*key, "reason")
    return (empty.unionByName(bad)
            .select("simulation_id", "execution_order", F.col("ref_path").alias("path"), "requested_version",
                    "reason").distinct())
