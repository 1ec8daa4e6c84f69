"""Horizon overrides: requested model start dates as simulator attribute rows.

Each run request carries the requested start of the model horizon as text,
``M/D/YY`` or ``TODAY``.  The simulator takes it as two ``Horizon`` attributes,
``Date From`` and ``Chrono Date From``, holding the same OLE automation date.
Requests whose text cannot be read are set aside rather than silently dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.dates import ntz_literal, ole_date, parse_horizon_date

# The two attributes the simulator reads the horizon start from.
HORIZON_ATTRIBUTES = ("Date From", "Chrono Date From")
HORIZON_CLASS = "Horizon"
OVERRIDE_COLUMNS = ["simulation_id", "Class", "Name", "Attribute", "Value"]
# Root element and namespace of the simulator's parameter document.
XML_ROOT = "UndocumentedParam"
XML_NAMESPACE = "http://tempuri.org/UndocumentedParam.xsd"
XML_ROW = "Attributes"


def _parsed(requests: DataFrame, now: dt.datetime) -> DataFrame:
    reqs = requests.dropDuplicates(["simulation_id"])
    return reqs.withColumn("_start", parse_horizon_date(F.col("horizon_date"), ntz_literal(now)))


def horizon_overrides(requests: DataFrame, now: dt.datetime) -> DataFrame:
    """Two override rows per request with a readable horizon date."""
    ok = _parsed(requests, now).where(F.col("_start").isNotNull())
    return ok.select("simulation_id", F.lit(HORIZON_CLASS).alias("Class"), F.col("model_name").alias("Name"),
                     F.explode(F.array(*[F.lit(a) for a in HORIZON_ATTRIBUTES])).alias("Attribute"),
                     ole_date(F.col("_start")).alias("Value"))


def horizon_rejects(requests: DataFrame, now: dt.datetime) -> DataFrame:
    """Requests whose horizon date text is missing or unreadable."""
    return (_parsed(requests, now).where(F.col("_start").isNull())
            .select("simulation_id", "model_name", "horizon_date").distinct())


def write_overrides_xml(overrides: DataFrame, path: str) -> None:
    """Write one parameter document per simulation below ``path``.

    Each document is ``<UndocumentedParam xmlns=...>`` holding one
    ``<Attributes>`` element per override, with Class, Name, Attribute and Value
    children; text is XML-escaped.  Documents land in ``simulation_id=<id>/``
    folders, written in parallel.
    """
    (overrides.select(*OVERRIDE_COLUMNS).repartition("simulation_id")
     .write.partitionBy("simulation_id").format("xml")
     .option("rootTag", f'{XML_ROOT} xmlns="{XML_NAMESPACE}"')
     .option("rowTag", XML_ROW)
     .mode("errorifexists")
     .save(path))


def read_overrides_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read the override documents back, one row per ``Attributes`` element."""
    schema = "Class string, Name string, Attribute string, Value double, simulation_id string"
    return (spark.read.format("xml").option("rowTag", XML_ROW).option("ignoreSurroundingSpaces", "false").schema(schema).load(path)
            .select(*OVERRIDE_COLUMNS))
