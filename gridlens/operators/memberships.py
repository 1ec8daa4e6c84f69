"""Model database memberships: id resolution, dangling ids and graph roll-up.

A membership is a directed parent -> child edge between two objects, typed by a
collection and a parent and child class.  The class, collection and object
tables are lookups; the membership table grows with the model and one parent
(the System object) owns a large share of edges.  The joins are plain equi-joins
so the optimizer broadcasts the small lookups, and adaptive execution splits the
hot parent's partition when a lookup is too large to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir

EXPORT_COLUMNS = ["parent_class", "child_class", "collection", "parent_object", "child_object", "subcollection_name"]
# Membership roles and the lookup each id must resolve in.
ROLES = [("parent_class", "parent_class_id", "classes"), ("child_class", "child_class_id", "classes"),
         ("collection", "collection_id", "collections"), ("parent_object", "parent_object_id", "objects"),
         ("child_object", "child_object_id", "objects")]
_KEYS = {"classes": "class_id", "collections": "collection_id", "objects": "object_id"}


def _names(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.select(F.col(key).alias(f"{alias}_id"), F.col("Name").alias(alias))


def resolve_memberships(memberships: DataFrame, objects: DataFrame, collections: DataFrame,
                        classes: DataFrame) -> DataFrame:
    """Class, collection and object names of every membership whose five ids all resolve.

    Class names come from the membership's own class ids.  Dangling ids drop the
    row, repeated edges stay repeated, self-edges are kept, and the
    sub-collection name is always empty.
    """
    out = memberships
    for role, column, table in ROLES:
        lookup = {"classes": classes, "collections": collections, "objects": objects}[table]
        out = out.join(_names(lookup, _KEYS[table], role).withColumnRenamed(f"{role}_id", column), column, "inner")
    return out.select(*EXPORT_COLUMNS[:-1], F.lit("").alias("subcollection_name"))


def dangling_memberships(memberships: DataFrame, objects: DataFrame, collections: DataFrame,
                         classes: DataFrame) -> DataFrame:
    """One row per membership and role whose id has no row in its lookup table."""
    flagged = memberships.select("membership_id", *[c for _, c, _ in ROLES])
    for role, column, table in ROLES:
        lookup = {"classes": classes, "collections": collections, "objects": objects}[table]
        # Lookup ids are unique keys, so the flag join adds no rows.
        ids = lookup.select(F.col(_KEYS[table]).alias(column)).withColumn(f"_ok_{role}", F.lit(True))
        flagged = flagged.join(ids, column, "left")
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(column).alias("missing_id"),
                               F.col(f"_ok_{role}").isNull().alias("missing")) for role, column, _ in ROLES])
    return (flagged.select("membership_id", F.explode(roles).alias("r")).where(F.col("r.missing"))
            .select("membership_id", "r.role", "r.missing_id"))


def membership_ancestors(memberships: DataFrame, objects: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every (object, ancestor) pair reachable over parent -> child edges, with the fewest hops.

    Breadth-first: each round joins the newest pairs to the edges once more and
    keeps only pairs not found before, so a cycle ends the search instead of
    looping.  Each round's new pairs are checkpointed to the shared folder once
    and never rewritten; the plan stays short and a lost executor recomputes
    from the last round.
    The number of rounds is the depth of the graph, not the number of rows.
    """
    ensure_checkpoint_dir(objects.sparkSession)
    ids = objects.select(F.col("object_id"))
    edges = (memberships.select(F.col("parent_object_id").alias("parent"), F.col("child_object_id").alias("child"))
             .where(F.col("parent") != F.col("child"))
             .join(ids.withColumnRenamed("object_id", "parent"), "parent", "left_semi")
             .join(ids.withColumnRenamed("object_id", "child"), "child", "left_semi")
             .distinct()
             .checkpoint())
    level = edges.select(F.col("child").alias("object_id"), F.col("parent").alias("ancestor_id"),
                         F.lit(1).alias("depth")).checkpoint()
    levels = [level]
    while max_depth is None or len(levels) < max_depth:
        known = reduce(DataFrame.unionByName, [lv.select("object_id", "ancestor_id") for lv in levels])
        step = (level.select("object_id", F.col("ancestor_id").alias("child"))
                .join(edges, "child", "inner")
                .select("object_id", F.col("parent").alias("ancestor_id"))
                .distinct()
                .join(known, ["object_id", "ancestor_id"], "left_anti")
                .withColumn("depth", F.lit(len(levels) + 1))
                .checkpoint())
        if step.isEmpty():
            break
        levels.append(step)
        level = step
    found = reduce(DataFrame.unionByName, levels)
    return found.select("object_id", "ancestor_id", F.col("depth").cast("int"))
