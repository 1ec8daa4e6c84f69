"""Catalog glob patterns as anchored regular expressions.

A glob matches a whole catalog path: ``**`` matches any run of characters,
slashes included; ``*`` matches any run without a slash; every other character
matches itself, case-sensitively.  The regex text works in Spark (Java regex)
and in Python alike; line breaks are characters like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters with a meaning in regular expressions; each is escaped with a backslash.
_REGEX_META = set("\\.^$|?*+()[]{}")


def glob_to_regex(glob: str) -> str:
    """Translate one glob into an anchored regular expression."""
    parts = ["(?s)^"]
    i = 0
    while i < len(glob):
        if glob.startswith("**", i):
            parts.append(".*")
            i += 2
        elif glob[i] == "*":
            parts.append("[^/]*")
            i += 1
        else:
            ch = glob[i]
            parts.append("\\" + ch if ch in _REGEX_META else ch)
            i += 1
    parts.append("(?!.)")
    return "".join(parts)


def matches_any(path: Column, globs: list[str] | tuple[str, ...]) -> Column:
    """A boolean column: does ``path`` match at least one of ``globs``."""
    if not globs:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [path.rlike(glob_to_regex(g)) for g in globs])


def regex_column(glob: Column) -> Column:
    """Per-row translation of a glob column into an anchored regex (JVM-side).

    Used when the patterns are data rather than parameters, for example file
    references inside run payloads.
    """
    escaped = F.regexp_replace(glob, r"([\\.^$|?+()\[\]{}])", r"\\$1")
    # Protect '**' before expanding single stars.
    marked = F.regexp_replace(escaped, r"\*\*", "\u0000")
    single = F.regexp_replace(marked, r"\*", "[^/]*")
    return F.concat(F.lit("(?s)^"), F.regexp_replace(single, "\u0000", ".*"), F.lit(r"\z"))


def anchor_column(glob: Column) -> Column:
    """The longest leading folder of each pattern that holds no wildcard (``''``: the root).

    Every path a glob can match lies below this folder, so an equality join on it
    narrows candidate paths before the regular expression runs.
    """
    fixed = F.regexp_extract(glob, r"^([^*]*)", 1)
    has_slash = F.instr(fixed, "/") > 0
    return F.when(has_slash, F.regexp_extract(fixed, r"(?s)^(.*)/[^/]*\z", 1)).otherwise(F.lit(""))


def with_ancestors(paths: DataFrame, path_col: str, folders: DataFrame, folder_col: str, out: str) -> DataFrame:
    """Each path with its ancestor folders in ``out``, one row for each depth at which ``folders`` has any.

    The root ``''`` has depth 0 and appears only if it is among the folders, so it never gathers all paths needlessly.
    """
    def depth(folder: Column) -> Column:
        return F.when(folder == "", F.lit(0)).otherwise(F.size(F.split(folder, "/")))

    depths = folders.select(F.collect_set(depth(F.col(folder_col)))).scalar()
    rows = paths.withColumn("_depths", depths).withColumn("_depth", F.explode("_depths"))
    below = rows.where(F.col("_depth") < F.size(F.split(F.col(path_col), "/")))
    return below.withColumn(out, F.call_function("substring_index", F.col(path_col), F.lit("/"), F.col("_depth"))).drop(
        "_depths", "_depth")
