"""Glob semantics: the regex translation against a direct matcher, in Python and in Spark."""

from __future__ import annotations

import re
from functools import lru_cache

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens.functions.globs import glob_to_regex, matches_any, regex_column
from gridlens.operators.catalog import anchored_glob_join

ALPHABET = "ab./*+("
globs = st.text(alphabet=ALPHABET, min_size=0, max_size=8)
paths = st.text(alphabet="ab./+(", min_size=0, max_size=8)


def direct_match(glob: str, path: str) -> bool:
    """'**' matches any run, '*' any run without '/', anything else itself."""

    @lru_cache(maxsize=None)
    def go(i: int, j: int) -> bool:
        if i == len(glob):
            return j == len(path)
        if glob.startswith("**", i):
            return any(go(i + 2, k) for k in range(j, len(path) + 1))
        if glob[i] == "*":
            k = j
            while True:
                if go(i + 1, k):
                    return True
                if k == len(path) or path[k] == "/":
                    return False
                k += 1
        return j < len(path) and path[j] == glob[i] and go(i + 1, j + 1)

    return go(0, 0)


@settings(max_examples=400, deadline=None)
@given(globs, paths)
def test_regex_equals_direct_matcher(glob, path):
    assert bool(re.match(glob_to_regex(glob), path)) == direct_match(glob, path)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(globs, min_size=1, max_size=6), st.lists(paths, min_size=1, max_size=12))
def test_spark_matching_equals_direct_matcher(spark, glob_list, path_list):
    pats = spark.createDataFrame([(g,) for g in glob_list], "glob string")
    ps = spark.createDataFrame([(p,) for p in path_list], "path string")
    expected = sorted({(g, p) for g in glob_list for p in path_list if direct_match(g, p)})
    by_column = ps.crossJoin(pats).where(F.regexp_like(F.col("path"), regex_column(F.col("glob"))))
    assert sorted({(r.glob, r.path) for r in by_column.collect()}) == expected
    joined = anchored_glob_join(pats, "glob", ps, "path")
    assert sorted({(r.glob, r.path) for r in joined.collect()}) == expected
    literal = sorted({p for p in path_list if any(direct_match(g, p) for g in glob_list)})
    got = sorted({r.path for r in ps.where(matches_any(F.col("path"), glob_list)).collect()})
    assert got == literal
