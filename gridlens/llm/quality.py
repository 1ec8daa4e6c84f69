"""Quality rules with robust multivariate outlier rejection, in DataFrame functions only.

Every document gets simple text statistics.  Two fixed rules reject very short and very repetitive
texts.  Of the rest, each language and source has its own robust centre and covariance, estimated by the
minimum-covariance-determinant method: repeated concentration steps keep the three quarters of the
documents nearest to the current centre and re-estimate from them.  A document far from its group's
centre by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import cut, read_corpus_table, written

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
# Smallest standard deviation used for each feature, so a statistic that is constant in a group (no
# repeated line anywhere) doesn't make every other value infinitely far.  Each is small enough that its statistic
# alone can reject a document.
FEATURES = {"f_length": 0.25, "f_word": 0.05, "f_symbols": 0.075, "f_lines": 0.075, "f_repeats": 0.075}
MEDIAN_CHI2 = 4.3515  # median of the chi-square distribution with five degrees of freedom
OUTLIER_CHI2 = 20.515  # its 99.9 % quantile


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """Words lying in a window whose hash occurs at least twice."""
    def starts(s: Column) -> Column:
        marked = F.transform(s, lambda x, k: F.when(
            (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"]))
        return F.array_sort(F.filter(marked, lambda i: i.isNotNull()))

    def total(p: Column) -> Column:
        steps = F.transform(p, lambda i, k: F.coalesce(F.least(i - F.get(p, k - 1), F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(_let(ordered, starts), total)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    Words are runs without white space.  A null text counts as empty.  Whole texts are read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, SPACE), "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(NOT_SPACE))
    hashes = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))
    stats = (docs.withColumn("_words", words).withColumn("_windows", hashes)
             .withColumn("_lines", lines))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return stats.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(repeated, _covered(F.col("_windows"))).otherwise(F.lit(0)).cast("long"),
    }).drop("_words", "_windows", "_lines")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _whitening(cov: Column) -> Column:
    """The inverse of the Cholesky factor of a covariance matrix, matrices being arrays of rows."""
    places = F.sequence(F.lit(0), F.lit(len(FEATURES) - 1))
    no_row, no_rows = F.array().cast("array<double>"), F.array().cast("array<array<double>>")

    def factor_row(rows: Column, i: Column) -> Column:
        def cell(row: Column, j: Column) -> Column:
            other = F.when(i == j, row).otherwise(F.get(rows, j))
            rest = cov[i][j] - _sum(F.zip_with(row, F.slice(other, 1, F.size(row)), lambda x, y: x * y))
            return F.array_append(row, F.when(i == j, F.sqrt(F.greatest(rest, F.lit(1e-9)))).otherwise(
                rest / F.get(other, j)))
        return F.array_append(rows, F.aggregate(F.sequence(F.lit(0), i), no_row, cell))

    def inverse(factor: Column) -> Column:
        def inverse_row(rows: Column, i: Column) -> Column:
            return F.array_append(rows, F.transform(places, lambda j: (
                F.when(i == j, 1.0).otherwise(0.0)
                - _sum(F.zip_with(F.slice(factor[i], 1, i), rows, lambda x, row: x * row[j]))) / factor[i][i]))
        return F.aggregate(places, no_rows, inverse_row)

    return _let(F.aggregate(places, no_rows, factor_row), inverse)


def _with_distance(rows: DataFrame, estimate: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with ``_d2``, the squared Mahalanobis distance to the centre of their group."""
    away = [F.col(name) - F.col("_centre")[i] for i, name in enumerate(FEATURES)]
    terms = [reduce(add, (F.col("_whiten")[i][j] * away[j] for j in range(i + 1))) for i in range(len(away))]
    d2 = reduce(add, (F.pow(term, F.lit(2)) for term in terms))
    return rows.join(estimate, "_group", how).select(*rows.columns, d2.alias("_d2"))


def _estimate(groups: DataFrame, centre: list[Column], cov: list[list[Column]]) -> DataFrame:
    """One row per group, kept in the shared folder: its centre and the whitening matrix of its covariance.

    Each feature's smallest standard deviation is added to the diagonal.
    """
    floors = list(FEATURES.values())
    rows = [F.array(*[c + floors[i] ** 2 if i == j else c for j, c in enumerate(row)]) for i, row in enumerate(cov)]
    matrix = groups.select("_group", F.array(*centre).alias("_centre"), F.array(*rows).alias("_cov"))
    return cut(matrix.select("_group", "_centre", _whitening(F.col("_cov")).alias("_whiten")))


def _moments(rows: DataFrame) -> DataFrame:
    pairs = {(a, b): F.covar_pop(a, b).alias(f"{a}_{b}") for a in FEATURES for b in FEATURES if a <= b}
    groups = rows.groupBy("_group").agg(*[F.avg(a).alias(a) for a in FEATURES], *pairs.values())
    return _estimate(groups, [F.col(a) for a in FEATURES],
                     [[F.col(f"{min(a, b)}_{max(a, b)}") for b in FEATURES] for a in FEATURES])


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Medians and interquartile ranges as a diagonal first estimate."""
    groups = rows.groupBy("_group").agg(
        *[F.percentile_approx(a, [0.25, 0.5, 0.75], 1000).alias(a) for a in FEATURES])
    spread = {a: F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, F.lit(2)) for a in FEATURES}
    return _estimate(groups, [F.col(a)[1] for a in FEATURES],
                     [[spread[a] if a == b else F.lit(0.0) for b in FEATURES] for a in FEATURES])


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", steps: int = 4, core: float = 0.75,
                     cutoff: float = OUTLIER_CHI2, least_group: int = 50) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: under 10 words, or over 20 % of the words in repeated five-word windows.  The others
    are kept if their squared robust distance, scaled so that the group's median matches a normal
    sample's, is at most ``cutoff``.  Groups are language and source, null being a value of its own; groups
    under ``least_group`` documents share one estimate, and without enough documents in that one too,
    nothing more is rejected.  Null and empty texts have zero words and fail.  Repeated rows each get a row.
    """
    narrow = text_statistics(docs.select(F.col(id_column), F.col("text"), F.col("lang"), F.col("source")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    n = F.greatest(F.col("n_words"), F.lit(1))
    stats = written(narrow.drop("text").withColumns({
        "base_failed": failed,
        "_group": F.to_json(F.struct("lang", "source")),
        "f_length": F.log1p("n_words"),
        "f_word": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        "f_symbols": F.sqrt(F.col("n_symbols") / n),
        "f_lines": F.log1p("n_dup_lines") / F.log1p(n),
        "f_repeats": F.sqrt(F.col("n_repeat_words") / n),
    }), "quality-statistics")
    usable = stats.where(~F.col("base_failed"))
    large = usable.groupBy("_group").count().where(F.col("count") >= least_group).select("_group", F.lit(True).alias("_own"))
    grouped = cut(stats.join(large, "_group", "left")
                  .withColumn("_group", F.when(F.col("_own"), F.col("_group")).otherwise(F.lit("rest"))).drop("_own"))
    rows = grouped.where(~F.col("base_failed")).select("_group", *FEATURES)
    estimate = _first_estimate(rows)
    for _ in range(steps):
        measured = _with_distance(rows, estimate)
        limits = measured.groupBy("_group").agg(F.percentile_approx("_d2", core, 1000).alias("_limit"))
        nearest = measured.join(limits, "_group").where(F.col("_d2") <= F.col("_limit"))
        estimate = _moments(nearest)
    scale = (_with_distance(rows, estimate).groupBy("_group")
             .agg(F.percentile_approx("_d2", 0.5, 1000).alias("_median"), F.count("*").alias("_n")))
    measured = _with_distance(grouped, estimate, "left").join(scale, "_group", "left")
    distance = F.col("_d2") / F.greatest(F.col("_median") / MEDIAN_CHI2, F.lit(1.0))
    judged = measured.withColumn("distance", F.when(F.col("_n") >= least_group, distance))
    return judged.select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"), "distance")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts for every document of ``<folder>/documents.parquet``."""
    return quality_verdicts(read_corpus_table(spark, folder, "documents"))
