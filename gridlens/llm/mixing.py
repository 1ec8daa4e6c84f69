"""Mixing sources to target weights by temperature, in DataFrame functions only.

Each source has a share of all tokens.  Raised to an exponent between 0 and 1 and normalised, the shares become more even: small
sources gain weight and large ones lose it.  The exponent is found by bisection, so that the mixture reaches a target
entropy or no source is repeated more often than a limit.  The weights become token budgets: every source passes through whole
random permutations of its documents, and through a part of one more up to its budget.  The copies are laid out in blocks, each
with the sources in the target proportion.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.common import read_corpus_table, written

SPACE = r"[\x20\x09-\x0D]+"
MOST_BROADCAST_SOURCES = 100_000
# Parts of a permutation whose tokens are counted, to cut it where the budget ends.
SLOTS = 1024
BLOCK_TOKENS = 1_000_000


def _shuffled(id_column: str, number: Column) -> Column:
    """A document's place from 0 to 1 in the permutation of this number."""
    return F.pmod(F.xxhash64(F.col(id_column), number), F.lit(2**40)) / F.lit(float(2**40))


def _bisect(sources: DataFrame, holds) -> float:
    """The least exponent at which ``holds`` (an aggregate, true for large exponents) is true."""
    low, high = 0.0, 1.0
    if sources.agg(holds(0.0)).first()[0]:
        return low
    while high - low > 1e-4:
        middle = (low + high) / 2
        low, high = (low, middle) if sources.agg(holds(middle)).first()[0] else (middle, high)
    return high


def mixing_exponent(sources: DataFrame, most_repeats: float, target_entropy: float | None) -> float:
    """The exponent for sources with ``share``: the most even mixture within the repetition limit, or, with a target
    entropy (a fraction of the even mixture's), the one closest to the natural shares that reaches it, if the limit allows."""
    kinds, largest = sources.agg(F.count("*"), F.max("share")).first()
    if not kinds:
        return 1.0
    limit = _bisect(sources, lambda e: F.max(F.pow(F.lit(largest) / F.col("share"), F.lit(1 - e))) <= most_repeats)
    if target_entropy is None:
        return limit

    def too_even(e: float) -> Column:
        power = F.pow("share", F.lit(e))
        return F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power) <= target_entropy * math.log(kinds) + 1e-9
    return max(limit, _bisect(sources, too_even))


def source_plan(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text",
                most_repeats: float = 2.0, target_entropy: float | None = None) -> DataFrame:
    """Per source its ``tokens``, ``share``, target ``weight``, ``passes`` and ``cut``.

    Tokens are words, at least one per document.  The total budget is the least that shows every document once, so the largest
    source has exactly one pass and the others have more.  ``cut`` is where the last, partial pass ends in its permutation.
    """
    words = F.greatest(F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), "")), F.lit(1))
    slot = F.floor(_shuffled(id_column, F.lit(0)) * SLOTS).cast("int")
    slots = written(docs.select(F.col(source).alias("source"), slot.alias("slot"), words.cast("long").alias("n"))
                    .groupBy("source", "slot").agg(F.sum("n").alias("n")), "source-tokens")
    counted = slots.groupBy("source").agg(F.sum("n").alias("tokens"))
    total = counted.agg(F.sum("tokens")).first()[0] or 1
    sources = written(counted.withColumn("share", F.col("tokens") / F.lit(float(total))), "source-shares")
    exponent = mixing_exponent(sources, most_repeats, target_entropy)
    largest, powers = sources.agg(F.max("share"), F.sum(F.pow("share", F.lit(exponent)))).first()
    sources = sources.withColumns({
        "weight": F.pow("share", F.lit(exponent)) / F.lit(powers or 1.0),
        "passes": F.pow(F.lit(largest or 1.0) / F.col("share"), F.lit(1 - exponent))})
    # The cut lies in the slot where the tokens so far reach the partial pass's budget, at the matching part of it.
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    reached = slots.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumnRenamed("source", "_source")
    wanted = (F.col("passes") - F.floor("passes")) * F.col("tokens")
    inside = F.least(F.greatest((wanted - F.col("before")) / F.col("n"), F.lit(0.0)), F.lit(1.0))
    cut = F.max(F.when(inside > 0, (F.col("slot") + inside) / SLOTS)).alias("cut")
    return (sources.join(reached, F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("source", "tokens", "share", "weight", "passes").agg(F.coalesce(cut, F.lit(0.0)).alias("cut")))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text",
                most_repeats: float = 2.0, target_entropy: float | None = None) -> DataFrame:
    """The documents of the mixture: ``docs`` with ``mix_copy`` (0 for the first), ``mix_block`` and ``mix_place``.

    Every document appears at least once.  Sorted by ``mix_place`` (0 to 1), or block by block, the sources come in their target
    proportion throughout.  Null is a source of its own; null and empty texts count one token; repeated rows are
    separate documents; existing columns of these names are replaced.
    """
    plan = written(source_plan(docs, id_column, source, text, most_repeats, target_entropy), "source-plan")
    budget, kinds = plan.agg(F.sum(F.col("tokens") * F.col("passes")), F.count("*")).first()
    blocks = 1 + int((budget or 0) // BLOCK_TOKENS)
    plan = plan.select(F.col("source").alias("_source"), "passes", "cut")
    rows = docs.drop("mix_copy", "mix_block", "mix_place")
    joined = rows.join(F.broadcast(plan) if kinds <= MOST_BROADCAST_SOURCES else plan, F.col(source).eqNullSafe(F.col("_source")))
    whole = F.floor("passes").cast("int")
    partial = _shuffled(id_column, F.lit(0))
    copies = whole + (partial < F.col("cut")).cast("int")
    numbered = joined.withColumn("mix_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    place = F.when(F.col("mix_copy") < whole, F.col("mix_copy") + _shuffled(id_column, F.col("mix_copy") + 1)).otherwise(
        whole + partial / F.col("cut") * (F.col("passes") - whole)) / F.col("passes")
    return numbered.withColumn("mix_place", F.least(place, F.lit(1 - 1e-12))).withColumn(
        "mix_block", F.floor(F.col("mix_place") * blocks).cast("int")).select(*rows.columns, "mix_copy", "mix_block", "mix_place")


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The mixture with each block in one partition, in order, for writing."""
    return mixed.repartition("mix_block").sortWithinPartitions("mix_block", "mix_place")


def mixed_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents by source, without their texts."""
    docs = read_corpus_table(spark, folder, "documents")
    return mix_sources(docs).select("doc_id", "source", "mix_copy", "mix_block", "mix_place")
