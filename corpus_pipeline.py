"""A training corpus from raw documents: filter, de-duplicate, mask, mix and pack.

Each stage takes the documents that the one before it kept and returns documents of the same columns; the last one
returns training sequences in pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import common, mixing, packing, personal_data, similarity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    fitted = toxicity.fit_toxicity(toxicity.training_rows(docs), common.read_corpus_table(spark, folder, "labels"))
    return toxicity.with_toxicity(docs, fitted).where("toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the least id, of each group linked by five-word shingles and a similarity of 0.8 or more."""
    return similarity.drop_similar(docs, percent=80, width=5)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = personal_data.mask_personal_data(docs, personal_data.fit_judge(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources up to twice, in blocks that have the sources in target proportion."""
    return mixing.in_mixed_order(mixing.mix_sources(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in training sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each one's result is written before the next reads it."""
    docs = common.read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = common.written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
