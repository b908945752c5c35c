"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.common import corpus_session, read_table, small_side
from tablefit.llm.decontaminate import benchmark_hits
from tablefit.llm.language import fit_languages, has_letter
from tablefit.llm.near_dedup import near_duplicates
from tablefit.llm.packing import pack_documents
from tablefit.llm.secret_scan import masked_text
from tablefit.session import cut_lineage


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays ambiguous; label the rest as predicted.

    The model learns from all labelled documents. If there are none, every
    document with a letter stays, and its lang is left as it is.
    """
    corpus_session(spark)
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(has_letter("text"))
    found = docs.withColumn("lang", model.predict("text"))
    return found.where("NOT lang.ambiguous").withColumn("lang", F.col("lang.lang")).select(docs.columns)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    corpus_session(spark)
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def clear_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, benchmark_hits(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def secrets_masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark, and count the characters anew."""
    corpus_session(spark)
    masked = docs.withColumn("text", masked_text("text"))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every token of the documents in a training sequence."""
    corpus_session(spark)
    return pack_documents(docs)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected = small_side(cut_lineage(rejected.select("doc_id").distinct()))
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("language", known_language),
    ("near_duplicates", first_of_near_duplicates),
    ("benchmark", clear_of_benchmark),
    ("secrets", secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``; each stage's result is written and read back."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
