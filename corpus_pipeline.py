"""From raw documents to packed training sequences.

Each stage reads all documents that the one before kept, as a table of its own,
and returns those it keeps with the same columns; the last one returns the
sequences.  Null and empty texts pass every filter, an empty table gives an empty
one, and extra columns are carried along untouched.  A doc_id names one
document: of rows that share one, the toxicity filter judges each by its own
text, and the filters for copies and benchmark passages keep or drop all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinic_analytics.llm import decontaminate, jaccard, jobs, packing, secrets, toxicity
from clinic_analytics.llm.graph import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    lexicon = jobs.toxicity_lexicon(docs, jobs.table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, lexicon, jobs.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies."""
    copies = jaccard.jaccard_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = decontaminate.find_leaks(docs, jobs.table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, tokens and keys masked."""
    return secrets.redact(docs, secrets.learn(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Which words of which document fill each training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
