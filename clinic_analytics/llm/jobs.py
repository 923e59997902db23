"""Corpus jobs over a folder of tables ``{root}/{name}.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_analytics.llm import byte_pairs, decontaminate, jaccard, packing, pages, scoring, secrets, tokens, toxicity, vectors
from clinic_analytics.session import scratch_path


# Score from which a document counts as toxic.
TOXIC = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold_of(doc_id: str, folds: int) -> Column:
    """Stable fold number of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return jaccard.jaccard_groups(table(spark, root, "documents"))


def toxicity_lexicon(documents: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """The lexicon learned from the labelled documents outside fold 2 of 4."""
    known = labels.where(fold_of("doc_id", 4) != 2).select("doc_id", "toxic")
    return toxicity.learn(documents.select("doc_id", "text").join(known, "doc_id"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; fold 2 of 4 is held out from learning."""
    documents = table(spark, root, "documents")
    scored = toxicity.score(documents, toxicity_lexicon(documents, table(spark, root, "labels")))
    return scored.select(
        "doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, tokens and keys left in the documents."""
    documents = table(spark, root, "documents")
    return secrets.scan(documents, secrets.learn(documents))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into training sequences of 4,096 words, near copies apart."""
    documents = table(spark, root, "documents")
    groups = jaccard.jaccard_groups(documents).select("doc_id", F.col("component_id").alias("cluster"))
    return packing.pack_documents(documents, clusters=groups)


def token_records(spark: SparkSession, root: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the corpus as token ids and return what the files say of each document.

    ``tokenizer`` is the path of a JSON file of the tokenizers library, by
    default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        text = file.read()
    path = scratch_path(spark, "token-ids")
    tokens.write_tokens(table(spark, root, "documents"), path, text, end_id)
    return tokens.read_documents(spark.read.schema(tokens.RECORD).parquet(path))


def byte_tokens(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests.

    ``ranks`` is the path of a file of tokens and ranks, by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        text = file.read()
    decoded = byte_pairs.decode_ids(byte_pairs.encode_documents(table(spark, root, "documents"), text), text)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return pages.extract_text(table(spark, root, "pages"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; fold 2 of 7 is held out from learning."""
    scored = scoring.score_documents(table(spark, root, "documents"), fold_of("doc_id", 7) != 2)
    return scored.withColumn("learns", ~F.col("learns")).withColumnRenamed("learns", "held_out")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, and the groups they form."""
    return vectors.link_vectors(table(spark, root, "embeddings"))
