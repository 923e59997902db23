"""Ranked search in consultation notes through an inverted index.

The index is one table with a row for each word of each note, sorted by word,
so a search reads only the parts of the files that hold its words.  It is
written once and serves any number of searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinic_analytics.functions.text import search_terms, with_words

INDEX = "word string, report_id long, hits long, words int"


def write_note_index(report: DataFrame, path: str) -> None:
    """Write (word, report_id, hits, words): how often a word occurs in a note of so many words.

    Every note also has a row for the empty word, from which the number of notes
    and their mean length are known.  A common word is sorted by note as well
    and so spreads over many files.
    """
    notes = with_words(report.select("report_id", "results_of_consultation"), "results_of_consultation", "list")
    notes = notes.select("report_id", F.size("list").alias("words"), F.explode(F.concat("list", F.array(F.lit("")))).alias("word"))
    found = notes.groupBy("word", "report_id", "words").agg(F.count(F.lit(1)).alias("hits"))
    found.select("word", "report_id", "hits", "words").repartitionByRange("word", "report_id").sortWithinPartitions("word").write.parquet(path)


def read_note_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(path)


def rank_notes(index: DataFrame, terms: str, k: int = 20, saturation: float = 1.2, length_weight: float = 0.75) -> DataFrame:
    """The ``k`` notes that fit ``terms`` best: position, report_id, score.

    A rare word counts more than a common one, a repeated word less each time,
    and a word in a long note less than in a short one (BM25).  Equal scores, to
    six decimals, are ordered by report_id.
    """
    found = index.where(F.col("word").isin(search_terms(terms)))
    # One row, and one row for each search word.
    notes = index.where("word = ''").agg(F.count(F.lit(1)).alias("notes"), F.avg("words").alias("mean_words"))
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    rows = found.join(F.broadcast(spread), "word").crossJoin(F.broadcast(notes))
    rarity = F.log(1 + (F.col("notes") - F.col("with_word") + 0.5) / (F.col("with_word") + 0.5))
    length = 1 - length_weight + length_weight * F.col("words") / F.col("mean_words")
    score = rarity * (saturation + 1) * F.col("hits") / (F.col("hits") + saturation * length)
    scores = rows.groupBy("report_id").agg(F.round(F.sum(score), 6).alias("score"))
    order = [F.col("score").desc(), F.col("report_id")]
    best = scores.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "report_id", "score")
