"""Consultation notes: redaction, search, word statistics and copies.

Text is processed whole, never truncated.  Regular-expression work runs in
the JVM (``regexp_replace``, ``regexp_count``); Unicode case folding and word
extraction use the small vectorised helpers in
:mod:`clinic_analytics.functions.text`.  Near-duplicate detection uses MinHash
with banding: only notes that share a band bucket are compared, and every
candidate pair is then checked with its exact Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinic_analytics.functions.text import (
    ID_NUMBER_PATTERN,
    PHONE_PATTERN,
    count_word,
    fold_and_squash,
    shingle_signature,
    with_folded,
)
from clinic_analytics.operators.core import spread
from clinic_analytics.session import checkpoint_root

TEXT = "results_of_consultation"
# The word looked up when no search term is given.
DEFAULT_TERM = "fever"


def report_pii_redaction(report: DataFrame) -> DataFrame:
    """Notes with id numbers masked as [ID] and phone numbers as [PHONE]."""
    text = F.col(TEXT)
    ids_masked = F.regexp_replace(text, ID_NUMBER_PATTERN, "[ID]")
    return report.select(
        "report_id",
        F.regexp_replace(ids_masked, PHONE_PATTERN, "[PHONE]").alias("text"),
        (
            F.coalesce(F.regexp_count(text, F.lit(ID_NUMBER_PATTERN)), F.lit(0))
            + F.coalesce(F.regexp_count(ids_masked, F.lit(PHONE_PATTERN)), F.lit(0))
        )
        .cast("int")
        .alias("masked"),
    )


def write_redacted_notes(report: DataFrame, path: str) -> None:
    """Write the masked notes as a shareable Parquet table (replacing it)."""
    report_pii_redaction(report).write.mode("overwrite").parquet(path)


def report_keyword_search(report: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Notes containing ``term`` as a whole word, ignoring case, with the hit count."""
    hits = count_word(term)(F.col(TEXT))
    return (
        spread(report.select("report_id", "chart_id", "create_time", TEXT))
        .select("report_id", "chart_id", "create_time", hits.alias("hits"))
        .where(F.col("hits") > 0)
    )


def folded_words(report: DataFrame) -> DataFrame:
    """(report_id, word, n): occurrences of each case-folded word in each note.

    Words (maximal runs of Unicode letters) are extracted and counted per note
    as written, in the JVM; case folding then goes through Python only for
    the few written forms whose folding differs from lower-casing, and the
    counts are re-added under the folded word.
    """
    written = (
        spread(report.select("report_id", TEXT))
        .select("report_id", F.explode(F.regexp_extract_all(F.col(TEXT), F.lit(r"\p{L}+"), 0)).alias("form"))
        .groupBy("report_id", "form")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        with_folded(written, "form", "word")
        .groupBy("report_id", "word")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def report_term_frequency(report: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most frequent words over all notes, with occurrence and note counts.

    Words are counted per (note, word) first, so a very common word is a sum
    of partial counts rather than a group of raw rows.  Ranks follow
    occurrences, ties broken by the word in code-point order.
    """
    totals = folded_words(report).groupBy("word").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("notes")
    )
    kept = totals.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(top)
    order = Window.orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return kept.select("word", "occurrences", "notes", F.row_number().over(order).cast("int").alias("rank"))


def report_copy_detection(report: DataFrame) -> DataFrame:
    """Notes repeating, word for word after normalisation, an earlier note of the same chart.

    Each (chart, normalised text) group keeps its earliest note by an
    aggregate; later notes of the group are the copies.
    """
    notes = (
        spread(report.where(F.col("chart_id").isNotNull()).select("report_id", "chart_id", "create_time", TEXT))
        .select("report_id", "chart_id", "create_time", fold_and_squash(F.col(TEXT)).alias("norm"))
        .where(F.col("norm").isNotNull() & (F.col("norm") != ""))
        .select("report_id", "chart_id", "create_time", F.sha2("norm", 256).alias("text_key"))
    )
    first = notes.groupBy("chart_id", "text_key").agg(
        F.min(F.struct("create_time", "report_id")).alias("first")
    )
    me = F.struct("create_time", "report_id")
    return (
        notes.join(first, ["chart_id", "text_key"], "inner")
        .where(me > F.col("first"))
        .select("report_id", "chart_id", F.col("first.report_id").alias("copy_of"))
    )


def note_signatures(report: DataFrame, num_hashes: int, seed: int) -> DataFrame:
    """(report_id, chart_id, shingles, signature) for notes in a chart.

    Both arrays are empty for notes of fewer than three words.
    """
    sig = shingle_signature(num_hashes, seed)(F.col(TEXT))
    return (
        spread(report.where(F.col("chart_id").isNotNull()).select("report_id", "chart_id", TEXT))
        .select("report_id", "chart_id", sig.alias("m"))
        .select("report_id", "chart_id", "m.shingles", "m.signature")
    )


def report_near_duplicates(
    report: DataFrame, threshold: float = 0.6, bands: int = 20, rows: int = 5, seed: int = 11
) -> DataFrame:
    """Pairs of notes of one chart with nearly the same wording.

    MinHash signatures of ``bands * rows`` values are cut into ``bands``
    bands; notes sharing a band value in the same chart become candidates.
    With 20 bands of 5 rows a pair of similarity 0.8 is a candidate with
    probability above 0.999.  Candidates are kept when their exact Jaccard
    similarity of shingle sets is at least ``threshold``.  The signatures are
    checkpointed once, since both the banding and the scoring read them.  They
    are many times larger than the text they come from, so they are joined by
    shuffles and never sent to every executor.
    """
    checkpoint_root(report.sparkSession)
    sh = note_signatures(report, bands * rows, seed).checkpoint().where(F.size("shingles") > 0)
    banded = sh.select(
        "report_id",
        "chart_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("signature", b * rows + 1, rows))
            )
        ).alias("band", "bucket"),
    )
    a = banded.select("chart_id", "band", "bucket", F.col("report_id").alias("report_a"))
    b = banded.select("chart_id", "band", "bucket", F.col("report_id").alias("report_b"))
    candidates = (
        a.join(b.hint("merge"), ["chart_id", "band", "bucket"], "inner")
        .where(F.col("report_a") < F.col("report_b"))
        .select("report_a", "report_b", "chart_id")
        .distinct()
    )
    sa = sh.select(F.col("report_id").alias("report_a"), F.col("shingles").alias("sa"))
    sb = sh.select(F.col("report_id").alias("report_b"), F.col("shingles").alias("sb"))
    scored = candidates.join(sa.hint("merge"), "report_a").join(sb.hint("merge"), "report_b").select(
        "report_a",
        "report_b",
        "chart_id",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"),
    )
    return scored.where(F.col("similarity") >= threshold)
