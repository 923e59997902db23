"""Patients registered twice, found even if a name, id number or birth date was mistyped.

Records are compared field by field: equal, close (a typing error apart),
different or missing.  How much each outcome speaks for one human or for two is
learned from the table itself.  How often two strangers agree follows from the
frequencies of the values and from random pairs; how often two records of one
human agree is fitted to the candidate pairs, which only need counting by their
few combinations of outcomes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinic_analytics.functions.text import name_key
from clinic_analytics.operators.core import spread
from clinic_analytics.session import checkpoint_root

# Columns compared, and the edits up to which two values count as close; a swap of neighbours takes two.
FIELDS = {"given": 2, "family": 2, "ssn": 2, "born": 1}
OUTCOMES = ("equal", "close", "different", "missing")
# Candidates agree on one of these; each lets one field be wrong, or the id number be missing.
BLOCKS = (("born", "given", "family"), ("born", "ssn"), ("given", "family", "ssn"))


def _records(person: DataFrame) -> DataFrame:
    """person_id and the compared fields, without case, accents, spacing and punctuation of id numbers."""
    digits = F.regexp_replace("ssn", "[^0-9]", "")
    rows = spread(person.where("person_id IS NOT NULL").select("person_id", "name", "surname", "ssn", "date_of_birth"))
    empty = lambda c: F.when(c != "", c)
    return rows.select(
        "person_id", empty(name_key(F.col("name"))).alias("given"), empty(name_key(F.col("surname"))).alias("family"),
        empty(digits).alias("ssn"), F.date_format("date_of_birth", "yyyy-MM-dd").alias("born"),
    )


def _outcome(field: str, a: Column, b: Column) -> Column:
    return (
        F.when(a.isNull() | b.isNull(), "missing").when(a == b, "equal")
        .when(F.levenshtein(a, b, FIELDS[field]) >= 0, "close").otherwise("different")
    )


def _compared(pairs: DataFrame) -> DataFrame:
    """Pairs of records (structs a and b) as their ids and the outcome of each field."""
    outcomes = [_outcome(f, F.col(f"a.{f}"), F.col(f"b.{f}")).alias(f) for f in FIELDS]
    return pairs.select(F.col("a.person_id").alias("person_a"), F.col("b.person_id").alias("person_b"), *outcomes)


def _candidates(records: DataFrame) -> DataFrame:
    """Pairs that agree on all fields of a block, each pair once."""
    row = F.struct(*records.columns)
    found = None
    for k, block in enumerate(BLOCKS):
        sides = [records.where(" AND ".join(f"{f} IS NOT NULL" for f in block)).select(*block, row.alias(side)) for side in "ab"]
        earlier = [" AND ".join(f"a.{f} <=> b.{f} AND a.{f} IS NOT NULL" for f in other) for other in BLOCKS[:k]]
        pairs = sides[0].join(sides[1], list(block)).where("a.person_id < b.person_id")
        pairs = pairs.where(" AND ".join(f"NOT ({x})" for x in earlier) or "true").select("a", "b")
        found = pairs if found is None else found.unionByName(pairs)
    return _compared(found)


def _chances_of_strangers(records: DataFrame, count: int) -> dict[str, dict[str, float]]:
    """How often each outcome occurs between two people drawn at random."""
    # Neighbours in a random order, in groups of about a thousand.
    order = Window.partitionBy(F.pmod(F.xxhash64("person_id"), F.lit(count // 1000 + 1))).orderBy(F.xxhash64("person_id", F.lit(1)))
    row = F.struct(*records.columns)
    drawn = _compared(records.select(row.alias("a"), F.lead(row).over(order).alias("b")).where("b IS NOT NULL"))
    counts = drawn.agg(*[F.count_if(F.col(f) == o).alias(f"{f} {o}") for f in FIELDS for o in OUTCOMES]).first().asDict()
    chances = {}
    for f in FIELDS:
        same = records.where(F.col(f).isNotNull()).groupBy(f).count().agg(F.sum(F.expr("double(count) * (count - 1)"))).first()[0] or 0.0
        share = {o: counts[f"{f} {o}"] + 0.5 for o in OUTCOMES}
        # Equal values are rare; their chance is counted over all pairs.
        share["equal"] = max(same, 1.0) / (count * (count - 1)) * sum(share.values())
        chances[f] = {o: n / sum(share.values()) for o, n in share.items()}
    return chances


def match_probabilities(patterns: dict[tuple, int], strangers: dict[str, dict[str, float]], pairs: float) -> dict[tuple, float]:
    """The probability that two records are of one human, for each combination of outcomes.

    ``patterns`` counts the candidates by combination, ``pairs`` all pairs there
    are.  Alternates between the probabilities and how often records of one
    human agree, until nothing changes (expectation maximisation).
    """
    fields = list(FIELDS)
    agree = {f: {"equal": 0.9, "close": 0.05, "different": 0.03, "missing": 0.02} for f in fields}
    share, found = sum(patterns.values()) / 2 / pairs, {}
    while True:
        before = found
        found = {}
        for p in patterns:
            one = share * math.prod(agree[f][o] for f, o in zip(fields, p))
            two = (1 - share) * math.prod(strangers[f][o] for f, o in zip(fields, p))
            found[p] = one / (one + two)
        if before and max(abs(found[p] - before[p]) for p in found) < 1e-6:
            return found
        matches = sum(n * found[p] for p, n in patterns.items())
        share = max(matches, 0.5) / pairs
        for k, f in enumerate(fields):
            for o in OUTCOMES:
                agree[f][o] = (sum(n * found[p] for p, n in patterns.items() if p[k] == o) + 0.5) / (matches + 0.5 * len(OUTCOMES))


def likely_same_person(person: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of records that are probably of one human: person_a < person_b, score.

    ``score`` is the estimated probability, at least ``least``.
    """
    spark = person.sparkSession
    checkpoint_root(spark)
    records = _records(person).checkpoint()
    count = records.count()
    candidates = _candidates(records).checkpoint()
    # At most one row for each combination of outcomes.
    patterns = {tuple(r[f] for f in FIELDS): r["count"] for r in candidates.groupBy(*FIELDS).count().collect()}
    scores = match_probabilities(patterns, _chances_of_strangers(records, count), count * (count - 1) / 2) if patterns else {}
    known = spark.createDataFrame([(*p, s) for p, s in scores.items()], ", ".join(f"{f} string" for f in FIELDS) + ", score double")
    return candidates.join(F.broadcast(known), list(FIELDS)).where(F.col("score") >= least).select("person_a", "person_b", "score")
