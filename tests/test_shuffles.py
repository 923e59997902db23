"""What large jobs send around: plans and files of small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinic_analytics.operators import core
from clinic_analytics.plans import activity, notes, patterns, quality
from clinic_analytics.schema import TABLES

AT = dt.datetime(2026, 2, 2, 9)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled(df) -> list[str]:
    """The columns that each shuffle of ``df`` carries."""
    def below(node):
        found = [node.output().mkString(" ")] if node.nodeName() == "Exchange" else []
        return found + [c for i in range(node.children().size()) for c in below(node.children().apply(i))]

    return below(df._jdf.queryExecution().executedPlan().initialPlan())


def test_note_signatures_are_not_broadcast(spark):
    rows = [(k, 1, None, None, AT, f"the cough is better than it was last week {k // 2}") for k in range(6)]
    found = notes.report_near_duplicates(spark.createDataFrame(rows, TABLES["report"].schema))
    assert "Broadcast" not in plan(found)
    assert {(r["report_a"], r["report_b"]) for r in found.collect()} >= {(0, 1), (2, 3), (4, 5)}


def test_scores_go_to_the_hand_overs(spark):
    scores = spark.createDataFrame([(1, 0.5), (2, 0.5)], "doctor_id long, score double")
    shares = spark.createDataFrame([(1, 2, 1.0), (2, 1, 0.5), (2, 3, 0.5)], "source long, target long, share double")
    given = patterns.handed_on(scores, shares)
    assert "BroadcastHashJoin" in plan(given) and "SortMergeJoin" not in plan(given)
    assert dict(map(tuple, given.collect())) == {2: 0.5, 1: 0.25, 3: 0.25}


def test_calendars_of_doctors_are_not_shuffled(spark):
    rows = [(k, AT, "1", 1, 2, None, None) for k in range(9)]
    found = activity.unusual_doctor_days(spark.createDataFrame(rows, TABLES["appointment"].schema))
    assert "Exchange" not in plan(found).split("Generate")[0]


def test_patient_summaries_hold_a_bounded_piece_per_task(spark, monkeypatch):
    rows = [(k % 90 if k % 7 else None, AT + dt.timedelta(k % 90), "1", k % 90 % 8 or None, k % 90 % 3 or None, None, None) for k in range(120)]
    table = spark.createDataFrame(rows, TABLES["appointment"].schema)
    whole = activity.patient_visit_summary(table, dt.date(2026, 3, 1))
    monkeypatch.setattr(core, "TASK_ROWS", 10)
    dealt = activity.patient_visit_summary(table, dt.date(2026, 3, 1))
    assert plan(dealt).count(", 12), REPARTITION_BY_NUM") == 2 and "REPARTITION" not in plan(whole)
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, whole.collect())) and whole.count() == 7


def test_checked_appointments_are_shuffled_once(spark):
    patient = spark.createDataFrame([(1,)], "person_id long")
    staff = spark.createDataFrame([(7, "doctor")], "person_id long, role string")
    # The key 1 has copies that differ, and another key is what the references of a row without one hash to.
    hashed = spark.range(1).select(F.xxhash64(*[F.lit(v).cast("long") for v in (5, 7, None, None)])).first()[0]
    rows = [(1, AT, "a", 1, 7, None, None), (1, AT, "b", 5, 8, None, None), (hashed, AT, "c", 1, 7, None, None), (hashed, AT, "d", 1, 7, None, None)]
    rows += [(None, AT, "e", 5, 7, None, None), (None, AT, "f", 5, 7, None, None), (2, AT, "g", 1, 7, 9, None)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = quality.appointment_violations(spark.createDataFrame(rows, TABLES["appointment"].schema), patient, staff)
        assert sum("room#" in columns for columns in shuffled(checked)) == 1
        got = {r["room"]: r["reasons"] for r in checked.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    again, unknown = "repeated_key", "unknown_patient"
    assert got == {"a": [again], "b": [again, unknown, "unknown_doctor"], "c": [again], "d": [again], "e": [unknown], "f": [unknown], "g": ["unknown_nurse"]}


def test_visits_are_shuffled_by_patient_once(spark):
    rows = [(k, AT + dt.timedelta(k), "1", k % 2, k % 3, None, None) for k in range(9)]
    table = spark.createDataFrame(rows, TABLES["appointment"].schema)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert len(shuffled(patterns._visits(table))) == 2  # by app_id to drop copies, then by patient
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
