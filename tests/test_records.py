"""Patient records, research extracts and order follow-up on small hand-built tables.

All people, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest

from clinic_analytics import jobs
from clinic_analytics.plans import records
from clinic_analytics.schema import TABLES

T1, T2 = dt.datetime(2024, 1, 10, 9), dt.datetime(2024, 3, 1, 9)


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def hospital(spark):
    person = [(1, None, None, "Mara", "Tan", dt.date(2000, 2, 29), "F"), (2, None, None, None, "Lund", dt.date(1900, 1, 1), "m"),
              (5, None, None, "Ivo", "Berg", dt.date(2024, 2, 1), "m")]
    visits = [(12, T2, "1", 1, 7, None, None), (11, T2, "1", 1, 7, 8, None), (10, T1, "", 1, None, None, None),
              (10, T1, "", 1, None, None, None), (13, T1, "2", None, 7, None, None), (14, T1, "2", 2, 7, None, None),
              (15, T1, "2", 4, 7, None, None), (16, T1, "2", 5, 7, None, None)]
    return {
        "person": table(spark, "person", person),
        "patient": table(spark, "patient", [(1,), (2,), (3,)]),
        "appointment": table(spark, "appointment", visits),
        "report": table(spark, "report", [(2, 1, 7, None, T1, "b"), (1, 1, None, None, T1, "a\n"), (3, None, 7, None, T1, "c")]),
        "invoice": table(spark, "invoice", [(9, 3, T1, T2, 2, 50), (8, None, T1, T2, 2, 50)]),
    }


def test_patient_records_hold_ordered_lists(spark):
    t = hospital(spark)
    got = {r["patient_id"]: r for r in records.patient_records(t["patient"], t["person"], t["appointment"], t["report"], t["invoice"]).collect()}
    assert set(got) == {1, 2, 3}
    assert [tuple(v) for v in got[1]["visits"]] == [(10, T1, "", None, None), (11, T2, "1", 7, 8), (12, T2, "1", 7, None)]
    assert [tuple(v) for v in got[1]["notes"]] == [(1, T1, None, "a\n"), (2, T1, 7, "b")]
    assert got[1]["invoices"] == [] and got[3]["visits"] == [] and got[3]["notes"] == []
    assert [tuple(v) for v in got[3]["invoices"]] == [(9, T1, 50, 2)] and got[3]["surname"] is None


def test_research_extract_codes_days_and_ages(spark):
    t = hospital(spark)
    code = {p: hmac.new(b"made-up secret", str(p).encode(), hashlib.sha256).hexdigest() for p in (1, 2, 4, 5)}
    got = records.research_extract(t["appointment"], t["person"], "made-up secret")
    assert got.columns == ["patient_code", "day", "age", "sex"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(code[1], 0, 23, "f"), (code[1], 51, 24, "f"), (code[1], 51, 24, "f"), (code[2], 0, 90, "m"),
         (code[4], 0, None, None), (code[5], 0, None, "m")], key=repr)
    with pytest.raises(ValueError):
        records.research_extract(t["appointment"], t["person"], "")


def test_record_jobs_cover_whole_tables(spark, root, duck):
    assert jobs.patient_records(spark, root).count() == duck.execute("SELECT count(*) FROM patient").fetchone()[0]
    visits = duck.execute("SELECT count(DISTINCT app_id) FROM appointment WHERE patient_id IS NOT NULL").fetchone()[0]
    assert jobs.research_extract(spark, root).count() == visits
