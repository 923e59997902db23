"""Boundary cases of the report rules on small hand-built tables.

All names, ids and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinic_analytics.plans import quality, reports
from clinic_analytics.schema import TABLES

AS_OF = dt.date(2024, 2, 15)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def apps(spark, rows):
    """rows: (app_id, app_time, patient_id, doctor_id, nurse_id)."""
    full = [(a, ts(t), "101", p, d, n, None) for a, t, p, d, n in rows]
    return spark.createDataFrame(full, TABLES["appointment"].schema)


def people(spark, rows):
    """rows: (person_id, name, surname, date_of_birth)."""
    full = [(i, None, None, n, s, b, "f") for i, n, s, b in rows]
    return spark.createDataFrame(full, TABLES["person"].schema)


def staff(spark, rows):
    return spark.createDataFrame([(i, r, 5, 50000) for i, r in rows], TABLES["staff"].schema)


def ids(df, col="person_id"):
    return sorted(r[col] for r in df.collect())


def test_initials_rule_is_exclusive_and_case_sensitive(spark):
    b = dt.date(1980, 1, 1)
    person = people(
        spark,
        [(1, "Mara", "Tan", b), (2, "Ada", "Lund", b), (3, "Mara", "Lund", b), (4, "Ada", "Tan", b),
         (5, "mara", "Tan", b), (6, None, "Lund", b), (7, " Mara", "Tan", b)],
    )
    assert ids(reports.name_prefix_xor(person)) == [1, 2]


def test_last_visit_staff_uses_whole_last_day(spark):
    b = dt.date(1980, 1, 1)
    person = people(spark, [(10, "Mara", "Tan", b), (11, "Lev", "Moss", b), (12, "Lev", "Berg", b), (13, "Ivo", "Lund", b)])
    appointment = apps(
        spark,
        [
            (1, "2024-01-09 10:00:00", 7, 12, None),  # the day before: doctor 12 matches but is not on the last day
            (2, "2024-01-10 09:00:00", 7, 11, 10),
            (3, "2024-01-10 15:00:00", 7, 13, 10),  # the same nurse again
            (4, "2024-01-10 15:00:00", 7, 13, 10),
            (5, "2024-01-10 16:00:00", None, 12, None),  # no patient: ignored
        ],
    )
    got = reports.last_visit_staff(appointment, person, patient_id=7)
    assert ids(got) == [10, 13]
    assert reports.last_visit_staff(appointment, person, patient_id=99).count() == 0
    everyone = reports.last_visit_staff_all(appointment, person)
    assert sorted((r["patient_id"], r["person_id"]) for r in everyone.collect()) == [(7, 10), (7, 13)]


def test_future_booking_counts_as_last_visit(spark):
    b = dt.date(1980, 1, 1)
    person = people(spark, [(10, "Mara", "Tan", b), (11, "Lev", "Berg", b)])
    appointment = apps(spark, [(1, "2024-01-10 09:00:00", 7, 10, None), (2, "2030-01-10 09:00:00", 7, 11, None)])
    assert ids(reports.last_visit_staff(appointment, person, patient_id=7)) == [11]


def test_doctor_slot_load_window_weeks_and_average(spark):
    b = dt.date(1980, 1, 1)
    person = people(spark, [(1, "Ada", "Tan", b), (2, "Ivo", "Moss", b)])
    st = staff(spark, [(1, "doctor"), (2, "nurse")])
    appointment = apps(
        spark,
        [
            (1, "2023-02-14 23:59:59", 50, 1, None),  # before the window
            (2, "2023-02-15 00:00:00", 50, 1, None),
            (3, "2025-01-01 10:00:00", 50, 1, None),  # no upper bound
            (4, "2023-03-07 08:00:00", 50, 1, None),
            (5, "2023-03-08 08:00:00", 50, 1, None),
            (6, "2023-03-28 08:00:00", 50, 1, None),
            (7, "2023-03-29 08:00:00", 50, 1, None),
            (8, "2023-03-03 09:10:00", 50, 1, None),
            (9, "2023-04-05 09:50:00", 50, 1, None),
            (9, "2023-04-05 09:50:00", 50, 1, None),  # a re-sent copy
            (10, "2023-05-05 09:00:00", 50, 2, None),  # a nurse's id as doctor
        ],
    )
    rows = reports.doctor_slot_load(appointment, st, person, AS_OF).collect()
    slots = {(r["week"], r["hour"]): r["count"] for r in rows}
    assert slots == {(3, 0): 1, (1, 10): 1, (1, 8): 1, (2, 8): 1, (4, 8): 1, (5, 8): 1, (1, 9): 2}
    assert [(r["person_id"], r["week"], r["hour"]) for r in rows] == sorted(
        (r["person_id"], r["week"], r["hour"]) for r in rows
    )
    nine = [r for r in rows if (r["week"], r["hour"]) == (1, 9)][0]
    assert nine["avg"] == pytest.approx(2 / 365)


@pytest.mark.parametrize(
    "days,expected",
    [
        (["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-28"], [5]),
        (["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-29"], []),
        (["2023-12-31", "2024-01-08", "2024-01-15", "2024-01-28"], []),
    ],
)
def test_frequent_patients_four_weeks(spark, days, expected):
    b = dt.date(1980, 1, 1)
    person = people(spark, [(5, "Ada", "Tan", b)])
    rows = []
    for i, d in enumerate(days):
        rows += [(2 * i, f"{d} 09:00:00", 5, 1, None), (2 * i + 1, f"{d} 10:00:00", 5, 1, None)]
    assert ids(reports.frequent_patients(apps(spark, rows), person, AS_OF)) == expected


def test_tariff_by_age_on_report_date(spark):
    person = people(
        spark,
        [(1, "A", "B", dt.date(1974, 6, 1)), (2, "A", "B", dt.date(1974, 6, 1)),
         (3, "A", "B", dt.date(1973, 6, 1)), (4, "A", "B", dt.date(1973, 6, 1)), (5, "A", "B", dt.date(1974, 2, 10))],
    )
    plan = {1: 2, 2: 3, 3: 2, 4: 3, 5: 1}
    rows, n = [], 0
    for patient, visits in plan.items():
        for _ in range(visits):
            n += 1
            rows.append((n, f"2024-01-{n:02d} 10:00:00", patient, 1, None))
    charges = {r["patient_id"]: r["sum"] for r in reports.patient_charges(apps(spark, rows), person, AS_OF).collect()}
    assert charges == {1: 400, 2: 750, 3: 800, 4: 1500, 5: 400}
    assert reports.monthly_income(apps(spark, rows), person, AS_OF).collect()[0]["sum"] == 3850


def test_leap_day_birthday_and_empty_month(spark):
    person = people(spark, [(1, "A", "B", dt.date(1972, 2, 29))])
    appointment = apps(spark, [(1, "2022-01-20 10:00:00", 1, 1, None)])
    got = reports.patient_charges(appointment, person, dt.date(2022, 2, 28)).collect()
    assert [(r["age"], r["sum"]) for r in got] == [(49, 200)]
    empty = reports.monthly_income(appointment, person, dt.date(2023, 6, 1)).collect()
    assert len(empty) == 1 and empty[0]["sum"] is None


def _yearly(spark, per_year: dict[int, int]):
    rows, n = [], 0
    for year, count in per_year.items():
        for i in range(count):
            n += 1
            rows.append((n, f"{year}-03-01 {8 + i % 10:02d}:00:00", 40, 1, None))
    return apps(spark, rows)


@pytest.mark.parametrize(
    "per_year,expected",
    [
        ({y: 10 for y in range(2015, 2025)}, [1]),
        ({**{y: 10 for y in range(2015, 2025)}, 2015: 9}, []),
        ({**{y: 5 for y in range(2015, 2025)}, 2010: 50}, [1]),
        ({**{y: 20 for y in range(2015, 2025)}, 2019: 4}, []),
        ({**{y: 20 for y in range(2015, 2025)}, 2019: 4, 2025: 5}, [1]),
        ({y: 10 for y in range(2015, 2026)}, []),
    ],
)
def test_long_serving_doctors_offsets(spark, per_year, expected):
    person = people(spark, [(1, "Ada", "Tan", dt.date(1970, 1, 1))])
    st = staff(spark, [(1, "doctor")])
    assert ids(reports.long_serving_doctors(_yearly(spark, per_year), st, person, AS_OF)) == expected


def test_length_limit_counts_characters_before_trailing_spaces(spark):
    b = dt.date(1980, 1, 1)
    person = people(spark, [(1, "A" * 20, "B", b), (2, "A" * 21, "B", b), (3, "É" * 20 + "   ", "B", b)])
    rows = quality.audit_lengths({"person": person}, names=["person"]).collect()
    assert {r["column_name"]: r["violations"] for r in rows}["name"] == 1


def test_chart_dates_conform(spark):
    charts = spark.createDataFrame(
        [(1, "2001-02-28"), (2, "2001-02-30"), (3, " 2001-03-01 10:00:00"), (4, "01.03.2001"), (5, None), (6, "")],
        TABLES["medical_chart"].schema,
    )
    got = {r["chart_id"]: (r["start_date"], r["rejected"]) for r in quality.conform_chart_start_dates(charts).collect()}
    assert got == {
        1: (dt.date(2001, 2, 28), False),
        2: (None, True),
        3: (dt.date(2001, 3, 1), False),
        4: (None, True),
        5: (None, False),
        6: (None, True),
    }


def test_values_that_end_in_a_line_break(spark):
    from clinic_analytics.functions.text import address_parts, rtrim_spaces

    person = spark.createDataFrame([(1, "912-34-5678\n", "Ann", "Lee", dt.date(1990, 1, 1))], "person_id long, ssn string, name string, surname string, date_of_birth date")
    assert quality.validate_person_records(person).first()["ssn_ok"] is False
    chart = spark.createDataFrame([(1, "2001-01-01\n")], "chart_id long, start_date string")
    assert quality.conform_chart_start_dates(chart).first()["rejected"] is True
    text = spark.createDataFrame([("1 A St, B, CA 12345\n", "ab  \n ")], "a string, b string")
    row = text.select(address_parts(F.col("a"))["state"].alias("state"), F.length(rtrim_spaces(F.col("b"))).alias("n")).first()
    assert (row["state"], row["n"]) == (None, 5)
