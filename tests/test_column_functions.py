"""Column functions against plain-Python statements of the same rules, on generated inputs."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import completed_years
from clinic_analytics.functions.text import ID_NUMBER_PATTERN, PHONE_PATTERN, address_parts, canonical_room

SETTINGS = settings(max_examples=5, deadline=None)


def python_years(birth: dt.date, on: dt.date) -> int:
    return on.year - birth.year - ((on.month, on.day) < (birth.month, birth.day))


@SETTINGS
@given(st.lists(st.tuples(st.dates(dt.date(1900, 1, 1), dt.date(2030, 12, 31)), st.dates(dt.date(1900, 1, 1), dt.date(2030, 12, 31))), min_size=1, max_size=200))
def test_completed_years(spark, pairs):
    df = spark.createDataFrame(pairs, "b date, d date")
    got = [r[0] for r in df.select(completed_years(F.col("b"), F.col("d"))).collect()]
    assert got == [python_years(b, d) for b, d in pairs]


def python_room(label):
    if label is None:
        return None
    base = label.strip(" \t\n\r\f\v").lower()
    base = re.sub(r"^(room|rm)[ \t\n\r\f\v]*", "", base)
    if base in ("er", "e.r.", "emergency"):
        return "ER"
    return base or None


ROOM_PARTS = st.sampled_from(["", " ", "  ", "Room ", "room", "rm", "RM ", "ER", "er", "E.R.", "Emergency", "214", "3", "b12", "\t"])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.builds(lambda a, b, c: a + b + c, ROOM_PARTS, ROOM_PARTS, ROOM_PARTS)), min_size=1, max_size=200))
def test_canonical_room(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "room string")
    got = [r[0] for r in df.select(canonical_room(F.col("room"))).collect()]
    assert got == [python_room(x) for x in labels]


def python_address(address):
    if address is None:
        return (None,) * 4
    parts = address.split(", ")
    if len(parts) >= 3 and re.fullmatch(r"[A-Z]{2} [0-9]{5}", parts[-1]):
        return ", ".join(parts[:-2]), parts[-2], parts[-1][:2], parts[-1][3:]
    return (None,) * 4


ADDRESS_PARTS = st.sampled_from(["12 Elm St", "PO Box 3", "Apt. 4", "Bo", "New Town", "MA 02115", "ma 02115", "MA 0211", "", "X"])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(ADDRESS_PARTS, min_size=1, max_size=5).map(", ".join)), min_size=1, max_size=200))
def test_address_parts(spark, addresses):
    df = spark.createDataFrame([(a,) for a in addresses], "address string")
    parts = address_parts(F.col("address"))
    got = [tuple(r) for r in df.select(*[parts[k] for k in ("street", "city", "state", "zip")]).collect()]
    assert got == [python_address(a) for a in addresses]


TEXT_PARTS = st.sampled_from(["912-34-5678", "1912-34-5678", "555-1234", "555-12345", "x555-0000", " ", "note", "7", "-", "12-34-5678"])


@SETTINGS
@given(st.lists(st.lists(TEXT_PARTS, min_size=0, max_size=6).map("".join), min_size=1, max_size=200))
def test_redaction_patterns(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    masked = F.regexp_replace(F.regexp_replace("t", ID_NUMBER_PATTERN, "[ID]"), PHONE_PATTERN, "[PHONE]")
    got = [r[0] for r in df.select(masked).collect()]
    want = [re.sub(PHONE_PATTERN, "[PHONE]", re.sub(ID_NUMBER_PATTERN, "[ID]", t)) for t in texts]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 500), st.integers(0, 10_000)), max_size=150, unique_by=lambda x: x[0]))
def test_running_max_before_matches_prefix_maximum(spark, rows):
    from clinic_analytics.operators.ordered import running_max_before

    df = spark.createDataFrame(rows, "k long, v long")
    got = {r["k"]: r["mark"] for r in running_max_before(df, "k", "v").collect()}
    ordered = sorted(rows)
    want, best = {}, None
    for k, v in ordered:
        want[k] = best
        best = v if best is None else max(best, v)
    assert got == want


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(1, 10_000), st.integers(0, 20)), min_size=1, max_size=150, unique_by=lambda x: x[0]),
    st.integers(1, 7),
    st.integers(0, 100),
)
def test_dense_index_follows_the_order_without_gaps(spark, rows, partitions, start):
    from clinic_analytics.operators.indexing import dense_index

    df = spark.createDataFrame(rows, "k long, t long").repartition(partitions)
    got = {r["k"]: r["_row"] for r in dense_index(df, [F.col("t"), F.col("k")], start).collect()}
    want = {k: start + i for i, (t, k) in enumerate(sorted((t, k) for k, t in rows))}
    assert got == want


BASE = dt.datetime(2024, 1, 1)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 60 * 24 * 90)), min_size=1, max_size=150))
def test_previous_row_and_episodes_match_python(spark, visits):
    from clinic_analytics.operators.ordered import gap_episodes, previous_row

    rows = [(i + 1, p, BASE + dt.timedelta(minutes=m * 7)) for i, (p, m) in enumerate(visits)]
    df = spark.createDataFrame(rows, "app_id long, patient_id long, app_time timestamp_ntz")
    got = {r["app_id"]: (r["prev_app_id"], r["prev_app_time"]) for r in previous_row(df, "patient_id", "app_time", "app_id").collect()}
    want = {}
    by_patient = {}
    for app_id, p, t in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        prev = by_patient.get(p)
        want[app_id] = (prev[0], prev[1]) if prev else (None, None)
        by_patient[p] = (app_id, t)
    assert got == want

    days = df.groupBy("patient_id", F.to_date("app_time").alias("_day")).agg(
        F.min("app_time").alias("_first"), F.max("app_time").alias("_last")
    )
    episodes = {(r["patient_id"], r["_day"]): r["episode"] for r in gap_episodes(days, "patient_id", 30 * 86400).collect()}
    expected, last, number = {}, {}, {}
    for _, p, t in sorted(rows, key=lambda r: (r[1], r[2])):
        if p not in last or (t - last[p]).total_seconds() > 30 * 86400:
            number[p] = number.get(p, 0) + 1
        last[p] = t
        expected[(p, t.date())] = number[p]
    assert episodes == expected
