"""Streaming jobs over small made-up feeds that arrive in several files, with a restart."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from clinic_analytics.schema import TABLES
from clinic_analytics.streaming import feed as streams


def visits(n: int, seed: int) -> list[tuple]:
    """Visits an hour apart in order of entry, one in ten entered 60 days late."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 1)
    return [
        (i, start + dt.timedelta(hours=i) - dt.timedelta(days=60 if rng.random() < 0.1 else 0), "1", i % 5, i % 3, None, None)
        for i in range(n)
    ]


def run_in_parts(spark, rows, parts, start):
    """Land the rows as ``parts`` files and restart the query after each half."""
    folder = tempfile.mkdtemp(prefix="stream-test-")
    size = -(-len(rows) // parts)
    pieces = [rows[i : i + size] for i in range(0, len(rows), size)]
    for half in (pieces[: parts // 2], pieces[parts // 2 :]):
        for piece in half:
            spark.createDataFrame(piece, TABLES["appointment"].schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        start(streams.read_feed(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return f"{folder}/out"


@pytest.mark.parametrize("shuffled", [False, True])
def test_late_and_on_time_rows_are_disjoint_and_complete(spark, shuffled):
    rows = visits(240, 3)
    want, mark = {}, None
    for r in rows:
        if mark and mark - r[1] > dt.timedelta(days=45):
            want[r[0]] = mark
        mark = max(mark or r[1], r[1])
    sent = rows + rows[:20]
    if shuffled:
        random.Random(5).shuffle(sent)
    out = run_in_parts(spark, sent, 8, streams.start_late_entry_log)
    late = {r["app_id"]: r["mark"] for r in streams.read_late_entries(spark, out).collect()}
    on_time = [r["app_id"] for r in streams.read_on_time(spark, out).collect()]
    assert late == want and want
    assert sorted([*late, *on_time]) == list(range(240))


def test_ingest_keeps_the_first_copy_only(spark):
    rows = visits(60, 1)
    out = run_in_parts(spark, rows + rows[::7], 4, streams.start_appointment_ingest)
    assert sorted(r["app_id"] for r in spark.read.parquet(out).collect()) == list(range(60))


def test_daily_counts_follow_late_rows(spark):
    rows = visits(60, 1)
    out = run_in_parts(spark, rows + rows[::7], 4, streams.start_doctor_daily_counts)
    want = {}
    for r in rows:
        want[r[4], r[1].date()] = want.get((r[4], r[1].date()), 0) + 1
    assert {(r["doctor_id"], r["day"]): r["appointments"] for r in streams.read_daily_counts(spark, out).collect()} == want


def test_state_has_no_more_partitions_than_keep_the_cores_busy(spark):
    before = spark.conf.get(streams.PARTITIONS)
    spark.conf.set(streams.PARTITIONS, "500")
    try:
        folder = tempfile.mkdtemp(prefix="stream-test-")
        spark.createDataFrame(visits(9, 1), TABLES["appointment"].schema).write.parquet(f"{folder}/in")
        query = streams.start_appointment_ingest(streams.read_feed(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/checkpoint")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] <= streams.PER_CORE * spark.sparkContext.defaultParallelism
        assert spark.conf.get(streams.PARTITIONS) == "500"
    finally:
        spark.conf.set(streams.PARTITIONS, before)


def test_late_entries_need_only_the_times(spark):
    """Nothing but ids and times is sorted and kept to find late rows."""
    rows = [(r[0], r[1]) for r in visits(30, 3)]
    times = spark.createDataFrame(rows, "app_id long, app_time timestamp_ntz")
    found = streams.with_lateness(times)
    assert found.columns == ["app_id", "app_time", "mark", "lag_days", "late"]
    assert sorted(r["app_id"] for r in found.collect()) == list(range(30))
