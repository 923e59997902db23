"""Write paths on small made-up tables: appends, merges, resumable loads, ingest and export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest

from clinic_analytics.plans import loading
from clinic_analytics.schema import TABLES
from clinic_analytics.sources.export import insert_statements, write_insert_statements
from clinic_analytics.sources.tables import SchemaMismatchError

APPOINTMENT = TABLES["appointment"].schema


def _apps(spark, rows):
    return spark.createDataFrame(
        [(a, dt.datetime(2026, 2, 1, 9) + dt.timedelta(hours=a or 0), r, p, d, n, c) for a, r, p, d, n, c in rows], APPOINTMENT
    )


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="loading-test-")


@pytest.fixture()
def parents(spark):
    patient = spark.createDataFrame([(100,), (101,)], TABLES["patient"].schema)
    staff = spark.createDataFrame(
        [(1, "doctor", 3, 50000), (2, "nurse", 3, 30000), (3, "receptionist", 3, 30000)], TABLES["staff"].schema
    )
    return patient, staff


def test_append_is_all_or_nothing(spark, scratch, parents):
    patient, staff = parents
    stored = f"{scratch}/appointment"
    _apps(spark, [(1, "101", 100, 1, 2, 3)]).write.parquet(stored)
    good = _apps(spark, [(2, "102", 100, 1, None, 3), (3, "ER", 101, 1, 2, None)])
    first = loading.append_appointment_batch(spark, good, stored, patient, staff).first()
    assert (first["batch_rows"], first["violating_rows"], first["accepted"]) == (2, 0, True)
    assert sorted(r[0] for r in spark.read.parquet(stored).select("app_id").collect()) == [1, 2, 3]
    again = loading.append_appointment_batch(spark, good, stored, patient, staff).first()
    assert (again["violating_rows"], again["accepted"]) == (2, False)
    bad = _apps(
        spark,
        [(4, "103", 100, 1, 2, 3), (5, "104", 999, 1, 2, 3), (6, "105", 100, 2, 2, 3), (7, "x" * 51, 100, 1, 2, 3),
         (8, "106", 100, 1, 2, 3), (8, "106", 100, 1, 2, 3)],
    )
    result = loading.append_appointment_batch(spark, bad, stored, patient, staff).first()
    assert (result["batch_rows"], result["violating_rows"], result["accepted"]) == (6, 5, False)
    assert spark.read.parquet(stored).count() == 3


def test_merge_is_idempotent_and_independent_of_cuts(spark, scratch):
    rows = [(i, "1%02d" % (i % 7), 100, 1, None, None) for i in range(1, 40)]
    rows += [(5, "105", 100, 1, None, None), (17, "103", 100, 1, None, None)]  # re-sent copies
    feed = _apps(spark, rows).repartition(3)
    want = sorted(map(tuple, feed.dropDuplicates(["app_id"]).collect()))
    for batches in (1, 4, 10):
        got = loading.merge_appointment_feed(spark, feed, f"{scratch}/merge-{batches}", batches)
        assert sorted(map(tuple, got.collect())) == want
    again = loading.merge_appointment_feed(spark, feed, f"{scratch}/merge-10", 10)
    assert sorted(map(tuple, again.collect())) == want
    changed = _apps(spark, rows[:39] + [(5, "999", 101, 1, None, None)]).coalesce(1)
    latest = {r["app_id"]: r["room"] for r in loading.merge_appointment_feed(spark, changed, f"{scratch}/merge-c", 4).collect()}
    assert latest[5] == "999" and len(latest) == 39


def test_resumed_load_equals_unbroken_load(spark, scratch):
    rows = [(i, "2%02d" % (i % 9), 100, 1, None, None) for i in range(1, 60)]
    rows += [(3, "203", 100, 1, None, None), (44, "208", 100, 1, None, None)]  # re-sent copies
    feed = _apps(spark, rows)

    class Stop(Exception):
        pass

    def stop_at_four(batch):
        if batch == 4:
            raise Stop()

    table, progress = f"{scratch}/load", f"{scratch}/load-progress"
    with pytest.raises(Stop):
        loading.resume_appointment_load(spark, feed, table, progress, batches=10, after_write=stop_at_four)
    resumed = loading.resume_appointment_load(spark, feed, table, progress, batches=10)
    unbroken = loading.resume_appointment_load(spark, feed, f"{scratch}/load2", f"{scratch}/p2", batches=10)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, unbroken.collect()))
    assert resumed.count() == resumed.select("app_id").distinct().count() == 59


def test_ingest_fails_on_schema_mismatch(spark, scratch):
    src = f"{scratch}/src"
    for name in loading.LOAD_ORDER:
        spark.createDataFrame([], TABLES[name].schema).write.parquet(f"{src}/{name}.parquet")
    bad = f"{src}/staff.parquet"
    spark.createDataFrame([(1, "doctor", "3", 1)], "person_id long, role string, length_of_service string, salary int").write.mode(
        "overwrite"
    ).parquet(bad)
    with pytest.raises(SchemaMismatchError):
        loading.ingest_hospital_tables(spark, src, f"{scratch}/out")


def test_ingest_counts_and_rerun(spark, scratch):
    src = f"{scratch}/src"
    for name in loading.LOAD_ORDER:
        spark.createDataFrame([], TABLES[name].schema).write.parquet(f"{src}/{name}.parquet")
    _apps(spark, [(1, "101", 100, 1, 2, 3), (1, "101", 100, 1, 2, 3), (2, "102", 100, 1, 2, 3)]).write.mode(
        "overwrite"
    ).parquet(f"{src}/appointment.parquet")
    spark.createDataFrame([(100, "2020-02-30"), (101, " 2020-02-03 10:00:00"), (102, None)], TABLES["medical_chart"].schema).write.mode(
        "overwrite"
    ).parquet(f"{src}/medical_chart.parquet")
    out = f"{scratch}/out"
    first = {r["table_name"]: tuple(r)[1:] for r in loading.ingest_hospital_tables(spark, src, out).collect()}
    assert first["appointment"] == (3, 1, 0, 2)
    assert first["medical_chart"] == (3, 0, 1, 2)
    assert spark.read.parquet(f"{out}/quarantine/medical_chart").collect()[0]["start_date_raw"] == "2020-02-30"
    assert "app_month" in spark.read.parquet(f"{out}/appointment.parquet").columns
    second = {r["table_name"]: tuple(r)[1:] for r in loading.ingest_hospital_tables(spark, src, out).collect()}
    assert first == second


def test_insert_statements_escape_and_nulls(spark, scratch):
    # A made-up person with a quote in the surname and no address.
    person = spark.createDataFrame(
        [(7, None, None, "Ana", "O'Neil", dt.date(1980, 2, 3), "f"), (8, "912-34-5678", "1 Elm St, Bo, MA 02115", "Zoë", "Øster", dt.date(1979, 1, 1), "m")],
        TABLES["person"].schema,
    )
    got = sorted(r[0] for r in insert_statements(person, "person").collect())
    assert got[0] == (
        "INSERT INTO person (person_id, ssn, address, name, surname, date_of_birth, sex) "
        "VALUES (7, NULL, NULL, 'Ana', 'O''Neil', '1980-02-03', 'f');"
    )
    assert got[1].endswith("'Zoë', 'Øster', '1979-01-01', 'm');")
    orders = spark.createDataFrame([(1, 5)], TABLES["med_order"].schema)
    assert insert_statements(orders, "order", "mysql").first()[0].startswith("INSERT INTO `order` (order_id, doc_id)")
    path = f"{scratch}/statements"
    write_insert_statements(insert_statements(person, "person"), path)
    lines = sorted(line for f in os.listdir(path) if f.startswith("part-") for line in open(f"{path}/{f}").read().splitlines())
    assert lines == got


def test_surrogate_ids_are_dense_after_the_stored_maximum(spark):
    stored = _apps(spark, [(10, "1", 100, 1, None, None), (30, "1", 100, 1, None, None)])
    new = spark.createDataFrame(
        [(a, dt.datetime(2026, 3, 1) + dt.timedelta(minutes=m), "1", 100, 1, None, None) for a, m in [(99, 5), (50, 5), (70, 1), (99, 5)]],
        APPOINTMENT,
    ).repartition(3)
    got = sorted((r["new_id"], r["app_id"]) for r in loading.assign_surrogate_ids(new, stored).collect())
    assert got == [(31, 70), (32, 50), (33, 99)]


def test_late_entries_flag_rows_behind_the_running_mark(spark):
    from clinic_analytics.streaming.feed import with_lateness

    rows = [(1, "2026-01-01"), (2, "2026-03-01"), (3, "2026-01-10"), (4, "2026-03-05"), (5, "2026-02-20")]
    df = spark.createDataFrame([(a, dt.datetime.fromisoformat(t), "1", 1, 1, None, None) for a, t in rows], APPOINTMENT)
    got = {r["app_id"]: (r["late"], r["mark"]) for r in with_lateness(df, 45).collect()}
    assert got[3] == (True, dt.datetime(2026, 3, 1))
    assert got[5][0] is False and got[1] == (False, None)


def test_copies_are_removed_after_unions(spark, scratch, root):
    from clinic_analytics.operators.core import unique_appointments
    from clinic_analytics.sources.tables import open_tables

    out = f"{scratch}/typed"
    loading.ingest_hospital_tables(spark, root, out)
    typed = open_tables(spark, out)["appointment"]
    raw = open_tables(spark, root)["appointment"]
    both = typed.select(raw.columns).union(raw)
    assert unique_appointments(both, "doctor_id").count() == raw.select("app_id").distinct().count()


def test_resumed_load_takes_in_a_grown_feed(spark, scratch):
    rows = spark.range(1, 201).selectExpr(
        "id app_id", "timestamp_ntz'2026-01-01 08:00:00' app_time", "'101' room",
        "id patient_id", "1L doctor_id", "cast(null as long) nurse_id", "cast(null as long) rec_id",
    )

    def stop(batch):
        if batch == 3:
            raise RuntimeError("stopped")

    table, progress = f"{scratch}/grown", f"{scratch}/grown-progress"
    with pytest.raises(RuntimeError):
        loading.resume_appointment_load(spark, rows.where("app_id <= 100"), table, progress, after_write=stop)
    loaded = loading.resume_appointment_load(spark, rows, table, progress)
    assert sorted(r.app_id for r in loaded.collect()) == list(range(1, 201))


def test_load_reads_the_feed_before_its_first_batch(spark, scratch):
    _apps(spark, [(k, "1", k, 1, None, None) for k in range(30)]).coalesce(1).write.parquet(f"{scratch}/feed")
    feed, written = spark.read.parquet(f"{scratch}/feed"), []

    def after_write(batch):
        written.append(batch)
        for part in Path(f"{scratch}/feed").glob("*.parquet"):
            part.write_bytes(b"")  # made up: the feed is gone

    loaded = loading.resume_appointment_load(spark, feed, f"{scratch}/table", f"{scratch}/progress", after_write=after_write)
    assert sorted(r.app_id for r in loaded.collect()) == list(range(30)) and written == list(range(10))


def test_load_of_missing_and_repeated_keys(spark, scratch):
    """Made-up rows: each batch keeps one row without a key, and the last one more; of a repeated key the first batch's row counts."""
    rows = [(k, "a", k, 1, None, None) for k in range(20)]
    for k in (1, 2, 3, 9):
        rows[k] = (None, "a", k, 1, None, None)
    rows[15] = (5, "b", 5, 1, None, None)
    _apps(spark, rows).coalesce(1).write.parquet(f"{scratch}/odd")
    feed = spark.read.parquet(f"{scratch}/odd")

    def stop(batch):
        if batch == 1:
            raise RuntimeError("stopped")

    keys = sorted({r[0] for r in rows} - {None})
    whole = loading.resume_appointment_load(spark, feed, f"{scratch}/odd-1", f"{scratch}/odd-progress-1").collect()
    with pytest.raises(RuntimeError):
        loading.resume_appointment_load(spark, feed, f"{scratch}/odd-2", f"{scratch}/odd-progress-2", after_write=stop)
    resumed = loading.resume_appointment_load(spark, feed, f"{scratch}/odd-2", f"{scratch}/odd-progress-2").collect()
    for found, keyless in ((whole, 4), (resumed, 5)):
        assert sorted(r.app_id for r in found if r.app_id is not None) == keys
        assert {r.room for r in found} == {"a"} and sum(r.app_id is None for r in found) == keyless
    empty = loading.resume_appointment_load(spark, feed.where("false"), f"{scratch}/none", f"{scratch}/none-progress")
    assert empty.columns == feed.columns and empty.count() == 0


def test_file_order_follows_names_and_rows(spark, scratch):
    from clinic_analytics.operators.indexing import file_order_index

    for k, n in enumerate((5, 4000, 300)):
        spark.range(k * 10_000, k * 10_000 + n).coalesce(1).write.parquet(f"{scratch}/parts/p={k}")
    feed = spark.read.parquet(f"{scratch}/parts/p=1")
    assert [r.id for r in file_order_index(feed).orderBy("_row").collect()] == list(range(10_000, 14_000))


def test_line_breaks_stay_in_exported_values(spark, scratch):
    from clinic_analytics.sources.export import insert_statements, write_insert_statements

    statements = insert_statements(spark.createDataFrame([(1, "a\nb")], "id long, note string"), "t")
    assert statements.first()[0] == "INSERT INTO t (id, note) VALUES (1, 'a\nb');"
    write_insert_statements(statements, f"{scratch}/lines")
    assert [r[0] for r in spark.read.text(f"{scratch}/lines").collect()] == ["INSERT INTO t (id, note) VALUES (1, 'a'||chr(10)||'b');"]


def test_reports_agree_on_raw_and_ingested_tables(spark, scratch, root):
    from clinic_analytics import jobs

    out = f"{scratch}/typed"
    loading.ingest_hospital_tables(spark, root, out)
    for name in ("doctor_slot_load", "monthly_income", "reports_before_chart_start", "visit_intervals", "audit_foreign_keys"):
        raw = sorted(map(tuple, getattr(jobs, name)(spark, root).collect()))
        typed = sorted(map(tuple, getattr(jobs, name)(spark, out).collect()))
        if name == "audit_foreign_keys":
            raw = [r for r in raw if r[0] not in ("report", "appointment")]
            typed = [r for r in typed if r[0] not in ("report", "appointment")]
        assert raw == typed, name


def test_conform_types_rejects_only_values_that_do_not_convert(spark, scratch):
    from clinic_analytics.sources.text import read_delimited

    # Made-up export rows: a quoted key, a numeric room, a timestamp where a date is declared,
    # and an impossible calendar day.
    lines = [
        "chart_id,start_date",
        '"63",2001-02-03',
        "64,2001-02-03 10:00:00",
        "65,2001-02-30",
        "x,2001-02-03",
    ]
    path = f"{scratch}/charts.csv"
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    accepted, rejected = read_delimited(spark, path, "medical_chart")
    assert sorted(map(tuple, accepted.collect())) == [(63, "2001-02-03"), (64, "2001-02-03 10:00:00"), (65, "2001-02-30")]
    assert [tuple(r) for r in rejected.collect()] == [("x", "2001-02-03", ["chart_id"])]
    apps = spark.createDataFrame(
        [("7", dt.datetime(2024, 1, 1, 9), 14, "100", None, None, None), ("8", dt.datetime(2024, 1, 1, 9), 15, "y", None, None, None)],
        "app_id string, app_time timestamp_ntz, room int, patient_id string, doctor_id string, nurse_id string, rec_id string",
    )
    ok, bad = quality_conform(apps, "appointment")
    assert [(r["app_id"], r["room"], r["patient_id"]) for r in ok.collect()] == [(7, "14", 100)]
    assert [r["failed_columns"] for r in bad.collect()] == [["patient_id"]]
    dates = spark.createDataFrame([(1, dt.datetime(2001, 2, 3, 10, 0)), (2, None)], "person_id long, date_of_birth timestamp")
    ok, bad = quality_conform(dates, "person")
    assert [r["date_of_birth"] for r in ok.orderBy("person_id").collect()] == [dt.date(2001, 2, 3), None]
    assert bad.count() == 0


def quality_conform(df, name):
    from clinic_analytics.plans.quality import conform_types

    return conform_types(df, name)


def test_written_tables_read_back_with_their_declared_schemas(spark, scratch):
    from clinic_analytics.plans import generate
    from clinic_analytics.schema import EXTENDED_ORDER, LOAD_ORDER
    from clinic_analytics.sources.tables import read_table
    from clinic_analytics.sources.writers import write_tables

    tables = generate.generate(spark, scale=0.0005, seed=9, extended=True)
    write_tables(tables, f"{scratch}/all")
    for name in LOAD_ORDER + EXTENDED_ORDER:
        back = read_table(spark, f"{scratch}/all", name)
        assert back.count() == tables[name].count(), name
    assert "app_month" in read_table(spark, f"{scratch}/all", "appointment").columns


def test_time_windows_prune_month_partitions_of_ingested_tables(spark, scratch, root):
    from clinic_analytics import jobs

    out = f"{scratch}/typed"
    loading.ingest_hospital_tables(spark, root, out)
    plan = jobs.doctor_slot_load(spark, out)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line and "appointment" in line]
    assert scan and "app_month" in scan[0].split("PartitionFilters:")[1].split("PushedFilters:")[0]


def test_append_rows_checks_any_declared_table(spark, scratch):
    med_order = spark.createDataFrame([(1, 5), (2, 5)], TABLES["med_order"].schema)
    medicine = spark.createDataFrame([(10, 100, "a", None)], TABLES["medicine"].schema)
    tables = {"med_order": med_order, "medicine": medicine}
    path = f"{scratch}/order_medicine"
    good = spark.createDataFrame([(1, 1, 10), (2, 2, 10), (3, None, None)], TABLES["order_medicine"].schema)
    first = loading.append_rows(spark, good, path, "order_medicine", tables).first()
    assert (first["batch_rows"], first["violating_rows"], first["accepted"]) == (3, 0, True)
    bad = spark.createDataFrame([(4, 9, 10), (5, 1, 99), (6, 1, 10)], TABLES["order_medicine"].schema)
    second = loading.append_rows(spark, bad, path, "order_medicine", tables).first()
    assert (second["violating_rows"], second["accepted"]) == (2, False)
    assert spark.read.parquet(path).count() == 3
    # Made-up raw rows: a key that is not a number and a name over its length limit.
    raw = spark.createDataFrame(
        [("7", None, None, "Ana", "Lund", "1980-01-01", "f"), ("x8", None, None, "Ivo", "Moss", "1980-01-01", "m"),
         ("9", None, None, "A" * 21, "Moss", "1980-01-01", "m")],
        ", ".join(f"{c} string" for c in TABLES["person"].column_names),
    )
    third = loading.append_rows(spark, raw, f"{scratch}/person", "person", {}).first()
    assert (third["batch_rows"], third["violating_rows"], third["accepted"]) == (3, 2, False)


def test_views_and_qualifications_of_generated_tables(spark, scratch):
    from clinic_analytics import jobs
    from clinic_analytics.plans import generate
    from clinic_analytics.schema import EXTENDED_ORDER, LOAD_ORDER
    from clinic_analytics.sources.tables import register_views
    from clinic_analytics.sources.writers import write_tables

    tables = generate.generate(spark, scale=0.0005, seed=4, extended=True)
    write_tables(tables, f"{scratch}/gen")
    register_views(spark, f"{scratch}/gen", LOAD_ORDER + EXTENDED_ORDER)
    assert spark.sql("SELECT count(*) FROM appointment").first()[0] == tables["appointment"].count()
    assert jobs.qualification_coverage(spark, f"{scratch}/gen").count() > 0


def test_unknown_references_are_flagged_on_their_own_rows(spark, parents):
    from clinic_analytics.plans.quality import appointment_violations

    patient, staff = parents
    rows = [(1, "1", 100, 1, 2, 3), (2, "1", 999, 1, 3, None), (3, "1", None, 2, None, 1), (None, "1", 999, 1, None, None),
            (None, "1", 100, 1, None, None), (4, "1", 100, 1, None, None), (4, " ", 100, 1, None, None)]
    at = dt.datetime(2026, 2, 1)
    df = spark.createDataFrame([(a, at, *rest) for a, *rest in rows], APPOINTMENT)
    got = sorted(((r["app_id"], r["room"], r["patient_id"], sorted(r["reasons"])) for r in appointment_violations(df, patient, staff).collect()), key=repr)
    assert got == sorted([
        (1, "1", 100, []), (2, "1", 999, ["unknown_nurse", "unknown_patient"]),
        (3, "1", None, ["missing_patient", "unknown_doctor", "unknown_receptionist"]), (None, "1", 999, ["unknown_patient"]),
        (None, "1", 100, []), (4, "1", 100, ["repeated_key"]), (4, " ", 100, ["empty_room", "repeated_key"])], key=repr)
