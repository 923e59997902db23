"""Merged registrations and archived patients: nothing is lost, and a second run finds nothing to do."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from clinic_analytics.plans import upkeep
from clinic_analytics.sources.tables import open_tables


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_merged_registrations(spark, root, tmp_path):
    t = open_tables(spark, root)
    found = {r.person_id: r for r in upkeep.merge_double_registrations(t, f"{tmp_path}/merged").collect()}
    kept = {k: r.kept_id for k, r in found.items()}
    staff = {r.person_id for r in t["staff"].collect()}
    assert kept and not staff & {*kept, *kept.values()} and not set(kept) & set(kept.values())
    after = open_tables(spark, upkeep.current_version(spark, f"{tmp_path}/merged"))
    for name, columns in upkeep.PATIENT_COLUMNS.items():
        if name == "medical_chart":
            continue
        place = [t[name].columns.index(c) for c in columns]
        want = Counter()
        for row, n in _rows(t[name]).items():
            want[tuple(kept.get(v, v) if k in place else v for k, v in enumerate(row))] += n
        assert _rows(after[name]) == (Counter(dict.fromkeys(want, 1)) if name == "patient" else want)
    visits = Counter(p for _, p in {(r.app_id, r.patient_id) for r in t["appointment"].select("app_id", "patient_id").collect()})
    assert all(r.appointments == visits[k] for k, r in found.items())
    charts = {r.chart_id: r.start_date for r in after["medical_chart"].collect()}
    before = {r.chart_id: r.start_date for r in t["medical_chart"].collect()}
    assert set(charts) == {kept.get(k, k) for k in before} and after["medical_chart"].count() == len(charts)
    touched = {*kept, *kept.values()}
    assert all(charts[k] == v for k, v in before.items() if k not in touched)
    assert after["person"].count() + len(kept) == t["person"].count()
    tables = {name: after[name] for name in ("person", *upkeep.PATIENT_COLUMNS)} | {"staff": t["staff"]}
    assert upkeep.merge_double_registrations(tables, f"{tmp_path}/again").count() == 0


def test_archived_and_kept_rows_are_the_input(spark, root, tmp_path):
    t, day = open_tables(spark, root), dt.date(2021, 7, 1)
    counts = upkeep.archive_inactive_patients(t, day, f"{tmp_path}/archive").collect()
    folder = upkeep.current_version(spark, f"{tmp_path}/archive")
    parts = {part: open_tables(spark, f"{folder}/{part}") for part in ("kept", "archived")}
    for r in counts:
        assert _rows(parts["kept"][r.table_name]) + _rows(parts["archived"][r.table_name]) == _rows(t[r.table_name])
        assert r.rows_archived == parts["archived"][r.table_name].count() > 0
    tables = {r.table_name: parts["kept"][r.table_name] for r in counts} | {"staff": t["staff"], "mail": t["mail"]}
    assert all(r.rows_archived == 0 for r in upkeep.archive_inactive_patients(tables, day, f"{tmp_path}/again").collect())
