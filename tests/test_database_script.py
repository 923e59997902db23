"""The exported SQL script, replayed into an empty embedded database."""

from __future__ import annotations

import datetime as dt
import gzip
import tempfile
from pathlib import Path

import duckdb
import pytest

from clinic_analytics import jobs
from clinic_analytics.schema import LOAD_ORDER, TABLES
from clinic_analytics.sources.export import create_statement, write_database_script

AT = dt.datetime(2026, 2, 1, 9, 30)

# One made-up hospital: every table has a row, and one note holds line breaks and quotes.
ROWS = {
    "person": [(i, None, None, "Mara", "O'Tan", dt.date(1980, 1, 1), "f") for i in (1, 2, 3)],
    "patient": [(1,)],
    "staff": [(2, "doctor", 3, 50000), (2, "nurse", 3, 100)],
    "medicine": [(5, 100, "syrup", None)],
    "service": [(6, "scan", None, 1000)],
    "appointment": [(1, AT, "101", 1, 2, None, 3)],
    "medical_chart": [(1, "2020-01-01")],
    "report": [(1, 1, 2, None, AT, "it's\nfine\r\n")],
    "med_order": [(7, 2)],
    "order_medicine": [(1, 7, 5)],
    "order_service": [(1, 7, 6)],
    "invoice": [(7, 1, AT, AT, 3, 1100)],
}


def replay(con, folder):
    for part in sorted(Path(folder).glob("part-*")):
        for line in part.read_text().split("\n"):
            if line:
                con.execute(line)


def test_script_rebuilds_all_tables_with_their_rules(spark):
    tables = {n: spark.createDataFrame(rows, TABLES[n].schema) for n, rows in ROWS.items()}
    folders = write_database_script(tables, tempfile.mkdtemp(prefix="script-test-"))
    assert [f.rsplit("-", 1)[1] for f in folders] == ["schema", *LOAD_ORDER]
    con = duckdb.connect()
    for folder in folders:
        replay(con, folder)
    for name, rows in ROWS.items():
        assert sorted(con.execute(f"SELECT * FROM {name}").fetchall()) == sorted(rows)
    for broken in ("INSERT INTO patient VALUES (1)", "INSERT INTO patient VALUES (99)", "INSERT INTO patient VALUES (NULL)"):
        with pytest.raises(duckdb.ConstraintException):
            con.execute(broken)


def test_raw_tables_are_exported_whole(spark, duck):
    from conftest import data_dir

    root = data_dir("odd")
    got = {r["part"].split("-", 1)[1]: r["statements"] for r in jobs.database_script(spark, root).collect()}
    assert got.pop("schema") == len(LOAD_ORDER)
    assert got == {n: spark.read.parquet(f"{root}/{n}.parquet").count() for n in LOAD_ORDER}


def test_declared_lengths_and_mysql_types():
    types = {f.name: f.dataType for f in TABLES["report"].schema.fields}
    assert "create_time DATETIME(6) NOT NULL, results_of_consultation LONGTEXT NOT NULL" in create_statement("report", types, "mysql")
    types = {f.name: f.dataType for f in TABLES["person"].schema.fields}
    assert "surname VARCHAR(20) NOT NULL" in create_statement("person", types)
    assert "NOT NULL" not in create_statement("person", types, constraints=False)


def test_script_of_all_tables_is_compressed(spark, tmp_path):
    from conftest import data_dir

    jobs.database_script(spark, data_dir("sf0.001"), str(tmp_path))
    parts = [p for p in tmp_path.glob("*/part-*")]
    assert parts and all(p.suffix == ".gz" for p in parts)
    assert gzip.decompress(next(tmp_path.glob("*-patient/part-*")).read_bytes()).startswith(b"INSERT INTO patient (person_id) VALUES (")
