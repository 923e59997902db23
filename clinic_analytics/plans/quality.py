"""Whole-table integrity audits and record validation.

The declared constraints (required columns, keys, references, length limits)
are not enforced by Parquet.  These jobs check them in bulk: each audit
returns one row per constraint with its violation count, zero counts
included, so a clean table is visible as such.  Each table is scanned once
per audit; all counting uses partial aggregation before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import as_date, completed_years
from clinic_analytics.functions.text import rtrim_spaces
from clinic_analytics.operators.keys import flag_orphan_references, flag_orphans, parent_keys
from clinic_analytics.schema import LOAD_ORDER, ROLE_PARENTS, TABLES
from clinic_analytics.session import checkpoint_root

Tables = Mapping[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_not_null(tables: Tables, names=LOAD_ORDER) -> DataFrame:
    """Null count of every required column: table_name, column_name, violations."""
    frames = []
    for name in names:
        spec = TABLES[name]
        counts = tables[name].agg(
            *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in spec.required]
        )
        frames.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations"))
                            for c in spec.required
                        ]
                    )
                ).alias("v")
            ).select(F.lit(name).alias("table_name"), "v.column_name", "v.violations")
        )
    return _union(frames)


def audit_primary_keys(tables: Tables, names=LOAD_ORDER) -> DataFrame:
    """Key values held by two or more rows: table_name, key_columns, violations.

    Keys with a null part are not counted.
    """
    frames = []
    for name in names:
        key = list(TABLES[name].key)
        df = tables[name]
        complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        repeated = (
            df.select(*key)
            .where(complete)
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).cast("long").alias("violations"))
        )
        frames.append(
            repeated.select(
                F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"), "violations"
            )
        )
    return _union(frames)


def audit_foreign_keys(tables: Tables, names=LOAD_ORDER) -> DataFrame:
    """Rows whose non-null reference has no parent: table_name, column_name, parent, violations.

    One pass over each child table collects all of its references; the
    (reference, value) pairs of all tables are counted in one aggregation
    (partial counts per map partition, so a hot value costs one row per
    task) and meet the union of the parents' key sets in a single anti-join.
    """
    refs = [(name, ref.column, ref.parent) for name in names for ref in TABLES[name].references]
    spark = tables[names[0]].sparkSession
    values = []
    for name in names:
        own = [r for r in TABLES[name].references]
        if not own:
            continue
        pairs = F.array(
            *[
                F.struct(F.lit(r.column).alias("column_name"), F.lit(r.parent).alias("parent"), F.col(r.column).alias("key"))
                for r in own
            ]
        )
        values.append(
            tables[name]
            .select(F.lit(name).alias("table_name"), F.explode(pairs).alias("r"))
            .select("table_name", "r.column_name", "r.parent", "r.key")
            .where(F.col("key").isNotNull())
        )
    parents = sorted({parent for _, _, parent in refs})
    keys = _union([_parent_values(tables, p) for p in parents]).distinct()
    counted = _union(values).groupBy("table_name", "column_name", "parent", "key").agg(F.count(F.lit(1)).alias("rows"))
    orphans = (
        counted.join(keys, ["parent", "key"], "left_anti")
        .groupBy("table_name", "column_name", "parent")
        .agg(F.sum("rows").cast("long").alias("violations"))
    )
    listed = spark.createDataFrame(refs, "table_name string, column_name string, parent string")
    return listed.join(orphans, ["table_name", "column_name", "parent"], "left").select(
        "table_name", "column_name", "parent", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")
    )


def _parent_values(tables: Tables, parent: str) -> DataFrame:
    """(parent, key) for every non-null key value of a parent table or staff role."""
    if parent in ROLE_PARENTS:
        rows = tables["staff"].where(F.col("role") == parent).select(F.col("person_id").alias("key"))
    else:
        rows = tables[parent].select(F.col(TABLES[parent].key[0]).alias("key"))
    return rows.where(F.col("key").isNotNull()).select(F.lit(parent).alias("parent"), "key")


def audit_lengths(tables: Tables, names=LOAD_ORDER) -> DataFrame:
    """Strings over their length limit: table_name, column_name, max_length, violations.

    Length is in characters after removing trailing spaces, as SQL compares
    character columns.
    """
    frames = []
    for name in names:
        spec = TABLES[name]
        if not spec.lengths:
            continue
        counts = tables[name].agg(
            *[
                F.count_if(F.length(rtrim_spaces(F.col(c))) > n).cast("long").alias(c)
                for c, n in spec.lengths
            ]
        )
        frames.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(c).alias("column_name"),
                                F.lit(n).cast("int").alias("max_length"),
                                F.col(c).alias("violations"),
                            )
                            for c, n in spec.lengths
                        ]
                    )
                ).alias("v")
            ).select(F.lit(name).alias("table_name"), "v.column_name", "v.max_length", "v.violations")
        )
    return _union(frames)


def appointment_violations(appointment: DataFrame, patient: DataFrame, staff: DataFrame) -> DataFrame:
    """Every appointment row with ``reasons``, the array of rules it breaks.

    Unknown references are found on narrow rows, so a doctor with a large
    share of the visits, or the many visits without a nurse, never meet in
    one task.  What is found, and the repeated keys, join the whole rows on one
    column, so these are shuffled once.
    """
    tables = {"patient": patient, "staff": staff}
    parents = {r.column: parent_keys(tables, r.parent) for r in TABLES["appointment"].references}
    # Rows without a key are told apart by their references.
    rows = appointment.withColumn("_row", F.coalesce(F.col("app_id"), F.xxhash64(*parents)))
    repeated = (
        appointment.where(F.col("app_id").isNotNull())
        .groupBy("app_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.col("app_id").alias("_row"), F.lit(True).alias("repeated_key"))
    )
    df = flag_orphan_references(rows, "_row", parents, "orphans").join(repeated, "_row", "left")
    checks = {
        "repeated_key": F.col("app_id").isNotNull() & F.coalesce(F.col("repeated_key"), F.lit(False)),
        "missing_patient": F.col("patient_id").isNull(),
        "missing_doctor": F.col("doctor_id").isNull(),
        "unknown_patient": F.array_contains("orphans", "patient_id"),
        "unknown_doctor": F.array_contains("orphans", "doctor_id"),
        "unknown_nurse": F.array_contains("orphans", "nurse_id"),
        "unknown_receptionist": F.array_contains("orphans", "rec_id"),
        "room_too_long": F.coalesce(F.length(rtrim_spaces(F.col("room"))) > 50, F.lit(False)),
        "empty_room": F.coalesce(F.col("room").rlike(r"^\s*$"), F.lit(False)),
    }
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull()
    )
    cols = TABLES["appointment"].column_names
    return df.select(*cols, reasons.alias("reasons"))


def quarantine_invalid_appointments(appointment: DataFrame, patient: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per distinct (app_id, reason) for appointment rows that break a rule."""
    return (
        appointment_violations(appointment, patient, staff)
        .select("app_id", F.explode("reasons").alias("reason"))
        .distinct()
    )


def write_quarantine(
    appointment: DataFrame, patient: DataFrame, staff: DataFrame, clean_path: str, quarantine_path: str
) -> None:
    """Write clean rows and failing rows (with reasons) as two Parquet tables.

    The rows are checked once and checkpointed to the shared checkpoint
    folder, then split; both outputs are overwritten, so a re-run after a
    failure leaves no partial result.
    """
    checkpoint_root(appointment.sparkSession)
    checked = appointment_violations(appointment, patient, staff).checkpoint()
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0)
    failing.write.mode("overwrite").parquet(quarantine_path)
    clean.write.mode("overwrite").parquet(clean_path)


def conform_types(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Coerce raw columns to the declared types of table ``name``.

    Quoted numbers become integers, numbers become text, timestamps become
    dates, and so on, with ``try_cast``.  A row is rejected when a non-null
    value turns null (for example '2001-02-30' as a date or 'x' as a key).
    Returns (accepted rows in the declared schema, rejected rows with every
    column as text plus ``failed_columns``).
    """
    spec = TABLES[name]
    present = [(c, t) for c, t in spec.columns if c in df.columns]
    cast = {c: F.col(c).try_cast(t) for c, t in present}
    failed = F.filter(
        F.array(*[F.when(F.col(c).isNotNull() & cast[c].isNull(), F.lit(c)) for c, _ in present]), lambda x: x.isNotNull()
    )
    checked = df.select(
        *[F.col(c).cast("string").alias(f"_raw_{c}") for c, _ in present],
        *[cast[c].alias(c) for c, _ in present],
        failed.alias("failed_columns"),
    )
    missing = [F.lit(None).cast(t).alias(c) for c, t in spec.columns if c not in df.columns]
    accepted = checked.where(F.size("failed_columns") == 0).select(
        *[F.col(c) for c, _ in present], *missing
    ).select(*spec.column_names)
    rejected = checked.where(F.size("failed_columns") > 0).select(
        *[F.col(f"_raw_{c}").alias(c) for c, _ in present], "failed_columns"
    )
    return accepted, rejected


def validate_person_records(person: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Format checks per person: ssn_ok, name_ok, dob_ok."""
    as_of = as_date(as_of)
    ssn_ok = F.when(F.col("ssn").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("ssn").rlike(r"^9[0-9]{2}-[0-9]{2}-[0-9]{4}\z")
    )

    def clean(c):
        return F.col(c).isNotNull() & (F.col(c) != "") & ~F.col(c).rlike(r"(?U)^\s|\s\z")

    age = completed_years(F.col("date_of_birth"), F.lit(as_of))
    dob_ok = F.coalesce(
        (F.col("date_of_birth") > F.lit(dt.date(1900, 1, 1))) & age.between(0, 120), F.lit(False)
    )
    return person.select(
        "person_id", ssn_ok.alias("ssn_ok"), (clean("name") & clean("surname")).alias("name_ok"), dob_ok.alias("dob_ok")
    )


def validate_invoice_dates(invoice: DataFrame, med_order: DataFrame) -> DataFrame:
    """Invoices due before issue or naming no known order."""
    orders = med_order.select(F.col("order_id").alias("key")).where(F.col("key").isNotNull()).distinct()
    flagged = flag_orphans(invoice, "inv_id", orders, "unknown_order")
    due_before = F.coalesce(F.col("payment_due_date") < F.col("invoice_date"), F.lit(False))
    return flagged.select("inv_id", due_before.alias("due_before_issue"), "unknown_order").where(
        F.col("due_before_issue") | F.col("unknown_order")
    )


def conform_chart_start_dates(medical_chart: DataFrame) -> DataFrame:
    """Typed chart start dates: chart_id, start_date_raw, start_date, rejected.

    After trimming spaces the value must be YYYY-MM-DD, optionally followed by
    a space and HH:MM:SS, naming a real calendar day.  A null stays null and
    is not rejected.
    """
    raw = F.col("start_date")
    trimmed = F.trim(raw)
    shaped = trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z")
    parsed = F.when(shaped, F.try_to_date(F.substring(trimmed, 1, 10), "yyyy-MM-dd"))
    return medical_chart.select(
        "chart_id",
        raw.alias("start_date_raw"),
        parsed.alias("start_date"),
        (raw.isNotNull() & parsed.isNull()).alias("rejected"),
    )


def reports_before_chart_start(report: DataFrame, medical_chart: DataFrame) -> DataFrame:
    """Consultation notes dated before their chart was opened."""
    starts = conform_chart_start_dates(medical_chart).where(F.col("start_date").isNotNull()).select(
        "chart_id", "start_date"
    )
    day = F.to_date("create_time")
    return (
        report.where(F.col("chart_id").isNotNull())
        .select("report_id", "chart_id", "create_time")
        .join(starts, "chart_id", "inner")
        .where(day < F.col("start_date"))
        .select(
            "report_id",
            "chart_id",
            "create_time",
            "start_date",
            F.datediff(F.col("start_date"), day).cast("int").alias("days_before"),
        )
    )
