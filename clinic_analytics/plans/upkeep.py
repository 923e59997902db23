"""Jobs that rewrite the patient tables: merging double registrations and archiving inactive patients.

Both leave their input as it is and write a new version of the tables below a
folder.  The version counts once a marker names it, which happens last: a run
that was stopped leaves nothing behind that a reader would see, and can simply be
repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import ts_literal
from clinic_analytics.operators.core import unique_rows
from clinic_analytics.operators.keys import bounded_broadcast
from clinic_analytics.plans.people import person_identity_clusters
from clinic_analytics.plans.quality import conform_chart_start_dates
from clinic_analytics.session import checkpoint_root
from clinic_analytics.sources import files

# Where each table names patients.
PATIENT_COLUMNS = {
    "patient": ("person_id",), "appointment": ("patient_id",), "medical_chart": ("chart_id",), "report": ("chart_id",),
    "invoice": ("patient_id",), "mail": ("sender", "reciever"),
}


def _publish(tables: Mapping[str, DataFrame], out: str) -> str:
    """Write ``tables`` as a new version below ``out``, then name it in the marker."""
    spark = next(iter(tables.values())).sparkSession
    version = f"v-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{out}/{version}/{name}.parquet")
    files.write_marker(spark, f"{out}/_CURRENT", version)
    return f"{out}/{version}"


def current_version(spark: SparkSession, out: str) -> str | None:
    """The folder of the tables last written below ``out``."""
    version = files.read_marker(spark, f"{out}/_CURRENT")
    return version and f"{out}/{version}"


def double_registrations(person: DataFrame, staff: DataFrame) -> DataFrame:
    """person_id and kept_id of patients registered more than once; staff keep their ids."""
    patients = person.join(staff.select("person_id").distinct(), "person_id", "left_anti")
    clusters = person_identity_clusters(patients).where("person_id <> cluster")
    return clusters.select("person_id", F.col("cluster").alias("kept_id"))


def _with_kept_ids(df: DataFrame, column: str, replaced: DataFrame) -> DataFrame:
    known = replaced.select(F.col("person_id").alias("_old"), F.col("kept_id").alias("_new"))
    rows = df.join(bounded_broadcast(known), F.col(column) == F.col("_old"), "left")
    return rows.withColumn(column, F.coalesce("_new", column)).select(df.columns)


def merge_double_registrations(t: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Give patients who were registered twice one id in all tables, written below ``out``.

    Returns person_id, kept_id and the appointments, notes and invoices that
    moved.  Besides the tables, ``replaced_person`` and ``merged_chart`` hold
    the rows that gave way to others as they were.  Charts that come together
    keep the earliest readable start date.
    """
    checkpoint_root(t["person"].sparkSession)
    replaced = double_registrations(t["person"], t["staff"]).checkpoint()
    moved = {name: t[name] for name in PATIENT_COLUMNS}
    for name, columns in PATIENT_COLUMNS.items():
        for column in columns:
            moved[name] = _with_kept_ids(moved[name], column, replaced)
    moved["patient"] = moved["patient"].distinct()

    # Only charts of patients with a replaced id can meet another.
    touched = replaced.select(F.explode(F.array("person_id", "kept_id")).alias("chart_id")).distinct()
    charts = t["medical_chart"].join(touched, "chart_id", "left_semi")
    charts = charts.join(conform_chart_start_dates(charts).select("chart_id", F.col("start_date").alias("day")), "chart_id")
    charts = charts.join(replaced.withColumnRenamed("person_id", "chart_id"), "chart_id", "left").withColumn("kept_id", F.coalesce("kept_id", "chart_id"))
    groups = charts.groupBy("kept_id").agg(F.count(F.lit(1)).alias("n"), F.min("day").cast("string").alias("first"), F.first("start_date").alias("typed"))
    merged = groups.where("n > 1")
    united = groups.select(F.col("kept_id").alias("chart_id"), F.when(F.col("n") > 1, F.col("first")).otherwise(F.col("typed")).alias("start_date"))
    moved["medical_chart"] = t["medical_chart"].join(touched, "chart_id", "left_anti").unionByName(united)

    _publish(
        {
            "person": t["person"].join(replaced, "person_id", "left_anti"), **moved,
            "replaced_person": t["person"].join(replaced, "person_id"),
            "merged_chart": charts.join(merged.select("kept_id"), "kept_id", "left_semi").select("chart_id", "start_date", "kept_id"),
        },
        out,
    )
    visits = unique_rows(t["appointment"], "app_id", ["patient_id"])
    result = replaced
    for name, rows, column in (("appointments", visits, "patient_id"), ("notes", t["report"], "chart_id"), ("invoices", t["invoice"], "patient_id")):
        own = rows.join(bounded_broadcast(replaced.select(F.col("person_id").alias(column))), column, "left_semi")
        counts = own.groupBy(F.col(column).alias("person_id")).agg(F.count(F.lit(1)).alias(name))
        result = result.join(counts, "person_id", "left").fillna(0, [name])
    return result


def inactive_patients(t: Mapping[str, DataFrame], before: dt.date) -> DataFrame:
    """person_id of patients with some activity, all of it before a day."""
    kinds = (("appointment", "patient_id", "app_time"), ("invoice", "patient_id", "invoice_date"), ("report", "chart_id", "create_time"))
    last = [t[name].groupBy(F.col(key).alias("person_id")).agg(F.max(time).alias("last")) for name, key, time in kinds]
    last = reduce(DataFrame.unionByName, last).groupBy("person_id").agg(F.max("last").alias("last"))
    return t["patient"].select("person_id").distinct().join(last.where(F.col("last") < ts_literal(before)), "person_id", "left_semi")


def archive_inactive_patients(t: Mapping[str, DataFrame], before: dt.date, out: str) -> DataFrame:
    """Split the tables into working and archived rows by whether a patient was active since ``before``.

    Below ``out``, ``kept/`` and ``archived/`` hold the rows of every table
    unchanged.  People whom staff or mail still name stay in ``person``.
    Returns table_name, rows_kept and rows_archived.
    """
    spark = t["patient"].sparkSession
    checkpoint_root(spark)
    gone = inactive_patients(t, before).checkpoint()
    mail_ends = t["mail"].select(F.explode(F.array("sender", "reciever")).alias("person_id"))
    named = t["staff"].select("person_id").unionByName(mail_ends).distinct()
    keys = {name: gone.withColumnRenamed("person_id", PATIENT_COLUMNS[name][0]) for name in ("patient", "appointment", "medical_chart", "report", "invoice")}
    keys["person"] = gone.join(named, "person_id", "left_anti")
    keys["payment"] = t["invoice"].join(bounded_broadcast(keys["invoice"]), "patient_id", "left_semi").select("inv_id").distinct()
    parts = {}
    for name, ids in keys.items():
        ids = bounded_broadcast(ids.checkpoint())
        for part, how in (("kept", "left_anti"), ("archived", "left_semi")):
            parts[f"{part}/{name}"] = t[name].join(ids, ids.columns, how).select(t[name].columns)
    folder = _publish(parts, out)
    count = lambda part, name: spark.read.schema(t[name].schema).parquet(f"{folder}/{part}/{name}.parquet").count()
    rows = [(name, count("kept", name), count("archived", name)) for name in keys]
    return spark.createDataFrame(rows, "table_name string, rows_kept long, rows_archived long")
