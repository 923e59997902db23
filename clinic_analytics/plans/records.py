"""Patient data handed on: complete records for one reader, coded extracts for research."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import completed_years
from clinic_analytics.operators.core import unique_appointments

# Ages from here on are given as this one, since few people reach them.
TOP_AGE = 90

# Block length of SHA-256 in bytes, to which a key is padded.
_BLOCK = 64


def patient_records(
    patient: DataFrame, person: DataFrame, appointment: DataFrame, report: DataFrame, invoice: DataFrame
) -> DataFrame:
    """One row per patient with personal data and lists of visits, notes and invoices.

    Each list is in order of time, then id, and empty where the patient has
    none.  The lists are built side by side, so visits, notes and invoices never
    multiply each other; a record is one row and must fit in memory, as its
    reader needs it whole.
    """

    def listed(rows: DataFrame, owner: str, name: str, fields: list[Column]) -> DataFrame:
        return (
            rows.where(F.col(owner).isNotNull())
            .groupBy(F.col(owner).alias("patient_id"))
            .agg(F.collect_list(F.struct(*fields)).alias(name))
        )

    visits = listed(
        unique_appointments(appointment, "app_time", "room", "patient_id", "doctor_id", "nurse_id"),
        "patient_id",
        "visits",
        [F.col(c) for c in ("app_time", "app_id", "room", "doctor_id", "nurse_id")],
    )
    notes = listed(
        report,
        "chart_id",
        "notes",
        [F.col("create_time"), F.col("report_id"), F.col("doctor_id"), F.col("results_of_consultation").alias("text")],
    )
    invoices = listed(
        invoice, "patient_id", "invoices", [F.col(c) for c in ("invoice_date", "inv_id", "total_amount", "tax_amount")]
    )
    people = person.select(F.col("person_id").alias("patient_id"), "name", "surname", "date_of_birth")
    joined = patient.select(F.col("person_id").alias("patient_id"))
    for part in (people, visits, notes, invoices):
        joined = joined.join(part, "patient_id", "left")

    def in_order(name: str, fields: list[str]) -> Column:
        # The sort compares fields from the left; the id then moves to the front.
        rows = F.transform(F.array_sort(name), lambda r: F.struct(*[r[f].alias(f) for f in fields]))
        return F.coalesce(rows, F.array()).alias(name)

    return joined.select(
        "patient_id",
        "name",
        "surname",
        "date_of_birth",
        in_order("visits", ["app_id", "app_time", "room", "doctor_id", "nurse_id"]),
        in_order("notes", ["report_id", "create_time", "doctor_id", "text"]),
        in_order("invoices", ["inv_id", "invoice_date", "total_amount", "tax_amount"]),
    )


def keyed_code(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of ``value`` as text under ``secret``, in lowercase hex; null for null.

    The padded keys stand in the query plan, so plans and event logs of such a
    query are as confidential as the secret.
    """
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        raise ValueError(f"the secret may have at most {_BLOCK} bytes")
    key = key.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.encode(value.cast("string"), "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def research_extract(appointment: DataFrame, person: DataFrame, secret: str) -> DataFrame:
    """Visits with coded patients and days counted from each patient's first visit.

    One row per appointment with a patient: patient_code, day, age (completed
    years at the visit, 90 for everyone older) and sex.  Visits of one patient on
    one day give equal rows, so they are counted first: the window and the join
    then see at most one row per patient and calendar day, however many visits
    a patient has.
    """
    if not secret:
        raise ValueError("the secret may not be empty")
    days = (
        unique_appointments(appointment, "app_time", "patient_id")
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", F.to_date("app_time").alias("_date"))
        .agg(F.count(F.lit(1)).cast("int").alias("_visits"))
        .withColumn("_first", F.min("_date").over(Window.partitionBy("patient_id")))
    )
    people = person.select(F.col("person_id").alias("patient_id"), "date_of_birth", "sex")
    age = completed_years(F.col("date_of_birth"), F.col("_date"))
    return (
        days.join(people, "patient_id", "left")
        .select(
            keyed_code(F.col("patient_id"), secret).alias("patient_code"),
            F.datediff("_date", "_first").alias("day"),
            F.when(F.col("date_of_birth") <= F.col("_date"), F.least(age, F.lit(TOP_AGE))).alias("age"),
            F.lower("sex").alias("sex"),
            F.explode(F.sequence(F.lit(1), F.col("_visits"))).alias("_copy"),
        )
        .drop("_copy")
    )
