"""What staff are qualified for, and whom they write to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import month_of
from clinic_analytics.operators.core import unique_appointments

ROLES = ("doctor", "nurse")


def label(text: Column) -> Column:
    """A qualification in one form: lower case, white space trimmed and single."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def _staff(staff: DataFrame) -> DataFrame:
    return staff.where(F.col("role").isin(*ROLES)).select("person_id", "role").distinct()


def _held(doctor_qualifications: DataFrame, nurse_qualifications: DataFrame) -> DataFrame:
    """person_id, role and labels: what each person holds in the table of each role."""
    rows = [t.select("person_id", F.lit(role).alias("role"), label(F.col("descrip")).alias("label")) for role, t in zip(ROLES, (doctor_qualifications, nurse_qualifications))]
    held = rows[0].unionByName(rows[1]).where("label <> ''")
    return held.groupBy("person_id", "role").agg(F.array_sort(F.collect_set("label")).alias("labels"))


def doctor_qualification_summary(staff: DataFrame, doctor_qualifications: DataFrame, nurse_qualifications: DataFrame) -> DataFrame:
    """Qualifications of every doctor and nurse: person_id, role, qualifications, labels.

    Someone with both roles has a row for each, from the table of that role.
    """
    rows = _staff(staff).join(_held(doctor_qualifications, nurse_qualifications), ["person_id", "role"], "left")
    rows = rows.withColumn("labels", F.coalesce("labels", F.array().cast("array<string>")))
    return rows.select("person_id", "role", F.size("labels").alias("qualifications"), "labels")


def qualification_coverage(staff: DataFrame, doctor_qualifications: DataFrame, nurse_qualifications: DataFrame, appointment: DataFrame) -> DataFrame:
    """Doctors and nurses who hold each qualification and the appointments they attended in that role.

    Appointments are first counted for each pair of doctor and nurse; an
    appointment counts once for a qualification that both hold.
    """
    held = _held(doctor_qualifications, nurse_qualifications).join(_staff(staff), ["person_id", "role"], "left_semi")
    holders = held.select("role", F.explode("labels").alias("qualification")).groupBy("qualification")
    holders = holders.agg(*[F.count_if(F.col("role") == role).alias(f"{role}s") for role in ROLES])
    pairs = unique_appointments(appointment, "doctor_id", "nurse_id").groupBy("doctor_id", "nurse_id").agg(F.count(F.lit(1)).alias("visits"))
    for role in ROLES:
        own = held.where(F.col("role") == role).select(F.col("person_id").alias(f"{role}_id"), F.col("labels").alias(f"{role}_labels"))
        pairs = pairs.join(own, f"{role}_id", "left")
    none = F.array().cast("array<string>")
    attended = pairs.select(F.explode(F.array_union(*[F.coalesce(f"{role}_labels", none) for role in ROLES])).alias("qualification"), "visits")
    attended = attended.groupBy("qualification").agg(F.sum("visits").alias("appointments"))
    return holders.join(attended, "qualification", "left").fillna(0, ["appointments"])


def mail_activity(mail: DataFrame, staff: DataFrame) -> DataFrame:
    """Messages sent and received per staff member and calendar month: person_id, month, sent, received.

    Messages are counted before staff are looked up, so a busy mailbox is one row a month.
    """
    end = lambda column, sent: F.struct(F.col(column).alias("person_id"), F.lit(sent).alias("sent"))
    ends = mail.select(month_of(F.col("write_time")).alias("month"), F.explode(F.array(end("sender", True), end("reciever", False))).alias("end"))
    counts = ends.groupBy("end.person_id", "month").agg(F.count_if("end.sent").alias("sent"), F.count_if(~F.col("end.sent")).alias("received"))
    return counts.join(staff.select("person_id").distinct(), "person_id", "left_semi")
