"""Sketch-based aggregates with bounded memory per group.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``); the sketches
are small, mergeable partial aggregates, so a doctor with a third of all
appointments costs one sketch per map task.  For small groups the sketch is
still in its exact list mode, so counts below a few hundred are exact.
Quantiles use Spark's mergeable ``percentile_approx`` summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import completed_years, month_of
from clinic_analytics.operators.core import unique_appointments

# log2 of the HyperLogLog register count: about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_patients_per_doctor_month(appointment: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct patients per doctor and month, from one pass over the rows.

    Copies of an appointment name the same patient, so no de-duplication by
    ``app_id`` is needed for a distinct count of patients.  A month in which a
    doctor saw no known patient has an estimate of 0.
    """
    rows = appointment.where(F.col("doctor_id").isNotNull() & F.col("app_time").isNotNull())
    return rows.groupBy("doctor_id", month_of(F.col("app_time")).alias("month")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_k)), F.lit(0)).alias("patients_est")
    )


def approx_patient_age_quantiles(appointment: DataFrame, person: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of patient age at the visit, per doctor.

    The sample is one age per distinct appointment with a known patient.  Ages
    are first counted per (doctor, patient, day), which bounds the rows of one
    patient before the join with ``person``; the counts weight the quantile
    summary through an explode of bounded size per row.
    """
    apps = unique_appointments(appointment, "doctor_id", "patient_id", "app_time").where(
        F.col("doctor_id").isNotNull() & F.col("patient_id").isNotNull()
    )
    per_day = apps.groupBy("doctor_id", "patient_id", F.to_date("app_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    births = person.select(F.col("person_id").alias("patient_id"), "date_of_birth")
    aged = per_day.join(births, "patient_id", "inner").select(
        "doctor_id", completed_years(F.col("date_of_birth"), F.col("day")).alias("age"), "n"
    )
    sample = aged.select("doctor_id", "age", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_"))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (
        sample.groupBy("doctor_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "doctor_id",
            "n",
            F.col("q")[0].cast("int").alias("q25"),
            F.col("q")[1].cast("int").alias("q50"),
            F.col("q")[2].cast("int").alias("q75"),
        )
    )


def approx_top_patients(appointment: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` patients by appointments.

    Counts per patient are exact partial aggregates; the top rows are taken
    with a bounded per-partition heap (``TakeOrderedAndProject``), so memory
    stays at ``top`` rows per task whatever the number of patients.
    """
    counts = (
        unique_appointments(appointment, "patient_id")
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("visits_est"))
    )
    return counts.orderBy(F.col("visits_est").desc(), F.col("patient_id").asc()).limit(top)
