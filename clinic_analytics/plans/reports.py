"""The management reports over appointments.

Each report is a function from DataFrames to a DataFrame.  The report date
``as_of`` stands in for "today", so a report is reproducible and several
reports can share one date.  All counts are of distinct appointments: copies
of one ``app_id`` in the feed count once.

Plan shape, common to all of them: filter and project at the scan, remove
copies with a shuffle on ``app_id``, aggregate (partial aggregation happens
before each shuffle, so a doctor or patient holding a third of the rows costs
no more than any other key), and only then join the small aggregated result to
``person`` and the role key sets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import (
    add_months,
    as_date,
    completed_years,
    previous_month,
    week_of_month,
)
from clinic_analytics.functions.text import DEFAULT_PREFIXES, prefix_xor
from clinic_analytics.operators.core import (
    care_giver_ids,
    people_among,
    role_ids,
    time_window,
    unique_appointments,
    with_people,
)
from clinic_analytics.operators.keys import broadcast_within
from clinic_analytics.session import checkpoint_root

# Patient looked up by the last-visit report when none is given.
DEFAULT_PATIENT = 28


def name_prefix_xor(person: DataFrame, prefixes: Sequence[str] = DEFAULT_PREFIXES) -> DataFrame:
    """People whose name or surname, but not both, starts with one of ``prefixes``.

    The comparison is case-sensitive and on the stored value (no trimming);
    a null name or surname excludes the person.
    """
    return person.where(prefix_xor(F.col("name"), F.col("surname"), prefixes)).select(
        "person_id", "name", "surname"
    )


def appointment_staff(appointment: DataFrame, person: DataFrame) -> DataFrame:
    """Each appointment with the person rows of its doctor and its nurse.

    The ``doctor_id = p OR nurse_id = p`` join is rewritten as an explode of
    the two ids followed by an equi-join, which Spark can hash or broadcast;
    the OR form would be a nested-loop join.  The names of all staff met are
    broadcast when they are small enough, so appointments are never shuffled on
    a staff id, of which one may hold a large share.
    """
    ids = (
        appointment.select(
            "app_id", F.explode(F.array_distinct(F.array("doctor_id", "nurse_id"))).alias("person_id")
        )
        .where(F.col("app_id").isNotNull() & F.col("person_id").isNotNull())
        .distinct()
    )
    staff_people = people_among(person.select("person_id", "name", "surname"), care_giver_ids(appointment))
    return with_people(ids, broadcast_within(staff_people)).select("app_id", "person_id", "name", "surname")


def last_day_appointments(appointment: DataFrame) -> DataFrame:
    """All appointments of each patient on the day of their latest appointment.

    The latest day per patient is an aggregate; the appointments are joined
    back on (patient, day), so a patient with a very long history does not
    gather in one task: only the rows of the last day share a join key.
    """
    apps = appointment.where(F.col("patient_id").isNotNull() & F.col("app_id").isNotNull()).select(
        "app_id", "patient_id", "app_time", "doctor_id", "nurse_id", F.to_date("app_time").alias("day")
    )
    last = apps.groupBy("patient_id").agg(F.max("day").alias("day"))
    return (
        apps.join(last, ["patient_id", "day"], "inner")
        .dropDuplicates(["app_id"])
        .select("app_id", "patient_id", "app_time", "doctor_id", "nurse_id")
    )


def last_visit_staff_all(
    appointment: DataFrame, person: DataFrame, prefixes: Sequence[str] = DEFAULT_PREFIXES
) -> DataFrame:
    """For every patient, the staff met on the latest visit day who match the initials rule.

    One pass over the appointments: the staff of each patient and day are
    gathered first, then the latest day of each patient is taken.
    """
    apps = appointment.where(F.col("patient_id").isNotNull()).select(
        "patient_id", F.to_date("app_time").alias("day"), "doctor_id", "nurse_id"
    )
    days = apps.groupBy("patient_id", "day").agg(F.collect_set("doctor_id").alias("doctors"), F.collect_set("nurse_id").alias("nurses"))
    last = days.groupBy("patient_id").agg(F.max_by(F.array_union("doctors", "nurses"), "day").alias("met"))
    checkpoint_root(appointment.sparkSession)
    pairs = last.select("patient_id", F.explode("met").alias("person_id")).checkpoint()
    people = people_among(name_prefix_xor(person, prefixes), pairs.select("person_id").distinct())
    return pairs.join(broadcast_within(people), "person_id", "inner").select("patient_id", "person_id", "name", "surname")


def last_visit_staff(
    appointment: DataFrame,
    person: DataFrame,
    patient_id: int = DEFAULT_PATIENT,
    prefixes: Sequence[str] = DEFAULT_PREFIXES,
) -> DataFrame:
    """Staff one patient met on their latest visit day who match the initials rule.

    The equality on ``patient_id`` is pushed into the Parquet scan.
    """
    apps = appointment.where(F.col("patient_id") == F.lit(patient_id)).select(
        F.to_date("app_time").alias("day"), "doctor_id", "nurse_id"
    )
    last = apps.agg(F.max("day").alias("day"))
    ids = (
        apps.join(F.broadcast(last), "day", "inner")
        .select(F.explode(F.array("doctor_id", "nurse_id")).alias("person_id"))
        .where(F.col("person_id").isNotNull())
        .distinct()
    )
    return name_prefix_xor(person, prefixes).join(ids, "person_id", "inner")


def doctor_slot_load(
    appointment: DataFrame, staff: DataFrame, person: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """Appointments per doctor, week of month and hour since one year before ``as_of``.

    ``week`` is (day of month - 1) div 7 + 1, so the slots are shared by all
    months; the window has no upper bound; ``avg`` is count / 365.0.  Sorted
    by doctor, week and hour.
    """
    as_of = as_date(as_of)
    start = add_months(as_of, -12)
    apps = unique_appointments(time_window(appointment, "app_time", start), "doctor_id", "app_time")
    counts = (
        apps.where(F.col("doctor_id").isNotNull())
        .groupBy(
            F.col("doctor_id").alias("person_id"),
            week_of_month(F.col("app_time")).alias("week"),
            F.hour("app_time").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("count"))
        .join(role_ids(staff, "doctor"), "person_id", "left_semi")
    )
    return (
        with_people(counts, person)
        .select("person_id", "name", "surname", "week", "hour", "count", (F.col("count") / 365.0).alias("avg"))
        .orderBy("person_id", "week", "hour")
    )


def weekly_visit_counts(appointment: DataFrame, as_of: dt.date | None = None, weeks: int = 4) -> DataFrame:
    """Appointments per patient in each 7-day week from the first day of the previous month.

    Week ``num`` k covers [S + 7k, S + 7k + 7) days; the range is filtered
    first, so bucket arithmetic never sees a day before S.
    """
    start, _ = previous_month(as_date(as_of))
    end = start + dt.timedelta(days=7 * weeks)
    apps = unique_appointments(time_window(appointment, "app_time", start, end), "patient_id", "app_time")
    return (
        apps.where(F.col("patient_id").isNotNull())
        .groupBy(
            "patient_id",
            F.floor(F.datediff(F.to_date("app_time"), F.lit(start)) / 7).cast("int").alias("num"),
        )
        .agg(F.count(F.lit(1)).alias("count"))
    )


def frequent_patients(
    appointment: DataFrame,
    person: DataFrame,
    as_of: dt.date | None = None,
    min_visits: int = 2,
    weeks: int = 4,
) -> DataFrame:
    """Patients with at least ``min_visits`` appointments in each of the ``weeks`` weeks."""
    qualified = (
        weekly_visit_counts(appointment, as_of, weeks)
        .groupBy("patient_id")
        .agg(F.count_if(F.col("count") >= min_visits).alias("good_weeks"))
        .where(F.col("good_weeks") == weeks)
        .select(F.col("patient_id").alias("person_id"))
    )
    return with_people(qualified, person).select("person_id", "name", "surname").orderBy("person_id")


@dataclass(frozen=True)
class Tariff:
    """Charge per appointment by age on the report date and monthly visit count.

    One rate applies to all of a patient's visits in the month; the tiers are
    not marginal.
    """

    age_limit: int = 50
    visit_limit: int = 3
    young_few: int = 200
    young_many: int = 250
    old_few: int = 400
    old_many: int = 500


DEFAULT_TARIFF = Tariff()


def patient_charges(
    appointment: DataFrame,
    person: DataFrame,
    as_of: dt.date | None = None,
    tariff: Tariff = DEFAULT_TARIFF,
) -> DataFrame:
    """Per patient: last month's appointments, age on ``as_of`` and the projected charge."""
    as_of = as_date(as_of)
    start, end = previous_month(as_of)
    counts = (
        unique_appointments(time_window(appointment, "app_time", start, end), "patient_id")
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    births = person.select(F.col("person_id").alias("patient_id"), "date_of_birth")
    age = completed_years(F.col("date_of_birth"), F.lit(as_of))
    n = F.col("count")
    young = F.col("age") < tariff.age_limit
    few = n < tariff.visit_limit
    charge = (
        F.when(young & few, n * tariff.young_few)
        .when(young & ~few, n * tariff.young_many)
        .when(~young & few, n * tariff.old_few)
        .when(~young & ~few, n * tariff.old_many)
        .otherwise(F.lit(0))
    )
    return (
        counts.join(births, "patient_id", "inner")
        .select("patient_id", age.alias("age"), "count")
        .select("patient_id", "age", "count", charge.cast("long").alias("sum"))
    )


def monthly_income(
    appointment: DataFrame,
    person: DataFrame,
    as_of: dt.date | None = None,
    tariff: Tariff = DEFAULT_TARIFF,
) -> DataFrame:
    """Last month's projected income: one row, null when no patient qualifies."""
    return patient_charges(appointment, person, as_of, tariff).agg(F.sum("sum").cast("long").alias("sum"))


def doctor_yearly_counts(appointment: DataFrame, staff: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Appointments per doctor and calendar years before the year of ``as_of``.

    ``years_before`` is negative for future years.
    """
    report_year = as_date(as_of).year
    apps = unique_appointments(appointment, "doctor_id", "app_time").where(F.col("doctor_id").isNotNull())
    return (
        apps.groupBy(
            F.col("doctor_id").alias("person_id"),
            (F.lit(report_year) - F.year("app_time")).cast("int").alias("years_before"),
        )
        .agg(F.count(F.lit(1)).alias("count"))
        .join(role_ids(staff, "doctor"), "person_id", "left_semi")
    )


def long_serving_doctors(
    appointment: DataFrame,
    staff: DataFrame,
    person: DataFrame,
    as_of: dt.date | None = None,
    years: int = 10,
    min_per_year: int = 5,
    min_total: int = 100,
) -> DataFrame:
    """Doctors with ``min_per_year`` visits in exactly ``years`` qualifying year offsets.

    A qualifying offset is one below ``years`` (future years included) with at
    least ``min_per_year`` appointments; the all-time total must reach
    ``min_total``.  Both tests come from one pass over the yearly counts.
    """
    per_doctor = (
        doctor_yearly_counts(appointment, staff, as_of)
        .groupBy("person_id")
        .agg(
            F.sum("count").alias("total"),
            F.count_if((F.col("years_before") < years) & (F.col("count") >= min_per_year)).alias("good_years"),
        )
        .where((F.col("total") >= min_total) & (F.col("good_years") == years))
        .select("person_id")
    )
    return with_people(per_doctor, person).select("person_id", "name", "surname")
