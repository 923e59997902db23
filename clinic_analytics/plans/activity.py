"""Appointment activity: workload, rooms, time series, cohorts and episodes.

All counts are of distinct appointments (copies of an ``app_id`` count once).
Aggregations run with partial aggregation before every shuffle.  Where an
order within a patient's history matters (intervals, episodes), the window
groups are bounded by (patient, day) as described in
:mod:`clinic_analytics.operators.ordered`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import as_date, completed_years, month_of, ts_literal
from clinic_analytics.functions.text import address_parts, canonical_room
from clinic_analytics.operators.core import in_pieces, pieces_of, role_ids, time_window, unique_appointments
from clinic_analytics.operators.ordered import gap_episodes, previous_row, seconds_between
from clinic_analytics.plans import billing


def busiest_hours(appointment: DataFrame) -> DataFrame:
    """Appointments and distinct doctors by weekday (1 = Monday) and hour."""
    apps = unique_appointments(appointment, "app_time", "doctor_id")
    return apps.groupBy(
        (F.weekday("app_time") + 1).cast("int").alias("weekday"), F.hour("app_time").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("appointments"), F.countDistinct("doctor_id").alias("doctors"))


def daily_appointment_trend(appointment: DataFrame) -> DataFrame:
    """Appointments per calendar day, empty days included, with the trailing 7-day mean.

    The trailing sum is computed without a global window: each day's count is
    sent to itself and the six following days and summed per target day, a
    plain aggregation that parallelises over the calendar.
    """
    daily = (
        unique_appointments(appointment, "app_time")
        .groupBy(F.to_date("app_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("appointments"))
    )
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    trailing = (
        daily.select(F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"), "appointments")
        .groupBy("day")
        .agg(F.sum("appointments").alias("week_sum"))
    )
    return (
        calendar.join(daily, "day", "left")
        .join(trailing, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("appointments"), F.lit(0)).cast("long").alias("appointments"),
            (F.coalesce(F.col("week_sum"), F.lit(0)) / 7.0).alias("avg_7d"),
        )
    )


def distinct_patients_per_doctor_year(appointment: DataFrame) -> DataFrame:
    """Exact distinct patients and appointments per doctor and calendar year."""
    apps = unique_appointments(appointment, "doctor_id", "patient_id", "app_time").where(
        F.col("doctor_id").isNotNull()
    )
    return apps.groupBy("doctor_id", F.year("app_time").alias("year")).agg(
        F.countDistinct("patient_id").alias("patients"), F.count(F.lit(1)).alias("appointments")
    )


def doctor_monthly_workload(appointment: DataFrame, staff: DataFrame) -> DataFrame:
    """Appointments, distinct patients and share in the emergency room per doctor and month."""
    apps = unique_appointments(appointment, "doctor_id", "patient_id", "app_time", "room")
    return (
        apps.where(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id", month_of(F.col("app_time")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            F.countDistinct("patient_id").alias("patients"),
            F.avg(F.when(canonical_room(F.col("room")) == "ER", 1.0).otherwise(0.0)).alias("share_er"),
        )
        .join(role_ids(staff, "doctor", "doctor_id"), "doctor_id", "left_semi")
    )


def room_utilization(appointment: DataFrame) -> DataFrame:
    """Appointments and distinct patients per canonical room and month."""
    apps = unique_appointments(appointment, "room", "patient_id", "app_time").withColumn(
        "room", canonical_room(F.col("room"))
    )
    return (
        apps.where(F.col("room").isNotNull())
        .groupBy("room", month_of(F.col("app_time")).alias("month"))
        .agg(F.count(F.lit(1)).alias("appointments"), F.countDistinct("patient_id").alias("patients"))
    )


def room_conflicts(appointment: DataFrame) -> DataFrame:
    """(room, start time) pairs used by two or more different doctors."""
    apps = unique_appointments(appointment, "room", "doctor_id", "app_time").withColumn(
        "room", canonical_room(F.col("room"))
    )
    return (
        apps.where(F.col("room").isNotNull())
        .groupBy("room", "app_time")
        .agg(F.countDistinct("doctor_id").alias("doctors"), F.count(F.lit(1)).alias("appointments"))
        .where(F.col("doctors") >= 2)
    )


def double_bookings(appointment: DataFrame) -> DataFrame:
    """(doctor, start time) pairs holding two or more different appointments."""
    apps = unique_appointments(appointment, "doctor_id", "patient_id", "app_time")
    return (
        apps.where(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id", "app_time")
        .agg(F.count(F.lit(1)).alias("appointments"), F.countDistinct("patient_id").alias("patients"))
        .where(F.col("appointments") >= 2)
    )


def doctor_nurse_pairs(appointment: DataFrame) -> DataFrame:
    """Shared appointments and first and last time per (doctor, nurse)."""
    apps = unique_appointments(appointment, "doctor_id", "nurse_id", "app_time")
    return (
        apps.where(F.col("doctor_id").isNotNull() & F.col("nurse_id").isNotNull())
        .groupBy("doctor_id", "nurse_id")
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            F.min("app_time").alias("first_time"),
            F.max("app_time").alias("last_time"),
        )
    )


def nurse_monthly_workload(appointment: DataFrame, staff: DataFrame) -> DataFrame:
    """Appointments, distinct patients and distinct doctors worked with, per nurse and month.

    Only ids held by a staff nurse count; the role key set is semi-joined
    after aggregation.
    """
    apps = unique_appointments(appointment, "nurse_id", "patient_id", "doctor_id", "app_time")
    return (
        apps.where(F.col("nurse_id").isNotNull())
        .groupBy("nurse_id", month_of(F.col("app_time")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            F.countDistinct("patient_id").alias("patients"),
            F.countDistinct("doctor_id").alias("doctors"),
        )
        .join(role_ids(staff, "nurse", "nurse_id"), "nurse_id", "left_semi")
    )


def doctor_notes_per_month(report: DataFrame, staff: DataFrame) -> DataFrame:
    """Consultation notes written per doctor and month, with distinct charts and mean note length."""
    return (
        report.where(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id", month_of(F.col("create_time")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("notes"),
            F.countDistinct("chart_id").alias("charts"),
            F.avg(F.length("results_of_consultation")).alias("avg_length"),
        )
        .join(role_ids(staff, "doctor", "doctor_id"), "doctor_id", "left_semi")
    )


def receptionist_bookings(appointment: DataFrame) -> DataFrame:
    """Bookings and distinct patients per receptionist and month."""
    apps = unique_appointments(appointment, "rec_id", "patient_id", "app_time")
    return (
        apps.where(F.col("rec_id").isNotNull())
        .groupBy("rec_id", month_of(F.col("app_time")).alias("month"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.countDistinct("patient_id").alias("patients"))
    )


def _patient_months(appointment: DataFrame) -> DataFrame:
    """Distinct (patient_id, month) pairs with the patient's first month."""
    pairs = (
        appointment.where(F.col("patient_id").isNotNull() & F.col("app_time").isNotNull())
        .select("patient_id", month_of(F.col("app_time")).alias("month"))
        .distinct()
    )
    first = pairs.groupBy("patient_id").agg(F.min("month").alias("first_month"))
    return pairs.join(first, "patient_id", "inner")


def new_and_returning_patients(appointment: DataFrame) -> DataFrame:
    """Per month, first-time patients and returning patients."""
    return (
        _patient_months(appointment)
        .groupBy("month")
        .agg(
            F.count_if(F.col("month") == F.col("first_month")).alias("new_patients"),
            F.count_if(F.col("month") > F.col("first_month")).alias("returning_patients"),
        )
    )


def cohort_retention(appointment: DataFrame) -> DataFrame:
    """Patients of each first-visit month seen again n months later."""
    months_after = (
        (F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")
    ).cast("int")
    counts = (
        _patient_months(appointment)
        .groupBy(F.col("first_month").alias("cohort"), months_after.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("patients"))
    )
    sizes = counts.where(F.col("months_after") == 0).select("cohort", F.col("patients").alias("cohort_size"))
    return counts.join(sizes, "cohort", "inner").select("cohort", "months_after", "patients", "cohort_size")


def patient_visit_summary(appointment: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per patient: first visit, last past visit, past and upcoming counts, distinct doctors."""
    as_of = as_date(as_of)
    cut = ts_literal(as_of)
    pieces = pieces_of(appointment)
    entered = in_pieces(appointment.where(F.col("app_id").isNotNull()), pieces, "app_id")
    apps = unique_appointments(entered, "patient_id", "app_time", "doctor_id").where(
        F.col("patient_id").isNotNull()
    )
    apps = in_pieces(apps, pieces, "patient_id", "doctor_id")
    past = F.col("app_time") < cut
    return apps.groupBy("patient_id").agg(
        F.min("app_time").alias("first_visit"),
        F.max(F.when(past, F.col("app_time"))).alias("last_visit"),
        F.count_if(past).alias("visits"),
        F.count_if(~past).alias("upcoming"),
        F.countDistinct("doctor_id").alias("doctors"),
    )


def visit_intervals(appointment: DataFrame) -> DataFrame:
    """Each appointment with the previous one of the same patient and the gap in days."""
    apps = unique_appointments(appointment, "patient_id", "app_time")
    with_prev = previous_row(apps, "patient_id", "app_time", "app_id")
    return with_prev.select(
        "app_id",
        "patient_id",
        "app_time",
        "prev_app_id",
        (seconds_between(F.col("app_time"), F.col("prev_app_time")) / 86400.0).alias("gap_days"),
    )


def care_episodes(appointment: DataFrame, gap_days: int = 30) -> DataFrame:
    """Episodes of care: runs of visits with no pause longer than ``gap_days``."""
    apps = unique_appointments(appointment, "patient_id", "app_time", "doctor_id").where(
        F.col("patient_id").isNotNull() & F.col("app_time").isNotNull()
    )
    per_doctor_day = apps.groupBy("patient_id", F.to_date("app_time").alias("_day"), "doctor_id").agg(
        F.count(F.lit(1)).alias("_visits"), F.min("app_time").alias("_first"), F.max("app_time").alias("_last")
    )
    days = per_doctor_day.groupBy("patient_id", "_day").agg(
        F.sum("_visits").alias("_visits"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    episodes = gap_episodes(days, "patient_id", gap_days * 86400)
    return (
        per_doctor_day.join(episodes, ["patient_id", "_day"], "inner")
        .groupBy("patient_id", "episode")
        .agg(
            F.min("_first").alias("start_time"),
            F.max("_last").alias("end_time"),
            F.sum("_visits").cast("long").alias("visits"),
            F.countDistinct("doctor_id").alias("doctors"),
        )
    )


def upcoming_doctor_load(appointment: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Booked appointments per doctor and day from ``as_of`` on."""
    apps = unique_appointments(time_window(appointment, "app_time", as_date(as_of)), "doctor_id", "app_time")
    return (
        apps.where(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id", F.to_date("app_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("booked"), F.min("app_time").alias("first_time"))
    )


def top_doctors_per_month(appointment: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest doctors of each month, ties at the cut kept."""
    counts = (
        unique_appointments(appointment, "doctor_id", "app_time")
        .where(F.col("doctor_id").isNotNull())
        .groupBy(month_of(F.col("app_time")).alias("month"), "doctor_id")
        .agg(F.count(F.lit(1)).alias("appointments"))
    )
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.col("appointments").desc()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "month", "doctor_id", "appointments", F.col("rank").cast("int").alias("rank")
    )


def audit_sample_per_doctor(appointment: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of ``k`` appointments per doctor (all of them below ``k``).

    Each appointment gets a pseudo-random priority from a hash of the seed and
    its id, so the draw does not depend on partitioning; the ``k`` lowest
    priorities per doctor are kept.  Spark applies the per-doctor limit on
    each map partition before the shuffle, so a doctor with millions of
    appointments sends at most ``k`` rows per partition.
    """
    apps = unique_appointments(appointment, "doctor_id", "app_time").where(F.col("doctor_id").isNotNull())
    priority = F.xxhash64(F.lit(seed), F.col("app_id"))
    order = Window.partitionBy("doctor_id").orderBy(priority, F.col("app_id"))
    return (
        apps.withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= k)
        .select("doctor_id", "app_id", "app_time")
    )


def _age_band(age):
    return (
        F.when(age < 0, "invalid")
        .when(age <= 17, "0-17")
        .when(age <= 39, "18-39")
        .when(age <= 64, "40-64")
        .otherwise("65+")
    )


def visits_by_age_band(appointment: DataFrame, person: DataFrame) -> DataFrame:
    """Appointments and distinct patients per year, age band at the visit and sex.

    Visits are first counted per (patient, day), which bounds the rows of any
    one patient by the number of days before the join with ``person``.
    """
    per_day = (
        unique_appointments(appointment, "patient_id", "app_time")
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", F.to_date("app_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    people = person.select(
        F.col("person_id").alias("patient_id"),
        "date_of_birth",
        F.lower(F.regexp_replace("sex", r"^\s+|\s+$", "")).alias("sex"),
    )
    age = completed_years(F.col("date_of_birth"), F.col("day"))
    return (
        per_day.join(people, "patient_id", "inner")
        .groupBy(F.year("day").alias("year"), _age_band(age).alias("band"), "sex")
        .agg(F.sum("visits").cast("long").alias("appointments"), F.countDistinct("patient_id").alias("patients"))
    )


def address_parsing(person: DataFrame) -> DataFrame:
    """Street, city, state and zip parsed from each person's address."""
    parts = address_parts(F.col("address"))
    return person.select("person_id", *[parts[k].alias(k) for k in ("street", "city", "state", "zip")])


def visits_by_state(appointment: DataFrame, person: DataFrame) -> DataFrame:
    """Appointments and distinct patients per home state of the patient and year."""
    per_year = (
        unique_appointments(appointment, "patient_id", "app_time")
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", F.year("app_time").alias("year"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    states = address_parsing(person).select(F.col("person_id").alias("patient_id"), "state")
    return (
        per_year.join(states, "patient_id", "left")
        .groupBy("state", "year")
        .agg(F.sum("visits").cast("long").alias("appointments"), F.countDistinct("patient_id").alias("patients"))
    )


def staff_role_summary(staff: DataFrame) -> DataFrame:
    """Headcount, salary range and means per staff role."""
    return staff.groupBy("role").agg(
        F.countDistinct("person_id").alias("headcount"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").alias("avg_salary"),
        F.avg("length_of_service").alias("avg_service"),
    )


def multi_role_staff(staff: DataFrame) -> DataFrame:
    """People holding two or more distinct staff roles."""
    return (
        staff.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.array_sort(F.collect_set("role")).alias("roles"), F.sum("salary").cast("long").alias("total_salary"))
        .where(F.size("roles") >= 2)
    )


def patients_without_chart(patient: DataFrame, medical_chart: DataFrame) -> DataFrame:
    """Registered patients with no medical chart."""
    charts = medical_chart.select(F.col("chart_id").alias("person_id")).where(F.col("person_id").isNotNull())
    return patient.select("person_id").join(charts, "person_id", "left_anti")


def chart_activity(medical_chart: DataFrame, report: DataFrame) -> DataFrame:
    """Notes, first and last note time and distinct doctors per chart."""
    per_chart = (
        report.where(F.col("chart_id").isNotNull())
        .groupBy("chart_id")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.min("create_time").alias("first_report"),
            F.max("create_time").alias("last_report"),
            F.countDistinct("doctor_id").alias("doctors"),
        )
    )
    return medical_chart.select("chart_id").join(per_chart, "chart_id", "left").select(
        "chart_id",
        F.coalesce(F.col("reports"), F.lit(0)).cast("long").alias("reports"),
        "first_report",
        "last_report",
        F.coalesce(F.col("doctors"), F.lit(0)).cast("long").alias("doctors"),
    )


def doctor_activity_profile(
    staff, appointment, report, med_order, order_medicine, order_service, medicine, service
) -> DataFrame:
    """One line per doctor: appointments, patients, notes, orders and value ordered."""
    doctors = role_ids(staff, "doctor", "doctor_id")
    apps = (
        unique_appointments(appointment, "doctor_id", "patient_id")
        .where(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id")
        .agg(F.count(F.lit(1)).alias("appointments"), F.countDistinct("patient_id").alias("patients"))
    )
    notes = (
        report.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(F.count(F.lit(1)).alias("reports"))
    )
    totals = billing.line_totals(order_medicine, order_service, medicine, service)
    orders = (
        med_order.where(F.col("doc_id").isNotNull())
        .select("order_id", F.col("doc_id").alias("doctor_id"))
        .join(totals, "order_id", "left")
        .groupBy("doctor_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("order_value"))
    )
    out = doctors.join(apps, "doctor_id", "left").join(notes, "doctor_id", "left").join(orders, "doctor_id", "left")
    zero = F.lit(0)
    return out.select(
        "doctor_id",
        *[
            F.coalesce(F.col(c), zero).cast("long").alias(c)
            for c in ("appointments", "patients", "reports", "orders", "order_value")
        ],
    )


def return_visit_curve(appointment: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Share of patients back within n days of their first visit: days, at_risk, returned, share_back.

    A product-limit estimate: patients who have not come back yet count for as
    long as they have been observed.  Only the first two days of each patient
    leave a task, and the curve is taken over one row for each number of days.
    """
    as_of = as_date(as_of)
    days = time_window(appointment, "app_time", end=as_of).where("patient_id IS NOT NULL")
    days = days.select("patient_id", F.to_date("app_time").alias("day"))
    place = F.dense_rank().over(Window.partitionBy("patient_id").orderBy("day"))
    firsts = days.withColumn("place", place).where("place <= 2").groupBy("patient_id").agg(F.min("day").alias("first"), F.max("day").alias("next"))
    back = F.col("next") > F.col("first")
    waited = F.when(back, F.datediff("next", "first")).otherwise(F.datediff(F.lit(as_of), "first") - 1)
    waits = firsts.groupBy(waited.alias("days")).agg(F.count(F.lit(1)).alias("patients"), F.count_if(back).alias("returned"))
    later = Window.orderBy(F.col("days").desc())
    risks = waits.select("days", F.sum("patients").over(later).alias("at_risk"), "returned").where("returned > 0")
    stay_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return risks.select("days", "at_risk", "returned", (1 - stay_away).alias("share_back"))


def unusual_doctor_days(appointment: DataFrame, as_of: dt.date | None = None, neighbours: int = 12) -> DataFrame:
    """Days with far more or fewer appointments than a doctor usually has: doctor_id, day, appointments, usual.

    ``usual`` is the mean over the nearest ``neighbours`` same weekdays before and
    after, which follows the season.  A day is unusual when it differs by more
    than four times the spread expected of a count with that mean.  All windows
    run over one row a day.  Days without appointments are filled in beside the
    others of their doctor and weekday, so the calendars are never sent around; a
    weekday on which a doctor never had any has no unusual day.
    """
    rows = time_window(unique_appointments(appointment, "doctor_id", "app_time"), "app_time", end=as_date(as_of))
    counts = rows.where("doctor_id IS NOT NULL").groupBy("doctor_id", F.to_date("app_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    spans = counts.groupBy("doctor_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # A fixed number of partitions, since few rows become many here.
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = counts.join(spans, "doctor_id").withColumn("weekday", F.weekday("day")).repartition(parts, "doctor_id", "weekday")
    known = known.groupBy("doctor_id", "weekday").agg(F.first("first").alias("first"), F.first("last").alias("last"), F.collect_list(F.struct("day", "n")).alias("busy"))
    start = F.expr("date_add(first, pmod(weekday - weekday(first), 7))")
    free = F.array_except(F.sequence(start, F.col("last"), F.expr("INTERVAL 7 DAYS")), F.col("busy.day"))
    idle = F.transform(free, lambda day: F.struct(day.alias("day"), F.lit(0).cast("long").alias("n")))
    days = known.select("doctor_id", "weekday", F.explode(F.concat("busy", idle)).alias("d")).select("doctor_id", "weekday", "d.*")
    near = Window.partitionBy("doctor_id", "weekday").orderBy("day").rowsBetween(-neighbours, neighbours)
    others = F.count(F.lit(1)).over(near) - 1
    usual = F.when(others > 0, (F.sum("n").over(near) - F.col("n")) / others)
    found = days.select("doctor_id", "day", F.col("n").alias("appointments"), usual.alias("usual"))
    return found.where(F.abs(F.col("appointments") - F.col("usual")) > 4 * F.sqrt(F.greatest("usual", F.lit(1.0))))
