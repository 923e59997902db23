"""Forecasts from the appointment history.

Both are plain aggregations, so they scale like the other reports:

* weekly volume per doctor is a weighted mean over the whole history; weeks
  without visits only change the sum of weights, so no zero rows are
  materialised;
* a patient is expected to meet the frequent-visit rule next month when nearly
  all of their weeks, recent ones above all, already had two or more visits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import as_date
from clinic_analytics.operators.core import role_ids, time_window, unique_appointments, with_people


def _monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def appointment_volume_forecast(
    appointment: DataFrame,
    staff: DataFrame,
    as_of: dt.date | None = None,
    horizon: int = 8,
    half_life: float = 2.0,
) -> DataFrame:
    """Expected appointments per doctor for each of the next ``horizon`` full weeks.

    Weeks start on Monday.  The forecast is the weighted mean of all complete
    weeks since the doctor's first visit, idle ones included; a week counts half
    as much as one ``half_life`` weeks later.  Columns: doctor_id, week (its
    Monday), forecast, weeks_known.
    """
    as_of = as_date(as_of)
    this_week = _monday(as_of)
    next_week = this_week if this_week == as_of else this_week + dt.timedelta(weeks=1)
    apps = unique_appointments(time_window(appointment, "app_time", None, this_week), "doctor_id", "app_time")
    age = F.floor((F.datediff(F.lit(this_week), F.to_date("app_time")) - 1) / 7).cast("int")
    keep = 0.5 ** (1 / half_life)
    weekly = (
        apps.where(F.col("doctor_id").isNotNull() & F.col("app_time").isNotNull())
        .groupBy("doctor_id", age.alias("age"))
        .agg(F.count(F.lit(1)).alias("y"))
        .join(role_ids(staff, "doctor", "doctor_id"), "doctor_id", "left_semi")
    )
    level = weekly.groupBy("doctor_id").agg(
        F.sum(F.col("y") * F.pow(F.lit(keep), F.col("age"))).alias("total"), (F.max("age") + 1).alias("weeks_known")
    )
    weights = (1 - F.pow(F.lit(keep), F.col("weeks_known"))) / (1 - keep)
    ahead = level.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h"))
    return ahead.select(
        "doctor_id", F.date_add(F.lit(next_week), F.col("h") * 7).alias("week"), (F.col("total") / weights).alias("forecast"), "weeks_known"
    )


def frequent_patient_forecast(
    appointment: DataFrame,
    person: DataFrame,
    as_of: dt.date | None = None,
    half_life: float = 1.5,
    min_visits: int = 2,
    threshold: float = 0.85,
) -> DataFrame:
    """Patients likely to have ``min_visits`` visits in every week of the coming month.

    The score is the weighted share of 7-day weeks before ``as_of`` with at
    least ``min_visits`` appointments, over the whole history; a week counts
    half as much as one ``half_life`` weeks later, and weeks before the first
    visit count as weeks without one.  Patients with a score of at least
    ``threshold`` are listed.  Columns: person_id, name, surname, good_weeks,
    score.
    """
    as_of = as_date(as_of)
    keep = 0.5 ** (1 / half_life)
    apps = unique_appointments(time_window(appointment, "app_time", None, as_of), "patient_id", "app_time")
    good = (
        apps.where(F.col("patient_id").isNotNull())
        .groupBy(
            F.col("patient_id").alias("person_id"),
            F.floor((F.datediff(F.lit(as_of), F.to_date("app_time")) - 1) / 7).cast("int").alias("age"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_visits)
    )
    scored = (
        good.groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("good_weeks"), (F.sum(F.pow(F.lit(keep), F.col("age"))) * (1 - keep)).alias("score"))
        .where(F.col("score") >= threshold)
    )
    return with_people(scored, person).select("person_id", "name", "surname", "good_weeks", "score")
