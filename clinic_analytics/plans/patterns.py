"""Patterns in the care of many patients: combined medicines, hand-overs and paths between doctors."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinic_analytics.operators.core import unique_appointments
from clinic_analytics.operators.ordered import mark_pieces, previous_row, seconds_between
from clinic_analytics.session import checkpoint_root


def _lift(orders_in_all: int):
    """A column function: how many times as often as by chance medicines are ordered together, given the orders with all and with each."""

    @F.pandas_udf(T.DoubleType())
    def lift(together: pd.Series, alone: pd.Series) -> pd.Series:
        found = []
        for n, each in zip(together, alone):
            a, b = int(n) * orders_in_all ** (len(each) - 1), math.prod(map(int, each))
            # A ratio that only rounding makes 1 stays on its side of it.
            found.append(a / b if a / b != 1 or a == b else math.nextafter(1, 2 if a > b else 0))
        return pd.Series(found, dtype="float64")

    return lift


def medicine_combinations(order_medicine: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Sets of medicines ordered together more often than chance: medicines, orders, lift.

    Sets of any size count that at least two orders and one in ``one_in``
    orders contain.  Frequent sets come from FP-growth, which splits the orders
    by their rarest medicines, so no task sees all orders of a common medicine
    together with all others.
    """
    spark = order_medicine.sparkSession
    checkpoint_root(spark)
    lines = order_medicine.where("order_id IS NOT NULL AND medicine IS NOT NULL")
    orders = lines.groupBy("order_id").agg(F.collect_set("medicine").alias("items")).select("items").checkpoint()
    total = orders.count()
    if not total:
        return spark.createDataFrame([], "medicines array<long>, orders long, lift double")
    least = max(2, -(-total // one_in))
    # Half an order less, so that rounding never asks for one more.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(orders)
    sets = model.freqItemsets.select(F.array_sort("items").alias("medicines"), F.col("freq").alias("orders")).checkpoint()
    alone = sets.where(F.size("medicines") == 1).select(F.col("medicines")[0].alias("medicine"), F.col("orders").alias("alone"))
    members = sets.where(F.size("medicines") > 1).select("*", F.explode("medicines").alias("medicine"))
    found = members.join(alone, "medicine").groupBy("medicines", "orders").agg(F.collect_list("alone").alias("alone"))
    return found.select("medicines", "orders", _lift(total)("orders", "alone").alias("lift")).where("lift > 1")


def _visits(appointment: DataFrame) -> DataFrame:
    """Appointments of known patients and doctors, each with the patient's one before: its time and its (app_id, doctor_id)."""
    rows = unique_appointments(appointment, "patient_id", "doctor_id", "app_time")
    rows = rows.where("patient_id IS NOT NULL AND doctor_id IS NOT NULL")
    rows = rows.select("patient_id", "app_time", F.struct("app_id", "doctor_id").alias("visit"))
    return previous_row(mark_pieces(rows, "patient_id", "app_time", appointment), "patient_id", "app_time", "visit", "_piece")


def hand_overs(appointment: DataFrame) -> DataFrame:
    """How often patients went from one doctor straight to another: source, target, patients_sent."""
    steps = _visits(appointment).where(F.col("prev_visit.doctor_id") != F.col("visit.doctor_id"))
    return steps.groupBy(F.col("prev_visit.doctor_id").alias("source"), F.col("visit.doctor_id").alias("target")).agg(
        F.count(F.lit(1)).alias("patients_sent")
    )


def handed_on(scores: DataFrame, shares: DataFrame) -> DataFrame:
    """What each target gets of the scores of its sources: target, given."""
    known = F.broadcast(scores.select("doctor_id", "score"))
    return shares.join(known, F.col("doctor_id") == F.col("source")).groupBy("target").agg(F.sum(F.col("score") * F.col("share")).alias("given"))


def referral_ranking(appointment: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Doctors by how much other highly ranked doctors hand patients on to them: doctor_id, score, received.

    A doctor's score is shared among the doctors who get their patients, in
    proportion to the hand-overs; ``1 - damping`` of all scores, and those of
    doctors who hand nobody on, are shared evenly.  Rounds go on until every
    score is within ``tolerance``, as a fraction of itself, of its final value.
    The hand-overs stay where they are: each round sends every task the scores, one
    number a doctor, and as all hand-overs to a doctor lie together, about one sum a
    doctor comes back.
    """
    checkpoint_root(appointment.sparkSession)
    links = hand_overs(appointment).checkpoint()
    sent = links.groupBy("source").agg(F.sum("patients_sent").alias("all_sent"))
    shares = links.join(sent, "source").select("source", "target", (F.col("patients_sent") / F.col("all_sent")).alias("share")).repartition("target").checkpoint()
    ends = F.explode(F.array(F.struct(F.col("source").alias("id"), F.lit(0).alias("n")), F.struct(F.col("target").alias("id"), F.col("patients_sent").alias("n"))))
    doctors = links.select(ends.alias("end")).groupBy(F.col("end.id").alias("doctor_id")).agg(F.sum("end.n").alias("received")).checkpoint()
    count = doctors.count()
    if not count:
        return doctors.select("doctor_id", F.lit(0.0).alias("score"), "received")
    scores = doctors.select("*", F.lit(1.0 / count).alias("score"))
    while True:
        fresh = scores.join(handed_on(scores, shares), F.col("doctor_id") == F.col("target"), "left").select(
            "doctor_id", "received", F.col("score").alias("old"), (F.coalesce("given", F.lit(0.0)) * damping).alias("score")
        )
        fresh = fresh.checkpoint()
        # What no doctor got through hand-overs goes to all alike.
        even = (1 - fresh.agg(F.sum("score")).first()[0]) / count
        scores = fresh.withColumn("score", F.col("score") + even)
        change = scores.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
        # All changes still to come add up to at most this; no score is below an even share of 1 - damping.
        if change * damping / (1 - damping) <= tolerance * (1 - damping) / count:
            return scores.select("doctor_id", "score", "received")


def care_path_patterns(appointment: DataFrame, min_patients: int = 5, gap_days: int = 30) -> DataFrame:
    """Sequences of two or more doctors that many patients go through one after another: doctors, patients, occurrences.

    A path ends where the next appointment is more than ``gap_days`` later;
    appointments in a row with one doctor are one step.  Sequences grow by one
    doctor a round: a longer one can only occur where both its beginning and
    its end are frequent, and the two meet on the appointment they share.
    """
    checkpoint_root(appointment.sparkSession)
    pause = seconds_between(F.col("app_time"), F.col("prev_app_time"))
    begins = F.col("prev_visit").isNull() | (pause > gap_days * 86400)
    steps = _visits(appointment).withColumn("begins", begins).where(F.col("begins") | (F.col("prev_visit.doctor_id") != F.col("visit.doctor_id")))
    steps = previous_row(steps.select("patient_id", "app_time", "visit", "begins", "_piece"), "patient_id", "app_time", "visit", "_piece")
    places = steps.where("NOT begins").select(
        "patient_id", F.col("prev_visit.app_id").alias("first"), F.col("visit.app_id").alias("second"),
        F.array("prev_visit.doctor_id", "visit.doctor_id").alias("doctors"),
    )
    found = None
    while True:
        places = places.checkpoint()
        counted = places.groupBy("doctors", "patient_id").agg(F.count(F.lit(1)).alias("n"))
        counted = counted.groupBy("doctors").agg(F.count(F.lit(1)).alias("patients"), F.sum("n").alias("occurrences"))
        frequent = counted.where(F.col("patients") >= min_patients).checkpoint()
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found
        kept = places.join(frequent.select("doctors"), "doctors", "left_semi")
        after = kept.select(F.col("first").alias("second"), F.element_at("doctors", -1).alias("last"))
        places = kept.join(after, "second").select("patient_id", "first", "second", F.concat("doctors", F.array("last")).alias("doctors"))
