"""Runnable jobs: each opens the tables under a root folder and runs one query.

Every job takes ``(spark, root)`` plus optional parameters with defaults and
returns a DataFrame; nothing is collected.  The command line in
``clinic_analytics.__main__`` runs any of them by name.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import REPORT_DATE
from clinic_analytics.functions.text import DEFAULT_PREFIXES
from clinic_analytics.plans import activity, approx, billing, forecast, generate, linkage, loading, notes, patterns, people, quality, records, reports, search, staffing, upkeep
from clinic_analytics.session import scratch_path
from clinic_analytics.sources.export import insert_statements, write_database_script, write_insert_statements
from clinic_analytics.sources.tables import open_tables
from clinic_analytics.sources.writers import write_tables


# ---------------------------------------------------------------- reports


def name_prefix_xor(spark: SparkSession, root: str, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    t = open_tables(spark, root)
    return reports.name_prefix_xor(t["person"], prefixes)


def appointment_staff(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return reports.appointment_staff(t["appointment"], t["person"])


def last_day_appointments(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return reports.last_day_appointments(t["appointment"])


def last_visit_staff(
    spark: SparkSession, root: str, patient_id: int = reports.DEFAULT_PATIENT, prefixes=DEFAULT_PREFIXES
) -> DataFrame:
    t = open_tables(spark, root)
    return reports.last_visit_staff(t["appointment"], t["person"], patient_id, prefixes)


def last_visit_staff_all(spark: SparkSession, root: str, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    t = open_tables(spark, root)
    return reports.last_visit_staff_all(t["appointment"], t["person"], prefixes)


def doctor_slot_load(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = open_tables(spark, root)
    return reports.doctor_slot_load(t["appointment"], t["staff"], t["person"], as_of)


def weekly_visit_counts(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = open_tables(spark, root)
    return reports.weekly_visit_counts(t["appointment"], as_of)


def frequent_patients(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = open_tables(spark, root)
    return reports.frequent_patients(t["appointment"], t["person"], as_of)


def patient_charges(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = open_tables(spark, root)
    return reports.patient_charges(t["appointment"], t["person"], as_of)


def monthly_income(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = open_tables(spark, root)
    return reports.monthly_income(t["appointment"], t["person"], as_of)


def doctor_yearly_counts(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = open_tables(spark, root)
    return reports.doctor_yearly_counts(t["appointment"], t["staff"], as_of)


def long_serving_doctors(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = open_tables(spark, root)
    return reports.long_serving_doctors(t["appointment"], t["staff"], t["person"], as_of)


# ---------------------------------------------------------------- audits and validation


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_not_null(open_tables(spark, root))


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_primary_keys(open_tables(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_foreign_keys(open_tables(spark, root))


def audit_lengths(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_lengths(open_tables(spark, root))


def quarantine_invalid_appointments(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write clean rows to ``{out_root}/appointment`` and failing rows with their reasons
    to ``{out_root}/quarantine``; return (app_id, reason) read from the quarantine table."""
    t = open_tables(spark, root)
    out = out_root or scratch_path(spark, "appointment-quarantine")
    quality.write_quarantine(t["appointment"], t["patient"], t["staff"], f"{out}/appointment", f"{out}/quarantine")
    held = spark.read.parquet(f"{out}/quarantine")
    return held.select("app_id", F.explode("reasons").alias("reason")).distinct()


def validate_person_records(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return quality.validate_person_records(open_tables(spark, root)["person"], as_of)


def validate_invoice_dates(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return quality.validate_invoice_dates(t["invoice"], t["med_order"])


def conform_chart_start_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.conform_chart_start_dates(open_tables(spark, root)["medical_chart"])


def reports_before_chart_start(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return quality.reports_before_chart_start(t["report"], t["medical_chart"])


# ---------------------------------------------------------------- billing


def _order_tables(t):
    return t["med_order"], t["order_medicine"], t["order_service"], t["medicine"], t["service"]


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return billing.order_totals(*_order_tables(open_tables(spark, root)))


def invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return billing.invoice_reconciliation(t["invoice"], *_order_tables(t))


def monthly_billing(spark: SparkSession, root: str) -> DataFrame:
    return billing.monthly_billing(open_tables(spark, root)["invoice"])


def item_demand(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return billing.item_demand(t["order_medicine"], t["order_service"], t["medicine"], t["service"])


def doctor_order_value(spark: SparkSession, root: str) -> DataFrame:
    return billing.doctor_order_value(*_order_tables(open_tables(spark, root)))


def orders_without_invoice(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return billing.orders_without_invoice(t["med_order"], t["invoice"])


def patient_billing_history(spark: SparkSession, root: str) -> DataFrame:
    return billing.patient_billing_history(open_tables(spark, root)["invoice"])


def top_medicines_per_doctor(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    t = open_tables(spark, root)
    return billing.top_medicines_per_doctor(t["med_order"], t["order_medicine"], k)


# ---------------------------------------------------------------- activity


def busiest_hours(spark: SparkSession, root: str) -> DataFrame:
    return activity.busiest_hours(open_tables(spark, root)["appointment"])


def daily_appointment_trend(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_appointment_trend(open_tables(spark, root)["appointment"])


def distinct_patients_per_doctor_year(spark: SparkSession, root: str) -> DataFrame:
    return activity.distinct_patients_per_doctor_year(open_tables(spark, root)["appointment"])


def doctor_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return activity.doctor_monthly_workload(t["appointment"], t["staff"])


def room_utilization(spark: SparkSession, root: str) -> DataFrame:
    return activity.room_utilization(open_tables(spark, root)["appointment"])


def room_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return activity.room_conflicts(open_tables(spark, root)["appointment"])


def double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return activity.double_bookings(open_tables(spark, root)["appointment"])


def doctor_nurse_pairs(spark: SparkSession, root: str) -> DataFrame:
    return activity.doctor_nurse_pairs(open_tables(spark, root)["appointment"])


def nurse_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return activity.nurse_monthly_workload(t["appointment"], t["staff"])


def doctor_notes_per_month(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return activity.doctor_notes_per_month(t["report"], t["staff"])


def receptionist_bookings(spark: SparkSession, root: str) -> DataFrame:
    return activity.receptionist_bookings(open_tables(spark, root)["appointment"])


def new_and_returning_patients(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_and_returning_patients(open_tables(spark, root)["appointment"])


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.cohort_retention(open_tables(spark, root)["appointment"])


def patient_visit_summary(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return activity.patient_visit_summary(open_tables(spark, root)["appointment"], as_of)


def visit_intervals(spark: SparkSession, root: str) -> DataFrame:
    return activity.visit_intervals(open_tables(spark, root)["appointment"])


def care_episodes(spark: SparkSession, root: str, gap_days: int = 30) -> DataFrame:
    return activity.care_episodes(open_tables(spark, root)["appointment"], gap_days)


def upcoming_doctor_load(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return activity.upcoming_doctor_load(open_tables(spark, root)["appointment"], as_of)


def top_doctors_per_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return activity.top_doctors_per_month(open_tables(spark, root)["appointment"], k)


def audit_sample_per_doctor(spark: SparkSession, root: str, k: int = 20, seed: int = 7) -> DataFrame:
    return activity.audit_sample_per_doctor(open_tables(spark, root)["appointment"], k, seed)


def visits_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return activity.visits_by_age_band(t["appointment"], t["person"])


def address_parsing(spark: SparkSession, root: str) -> DataFrame:
    return activity.address_parsing(open_tables(spark, root)["person"])


def visits_by_state(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return activity.visits_by_state(t["appointment"], t["person"])


def staff_role_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.staff_role_summary(open_tables(spark, root)["staff"])


def multi_role_staff(spark: SparkSession, root: str) -> DataFrame:
    return activity.multi_role_staff(open_tables(spark, root)["staff"])


def patients_without_chart(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return activity.patients_without_chart(t["patient"], t["medical_chart"])


def chart_activity(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return activity.chart_activity(t["medical_chart"], t["report"])


def doctor_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return activity.doctor_activity_profile(
        t["staff"], t["appointment"], t["report"], *_order_tables(t)
    )


# ---------------------------------------------------------------- consultation notes


def report_pii_redaction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the masked notes as a shareable table and return it as written."""
    target = out or scratch_path(spark, "notes-redacted")
    notes.write_redacted_notes(open_tables(spark, root)["report"], target)
    return spark.read.parquet(target)


def report_keyword_search(spark: SparkSession, root: str, term: str = notes.DEFAULT_TERM) -> DataFrame:
    return notes.report_keyword_search(open_tables(spark, root)["report"], term)


def report_term_frequency(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    return notes.report_term_frequency(open_tables(spark, root)["report"], top)


def report_copy_detection(spark: SparkSession, root: str) -> DataFrame:
    return notes.report_copy_detection(open_tables(spark, root)["report"])


def report_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return notes.report_near_duplicates(open_tables(spark, root)["report"])


# ---------------------------------------------------------------- people


def note_ranking(spark: SparkSession, root: str, terms: str = "chest tightness fever", k: int = 20, index: str | None = None) -> DataFrame:
    """The notes that fit several search words best; ``index`` names the folder of a written index, else one is built first."""
    if index is None:
        index = scratch_path(spark, "note-index")
        search.write_note_index(open_tables(spark, root)["report"], index)
    return search.rank_notes(search.read_note_index(spark, index), terms, k)


def shared_addresses(spark: SparkSession, root: str) -> DataFrame:
    return people.shared_addresses(open_tables(spark, root)["person"])


def duplicate_patient_candidates(spark: SparkSession, root: str) -> DataFrame:
    return people.duplicate_patient_candidates(open_tables(spark, root)["person"])


def person_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return people.person_identity_clusters(open_tables(spark, root)["person"])


def likely_same_person(spark: SparkSession, root: str) -> DataFrame:
    return linkage.likely_same_person(open_tables(spark, root)["person"])


def care_team_components(spark: SparkSession, root: str) -> DataFrame:
    return people.care_team_components(open_tables(spark, root)["appointment"])


def patient_records(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return records.patient_records(t["patient"], t["person"], t["appointment"], t["report"], t["invoice"])


def research_extract(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Coded visits; without a ``secret`` a new one is drawn, so that nobody can link the codes."""
    t = open_tables(spark, root)
    return records.research_extract(t["appointment"], t["person"], secret or secrets.token_hex(16))


def settle_invoices(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, unmatched: str | None = None) -> DataFrame:
    """Payments matched to invoices; those without a known invoice are written to ``unmatched`` (by default a new scratch folder)."""
    t = open_tables(spark, root)
    billing.unmatched_payments(t["invoice"], t["payment"], as_of).write.parquet(unmatched or scratch_path(spark, "unmatched-payments"))
    return billing.settle_invoices(t["invoice"], t["payment"], as_of)


# ---------------------------------------------------------------- staff


def doctor_qualification_summary(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return staffing.doctor_qualification_summary(t["staff"], t["doctor_qualifications"], t["nurse_qualifications"])


def qualification_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return staffing.qualification_coverage(t["staff"], t["doctor_qualifications"], t["nurse_qualifications"], t["appointment"])


def mail_activity(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return staffing.mail_activity(t["mail"], t["staff"])


# ---------------------------------------------------------------- patterns


def return_visit_curve(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return activity.return_visit_curve(open_tables(spark, root)["appointment"], as_of)


def unusual_doctor_days(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return activity.unusual_doctor_days(open_tables(spark, root)["appointment"], as_of)


def medicine_combinations(spark: SparkSession, root: str, one_in: int = 10_000) -> DataFrame:
    return patterns.medicine_combinations(open_tables(spark, root)["order_medicine"], one_in)


def referral_ranking(spark: SparkSession, root: str) -> DataFrame:
    return patterns.referral_ranking(open_tables(spark, root)["appointment"])


def care_path_patterns(spark: SparkSession, root: str, min_patients: int = 5) -> DataFrame:
    return patterns.care_path_patterns(open_tables(spark, root)["appointment"], min_patients)


# ---------------------------------------------------------------- sketches


def approx_distinct_patients_per_doctor_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_patients_per_doctor_month(open_tables(spark, root)["appointment"])


def approx_patient_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return approx.approx_patient_age_quantiles(t["appointment"], t["person"])


def approx_top_patients(spark: SparkSession, root: str, top: int = 100) -> DataFrame:
    return approx.approx_top_patients(open_tables(spark, root)["appointment"], top)


# ---------------------------------------------------------------- loading and export


def ingest_hospital_tables(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Typed copies of all tables under ``target_root`` (a new folder under the
    shared checkpoint folder when not given) and the per-table counts."""
    target = target_root or scratch_path(spark, "ingest")
    return loading.ingest_hospital_tables(spark, root, target)


def insert_statement_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write person rows as INSERT statements, one per line, and return the statements."""
    statements = insert_statements(open_tables(spark, root)["person"], "person")
    write_insert_statements(statements, out or scratch_path(spark, "person-inserts"))
    return statements


def database_script(spark: SparkSession, root: str, out: str | None = None, constraints: bool = False) -> DataFrame:
    """Write schema and rows of all tables as a replayable SQL script, gzipped; returns the statements written per part.

    The raw extract breaks declared rules, so constraints are left out unless asked for.
    """
    out = out or scratch_path(spark, "database-script")
    folders = write_database_script(open_tables(spark, root), out, constraints=constraints, compression="gzip")
    counts = [(folder.rsplit("/", 1)[1], spark.read.text(folder).count()) for folder in folders]
    return spark.createDataFrame(counts, "part string, statements long")


def merge_appointment_feed(spark: SparkSession, root: str, target_path: str | None = None) -> DataFrame:
    target = target_path or scratch_path(spark, "appointment-merge")
    return loading.merge_appointment_feed(spark, open_tables(spark, root)["appointment"], target)


def merge_double_registrations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return upkeep.merge_double_registrations(open_tables(spark, root), out or scratch_path(spark, "merged-registrations"))


def archive_inactive_patients(spark: SparkSession, root: str, before: dt.date = dt.date(2021, 7, 1), out: str | None = None) -> DataFrame:
    return upkeep.archive_inactive_patients(open_tables(spark, root), before, out or scratch_path(spark, "patient-archive"))


# ---------------------------------------------------------------- forecasts and generation


def appointment_volume_forecast(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = open_tables(spark, root)
    return forecast.appointment_volume_forecast(t["appointment"], t["staff"], as_of)


def frequent_patient_forecast(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = open_tables(spark, root)
    return forecast.frequent_patient_forecast(t["appointment"], t["person"], as_of)


# People per unit of generator scale.
PEOPLE_PER_SCALE = 247_100


def generate_hospital_dataset(spark: SparkSession, root: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Write generated tables as large as the ones under ``root``, with names from its
    ``person`` table, to ``out`` (by default a new folder under the shared
    checkpoint folder), and return the row counts of what was written."""
    person = open_tables(spark, root)["person"]
    scale = person.count() / PEOPLE_PER_SCALE
    tables = generate.generate(spark, scale=scale, seed=seed, name_pool=person, extended=True)
    target = out or scratch_path(spark, "generated")
    write_tables(tables, target)
    return generate.row_counts({name: spark.read.parquet(f"{target}/{name}.parquet") for name in tables})
