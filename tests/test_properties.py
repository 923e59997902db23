"""Queries without a single exact answer, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from clinic_analytics import jobs
from clinic_analytics.functions.dates import completed_years
from clinic_analytics.plans import activity, approx, forecast, generate, notes, people, quality, reports
from clinic_analytics.schema import EXTENDED_ORDER, LOAD_ORDER
from clinic_analytics.sources.tables import open_tables

from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, request):
    """Tables of the mid-sized set, and of the set with nulls, repeats and shuffled rows."""
    return open_tables(spark, data_dir(request.param))


@pytest.fixture(scope="module")
def apps_pd(t):
    return t["appointment"].toPandas().drop_duplicates("app_id")


def test_distinct_patient_estimates_within_bounds(t, apps_pd):
    got = {(r["doctor_id"], r["month"]): r["patients_est"] for r in approx.approx_distinct_patients_per_doctor_month(t["appointment"]).collect()}
    a = apps_pd.dropna(subset=["doctor_id", "app_time"])
    a = a.assign(month=a["app_time"].dt.to_period("M").dt.start_time.dt.date)
    exact = a.groupby(["doctor_id", "month"])["patient_id"].nunique().to_dict()
    assert set(got) == set(exact)
    for k, n in exact.items():
        est = got[k]
        assert est == n if n < 50 else abs(est - n) <= 0.05 * n


def test_age_quartiles_within_rank_tolerance(t, apps_pd):
    got = {r["doctor_id"]: r for r in approx.approx_patient_age_quantiles(t["appointment"], t["person"]).collect()}
    births = t["person"].select("person_id", "date_of_birth").toPandas().set_index("person_id")["date_of_birth"]
    a = apps_pd.dropna(subset=["doctor_id", "patient_id"])
    a = a[a["patient_id"].isin(births.index)]
    for doctor, g in a.groupby("doctor_id"):
        ages = sorted(
            d.year - b.year - ((d.month, d.day) < (b.month, b.day))
            for d, b in zip(g["app_time"].dt.date, births.loc[g["patient_id"]].values)
        )
        n = len(ages)
        row = got[doctor]
        assert row["n"] == n
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            target = math.ceil(p * n)
            tol = max(1, round(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(ages) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_top_patients_bounds(t, apps_pd):
    got = {r["patient_id"]: r["visits_est"] for r in approx.approx_top_patients(t["appointment"]).collect()}
    exact = apps_pd.dropna(subset=["patient_id"]).groupby("patient_id")["app_id"].nunique()
    cut = exact.sort_values(ascending=False).iloc[99]
    assert len(got) == 100
    for p, v in got.items():
        assert abs(v - exact[p]) <= 0.01 * exact[p] and exact[p] >= 0.95 * cut
    assert set(exact[exact > 1.05 * cut].index) <= set(got)


def _words(text):
    return [w.casefold() for w in re.findall(r"[^\W\d_]+", text)]


def test_near_duplicates_precision_and_recall(t):
    got = {(r["report_a"], r["report_b"]): r["similarity"] for r in notes.report_near_duplicates(t["report"]).collect()}
    rep = t["report"].toPandas().dropna(subset=["chart_id"])
    shingles = {}
    for rid, text in zip(rep["report_id"], rep["results_of_consultation"]):
        w = _words(text)
        if len(w) >= 3:
            shingles[rid] = {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}
    exact = {}
    for _, g in rep[rep["report_id"].isin(shingles)].groupby("chart_id"):
        ids = sorted(g["report_id"])
        for i, a in enumerate(ids):
            for b in ids[i + 1 :]:
                sa, sb = shingles[a], shingles[b]
                exact[(a, b)] = len(sa & sb) / len(sa | sb)
    for pair, sim in got.items():
        assert exact[pair] >= 0.6 and sim == pytest.approx(exact[pair])
    strong = [p for p, s in exact.items() if s >= 0.8]
    assert strong and sum(p in got for p in strong) >= 0.95 * len(strong)


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_care_team_components_match_union_find(t, apps_pd):
    got = {r["person_id"]: (r["component"], r["size"]) for r in people.care_team_components(t["appointment"]).collect()}
    a = t["appointment"].toPandas()
    nodes = set(a["doctor_id"].dropna().astype(int)) | set(a["nurse_id"].dropna().astype(int))
    edges = a.dropna(subset=["doctor_id", "nurse_id"])[["doctor_id", "nurse_id"]].astype(int).values.tolist()
    assert got == _components(edges, nodes)


def _name_key(v):
    if v is None:
        return None
    d = "".join(c for c in unicodedata.normalize("NFKD", v) if not unicodedata.combining(c))
    return " ".join(d.casefold().split())


def test_duplicate_candidates_and_clusters_match_brute_force(t):
    p = t["person"].toPandas()
    p["nn"], p["ns"] = p["name"].map(_name_key), p["surname"].map(_name_key)
    pairs = {}
    for _, g in p.groupby("date_of_birth"):
        rows = g.sort_values("person_id").to_dict("records")
        for i, a in enumerate(rows):
            for b in rows[i + 1 :]:
                same_ssn = a["ssn"] is not None and a["ssn"] == b["ssn"]
                same_name = a["nn"] is not None and a["ns"] is not None and a["nn"] == b["nn"] and a["ns"] == b["ns"]
                if same_ssn or same_name:
                    pairs[(a["person_id"], b["person_id"])] = (same_ssn, same_name)
    got = {(r["person_a"], r["person_b"]): (r["same_ssn"], r["same_name"]) for r in people.duplicate_patient_candidates(t["person"]).collect()}
    assert got == pairs and pairs
    nodes = {x for pair in pairs for x in pair}
    want = _components(list(pairs), nodes)
    clusters = {r["person_id"]: (r["cluster"], r["size"]) for r in people.person_identity_clusters(t["person"]).collect()}
    assert clusters == want


def test_text_helpers_match_python(t):
    rep = t["report"].toPandas().set_index("report_id")["results_of_consultation"]
    red = {r["report_id"]: (r["text"], r["masked"]) for r in notes.report_pii_redaction(t["report"]).collect()}
    for rid, text in rep.items():
        s1, n1 = re.subn(r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])", "[ID]", text)
        s2, n2 = re.subn(r"555-[0-9]{4}(?![0-9])", "[PHONE]", s1)
        assert red[rid] == (s2, n1 + n2)
    assert any(n for _, n in red.values())
    hits = {r["report_id"]: r["hits"] for r in notes.report_keyword_search(t["report"], "Fever").collect()}
    want = {rid: n for rid, text in rep.items() if (n := sum(w.casefold() == "fever" for w in re.findall(r"[^\W_]+", text)))}
    assert hits == want and hits
    occ, docs = Counter(), Counter()
    for text in rep:
        w = _words(text)
        occ.update(w)
        docs.update(set(w))
    ranked = sorted(occ, key=lambda w: (-occ[w], w))[:100]
    got = [(r["word"], r["occurrences"], r["notes"], r["rank"]) for r in notes.report_term_frequency(t["report"]).orderBy("rank").collect()]
    assert got == [(w, occ[w], docs[w], i + 1) for i, w in enumerate(ranked)]


def test_copy_detection_on_made_up_notes(spark):
    from clinic_analytics.schema import TABLES

    base = dt.datetime(2024, 1, 1)
    rows = [
        (1, 5, None, None, base, "Fever, rest."),
        (2, 5, None, None, base + dt.timedelta(days=1), "  FEVER,   rest.\n"),
        (3, 5, None, None, base + dt.timedelta(days=2), "fever, rest."),
        (4, 6, None, None, base, "fever, rest."),
        (5, 5, None, None, base, ""),
        (6, 5, None, None, base + dt.timedelta(days=3), " "),
        (7, None, None, None, base, "fever, rest."),
    ]
    report = spark.createDataFrame(rows, TABLES["report"].schema)
    got = sorted(tuple(r) for r in notes.report_copy_detection(report).collect())
    assert got == [(2, 5, 1), (3, 5, 1)]


def test_audit_sample_properties(t, apps_pd):
    one = activity.audit_sample_per_doctor(t["appointment"], k=20, seed=3).toPandas()
    two = activity.audit_sample_per_doctor(t["appointment"], k=20, seed=3).toPandas()
    other = activity.audit_sample_per_doctor(t["appointment"], k=20, seed=4).toPandas()
    assert sorted(one["app_id"]) == sorted(two["app_id"]) != sorted(other["app_id"])
    assert one["app_id"].is_unique
    real = apps_pd.dropna(subset=["doctor_id"]).set_index("app_id")["doctor_id"]
    assert all(real[a] == d for a, d in zip(one["app_id"], one["doctor_id"]))
    sizes = real.groupby(real).size()
    got = one.groupby("doctor_id").size()
    assert all(got[d] == min(20, n) for d, n in sizes.items())


def test_generator_is_deterministic_and_clean(spark):
    def digest(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        tables = generate.generate(spark, scale=0.001, seed=5)
        return {name: sorted(map(tuple, df.collect())) for name, df in tables.items()}

    first, second = digest(3), digest(11)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    tables = generate.generate(spark, scale=0.001, seed=5, extended=True)
    double = generate.generate(spark, scale=0.002, seed=5)
    for name in ("appointment", "report", "med_order", "order_medicine"):
        assert double[name].count() == 2 * tables[name].count()
    names = LOAD_ORDER + EXTENDED_ORDER
    assert set(tables) == set(names)
    for audit in (quality.audit_not_null, quality.audit_primary_keys, quality.audit_foreign_keys, quality.audit_lengths):
        assert all(r["violations"] == 0 for r in audit(tables, names).collect())
    assert reports.doctor_slot_load(tables["appointment"], tables["staff"], tables["person"]).count() > 0


def test_volume_forecast_beats_the_recent_mean_on_held_out_weeks(t, apps_pd):
    cut = dt.date(2026, 4, 6)
    fc = forecast.appointment_volume_forecast(t["appointment"], t["staff"], cut).toPandas()
    a = apps_pd.dropna(subset=["doctor_id"])
    a = a[(a["app_time"] >= pd.Timestamp(cut)) & (a["app_time"] < pd.Timestamp(cut + dt.timedelta(weeks=8)))]
    a = a.assign(week=(a["app_time"].dt.normalize() - pd.to_timedelta(a["app_time"].dt.weekday, unit="D")).dt.date)
    actual = a.groupby(["doctor_id", "week"]).size()
    err = sum(abs(r.forecast - actual.get((r.doctor_id, r.week), 0)) for r in fc.itertuples())
    before = apps_pd[(apps_pd["app_time"] >= pd.Timestamp(cut - dt.timedelta(weeks=4))) & (apps_pd["app_time"] < pd.Timestamp(cut))]
    mean = before.groupby("doctor_id").size() / 4
    assert err < sum(abs(mean.get(r.doctor_id, 0) - actual.get((r.doctor_id, r.week), 0)) for r in fc.itertuples())


def test_frequent_patient_forecast_held_out(spark, t):
    hit = predicted_total = actual_total = 0
    for month in range(1, 7):
        cut = dt.date(2026, month, 1)
        following = dt.date(2026, month + 1, 1)
        predicted = {r["person_id"] for r in forecast.frequent_patient_forecast(t["appointment"], t["person"], cut).collect()}
        actual = {r["person_id"] for r in reports.frequent_patients(t["appointment"], t["person"], following).collect()}
        hit += len(predicted & actual)
        predicted_total += len(predicted)
        actual_total += len(actual)
    assert actual_total and hit / predicted_total >= 0.5 and hit / actual_total >= 0.5


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["last_visit_staff", "last_visit_staff_all", "doctor_slot_load", "frequent_patients", "monthly_income",
     "long_serving_doctors", "appointment_staff", "order_totals", "visit_intervals", "care_episodes"],
)
def test_plans_have_no_nested_loops_or_python(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_reports_scan_appointment_once(spark, root):
    plan = _plan(jobs.doctor_slot_load(spark, root))
    assert plan.count("appointment.parquet") == 1


def test_results_do_not_depend_on_session_time_zone(spark, root):
    names = ["doctor_slot_load", "visit_intervals", "care_episodes", "patient_charges", "busiest_hours"]
    before = {n: sorted(map(tuple, getattr(jobs, n)(spark, root).collect())) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {n: sorted(map(tuple, getattr(jobs, n)(spark, root).collect())) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_completed_years_edge_cases(spark):
    df = spark.createDataFrame(
        [(dt.date(1972, 2, 29), dt.date(2022, 2, 28)), (dt.date(1972, 2, 29), dt.date(2022, 3, 1)), (dt.date(2000, 5, 5), dt.date(2000, 5, 4))],
        "b date, d date",
    )
    assert [r[0] for r in df.select(completed_years(df.b, df.d)).collect()] == [49, 50, -1]


def test_folding_matches_python_casefold(spark):
    from clinic_analytics.functions.text import with_folded

    # Made-up words covering characters whose folding differs from lower-casing.
    words = ["Straße", "µg", "ΟΔΥΣΣΕΥΣ", "ﬁne", "Émile", "İstanbul", "ǅemal", "plain", "ŉ"]
    df = spark.createDataFrame([(w,) for w in words], "form string")
    got = {r["form"]: r["word"] for r in with_folded(df, "form", "word").collect()}
    assert got == {w: w.casefold() for w in words}
