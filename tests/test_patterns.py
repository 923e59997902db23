"""Combined medicines, hand-overs and care paths against plain searches of small made-up histories."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from clinic_analytics.operators import ordered
from clinic_analytics.plans import activity, patterns
from clinic_analytics.schema import TABLES


def _appointments(spark, seed=3, visits=400, patients=12, doctors=4):
    """Made-up visits with copies, ties in time, pauses and missing ids, in random order."""
    dice = random.Random(seed)
    rows = []
    for k in range(visits):
        time = dt.datetime(2024, 1, 1) + dt.timedelta(hours=dice.randrange(0, 24 * 200, 12))
        patient = dice.choice([None, *range(patients), 1, 1, 1])
        rows.append((k, time, "1", patient, dice.choice([None, *range(100, 100 + doctors)]), None, None))
    rows += dice.choices(rows, k=40)
    dice.shuffle(rows)
    return rows, spark.createDataFrame(rows, TABLES["appointment"].schema)


def _histories(rows):
    own = defaultdict(list)
    for app_id, time, _, patient, doctor, *_ in set(rows):
        if patient is not None and doctor is not None:
            own[patient].append((time, app_id, doctor))
    return {k: sorted(v) for k, v in own.items()}


def test_medicine_sets_equal_all_subsets_of_small_orders(spark):
    dice = random.Random(7)
    lines = [(dice.choice([None, *range(60)]), dice.choice([None, *range(8)])) for _ in range(260)]
    lines += [(100 + k, m) for k in range(4) for m in (20, 21)] + [(200, 30), (200, 31), (201, 30), (201, 31)]
    frame = spark.createDataFrame([(k, *x) for k, x in enumerate(lines)], "ord_med_id long, order_id long, medicine long")
    orders = defaultdict(set)
    for order, medicine in lines:
        if order is not None and medicine is not None:
            orders[order].add(medicine)
    counts = Counter(s for items in orders.values() for n in range(1, len(items) + 1) for s in combinations(sorted(items), n))
    total = len(orders)
    for one_in, least in ((10_000, 2), (10, -(-total // 10))):
        want = {}
        for items, n in counts.items():
            together, chance = n * total ** (len(items) - 1), math.prod(counts[(i,)] for i in items)
            if len(items) > 1 and n >= least and together > chance:
                want[items] = (n, pytest.approx(together / chance))
        got = {tuple(r.medicines): (r.orders, r.lift) for r in patterns.medicine_combinations(frame, one_in).collect()}
        assert got == want and want
    assert patterns.medicine_combinations(frame.where("false")).count() == 0


def test_sets_as_frequent_as_by_chance_are_left_out(spark):
    lines = [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2)]
    frame = spark.createDataFrame(lines, "order_id long, medicine long")
    assert patterns.medicine_combinations(frame).count() == 0


def test_scores_solve_the_ranking_equations(spark):
    rows, frame = _appointments(spark, doctors=9, visits=150)
    # Doctor 500 gets a patient and hands nobody on.
    rows.append((9000, dt.datetime(2026, 1, 1), "1", 1, 500, None, None))
    frame = spark.createDataFrame(rows, frame.schema)
    sent = Counter()
    for visits in _histories(rows).values():
        sent.update((a[2], b[2]) for a, b in zip(visits, visits[1:]) if a[2] != b[2])
    doctors = sorted({d for pair in sent for d in pair})
    n, place = len(doctors), {d: k for k, d in enumerate(doctors)}
    share = np.zeros((n, n))
    for (a, b), w in sent.items():
        share[place[b], place[a]] = w
    totals = share.sum(0)
    share = np.where(totals > 0, share / np.where(totals > 0, totals, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))
    got = {r.doctor_id: (r.score, r.received) for r in patterns.referral_ranking(frame).collect()}
    assert sorted(got) == doctors and 500 in got
    for d in doctors:
        assert got[d] == (pytest.approx(want[place[d]], rel=1e-4), sum(w for (_, b), w in sent.items() if b == d))
    assert patterns.referral_ranking(frame.where("false")).count() == 0


def test_path_patterns_equal_all_sequences_of_short_histories(spark):
    rows, frame = _appointments(spark, visits=260)
    people, places = defaultdict(set), Counter()
    for patient, visits in _histories(rows).items():
        paths, before = [], None
        for time, _, doctor in visits:
            if before is None or time - before > dt.timedelta(days=30):
                paths.append([])
            if not paths[-1] or paths[-1][-1] != doctor:
                paths[-1].append(doctor)
            before = time
        for path in paths:
            for a in range(len(path)):
                for b in range(a + 2, len(path) + 1):
                    people[tuple(path[a:b])].add(patient)
                    places[tuple(path[a:b])] += 1
    want = {s: (len(p), places[s]) for s, p in people.items() if len(p) >= 3}
    got = {tuple(r.doctors): (r.patients, r.occurrences) for r in patterns.care_path_patterns(frame, 3).collect()}
    assert got == want and max(map(len, want)) > 3


def test_patients_with_many_visits_keep_their_order(spark, monkeypatch):
    """Cutting the visits of crowded patients by day changes no hand-over and no path."""
    rows, frame = _appointments(spark, seed=8)
    frame = spark.createDataFrame([*rows, (None, rows[0][1], "1", 1, 100, None, None)], frame.schema)
    results = lambda: [sorted(map(tuple, df.collect())) for df in (patterns.hand_overs(frame), patterns.care_path_patterns(frame, 3))]
    whole = results()
    for most in (60, 0):  # one patient has more visits than the first, all have more than the other
        monkeypatch.setattr(ordered, "GROUP_ROWS", most)
        assert results() == whole and all(whole)


def test_planted_days_stand_out(spark):
    """One doctor with two to four made-up visits a day, but for one crowded day."""
    dice, rows = random.Random(1), []
    for day in range(400):
        count = 16 if day == 200 else dice.randrange(2, 5)
        rows += [(len(rows) + k, dt.datetime(2025, 1, 1, 9) + dt.timedelta(days=day), "1", 1, 7, None, None) for k in range(count)]
    found = activity.unusual_doctor_days(spark.createDataFrame(rows, TABLES["appointment"].schema)).collect()
    assert [(r.doctor_id, r.day, r.appointments) for r in found] == [(7, dt.date(2025, 7, 20), 16)]


def test_return_curve_of_a_hand_worked_table(spark):
    """Made-up patients: back after 2 and 5 days, and one seen for 3 days without a return."""
    day = lambda n: dt.datetime(2026, 1, n, 9)
    rows = [(1, 1), (1, 1), (1, 3), (1, 9), (2, 1), (2, 6), (3, 6), (None, 1), (4, 30)]
    rows = [(k, day(n), "1", patient, None, None, None) for k, (patient, n) in enumerate(rows)]
    curve = activity.return_visit_curve(spark.createDataFrame(rows, TABLES["appointment"].schema), dt.date(2026, 1, 10)).collect()
    assert [tuple(r)[:3] for r in sorted(curve)] == [(2, 3, 1), (5, 1, 1)]
    assert [r.share_back for r in sorted(curve)] == [pytest.approx(1 / 3), 1.0]
