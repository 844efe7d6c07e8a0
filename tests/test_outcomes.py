"""Readmissions, cohorts and prevalence against direct counts."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from carestack.operators import outcomes

DAY = dt.datetime(2024, 11, 1)
PICK = random.Random(4)


def test_next_stays(spark):
    stays = []
    for k in range(600):
        start = DAY + dt.timedelta(days=PICK.randint(0, 60), hours=PICK.choice([0, 12]))
        stop = PICK.choice([start, start, start + dt.timedelta(days=PICK.randint(0, 9)), start - dt.timedelta(days=1), None])
        stays.append((f"e{PICK.random()}", PICK.choice(["a", "b", "c", "", None]), start, stop, PICK.choice(["IMP", "inpatient", "AMB"]), "r"))
    table = spark.createDataFrame(stays, "id string, patient string, start timestamp_ntz, stop timestamp_ntz, encounterclass string, reasoncode string")
    valid = [s for s in stays if s[1] and s[3] and s[3] >= s[2] and s[4] != "AMB"]
    expected = {}
    for s in valid:
        later = [(o[2], o[0]) for o in valid if o[1] == s[1] and o[0] != s[0] and o[2] >= s[3]]
        start, found = min(later, default=(None, None))
        wait = (start.date() - s[3].date()).days if start else None
        expected[s[0]] = (found, wait, wait is not None and wait <= 5)
    rows = outcomes.hospital_readmissions(table, 5).collect()
    assert len(rows) == len(valid)
    assert {r.encounter_id: (r.next_encounter_id, r.days_to_next, r.readmitted) for r in rows} == expected


def _conditions(spark):
    rows = [
        (PICK.choice([None, "s"]), PICK.choice(["X", "Y", None]), PICK.choice(["p1", "p2", "p3", "p4", "", None]), f"d{k % 3}",
         PICK.choice([None, dt.date(2020 + k % 6, 1 + k % 12, 5)]), PICK.choice([None, dt.date(2025, 1, 1)]))
        for k in range(60)
    ]
    return rows, spark.createDataFrame(rows, "system string, code string, patient string, description string, start date, stop date")


def test_cohorts(spark):
    rows, conditions = _conditions(spark)
    visits = [(PICK.choice(["p1", "p2", "p3", "p9", None]), PICK.choice([None, dt.datetime(2020 + k % 7, 1 + k % 12, 5, 10)]), float(k)) for k in range(300)]
    fact = spark.createDataFrame(visits, "patient_id string, encounter_start_datetime timestamp_ntz, total_claim_cost double")
    first = {}
    for system, code, patient, _, start, _ in rows:
        if code and patient and start:
            key = (system, code, patient)
            first[key] = min(start, first.get(key, start))
    expected = defaultdict(lambda: [set(), 0, 0.0])
    for (system, code, patient), index in first.items():
        for who, at, cost in visits:
            if who == patient and at and at.date() >= index:
                cell = expected[system, code, at.year - index.year]
                cell[0].add(who)
                cell[1] += 1
                cell[2] += cost
    found = {(r.system, r.code, r.years_since): r for r in outcomes.condition_cohorts(conditions, fact).collect()}
    assert set(found) == set(expected)
    for key, (who, n, cost) in expected.items():
        row = found[key]
        assert (row.patients, row.encounters, row.cohort_size) == (len(who), n, sum(k[:2] == key[:2] for k in first))
        assert row.total_cost == pytest.approx(cost) and row.cost_per_patient == pytest.approx(cost / len(who))


def test_prevalence(spark):
    rows, conditions = _conditions(spark)
    patients = spark.createDataFrame([("p1", True), ("p2", True), ("p3", False), ("p4", True), ("p8", True)], "patient_id string, is_alive boolean")
    today = dt.date(2023, 6, 1)
    counting = [r for r in rows if r[1] and r[2] in ("p1", "p2", "p4") and (r[4] is None or r[4] <= today)]
    expected = {}
    for key in {r[:2] for r in counting}:
        own = [r for r in counting if r[:2] == key]
        active = {r[2] for r in own if r[5] is None or r[5] > today}
        expected[key] = (max(r[3] for r in own), len({r[2] for r in own}), len(active), 4, 25.0 * len(active))
    found = {(r.system, r.code): (r.description, r.patients, r.active_patients, r.population, r.prevalence_pct) for r in outcomes.disease_prevalence(conditions, patients, today).collect()}
    assert found == expected
