"""Cost rules, facts and dimensions on hand-built bundles."""

import datetime as dt

from pyspark.sql import functions as F

from carestack.operators import enrich, marts, nested, staging
from carestack.sources import raw
from conftest import bundle, key, rows


def _staged(spark, *resources):
    res = nested.explode_resources(raw.ingest_raw_bundles(
        rows(spark, (key("f", "a.json"), bundle(*resources), "2026-03-01T00:00:00"))))
    return {name: build(res) for name, build in staging.STAGING_BUILDERS.items()}


def _enc(i, start, stop="2020-01-01T11:01:00", cls="ambulatory"):
    return {"resourceType": "Encounter", "id": i, "subject": {"reference": "urn:uuid:p"},
            "class": {"code": cls}, "period": {"start": start, "end": stop}}


def _eob(i, created, items):
    return {"resourceType": "ExplanationOfBenefit", "id": i, "created": created,
            "patient": {"reference": "urn:uuid:p"}, "item": items}


def _line(code, net, price, paid=0.0):
    return {"net": {"value": net}, "unitPrice": {"value": price}, "adjudication": [{"amount": {"value": paid}}],
            "productOrService": {"coding": [{"code": code}]}}


def test_encounter_medication_immunization_costs(spark):
    s = _staged(
        spark,
        {"resourceType": "Patient", "id": "p", "birthDate": "2000-12-31", "name": [{"given": ["A"], "family": "B"}]},
        _enc("e1", "2020-01-01T10:59:00"),
        _enc("e2", "2020-01-01T15:00:00"),
        _eob("c1", "2020-01-01T09:00:00", [_line("X", 60.0, 10.0, 5.0), _line("V", 40.0, 30.0)]),
        {"resourceType": "MedicationRequest", "id": "m0", "dispenseRequest": {"numberOfRepeatsAllowed": 0}},
        {"resourceType": "MedicationRequest", "id": "m3", "dispenseRequest": {"numberOfRepeatsAllowed": 3}},
        {"resourceType": "Immunization", "id": "i1", "vaccineCode": {"coding": [{"code": "V"}]}},
        {"resourceType": "Immunization", "id": "i2", "vaccineCode": {"coding": [{"code": "none"}]}},
        {"resourceType": "Procedure", "id": "pr", "code": {"coding": [{"code": "X"}]}},
    )
    tx = s["stg_claims_transactions"]
    enc = {r.encounter_id: r.total_cost for r in enrich.encounter_costs(s["stg_encounters"], tx).collect()}
    assert enc == {"e1": 100.0, "e2": 100.0}
    med = {r.medication_id: (r.base_cost, r.total_cost) for r in enrich.medication_costs(s["stg_medications"], tx).collect()}
    assert med == {"m0": (20.0, 0.0), "m3": (20.0, 60.0)}
    imm = {r.immunization_id: r.cost for r in enrich.immunization_costs(s["stg_immunizations"], tx).collect()}
    assert imm == {"i1": 30.0, "i2": 50.0}
    proc = {r.procedure_id: r.base_cost for r in enrich.procedure_costs(s["stg_procedures"], tx).collect()}
    assert proc == {"pr": 10.0}
    enriched = enrich.int_claims_enriched(
        enrich.encounter_costs(s["stg_encounters"], tx), enrich.procedure_costs(s["stg_procedures"], tx),
        enrich.medication_costs(s["stg_medications"], tx), enrich.immunization_costs(s["stg_immunizations"], tx))
    fact = {r.encounter_id: r for r in marts.fct_encounters(s["stg_encounters"], enriched).collect()}
    assert fact["e1"].encounter_duration_hours == 1
    assert fact["e1"].patient_responsibility == 95.0
    assert fact["e1"].start_date_key == 20200101
    dim = marts.dim_patients(s["stg_patients"], enriched, dt.date(2001, 1, 1)).first()
    assert (dim.age, dim.full_name, dim.lifetime_healthcare_expenses, dim.is_alive) == (1, "A B", 200.0, True)
    meds = {r.medication_key: r.patient_responsibility for r in marts.fct_medications(
        s["stg_medications"], enrich.int_medication_reasons(s["stg_medications"], s["stg_conditions"]), enriched).collect()}
    # Coverage is the mean payment over all lines, (5 + 0) / 2.
    assert meds == {"m0": -2.5, "m3": 57.5}


def test_encounter_class_dimension(spark):
    s = _staged(spark, _enc("e1", "2020-01-01T00:00:00", cls="AMB"), _enc("e2", "2020-01-01T00:00:00", cls="emergency"),
                _enc("e3", "2020-01-01T00:00:00", cls=" Emergency"))
    out = {r.encounter_class_code: (r.encounter_class_friendly_name, r.is_acute_care)
           for r in marts.dim_encounter_class(s["stg_encounters"]).collect()}
    assert out == {"AMB": ("AMB", False), "emergency": ("Emergency Department", True), " Emergency": (" Emergency", False)}


def test_date_dimension(spark):
    d = marts.dim_date(spark)
    assert d.count() == 11322
    row = d.where(F.col("date_key") == 20240303).first()
    assert (row.day_of_week, row.day_name, row.month_name, row.quarter_name, row.is_weekend) == (0, "Sun", "March", "Q1", True)
