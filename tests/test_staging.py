"""Staging rules on hand-built bundles (made-up patients and claims)."""

import datetime as dt

from carestack.operators import nested, staging
from carestack.sources import raw
from conftest import bundle, key, rows

SS = {"type": {"coding": [{"code": "SS"}]}}


def _res(spark, *items):
    return nested.explode_resources(raw.ingest_raw_bundles(rows(spark, *items)))


def test_latest_copy_wins_and_repeats_collapse(spark):
    old = bundle({"resourceType": "Patient", "id": "p", "gender": "female"})
    new = bundle({"resourceType": "Patient", "id": "p", "gender": "male"})
    res = _res(
        spark,
        (key("f", "a.json"), old, "2026-03-01T00:00:00"),
        (key("f", "a.json"), new, "2026-03-02T00:00:00"),
        (key("f", "a.json"), new, "2026-03-02T00:00:00"),
        (key("f", "0.json"), old, "2026-03-02T00:00:00"),
    )
    out = staging.stg_patients(res).collect()
    assert [(r.id, r.gender) for r in out] == [("p", "male")]


def test_patient_identifiers_extensions_and_address(spark):
    patient = {
        "resourceType": "Patient",
        "id": "p",
        "birthDate": "2000-12-31",
        "identifier": [dict(SS, value="111"), dict(SS, value="999"), {"type": {"coding": [{"code": "DL"}]}, "value": "D1"}],
        "name": [{"prefix": ["Ms."], "given": ["Ana", "Lía"], "family": "Pérez"}],
        "extension": [
            {"url": "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race",
             "extension": [{"url": "ombCategory", "valueString": "x"}, {"url": "text", "valueString": "White"}]},
            {"url": "http://hl7.org/fhir/StructureDefinition/patient-birthPlace", "valueAddress": {"city": "Köln"}},
        ],
        "address": [{"line": ["1 Main"], "city": "Boston", "district": "Suffolk", "postalCode": "02100",
                     "extension": [{"url": "http://hl7.org/fhir/StructureDefinition/geolocation",
                                    "extension": [{"url": "latitude", "valueDecimal": 42.5},
                                                  {"url": "longitude", "valueDecimal": -71.25}]}]},
                    {"city": "Other"}],
    }
    r = staging.stg_patients(_res(spark, (key("f", "a.json"), bundle(patient), "2026-03-01T00:00:00"))).first()
    assert (r.ssn, r.drivers, r.passport) == ("999", "D1", None)
    assert (r.prefix, r.first, r.middle, r.last) == ("Ms.", "Ana", "Lía", "Pérez")
    assert (r.race, r.ethnicity, r.birthplace) == ("White", None, "Köln")
    assert (r.city, r.county, r.zip, r.lat, r.lon) == ("Boston", "Suffolk", "02100", 42.5, -71.25)
    assert r.birthdate == dt.date(2000, 12, 31)
    first = nested.patient_demographics(_res(spark, (key("f", "a.json"), bundle(patient), "2026-03-01T00:00:00"))).first()
    assert first.ssn == "111"


def test_observation_values(spark):
    obs = [
        {"resourceType": "Observation", "id": "q", "valueQuantity": {"value": 1.50, "unit": "mg"}},
        {"resourceType": "Observation", "id": "c", "valueCodeableConcept": {"coding": [{"display": "Pos"}], "text": "t"}},
        {"resourceType": "Observation", "id": "t", "valueCodeableConcept": {"text": "only text"}},
        {"resourceType": "Observation", "id": "s", "valueString": "abc"},
        {"resourceType": "Observation", "id": "b", "valueBoolean": False},
        {"resourceType": "Observation", "id": "k", "component": [{"valueQuantity": {"value": 3}}]},
        {"resourceType": "Observation", "id": "n", "valueQuantity": None},
    ]
    out = {r.id: (r.value, r.units, r.type) for r in staging.stg_observations(
        _res(spark, (key("f", "a.json"), bundle(*obs), "2026-03-01T00:00:00"))).collect()}
    assert out == {
        "q": ("1.5", "mg", "numeric"),
        "c": ("Pos", None, "text"),
        "t": ("only text", None, "text"),
        "s": ("abc", None, "text"),
        "b": ("false", None, "text"),
        "k": (None, None, "text"),
        "n": (None, None, "text"),
    }


def test_imaging_instances(spark):
    study = {"resourceType": "ImagingStudy", "id": "st", "started": "2020-01-01T00:00:00Z",
             "series": [{"uid": "s1", "modality": {"code": "CT"}, "instance": [{"uid": "i1"}, {"uid": "i2"}]},
                        {"uid": "s2", "instance": [{"uid": "i3", "sopClass": {"code": "x"}}, {"uid": "i4"}]}]}
    empty = {"resourceType": "ImagingStudy", "id": "none", "series": [{"uid": "s"}]}
    out = staging.stg_imaging_studies(_res(spark, (key("f", "a.json"), bundle(study, empty), "2026-03-01T00:00:00"))).collect()
    assert sorted(r.instance_uid for r in out) == ["i1", "i2", "i3", "i4"]
    assert {r.study_id for r in out} == {"st"}


def test_supplies_devices_providers(spark):
    items = [
        {"resourceType": "SupplyDelivery", "id": "s1", "suppliedItem": {"quantity": {"value": 2.6}}},
        {"resourceType": "SupplyDelivery", "id": "s2", "suppliedItem": {"quantity": {"value": 0.4}}},
        {"resourceType": "SupplyDelivery", "id": "s3"},
        {"resourceType": "Device", "id": "d1", "deviceName": [{"name": "Pump"}]},
        {"resourceType": "Practitioner", "id": "pr",
         "identifier": [{"system": "http://hl7.org/fhir/sid/us-npi", "value": "123"}],
         "name": [{"prefix": ["Dr."], "given": ["A"], "family": "B"}]},
    ]
    res = _res(spark, (key("f", "a.json"), bundle(*items), "2026-03-01T10:00:00"))
    assert {r.id: r.quantity for r in staging.stg_supplies(res).collect()} == {"s1": 3, "s2": 0, "s3": 1}
    d = staging.stg_devices(res).first()
    assert (d.description, d.start) == ("Pump", dt.datetime(2026, 3, 1, 10, 0))
    p = staging.stg_providers(res).first()
    assert (p.id, p.name, p.speciality) == ("123", None, "General Practice")


def test_claim_lines_and_payers(spark):
    eob = {"resourceType": "ExplanationOfBenefit", "id": "c1", "created": "2020-05-01T08:00:00Z",
           "patient": {"reference": "urn:uuid:p"}, "insurer": {"display": "Medicare"},
           "item": [{"net": {"value": 10.0}, "unitPrice": {"value": 10.0}, "adjudication": [{"amount": {"value": 4.0}}],
                     "productOrService": {"coding": [{"code": "X"}]}, "diagnosisSequence": [1, 2]},
                    {"quantity": {"value": 2.6}}]}
    self_pay = dict(eob, id="c2", insurer={"display": "NO_INSURANCE"}, item=[])
    res = _res(spark, (key("f", "a.json"), bundle(eob, self_pay), "2026-03-01T00:00:00"))
    lines = sorted(staging.stg_claims_transactions(res).collect(), key=lambda r: r.chargeid)
    assert [(r.chargeid, r.amount, r.unitamount, r.payments, r.units) for r in lines] == [
        (0, 10.0, 10.0, 4.0, 1.0), (1, 0.0, 0.0, 0.0, 2.6)]
    assert (lines[0].diagnosisref1, lines[0].diagnosisref2, lines[0].diagnosisref3) == (1, 2, None)
    payers = {r.name: r.ownership for r in staging.stg_payers(res).collect()}
    assert payers == {"Medicare": "Government", "NO_INSURANCE": "Self-Pay"}
