"""Bundle transforms: redaction, metadata, validation, export, filter."""

import json

from carestack.operators import bundles, nested
from carestack.sources import raw
from conftest import bundle, key, rows

# A made-up patient with identifying fields, for the redaction test.
PATIENT = {"resourceType": "Patient", "id": "p", "identifier": [{"value": "1"}], "address": [{"city": "X"}],
           "telecom": [{"value": "555"}], "name": [{"given": ["Ana"], "family": "Lee"}],
           "extension": [{"url": "u", "valueString": "kept"}], "gender": "female"}


def _raw(spark, *texts):
    return raw.ingest_raw_bundles(rows(spark, *[(key("f", f"{i}.json"), t, "2026-03-01T00:00:00") for i, t in enumerate(texts)]))


def test_deidentify(spark):
    doc = bundle(PATIENT, {"resourceType": "Condition", "id": "c"})
    out = bundles.deidentify_patients(_raw(spark, doc, '{"resourceType":"Bundle"}')).collect()
    by_key = {r.file_key[-6:]: r for r in out}
    red = json.loads(by_key["0.json"].bundle.toJson())
    want = json.loads(doc)
    p = want["entry"][0]["resource"]
    for k in ("identifier", "address", "telecom"):
        p.pop(k)
    p["name"] = [{"text": "REDACTED"}]
    assert red == want
    assert by_key["0.json"].patients_redacted == 1
    assert json.loads(by_key["1.json"].bundle.toJson()) == {"resourceType": "Bundle"}


def test_stamp_metadata(spark):
    doc = bundle(PATIENT, metadata={"old": True})
    out = bundles.stamp_metadata(_raw(spark, doc), "2026-01-01T00:00:00Z", "src", run_id="r1").first()
    got = json.loads(out.bundle.toJson())
    assert got["metadata"] == {"processed_at": "2026-01-01T00:00:00Z", "source": "src", "version": "1.0", "run_id": "r1"}
    assert got["entry"] == json.loads(doc)["entry"]


def test_validate(spark):
    doc = json.dumps({"resourceType": "Other", "entry": [{"resource": {"resourceType": "", "id": None}}, {"x": 1},
                                                          {"resource": {"resourceType": "Patient", "id": "1"}}]})
    out = {(r.rule, r.position) for r in bundles.validate_bundles(_raw(spark, doc, '{"resourceType":"Bundle"}')).collect()}
    assert out == {("root_not_bundle", None), ("missing_resource_type", 0), ("missing_id", 0), ("missing_resource", 1),
                   ("entry_not_array", None)}


def test_export_and_filter(spark):
    r = _raw(spark, bundle(PATIENT, {"resourceType": "Condition", "id": "c"}, {"resourceType": "Condition", "id": "d"}),
             bundle(PATIENT))
    lines = sorted(bundles.export_ndjson(r).collect(), key=lambda x: (x.file_key, x.position))
    assert len(lines) == 4 and all("\n" not in x.line for x in lines)
    assert json.loads(lines[0].line)["resource"]["id"] == "p"
    f = {x.file_key[-6:]: x.matches for x in bundles.filter_bundles(r).collect()}
    assert f == {"0.json": 2}


def _walk(node, path, out):
    if isinstance(node, dict):
        if isinstance(node.get("reference"), str):
            out.add((path, node["reference"]))
        for k, v in node.items():
            _walk(v, f"{path}.{k}", out)
    elif isinstance(node, list):
        for i, v in enumerate(node):
            _walk(v, f"{path}[{i}]", out)


def test_resolve_references_against_python_walk(spark):
    res_doc = {"resourceType": "Encounter", "id": "e", "subject": {"reference": "urn:uuid:p"},
               "participant": [{"individual": {"reference": "Practitioner?identifier=http://x/y|9"}}],
               "contained": [{"resourceType": "Coverage", "payor": [{"reference": "Organization/o", "display": "d"}],
                              "deep": {"a": [{"b": {"reference": "x"}}]}}],
               "reasonReference": [{"reference": None}]}
    out = nested.resolve_references(nested.explode_resources(_raw(spark, bundle(res_doc)))).collect()
    want = set()
    _walk(res_doc, "$", want)
    assert {(r.path, r.reference) for r in out} == want
    ids = {r.reference: (r.target_id, r.target_type) for r in out}
    assert ids["urn:uuid:p"] == ("p", None)
    assert ids["Practitioner?identifier=http://x/y|9"] == ("", "Practitioner")
    assert ids["Organization/o"] == ("o", "Organization")
