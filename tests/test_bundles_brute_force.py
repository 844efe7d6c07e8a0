"""Bundle-level jobs on the sf0.01 table against a plain-Python reading of
every file with the standard json module."""

import hashlib
import json

import pyarrow.parquet as pq
import pytest

from carestack.plans import queries as q


class _Repeated(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated()
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def _classify(text):
    try:
        doc = json.loads(text, object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except _Repeated:
        try:
            doc = json.loads(text, parse_constant=_reject_constant)
        except ValueError:
            return "invalid_json", None
        return ("duplicate_key" if isinstance(doc, dict) else "not_object"), None
    except ValueError:
        return "invalid_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    return None, doc


@pytest.fixture(scope="module")
def files(data_dir):
    table = pq.read_table(f"{data_dir}/sf0.01/fhir_bundles.parquet").to_pylist()
    out = {}
    for r in table:
        k = (r["file_key"], r["loaded_at"].replace(tzinfo=None), hashlib.md5(r["bundle_data"].encode()).hexdigest())
        out[k] = r["bundle_data"]
    return out


def _key(r):
    return (r.file_key, r.loaded_at, r.content_md5)


def test_ingest_and_quarantine(spark, data_dir, files):
    src = f"{data_dir}/sf0.01"
    want_good = {k for k, t in files.items() if _classify(t)[0] is None}
    want_bad = {k: _classify(t)[0] for k, t in files.items() if _classify(t)[0] is not None}
    got = {_key(r): r.entry_count for r in q.ingest_raw_bundles(spark, src).collect()}
    assert set(got) == want_good
    for k, n in got.items():
        doc = _classify(files[k])[1]
        assert n == (len(doc["entry"]) if isinstance(doc.get("entry"), list) else 0)
    assert {_key(r): r.reason for r in q.quarantine_malformed_bundles(spark, src).collect()} == want_bad


def _entries(doc):
    e = doc.get("entry")
    return e if isinstance(e, list) else []


def test_bundle_summary(spark, data_dir, files):
    got = {_key(r): r for r in q.bundle_summary(spark, f"{data_dir}/sf0.01").collect()}
    for k, r in got.items():
        doc = _classify(files[k])[1]
        patients = [e["resource"] for e in _entries(doc)
                    if isinstance(e, dict) and isinstance(e.get("resource"), dict) and e["resource"].get("resourceType") == "Patient"]
        p = patients[0] if patients else None
        want_id = p.get("id", "unknown") if p else "unknown"
        assert r.patient_id == (want_id if want_id is not None else "unknown")
        if p and p.get("name"):
            n = p["name"][0]
            want_name = (" ".join(g for g in n.get("given", []) if g is not None) + " " + (n.get("family") or "")).strip(" ")
        else:
            want_name = "unknown"
        assert r.patient_name == want_name
        assert abs(r.size_kb - len(files[k].encode("utf-8")) / 1024) < 1e-9


def test_validate_and_filter(spark, data_dir, files):
    src = f"{data_dir}/sf0.01"
    got = {(r.file_key, r.loaded_at, r.content_md5, r.rule, r.position) for r in q.validate_bundles(spark, src).collect()}
    want = set()
    matches = {}
    for k, text in files.items():
        err, doc = _classify(text)
        if err:
            continue
        if doc.get("resourceType") != "Bundle":
            want.add((*k, "root_not_bundle", None))
        if not isinstance(doc.get("entry"), list):
            want.add((*k, "entry_not_array", None))
        n = 0
        for i, e in enumerate(_entries(doc)):
            res = e.get("resource") if isinstance(e, dict) else None
            if not isinstance(res, dict):
                want.add((*k, "missing_resource", i))
                continue
            if res.get("resourceType") in (None, ""):
                want.add((*k, "missing_resource_type", i))
            if res.get("id") in (None, ""):
                want.add((*k, "missing_id", i))
            if res.get("resourceType") == "Condition":
                n += 1
        if n:
            matches[k] = n
    assert got == want
    assert {_key(r): r.matches for r in q.filter_bundles(spark, src).collect()} == matches
