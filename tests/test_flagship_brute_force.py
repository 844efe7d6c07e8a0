"""The flagship report on the sf0.01 table against a plain-Python version."""

import datetime as dt
import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq

from carestack.operators.marts import ENCOUNTER_CLASS_NAMES
from carestack.plans import queries as q
from test_bundles_brute_force import _classify

_TS = re.compile(r"^(\d{4}-\d{2}-\d{2})(T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:?\d{2})?)?$")


def _ts(text):
    if not isinstance(text, str):
        return None
    m = _TS.match(text)
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m.group(1))
        if not m.group(2):
            return dt.datetime(day.year, day.month, day.day)
        t = dt.time.fromisoformat(m.group(3))
        frac = int((m.group(4) or ".0")[1:7].ljust(6, "0"))
        return dt.datetime.combine(day, t).replace(microsecond=frac)
    except ValueError:
        return None


def _link(ref):
    if not isinstance(ref, str):
        return None
    if ref.startswith("urn:uuid:"):
        return ref[9:]
    if "/" in ref:
        return ref.split("/")[1]
    return ref


def _get(d, *path):
    for p in path:
        if isinstance(p, int):
            d = d[p] if isinstance(d, list) and len(d) > p else None
        else:
            d = d.get(p) if isinstance(d, dict) else None
    return d


def _money(d, *path):
    v = _get(d, *path)
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else 0.0


def test_flagship(spark, data_dir):
    latest = {"Encounter": {}, "ExplanationOfBenefit": {}}
    for r in pq.read_table(f"{data_dir}/sf0.01/fhir_bundles.parquet").to_pylist():
        err, doc = _classify(r["bundle_data"])
        if err:
            continue
        md5 = hashlib.md5(r["bundle_data"].encode()).hexdigest()
        entries = doc.get("entry") if isinstance(doc.get("entry"), list) else []
        for pos, e in enumerate(entries):
            res = e.get("resource") if isinstance(e, dict) else None
            if not isinstance(res, dict) or not isinstance(res.get("id"), str):
                continue
            kind = res.get("resourceType")
            if kind in latest:
                order = (r["loaded_at"], r["file_key"], pos, md5)
                cur = latest[kind].get(res["id"])
                if cur is None or order > cur[0]:
                    latest[kind][res["id"]] = (order, res)
    per_day = defaultdict(float)
    for _, claim in latest["ExplanationOfBenefit"].values():
        patient, created = _link(_get(claim, "patient", "reference")), _ts(_get(claim, "created"))
        for item in claim.get("item") or []:
            if patient is not None and created is not None:
                per_day[(patient, created.date())] += _money(item, "net", "value")
    groups = defaultdict(list)
    for eid, (_, enc) in latest["Encounter"].items():
        code = _get(enc, "class", "code")
        if code is None:
            continue
        patient, start = _link(_get(enc, "subject", "reference")), _ts(_get(enc, "period", "start"))
        cost = per_day.get((patient, start.date()), 0.0) if patient is not None and start is not None else 0.0
        groups[ENCOUNTER_CLASS_NAMES.get(code, code)].append((eid, patient, cost))
    want = {
        name: (len(rows), len({p for _, p, _ in rows if p is not None}), round(sum(c for *_, c in rows) / len(rows), 6),
               round(sum(c for *_, c in rows), 6))
        for name, rows in groups.items()
    }
    got = {r.encounter_class_friendly_name: (r.encounter_count, r.unique_patients, round(r.avg_cost, 6), round(r.total_cost, 6))
           for r in q.encounter_volume_from_bundles(spark, f"{data_dir}/sf0.01").collect()}
    assert got == want
