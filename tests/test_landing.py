"""Landing listing jobs against brute-force Python versions."""

import datetime as dt

from carestack.operators.ranking import global_rank
from carestack.sources import landing
from conftest import UTC, rows, ts

from pyspark.sql import functions as F


def _landing(spark, items):
    return spark.createDataFrame(
        [(p, s, ts(m), None, None) for p, s, m in items], landing.LANDING_FILES_SCHEMA
    )


FOLDER = "p1_Ana_Lee"
ITEMS = [
    (f"raw/patients/{FOLDER}/Ana_Lee_p1.json", 10, "2026-03-01T00:00:00"),
    (f"raw/patients/{FOLDER}/hospitalInformation1.json", 10, "2026-03-02T00:00:00"),
    (f"raw/patients/{FOLDER}/practitionerInformation1.json", 10, "2026-03-02T00:00:00"),
    ("raw/patients/p2_Bo/p2.json", 10, "2026-03-03T00:00:00"),
    ("raw/patients/p2_Bo/x.json.tmp", 0, "2026-03-03T00:00:00"),
    ("raw/patients/p3_A_B_C/A_B_C_p3_x.json", 5, "2026-03-04T00:00:00"),
    ("raw/patients/notes.txt", 1, "2026-03-04T00:00:00"),
    ("raw/patients/", 0, "2026-03-04T00:00:00"),
]


def test_file_catalog(spark):
    out = {r.path: r for r in landing.file_catalog(_landing(spark, ITEMS)).collect()}
    assert set(out) == {p for p, _, _ in ITEMS if p.count("/") == 3 and not p.endswith("/")}
    a = out[ITEMS[0][0]]
    assert (a.kind, a.patient_name, a.patient_id, a.expected_folder, a.folder_json_files, a.folder_complete) == (
        "patient", "Ana_Lee", "p1", "p1_Ana_Lee", 3, True)
    b = out["raw/patients/p2_Bo/p2.json"]
    assert (b.patient_name, b.patient_id, b.folder_complete) == ("unknown", "p2", False)
    assert out["raw/patients/p2_Bo/x.json.tmp"].kind == "other"
    assert out["raw/patients/p3_A_B_C/A_B_C_p3_x.json"].patient_id == "C_p3_x"


def test_pending_loads_against_brute_force(spark):
    lf = _landing(spark, ITEMS)
    loaded = rows(spark, (ITEMS[1][0], "{}", "2026-03-05T00:00:00"))
    out = sorted(landing.pending_loads(lf, loaded, batch_size=2).collect(), key=lambda r: r.queue_rank)
    expected = sorted(
        [(ts(m), p) for p, _, m in ITEMS if p.endswith(".json") and p != ITEMS[1][0]]
    )
    assert [r.path for r in out] == [p for _, p in expected]
    assert [r.queue_rank for r in out] == list(range(1, len(expected) + 1))
    assert [r.in_next_batch for r in out] == [True, True] + [False] * (len(expected) - 2)
    assert {r.backlog for r in out} == {len(expected)}


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("v"), F.col("id"))
    ranked = {r.v: r.rank for r in global_rank(df, [F.col("v").asc()], partitions=7).collect()}
    assert ranked == {v: v + 1 for v in range(997)}


def test_retention_and_reconciliation(spark):
    lf = _landing(spark, ITEMS)
    now = dt.datetime(2026, 3, 3, 12, tzinfo=UTC)
    out = {r.folder: r for r in landing.retention_plan(lf, now).collect()}
    assert set(out) == {FOLDER}
    assert out[FOLDER].json_files == 3 and out[FOLDER].oldest_age_hours == 60.0
    markers = spark.createDataFrame(
        [(FOLDER, "2026-03-04T10:11:12.123456", "bucket"), (FOLDER, "2026-03-05 10:00:00+02:00", ""),
         ("p2_Bo", "bad", "bucket"), ("elsewhere", None, None)],
        landing.UPLOAD_MARKERS_SCHEMA)
    rec = {r.folder: r for r in landing.upload_reconciliation(lf, markers).collect()}
    assert rec[FOLDER].markers == 2 and rec[FOLDER].marker_ok is True
    assert rec[FOLDER].last_uploaded_at == dt.datetime(2026, 3, 5, 10, 0)
    assert rec["p2_Bo"].marker_ok is False and rec["p2_Bo"].last_uploaded_at is None
    assert rec["elsewhere"].json_files == 0
    assert rec["p3_A_B_C"].markers == 0


def test_load_batches(spark):
    df = rows(
        spark,
        ("raw/patients/a/x.json", "{}", "2026-03-01T00:00:00", "2026-02-28T00:00:00"),
        ("raw/patients/a/x.json", "{}", "2026-03-01T00:00:00", "2026-02-28T00:00:00"),
        ("raw/patients/b/y.json", "{}", "2026-03-01T00:00:00", "2026-02-27T00:00:00"),
        ("raw/patients/c/z.json", "{}", "2026-03-02T00:00:00", "2026-03-01T00:00:00"),
    )
    out = sorted(landing.load_batches(landing.batch_records(df)).collect(), key=lambda r: r.load_id)
    assert [(r.load_id, r.last_processed_key, r.files_processed, r.latest_five) for r in out] == [
        (1, "raw/patients/b/y.json", 2, True), (2, "raw/patients/c/z.json", 1, True)]
