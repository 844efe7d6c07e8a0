"""Warehouse jobs: idempotent ingest, incremental staging, ledger, tests."""

import datetime as dt

from pyspark.sql import functions as F

from carestack.operators import nested, staging
from carestack.operators.bundles import deidentify_bundle
from carestack.operators.ranking import global_rank
from carestack.plans.publish import publish_patient_folders
from carestack.plans.warehouse import (
    Warehouse, build_star_schema, ingest, read_ledger, refresh_staging, run_declared_tests)
from carestack.session import scratch_dir
from carestack.sources import raw
from conftest import bundle, key, rows


def _cond(i, code):
    return {"resourceType": "Condition", "id": i, "code": {"coding": [{"code": code}]}, "subject": {"reference": "urn:uuid:p"}}


FIRST = [(key("p_A_B", "A_B_p.json"), bundle({"resourceType": "Patient", "id": "p"}, _cond("c1", "X"), _cond("c2", "Y")),
          "2026-03-01T00:00:00"),
         (key("p_A_B", "broken.json"), "{", "2026-03-01T00:00:00")]
SECOND = [(key("p_A_B", "A_B_p.json"), bundle({"resourceType": "Patient", "id": "p", "gender": "f"}, _cond("c1", "Z")),
           "2026-03-02T00:00:00")]


def test_ingest_refresh_and_build(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ingest(wh, rows(spark, *FIRST))
    ingest(wh, rows(spark, *FIRST))
    assert wh.read("raw", "fhir_bundles").count() == 1
    assert wh.read("raw", "quarantine").count() == 1
    refresh_staging(wh)
    ingest(wh, rows(spark, *SECOND))
    report = {r.table_name: (r.mode, r.rows_inserted, r.rows_updated) for r in refresh_staging(wh).collect()}
    assert report["stg_conditions"] == ("merge", 0, 1)
    current = {r.id: r.code for r in wh.current_staging("stg_conditions").collect()}
    full = staging.stg_conditions(nested.explode_resources(raw.ingest_raw_bundles(rows(spark, *FIRST, *SECOND))))
    assert current == {r.id: r.code for r in full.collect()} == {"c1": "Z", "c2": "Y"}
    assert [r.gender for r in wh.current_staging("stg_patients").collect()] == ["f"]
    assert [r.load_id for r in read_ledger(wh).orderBy("load_id").collect()] == [1, 2]
    marts = build_star_schema(wh)
    assert marts["dim_patients"].count() == 1
    tests = {(r.table_name, r.column_name, r.kind): r.status for r in run_declared_tests(wh).collect()}
    assert len(tests) == 18
    assert tests[("ingest_raw_bundles", "file_key", "unique")] == "fail"
    assert wh.read("tests", "failures", "unique_ingest_raw_bundles_file_key").first().occurrences == 2


def test_a_load_batch_in_two_parts_and_a_broken_run_lose_nothing(spark):
    wh = Warehouse(spark, scratch_dir(spark, "test-parts"))
    time = "2026-03-01T10:00:00"
    parts = [
        rows(spark, (key(f"p{n}_A_B", f"{n}.json"), bundle({"resourceType": "Condition", "id": f"c{n}", "code": {"text": "x"}}), time))
        for n in (1, 2, 3)
    ]
    ingest(wh, parts[0])
    refresh_staging(wh)
    ingest(wh, parts[1])
    refresh_staging(wh)
    # A run that broke off after writing the entries, before the raw row.
    nested.explode_resources(raw.ingest_raw_bundles(parts[2])).write.mode("append").partitionBy("resource_type").parquet(wh.path("raw", "resources"))
    ingest(wh, parts[2])
    refresh_staging(wh)
    assert sorted(r.id for r in wh.current_staging("stg_conditions").collect()) == ["c1", "c2", "c3"]
    assert wh.read("raw", "resources").count() == 3
    assert [r.files_processed for r in read_ledger(wh).collect()] == [3]
    # One record for each state of the batch, and none for a rerun.
    ingest(wh, parts[2])
    assert sorted(r.files_processed for r in wh.read("raw", "ledger").collect()) == [1, 2, 3]


def test_deep_references_and_text_behind_the_bundle(spark):
    deep = {"reference": "Patient/deep"}
    for _ in range(25):
        deep = {"part": deep}
    table = rows(
        spark,
        (key("p_A_B", "1.json"), bundle({"resourceType": "Basic", "id": "b", "subject": {"reference": "Patient/p"}, "extra": deep}), "2026-03-01T10:00:00"),
        # Deliberately corrupted: an object, then text that ends a list.
        (key("p_A_B", "2.json"), '{"resourceType":"Bundle"},0] junk', "2026-03-01T10:00:00"),
    )
    found = nested.resolve_references(nested.explode_resources(raw.ingest_raw_bundles(table))).collect()
    assert sorted(r.target_id for r in found) == ["deep", "p"]
    assert [r.reason for r in raw.quarantine_malformed_bundles(table).collect()] == ["invalid_json"]


def test_rank_is_complete_when_other_columns_are_kept(spark):
    table = spark.range(0, 2_000_000, 1, 16).select((F.xxhash64("id") % 1_000_003).alias("a"), "id", F.sha1(F.col("id").cast("string")).alias("b"))
    found = global_rank(table, [F.col("a"), F.col("id")], "rank").agg(F.count_distinct("rank").alias("n"), F.max("rank").alias("m")).first()
    assert (found.n, found.m) == (2_000_000, 2_000_000)


def test_rows_in_any_order_and_shorter_claims_equal_a_full_build(spark, monkeypatch):
    tables = ("stg_conditions", "stg_claims_transactions")
    monkeypatch.setattr(staging, "STAGING_BUILDERS", {t: staging.STAGING_BUILDERS[t] for t in tables})

    def claim(lines):
        items = [{"sequence": n, "net": {"value": 10 * n}} for n in range(1, lines + 1)]
        return bundle({"resourceType": "ExplanationOfBenefit", "id": "e", "item": items}, _cond("c", f"code{lines}"))

    def load(lines, day):
        ingest(wh, rows(spark, (key("p_A_B", f"{lines}.json"), claim(lines), f"2026-03-0{day}T00:00:00")))

    wh = Warehouse(spark, scratch_dir(spark, "test-order"))
    load(3, 2)
    refresh_staging(wh)
    load(1, 3)
    load(2, 1)
    refresh_staging(wh)
    assert wh.current_staging("stg_claims_transactions").count() == 1
    assert [r.code for r in wh.current_staging("stg_conditions").collect()] == ["code1"]


def test_publishing_replaces_folders_and_withholds_what_it_cannot_redact(spark):
    base = scratch_dir(spark, "test-publish")
    now = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    # Made-up patient, and a deliberately broken text.
    patient = bundle({"resourceType": "Patient", "id": "p", "name": [{"family": "Madeup"}]})
    first = rows(spark, (key("p_A_B", "1.json"), patient, "2026-03-01T00:00:00"), (key("p_A_B", "2.json"), "{ Madeup", "2026-03-01T00:00:00"),
                 (key("q_C_D", "1.json"), patient, "2026-03-01T00:00:00"))

    def files():
        found = spark.read.option("wholetext", True).text(f"{base}/files").collect()
        return sorted((r.folder, r.value.rstrip("\n")) for r in found)

    publish_patient_folders(first, f"{base}/files", f"{base}/receipts", "b", now)
    assert files() == sorted([("p_A_B", patient), ("p_A_B", "{ Madeup"), ("q_C_D", patient)])
    publish_patient_folders(first.where("file_key LIKE '%p_A_B%'"), f"{base}/files", f"{base}/receipts", "b", now, deidentify_bundle)
    kept = files()
    assert [f for f, _ in kept] == ["p_A_B", "q_C_D"]
    assert "REDACTED" in kept[0][1] and "Madeup" not in kept[0][1] and kept[1][1] == patient
    assert sorted((r.folder, r.files) for r in spark.read.parquet(f"{base}/receipts").collect()) == [("p_A_B", 1), ("p_A_B", 2), ("q_C_D", 1)]
