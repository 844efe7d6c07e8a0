"""Loads at both ends: bundles too large for one variant, batches without entries."""

from pyspark.sql import functions as F

from carestack.plans.warehouse import Warehouse, ingest, refresh_staging
from carestack.session import scratch_dir
from carestack.sources import raw
from conftest import bundle, key, rows

TIME = "2026-03-01T00:00:00"


def _condition(i, code="X"):
    return {"resourceType": "Condition", "id": i, "code": {"coding": [{"code": code}]}}


def test_a_bundle_of_140_megabytes_reaches_the_staging_tables(spark):
    before, after = '{"resource":{"resourceType":"Condition","id":"c', '","code":{"text":"' + "x" * 1000 + '"}}},'
    entries = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(130_000)), lambda k: F.concat(F.lit(before), k.cast("string"), F.lit(after))), "")
    text = F.concat(F.lit('{"resourceType":"Bundle","type":"t","entry":['), entries, F.lit('{"resource":{"resourceType":"Patient","id":"p"}}]}'))
    table = rows(spark, (key("p_A_B", "A_B_p.json"), "", TIME)).withColumn("bundle_data", text)
    assert table.select(F.octet_length("bundle_data")).first()[0] > 134_217_728
    wh = Warehouse(spark, scratch_dir(spark, "test-large"))
    (row,) = ingest(wh, table).select("is_bundle", "entry_count").collect()
    assert tuple(row) == (True, 130_001)
    refresh_staging(wh)
    assert wh.current_staging("stg_conditions").count() == 130_000 and wh.current_staging("stg_patients").count() == 1
    assert wh.read("raw", "quarantine").count() == 0


def test_large_texts_are_held_to_the_same_rules(spark, monkeypatch):
    texts = {
        "good": bundle(_condition("a"), _condition("b"), id="9"),
        "inner": '{"resourceType":"Bundle","entry":[{"a":1,"a":2}]}',
        "outer": '{"resourceType":"Bundle","resourceType":"Bundle","entry":[]}',
        "behind": '{"resourceType":"Bundle"},0] junk',
        "array": "[" + bundle(_condition("a")) + "]",
        "cut": bundle(_condition("a"))[:-2],
        "plain": '{"resourceType":"Bundle","other":1}',
    }
    table = rows(spark, *[(k, t, TIME) for k, t in texts.items()])
    usual = {r.file_key: r.reason for r in raw.quarantine_malformed_bundles(table).collect()}
    # Every text counts as large, and none fits a variant.
    monkeypatch.setattr(raw, "LARGE_TEXT", 0)
    monkeypatch.setattr(raw, "_readable", lambda text: F.is_valid_utf8(text) & F.lit(False))
    parsed = {r.file_key: r for r in raw.parse_bundles(table).withColumn("id", F.try_variant_get("bundle", "$.id", "string")).collect()}
    assert {k for k, r in parsed.items() if r.bundle is None} == set(usual)
    assert len(parsed["good"].large_entries) == 2 and parsed["good"].id == "9"


def test_a_first_batch_without_entries_does_no_harm(spark):
    wh = Warehouse(spark, scratch_dir(spark, "test-empty"))
    ingest(wh, rows(spark, ("bad.json", "{", TIME)))
    refresh_staging(wh)
    ingest(wh, rows(spark, ("good.json", bundle(_condition("c")), TIME)))
    refresh_staging(wh)
    assert [r.id for r in wh.current_staging("stg_conditions").collect()] == ["c"]
    assert wh.read("raw", "quarantine").count() == 1


def test_an_upsert_rewrites_only_the_buckets_it_changes(spark, monkeypatch):
    from carestack.operators import staging

    monkeypatch.setattr(staging, "STAGING_BUILDERS", {"stg_conditions": staging.stg_conditions})
    wh = Warehouse(spark, scratch_dir(spark, "test-buckets"), buckets=32)
    ingest(wh, rows(spark, ("a.json", bundle(*[_condition(f"c{k}") for k in range(400)]), TIME)))
    refresh_staging(wh)
    opened, before = wh.current_staging("stg_conditions"), wh.staging_table("stg_conditions").version()["files"]
    ingest(wh, rows(spark, ("b.json", bundle(*[_condition(f"c{k}", "Y") for k in range(3)], _condition("new")), "2026-03-02T00:00:00")))
    (report,) = refresh_staging(wh).collect()
    after = wh.staging_table("stg_conditions").version()["files"]
    assert (report.mode, report.rows_inserted, report.rows_updated) == ("merge", 1, 3)
    assert 1 <= sum(before.get(k) != v for k, v in after.items()) <= 4
    codes = {r.id: r.code for r in wh.current_staging("stg_conditions").collect()}
    assert codes == {f"c{k}": "Y" if k < 3 else "X" for k in range(400)} | {"new": "X"}
    # A reader keeps the version it opened.
    assert opened.count() == 400 and opened.where("code = 'Y'").count() == 0
