"""Parsing, deduplication and quarantine of bundle file rows."""

from pyspark.sql import functions as F

from carestack.sources import raw
from conftest import bundle, key, rows

GOOD = bundle({"resourceType": "Patient", "id": "p1"})


def test_parse_rules_and_reasons(spark):
    # Deliberately broken documents, made up for the test.
    cases = {
        "good": GOOD,
        "indented": '{\n  "resourceType": "Bundle",\n  "entry": []\n}\n',
        "truncated": GOOD[:-5],
        "dup_top": '{"resourceType":"Bundle","a":1,"a":2}',
        "dup_nested": '{"resourceType":"Bundle","entry":[{"resource":{"id":"x","id":"y"}}]}',
        "trailing": GOOD + ' {"x":1}',
        "array_root": "[1, 2]",
        "empty": "",
        "null_root": "null",
    }
    df = rows(spark, *[(key("f", n + ".json"), t, "2026-03-01T00:00:00") for n, t in cases.items()])
    good = {r.file_key.split("/")[-1][:-5] for r in raw.ingest_raw_bundles(df).collect()}
    bad = {r.file_key.split("/")[-1][:-5]: r.reason for r in raw.quarantine_malformed_bundles(df).collect()}
    assert good == {"good", "indented"}
    assert bad == {
        "truncated": "invalid_json",
        "dup_top": "duplicate_key",
        "dup_nested": "duplicate_key",
        "trailing": "invalid_json",
        "array_root": "not_object",
        "empty": "invalid_json",
        "null_root": "not_object",
    }


def test_exact_repeats_count_once_and_cover_input(spark):
    k = key("f", "a.json")
    df = rows(
        spark,
        (k, GOOD, "2026-03-01T00:00:00"),
        (k, GOOD, "2026-03-01T00:00:00"),
        (k, GOOD, "2026-03-02T00:00:00"),
        (k, GOOD.replace("p1", "p2"), "2026-03-02T00:00:00"),
        (k, "{", "2026-03-02T00:00:00"),
        (k, "{", "2026-03-02T00:00:00"),
    )
    ingested = raw.ingest_raw_bundles(df)
    quarantined = raw.quarantine_malformed_bundles(df)
    assert ingested.count() == 3
    assert quarantined.count() == 1
    distinct_input = df.select("file_key", "loaded_at", F.md5("bundle_data").alias("content_md5")).distinct()
    covered = ingested.select(*raw.ROW_KEY).unionByName(quarantined.select(*raw.ROW_KEY))
    assert covered.count() == distinct_input.count()
    assert covered.exceptAll(distinct_input).count() == 0


def test_entry_count_and_is_bundle(spark):
    df = rows(
        spark,
        (key("f", "a.json"), bundle({"resourceType": "Patient", "id": "1"}, {"resourceType": "Condition", "id": "2"}), "2026-03-01T00:00:00"),
        (key("f", "b.json"), '{"resourceType":"Bundle","entry":{"x":1}}', "2026-03-01T00:00:00"),
        (key("f", "c.json"), '{"resourceType":"Other"}', "2026-03-01T00:00:00"),
    )
    out = {r.file_key[-6:]: (r.is_bundle, r.entry_count, r.record_count) for r in raw.ingest_raw_bundles(df).collect()}
    assert out == {"a.json": (True, 2, 2), "b.json": (True, 0, 0), "c.json": (False, 0, 0)}


def test_md5_is_of_utf8_text(spark):
    import hashlib

    text = bundle({"resourceType": "Patient", "id": "é"}, extra="ü")
    out = raw.ingest_raw_bundles(rows(spark, (key("f", "a.json"), text, "2026-03-01T00:00:00"))).first()
    assert out.content_md5 == hashlib.md5(text.encode("utf-8")).hexdigest()
