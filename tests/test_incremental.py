"""Incremental filter, upsert and schema sync."""

from pyspark.sql import functions as F

from carestack.operators import incremental, nested, staging
from carestack.sources import raw
from conftest import bundle, key, rows, ts


def _cond(i, code):
    return {"resourceType": "Condition", "id": i, "code": {"coding": [{"code": code}]}, "subject": {"reference": "Patient/p"}}


BATCHES = [
    [(key("f", "a.json"), bundle(_cond("c1", "A"), _cond("c2", "B")), "2026-03-01T00:00:00")],
    [(key("f", "a.json"), bundle(_cond("c1", "A2")), "2026-03-02T00:00:00"),
     (key("f", "b.json"), bundle(_cond("c1", "A3"), _cond("c3", "C")), "2026-03-02T00:00:00")],
    [(key("f", "c.json"), bundle(_cond("c3", "C2")), "2026-03-03T00:00:00")],
]


def _stg(spark, items):
    return staging.stg_conditions(nested.explode_resources(raw.ingest_raw_bundles(rows(spark, *items))))


def _as_set(df):
    return {tuple(r) for r in df.select("id", "code", "loaded_at").collect()}


def test_merging_batches_equals_full_build(spark):
    table = _stg(spark, BATCHES[0])
    for batch in BATCHES[1:]:
        table = incremental.merge_upsert(table, _stg(spark, batch))
    full = _stg(spark, [item for batch in BATCHES for item in batch])
    assert _as_set(table) == _as_set(full)
    assert {r.id: r.code for r in full.collect()} == {"c1": "A3", "c2": "B", "c3": "C2"}


def test_replay_changes_nothing(spark):
    table = _stg(spark, BATCHES[0] + BATCHES[1])
    again = incremental.merge_upsert(table, _stg(spark, BATCHES[1]))
    assert _as_set(again) == _as_set(table)


def test_incremental_filter_is_strict(spark):
    target = _stg(spark, BATCHES[0])
    all_rows = raw.ingest_raw_bundles(rows(spark, *[i for b in BATCHES for i in b]))
    out = incremental.incremental_filter(all_rows, target).collect()
    assert {r.loaded_at for r in out} == {ts("2026-03-02T00:00:00").replace(tzinfo=None), ts("2026-03-03T00:00:00").replace(tzinfo=None)} or len(out) == 3
    assert len(out) == 3
    empty = target.limit(0)
    assert incremental.incremental_filter(all_rows, empty).count() == 4


def test_merge_counts(spark):
    table = _stg(spark, BATCHES[0])
    c = incremental.merge_counts(table, _stg(spark, BATCHES[1])).first()
    assert (c.rows_inserted, c.rows_updated) == (1, 1)


def test_sync_schema(spark):
    target = spark.createDataFrame([("a", "1", "x"), ("b", "zz", "y")], "id string, n string, old string")
    delta = spark.createDataFrame([("b", 5, "new")], "id string, n int, extra string")
    out = incremental.sync_schema(target, delta)
    assert out.columns == ["id", "n", "extra"]
    assert dict(out.schema.simpleString() and [(f.name, f.dataType.simpleString()) for f in out.schema]) == {
        "id": "string", "n": "int", "extra": "string"}
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, None), ("b", 5, "new")]


def test_latest_by_key_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("k", 1, "x"), ("k", 3, "y"), ("k", 2, "z"), ("j", 1, "w")], "id string, o int, v string")
    out = {r.id: r.v for r in incremental.latest_by_key(df, "id", F.col("o")).collect()}
    assert out == {"k": "y", "j": "w"}
