"""Quality checks and run summaries."""

import datetime as dt

from carestack.operators import quality
from carestack.sources import landing
from conftest import UTC, rows


def test_unique_not_null_null_rates(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("A", 2), (None, 3), (None, 4)], "k string, v int")
    assert {(r.value, r.occurrences) for r in quality.check_unique(df, "t", "k").collect()} == {("a", 2)}
    nn = quality.check_not_null(df, "t", ["k", "v"], "k").collect()
    assert sorted((r.column_name, r.row_key) for r in nn) == sorted([("v", "a"), ("k", None), ("k", None)])
    rates = {r.column_name: (r.rows, r.nulls, r.null_pct) for r in quality.null_rates(df, "t").collect()}
    assert rates == {"k": (5, 2, 40.0), "v": (5, 1, 20.0)}
    empty = {r.column_name: r.null_pct for r in quality.null_rates(df.limit(0), "t").collect()}
    assert empty == {"k": None, "v": None}


def test_referential_integrity(spark):
    fact = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "k string")
    dim = spark.createDataFrame([("a",), ("b",)], "k string")
    r = quality.referential_integrity([("f", "k", fact, "d", "k", dim)]).first()
    assert (r.fact_rows, r.null_keys, r.orphans, r.distinct_orphans) == (4, 1, 2, 1)


def test_run_summary(spark):
    res = [("m1", "success", None, 1.0, None), ("m2", "error", "boom\nline", 1.0, None),
           ("m3", "error", None, 1.0, None), ("m4", "skipped", None, 0.0, None), ("t1", "pass", None, 0.1, 0)]
    runs = spark.createDataFrame(
        [("r1", dt.datetime(2026, 1, 1, tzinfo=UTC), "run", res, 3.0), ("r2", dt.datetime(2026, 1, 1, tzinfo=UTC), "test", [], 1.0)],
        landing.TRANSFORM_RUNS_SCHEMA)
    out = {r.run_id: r for r in quality.run_summary(runs).collect()}
    r1 = out["r1"]
    assert (r1.total, r1.successful, r1.failed, r1.skipped) == (5, 1, 2, 1)
    assert r1.failed_models == ["m2", "m3"] and r1.failed_messages == ["boom\nline", "No error message"]
    assert (out["r2"].total, out["r2"].failed_models) == (0, [])


def test_data_freshness(spark):
    df = rows(spark, ("k", "{}", "2026-06-30T23:00:00"), ("k", "{}", "2026-06-30T23:00:00"), ("j", "{}", "2026-06-01T00:00:00"))
    r = quality.data_freshness(df, dt.datetime(2026, 7, 1, tzinfo=UTC)).first()
    assert (r.age_minutes, r.raw_rows, r.distinct_files) == (60.0, 3, 2)
