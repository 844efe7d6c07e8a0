"""Cross-job invariants and plan shape on the sf0.01 source tables."""

import pytest
from pyspark.sql import functions as F

from carestack.operators import incremental, nested, staging
from carestack.plans import queries as q
from carestack.sources import raw


@pytest.fixture(scope="module")
def src(data_dir):
    return f"{data_dir}/sf0.01"


def _set(df, cols=None):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in (df.select(*cols) if cols else df).collect()}


def test_flagship_equals_step_by_step(spark, src):
    assert _set(q.encounter_volume_from_bundles(spark, src)) == _set(q.encounter_volume(spark, src))


def test_ingest_and_quarantine_cover_input(spark, src):
    rows = q.bundle_rows(spark, src)
    distinct = rows.select("file_key", "loaded_at", F.md5("bundle_data").alias("content_md5")).distinct()
    good = q.ingest_raw_bundles(spark, src).select(*raw.ROW_KEY)
    bad = q.quarantine_malformed_bundles(spark, src).select(*raw.ROW_KEY)
    assert good.join(bad, raw.ROW_KEY).count() == 0
    assert good.count() + bad.count() == distinct.count()


def test_batch_by_batch_merge_equals_full_build(spark, src):
    rows = q.bundle_rows(spark, src)
    times = sorted(r.loaded_at for r in rows.select(F.date_trunc("month", "loaded_at").alias("loaded_at")).distinct().collect())
    table = None
    for start, end in zip(times, times[1:] + [None]):
        part = rows.where(F.col("loaded_at") >= F.lit(start))
        if end is not None:
            part = part.where(F.col("loaded_at") < F.lit(end))
        delta = staging.stg_conditions(nested.explode_resources(raw.good_bundles(part)))
        table = delta if table is None else incremental.merge_upsert(table, delta)
    assert _set(table) == _set(q.stg_conditions(spark, src))


def test_staging_keys_unique(spark, src):
    for name in ["stg_patients", "stg_encounters", "stg_observations", "stg_claims_transactions", "stg_imaging_studies"]:
        df = getattr(q, name)(spark, src)
        assert df.count() == df.select("id").distinct().count(), name


def test_marts_pass_key_tests(spark, src):
    tests = {(r.table_name, r.column_name, r.kind): r.failures for r in q.mart_tests(spark, src).collect()}
    assert len(tests) == 18
    for (table, column, kind), failures in tests.items():
        if table != "ingest_raw_bundles" and column != "patient_id":
            assert failures == 0, (table, column, kind)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, src):
    for name in ["encounter_volume_from_bundles", "stg_patients", "resolve_references", "pending_loads", "dim_patients"]:
        plan = _plan(getattr(q, name)(spark, src))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan, name


def test_incremental_filter_is_pushed_to_the_scan(spark, src, tmp_path):
    path = str(tmp_path / "raw")
    q.ingest_raw_bundles(spark, src).write.parquet(path)
    target = q.stg_conditions(spark, src).where(F.col("loaded_at") < F.lit("2026-05-01"))
    plan = _plan(incremental.incremental_filter(spark.read.parquet(path), target))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThan(loaded_at," in plan
