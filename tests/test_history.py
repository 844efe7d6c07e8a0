"""Dated versions of patient records."""

from carestack.operators import history, nested, staging
from carestack.plans.buckets import BucketedTable
from carestack.plans.warehouse import Warehouse, ingest, refresh_patient_history
from carestack.session import scratch_dir
from carestack.sources import raw
from conftest import bundle, key, rows


def _resources(df):
    return nested.explode_resources(raw.ingest_raw_bundles(df))


def _patient(id_, gender):
    return bundle({"resourceType": "Patient", "id": id_, "gender": gender})


LOADS = [
    (key("f", "a.json"), _patient("p1", "female"), "2026-03-01T00:00:00"),
    (key("f", "b.json"), _patient("p1", "male"), "2026-03-01T00:00:00"),
    (key("f", "a.json"), _patient("p1", "male"), "2026-04-01T00:00:00"),
    (key("f", "a.json"), _patient("p1", "other"), "2026-05-01T00:00:00"),
    (key("g", "a.json"), _patient("p2", "female"), "2026-04-01T00:00:00"),
]


def test_versions_follow_each_other_without_gaps(spark):
    found = history.dated(history.patient_versions(_resources(rows(spark, *LOADS)))).orderBy("id", "valid_from").collect()
    assert [(r.id, r.gender, r.is_current) for r in found] == [
        ("p1", "male", False), ("p1", "male", False), ("p1", "other", True), ("p2", "female", True),
    ]
    assert [r.valid_to for r in found[:2]] == [r.valid_from for r in found[1:3]]


def test_loads_one_by_one_in_any_order_equal_one_build(spark):
    versions = None
    for k in (3, 1, 4, 0, 2, 0):
        versions = history.patient_versions(_resources(rows(spark, LOADS[k])), versions)
        versions = spark.createDataFrame(versions.collect(), versions.schema)
    whole = history.patient_versions(_resources(rows(spark, *LOADS)))
    assert sorted(map(str, history.dated(versions).collect())) == sorted(map(str, history.dated(whole).collect()))


def test_current_versions_are_the_staging_table(spark):
    res = _resources(rows(spark, *LOADS))
    current = history.dated(history.patient_versions(res)).where("is_current")
    staged = staging.stg_patients(res).withColumnRenamed("loaded_at", "valid_from")
    assert staged.exceptAll(current.select(*staged.columns)).count() == 0 and staged.count() == current.count()


def test_stored_history_takes_in_loads_in_any_order(spark):
    wh = Warehouse(spark, scratch_dir(spark, "test-history"), buckets=4)
    for k in (3, 0, 1, 4, 2):
        ingest(wh, rows(spark, LOADS[k]))
        refresh_patient_history(wh)
    versions = BucketedTable(spark, wh.path("history", "patients"), "id", 4)
    before = versions.versions()
    found = refresh_patient_history(wh)
    whole = history.dated(history.patient_versions(_resources(rows(spark, *LOADS))))
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    assert versions.versions() == before
