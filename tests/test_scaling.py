"""Jobs whose memory and number of steps must not depend on the size of the input."""

import datetime as dt
from pathlib import Path

import pyarrow.dataset as ds

from carestack.plans import publish, queries
from carestack.plans.warehouse import Warehouse, ingest
from carestack.session import READ_BATCH_ROWS, checkpoint_root
from conftest import bundle, key, rows


def test_scans_hold_few_bundles_at_a_time(spark, tmp_path):
    session = spark.newSession()
    Warehouse(session, str(tmp_path))
    assert int(session.conf.get("spark.sql.parquet.columnarReaderBatchSize")) == READ_BATCH_ROWS


def _land(spark, folder, *numbers):
    items = [(key(f"p{n}_A_B", f"{n}.json"), bundle({"resourceType": "Patient", "id": str(n)}), "2026-03-01T00:00:00") for n in numbers]
    rows(spark, *items).coalesce(1).write.mode("append").parquet(folder)


def test_mart_tests_store_the_failing_rows(spark, tmp_path):
    _land(spark, str(tmp_path / "fhir_bundles.parquet"), 1)
    items = [(key("p1_A_B", "1.json"), bundle({"resourceType": "Patient", "id": "1", "gender": "f"}), "2026-03-02T00:00:00")]
    rows(spark, *items).write.mode("append").parquet(str(tmp_path / "fhir_bundles.parquet"))
    # Other runs in this session have folders beside this one's.
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    others = set(root.glob("mart-tests-*"))
    found = {(r.table_name, r.kind, r.column_name): r.failures for r in queries.mart_tests(spark, str(tmp_path)).collect()}
    assert len(found) == 18 and found[("ingest_raw_bundles", "unique", "file_key")] == 1
    (own,) = set(root.glob("mart-tests-*")) - others
    stored = spark.read.parquet(f"{own}/tests/failures/unique_ingest_raw_bundles_file_key")
    assert [r.value for r in stored.collect()] == [key("p1_A_B", "1.json")]


def test_parsed_bundles_are_stored_whole(spark, tmp_path):
    session = spark.newSession()
    _land(session, str(tmp_path / "landing"), *range(20))
    wh = Warehouse(session, str(tmp_path / "wh"))
    ingest(wh, session.read.parquet(str(tmp_path / "landing")))
    for table, column in (("fhir_bundles", "bundle"), ("resources", "resource")):
        files = ds.dataset(f"{wh.root}/raw/{table}", exclude_invalid_files=True)
        assert sorted(f.name for f in files.schema.field(column).type) == ["metadata", "value"]


def test_new_folders_are_written_by_the_tasks(spark, tmp_path):
    # Made-up folders; the first name needs escaping. Two keys differ before the last slash only.
    first = [(key(f, n), f"{f} {n}", "2026-03-01T00:00:00") for f, n in (("p:1", "x/1.json"), ("p:1", "y/1.json"), ("p2", "1.json"))]
    now, target = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc), str(tmp_path / "files")

    def published(*items):
        publish.publish_patient_folders(rows(spark, *items), target, str(tmp_path / "receipts"), "b", now)
        return sorted((f.parent.name, f.read_text()) for f in (tmp_path / "files").glob("folder=*/*") if f.suffix == ".txt" and f.name[0] != ".")

    assert published(*first) == [("folder=p%3A1", "p:1 x/1.json\n"), ("folder=p%3A1", "p:1 y/1.json\n"), ("folder=p2", "p2 1.json\n")]
    # Only the tasks name files after their keys.
    assert len(list((tmp_path / "files").glob("folder=*/bundle-*1.json-*.txt"))) == 3
    again = published((key("p:1", "2.json"), "new", "2026-03-02T00:00:00"), (key("p3", "1.json"), "p3", "2026-03-02T00:00:00"))
    assert again == [("folder=p%3A1", "new\n"), ("folder=p2", "p2 1.json\n"), ("folder=p3", "p3\n")]
