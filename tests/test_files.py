"""Loading bundle files of a landing folder and writing transformed ones."""

import datetime as dt
import hashlib
import json
import os

from carestack.plans import publish, warehouse
from carestack.sources import raw
from conftest import UTC, bundle, key, rows


def _put(folder, name, data):
    file = folder / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(data)


def test_each_file_loads_once_until_it_changes(spark, tmp_path):
    landing, wh = tmp_path / "landing zone", warehouse.Warehouse(spark, str(tmp_path / "wh"))
    good = json.dumps(json.loads(bundle({"resourceType": "Patient", "id": "é"})), indent=2, ensure_ascii=False).encode()
    _put(landing, "raw/patients/a/a.json", good)
    # Broken files, made up for the test: cut off, and not UTF-8.
    _put(landing, "raw/patients/a/cut.json", good[:-9])
    _put(landing, "raw/patients/b/latin.json", '{"name":"é"}'.encode("latin-1"))
    _put(landing, "raw/patients/b/b.JSON", good)
    _put(landing, "raw/patients/notes.txt", b"notes")
    first = warehouse.load_bundle_files(wh, str(landing), dt.datetime(2026, 3, 1, tzinfo=UTC)).collect()
    assert [(r.file_key, r.content_md5, r.record_count) for r in first] == [("raw/patients/a/a.json", hashlib.md5(good).hexdigest(), 1)]
    bad = {r.file_key[13:]: r.reason for r in wh.read("raw", "quarantine").collect()}
    assert bad == {"a/cut.json": "invalid_json", "b/latin.json": "invalid_json"}
    assert warehouse.load_bundle_files(wh, str(landing), dt.datetime(2026, 3, 2, tzinfo=UTC)).count() == 0
    _put(landing, "raw/patients/a/a.json", b'{"resourceType":"Bundle"}')
    again = warehouse.load_bundle_files(wh, str(landing), dt.datetime(2026, 3, 3, tzinfo=UTC)).collect()
    assert [(r.file_key, r.record_count) for r in again] == [("raw/patients/a/a.json", 0)]
    assert wh.read("raw", "fhir_bundles").count() == 2 and wh.read("raw", "quarantine").count() == 2


def test_a_rerun_opens_no_known_file(spark, tmp_path):
    landing, wh = tmp_path / "landing", warehouse.Warehouse(spark, str(tmp_path / "wh"))

    def load(day):
        return sorted(r.file_key for r in warehouse.load_bundle_files(wh, str(landing), dt.datetime(2026, 3, day, tzinfo=UTC)).collect())

    def put(name, text, seconds):
        _put(landing, name, text.encode())
        os.utime(landing / name, (seconds, seconds))

    put("a.json", '{"id":"1"}', 1_700_000_000)
    put("bad.json", '{"id":"1"', 1_700_000_000)
    assert load(1) == ["a.json"]
    # Other contents of the same size and time would be loaded if they were read.
    put("a.json", '{"id":"2"}', 1_700_000_000)
    put("bad.json", '{"id":22}', 1_700_000_000)
    assert load(2) == []
    put("new.json", '{"id":"3"}', 1_700_000_001)
    assert load(3) == ["new.json"]
    put("a.json", '{"id":"2"}', 1_700_000_002)
    assert load(4) == ["a.json"]


def test_lines_of_a_bundle_are_one_file_in_entry_order(spark, tmp_path):
    text = bundle(*[{"resourceType": "Condition", "id": str(k)} for k in range(12)])
    table = raw.ingest_raw_bundles(rows(spark, (key("f", "a.json"), text, "2026-03-01T00:00:00"), (key("f", "b.json"), bundle(), "2026-03-01T00:00:00")))
    publish.write_ndjson(table, str(tmp_path / "out"))
    files = list((tmp_path / "out").rglob("*.txt"))
    assert len(files) == 1 and "folder=f" in str(files[0]) and "file=a.json" in str(files[0])
    assert [json.loads(x)["resource"]["id"] for x in files[0].read_text().splitlines()] == [str(k) for k in range(12)]


def test_redacted_bundles_are_written_in_place_of_the_originals(spark, tmp_path):
    # A made-up phone number.
    text = bundle({"resourceType": "Patient", "id": "p", "telecom": [{"value": "555-0100"}]})
    table = raw.ingest_raw_bundles(rows(spark, (key("f", "a.json"), text, "2026-03-01T00:00:00")))
    written = publish.write_redacted(table, str(tmp_path / "out"))
    (file,) = (tmp_path / "out" / "files").rglob("*.txt")
    resource = json.loads(file.read_text())["entry"][0]["resource"]
    assert "telecom" not in resource and resource["name"] == [{"text": "REDACTED"}]
    assert written.first().patients_redacted == 1


def test_copies_are_single_plain_files_in_escaped_folders(spark, tmp_path):
    # A made-up name with characters that folder names of partitions escape.
    table = raw.ingest_raw_bundles(rows(spark, (key("f=1%é", "a.json"), bundle({"resourceType": "Patient", "id": "p"}), "2026-03-01T00:00:00")))
    publish.write_redacted(table, str(tmp_path / "out"))
    assert len([f for f in (tmp_path / "out" / "files").rglob("*") if f.is_file()]) == 1
    (row,) = spark.read.text(str(tmp_path / "out" / "files")).collect()
    assert (row.folder, row.file) == ("f=1%é", "a.json")


def test_a_landing_folder_is_listed_once(spark, tmp_path, monkeypatch):
    _put(tmp_path / "landing", "a.json", b'{"id":"1"}')
    reader, listed = type(spark.read), []
    load = reader.load
    monkeypatch.setattr(reader, "load", lambda self, path, *a, **k: listed.append(path) or load(self, path, *a, **k))
    warehouse.load_bundle_files(warehouse.Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "landing"), dt.datetime(2026, 3, 1, tzinfo=UTC))
    assert listed == [str(tmp_path / "landing")]
