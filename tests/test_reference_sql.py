"""Jobs over the flat source tables against their DuckDB reference SQL."""

import datetime as dt
import math

import duckdb
import pytest

from carestack.operators import monitoring, quality
from carestack.plans import queries as q
from carestack.plans import warehouse
from carestack.sources import landing

TABLES = ["fhir_bundles", "landing_files", "upload_markers", "transform_runs"]

CASES = [
    ("file_catalog", q.file_catalog, landing.FILE_CATALOG_SQL),
    ("pending_loads", q.pending_loads, landing.PENDING_LOADS_SQL),
    ("load_batches", warehouse.load_ledger_from_sources, landing.LOAD_BATCHES_SQL),
    ("retention_plan", q.retention_plan, landing.RETENTION_PLAN_SQL),
    ("upload_reconciliation", q.upload_reconciliation, landing.UPLOAD_RECONCILIATION_SQL),
    ("run_summary", q.run_summary, quality.RUN_SUMMARY_SQL),
    ("data_freshness", q.data_freshness, quality.DATA_FRESHNESS_SQL),
    ("model_health", q.model_health, monitoring.MODEL_HEALTH_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(values):
    return sorted((tuple(_norm(v) for v in r) for r in values), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, job, sql, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    got = _rows(job(spark, folder).collect())
    assert got == want
    assert not any(isinstance(v, float) and math.isnan(v) for r in got for v in r)
