"""Shared fixtures: one local Spark session and builders of bundle rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from carestack.session import local_session
from carestack.sources.raw import FHIR_BUNDLES_SCHEMA

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark():
    session = local_session("carestack-tests", cores=4, shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return root


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def bundle(*resources: dict, **extra) -> str:
    doc = {"resourceType": "Bundle", "type": "transaction", "entry": [{"resource": r} for r in resources]}
    doc.update(extra)
    return json.dumps(doc)


def rows(spark, *items):
    """Bundle file rows from (file_key, text, loaded_at[, modified])."""
    data = []
    for item in items:
        key, text, loaded = item[0], item[1], ts(item[2])
        modified = ts(item[3]) if len(item) > 3 else loaded
        data.append((key, text, loaded, modified, None))
    return spark.createDataFrame(data, FHIR_BUNDLES_SCHEMA)


def key(folder: str, name: str) -> str:
    return f"raw/patients/{folder}/{name}"
