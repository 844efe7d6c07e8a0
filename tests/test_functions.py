"""Column helpers: link rule, date parsing, surrogate keys, boundaries."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from carestack.functions import fhir as fx


def _one(spark, col, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(col(F.col("x")).alias("y")).first().y


def test_link_rule(spark):
    cases = {
        "urn:uuid:a": "a",
        "Patient/a": "a",
        "a": "a",
        "Practitioner?identifier=http://x/y": "",
        "Organization/b/_history/2": "b",
        None: None,
    }
    for ref, want in cases.items():
        assert _one(spark, fx.link, ref) == want, ref


def test_reference_type(spark):
    assert _one(spark, fx.reference_type, "Patient/a") == "Patient"
    assert _one(spark, fx.reference_type, "Practitioner?identifier=x|1") == "Practitioner"
    assert _one(spark, fx.reference_type, "urn:uuid:a") is None
    assert _one(spark, fx.reference_type, "a") is None


def test_parse_timestamp(spark):
    cases = {
        "2020-01-01T23:30:00-05:00": dt.datetime(2020, 1, 1, 23, 30),
        "2020-01-01T23:30:00Z": dt.datetime(2020, 1, 1, 23, 30),
        "2020-01-01T23:30:00.250+01:00": dt.datetime(2020, 1, 1, 23, 30, 0, 250000),
        "2020-01-01": dt.datetime(2020, 1, 1),
        "2020": None,
        "2020-07": None,
        "2020-13-45": None,
        "2020-02-30T10:00:00": None,
        "": None,
        "not a date": None,
    }
    for text, want in cases.items():
        assert _one(spark, fx.parse_timestamp, text) == want, text


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    row = df.select(
        fx.local_key(F.col("x"), F.col("y"), F.col("z")).alias("l"),
        fx.package_key(F.col("x"), F.col("y"), F.col("z")).alias("p"),
    ).first()
    assert row.l == hashlib.md5(b"a||c").hexdigest()
    assert row.p == hashlib.md5(f"a-{fx.PACKAGE_KEY_NULL}-c".encode()).hexdigest()


def test_boundaries_crossed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 10, 59), dt.datetime(2020, 1, 1, 11, 1)),
         (dt.datetime(2020, 1, 1, 23, 59, 59), dt.datetime(2020, 1, 2, 0, 0, 1)),
         (dt.datetime(2020, 1, 2, 10, 0), dt.datetime(2020, 1, 1, 9, 30))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    out = [tuple(r) for r in df.select(
        fx.hours_crossed(F.col("a"), F.col("b")), fx.days_crossed(F.col("a"), F.col("b")),
        fx.minutes_crossed(F.col("a"), F.col("b"))).collect()]
    assert out == [(1, 0, 2), (1, 1, 1), (-25, -1, -1470)]
