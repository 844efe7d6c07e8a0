"""Landing bucket, upload markers and the load ledger.

These jobs read object listings and small marker tables; all of them are
grouped aggregates and joins on folder or key, with no per-object driver
work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestack.operators.ranking import global_rank, with_total

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("etag", T.StringType()),
        T.StructField("storage_class", T.StringType()),
    ]
)
UPLOAD_MARKERS_SCHEMA = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("uploaded_at", T.StringType()),
        T.StructField("s3_bucket", T.StringType()),
    ]
)
RESULT_TYPE = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("execution_time", T.DoubleType()),
        T.StructField("failures", T.LongType()),
    ]
)
TRANSFORM_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("command", T.StringType()),
        T.StructField("results", T.ArrayType(RESULT_TYPE)),
        T.StructField("elapsed_time", T.DoubleType()),
    ]
)

# Prefix under which patient folders live in the bucket.
PATIENT_PREFIX = "raw/patients/"
# Files a complete patient folder holds: patient, hospital and practitioner.
FILES_PER_FOLDER = 3
# Files taken by one load batch.
BATCH_FILE_LIMIT = 100
# Age after which a landed patient folder is due for deletion.
DEFAULT_RETENTION = dt.timedelta(hours=24)


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LANDING_FILES_SCHEMA).parquet(path)


def read_upload_markers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(UPLOAD_MARKERS_SCHEMA).parquet(path)


def read_transform_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRANSFORM_RUNS_SCHEMA).parquet(path)


def folder_of(path: Column) -> Column:
    """Patient folder of an object key ``raw/patients/{folder}/{name}``;
    NULL unless exactly one more segment follows the folder."""
    m = F.regexp_extract(path, r"^raw/patients/([^/]+)/([^/]+)$", 1)
    return F.when(m != F.lit(""), m)


def file_name_of(path: Column) -> Column:
    m = F.regexp_extract(path, r"^raw/patients/([^/]+)/([^/]+)$", 2)
    return F.when(m != F.lit(""), m)


def _is_json(name: Column) -> Column:
    return name.endswith(".json")


def file_catalog(landing: DataFrame) -> DataFrame:
    """Classifies objects under patient folders by file name, parses patient
    names and ids, and flags folders without exactly three JSON files."""
    objs = landing.select("path", folder_of(F.col("path")).alias("folder"), file_name_of(F.col("path")).alias("file_name"))
    objs = objs.where(F.col("folder").isNotNull())
    json_counts = objs.groupBy(F.col("folder").alias("_folder")).agg(
        F.count_if(_is_json(F.col("file_name"))).cast("bigint").alias("folder_json_files")
    )
    name = F.col("file_name")
    kind = (
        F.when(~_is_json(name), F.lit("other"))
        .when(name.startswith("hospitalInformation"), F.lit("hospital"))
        .when(name.startswith("practitionerInformation"), F.lit("practitioner"))
        .otherwise(F.lit("patient"))
    )
    stem = F.regexp_replace(name, r"\.json$", "")
    parts = F.split(stem, "_", -1)
    many = F.size(parts) >= 3
    patient_name = F.when(many, F.concat(parts[0], F.lit("_"), parts[1])).otherwise(F.lit("unknown"))
    patient_id = F.when(many, F.array_join(F.slice(parts, 3, 1 << 20), "_")).otherwise(stem)
    typed = objs.select("path", "folder", "file_name", kind.alias("kind"))
    is_patient = F.col("kind") == F.lit("patient")
    with_names = typed.select(
        "*",
        F.when(is_patient, patient_id).alias("patient_id"),
        F.when(is_patient, patient_name).alias("patient_name"),
    )
    out = with_names.join(json_counts, with_names["folder"] == json_counts["_folder"], "left")
    return out.select(
        "path",
        "folder",
        "file_name",
        "kind",
        "patient_id",
        "patient_name",
        F.concat(F.col("patient_id"), F.lit("_"), F.col("patient_name")).alias("expected_folder"),
        F.coalesce(F.col("folder_json_files"), F.lit(0).cast("bigint")).alias("folder_json_files"),
        (F.coalesce(F.col("folder_json_files"), F.lit(0)) == FILES_PER_FOLDER).alias("folder_complete"),
    )


def pending_loads(landing: DataFrame, raw_rows: DataFrame, batch_size: int = BATCH_FILE_LIMIT) -> DataFrame:
    """JSON objects in the bucket never loaded into the raw table, in load
    order, with the backlog size.

    The loaded keys are made distinct before the anti-join, so a file loaded
    many times is compared once. The queue rank is a distributed global rank
    and the backlog a one-row aggregate, so no step gathers the backlog in
    one task.
    """
    loaded = raw_rows.select(F.col("file_key")).distinct()
    candidates = landing.where(F.col("path").endswith(".json")).join(
        loaded, landing["path"] == loaded["file_key"], "left_anti"
    )
    ranked = global_rank(
        candidates.select("path", "size_bytes", "modified_at"),
        [F.col("modified_at").asc(), F.col("path").asc()],
        "queue_rank",
    )
    return with_total(ranked, "backlog").select(
        "path",
        "size_bytes",
        "modified_at",
        "queue_rank",
        (F.col("queue_rank") <= batch_size).alias("in_next_batch"),
        "backlog",
    )


# Layouts of upload marker times: ISO local time with optional fraction, or
# a space-separated date and time; a trailing offset is dropped.
_MARKER_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?$"


def marker_time(text: Column) -> Column:
    stripped = F.regexp_replace(text, r"(Z|[+-]\d{2}:?\d{2})$", "")
    return F.when(text.rlike(_MARKER_PATTERN), F.regexp_replace(stripped, " ", "T").try_cast("timestamp_ntz"))


def upload_reconciliation(landing: DataFrame, markers: DataFrame) -> DataFrame:
    """Per patient folder found in the bucket or in the markers: its JSON
    file count, marker count, last usable upload time and whether a usable
    marker (parseable time and a bucket) exists."""
    files = (
        landing.select(folder_of(F.col("path")).alias("folder"), file_name_of(F.col("path")).alias("name"))
        .where(F.col("folder").isNotNull())
        .groupBy("folder")
        .agg(F.count_if(_is_json(F.col("name"))).cast("bigint").alias("json_files"))
    )
    t = marker_time(F.col("uploaded_at"))
    marks = markers.groupBy("folder").agg(
        F.count(F.lit(1)).cast("bigint").alias("markers"),
        F.max(t).alias("last_uploaded_at"),
        F.max(t.isNotNull() & F.coalesce(F.col("s3_bucket") != F.lit(""), F.lit(False))).alias("marker_ok"),
    )
    j = files.join(marks, "folder", "full_outer")
    return j.select(
        "folder",
        F.coalesce(F.col("json_files"), F.lit(0).cast("bigint")).alias("json_files"),
        F.coalesce(F.col("markers"), F.lit(0).cast("bigint")).alias("markers"),
        "last_uploaded_at",
        F.coalesce(F.col("marker_ok"), F.lit(False)).alias("marker_ok"),
    )


def retention_plan(landing: DataFrame, now: dt.datetime, ttl: dt.timedelta = DEFAULT_RETENTION) -> DataFrame:
    """Patient folders holding at least one JSON object older than ``ttl``
    at ``now``; the whole folder is due for deletion."""
    cutoff = now - ttl
    files = landing.select(
        folder_of(F.col("path")).alias("folder"), file_name_of(F.col("path")).alias("name"), "modified_at"
    ).where(F.col("folder").isNotNull() & _is_json(F.col("name")))
    per_folder = files.groupBy("folder").agg(
        F.count(F.lit(1)).cast("bigint").alias("json_files"), F.min("modified_at").alias("oldest_modified_at")
    )
    expiring = per_folder.where(F.col("oldest_modified_at") < F.lit(cutoff))
    age_hours = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(F.col("oldest_modified_at"))) / 3_600_000_000.0
    return expiring.select("folder", "json_files", "oldest_modified_at", age_hours.cast("double").alias("oldest_age_hours"))


def batch_records(rows: DataFrame) -> DataFrame:
    """One record per distinct ``loaded_at`` with its greatest key, latest file
    time and distinct file count."""
    return rows.groupBy("loaded_at").agg(
        F.max("file_key").alias("last_processed_key"),
        F.max("s3_last_modified").alias("last_processed_time"),
        F.count_distinct("file_key").cast("bigint").alias("files_processed"),
    )


def load_batches(records: DataFrame) -> DataFrame:
    """The load ledger: one row per batch in load order; the five latest are
    flagged.

    A batch that arrived in parts has a record for each state it was in. All
    its facts only grow, so the greatest ones are those of the whole batch.
    Only batches are ranked, with a distributed global rank.
    """
    facts = ["last_processed_key", "last_processed_time", "files_processed"]
    batches = records.groupBy("loaded_at").agg(*[F.max(c).alias(c) for c in facts])
    ranked = with_total(global_rank(batches, [F.col("loaded_at").asc()], "load_id"), "_batches")
    total = F.col("_batches")
    return ranked.select(
        "load_id",
        "last_processed_key",
        "last_processed_time",
        "files_processed",
        F.col("loaded_at").alias("load_timestamp"),
        (F.col("load_id") > total - 5).alias("latest_five"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the source tables) stating
# what the jobs above return with their default parameters. Used by tests.

_FOLDER_RE = "'^raw/patients/([^/]+)/([^/]+)$'"

FILE_CATALOG_SQL = f"""
WITH o AS (
  SELECT path,
         regexp_extract(path, {_FOLDER_RE}, 1) AS folder,
         regexp_extract(path, {_FOLDER_RE}, 2) AS file_name
  FROM landing_files),
f AS (SELECT * FROM o WHERE folder <> ''),
c AS (SELECT folder, count(*) FILTER (WHERE ends_with(file_name, '.json')) AS n FROM f GROUP BY folder),
k AS (
  SELECT f.*,
         CASE WHEN NOT ends_with(file_name, '.json') THEN 'other'
              WHEN starts_with(file_name, 'hospitalInformation') THEN 'hospital'
              WHEN starts_with(file_name, 'practitionerInformation') THEN 'practitioner'
              ELSE 'patient' END AS kind,
         regexp_replace(file_name, '\\.json$', '') AS stem,
         string_split(regexp_replace(file_name, '\\.json$', ''), '_') AS parts
  FROM f),
n AS (
  SELECT k.*,
         CASE WHEN kind = 'patient' THEN
              CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], '_') ELSE stem END END AS patient_id,
         CASE WHEN kind = 'patient' THEN
              CASE WHEN len(parts) >= 3 THEN parts[1] || '_' || parts[2] ELSE 'unknown' END END AS patient_name
  FROM k)
SELECT path, n.folder, file_name, kind, patient_id, patient_name,
       patient_id || '_' || patient_name AS expected_folder,
       c.n AS folder_json_files, c.n = 3 AS folder_complete
FROM n JOIN c ON n.folder = c.folder
"""

PENDING_LOADS_SQL = """
WITH cand AS (
  SELECT path, size_bytes, modified_at FROM landing_files
  WHERE ends_with(path, '.json')
    AND path NOT IN (SELECT file_key FROM fhir_bundles WHERE file_key IS NOT NULL))
SELECT path, size_bytes, modified_at,
       row_number() OVER (ORDER BY modified_at, path) AS queue_rank,
       row_number() OVER (ORDER BY modified_at, path) <= 100 AS in_next_batch,
       count(*) OVER () AS backlog
FROM cand
"""

LOAD_BATCHES_SQL = """
WITH b AS (
  SELECT loaded_at, max(file_key) AS last_processed_key, max(s3_last_modified) AS last_processed_time,
         count(DISTINCT file_key) AS files_processed
  FROM fhir_bundles GROUP BY loaded_at)
SELECT row_number() OVER (ORDER BY loaded_at) AS load_id, last_processed_key, last_processed_time,
       files_processed, loaded_at AS load_timestamp,
       row_number() OVER (ORDER BY loaded_at DESC) <= 5 AS latest_five
FROM b
"""

RETENTION_PLAN_SQL = f"""
WITH f AS (
  SELECT regexp_extract(path, {_FOLDER_RE}, 1) AS folder,
         regexp_extract(path, {_FOLDER_RE}, 2) AS name, modified_at
  FROM landing_files),
j AS (
  SELECT folder, count(*) AS json_files, min(modified_at) AS oldest_modified_at
  FROM f WHERE folder <> '' AND ends_with(name, '.json') GROUP BY folder)
SELECT folder, json_files, oldest_modified_at,
       epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00' - oldest_modified_at) / 3600.0 AS oldest_age_hours
FROM j WHERE oldest_modified_at < TIMESTAMPTZ '2026-06-30 00:00:00+00'
"""

UPLOAD_RECONCILIATION_SQL = f"""
WITH f AS (
  SELECT regexp_extract(path, {_FOLDER_RE}, 1) AS folder,
         regexp_extract(path, {_FOLDER_RE}, 2) AS name
  FROM landing_files),
files AS (
  SELECT folder, count(*) FILTER (WHERE ends_with(name, '.json')) AS json_files
  FROM f WHERE folder <> '' GROUP BY folder),
m AS (
  SELECT folder, s3_bucket,
         CASE WHEN regexp_matches(uploaded_at,
                '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:?\\d{{2}})?$')
              THEN TRY_CAST(replace(regexp_replace(uploaded_at, '(Z|[+-]\\d{{2}}:?\\d{{2}})$', ''), 'T', ' ') AS TIMESTAMP)
         END AS t
  FROM upload_markers),
marks AS (
  SELECT folder, count(*) AS markers, max(t) AS last_uploaded_at,
         bool_or(t IS NOT NULL AND coalesce(s3_bucket, '') <> '') AS marker_ok
  FROM m GROUP BY folder)
SELECT coalesce(files.folder, marks.folder) AS folder, coalesce(json_files, 0) AS json_files,
       coalesce(markers, 0) AS markers, last_uploaded_at, coalesce(marker_ok, false) AS marker_ok
FROM files FULL OUTER JOIN marks ON files.folder = marks.folder
"""
