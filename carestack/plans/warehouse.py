"""Jobs that write the warehouse: raw, staging, intermediate, marts, tests.

Layout under a root folder (any Hadoop-compatible path)::

    raw/fhir_bundles       typed raw table (append-only, idempotent)
    raw/quarantine         malformed rows (append-only, idempotent)
    raw/resources          one row per entry, partitioned by resource_type
    raw/loads              load times that each ingest run covered
    raw/ledger             records of load batches (append-only)
    raw/recorded_loads     the runs that the ledger has taken in
    raw/listed_files       bundle files that were loaded or found malformed
    raw/merged_loads       the runs that staging has taken in
    raw/versioned_loads    the runs that the patient history has taken in
    staging/<table>        each staging table in hash buckets, see ``buckets``
    history/patients       every version of every patient, in hash buckets
    intermediate/<table>   rebuilt each run
    marts/<table>          rebuilt each run
    tests/failures/<test>  failing rows of the declared tests
    receipts               publish receipts

Parquet has no in-place update, so a merge writes the buckets it changes next to
those being read and then adds a version of the table that names them. A job that
dies half way leaves files that no version names; rerunning it is safe. Every
written table also cuts the lineage of the next step, so a lost executor
recomputes at most one step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestack.operators import enrich, history, incremental, marts, nested, quality, staging
from carestack.plans.buckets import BucketedTable
from carestack.session import run_together, scratch_dir, suit_bundles
from carestack.sources import files, landing, raw

INTERMEDIATE_TABLES = ["int_reference_map", "int_medication_reasons", "int_procedure_reasons", "int_claims_enriched"]
MART_TABLES = [
    "dim_patients",
    "dim_provider",
    "dim_organization",
    "dim_payer",
    "dim_encounter_class",
    "dim_date",
    "fct_encounters",
    "fct_medications",
    "fct_procedures",
    "fct_observations",
]

# Resource type each staging table is built from.
STAGING_SOURCE_TYPE = {
    "stg_patients": "Patient",
    "stg_encounters": "Encounter",
    "stg_conditions": "Condition",
    "stg_observations": "Observation",
    "stg_medications": "MedicationRequest",
    "stg_procedures": "Procedure",
    "stg_immunizations": "Immunization",
    "stg_allergies": "AllergyIntolerance",
    "stg_careplans": "CarePlan",
    "stg_devices": "Device",
    "stg_supplies": "SupplyDelivery",
    "stg_imaging_studies": "ImagingStudy",
    "stg_claims": "ExplanationOfBenefit",
    "stg_claims_transactions": "ExplanationOfBenefit",
    "stg_payers": "ExplanationOfBenefit",
    "stg_payer_transitions": "Coverage",
    "stg_providers": "Practitioner",
    "stg_organizations": "Organization",
}


class _Files:
    """Minimal Hadoop FileSystem access through the session's JVM, so the
    same code works on local disks, HDFS and object stores."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    # Buckets of each staging table; a table keeps the number it began with.
    buckets: int = 16

    def __post_init__(self) -> None:
        suit_bundles(self.spark)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def files(self) -> _Files:
        return _Files(self.spark)

    # -- plain tables -------------------------------------------------------

    def has(self, *parts: str) -> bool:
        return self.files.exists(self.path(*parts, "_SUCCESS"))

    def read(self, *parts: str) -> DataFrame:
        return self.spark.read.parquet(self.path(*parts))

    def write(self, df: DataFrame, *parts: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(*parts))

    # -- staging tables ------------------------------------------------------

    def staging_table(self, table: str) -> BucketedTable:
        key = staging.PART_OF.get(table, staging.STAGING_KEYS[table])
        return BucketedTable(self.spark, self.path("staging", table), key, self.buckets)

    def current_staging(self, table: str) -> DataFrame | None:
        return self.staging_table(table).read()


# ---------------------------------------------------------------------------
# Ingest


def ingest(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Appends new distinct parsable rows to the raw table, new malformed
    rows to the quarantine and their entries to the resource table. Rows
    already present (by file key, load time and content hash) are skipped, so
    rerunning on the same input adds nothing. Returns the raw rows added by
    this call."""
    # Literals, so that only files with these load times are opened below.
    first, last = rows.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    in_span = F.col("loaded_at").between(F.lit(first), F.lit(last))
    new = raw.loaded_rows(rows)
    for table in ("fhir_bundles", "quarantine"):
        if wh.has("raw", table):
            new = new.join(wh.read("raw", table).where(in_span).select(*raw.ROW_KEY), raw.ROW_KEY, "left_anti")
    # The new rows are parsed and written to a scratch table first, so the
    # appends below read a fixed input instead of the tables they grow.
    batch_dir = scratch_dir(wh.spark, "ingest-batch")
    new.write.parquet(batch_dir)
    batch = wh.spark.read.schema(new.schema).parquet(batch_dir)
    added = raw.with_bundle_facts(batch.where(F.col("bundle").isNotNull()))
    # The raw table comes last: until a row stands there, it counts as new, so
    # a run that broke off is made up for by the next one. Entries that the
    # broken run did write are left alone.
    missing = added
    if wh.has("raw", "resources"):
        missing = added.join(_resources(wh).where(in_span).select(*raw.ROW_KEY), raw.ROW_KEY, "left_anti")
    nested.explode_resources(missing).write.mode("append").partitionBy("resource_type").parquet(
        wh.path("raw", "resources")
    )
    batch.where(F.col("reason").isNotNull()).select(*raw.ROW_KEY, "n_chars", "reason").write.mode("append").parquet(
        wh.path("raw", "quarantine")
    )
    loads = batch.where(F.col("reason").isNull()).agg(F.min("loaded_at").alias("first_at")).where("first_at IS NOT NULL")
    loads.withColumn("load", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(wh.path("raw", "loads"))
    added = added.select(*raw.RAW_COLUMNS)
    added.write.mode("append").parquet(wh.path("raw", "fhir_bundles"))
    _record_batches(wh)
    return added


def load_bundle_files(wh: Warehouse, folder: str, loaded_at: dt.datetime) -> DataFrame:
    """Ingests the ``*.json`` files below ``folder``. A file whose content is
    that of its latest loaded or quarantined copy is skipped. Returns the raw
    rows added.

    The folder is listed first. Files older than all that are new or changed
    since the last run are not opened, and none is if nothing has changed."""
    found = files.find_bundle_files(wh.spark, folder)
    listed = files.list_bundle_files(found)
    if wh.has("raw", "listed_files"):
        listed = listed.join(wh.read("raw", "listed_files"), listed.columns, "left_anti")
    # Stored before any file is read, so one that changes meanwhile is read again.
    path = scratch_dir(wh.spark, "listed-files")
    listed.write.parquet(path)
    listed = wh.spark.read.schema(listed.schema).parquet(path)
    oldest = listed.agg(F.min(F.unix_micros("s3_last_modified"))).first()[0]
    rows = files.read_bundle_files(found, loaded_at, oldest)
    for table in ("fhir_bundles", "quarantine"):
        if wh.has("raw", table):
            known = wh.read("raw", table).groupBy("file_key").agg(F.max_by("content_md5", "loaded_at").alias("_md5"))
            same = (rows["file_key"] == known["file_key"]) & (F.md5(rows["bundle_data"]) == known["_md5"])
            rows = rows.join(known, same, "left_anti")
    added = ingest(wh, rows).select("file_key", "content_md5", "bundle", "record_count", "s3_last_modified", "loaded_at")
    # Last, so that a run that broke off is made up for by the next one.
    listed.write.mode("append").parquet(wh.path("raw", "listed_files"))
    return added


def append_to_ledger(wh: Warehouse, rows: DataFrame) -> None:
    """Appends the records of the batches in ``rows`` that are new or have
    grown. ``rows`` holds every batch as a whole. Old records stay as they are,
    and the same rows add nothing a second time."""
    records = landing.batch_records(rows)
    if wh.has("raw", "ledger"):
        records = records.subtract(wh.read("raw", "ledger"))
    records.write.mode("append").parquet(wh.path("raw", "ledger"))


def _record_batches(wh: Warehouse) -> None:
    """Takes the runs that the ledger lacks into it, also one that broke off
    before it got there. Only their load times are read, in narrow columns."""
    loads, since = _new_loads(wh, "recorded_loads")
    if since is not None or not wh.has("raw", "ledger"):
        rows = wh.read("raw", "fhir_bundles").select("file_key", "loaded_at", "s3_last_modified")
        append_to_ledger(wh, rows.where(F.col("loaded_at") >= F.lit(since)))
        loads.select("load").write.mode("append").parquet(wh.path("raw", "recorded_loads"))


def read_ledger(wh: Warehouse) -> DataFrame:
    """One row per load batch, from the stored records."""
    return landing.load_batches(wh.read("raw", "ledger"))


# ---------------------------------------------------------------------------
# Staging


def _resources(wh: Warehouse) -> DataFrame:
    """All entries. The schema is given, as there may be no file yet."""
    return wh.spark.read.schema(nested.RESOURCES_SCHEMA).parquet(wh.path("raw", "resources"))


def _merge_payers(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Payers merge by name keeping the greatest reference and load time."""
    both = current.unionByName(delta)
    grouped = both.groupBy("name").agg(F.max("reference").alias("reference"), F.max("loaded_at").alias("loaded_at"))
    return grouped.select(
        F.md5("name").alias("id"), "name", "reference", staging.payer_ownership(F.col("name")).alias("ownership"), "loaded_at"
    )


def _new_loads(wh: Warehouse, taken_in: str) -> tuple[DataFrame, dt.datetime | None]:
    """The ingest runs not yet in the log ``taken_in``, and their oldest load
    time. It is a literal, so that a filter on it reaches the Parquet scan."""
    loads = wh.read("raw", "loads")
    if wh.has("raw", taken_in):
        loads = loads.join(wh.read("raw", taken_in), "load", "left_anti")
    return loads, loads.agg(F.min("first_at")).first()[0]


def _merge(wh: Warehouse, name: str, source: DataFrame) -> tuple[int, int]:
    """Upserts what ``source`` holds of a staging table, reading and rewriting
    only the buckets it changes. Returns the numbers of new and changed keys."""
    table, key, owner = wh.staging_table(name), staging.STAGING_KEYS[name], staging.PART_OF.get(name)
    path = scratch_dir(wh.spark, "delta")
    staging.STAGING_BUILDERS[name](source).write.parquet(path)
    delta = wh.spark.read.parquet(path)
    buckets = table.touched(source.select("resource_id").where("resource_id IS NOT NULL") if owner else delta.select(key))
    current = table.read(buckets)
    changed = incremental.changed_rows(delta, current)
    counts = incremental.merge_counts(current, changed, key).first()
    inserted, updated = counts["rows_inserted"] or 0, counts["rows_updated"] or 0
    if [(f.name, f.dataType) for f in current.schema] != [(f.name, f.dataType) for f in delta.schema]:
        # A column has come, gone or changed its type: every bucket follows.
        buckets, current = None, table.read()
    elif not owner:
        buckets = table.touched(changed.select(key))
        current = table.read(buckets)
        delta = delta.where(table.bucket_of(key).isin(buckets))
    if buckets != []:
        if owner:
            merged = incremental.replace_parts(current, delta, source.select("resource_id"), owner)
        elif name == "stg_payers":
            merged = _merge_payers(current, delta)
        else:
            merged = incremental.sync_schema(current, delta, key)
        table.write(merged, buckets)
    return inserted, updated


def refresh_staging(wh: Warehouse, rebuild: bool = True) -> DataFrame:
    """Incremental staging run. Merged tables take in the resources loaded
    from the oldest load time on that ingest has added since the last run, and
    upsert them by id. Older copies can't replace those, so the result is that of
    a full build in whatever order the rows arrived. Four tables are rebuilt from
    all resources, or merged as well without ``rebuild``; they end up the same.
    Returns (table_name, mode, rows_inserted, rows_updated) per table."""
    loads, since = _new_loads(wh, "merged_loads")

    def refresh(name: str) -> tuple[str, str, int, int]:
        build = staging.STAGING_BUILDERS[name]
        source = _resources(wh).where(F.col("resource_type") == F.lit(STAGING_SOURCE_TYPE[name]))
        current = wh.current_staging(name)
        if current is None or (rebuild and name in staging.REBUILT_TABLES):
            mode, inserted, updated = "rebuild", 0, 0
            table = build(source)
            if current is not None:
                counts = incremental.merge_counts(current, table, staging.STAGING_KEYS[name]).first()
                inserted, updated = counts["rows_inserted"] or 0, counts["rows_updated"] or 0
            wh.staging_table(name).write(table)
        else:
            mode = "merge"
            inserted, updated = (0, 0) if since is None else _merge(wh, name, source.where(F.col("loaded_at") >= F.lit(since)))
        return name, mode, inserted, updated

    reports = run_together(partial(refresh, name) for name in staging.STAGING_BUILDERS)
    # Last, so that a run that broke off is made up for by the next one.
    loads.select("load").write.mode("append").parquet(wh.path("raw", "merged_loads"))
    return wh.spark.createDataFrame(reports, "table_name string, mode string, rows_inserted bigint, rows_updated bigint")


def refresh_patient_history(wh: Warehouse) -> DataFrame:
    """Adds the versions of newly loaded patient records to the stored history,
    closes those they follow, and returns the history. A load that arrives late
    splits the version it falls into. Only the buckets of loaded patients are
    rewritten, and a rerun adds nothing."""
    table = BucketedTable(wh.spark, wh.path("history", "patients"), "id", wh.buckets)
    loads, since = _new_loads(wh, "versioned_loads")
    if since is not None or table.version() is None:
        new = _resources(wh).where(F.col("resource_type") == "Patient").where(F.lit(since).isNull() | (F.col("loaded_at") >= F.lit(since)))
        buckets = earlier = None
        if table.version() is not None:
            buckets = table.touched(new.select("resource_id"))
            earlier = table.read(buckets).drop("valid_to")
        if buckets != []:
            table.write(history.with_validity(history.patient_versions(new, earlier)), buckets)
        loads.select("load").write.mode("append").parquet(wh.path("raw", "versioned_loads"))
    return history.dated(table.read())


def staging_tables(wh: Warehouse) -> dict[str, DataFrame]:
    out = {}
    for name in staging.STAGING_BUILDERS:
        current = wh.current_staging(name)
        if current is not None:
            out[name] = current
    return out


# ---------------------------------------------------------------------------
# Intermediate and marts


def build_star_schema(wh: Warehouse, as_of: dt.date = marts.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Rebuilds the intermediate tables, then the dimensions and facts, from
    the current staging tables. Each table is written and read back before
    the next layer uses it."""
    s = staging_tables(wh)
    tx = s["stg_claims_transactions"]
    inter = {
        "int_reference_map": enrich.int_reference_map(
            s["stg_patients"], s["stg_encounters"], s["stg_conditions"], s["stg_providers"], s["stg_organizations"], s["stg_payers"]
        ),
        "int_medication_reasons": enrich.int_medication_reasons(s["stg_medications"], s["stg_conditions"]),
        "int_procedure_reasons": enrich.int_procedure_reasons(s["stg_procedures"], s["stg_conditions"]),
        "int_claims_enriched": enrich.int_claims_enriched(
            enrich.encounter_costs(s["stg_encounters"], tx),
            enrich.procedure_costs(s["stg_procedures"], tx),
            enrich.medication_costs(s["stg_medications"], tx),
            enrich.immunization_costs(s["stg_immunizations"], tx),
        ),
    }
    run_together(partial(wh.write, df, "intermediate", name) for name, df in inter.items())
    i = {name: wh.read("intermediate", name) for name in inter}
    enriched = i["int_claims_enriched"]
    mart = {
        "dim_patients": marts.dim_patients(s["stg_patients"], enriched, as_of),
        "dim_provider": marts.dim_provider(s["stg_providers"]),
        "dim_organization": marts.dim_organization(s["stg_organizations"]),
        "dim_payer": marts.dim_payer(s["stg_payers"]),
        "dim_encounter_class": marts.dim_encounter_class(s["stg_encounters"]),
        "dim_date": marts.dim_date(wh.spark),
        "fct_encounters": marts.fct_encounters(s["stg_encounters"], enriched),
        "fct_medications": marts.fct_medications(s["stg_medications"], i["int_medication_reasons"], enriched),
        "fct_procedures": marts.fct_procedures(s["stg_procedures"], i["int_procedure_reasons"], enriched),
        "fct_observations": marts.fct_observations(s["stg_observations"]),
    }
    run_together(partial(wh.write, df, "marts", name) for name, df in mart.items())
    return {name: wh.read("marts", name) for name in mart}


def mart_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read("marts", name) for name in MART_TABLES}


def run_declared_tests(wh: Warehouse) -> DataFrame:
    """Runs the declared tests on the raw table and the marts, stores the
    failing rows of each test and returns one row per test."""
    t = {name: wh.read("marts", name) for name in quality.TEST_TABLE_KEYS if name in MART_TABLES}
    t["ingest_raw_bundles"] = wh.read("raw", "fhir_bundles")

    def store_failures(table: str, column: str, kind: str) -> None:
        name = f"{kind}_{table}_{column}"
        if kind == "unique":
            failing = quality.check_unique(t[table], table, column)
        else:
            failing = quality.check_not_null(t[table], table, [column], quality.TEST_TABLE_KEYS[table])
        wh.write(failing, "tests", "failures", name)

    run_together(partial(store_failures, *test) for test in quality.DECLARED_TESTS)
    results = quality.declared_tests((table, column, kind, t[table]) for table, column, kind in quality.DECLARED_TESTS)
    wh.write(results, "tests", "results")
    return wh.read("tests", "results")


def layer_row_counts(wh: Warehouse) -> DataFrame:
    """Row counts of every written table, by layer."""
    tables = [("raw", "ingest_raw_bundles", wh.read("raw", "fhir_bundles"))]
    tables.append(("quarantine", "quarantine_malformed_bundles", wh.read("raw", "quarantine")))
    for name, df in staging_tables(wh).items():
        tables.append(("staging", name, df))
    for name in INTERMEDIATE_TABLES:
        tables.append(("intermediate", name, wh.read("intermediate", name)))
    for name in MART_TABLES:
        tables.append(("marts", name, wh.read("marts", name)))
    return quality.layer_row_counts(tables)


def full_transform_run(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Ingest, staging, intermediate and marts, then the declared tests.
    Returns one result per model and test in the shape of transformation
    run results: (unique_id, status, message, failures, row_count)."""
    ingest(wh, rows)
    refresh_staging(wh)
    build_star_schema(wh)
    tests = run_declared_tests(wh)
    models = layer_row_counts(wh).select(
        F.concat(F.lit("model."), F.col("table_name")).alias("unique_id"),
        F.lit("success").alias("status"),
        F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("bigint").alias("failures"),
        F.col("row_count"),
    )
    checks = tests.select(
        F.concat(F.lit("test."), F.col("test_name")).alias("unique_id"),
        F.col("status"),
        F.when(F.col("failures") > 0, F.concat(F.lit("Got "), F.col("failures").cast("string"), F.lit(" failures"))).alias("message"),
        F.col("failures"),
        F.lit(None).cast("bigint").alias("row_count"),
    )
    return models.unionByName(checks)


# ---------------------------------------------------------------------------
# Runs over a source folder, writing to a fresh folder under the session's
# checkpoint directory.


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.read_fhir_bundles(spark, f"{data_dir}/fhir_bundles.parquet")


def _fresh(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, name))


def refresh_staging_from_sources(spark: SparkSession, data_dir: str, split: dt.datetime | None = None) -> DataFrame:
    """Two incremental runs: rows loaded before ``split`` (default 1 May
    2026), then the rest. Returns the second run's per-table report."""
    split = split or dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    wh = _fresh(spark, "refresh-staging")
    rows = _rows(spark, data_dir)
    ingest(wh, rows.where(F.col("loaded_at") < F.lit(split)))
    refresh_staging(wh)
    ingest(wh, rows.where(F.col("loaded_at") >= F.lit(split)))
    report = refresh_staging(wh)
    return report


def build_star_schema_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build; returns the row count of each intermediate and mart table."""
    wh = _fresh(spark, "star-schema")
    ingest(wh, _rows(spark, data_dir))
    refresh_staging(wh)
    build_star_schema(wh)
    return layer_row_counts(wh).where(F.col("layer").isin("intermediate", "marts"))


def full_transform_run_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_transform_run(_fresh(spark, "full-run"), _rows(spark, data_dir))


def patient_history_from_sources(spark: SparkSession, data_dir: str, split: dt.datetime | None = None) -> DataFrame:
    """The stored history after two runs: rows loaded before ``split`` (default
    1 May 2026), then the rest."""
    split = split or dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    wh, rows = _fresh(spark, "patient-history"), _rows(spark, data_dir)
    for part in (rows.where(F.col("loaded_at") < F.lit(split)), rows.where(F.col("loaded_at") >= F.lit(split))):
        ingest(wh, part)
        refresh_patient_history(wh)
    return refresh_patient_history(wh)


def load_ledger_from_sources(spark: SparkSession, data_dir: str, split: dt.datetime | None = None) -> DataFrame:
    """The stored ledger of all bundle rows, also malformed ones, after two
    runs: batches loaded before ``split`` (default 1 May 2026), then the whole
    table, of which only the later batches are appended."""
    split = split or dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    wh, rows = _fresh(spark, "load-ledger"), _rows(spark, data_dir)
    append_to_ledger(wh, rows.where(F.col("loaded_at") < F.lit(split)))
    append_to_ledger(wh, rows)
    return read_ledger(wh)


def layer_row_counts_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _fresh(spark, "layer-counts")
    ingest(wh, _rows(spark, data_dir))
    refresh_staging(wh)
    build_star_schema(wh)
    return layer_row_counts(wh)
