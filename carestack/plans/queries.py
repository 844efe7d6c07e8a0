"""Entry points that run one job over a folder of source tables.

Each function takes a Spark session and a folder holding the source tables
(``fhir_bundles.parquet``, ``landing_files.parquet``, ``upload_markers.parquet``,
``transform_runs.parquet``) and returns the job's result as a DataFrame,
built lazily from the sources. Parameters that a job needs (a clock, a
patient) have keyword defaults; the defaults are documented per function.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestack.operators import analytics, bundles, enrich, incremental, marts, monitoring, nested, outcomes, quality, staging
from carestack.plans import publish, warehouse
from carestack.session import run_together, scratch_dir
from carestack.sources import landing, raw

UTC = dt.timezone.utc

# Clock used by jobs that report ages when no time is given: the end of the
# span the source tables cover.
DEFAULT_NOW = dt.datetime(2026, 7, 1, tzinfo=UTC)

# Load time splitting the raw rows into an existing table and a later delta
# when an upsert is demonstrated on a single snapshot of the sources.
DEFAULT_SPLIT = dt.datetime(2026, 5, 1, tzinfo=UTC)


# ---------------------------------------------------------------------------
# Sources


def bundle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.read_fhir_bundles(spark, f"{data_dir}/fhir_bundles.parquet")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_landing_files(spark, f"{data_dir}/landing_files.parquet")


def upload_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_upload_markers(spark, f"{data_dir}/upload_markers.parquet")


def transform_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.read_transform_runs(spark, f"{data_dir}/transform_runs.parquet")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.ingest_raw_bundles(bundle_rows(spark, data_dir))


def _res(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the distinct raw rows (one row per entry per file row)."""
    return nested.explode_resources(_raw(spark, data_dir))


def _res_for_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every parsable row, repeats included: staging keeps one
    copy per id, so exact repeats need no separate shuffle."""
    return nested.explode_resources(raw.good_bundles(bundle_rows(spark, data_dir)))


# ---------------------------------------------------------------------------
# Raw layer and landing area


def ingest_raw_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select(*raw.RAW_COLUMNS)


def quarantine_malformed_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.quarantine_malformed_bundles(bundle_rows(spark, data_dir))


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_catalog(landing_files(spark, data_dir))


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.pending_loads(landing_files(spark, data_dir), bundle_rows(spark, data_dir))


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.upload_reconciliation(landing_files(spark, data_dir), upload_markers(spark, data_dir))


def retention_plan(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return landing.retention_plan(landing_files(spark, data_dir), now)


def publish_patient_folders(
    spark: SparkSession, data_dir: str, bucket: str = "clinical-landing", now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Publishes the latest copy of every file under its patient folder, in a
    new folder of the shared checkpoint folder, and returns the receipts."""
    target = scratch_dir(spark, "published")
    # Nothing is parsed, so the texts are moved once only, to their keys.
    rows = raw.read_fhir_bundles(spark, f"{data_dir}/fhir_bundles.parquet", spread=False)
    publish.publish_patient_folders(rows, f"{target}/files", f"{target}/receipts", bucket, now)
    return spark.read.parquet(f"{target}/receipts")


def data_freshness(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return quality.data_freshness(bundle_rows(spark, data_dir), now)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_summary(transform_runs(spark, data_dir))


def model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.model_health(transform_runs(spark, data_dir))


# ---------------------------------------------------------------------------
# Bundle transforms


def bundle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundles.bundle_summary(raw.ingest_raw_bundles_with_size(bundle_rows(spark, data_dir)))


def deidentify_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the redacted bundles and returns them."""
    return publish.write_redacted(_raw(spark, data_dir), scratch_dir(spark, "redacted"))


def stamp_metadata(
    spark: SparkSession,
    data_dir: str,
    processed_at: str = "2026-07-01T00:00:00Z",
    source: str = "carestack",
    version: str = "1.0",
    run_id: str | None = None,
) -> DataFrame:
    return bundles.stamp_metadata(_raw(spark, data_dir), processed_at, source, version, run_id)


def validate_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundles.validate_bundles(_raw(spark, data_dir))


def export_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every bundle as a file of one line per entry; returns the lines."""
    return publish.write_ndjson(_raw(spark, data_dir), scratch_dir(spark, "ndjson"))


def filter_bundles(spark: SparkSession, data_dir: str, resource_type: str = "Condition") -> DataFrame:
    return bundles.filter_bundles(_raw(spark, data_dir), resource_type)


# ---------------------------------------------------------------------------
# Nested-data jobs


def explode_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return _res(spark, data_dir)


def resolve_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.resolve_references(_res(spark, data_dir))


def extract_codings(spark: SparkSession, data_dir: str, field: str = "code") -> DataFrame:
    return nested.extract_codings(_res(spark, data_dir), field)


def extract_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.extract_extensions(_res(spark, data_dir))


def pivot_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.pivot_identifiers(_res(spark, data_dir))


def extract_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.extract_geolocation(_res(spark, data_dir))


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.normalize_values(_res(spark, data_dir))


def normalize_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.normalize_temporal(_res(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.surrogate_keys(_res(spark, data_dir))


def patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.patient_demographics(_res(spark, data_dir))


# ---------------------------------------------------------------------------
# Staging


def _stg(name: str):
    def build(spark: SparkSession, data_dir: str) -> DataFrame:
        return staging.STAGING_BUILDERS[name](_res_for_staging(spark, data_dir))

    build.__name__ = name
    build.__doc__ = staging.STAGING_BUILDERS[name].__doc__
    return build


stg_patients = _stg("stg_patients")
stg_encounters = _stg("stg_encounters")
stg_conditions = _stg("stg_conditions")
stg_observations = _stg("stg_observations")
stg_medications = _stg("stg_medications")
stg_procedures = _stg("stg_procedures")
stg_immunizations = _stg("stg_immunizations")
stg_allergies = _stg("stg_allergies")
stg_careplans = _stg("stg_careplans")
stg_devices = _stg("stg_devices")
stg_supplies = _stg("stg_supplies")
stg_imaging_studies = _stg("stg_imaging_studies")
stg_claims = _stg("stg_claims")
stg_claims_transactions = _stg("stg_claims_transactions")
stg_payers = _stg("stg_payers")
stg_payer_transitions = _stg("stg_payer_transitions")
stg_providers = _stg("stg_providers")
stg_organizations = _stg("stg_organizations")


# ---------------------------------------------------------------------------
# Incremental runs shown on one snapshot: the rows loaded before a split
# time form the existing table, the later rows the delta.


def incremental_filter(spark: SparkSession, data_dir: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Raw rows a staging run would read after a run that loaded everything
    before ``split`` into ``stg_conditions``."""
    target = staging.stg_conditions(nested.explode_resources(raw.good_bundles(
        bundle_rows(spark, data_dir).where(F.col("loaded_at") < F.lit(split)))))
    return incremental.incremental_filter(_raw(spark, data_dir), target)


def merge_upsert(spark: SparkSession, data_dir: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """``stg_conditions`` of the rows loaded before ``split``, merged with
    the ``stg_conditions`` delta of the later rows."""
    rows = bundle_rows(spark, data_dir)
    before = rows.where(F.col("loaded_at") < F.lit(split))
    after = rows.where(F.col("loaded_at") >= F.lit(split))
    target = staging.stg_conditions(nested.explode_resources(raw.good_bundles(before)))
    delta = staging.stg_conditions(nested.explode_resources(raw.good_bundles(after)))
    return incremental.merge_upsert(target, delta)


def sync_schema(spark: SparkSession, data_dir: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """The ``merge_upsert`` example where the existing table still has an
    older schema: no ``surrogate_key`` column, ``stop`` kept as text and a
    since-removed ``legacy_code`` column."""
    rows = bundle_rows(spark, data_dir)
    before = rows.where(F.col("loaded_at") < F.lit(split))
    after = rows.where(F.col("loaded_at") >= F.lit(split))
    old = staging.stg_conditions(nested.explode_resources(raw.good_bundles(before)))
    target = old.select(
        "id", "start", F.col("stop").cast("string").alias("stop"), "patient", "encounter", "system", "code",
        "description", F.col("code").alias("legacy_code"), "loaded_at",
    )
    delta = staging.stg_conditions(nested.explode_resources(raw.good_bundles(after)))
    return incremental.sync_schema(target, delta)


# ---------------------------------------------------------------------------
# Intermediate


# Resource types of claims, and of everything that has a cost.
CLAIM = "ExplanationOfBenefit"
COSTED = ("Encounter", "Procedure", "MedicationRequest", "Immunization", CLAIM)


class _Staged:
    """Staging tables of one source folder, built lazily on first use.

    Jobs that combine several staging tables parse the bundles once: the
    entries of the resource ``types`` they read are written to the shared
    checkpoint folder, partitioned by type, and every staging table reads its own.
    Each job writes afresh, so it always sees the files that are there when it
    starts. A job that reads one type writes nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *types: str, stored: bool = True, parsed: DataFrame | None = None):
        self.res = _res_for_staging(spark, data_dir) if parsed is None else nested.explode_resources(parsed)
        if types:
            self.res = nested.resources_of(self.res, *types)
        if stored and len(types) != 1:
            path = scratch_dir(spark, "entries")
            self.res.write.partitionBy("resource_type").parquet(path)
            self.res = spark.read.schema(self.res.schema).parquet(path)
        self._built: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("stg_"):
            if name not in self._built:
                self._built[name] = staging.STAGING_BUILDERS[name](self.res)
            return self._built[name]
        raise AttributeError(name)


def _claims_enriched(s: _Staged) -> DataFrame:
    tx = s.stg_claims_transactions
    return enrich.int_claims_enriched(
        enrich.encounter_costs(s.stg_encounters, tx),
        enrich.procedure_costs(s.stg_procedures, tx),
        enrich.medication_costs(s.stg_medications, tx),
        enrich.immunization_costs(s.stg_immunizations, tx),
    )


def int_reference_map(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "Patient", "Encounter", "Condition", "Practitioner", "Organization", CLAIM)
    return enrich.int_reference_map(
        s.stg_patients, s.stg_encounters, s.stg_conditions, s.stg_providers, s.stg_organizations, s.stg_payers
    )


def int_medication_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "MedicationRequest", "Condition")
    return enrich.int_medication_reasons(s.stg_medications, s.stg_conditions)


def int_procedure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "Procedure", "Condition")
    return enrich.int_procedure_reasons(s.stg_procedures, s.stg_conditions)


def claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.claim_summary(_Staged(spark, data_dir, CLAIM).stg_claims_transactions)


def encounter_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "Encounter", CLAIM)
    return enrich.encounter_costs(s.stg_encounters, s.stg_claims_transactions)


def procedure_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "Procedure", CLAIM)
    return enrich.procedure_costs(s.stg_procedures, s.stg_claims_transactions)


def medication_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "MedicationRequest", CLAIM)
    return enrich.medication_costs(s.stg_medications, s.stg_claims_transactions)


def immunization_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "Immunization", CLAIM)
    return enrich.immunization_costs(s.stg_immunizations, s.stg_claims_transactions)


def int_claims_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return _claims_enriched(_Staged(spark, data_dir, *COSTED))


# ---------------------------------------------------------------------------
# Marts


def dim_patients(spark: SparkSession, data_dir: str, as_of: dt.date = marts.DEFAULT_AS_OF) -> DataFrame:
    s = _Staged(spark, data_dir, "Patient", *COSTED)
    return marts.dim_patients(s.stg_patients, _claims_enriched(s), as_of)


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_provider(_Staged(spark, data_dir, "Practitioner").stg_providers)


def dim_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_organization(_Staged(spark, data_dir, "Organization").stg_organizations)


def dim_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_payer(_Staged(spark, data_dir, CLAIM).stg_payers)


def dim_encounter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_encounter_class(_Staged(spark, data_dir, "Encounter").stg_encounters)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension (its range is fixed, not read from the data)."""
    return marts.dim_date(spark)


def _encounter_fact(s: _Staged) -> DataFrame:
    """Encounter fact. The fact reads only the encounter cost rows; Catalyst
    pushes that filter through the union of cost rows and prunes the other
    branches, so their costs are never computed here."""
    return marts.fct_encounters(s.stg_encounters, _claims_enriched(s))


def fct_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encounter_fact(_Staged(spark, data_dir, "Encounter", CLAIM))


def fct_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "MedicationRequest", "Condition", CLAIM)
    reasons = enrich.int_medication_reasons(s.stg_medications, s.stg_conditions)
    return marts.fct_medications(s.stg_medications, reasons, _claims_enriched(s))


def fct_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "Procedure", "Condition", CLAIM)
    reasons = enrich.int_procedure_reasons(s.stg_procedures, s.stg_conditions)
    return marts.fct_procedures(s.stg_procedures, reasons, _claims_enriched(s))


def fct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fct_observations(_Staged(spark, data_dir, "Observation").stg_observations)


# ---------------------------------------------------------------------------
# Reports


def patient_summary(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analytics.patient_summary(dim_patients(spark, data_dir), k)


def encounter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "Encounter", CLAIM)
    return analytics.encounter_volume(_encounter_fact(s), marts.dim_encounter_class(s.stg_encounters))


def encounter_volume_from_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bundle rows to encounter volume and cost by class in one plan.

    The class dimension is the set of distinct non-null class codes of the
    same encounters, so the inner join to it equals naming each encounter's
    class directly and dropping encounters without one; the plan does that
    and skips a second pass over the encounters.
    """
    # Two staging tables only: a lazy plan that reads the bundles twice is
    # cheaper than persisting every entry, and writes nothing.
    s = _Staged(spark, data_dir, "Encounter", CLAIM, stored=False)
    fact = _encounter_fact(s).where(F.col("encounter_class").isNotNull())
    code = F.col("encounter_class")
    name = None
    for raw_code, friendly in marts.ENCOUNTER_CLASS_NAMES.items():
        hit = code == F.lit(raw_code)
        name = F.when(hit, F.lit(friendly)) if name is None else name.when(hit, F.lit(friendly))
    named = fact.select(
        name.otherwise(code).alias("encounter_class_friendly_name"), "encounter_id", "patient_id", "total_claim_cost"
    )
    return named.groupBy("encounter_class_friendly_name").agg(
        F.count_distinct("encounter_id").alias("encounter_count"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.avg("total_claim_cost").alias("avg_cost"),
        F.sum("total_claim_cost").alias("total_cost"),
    )


def monthly_trends(spark: SparkSession, data_dir: str, year: int = analytics.DEFAULT_TREND_YEAR) -> DataFrame:
    return analytics.monthly_trends(fct_encounters(spark, data_dir), marts.dim_date(spark), year)


def provider_performance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    s = _Staged(spark, data_dir, "Encounter", "Practitioner", "Organization", CLAIM)
    return analytics.provider_performance(
        _encounter_fact(s), marts.dim_provider(s.stg_providers), marts.dim_organization(s.stg_organizations), k
    )


def payer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "Encounter", CLAIM)
    return analytics.payer_analysis(_encounter_fact(s), marts.dim_payer(s.stg_payers))


def payer_analysis_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "Encounter", CLAIM)
    links = analytics.encounter_payers(staging.latest_claims(s.res), s.stg_payers)
    return analytics.payer_analysis_linked(_encounter_fact(s), links, marts.dim_payer(s.stg_payers))


def top_medications(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return analytics.top_medications(fct_medications(spark, data_dir), k)


def busiest_patient(spark: SparkSession, data_dir: str) -> str:
    """Patient with the most encounters (ties: smallest id), the default
    subject of the per-patient reports; one aggregate, one row returned."""
    return _busiest(_Staged(spark, data_dir, "Encounter").stg_encounters)


def _busiest(encounters: DataFrame) -> str:
    counts = encounters.where(F.col("patient").isNotNull()).groupBy("patient").count()
    row = counts.orderBy(F.col("count").desc(), F.col("patient").asc()).first()
    return row["patient"] if row else ""


def patient_visit_history(spark: SparkSession, data_dir: str, patient_id: str | None = None) -> DataFrame:
    s = _Staged(spark, data_dir, "Patient", "Practitioner", "Organization", *COSTED)
    pid = F.lit(patient_id if patient_id is not None else _busiest(s.stg_encounters))
    return analytics.patient_visit_history(
        _encounter_fact(s),
        marts.dim_patients(s.stg_patients, _claims_enriched(s)),
        marts.dim_provider(s.stg_providers),
        marts.dim_organization(s.stg_organizations),
        marts.dim_payer(s.stg_payers),
        marts.dim_encounter_class(s.stg_encounters),
        pid,
    )


def patient_visit_history_linked(spark: SparkSession, data_dir: str, patient_id: str | None = None) -> DataFrame:
    s = _Staged(spark, data_dir, "Patient", "Practitioner", "Organization", *COSTED)
    pid = F.lit(patient_id if patient_id is not None else _busiest(s.stg_encounters))
    payer_links = analytics.encounter_payers(staging.latest_claims(s.res), s.stg_payers)
    fact = analytics.linked_encounters(
        _encounter_fact(s).where(F.col("patient_id") == pid),
        staging.encounter_references(s.res),
        staging.organization_identifiers(s.res),
        payer_links,
    )
    return analytics.patient_visit_history_linked(
        fact,
        marts.dim_patients(s.stg_patients, _claims_enriched(s)),
        marts.dim_provider(s.stg_providers),
        marts.dim_organization(s.stg_organizations),
        marts.dim_payer(s.stg_payers),
        marts.dim_encounter_class(s.stg_encounters),
        pid,
    )


def patient_lab_results(spark: SparkSession, data_dir: str, patient_id: str | None = None) -> DataFrame:
    pid = F.lit(patient_id if patient_id is not None else busiest_patient(spark, data_dir))
    return analytics.patient_lab_results(fct_observations(spark, data_dir), pid)


def hospital_readmissions(spark: SparkSession, data_dir: str, days: int = outcomes.READMISSION_DAYS) -> DataFrame:
    return outcomes.hospital_readmissions(_Staged(spark, data_dir, "Encounter").stg_encounters, days)


def condition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _Staged(spark, data_dir, "Condition", "Encounter", CLAIM)
    return outcomes.condition_cohorts(s.stg_conditions, _encounter_fact(s))


def disease_prevalence(spark: SparkSession, data_dir: str, as_of: dt.date = outcomes.DEFAULT_AS_OF) -> DataFrame:
    """Needs no costs, so the patient dimension is built without them."""
    s = _Staged(spark, data_dir, "Condition", "Patient")
    patients = s.stg_patients.select(F.col("id").alias("patient_id"), F.col("deathdate").isNull().alias("is_alive"))
    return outcomes.disease_prevalence(s.stg_conditions, patients, as_of)


# ---------------------------------------------------------------------------
# Quality


def _star(spark: SparkSession, data_dir: str, parsed: DataFrame | None = None) -> dict[str, DataFrame]:
    s = _Staged(spark, data_dir, "Patient", "Condition", "Observation", "Practitioner", "Organization", *COSTED, parsed=parsed)
    enriched = _claims_enriched(s)
    return {
        "dim_patients": marts.dim_patients(s.stg_patients, enriched),
        "dim_provider": marts.dim_provider(s.stg_providers),
        "dim_organization": marts.dim_organization(s.stg_organizations),
        "dim_payer": marts.dim_payer(s.stg_payers),
        "dim_encounter_class": marts.dim_encounter_class(s.stg_encounters),
        "dim_date": marts.dim_date(spark),
        "fct_encounters": marts.fct_encounters(s.stg_encounters, enriched),
        "fct_medications": marts.fct_medications(
            s.stg_medications, enrich.int_medication_reasons(s.stg_medications, s.stg_conditions), enriched
        ),
        "fct_procedures": marts.fct_procedures(
            s.stg_procedures, enrich.int_procedure_reasons(s.stg_procedures, s.stg_conditions), enriched
        ),
        "fct_observations": marts.fct_observations(s.stg_observations),
    }


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir)
    return quality.referential_integrity(
        (ft, fc, t[ft], dt_, dc, t[dt_]) for ft, fc, dt_, dc in quality.STAR_LINKS
    )


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the raw table and the tested marts, then runs the tests on them and
    stores the failing rows of each."""
    wh = warehouse.Warehouse(spark, scratch_dir(spark, "mart-tests"))
    wh.write(_raw(spark, data_dir), "raw", "fhir_bundles")
    star = _star(spark, data_dir, wh.read("raw", "fhir_bundles"))
    run_together(partial(wh.write, star[name], "marts", name) for name in quality.TEST_TABLE_KEYS if name in star)
    return warehouse.run_declared_tests(wh)


def check_unique(
    spark: SparkSession, data_dir: str, table_name: str = "ingest_raw_bundles", column_name: str = "file_key"
) -> DataFrame:
    return quality.check_unique(table(spark, data_dir, table_name), table_name, column_name)


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "stg_encounters",
    columns: tuple[str, ...] = ("patient", "start", "encounterclass"),
    key_column: str = "id",
) -> DataFrame:
    return quality.check_not_null(table(spark, data_dir, table_name), table_name, columns, key_column)


def null_rates(spark: SparkSession, data_dir: str, table_name: str = "stg_patients") -> DataFrame:
    return quality.null_rates(table(spark, data_dir, table_name), table_name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table of the warehouse by name, computed from the sources."""
    builders = {
        "ingest_raw_bundles": ingest_raw_bundles,
        "quarantine_malformed_bundles": quarantine_malformed_bundles,
        **{n: _stg(n) for n in staging.STAGING_BUILDERS},
        "int_reference_map": int_reference_map,
        "int_medication_reasons": int_medication_reasons,
        "int_procedure_reasons": int_procedure_reasons,
        "int_claims_enriched": int_claims_enriched,
        "dim_patients": dim_patients,
        "dim_provider": dim_provider,
        "dim_organization": dim_organization,
        "dim_payer": dim_payer,
        "dim_encounter_class": dim_encounter_class,
        "dim_date": dim_date,
        "fct_encounters": fct_encounters,
        "fct_medications": fct_medications,
        "fct_procedures": fct_procedures,
        "fct_observations": fct_observations,
    }
    return builders[name](spark, data_dir)
