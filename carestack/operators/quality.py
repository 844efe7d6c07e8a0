"""Data-quality checks and run monitoring.

Every check is one aggregate pass over its table; failures come back as
DataFrames so that jobs can store them next to the tables they describe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, table_name: str, column_name: str) -> DataFrame:
    """Non-null values of ``column_name`` that occur in two or more rows."""
    counts = (
        df.where(F.col(column_name).isNotNull())
        .groupBy(F.col(column_name).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    return counts.select(
        F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"), "value", "occurrences"
    )


def check_not_null(df: DataFrame, table_name: str, columns: Iterable[str], key_column: str) -> DataFrame:
    """One row per (row, required column) where the column is NULL, in one
    pass over the table. ``row_key`` is the row's key as text."""
    cols = list(columns)
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
    )
    return df.select(F.col(key_column).cast("string").alias("row_key"), F.explode(failing).alias("column_name")).select(
        F.lit(table_name).alias("table_name"), "column_name", "row_key"
    )


def null_rates(df: DataFrame, table_name: str) -> DataFrame:
    """Share of NULLs per column, from one aggregate pass."""
    names = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(names)],
    )
    stacked = agg.select(
        "__rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(names)])
        ).alias("s"),
    )
    rows = F.col("__rows").cast("bigint")
    nulls = F.col("s.nulls").cast("bigint")
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("s.column_name").alias("column_name"),
        rows.alias("rows"),
        nulls.alias("nulls"),
        F.when(rows > 0, F.round(nulls * 100.0 / rows, 2)).alias("null_pct"),
    )


def row_count(df: DataFrame, layer: str, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(table_name).alias("table_name"), "row_count"
    )


def layer_row_counts(tables: Iterable[tuple[str, str, DataFrame]]) -> DataFrame:
    """Row count per (layer, table name, table)."""
    out = None
    for layer, name, df in tables:
        one = row_count(df, layer, name)
        out = one if out is None else out.unionByName(one)
    return out


def data_freshness(raw: DataFrame, now: dt.datetime) -> DataFrame:
    """Latest load time, its age in minutes at ``now``, and row counts."""
    agg = raw.agg(
        F.max("loaded_at").alias("latest_loaded_at"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("file_key").alias("distinct_files"),
    )
    age = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros(F.col("latest_loaded_at"))) / 60_000_000.0
    return agg.select("latest_loaded_at", age.cast("double").alias("age_minutes"), "raw_rows", "distinct_files")


# Status values of transformation results.
MODEL_SUCCESS, MODEL_ERROR, MODEL_SKIPPED = "success", "error", "skipped"
MISSING_ERROR_MESSAGE = "No error message"


def run_summary(runs: DataFrame) -> DataFrame:
    """Per run: result totals by status and the failed models with their
    messages, in result order."""
    results = F.coalesce(F.col("results"), F.array())
    errors = F.filter(results, lambda r: r["status"] == F.lit(MODEL_ERROR))

    def count_status(status: str) -> Column:
        return F.size(F.filter(results, lambda r: r["status"] == F.lit(status))).cast("bigint")

    return runs.select(
        "run_id",
        "generated_at",
        "command",
        F.size(results).cast("bigint").alias("total"),
        count_status(MODEL_SUCCESS).alias("successful"),
        count_status(MODEL_ERROR).alias("failed"),
        count_status(MODEL_SKIPPED).alias("skipped"),
        F.transform(errors, lambda r: r["unique_id"]).alias("failed_models"),
        F.transform(errors, lambda r: F.coalesce(r["message"], F.lit(MISSING_ERROR_MESSAGE))).alias("failed_messages"),
    )


def referential_integrity(links: Iterable[tuple[str, str, DataFrame, str, str, DataFrame]]) -> DataFrame:
    """Per documented link (fact table, fact column, fact, dim table, dim
    column, dim): fact rows, NULL keys, orphan rows and distinct orphans.

    Fact keys are first reduced to (key, rows) and dimension keys to distinct
    values, so the join compares distinct keys, not fact rows.
    """
    out = None
    for fact_table, fact_column, fact, dim_table, dim_column, dim in links:
        keys = fact.groupBy(F.col(fact_column).cast("string").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        dims = dim.select(F.col(dim_column).cast("string").alias("_d")).where(F.col("_d").isNotNull()).distinct()
        j = keys.join(dims, keys["_k"] == dims["_d"], "left")
        orphan = F.col("_k").isNotNull() & F.col("_d").isNull()
        one = j.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("fact_rows"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
            F.count_if(orphan).cast("bigint").alias("distinct_orphans"),
        ).select(
            F.lit(fact_table).alias("fact_table"),
            F.lit(fact_column).alias("fact_column"),
            F.lit(dim_table).alias("dim_table"),
            F.lit(dim_column).alias("dim_column"),
            "fact_rows",
            "null_keys",
            "orphans",
            "distinct_orphans",
        )
        out = one if out is None else out.unionByName(one)
    return out


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: number of non-null values occurring more than once."""
    dup = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).cast("bigint").alias("failures"))


def declared_tests(tests: Iterable[tuple[str, str, str, DataFrame]]) -> DataFrame:
    """Runs (table name, column, kind, table) tests, kind being ``unique``
    or ``not_null``; one row per test with its failure count and status."""
    out = None
    for table_name, column, kind, df in tests:
        failures = unique_failures(df, column) if kind == "unique" else not_null_failures(df, column)
        one = failures.select(
            F.lit(f"{kind}_{table_name}_{column}").alias("test_name"),
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(kind).alias("kind"),
            "failures",
            F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        )
        out = one if out is None else out.unionByName(one)
    return out


# The tests declared on the raw source and the marts, as (table, column, kind).
DECLARED_TESTS = [
    ("ingest_raw_bundles", "file_key", "unique"),
    ("ingest_raw_bundles", "file_key", "not_null"),
    ("ingest_raw_bundles", "loaded_at", "not_null"),
    ("ingest_raw_bundles", "bundle", "not_null"),
    ("dim_patients", "patient_id", "unique"),
    ("dim_patients", "patient_id", "not_null"),
    ("fct_encounters", "encounter_id", "unique"),
    ("fct_encounters", "encounter_id", "not_null"),
    ("fct_encounters", "patient_id", "not_null"),
    ("fct_medications", "medication_key", "unique"),
    ("fct_medications", "medication_key", "not_null"),
    ("fct_medications", "patient_id", "not_null"),
    ("fct_procedures", "procedure_key", "unique"),
    ("fct_procedures", "procedure_key", "not_null"),
    ("fct_procedures", "patient_id", "not_null"),
    ("fct_observations", "observation_key", "unique"),
    ("fct_observations", "observation_key", "not_null"),
    ("fct_observations", "patient_id", "not_null"),
]

# Key column reported for not-null failures of each tested table.
TEST_TABLE_KEYS = {
    "ingest_raw_bundles": "file_key",
    "dim_patients": "patient_id",
    "fct_encounters": "encounter_id",
    "fct_medications": "medication_key",
    "fct_procedures": "procedure_key",
    "fct_observations": "observation_id",
}

# Documented foreign keys of the star schema:
# (fact table, fact column, dimension table, dimension column).
STAR_LINKS = [
    ("fct_encounters", "patient_id", "dim_patients", "patient_id"),
    ("fct_encounters", "provider_id", "dim_provider", "provider_id"),
    ("fct_encounters", "organization_id", "dim_organization", "organization_id"),
    ("fct_encounters", "payer_id", "dim_payer", "payer_id"),
    ("fct_encounters", "encounter_class", "dim_encounter_class", "encounter_class_code"),
    ("fct_encounters", "start_date_key", "dim_date", "date_key"),
    ("fct_medications", "patient_id", "dim_patients", "patient_id"),
    ("fct_medications", "encounter_id", "fct_encounters", "encounter_id"),
    ("fct_procedures", "patient_id", "dim_patients", "patient_id"),
    ("fct_procedures", "encounter_id", "fct_encounters", "encounter_id"),
    ("fct_observations", "patient_id", "dim_patients", "patient_id"),
    ("fct_observations", "encounter_id", "fct_encounters", "encounter_id"),
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the source tables) stating
# what the monitoring jobs return with their default parameters.

RUN_SUMMARY_SQL = """
SELECT run_id, generated_at, command, len(results) AS total,
       len(list_filter(results, lambda r: r.status = 'success')) AS successful,
       len(list_filter(results, lambda r: r.status = 'error')) AS failed,
       len(list_filter(results, lambda r: r.status = 'skipped')) AS skipped,
       list_transform(list_filter(results, lambda r: r.status = 'error'), lambda r: r.unique_id) AS failed_models,
       list_transform(list_filter(results, lambda r: r.status = 'error'),
                      lambda r: coalesce(r.message, 'No error message')) AS failed_messages
FROM transform_runs
"""

DATA_FRESHNESS_SQL = """
SELECT max(loaded_at) AS latest_loaded_at,
       epoch(TIMESTAMPTZ '2026-07-01 00:00:00+00' - max(loaded_at)) / 60.0 AS age_minutes,
       count(*) AS raw_rows, count(DISTINCT file_key) AS distinct_files
FROM fhir_bundles
"""
