"""Star schema: six dimensions and four facts over the staging tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestack.functions import fhir as fx

# Date a patient's age is computed at when the patient is alive.
DEFAULT_AS_OF = dt.date(2026, 7, 1)

# Calendar of the date dimension: first day included, last day excluded.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Friendly names of encounter class codes; other codes name themselves.
ENCOUNTER_CLASS_NAMES = {
    "ambulatory": "Outpatient Visit",
    "emergency": "Emergency Department",
    "inpatient": "Hospital Admission",
    "wellness": "Wellness / Preventive",
    "urgentcare": "Urgent Care",
    "outpatient": "Outpatient",
}
ACUTE_CARE_CLASSES = ["inpatient", "emergency"]


def _costs_of(enriched: DataFrame, cost_type: str) -> DataFrame:
    return enriched.where(F.col("cost_type") == F.lit(cost_type)).select(
        F.col("resource_id").alias("_cost_id"),
        F.col("base_cost").alias("_base"),
        F.col("total_cost").alias("_total"),
        F.col("payer_coverage").alias("_coverage"),
    )


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def dim_patients(patients: DataFrame, enriched: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Demographics, full name, alive flag, age and lifetime expenses and
    coverage (summed from the encounter cost rows of each patient)."""
    lifetime = (
        enriched.where(F.col("patient_id").isNotNull())
        .groupBy(F.col("patient_id").alias("_pid"))
        .agg(F.sum("total_cost").alias("_expenses"), F.sum("payer_coverage").alias("_coverage"))
    )
    p = patients.join(lifetime, patients["id"] == lifetime["_pid"], "left")
    dead = F.col("deathdate").isNotNull()
    age = F.when(dead, F.year("deathdate") - F.year("birthdate")).otherwise(
        F.lit(as_of.year) - F.year("birthdate")
    )
    expenses, coverage = _zero("_expenses"), _zero("_coverage")
    return p.select(
        F.col("id").alias("patient_id"),
        F.col("first").alias("first_name"),
        F.col("last").alias("last_name"),
        F.concat(F.col("first"), F.lit(" "), F.col("last")).alias("full_name"),
        "gender",
        F.col("birthdate").alias("birth_date"),
        F.col("deathdate").alias("death_date"),
        age.cast("int").alias("age"),
        (~dead).alias("is_alive"),
        "race",
        "ethnicity",
        F.col("marital").alias("marital_status"),
        "address",
        "city",
        "state",
        "county",
        "zip",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "ssn",
        F.col("drivers").alias("drivers_license"),
        "passport",
        "birthplace",
        expenses.alias("lifetime_healthcare_expenses"),
        coverage.alias("lifetime_healthcare_coverage"),
        (expenses - coverage).alias("patient_out_of_pocket"),
        F.col("loaded_at").alias("last_updated_at"),
    )


def dim_provider(providers: DataFrame) -> DataFrame:
    """Renaming projection of the practitioner staging table."""
    return providers.select(
        F.col("id").alias("provider_id"),
        F.col("organization").alias("organization_id"),
        "name",
        "gender",
        "speciality",
        "address",
        "city",
        "state",
        "zip",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("loaded_at").alias("last_updated_at"),
    )


def dim_organization(organizations: DataFrame) -> DataFrame:
    """Renaming projection of the organization staging table."""
    return organizations.select(
        F.col("id").alias("organization_id"),
        "name",
        "address",
        "city",
        "state",
        "zip",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "phone",
        F.col("loaded_at").alias("last_updated_at"),
    )


def dim_payer(payers: DataFrame) -> DataFrame:
    """Payer id, name and ownership; the source has no payer address."""
    s = "string"
    return payers.select(
        F.col("id").alias("payer_id"),
        "name",
        "ownership",
        F.lit(None).cast(s).alias("address"),
        F.lit(None).cast(s).alias("city"),
        F.lit(None).cast(s).alias("state"),
        F.lit(None).cast(s).alias("zip"),
        F.col("loaded_at").alias("last_updated_at"),
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Day calendar from ``start`` up to, not including, ``end``.

    The calendar is generated by ``spark.range`` over the day offsets, so it
    is built on the executors and its size is fixed by the bounds. Weeks
    start on Sunday (day_of_week 0).
    """
    days = (end - start).days
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(0, max(days, 0), numPartitions=1).select(d.alias("date"))
    dow = F.dayofweek("date") - 1
    month = F.month("date")
    return base.select(
        "date",
        fx.date_key(F.col("date")).alias("date_key"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        month.alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekofyear("date").alias("week"),
        F.dayofmonth("date").alias("day"),
        dow.alias("day_of_week"),
        F.date_format("date", "EEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter_name"),
    )


def dim_encounter_class(encounters: DataFrame) -> DataFrame:
    """Each distinct class code, its friendly name and an acute-care flag.
    Codes match exactly and case-sensitively."""
    codes = encounters.where(F.col("encounterclass").isNotNull()).select(
        F.col("encounterclass").alias("encounter_class_code")
    ).distinct()
    code = F.col("encounter_class_code")
    name = None
    for raw, friendly in ENCOUNTER_CLASS_NAMES.items():
        name = (F.when(code == F.lit(raw), F.lit(friendly)) if name is None else name.when(code == F.lit(raw), F.lit(friendly)))
    return codes.select(
        code,
        code.alias("encounter_class_description"),
        name.otherwise(code).alias("encounter_class_friendly_name"),
        code.isin(*ACUTE_CARE_CLASSES).alias("is_acute_care"),
    )


def fct_encounters(encounters: DataFrame, enriched: DataFrame) -> DataFrame:
    """Encounter fact with date keys, durations and claim costs."""
    costs = _costs_of(enriched, "encounter")
    e = encounters.join(costs, encounters["id"] == costs["_cost_id"], "left")
    total, coverage = _zero("_total"), _zero("_coverage")
    return e.select(
        F.col("id").alias("encounter_id"),
        F.col("patient").alias("patient_id"),
        F.col("provider").alias("provider_id"),
        F.col("organization").alias("organization_id"),
        F.col("payer").alias("payer_id"),
        fx.date_key(F.col("start")).alias("start_date_key"),
        fx.date_key(F.col("stop")).alias("end_date_key"),
        F.col("encounterclass").alias("encounter_class"),
        "code",
        "description",
        F.col("reasoncode").alias("reason_code"),
        F.col("reasondescription").alias("reason_description"),
        F.col("start").alias("encounter_start_datetime"),
        F.col("stop").alias("encounter_end_datetime"),
        fx.hours_crossed(F.col("start"), F.col("stop")).alias("encounter_duration_hours"),
        fx.days_crossed(F.col("start"), F.col("stop")).alias("encounter_duration_days"),
        _zero("_base").alias("base_encounter_cost"),
        total.alias("total_claim_cost"),
        coverage.alias("payer_coverage"),
        (total - coverage).alias("patient_responsibility"),
        F.col("loaded_at").alias("last_updated_at"),
    )


def fct_medications(medications: DataFrame, reasons: DataFrame, enriched: DataFrame) -> DataFrame:
    """Medication fact with reason, duration, dispenses and costs."""
    costs = _costs_of(enriched, "medication")
    why = reasons.select(
        F.col("medication_id").alias("_why_id"),
        F.col("reasoncode").alias("_reason_code"),
        F.col("reasondescription").alias("_reason_description"),
    )
    m = medications.join(why, medications["id"] == why["_why_id"], "left").join(
        costs, medications["id"] == costs["_cost_id"], "left"
    )
    total, coverage = _zero("_total"), _zero("_coverage")
    return m.select(
        F.col("id").alias("medication_key"),
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        F.col("code").alias("medication_code"),
        F.col("description").alias("medication_description"),
        F.col("start").alias("prescription_start"),
        F.col("stop").alias("prescription_stop"),
        fx.days_crossed(F.col("start"), F.col("stop")).alias("prescription_duration_days"),
        F.col("dispenses").alias("number_of_dispenses"),
        F.col("_reason_code").alias("reason_code"),
        F.col("_reason_description").alias("reason_description"),
        _zero("_base").alias("cost_per_dispense"),
        total.alias("total_cost"),
        coverage.alias("payer_coverage"),
        (total - coverage).alias("patient_responsibility"),
        F.col("loaded_at").alias("last_updated_at"),
    )


def fct_procedures(procedures: DataFrame, reasons: DataFrame, enriched: DataFrame) -> DataFrame:
    """Procedure fact with code, reason, duration in minutes and base cost."""
    costs = _costs_of(enriched, "procedure")
    why = reasons.select(
        F.col("procedure_id").alias("_why_id"),
        F.col("reasoncode").alias("_reason_code"),
        F.col("reasondescription").alias("_reason_description"),
    )
    p = procedures.join(why, procedures["id"] == why["_why_id"], "left").join(
        costs, procedures["id"] == costs["_cost_id"], "left"
    )
    return p.select(
        F.col("id").alias("procedure_key"),
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        F.col("system").alias("code_system"),
        F.col("code").alias("procedure_code"),
        F.col("description").alias("procedure_description"),
        F.col("start").alias("procedure_start"),
        F.col("stop").alias("procedure_stop"),
        fx.minutes_crossed(F.col("start"), F.col("stop")).alias("procedure_duration_minutes"),
        F.col("_reason_code").alias("reason_code"),
        F.col("_reason_description").alias("reason_description"),
        _zero("_base").alias("base_cost"),
        F.col("loaded_at").alias("last_updated_at"),
    )


def fct_observations(observations: DataFrame) -> DataFrame:
    """Observation fact keyed by (id, date, patient), with the value as text
    and, for numeric observations, as a number."""
    numeric = F.when(F.col("type") == F.lit("numeric"), F.col("value").try_cast("double"))
    return observations.select(
        fx.package_key(F.col("id"), fx.ts_text(F.col("date")), F.col("patient")).alias("observation_key"),
        F.col("id").alias("observation_id"),
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        F.col("date").alias("observation_date"),
        F.col("category").alias("observation_category"),
        F.col("code").alias("observation_code"),
        F.col("description").alias("observation_description"),
        F.col("value").alias("observation_value"),
        F.col("units").alias("observation_units"),
        F.col("type").alias("value_type"),
        numeric.alias("numeric_value"),
        F.col("loaded_at").alias("last_updated_at"),
    )
