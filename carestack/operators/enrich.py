"""Intermediate tables: reason links, a reference lookup and claim costs.

Costs are aggregated before they are joined: claim lines are reduced to one
row per (patient, day), per procedure code or per vaccine code, and only those
aggregates meet the clinical tables. That keeps every join one-to-one on the
aggregated side, so a popular code or a patient with many lines never
multiplies rows. Spark's adaptive execution turns a join into a broadcast
join at run time when the aggregated side turns out small, and splits skewed
partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cost of an immunization whose vaccine code matches no claim line.
DEFAULT_IMMUNIZATION_COST = 50.0


def _reason_join(items: DataFrame, conditions: DataFrame, prefix: str) -> DataFrame:
    linked = items.where(F.col("reasoncode_ref").isNotNull())
    reasons = conditions.select(
        F.col("id").alias("_cond_id"), F.col("code").alias("reasoncode"), F.col("description").alias("reasondescription")
    )
    joined = linked.join(reasons, linked["reasoncode_ref"] == reasons["_cond_id"], "left")
    return joined.select(
        F.col("id").alias(f"{prefix}_id"),
        F.col("patient").alias("patient_id"),
        F.col("encounter").alias("encounter_id"),
        F.col("code").alias(f"{prefix}_code"),
        F.col("description").alias(f"{prefix}_description"),
        "reasoncode",
        "reasondescription",
        F.col("start").alias("start_date"),
        F.col("stop").alias("stop_date"),
        "loaded_at",
    )


def int_medication_reasons(medications: DataFrame, conditions: DataFrame) -> DataFrame:
    """Medications with a reason link and the linked condition's code and
    description; a link to an unknown condition keeps NULLs."""
    return _reason_join(medications, conditions, "medication")


def int_procedure_reasons(procedures: DataFrame, conditions: DataFrame) -> DataFrame:
    """Procedures with a reason link and the linked condition's code and
    description; a link to an unknown condition keeps NULLs."""
    return _reason_join(procedures, conditions, "procedure")


def _full_name(first: Column, last: Column) -> Column:
    return F.concat(first, F.lit(" "), last)


def int_reference_map(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    providers: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
) -> DataFrame:
    """Every patient, encounter, condition, practitioner, organization and
    payer with its patient, encounter, condition code and display name."""
    s = "string"

    def rows(df: DataFrame, type_: str, patient: Column, encounter: Column, condition: Column, display: Column):
        return df.select(
            F.col("id").alias("resource_id"),
            F.lit(type_).alias("resource_type"),
            patient.cast(s).alias("patient_id"),
            encounter.cast(s).alias("encounter_id"),
            condition.cast(s).alias("condition_id"),
            display.cast(s).alias("display_name"),
            "loaded_at",
        )

    none = F.lit(None)
    stacked = (
        rows(patients, "Patient", F.col("id"), none, none, _full_name(F.col("first"), F.col("last")))
        .unionByName(rows(encounters, "Encounter", F.col("patient"), F.col("id"), none, F.col("description")))
        .unionByName(rows(conditions, "Condition", F.col("patient"), F.col("encounter"), F.col("code"), F.col("description")))
        .unionByName(rows(providers, "Practitioner", none, none, none, F.col("name")))
        .unionByName(rows(organizations, "Organization", none, none, none, F.col("name")))
        .unionByName(rows(payers, "Payer", none, none, none, F.col("name")))
    )
    keys = ["resource_id", "resource_type", "patient_id", "encounter_id", "condition_id", "display_name"]
    return stacked.groupBy(*keys).agg(F.max("loaded_at").alias("loaded_at"))


def claim_summary(transactions: DataFrame) -> DataFrame:
    """Per claim and patient: charged and paid totals, line count and the
    latest service date."""
    return transactions.groupBy("claimid", "patientid").agg(
        F.sum("amount").alias("total_charge"),
        F.sum("payments").alias("total_payment"),
        F.count(F.lit(1)).alias("line_count"),
        F.max("fromdate").alias("service_date"),
    )


def encounter_costs(encounters: DataFrame, transactions: DataFrame) -> DataFrame:
    """All claim lines of the encounter's patient on its start day, summed.

    Lines are first reduced to one row per (patient, day), so two encounters
    of one patient on one day each get that day's full total, without the
    join ever producing encounter x line pairs.
    """
    per_day = (
        transactions.where(F.col("patientid").isNotNull() & F.col("fromdate").isNotNull())
        .groupBy(F.col("patientid").alias("_patient"), F.to_date("fromdate").alias("_day"))
        .agg(F.sum("amount").alias("_amount"), F.sum("payments").alias("_payments"))
    )
    e = encounters.select("id", "patient", F.to_date("start").alias("_start_day"))
    joined = e.join(
        per_day, (e["patient"] == per_day["_patient"]) & (e["_start_day"] == per_day["_day"]), "left"
    )
    cost = F.coalesce(F.col("_amount"), F.lit(0.0))
    return joined.select(
        F.col("id").alias("encounter_id"),
        F.col("patient").alias("patient_id"),
        cost.alias("base_cost"),
        cost.alias("total_cost"),
        F.coalesce(F.col("_payments"), F.lit(0.0)).alias("payer_coverage"),
    )


def _mean_unit_price_by_code(transactions: DataFrame) -> DataFrame:
    return (
        transactions.where(F.col("procedurecode").isNotNull())
        .groupBy(F.col("procedurecode").alias("_code"))
        .agg(F.avg("unitamount").alias("_mean_unit"))
    )


def procedure_costs(procedures: DataFrame, transactions: DataFrame) -> DataFrame:
    """Mean unit price of all claim lines with the procedure's code; 0.0
    when none match."""
    prices = _mean_unit_price_by_code(transactions)
    joined = procedures.join(prices, procedures["code"] == prices["_code"], "left")
    return joined.select(
        F.col("id").alias("procedure_id"),
        F.col("encounter").alias("encounter_id"),
        F.coalesce(F.col("_mean_unit"), F.lit(0.0)).alias("base_cost"),
    )


def medication_costs(medications: DataFrame, transactions: DataFrame) -> DataFrame:
    """Mean unit price and mean payment over all claim lines, the same for
    every medication; total = base x dispenses.

    The means are a global aggregate, exactly one row, so attaching it to
    every medication is a broadcast of one row rather than a keyless join of
    two large tables.
    """
    means = transactions.agg(
        F.coalesce(F.avg("unitamount"), F.lit(0.0)).alias("_base"),
        F.coalesce(F.avg("payments"), F.lit(0.0)).alias("_coverage"),
    )
    joined = medications.crossJoin(F.broadcast(means))
    return joined.select(
        F.col("id").alias("medication_id"),
        F.col("encounter").alias("encounter_id"),
        F.col("dispenses"),
        F.col("_base").alias("base_cost"),
        F.col("_coverage").alias("payer_coverage"),
        (F.col("_base") * F.col("dispenses")).alias("total_cost"),
    )


def immunization_costs(immunizations: DataFrame, transactions: DataFrame) -> DataFrame:
    """Mean unit price of claim lines with the vaccine code; 50.0 when none
    match."""
    prices = _mean_unit_price_by_code(transactions)
    joined = immunizations.join(prices, immunizations["code"] == prices["_code"], "left")
    return joined.select(
        F.col("id").alias("immunization_id"),
        F.col("encounter").alias("encounter_id"),
        F.coalesce(F.col("_mean_unit"), F.lit(DEFAULT_IMMUNIZATION_COST)).alias("cost"),
    )


CLAIMS_ENRICHED_COLUMNS = [
    "cost_type",
    "resource_id",
    "patient_id",
    "encounter_id",
    "base_cost",
    "total_cost",
    "payer_coverage",
    "dispenses",
]


def int_claims_enriched(
    enc_costs: DataFrame, proc_costs: DataFrame, med_costs: DataFrame, imm_costs: DataFrame
) -> DataFrame:
    """One cost table for encounters, procedures, medications and
    immunizations. Only encounter rows carry a patient id."""
    s, d, i = "string", "double", "int"
    none = F.lit(None)
    enc = enc_costs.select(
        F.lit("encounter").alias("cost_type"),
        F.col("encounter_id").alias("resource_id"),
        F.col("patient_id").cast(s),
        none.cast(s).alias("encounter_id"),
        F.col("base_cost").cast(d),
        F.col("total_cost").cast(d),
        F.col("payer_coverage").cast(d),
        none.cast(i).alias("dispenses"),
    )
    proc = proc_costs.select(
        F.lit("procedure").alias("cost_type"),
        F.col("procedure_id").alias("resource_id"),
        none.cast(s).alias("patient_id"),
        F.col("encounter_id").cast(s),
        F.col("base_cost").cast(d),
        F.col("base_cost").cast(d).alias("total_cost"),
        F.lit(0.0).alias("payer_coverage"),
        none.cast(i).alias("dispenses"),
    )
    med = med_costs.select(
        F.lit("medication").alias("cost_type"),
        F.col("medication_id").alias("resource_id"),
        none.cast(s).alias("patient_id"),
        F.col("encounter_id").cast(s),
        F.col("base_cost").cast(d),
        F.col("total_cost").cast(d),
        F.col("payer_coverage").cast(d),
        F.col("dispenses").cast(i),
    )
    imm = imm_costs.select(
        F.lit("immunization").alias("cost_type"),
        F.col("immunization_id").alias("resource_id"),
        none.cast(s).alias("patient_id"),
        F.col("encounter_id").cast(s),
        F.col("cost").cast(d).alias("base_cost"),
        F.col("cost").cast(d).alias("total_cost"),
        F.col("cost").cast(d).alias("payer_coverage"),
        none.cast(i).alias("dispenses"),
    )
    return enc.unionByName(proc).unionByName(med).unionByName(imm)
