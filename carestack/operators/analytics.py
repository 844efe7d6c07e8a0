"""Reports over the star schema.

Grouped reports aggregate the fact first and join dimensions to the
aggregate where possible; top-k reports use ``orderBy().limit()``, which Spark
plans as a per-partition top-k followed by a single merge of k rows per
partition (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestack.functions import fhir as fx


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # Ranking k rows (k is the report size) in one partition is bounded work.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def patient_summary(patients: DataFrame, k: int = 10) -> DataFrame:
    """The k living patients with the highest lifetime expenses."""
    alive = patients.where(F.col("is_alive"))
    order = [F.col("lifetime_healthcare_expenses").desc(), F.col("patient_id").asc()]
    top = _ranked(alive, order, k)
    return top.select(
        "rank",
        "patient_id",
        "full_name",
        "age",
        "gender",
        "race",
        "city",
        "state",
        "lifetime_healthcare_expenses",
        "lifetime_healthcare_coverage",
    ).orderBy("rank")


def encounter_volume(encounters: DataFrame, classes: DataFrame) -> DataFrame:
    """Per friendly class name: distinct encounters and patients, mean and
    total claim cost. Encounters without a class drop out (inner join)."""
    e = encounters.select("encounter_id", "patient_id", "total_claim_cost", "encounter_class")
    c = classes.select("encounter_class_code", "encounter_class_friendly_name")
    joined = e.join(c, e["encounter_class"] == c["encounter_class_code"], "inner")
    return joined.groupBy("encounter_class_friendly_name").agg(
        F.count_distinct("encounter_id").alias("encounter_count"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.avg("total_claim_cost").alias("avg_cost"),
        F.sum("total_claim_cost").alias("total_cost"),
    )


# Year reported by monthly_trends unless another is asked for.
DEFAULT_TREND_YEAR = 2026


def monthly_trends(encounters: DataFrame, calendar: DataFrame, year: int = DEFAULT_TREND_YEAR) -> DataFrame:
    """Encounters and revenue per month of one calendar year.

    The calendar has a fixed size (one row per day of its range), and the
    year filter cuts it to at most 366 rows, so it is broadcast.
    """
    days = calendar.where(F.col("year") == F.lit(year)).select(
        "date_key", "year", "month", "month_name", "quarter_name"
    )
    e = encounters.select("start_date_key", "total_claim_cost").where(F.col("start_date_key").isNotNull())
    joined = e.join(F.broadcast(days), e["start_date_key"] == days["date_key"], "inner")
    return joined.groupBy("year", "month", "month_name", "quarter_name").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.sum("total_claim_cost").alias("total_revenue"),
    )


def provider_performance(
    encounters: DataFrame, providers: DataFrame, organizations: DataFrame, k: int = 20
) -> DataFrame:
    """The k (provider name, speciality, facility) groups with the highest
    revenue, with distinct encounters and patients."""
    e = encounters.select("encounter_id", "patient_id", "provider_id", "organization_id", "total_claim_cost")
    p = providers.select(F.col("provider_id").alias("_pid"), F.col("name").alias("provider_name"), "speciality")
    o = organizations.select(F.col("organization_id").alias("_oid"), F.col("name").alias("organization_name"))
    joined = e.join(p, e["provider_id"] == p["_pid"], "inner").join(o, e["organization_id"] == o["_oid"], "inner")
    grouped = joined.groupBy("provider_name", "speciality", "organization_name").agg(
        F.count_distinct("encounter_id").alias("total_encounters"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.sum("total_claim_cost").alias("total_revenue"),
    )
    order = [
        F.col("total_revenue").desc(),
        F.col("provider_name").asc_nulls_first(),
        F.col("speciality").asc_nulls_first(),
        F.col("organization_name").asc_nulls_first(),
    ]
    return _ranked(grouped, order, k).select(
        "rank", "provider_name", "speciality", "organization_name", "total_encounters", "unique_patients", "total_revenue"
    ).orderBy("rank")


def _payer_measures(joined: DataFrame) -> DataFrame:
    grouped = joined.groupBy("payer_name", "ownership").agg(
        F.count_distinct("encounter_id").alias("encounter_count"),
        F.sum("total_claim_cost").alias("total_billed"),
        F.sum("payer_coverage").alias("total_paid"),
        F.sum("patient_responsibility").alias("patient_responsibility"),
    )
    pct = F.round(F.col("total_paid") / F.nullif(F.col("total_billed"), F.lit(0.0)) * 100, 2)
    return grouped.select("*", pct.alias("coverage_percentage"))


def payer_analysis(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Per payer and ownership: encounters, billed, paid, patient
    responsibility and coverage percentage, joined on the encounter's payer."""
    e = encounters.select("encounter_id", "payer_id", "total_claim_cost", "payer_coverage", "patient_responsibility")
    p = payers.select(F.col("payer_id").alias("_payer"), F.col("name").alias("payer_name"), "ownership")
    return _payer_measures(e.join(p, e["payer_id"] == p["_payer"], "inner"))


def encounter_payers(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """(encounter_id, payer_id): each encounter's payer found through the
    claims whose lines point at it, the greatest insurer name winning.

    ``claims`` is the latest copy of each claim (``latest_claims``); every
    ``item[].encounter[].reference`` is linked to an encounter id.
    """
    refs = claims.where(F.col("insurer_name").isNotNull()).select(
        "insurer_name",
        F.explode(
            F.flatten(
                F.transform(
                    F.col("items"),
                    lambda it: F.coalesce(
                        F.transform(
                            F.try_variant_get(it, "$.encounter", "array<variant>"),
                            lambda r: fx.link(F.try_variant_get(r, "$.reference", "string")),
                        ),
                        F.array().cast("array<string>"),
                    ),
                )
            )
        ).alias("encounter_id"),
    ).where(F.col("encounter_id").isNotNull())
    best = refs.groupBy("encounter_id").agg(F.max("insurer_name").alias("_name"))
    ids = payers.select(F.col("id").alias("payer_id"), F.col("name").alias("_payer_name"))
    return best.join(ids, best["_name"] == ids["_payer_name"], "inner").select("encounter_id", "payer_id")


def payer_analysis_linked(encounters: DataFrame, links: DataFrame, payers: DataFrame) -> DataFrame:
    """``payer_analysis`` with each encounter's payer taken from its claims."""
    e = encounters.drop("payer_id").join(links, "encounter_id", "inner")
    return payer_analysis(e, payers)


def top_medications(medications: DataFrame, k: int = 20) -> DataFrame:
    """The k medication descriptions with the highest total cost."""
    grouped = medications.groupBy("medication_description").agg(
        F.count(F.lit(1)).alias("prescription_count"),
        F.avg("total_cost").alias("avg_cost"),
        F.sum("total_cost").alias("total_cost"),
    )
    order = [F.col("total_cost").desc(), F.col("medication_description").asc_nulls_first()]
    return _ranked(grouped, order, k).select(
        "rank", "medication_description", "prescription_count", "avg_cost", "total_cost"
    ).orderBy("rank")


VISIT_COLUMNS = [
    "encounter_id",
    "full_name",
    "encounter_start_datetime",
    "encounter_class_friendly_name",
    "description",
    "provider_name",
    "speciality",
    "facility_name",
    "insurance_name",
    "total_claim_cost",
    "payer_coverage",
    "patient_responsibility",
]


def _visit_history(
    encounters: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
    classes: DataFrame,
    patient_id: Column,
    how: str,
) -> DataFrame:
    e = encounters.where(F.col("patient_id") == patient_id)
    pa = patients.select(F.col("patient_id").alias("_pat"), "full_name").where(F.col("_pat") == patient_id)
    pr = providers.select(F.col("provider_id").alias("_prov"), F.col("name").alias("provider_name"), "speciality")
    o = organizations.select(F.col("organization_id").alias("_org"), F.col("name").alias("facility_name"))
    py = payers.select(F.col("payer_id").alias("_pay"), F.col("name").alias("insurance_name"))
    c = classes.select(F.col("encounter_class_code").alias("_cls"), "encounter_class_friendly_name")
    j = (
        e.join(pa, e["patient_id"] == pa["_pat"], how)
        .join(pr, e["provider_id"] == pr["_prov"], how)
        .join(o, e["organization_id"] == o["_org"], how)
        .join(py, e["payer_id"] == py["_pay"], how)
        .join(c, e["encounter_class"] == c["_cls"], "inner")
    )
    return j.select(*VISIT_COLUMNS).orderBy(
        F.col("encounter_start_datetime").desc(), F.col("encounter_id").asc()
    )


def patient_visit_history(
    encounters: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
    classes: DataFrame,
    patient_id: Column,
) -> DataFrame:
    """One patient's visits, newest first, through five inner joins."""
    return _visit_history(encounters, patients, providers, organizations, payers, classes, patient_id, "inner")


def linked_encounters(
    encounters: DataFrame, raw_encounters: DataFrame, org_identifiers: DataFrame, payer_links: DataFrame
) -> DataFrame:
    """Encounter fact with provider, organization and payer re-derived.

    ``raw_encounters`` holds (id, provider_ref, organization_ref): the
    primary performer already resolved (``staging.encounter_references``) and
    the service-provider reference before the link rule. A conditional
    ``Organization?identifier=S|V`` points at the organization holding an
    identifier ``V`` (greatest id when several do). Other references keep
    their plain link. The payer comes from ``encounter_payers``.
    """
    orgs = org_identifiers.groupBy("identifier_value").agg(F.max("id").alias("_org_by_identifier"))
    r = raw_encounters.join(
        orgs,
        fx.conditional_identifier(F.col("organization_ref"), "Organization") == orgs["identifier_value"],
        "left",
    ).select(
        F.col("id").alias("_enc"),
        F.col("provider_ref").alias("_provider"),
        F.when(
            F.col("organization_ref").startswith("Organization?identifier="), F.col("_org_by_identifier")
        ).otherwise(fx.link(F.col("organization_ref"))).alias("_organization"),
    )
    e = encounters.join(r, encounters["encounter_id"] == r["_enc"], "left").join(
        payer_links.select(F.col("encounter_id").alias("_penc"), F.col("payer_id").alias("_payer")),
        F.col("encounter_id") == F.col("_penc"),
        "left",
    )
    return e.select(
        *[
            F.col("_provider").alias(c) if c == "provider_id"
            else F.col("_organization").alias(c) if c == "organization_id"
            else F.col("_payer").alias(c) if c == "payer_id"
            else F.col(c)
            for c in encounters.columns
        ]
    )


def patient_visit_history_linked(
    encounters: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    organizations: DataFrame,
    payers: DataFrame,
    classes: DataFrame,
    patient_id: Column,
) -> DataFrame:
    """One patient's visits with repaired links; dimension joins are left
    joins, the class join stays inner."""
    return _visit_history(encounters, patients, providers, organizations, payers, classes, patient_id, "left")


def patient_lab_results(observations: DataFrame, patient_id: Column) -> DataFrame:
    """One patient's laboratory observations, newest first."""
    return (
        observations.where((F.col("patient_id") == patient_id) & (F.col("observation_category") == F.lit("laboratory")))
        .select(
            "observation_id",
            "observation_date",
            "observation_code",
            "observation_description",
            "observation_value",
            "observation_units",
            "numeric_value",
        )
        .orderBy(F.col("observation_date").desc_nulls_last(), F.col("observation_id").asc())
    )
