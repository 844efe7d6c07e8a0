"""Measures of care over time: readmissions, cohorts by diagnosis, prevalence.

Each works from staging or fact tables and aggregates before it joins, so that no
row is multiplied: a stay finds its successor in one sorted pass over the
patient's stays, and encounters are summed per patient and year before they meet
diagnoses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INPATIENT_CLASSES = ("IMP", "inpatient")
READMISSION_DAYS = 30
DEFAULT_AS_OF = dt.date(2026, 7, 1)


def _known(column: str) -> Column:
    return F.col(column).isNotNull() & (F.col(column) != F.lit(""))


def hospital_readmissions(encounters: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Every hospital stay with the same patient's next one: the first that
    begins at or after the discharge, of equal starts the one with the least id.

    A patient's admissions and discharges are sorted together, latest first, so
    the admission met last before a discharge is the next stay. Only a stay that
    ends as it begins can meet itself there; then the admission before it counts.
    """
    stays = encounters.where(
        F.col("encounterclass").isin(*INPATIENT_CLASSES) & _known("patient") & F.col("start").isNotNull() & (F.col("stop") >= F.col("start"))
    ).select(
        F.col("id").alias("encounter_id"), F.col("patient").alias("patient_id"), F.col("start").alias("admitted_at"),
        F.col("stop").alias("discharged_at"), F.col("reasoncode").alias("reason_code"),
    )
    admission = F.struct(F.col("encounter_id").alias("id"), F.col("admitted_at").alias("start"))
    latest_first = Window.partitionBy("patient_id").orderBy(F.desc("admitted_at"), F.desc("encounter_id"))
    admissions = stays.withColumn("met", F.struct(admission.alias("last"), F.lag(admission).over(latest_first).alias("before")))

    def event(at: str, kind: int, met: Column) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(kind).alias("discharge"), met.alias("met"))

    events = admissions.withColumn("event", F.explode(F.array(
        event("admitted_at", 0, F.col("met")), event("discharged_at", 1, F.when(F.lit(False), F.col("met")))
    )))
    so_far = Window.partitionBy("patient_id").orderBy(F.desc("event.at"), "event.discharge", F.desc("encounter_id")).rowsBetween(Window.unboundedPreceding, 0)
    met = events.withColumn("next", F.last("event.met", ignorenulls=True).over(so_far)).where("event.discharge = 1")
    following = F.when(F.col("next.last.id") == F.col("encounter_id"), F.col("next.before")).otherwise(F.col("next.last"))
    found = met.withColumn("next", following)
    wait = F.date_diff(F.to_date("next.start"), F.to_date("discharged_at"))
    return found.select(
        "encounter_id", "patient_id", "admitted_at", "discharged_at", "reason_code",
        F.col("next.id").alias("next_encounter_id"), wait.alias("days_to_next"), F.coalesce(wait <= days, F.lit(False)).alias("readmitted"),
    )


def condition_cohorts(conditions: DataFrame, encounter_fact: DataFrame) -> DataFrame:
    """What became of all patients with the same diagnosis, by calendar years
    since each patient's first: patients seen, their encounters and cost.

    Encounters are summed per patient and day. Years after the first are whole;
    of the first year only what follows the diagnosis counts, which a running
    total from the year's end gives for every diagnosis in one pass.
    """
    members = conditions.where(_known("patient") & F.col("code").isNotNull() & F.col("start").isNotNull()).groupBy("system", "code", "patient").agg(
        F.to_date(F.min("start")).alias("index_day")
    )
    sizes = members.groupBy("system", "code").agg(F.count(F.lit(1)).alias("cohort_size"))
    day = F.to_date("encounter_start_datetime")
    days = encounter_fact.where(_known("patient_id") & day.isNotNull()).groupBy(F.col("patient_id").alias("patient"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_claim_cost").alias("cost")
    ).withColumn("year", F.year("day"))

    first = members.select("patient", F.year("index_day").alias("year"), F.col("index_day").alias("day"), F.struct("system", "code").alias("cohort"))
    back_to_day = Window.partitionBy("patient", "year").orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, 0)
    both = days.unionByName(first, allowMissingColumns=True)
    same_year = both.withColumn("n", F.sum("n").over(back_to_day)).withColumn("cost", F.sum("cost").over(back_to_day)).where("cohort IS NOT NULL AND n > 0")
    same_year = same_year.select("cohort.system", "cohort.code", F.lit(0).alias("years_since"), "n", "cost")

    years = days.groupBy("patient", "year").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"))
    later = members.join(years, "patient").where(F.col("year") > F.year("index_day"))
    later = later.select("system", "code", (F.col("year") - F.year("index_day")).alias("years_since"), "n", "cost")

    seen = same_year.unionByName(later).groupBy("system", "code", "years_since").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("n").alias("encounters"), F.sum("cost").alias("total_cost")
    )
    cohort = seen["system"].eqNullSafe(sizes["system"]) & (seen["code"] == sizes["code"])
    return seen.join(sizes, cohort).select(
        seen["system"], seen["code"], "years_since", "cohort_size", "patients", "encounters", "total_cost",
        (F.col("total_cost") / F.col("patients")).alias("cost_per_patient"),
    )


def disease_prevalence(conditions: DataFrame, patients: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How many living patients have each condition, ever and at ``as_of``."""
    alive = patients.where("is_alive").select(F.col("patient_id").alias("patient"))
    population = alive.agg(F.count(F.lit(1)).alias("population"))
    today = F.lit(as_of)
    counting = conditions.where(F.col("code").isNotNull() & (F.col("start").isNull() | (F.col("start") <= today)))
    # Once per patient, however often diagnosed.
    per_patient = counting.groupBy("system", "code", "patient").agg(
        F.max("description").alias("description"), F.bool_or(F.col("stop").isNull() | (F.col("stop") > today)).alias("active")
    )
    found = per_patient.join(alive, "patient", "left_semi").groupBy("system", "code").agg(
        F.max("description").alias("description"), F.count(F.lit(1)).alias("patients"), F.count_if("active").alias("active_patients")
    )
    share = (100 * F.col("active_patients") / F.col("population")).alias("prevalence_pct")
    return found.crossJoin(F.broadcast(population)).select("*", share)
