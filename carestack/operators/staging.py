"""The eighteen staging tables: flat, typed projections of bundle resources.

Each function takes the rows of ``explode_resources`` and returns one table.
Resource fields are projected first (a narrow step on the executors), and
only then is one copy kept per id with ``latest_by_key``, so the shuffle moves
typed columns rather than whole resources. The copy kept is the one with the
greatest (loaded_at, file_key, position); identical repeats of a file row
collapse on their own, so these functions may be fed raw rows that still
contain exact repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.functions import fhir as fx
from carestack.operators.incremental import copy_order, first_by_key, latest_by_key
from carestack.operators.nested import observation_value, observation_value_type, resources_of

R = "resource"


def _typed(res: DataFrame, resource_type: str) -> DataFrame:
    return resources_of(res, resource_type).where(F.col("resource_id").isNotNull())


def _latest(projected: DataFrame, key: str = "id") -> DataFrame:
    return latest_by_key(projected, key)


def _null(type_: str) -> Column:
    return F.lit(None).cast(type_)


def _ymd(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def patient_copies(res: DataFrame) -> DataFrame:
    """Every copy of every patient: demographics, identifiers, name parts,
    extensions and the first address with its geolocation."""
    return _typed(res, "Patient").select(
        F.col("resource_id").alias("id"),
        fx.day_at(R, "$.birthDate").alias("birthdate"),
        fx.ts_at(R, "$.deceasedDateTime").alias("deathdate"),
        fx.vget(R, "$.gender").alias("gender"),
        fx.identifier_by_type(R, "SS").alias("ssn"),
        fx.identifier_by_type(R, "DL").alias("drivers"),
        fx.identifier_by_type(R, "PPN").alias("passport"),
        fx.vget(R, "$.name[0].prefix[0]").alias("prefix"),
        fx.vget(R, "$.name[0].given[0]").alias("first"),
        fx.vget(R, "$.name[0].given[1]").alias("middle"),
        fx.vget(R, "$.name[0].family").alias("last"),
        fx.vget(R, "$.name[0].suffix[0]").alias("suffix"),
        fx.maiden_name(R).alias("maiden"),
        fx.vget(R, "$.maritalStatus.coding[0].code").alias("marital"),
        fx.race(R).alias("race"),
        fx.ethnicity(R).alias("ethnicity"),
        fx.birthplace(R).alias("birthplace"),
        fx.vget(R, "$.address[0].line[0]").alias("address"),
        fx.vget(R, "$.address[0].city").alias("city"),
        fx.vget(R, "$.address[0].state").alias("state"),
        fx.vget(R, "$.address[0].district").alias("county"),
        fx.vget(R, "$.address[0].postalCode").alias("zip"),
        fx.geolocation(R, "latitude").alias("lat"),
        fx.geolocation(R, "longitude").alias("lon"),
        "loaded_at",
        copy_order(),
    )


def stg_patients(res: DataFrame) -> DataFrame:
    """Patients as their latest copies have them."""
    return _latest(patient_copies(res))


def primary_performer(r: Column | str) -> Column:
    """Greatest linked individual among participants typed ``PPRF``."""
    performers = F.filter(
        fx.varray(r, "$.participant"),
        lambda p: F.try_variant_get(p, "$.type[0].coding[0].code", "string") == F.lit("PPRF"),
    )
    return F.array_max(F.transform(performers, lambda p: fx.link(F.try_variant_get(p, "$.individual.reference", "string"))))


def stg_encounters(res: DataFrame) -> DataFrame:
    """Encounters with period, patient, organization, primary performer,
    class, type and reason. Cost columns are zero placeholders."""
    e = _typed(res, "Encounter").select(
        F.col("resource_id").alias("id"),
        fx.ts_at(R, "$.period.start").alias("start"),
        fx.ts_at(R, "$.period.end").alias("stop"),
        fx.link_at(R, "$.subject.reference").alias("patient"),
        fx.link_at(R, "$.serviceProvider.reference").alias("organization"),
        primary_performer(R).alias("provider"),
        _null("string").alias("payer"),
        fx.vget(R, "$.class.code").alias("encounterclass"),
        fx.vget(R, "$.type[0].coding[0].code").alias("code"),
        fx.vget(R, "$.type[0].coding[0].display").alias("description"),
        F.lit(0.0).alias("base_encounter_cost"),
        F.lit(0.0).alias("total_claim_cost"),
        F.lit(0.0).alias("payer_coverage"),
        fx.vget(R, "$.reasonCode[0].coding[0].code").alias("reasoncode"),
        fx.vget(R, "$.reasonCode[0].coding[0].display").alias("reasondescription"),
        "loaded_at",
        copy_order(),
    )
    return _latest(e)


def _patient_encounter() -> list[Column]:
    return [
        fx.link_at(R, "$.subject.reference").alias("patient"),
        fx.link_at(R, "$.encounter.reference").alias("encounter"),
    ]


def _with_local_key(df: DataFrame, *parts: Column) -> DataFrame:
    return df.select(fx.local_key(*parts).alias("surrogate_key"), *df.columns)


def stg_conditions(res: DataFrame) -> DataFrame:
    """Conditions with onset and abatement days, links and code."""
    c = _typed(res, "Condition").select(
        F.col("resource_id").alias("id"),
        fx.day_at(R, "$.onsetDateTime").alias("start"),
        fx.day_at(R, "$.abatementDateTime").alias("stop"),
        *_patient_encounter(),
        fx.first_coding(R, "$.code", "system").alias("system"),
        fx.concept_code(R, "$.code").alias("code"),
        fx.concept_display(R, "$.code").alias("description"),
        "loaded_at",
        copy_order(),
    )
    latest = _latest(c)
    return _with_local_key(latest, F.col("id"), F.col("patient"), F.col("encounter"))


def stg_observations(res: DataFrame) -> DataFrame:
    """Observations with date, category, code and the resolved value."""
    o = _typed(res, "Observation").select(
        F.col("resource_id").alias("id"),
        fx.ts_at(R, "$.effectiveDateTime").alias("date"),
        *_patient_encounter(),
        fx.vget(R, "$.category[0].coding[0].code").alias("category"),
        fx.concept_code(R, "$.code").alias("code"),
        fx.concept_display(R, "$.code").alias("description"),
        observation_value(R).alias("value"),
        fx.vget(R, "$.valueQuantity.unit").alias("units"),
        observation_value_type(R).alias("type"),
        "loaded_at",
        copy_order(),
    )
    latest = _latest(o)
    return _with_local_key(latest, F.col("id"), F.col("patient"), F.col("encounter"), fx.ts_text(F.col("date")))


def stg_medications(res: DataFrame) -> DataFrame:
    """Medication requests with dates, code, dispenses and reason link."""
    m = _typed(res, "MedicationRequest").select(
        F.col("resource_id").alias("id"),
        fx.ts_at(R, "$.authoredOn").alias("start"),
        fx.ts_at(R, "$.dispenseRequest.validityPeriod.end").alias("stop"),
        *_patient_encounter(),
        F.coalesce(
            fx.first_coding(R, "$.medicationCodeableConcept", "code"),
            fx.link_at(R, "$.medicationReference.reference"),
        ).alias("code"),
        fx.concept_display(R, "$.medicationCodeableConcept").alias("description"),
        F.coalesce(fx.vget(R, "$.dispenseRequest.numberOfRepeatsAllowed", "int"), F.lit(1)).alias("dispenses"),
        fx.link_at(R, "$.reasonReference[0].reference").alias("reasoncode_ref"),
        "loaded_at",
        copy_order(),
    )
    latest = _latest(m)
    return _with_local_key(latest, F.col("id"), F.col("patient"), F.col("encounter"))


def stg_procedures(res: DataFrame) -> DataFrame:
    """Procedures with performed times, code and reason link."""
    p = _typed(res, "Procedure").select(
        F.col("resource_id").alias("id"),
        F.coalesce(fx.ts_at(R, "$.performedPeriod.start"), fx.ts_at(R, "$.performedDateTime")).alias("start"),
        fx.ts_at(R, "$.performedPeriod.end").alias("stop"),
        *_patient_encounter(),
        fx.first_coding(R, "$.code", "system").alias("system"),
        fx.concept_code(R, "$.code").alias("code"),
        fx.concept_display(R, "$.code").alias("description"),
        fx.link_at(R, "$.reasonReference[0].reference").alias("reasoncode_ref"),
        "loaded_at",
        copy_order(),
    )
    latest = _latest(p)
    return _with_local_key(latest, F.col("id"), F.col("patient"), F.col("encounter"))


def stg_immunizations(res: DataFrame) -> DataFrame:
    """Immunizations with date, links and vaccine code; cost is a zero
    placeholder."""
    i = _typed(res, "Immunization").select(
        F.col("resource_id").alias("id"),
        fx.ts_at(R, "$.occurrenceDateTime").alias("date"),
        fx.link_at(R, "$.patient.reference").alias("patient"),
        fx.link_at(R, "$.encounter.reference").alias("encounter"),
        fx.concept_code(R, "$.vaccineCode").alias("code"),
        fx.concept_display(R, "$.vaccineCode").alias("description"),
        F.lit(0.0).alias("cost"),
        "loaded_at",
        copy_order(),
    )
    latest = _latest(i)
    return _with_local_key(latest, F.col("id"), F.col("patient"), F.col("encounter"))


def stg_allergies(res: DataFrame) -> DataFrame:
    """Allergies and intolerances with the first two reactions."""

    def reaction(k: int) -> list[Column]:
        base = f"$.reaction[{k - 1}]"
        return [
            fx.vget(R, f"{base}.manifestation[0].coding[0].code").alias(f"reaction{k}"),
            fx.vget(R, f"{base}.manifestation[0].coding[0].display").alias(f"description{k}"),
            fx.vget(R, f"{base}.severity").alias(f"severity{k}"),
        ]

    a = _typed(res, "AllergyIntolerance").select(
        F.col("resource_id").alias("id"),
        fx.day_at(R, "$.onsetDateTime").alias("start"),
        fx.day_at(R, "$.lastOccurrence").alias("stop"),
        fx.link_at(R, "$.patient.reference").alias("patient"),
        fx.link_at(R, "$.encounter.reference").alias("encounter"),
        fx.concept_code(R, "$.code").alias("code"),
        fx.first_coding(R, "$.code", "system").alias("system"),
        fx.concept_display(R, "$.code").alias("description"),
        fx.vget(R, "$.type").alias("type"),
        fx.vget(R, "$.category[0]").alias("category"),
        *reaction(1),
        *reaction(2),
        "loaded_at",
        copy_order(),
    )
    latest = _latest(a)
    return _with_local_key(latest, F.col("id"), F.col("patient"), _ymd(F.col("start")))


def stg_careplans(res: DataFrame) -> DataFrame:
    """Care plans with period, category code and the addressed condition."""
    c = _typed(res, "CarePlan").select(
        F.col("resource_id").alias("id"),
        fx.day_at(R, "$.period.start").alias("start"),
        fx.day_at(R, "$.period.end").alias("stop"),
        *_patient_encounter(),
        F.coalesce(fx.vget(R, "$.category[1].coding[0].code"), fx.vget(R, "$.category[0].coding[0].code")).alias(
            "code"
        ),
        F.coalesce(
            fx.vget(R, "$.category[1].coding[0].display"), fx.vget(R, "$.category[0].coding[0].display")
        ).alias("description"),
        fx.link_at(R, "$.addresses[0].reference").alias("reasoncode_ref"),
        "loaded_at",
        copy_order(),
    )
    latest = _latest(c)
    return _with_local_key(latest, F.col("id"), F.col("patient"), F.col("encounter"))


def stg_devices(res: DataFrame) -> DataFrame:
    """Devices with manufacture and expiry times, code and UDI. A device
    without a manufacture date starts at its load time (UTC wall clock)."""
    d = _typed(res, "Device").select(
        F.col("resource_id").alias("id"),
        F.coalesce(fx.ts_at(R, "$.manufactureDate"), F.col("loaded_at").cast("timestamp_ntz")).alias("start"),
        fx.ts_at(R, "$.expirationDate").alias("stop"),
        fx.link_at(R, "$.patient.reference").alias("patient"),
        _null("string").alias("encounter"),
        fx.vget(R, "$.type.coding[0].code").alias("code"),
        F.coalesce(fx.vget(R, "$.type.coding[0].display"), fx.vget(R, "$.deviceName[0].name")).alias("description"),
        fx.vget(R, "$.udiCarrier[0].deviceIdentifier").alias("udi"),
        "loaded_at",
        copy_order(),
    )
    latest = _latest(d)
    return _with_local_key(latest, F.col("id"), F.col("patient"))


def stg_supplies(res: DataFrame) -> DataFrame:
    """Supply deliveries with day, item code and a quantity rounded half away
    from zero (1 when missing)."""
    item = "$.suppliedItem.itemCodeableConcept"
    s = _typed(res, "SupplyDelivery").select(
        F.col("resource_id").alias("id"),
        fx.day_at(R, "$.occurrenceDateTime").alias("date"),
        fx.link_at(R, "$.patient.reference").alias("patient"),
        fx.link_at(R, "$.destination.reference").alias("encounter"),
        fx.first_coding(R, item, "code").alias("code"),
        fx.concept_display(R, item).alias("description"),
        F.coalesce(
            F.round(fx.vget(R, "$.suppliedItem.quantity.value", "double"), 0).cast("int"), F.lit(1)
        ).alias("quantity"),
        "loaded_at",
        copy_order(),
    )
    latest = _latest(s)
    return _with_local_key(latest, F.col("id"), F.col("patient"), _ymd(F.col("date")))


def stg_imaging_studies(res: DataFrame) -> DataFrame:
    """One row per instance of each series of the latest copy of each study.

    The study is reduced to its latest copy first, with its series still
    nested, and only then expanded, so older copies are never exploded.
    """
    studies = _typed(res, "ImagingStudy").select(
        F.col("resource_id").alias("study_id"),
        fx.ts_at(R, "$.started").alias("date"),
        *_patient_encounter(),
        fx.varray(R, "$.series").alias("series"),
        "loaded_at",
        copy_order(),
    )
    latest = latest_by_key(studies, "study_id")
    series = latest.select(
        "study_id", "date", "patient", "encounter", "loaded_at",
        F.posexplode("series").alias("series_pos", "s"),
    )
    instances = series.select(
        "*",
        F.posexplode(F.try_variant_get(F.col("s"), "$.instance", "array<variant>")).alias("instance_pos", "i"),
    )
    s, i = F.col("s"), F.col("i")
    series_uid = F.try_variant_get(s, "$.uid", "string")
    instance_uid = F.try_variant_get(i, "$.uid", "string")
    rows = instances.select(
        F.md5(F.concat_ws("|", F.col("study_id"), F.coalesce(series_uid, F.lit("")), F.coalesce(instance_uid, F.lit("")))).alias("id"),
        "study_id",
        "date",
        "patient",
        "encounter",
        series_uid.alias("series_uid"),
        F.try_variant_get(s, "$.bodySite.code", "string").alias("bodysite_code"),
        F.try_variant_get(s, "$.bodySite.display", "string").alias("bodysite_description"),
        F.try_variant_get(s, "$.modality.code", "string").alias("modality_code"),
        F.try_variant_get(s, "$.modality.display", "string").alias("modality_description"),
        instance_uid.alias("instance_uid"),
        F.try_variant_get(i, "$.sopClass.code", "string").alias("sop_code"),
        F.try_variant_get(i, "$.sopClass.display", "string").alias("sop_description"),
        "loaded_at",
        F.struct("series_pos", "instance_pos").alias("_pos"),
    )
    return first_by_key(rows, "id", F.col("_pos")).drop("_pos")


def _claim_type(r: str) -> Column:
    return F.when(fx.vget(r, "$.type.coding[0].code") == F.lit("institutional"), F.lit(2)).otherwise(F.lit(1))


def stg_claims(res: DataFrame) -> DataFrame:
    """Claims from explanation-of-benefit resources: links, up to eight
    diagnoses, dates, status, outstanding amounts and claim type. Columns
    that the source never fills are kept as typed placeholders."""
    created = fx.ts_at(R, "$.created")
    c = _typed(res, "ExplanationOfBenefit").select(
        F.col("resource_id").alias("id"),
        fx.link_at(R, "$.patient.reference").alias("patientid"),
        fx.link_at(R, "$.provider.reference").alias("providerid"),
        fx.link_at(R, "$.insurance[0].coverage.reference").alias("primarypatientinsuranceid"),
        fx.link_at(R, "$.insurance[1].coverage.reference").alias("secondarypatientinsuranceid"),
        F.lit(1).alias("departmentid"),
        F.lit(1).alias("patientdepartmentid"),
        *[
            fx.vget(R, f"$.diagnosis[{k}].diagnosisCodeableConcept.coding[0].code").alias(f"diagnosis{k + 1}")
            for k in range(8)
        ],
        _null("string").alias("referringproviderid"),
        fx.link_at(R, "$.claim.reference").alias("appointmentid"),
        created.alias("currentillnessdate"),
        fx.ts_at(R, "$.billablePeriod.start").alias("servicedate"),
        _null("string").alias("supervisingproviderid"),
        fx.vget(R, "$.status").alias("status1"),
        _null("string").alias("status2"),
        F.lit("CLOSED").alias("statusp"),
        F.coalesce(fx.vget(R, "$.total[0].amount.value", "double"), F.lit(0.0)).alias("outstanding1"),
        F.lit(0.0).alias("outstanding2"),
        F.coalesce(fx.vget(R, "$.payment.amount.value", "double"), F.lit(0.0)).alias("outstandingp"),
        created.alias("lastbilleddate1"),
        _null("timestamp_ntz").alias("lastbilleddate2"),
        created.alias("lastbilleddatep"),
        _claim_type(R).alias("healthcareclaimtypeid1"),
        _null("int").alias("healthcareclaimtypeid2"),
        "loaded_at",
        copy_order(),
    )
    return _latest(c)


def latest_claims(res: DataFrame) -> DataFrame:
    """Latest copy of each explanation of benefit with the fields that claim
    lines and payer links need, items still nested."""
    claims = _typed(res, "ExplanationOfBenefit").select(
        F.col("resource_id").alias("claimid"),
        fx.link_at(R, "$.patient.reference").alias("patientid"),
        fx.link_at(R, "$.provider.reference").alias("providerid"),
        fx.ts_at(R, "$.created").alias("created"),
        fx.vget(R, "$.insurer.display").alias("insurer_name"),
        fx.varray(R, "$.item").alias("items"),
        "loaded_at",
        copy_order(),
    )
    return latest_by_key(claims, "claimid")


def stg_claims_transactions(res: DataFrame) -> DataFrame:
    """One CHARGE row per item of the latest copy of each claim. Missing
    money is 0.0 and a missing quantity is 1.0."""
    lines = latest_claims(res).select(
        "claimid", "patientid", "providerid", "created", "loaded_at",
        F.posexplode("items").alias("chargeid", "item"),
    )
    it = F.col("item")

    def money(path: str) -> Column:
        return F.coalesce(F.try_variant_get(it, path, "double"), F.lit(0.0))

    return lines.select(
        F.md5(F.concat_ws("|", F.col("claimid"), F.col("chargeid").cast("string"))).alias("id"),
        "claimid",
        F.col("chargeid").cast("int").alias("chargeid"),
        "patientid",
        "providerid",
        F.lit("CHARGE").alias("type"),
        money("$.net.value").alias("amount"),
        money("$.unitPrice.value").alias("unitamount"),
        money("$.adjudication[0].amount.value").alias("payments"),
        F.coalesce(F.try_variant_get(it, "$.quantity.value", "double"), F.lit(1.0)).alias("units"),
        F.col("created").alias("fromdate"),
        F.col("created").alias("todate"),
        F.try_variant_get(it, "$.productOrService.coding[0].code", "string").alias("procedurecode"),
        *[F.try_variant_get(it, f"$.diagnosisSequence[{k}]", "int").alias(f"diagnosisref{k + 1}") for k in range(4)],
        F.try_variant_get(it, "$.locationCodeableConcept.coding[0].code", "string").alias("placeofservice"),
        "loaded_at",
    )


# Substrings (any case) that mark a payer name as government-run.
GOVERNMENT_PAYER_MARKERS = ["medicare", "medicaid", "tricare", "dual eligible"]


def payer_ownership(name: Column) -> Column:
    government = None
    for marker in GOVERNMENT_PAYER_MARKERS:
        hit = name.ilike(f"%{marker}%")
        government = hit if government is None else government | hit
    return (
        F.when(government, F.lit("Government"))
        .when(name == F.lit("NO_INSURANCE"), F.lit("Self-Pay"))
        .otherwise(F.lit("Private"))
    )


def stg_payers(res: DataFrame) -> DataFrame:
    """Payers named as insurers on claims, one row per distinct name, with
    an ownership class derived from the name. Every copy of every claim
    counts, so this is a plain grouped aggregate (combined map-side)."""
    named = resources_of(res, "ExplanationOfBenefit").select(
        fx.vget(R, "$.insurer.display").alias("name"),
        fx.link_at(R, "$.insurer.reference").alias("reference"),
        "loaded_at",
    ).where(F.col("name").isNotNull())
    grouped = named.groupBy("name").agg(
        F.max("reference").alias("reference"), F.max("loaded_at").alias("loaded_at")
    )
    return grouped.select(
        F.md5(F.col("name")).alias("id"),
        "name",
        "reference",
        payer_ownership(F.col("name")).alias("ownership"),
        "loaded_at",
    )


def _payor(k: int) -> Column:
    return F.coalesce(fx.link_at(R, f"$.payor[{k}].reference"), fx.vget(R, f"$.payor[{k}].display"))


def stg_payer_transitions(res: DataFrame) -> DataFrame:
    """Top-level Coverage resources as payer periods of a patient."""
    relationship = fx.vget(R, "$.relationship.coding[0].code")
    c = _typed(res, "Coverage").select(
        F.col("resource_id").alias("id"),
        fx.link_at(R, "$.beneficiary.reference").alias("patient"),
        fx.vget(R, "$.subscriberId").alias("memberid"),
        F.year(fx.ts_at(R, "$.period.start")).alias("start_year"),
        F.coalesce(F.year(fx.ts_at(R, "$.period.end")), F.lit(9999)).alias("end_year"),
        _payor(0).alias("payer"),
        _payor(1).alias("secondary_payer"),
        F.when(relationship == F.lit("spouse"), F.lit("Spouse"))
        .when(relationship.isin("child", "parent"), F.lit("Guardian"))
        .otherwise(F.lit("Self"))
        .alias("ownership"),
        fx.vget(R, "$.subscriber.display").alias("owner_name"),
        "loaded_at",
        copy_order(),
    )
    latest = _latest(c)
    return _with_local_key(latest, F.col("patient"), F.col("payer"), F.col("start_year"))


def stg_providers(res: DataFrame) -> DataFrame:
    """Practitioners keyed by NPI. The name is NULL unless prefix, given
    name, family name and suffix are all present."""
    npi = fx.identifier_by_system(R, fx.NPI_SYSTEM)
    p = resources_of(res, "Practitioner").select(
        npi.alias("id"),
        _null("string").alias("organization"),
        F.concat(
            fx.vget(R, "$.name[0].prefix[0]"), F.lit(" "),
            fx.vget(R, "$.name[0].given[0]"), F.lit(" "),
            fx.vget(R, "$.name[0].family"), F.lit(" "),
            fx.vget(R, "$.name[0].suffix[0]"),
        ).alias("name"),
        fx.vget(R, "$.gender").alias("gender"),
        F.coalesce(
            fx.vget(R, "$.qualification[0].code.text"),
            fx.vget(R, "$.qualification[0].code.coding[0].display"),
            F.lit("General Practice"),
        ).alias("speciality"),
        fx.vget(R, "$.address[0].line[0]").alias("address"),
        fx.vget(R, "$.address[0].city").alias("city"),
        fx.vget(R, "$.address[0].state").alias("state"),
        fx.vget(R, "$.address[0].postalCode").alias("zip"),
        fx.geolocation(R, "latitude").alias("lat"),
        fx.geolocation(R, "longitude").alias("lon"),
        "loaded_at",
        copy_order(),
    ).where(F.col("id").isNotNull())
    return _latest(p)


def stg_organizations(res: DataFrame) -> DataFrame:
    """Organizations, one row per id from the latest copy; the same
    organization ships in many hospital files."""
    o = _typed(res, "Organization").select(
        F.col("resource_id").alias("id"),
        fx.vget(R, "$.name").alias("name"),
        fx.vget(R, "$.address[0].line[0]").alias("address"),
        fx.vget(R, "$.address[0].city").alias("city"),
        fx.vget(R, "$.address[0].state").alias("state"),
        fx.vget(R, "$.address[0].postalCode").alias("zip"),
        fx.geolocation(R, "latitude").alias("lat"),
        fx.geolocation(R, "longitude").alias("lon"),
        fx.vget(R, "$.telecom[0].value").alias("phone"),
        "loaded_at",
        copy_order(),
    )
    return _latest(o)


def encounter_references(res: DataFrame) -> DataFrame:
    """Latest copy of each encounter with its primary performer resolved
    through conditional identifiers (``Practitioner?identifier=S|V`` gives
    ``V``, the NPI the provider table is keyed by; other references use the
    link rule) and its raw service-provider reference."""
    performers = F.filter(
        fx.varray(R, "$.participant"),
        lambda p: F.try_variant_get(p, "$.type[0].coding[0].code", "string") == F.lit("PPRF"),
    )

    def resolved(p: Column) -> Column:
        ref = F.try_variant_get(p, "$.individual.reference", "string")
        return F.coalesce(fx.conditional_identifier(ref, "Practitioner"), fx.link(ref))

    e = _typed(res, "Encounter").select(
        F.col("resource_id").alias("id"),
        F.array_max(F.transform(performers, resolved)).alias("provider_ref"),
        fx.vget(R, "$.serviceProvider.reference").alias("organization_ref"),
        "loaded_at",
        copy_order(),
    )
    return _latest(e).drop("loaded_at")


def organization_identifiers(res: DataFrame) -> DataFrame:
    """(identifier value, organization id) for the latest copy of every
    organization, used to resolve conditional organization references."""
    o = _typed(res, "Organization").select(
        F.col("resource_id").alias("id"),
        F.transform(fx.varray(R, "$.identifier"), lambda i: F.try_variant_get(i, "$.value", "string")).alias("values"),
        "loaded_at",
        copy_order(),
    )
    latest = _latest(o)
    return latest.select("id", F.explode("values").alias("identifier_value")).where(
        F.col("identifier_value").isNotNull()
    )


# Staging tables merged by id on incremental runs, and those rebuilt whole.
MERGED_TABLES = [
    "stg_conditions",
    "stg_observations",
    "stg_medications",
    "stg_procedures",
    "stg_immunizations",
    "stg_allergies",
    "stg_careplans",
    "stg_devices",
    "stg_supplies",
    "stg_imaging_studies",
    "stg_claims",
    "stg_claims_transactions",
    "stg_payers",
    "stg_payer_transitions",
]
REBUILT_TABLES = ["stg_patients", "stg_encounters", "stg_providers", "stg_organizations"]

STAGING_BUILDERS = {
    "stg_patients": stg_patients,
    "stg_encounters": stg_encounters,
    "stg_conditions": stg_conditions,
    "stg_observations": stg_observations,
    "stg_medications": stg_medications,
    "stg_procedures": stg_procedures,
    "stg_immunizations": stg_immunizations,
    "stg_allergies": stg_allergies,
    "stg_careplans": stg_careplans,
    "stg_devices": stg_devices,
    "stg_supplies": stg_supplies,
    "stg_imaging_studies": stg_imaging_studies,
    "stg_claims": stg_claims,
    "stg_claims_transactions": stg_claims_transactions,
    "stg_payers": stg_payers,
    "stg_payer_transitions": stg_payer_transitions,
    "stg_providers": stg_providers,
    "stg_organizations": stg_organizations,
}

# Tables with several rows per resource, and the column of the resource's id.
PART_OF = {"stg_claims_transactions": "claimid", "stg_imaging_studies": "study_id"}

# Key each staging table is merged on.
STAGING_KEYS = {name: ("name" if name == "stg_payers" else "id") for name in STAGING_BUILDERS}
