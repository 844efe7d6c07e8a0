"""Jobs over nested resources: one row per bundle entry and the typed facts
pulled out of it.

All of them are narrow transformations of the raw table (no shuffle): a
``posexplode`` of the entry array followed by variant path lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.functions import fhir as fx
from carestack.session import scratch_dir

ENTRY_KEY = ["file_key", "loaded_at", "content_md5", "position"]

RESOURCES_SCHEMA = (
    "file_key string, loaded_at timestamp, content_md5 string, position int, resource_id string, resource variant, resource_type string"
)


def explode_resources(raw: DataFrame) -> DataFrame:
    """One row per element of each bundle's top-level ``entry`` array.

    ``resource`` is the element's ``resource`` member; ``resource_type`` and
    ``resource_id`` are its ``resourceType`` and ``id`` when those are JSON
    strings. Nothing is deduplicated: a resource shipped in several files
    appears once per file copy. Bundles that were read entry by entry have
    their entries in ``large_entries``.
    """
    # Only the resource is taken out of an entry, so it is copied once.
    entries = F.try_variant_get("bundle", "$.entry", "array<struct<resource:variant>>")
    if "large_entries" in raw.columns:
        large = F.transform("large_entries", lambda e: F.struct(fx.vsub(e, "$.resource").alias("resource")))
        entries = F.coalesce(large, entries)
    exploded = raw.select(
        "file_key",
        "loaded_at",
        "content_md5",
        F.posexplode(entries).alias("position", "entry"),
    )
    # The resource is extracted in its own projection so that the lookups of
    # its type and id below read it instead of extracting it again.
    with_resource = exploded.select(
        "file_key",
        "loaded_at",
        "content_md5",
        F.col("position").cast("int").alias("position"),
        F.col("entry.resource").alias("resource"),
    )
    return with_resource.select(
        "file_key",
        "loaded_at",
        "content_md5",
        "position",
        fx.vstring_strict("resource", "$.resourceType").alias("resource_type"),
        fx.vstring_strict("resource", "$.id").alias("resource_id"),
        "resource",
    )


def resources_of(res: DataFrame, *types: str) -> DataFrame:
    """Rows of ``explode_resources`` of the given resource types."""
    if len(types) == 1:
        return res.where(F.col("resource_type") == F.lit(types[0]))
    return res.where(F.col("resource_type").isin(*types))


# ---------------------------------------------------------------------------
# References at any depth

# Levels that one pass walks down. FHIR resources nest about eight levels
# deep; what is deeper is carried into further passes.
LEVELS_PER_PASS = 10


def _children(node: Column, path: Column) -> Column:
    """(path, node, reference) structs for the members of an object node or
    the elements of an array node; an empty array for scalars."""
    members = F.transform(
        F.map_entries(F.try_variant_get(node, "$", "map<string,variant>")),
        lambda e: F.struct(
            F.concat(path, F.lit("."), e["key"]).alias("path"),
            e["value"].alias("node"),
            F.when(
                (e["key"] == F.lit("reference")) & fx.is_string(e["value"]),
                F.try_variant_get(e["value"], "$", "string"),
            ).alias("reference"),
        ),
    )
    elements = F.transform(
        F.try_variant_get(node, "$", "array<variant>"),
        lambda x, i: F.struct(
            F.concat(path, F.lit("["), i.cast("string"), F.lit("]")).alias("path"),
            x.alias("node"),
            F.lit(None).cast("string").alias("reference"),
        ),
    )
    return F.coalesce(members, elements, F.array().cast("array<struct<path:string,node:variant,reference:string>>"))


def _walked(state: DataFrame, keys: list[str], levels: int) -> DataFrame:
    """``state`` with every container replaced by its members, ``levels`` times
    over. Found references pass through unchanged, so it is one chain of
    generators and one pass over the data."""
    for _ in range(levels):
        found = F.array(F.struct(F.col("path"), F.lit(None).cast("variant").alias("node"), F.col("reference")))
        step = F.when(F.col("reference").isNotNull(), found).otherwise(_children(F.col("node"), F.col("path")))
        state = state.select(*keys, F.explode(step).alias("c")).select(*keys, "c.path", "c.node", "c.reference")
    return state


def resolve_references(res: DataFrame, levels: int = LEVELS_PER_PASS) -> DataFrame:
    """Every object inside every resource, at any depth, that has a string
    ``reference`` member, with its location and the id it points to.

    A pass walks ``levels`` levels down and stores the references it found and
    the containers it didn't finish. As long as there are any, the next pass
    goes on from those alone.
    """
    keys = ["file_key", "loaded_at", "content_md5", "position", "resource_type", "resource_id"]
    state = res.where(F.col("resource").isNotNull()).select(
        *keys,
        F.lit("$").alias("path"),
        F.col("resource").alias("node"),
        F.lit(None).cast("string").alias("reference"),
    )
    container = F.try_variant_get("node", "$", "struct<__probe:string>").isNotNull() | F.try_variant_get(
        "node", "$", "array<variant>"
    ).isNotNull()
    spark, found = res.sparkSession, None
    while True:
        path = scratch_dir(spark, "references")
        _walked(state, keys, levels).where(F.col("reference").isNotNull() | container).write.parquet(path)
        walked = spark.read.parquet(path)
        done = walked.where(F.col("reference").isNotNull()).drop("node")
        found = done if found is None else found.unionByName(done)
        state = walked.where(F.col("reference").isNull())
        if state.isEmpty():
            break
    ref = F.col("reference")
    # Member paths end in '.reference'; report the object that holds it.
    return found.select(
        *keys,
        F.regexp_replace(F.col("path"), r"\.reference$", "").alias("path"),
        ref.alias("reference"),
        fx.link(ref).alias("target_id"),
        fx.reference_type(ref).alias("target_type"),
    )


# ---------------------------------------------------------------------------
# Codings, extensions, identifiers, geolocation


def extract_codings(res: DataFrame, field: str = "code") -> DataFrame:
    """Code, system and display of the first coding of a top-level concept
    member, with the concept's text as fallback for code and display."""
    concept = f"$.{field}"
    codings = fx.varray("resource", f"{concept}.coding")
    return res.where(fx.is_object("resource", concept)).select(
        *ENTRY_KEY,
        "resource_type",
        "resource_id",
        fx.concept_code("resource", concept).alias("code"),
        fx.first_coding("resource", concept, "system").alias("system"),
        fx.concept_display("resource", concept).alias("display"),
        F.coalesce(F.array_size(codings), F.lit(0)).cast("int").alias("n_codings"),
    )


def extract_extensions(res: DataFrame) -> DataFrame:
    """Race, ethnicity, mother's maiden name and birthplace of every Patient."""
    return resources_of(res, "Patient").select(
        *ENTRY_KEY,
        F.col("resource_id").alias("patient_id"),
        fx.race("resource").alias("race"),
        fx.ethnicity("resource").alias("ethnicity"),
        fx.maiden_name("resource").alias("maiden"),
        fx.birthplace("resource").alias("birthplace"),
    )


def pivot_identifiers(res: DataFrame) -> DataFrame:
    """SSN, driver's licence, passport and NPI of every Patient and
    Practitioner; of several matching identifiers the greatest value wins."""
    return resources_of(res, "Patient", "Practitioner").select(
        *ENTRY_KEY,
        "resource_type",
        "resource_id",
        fx.identifier_by_type("resource", "SS").alias("ssn"),
        fx.identifier_by_type("resource", "DL").alias("drivers"),
        fx.identifier_by_type("resource", "PPN").alias("passport"),
        fx.identifier_by_system("resource", fx.NPI_SYSTEM).alias("npi"),
    )


def extract_geolocation(res: DataFrame) -> DataFrame:
    """Latitude and longitude of the first address of patients,
    practitioners and organizations."""
    return resources_of(res, "Patient", "Practitioner", "Organization").select(
        *ENTRY_KEY,
        "resource_type",
        "resource_id",
        fx.geolocation("resource", "latitude").alias("lat"),
        fx.geolocation("resource", "longitude").alias("lon"),
    )


# ---------------------------------------------------------------------------
# Observation values


def observation_value(r: Column | str) -> Column:
    """First present of quantity value, concept display, concept text,
    string and boolean, as text."""
    return F.coalesce(
        fx.vget(r, "$.valueQuantity.value"),
        fx.vget(r, "$.valueCodeableConcept.coding[0].display"),
        fx.vget(r, "$.valueCodeableConcept.text"),
        fx.vget(r, "$.valueString"),
        fx.vget(r, "$.valueBoolean"),
    )


def observation_value_type(r: Column | str) -> Column:
    """``numeric`` when a quantity with a value is present, else ``text``."""
    has_quantity = fx.vsub(r, "$.valueQuantity.value").isNotNull() & ~F.is_variant_null(
        fx.vsub(r, "$.valueQuantity.value")
    )
    return F.when(F.coalesce(has_quantity, F.lit(False)), F.lit("numeric")).otherwise(F.lit("text"))


def normalize_values(res: DataFrame) -> DataFrame:
    """Each Observation's value as one text, its unit and its type."""
    return resources_of(res, "Observation").select(
        *ENTRY_KEY,
        "resource_id",
        observation_value("resource").alias("value"),
        fx.vget("resource", "$.valueQuantity.unit").alias("units"),
        observation_value_type("resource").alias("value_type"),
    )


# ---------------------------------------------------------------------------
# Dates and times

# Date and time members read by the staging tables, as (field name, path).
TEMPORAL_FIELDS = [
    ("period.start", "$.period.start"),
    ("period.end", "$.period.end"),
    ("onsetDateTime", "$.onsetDateTime"),
    ("abatementDateTime", "$.abatementDateTime"),
    ("effectiveDateTime", "$.effectiveDateTime"),
    ("authoredOn", "$.authoredOn"),
    ("occurrenceDateTime", "$.occurrenceDateTime"),
    ("performedDateTime", "$.performedDateTime"),
    ("performedPeriod.start", "$.performedPeriod.start"),
    ("performedPeriod.end", "$.performedPeriod.end"),
    ("started", "$.started"),
    ("created", "$.created"),
    ("birthDate", "$.birthDate"),
    ("deceasedDateTime", "$.deceasedDateTime"),
]


def normalize_temporal(res: DataFrame) -> DataFrame:
    """One row per (resource, field) holding a string at a known date or
    time member, with its wall-clock timestamp and day (NULL when invalid)."""
    fields = F.array(
        *[
            F.struct(F.lit(name).alias("field"), fx.vstring_strict("resource", path).alias("raw"))
            for name, path in TEMPORAL_FIELDS
        ]
    )
    present = F.filter(fields, lambda f: f["raw"].isNotNull())
    exploded = res.select(*ENTRY_KEY, "resource_type", "resource_id", F.explode(present).alias("f"))
    ts = fx.parse_timestamp(F.col("f.raw"))
    return exploded.select(
        *ENTRY_KEY,
        "resource_type",
        "resource_id",
        F.col("f.field").alias("field"),
        F.col("f.raw").alias("raw"),
        ts.alias("ts"),
        F.to_date(ts).alias("day"),
    )


# ---------------------------------------------------------------------------
# Surrogate keys


def resource_patient(r: Column | str) -> Column:
    """Patient link of a resource: subject, else patient, else beneficiary."""
    return F.coalesce(
        fx.link_at(r, "$.subject.reference"),
        fx.link_at(r, "$.patient.reference"),
        fx.link_at(r, "$.beneficiary.reference"),
    )


def surrogate_keys(res: DataFrame) -> DataFrame:
    """Both surrogate key recipes over (resource id, patient, encounter)."""
    with_links = res.where(F.col("resource_id").isNotNull()).select(
        *ENTRY_KEY,
        "resource_type",
        "resource_id",
        resource_patient("resource").alias("patient"),
        fx.link_at("resource", "$.encounter.reference").alias("encounter"),
    )
    parts = [F.col("resource_id"), F.col("patient"), F.col("encounter")]
    return with_links.select(
        "*",
        fx.local_key(*parts).alias("local_key"),
        fx.package_key(*parts).alias("package_key"),
    )


# ---------------------------------------------------------------------------
# Patient projection with first-match rules


def patient_demographics(res: DataFrame) -> DataFrame:
    """One-pass patient projection for helper code: the first matching
    identifier and extension win (not the greatest), birthplace comes from the
    first extension, and there is no county."""

    def first_ext(url: str, value_path: str) -> Column:
        return F.get(fx.extension_values("resource", "$.extension", url, value_path), 0)

    def first_nested(url: str) -> Column:
        return F.get(fx.nested_extension_values("resource", "$.extension", url, "text", "$.valueString"), 0)

    def first_id(code: str) -> Column:
        ids = F.filter(
            fx.varray("resource", "$.identifier"),
            lambda i: F.try_variant_get(i, "$.type.coding[0].code", "string") == F.lit(code),
        )
        return F.try_variant_get(F.get(ids, 0), "$.value", "string")

    def first_geo(axis: str) -> Column:
        return F.get(
            fx.nested_extension_values(
                "resource", "$.address[0].extension", fx.GEOLOCATION_URL, axis, "$.valueDecimal", "double"
            ),
            0,
        )

    r = "resource"
    return resources_of(res, "Patient").select(
        *ENTRY_KEY,
        F.col("resource_id").alias("patient_id"),
        fx.day_at(r, "$.birthDate").alias("birth_date"),
        fx.ts_at(r, "$.deceasedDateTime").alias("death_date"),
        fx.vget(r, "$.gender").alias("gender"),
        first_id("SS").alias("ssn"),
        first_id("DL").alias("drivers_license"),
        first_id("PPN").alias("passport"),
        fx.vget(r, "$.name[0].prefix[0]").alias("prefix"),
        fx.vget(r, "$.name[0].given[0]").alias("first_name"),
        fx.vget(r, "$.name[0].given[1]").alias("middle_name"),
        fx.vget(r, "$.name[0].family").alias("last_name"),
        fx.vget(r, "$.name[0].suffix[0]").alias("suffix"),
        first_ext(fx.MAIDEN_NAME_URL, "$.valueString").alias("maiden_name"),
        fx.vget(r, "$.maritalStatus.coding[0].code").alias("marital_status"),
        first_nested(fx.RACE_URL).alias("race"),
        first_nested(fx.ETHNICITY_URL).alias("ethnicity"),
        fx.vget(r, "$.extension[0].valueAddress.city").alias("birthplace"),
        fx.vget(r, "$.address[0].line[0]").alias("address"),
        fx.vget(r, "$.address[0].city").alias("city"),
        fx.vget(r, "$.address[0].state").alias("state"),
        fx.vget(r, "$.address[0].postalCode").alias("zip"),
        first_geo("latitude").alias("latitude"),
        first_geo("longitude").alias("longitude"),
    )
