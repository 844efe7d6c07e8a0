"""Column expressions for reading FHIR resources stored as Spark variants.

Every helper returns a ``Column`` built only from Spark built-in functions, so
the expressions stay inside whole-stage code generation and never leave the
JVM. Paths are JSON paths into a variant column (``$.code.coding[0].code``).
``try_variant_get`` is used throughout: a missing member, a JSON ``null`` or a
value of the wrong shape becomes SQL NULL instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vget(v: Column | str, path: str, type_: str = "string") -> Column:
    """Value at ``path`` cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(col_of(v), path, type_)


def vsub(v: Column | str, path: str) -> Column:
    """The sub-variant at ``path`` (a JSON null stays a variant null)."""
    return F.try_variant_get(col_of(v), path, "variant")


def varray(v: Column | str, path: str) -> Column:
    """Elements of the array at ``path`` as ``array<variant>``; NULL otherwise."""
    return F.try_variant_get(col_of(v), path, "array<variant>")


def array_length(v: Column | str, path: str) -> Column:
    """Number of elements of the array at ``path``; NULL otherwise. The elements
    are only tested for being objects, not copied."""
    return F.array_size(F.try_variant_get(col_of(v), path, "array<struct<__probe:string>>"))


def is_object(v: Column | str, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object.

    Casting to a one-field struct succeeds only for objects and does not copy
    the members, which makes it a cheap type test.
    """
    return F.coalesce(F.try_variant_get(col_of(v), path, "struct<__probe:string>").isNotNull(), F.lit(False))


def is_string(v: Column | str, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON string."""
    return F.coalesce(F.startswith(F.to_json(vsub(v, path)), F.lit('"')), F.lit(False))


def vstring_strict(v: Column | str, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return F.when(is_string(v, path), vget(v, path, "string"))


# ---------------------------------------------------------------------------
# References

def link(ref: Column) -> Column:
    """The warehouse's link rule for a reference string.

    ``urn:uuid:x`` gives ``x``; otherwise a text containing ``/`` gives the
    part between its first and second ``/`` (``Patient/a`` gives ``a``, and a
    conditional ``Practitioner?identifier=http://x/y`` gives ``''``); any other
    text is returned unchanged.
    """
    return (
        F.when(ref.startswith("urn:uuid:"), F.substring(ref, 10, 1 << 30))
        .when(ref.contains("/"), F.split_part(ref, F.lit("/"), F.lit(2)))
        .otherwise(ref)
    )


def link_at(v: Column | str, path: str) -> Column:
    """``link`` of the string at ``path`` (usually ``$.subject.reference``)."""
    return link(vget(v, path, "string"))


def reference_type(ref: Column) -> Column:
    """Resource type named by a reference: the text before the first ``/`` or
    ``?``; NULL for URNs and for plain ids."""
    return F.when(
        ~ref.startswith("urn:") & ref.rlike("[/?]"),
        F.regexp_extract(ref, r"^([^/?]*)", 1),
    )


def conditional_identifier(ref: Column, resource_type: str) -> Column:
    """The value ``V`` of a conditional reference ``Type?identifier=S|V``."""
    prefix = f"{resource_type}?identifier="
    value = F.when(ref.contains("|"), F.substring_index(ref, "|", -1)).otherwise(
        F.substring(ref, len(prefix) + 1, 1 << 30)
    )
    return F.when(ref.startswith(prefix), value)


# ---------------------------------------------------------------------------
# Dates and times

# Accepted layouts: a full date, or a full date and time with an optional
# fraction, optionally followed by 'Z' or a numeric UTC offset.
_TEMPORAL_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?)?\z"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}:?\d{2})\z"


def parse_timestamp(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of an ISO date or date-time.

    The offset is dropped without shifting, so ``2020-01-01T23:30:00-05:00``
    is 23:30 on 1 January. A date alone gives midnight. Partial dates
    (``2020``), impossible dates (``2020-02-30``) and any other text give NULL.
    """
    stripped = F.when(text.contains("T"), F.regexp_replace(text, _OFFSET_PATTERN, "")).otherwise(text)
    return F.when(text.rlike(_TEMPORAL_PATTERN), stripped.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Calendar day of ``parse_timestamp``."""
    return F.to_date(parse_timestamp(text))


def ts_at(v: Column | str, path: str) -> Column:
    return parse_timestamp(vget(v, path, "string"))


def day_at(v: Column | str, path: str) -> Column:
    return parse_date(vget(v, path, "string"))


def days_crossed(start: Column, stop: Column) -> Column:
    """Number of midnights crossed from ``start`` to ``stop`` (negative when
    ``stop`` is earlier)."""
    return F.datediff(F.to_date(stop), F.to_date(start)).cast("bigint")


def hours_crossed(start: Column, stop: Column) -> Column:
    """Hour boundaries crossed: 10:59 to 11:01 is one hour.

    Computed from calendar fields, so it does not depend on the session time
    zone.
    """
    return days_crossed(start, stop) * 24 + (F.hour(stop) - F.hour(start)).cast("bigint")


def minutes_crossed(start: Column, stop: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``stop``."""
    return hours_crossed(start, stop) * 60 + (F.minute(stop) - F.minute(start)).cast("bigint")


def date_key(ts: Column) -> Column:
    """``yyyyMMdd`` of a date or timestamp as an integer."""
    return F.date_format(ts, "yyyyMMdd").cast("int")


def ts_text(ts: Column) -> Column:
    """Timestamp text used inside hashed keys."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")


# ---------------------------------------------------------------------------
# Surrogate keys

# Placeholder for NULL parts in the package key recipe.
PACKAGE_KEY_NULL = "_dbt_utils_surrogate_key_null_"


def local_key(*parts: Column) -> Column:
    """MD5 of the parts as text joined by ``|``, NULL parts as ``''``."""
    return F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def package_key(*parts: Column) -> Column:
    """MD5 of the parts as text joined by ``-``, NULL parts as a placeholder."""
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit(PACKAGE_KEY_NULL)) for p in parts]))


# ---------------------------------------------------------------------------
# Codings and concepts

def first_coding(v: Column | str, concept_path: str, member: str) -> Column:
    """``member`` (code, system or display) of the concept's first coding."""
    return vget(v, f"{concept_path}.coding[0].{member}")


def concept_code(v: Column | str, concept_path: str) -> Column:
    """First coding's code, else the concept's text."""
    return F.coalesce(first_coding(v, concept_path, "code"), vget(v, f"{concept_path}.text"))


def concept_display(v: Column | str, concept_path: str) -> Column:
    """First coding's display, else the concept's text."""
    return F.coalesce(first_coding(v, concept_path, "display"), vget(v, f"{concept_path}.text"))


# ---------------------------------------------------------------------------
# URL-keyed extensions and identifiers

def _filtered(elements: Column, field: str, value: str) -> Column:
    return F.filter(elements, lambda e: F.try_variant_get(e, f"$.{field}", "string") == F.lit(value))


def extension_values(v: Column | str, path: str, url: str, value_path: str, type_: str = "string") -> Column:
    """Values at ``value_path`` of the extensions under ``path`` whose url is ``url``."""
    return F.transform(
        _filtered(varray(v, path), "url", url),
        lambda e: F.try_variant_get(e, value_path, type_),
    )


def nested_extension_values(
    v: Column | str, path: str, url: str, child_url: str, value_path: str, type_: str = "string"
) -> Column:
    """Values of child extensions ``child_url`` inside extensions ``url``."""
    parents = _filtered(varray(v, path), "url", url)
    return F.flatten(
        F.transform(
            parents,
            lambda p: F.transform(
                _filtered(F.coalesce(F.try_variant_get(p, "$.extension", "array<variant>"), F.array()), "url", child_url),
                lambda c: F.try_variant_get(c, value_path, type_),
            ),
        )
    )


def greatest_of(values: Column) -> Column:
    """Greatest non-null element; NULL for an empty or missing array."""
    return F.array_max(values)


# Extension URLs read from Patient resources.
RACE_URL = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race"
ETHNICITY_URL = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity"
MAIDEN_NAME_URL = "http://hl7.org/fhir/StructureDefinition/patient-mothersMaidenName"
BIRTHPLACE_URL = "http://hl7.org/fhir/StructureDefinition/patient-birthPlace"
GEOLOCATION_URL = "http://hl7.org/fhir/StructureDefinition/geolocation"
NPI_SYSTEM = "http://hl7.org/fhir/sid/us-npi"


def race(v: Column | str) -> Column:
    return greatest_of(nested_extension_values(v, "$.extension", RACE_URL, "text", "$.valueString"))


def ethnicity(v: Column | str) -> Column:
    return greatest_of(nested_extension_values(v, "$.extension", ETHNICITY_URL, "text", "$.valueString"))


def maiden_name(v: Column | str) -> Column:
    return greatest_of(extension_values(v, "$.extension", MAIDEN_NAME_URL, "$.valueString"))


def birthplace(v: Column | str) -> Column:
    return greatest_of(extension_values(v, "$.extension", BIRTHPLACE_URL, "$.valueAddress.city"))


def geolocation(v: Column | str, axis: str) -> Column:
    """Greatest ``latitude`` or ``longitude`` of the first address's geolocation."""
    return greatest_of(
        nested_extension_values(v, "$.address[0].extension", GEOLOCATION_URL, axis, "$.valueDecimal", "double")
    )


def identifier_by_type(v: Column | str, type_code: str) -> Column:
    """Greatest identifier value whose ``type.coding[0].code`` is ``type_code``."""
    ids = F.filter(
        varray(v, "$.identifier"),
        lambda i: F.try_variant_get(i, "$.type.coding[0].code", "string") == F.lit(type_code),
    )
    return greatest_of(F.transform(ids, lambda i: F.try_variant_get(i, "$.value", "string")))


def identifier_by_system(v: Column | str, system: str) -> Column:
    """Greatest identifier value whose ``system`` is ``system``."""
    ids = _filtered(varray(v, "$.identifier"), "system", system)
    return greatest_of(F.transform(ids, lambda i: F.try_variant_get(i, "$.value", "string")))
