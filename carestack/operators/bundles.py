"""Per-bundle transforms applied before bundles leave the landing area.

Variants are immutable, so editing a document goes through maps: the object
is cast to ``map<string,variant>``, members are filtered or replaced with
``map_filter`` / ``map_concat``, and the result is serialised with ``to_json``
and parsed back. Everything stays in JVM expressions; a bundle is edited
inside the task that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.functions import fhir as fx

RAW_KEY = ["file_key", "loaded_at", "content_md5"]
UNKNOWN = "unknown"

# Members removed from a Patient resource by de-identification, and the
# replacement name list.
PATIENT_MEMBERS_REMOVED = ["identifier", "address", "telecom"]
REDACTED_NAME_JSON = '[{"text":"REDACTED"}]'


def _entries() -> Column:
    return fx.varray("bundle", "$.entry")


def _as_map(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "map<string,variant>")


def _variant_of(c: Column) -> Column:
    return F.parse_json(F.to_json(c))


def _entry_type_is(e: Column, resource_type: str) -> Column:
    return F.coalesce(F.try_variant_get(e, "$.resource.resourceType", "string") == F.lit(resource_type), F.lit(False))


def bundle_summary(raw_with_size: DataFrame) -> DataFrame:
    """Per bundle: its first Patient's id, name, gender and birth date
    (``unknown`` when missing), entry count and size in KB. Expects the raw
    table with ``n_bytes``, the UTF-8 size of the file text."""
    patients = F.filter(_entries(), lambda e: _entry_type_is(e, "Patient"))
    p = F.try_variant_get(F.get(patients, 0), "$.resource", "variant")
    first_name = F.try_variant_get(p, "$.name[0]", "variant")
    given = F.array_join(F.coalesce(F.try_variant_get(first_name, "$.given", "array<string>"), F.array()), " ")
    family = F.coalesce(F.try_variant_get(first_name, "$.family", "string"), F.lit(""))
    name = F.when(first_name.isNull(), F.lit(UNKNOWN)).otherwise(F.trim(F.concat(given, F.lit(" "), family)))
    return raw_with_size.select(
        *RAW_KEY,
        F.coalesce(F.try_variant_get(p, "$.id", "string"), F.lit(UNKNOWN)).alias("patient_id"),
        F.coalesce(name, F.lit(UNKNOWN)).alias("patient_name"),
        F.coalesce(F.try_variant_get(p, "$.gender", "string"), F.lit(UNKNOWN)).alias("gender"),
        F.coalesce(F.try_variant_get(p, "$.birthDate", "string"), F.lit(UNKNOWN)).alias("birth_date"),
        "entry_count",
        (F.col("n_bytes") / 1024.0).alias("size_kb"),
    )


def _redacted_entry(e: Column) -> Column:
    resource = _as_map(e, "$.resource")
    removed = set(PATIENT_MEMBERS_REMOVED) | {"name"}
    kept = F.map_filter(resource, lambda k, v: ~k.isin(*removed))
    new_resource = F.map_concat(kept, F.create_map(F.lit("name"), F.parse_json(F.lit(REDACTED_NAME_JSON))))
    entry = F.map_filter(_as_map(e), lambda k, v: k != F.lit("resource"))
    rebuilt = F.map_concat(entry, F.create_map(F.lit("resource"), _variant_of(new_resource)))
    return F.when(_entry_type_is(e, "Patient") & resource.isNotNull(), _variant_of(rebuilt)).otherwise(e)


def deidentify_bundle(bundle: Column) -> Column:
    """The bundle with every top-level Patient entry's identifiers, addresses
    and phone numbers removed and its names replaced by ``REDACTED``; all
    other members and resources are unchanged."""
    entries = F.try_variant_get(bundle, "$.entry", "array<variant>")
    doc = F.map_filter(_as_map(bundle), lambda k, v: k != F.lit("entry"))
    # Put together as text, so that the entries are written and parsed once.
    others = F.when(F.size(doc) > 0, F.concat(F.lit(","), F.substring(F.to_json(doc), 2, 1 << 30))).otherwise(F.lit("}"))
    rebuilt = F.parse_json(F.concat(F.lit('{"entry":'), F.to_json(F.transform(entries, _redacted_entry)), others))
    return F.when(entries.isNull(), bundle).otherwise(rebuilt)


def deidentify_patients(raw: DataFrame) -> DataFrame:
    """Redacted bundles with the number of Patient resources changed. This
    is redaction of direct identifiers, not full anonymisation: extensions
    and other fields stay."""
    patients = F.size(F.filter(F.coalesce(_entries(), F.array()), lambda e: _entry_type_is(e, "Patient")))
    return raw.select(*RAW_KEY, deidentify_bundle(F.col("bundle")).alias("bundle"), patients.cast("int").alias("patients_redacted"))


def stamp_metadata_bundle(
    bundle: Column, processed_at: str, source: str, version: str = "1.0", run_id: str | None = None
) -> Column:
    fields = [F.lit(processed_at).alias("processed_at"), F.lit(source).alias("source"), F.lit(version).alias("version")]
    if run_id is not None:
        fields.append(F.lit(run_id).alias("run_id"))
    doc = F.map_filter(_as_map(bundle), lambda k, v: k != F.lit("metadata"))
    stamped = F.map_concat(doc, F.create_map(F.lit("metadata"), _variant_of(F.struct(*fields))))
    return _variant_of(stamped)


def stamp_metadata(
    raw: DataFrame, processed_at: str, source: str, version: str = "1.0", run_id: str | None = None
) -> DataFrame:
    """Bundles with a top-level ``metadata`` object (processing time, source,
    version and, when given, run id), replacing any existing one."""
    return raw.select(*RAW_KEY, stamp_metadata_bundle(F.col("bundle"), processed_at, source, version, run_id).alias("bundle"))


def _empty(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def validate_bundles(raw: DataFrame) -> DataFrame:
    """Structural violations: the root must be a Bundle and ``entry`` an
    array; each entry needs an object resource with a type and an id.

    All rules of one bundle are evaluated in one array expression and
    exploded once, so the table is scanned once.
    """
    entries = _entries()
    violation = "struct<rule:string,position:int>"

    def v(rule: str, pos: Column | None = None) -> Column:
        return F.struct(F.lit(rule).alias("rule"), (pos if pos is not None else F.lit(None)).cast("int").alias("position"))

    root = F.array(
        F.when(F.coalesce(fx.vget("bundle", "$.resourceType") != F.lit("Bundle"), F.lit(True)), v("root_not_bundle")),
        F.when(entries.isNull(), v("entry_not_array")),
    )

    def entry_rules(e: Column, i: Column) -> Column:
        has_resource = fx.is_object(e, "$.resource")
        rtype = F.try_variant_get(e, "$.resource.resourceType", "string")
        rid = F.try_variant_get(e, "$.resource.id", "string")
        return F.array(
            F.when(~has_resource, v("missing_resource", i)),
            F.when(has_resource & _empty(rtype), v("missing_resource_type", i)),
            F.when(has_resource & _empty(rid), v("missing_id", i)),
        )

    per_entry = F.flatten(F.transform(F.coalesce(entries, F.array()), entry_rules))
    rules = F.filter(F.concat(root.cast(f"array<{violation}>"), per_entry.cast(f"array<{violation}>")), lambda x: x.isNotNull())
    return raw.select(*RAW_KEY, F.explode(rules).alias("v")).select(*RAW_KEY, "v.rule", "v.position")


def entry_lines(raw: DataFrame) -> DataFrame:
    """The entries of every bundle that has any, as an array of JSON lines."""
    filled = raw.where(fx.array_length("bundle", "$.entry") > 0)
    return filled.select(*RAW_KEY, F.transform(_entries(), lambda e: F.to_json(e)).alias("lines"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """One row per line of ``entry_lines``, with its position."""
    return lines.select(*RAW_KEY, F.posexplode("lines").alias("position", "line"))


def export_ndjson(raw: DataFrame) -> DataFrame:
    """One JSON line per top-level entry, in entry order."""
    return numbered_lines(entry_lines(raw))


def filter_bundles(raw: DataFrame, resource_type: str = "Condition") -> DataFrame:
    """Bundles holding at least one top-level resource of ``resource_type``
    (exact, case-sensitive), with the number of such entries."""
    matches = F.size(F.filter(F.coalesce(_entries(), F.array()), lambda e: _entry_type_is(e, resource_type)))
    return raw.select(*RAW_KEY, matches.cast("bigint").alias("matches")).where(F.col("matches") > 0)
