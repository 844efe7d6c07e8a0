"""Raw bundle table: read, parse once, split good rows from malformed ones.

A bundle file row parses when its text is exactly one JSON object with no key
repeated inside any single object. Spark's ``try_parse_json`` already rejects
repeated keys, but it stops after the first JSON value and ignores anything
that follows it. To reject trailing content the text is parsed inside a
sentinel array, ``[<text>,0]``: the document parses only when element 1 is the
sentinel and there is no element 2. The parse runs once per row, on the
executors, with no shuffle; the only shuffle is the removal of exact repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestack.functions.fhir import array_length, vget
from carestack.session import suit_bundles

FHIR_BUNDLES_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("bundle_data", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("s3_last_modified", T.TimestampType()),
        T.StructField("record_count", T.LongType()),
    ]
)

# Identity of one loaded file row once exact repeats are merged.
ROW_KEY = ["file_key", "loaded_at", "content_md5"]

RAW_COLUMNS = [
    "file_key",
    "loaded_at",
    "s3_last_modified",
    "content_md5",
    "bundle",
    "is_bundle",
    "entry_count",
    "record_count",
]


def read_fhir_bundles(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """The landing table of bundle file rows, read with its declared schema.

    Parsing is CPU-heavy and a Parquet row group cannot be split. With
    ``spread`` the rows are hash-partitioned on (file_key, loaded_at) before
    any parsing, so that a few large files keep all cores busy; that
    partitioning also serves the removal of exact repeats, which groups on a
    superset of those columns, so it replaces that shuffle rather than adding
    one. A caller whose table has many files passes ``spread=False``.
    """
    suit_bundles(spark)
    df = spark.read.schema(FHIR_BUNDLES_SCHEMA).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if spread:
        df = df.repartition(max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))), "file_key", "loaded_at")
    return df


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(",0]"))


def parse_bundle_text(text: Column) -> Column:
    """Variant of ``text`` when it is one JSON object without repeated keys,
    else NULL. For use on single values; table jobs use ``parse_bundles``,
    which evaluates the parse once per row."""
    return _checked(F.when(_readable(text), F.try_parse_json(_wrapped(text))))


def _breaks_out(text: Column) -> Column:
    """Whether ``text`` closes the array that ``_wrapped`` puts around it and
    hides more text behind it. Such a text is no value of an object's member."""
    member = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    return F.when(text.rlike(r"\}\s*,\s*0\s*\]"), member.isNull()).otherwise(F.lit(False))


def _readable(text: Column) -> Column:
    """Whether ``text`` is UTF-8, as JSON has to be, and stays in its array."""
    return F.is_valid_utf8(text) & ~_breaks_out(text)


# From this size on, a text may not fit a single variant, which holds 128 MiB.
LARGE_TEXT = 64 << 20

# Members of a bundle besides its entries.
BUNDLE_MEMBERS = [
    "resourceType",
    "id",
    "meta",
    "implicitRules",
    "language",
    "identifier",
    "type",
    "timestamp",
    "total",
    "link",
    "signature",
]


def _large_parts(text: Column) -> Column:
    """A large text as a struct: one variant per bundle member and an array of
    one variant per entry, read in a single pass. Members unknown to bundles are
    left out, and an ``entry`` that is no array counts as malformed."""
    members = ", ".join(f"{m} variant" for m in BUNDLE_MEMBERS)
    return F.from_json(text, f"{members}, entry array<variant>, _bad string", {"columnNameOfCorruptRecord": "_bad"})


def _large_is_object(text: Column) -> Column:
    """Whether a text of any size is one JSON object without repeated root
    keys. A text that closes the array around it and goes on would give both
    arrays the same length."""
    keys = F.json_object_keys(text)
    return (
        text.rlike(r"^[ \t\r\n]*\{")
        & F.is_valid_utf8(text)
        & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
        & (F.json_array_length(_wrapped(text)) == 2)
        & (F.size(keys) == F.size(F.array_distinct(keys)))
    )


def _checked(wrapped: Column) -> Column:
    single = (F.try_variant_get(wrapped, "$[1]", "int") == F.lit(0)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    root_is_object = F.try_variant_get(wrapped, "$[0]", "struct<__probe:string>").isNotNull()
    return F.when(single & root_is_object, F.try_variant_get(wrapped, "$[0]", "variant"))


def malformed_reason(text: Column) -> Column:
    """Why ``text`` does not parse: ``duplicate_key``, ``not_object`` or
    ``invalid_json``.

    ``json_array_length`` runs a lenient parser that accepts repeated keys, so
    text that it reads as a two-element array is valid JSON; whether the root
    is an object then separates a repeated key from a wrong root.
    """
    lenient_valid = F.coalesce(F.json_array_length(_wrapped(text)) == F.lit(2), F.lit(False))
    starts_object = text.rlike(r"^[ \t\r\n]*\{")
    return (
        F.when(~_readable(text), F.lit("invalid_json"))
        .when(lenient_valid & starts_object, F.lit("duplicate_key"))
        .when(lenient_valid, F.lit("not_object"))
        .otherwise(F.lit("invalid_json"))
    )


def parse_bundles(rows: DataFrame) -> DataFrame:
    """Every landing row with ``content_md5`` and ``bundle`` (NULL when the
    text does not parse). Exact repeats are kept; see ``ingest_raw_bundles``."""
    # The parse is its own projection: the optimizer does not inline an
    # expensive expression that the next projection references several
    # times, so each text is parsed exactly once.
    wrapped = rows.select(
        "file_key",
        "loaded_at",
        "s3_last_modified",
        F.md5(F.col("bundle_data")).alias("content_md5"),
        F.when(_readable(F.col("bundle_data")), F.try_parse_json(_wrapped(F.col("bundle_data")))).alias("_wrapped"),
        F.octet_length("bundle_data").cast("bigint").alias("n_bytes"),
        "bundle_data",
    )
    # A text too large for one variant is read entry by entry.
    too_large = F.col("_wrapped").isNull() & (F.col("n_bytes") >= F.lit(LARGE_TEXT))
    text = F.col("bundle_data")
    parts = wrapped.withColumn("_parts", F.when(too_large & _large_is_object(text), _large_parts(text)))
    whole = F.col("_parts._bad").isNull()
    members = F.try_parse_json(F.to_json(F.struct(*[F.col(f"_parts.{m}") for m in BUNDLE_MEMBERS])))
    return parts.select(
        "file_key",
        "loaded_at",
        "s3_last_modified",
        "content_md5",
        F.coalesce(_checked(F.col("_wrapped")), F.when(F.col("_parts").isNotNull() & whole, members)).alias("bundle"),
        F.when(whole, F.col("_parts.entry")).alias("large_entries"),
        "n_bytes",
        "bundle_data",
    )


def with_bundle_facts(parsed: DataFrame) -> DataFrame:
    """Adds ``is_bundle``, ``entry_count`` and ``record_count`` to parsed rows."""
    entry_count = F.coalesce(F.array_size("large_entries"), array_length("bundle", "$.entry"), F.lit(0)).cast("bigint")
    return parsed.select(
        "file_key",
        "loaded_at",
        "s3_last_modified",
        "content_md5",
        "bundle",
        "large_entries",
        F.coalesce(vget("bundle", "$.resourceType") == F.lit("Bundle"), F.lit(False)).alias("is_bundle"),
        entry_count.alias("entry_count"),
        entry_count.alias("record_count"),
        "n_bytes",
    )


def loaded_rows(rows: DataFrame) -> DataFrame:
    """Every distinct (file_key, loaded_at, text), parsed once. Rows that don't
    parse have no ``bundle``, but a ``reason`` and their number of characters."""
    bad, text = F.col("bundle").isNull(), F.col("bundle_data")
    return parse_bundles(rows).select(
        *ROW_KEY,
        "s3_last_modified",
        "bundle",
        "large_entries",
        "n_bytes",
        F.when(bad, F.char_length(text).cast("bigint")).alias("n_chars"),
        F.when(bad, malformed_reason(text)).alias("reason"),
    ).dropDuplicates(ROW_KEY)


def good_bundles(rows: DataFrame) -> DataFrame:
    """Parsed rows, exact repeats still present.

    Jobs that keep one copy per resource id collapse repeats on their own (the
    repeats are identical), so they can skip the shuffle that
    ``ingest_raw_bundles`` spends on removing them.
    """
    # Rows that do not parse keep a NULL bundle and yield no entries
    # downstream; filtering them here would make the optimizer evaluate the
    # parse once more inside the filter.
    return with_bundle_facts(parse_bundles(rows).drop("bundle_data"))


def ingest_raw_bundles(rows: DataFrame) -> DataFrame:
    """The typed raw table: one row per distinct parsable (file_key,
    loaded_at, text).

    A text too large for one variant has its entries in ``large_entries`` and
    the bundle's other members in ``bundle``.

    The text is hashed and parsed before the shuffle, so only the compact
    variant travels, and exact repeats are merged map-side by the partial
    aggregate behind ``dropDuplicates``.
    """
    return ingest_raw_bundles_with_size(rows).select(*RAW_COLUMNS, "large_entries")


def ingest_raw_bundles_with_size(rows: DataFrame) -> DataFrame:
    """``ingest_raw_bundles`` plus ``n_bytes``, the UTF-8 size of the text."""
    # Filtering after the deduplicating aggregate keeps the filter from being
    # pushed onto the parse itself.
    parsed = parse_bundles(rows).drop("bundle_data").dropDuplicates(ROW_KEY)
    return with_bundle_facts(parsed.where(F.col("bundle").isNotNull()))


def quarantine_malformed_bundles(rows: DataFrame) -> DataFrame:
    """Rows whose text does not parse, once per distinct (file_key,
    loaded_at, text), with the reason and the text length.

    The filter sits after the deduplicating aggregate so that it is not pushed
    onto the parse (which would then run once more inside the filter).
    """
    bad = loaded_rows(rows).where(F.col("reason").isNotNull())
    return bad.select(*ROW_KEY, "n_chars", "reason")
