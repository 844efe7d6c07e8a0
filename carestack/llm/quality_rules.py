"""Quality rules with thresholds learned from the corpus.

Every document is measured once: its words, symbols, repeated lines and
repeated three-word windows. Fixed cutoffs suit one language or site and fail
the next, so each (language, source) gets its own limits. A quantile sketch of
every measure is built per group: counts in buckets whose edges grow by ``GROWTH``,
so a quantile is right to within half of that. Sketches merge by adding counts,
in any order and with one result, so runs agree on every document. A group with
few documents borrows the merged sketch of its language, and that of the whole
corpus if the language is rare too. A limit is an outer fence: the upper
quartile plus ``SPREAD`` times the distance between the quartiles plus a
tolerance, which keeps a group without any spread from rejecting a document
for a single odd character.

Defined results: a null or empty text has no words and fails the base rule; a
null language or source is a group of its own; repeated rows are judged alike;
an empty table gives an empty result. Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestack.llm.tables import GAP, saved, sent_if_few, whole_text

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Documents that a group needs for limits of its own.
OWN_LIMITS_FROM = 200
SPREAD = 3.0
GROWTH = 1.01
# The bucket of measures that are zero, below all others.
ZERO = -1_000_000
# The measures held against learned limits, and the tolerance of each.
TOLERANCES = {"symbol_rate": 0.2, "line_rate": 0.6, "repeat_rate": 0.25, "word_length": 1.5}


def measures(text: str | Column) -> list[tuple[str, Column]]:
    """Steps of (name, expression), each of which may use the ones before."""
    return [
        ("_text", whole_text(text)),
        ("_words", F.array_remove(F.split("_text", GAP, -1), "")),
        ("n_words", F.size("_words").cast("bigint")),
        ("word_chars", F.length(F.translate("_text", SPACES, "")).cast("bigint")),
        ("n_symbols", (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("bigint")),
        ("_lines", F.filter(F.split("_text", "\n", -1), lambda x: F.length(F.translate(x, SPACES, "")) > 0)),
        ("n_lines", F.size("_lines").cast("bigint")),
        ("n_dup_lines", (F.col("n_lines") - F.size(F.array_distinct("_lines"))).cast("bigint")),
        # Windows sorted by hash: a repeated one stands next to its equal.
        ("_windows", F.expr("CASE WHEN n_words >= 3 THEN sort_array(transform(sequence(0, CAST(n_words AS INT) - 3), i -> named_struct('h', xxhash64(_words[i], _words[i + 1], _words[i + 2]), 'i', i))) END")),
        ("_again", F.expr("filter(_windows, (x, k) -> x.h <=> get(_windows, k - 1).h OR x.h <=> get(_windows, k + 1).h)")),
        ("n_repeat_words", F.expr("coalesce(size(array_distinct(flatten(transform(_again, x -> array(x.i, x.i + 1, x.i + 2))))), 0)").cast("bigint")),
    ]


def measured(docs: DataFrame, keep: Column, text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """``keep`` as ``doc``, with every measure of the document's text."""
    df = docs.select(keep.alias("doc"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"), F.col(text_column).alias("_raw"))
    for name, step in measures("_raw"):
        df = df.withColumn(name, step)
    n = F.greatest("n_words", F.lit(1))
    return df.select(
        "doc", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        (F.col("n_symbols") / n).alias("symbol_rate"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("line_rate"),
        (F.col("n_repeat_words") / n).alias("repeat_rate"),
        (F.col("word_chars") / n).alias("word_length"),
    )


def sketched(rows: DataFrame) -> DataFrame:
    """The sketches of every (lang, source): how many documents (n) have a
    measure in a bucket. Documents that fail the base rule say nothing about good
    text and are left out."""
    buckets = [F.struct(F.lit(m).alias("measure"), F.when(F.col(m) > 0, F.ceil(F.log(F.col(m)) / math.log(GROWTH)).cast("int")).otherwise(ZERO).alias("bucket")) for m in TOLERANCES]
    places = rows.where("NOT base_failed").select("lang", "source", F.inline(F.array(*buckets)))
    return places.groupBy("lang", "source", "measure", "bucket").agg(F.count(F.lit(1)).alias("n"))


def fences(sketches: DataFrame, *keys: str) -> DataFrame:
    """The limit of every measure, and the number of documents behind it, from
    the sketches merged per ``keys``. A sketch has some thousand buckets at most."""
    merged = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    sketch = Window.partitionBy(*keys, "measure")
    ranked = merged.withColumn("upto", F.sum("n").over(sketch.orderBy("bucket"))).withColumn("size", F.sum("n").over(sketch))
    value = F.when(F.col("bucket") == ZERO, 0.0).otherwise(F.pow(F.lit(GROWTH), F.col("bucket") - 0.5))
    low, high = (F.min(F.when(F.col("upto") >= q * F.col("size"), value)) for q in (0.25, 0.75))
    limits = ranked.groupBy(*keys, "measure").agg(F.max("size").alias("size"), (high + SPREAD * (high - low)).alias("limit"))
    return limits.groupBy(*keys).agg(F.max("size").alias("size"), F.struct(*[F.max(F.when(F.col("measure") == m, F.col("limit") + t)).alias(m) for m, t in TOLERANCES.items()]).alias("limits"))


def learned_limits(rows: DataFrame) -> DataFrame:
    """One row per (lang, source) with the limit of every measure, from a
    stored table of measures: they are read several times."""
    sketches = saved(sketched(rows), "quality-sketches")
    own = fences(sketches, "lang", "source")
    by_lang = fences(sketches, "lang").select(F.col("lang").alias("_lang"), F.col("size").alias("size_up"), F.col("limits").alias("limits_up"))
    overall = fences(sketches).select(F.col("limits").alias("limits_all"))
    df = own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left").crossJoin(F.broadcast(overall))
    limits = F.when(F.col("size") >= OWN_LIMITS_FROM, F.col("limits")).when(F.col("size_up") >= OWN_LIMITS_FROM, F.col("limits_up")).otherwise(F.col("limits_all"))
    return saved(df.select("lang", "source", limits.alias("limits")).select("lang", "source", "limits.*"), "quality-limits")


def judged(rows: DataFrame) -> DataFrame:
    """Measured rows with ``kept``: whether a document passes the base rule
    and stays within every limit of its language and source."""
    rows = saved(rows, "quality-measures")
    limits = learned_limits(rows).select(F.struct("*").alias("limit"))
    within = F.lit(True)
    for m in TOLERANCES:
        within = within & F.coalesce(F.col(m) <= F.col(f"limit.{m}"), F.lit(True))
    joined = rows.join(limits, F.col("lang").eqNullSafe(F.col("limit.lang")) & F.col("source").eqNullSafe(F.col("limit.source")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & within)


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns. Only the keys of the
    rejected ones are stored; equal rows have equal keys and verdicts."""
    key = F.xxhash64("doc_id", "text", "lang", "source").alias("row")
    rejected = judged(measured(docs, F.struct(key))).where(~F.col("kept")).select("doc.row").distinct()
    rows = docs.select(F.struct("*").alias("doc"), key)
    return sent_if_few(rows, saved(rejected, "quality-rejected"), "row", "left_anti").select("doc.*")
