"""Exact duplicates by progressive refinement.

Most texts differ in length or in their first characters, which are cheap to
compare. So rows are grouped by length, the groups with more than one row by a
hash of their first ``PREFIX`` characters, and only what is still together is
read in full and grouped by SHA-256. Grouping moves keys, never texts. The
surviving prefix groups are sent to the scan of the full texts if they are few
(``MAX_SENT_GROUPS`` rows of 16 bytes). If they are more, so many texts need
reading in full that every text is hashed where it lies; the result is the same.

Defined results: null counts as the empty text; of equal texts the largest id
stays (null ids last); rows repeated with one id are equal texts like others,
and ``distinct_documents`` keeps one of them; an empty table has no groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.llm.tables import saved, sent_if_few, whole_text

PREFIX = 256
MAX_SENT_GROUPS = 1_000_000


def text_key(text: str | Column) -> Column:
    return F.unhex(F.sha2(whole_text(text).cast("binary"), 256))


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text that occurs more than once: key (its SHA-256),
    keep_id, group_size and keep_rows, the rows that have keep_id."""
    text = whole_text(text_column)
    length = F.octet_length(text)
    lengths = saved(docs.select(length.alias("n")).groupBy("n").count().where("count > 1").select("n"), "dedup-lengths")
    heads = docs.select(length.alias("n"), F.xxhash64(F.substring(text, 1, PREFIX)).alias("p"))
    heads = saved(heads.join(lengths, "n", "left_semi").groupBy("n", "p").count().where("count > 1").select("n", "p"), "dedup-prefixes")
    rows = docs.select(F.col(id_column).alias("id"), text.alias("_text"), length.alias("n"), F.xxhash64(F.substring(text, 1, PREFIX)).alias("p"))
    if heads.count() <= MAX_SENT_GROUPS:
        rows = rows.join(F.broadcast(heads), ["n", "p"], "left_semi")
    full = rows.select("id", text_key("_text").alias("key")).groupBy("key", "id").count()
    groups = full.groupBy("key").agg(F.max(F.struct("id", "count")).alias("top"), F.sum("count").alias("group_size"))
    return saved(groups.where("group_size > 1").select("key", F.col("top.id").alias("keep_id"), "group_size", F.col("top.count").alias("keep_rows")), "dedup-groups")


def with_groups(docs: DataFrame, groups: DataFrame, keep: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``doc`` (the columns asked for), key, keep_id, group_size,
    keep_rows and kept, whether its id is the one that stays."""
    rows = docs.select(keep.alias("doc"), F.col(id_column).alias("_id"), text_key(text_column).alias("key"))
    found = rows.join(groups, "key", "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc", "key",
        F.when(alone, F.col("_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce("keep_rows", F.lit(1)).alias("keep_rows"),
        (alone | F.col("_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents without their copies: one row of every text. Keys of the
    copies are sent to where the texts lie."""
    row = F.xxhash64("doc_id", "text").alias("row")
    groups = copy_groups(docs)
    found = with_groups(docs, groups, F.struct(row))
    copies = saved(found.where(~F.col("kept")).select("doc.row").distinct(), "dedup-copies")
    rows = sent_if_few(docs.select(F.struct("*").alias("doc"), row), copies, "row", "left_anti")
    if groups.where("keep_rows > 1").isEmpty():
        return rows.select("doc.*")
    again = saved(found.where("kept AND keep_rows > 1").select("doc.row").distinct(), "dedup-repeated")
    once = sent_if_few(rows, again, "row").dropDuplicates(["row"])
    return sent_if_few(rows, again, "row", "left_anti").unionByName(once).select("doc.*")
