"""Jobs over a source folder: (spark, folder) -> one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestack.llm import bpe, exact_dedup, html_text, licenses, mixing, near_dedup, quality_model, quality_rules, repeated_spans, token_files
from carestack.llm.tables import tokenizer_json
from carestack.session import scratch_dir

# Weights of the sources in order of their names, and the most epochs of one.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    docs = documents(spark, folder)
    docs = mixing.saved(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), "mix-sizes")
    plan = mixing.mixing_plan(docs, SOURCE_WEIGHTS, MAX_EPOCHS, size=F.col("size"))
    rows = mixing.with_copies(docs, plan)
    return rows.select("doc.doc_id", "doc.size", "mix.source_size", "mix.target", (F.col("copies") * F.col("doc.size")).cast("bigint").alias("taken"), "copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether it is kept."""
    rows = quality_rules.judged(quality_rules.measured(documents(spark, folder), F.struct("doc_id")))
    return rows.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    docs = documents(spark, folder)
    rows = exact_dedup.with_groups(docs, exact_dedup.copy_groups(docs), F.struct("doc_id"))
    return rows.select("doc.doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("key")).alias("text_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The BPE encoding of every document and what it decodes to, as digests."""
    vocabulary = tokenizer_json(WORD_VOCABULARY)
    rows = documents(spark, folder).select("doc_id", bpe.token_ids("text", vocabulary).alias("ids"))
    return rows.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2(bpe.decoded("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids stand in the written files, as read
    back from them. Each document ends with an id of its own."""
    docs, target = documents(spark, folder), scratch_dir(spark, "token-files")
    ids = bpe.token_ids("text", tokenizer_json(WORD_VOCABULARY), END_OF_DOCUMENT)
    dictionary = token_files.trained_dictionary(token_files.sample_of(docs), ids)
    token_files.write_token_files(docs, ids, target, dictionary)
    rows = token_files.read_token_files(spark, target)
    return rows.select("doc_id", "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    rows = licenses.scanned(documents(spark, folder), F.struct("doc_id"))
    base = F.array_sort(F.array_distinct("named.label"))
    return rows.select(
        "doc.doc_id", "n_words", F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.start").alias("first_word"), F.array_max("named.start").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("spans.label"))), ",").alias("labels"), "score", "spans",
    )


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    rows = html_text.main_text(pages, F.struct("page_id", "url"))
    return rows.select("doc.page_id", "doc.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score of every document. A fifth of the labels, by a
    checksum of the id, is held out to measure it."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_model.trained(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out), "n_chars")
    rows = quality_model.scored(docs, model, "n_chars")
    return rows.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    classes = near_dedup.near_classes(documents(spark, folder))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    rows = repeated_spans.without_repeats(documents(spark, folder), F.struct("doc_id"))
    return rows.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
