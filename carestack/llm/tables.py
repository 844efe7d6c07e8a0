"""Intermediate tables in the cluster's shared folder, and text columns."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.session import scratch_dir

# White space between words: the space and the controls from tab to carriage return.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read
    back. It cuts the lineage, survives lost executors and is computed once
    however often it is read."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str | Column) -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit(""))


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A vocabulary file's text, read where the job starts and sent along with
    it, so executors need no copy. ``folder`` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


# Keys that a scan may be sent, rather than moving its rows to them.
MAX_SENT_KEYS = 1_000_000


def sent_if_few(df: DataFrame, keys: DataFrame, on: str | list[str], how: str = "left_semi") -> DataFrame:
    """``df`` filtered by a stored table of short ``keys``. Up to
    MAX_SENT_KEYS are sent to where the rows lie; more are joined by shuffle."""
    return df.join(F.broadcast(keys) if keys.count() <= MAX_SENT_KEYS else keys, on, how)
