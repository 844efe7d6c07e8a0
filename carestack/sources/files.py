"""Bundle files of a landing folder as rows of the landing table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def find_bundle_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder``, at any depth, whose names end in ``.json``,
    with their ``file_key``: the path below the folder. The folder is listed once,
    here; a file is opened when its ``content`` is read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(folder)
    return files.withColumn("file_key", F.substr("path", F.lit(len(root) + 2)))


def list_bundle_files(found: DataFrame) -> DataFrame:
    """Key, modified time and size of every bundle file. No file is opened."""
    return found.select("file_key", F.col("modificationTime").alias("s3_last_modified"), F.col("length").alias("n_bytes"))


def read_bundle_files(found: DataFrame, loaded_at: dt.datetime, modified_from: int | None) -> DataFrame:
    """One row per bundle file modified at ``modified_from`` (microseconds since
    1970) or later; none without it. Older files are not opened, as the scan
    itself applies the filter."""
    recent = found.where(F.col("modificationTime") >= F.timestamp_micros(F.lit(modified_from).cast("bigint")))
    return recent.select(
        "file_key",
        F.col("content").cast("string").alias("bundle_data"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.col("modificationTime").alias("s3_last_modified"),
        F.lit(None).cast("bigint").alias("record_count"),
    )
