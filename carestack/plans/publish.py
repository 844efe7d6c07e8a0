"""Publishing bundle files under their patient folders.

The latest copy of every file key is written as a text file of its own under
``<target>/folder=<patient folder>/``. The write uses dynamic partition
overwrite, so publishing replaces exactly the folders it touches, with all that
they held, and leaves every other folder alone. Publishing the same rows again
yields the same texts and receipts. File names are free: Spark numbers the files of
a replaced folder, and those of a new one are named after their keys.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Callable, Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carestack.operators import bundles
from carestack.session import scratch_dir
from carestack.sources.landing import PATIENT_PREFIX
from carestack.sources.raw import parse_bundle_text


def folder_of_key(file_key: Column) -> Column:
    """The path segment after ``raw/patients/``."""
    return F.split_part(file_key, F.lit("/"), F.lit(PATIENT_PREFIX.count("/") + 1))


def latest_copies(rows: DataFrame) -> DataFrame:
    """One row per file key: the copy with the greatest (loaded_at,
    s3_last_modified, bundle_data), with its folder and file name."""
    keyed = rows.where(F.col("file_key").startswith(PATIENT_PREFIX))
    # The order is the whole copy, so one struct serves as both.
    latest = keyed.groupBy("file_key").agg(F.max(F.struct("loaded_at", "s3_last_modified", "bundle_data")).alias("copy"))
    return latest.select(
        "file_key",
        "copy.*",
        folder_of_key(F.col("file_key")).alias("folder"),
        F.substring_index(F.col("file_key"), "/", -1).alias("file_name"),
    )


def receipts(copies: DataFrame, bucket: str, now: dt.datetime) -> DataFrame:
    """One receipt per folder: files published and their latest load time."""
    return copies.groupBy("folder").agg(
        F.count_distinct("file_key").cast("bigint").alias("files"), F.max("loaded_at").alias("latest_loaded_at")
    ).select(
        "folder",
        "files",
        "latest_loaded_at",
        F.lit(bucket).alias("s3_bucket"),
        F.lit(now).cast("timestamp").alias("uploaded_at"),
    )


# Without checksum files, the local file system starts a quarter of the processes
# for a new file. Other file systems ignore this.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def _local_folder(spark: SparkSession, target: str) -> str | None:
    """The path of a ``target`` on a local or mounted disk; None for other stores."""
    uri = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target).toUri()
    return uri.getPath() if (uri.getScheme() or "file") == "file" else None


def _places(root: str, levels: list[str]) -> Callable[[Row | dict[str, str]], str]:
    """Gives the folder below ``root`` that a row's ``levels`` name, as Spark names it."""

    def directory(column: str, value: str | None) -> str:
        escaped = re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value or "__HIVE_DEFAULT_PARTITION__")
        return f"{column}={escaped}"

    return lambda row: "/".join([root, *(directory(c, row[c]) for c in levels)])


def _write_from_tasks(files: DataFrame, root: str, levels: list[str]) -> None:
    """Writes the ``value`` of every row as a text file with its ``name`` in the folder
    that its ``levels`` name. On a local or mounted disk Spark's writer starts several
    processes for each file and moves the files one by one at the end."""
    place_of = _places(root, levels)

    def write(part: Iterator[Row]) -> None:
        store = fs.LocalFileSystem()
        for row in part:
            place = place_of(row)
            store.create_dir(place)
            with store.open_output_stream(f"{place}/{row.name}") as out:
                out.write(f"{row.value}\n".encode())

    files.select(*levels, "name", "value").foreachPartition(write)


def _overwrite_folders(files: DataFrame, target: str) -> None:
    """Replaces the folders of ``files`` with all that they held. A folder with many
    files is written by several tasks."""
    ordered = files.repartitionByRange("folder", "file_key").sortWithinPartitions("folder", "file_key").select("folder", "value")
    writer = ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 1)
    writer.options(**PLAIN_LOCAL_FILES).partitionBy("folder").text(target)


def write_files(files: DataFrame, target: str) -> None:
    """Writes the ``value`` of every row as a text file under its ``folder``, in
    place of what the folder held.

    On a local or mounted disk the tasks write new folders themselves. Which ones are
    new is stored first, so a repeated task doesn't take its own files for old ones."""
    spark = files.sparkSession
    root = _local_folder(spark, target)
    if root is None:
        _overwrite_folders(files, target)
        return
    if os.path.isdir(root):
        place_of = _places(root, ["folder"])
        held = F.udf(lambda folder: os.path.isdir(place_of({"folder": folder})), "boolean")
        path = scratch_dir(spark, "published")
        files.write.parquet(f"{path}/files")
        files = spark.read.parquet(f"{path}/files")
        files.select("folder").distinct().where(held("folder")).write.parquet(f"{path}/held")
        old = spark.read.parquet(f"{path}/held")
        _overwrite_folders(files.join(old, "folder", "left_semi"), target)
        files = files.join(old, "folder", "left_anti")
    # The hash keeps files apart whose keys differ before the last slash only.
    readable = F.substring(F.regexp_replace(F.substring_index("file_key", "/", -1), "[^A-Za-z0-9.-]", "_"), 1, 100)
    name = F.concat(F.lit("bundle-"), readable, F.lit("-"), F.md5("file_key"), F.lit(".txt"))
    _write_from_tasks(files.withColumn("name", name), root, ["folder"])


def write_copies(rows: DataFrame, target: str) -> None:
    """Writes the ``value`` of every raw row as a text file of its own, in
    ``folder=<patient folder>/file=<file name>/copy=<load time and hash>``.
    Nothing is shuffled, so a folder with many rows is written by many tasks."""
    levels = ["folder", "file", "copy"]
    placed = rows.select(
        folder_of_key(F.col("file_key")).alias("folder"),
        F.substring_index("file_key", "/", -1).alias("file"),
        F.concat_ws("-", F.date_format("loaded_at", "yyyyMMddHHmmss"), "content_md5").alias("copy"),
        "value",
    )
    root = _local_folder(rows.sparkSession, target)
    if root is None:
        placed.write.partitionBy(*levels).text(target)
    else:
        _write_from_tasks(placed.withColumn("name", F.lit("bundle.txt")), root, levels)


def write_ndjson(raw: DataFrame, target: str) -> DataFrame:
    """Writes the lines of every bundle that has entries as a table and as a file
    of one line per entry. Returns the lines, one a row."""
    bundles.entry_lines(raw).write.parquet(f"{target}/table")
    table = raw.sparkSession.read.parquet(f"{target}/table")
    write_copies(table.withColumn("value", F.array_join("lines", "\n")), f"{target}/files")
    return bundles.numbered_lines(table)


def write_redacted(raw: DataFrame, target: str) -> DataFrame:
    """Writes the redacted bundles as a table and, ready for upload in place
    of the originals, as files. Returns the table."""
    bundles.deidentify_patients(raw).write.parquet(f"{target}/table")
    table = raw.sparkSession.read.parquet(f"{target}/table")
    write_copies(table.withColumn("value", F.to_json("bundle")), f"{target}/files")
    return table


def publish_patient_folders(
    rows: DataFrame,
    target: str,
    receipts_path: str,
    bucket: str,
    now: dt.datetime,
    transform: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Writes the latest copy of every file under its folder, appends the
    receipts and returns them. ``transform`` may rewrite the parsed bundle
    before it is written (for example ``bundles.deidentify_bundle``). A text
    that doesn't parse can't be rewritten, so it is then withheld."""
    copies = latest_copies(rows)
    # Every key is published and its latest copy has its latest load time, so the
    # receipts need no texts.
    published = rows.where(F.col("file_key").startswith(PATIENT_PREFIX)).select("file_key", "loaded_at", folder_of_key(F.col("file_key")).alias("folder"))
    if transform is not None:
        parsed = copies.withColumn("bundle", parse_bundle_text(F.col("bundle_data"))).where(F.col("bundle").isNotNull())
        published = copies = parsed.withColumn("bundle_data", F.to_json(transform(F.col("bundle"))))
    write_files(copies.withColumnRenamed("bundle_data", "value"), target)
    made = receipts(published, bucket, now)
    made.write.mode("append").parquet(receipts_path)
    return made
