"""Spark session settings the jobs rely on, and the shared scratch folder.

On a cluster the session comes from the platform; ``configure`` only sets
what the jobs need (UTC session time, adaptive execution with skew handling)
and leaves everything else alone. ``scratch_dir`` hands out folders under the
cluster's ``spark.checkpoint.dir`` so that intermediate tables are written to
shared storage, never to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings every job relies on.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


# Rows that a Parquet scan holds at once. A bundle takes up to some megabytes, so
# Spark's default of 4,096 rows can fill an executor.
READ_BATCH_ROWS = 128


def suit_bundles(spark: SparkSession) -> None:
    """Makes the session's Parquet scans hold few rows at a time, and keeps parsed
    bundles whole in the files. A session that already reads smaller batches keeps
    them.

    By default Spark looks for members that many values share and stores them in
    columns of their own. Bundles and resources are mostly read as a whole, so taking
    them apart and putting them together again costs far more than parsing them."""
    name = "spark.sql.parquet.columnarReaderBatchSize"
    if int(spark.conf.get(name)) > READ_BATCH_ROWS:
        spark.conf.set(name, str(READ_BATCH_ROWS))
    spark.conf.set("spark.sql.variant.inferShreddingSchema", "false")


def local_session(app: str = "carestack", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("CARESTACK_DRIVER_MEMORY", "16g"))
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


# Independent steps that a job hands to Spark at a time.
STEPS_AT_ONCE = 6


def run_together(steps: Iterable[Callable[[], T]]) -> list[T]:
    """The results of independent ``steps``, in their order. Several run at a time,
    so that the last tasks of one step don't leave the cores idle."""
    with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        return [found.result() for found in [pool.submit(inheritable_thread_target(step)) for step in steps]]


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. Where it is unset, a fresh local
    folder is set, but only on a single machine: on a cluster, executors could
    not read what the driver's own folder holds."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="carestack-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", current)
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
