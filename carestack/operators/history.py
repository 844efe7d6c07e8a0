"""Full history of patient records as dated versions.

Every load that holds a patient makes a version, valid from that load's time
until the patient's next one. The stored table keeps what decided between
several copies of one load, so later loads can be added in any order and give
what a build from all loads gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestack.operators.incremental import ORDER_COLUMN, latest_by_key
from carestack.operators.staging import patient_copies

COPY = "copy"


def patient_versions(res: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """One row per patient and load time, from the rows of
    ``explode_resources`` and the versions stored ``earlier``."""
    copies = patient_copies(res).withColumnRenamed(ORDER_COLUMN, COPY)
    if earlier is not None:
        copies = earlier.unionByName(copies)
    return latest_by_key(copies, ["id", "loaded_at"], F.col(COPY))


def with_validity(versions: DataFrame) -> DataFrame:
    """The versions with ``valid_to``, the time of the patient's next one. The
    window of one patient holds a row per load, however often a load repeats it."""
    following = F.lead("loaded_at").over(Window.partitionBy("id").orderBy("loaded_at"))
    return versions.withColumn("valid_to", following)


def dated(versions: DataFrame) -> DataFrame:
    """The versions with their time of validity, as reports read them."""
    if "valid_to" not in versions.columns:
        versions = with_validity(versions)
    fields = [c for c in versions.columns if c not in ("loaded_at", "valid_to", COPY)]
    rows = versions.select(*fields, F.col("loaded_at").alias("valid_from"), "valid_to")
    return rows.withColumn("is_current", F.col("valid_to").isNull())
