"""Keep-the-latest, incremental filter, upsert and schema sync for staging
tables on plain Parquet.

Parquet has no ``MERGE INTO``, so an upsert is an anti-join plus a union,
written to a new directory (see ``carestack.plans.warehouse``). Picking the
latest copy per key uses ``max_by`` in a grouped aggregate instead of a
``row_number`` window: the aggregate combines copies map-side, so a key that
holds a large share of all rows (a patient re-exported all through the load
span) is reduced inside each map task before the shuffle instead of being
sorted in one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order that decides which copy of a resource is the latest; content_md5
# breaks the remaining ties so the pick never depends on partitioning.
COPY_ORDER = ["loaded_at", "file_key", "position", "content_md5"]
ORDER_COLUMN = "_copy_order"

# High-water mark used when the target table is empty.
EMPTY_TABLE_MARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def copy_order() -> Column:
    """Ordering struct of a resource copy, to be carried as ``ORDER_COLUMN``."""
    return F.struct(*[F.col(c) for c in COPY_ORDER]).alias(ORDER_COLUMN)


def latest_by_key(df: DataFrame, key: str | list[str], order: Column | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (by default the
    ``ORDER_COLUMN`` struct carried by ``df``, which is dropped)."""
    keys = [key] if isinstance(key, str) else list(key)
    order = F.col(ORDER_COLUMN) if order is None else order
    payload = [c for c in df.columns if c not in keys and c != ORDER_COLUMN]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload]).select(
        *[c for c in df.columns if c != ORDER_COLUMN]
    )


def first_by_key(df: DataFrame, key: str | list[str], order: Column) -> DataFrame:
    """One row per key: the one with the least ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), order).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload]).select(*df.columns)


def high_water_mark(target: DataFrame, column: str = "loaded_at") -> dt.datetime:
    """Greatest ``column`` of ``target``, or 1900-01-01 UTC when it is empty.

    Returned as a Python value so that the filter built from it is a literal
    and reaches the Parquet scan as a pushed filter (row groups skipped by
    their statistics).
    """
    mark = target.agg(F.max(column).alias("m")).first()["m"]
    if mark is None:
        return EMPTY_TABLE_MARK
    return mark


def incremental_filter(raw: DataFrame, target: DataFrame) -> DataFrame:
    """Raw rows loaded strictly after the target's latest ``loaded_at``."""
    mark = high_water_mark(target)
    return raw.where(F.col("loaded_at") > F.lit(mark)).select(
        "file_key", "loaded_at", "content_md5", F.lit(mark).cast("timestamp").alias("mark")
    )


def changed_rows(delta: DataFrame, target: DataFrame) -> DataFrame:
    """The rows of ``delta`` that ``target`` doesn't hold exactly so."""
    row = F.sha2(F.to_json(F.struct(*delta.columns)), 256).alias("_row")
    return delta.select("*", row).join(align_to(target, delta).select(row), "_row", "left_anti").drop("_row")


def replace_parts(target: DataFrame, delta: DataFrame, owners: DataFrame, owner_column: str) -> DataFrame:
    """``target`` where every owner among ``owners`` (one column of ids) has
    just its rows of ``delta``. A claim that came again with fewer lines loses
    the others."""
    again = owners.toDF(owner_column).distinct()
    return align_to(target, delta).join(again, owner_column, "left_anti").select(*delta.columns).unionByName(delta)


def dedupe_delta(delta: DataFrame, key: str = "id") -> DataFrame:
    """Within a delta, keep the latest copy of a repeated key.

    Staging rows carry only ``loaded_at`` of the copy; the remaining columns
    (as text) break ties so the pick is deterministic.
    """
    first = [F.col("loaded_at")] if "loaded_at" in delta.columns else []
    others = [c for c in delta.columns if c not in (key, "loaded_at")]
    order = F.struct(*first, *[F.col(c).cast("string") for c in others])
    return latest_by_key(delta, key, order)


def merge_upsert(target: DataFrame, delta: DataFrame, key: str = "id") -> DataFrame:
    """Target rows whose key is not in the delta, plus the delta's latest
    row per key. Nothing is deleted, and replaying a delta changes nothing."""
    latest = dedupe_delta(delta, key)
    kept = target.join(latest.select(key), on=key, how="left_anti").select(*target.columns)
    return kept.unionByName(latest.select(*target.columns))


def merge_counts(target: DataFrame, delta: DataFrame, key: str = "id") -> DataFrame:
    """One row: ``rows_inserted`` (delta keys new to the target) and
    ``rows_updated`` (delta keys already in the target)."""
    keys = delta.select(key).where(F.col(key).isNotNull()).distinct()
    matched = keys.join(target.select(key).distinct().withColumn("_hit", F.lit(1)), on=key, how="left")
    return matched.agg(
        F.count_if(F.col("_hit").isNull()).cast("bigint").alias("rows_inserted"),
        F.count_if(F.col("_hit").isNotNull()).cast("bigint").alias("rows_updated"),
    )


def align_to(table: DataFrame, like: DataFrame) -> DataFrame:
    """``table`` with exactly the columns of ``like``, in its order and
    types: shared columns are cast (values that do not cast become NULL),
    new columns are NULL and columns missing from ``like`` are dropped."""
    present = set(table.columns)
    cols = []
    for field in like.schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return table.select(*cols)


def sync_schema(target: DataFrame, delta: DataFrame, key: str = "id") -> DataFrame:
    """Upsert ``delta`` into ``target`` after moving the target to the
    delta's schema."""
    return merge_upsert(align_to(target, delta), delta, key)
