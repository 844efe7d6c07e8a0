"""Mixing sources to target weights by capped water-filling.

Every source has a weight and a size in words. Its target is its weighted
share of the whole mix, but never more than ``max_epochs`` times its size.
What capped sources can't take is dealt out again by weight until no source is
above its cap. A source is then repeated as a whole ``floor(target / size)``
times; the rest of its target is met by a seeded part of its documents.

That part is chosen by a hash of the document's id. The ids fall into
``BINS`` bins, and the source takes its first bins, up to the boundary nearest
to the missing words. So one aggregate over (source, bin) settles every
source, however large, and a document's copies depend on its id and source
alone: a rerun takes the same documents.

Defined results: a null source is a source of its own and ranks last; a null
or empty text has size 0; a source without words has target 0 and no copies;
repeated rows are dealt with alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestack.llm.tables import WORD, saved, whole_text
from carestack.operators.ranking import global_rank

# Parts a source's documents are dealt into; the mix is exact up to half a part.
BINS = 4096


def word_count(text: str | Column) -> Column:
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("bigint")


def _bin(id_column: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(BINS)).cast("int")


def cycled_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``sources`` (one row per source) with a ``weight``: the values of
    ``cycle`` in turn over the sources by code point, null last."""
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()], "position")
    values = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.withColumn("weight", F.element_at(values, F.pmod(F.col("position") - 1, F.lit(len(cycle))).cast("int") + 1)).drop("position")


def water_level(sources: DataFrame, max_epochs: float, total: float) -> float:
    """The number of words per unit of weight at which all targets add up to
    ``total``. Each round clamps the sources above their cap and spreads what
    is left over the others; the clamped set only grows, so the rounds end."""
    cap, level = F.col("source_size") * F.lit(float(max_epochs)), 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        taken, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            return level
        if (raised := (total - (taken or 0.0)) / free) <= level:
            return level
        level = raised


def mixing_plan(docs: DataFrame, cycle: Sequence[float], max_epochs: float = 3.0, seed: int = 0, id_column: str = "doc_id", source_column: str = "source", size: Column | None = None) -> DataFrame:
    """One row per source: source, source_size, weight, target, whole (copies
    of every document) and cut (documents in bins below it get one more)."""
    words = word_count("text") if size is None else size
    rows = docs.select(F.col(source_column).alias("source"), _bin(id_column, seed).alias("bin"), words.alias("size"))
    bins = saved(rows.groupBy("source", "bin").agg(F.sum("size").alias("size")), "mix-bins")
    sources = saved(cycled_weights(bins.groupBy("source").agg(F.sum("size").alias("source_size")), cycle), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, max_epochs, float(total))
    target = F.least(F.col("weight") * F.lit(level), F.col("source_size") * F.lit(float(max_epochs)))
    planned = sources.withColumn("target", target)
    planned = planned.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    planned = planned.withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
    # A source has at most BINS rows here, whatever its number of documents.
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    ends = bins.select(F.col("source").alias("_source"), "bin", (upto - F.col("size") / 2).alias("middle"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    cuts = planned.join(ends, same).where("middle <= missing").groupBy("_source").agg((F.max("bin") + 1).alias("cut"))
    cut = F.when(F.col("missing") > 0, F.coalesce("cut", F.lit(0))).otherwise(0)
    return saved(planned.join(cuts, same, "left").select("source", "source_size", "weight", "target", "whole", cut.alias("cut")), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 0, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """A row per document: ``doc`` (its columns), ``mix`` (its source's row of
    the plan) and ``copies``, how often the mix takes it."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_column).alias("_source"), _bin(id_column, seed).alias("_bin"))
    mix = plan.select(F.struct("*").alias("mix"))
    joined = rows.join(mix, F.col("_source").eqNullSafe(F.col("mix.source")), "inner")
    copies = F.col("mix.whole") + (F.col("_bin") < F.col("mix.cut")).cast("int")
    return joined.select("doc", "mix", copies.alias("copies"))


def mixed(docs: DataFrame, cycle: Sequence[float], max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as the mix takes it."""
    taken = with_copies(docs, mixing_plan(docs, cycle, max_epochs, seed), seed).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
