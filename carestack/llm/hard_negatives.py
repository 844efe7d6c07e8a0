r"""Hard negatives by threshold joins over an inverted index.

An anchor's positives are its most similar vectors of the same label. Its hard
negatives are vectors of other labels that are nearly as similar as a positive,
yet not more: their scores lie in a window below the positive's score.

Both are found by asking for all vectors whose inner product with the anchor
reaches a threshold:

- Dimensions are ordered by their weight, so that a vector's last dimensions
  hold little of its length. By Cauchy-Schwarz a pair can't gain more from them
  than the product of both rests' norms.
- The inverted index leaves out a vector's last dimensions as soon as their norm
  alone can't carry any anchor over its threshold.
- Partial scores are summed over the indexed dimensions. A pair is dropped if the
  rests' norms can't lift it over the threshold. Only pairs that are left are
  scored to the end.
- Thresholds start high and are lowered for the anchors whose windows aren't full
  yet, down to the window's own end. So nothing is missed.

Vectors lie in blocks of a fixed size, and groups of anchors meet every block in
a task of its own. A block hands on no more than fills the windows, whatever the
number of matches, copies or rows of one label.

Components are scaled and rounded down to whole numbers, so scores are exact and
don't depend on the order of summing. Equal scores rank by the smaller id.

Defined results: rows with a null label or vector, or with a component that is
null or not finite, take no part; a shorter vector counts as ending in zeros;
repeated rows are rows like others, though never their own partners; an anchor
without positives or negatives gives no rows, and so does an empty table. Other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestack.llm.tables import saved

VECTORS_IN_BLOCK = 65_536
# Anchors are dealt to this many tasks a block, more if groups grow too large.
GROUPS, ANCHORS_IN_GROUP = 8, 65_536
ANCHORS_AT_ONCE = 64
# The number of indexed dimensions is a multiple of this.
STEP = 8
# Thresholds as shares of the greatest score that the norms allow.
SHARES = (0.5, 0.35, 0.2, 0.0, -1.0)
MATCHES = "anchor_id bigint, place int, matches array<struct<score:bigint,vec_id:bigint>>"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the whole-numbered components ``x`` of all usable
    rows, all of one length."""
    x = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(math.inf)))
    rows = vectors.where(usable).select("vec_id", "label", F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("x"))))


def rest_norms(vectors: np.ndarray) -> np.ndarray:
    """The norm of what is left of each vector from every dimension on."""
    squares = np.cumsum((vectors**2)[:, ::-1], 1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(vectors), 1))]))


class Index:
    """An inverted index over a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors**2).sum(0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.rests = rest_norms(self.vectors)
        self.longest = self.rests[:, 0].max(initial=0)

    def indexed(self, rests: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """How many dimensions of each vector have to be indexed: from there on,
        its rest can't carry any anchor over its threshold."""
        width = self.vectors.shape[1]
        if (thresholds <= 0).any():
            return np.full(len(self.vectors), width)
        with np.errstate(divide="ignore"):
            needed = (thresholds[:, None] / rests).min(0) * (1 - 1e-9)
        steps = np.append(np.arange(0, width, STEP), width)
        return steps[np.argmax(self.rests[:, steps] < needed[steps], 1)]

    def reaching(self, anchors: np.ndarray, thresholds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(anchor, vector, score) of all pairs that score at least the
        anchor's threshold, as places in both blocks."""
        anchors = anchors[:, self.order]
        rests = rest_norms(anchors)
        lengths = self.indexed(rests, thresholds)
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            partial = anchors[:, :length] @ self.vectors[rows, :length].T
            # Scores are whole numbers, so half of one covers rounding.
            a, v = np.nonzero(partial + np.outer(rests[:, length], self.rests[rows, length]) >= thresholds[:, None] - 0.5)
            score = partial[a, v] + np.einsum("ij,ij->i", anchors[a, length:], self.vectors[rows[v], length:])
            hit = score >= thresholds[a]
            yield a[hit], rows[v[hit]], score[hit]


def fill_windows(index: Index, vec_ids: np.ndarray, labels: np.ndarray, anchors: list[dict], same_label: bool, size: int) -> Iterator[dict]:
    """For every window (low, high) of every anchor the ``size`` best vectors
    of the block in it, of the anchor's label or of other ones."""
    waiting = {(k, place): tuple(w.values()) for k, a in enumerate(anchors) for place, w in enumerate(a["windows"])}
    norms = np.array([np.linalg.norm(a["x"]) for a in anchors]) * index.longest
    for share in SHARES:
        places = sorted({k for k, _ in waiting})
        if not places:
            return
        ends = {k: min(low for (a, _), (low, _) in waiting.items() if a == k) for k in places}
        thresholds = np.array([max(ends[k], norms[k] * share - 1) for k in places])
        found = [np.concatenate(part) for part in zip(*index.reaching(np.array([anchors[k]["x"] for k in places]), thresholds))]
        a, v, score = found or [np.zeros(0, int)] * 3
        own = np.array([anchors[k]["label"] for k in places])[a] == labels[v]
        fits = (own == same_label) & (np.array([anchors[k]["anchor_id"] for k in places])[a] != vec_ids[v])
        a, v, score = a[fits], v[fits], score[fits]
        ranked = np.lexsort((vec_ids[v], -score, a))
        a, v, score = a[ranked], v[ranked], score[ranked]
        edges = np.searchsorted(a, np.arange(len(places) + 1))
        for n, k in enumerate(places):
            scores, ids = score[edges[n] : edges[n + 1]], vec_ids[v[edges[n] : edges[n + 1]]]
            for place in [p for j, p in waiting if j == k]:
                low, high = waiting[k, place]
                first = np.searchsorted(-scores, -high)
                best = [(int(s), int(i)) for s, i in zip(scores[first : first + size], ids[first : first + size]) if s >= low]
                if len(best) == size or share == SHARES[-1] or thresholds[n] <= low:
                    del waiting[k, place]
                    if best:
                        yield {"anchor_id": anchors[k]["anchor_id"], "place": place, "matches": [{"score": s, "vec_id": i} for s, i in best]}


def best_matches(vectors: DataFrame, anchors: DataFrame, same_label: bool, size: int) -> DataFrame:
    """The ``size`` best vectors for every window (low, high) in ``windows`` of
    the (anchor_id, label, x, windows) rows: anchor_id, the window's place and
    the matches, best first."""
    blocks = max(1, math.ceil(vectors.count() / VECTORS_IN_BLOCK))
    groups = max(GROUPS, math.ceil(anchors.count() / ANCHORS_IN_GROUP))
    packed = vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "label", "x")).alias("rows"))
    packed = packed.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    dealt = anchors.withColumn("group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int"))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))

    def search(block: pa.Table, group: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(group):
            rows = block.column("rows").combine_chunks().flatten()
            vec_ids, labels = (rows.field(c).to_numpy() for c in ("vec_id", "label"))
            index = Index(rows.field("x").flatten().to_numpy().reshape(len(rows), -1))
            asked = group.to_pylist()
            for at in range(0, len(asked), ANCHORS_AT_ONCE):
                found += fill_windows(index, vec_ids, labels, asked[at : at + ANCHORS_AT_ONCE], same_label, size)
        match = pa.struct([("score", pa.int64()), ("vec_id", pa.int64())])
        return pa.Table.from_pylist(found, pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("matches", pa.list_(match))]))

    found = packed.groupBy("block", "group").cogroup(dealt.groupBy("block", "group")).applyInArrow(search, MATCHES)
    ranked = F.array_sort(
        F.flatten(F.collect_list("matches")),
        lambda a, b: F.when(a["score"] != b["score"], F.signum(b["score"] - a["score"])).otherwise(F.signum(a["vec_id"] - b["vec_id"])).cast("int"),
    )
    return found.groupBy("anchor_id", "place").agg(F.slice(ranked, 1, size).alias("matches"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """One row per anchor, positive and hard negative, with both scores and the
    negative's rank. ``anchors`` holds the vec_id of every anchor. A hard
    negative scores at least ``least_percent`` of the positive's score, and not
    more than it."""
    rows = saved(whole_vectors(vectors, scale), "vectors")
    asked = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").withColumnRenamed("vec_id", "anchor_id")
    anywhere = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    alike = saved(best_matches(rows, asked.withColumn("windows", anywhere), True, positives), "positives").drop("place")
    scores = F.transform("matches", lambda m: m["score"].cast("double"))
    windows = F.transform(scores, lambda s: F.struct(F.ceil(s * least_percent / 100).cast("double").alias("low"), s.alias("high")))
    others = best_matches(rows, asked.join(alike, "anchor_id").withColumn("windows", windows).drop("matches"), False, negatives)
    pairs = alike.select("anchor_id", F.posexplode("matches").alias("place", "positive")).join(others, ["anchor_id", "place"])
    ranked = pairs.select("anchor_id", "positive", F.posexplode("matches").alias("rank", "negative"))
    return ranked.select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("rank") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"),
    )
