"""A quality classifier: a factorisation machine over words and structure.

A document's features are its distinct words, hashed into ``BUCKETS`` buckets,
statistics of its structure (lengths, symbols, capitals, digits, lines,
variety) and its recorded number of characters. The machine adds to a linear
score the interaction of every pair of features, each the product of two short
vectors. The sum over all pairs is half of (the sum's square minus the squares'
sum), so scoring takes time in proportion to the document's words.

It is fitted by Adagrad on at most ``MAX_LABELLED`` labelled documents, chosen
by a hash of their id, and then scores every whole text where it lies.

Defined results: null counts as empty, and an empty text is scored by its
structure; labels that are null don't count; with labels of one kind only, or
none, every score is their smoothed share; repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.llm.tables import GAP, whole_text

BUCKETS = 1 << 16
FACTORS = 8
MAX_LABELLED = 10_000
EPOCHS = 6
BATCH = 64
N_STATISTICS = 9


def features(docs: DataFrame, keep: Column, text_column: str = "text", chars_column: str | None = None) -> DataFrame:
    """``keep`` as ``doc`` with ``words`` (buckets of its distinct words) and
    ``statistics``, each about 0 to 1."""
    chars = F.coalesce(F.col(chars_column).cast("double"), F.lit(0.0)) if chars_column else F.lit(0.0)
    df = docs.select(keep.alias("doc"), whole_text(text_column).alias("_text"), chars.alias("_recorded"))
    df = df.withColumn("_all", F.array_remove(F.split("_text", GAP, -1), ""))
    df = df.withColumn("words", F.array_distinct(F.transform("_all", lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))))
    n, chars = F.greatest(F.size("_all"), F.lit(1)), F.greatest(F.length("_text"), F.lit(1))

    def share(characters: str) -> Column:
        return F.regexp_count("_text", F.lit(characters)) / chars

    statistics = [
        F.log1p(F.size("_all")) / 12, F.least(chars / n / 12, F.lit(1.0)), F.size("words") / n,
        F.least(share("[#*$%&|<>]") * 4, F.lit(1.0)), share("[A-Z]"), share("[0-9]"), F.least(share("[!?]") * 4, F.lit(1.0)),
        F.least(share("\n") * 20, F.lit(1.0)), F.log1p(F.greatest("_recorded", F.lit(0.0))) / 15,
    ]
    return df.select("doc", "words", F.array(*[s.cast("double") for s in statistics]).alias("statistics"))


@dataclass
class FactorisationMachine:
    """Weights and factors of the buckets, then of the statistics."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def sums(self, words: np.ndarray, offsets: np.ndarray, statistics: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per document: the scale of its word features, the linear score, the
        factors' sum and the sum of their squares."""
        counts = np.diff(offsets)
        scale = 1 / np.sqrt(np.maximum(counts, 1)).astype(np.float32)
        rows = np.repeat(np.arange(len(counts)), counts)
        of_words = np.empty((len(counts), 2 * FACTORS + 1), np.float32)
        for f in range(FACTORS):
            v = self.factors[words, f]
            of_words[:, f] = np.bincount(rows, v, len(counts)) * scale
            of_words[:, FACTORS + f] = np.bincount(rows, v * v, len(counts)) * scale**2
        of_words[:, -1] = np.bincount(rows, self.weights[words], len(counts)) * scale
        own_weights, own_factors = self.weights[BUCKETS:], self.factors[BUCKETS:]
        linear = of_words[:, -1] + statistics @ own_weights
        total = of_words[:, :FACTORS] + statistics @ own_factors
        squares = of_words[:, FACTORS:-1] + statistics**2 @ own_factors**2
        return scale, linear, total, squares

    def score(self, words: np.ndarray, offsets: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        _, linear, total, squares = self.sums(words, offsets, statistics)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + 0.5 * (total**2 - squares).sum(1), -30, 30)))


def fitted(words: list[np.ndarray], statistics: np.ndarray, labels: np.ndarray, seed: int = 0) -> FactorisationMachine:
    """A machine fitted to labelled documents (1 good, 0 bad). Both kinds
    weigh the same in all, however rare bad documents are."""
    rng, size = np.random.default_rng(seed), BUCKETS + N_STATISTICS
    good = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(good / (1 - good))), np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32))
    if len(set(labels.tolist())) < 2:
        return model
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    model.bias = 0.0
    model.factors = rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32)
    seen_w, seen_v, seen_b = np.full(size, 1e-4, np.float32), np.full((size, FACTORS), 1e-4, np.float32), 1e-4
    statistic_ids = np.arange(BUCKETS, size)
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            part = order[at : at + BATCH]
            flat = np.concatenate([words[k] for k in part])
            counts = np.array([len(words[k]) for k in part])
            own = statistics[part].astype(np.float32)
            scale, linear, total, squares = model.sums(flat, np.concatenate([[0], np.cumsum(counts)]), own)
            score = 1 / (1 + np.exp(-np.clip(model.bias + linear + 0.5 * (total**2 - squares).sum(1), -30, 30)))
            error = ((score - labels[part]) * weight[part] / len(part)).astype(np.float32)
            ids = np.concatenate([flat, np.tile(statistic_ids, len(part))])
            rows = np.concatenate([np.repeat(np.arange(len(part)), counts), np.repeat(np.arange(len(part)), N_STATISTICS)])
            values = np.concatenate([np.repeat(scale, counts), own.ravel()])
            touched, place = np.unique(ids, return_inverse=True)
            step = error[rows] * values
            grad_w = np.bincount(place, step, len(touched)).astype(np.float32) + 1e-5 * model.weights[touched]
            grad_v = np.stack([np.bincount(place, step * (total[rows, f] - values * model.factors[ids, f]), len(touched)) for f in range(FACTORS)], 1).astype(np.float32)
            seen_w[touched] += grad_w**2
            seen_v[touched] += grad_v**2
            seen_b += float(error.sum()) ** 2
            model.weights[touched] -= 0.1 * grad_w / np.sqrt(seen_w[touched])
            model.factors[touched] -= 0.02 * grad_v / np.sqrt(seen_v[touched])
            model.bias -= 0.1 * float(error.sum()) / seen_b**0.5
    return model


def trained(docs: DataFrame, labels: DataFrame, chars_column: str | None = None) -> FactorisationMachine:
    """A machine fitted to ``docs`` (doc_id, text) by ``labels`` (doc_id, quality)."""
    chosen = labels.where("quality IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MAX_LABELLED)
    # At most MAX_LABELLED ids are sent to the scan of the texts.
    columns = ["doc_id", "text"] + ([chars_column] if chars_column else [])
    rows = docs.select(*columns).join(F.broadcast(chosen), "doc_id")
    table = features(rows, F.struct("doc_id", "quality"), chars_column=chars_column).orderBy("doc.doc_id").toArrow()
    doc = table.column("doc").combine_chunks()
    labels_found = np.array(pa.compute.struct_field(doc, "quality").to_pylist(), np.float32)
    words = [np.array(w, np.int64) for w in table.column("words").to_pandas()]
    statistics = np.array(table.column("statistics").to_pylist(), np.float32).reshape(-1, N_STATISTICS)
    return fitted(words, statistics, labels_found)


def scored(docs: DataFrame, model: FactorisationMachine, chars_column: str | None = None) -> DataFrame:
    """doc_id and score of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, statistics = batch.column("words"), batch.column("statistics")
            offsets = words.offsets.to_numpy()
            own = statistics.flatten().to_numpy().reshape(-1, N_STATISTICS).astype(np.float32)
            found = model.score(words.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0], own)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.astype(np.float64))], names=["doc_id", "score"])

    rows = features(docs, F.col("doc_id"), chars_column=chars_column).withColumnRenamed("doc", "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, score double")
