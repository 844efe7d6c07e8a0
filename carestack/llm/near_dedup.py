"""Near duplicates by BagMinHash, banding and exact multiset overlap.

Two documents are linked if their multisets of five-word shingles overlap by at
least ``SIMILARITY`` (the sum of the smaller counts over that of the larger
ones). A class is what links connect.

*Signatures.* Each shingle runs Poisson processes over its weight, the number
of times it occurs. The weight axis is cut into the intervals (0,1], (1,2],
(2,4], (4,8] and so on; each has a process of its own whose rate is the
interval's length, and every point falls on one of the registers and on one
whole weight in the interval. Points up to the document's count are its own. A
register keeps its earliest point, so two documents agree in it with exactly the
probability of their overlap, whatever the counts. A process is followed only
while its next point could still come first in some register.

*Candidates.* ``BANDS`` bands of ``ROWS`` registers put documents into buckets.
Pairs of a bucket aren't listed: copies of one page may fill it by the
thousands. Of copies with different edits, those with few edits are like most
others. They meet the most documents in their buckets, so that sum ranks the
members. A bucket's members are dealt into ``SHARES`` shares, and each share puts
up its highest ranking member and one that a hash picks. Every member of the
bucket is compared with those, which settles most of a large bucket at a cost in
proportion to its size. Signatures drop the pairs that are clearly apart, and the
rest are verified on the whole texts.

*Crowded buckets.* Where members were left uncompared and links haven't joined
all of them, the missing links are found by rare shingles. Shingles are ordered
by how many texts have them. If two texts overlap enough, the first one they
share comes early in both: among the rarest fifth of the longer text and the
rarest ninth of the shorter. Texts of different classes that meet there are
verified too, and links between classes join them.

Defined results: texts that are equal word by word are in one class; a document
of one to four words has them all as its only shingle; one without words is
alone; null ids can't be told apart and are one document; repeated rows are
copies; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from carestack.llm.components import connected
from carestack.llm.tables import GAP, saved, sent_if_few, whole_text

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 4
SHARES = 4
REGISTERS = BANDS * ROWS
# Agreement of registers under which a pair is clearly apart: four standard
# deviations below SIMILARITY.
CLEARLY_APART = 0.64
# Words that are worked on at once; a longer document is worked on alone.
WORDS_AT_ONCE = 500_000
# Keeps rounding from excluding a pair that overlaps by just SIMILARITY.
SLACK = 1e-6
U = np.uint64


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output."""
    x = (x ^ (x >> U(33))) * U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U(33))


def shingles(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of several documents, given their words' hashes:
    shingle hash, document number and count."""
    sizes = np.diff(offsets)
    docs = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(offsets[1:], sizes) - np.arange(len(words))
    taken = np.zeros(len(words), U)
    for k in range(SHINGLE):
        inside = np.flatnonzero(left > k)
        taken[inside] = mixed_bits(taken[inside] * U(31) + words[inside + k] + U(k))
    first = left == np.repeat(sizes, sizes)
    starts = (left >= SHINGLE) | first
    hashes, docs = taken[starts], docs[starts]
    _, at, counts = np.unique(hashes ^ mixed_bits(docs.astype(U) + U(1)), return_index=True, return_counts=True)
    return hashes[at], docs[at], counts


def signatures(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of REGISTERS times per document; infinite without words."""
    hashes, docs, counts = shingles(words, offsets)
    n = len(offsets) - 1
    registers = np.full(n * REGISTERS, np.inf)
    seeds, low, rate, of, weight = [hashes], [np.zeros(len(hashes), np.int64)], [np.ones(len(hashes))], [docs], [counts]
    level = 1
    while (more := counts > level).any():
        seeds.append(mixed_bits(hashes[more] + U(level)))
        low.append(np.full(more.sum(), level))
        rate.append(np.full(more.sum(), float(level)))
        of.append(docs[more])
        weight.append(counts[more])
        level *= 2
    seed, low, rate, of, weight = map(np.concatenate, (seeds, low, rate, of, weight))
    time, turn = np.zeros(len(seed)), 0
    while len(seed):
        turn += 1
        one = mixed_bits(seed + U(2 * turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        two = mixed_bits(one + seed)
        time = time - np.log(((one >> U(11)).astype(np.float64) + 1) / 2.0**53) / rate
        register = ((two >> U(32)) * U(REGISTERS) >> U(32)).astype(np.int64)
        at = low + 1 + ((two & U(0xFFFFFFFF)).astype(np.float64) / 2.0**32 * rate).astype(np.int64)
        own = at <= weight
        np.minimum.at(registers, of[own] * REGISTERS + register[own], time[own])
        going = time < registers.reshape(n, REGISTERS).max(1)[of]
        seed, low, rate, of, weight, time = (x[going] for x in (seed, low, rate, of, weight, time))
    return registers.reshape(n, REGISTERS)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with a column of words' hashes: its rows, their words
    and offsets."""
    lists = batch.column("words")
    offsets, flat = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy().view(U)
    at = 0
    while at < len(batch):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + WORDS_AT_ONCE, "right")) - 1)
        yield batch.slice(at, upto - at), flat[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at]
        at = upto


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, key (equal for texts of equal words), buckets and sketch (a
    byte per register) of every document that has words."""
    words = F.array_remove(F.split(whole_text("text"), GAP, -1), "")
    rows = docs.select("doc_id", words.alias("_words"))
    rows = rows.select("doc_id", F.transform("_words", lambda w: F.xxhash64(w)).alias("words"), F.unhex(F.md5(F.array_join("_words", " "))).alias("key")).where(F.size("words") > 0)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, offsets in _parts(batch):
                found = signatures(flat, offsets).view(U)
                bands = np.zeros((len(part), BANDS), U)
                for row in range(ROWS):
                    bands = mixed_bits(bands * U(31) + found[:, row::ROWS] + np.arange(BANDS, dtype=U))
                sketch = (mixed_bits(found) & U(255)).astype(np.uint8)
                buckets = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.view(np.int64).ravel()))
                yield pa.record_batch([part.column("doc_id"), part.column("key"), buckets, pa.array([s.tobytes() for s in sketch], pa.binary())], names=["doc_id", "key", "buckets", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {kind}, key binary, buckets array<bigint>, sketch binary")


@F.pandas_udf(DoubleType())
def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, REGISTERS) for x in (a, b))
    return pd.Series((left == right).mean(1))


@lru_cache(maxsize=256)
def _counted(text: str) -> Counter:
    words = text.split(" ")
    return Counter(" ".join(words[k : k + SHINGLE]) for k in range(max(1, len(words) - SHINGLE + 1)))


@F.pandas_udf(DoubleType())
def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """The overlap of two texts' shingles, counting repeats."""
    found = []
    for x, y in zip(a, b):
        left, right = _counted(x), _counted(y)
        if len(left) > len(right):
            left, right = right, left
        both = sum(min(n, right[s]) for s, n in left.items() if s in right)
        found.append(both / (left.total() + right.total() - both))
    # The worker lives on, and other work needs its memory.
    _counted.cache_clear()
    return pd.Series(found, dtype=float)


def candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of different texts that may be linked, from their doc_id,
    buckets and sketch, and the members (bucket, doc_id) of crowded buckets,
    where some pairs weren't compared. ``central`` pairs hold the member of a
    bucket that meets the most others."""
    places = texts.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = saved(places.groupBy("bucket").count().where("count > 1"), "near-buckets")
    ranks = saved(places.join(shared, "bucket").groupBy("doc_id").agg(F.sum("count").alias("rank"), F.collect_list("bucket").alias("buckets")), "near-ranks")
    members = ranks.join(texts.select("doc_id", "sketch"), "doc_id").select(F.explode("buckets").alias("bucket"), "rank", "doc_id", "sketch")
    members = saved(members, "near-members")
    member = F.struct("rank", "doc_id", "sketch")
    chosen = members.groupBy("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))).agg(F.max_by(member, F.struct("rank", "doc_id")).alias("x"), F.max_by(member, F.struct(F.xxhash64("doc_id", "bucket"), "doc_id")).alias("y"))
    chosen = saved(chosen.select("bucket", F.explode(F.array_distinct(F.array("x", "y"))).alias("other")), "near-chosen")
    place = F.struct("other.rank", "other.doc_id")
    chosen = chosen.withColumn("central", place == F.max(place).over(Window.partitionBy("bucket")))
    pairs = members.join(chosen, "bucket").where(F.col("doc_id") != F.col("other.doc_id"))
    near = pairs.where(agreement("sketch", "other.sketch") >= CLEARLY_APART)
    near = near.select(F.least("doc_id", "other.doc_id").alias("a"), F.greatest("doc_id", "other.doc_id").alias("b"), "central")
    near = saved(near.groupBy("a", "b").agg(F.bool_or("central").alias("central")), "near-candidates")
    crowded = shared.join(chosen.groupBy("bucket").agg(F.count(F.lit(1)).alias("chosen")), "bucket").where("count > chosen + 1")
    return near, members.join(crowded, "bucket", "left_semi").select("bucket", "doc_id")


def rare_shingles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rarest shingles of the texts in ``ids`` (doc_id, class) that other
    texts have too: token, doc_id, class, size (the text's shingles) and rest
    (how many of them come from this one on). The second occurrence of a
    shingle in a text is a token of its own, and so on."""
    texts = sent_if_few(docs.select("doc_id", "text"), ids.select("doc_id"), "doc_id").dropDuplicates(["doc_id"])
    words = F.transform(F.array_remove(F.split(whole_text("text"), GAP, -1), ""), lambda w: F.xxhash64(w))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, offsets in _parts(batch):
                hashes, of, counts = shingles(flat, offsets)
                turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                token = mixed_bits(np.repeat(hashes, counts) + turn.astype(U))
                yield pa.record_batch([part.column("doc_id").take(pa.array(np.repeat(of, counts))), pa.array(token.view(np.int64))], names=["doc_id", "token"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    tokens = saved(texts.select("doc_id", words.alias("words")).mapInArrow(spread, f"doc_id {kind}, token bigint"), "near-tokens")
    counted = tokens.join(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts")), "token")
    ordered = counted.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("texts", "token"))).alias("tokens"), F.count(F.lit(1)).alias("size"))
    first = F.slice("tokens", 1, F.floor(F.col("size") * (1 - SIMILARITY) + SLACK).cast("int") + 1)
    places = ordered.select("doc_id", "size", F.posexplode(first).alias("at", "own")).where("own.texts > 1")
    return places.join(ids, "doc_id").select("own.token", "doc_id", "class", "size", (F.col("size") - F.col("at")).alias("rest"))


def missed(docs: DataFrame, crowded: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between classes (a, b) that crowded buckets may still hide, given
    the classes that other links make."""
    members = crowded.join(classes, F.col("doc_id") == F.col("node"), "left").select("bucket", "doc_id", F.coalesce("class", "doc_id").alias("class"))
    members = saved(members, "near-crowded")
    parted = members.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    ids = saved(members.join(parted, "bucket", "left_semi").select("doc_id", "class").distinct(), "near-parted")
    places = saved(rare_shingles(docs, ids), "near-places")
    # Members of a token's largest class aren't paired with each other.
    sizes = places.groupBy("token", "class").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("token").agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    places = saved(places.join(largest, "token").select("token", "doc_id", "class", "size", "rest", (F.col("class") != F.col("largest")).alias("other")), "near-meetings")
    x, y = places.where(F.col("rest") * (1 + SIMILARITY) >= 2 * SIMILARITY * F.col("size") - SLACK).alias("x"), places.alias("y")
    enough = F.least("x.rest", "y.rest") * (1 + SIMILARITY) >= SIMILARITY * (F.col("x.size") + F.col("y.size")) - SLACK
    meet = (F.col("x.token") == F.col("y.token")) & (F.col("x.class") != F.col("y.class")) & (F.col("x.size") <= F.col("y.size")) & enough
    pair = F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")
    pairs = x.where("other").join(y, meet).select(*pair).unionByName(x.where("not other").join(y.where("other"), meet).select(*pair))
    found = links(docs, pairs.distinct())
    a, b = (ids.select(F.col("doc_id").alias(c), F.col("class").alias(f"class_{c}")) for c in "ab")
    return found.join(a, "a").join(b, "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct()


def links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose whole texts overlap enough."""
    pairs = saved(pairs, "near-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    words = F.array_join(F.array_remove(F.split(whole_text("text"), GAP, -1), ""), " ")
    texts = sent_if_few(docs.select("doc_id", "text"), saved(ids, "near-ids"), "doc_id")
    texts = saved(texts.select("doc_id", words.alias("text")).dropDuplicates(["doc_id"]), "near-texts")
    left, right = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(overlap("text_a", "text_b") >= SIMILARITY).select("a", "b")


def near_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of its class, per document."""
    rows = saved(signed(docs), "near-signed")
    firsts = saved(rows.groupBy("key").agg(F.min("doc_id").alias("first")), "near-firsts")
    texts = rows.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    pairs, crowded = candidates(texts)
    # Copies of one text meet their central one first; other pairs are compared
    # only where that hasn't put them into one class.
    classes = saved(connected(links(docs, pairs.where("central").drop("central"))), "near-first-classes")
    a, b = (classes.select(F.col("node").alias(c), F.col("class").alias(f"class_{c}")) for c in "ab")
    apart = pairs.where("NOT central").join(a, "a", "left").join(b, "b", "left").where(F.coalesce("class_a", "a") != F.coalesce("class_b", "b"))
    known = classes.select(F.col("node").alias("a"), F.col("class").alias("b"))
    classes = connected(links(docs, apart.select("a", "b")).unionByName(known))
    joined = connected(missed(docs, crowded, classes)).select(F.col("node").alias("part"), F.col("class").alias("whole"))
    found = rows.select("doc_id", "key").join(firsts, "key").select("doc_id", "first")
    found = found.join(classes, F.col("first") == F.col("node"), "left").select("doc_id", F.coalesce("class", "first").alias("part"))
    found = found.join(joined, "part", "left").select(F.col("doc_id").alias("_id"), F.coalesce("whole", "part").alias("class_id")).distinct()
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("_id"), "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents without near copies: one of every class. Rows that share
    a doc_id are one document and stay together."""
    classes = saved(near_classes(docs), "near-classes")
    copies = classes.where("doc_id != class_id").select("doc_id").distinct()
    return sent_if_few(docs, saved(copies, "near-copies"), "doc_id", "left_anti")
