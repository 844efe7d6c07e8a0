"""Removing long passages that occur more than once in the corpus.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts at
another place, in the same document or any other. Every such string counts, so
the result is that of a suffix array over the whole corpus, without one.

- *Keys.* Of the ``GRAM``-byte strings inside a window of LENGTH bytes, the
  smallest hash is the window's key. Equal windows have equal keys, and
  neighbours mostly share theirs, so a text is a row of runs of windows with one
  key from one place, about one run per 85 bytes. Only these runs are shuffled.
- *Runs.* Keys that occur once are dropped. Runs that are equal from end to end
  are counted, and where there are two, all their windows repeat.
- *Edges.* Where a key has runs that differ, passages begin or end. One run of
  each kind is read again and its windows are compared one by one. A key with
  few kinds is compared in one task. A phrase that many documents carry in
  different surroundings gives one key very many kinds. These runs get new keys from
  longer strings, which tell the surroundings apart: most runs then are alone or
  equal to others. The few windows left at the phrase's ends are counted by their
  own hashes, which spread over all tasks.

Windows are compared by 64-bit hashes of all their bytes.

Defined results: null counts as empty; texts shorter than LENGTH keep all their
bytes; rows repeated with one id and text are copies of each other; an empty
table gives an empty result. What is left needn't be valid UTF-8, so it is binary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestack.llm.tables import saved, sent_if_few, whole_text

LENGTH = 200
GRAM = 32
# Lengths of the strings that give crowded runs new keys, one after the other.
LONGER_GRAMS = (64, 128, 192)
BYTES_AT_ONCE = 2_000_000
# Runs compared one by one in a task; more runs make more tasks.
RUNS_PER_TASK = 20_000
# Kinds of runs up to which a key is compared in one task.
KINDS_PER_KEY = 1_000
U = np.uint64
ODD = U(0x9E3779B97F4A7C15)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The hash of two neighbouring strings from their own."""
    x = a * ODD
    x += b
    x ^= x >> U(29)
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(32)
    return x


BYTE_HASHES = joined(np.arange(1, 257, dtype=U), np.arange(257, 513, dtype=U))


def window_hashes(data: np.ndarray, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every start of a window in ``data``: the hash of its LENGTH bytes,
    its key and whether the string with that hash stands at its very start."""
    if len(data) < LENGTH:
        return np.zeros(0, U), np.zeros(0, U), np.zeros(0, bool)
    by_size = {1: BYTE_HASHES[data]}
    for size in (1, 2, 4, 8, 16, 32, 64):
        h = by_size[size]
        by_size[2 * size] = joined(h[:-size], h[size:])
    starts = len(data) - LENGTH + 1
    whole = joined(joined(by_size[128][:starts], by_size[64][128 : 128 + starts]), by_size[8][192 : 192 + starts])
    if gram not in by_size:
        by_size[gram] = joined(by_size[128][: 128 - gram], by_size[gram - 128][128:])
    least, size = by_size[gram], 1
    while 2 * size <= LENGTH - gram + 1:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    keys = np.minimum(least[:starts], least[LENGTH - gram + 1 - size :][:starts])
    return whole, keys, by_size[gram][:starts] == keys


def _slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Parts of a binary column: rows from, to, their bytes and offsets."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BYTES_AT_ONCE, "right")) - 1)
        yield at, upto, data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at]
        at = upto


def _windows(data: np.ndarray, offsets: np.ndarray, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Of several texts' windows: hash, key, text number, start in the text, and
    whether the next window has its key from another place."""
    whole, keys, leaves = window_hashes(data, gram)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(whole)]
    starts = np.arange(len(whole))
    inside = starts + LENGTH <= offsets[texts + 1]
    return whole[inside], keys[inside], texts[inside], (starts - offsets[texts])[inside], leaves[inside]


def _runs(data: np.ndarray, offsets: np.ndarray, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Of several texts' runs: text number, start in the text, n (windows), key
    and same, a hash that equal runs share."""
    whole, keys, text, start, leaves = _windows(data, offsets, gram)
    if not len(whole):
        return text, start, text, keys, whole
    first = np.flatnonzero(np.concatenate([[True], leaves[:-1] | (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])]))
    n = np.diff(np.append(first, len(whole)))
    # First and last window overlap, so together they are the run.
    same = joined(joined(whole[first], whole[first + n - 1]), n.astype(U))
    return text[first], start[first], n, keys[first], same


def runs(texts: DataFrame) -> DataFrame:
    """Runs of windows with one key: row, start, n, key and same."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for at, _, data, offsets in _slices(batch.column("text")):
                text, start, n, key, same = _runs(data, offsets)
                if len(text):
                    yield pa.record_batch([pa.array(rows[at + text]), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(same.view(np.int64))], names=["row", "start", "n", "key", "same"])

    return texts.mapInArrow(find, "row bigint, start int, n int, key bigint, same bigint")


def finer_runs(pieces: DataFrame, gram: int) -> DataFrame:
    """The runs that pieces (row, start, alone, text) fall into by keys from
    strings of ``gram`` bytes, with their texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, alone = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "start", "alone"))
            for at, _, data, offsets in _slices(batch.column("text")):
                text, start, n, key, same = _runs(data, offsets, gram)
                begin = offsets[text] + start
                texts = [data[a:b].tobytes() for a, b in zip(begin, begin + n + LENGTH - 1)]
                yield pa.record_batch([pa.array(rows[at + text]), pa.array((starts[at + text] + start).astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(same.view(np.int64)), pa.array(alone[at + text]), pa.array(texts, pa.binary())], names=["row", "start", "n", "key", "same", "alone", "text"])

    return pieces.select("row", "start", "alone", "text").mapInArrow(find, "row bigint, start int, n int, key bigint, same bigint, alone boolean, text binary")


def _spans(place: np.ndarray) -> pa.RecordBatch:
    """Spans (row, start, n) of windows given by row and start, in order."""
    first = np.flatnonzero(np.concatenate([[True], (np.diff(place[:, 0]) != 0) | (np.diff(place[:, 1]) != 1)]))
    n = np.diff(np.append(first, len(place)))
    return pa.record_batch([pa.array(place[first, 0]), pa.array(place[first, 1].astype(np.int32)), pa.array(n.astype(np.int32))], names=["row", "start", "n"])


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The windows of pieces (row, start, alone, text): their hashes, and their
    row, start and alone."""
    for batch in batches:
        rows, starts, alone = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "start", "alone"))
        for at, _, data, offsets in _slices(batch.column("text")):
            whole, _, text, start, _ = _windows(data, offsets)
            yield whole, np.stack([rows[at + text], starts[at + text] + start, alone[at + text]], 1)


def compared_together(pieces: DataFrame, tasks: int) -> DataFrame:
    """Spans of repeated windows in single runs; a key's pieces meet in a task."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(_placed(batches))
        if not found:
            return
        hashes, places = map(np.concatenate, zip(*found))
        _, kind, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        place = places[(counts[kind] > 1) & (places[:, 2] == 1)]
        if len(place):
            yield _spans(place)

    return pieces.repartition(tasks, "key").select("row", "start", "alone", "text").mapInArrow(compare, "row bigint, start int, n int")


def compared_apart(pieces: DataFrame, tasks: int) -> DataFrame:
    """The same spans for keys with any number of pieces. Longer keys settle
    most of them as whole runs; every window that is left is counted by its hash,
    wherever its piece lies."""
    pieces, settled = pieces.repartition(tasks, "row", "start"), []
    for gram in LONGER_GRAMS:
        found = saved(finer_runs(pieces, gram), "finer-runs")
        kinds = saved(found.groupBy("key", "same").agg(F.count(F.lit(1)).alias("runs"), F.min(F.struct("row", "start", "alone", "text")).alias("one")), "finer-kinds")
        equal = saved(kinds.where("runs > 1").select("key", "same"), "equal-runs")
        settled.append(sent_if_few(found.where("alone"), equal, ["key", "same"]).select("row", "start", "n"))
        mixed = saved(kinds.groupBy("key").count().where("count > 1").select("key"), "finer-mixed-keys")
        pieces = sent_if_few(kinds, mixed, "key").select("one.row", "one.start", (F.col("one.alone") & (F.col("runs") == 1)).alias("alone"), "one.text")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, place in _placed(batches):
            if len(hashes):
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(place[:, 0]), pa.array(place[:, 1].astype(np.int32)), pa.array(place[:, 2] == 1)], names=["hash", "row", "start", "alone"])

    windows = saved(pieces.mapInArrow(spread, "hash bigint, row bigint, start int, alone boolean"), "edge-windows")
    again = saved(windows.groupBy("hash").count().where("count > 1").select("hash"), "edge-repeats")
    left = sent_if_few(windows.where("alone"), again, "hash").select("row", "start", F.lit(1).alias("n"))
    return reduce(DataFrame.unionByName, settled, left)


def repeated_edges(texts: DataFrame, kinds: DataFrame) -> DataFrame:
    """Spans (row, start, n) of repeated windows in single runs, from one run
    of each kind (row, start, n, key, alone, crowded)."""
    wanted = kinds.groupBy("row").agg(F.collect_list(F.struct("start", "n", "key", "alone", "crowded")).alias("runs"))
    found = sent_if_few(texts, saved(kinds.select("row").distinct(), "edge-rows"), "row").dropDuplicates(["row"]).join(wanted, "row")
    found = found.select("row", "text", F.explode("runs").alias("run"))
    pieces = found.select("row", "run.*", F.expr(f"substring(text, run.start + 1, run.n + {LENGTH - 1})").alias("text"))
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), kinds.count() // RUNS_PER_TASK)
    spans = compared_together(pieces.where("not crowded"), tasks)
    if kinds.where("crowded").isEmpty():
        return spans
    return spans.unionByName(compared_apart(pieces.where("crowded"), tasks))


def repeated(texts: DataFrame) -> DataFrame:
    """Spans (row, start, n) of windows that repeat anywhere in ``texts``."""
    found = saved(runs(texts), "window-runs")
    shared = saved(found.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    found = saved(found.join(shared, "key"), "shared-runs")
    kinds = saved(found.groupBy("key", "same").agg(F.count(F.lit(1)).alias("runs"), F.min(F.struct("row", "start", "n")).alias("one")), "run-kinds")
    full = found.join(kinds.where("runs > 1").select("key", "same"), ["key", "same"], "left_semi").select("row", "start", "n")
    mixed = saved(kinds.groupBy("key").count().where("count > 1").select("key", (F.col("count") > KINDS_PER_KEY).alias("crowded")), "mixed-keys")
    edges = kinds.join(mixed, "key").select("one.*", "key", (F.col("runs") == 1).alias("alone"), "crowded")
    return full.unionByName(repeated_edges(texts, saved(edges, "edge-runs")))


def without_repeats(docs: DataFrame, keep: Column, text_column: str = "text") -> DataFrame:
    """``keep`` as ``doc`` with n_bytes, n_removed, n_spans (runs of removed
    bytes) and kept, the bytes that are left."""
    text = whole_text(text_column).cast("binary")
    rows = docs.select(keep.alias("doc"), text.alias("text"))
    rows = rows.withColumn("row", F.xxhash64(F.to_json("doc"), "text"))
    spans = saved(repeated(rows.select("row", "text")), "repeats")
    spans = saved(spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("spans")), "repeats-by-row")
    ids = saved(spans.select("row"), "repeat-rows")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, n_spans = [], [], []
            for value, own in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(value.as_buffer(), np.uint8)
                steps = np.zeros(len(data) + 1, np.int32)
                starts, n = (own.values.field(k).to_numpy() for k in (0, 1))
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + n + LENGTH - 1, -1)
                gone = np.cumsum(steps[:-1]) > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                n_spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.record_batch([batch.column("doc"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())], names=["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    size = F.octet_length("text").cast("bigint").alias("n_bytes")
    doc = rows.schema["doc"].dataType.simpleString()
    hit = sent_if_few(rows, ids, "row").join(spans, "row").select("doc", size, "text", "spans").mapInArrow(cut, f"doc {doc}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    clean = sent_if_few(rows, ids, "row", "left_anti").select("doc", size, F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"), F.col("text").alias("kept"))
    return hit.unionByName(clean)
