r"""Token ids in binary files that give access to single documents.

A folder holds shards and a manifest, a Parquet table with one row per shard.
Documents stand in ascending order of their ids, within and across shards. All
numbers are little-endian:

    shard   one zstandard frame per document, the index, the footer
    frame   the document's token ids, each an unsigned 32-bit integer
    index   per document its id, the end of its frame, its number of ids and
            the CRC-32 of its serialised ids (four 64-bit integers)
    footer  the number of documents and the SHA-256 of the dictionary

Every document is compressed by itself, so a reader fetches the footer, the
index and one frame. Short documents still compress well, because all frames
share a dictionary that was trained on serialised ids. It is stored beside the
shards under its hash, and a reader refuses any other.

Tasks write their shards under names of their own. Only the manifest says which
count, so what a lost or repeated task leaves behind is never read.

Defined results: a document without ids has an empty frame; a null document id comes first and is read back as null;
repeated documents are stored as often as they occur; an empty table gives an
empty manifest. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestack.llm.tables import saved, sent_if_few

ID_TYPE = np.dtype("<u4")
INDEX_TYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("n_tokens", "<i8"), ("crc32", "<i8")])
FOOTER_TYPE = np.dtype([("documents", "<i8"), ("dictionary", "V32")])
# Stands for a missing document id, which sorts first.
NO_ID = np.iinfo(np.int64).min
# The dictionary is trained on this many documents, spread over the whole table.
SAMPLE = 2_000
DICTIONARY_BYTES = 65_536
LEVEL = 3
READ_COLUMNS = ["doc_id", "start", "n_tokens", "crc32", "ids"]
DOCUMENTS_AT_ONCE = 1_000
FRAME_COLUMNS = ["n_tokens", "crc32", "frame"]
MANIFEST = "shard string, documents bigint, tokens bigint, first_id bigint, last_id bigint"


def sample_of(docs: DataFrame, size: int = SAMPLE) -> DataFrame:
    """``size`` documents chosen by a hash of their ids, the same ones on
    every run. Only ids are sorted."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return sent_if_few(docs, saved(chosen, "token-sample"), "doc_id")


def trained_dictionary(sample: DataFrame, ids: str | Column) -> bytes:
    """A dictionary for documents like those of a bounded sample. Too few or
    too short ones for training serve as they are."""
    samples = [np.array(row.ids, ID_TYPE).tobytes() for row in sample.select((F.col(ids) if isinstance(ids, str) else ids).alias("ids")).collect()]
    samples = [s for s in samples if len(s) >= 8]
    if len(samples) < 100 or sum(map(len, samples)) < 10 * DICTIONARY_BYTES:
        return b"".join(samples)[:DICTIONARY_BYTES]
    return zstd.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def _zstd(dictionary: bytes) -> dict:
    return {"dict_data": zstd.ZstdCompressionDict(dictionary)} if dictionary else {}


def framed(ids: str | Column, dictionary: bytes) -> Column:
    """The frame of a document's ids, and what the index says of them."""

    def compress(lists: pa.Array) -> pa.Array:
        packer = zstd.ZstdCompressor(level=LEVEL, write_content_size=True, **_zstd(dictionary))
        values = lists.values.to_numpy(zero_copy_only=False).astype(ID_TYPE)
        edges = lists.offsets.to_numpy()
        plain = [values[a:b].tobytes() for a, b in zip(edges, edges[1:])]
        frames = pa.array(map(packer.compress, plain), pa.binary())
        return pa.StructArray.from_arrays([pa.array(np.diff(edges), pa.int64()), pa.array(map(zlib.crc32, plain), pa.int64()), frames], FRAME_COLUMNS)

    return F.arrow_udf(compress, "n_tokens bigint, crc32 bigint, frame binary")(ids)


def write_token_files(docs: DataFrame, ids: str | Column, folder: str, dictionary: bytes) -> DataFrame:
    """Writes the ``ids`` of documents to a new ``folder`` and returns its
    manifest. ``ids`` is never null.

    Frames are made before the sort, so only compressed ids are shuffled.
    """
    digest = hashlib.sha256(dictionary).digest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{uuid.uuid4().hex}.tokens"
        store, root = fs.FileSystem.from_uri(folder)
        index, end = [], 0
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                part = np.zeros(len(batch), INDEX_TYPE)
                part["doc_id"] = batch.column("doc_id").fill_null(NO_ID).to_numpy()
                part["n_tokens"] = batch.column("n_tokens").to_numpy()
                part["crc32"] = batch.column("crc32").to_numpy()
                frames = batch.column("frame").to_pylist()
                part["end"] = end + np.cumsum([len(f) for f in frames])
                for frame in frames:
                    out.write(frame)
                end = int(part["end"][-1]) if len(part) else end
                index.append(part)
            whole = np.concatenate(index) if index else np.zeros(0, INDEX_TYPE)
            out.write(whole.tobytes())
            out.write(np.array([(len(whole), digest)], FOOTER_TYPE).tobytes())
        if len(whole):
            row = {"shard": name, "documents": len(whole), "tokens": int(whole["n_tokens"].sum()), "first_id": int(whole["doc_id"][0]), "last_id": int(whole["doc_id"][-1])}
            yield pa.RecordBatch.from_pylist([row])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    with store.open_output_stream(f"{root}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)
    rows = docs.select(F.col("doc_id").cast("bigint"), framed(ids, dictionary).alias("made"))
    frames = saved(rows.select("doc_id", "made.*"), "token-frames")
    ordered = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "frame")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(frames.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shard, with ``start``: the ids of all shards before it."""
    before = Window.orderBy("first_id", "last_id", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("bigint")))


class Shard:
    """Random access to the documents of one shard."""

    def __init__(self, folder: str, name: str):
        store, root = fs.FileSystem.from_uri(folder)
        self.file = store.open_input_file(f"{root}/{name}")
        size = self.file.size()
        footer = np.frombuffer(self.file.read_at(FOOTER_TYPE.itemsize, size - FOOTER_TYPE.itemsize), FOOTER_TYPE)[0]
        length = int(footer["documents"]) * INDEX_TYPE.itemsize
        self.index = np.frombuffer(self.file.read_at(length, size - FOOTER_TYPE.itemsize - length), INDEX_TYPE)
        digest = footer["dictionary"].tobytes()
        with store.open_input_stream(f"{root}/{digest.hex()}.dictionary") as given:
            dictionary = given.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"the dictionary of {name} has been changed")
        self.unpacker = zstd.ZstdDecompressor(**_zstd(dictionary))

    def ids(self, at: int) -> np.ndarray:
        """The token ids of the document in place ``at``."""
        begin = int(self.index["end"][at - 1]) if at else 0
        plain = self.unpacker.decompress(self.file.read_at(int(self.index["end"][at]) - begin, begin))
        if zlib.crc32(plain) != self.index["crc32"][at]:
            raise ValueError(f"document {self.index['doc_id'][at]} has been changed")
        return np.frombuffer(plain, ID_TYPE)

    def find(self, doc_id: int) -> np.ndarray | None:
        """The token ids of a document, or None where the shard has none such."""
        at = int(np.searchsorted(self.index["doc_id"], doc_id))
        return self.ids(at) if at < len(self.index) and self.index["doc_id"][at] == doc_id else None


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (the ids of all documents before it), n_tokens, crc32 and
    ids of every document in the files. Shards are read side by side."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(folder, row["shard"])
                counts = shard.index["n_tokens"]
                starts = row["start"] + np.cumsum(counts) - counts
                for a in range(0, len(counts), DOCUMENTS_AT_ONCE):
                    part = shard.index[a : a + DOCUMENTS_AT_ONCE]
                    ids = [shard.ids(a + k).astype(np.int32) for k in range(len(part))]
                    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
                    facts = [pa.array(part["doc_id"], mask=part["doc_id"] == NO_ID), pa.array(starts[a : a + len(part)])]
                    yield pa.RecordBatch.from_arrays([*facts, pa.array([*map(len, ids)], pa.int64()), pa.array(part["crc32"]), lists], READ_COLUMNS)

    shards = read_manifest(spark, folder).select("shard", "start").repartition("shard")
    return shards.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, crc32 bigint, ids array<int>")

