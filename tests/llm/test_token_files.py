"""Token files: exact round trips, and access to single documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestack.llm import token_files
from carestack.llm.token_files import Shard
from carestack.session import scratch_dir

SCHEMA = "doc_id bigint, ids array<int>, start string"


def written(spark, rows):
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(5)
    folder = scratch_dir(spark, "token-files")
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    dictionary = token_files.trained_dictionary(token_files.sample_of(table), ids)
    return folder, token_files.write_token_files(table, ids, folder, dictionary)


def test_round_trip(spark):
    pick = random.Random(2)
    rows = [(k, [pick.randrange(3_000) for _ in range(pick.choice([0, 1, 5, 900]))]) for k in range(1_500)]
    rows += [(1_500, [49_407] * 200_000), (None, [7]), (-3, None), (3, [1]), (3, [1])]
    folder, manifest = written(spark, rows)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start + (r.n_tokens > 0) * 0.5)
    assert sum(r.documents for r in manifest.collect()) == len(rows) == len(found)
    key = lambda doc_id: -10**9 if doc_id is None else doc_id
    assert sorted((key(r.doc_id), r.ids) for r in found) == sorted((key(k), ids or []) for k, ids in rows)
    assert all(r.crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.n_tokens == len(r.ids) for r in found)
    in_order = sorted(found, key=lambda r: (key(r.doc_id), r.start))
    assert [r.start for r in in_order] == [0, *np.cumsum([r.n_tokens for r in in_order])[:-1]]


def test_single_documents(spark):
    folder, manifest = written(spark, [(k * 2, [k, k + 1]) for k in range(300)])
    shard = next(r for r in manifest.collect() if r.first_id <= 250 <= r.last_id)
    assert Shard(folder, shard.shard).find(250).tolist() == [125, 126]
    assert Shard(folder, shard.shard).find(251) is None


def test_a_changed_dictionary_is_refused(spark):
    folder, manifest = written(spark, [(k, [k] * 50) for k in range(20)])
    (name,) = {r.path for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.dictionary").load(folder).select("path").collect()}
    with open(name.removeprefix("file:"), "ab") as out:
        out.write(b"x")
    with pytest.raises(ValueError, match="dictionary"):
        Shard(folder, manifest.first().shard)


def test_empty_table(spark):
    folder, manifest = written(spark, [])
    assert manifest.count() == 0 and token_files.read_token_files(spark, folder).count() == 0
