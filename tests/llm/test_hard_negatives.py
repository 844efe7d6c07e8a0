"""Hard negatives against a full comparison of all vectors."""

import numpy as np

from carestack.llm import hard_negatives
from carestack.llm.hard_negatives import Index, hard_negatives as mined

SCHEMA = "vec_id bigint, embedding array<float>, label int, windows string"


def compared(rows, anchors, wanted=3):
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    x = np.floor(256 * np.array([np.pad(np.array(r[1], np.float32).astype(float), (0, 6 - len(r[1]))) for r in rows]))
    out = set()
    for i in np.flatnonzero(np.isin(ids, anchors)):
        score = x @ x[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:wanted]:
            window = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            out |= {(ids[i], ids[p], n + 1, ids[j], score[p], score[j]) for n, j in enumerate(window[:wanted])}
    return out


def test_mined_negatives_match_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VECTORS_IN_BLOCK", 150)
    draw = np.random.default_rng(5)
    rows = [(k, draw.normal(size=6).round(1).tolist(), int(draw.integers(4)), "x") for k in range(500)]
    # Many copies of one vector, a short one, one without direction.
    rows += [(1000 + k, [0.5] * 6, k % 2, "x") for k in range(80)] + [(2000, [1.0, 1.0], 1, "x"), (2001, [0.0] * 6, 2, "x")]
    odd = [(3000, None, 1, "x"), (3001, [0.1] * 6, None, "x"), (3002, [float("nan")] * 6, 1, "x"), (3003, [1.0, None], 1, "x"), (3004, [float("inf")] * 6, 1, "x")]
    anchors = [0, 17, 499, 1000, 1001, 2000, 2001, 3000]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = mined(table, table.where(table.vec_id.isin(anchors)), positives=3, negatives=3).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == compared(rows, anchors)


def test_index_finds_all_pairs_over_their_thresholds():
    draw = np.random.default_rng(1)
    vectors, anchors = (np.floor(draw.normal(size=(n, 32)) * np.geomspace(90, 1, 32)) for n in (300, 20))
    thresholds = draw.integers(1_000, 30_000, 20).astype(float)
    found = {(a, v) for part in Index(vectors).reaching(anchors, thresholds) for a, v in zip(*part[:2])}
    assert found == set(zip(*np.nonzero(anchors @ vectors.T >= thresholds[:, None])))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mined(empty, empty).count() == 0
