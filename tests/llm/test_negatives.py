"""Mined hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexibayes.llm import negatives, queries


def all_pairs(rows, is_anchor):
    """Expected rows from the scores of every anchor with every vector, for rows of (vec_id, label, vector)."""
    ids, labels = [r[0] for r in rows], [r[1] for r in rows]
    whole = np.floor(256 * np.array([r[2] for r in rows], dtype=float)).astype(int)
    expected = set()
    for a in (i for i, vec_id in enumerate(ids) if is_anchor(vec_id)):
        scores = (whole @ whole[a]).tolist()
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected |= {(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(hard[:10], 1)}
    return expected


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_whole_table(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = {r.vec_id: r for r in spark.read.parquet(f"{data}/embeddings.parquet").collect()
            if None not in (r.vec_id, r.label, r.embedding) and None not in r.embedding and np.isfinite(r.embedding).all()}
    known = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding) for r in rows.values()]
    found = queries.mine_hard_negatives(spark, data)
    assert {tuple(r) for r in found.collect()} == all_pairs(known, lambda i: i % 100 == 0) != set()


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_blocks_lengths_and_ties(spark, monkeypatch, spread):
    # Made-up vectors of unequal length with few distinct values, so that many scores tie, in several blocks.
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 30)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-2, 4, size=(900, 6)) * np.exp(spread * rng.random((900, 1))) / 8
    rows = [(i, int(rng.choice([1, 1, 1, 2, 3])), v) for i, v in enumerate(vectors.tolist())]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == all_pairs(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 0.0]), (3, 2, None), (4, None, [0.5, 0.0]),
            (None, 2, [0.5, 0.0]), (5, 2, [float("nan"), 1.0]), (6, 2, [0.5, None]), (7, 2, []), (8, 2, [0.5]), (9, 3, [0.0, 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, dim string")
    found = negatives.hard_negatives(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert negatives.hard_negatives(table.where("false"), F.col("vec_id") == 0).count() == 0
