"""Scores are added up without a row per term and class."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexibayes.operators import scoring

DOCS = [("a", ["x", "y", "x"]), ("b", ["z", "x"]), ("c", []), ("d", ["q"]), ("e", ["y"] * 5 + ["z"])]
PAIRS = [("x", "one", 2), ("x", "two", 3), ("y", "one", 5), ("z", "two", 7), ("w", "one", 11), ("q", "two", 0)]


def _docs(spark):
    docs = spark.createDataFrame(DOCS, "doc_id string, terms array<string>")
    return docs.withColumn("n_terms", F.size("terms").cast("bigint"))


@pytest.mark.parametrize("block, slice_pairs, window", [(10, 100, 100), (2, 2, 1)])
def test_sums_are_those_of_all_shared_terms(spark, monkeypatch, block, slice_pairs, window):
    monkeypatch.setattr(scoring, "BLOCK_TERMS", block)
    monkeypatch.setattr(scoring, "SLICE_PAIRS", slice_pairs)
    monkeypatch.setattr(scoring, "WINDOW", window)
    pairs = spark.createDataFrame(PAIRS, "term string, label string, n int")
    classes = spark.createDataFrame([("one", 1), ("two", 2)], "label string, class_idx int")
    sums = scoring.shared_sums(_docs(spark), pairs, classes, ["doc_id"], {"total": F.col("n") / 2})
    got = Counter()
    for row in sums.collect():
        got[row.doc_id, row.label] += row.total
    expected = Counter()
    for doc_id, terms in DOCS:
        for term, label, n in PAIRS:
            if term in terms and n:
                expected[doc_id, label] += terms.count(term) * n / 2
    assert got == expected
