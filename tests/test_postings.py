"""Terms are counted in the rows of their documents."""

import pytest

from lexibayes.operators import counts, model as nb
from lexibayes.operators.terms import term_arrays

DOCS = [("a", ["x", "y", "x"]), ("b", ["z", "x"]), ("c", []), ("d", ["q"]), ("e", ["y"] * 5 + ["z"])]


def _plan(table) -> str:
    return table._jdf.queryExecution().optimizedPlan().toString()


def test_texts_are_split_once_and_not_by_the_scan(spark):
    texts = spark.createDataFrame([("a", "x\ny\nx"), ("a", "x"), ("b", None), ("b", " \n")], "label string, content string")
    counted = counts.class_term_counts_from_arrays(term_arrays(texts.repartition("label"), "line"))
    assert sorted(map(tuple, counted.collect())) == [("a", "x", 3), ("a", "y", 1)]
    assert _plan(counted).count("regexp_extract_all") == 1


def test_rare_terms_are_dropped_without_a_second_count(spark):
    docs = spark.createDataFrame([("a", ["x", "y"]), ("b", ["x", "z", "z"])], "label string, terms array<string>")
    kept = nb.prune_rare_terms(counts.class_term_counts_from_arrays(docs), 2)
    assert sorted(map(tuple, kept.collect())) == [("a", "x", 1), ("b", "x", 1), ("b", "z", 2)]
    assert _plan(kept).count("Generate") == 1
