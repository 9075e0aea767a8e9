"""Sketch-based estimates stay within their stated error of the exact values."""

from pyspark.sql import functions as F

from lexibayes.plans import recipes
from lexibayes.operators.terms import whitespace_terms


def test_distinct_estimates(spark, medium):
    est = recipes.approx_distinct_terms(spark, medium).first()
    exact_lines = recipes.line_terms(spark, medium).select("term").distinct().count()
    exact_tokens = recipes.term_postings(spark, medium).select("term").distinct().count()
    assert abs(est.est_line_terms - exact_lines) <= 0.02 * exact_lines
    assert abs(est.est_tokens - exact_tokens) <= 0.02 * exact_tokens


def test_class_vocab_estimates(spark, medium):
    exact = {r.label: r.n for r in recipes.line_terms(spark, medium).groupBy("label").agg(
        F.count_distinct("term").alias("n")).collect()}
    est = {r.label: r.est_terms for r in recipes.approx_class_vocab_sizes(spark, medium).collect()}
    assert set(est) == set(recipes.topics(spark, medium).select("label").distinct().toPandas().label)
    for label, n in exact.items():
        assert abs(est[label] - n) <= max(0.05 * n, 2 if n < 40 else 0)


def test_frequent_terms(spark, medium):
    tokens = whitespace_terms(recipes.both_roots(spark, medium), keys=["doc_id"])
    counts = {r.term: r.n for r in tokens.groupBy("term").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[99]
    got = {r.term: r.est_n for r in recipes.approx_frequent_terms(spark, medium).collect()}
    assert len(got) <= 100
    for term, n in counts.items():
        if n >= c100 + 0.0005 * total:
            assert term in got
    for term, est in got.items():
        assert counts[term] >= c100 - 0.0005 * total
        assert abs(est - counts[term]) <= 0.0005 * total


def test_length_quantiles(spark, medium):
    lengths = recipes.doc_lengths(spark, medium).toPandas()
    for r in recipes.approx_doc_length_quantiles(spark, medium).collect():
        values = sorted(lengths[lengths.label == r.label].n_terms)
        assert r.n_docs == len(values)
        slack = max(1, 0.01 * len(values))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= slack + 1
