"""Properties that hold on the real tables whatever their content."""

import math

import pytest
from pyspark.sql import functions as F

from lexibayes.operators import evaluate, model as nb
from lexibayes.operators.split import train_test_split
from lexibayes.operators.terms import term_arrays
from lexibayes.plans import recipes


def test_split_ignores_partitioning(spark, medium):
    docs = recipes.topics(spark, medium)
    a = {tuple(r) for r in train_test_split(docs).select("doc_id", "split").collect()}
    b = {tuple(r) for r in train_test_split(docs.repartition(7)).select("doc_id", "split").collect()}
    assert a == b and len(a) == docs.count()


def test_model_laws(spark, medium):
    train, test = recipes._train_arrays(spark, medium)
    model = nb.train(train)
    assert sum(math.exp(r.log_prior) for r in model.classes.collect()) == pytest.approx(1.0)
    probs = model.likelihoods().agg(F.min("prob"), F.max("prob")).first()
    assert 0 < probs[0] and probs[1] < 1
    total = train.select(F.sum("n_terms")).first()[0]
    assert recipes.term_total(spark, medium).first().n_tokens == total


def test_laplace_is_a_distribution(spark, medium):
    train, _ = recipes._train_arrays(spark, medium)
    model = nb.train(train, "laplace")
    vocab = train.select(F.explode("terms")).distinct().count()
    seen = model.weights.groupBy("label").agg(F.sum(F.exp("log_prob")).alias("s"), F.count("*").alias("k"))
    for r in seen.join(model.classes, "label").collect():
        assert r.s + (vocab - r.k) * math.exp(r.unseen_log) == pytest.approx(1.0)


def test_evaluation_laws(spark, medium):
    labelled = recipes._labelled(spark, medium)
    rows = labelled.count()
    for r in evaluate.class_confusion(labelled, classes="all").collect():
        assert r.tp + r.fp + r.fn + r.tn == rows
    micro = evaluate.micro_metrics(evaluate.class_confusion(labelled)).first()
    assert micro.precision == pytest.approx(evaluate.accuracy_counts(labelled).first().accuracy)
    matrix = evaluate.confusion_matrix(labelled)
    assert matrix.agg(F.sum("n_docs")).first()[0] == rows


def test_counts_sum_to_totals(spark, medium):
    docs = recipes.topics(spark, medium)
    arrays = term_arrays(docs)
    n_terms = arrays.agg(F.sum("n_terms")).first()[0]
    assert recipes.class_term_counts(spark, medium).agg(F.sum("n")).first()[0] == n_terms
    assert recipes.doc_term_counts(spark, medium).agg(F.sum("tf")).first()[0] == n_terms
    sizes = recipes.split_sizes(spark, medium).agg(F.sum("n_docs")).first()[0]
    assert sizes == docs.count()
    catalog = recipes.class_catalog(spark, medium).collect()
    assert catalog[-1].running_docs == catalog[-1].total_docs


def test_line_scan_rebuilds_text(spark, small):
    docs = recipes.topics(spark, small)
    lines = recipes.corpus_line_scan(spark, small)
    rebuilt = lines.groupBy("doc_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                                                   lambda s: s["line"]), "\n").alias("text"))
    for r in rebuilt.join(docs, "doc_id").collect():
        text = bytes(r.content).decode("utf-8", "replace").replace("\r\n", "\n").replace("\r", "\n")
        assert r.text == (text[:-1] if text.endswith("\n") else text)


def test_postings_sum_to_tokens(spark, small):
    index = recipes.inverted_index(spark, small)
    sizes = index.select(F.sum(F.size("postings"))).first()[0]
    assert sizes == recipes.term_postings(spark, small).count()
    assert all(t.endswith(";") for t in [r.postings_text for r in index.limit(50).collect()])


def test_prediction_drift_shares(spark, small):
    rows = recipes.prediction_drift(spark, small).collect()
    assert sum(r.train_share for r in rows) == pytest.approx(1.0)
    assert sum(r.predicted_share for r in rows) == pytest.approx(1.0)
    assert sum(r.n_predicted for r in rows) == recipes.inbox_current(spark, small).count()
    batch = {r.doc_key: r.predicted for r in recipes.inbox_predict_batch(spark, small).collect()}
    by_class = {r.label: r.n_predicted for r in rows if r.n_predicted}
    assert by_class == {c: list(batch.values()).count(c) for c in set(batch.values())}


def test_posting_blocks_round_trip(spark, small):
    blocks = recipes.posting_blocks(spark, small).collect()
    rebuilt = {}
    for b in sorted(blocks, key=lambda r: (r.term, r.first_doc)):
        rebuilt.setdefault(b.term, []).extend((p.doc_id, p.tf) for p in b.postings)
    whole = {r.term: [(p.doc_id, p.tf) for p in r.postings] for r in recipes.inverted_index(spark, small).collect()}
    assert rebuilt == whole
