"""Term weights, the monthly backtest and the label audit against models trained one by one."""

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from lexibayes.operators import evaluate, model as nb
from lexibayes.operators.split import fold_of
from lexibayes.operators.terms import term_arrays
from lexibayes.plans import experiments, recipes

DOCS = "doc_id string, label string, doc_name string, content binary, modified_at timestamp"


def documents(spark, rows):
    """Made-up documents from (label, name, terms, month of 2026)."""
    return spark.createDataFrame([(f"{label}/{name}", label, name, "\n".join(terms.split()).encode(),
                                   datetime(2026, month, 28, 23, tzinfo=timezone.utc)) for label, name, terms, month in rows], DOCS)


def test_weights_against_every_class(spark, small):
    train, _ = recipes._train_arrays(spark, small)
    counts = {}
    labels = {r.label: r.n for r in train.groupBy("label").agg(F.count("*").alias("n")).collect()}
    for r in train.select("label", F.explode("terms").alias("term")).collect():
        counts[r.label, r.term] = counts.get((r.label, r.term), 0) + 1
    tokens, kinds = dict.fromkeys(labels, 0), dict.fromkeys(labels, 0)
    for (label, _), n in counts.items():
        tokens[label], kinds[label] = tokens[label] + n, kinds[label] + 1
    total, vocabulary = sum(tokens.values()), len({term for _, term in counts})

    def weight(label, term, log):
        return log(label, term) - sum(log(k, term) for k in labels if k != label) / (len(labels) - 1)

    compat = lambda c, t: math.log((counts[c, t] + 1) / (kinds[c] + total) if (c, t) in counts else 1 / total)
    laplace = lambda c, t: math.log((counts.get((c, t), 0) + 1) / (tokens[c] + vocabulary))
    rows = recipes.class_term_weights(spark, small).collect()
    assert len(rows) == len(counts)
    for r in rows[::23]:
        assert r.compat_weight == pytest.approx(weight(r.label, r.term, compat), abs=1e-9)
        assert r.laplace_weight == pytest.approx(weight(r.label, r.term, laplace), abs=1e-9)


def test_weights_of_a_single_class(spark):
    docs = term_arrays(documents(spark, [("a", "1", "x y", 1)]))
    rows = nb.class_term_weights(docs.groupBy("label").agg(F.count("*").alias("n_docs")),
                                 docs.select("label", F.explode("terms").alias("term")).groupBy("label", "term").agg(F.count("*").alias("n")))
    assert {tuple(r) for r in rows.collect()} == {("a", "x", None, None), ("a", "y", None, None)}


def test_months_equal_models_trained_alone(spark, small):
    docs = recipes.topics(spark, small)
    rows = {(r.month, r.smoothing): r for r in experiments.monthly_backtest(docs).collect()}
    arrays = term_arrays(docs.withColumn("month", F.trunc("modified_at", "MM"))).persist()
    months = sorted(r.month for r in arrays.select("month").distinct().collect())
    assert {m for m, _ in rows} == set(months[1:]) and len(rows) == 2 * len(months[1:])
    for month in months[1::2]:
        train, test = arrays.where(F.col("month") < month), arrays.where(F.col("month") == month)
        for smoothing in nb.SMOOTHINGS:
            scores = nb.doc_class_scores(test, nb.train(train, smoothing))
            one, row = evaluate.summary(evaluate.labelled_predictions(nb.best_class(scores))).first(), rows[month, smoothing]
            assert (row.n_train, row.n_test, row.n_correct) == (train.count(), one.n_test, one.n_correct)
            assert (row.accuracy, row.macro_f1) == (pytest.approx(one.accuracy), pytest.approx(one.macro_f1))


def test_later_documents_change_no_earlier_month(spark):
    rows = [("a", "1", "", 1), ("a", "2", "x x", 2), ("b", "3", "y", 3), ("c", "4", "y", 4), ("a", "5", "x", 4)]
    found = [{tuple(r) for r in experiments.monthly_backtest(documents(spark, rows[:n])).collect()} for n in (4, 5)]
    assert {r[0] for r in found[0]} == {date(2026, 3, 1), date(2026, 4, 1)}  # January has no terms to learn from
    march = {r for r in found[1] if r[0] == date(2026, 3, 1)}
    assert march == {r for r in found[0] if r[0] == date(2026, 3, 1)} == {(date(2026, 3, 1), s, 2, 1, 0, 0.0, 0.0) for s in nb.SMOOTHINGS}
    assert experiments.monthly_backtest(documents(spark, rows[:1])).count() == 0


def test_audit_equals_models_trained_alone(spark, small):
    docs = recipes.topics(spark, small)
    rows = {r.doc_id: r for r in experiments.label_audit(docs).collect()}
    arrays = term_arrays(fold_of(docs, 10, key="doc_name")).persist()
    stories: dict[str, set] = {}
    for r in arrays.select("doc_name", "label").collect():
        stories.setdefault(r.doc_name, set()).add(r.label)
    seen = 0
    for fold in range(3):
        model = nb.train(arrays.where(F.col("fold") != fold), "laplace")
        scores: dict[str, dict[str, float]] = {}
        for r in nb.doc_class_scores(arrays.where(F.col("fold") == fold), model).collect():
            scores.setdefault(r.doc_id, {})[r.label] = r.score
        for doc_id, by_label in scores.items():
            label, name = doc_id.split("/")
            best = min(by_label, key=lambda k: (-round(by_label[k], 9), k))
            assert (doc_id in rows) == (best not in stories[name])
            if doc_id in rows:
                seen += 1
                assert (rows[doc_id].label, rows[doc_id].predicted) == (label, best)
                own = by_label.get(label)
                assert rows[doc_id].margin == (None if own is None else pytest.approx(by_label[best] - own, abs=1e-7))
    assert seen > 0 and all(r.margin is None or r.margin >= 0 for r in rows.values())
