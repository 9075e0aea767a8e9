"""Grouped experiments agree with training and testing each model on its own."""

import pytest
from pyspark.sql import functions as F

from lexibayes.operators import evaluate, model as nb
from lexibayes.operators.split import fold_of, with_bucket
from lexibayes.operators.terms import term_arrays
from lexibayes.plans import experiments, recipes


def _accuracy(train, test, smoothing="compat", total_terms=None):
    model = nb.train(train, smoothing, total_terms=total_terms)
    labelled = evaluate.labelled_predictions(nb.best_class(nb.doc_class_scores(test, model)))
    return evaluate.summary(labelled).first()


def test_cross_validation_matches_separate_folds(spark, small):
    docs = recipes.topics(spark, small)
    grouped = {r.fold: r for r in experiments.cross_validate(docs, 10).collect()}
    arrays = term_arrays(fold_of(docs, 10))
    for fold in sorted(grouped)[:4]:
        one = _accuracy(arrays.where(F.col("fold") != fold), arrays.where(F.col("fold") == fold))
        assert (grouped[fold].n_test, grouped[fold].n_correct) == (one.n_test, one.n_correct)
        assert grouped[fold].macro_f1 == pytest.approx(one.macro_f1)


def test_smoothing_sweep_matches_separate_runs(spark, small):
    split = recipes.split_docs(spark, small)
    arrays = term_arrays(split)
    train, test = arrays.where("split = 'train'"), arrays.where("split = 'test'")
    sweep = {r.setting: r for r in experiments.smoothing_sweep(split).collect()}
    for setting, args in {"compat": ("compat", None), "compat_fixed": ("compat", 586783),
                          "laplace": ("laplace", None)}.items():
        one = _accuracy(train, test, *args)
        assert sweep[setting].n_correct == one.n_correct
        assert sweep[setting].macro_f1 == pytest.approx(one.macro_f1)


def test_learning_curve_matches_separate_subsets(spark, small):
    docs = recipes.topics(spark, small)
    curve = {r.fraction: r for r in experiments.learning_curve(docs).collect()}
    arrays = term_arrays(with_bucket(docs))
    test = arrays.where("bucket < 501")
    for f in (0.25, 1.0):
        train = arrays.where((F.col("bucket") >= 501) & (F.col("bucket") - 501 < f * 4501))
        one = _accuracy(train, test)
        assert curve[f].n_train == train.count() and curve[f].n_correct == one.n_correct


def test_tuned_classifier_is_not_worse(spark, medium):
    tuned = recipes.tuned_classifier(spark, medium)
    labelled = evaluate.labelled_predictions(tuned.select("doc_id", "predicted"))
    tuned_acc = evaluate.accuracy_counts(labelled).first().accuracy
    base = recipes.accuracy_counts(spark, medium).first().accuracy
    assert tuned_acc >= base - 0.01
    assert tuned.select("smoothing", "min_count").distinct().count() == 1
