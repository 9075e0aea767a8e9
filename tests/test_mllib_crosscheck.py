"""Laplace likelihoods agree with Spark MLlib's multinomial Naive Bayes (smoothing 1)."""

import math

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer

from lexibayes.operators import model as nb
from lexibayes.plans import recipes


def test_laplace_likelihoods_match_mllib(spark, small):
    train, _ = recipes._train_arrays(spark, small)
    ours = nb.train(train, "laplace")
    vectors = CountVectorizer(inputCol="terms", outputCol="features", minDF=1.0, vocabSize=1 << 20).fit(train)
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc").fit(train)
    data = indexer.transform(vectors.transform(train))
    fitted = NaiveBayes(featuresCol="features", labelCol="y", smoothing=1.0, modelType="multinomial").fit(data)
    theta = fitted.theta.toArray()
    vocab = {t: i for i, t in enumerate(vectors.vocabulary)}
    labels = {label: i for i, label in enumerate(indexer.labels)}
    rows = ours.weights.select("label", "term", "log_prob").collect()
    for r in rows:
        assert r.log_prob == pytest.approx(theta[labels[r.label], vocab[r.term]], abs=1e-9)
    unseen = {r.label: r.unseen_log for r in ours.classes.collect()}
    seen = {(r.label, r.term) for r in ours.weights.select("label", "term").collect()}
    for label, i in labels.items():
        missing = next(t for t in vectors.vocabulary if (label, t) not in seen)
        assert unseen[label] == pytest.approx(theta[i, vocab[missing]], abs=1e-9)
    assert math.isfinite(sum(unseen.values()))
