"""Ties between classes, classes without documents, and the shortcut that scores few classes."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lexibayes.operators import model as nb
from lexibayes.operators.terms import term_arrays

DOCS = "doc_id string, label string, content binary"


def made_up(spark, rows):
    return term_arrays(spark.createDataFrame([(i, label, "\n".join(terms).encode()) for i, label, terms in rows], DOCS))


@pytest.mark.parametrize("smoothing,total", [("compat", None), ("compat", 5000), ("laplace", None)])
def test_equal_classes_tie_for_the_smallest_label(spark, smoothing, total):
    # Both classes are trained on the same made-up texts, so every document is a tie.
    rng = random.Random(5)
    texts = [[f"t{rng.randint(0, 400)}" for _ in range(rng.randint(1, 60))] for _ in range(80)]
    train = made_up(spark, [(f"{label}/{i}", label, t) for label in ("b", "a", "c") for i, t in enumerate(texts)])
    test = made_up(spark, [(f"x/{i}", "x", [f"t{rng.randint(0, 500)}" for _ in range(rng.randint(0, 300))]) for i in range(300)])
    model = nb.train(train.repartition(5), smoothing, total_terms=total)
    assert nb.predict(test.repartition(7), model).where("predicted = 'a'").count() == 300
    ranked = nb.ranked_classes(nb.doc_class_scores(test, model), 2).groupBy("label").agg(F.min("rank"), F.max("rank"), F.max("gap"))
    assert sorted(map(tuple, ranked.collect())) == [("a", 1, 1, 0.0), ("b", 2, 2, 0.0)]


@pytest.mark.parametrize("smoothing", nb.SMOOTHINGS)
def test_few_classes_scored_give_the_best_of_all(spark, smoothing):
    # Made-up classes of very different sizes; many documents share no term with most of them.
    rng = random.Random(6)
    rows = [(f"c{c:02}/{i}", f"c{c:02}", [f"t{c * 7 + rng.randint(0, 9)}" for _ in range(rng.choice([0, 1, 5, 40 + c * 9]))])
            for c in range(25) for i in range(1 + (c * 5) % 11)]
    test = made_up(spark, [(f"x/{i}", "x", ["new"] * (i % 40) + [f"t{rng.randint(0, 250)}"] * (i % 3)) for i in range(400)])
    model = nb.train(made_up(spark, rows), smoothing)
    every = {r.doc_id: r for r in nb.best_class(nb.doc_class_scores(test, model)).collect()}
    for r in nb.predict(test, model).collect():
        assert (r.predicted, r.score) == (every[r.doc_id].predicted, pytest.approx(every[r.doc_id].score, abs=1e-8))


def test_class_with_no_documents_never_wins(spark):
    class_counts = spark.createDataFrame([("a", 0), ("b", 3), ("c", 1)], "label string, n_docs bigint")
    counts = spark.createDataFrame([("a", "x", 50), ("b", "x", 1), ("b", "y", 0)], "label string, term string, n bigint")
    model = nb.train_from_counts(class_counts, counts, zero_counts=True)
    test = made_up(spark, [("1", "", ["x"]), ("2", "", []), ("3", "", ["y"])])
    found = {r.doc_id: (r.predicted, r.score) for r in nb.predict(test, model).collect()}
    prior, total = math.log(3 / 4), 51
    assert found == {"1": ("b", pytest.approx(prior + math.log(2 / (2 + total)))), "2": ("b", pytest.approx(prior)),
                     "3": ("b", pytest.approx(prior + math.log(1 / (2 + total))))}
