"""Experiments over the classifier: cross-validation, smoothing comparison, learning curve and
setting selection.

Each trains many models on overlapping documents, yet counts the corpus once: a row per (label, term)
holds its count in the training set of every model. Test documents are joined to these rows once, too.
With n the count of a term in the training documents of a class and tf that in the test document, all
scores of the pair follow from two sums over the terms that the class has seen,

    sum of tf * ln(n + 1)    and    sum of tf,

whatever the smoothing. So neither counts nor documents are copied per model.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibayes.operators import evaluate, model as nb
from lexibayes.operators.scoring import shared_sums
from lexibayes.operators.split import BUCKETS, SEED, TEST_BUCKETS, fold_of, with_bucket
from lexibayes.operators.terms import term_arrays
from lexibayes.session import cut_lineage, store_rows

# The term total the classifier was first deployed with, kept as one setting of the sweep.
ORIGINAL_TERM_TOTAL = 586783


def count_models(docs: DataFrame, trains: list[Column], smoothings: tuple[str, ...] = ("compat",),
                 min_counts: tuple[int, ...] = (1,), skip_empty: bool = False) -> tuple[DataFrame, DataFrame]:
    """Count the training sets of several models over documents with `label` and `terms`.

    `trains` tells for each training set whether a document belongs to it. Models are numbered through
    the training sets, once for each of `min_counts`, below which a term counts as unseen. Returns

    - terms: label, term and `n`, an array with one count per model;
    - classes: model, smoothing, label, class_idx, n_docs, log_prior, log_denom and unseen_log, where a seen term has
      probability (n + 1) / denom and unseen_log is the log of an unseen term's.

    A training set without terms is an error, or its models are left out with `skip_empty`.
    """
    marks = [f"_in{i}" for i in range(len(trains))]
    marked = docs.select("label", "terms", *[t.alias(m) for t, m in zip(trains, marks)])
    terms = marked.select("label", F.explode("terms").alias("term"), *marks).groupBy("label", "term").agg(
        F.array(*[F.count_if(m) for m in marks]).alias("n"))
    if min_counts != (1,):
        totals = [F.sum(F.col("n")[i]).over(Window.partitionBy("term")) for i in range(len(marks))]
        terms = terms.select("label", "term", F.array(*[F.when(total >= least, F.col("n")[i]).otherwise(0)
                                                         for least in min_counts for i, total in enumerate(totals)]).alias("n"))
    terms = store_rows(terms, "term_counts")
    n = [F.col("n")[i] for i in range(len(marks) * len(min_counts))]
    sizes = terms.groupBy("label").agg(F.array(*[F.struct(
        F.count_if(x > 0).alias("n_terms"), F.sum(x).alias("n_tokens")) for x in n]).alias("size"))
    vocabulary = F.lit(None).cast("array<bigint>")
    if "laplace" in smoothings:
        seen = terms.groupBy("term").agg(*[(F.max(x) > 0).alias(f"_{i}") for i, x in enumerate(n)])
        vocabulary = seen.agg(F.array(*[F.count_if(f"_{i}") for i in range(len(n))])).scalar()
    counted = marked.groupBy("label").agg(F.array(*[F.count_if(m) for m in marks]).alias("docs")).join(sizes, "label", "left")
    classes = counted.withColumn("vocabulary", vocabulary).select("label", F.explode(F.array(*[F.struct(
        F.lit(i).alias("model"), F.col("docs")[i % len(marks)].alias("n_docs"),
        F.coalesce(F.col("size")[i]["n_terms"], F.lit(0)).alias("n_terms"),
        F.coalesce(F.col("size")[i]["n_tokens"], F.lit(0)).alias("n_tokens"),
        F.col("vocabulary")[i].alias("vocabulary")) for i in range(len(n))])).alias("m")).select("label", "m.*")
    return terms, class_logs(classes, smoothings, skip_empty)


def class_logs(classes: DataFrame, smoothings: tuple[str, ...], skip_empty: bool = False) -> DataFrame:
    """The stored class table of several models from their counts.

    Takes model, label, n_docs, n_terms, n_tokens and vocabulary. A training set without terms is an
    error, or its model is left out with `skip_empty`.
    """
    every = Window.partitionBy("model")
    classes = classes.where("n_docs > 0").withColumns(
        {"all_docs": F.sum("n_docs").over(every), "all_tokens": F.sum("n_tokens").over(every)})
    if skip_empty:
        classes = classes.where("all_tokens > 0")
    total = F.when(F.col("all_tokens") > 0, F.col("all_tokens")).otherwise(F.raise_error(F.lit("a training set has no terms")))
    laplace = F.col("n_tokens") + F.col("vocabulary")
    denominators = {"compat": (F.col("n_terms") + total, total),
                    "compat_fixed": (F.col("n_terms") + ORIGINAL_TERM_TOTAL, F.lit(ORIGINAL_TERM_TOTAL)),
                    "laplace": (laplace, laplace)}
    logs = F.explode(F.array(*[F.struct(F.lit(s).alias("smoothing"), F.ln(denominators[s][0]).alias("log_denom"),
                                        (-F.ln(denominators[s][1])).alias("unseen_log")) for s in smoothings]))
    classes = classes.select("model", "label", "n_docs", F.ln(F.col("n_docs") / F.col("all_docs")).alias("log_prior"),
                             F.dense_rank().over(Window.partitionBy().orderBy("label")).alias("class_idx"), logs.alias("s")).select("*", "s.*").drop("s")
    return nb.small_side(cut_lineage(classes, 1))


def score_models(docs: DataFrame, terms: DataFrame, classes: DataFrame, first: Column | None = None, step: int = 1,
                 times: int = 1, count: Callable[[Column], Column] = lambda model: F.col("n")[model],
                 also: Column | None = None) -> DataFrame:
    """Scores of each document under several models: doc_id, model, smoothing, label, score.

    A document is scored by the models first, first + step, ..., `times` in all, under each smoothing.
    `count` finds a model's count in a row of `terms`. Scored are the classes that share a term with the
    document, those that are best without one, and the labels in the array `also`.
    """
    keys = ["doc_id", "n_terms", "_first"]
    docs = docs.withColumn("_first", (first if first is not None else F.lit(0)).cast("int"))
    models = [F.col("_first") + i * step for i in range(times)]
    counts = [F.coalesce(count(m), F.lit(0)) for m in models]
    shared = shared_sums(docs, terms, classes, keys, {f"gain{i}": F.ln(n + 1) for i, n in enumerate(counts)}
                         | {f"seen{i}": F.when(n > 0, 1).otherwise(0) for i, n in enumerate(counts)}, group="_first")
    # Without the shortcut every class is a candidate: a seen term lowers a score if its class has very many terms.
    lowering = classes.where(F.col("log_denom") + F.col("unseen_log") > math.log(2) + 1e-9).limit(1).count() > 0
    if lowering:
        labels = classes.agg(F.collect_set("label").alias("labels"))
    else:
        lines = nb.envelope(classes, ["model", "smoothing"]).groupBy("model").agg(F.collect_list("lines").alias("lines"))
        labels = lines.agg(F.map_from_entries(F.collect_list(F.struct("model", "lines"))).alias("lines"))
    others = docs.select(*keys, (also if also is not None else F.array().cast("array<string>")).alias("also"),
                         labels.scalar().alias("labels"))
    if not lowering:
        known = F.flatten(F.filter(F.array(*[F.try_element_at("labels", m) for m in models]), lambda lines: lines.isNotNull()))
        others = others.withColumn("labels", F.flatten(F.transform(known, lambda lines: nb.best_unshared(lines, F.col("n_terms")))))
    others = others.select(*keys, F.explode(F.array_union("labels", "also")).alias("label"),
                           *[F.lit(0.0).alias(f"gain{i}") for i in range(times)],
                           *[F.lit(0.0).alias(f"seen{i}") for i in range(times)])
    # Brought together by document once, for the sums here and for the best class of each document later.
    sums = shared.unionByName(others).repartition("doc_id").groupBy(*keys, "label").agg(
        F.array(*[F.struct(m.alias("model"), nb.steady_sum(f"gain{i}").alias("gain"), F.sum(f"seen{i}").alias("seen"))
                  for i, m in enumerate(models)]).alias("sums"))
    scored = sums.select("doc_id", "n_terms", "label", F.inline("sums")).join(classes, ["model", "label"])
    score = (F.col("log_prior") + F.col("n_terms") * F.col("unseen_log") + F.col("gain")
             - F.col("seen") * (F.col("log_denom") + F.col("unseen_log")))
    return scored.select("doc_id", "model", "smoothing", "label", score.alias("score"))


def predict_models(docs: DataFrame, terms: DataFrame, classes: DataFrame, **models) -> DataFrame:
    """The best class of each document under several models: doc_id, model, smoothing, predicted, score.

    `models` says which models judge a document, as for `score_models`.
    """
    best = nb.best_class(score_models(docs, terms, classes, **models), ["doc_id", "model", "smoothing"])
    return cut_lineage(best, spread=False)  # an evaluation reads them several times


def cross_validate(docs: DataFrame, k: int = 10, seed: int = SEED, smoothing: str = "compat") -> DataFrame:
    """k-fold cross-validation: for each fold, train on the others and test on it.

    Returns fold, n_test, n_correct, accuracy, macro_f1; a fold with no documents is absent.
    """
    arrays = store_rows(term_arrays(fold_of(docs, k, seed), "line"), "documents")
    terms, classes = count_models(arrays, [F.col("fold") != i for i in range(k)], (smoothing,))
    predictions = predict_models(arrays, terms, classes, first=F.col("fold")).withColumnRenamed("model", "fold")
    return evaluate.summary(evaluate.labelled_predictions(predictions), by=["fold"]).select(
        F.col("fold").cast("int"), "n_test", "n_correct", "accuracy", "macro_f1")


def smoothing_sweep(split_docs: DataFrame) -> DataFrame:
    """Test results on the fixed split of compat with the computed term total, compat with the original
    constant, and Laplace: setting, n_test, n_correct, accuracy, macro_f1."""
    arrays = store_rows(term_arrays(split_docs, "line"), "documents")
    terms, classes = count_models(arrays.where("split = 'train'"), [F.lit(True)], ("compat", "compat_fixed", "laplace"))
    predictions = predict_models(arrays.where("split = 'test'"), terms, classes).withColumnRenamed("smoothing", "setting")
    return evaluate.summary(evaluate.labelled_predictions(predictions), by=["setting"]).select(
        "setting", "n_test", "n_correct", "accuracy", "macro_f1")


def learning_curve(docs: DataFrame, fractions: tuple[float, ...] = (0.1, 0.25, 0.5, 1.0), seed: int = SEED,
                   test_buckets: int = TEST_BUCKETS, buckets: int = BUCKETS) -> DataFrame:
    """Test accuracy when training on nested fractions of the training split.

    A training document with bucket b belongs to every fraction f with
    b - test_buckets < f * (buckets - test_buckets), so larger fractions contain the
    smaller ones. Returns fraction, n_train, n_classes, n_correct, accuracy.
    """
    arrays = store_rows(term_arrays(with_bucket(docs, seed, buckets), "line"), "documents")
    trains = [(F.col("bucket") - test_buckets) < float(f) * (buckets - test_buckets) for f in fractions]
    terms, classes = count_models(arrays.where(F.col("bucket") >= test_buckets), trains)
    predictions = predict_models(arrays.where(F.col("bucket") < test_buckets), terms, classes, times=len(fractions))
    accuracy = evaluate.accuracy_counts(evaluate.labelled_predictions(predictions), by=["model"])
    sizes = classes.groupBy("model").agg(F.sum("n_docs").alias("n_train"), F.count("*").alias("n_classes"))
    fraction = F.array(*[F.lit(float(f)) for f in fractions])[F.col("model")]
    return sizes.join(accuracy, "model", "left").select(
        fraction.alias("fraction"), F.col("n_train").cast("bigint"), F.col("n_classes").cast("bigint"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"), "accuracy")


def label_audit(docs: DataFrame, k: int = 10, seed: int = SEED) -> DataFrame:
    """Documents that are probably filed under a wrong label: doc_id, label, predicted, margin.

    Stories (file names) are dealt into k folds, and every document is judged by a Laplace model trained on
    the other folds, which hold no filing of its story. Those are returned whose predicted label is none of
    their story's labels. `margin` is how much the predicted label scores above the document's own; it is
    null if the other folds have no document of that label. A fold is left out if the others hold no terms.
    """
    arrays = store_rows(term_arrays(fold_of(docs, k, seed, key="doc_name"), "line"), "documents")
    terms, classes = count_models(arrays, [F.col("fold") != i for i in range(k)], ("laplace",), skip_empty=True)
    scores = score_models(arrays, terms, classes, first=F.col("fold"), also=F.array("label"))
    own = F.max(F.when(F.col("label") == F.substring_index("doc_id", "/", 1), F.col("score"))).alias("own")
    best = F.min(F.struct((-nb.rank_value("score")).alias("neg"), "label", "score")).alias("best")
    stories = arrays.groupBy("doc_name").agg(F.collect_set("label").alias("labels"))
    judged = scores.groupBy("doc_id").agg(best, own).withColumn("doc_name", F.substring_index("doc_id", "/", -1))
    margin = F.when(F.col("own").isNotNull(), F.greatest(F.col("best.score") - F.col("own"), F.lit(0.0)))
    return judged.join(stories, "doc_name").where(~F.array_contains("labels", F.col("best.label"))).select(
        "doc_id", F.substring_index("doc_id", "/", 1).alias("label"), F.col("best.label").alias("predicted"), margin.alias("margin"))


def monthly_backtest(docs: DataFrame) -> DataFrame:
    """How well models trained on all earlier months classify each month's documents.

    Documents belong to the UTC month of `modified_at`. Returns month (its first day), smoothing (compat or
    laplace), n_train, n_test, n_correct, accuracy and macro_f1. A month is left out if the earlier ones hold
    no terms. The corpus is counted once: a row per class and term holds its running counts, of which each
    document uses the last one before its month.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("modified_at") / 86400).cast("int"))
    dated = docs.select("doc_id", "label", "content", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    arrays = store_rows(term_arrays(dated, "line"), "documents")
    terms, classes = count_months(arrays)
    before = lambda month: F.try_element_at(F.filter("running", lambda r: r["month"] < month), F.lit(-1))["n"]
    predictions = predict_models(arrays, terms, classes, first=F.col("month"), count=before)
    judged = evaluate.summary(evaluate.labelled_predictions(predictions), by=["model", "smoothing"])
    sizes = classes.groupBy("model", "smoothing").agg(F.sum("n_docs").cast("bigint").alias("n_train"))
    month = F.make_date(F.floor(F.col("model") / 12).cast("int"), F.col("model") % 12 + 1, F.lit(1))
    return judged.join(sizes, ["model", "smoothing"]).select(
        month.alias("month"), "smoothing", "n_train", "n_test", "n_correct", "accuracy", "macro_f1")


def count_months(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts for one model per month, trained on all documents before it (columns label, month, terms).

    Returns terms (label, term and `running`, an array of month and count up to its end) and the class
    table of `class_logs`, with the month as the model.
    """
    pair = Window.partitionBy("label", "term")
    monthly = docs.select("label", "month", F.explode("terms").alias("term")).groupBy("label", "term", "month").agg(F.count("*").alias("n"))
    terms = monthly.withColumn("n", F.sum("n").over(pair.orderBy("month"))).groupBy("label", "term").agg(
        F.sort_array(F.collect_list(F.struct("month", "n"))).alias("running"))
    terms = store_rows(terms, "term_counts")
    # What each month adds to the documents, distinct terms and tokens of a class, and to the whole vocabulary.
    seen = terms.select("label", "term", F.col("running")[0]["month"].alias("month"))
    tokens = terms.select("label", F.explode(F.transform("running", lambda r, i: F.struct(
        r["month"].alias("month"), (r["n"] - F.coalesce(F.get("running", i - 1)["n"], F.lit(0))).alias("n")))).alias("r"))
    none = F.lit(0).cast("bigint")
    added = (docs.groupBy("label", "month").agg(F.count("*").alias("n_docs")).select("*", none.alias("n_terms"), none.alias("n_tokens"))
             .unionByName(seen.groupBy("label", "month").agg(F.count("*").alias("n_terms")).select("*", none.alias("n_docs"), none.alias("n_tokens")))
             .unionByName(tokens.groupBy("label", "r.month").agg(F.sum("r.n").alias("n_tokens")).select("*", none.alias("n_docs"), none.alias("n_terms"))))
    new = seen.groupBy("term").agg(F.min("month").alias("month")).groupBy("month").agg(F.count("*").alias("vocabulary"))

    def up_to_each(table: DataFrame, keys: list[str]) -> DataFrame:
        """Sums of each table's rows before every month that has documents."""
        months = docs.agg(F.collect_set("month")).scalar()
        later = F.explode(F.filter("months", lambda m: m > F.col("month"))).alias("model")
        rows = table.select("*", months.alias("months")).select("*", later).drop("months", "month")
        return rows.groupBy("model", *keys).agg(*[F.sum(c).alias(c) for c in table.columns if c not in (*keys, "month")])

    classes = up_to_each(added, ["label"]).join(up_to_each(new, []), "model")
    return terms, class_logs(classes, ("compat", "laplace"), skip_empty=True)


# Settings to choose from; of equally good ones the first wins.
TUNED_SMOOTHINGS = ("compat", "laplace")
TUNED_MIN_COUNTS = (1, 2, 5)


def choose_setting(train_docs: DataFrame, k: int = 5, seed: int = SEED) -> tuple[str, int]:
    """Pick smoothing and minimum term count by k-fold cross-validated accuracy on training
    documents only. The documents may already carry their `terms` array."""
    arrays = fold_of(train_docs, k, seed)
    if "terms" not in arrays.columns:
        arrays = store_rows(term_arrays(arrays, "line"), "documents")
    terms, classes = count_models(arrays, [F.col("fold") != i for i in range(k)], TUNED_SMOOTHINGS, TUNED_MIN_COUNTS)
    predictions = predict_models(arrays, terms, classes, first=F.col("fold"), step=k, times=len(TUNED_MIN_COUNTS))
    labelled = evaluate.labelled_predictions(predictions.withColumn("least", F.floor(F.col("model") / k)))
    correct = {(r["smoothing"], TUNED_MIN_COUNTS[r["least"]]): r["n_correct"]
               for r in evaluate.accuracy_counts(labelled, by=["smoothing", "least"]).collect()}
    return max(((s, m) for s in TUNED_SMOOTHINGS for m in TUNED_MIN_COUNTS), key=lambda setting: correct.get(setting, 0))


def tuned_classifier(split_docs: DataFrame) -> DataFrame:
    """Choose the setting on the training split, then classify the test split with it.

    Returns doc_id, predicted, smoothing, min_count.
    """
    arrays = store_rows(term_arrays(split_docs, "line"), "documents")
    smoothing, min_count = choose_setting(arrays.where(F.col("split") == "train"))
    model = nb.train(arrays.where(F.col("split") == "train"), smoothing, min_count=min_count)
    return nb.predict(arrays.where(F.col("split") == "test"), model).select(
        "doc_id", "predicted", F.lit(smoothing).alias("smoothing"), F.lit(min_count).cast("int").alias("min_count"))
