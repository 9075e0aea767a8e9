"""Evaluation of predictions against true labels.

Every function takes optional grouping keys (`by`), so several evaluations (runs,
folds, settings) are computed in one pass instead of one job per group.
One-vs-rest counts come from two aggregates (by predicted and by true label)
joined on the class; nothing is paired row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def truth_labels(inventory: DataFrame) -> DataFrame:
    """One true label per file name: of several labels, the largest in byte order."""
    return inventory.groupBy("doc_name").agg(F.max("label").alias("label"))


def labelled_predictions(predictions: DataFrame, truth: DataFrame | None = None, on: str = "doc_id") -> DataFrame:
    """Attach the true label and `correct` to each prediction; a missing truth counts as wrong.

    Without `truth` the label is the part of doc_id before the first `/`.
    """
    if truth is None:
        out = predictions.withColumn("label", F.substring_index(on, "/", 1))
    else:
        out = predictions.join(truth, on, "left")
    return out.withColumn("correct", F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)))


def _row_totals(labelled: DataFrame, by: list[str]):
    return labelled.groupBy(*by).agg(F.count("*").alias("_rows"))


def class_confusion(labelled: DataFrame, classes: str = "predicted", by: list[str] | None = None) -> DataFrame:
    """One-vs-rest tp, fp, fn, tn per class.

    classes="predicted" keeps the classes predicted at least once (as the original
    evaluation did); classes="all" adds every true class, never-predicted ones with tp=fp=0.
    """
    by = list(by or [])
    predicted = labelled.groupBy(*by, F.col("predicted").alias("label")).agg(
        F.count("*").alias("_pred"), F.count_if("correct").alias("tp"))
    true = labelled.where(F.col("label").isNotNull()).groupBy(*by, "label").agg(F.count("*").alias("_true"))
    how = "left" if classes == "predicted" else "full"
    if classes not in ("predicted", "all"):
        raise ValueError("classes must be 'predicted' or 'all'")
    joined = predicted.where(F.col("label").isNotNull()).join(true, by + ["label"], how)
    if by:
        joined = joined.join(_row_totals(labelled, by), by)
        rows = F.col("_rows")
    else:
        rows = labelled.agg(F.count("*")).scalar()
    tp = F.coalesce("tp", F.lit(0))
    fp = F.coalesce("_pred", F.lit(0)) - tp
    fn = F.coalesce("_true", F.lit(0)) - tp
    return joined.select(
        *by, "label",
        tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"), fn.cast("bigint").alias("fn"),
        (rows - tp - fp - fn).cast("bigint").alias("tn"),
    )


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def _ratios(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {"precision": _ratio(tp, tp + fp), "recall": _ratio(tp, tp + fn), "f1": _ratio(2 * tp, 2 * tp + fp + fn)}


def class_metrics(confusion: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Precision, recall and F1 per class as fractions; null where a denominator is 0; F1 is 0 when tp is 0."""
    ratios = _ratios(F.col("tp"), F.col("fp"), F.col("fn"))
    return confusion.select(*(by or []), "label", *[ratio.alias(name) for name, ratio in ratios.items()])


def macro_f1(metrics: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Unweighted mean F1 over the classes present (nulls ignored)."""
    by = list(by or [])
    return metrics.groupBy(*by).agg(F.avg("f1").alias("macro_f1"))


def micro_metrics(confusion: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Precision, recall and F1 of pooled counts."""
    by = list(by or [])
    pooled = confusion.groupBy(*by).agg(F.sum("tp").alias("TP"), F.sum("fp").alias("FP"), F.sum("fn").alias("FN"))
    ratios = _ratios(F.col("TP"), F.col("FP"), F.col("FN"))
    return pooled.select(*by, *[ratio.alias(name) for name, ratio in ratios.items()])


def accuracy_counts(labelled: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total and correct predictions and their ratio."""
    by = list(by or [])
    counted = labelled.groupBy(*by).agg(F.count("*").alias("n_total"), F.count_if("correct").alias("n_correct"))
    return counted.withColumn("accuracy", _ratio(F.col("n_correct"), F.col("n_total")))


def confusion_matrix(labelled: DataFrame) -> DataFrame:
    """Count of rows per (true label, predicted label) pair that occurs; a null label is its own row."""
    return labelled.groupBy("label", "predicted").agg(F.count("*").alias("n_docs"))


def judge(labelled: DataFrame, by: list[str] | None = None, classes: str = "predicted") -> DataFrame:
    """Per class: tp, fp, fn, tn, precision, recall, f1, and the group's macro F1 on every row."""
    by = list(by or [])
    confusion = class_confusion(labelled, classes=classes, by=by)
    judged = confusion.withColumns(_ratios(F.col("tp"), F.col("fp"), F.col("fn")))
    return judged.withColumn("macro_f1", F.avg("f1").over(Window.partitionBy(*by)))


def summary(labelled: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n_test, n_correct, accuracy and macro F1 (over predicted classes) per group."""
    by = list(by or [])
    acc = accuracy_counts(labelled, by).withColumnRenamed("n_total", "n_test")
    macro = macro_f1(class_metrics(class_confusion(labelled, by=by), by=by), by=by)
    if by:
        return acc.join(macro, by, "left")
    return acc.select("*", macro.select("macro_f1").scalar().alias("macro_f1"))
