"""Approximate statistics with bounded memory per task: distinct counts, heavy hitters, quantiles.

Each uses a mergeable sketch, so partial sketches are combined across tasks
rather than shuffling the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of HyperLogLog++; 0.5% keeps estimates well within 2%.
DISTINCT_RSD = 0.005


def approx_class_vocab_sizes(terms: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct terms per label."""
    return terms.groupBy("label").agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("est_terms"))


def approx_distinct(values: DataFrame, col: str, rsd: float = DISTINCT_RSD):
    """Estimated distinct values of a column as a one-row DataFrame."""
    return values.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(f"est_{col}"))


def frequent_candidates(tokens: DataFrame, support: float) -> DataFrame:
    """Tokens that may occur in more than `support` of all rows: a superset of the true ones.

    Spark's frequent-items aggregate keeps at most 1/support counters per task and
    merges them, so memory does not grow with the vocabulary.
    """
    items = tokens.stat.freqItems(["term"], support)
    return items.select(F.explode(items.columns[0]).alias("term"))


def approx_frequent_terms(tokens: DataFrame, k: int = 100, support: float = 0.0005) -> DataFrame:
    """The k heaviest tokens by collection frequency, counted exactly among frequent candidates.

    Candidates come from the frequent-items sketch. A token outside them occurs in at most `support`
    of all rows, so only tokens that rare can be missing from the result.
    """
    # The candidate list holds at most 1/support tokens, so broadcasting it is bounded.
    candidates = F.broadcast(frequent_candidates(tokens, support))
    counted = tokens.join(candidates, "term", "left_semi").groupBy("term").agg(F.count("*").cast("bigint").alias("est_n"))
    return counted.orderBy(F.col("est_n").desc(), F.col("term")).limit(k)


def approx_quantiles(values: DataFrame, by: list[str], col: str, probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (Greenwald-Khanna summaries merged across tasks)."""
    q = F.percentile_approx(col, probs, accuracy)
    return values.groupBy(*by).agg(F.count("*").alias("n_docs"), q.alias("_q"))
