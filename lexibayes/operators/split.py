"""The reproducible train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibayes.functions.text import split_bucket

SEED = 42
TEST_BUCKETS = 501
BUCKETS = 5002


def with_bucket(docs: DataFrame, seed: int = SEED, buckets: int = BUCKETS, key: str = "doc_id") -> DataFrame:
    """Add `bucket`, the seeded MD5 bucket of the document key."""
    return docs.withColumn("bucket", split_bucket(key, seed, buckets))


def train_test_split(docs: DataFrame, seed: int = SEED, test_buckets: int = TEST_BUCKETS,
                     buckets: int = BUCKETS, key: str = "doc_id") -> DataFrame:
    """Add `split`: `test` when the document's bucket is below `test_buckets`, else `train`.

    The default sends 501 of 5002 buckets (10.02%) to test. The split depends only on
    the key, so it survives repartitioning, reruns and lost executors unchanged.
    It is not stratified by label.
    """
    bucket = split_bucket(key, seed, buckets)
    return docs.withColumn("split", F.when(bucket < test_buckets, "test").otherwise("train"))


def split_sizes(split_docs: DataFrame) -> DataFrame:
    """Documents per split value present."""
    return split_docs.groupBy("split").agg(F.count("*").alias("n_docs"))


def split_leak_check(split_docs: DataFrame) -> DataFrame:
    """File names with documents in both splits (possible when one name is filed under two labels)."""
    return (
        split_docs.groupBy("doc_name")
        .agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"))
        .where((F.col("n_train") > 0) & (F.col("n_test") > 0))
    )


def fold_of(docs: DataFrame, k: int = 10, seed: int = SEED, key: str = "doc_id") -> DataFrame:
    """Add `fold`, the seeded MD5 bucket of the key modulo k, for k-fold cross-validation."""
    return docs.withColumn("fold", split_bucket(key, seed, k).cast("int"))
