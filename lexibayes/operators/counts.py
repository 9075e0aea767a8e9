"""Document and term statistics: terms of a document are counted in its row, all else by hash aggregates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lexibayes.functions.text import as_text, line_array, line_term_array, token_array

# Terms whose counts a task holds at a time; a longer document is counted alone.
TERMS_AT_ONCE = 200_000


def doc_term_counts(terms: DataFrame) -> DataFrame:
    """Term frequency of each term in each document, from one-row-per-occurrence terms."""
    return terms.groupBy("doc_id", "term").agg(F.count("*").alias("tf"))


def doc_term_counts_from_arrays(docs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys..., term, tf) from documents carrying a `terms` array (see term_arrays), one row per document.

    A document has all its terms in its own row, so each is counted where it lies: nothing is shuffled, and
    a task holds the counts of a few documents at a time.
    """
    keys = keys or ["doc_id"]
    held = docs.select(*keys, "terms")
    fields = [*held.select(*keys).schema, StructField("term", StringType()), StructField("tf", LongType())]
    names = [field.name for field in fields]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch["terms"]), 0).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(ends):
                before = ends[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(ends, before + TERMS_AT_ONCE, "right")))
                some = batch.slice(at, end - at)
                at = end
                terms = some["terms"].flatten().dictionary_encode()
                row = pc.list_parent_indices(some["terms"]).to_numpy().astype(np.int64)
                size = max(len(terms.dictionary), 1)
                pair, tf = np.unique(row * size + terms.indices.to_numpy(), return_counts=True)
                kept = some.select(keys).take(pa.array(pair // size))
                yield pa.RecordBatch.from_arrays([*kept.columns, terms.dictionary.take(pa.array(pair % size)), pa.array(tf.astype(np.int64))], names=names)

    return held.mapInArrow(count, StructType(fields))


def class_doc_counts(docs: DataFrame) -> DataFrame:
    """Documents per label."""
    return docs.groupBy("label").agg(F.count("*").alias("n_docs"))


def class_term_counts(terms: DataFrame) -> DataFrame:
    """Occurrences of each term in each label, repeats counted."""
    return terms.groupBy("label", "term").agg(F.count("*").alias("n"))


def class_term_counts_from_arrays(docs: DataFrame) -> DataFrame:
    """class_term_counts from documents carrying a `terms` array.

    A plain `explode` also filters its input by the array's size. Where the terms are not stored, that
    filter moves to the scan and splits all texts there, in as few tasks as the files have row groups.
    """
    return class_term_counts(docs.select("label", F.explode_outer("terms").alias("term")).where("term IS NOT NULL"))


def doc_inventory(docs: DataFrame) -> DataFrame:
    """Records per (label, file name): the inventory that supplies true labels."""
    return docs.groupBy("label", "doc_name").agg(F.count("*").alias("n"))


def doc_total(inventory: DataFrame) -> DataFrame:
    """Distinct (label, file name) pairs in an inventory, not the sum of its counts."""
    return inventory.select("label", "doc_name").distinct().agg(F.count("*").alias("n_docs"))


def term_total(counts: DataFrame) -> DataFrame:
    """Total term occurrences (the sum of n), 0 when there are none."""
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"))


def class_vocab_sizes(counts: DataFrame, class_counts: DataFrame | None = None) -> DataFrame:
    """Distinct terms per label from class-term counts; labels of `class_counts` with no terms get 0."""
    sizes = counts.groupBy("label").agg(F.count("*").alias("n_terms"))
    if class_counts is None:
        return sizes
    return class_counts.select("label").join(sizes, "label", "left").select(
        "label", F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"))


def class_catalog(class_counts: DataFrame) -> DataFrame:
    """Labels in byte order with their document counts, a running total and the grand total.

    The input has one row per label, so the unpartitioned window handles a table whose
    size is the number of classes, not the number of documents.
    """
    ordered = Window.orderBy("label").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return class_counts.select(
        "label",
        "n_docs",
        F.sum("n_docs").over(ordered).cast("bigint").alias("running_docs"),
        F.sum("n_docs").over(everything).cast("bigint").alias("total_docs"),
    ).orderBy("label")


def doc_lengths(docs: DataFrame) -> DataFrame:
    """Per document: bytes, lines, line terms, distinct line terms and whitespace tokens.

    Everything is computed on the document row itself with array functions: no
    explode and no shuffle.
    """
    text = as_text("content")
    terms = line_term_array(text)
    return docs.select(
        "doc_id",
        "label",
        F.coalesce(F.length("content"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce(F.size(line_array(text)), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size(terms), F.lit(0)).cast("bigint").alias("n_terms"),
        F.coalesce(F.size(F.array_distinct(terms)), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce(F.size(token_array(text)), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def class_top_terms(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent terms of each label (ties by term in byte order) with their share.

    The rank filter becomes a per-task group limit before the shuffle, so a label with
    a huge vocabulary sends only its k best terms per task.
    """
    by_count = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("term"))
    label_total = counts.groupBy("label").agg(F.sum("n").alias("_total"))
    top = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= k)
    return top.join(label_total, "label").select(
        "label", F.col("rank").cast("int"), "term", "n", (F.col("n") / F.col("_total")).alias("share"))
