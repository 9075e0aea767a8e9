"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data folder) that returns a DataFrame. `run` writes what a
stage returns as Parquet in the shared folder and hands it to the next one, so a lost executor costs at
most the stage at hand. All stages but the last return documents with their columns unchanged, whatever
these are called. Empty tables give empty results. A null text goes at the first stage, as it has no
language; repeated rows stay until near copies are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibayes.llm import jaccard, language, mixing, packing, quality_model
from lexibayes.llm.queries import GOOD, tokenizer_file
from lexibayes.llm.rows import held_out, rows_with_ids
from lexibayes.session import cut_lineage, run_dir


def judged_apart(docs: DataFrame) -> DataFrame:
    """Documents as `text` and `row`, so that what a judge adds meets no column of the same name."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep documents whose language can be told; those without a letter go."""
    model = language.fit_language_model(docs.where(~held_out()))
    judged = language.identify_language(judged_apart(docs), model)
    return judged.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep documents that a classifier trained on the labelled ones finds good."""
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "quality")
    labelled = docs.select("doc_id", "text").where(~held_out()).join(labels, "doc_id")
    scored = quality_model.score_quality(judged_apart(docs), quality_model.fit_quality_model(labelled))
    return scored.where(F.col("score") >= GOOD).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, once.

    Rows without a doc_id belong to no group and stay.
    """
    groups = cut_lineage(jaccard.similar_groups(docs).where("component_id = doc_id").groupBy("doc_id").count(), spread=False)
    once = rows_with_ids(docs, groups.where("count = 1").select("doc_id"))
    repeated = rows_with_ids(docs, groups.where("count > 1").select("doc_id")).dropDuplicates(["doc_id"])
    return once.union(repeated.select(*docs.columns)).union(docs.where("doc_id IS NULL"))


def mix(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Draw documents so that sources have their target shares."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack_pieces(packing.tokenize_pieces(docs, tokenizer_file()))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each_group),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """All stages over the `documents` table; returns the packed pieces."""
    folder, docs = run_dir(spark, "pipeline"), spark.read.parquet(f"{data}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
