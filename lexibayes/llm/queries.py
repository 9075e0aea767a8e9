"""Ready-made jobs over a folder that holds `documents`, `labels`, `pages` and `embeddings` as Parquet.

Every function takes a SparkSession and the folder, runs one operator over the whole table with
production parameters and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibayes.llm import (extraction, filter_audit, jaccard, language, mixing, negatives, neighbours, packing, quality_model,
                           quality_rules, sharding, subwords)
from lexibayes.llm.rows import held_out
from lexibayes.session import run_dir

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 16
GOOD = 0.3  # scores from here on count as good quality


def documents(spark: SparkSession, data: str) -> DataFrame:
    return spark.read.parquet(f"{data}/documents.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of at most 2048 tokens."""
    return packing.pack_pieces(packing.tokenize_pieces(documents(spark, data), tokenizer_file()))


def shard_documents(spark: SparkSession, data: str) -> DataFrame:
    """Every document's shard of 16 with near-equal bytes, and its place there."""
    records = documents(spark, data).select(
        "doc_id", sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    records = sharding.with_virtual_slot(records, ["doc_id"])
    totals = sharding.slot_totals(records)
    slot_map = sharding.rebalance(totals, SHARDS, run_dir(spark, "slot_map"))
    placed = sharding.place_records(records, totals, slot_map, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def score_documents(spark: SparkSession, data: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    docs = documents(spark, data).select("doc_id", "text")
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "quality")
    model = quality_model.fit_quality_model(docs.where(~held_out()).join(labels.where(~held_out()), "doc_id"))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, data: str) -> DataFrame:
    """How many words the mix of all sources takes of every document."""
    return mixing.taken_words(documents(spark, data))


def identify_languages(spark: SparkSession, data: str) -> DataFrame:
    """Every document's predicted language, learned from documents that are not held out."""
    docs = documents(spark, data).select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(~held_out()))
    return language.identify_language(docs.drop("lang"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def judge_documents(spark: SparkSession, data: str) -> DataFrame:
    """Every document's counts and verdict by the quality rules."""
    return quality_rules.judge_documents(documents(spark, data)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance")


def nearest_vectors(spark: SparkSession, data: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    vectors = spark.read.parquet(f"{data}/embeddings.parquet")
    return neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def extract_pages(spark: SparkSession, data: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data}/pages.parquet").select("page_id", "url", "html")
    found = extraction.extract_main_text(pages, extraction.fit_labeller(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def link_similar_documents(spark: SparkSession, data: str) -> DataFrame:
    """Every document's number of shingles and the group of near copies that it belongs to."""
    return jaccard.similar_groups(documents(spark, data))


def mine_hard_negatives(spark: SparkSession, data: str) -> DataFrame:
    """For every hundredth vector and its five best positives, the ten hardest negatives.

    In every seventh row the label is moved on by one of ten first, so that labels and vectors disagree
    there as they do in hand-labelled data.
    """
    vectors = spark.read.parquet(f"{data}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def encode_and_decode(spark: SparkSession, data: str) -> DataFrame:
    """Every document's piece ids, and the text that they decode to, as digests."""
    with open(tokenizer_file(PIECE_MODEL), "rb") as file:
        model = subwords.PieceModel(file.read())
    encoded = subwords.encode_documents(documents(spark, data).select("doc_id", "text"), model)
    rows = subwords.decode_documents(encoded.drop("text"), model)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def audit_filters(spark: SparkSession, data: str) -> DataFrame:
    """What each of five text filters removes per language, in every order of the filters."""
    labels = spark.read.parquet(f"{data}/labels.parquet")
    return filter_audit.audit_orders(filter_audit.failing_filters(documents(spark, data)), labels)
