"""Checks on the raw corpus scan before training: problem counts and a quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibayes.sources.corpus import is_hidden
from lexibayes.functions.text import path_segment
from lexibayes.session import cut_lineage

ISSUES = ["hidden", "empty", "repeated_row", "superseded", "nested", "bad_utf8", "crlf", "no_final_newline"]


def _flags(df: DataFrame) -> DataFrame:
    text = F.col("content").cast("string")
    return df.select(
        "*",
        is_hidden(path_segment("path", -1)).alias("hidden"),
        (F.col("n_bytes") == 0).alias("empty"),
        (F.size(F.split("path", "/")) > 4).alias("nested"),
        (~F.is_valid_utf8(text)).alias("bad_utf8"),
        text.contains("\r\n").alias("crlf"),
        ((F.length("content") > 0) & ~(text.endswith("\n") | text.endswith("\r"))).alias("no_final_newline"),
    )


def corpus_quality_report(files: DataFrame) -> DataFrame:
    """Count raw scan rows per problem kind (repeats counted); every kind appears, 0 when absent.

    `repeated_row` is rows minus distinct rows, and `superseded` counts distinct rows
    that are not the newest version of their path. Exactly one distinct row per path
    is the newest, so superseded = distinct rows - distinct paths, and no ordering of
    file bytes is needed. The flags are computed on each row before any shuffle and
    rows are told apart by a SHA-256 digest, so file contents never leave their task.
    """
    flags = ["hidden", "empty", "nested", "bad_utf8", "crlf", "no_final_newline"]
    flagged = _flags(files).select("path", "modified_at", "n_bytes", F.sha2("content", 256).alias("digest"), *flags)
    distinct = flagged.groupBy("path", "modified_at", "n_bytes", "digest").agg(
        F.count("*").alias("copies"), *[F.max(k).alias(k) for k in flags])
    weighted = [F.sum(F.when(F.col(k), F.col("copies")).otherwise(0)).alias(k) for k in flags]
    totals = distinct.agg(
        *weighted,
        F.sum(F.col("copies") - 1).alias("repeated_row"),
        (F.count("*") - F.count_distinct("path")).alias("superseded"),
    )
    pairs = F.array(*[F.struct(F.lit(k).alias("issue"), F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("n_rows"))
                      for k in ISSUES])
    return totals.select(F.inline(pairs))


def current_paths(files: DataFrame, roots: tuple[str, ...] = ("topics", "regions")) -> DataFrame:
    """The newest version of every path under the given roots, hidden files included."""
    in_roots = F.lit(False)
    for root in roots:
        in_roots = in_roots | F.col("path").startswith(f"corpus/{root}/")
    best = F.max(F.struct("modified_at", "content", "n_bytes")).alias("_v")
    return files.where(in_roots).groupBy("path").agg(best).select("path", "_v.*")


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add `reason`, the first of hidden, empty, bad_utf8, nested that applies (null when fit),
    and `accepted`."""
    flagged = _flags(df)
    reason = (
        F.when(F.col("hidden"), "hidden")
        .when(F.col("empty"), "empty")
        .when(F.col("bad_utf8"), "bad_utf8")
        .when(F.col("nested"), "nested")
    )
    return flagged.select(*df.columns, reason.alias("reason")).withColumn("accepted", F.col("reason").isNull())


def quarantine_bad_files(files: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Split current files into accepted documents and a quarantine with reasons, store both,
    and return one (path, accepted, reason) row per current path read back from storage."""
    judged = quarantine_reason(current_paths(files))
    # Both tables come from one judged copy, so the scan and dedup run once.
    judged = cut_lineage(judged)
    judged.where("accepted").drop("reason", "accepted").write.mode("errorifexists").parquet(accepted_path)
    judged.where("not accepted").select("path", "reason", "modified_at", "n_bytes").write.mode(
        "errorifexists").parquet(quarantine_path)
    spark = judged.sparkSession
    accepted = spark.read.parquet(accepted_path).select("path", F.lit(True).alias("accepted"),
                                                       F.lit(None).cast("string").alias("reason"))
    rejected = spark.read.parquet(quarantine_path).select("path", F.lit(False).alias("accepted"), "reason")
    return accepted.unionByName(rejected)
