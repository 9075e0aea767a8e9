"""Rules for document quality: counts of repeats and symbols, and distance from the language's usual text.

The share of letters, digits and other character classes, and the share of each of the language's
most common words, are compared with those of all documents in that language by Jensen-Shannon distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibayes.llm.rows import WORD, worked_out
from lexibayes.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
# Classes of characters; what matches none of them, mostly small letters, is a class of its own.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "mark": r"[.,;:?!'\"()\-]", "symbol": r"[#*$%&|<>=+~^_@/\\{}\[\]]"}
COMMON_WORDS = 20
BROADCAST_LANGUAGES = 10_000  # references of up to this many languages take a few megabytes
WINDOW = 5


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def char_shares(text: Column, chars: Column) -> Column:
    """Share of each class among the characters of the words."""
    counts = [F.regexp_count(text, F.lit(pattern)) / F.greatest(chars, F.lit(1)) for pattern in CLASSES.values()]
    return F.array(*counts)


def total(x: Column, kind: str = "long") -> Column:
    return F.aggregate(x, F.lit(0).cast(kind), lambda a, v: a + v)


def count_features(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, `_word_hashes` and `_char_shares`.

    A null text has no words. `n_repeat_words` counts the words covered by any five-word window that
    occurs at least twice in the text, its first occurrence included.
    """
    text = F.coalesce("text", F.lit(""))
    rows = worked_out(docs, {
        "_words": words_of(text), "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))})
    rows = rows.withColumn("word_chars", total(F.transform("_words", lambda w: F.char_length(w).cast("long"))))
    rows = worked_out(rows, {
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_char_shares": char_shares(text, F.col("word_chars")),
        "_word_hashes": F.transform("_words", lambda w: F.xxhash64(w))})
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), F.size("_word_hashes") - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.struct(
        F.xxhash64(*[F.get("_word_hashes", i + k) for k in range(WINDOW)]).alias("hash"), i.alias("start")))
    rows = worked_out(rows, {"_windows": F.sort_array(windows)})
    repeated = F.filter(F.transform("_windows", lambda w, i: F.when(
        (w["hash"] == F.get("_windows", i + 1)["hash"]) | (w["hash"] == F.get("_windows", i - 1)["hash"]), w["start"])),
        lambda start: start.isNotNull())
    covered = F.aggregate(
        F.sort_array(repeated), F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("_words")),
        lambda a, start: F.struct(start.alias("last"), (a["_words"] + F.least(F.lit(WINDOW), start - a["last"])).alias("_words")))
    return (worked_out(rows, {"n_repeat_words": covered["_words"].cast("long")})
            .drop("_words", "_lines", "_windows"))


def language_references(docs: DataFrame) -> DataFrame:
    """One row per language: its median share of each character class, the hashes of its most common words
    and their shares.

    Counts cover every document. Medians are not moved by a minority of odd documents. The common
    words come from a sketch of bounded size.
    """
    rows = docs.select("lang", "text").where("text IS NOT NULL")
    in_words = F.char_length("text") - F.regexp_count("text", F.lit(SPACE))
    chars = rows.select("lang", char_shares(F.col("text"), in_words).alias("s"))
    chars = chars.groupBy("lang").agg(F.array(*[F.percentile_approx(F.col("s")[i], 0.5, 1000)
                                                for i in range(len(CLASSES))]).alias("_char_reference"))
    words = (rows.select("lang", F.explode(words_of(F.col("text"))).alias("word")).groupBy("lang")
             .agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, 10000)").alias("top"), F.count("*").alias("n")))
    words = words.select("lang", F.transform("top.item", lambda w: F.xxhash64(w)).alias("_common_words"),
                         F.transform("top.count", lambda c: c / F.col("n")).alias("_word_reference"))
    return chars.alias("c").join(words.alias("w"), F.col("c.lang").eqNullSafe(F.col("w.lang"))).select(
        F.col("c.lang").alias("_lang"), "_char_reference", "_common_words", "_word_reference")


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms, given as the shares of all classes but the last."""
    def term(a: Column, b: Column) -> Column:
        return (F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
                + F.when(b > 0, b * F.log2(2 * b / (a + b))).otherwise(0.0))

    def rest(x: Column) -> Column:
        return F.greatest(F.lit(0.0), 1 - total(x, "double"))

    return F.sqrt(F.greatest(F.lit(0.0), total(F.zip_with(p, q, term), "double") + term(rest(p), rest(q))) / 2)


def judge_documents(docs: DataFrame, most_distance: float = 0.5, noise: float = 6.0, least_words: int = 20) -> DataFrame:
    """Add the counts, `char_distance`, `word_distance`, `base_failed` and `kept` (columns text and lang).

    A document fails the base rules with fewer than 10 words or more than a fifth of them in repeated
    windows. Of the others, those fail whose two distances add up to more than `most_distance` plus
    `noise` per word: histograms of short texts differ by chance. Texts under `least_words` words are
    too short to compare. Documents without a language are compared with each other. Other columns
    and repeated rows are kept.
    """
    rows = count_features(docs)
    references = cut_lineage(language_references(docs), spread=False)
    if references.count() <= BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    rows = rows.join(references, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    rows = worked_out(rows, {"_common": F.filter("_word_hashes", lambda w: F.array_contains("_common_words", w))})
    shares = F.transform("_common_words", lambda c: F.size(F.filter("_common", lambda w: w == c)) / F.greatest("n_words", F.lit(1)))
    rows = worked_out(rows, {
        "char_distance": js_distance(F.col("_char_shares"), F.col("_char_reference")),
        "word_distance": js_distance(shares, F.col("_word_reference")),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))})
    odd = (F.col("n_words") >= least_words) & (
        F.col("char_distance") + F.col("word_distance") > most_distance + noise / F.col("n_words"))
    return rows.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).drop(
        "_word_hashes", "_common", "_lang", "_char_shares", "_char_reference", "_common_words", "_word_reference")
