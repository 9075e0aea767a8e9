"""Tokenizers: one row per term occurrence.

The classifier reads documents that are already tokenized, one term per line, so
its term is a whole non-blank line. The index splits text on white space.
Both accept a binary `content` column (decoded as UTF-8 with U+FFFD for bad bytes)
or a string column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibayes.functions.text import as_text, line_term_array, token_array


def _explode(docs: DataFrame, terms, keys: list[str]) -> DataFrame:
    return docs.select(*keys, F.posexplode(terms).alias("_pos", "term")).select(
        *keys, (F.col("_pos") + 1).cast("bigint").alias("pos"), "term"
    )


def line_terms(docs: DataFrame, text_col: str = "content", keys: list[str] | None = None) -> DataFrame:
    """Every non-blank line is one term, kept exactly; pos counts kept terms from 1."""
    keys = keys or ["doc_id", "label"]
    return _explode(docs, line_term_array(as_text(text_col)), keys)


def whitespace_terms(docs: DataFrame, text_col: str = "content", keys: list[str] | None = None) -> DataFrame:
    """Maximal runs of characters other than space, tab, LF, CR and form feed; pos counts from 1."""
    keys = keys or ["doc_id", "label"]
    return _explode(docs, token_array(as_text(text_col)), keys)


TOKENIZERS = {"line": line_term_array, "whitespace": token_array}


def term_arrays(docs: DataFrame, tokenizer: str = "line", text_col: str = "content") -> DataFrame:
    """Replace the text column by the array of its terms (`terms`) and its length (`n_terms`).

    Keeping the array on the document row lets later steps take document lengths
    without a join, and count terms per document before any shuffle.
    """
    arr = TOKENIZERS[tokenizer](as_text(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"").cast("binary"))))
    return docs.withColumn("terms", arr).withColumn("n_terms", F.size("terms").cast("bigint")).drop(text_col)
