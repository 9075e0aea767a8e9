"""Column expressions for decoding, splitting and hashing corpus text.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"
# A whitespace token is a maximal run of characters other than space, tab, LF, CR and form feed.
TOKEN = r"[^ \t\n\r\f]+"
# A line is a classifier term when it holds at least one character above U+0020. A match starts at the start of a
# line only and never gives back what it has taken, so long blank lines are passed in linear time.
VISIBLE_LINE = r"(?<![^\r\n])[\x00-\x20&&[^\r\n]]*+[^\x00-\x20][^\r\n]*+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: str | Column) -> Column:
    """Text of a string or binary column; bytes that are not valid UTF-8 become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def line_array(text: str | Column) -> Column:
    """Lines of a text, split at CRLF, CR or LF, without their terminators.

    A final line break does not start a new line, and empty text has no lines.
    Null text stays null, which explodes to no rows.
    """
    parts = F.split(_col(text), LINE_BREAK, -1)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def line_term_array(text: str | Column) -> Column:
    """Classifier terms: every line that is not blank, kept exactly (no trimming or case folding)."""
    return F.regexp_extract_all(_col(text), F.lit(VISIBLE_LINE), 0)


def token_array(text: str | Column) -> Column:
    """Index tokens: maximal runs of non-whitespace characters, case and punctuation kept."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN), 0)


def path_segment(path: str | Column, index: int) -> Column:
    """The index-th `/`-separated segment of a path (1-based, negative from the end); null if absent."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(index))


def split_bucket(key: str | Column, seed: int, buckets: int) -> Column:
    """Reproducible bucket of a key: the first 8 hex digits of MD5("<seed>:<key>") as an unsigned
    integer, modulo `buckets`. It depends on the key alone, never on partitioning or reruns."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def utc_hour(time: str) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)
