"""Shared steps of the operators: splits by document id, bounded samples, long texts in pieces."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_IDS = 2_000_000


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def worked_out(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns (or replace them) whose values are worked out once per row.

    Spark copies the expression of an ordinary column into filters and other columns that use it, which
    repeats long work, at worst for every element of an array. It does not do so for generated columns.
    """
    one = F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()])))
    return df.select(*[c for c in df.columns if c not in columns], one)


def sample_per_group(df: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """Up to `size` rows of every group, those with the smallest hashes of their keys, so the same ones on each run.

    Groups are counted first. Only keys whose hash lies under a threshold, about twice `size` of them in
    each group, are then ranked, so a hot group costs no more than others. At most size x groups keys are
    joined back to the rows.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 53)) / float(1 << 53)
    counts = df.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_rows"))
    likely = (df.select(key, group, place.alias("_place")).join(counts, F.col(group).eqNullSafe(F.col("_group")))
              .where(F.col("_place") * F.col("_rows") <= 2 * size + 100))
    first = Window.partitionBy(group).orderBy("_place", key)
    picked = likely.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= size).select(key).distinct()
    return df.join(F.broadcast(picked), key, "left_semi")


def rows_with_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of `df` whose doc_id is in `ids`, a stored table of distinct ids.

    Up to BROADCAST_IDS ids, some 100 MB, go to every task, so that texts stay where they are. More
    are joined by a shuffle of both sides.
    """
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a function over a task's batches hand its memory back to the system when it ends.

    Python workers outlive their tasks, and what they have freed but kept would add to the needs of the next job.
    """
    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
            if trim:
                trim(0)

    return run


def pieces(text: str, size: int = 1 << 18) -> Iterator[str]:
    """The text in pieces of about `size` characters, cut at white space where there is any."""
    start = 0
    while len(text) - start > size:
        cut = start + size
        while cut > start and not text[cut - 1].isspace():
            cut -= 1
        cut = cut if cut > start else start + size
        yield text[start:cut]
        start = cut
    yield text[start:]
