"""How document filters overlap, and what each of them removes in every order in which they could run.

Filters A to E, each named for the documents that it removes:

- A: fewer than 100 words;
- B: fewer than 80 different words in every 100;
- C: more than 10 capital letters A-Z in every 100 characters;
- D: one of the characters # $ % & * |;
- E: a text that a document with a smaller doc_id has too, whether that one is removed or not.

A document's failures are a number with one bit per filter. Documents are counted by that number, of
which there are 32, and all orders are worked out from the counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lexibayes.session import cut_lineage

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"
BROADCAST_HASHES = 2_000_000  # hashes of repeated texts sent to every task at most, 8 bytes each


def text_failures(text: str | None) -> int:
    """The bits of filters A to D. Words are runs of anything but the six ASCII white-space characters."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * capitals > 10 * len(text or "")) << 2 | (len(raw.translate(None, MARKS)) < len(raw)) << 3)


@F.pandas_udf(IntegerType())
def failures_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_failures).astype("int32")


def copies(docs: DataFrame) -> DataFrame:
    """The rows whose text a row with a smaller doc_id has too (columns doc_id, text, hash).

    Only texts whose hash occurs twice are compared, with one text of each kind, so a text with many
    copies is sent once for each task that holds it.
    """
    repeated = cut_lineage(docs.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), spread=False)
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    some = docs.join(repeated, "hash", "left_semi")
    first = some.groupBy("hash", "text").agg(F.min("doc_id").alias("first")).alias("f")
    same = ((F.col("d.hash") == F.col("f.hash")) & (F.col("d.text") == F.col("f.text")) & (F.col("d.doc_id") > F.col("f.first")))
    return some.alias("d").join(first, same, "left_semi")


def failing_filters(docs: DataFrame) -> DataFrame:
    """Documents by what they fail: doc_id, part (the language), failed (bits), n (columns doc_id, lang, text).

    A null text is empty and a null language the empty string. Repeated rows are counted in `n`; they are
    no copies of each other, as their doc_id is the same. Rows without a doc_id are copies of none.
    """
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    failed = rows.select("doc_id", "part", "hash", failures_of("text").alias("failed"), F.lit(1).alias("n")).unionByName(
        copies(rows).select("doc_id", "part", "hash", F.lit(COPY).alias("failed"), F.lit(0).alias("n")))
    return failed.groupBy("doc_id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n")).drop("hash")


def audit_orders(failing: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per part.

    Returns part, filter_order, step (from 1, its filter is that letter of the order) and document counts:

    - kept after the step, and removed by it;
    - redundant: failing its filter, but removed by an earlier one;
    - unique_fails: failing its filter alone;
    - good_lost, toxic_lost: removed here and labelled quality 1, or toxic 1, in `labels`;
    - shapley: what its filter removes, summed over all orders.

    A document without labels counts as neither good nor toxic, one with several as what any of them says.
    """
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    joined = failing.join(marked, "doc_id", "left")
    sums = {"n": F.sum("n"), **{c: F.sum(F.coalesce(F.col(c), F.lit(0)) * F.col("n")) for c in ("good", "toxic")}}
    combinations = joined.groupBy("part", "failed").agg(*[value.alias(name) for name, value in sums.items()])
    parts = combinations.groupBy("part").agg(F.collect_list(F.struct("failed", *sums)).alias("counts"))
    orders = F.explode(F.lit(["".join(order) for order in permutations(FILTERS)])).alias("filter_order")
    bits = F.expr(f"transform(split(filter_order, ''), f -> shiftleft(1, instr('{FILTERS}', f) - 1))").alias("bits")
    rows = parts.select("part", "counts", orders).select("*", bits).select("*", F.posexplode("bits").alias("done", "own"))
    rows = rows.withColumn("before", F.expr("aggregate(slice(bits, 1, done), 0, (a, b) -> a + b)"))

    def count(condition, what: str = "n") -> Column:
        return F.aggregate(F.filter("counts", condition), F.lit(0).cast("long"), lambda total, c: total + c[what])

    fails = lambda c: c["failed"].bitwiseAND(F.col("own")) != 0
    passed = lambda c: c["failed"].bitwiseAND(F.col("before")) == 0
    removed = lambda c: fails(c) & passed(c)
    # Of the filters that a document fails, each comes first in the same number of orders.
    share = lambda c: (factorial(len(FILTERS)) / F.bit_count(c["failed"])).cast("long") * c["n"]
    return rows.select(
        "part", "filter_order", (F.col("done") + 1).alias("step"),
        count(lambda c: ~fails(c) & passed(c)).alias("kept"), count(removed).alias("removed"),
        count(lambda c: fails(c) & ~passed(c)).alias("redundant"), count(lambda c: c["failed"] == F.col("own")).alias("unique_fails"),
        count(removed, "good").alias("good_lost"), count(removed, "toxic").alias("toxic_lost"),
        F.aggregate(F.filter("counts", fails), F.lit(0).cast("long"), lambda total, c: total + share(c)).alias("shapley"))
