"""Sums over the terms that documents share with classes, worked out block by block.

A document shares most of its terms with most classes, so a row per document, term and class is far more than
the documents themselves. Here documents are dealt into blocks. Each block meets the table of (term, class) values
once, in slices of about SLICE_PAIRS values, and only the finished sums leave it: a row per document and class.

A block has up to BLOCK_TERMS terms for each slice, so it grows with the table, and all copies of the table together
hold about as many values as the documents hold terms.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

BLOCK_TERMS = 4_000_000
SLICE_PAIRS = 4_000_000
# Fewer terms than this are not worth a block of their own, even if cores are idle.
LEAST_TERMS = 250_000
# Values that are added up at a time, and sums that are kept meanwhile.
WINDOW = 1 << 17


def shared_sums(docs: DataFrame, pairs: DataFrame, classes: DataFrame, keys: list[str], values: dict[str, Column],
                group: str | None = None) -> DataFrame:
    """Sum tf * value over the terms that a document shares with a class: (keys..., label, one column per value).

    `docs` carries the keys, `terms` and `n_terms`, `pairs` has a row per (term, label), and `classes` numbers the
    labels (`class_idx`). Values are expressions over the columns of `pairs`, and over the key `group` if one is
    named; a pair whose values are all 0 is not shared. Sums do not depend on the order of rows.
    """
    spot = F.col(group) if group else F.lit(0)
    docs = docs.where("n_terms > 0").select(*keys, "terms", "n_terms", spot.cast("int").alias("_group"))
    slices = pairs.agg(F.greatest(F.ceil(F.count("*") / SLICE_PAIRS), F.lit(1)).cast("int")).scalar()
    share = F.sum("n").over(Window.partitionBy()) / docs.sparkSession.sparkContext.defaultParallelism
    most = F.least(slices * BLOCK_TERMS, F.greatest(share, F.lit(LEAST_TERMS)))
    sizes = docs.groupBy("_group").agg(F.sum("n_terms").alias("n")).select("_group", F.ceil(F.col("n") / most).cast("int").alias("blocks"))
    blocks = sizes.agg(F.map_from_entries(F.collect_list(F.struct("_group", "blocks")))).scalar()
    slice_of = lambda term: F.pmod(F.xxhash64(term), F.col("_slices"))
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    dealt = docs.select("*", F.pmod(F.xxhash64(*keys), blocks[F.col("_group")]).cast("int").alias("_block"), slices.alias("_slices"))
    dealt = dealt.select("*", numbers("_slices").alias("_slice")).withColumn(
        "terms", F.when(F.col("_slices") == 1, F.col("terms")).otherwise(F.filter("terms", lambda t: slice_of(t) == F.col("_slice"))))

    ids = classes.select("label", "class_idx").distinct()
    named = pairs.join(ids, "label").select("*", blocks.alias("_sizes")).select("*", F.explode("_sizes").alias("_group", "_blocks"))
    if group:
        named = named.withColumn(group, F.col("_group"))
    valued = named.select("_group", "_blocks", "term", "class_idx", *[v.cast("double").alias(name) for name, v in values.items()])
    valued = valued.where(" OR ".join(f"{name} != 0" for name in values))
    by_term = valued.groupBy("_group", "_blocks", "term").agg(F.collect_list(F.struct("class_idx", *values)).alias("of"))
    by_term = by_term.select("*", slices.alias("_slices")).select(
        "_group", numbers("_blocks").alias("_block"), slice_of(F.col("term")).cast("int").alias("_slice"), "term",
        *[F.col(f"of.{name}").alias(name) for name in ("class_idx", *values)])

    schema = StructType([*docs.select(*keys).schema, StructField("class_idx", IntegerType()),
                         *[StructField(name, DoubleType()) for name in values]])
    place = ["_group", "_block", "_slice"]
    sums = dealt.select(*place, "terms", *keys).groupBy(*place).cogroup(by_term.groupBy(*place)).applyInArrow(
        block_sums(keys, list(values), to_arrow_schema(schema)), schema)
    return sums.join(ids, "class_idx").select(*keys, "label", *values)


def block_sums(keys: list[str], values: list[str], schema: pa.Schema):
    """The function that adds up the values of one block of documents and one slice of terms."""

    def add_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        found = []
        if docs.num_rows and pairs.num_rows:
            lists = pairs["class_idx"].combine_chunks()
            ends = np.cumsum(pc.list_value_length(lists).to_numpy())
            sizes = np.diff(ends, prepend=0)
            classes, class_of = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            columns = []
            for name in values:
                value = pairs[name].combine_chunks().flatten().to_numpy()
                coarse = np.rint(value * 2.0**36) / 2.0**36  # multiples of 2^-36 add up without rounding
                rest = value - coarse
                columns.append((coarse, rest if rest.any() else None))
            terms = pairs["term"].combine_chunks()
            for batch in docs.to_batches():
                for rows, label, sums in _sums(batch["terms"], terms, ends - sizes, sizes, class_of, len(classes), columns):
                    kept = batch.select(keys).take(pa.array(rows))
                    table = pa.Table.from_arrays([*kept.columns, pa.array(classes[label]), *map(pa.array, sums)], names=schema.names)
                    found.append(table.cast(schema))
        return pa.concat_tables(found) if found else schema.empty_table()

    return add_up


def _sums(texts: pa.ListArray, terms: pa.Array, starts, sizes, class_of, n_classes: int, columns):
    """Yield rows, classes and sums of the documents of a batch, some documents at a time."""
    place = pc.index_in(texts.flatten(), value_set=terms)
    known = place.is_valid().to_numpy(zero_copy_only=False)
    row = pc.list_parent_indices(texts).to_numpy()[known].astype(np.int64)
    pair, tf = np.unique(row * len(terms) + place.drop_null().to_numpy(), return_counts=True)
    row, place = np.divmod(pair, len(terms))
    work = np.concatenate([[0], np.cumsum(sizes[place])])
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(work[first], work[first[at]] + WINDOW, "right")) - 1
        end = min(max(end, at + 1), at + max(1, WINDOW // n_classes), len(texts))
        some = slice(first[at], first[end])
        n = sizes[place[some]]
        source = np.arange(n.sum()) + np.repeat(starts[place[some]] - (work[some] - work[first[at]]), n)
        cell = np.repeat((row[some] - at) * n_classes, n) + class_of[source]
        times = np.repeat(tf[some].astype(float), n)
        cells = np.flatnonzero(np.bincount(cell, minlength=1))
        sums = []
        for coarse, rest in columns:
            total = np.bincount(cell, times * coarse[source], 1)[cells]
            sums.append(total if rest is None else total + np.bincount(cell, times * rest[source], 1)[cells])
        yield cells // n_classes + at, cells % n_classes, sums
        at = end
