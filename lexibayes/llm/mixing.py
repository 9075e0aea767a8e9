"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of a source, document after document, are one long row of blocks. Output shards draw
how many blocks they take from each source; a pseudorandom permutation of the block numbers says
which ones, so no block comes a second time before all of its source have come once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexibayes.llm.rows import WORD, releasing
from lexibayes.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 1024
RUN_SLOTS = 10_000
TASK_SLOTS = 1_000_000
RUNS = 1024  # parts in which the documents of one source are laid out


def lay_out_words(docs: DataFrame) -> DataFrame:
    """Add `size`, the words of a document, and `first_word`, its place in its source's row of words.

    A source's documents are split by hash into runs that are summed up one by one, so a source
    with most of the rows still spreads over many tasks.
    """
    sized = docs.withColumns({"size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
                              "_run": F.pmod(F.xxhash64("doc_id"), F.lit(RUNS))})
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    within = before(Window.partitionBy("source", "_run").orderBy("doc_id", "size"))
    runs = (sized.groupBy("source", "_run").agg(F.sum("size").alias("_words"))
            .select("source", "_run", F.coalesce(F.sum("_words").over(
                before(Window.partitionBy("source").orderBy("_run"))), F.lit(0)).alias("_start")))
    placed = sized.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
    runs = runs.alias("r")
    return (placed.join(runs, F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d._run") == F.col("r._run")))
            .select("d.*", (F.col("_start") + F.col("_within")).alias("first_word")).drop("_run", "_within"))


def target_words(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, most_repeats: float = 3.0) -> list[float]:
    """Words to take from each source, in total as many as there are.

    Weights repeat along the sources. A source gives at most `most_repeats` times its words; what
    is beyond that is shared out among the others by weight.
    """
    share = np.array([weights[i % len(weights)] for i in range(len(sizes))])
    size, target = np.array(sizes, dtype=float), np.zeros(len(sizes))
    open_ = size > 0
    left = size.sum()
    while open_.any():
        offer = left * share * open_ / share[open_].sum()
        over = open_ & (offer > most_repeats * size)
        if not over.any():
            target[open_] = offer[open_]
            break
        target[over] = most_repeats * size[over]
        left -= target[over].sum()
        open_ &= ~over
    return target.tolist()


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for every key, applied to each index.

    A four-round Feistel network permutes the next larger power of four; values beyond `size`
    are sent through it again until they fall inside.
    """
    half = np.maximum(np.ceil(np.log2(np.maximum(size, 2)) / 2), 1).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low[todo])
        out[todo] = (left << half[todo]) | right
        todo = out >= size.astype(np.uint64)
    return out.astype(np.int64)


def draw_counts(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard takes from each source: multinomial draws from what is still owed."""
    rng, owed = np.random.default_rng(seed), np.array(blocks, dtype=np.int64)
    counts = np.zeros((shards, len(blocks)), dtype=np.int64)
    for shard in range(shards):
        need = -(-int(owed.sum()) // (shards - shard))
        while need:
            drawn = np.minimum(rng.multinomial(need, owed / owed.sum()), owed)
            counts[shard] += drawn
            owed -= drawn
            need -= int(drawn.sum())
    return counts


def draw_blocks(spark: SparkSession, sources: pd.DataFrame, shards: int, block_words: int, seed: int) -> DataFrame:
    """Every block that the mix takes: source, block, copy, shard and the words used of it.

    `sources` has source, words and target. The short last block of a source comes last in each
    round, and the last block taken is cut, so a source gives its target to the word.
    """
    full, words = sources["words"] // block_words, sources["words"]
    wanted = sources["target"].round().astype("int64")
    per_round = -(-words // block_words)
    rest = wanted % words.clip(lower=1)
    blocks = wanted // words.clip(lower=1) * per_round + -(-rest // block_words)
    counts = draw_counts(blocks.tolist(), shards, seed)
    firsts = counts.cumsum(axis=0) - counts
    each = list(zip(sources["source"].tolist(), range(len(sources)), full.tolist(), per_round.tolist(), words.tolist(),
                    wanted.tolist()))
    plan = [(shard, first, n, *each[i]) for shard in range(shards)
            for i, (first, n) in enumerate(zip(firsts[shard].tolist(), counts[shard].tolist())) if n]
    plan = spark.createDataFrame(plan, "shard int, first long, n long, source string, number long, full long, "
                                       "per_round long, words long, wanted long")
    # Long runs of slots are cut up and dealt out before they are listed one by one.
    runs = plan.withColumn("start", F.explode(F.expr(f"sequence(first, first + n - 1, {RUN_SLOTS})")))
    runs = runs.repartition(1 + int(blocks.sum()) // TASK_SLOTS)
    slots = runs.withColumn("slot", F.explode(F.expr(f"sequence(start, least(start + {RUN_SLOTS}, first + n) - 1)")))
    slots = slots.withColumns({"copy": F.expr("slot div per_round"), "place": F.expr("slot % per_round")})

    @F.pandas_udf("long")
    def block(place: pd.Series, full: pd.Series, number: pd.Series, copy: pd.Series) -> pd.Series:
        out, inside = place.to_numpy(copy=True), (place < full).to_numpy()
        key = ((number * 1_000_003 + copy) * 1_000_003 + seed).to_numpy().astype(np.uint64)
        out[inside] = permute(out[inside], full.to_numpy()[inside], key[inside])
        return pd.Series(out)

    used = F.least(F.lit(block_words).cast("long"), F.expr(f"wanted - copy * words - place * {block_words}"))
    return slots.select("shard", "source", "copy", block("place", "full", "number", "copy").alias("block"), used.alias("used"))


def source_targets(laid_out: DataFrame) -> pd.DataFrame:
    """One row per source in code-point order, null last: source, words, target."""
    sums = laid_out.groupBy("source").agg(F.sum("size").alias("words")).collect()
    sums = sorted(((r["source"], r["words"]) for r in sums), key=lambda r: (r[0] is None, r[0] or ""))
    table = pd.DataFrame({"source": pd.Series([s for s, _ in sums], dtype=object),
                          "words": pd.Series([w for _, w in sums], dtype="int64")})
    return table.assign(target=target_words(table["words"].tolist()))


def taken_spans(laid_out: DataFrame, sources: pd.DataFrame, shards: int = 64, block_words: int = BLOCK_WORDS,
                seed: int = 11) -> DataFrame:
    """The words that the mix takes of each document: source, first_word, shard, copy, from, to.

    `from` and `to` count words within the document.
    """
    blocks = draw_blocks(laid_out.sparkSession, sources, shards, block_words, seed).alias("b")
    parts = (laid_out.where("size > 0").select("source", "first_word", "size")
             .withColumn("block", F.explode(F.expr(
                 f"sequence(first_word div {block_words}, (first_word + size - 1) div {block_words})"))).alias("p"))
    start = F.col("p.block") * block_words
    joined = parts.join(blocks, F.col("p.source").eqNullSafe(F.col("b.source")) & (F.col("p.block") == F.col("b.block")))
    return (joined.select("p.source", "first_word", "shard", "copy",
                          F.greatest(F.lit(0).cast("long"), start - F.col("first_word")).alias("from"),
                          F.least("size", start + F.col("used") - F.col("first_word")).alias("to"))
            .where(F.col("to") > F.col("from")))


def taken_words(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's) and taken, repeats counted.

    A null text has no words; a null source is a source of its own. Repeated rows are separate
    documents. The same rows give the same mix on every run.
    """
    laid_out = lay_out_words(docs.select("doc_id", "source", "text")).drop("text")
    laid_out = cut_lineage(laid_out, spread=False)
    sources = source_targets(laid_out)
    taken = (taken_spans(laid_out, sources).groupBy("source", "first_word")
             .agg(F.sum(F.col("to") - F.col("from")).alias("taken")).alias("t"))
    table = docs.sparkSession.createDataFrame(
        list(zip(*(sources[c].tolist() for c in ("source", "words", "target")))), "source string, source_size long, target double").alias("s")
    rows = laid_out.alias("d").join(table, F.col("d.source").eqNullSafe(F.col("s.source")))
    same = (F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.first_word") == F.col("t.first_word"))
            & (F.col("d.size") > 0))
    return rows.join(taken, same, "left").select("doc_id", "size", "source_size", "target",
                                                 F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def cut_words(text: str, spans: list[tuple[int, int]], size: int) -> str:
    """The words of the spans with the white space between them as it was; a whole text stays as it is."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] == start:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    if merged == [[0, size]]:
        return text
    marks = [m.span() for m in re.finditer(WORD, text)]
    return "\n".join(text[marks[a][0]:marks[b - 1][1]] for a, b in merged)


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus, with the columns of `docs`: a row for each copy of a document's taken words.

    A document that the mix takes twice gives two rows; one of which it takes a part gives that
    part. `n_chars`, where there is such a column, is counted anew. Texts without words are not taken.
    """
    read, rest = ["doc_id", "source", "text"], [c for c in docs.columns if c not in ("doc_id", "source", "text")]
    # Other columns travel in one of their own, as they may be called like those made here.
    whole = docs.select(*read, F.struct(F.lit(0), *[F.col(f"`{c}`") for c in rest]).alias("_other"))
    # Sources are laid out without texts, which meet their spans by two hashes of the row: one shuffle of texts.
    parts = ["doc_id", "text", F.col("source").isNull(), "source"]
    whole = whole.where("text IS NOT NULL").withColumns({"_a": F.xxhash64(*parts), "_b": F.hash(*parts)})
    laid_out = cut_lineage(lay_out_words(whole.drop("_other")).drop("text"), spread=False)
    spans = (taken_spans(laid_out, source_targets(laid_out)).groupBy("source", "first_word", "copy")
             .agg(F.collect_list(F.struct("from", "to")).alias("spans"))
             .groupBy("source", "first_word").agg(F.collect_list("spans").alias("copies")).alias("t"))
    same = F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.first_word") == F.col("t.first_word"))
    # Repeated rows have equal hashes; each of them gets the spans of one place.
    places = (laid_out.where("size > 0").alias("d").join(spans, same, "left")
              .groupBy("_a", "_b").agg(F.first("size").alias("size"), F.sort_array(F.collect_list(
                  F.struct("d.first_word", F.coalesce("copies", F.array()).alias("copies")))).alias("places")))

    @F.pandas_udf("string")
    @releasing
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans, sizes in batches:
            yield pd.Series([None if t is None else cut_words(t, [(s["from"], s["to"]) for s in p], n)
                             for t, p, n in zip(texts, spans, sizes)], dtype=object)

    nth = F.row_number().over(Window.partitionBy("_a", "_b").orderBy("doc_id"))
    mixed = whole.join(places, ["_a", "_b"]).withColumn("_nth", nth)
    mixed = mixed.withColumn("spans", F.explode(F.get("places", F.col("_nth") - 1)["copies"]))
    # Texts that are taken whole stay in the JVM.
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    part = cut(F.when(taken < F.col("size"), F.col("text")), "spans", "size")
    mixed = mixed.withColumn("text", F.coalesce(part, "text"))
    columns = {c: F.col(c) if c in read else F.col(f"_other.`{c}`") for c in docs.columns}
    if "n_chars" in rest:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[value.alias(c) for c, value in columns.items()])
