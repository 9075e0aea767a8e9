"""Nearest vectors by inner product, found by counting collisions on random projections.

Each projection of a block of vectors is kept as one sorted array. A query opens a window around its
own value in every array, and all windows widen together (virtual rehashing) until enough vectors lie
inside most of them. Those are verified with their exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibayes.session import cut_lineage

PROJECTIONS = 128
COLLISIONS = 0.65  # share of the windows that a candidate must lie in
VERIFIED = 0.1  # windows stop widening at this share of a block, plus ten times the vectors wanted
RADII = 0.3 * 1.1 ** np.arange(27)  # half widths, in standard deviations of a projection
BLOCK_VECTORS = 8192  # at most 65,535, as ranks take 16 bits
BLOCK_QUERIES = 1024
LONG = 0.95  # vectors clearly longer than this share of a block are verified for every query


def usable(vector: str) -> Column:
    """True for vectors that are not null or zero and hold only finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
                 seed: int = 5) -> list[tuple[int, int, float]]:
    """The k best (query, vector, inner product) of one block for each query.

    An extra coordinate gives all vectors the same length, so that the largest inner product is the
    smallest distance. The few longest vectors are left out of that, as they would push all others far
    from every query, and are always verified.
    """
    n, dim = vectors.shape
    directions = np.random.default_rng(seed).normal(size=(dim + 1, PROJECTIONS))
    norms = np.linalg.norm(vectors, axis=1)
    length = np.quantile(norms, LONG)
    long = np.flatnonzero(norms > 1.01 * length)
    scaled = vectors / length
    extra = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
    places = scaled @ directions[:dim] + extra[:, None] * directions[dim]
    places = np.ascontiguousarray(places.T)
    order = np.argsort(places, axis=1, kind="stable")
    arrays = np.take_along_axis(places, order, axis=1)
    centres = queries / np.linalg.norm(queries, axis=1, keepdims=True) @ directions[:dim]
    spread = places.std(axis=1) + 1e-12
    ranks = np.empty(order.shape, dtype=np.uint16)
    np.put_along_axis(ranks, order, np.arange(n, dtype=np.uint16)[None, :], axis=1)
    low, high = (np.stack([np.searchsorted(arrays[p], centres[:, p, None] + side * RADII * spread[p], side=end)
                           for p in range(PROJECTIONS)], axis=1).astype(np.uint16) for side, end in ((-1, "left"), (1, "right")))
    found, step = [], len(RADII) // 2
    for q, query in enumerate(queries):
        def near_within(step: int) -> np.ndarray:
            a, b = low[q, :, step, None], high[q, :, step, None]
            inside = ranks - a < b - a  # unsigned: ranks below a wrap around and fall outside
            return np.flatnonzero(inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= COLLISIONS * PROJECTIONS)

        wanted = 10 * k + VERIFIED * n
        near = near_within(step)  # from where the last query's windows ended
        while len(near) >= wanted and step and len(closer := near_within(step - 1)) >= wanted:
            near, step = closer, step - 1
        while len(near) < wanted and step < len(RADII) - 1:
            step += 1
            near = near_within(step)
        if len(near) < wanted:  # the widest windows hold too few, as when vectors differ much in length
            near = np.arange(n)
        elif len(long):
            near = np.union1d(near, long)
        near = near[ids[near] != query_ids[q]]
        scores = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        found += zip([int(query_ids[q])] * len(best), ids[near][best].tolist(), scores[best].tolist())
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each query its k nearest other vectors: query_id, rank, vec_id, score (columns vec_id, embedding).

    `score` is the inner product in double precision; ties go to the smaller vec_id. Vectors that are
    null, zero or hold a null or non-finite number take no part, and only vectors of the same length
    are compared. With k other vectors or fewer, all are returned. Every block of queries meets every
    block of vectors, and each pair of blocks returns k rows per query.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
    rows = rows.where(usable("embedding") & F.col("vec_id").isNotNull())
    rows = cut_lineage(rows.withColumn("dim", F.size("embedding")), spread=False)
    n, n_queries = rows.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    blocks, groups = -(-n // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    part = lambda many, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(many)).cast("int")
    every = lambda many: F.explode(F.sequence(F.lit(0), F.lit(many - 1)))
    base = rows.withColumn("block", part(blocks, 1)).withColumn("group", every(groups))
    asked = rows.where("is_query").withColumn("group", part(groups, 2)).withColumn("block", every(blocks))

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(queries):
            found = search_block(np.stack(block["embedding"]), block["vec_id"].to_numpy(),
                                 np.stack(queries["embedding"]), queries["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["dim", "block", "group"]
    near = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
