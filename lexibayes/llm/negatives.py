"""Hard negatives by threshold joins: the best vectors of other labels within a window below each positive.

A block of vectors is indexed by dimension. Each vector leaves out its leading dimensions for as long as
their norm alone cannot lift a score to the threshold. Scores are added up from the indexed dimensions;
pairs that the norms of what was left out cannot lift to the threshold go, and the others are completed.
Thresholds start high, where the index is small, and are lowered until every window is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibayes.session import cut_lineage

SCALE = 256  # vectors are compared by the whole numbers floor(SCALE * x)
BLOCK_VECTORS = 16_384
BLOCK_ANCHORS = 16_384
TOGETHER = 128  # anchors whose scores with a block are held at a time
LEVELS = (0.9, 0.7, 0.4, 0.0)  # thresholds, from the top of the windows (1) to their bottom (0)
LISTS = 8  # posting lists read at a time


class BlockIndex:
    """Whole-number vectors with their dimensions in ascending order of weight, and the norms of leading parts."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort((vectors**2).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.norms = self.leading_norms(self.vectors)

    @staticmethod
    def leading_norms(vectors: np.ndarray) -> np.ndarray:
        """Norm of the first 0, 1, 2, ... dimensions of each vector."""
        return np.sqrt(np.pad(np.cumsum(vectors**2, axis=1), ((0, 0), (1, 0))))

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query (dimensions in `order`) the vectors whose score is at least `least`, and their scores."""
        lengths = self.leading_norms(queries)
        threshold = (least / np.maximum(lengths[:, -1], 1e-9)).min()
        left_out = np.maximum((self.norms < threshold - 1e-6).sum(axis=1) - 1, 0)
        rows = np.argsort(left_out, kind="stable")
        left_out = left_out[rows]
        # Rows that index a dimension stand in front of those that leave it out, so each posting list is a prefix.
        indexed = self.vectors[rows] * (np.arange(self.vectors.shape[1]) >= left_out[:, None])
        scores = np.zeros((len(queries), len(rows)))
        for start in range(0, indexed.shape[1], LISTS):
            n = np.searchsorted(left_out, start + LISTS)
            scores[:, :n] += queries[:, start:start + LISTS] @ indexed[:n, start:start + LISTS].T
        missing = self.norms[rows, left_out]
        for query, length, known, low in zip(queries, lengths, scores, least):
            near = np.flatnonzero(known + length[left_out] * missing >= low - 0.5)
            open_ = near[left_out[near] > 0]
            known[open_] = self.vectors[rows[open_]] @ query
            near = near[known[near] >= low]
            yield rows[near], known[near]


def fill_windows(index: BlockIndex, ids: np.ndarray, groups: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 query_groups: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> list[tuple[int, int, int, float]]:
    """The k best vectors in each window of each query: query, window, vector, score.

    `low` and `high` bound the scores of each query's windows. Only vectors of the query's own group are
    wanted if `same`, else only those of others. A query's own id never is. Ties go to the smaller id.
    """
    queries, found = queries[:, index.order], []
    most = np.linalg.norm(queries, axis=1) * index.norms[:, -1].max(initial=0) + 1
    low, high = np.maximum(low, -most[:, None]), np.minimum(high, most[:, None])
    low = np.where(low > high, np.inf, low)  # an empty window asks for nothing
    todo = [np.arange(at, min(at + TOGETHER, len(queries))) for at in range(0, len(queries), TOGETHER)]
    for level in LEVELS:
        left = []
        for some in todo:
            least = (low[some] + level * np.maximum(high[some] - low[some], 0)).min(axis=1)
            unfilled = []
            for q, reach, (near, scores) in zip(some.tolist(), least, index.reaching(queries[some], least)):
                wanted = ((groups[near] == query_groups[q]) == same) & (ids[near] != query_ids[q])
                near, scores = near[wanted], scores[wanted]
                best = np.lexsort((ids[near], -scores))
                near, scores = near[best], scores[best]
                start = np.searchsorted(-scores, -high[q])
                end = np.minimum(start + k, np.searchsorted(-scores, -low[q], side="right"))
                if ((end - start < k) & (low[q] < reach)).any():
                    unfilled.append(q)
                else:
                    found += [(q, w, v, s) for w, (a, b) in enumerate(zip(start, end)) for v, s in zip(near[a:b].tolist(), scores[a:b].tolist())]
            if unfilled:
                left.append(np.array(unfilled))
        todo = left
    return found


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    return np.floor(SCALE * np.stack(vectors).astype(np.float64))


def in_blocks(rows: DataFrame, anchors: DataFrame, within: list[str], search, schema: str) -> DataFrame:
    """Let every anchor meet every row with the same `within` columns, in blocks of bounded size.

    `search` gets a block of rows and a block of anchors as pandas tables.
    """
    number = lambda count, size: F.greatest(F.lit(1), F.ceil(count / size)).cast("int")
    sizes = rows.groupBy(*within).agg(number(F.count("*"), BLOCK_VECTORS).alias("blocks"))
    sizes = anchors.groupBy(*within).agg(number(F.count("*"), BLOCK_ANCHORS).alias("parts")).join(sizes, within)
    one = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rows = rows.join(sizes, within).withColumn("block", one("blocks", 1)).withColumn("part", each("parts"))
    anchors = anchors.join(sizes, within).withColumn("part", one("parts", 2)).withColumn("block", each("blocks"))
    keys = [*within, "block", "part"]
    anchors = anchors.drop("blocks", "parts")
    anchors = anchors.toDF(*anchors.columns)  # columns of its own, as both sides may come from one table
    return rows.drop("blocks", "parts").groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInPandas(search, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """For each anchor and each of its best `positives`, the hardest `negatives` (columns vec_id, label, embedding).

    The score of two vectors is the inner product of their whole numbers floor(256 * x); it is exact up to
    2^53. Positives are the highest-scoring other vectors of the anchor's label. Negatives are the
    highest-scoring vectors of other labels whose score is from `lowest` to `highest` percent of the
    positive's. Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a null vec_id, label or vector take no part, nor do vectors with a null or non-finite number.
    Of repeated vec_ids, one row is used. Only vectors of the same length are compared.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where(fine & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("r")).select(
        F.col("vec_id").cast("long"), "r.*", F.size("r.embedding").alias("dim"))
    rows = cut_lineage(rows, spread=False)
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def best_positives(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            ids, wide = asked["vec_id"].to_numpy(), np.full((len(asked), 1), np.inf)
            near = fill_windows(BlockIndex(whole_numbers(block["embedding"])), block["vec_id"].to_numpy(), np.zeros(len(block)),
                                whole_numbers(asked["embedding"]), ids, np.zeros(len(asked)), -wide, wide, positives, same=True)
            found = [(ids[q], block["vec_id"].iat[v], int(s)) for q, _, v, s in near]
        return pd.DataFrame(found, columns=["vec_id", "positive_id", "positive_score"])

    near = in_blocks(rows, anchors, ["dim", "label"], best_positives, "vec_id long, positive_id long, positive_score long")
    order = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives).groupBy("vec_id")
              .agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")))
    asking = cut_lineage(anchors.join(chosen, "vec_id"), spread=False)

    def best_negatives(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            ids, labels = asked["vec_id"].to_numpy(), pd.factorize(pd.concat([block["label"], asked["label"]]))[0]
            low, high = np.full((len(asked), positives), np.inf), np.zeros((len(asked), positives))
            for q, scores in enumerate(asked["positive_scores"]):
                low[q, :len(scores)], high[q, :len(scores)] = -(-lowest * scores // 100), highest * scores // 100
            near = fill_windows(BlockIndex(whole_numbers(block["embedding"])), block["vec_id"].to_numpy(), labels[:len(block)],
                                whole_numbers(asked["embedding"]), ids, labels[len(block):], low, high, negatives, same=False)
            found = [(ids[q], asked["positive_ids"].iat[q][w], block["vec_id"].iat[v], asked["positive_scores"].iat[q][w], int(s))
                     for q, w, v, s in near]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    hard = in_blocks(rows, asking, ["dim"], best_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
