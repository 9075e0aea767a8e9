"""Document quality scores from random-indexing word vectors and a small neural network."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibayes.llm.rows import pieces, releasing, sample_per_group

TOKEN = re.compile(r"\w+|[^\w\s]+")
DIM = 64
NONZERO = 4  # entries of +1 or -1 in a word's index vector
BUCKETS = 1 << 12  # words outside the vocabulary share these index vectors
SHAPES = 5


def shape(token: str) -> int:
    """Rough form of a word: lower, Title, UPPER, number or symbols."""
    if token.islower():
        return 0
    if token.isupper():
        return 2 if len(token) > 1 else 1
    if token[0].isalpha():
        return 1
    return 3 if token[0].isdigit() else 4


def index_vectors(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of n sparse random index vectors."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, DIM, (n, NONZERO)), rng.choice(np.array([-1.0, 1.0]), (n, NONZERO))


@dataclass
class WordVectors:
    """A row for each vocabulary word, then one for each (shape, hash bucket) of all other words."""

    vocabulary: dict[str, int]
    table: np.ndarray

    def rows(self, tokens: list[str]) -> np.ndarray:
        known, base = self.vocabulary, len(self.vocabulary)
        return np.fromiter((known[t] if t in known else
                            base + shape(t) * BUCKETS + zlib.crc32(t.encode("utf-8", "surrogatepass")) % BUCKETS
                            for t in tokens), dtype=np.int64, count=len(tokens))

    def pool(self, text: str | None) -> np.ndarray:
        """Mean word vector, and mean product of neighbouring words' vectors, over the whole text."""
        total, pairs, n = np.zeros(DIM), np.zeros(DIM), 0
        for part in pieces(text or ""):
            tokens = TOKEN.findall(part)
            if tokens:
                vectors = self.table[self.rows(tokens)]
                total += vectors.sum(axis=0)
                pairs += np.einsum("ij,ij->j", vectors[:-1], vectors[1:])
                n += len(tokens)
        return np.concatenate([total, pairs]) / max(n, 1)


def learn_word_vectors(texts: list[str], vocabulary_size: int = 20_000, window: int = 2, seed: int = 7) -> WordVectors:
    """Random indexing: a word's vector is the sum of the index vectors of the words around it.

    Words outside the vocabulary are read as their shape, whose context vector they all get, plus
    the index vector of their hash bucket, which tells them apart.
    """
    parts = [tokens for t in texts for p in pieces(t) if (tokens := TOKEN.findall(p))]
    counts = Counter(t for tokens in parts for t in tokens)
    words = sorted((w for w, c in counts.items() if c > 4), key=lambda w: (-counts[w], w))[:vocabulary_size]
    known, n = {w: i for i, w in enumerate(words)}, len(words)
    place, sign = index_vectors(n + SHAPES, seed)
    context = np.zeros((n + SHAPES) * DIM)
    for tokens in parts:
        ids = np.array([known[t] if t in known else n + shape(t) for t in tokens])
        for step in range(1, window + 1):
            for centre, near in ((ids[step:], ids[:-step]), (ids[:-step], ids[step:])):
                np.add.at(context, (centre[:, None] * DIM + place[near]).ravel(), sign[near].ravel())
    context = context.reshape(-1, DIM)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    own = np.zeros((n + BUCKETS, DIM))
    place, sign = index_vectors(n + BUCKETS, seed + 1)
    np.add.at(own, (np.arange(n + BUCKETS)[:, None], place), sign / NONZERO**0.5)
    unknown = context[n:, None, :] + own[None, n:, :]
    return WordVectors(known, np.concatenate([context[:n] + own[:n], unknown.reshape(-1, DIM)]).astype(np.float32))


@dataclass
class QualityModel:
    """Word vectors, network weights and the temperature that calibrates its probabilities."""

    words: WordVectors
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        pooled = np.stack([self.words.pool(t) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -40, 40)))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 600, seed: int = 3) -> list[np.ndarray]:
    """Two layers fitted by Adam on the class-balanced logistic loss with weight decay."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = layers
        h = np.tanh(x @ w1 + b1)
        error = weight * (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -40, 40))) - y)
        back = error[:, None] * w2 * (1 - h * h)
        grads = [x.T @ back + 1e-3 * w1, back.sum(axis=0), h.T @ error + 1e-3 * w2, np.array([error.sum()])]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            layers[i] = layers[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_quality_model(labelled: DataFrame, per_class: int = 1500) -> QualityModel:
    """Fit on up to `per_class` documents of each label (columns doc_id, text, quality).

    A quarter of the sample is kept from the network to fit the temperature. Rows without a
    label are not used; without any rows, or with a single label, all scores are near that share.
    """
    sample = sample_per_group(labelled.select("doc_id", "text", "quality").where("quality IS NOT NULL"),
                              "quality", "doc_id", per_class).toPandas()
    sample["text"] = sample["text"].fillna("")
    sample["part"] = [zlib.crc32(f"part {i}".encode()) % 4 for i in sample["doc_id"]]
    sample = sample.sort_values(["doc_id", "text"], ignore_index=True)
    words = learn_word_vectors(list(sample["text"]))
    y = sample["quality"].to_numpy(dtype=np.float64)
    if len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        zero = np.zeros(2 * DIM)
        return QualityModel(words, zero, zero + 1, [np.zeros((2 * DIM, 1)), np.zeros(1), np.zeros(1),
                                                    np.array([np.log(share / (1 - share))])], 1.0)
    x = np.stack([words.pool(t) for t in sample["text"]])
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    kept = sample["part"].to_numpy() == 0
    fit = ~kept if 0 < y[~kept].mean() < 1 else np.ones(len(y), dtype=bool)
    model = QualityModel(words, mean, scale, train_network((x[fit] - mean) / scale, y[fit]), 1.0)
    if kept.any():
        logits, target = model.logits(x[kept]), y[kept]
        grid = np.geomspace(0.5, 8, 40)
        loss = [np.mean(np.logaddexp(0, np.where(target == 1, -logits, logits) / t)) for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a document is of good quality, read from its whole text.

    A null text counts as empty, and an empty text is scored like any other. Other columns and
    repeated rows are kept; a column named `score` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    @releasing
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(list(texts)), dtype="float64")

    return docs.drop("score").withColumn("score", score("text"))
