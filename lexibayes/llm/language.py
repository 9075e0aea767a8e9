"""Language identification with a multinomial naive Bayes model over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibayes.llm.rows import pieces, releasing, sample_per_group

UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")  # also finds signs such as ² and ½, which are no letters
BITS = 16  # n-grams are hashed into 2^16 buckets
ORDERS = 3  # one to three characters


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of all one- to three-character n-grams of a lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    grams, out = codes, []
    for order in range(ORDERS):
        if order:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[order:]
        out.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(out)


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of every bucket in every language; its size is fixed by the languages."""

    languages: list[str]
    log_prob: np.ndarray  # 2^BITS x languages
    log_prior: np.ndarray

    def score(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior; `und` with 0 where there is nothing to judge."""
        if not text or not self.languages or not any(m[0].isalpha() for m in LETTER.finditer(text)):
            return UNDETERMINED, 0.0
        total = self.log_prior.copy()
        for part in pieces(text):
            buckets, counts = np.unique(ngram_buckets(part), return_counts=True)
            total += counts @ self.log_prob[buckets]
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_language_model(labelled: DataFrame, per_language: int = 1000, smoothing: float = 0.5) -> LanguageModel:
    """Fit on up to `per_language` documents of each value of `lang` (columns doc_id, text, lang).

    Rows without a text or a language are not used. Counting runs in the tasks; the driver
    receives one count vector per language.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sample = sample_per_group(rows, "lang", "doc_id", per_language)

    def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << BITS, dtype=np.int64)
        for text in group["text"]:
            for part in pieces(text):
                counts += np.bincount(ngram_buckets(part), minlength=1 << BITS)
        return pd.DataFrame({"lang": [key[0]], "docs": [len(group)], "counts": [counts]})

    fitted = (sample.select("lang", "text").groupBy("lang")
              .applyInPandas(count, "lang string, docs long, counts array<long>").toPandas().sort_values("lang"))
    if fitted.empty:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    counts = np.stack(list(fitted["counts"])).astype(np.float64) + smoothing
    log_prob = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
    docs = fitted["docs"].to_numpy(dtype=np.float64)
    return LanguageModel(list(fitted["lang"]), np.ascontiguousarray(log_prob), np.log(docs / docs.sum()))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` to every row, read from the whole text.

    A null text, or one without a letter, gets `und` and 0. Other columns, repeated rows
    and their order within a partition are kept; columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    @releasing
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for texts in batches:
            yield pd.DataFrame([fitted.score(t) for t in texts], columns=["lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    return kept.withColumn("_language", predict("text")).select(*kept.columns, "_language.*")
