"""Count-based Naive Bayes: training from aggregates, sparse scoring and top-k classes.

Symbols: N_c documents of class c, N all training documents, n(c,t) occurrences of
term t in class c, D_c distinct terms of c, L_c tokens of c, T all training tokens,
V distinct training terms.

    score(d, c) = ln(N_c / N) + sum over the term occurrences of d of ln p(t | c)

Two smoothings are supported:

- ``compat``: p = (n + 1) / (D_c + T) for a seen pair and 1/T otherwise, the same for
  every class. These values are not a distribution, but they are what the
  classifier has always computed, and `total_terms` can pin T to a fixed constant.
- ``laplace``: add-one multinomial smoothing, p = (n + 1) / (L_c + V) for a seen pair and
  1 / (L_c + V) otherwise (Manning, Raghavan and Schutze, Introduction to Information
  Retrieval, section 13.2).

Scoring never forms (term occurrence x class) rows. With u_c = ln(unseen p of c)
and w(c,t) = ln p(t|c) - u_c, stored for seen pairs only,

    score(d, c) = ln(N_c / N) + len(d) * u_c + sum over distinct terms t of d of tf(d,t) * w(c,t)

so the sum goes over shared terms alone (see `scoring`). Only scores of every class need documents x classes rows: a class that
shares no term with a document scores ln(N_c / N) + len(d) * u_c, a line in the document's length, and the upper
envelope of these lines tells which of them is best for every length (see `envelope`).

Scores are added up so that the order of rows does not matter (see `steady_sum`): classes with equal parts tie
exactly, and scores that are equal in whole billionths count as equal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibayes.operators.counts import class_doc_counts, class_term_counts_from_arrays
from lexibayes.operators.scoring import shared_sums
from lexibayes.session import cut_lineage, store_rows

SMOOTHINGS = ("compat", "laplace")


@dataclass
class NaiveBayesModel:
    """A trained model: one row per class and one row per seen (class, term) pair.

    classes: label, class_idx, n_docs, n_terms (D_c), n_tokens (L_c), log_prior, denom, unseen_log
    weights: label, term, n, log_prob, weight
    """

    classes: DataFrame
    weights: DataFrame
    smoothing: str
    lines_decide: bool = False  # no shared term lowers a score (see predict)

    def likelihoods(self) -> DataFrame:
        """(label, term, prob) for seen pairs."""
        return self.weights.select("label", "term", F.exp("log_prob").alias("prob"))

    def table(self) -> DataFrame:
        """The model as one table: a row per seen (label, term) with its prob and one row per class
        with term null holding the unseen probability; every row carries the class log prior."""
        seen = self.weights.join(self.classes.select("label", "log_prior"), "label").select(
            "label", "term", "log_prior", F.exp("log_prob").alias("prob"))
        unseen = self.classes.select(
            "label", F.lit(None).cast("string").alias("term"), "log_prior", F.exp("unseen_log").alias("prob"))
        return seen.unionByName(unseen)


def _scalar(df: DataFrame) -> Column:
    """A one-row, one-column aggregate as a scalar subquery: computed once, inlined as a value."""
    return df.scalar()


# Largest class table sent whole to every task; beyond it the joins shuffle both sides.
MAX_BROADCAST_CLASSES = 200_000


def small_side(table: DataFrame, max_rows: int = MAX_BROADCAST_CLASSES) -> DataFrame:
    """Mark a stored table for broadcast when its row count is within `max_rows`.

    Counting a stored table reads only its Parquet footers' worth of work; above the
    bound the table is left to the planner, which shuffles it like any other side.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def steady_sum(parts: str) -> Column:
    """The sum of a column of score parts, the same whatever the order of rows.

    Multiples of 2^-36 and the small rests are added up apart; neither sum has to be rounded.
    """
    coarse = F.rint(F.col(parts) * 2.0**36) / 2.0**36
    return F.sum(coarse) + F.sum(F.col(parts) - coarse)


def rank_value(score: Column | str) -> Column:
    """What scores are ranked by: the score in whole billionths."""
    return F.rint((F.col(score) if isinstance(score, str) else score) * 1e9)


def envelope(classes: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The best class, among those that share no term with a document, for every document length.

    Returns the `by` columns and `lines`, an array of (start, log_prior, unseen_log, label) in ascending
    order of start: from that length on, the class is best. Classes with equal lines count as the one
    with the smallest label. The first line, from length 0, is that of the largest prior.

    Classes are taken in ascending order of slope. A new one overtakes all lines that start where it is
    already higher, and starts where it crosses the last one left.
    """
    by = list(by or [])
    unique = classes.groupBy(*by, "unseen_log", "log_prior").agg(F.min("label").alias("label"))
    gathered = unique.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("unseen_log", "log_prior", "label"))).alias("sorted"),
        F.min(F.struct((-F.col("log_prior")).alias("neg"), "label", "unseen_log")).alias("top"))
    line = lambda start, of, prior: F.struct(start.alias("start"), prior.alias("log_prior"), of["unseen_log"].alias("unseen_log"),
                                             of["label"].alias("label"))
    value = lambda of, n: of["log_prior"] + n * of["unseen_log"]

    def add(lines: Column, new: Column) -> Column:
        left = F.filter(lines, lambda old: value(old, old["start"]) > value(new, old["start"]))
        last = F.try_element_at(left, F.lit(-1))
        crossing = F.coalesce((last["log_prior"] - new["log_prior"]) / (new["unseen_log"] - last["unseen_log"]), F.lit(1.0))
        return F.concat(left, F.array(line(crossing, new, new["log_prior"])))

    empty = F.expr("CAST(array() AS array<struct<start:double,log_prior:double,unseen_log:double,label:string>>)")
    first = F.array(line(F.lit(0.0), F.col("top"), -F.col("top.neg")))
    return gathered.select(*by, F.concat(first, F.aggregate("sorted", empty, add)).alias("lines"))


def best_unshared(lines: Column, n_terms: Column) -> Column:
    """Labels that can be best for a document of `n_terms` terms among classes that share none: one, or
    two where their lines cross."""
    reached = F.filter(lines, lambda line: line["start"] <= n_terms + 1e-6)
    return F.transform(F.slice(F.reverse(reached), 1, 2), lambda line: line["label"])


def _with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row, as scalar subqueries."""
    return df.select("*", *[_scalar(totals.select(c)).alias(c) for c in totals.columns])


def class_log_priors(class_counts: DataFrame, total_docs: int | None = None) -> DataFrame:
    """ln(N_c / N) per class, unsmoothed. N defaults to the sum of the class counts."""
    total = F.lit(total_docs) if total_docs is not None else _scalar(class_counts.agg(F.sum("n_docs")))
    return class_counts.select("label", F.ln(F.col("n_docs") / total).alias("log_prior"))


def prune_rare_terms(counts: DataFrame, min_count: int) -> DataFrame:
    """Drop terms whose total count over all classes is below min_count, so they score as unseen.

    The totals are added up beside the counts, so a corpus that is still to be counted is counted once.
    """
    if min_count <= 1:
        return counts
    total = F.sum("n").over(Window.partitionBy("term"))
    return counts.withColumn("_total", total).where(F.col("_total") >= min_count).drop("_total")


def train_from_counts(class_counts: DataFrame, counts: DataFrame, smoothing: str = "compat",
                      total_terms: int | None = None, min_count: int = 1, materialize: bool = True,
                      zero_counts: bool = False) -> NaiveBayesModel:
    """Build the model from class document counts (label, n_docs) and class-term counts (label, term, n).

    A class with documents but no terms gets D_c = L_c = 0 and is still scored. One with 0
    documents, as imported counts may have, has a prior of 0 and is left out; its terms still
    count in the totals. Training on a set with no terms fails. Say `zero_counts` when n may be
    0, as in counts that were not taken from documents.

    With `materialize` (the default) the counts are computed once and stored under the
    checkpoint folder, as fitting a model does: every later use (totals, weights,
    scoring) reads them instead of re-counting the corpus. Pass False when the
    counts are already stored tables. The small class table is always stored.
    """
    if smoothing not in SMOOTHINGS:
        raise ValueError(f"smoothing must be one of {SMOOTHINGS}, not {smoothing!r}")
    counts = prune_rare_terms(counts, min_count)
    if materialize:
        counts = store_rows(counts, "term_counts")
        class_counts = cut_lineage(class_counts, 1)
    stats = counts.groupBy("label").agg(F.count("*").alias("n_terms"), F.sum("n").alias("n_tokens"))
    totals = [F.sum("n").alias("_tokens")]
    if smoothing == "laplace":
        totals.append(F.count_distinct("term").alias("_vocab"))
    classes = _with_totals(_with_totals(class_counts.join(stats, "label", "left"),
                                        class_counts.agg(F.sum("n_docs").alias("_n_all"))), counts.agg(*totals))
    tokens = F.lit(total_terms).cast("bigint") if total_terms is not None else F.coalesce("_tokens", F.lit(0))
    checked = F.when(tokens > 0, tokens).otherwise(F.raise_error(F.lit("the training set has no terms")))
    n_terms = F.coalesce("n_terms", F.lit(0)).cast("bigint")
    n_tokens = F.coalesce("n_tokens", F.lit(0)).cast("bigint")
    if smoothing == "compat":
        denom = (n_terms + checked).cast("double")
        unseen = -F.ln(checked.cast("double"))
    else:
        denom = (n_tokens + F.col("_vocab")).cast("double")
        unseen = -F.ln(denom)
    classes = classes.where("n_docs > 0").select(
        "label",
        F.col("n_docs").cast("bigint").alias("n_docs"),
        n_terms.alias("n_terms"),
        n_tokens.alias("n_tokens"),
        F.ln(F.col("n_docs") / F.col("_n_all")).alias("log_prior"),
        denom.alias("denom"),
        unseen.alias("unseen_log"),
    ).withColumn("class_idx", F.row_number().over(Window.partitionBy().orderBy("label")))
    # The class table (one row per class) is stored and, when its row count allows,
    # broadcast, so that the large sides of every join stream past it in parallel.
    classes = small_side(cut_lineage(classes, 1))
    log_prob = F.ln((F.col("n") + 1) / F.col("denom"))
    weights = counts.join(classes.select("label", "denom", "unseen_log"), "label").select(
        "label", "term", "n", log_prob.alias("log_prob"), (log_prob - F.col("unseen_log")).alias("weight"))
    return NaiveBayesModel(classes=classes, weights=weights, smoothing=smoothing,
                           lines_decide=smoothing == "laplace" or total_terms is None and not zero_counts)


def train(train_docs: DataFrame, smoothing: str = "compat", total_terms: int | None = None,
          min_count: int = 1) -> NaiveBayesModel:
    """Train on documents carrying `label` and a `terms` array (see operators.terms.term_arrays)."""
    return train_from_counts(class_doc_counts(train_docs), class_term_counts_from_arrays(train_docs), smoothing=smoothing,
                             total_terms=total_terms, min_count=min_count)


def term_likelihoods(class_counts: DataFrame, counts: DataFrame, smoothing: str = "compat",
                     total_terms: int | None = None, with_unseen: bool = False) -> DataFrame:
    """(label, term, prob) of every seen pair; with `with_unseen`, one more row per class with
    term null holding the probability of a term the class never saw."""
    model = train_from_counts(class_counts, counts, smoothing=smoothing, total_terms=total_terms)
    seen = model.likelihoods()
    if not with_unseen:
        return seen
    return seen.unionByName(model.classes.select(
        "label", F.lit(None).cast("string").alias("term"), F.exp("unseen_log").alias("prob")))


def class_term_weights(class_counts: DataFrame, counts: DataFrame) -> DataFrame:
    """How strongly each term speaks for a class: label, term, compat_weight, laplace_weight.

    A weight is ln p(term | label) minus its mean over all other classes; it is null if there is no other.
    Over all classes the logs add up to those of an unseen term plus what the classes that have seen the
    term have on top, so no row is made for classes that have not.
    """
    counts = cut_lineage(counts, spread=False)
    class_counts = cut_lineage(class_counts, 1)
    rows = counts
    for smoothing in SMOOTHINGS:
        classes = train_from_counts(class_counts, counts, smoothing, materialize=False).classes
        others = classes.agg((F.count("*") - 1).alias(f"{smoothing}_others"), F.sum("unseen_log").alias(f"{smoothing}_unseen"))
        table = _with_totals(classes.select("label", F.col("denom").alias(f"{smoothing}_denom"), F.col("unseen_log").alias(f"{smoothing}_log")), others)
        rows = rows.join(small_side(table), "label")
    weights = []
    for smoothing in SMOOTHINGS:
        log = F.ln((F.col("n") + 1) / F.col(f"{smoothing}_denom"))
        every = F.sum(log - F.col(f"{smoothing}_log")).over(Window.partitionBy("term")) + F.col(f"{smoothing}_unseen")
        weights.append((log - F.try_divide(every - log, F.col(f"{smoothing}_others").cast("double"))).alias(f"{smoothing}_weight"))
    return rows.select("label", "term", *weights)


def doc_class_scores(docs: DataFrame, model: NaiveBayesModel, keys: list[str] | None = None) -> DataFrame:
    """Score every document against every class: (keys..., label, score).

    `docs` carries the key columns, a `terms` array and `n_terms`. The result has documents x
    classes rows; where only the best class is wanted, `predict` forms fewer. The dense part
    joins a class index generated per document; the sparse part adds up the weights of the terms
    that a document shares with a class, block by block. One aggregate puts both together.
    """
    keys = list(keys or ["doc_id"])
    classes = model.classes
    sized = _with_totals(docs.select(*keys, "n_terms"), classes.agg(F.count("*").alias("_k")))
    class_idx = F.explode(F.when(F.col("_k") > 0, F.sequence(F.lit(1), F.col("_k").cast("int"))))
    dense = (
        sized.select(*keys, "n_terms", class_idx.alias("class_idx"))
        .join(classes.select("class_idx", "label", "log_prior", "unseen_log"), "class_idx")
        .select(*keys, "label", (F.col("log_prior") + F.col("n_terms") * F.col("unseen_log")).alias("part"))
    )
    return dense.unionByName(_shared_terms(docs, model, keys)).groupBy(*keys, "label").agg(steady_sum("part").alias("score"))


def _shared_terms(docs: DataFrame, model: NaiveBayesModel, keys: list[str]) -> DataFrame:
    """What the terms of a document add to the score of each class that has seen them: (keys..., label, part)."""
    return shared_sums(docs, model.weights.select("term", "label", "weight"), model.classes, keys, {"part": F.col("weight")})


def predict(docs: DataFrame, model: NaiveBayesModel, keys: list[str] | None = None) -> DataFrame:
    """The highest-scoring class of every document: (keys..., predicted, score); ties go to the smallest label.

    If no shared term lowers a score (`lines_decide`), only the classes that share a term with a document
    are scored, and the one that is best without any. Otherwise every class is.
    """
    keys = list(keys or ["doc_id"])
    if not model.lines_decide:
        return best_class(doc_class_scores(docs, model, keys), keys)
    sized = [*keys, "n_terms"]
    unshared = F.explode(best_unshared(F.col("lines"), F.col("n_terms"))).alias("label")
    parts = _with_totals(docs.select(*sized), envelope(model.classes)).select(*sized, unshared).withColumn("part", F.lit(0.0)).unionByName(_shared_terms(docs, model, sized))
    gains = parts.groupBy(*sized, "label").agg(steady_sum("part").alias("part"))
    line = F.col("log_prior") + F.col("n_terms") * F.col("unseen_log")
    return best_class(gains.join(model.classes.select("label", "log_prior", "unseen_log"), "label").select(
        *keys, "label", (line + F.col("part")).alias("score")), keys)


def best_class(scores: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The highest-scoring class per key; a tie goes to the smallest label in byte order."""
    keys = keys or ["doc_id"]
    best = F.min(F.struct((-rank_value("score")).alias("neg"), F.col("label"), F.col("score"))).alias("_b")
    return scores.groupBy(*keys).agg(best).select(*keys, F.col("_b.label").alias("predicted"), F.col("_b.score"))


def ranked_classes(scores: DataFrame, k: int, keys: list[str] | None = None) -> DataFrame:
    """Classes ranked by score (ties by label) per key, ranks 1..k, with the gap to the best score.

    The rank filter turns into a per-task group limit, so at most k rows per key
    and task reach the shuffle.
    """
    keys = keys or ["doc_id"]
    order = Window.partitionBy(*keys).orderBy(rank_value("score").desc(), F.col("label"))
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    best = F.max(F.when(F.col("rank") == 1, F.col("score"))).over(Window.partitionBy(*keys))
    return ranked.select(*keys, F.col("rank").cast("int"), "label", "score",
                         F.greatest(best - F.col("score"), F.lit(0.0)).alias("gap"))


def score_margin(scores: DataFrame, max_margin: float = 1.0, keys: list[str] | None = None) -> DataFrame:
    """Documents whose best and second-best class scores differ by less than max_margin."""
    keys = keys or ["doc_id"]
    top2 = ranked_classes(scores, 2, keys)
    by_rank = Window.partitionBy(*keys).orderBy("rank")
    paired = top2.select(*keys, "rank", "label", "score",
                         F.lead("label").over(by_rank).alias("runner_up"),
                         F.lead("score").over(by_rank).alias("second"))
    return paired.where((F.col("rank") == 1) & F.col("runner_up").isNotNull()).select(
        *keys, F.col("label").alias("predicted"), "runner_up", (F.col("score") - F.col("second")).alias("margin")
    ).where(F.col("margin") < max_margin)
