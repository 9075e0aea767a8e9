"""The classifier's batch jobs: split, pack, count, train, predict, judge, index.

Each job takes its inputs as DataFrames and its output locations as paths, stores
what it produces and returns the stored result read back. Existing output is
replaced only when mode="overwrite" is given.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibayes.functions.text import path_segment
from lexibayes.operators import counts, evaluate, index, model as nb
from lexibayes.operators.split import SEED, split_sizes, train_test_split
from lexibayes.operators.terms import term_arrays
from lexibayes.session import cut_lineage, store_rows
from lexibayes.sources import exports, packs
from lexibayes.sources.corpus import DOC_COLUMNS, corpus_scan, doc_keys, is_hidden, latest_versions, scan_tree

log = logging.getLogger(__name__)

SPLIT_SCHEMA = "doc_id string, doc_name string, content binary, split string, label string"
CLASS_COUNTS_SCHEMA = "label string, n_docs bigint"
TERM_COUNTS_SCHEMA = "label string, term string, n bigint"
PREDICTIONS_SCHEMA = "doc_id string, doc_name string, predicted string, score double"


def split_corpus_job(files: DataFrame, out: str, root: str = "topics", seed: int = SEED,
                     mode: str = "errorifexists") -> DataFrame:
    """Scan the current documents of a root, assign each to train or test and store the corpus
    partitioned by split and label. Returns the stored table and logs the split sizes."""
    docs = train_test_split(corpus_scan(files, root), seed=seed)
    (docs.select("doc_id", "doc_name", "content", "split", "label")
     .hint("rebalance", "split", "label")  # splits large labels over writers and merges small ones
     .write.mode(mode).partitionBy("split", "label").parquet(out))
    stored = read_split_corpus(files.sparkSession, out)
    for row in split_sizes(stored).collect():
        log.info("split %s: %d documents", row["split"], row["n_docs"])
    return stored


def read_split_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored split corpus; labels stay strings whatever they look like."""
    return spark.read.schema(SPLIT_SCHEMA).parquet(path).select("doc_id", "label", "doc_name", "split", "content")


def pack_corpus_job(stored: DataFrame, out: str, fmt: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """Pack each split into one key-sorted dataset (`out/train`, `out/test`) and check the round trip.

    Returns (split, doc_id, content) of both packs read back. Fails if any document's
    bytes differ from the source or a document is missing or repeated.
    """
    spark = stored.sparkSession
    parts = []
    for split in ("train", "test"):
        packs.pack_corpus(stored.where(F.col("split") == split), f"{out}/{split}", fmt=fmt, mode=mode)
        parts.append(packs.read_pack(spark, f"{out}/{split}", fmt=fmt).select(
            F.lit(split).alias("split"), "doc_id", "content"))
    packed = parts[0].unionByName(parts[1])
    check = packed.groupBy("split", "doc_id").agg(F.count("*").alias("copies"), F.first("content").alias("packed"))
    diff = stored.select("split", "doc_id", "content").join(check, ["split", "doc_id"], "full").where(
        F.col("content").isNull() & F.col("packed").isNotNull()
        | ~F.coalesce(F.col("content") == F.col("packed"), F.lit(False))
        | (F.coalesce(F.col("copies"), F.lit(0)) != 1))
    bad = diff.limit(1).count()
    if bad:
        raise RuntimeError("packed corpus does not reproduce the source documents")
    return packed


def class_doc_counts_job(stored: DataFrame, export: str, mode: str = "errorifexists", rejects: str | None = None) -> DataFrame:
    """Documents per class in the training split, exported as `label<TAB>n_docs` in label order.

    A label with a tab or line break cannot be exported: the job fails, or stores such rows in `rejects`.
    """
    result = counts.class_doc_counts(stored.where(F.col("split") == "train"))
    exports.table_export(result, export, ["label", "n_docs"], mode=mode, order_by=["label"], rejects=rejects)
    return stored.sparkSession.read.text(export).select(
        F.substring_index("value", "\t", 1).alias("label"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("n_docs"))


def class_term_counts_job(stored: DataFrame, table: str, export: str, mode: str = "errorifexists",
                          rejects: str | None = None) -> DataFrame:
    """Occurrences of each line term per class in the training split.

    The typed table keeps every term. The `label<TAB>term<TAB>n` export cannot hold a
    term with a tab or line break: it fails on one, or, with `rejects`, stores such
    rows there and exports the rest. Returns the stored typed table.
    """
    docs = term_arrays(stored.where(F.col("split") == "train"), "line")
    result = counts.class_term_counts_from_arrays(docs)
    result.write.mode(mode).parquet(table)
    typed = stored.sparkSession.read.schema(TERM_COUNTS_SCHEMA).parquet(table)
    exports.table_export(typed, export, ["label", "term", "n"], mode=mode, order_by=["label", "term"],
                         rejects=rejects)
    return typed


def doc_inventory_job(stored: DataFrame, export: str, mode: str = "errorifexists") -> DataFrame:
    """(label, doc_name, n) of the training split, exported as `label<2 spaces>doc_name<TAB>n`."""
    inventory = counts.doc_inventory(stored.where(F.col("split") == "train"))
    line = F.concat(F.col("label"), F.lit("  "), F.col("doc_name"), F.lit("\t"), F.col("n").cast("string"))
    exports.export_lines(inventory, line, export, mode=mode, order_by=["label", "doc_name"])
    return inventory


@dataclass
class StoredModel:
    """Locations of a model stored as its two count tables."""

    root: str

    @property
    def class_counts(self) -> str:
        return f"{self.root}/class_counts"

    @property
    def term_counts(self) -> str:
        return f"{self.root}/term_counts"

    def load(self, spark: SparkSession, smoothing: str = "compat", total_terms: int | None = None,
             min_count: int = 1) -> nb.NaiveBayesModel:
        return nb.train_from_counts(
            spark.read.schema(CLASS_COUNTS_SCHEMA).parquet(self.class_counts),
            spark.read.schema(TERM_COUNTS_SCHEMA).parquet(self.term_counts),
            smoothing=smoothing, total_terms=total_terms, min_count=min_count, materialize=min_count > 1)


def save_model_counts(train_docs: DataFrame, model_dir: str, mode: str = "errorifexists") -> StoredModel:
    """Store the class document counts and class-term counts of training documents (with `terms`)."""
    stored = StoredModel(model_dir)
    counts.class_doc_counts(train_docs).write.mode(mode).parquet(stored.class_counts)
    counts.class_term_counts_from_arrays(train_docs).write.mode(mode).parquet(stored.term_counts)
    return stored


def train_model_job(stored: DataFrame, model_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Train the compat model on the training split and store it; returns the model table
    (label, term, log_prior, prob) with one null-term row per class for unseen terms."""
    docs = term_arrays(stored.where(F.col("split") == "train"), "line")
    saved = save_model_counts(docs, model_dir, mode=mode)
    return saved.load(stored.sparkSession).table()


def predict(model: nb.NaiveBayesModel, docs: DataFrame, keys: list[str] | None = None,
            tokenizer: str = "line", text_col: str = "content") -> DataFrame:
    """(keys..., predicted, score) for documents with a text column; null text is empty."""
    keys = keys or ["doc_id"]
    arrays = store_rows(term_arrays(docs.select(*keys, text_col), tokenizer, text_col), "documents")  # scoring reads them several times
    return nb.predict(arrays, model, keys)


def predict_test_job(stored: DataFrame, model_dir: str, export: str, table: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """Classify the test split with the stored model and export `doc_name<TAB>predicted`.

    With `table`, the predictions (doc_id, doc_name, predicted, score) are stored there
    first, and both the export and the returned rows come from the stored table.
    """
    spark = stored.sparkSession
    model = StoredModel(model_dir).load(spark)
    test = stored.where(F.col("split") == "test")
    named = predict(model, test, keys=["doc_id", "doc_name"])
    if table is not None:
        named.write.mode(mode).parquet(table)
        named = spark.read.schema(PREDICTIONS_SCHEMA).parquet(table)
    exports.table_export(named, export, ["doc_name", "predicted"], mode=mode, order_by=["doc_name", "doc_id"])
    return named.select("doc_id", "predicted", "score")


def classify_file_tree_job(spark: SparkSession, folder: str, out: str, root: str = "topics") -> DataFrame:
    """Split, train and predict on a corpus kept as plain files under `folder`: doc_id, predicted, score.

    `folder` is a tree `corpus/<root>/<label>/.../<file>` or its part `corpus/<root>`. Every table is stored
    under `out`, and the predictions are exported there as text.
    """
    stored = split_corpus_job(scan_tree(spark, folder), f"{out}/split", root=root)
    train_model_job(stored, f"{out}/model")
    return predict_test_job(stored, f"{out}/model", f"{out}/result", table=f"{out}/predictions")


def restore_model_job(spark: SparkSession, class_export: str, term_export: str, out: str,
                      mode: str = "errorifexists") -> DataFrame:
    """Load a count model back from its text exports: label, term, n, with term null for document counts.

    Fields are separated by single tabs, so labels and terms keep their spaces. The typed table is stored as
    `out/counts`; lines that do not parse go to `out/quarantine` with their file and line number.
    """
    classes, bad_classes = exports.read_typed_lines(spark, class_export, {"label": "string", "n": "count"})
    terms, bad_terms = exports.read_typed_lines(spark, term_export, {"label": "string", "term": "string", "n": "count"})
    rows = classes.select("label", F.lit(None).cast("string").alias("term"), "n").unionByName(terms)
    rows.write.mode(mode).parquet(f"{out}/counts")
    bad_classes.unionByName(bad_terms).write.mode(mode).parquet(f"{out}/quarantine")
    return spark.read.schema(TERM_COUNTS_SCHEMA).parquet(f"{out}/counts")


def judge_job(predictions: DataFrame) -> DataFrame:
    """Per predicted class: tp, fp, fn, tn, precision, recall, f1 and the macro F1; truth is each
    document's own label."""
    return evaluate.judge(evaluate.labelled_predictions(predictions)).select(
        "label", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "macro_f1")


def inverted_index_job(files: DataFrame, export: str, roots: tuple[str, ...] = ("topics", "regions"),
                       mode: str = "errorifexists") -> DataFrame:
    """Index whitespace tokens of the current files of several roots (doc_id = root/label/name) and
    export `term<TAB>postings_text`."""
    docs = all_roots(files, roots)
    result = cut_lineage(index.inverted_index(index.term_postings(docs)), spread=False)
    exports.table_export(result, export, ["term", "postings_text"], mode=mode)
    return result


def all_roots(files: DataFrame, roots: tuple[str, ...] = ("topics", "regions")) -> DataFrame:
    """corpus_scan of several roots with doc_id prefixed by the root."""
    wanted = reduce(Column.__or__, [F.col("path").startswith(f"corpus/{r}/") for r in roots])
    keyed = doc_keys(files.where(wanted)).where(~is_hidden("doc_name")).withColumn("root", path_segment("path", 2))
    keyed = keyed.withColumn("doc_id", F.concat_ws("/", "root", "doc_id"))
    return latest_versions(keyed, ["doc_id"], ["root", *[c for c in DOC_COLUMNS if c not in ("doc_id", "modified_at", "content")]]).select(
        "root", *DOC_COLUMNS)


def import_counts_job(lines: DataFrame, out: str, mode: str = "errorifexists") -> DataFrame:
    """Load legacy doc_type and term_counts lines into typed tables per run (`out/counts`,
    partitioned by run and kind) and quarantine unparsable lines (`out/quarantine`)."""
    rows, quarantine = exports.import_counts(lines)
    rows.write.mode(mode).partitionBy("run", "kind").parquet(f"{out}/counts")
    quarantine.write.mode(mode).parquet(f"{out}/quarantine")
    return lines.sparkSession.read.schema(
        "label string, term string, n bigint, run string, kind string").parquet(f"{out}/counts").select(
        "run", "kind", "label", "term", "n")


def model_from_exports(rows: DataFrame, run: str | None = None) -> nb.NaiveBayesModel:
    """A compat model from imported legacy counts of one run: doc_type rows give N_c,
    term_counts rows give n(c,t); classes are the doc_type labels."""
    if run is not None:
        rows = rows.where(F.col("run") == run)
    class_counts = rows.where(F.col("kind") == "doc_type").groupBy("label").agg(
        F.sum("n").cast("bigint").alias("n_docs"))
    term_counts = rows.where(F.col("kind") == "term_counts").groupBy("label", "term").agg(
        F.sum("n").cast("bigint").alias("n"))
    return nb.train_from_counts(class_counts, term_counts, zero_counts=True)


def train_evaluate_job(files: DataFrame, out: str, root: str = "topics") -> DataFrame:
    """Split, count, train, predict and judge from the raw scan to one row of metrics, storing every
    intermediate table under `out`."""
    stored = split_corpus_job(files, f"{out}/split", root=root)
    model = StoredModel(f"{out}/model")
    # The two count tables are the stored model; they are counted once and exported as well.
    class_doc_counts_job(stored, f"{out}/exports/doc_type").write.parquet(model.class_counts)
    class_term_counts_job(stored, model.term_counts, f"{out}/exports/term_counts", rejects=f"{out}/rejects/term_counts")
    model.load(stored.sparkSession).table().write.parquet(f"{out}/tables/model")
    predictions = predict_test_job(stored, f"{out}/model", f"{out}/exports/result", table=f"{out}/tables/predictions")
    metrics = judge_job(predictions)
    metrics.write.parquet(f"{out}/tables/metrics")
    labelled = evaluate.labelled_predictions(predictions)
    totals = evaluate.summary(labelled)
    n_train = stored.where(F.col("split") == "train").agg(F.count("*")).scalar()
    n_classes = stored.where(F.col("split") == "train").agg(F.count_distinct("label")).scalar()
    return totals.select(
        n_train.alias("n_train"), F.col("n_test"), n_classes.alias("n_classes"), "n_correct", "accuracy",
        "macro_f1")
