"""Ready-made jobs over a folder holding the raw tables.

Every function takes a SparkSession and the folder that holds `corpus_files`,
`inbox_docs` and `count_exports` as Parquet, and returns the result as a lazy
DataFrame. Jobs that store tables write them under a fresh folder inside the
session's shared checkpoint folder (`spark.checkpoint.dir`).

Defaults: the classifier's corpus is the `topics` root, the split uses seed 42 with
501 of 5002 buckets held out for test, terms are whole lines, and the model uses
compat smoothing; the index covers both roots with whitespace tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibayes.operators import counts, evaluate, index, model as nb, sketches
from lexibayes.operators.split import split_leak_check as _leaks, split_sizes as _sizes, train_test_split as _split
from lexibayes.operators.terms import line_terms as _line_terms, term_arrays, whitespace_terms as _ws_terms
from lexibayes.plans import experiments, jobs
from lexibayes.plans.merge import CountStore
from lexibayes.session import cut_lineage, run_dir, store_rows
from lexibayes.sources import corpus as src, exports, inbox, packs, quality
from lexibayes.sources.store import SnapshotTable


# ----------------------------------------------------------------------------- inputs

def files(spark: SparkSession, data: str) -> DataFrame:
    return src.read_corpus_files(spark, f"{data}/corpus_files.parquet")


def topics(spark: SparkSession, data: str, root: str = "topics") -> DataFrame:
    return src.corpus_scan(files(spark, data), root)


def split_docs(spark: SparkSession, data: str, root: str = "topics") -> DataFrame:
    return _split(topics(spark, data, root))


def both_roots(spark: SparkSession, data: str) -> DataFrame:
    return jobs.all_roots(files(spark, data))


def lines_of(spark: SparkSession, data: str) -> DataFrame:
    return exports.read_count_exports(spark, f"{data}/count_exports.parquet")


def deliveries(spark: SparkSession, data: str) -> DataFrame:
    return inbox.read_inbox(spark, f"{data}/inbox_docs.parquet")


def _train_arrays(spark: SparkSession, data: str, root: str = "topics"):
    arrays = term_arrays(split_docs(spark, data, root), "line")
    return arrays.where(F.col("split") == "train"), arrays.where(F.col("split") == "test")


def _train_counts(spark: SparkSession, data: str) -> DataFrame:
    train, _ = _train_arrays(spark, data)
    return counts.class_term_counts_from_arrays(train)


def _stored_arrays(spark: SparkSession, data: str, root: str = "topics"):
    """The training and test documents, stored once with their terms, as training and scoring read them several times."""
    arrays = store_rows(term_arrays(split_docs(spark, data, root), "line").select("doc_id", "label", "doc_name", "split", "terms", "n_terms"), "documents")
    return arrays.where(F.col("split") == "train"), arrays.where(F.col("split") == "test")


def _compat(spark: SparkSession, data: str, root: str = "topics"):
    train, test = _stored_arrays(spark, data, root)
    return nb.train(train, "compat"), test


def _compat_scores(spark: SparkSession, data: str) -> DataFrame:
    model, test = _compat(spark, data)
    return nb.doc_class_scores(test, model)


def _labelled(spark: SparkSession, data: str) -> DataFrame:
    predictions = cut_lineage(predict_compat(spark, data), spread=False)  # an evaluation reads them several times
    return evaluate.labelled_predictions(predictions)


# ----------------------------------------------------------------------------- corpus

def corpus_scan(spark: SparkSession, data: str) -> DataFrame:
    """Current documents of the topics root with label, name and exact bytes."""
    return topics(spark, data)


def corpus_line_scan(spark: SparkSession, data: str) -> DataFrame:
    """Every line of every current topics document, numbered from 1."""
    return src.corpus_line_scan(topics(spark, data))


def doc_keys(spark: SparkSession, data: str) -> DataFrame:
    """Document key, label and name of every raw scan row with non-blank key parts."""
    return src.doc_keys(files(spark, data)).select("path", "doc_id", "label", "doc_name")


def corpus_latest_versions(spark: SparkSession, data: str) -> DataFrame:
    """Upsert the scan into a stored current-files table keyed by path and return the table."""
    store = SnapshotTable(spark, run_dir(spark, "latest_versions"))
    merge_latest_versions(store, files(spark, data))
    return store.read().select("path", "modified_at", "n_bytes", "content",
                               F.size("version_keys").cast("bigint").alias("n_versions"))


def merge_latest_versions(store: SnapshotTable, batch: DataFrame) -> str:
    """Merge scanned file versions into the stored current-files table and commit a new version.

    Each stored row keeps the newest version of its path plus the digests of every
    distinct (modified_at, content) seen, so the result does not depend on how the
    rows are batched, and merging the same rows again changes nothing.
    """
    digest = F.sha2(F.concat(F.unix_micros("modified_at").cast("string").cast("binary"), F.lit(b"|"), F.col("content")), 256)
    incoming = batch.select("path", "modified_at", "n_bytes", "content", F.array(digest).alias("version_keys"))
    current = store.read()
    rows = incoming if current is None else current.unionByName(incoming)
    newest = F.max(F.struct("modified_at", "content", "n_bytes")).alias("_v")
    merged = rows.groupBy("path").agg(newest, F.array_sort(F.array_distinct(F.flatten(F.collect_list("version_keys"))))
                                      .alias("version_keys"))
    return store.commit(merged.select("path", "_v.modified_at", "_v.n_bytes", "_v.content", "version_keys"))


def corpus_union(spark: SparkSession, data: str) -> DataFrame:
    """Both roots concatenated with a root column; a story filed under both appears twice."""
    f = files(spark, data)
    return src.corpus_union(("topics", src.corpus_scan(f, "topics")), ("regions", src.corpus_scan(f, "regions"))
                            ).select("root", "doc_id", "label", "doc_name", "content")


def corpus_quality_report(spark: SparkSession, data: str) -> DataFrame:
    """Raw scan rows per problem kind."""
    return quality.corpus_quality_report(files(spark, data))


def quarantine_bad_files(spark: SparkSession, data: str) -> DataFrame:
    """Accepted documents and a quarantine with reasons, both stored; one row per current path."""
    out = run_dir(spark, "quarantine")
    return quality.quarantine_bad_files(files(spark, data), f"{out}/accepted", f"{out}/quarantine")


def shared_names(spark: SparkSession, data: str) -> DataFrame:
    """File names filed under two or more labels of the topics root."""
    return src.shared_names(topics(spark, data))


def pack_roundtrip(spark: SparkSession, data: str) -> DataFrame:
    """Pack the topics corpus, read it back and check it reproduces the documents."""
    out = run_dir(spark, "pack")
    docs = topics(spark, data)
    packs.pack_corpus(docs, out)
    back = packs.read_pack(spark, out)
    differ = back.join(docs.select("doc_id", F.col("content").alias("_src")), "doc_id", "full").where(
        ~F.coalesce(F.col("content") == F.col("_src"), F.lit(False)))
    if differ.limit(1).count():
        raise RuntimeError("the packed corpus does not reproduce its source")
    return back


# ----------------------------------------------------------------------------- split and terms

def train_test_split(spark: SparkSession, data: str) -> DataFrame:
    """Seeded MD5 split of the topics documents."""
    return split_docs(spark, data).select("doc_id", "label", "split")


def split_sizes(spark: SparkSession, data: str) -> DataFrame:
    """Documents per split."""
    return _sizes(split_docs(spark, data))


def split_leak_check(spark: SparkSession, data: str) -> DataFrame:
    """File names with documents in both splits."""
    return _leaks(split_docs(spark, data))


def line_terms(spark: SparkSession, data: str) -> DataFrame:
    """Classifier terms of the topics documents."""
    return _line_terms(topics(spark, data))


def whitespace_terms(spark: SparkSession, data: str) -> DataFrame:
    """Index tokens of the topics documents."""
    return _ws_terms(topics(spark, data))


def doc_term_counts(spark: SparkSession, data: str) -> DataFrame:
    """Term frequency of each line term in each topics document."""
    return counts.doc_term_counts_from_arrays(term_arrays(topics(spark, data), "line"))


def class_doc_counts(spark: SparkSession, data: str) -> DataFrame:
    """Documents per label over the whole topics root."""
    return counts.class_doc_counts(topics(spark, data))


def class_term_counts(spark: SparkSession, data: str) -> DataFrame:
    """Line-term occurrences per label over the whole topics root."""
    return counts.class_term_counts_from_arrays(term_arrays(topics(spark, data), "line"))


def doc_inventory(spark: SparkSession, data: str) -> DataFrame:
    """Records per (label, file name) of the topics root."""
    return counts.doc_inventory(topics(spark, data))


def doc_total(spark: SparkSession, data: str) -> DataFrame:
    """Distinct (label, file name) pairs of the inventory."""
    return counts.doc_total(doc_inventory(spark, data))


def term_total(spark: SparkSession, data: str) -> DataFrame:
    """Line-term occurrences of the training split (the model's T)."""
    return counts.term_total(_train_counts(spark, data))


def class_vocab_sizes(spark: SparkSession, data: str) -> DataFrame:
    """Distinct line terms per training label (the model's D_c)."""
    train, _ = _train_arrays(spark, data)
    return counts.class_vocab_sizes(counts.class_term_counts_from_arrays(train), counts.class_doc_counts(train))


def class_catalog(spark: SparkSession, data: str) -> DataFrame:
    """Training labels in order with running and grand document totals."""
    train, _ = _train_arrays(spark, data)
    return counts.class_catalog(counts.class_doc_counts(train))


def doc_lengths(spark: SparkSession, data: str) -> DataFrame:
    """Bytes, lines, line terms, distinct line terms and tokens per topics document."""
    return counts.doc_lengths(topics(spark, data))


def class_top_terms(spark: SparkSession, data: str) -> DataFrame:
    """The 20 most frequent training terms of each label."""
    return counts.class_top_terms(_train_counts(spark, data), 20)


# ----------------------------------------------------------------------------- model and prediction

def class_log_priors(spark: SparkSession, data: str) -> DataFrame:
    """ln(N_c / N) from training document counts."""
    train, _ = _train_arrays(spark, data)
    return nb.class_log_priors(counts.class_doc_counts(train))


def term_likelihoods_compat(spark: SparkSession, data: str) -> DataFrame:
    """(n + 1) / (D_c + T) for every seen (label, term)."""
    model, _ = _compat(spark, data)
    return model.likelihoods()


def term_likelihoods_laplace(spark: SparkSession, data: str) -> DataFrame:
    """(n + 1) / (L_c + V) for seen pairs, plus each class's unseen probability with term null."""
    train, _ = _train_arrays(spark, data)
    return nb.term_likelihoods(counts.class_doc_counts(train), counts.class_term_counts_from_arrays(train),
                               "laplace", with_unseen=True)


def doc_class_scores(spark: SparkSession, data: str) -> DataFrame:
    """Compat score of every test document against every class."""
    return _compat_scores(spark, data)


def predict_compat(spark: SparkSession, data: str) -> DataFrame:
    """Best compat class per test document."""
    model, test = _compat(spark, data)
    return nb.predict(test, model).select("doc_id", "predicted")


def predict_laplace(spark: SparkSession, data: str) -> DataFrame:
    """Best Laplace-smoothed class per test document with its score."""
    train, test = _stored_arrays(spark, data)
    return nb.predict(test, nb.train(train, "laplace"))


def predict_by_name(spark: SparkSession, data: str) -> DataFrame:
    """One prediction per test file name: the class of the single highest score over its documents."""
    model, test = _compat(spark, data)
    best = nb.predict(test, model, ["doc_id", "doc_name"]).withColumnRenamed("predicted", "label")
    return nb.best_class(best, ["doc_name"]).select("doc_name", "predicted")


def top_classes(spark: SparkSession, data: str) -> DataFrame:
    """The three best classes per test document with ranks and gaps."""
    return nb.ranked_classes(_compat_scores(spark, data), 3)


def score_margin(spark: SparkSession, data: str) -> DataFrame:
    """Test predictions whose best two classes are less than 1.0 apart."""
    return nb.score_margin(_compat_scores(spark, data), 1.0)


def region_predict(spark: SparkSession, data: str) -> DataFrame:
    """Train and predict on the regions root."""
    model, test = _compat(spark, data, "regions")
    return nb.predict(test, model)


def class_term_weights(spark: SparkSession, data: str) -> DataFrame:
    """How strongly each training term speaks for each of its classes against the others."""
    train, _ = _train_arrays(spark, data)
    return nb.class_term_weights(counts.class_doc_counts(train), counts.class_term_counts_from_arrays(train))


# ----------------------------------------------------------------------------- evaluation

def truth_labels(spark: SparkSession, data: str) -> DataFrame:
    """One true label per file name (largest in byte order)."""
    return evaluate.truth_labels(doc_inventory(spark, data))


def labelled_predictions(spark: SparkSession, data: str) -> DataFrame:
    """Compat predictions with their true label and correctness."""
    return _labelled(spark, data).select("doc_id", "predicted", "label", "correct")


def class_confusion(spark: SparkSession, data: str) -> DataFrame:
    """One-vs-rest counts of each predicted class."""
    return evaluate.class_confusion(_labelled(spark, data))


def class_confusion_all(spark: SparkSession, data: str) -> DataFrame:
    """One-vs-rest counts of every predicted or true class."""
    return evaluate.class_confusion(_labelled(spark, data), classes="all")


def class_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Precision, recall and F1 of each predicted class."""
    return evaluate.class_metrics(evaluate.class_confusion(_labelled(spark, data)))


def macro_f1(spark: SparkSession, data: str) -> DataFrame:
    """Mean F1 over predicted classes."""
    return evaluate.macro_f1(evaluate.class_metrics(evaluate.class_confusion(_labelled(spark, data))))


def micro_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Precision, recall and F1 of pooled counts."""
    return evaluate.micro_metrics(evaluate.class_confusion(_labelled(spark, data)))


def accuracy_counts(spark: SparkSession, data: str) -> DataFrame:
    """Total and correct test predictions."""
    return evaluate.accuracy_counts(_labelled(spark, data))


def confusion_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Test documents per (true label, predicted label)."""
    return evaluate.confusion_matrix(_labelled(spark, data))


def judge_exports(spark: SparkSession, data: str) -> DataFrame:
    """Re-evaluate each legacy run from its exported inventory and prediction files."""
    lines = lines_of(spark, data)
    truth = exports.parse_doc_num(lines).groupBy("run", "doc_name").agg(F.max("label").alias("label"))
    results = exports.parse_results(lines)
    labelled = results.join(truth, ["run", "doc_name"], "left").withColumn(
        "correct", F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)))
    return evaluate.judge(labelled, by=["run"]).select("run", "label", "tp", "fp", "fn", "tn", "f1", "macro_f1")


# ----------------------------------------------------------------------------- stored jobs

def _stored_split(spark: SparkSession, data: str, out: str) -> DataFrame:
    return jobs.split_corpus_job(files(spark, data), f"{out}/split")


def split_corpus_job(spark: SparkSession, data: str) -> DataFrame:
    """Store the topics corpus partitioned by split and label; return it read back."""
    return _stored_split(spark, data, run_dir(spark, "split_corpus"))


def pack_corpus_job(spark: SparkSession, data: str) -> DataFrame:
    """Pack each split of the stored corpus and return both packs read back."""
    out = run_dir(spark, "pack_corpus")
    return jobs.pack_corpus_job(_stored_split(spark, data, out), f"{out}/packs")


def class_doc_counts_job(spark: SparkSession, data: str) -> DataFrame:
    """Training documents per class, exported as text."""
    out = run_dir(spark, "class_doc_counts")
    return jobs.class_doc_counts_job(_stored_split(spark, data, out), f"{out}/doc_type")


def class_term_counts_job(spark: SparkSession, data: str) -> DataFrame:
    """Training class-term counts, stored typed and exported as text (unexportable terms set aside)."""
    out = run_dir(spark, "class_term_counts")
    return jobs.class_term_counts_job(_stored_split(spark, data, out), f"{out}/table", f"{out}/term_counts",
                                      rejects=f"{out}/rejects")


def doc_inventory_job(spark: SparkSession, data: str) -> DataFrame:
    """Training inventory, exported in the two-space, tab format."""
    out = run_dir(spark, "doc_inventory")
    return jobs.doc_inventory_job(_stored_split(spark, data, out), f"{out}/doc_num")


def train_model_job(spark: SparkSession, data: str) -> DataFrame:
    """Train and store the compat model; return its table."""
    out = run_dir(spark, "train_model")
    return jobs.train_model_job(_stored_split(spark, data, out), f"{out}/model")


def predict_test_job(spark: SparkSession, data: str) -> DataFrame:
    """Train, store, reload and apply the model to the test split; export predictions."""
    out = run_dir(spark, "predict_test")
    stored = _stored_split(spark, data, out)
    jobs.train_model_job(stored, f"{out}/model")
    return jobs.predict_test_job(stored, f"{out}/model", f"{out}/result", table=f"{out}/predictions")


def judge_job(spark: SparkSession, data: str) -> DataFrame:
    """Per-class metrics and macro F1 of the stored model's test predictions."""
    return jobs.judge_job(predict_test_job(spark, data))


def inverted_index_job(spark: SparkSession, data: str) -> DataFrame:
    """Index both roots and export it as text."""
    out = run_dir(spark, "inverted_index")
    return jobs.inverted_index_job(files(spark, data), f"{out}/index")


def import_counts_job(spark: SparkSession, data: str) -> DataFrame:
    """Typed legacy class and class-term counts per run; bad lines quarantined."""
    return jobs.import_counts_job(lines_of(spark, data), run_dir(spark, "import_counts"))


def train_evaluate_job(spark: SparkSession, data: str) -> DataFrame:
    """The whole classifier from scan to metrics, every table stored."""
    return jobs.train_evaluate_job(files(spark, data), run_dir(spark, "train_evaluate"))


def predict_from_exports(spark: SparkSession, data: str, run: str | None = None) -> DataFrame:
    """Classify the test split with the legacy model of one run (default: the first run name)."""
    rows, _ = exports.import_counts(lines_of(spark, data))
    chosen = F.lit(run) if run is not None else rows.agg(F.min("run")).scalar()
    model = jobs.model_from_exports(rows.where(F.col("run") == chosen))
    _, test = _train_arrays(spark, data)
    return nb.predict(store_rows(test.select("doc_id", "terms", "n_terms"), "documents"), model)


def restore_model_job(spark: SparkSession, data: str) -> DataFrame:
    """Export the training counts as text and load them back, terms with spaces included."""
    out = run_dir(spark, "restore_model")
    stored = _stored_split(spark, data, out)
    jobs.class_doc_counts_job(stored, f"{out}/doc_type", rejects=f"{out}/rejects/doc_type")
    jobs.class_term_counts_job(stored, f"{out}/table", f"{out}/term_counts", rejects=f"{out}/rejects/term_counts")
    return jobs.restore_model_job(spark, f"{out}/doc_type", f"{out}/term_counts", f"{out}/restored")


def model_counts_merge(spark: SparkSession, data: str) -> DataFrame:
    """Add fresh training counts to the imported legacy counts in a stored table; a rerun of the
    same batch is ignored."""
    rows, _ = exports.import_counts(lines_of(spark, data))
    legacy = rows.groupBy("label", "term").agg(F.sum("n").cast("bigint").alias("n"))
    store = CountStore(spark, run_dir(spark, "model_counts"))
    store.apply(legacy, "legacy-exports")
    train, _ = _train_arrays(spark, data)
    fresh = counts.class_term_counts_from_arrays(train).unionByName(
        counts.class_doc_counts(train).select("label", F.lit(None).cast("string").alias("term"),
                                              F.col("n_docs").alias("n")))
    store.apply(fresh, "topics-train-seed42")
    store.apply(fresh, "topics-train-seed42")
    return store.read()


def legacy_export_summary(spark: SparkSession, data: str) -> DataFrame:
    """Parsed and quarantined lines and totals per legacy run and file kind."""
    return exports.legacy_export_summary(lines_of(spark, data))


# ----------------------------------------------------------------------------- index

def term_postings(spark: SparkSession, data: str) -> DataFrame:
    """Flat postings over both roots."""
    return index.term_postings(both_roots(spark, data))


def inverted_index(spark: SparkSession, data: str) -> DataFrame:
    """One sorted posting list per term over both roots."""
    return index.inverted_index(term_postings(spark, data))


def posting_blocks(spark: SparkSession, data: str) -> DataFrame:
    """Posting lists of both roots cut into blocks of at most 10,000 postings."""
    return index.posting_blocks(term_postings(spark, data))


def term_doc_freq(spark: SparkSession, data: str) -> DataFrame:
    """Document and collection frequency of every indexed term."""
    docs = both_roots(spark, data)
    return index.term_doc_freq(index.term_postings(docs), docs.agg(F.count("*")))


# ----------------------------------------------------------------------------- inbox

def inbox_current(spark: SparkSession, data: str) -> DataFrame:
    """The current delivery of each document key."""
    return inbox.inbox_current(deliveries(spark, data))


def inbox_predict_batch(spark: SparkSession, data: str) -> DataFrame:
    """Classify current inbox documents with a model trained on the whole topics root; the
    predictions are stored keyed by doc_key."""
    model = nb.train(term_arrays(topics(spark, data), "line"))
    predictions = jobs.predict(model, inbox_current(spark, data), keys=["doc_key"])
    out = run_dir(spark, "inbox_predictions")
    predictions.write.parquet(out)
    return spark.read.parquet(out)


# ----------------------------------------------------------------------------- estimates

def approx_class_vocab_sizes(spark: SparkSession, data: str) -> DataFrame:
    """Estimated distinct line terms per label."""
    docs = topics(spark, data)
    estimates = sketches.approx_class_vocab_sizes(_line_terms(docs))
    labels = docs.select("label").distinct()  # a label whose documents are all empty has no terms
    return labels.join(estimates, "label", "left").select("label", F.coalesce("est_terms", F.lit(0).cast("bigint")).alias("est_terms"))


def approx_distinct_terms(spark: SparkSession, data: str) -> DataFrame:
    """Estimated distinct line terms of the topics root and distinct tokens of both roots."""
    line = sketches.approx_distinct(_line_terms(topics(spark, data)), "term").scalar()
    tokens = sketches.approx_distinct(_ws_terms(both_roots(spark, data), keys=["doc_id"]), "term").scalar()
    return spark.range(1).select(line.alias("est_line_terms"), tokens.alias("est_tokens"))


def approx_frequent_terms(spark: SparkSession, data: str) -> DataFrame:
    """The 100 heaviest tokens of both roots."""
    return sketches.approx_frequent_terms(_ws_terms(both_roots(spark, data), keys=["doc_id"]), 100)


def approx_doc_length_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Median and 90th percentile of line terms per document, per label."""
    lengths = counts.doc_lengths(topics(spark, data))
    q = sketches.approx_quantiles(lengths, ["label"], "n_terms", [0.5, 0.9])
    return q.select("label", "n_docs", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"))


# ----------------------------------------------------------------------------- experiments

def cross_validate_kfold(spark: SparkSession, data: str) -> DataFrame:
    """Ten-fold cross-validation of the compat classifier on the topics root."""
    return experiments.cross_validate(topics(spark, data), 10)


def smoothing_sweep(spark: SparkSession, data: str) -> DataFrame:
    """compat, compat with the original constant T, and Laplace on the fixed split."""
    return experiments.smoothing_sweep(split_docs(spark, data))


def learning_curve(spark: SparkSession, data: str) -> DataFrame:
    """Accuracy when training on 10%, 25%, 50% and all of the training split."""
    return experiments.learning_curve(topics(spark, data))


def tuned_classifier(spark: SparkSession, data: str) -> DataFrame:
    """Smoothing and minimum term count chosen on training data, applied to the test split."""
    return experiments.tuned_classifier(split_docs(spark, data))


def monthly_backtest_job(spark: SparkSession, data: str) -> DataFrame:
    """Accuracy of each month's predictions by a model trained on all earlier months."""
    return experiments.monthly_backtest(topics(spark, data))


def label_audit_job(spark: SparkSession, data: str) -> DataFrame:
    """Documents whose predicted label is none of their story's, judged by a model without that story."""
    return experiments.label_audit(topics(spark, data))


# ----------------------------------------------------------------------------- monitoring

def topic_region_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Stories filed under both roots, counted per (topic label, region label) pair.

    A story is a file name; the same name under a topic and a region label is the same
    story filed twice. The cross-tab shows how the two label sets cut across each other.
    """
    f = files(spark, data)
    stories = src.corpus_scan(f, "topics").select("doc_name", F.col("label").alias("topic"))
    regions = src.corpus_scan(f, "regions").select("doc_name", F.col("label").alias("region"))
    return stories.join(regions, "doc_name").groupBy("topic", "region").agg(
        F.count_distinct("doc_name").alias("n_stories"))


def prediction_drift(spark: SparkSession, data: str) -> DataFrame:
    """Per class, its share of the topics corpus against its share of current inbox predictions.

    A class predicted far more or less often than it occurs in training is a sign that
    the delivered documents drift from the corpus or that the model favours its prior.
    """
    docs = topics(spark, data)
    trained = counts.class_doc_counts(docs)
    model = nb.train(term_arrays(docs, "line"))
    predicted = jobs.predict(model, inbox_current(spark, data), keys=["doc_key"]).groupBy(
        F.col("predicted").alias("label")).agg(F.count("*").alias("n_predicted"))
    n_docs = trained.agg(F.sum("n_docs")).scalar()
    n_inbox = predicted.agg(F.sum("n_predicted")).scalar()
    return trained.join(predicted, "label", "full").select(
        "label",
        F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_predicted", F.lit(0)).cast("bigint").alias("n_predicted"),
        (F.coalesce("n_docs", F.lit(0)) / n_docs).alias("train_share"),
        F.try_divide(F.coalesce("n_predicted", F.lit(0)).cast("double"), n_inbox.cast("double")).alias(
            "predicted_share"),
    ).withColumn("share_change", F.col("predicted_share") - F.col("train_share"))
