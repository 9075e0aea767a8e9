"""Exports, imports, stored tables and their rerun behaviour."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lexibayes.operators.terms import term_arrays
from lexibayes.plans import jobs, recipes
from lexibayes.session import run_dir
from lexibayes.sources.corpus import scan_tree
from lexibayes.sources.store import SnapshotTable
from tests.compare import rows_of_spark


def test_latest_versions_merge_is_idempotent_and_batch_free(spark, medium):
    files = recipes.files(spark, medium)
    one = SnapshotTable(spark, run_dir(spark, "one"))
    recipes.merge_latest_versions(one, files)
    first = rows_of_spark(one.read())[1]
    recipes.merge_latest_versions(one, files)
    assert rows_of_spark(one.read())[1] == first
    halves = SnapshotTable(spark, run_dir(spark, "halves"))
    recipes.merge_latest_versions(halves, files.where(F.hash("path") % 2 == 0))
    recipes.merge_latest_versions(halves, files.where(F.hash("path") % 2 != 0))
    recipes.merge_latest_versions(halves, files.where(F.col("n_bytes") < 500))
    assert rows_of_spark(halves.read())[1] == first


def test_stored_split_is_replaced_only_on_request(spark, small, scratch):
    files = recipes.files(spark, small)
    first = jobs.split_corpus_job(files, f"{scratch}/split")
    n = first.count()
    with pytest.raises(Exception):
        jobs.split_corpus_job(files, f"{scratch}/split")
    again = jobs.split_corpus_job(files, f"{scratch}/split", mode="overwrite")
    assert again.count() == n
    sizes = {r.split: r.n_docs for r in recipes.split_sizes(spark, small).collect()}
    assert {r.split: r.n for r in again.groupBy("split").agg(F.count("*").alias("n")).collect()} == sizes


def test_scanned_tree_feeds_the_classifier(spark, scratch):
    # Made-up stories for the test: each label has words of its own.
    for label, word in (("energy", "oil"), ("sport", "goal")):
        os.makedirs(f"{scratch}/corpus/topics/{label}")
        for i in range(40):
            with open(f"{scratch}/corpus/topics/{label}/{word}{i}.txt", "w") as f:
                f.write(f"{word}\nnews\n{word}{i % 3}\n")
    for folder in (f"{scratch}/corpus", f"{scratch}/corpus/topics"):
        stored = jobs.split_corpus_job(scan_tree(spark, folder), f"{scratch}/split-{len(folder)}")
        assert stored.count() == 80
    jobs.save_model_counts(term_arrays(stored.where("split = 'train'"), "line"), f"{scratch}/model")
    predicted = jobs.predict_test_job(stored, f"{scratch}/model", f"{scratch}/result").collect()
    assert predicted and all(r.doc_id.split("/")[0] == r.predicted for r in predicted)


def test_restored_model_equals_its_counts(spark, small):
    split = recipes.split_docs(spark, small).where("split = 'train'")
    docs = term_arrays(split)
    counted = docs.select("label", F.explode("terms").alias("term")).groupBy("label", "term").agg(F.count("*").alias("n"))
    expected = counted.where("NOT term RLIKE '[\\t\\r\\n]'").union(docs.groupBy("label").agg(F.lit(None), F.count("*")))
    assert counted.where("term LIKE '% %'").count() > 0
    assert rows_of_spark(recipes.restore_model_job(spark, small))[1] == rows_of_spark(expected)[1]


def test_tree_is_listed_and_read_by_tasks(spark, scratch):
    # Made-up files for the test.
    made = {"a/one.txt": b"x\ny", "a/deep/er/two.gz": b"not packed", "b c/%41+.txt": b"", "b c/_SUCCESS": b"z", ".c/three.txt": b"z"}
    for name, content in made.items():
        path = Path(scratch, "corpus/topics", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    shown = {f"corpus/topics/{name}": content for name, content in list(made.items())[:3]}
    for folder in ("corpus", "corpus/topics"):
        scan = scan_tree(spark, f"{scratch}/{folder}")
        assert not scan.inputFiles()  # the driver holds no list of files
        assert {r.path: bytes(r.content) for r in scan.collect()} == shown
        assert {r.path: r.n_bytes for r in scan.collect()} == {path: len(content) for path, content in shown.items()}
        assert "read" not in scan.select("path")._jdf.queryExecution().optimizedPlan().toString()
