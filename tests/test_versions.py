"""The newest versions of documents and their terms."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lexibayes.functions.text import line_term_array
from lexibayes.session import store_rows
from lexibayes.sources.corpus import latest_versions

DAY = dt.datetime(2026, 1, 5)
# Rows made up for the test: one key is rewritten, one has two versions of the same time, one comes twice.
ROWS = [("a", DAY, b"x"), ("b", DAY, b"old"), ("b", DAY + dt.timedelta(1), b"new"), ("c", DAY, b"1"), ("c", DAY, b"2"),
        ("d", DAY, b"same"), ("d", DAY, b"same"), ("e", DAY, b"")]


def _rows(spark, rows):
    return spark.createDataFrame(rows, "key string, modified_at timestamp, content binary")


def test_newest_version_of_every_key(spark):
    got = latest_versions(_rows(spark, ROWS), ["key"], []).select("key", "content").collect()
    assert sorted((r.key, bytes(r.content)) for r in got) == [("a", b"x"), ("b", b"new"), ("c", b"2"), ("d", b"same"), ("e", b"")]


def test_contents_of_single_versions_are_not_sorted(spark):
    single = latest_versions(_rows(spark, ROWS[:2]), ["key"], [])
    plan = single._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and single.count() == 2


def test_line_terms_keep_blanks_and_skip_blank_lines(spark):
    text = " a \r\n\r\n\t\r b\tc\n" + " " * 100_000 + "\n\x0bd\n\u0085 e"
    terms = spark.createDataFrame([(text,), ("",), (None,)], "text string").select(line_term_array("text").alias("t"))
    assert [r.t for r in terms.collect()] == [[" a ", " b\tc", "\x0bd", "\u0085 e"], [], None]


def test_stored_documents_take_less_space_than_their_terms(spark):
    docs = spark.range(200).select("id", F.array_repeat(F.lit("a repeated term"), 500).alias("terms"))
    stored = store_rows(docs, "documents")
    size = sum(os.path.getsize(f.removeprefix("file://").removeprefix("file:")) for f in stored.inputFiles())
    assert size < 200 * 500 * 15 / 2 and stored.columns == docs.columns and stored.count() == 200
