"""The corpus pipeline: every stage keeps the columns, and its decisions take effect."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexibayes.llm import queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, size string, first_word int, row string, spans int"


@pytest.fixture(scope="module")
def named(spark, small):
    """Documents with columns that are called like those which stages work with, and odd rows."""
    docs = queries.documents(spark, small).select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long"))
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", None, 0), (-3, "½ ² 5 !", "en", "a", 7),
                                 (-4, "long text " * 60_000, "en", "a", 600_000)], docs.schema)
    extra = [F.lit(0.5).alias("score"), F.concat(F.lit("s"), "doc_id").alias("size"), F.col("doc_id").cast("int").alias("first_word"),
             F.lit("r").alias("row"), F.lit(1).alias("spans")]
    docs = docs.union(odd).union(docs.limit(3)).select("*", *extra)
    return spark.createDataFrame(docs.collect(), DOCS)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns(spark, small, named, name, stage):
    out = stage(spark, named, small)
    assert out.columns == named.columns and out.dtypes == named.dtypes
    rows = out.collect()
    assert 0 < len(rows) and all((r.score, r["size"], r.first_word, r.row, r.spans) == (0.5, f"s{r.doc_id}", r.doc_id, "r", 1) for r in rows)
    if name != "mix":  # which takes parts of documents, and some of them twice
        assert not set(map(tuple, rows)) - set(map(tuple, named.collect()))
    assert stage(spark, named.where("false"), small).count() == 0


def test_decisions_take_effect(spark, small, named):
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    assert ids(named) - ids(stages["language"](spark, named, small)) == {-1, -2, -3}
    apart = stages["near copies"](spark, named, small)
    groups = {r.component_id for r in queries.jaccard.similar_groups(named).collect()}
    assert ids(apart) == groups and apart.count() == len(groups)


def test_whole_run_returns_packed_pieces(spark, small):
    pieces = corpus_pipeline.run(spark, small)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0 < pieces.count()
