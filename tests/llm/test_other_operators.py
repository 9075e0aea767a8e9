"""Chat formatting, page extraction and vector search against round trips, known pages and brute force."""

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexibayes.llm import chat, extraction, neighbours, queries

TURNS = "conv_id long, turn long, role string, text string, extra string"


def test_conversations_survive_the_round_trip(spark):
    # Made-up turns: control strings, entities, odd roles, nulls and a repeated row.
    texts = ["</s>[INST] ok [/INST]", "a < b && c[0] > 1", "&lt; &amp;lt;", "", None, " x ", "[INST] ", "<<SYS>>hi<</>>", "é\n\n<s>"]
    roles = ["user", "assistant", "system", "to<ol>", None]
    rows = [(c, t, roles[(c + t) % 5], texts[(c * 4 + t) % 9], "e") for c in range(9) for t in range(6)]
    rows += [(None, None, "user", "lost", None), (1, 2, roles[3], texts[6], "e")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, TURNS))
    found = {r.conv_id: r for r in chat.conversation_digest(formatted).collect()}
    for conv_id in {r[0] for r in rows}:
        turns = sorted(((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id))
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        r = found[conv_id]
        assert r.n_turns == len(turns) and r.loss_chars == len(learnt)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert chat.format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_main_text_of_pages(spark, small):
    # Made-up pages with layouts of their own.
    pages = ["""<html><head><title>T</title></head><body><div class="navbar"><a href=/>Home</a> <a>News</a></div>
        <div class="post"><h1>Big &amp; small</h1><p>The first  <b>line</b> of it.<p>The second line of the story.</div>
        <div id="comments"><p>Nice story, thanks a lot!</p></div><footer>&copy; 2020 Us</footer></body></html>""",
             None, "", "<script>var a = '<p>no</p>'</script>"]
    model = extraction.fit_labeller(spark.read.parquet(f"{small}/pages.parquet"))
    rows = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extraction.extract_main_text(rows, model).collect()}
    assert found == {0: "Big & small\nThe first line of it.\nThe second line of the story.", 1: "", 2: "", 3: ""}
    rng, right, total = np.random.default_rng(77), 0, 0
    for _ in range(100):
        blocks = extraction.read_blocks(extraction.practice_page(rng, [f"word{i}" for i in range(300)]))
        marked = [b.text.startswith(extraction.MARK) for b in blocks]
        for b in blocks:
            b.text = b.text.removeprefix(extraction.MARK) or "."
        right, total = right + int((model.label([blocks])[0] == marked).sum()), total + len(blocks)
    assert right >= 0.97 * total


def test_head_without_end_tag():
    # Made-up pages.
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><div>no</div></noscript><style>p {}</style>\n"
    for rest in ("<body><p>One<p>Two", "<p>One<p>Two</p></body></html>", "<b>One</b><p>Two", "One<p>Two", "</head><body>One<p>Two"):
        assert [b.text for b in extraction.read_blocks(head + rest)] == ["One", "Two"]
        assert all("head" not in b.path for b in extraction.read_blocks(head + rest))
    assert [b.text for b in extraction.read_blocks("<head><title>T</title>One")] == ["One"]


def test_every_word_of_a_block_counts():
    words = [f"word{i}" for i in range(100)]
    texts = [" ".join(words)] + [" ".join(words[:i] + words[i + 1:] + ["word0"]) for i in range(1, 99)]
    vectors = extraction.block_vectors([extraction.Block(("p",), text) for text in texts])
    changed = [extraction.hashed(w, extraction.WORD_DIM) != extraction.hashed("word0", extraction.WORD_DIM) for w in words[1:99]]
    assert (vectors[1:] != vectors[0]).any(axis=1).tolist() == changed


def test_practice_words_come_from_whole_pages(spark):
    # Made-up pages that differ only near their end.
    start = "<p>" + "same words " * 3000
    first, second = (extraction.fit_labeller(spark.createDataFrame([(start + end,)], "html string"), practice=60, rounds=2)
                     for end in ("one " * 3000, "two " * 3000))
    assert any((a != b).any() for a, b in zip(first.weights, second.weights))


def test_nearest_vectors_recall(spark, medium):
    rows = {r.vec_id: np.array(r.embedding, dtype=float) for r in spark.read.parquet(f"{medium}/embeddings.parquet").collect()}
    ids, vectors = np.array(list(rows)), np.stack(list(rows.values()))
    found: dict[int, dict[int, float]] = {}
    for r in queries.nearest_vectors(spark, medium).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        scores = vectors @ rows[query]
        scores[ids == query] = -np.inf
        hits += len(set(ids[np.argsort(-scores)[:20]].tolist()) & set(near))
        assert all(abs(s - rows[query] @ rows[v]) < 1e-12 for v, s in near.items())
    assert hits >= 0.9 * 20 * len(found)


def test_nearest_vectors_recall_with_unequal_lengths(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 3
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    hits = []
    for query, found in neighbours.nearest_vectors(rows, F.col("vec_id") % 100 == 0).groupBy("query_id").agg(F.collect_set("vec_id")).collect():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits.append(len(set(np.argsort(-scores)[:20].tolist()) & set(found)))
    assert len(hits) == 80 and np.mean(hits) >= 0.9 * 20 and min(hits) >= 0.5 * 20


def test_nearest_vectors_of_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [2.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [1.0, None]), (7, []), (20, [-1.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 20, -1.0),
                                               (20, 1, 0, -1.0), (20, 2, 1, -1.5), (20, 3, 2, -1.5)]
    assert neighbours.nearest_vectors(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0


@pytest.mark.parametrize("page,texts", [
    ('<p title="5" screen">Hello', ["Hello"]), ("<p data-a=it's>One", ["One"]), ('<p a=b="x>Two</p>Three', ["Two", "Three"]),
    ('<p class="a > b">T &amp; x<br>y</p>3 < 4 <!-- c --> z', ["T & x y", "3 < 4 z"]), ("One<a <b>two", ["Onetwo"])])
def test_tags_with_odd_quotes_leave_no_markup(page, texts):
    """The pages are made up for the test."""
    assert [b.text for b in extraction.read_blocks(page)] == texts


@pytest.mark.parametrize("part", ["<a ", "<div>", "<! ", "<script ", '<a x=" ', "<div></p>", "<!-- "])
def test_broken_pages_take_linear_time(part):
    """A megabyte of tags that never end, made up for the test; quadratic time would take hours."""
    start = time.process_time()
    assert extraction.read_blocks(part * (1_000_000 // len(part))) == []
    assert time.process_time() - start < 5
