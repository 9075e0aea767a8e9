"""Operators on documents against brute force, round trips and held-out accuracy, with odd rows."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexibayes.llm import jaccard, language, mixing, packing, quality_model, quality_rules, queries, sharding
from lexibayes.llm.rows import held_out

DOCS = "doc_id long, text string, lang string, source string, score string"


def odd_rows(spark):
    """Made-up documents: nulls, an empty text, a repeated row, a very long text and a column named like a result."""
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    rows = [(1, None, "en", "a", "x"), (2, "", None, None, "x"), (3, "the cat sat on the mat", "en", "a", None),
            (3, "the cat sat on the mat", "en", "a", None), (4, long, "en", "b", "y"), (None, "no id", None, "b", "y")]
    return spark.createDataFrame(rows, DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_languages_held_out(spark, medium):
    docs = queries.documents(spark, medium).select("doc_id", "lang")
    judged = queries.identify_languages(spark, medium).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").persist()
    assert judged.where("lang = lang_pred").count() >= 0.97 * judged.count() > 0


def test_languages_of_odd_rows(spark):
    model = language.fit_language_model(odd_rows(spark))
    rows = language.identify_language(odd_rows(spark), model).collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "en", "en", "en", "en"]
    assert language.identify_language(empty(spark), language.fit_language_model(empty(spark))).count() == 0


def test_quality_held_out(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    judged = queries.score_documents(spark, medium).join(labels, "doc_id").where("held_out").persist()
    assert judged.where("predicted = quality").count() >= 0.95 * judged.count() > 0


def test_quality_of_odd_rows(spark):
    labelled = odd_rows(spark).withColumn("quality", (F.col("doc_id") > 2).cast("int"))
    scores = [r.score for r in quality_model.score_quality(odd_rows(spark), quality_model.fit_quality_model(labelled)).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    model = quality_model.fit_quality_model(empty(spark).withColumn("quality", F.lit(1)))
    assert quality_model.score_quality(odd_rows(spark), model).where("score = 0.5").count() == 6


def repeated_words(words):
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    return len({j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)})


def test_quality_counts(spark, small):
    texts = {r.doc_id: r.text for r in queries.documents(spark, small).collect()}
    for r in queries.judge_documents(spark, small).collect():
        words = texts[r.doc_id].encode().split()
        lines = [x for x in texts[r.doc_id].split("\n") if x.encode().split()]
        assert r.n_words == len(words) and r.word_chars == sum(len(w.decode()) for w in words)
        assert r.n_symbols == sum(texts[r.doc_id].count(c) for c in "#*$%&|<>")
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_repeat_words == repeated_words(words)


def test_quality_rules_agree_with_labels(spark, medium):
    judged = queries.judge_documents(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("n_words >= 30").persist()
    assert judged.where("quality = 1 AND NOT kept").count() <= 0.02 * judged.count()
    assert judged.where("quality = 0 AND kept").count() <= 0.02 * judged.count()


def test_quality_rules_keep_columns_of_the_same_name(spark):
    # Made-up text.
    docs = spark.createDataFrame([(1, "en", "a plain line of text", 7, 8)], "doc_id long, lang string, text string, words int, char_shares int")
    assert quality_rules.judge_documents(docs).select("words", "char_shares").collect() == [(7, 8)]


def test_quality_rules_on_odd_rows(spark):
    rows = quality_rules.judge_documents(odd_rows(spark)).collect()
    assert len(rows) == 6 and all(r.kept is not None for r in rows)
    assert quality_rules.judge_documents(empty(spark)).count() == 0


@pytest.mark.parametrize("change", ["bytes", "shards"])
def test_slot_map_is_edited_not_redrawn(spark, change):
    records = sharding.with_virtual_slot(spark.range(5000).withColumn("size", 1 + F.col("id") % 90), ["id"], 256)
    first = sharding.edit_slot_map(sharding.slot_totals(records), 8).persist()
    grown = records.withColumn("size", F.col("size") * (1 + (F.col("virtual_slot") % 16 == 0).cast("int"))) if change == "bytes" else records
    shards = 8 if change == "bytes" else 9
    second = sharding.edit_slot_map(sharding.slot_totals(grown), shards, first)
    moved = first.alias("a").join(second.alias("b"), "virtual_slot").where("a.shard != b.shard").count()
    assert 0 < moved < 90 and second.select("version").distinct().collect()[0][0] == 2
    loads = [r.n for r in grown.join(second, "virtual_slot").groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(loads) == shards and max(loads) < 1.05 * min(loads)


def test_slot_maps_are_stored_and_edited(spark, scratch):
    records = sharding.with_virtual_slot(spark.range(3000).withColumn("size", 1 + F.col("id") % 90), ["id"], 256)
    totals = sharding.slot_totals(records)
    maps = [{r.virtual_slot: r.shard for r in sharding.rebalance(totals, shards, scratch).collect()} for shards in (4, 5)]
    assert [r.version for r in spark.read.parquet(f"{scratch}/v00000*/data").select("version").distinct().orderBy("version").collect()] == [1, 2]
    n_bytes = {r.virtual_slot: r.n_bytes for r in totals.collect()}
    moved = sum(n for slot, n in n_bytes.items() if maps[0][slot] != maps[1][slot])
    assert set(maps[1].values()) == set(range(5)) and moved < 0.25 * sum(n_bytes.values())  # a fifth has to move
    assert sharding.rebalance(totals.where("false"), 4, f"{scratch}/none").count() == 0


def test_long_runs_of_blocks_are_cut_up(spark, monkeypatch):
    sources = pd.DataFrame({"source": ["a", None], "words": [50_000, 9_990], "target": [30_000.0, 29_970.0]})
    whole = sorted(map(str, mixing.draw_blocks(spark, sources, 3, 10, 1).collect()))
    monkeypatch.setattr(mixing, "RUN_SLOTS", 7)
    monkeypatch.setattr(mixing, "TASK_SLOTS", 1000)
    assert sorted(map(str, mixing.draw_blocks(spark, sources, 3, 10, 1).collect())) == whole and len(whole) == 3000 + 2997


def test_shards_are_even_and_gapless(spark, odd):
    rows = queries.shard_documents(spark, odd).collect()
    assert len(rows) == queries.documents(spark, odd).count()
    sizes, places = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_targets_share_out_the_excess():
    assert mixing.target_words([100, 100, 100]) == pytest.approx([187.5, 75, 37.5])
    assert mixing.target_words([10, 200, 90]) == pytest.approx([30, 180, 90])
    assert mixing.target_words([0, 0]) == [0, 0]


def test_permutation_is_one():
    for size in (1, 2, 5, 64, 1000):
        out = mixing.permute(np.arange(size), np.full(size, size), np.full(size, 77, dtype=np.uint64))
        assert sorted(out.tolist()) == list(range(size))


def test_mix_meets_its_targets(spark, odd):
    rows = queries.mix_sources(spark, odd).persist()
    again = queries.mix_sources(spark, odd)
    assert rows.exceptAll(again).count() == 0
    assert rows.where("taken > 3 * size").count() == 0
    joined = rows.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) < 1 for r in joined if r.source_size)


def test_mixed_documents_keep_words_and_columns(spark):
    docs = odd_rows(spark)
    mixed = mixing.mix_documents(docs)
    words = F.sum(F.regexp_count("text", F.lit(mixing.WORD)))
    assert mixed.columns == docs.columns
    assert mixed.agg(words).first()[0] == pytest.approx(docs.agg(words).first()[0], abs=2)
    assert mixing.mix_documents(empty(spark)).count() == 0


def test_tokens_match_the_tokenizer_and_fill_sequences(spark, small):
    tokenizer = packing.WordTokenizer(open(queries.tokenizer_file(), encoding="utf-8").read())
    for text in ("It's a  test\x85 of Ünïcodé ΣΑΣ <|endoftext|>x's 123 a b", ""):
        assert tokenizer.encode(text) == tokenizer.ids(text).tobytes()
    docs = queries.documents(spark, small).union(odd_rows(spark).select("doc_id", "text", "lang", "source", F.lit(0).cast("long")))
    pieces = packing.pack_pieces(packing.tokenize_pieces(docs, queries.tokenizer_file())).toPandas()
    assert pieces.groupby(["doc_id", "piece"], dropna=False).ngroups >= docs.select("doc_id").distinct().count()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    filled = pieces.groupby("sequence_id").length
    assert (pieces.offset == filled.cumsum() - pieces.length).all() and filled.sum().max() <= 2048
    assert filled.ngroups <= 1.02 * pieces.length.sum() / 2048 + 1
    assert packing.pack_pieces(packing.tokenize_pieces(empty(spark), queries.tokenizer_file())).count() == 0


def near_copies(rng, n, edits):
    """Made-up texts: near copies of one text, and others that share a passage with it."""
    base = [f"b{i}" for i in range(120)]
    texts = []
    for i in range(n):
        words = list(base) if i % 3 else base[:60] + [f"o{i}_{j}" for j in range(80)]
        for at in rng.integers(0, len(words), int(rng.integers(0, edits))):
            words[at] = f"e{i}_{at}"
        texts.append(" ".join(words))
    return texts


def assert_groups_match_brute_force(spark, texts):
    sets = [frozenset(jaccard.shingle_set(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    rows = jaccard.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_similarity_join_against_brute_force(spark):
    rng = np.random.default_rng(1)
    texts = near_copies(rng, 150, 6) + near_copies(rng, 20, 3) + ["a b c", "A b  c", "", None, " ", "one", "a b c d e f g h", "a b c d e f g h i"]
    assert_groups_match_brute_force(spark, texts)


def test_similarity_join_of_short_near_copies(spark):
    # Made-up pairs of 5 to 30 shingles: one more word, another last word, another first word.
    texts = []
    for n in range(5, 31):
        for kind in range(12):
            words = [f"w{n}_{kind}_{i}" for i in range(n + 4)]
            texts += [" ".join(words), " ".join([words + ["new"], words[:-1] + ["new"], ["new"] + words[1:]][kind % 3])]
    assert_groups_match_brute_force(spark, texts)


def test_similarity_join_on_odd_rows(spark):
    rows = jaccard.similar_groups(odd_rows(spark)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (1, 1), (2, 2), (3, 3), (3, 3), (4, 4)]
    assert jaccard.similar_groups(empty(spark)).count() == 0


def test_held_out_share(spark):
    assert 150 < spark.range(1000).where(held_out("id")).count() < 250
