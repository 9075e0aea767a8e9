"""Piece encoding and decoding against the sentencepiece library, whose models it reads."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lexibayes.llm import queries, subwords


@pytest.fixture(scope="module")
def model_bytes():
    with open(queries.tokenizer_file(queries.PIECE_MODEL), "rb") as file:
        return file.read()


def odd_texts():
    """Made-up texts: control strings, runs of spaces, characters outside the vocabulary, words without an end."""
    rng = random.Random(1)
    texts = ["", " ", " a", "a  b ", "a▁b", "\n\nx", "x\0y", "</s> <s> <unk> <0x0A>", "日本語", "퟿𝔘", "tab\tq\r\n", "   lead",
             "　w\xa0z", "﻿bom", " " * 3000, "=" * 3000, "the" * 1000, "ab" * 400, " \n \n  \n", "word " * 50_000]
    for parts, n in ((list("aeth inrs  .,\n▁éß日x0=-"), 800), (["the", "ing", "er", "q", "日本", "ion", "  "], 60)):
        texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 700))) for _ in range(n)]
    return texts + ["".join(chr(rng.choice([rng.randint(1, 0xD7FF), rng.randint(97, 122)])) for _ in range(900)) for _ in range(40)]


def test_ids_and_texts_equal_the_library(model_bytes):
    library, model = SentencePieceProcessor(model_proto=model_bytes), subwords.PieceModel(model_bytes)
    for text, ids in zip(odd_texts(), model.encode(odd_texts())):
        assert ids.tolist() == library.encode(text, add_eos=True)
        assert model.decode(ids) == library.decode(ids.tolist())


def test_any_ids_decode_as_in_the_library(model_bytes):
    library, model, rng = SentencePieceProcessor(model_proto=model_bytes), subwords.PieceModel(model_bytes), random.Random(2)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(library.vocab_size()), rng.randint(3, 258), 0, 1, 2, 259]) for _ in range(rng.randint(0, 7))]
        assert model.decode(np.array(ids, dtype=np.int64)) == library.decode(ids)


def test_whole_table(spark, small, model_bytes):
    library = SentencePieceProcessor(model_proto=model_bytes)
    digest = lambda text: sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, small).collect()}
    rows = queries.encode_and_decode(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_eos=True)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), digest(" ".join(map(str, ids))))
        assert r.decoded_sha256 == digest(library.decode(ids))


def test_odd_rows(spark, model_bytes):
    model = subwords.PieceModel(model_bytes)
    rows = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "a b", "y")], "doc_id long, text string, ids string")
    coded = subwords.decode_documents(subwords.encode_documents(rows, model), model)
    assert [(r.text, r.decoded, r.ids[-1]) for r in coded.collect()] == [(None, "", 2), (None, "", 2), ("a b", "a b", 2)]
    assert subwords.decode_documents(rows.select(F.lit(None).cast("array<int>").alias("ids")), model).where("decoded = ''").count() == 3
    assert subwords.encode_documents(rows.where("false"), model).count() == 0
