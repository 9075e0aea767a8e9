"""Small hand-checked cases: training and scoring, evaluation, tokenizers, the index, ties, files."""

import math
import os

import pytest

from lexibayes.operators import evaluate, model as nb
from lexibayes.operators.counts import doc_inventory, doc_total
from lexibayes.operators.terms import line_terms, term_arrays, whitespace_terms
from lexibayes.sources import corpus, packs
from lexibayes.sources.corpus import corpus_union

# Example 13.1 of Manning, Raghavan and Schutze; terms are stored one per line.
TRAINING = [
    ("d1", "china", "train", "Chinese Beijing Chinese"),
    ("d2", "china", "train", "Chinese Chinese Shanghai"),
    ("d3", "china", "train", "Chinese Macao"),
    ("d4", "other", "train", "Tokyo Japan Chinese"),
    ("d5", "china", "test", "Chinese Chinese Chinese Tokyo Japan"),
    ("d6", "other", "test", "Tokyo Japan Osaka"),
    ("d7", "china", "test", ""),
]

EXPECTED_SCORES = {
    ("d5", "compat"): (-7.832345, -11.115845, "china"),
    ("d5", "laplace"): (-8.107690, -8.906681, "china"),
    ("d6", "compat"): (-7.481368, -7.676010, "china"),
    ("d6", "laplace"): (-8.204854, -6.591674, "other"),
    ("d7", "compat"): (-0.287682, -1.386294, "china"),
    ("d7", "laplace"): (-0.287682, -1.386294, "china"),
}


@pytest.fixture()
def textbook(spark):
    rows = [(d, label, split, "\n".join(text.split()).encode()) for d, label, split, text in TRAINING]
    docs = spark.createDataFrame(rows, "doc_id string, label string, split string, content binary")
    return term_arrays(docs, "line")


@pytest.mark.parametrize("smoothing", ["compat", "laplace"])
def test_textbook_scores(textbook, smoothing):
    model = nb.train(textbook.where("split = 'train'"), smoothing)
    scores = {(r.doc_id, r.label): r.score
              for r in nb.doc_class_scores(textbook.where("split = 'test'"), model).collect()}
    best = {r.doc_id: r.predicted for r in nb.best_class(
        nb.doc_class_scores(textbook.where("split = 'test'"), model)).collect()}
    for (doc, mode), (china, other, winner) in EXPECTED_SCORES.items():
        if mode != smoothing:
            continue
        assert scores[(doc, "china")] == pytest.approx(china, abs=1e-6)
        assert scores[(doc, "other")] == pytest.approx(other, abs=1e-6)
        assert best[doc] == winner


def test_textbook_model_tables(textbook):
    model = nb.train(textbook.where("split = 'train'"), "compat")
    classes = {r.label: r for r in model.classes.collect()}
    assert (classes["china"].n_docs, classes["china"].n_terms, classes["china"].n_tokens) == (3, 4, 8)
    assert (classes["other"].n_docs, classes["other"].n_terms, classes["other"].n_tokens) == (1, 3, 3)
    probs = {(r.label, r.term): r.prob for r in model.likelihoods().collect()}
    assert probs[("china", "Chinese")] == pytest.approx(6 / 15)
    assert probs[("china", "Macao")] == pytest.approx(2 / 15)
    assert probs[("other", "Japan")] == pytest.approx(2 / 14)
    unseen = {r.label: math.exp(r.unseen_log) for r in model.classes.collect()}
    assert unseen == pytest.approx({"china": 1 / 11, "other": 1 / 11})
    priors = sum(math.exp(r.log_prior) for r in model.classes.collect())
    assert priors == pytest.approx(1.0)


def test_training_without_terms_fails(spark):
    docs = term_arrays(spark.createDataFrame([("a", "x", b"")], "doc_id string, label string, content binary"))
    with pytest.raises(Exception, match="no terms"):
        nb.train(docs).classes.collect()


@pytest.fixture()
def judged(spark):
    # Made-up labels for the test: C is never predicted, D is never true, one row has no truth.
    rows = [("1", "A", "A"), ("2", "A", "A"), ("3", "A", "B"), ("4", "B", "B"), ("5", "C", "A"), ("6", "B", "D"),
            ("7", None, "B")]
    preds = spark.createDataFrame([(d, p) for d, _, p in rows], "doc_id string, predicted string")
    truth = spark.createDataFrame([(d, t) for d, t, _ in rows if t is not None], "doc_id string, label string")
    return evaluate.labelled_predictions(preds, truth)


def test_evaluation_counts_and_ratios(judged):
    confusion = {r.label: (r.tp, r.fp, r.fn, r.tn) for r in evaluate.class_confusion(judged).collect()}
    assert confusion == {"A": (2, 1, 1, 3), "B": (1, 2, 1, 3), "D": (0, 1, 0, 6)}
    metrics = {r.label: r for r in evaluate.class_metrics(evaluate.class_confusion(judged)).collect()}
    assert metrics["A"].precision == pytest.approx(2 / 3) and metrics["A"].f1 == pytest.approx(2 / 3)
    assert metrics["B"].recall == pytest.approx(1 / 2) and metrics["B"].f1 == pytest.approx(2 / 5)
    assert metrics["D"].recall is None and metrics["D"].f1 == 0.0
    macro = evaluate.macro_f1(evaluate.class_metrics(evaluate.class_confusion(judged))).first().macro_f1
    assert macro == pytest.approx(16 / 45)
    micro = evaluate.micro_metrics(evaluate.class_confusion(judged)).first()
    assert (micro.precision, micro.recall, micro.f1) == pytest.approx((3 / 7, 3 / 5, 1 / 2))
    acc = evaluate.accuracy_counts(judged).first()
    assert (acc.n_total, acc.n_correct) == (7, 3) and acc.accuracy == pytest.approx(micro.precision)


def test_evaluation_with_every_class(judged):
    confusion = evaluate.class_confusion(judged, classes="all")
    rows = {r.label: (r.tp, r.fp, r.fn, r.tn) for r in confusion.collect()}
    assert rows["C"] == (0, 0, 1, 6)
    assert all(sum(v) == 7 for v in rows.values())
    macro = evaluate.macro_f1(evaluate.class_metrics(confusion)).first().macro_f1
    assert macro == pytest.approx(4 / 15)
    assert evaluate.micro_metrics(confusion).first().recall == pytest.approx(1 / 2)


# Made-up texts for the test, covering CRLF, lone CR, tabs, blank lines and a missing final line end.
TOKENIZER_CASES = [
    ("x\r\ny\r\t\n z \n", ["x", "y", " z "], ["x", "y", "z"]),
    ("New York\nnew", ["New York", "new"], ["New", "York", "new"]),
    ("a\na\n", ["a", "a"], ["a", "a"]),
    ("", [], []),
    (None, [], []),
]


@pytest.mark.parametrize("text,lines,tokens", TOKENIZER_CASES)
def test_tokenizers(spark, text, lines, tokens):
    docs = spark.createDataFrame([("d", "L", text)], "doc_id string, label string, content string")
    assert [r.term for r in line_terms(docs).orderBy("pos").collect()] == lines
    assert [r.term for r in whitespace_terms(docs).orderBy("pos").collect()] == tokens


def test_ties_and_shared_names(spark):
    rows = [("A/1.txt", "A", "1.txt", "train", b"x"), ("B/1.txt", "B", "1.txt", "train", b"x"),
            ("T/9.txt", "T", "9.txt", "test", b"x")]
    docs = spark.createDataFrame(rows, "doc_id string, label string, doc_name string, split string, content binary")
    arrays = term_arrays(docs)
    model = nb.train(arrays.where("split = 'train'"))
    scores = nb.doc_class_scores(arrays.where("split = 'test'"), model)
    # ln(N_c / N) + ln((n + 1) / (D_c + T)) = ln(1/2) + ln(2/3) for both classes: an exact tie.
    expected = round(math.log(1 / 2) + math.log(2 / 3), 6)
    assert {r.label: round(r.score, 6) for r in scores.collect()} == {"A": expected, "B": expected}
    assert nb.best_class(scores).first().predicted == "A"
    train = docs.where("split = 'train'")
    assert [tuple(r) for r in evaluate.truth_labels(doc_inventory(train)).collect()] == [("1.txt", "B")]
    doubled = corpus_union(("a", train), ("b", train)).drop("root")
    inventory = doc_inventory(doubled)
    assert sorted(r.n for r in inventory.collect()) == [2, 2]
    assert doc_total(inventory).first().n_docs == 2


def test_directory_scan_and_packs(spark, scratch):
    # Made-up files for the test; bad.txt holds a deliberately invalid UTF-8 byte.
    tree = {"A/1.txt": b"x\r\ny\n\n z \n", "A/sub/n.txt": b"n\n", "B b/1.txt": b"a:b\rw", "C/bad.txt": b"a\xff\n",
            "A/empty.txt": b"", "A/_h.txt": b"q\n"}
    for rel, data in tree.items():
        os.makedirs(os.path.dirname(f"{scratch}/tree/{rel}"), exist_ok=True)
        with open(f"{scratch}/tree/{rel}", "wb") as f:
            f.write(data)
    scanned = corpus.doc_keys(corpus.scan_tree(spark, f"{scratch}/tree"))
    found = {r.doc_id: bytes(r.content) for r in scanned.collect()}
    assert found == {"A/1.txt": tree["A/1.txt"], "sub/n.txt": b"n\n", "B b/1.txt": b"a:b\rw", "C/bad.txt": b"a\xff\n", "A/empty.txt": b""}
    lines = corpus.corpus_line_scan(scanned)
    assert lines.count() == 8
    by_file = corpus.scan_tree_lines(spark, f"{scratch}/tree")
    assert by_file.count() == 8 and by_file.where("line = ''").count() == 1
    assert {r.label for r in by_file.collect()} == {"A", "sub", "B b", "C"}
    assert lines.where("doc_id = 'C/bad.txt'").first().line == "a�"
    for fmt in ("parquet", "sequence"):
        packs.pack_corpus(scanned, f"{scratch}/pack-{fmt}", fmt=fmt)
        back = {r.doc_id: (r.label, bytes(r.content)) for r in packs.read_pack(spark, f"{scratch}/pack-{fmt}", fmt).collect()}
        assert back == {k: (k.split("/")[0], v) for k, v in found.items()}


@pytest.mark.parametrize("smoothing,total_terms", [("compat", None), ("compat", 3), ("laplace", None)])
def test_predictions_are_the_best_of_all_scores(spark, smoothing, total_terms):
    # Made-up documents: `a` and `b` tie, `c` has the largest prior, one document is empty and one has unseen terms only.
    train = [("1", "a", "x y"), ("2", "b", "x y"), ("3", "c", "z"), ("4", "c", "z w v u"), ("5", "d", "")]
    test = [("6", "", "x"), ("7", "", ""), ("8", "", "q q"), ("9", "", "z x y"), ("10", "", "y y y y")]
    train, test = (term_arrays(spark.createDataFrame([(i, c, "\n".join(t.split()).encode()) for i, c, t in rows],
                                                     "doc_id string, label string, content binary")) for rows in (train, test))
    model = nb.train(train, smoothing, total_terms=total_terms)
    full = {r.doc_id: r for r in nb.best_class(nb.doc_class_scores(test, model)).collect()}
    found = {r.doc_id: r for r in nb.predict(test, model).collect()}
    assert set(found) == set(full) and len(found) == 5
    for doc_id, r in found.items():
        assert r.predicted == full[doc_id].predicted and r.score == pytest.approx(full[doc_id].score)
    if total_terms is None:
        assert found["10"].predicted == "a" and found["7"].predicted == "c"
