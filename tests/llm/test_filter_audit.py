"""The filter audit against a count that runs every order of the filters over every document."""

from collections import Counter
from itertools import permutations

from lexibayes.llm import filter_audit, queries

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(doc_id, text, first):
    words = text.encode().split()
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in text for c in "#$%&*|"),
             "E": doc_id is not None and first[text] < doc_id}
    return {name for name, failed in tests.items() if failed}


def run_all_orders(docs, labels):
    """Expected rows by running the filters one after the other, for docs of (doc_id, part, text)."""
    first, orders, shapley, expected = {}, ["".join(o) for o in permutations("ABCDE")], Counter(), {}
    for doc_id, _, text in docs:
        if doc_id is not None:
            first[text] = min(doc_id, first.get(text, doc_id))
    failed = [(part, failures(doc_id, text, first), labels.get(doc_id, (0, 0))) for doc_id, part, text in docs]
    for part in {part for part, _, _ in failed}:
        for order in orders:
            left, gone = [(f, label) for p, f, label in failed if p == part], []
            everyone = list(left)
            for step, name in enumerate(order, 1):
                removed, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                expected[part, order, step] = (
                    len(left), len(removed), sum(name in f for f, _ in gone), sum(f == {name} for f, _ in everyone),
                    sum(q == 1 for _, (q, _) in removed), sum(t == 1 for _, (_, t) in removed))
                gone += removed
                shapley[part, name] += len(removed)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}


def found(rows):
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS[3:]) for r in rows}


def test_orders_of_the_small_table(spark, small):
    docs = [(r.doc_id, r.lang or "", r.text or "") for r in queries.documents(spark, small).collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    rows = queries.audit_filters(spark, small)
    assert rows.columns == COLUMNS and found(rows.collect()) == run_all_orders(docs, labels)


def test_odd_rows(spark):
    # Made-up documents: nulls, copies in another language, a repeated row, capitals, a long text, a clashing column.
    long = " ".join(f"w{i}" for i in range(50_000))
    docs = [(5, "en", long), (2, "de", long), (2, "de", long), (9, "en", long), (None, "en", long), (None, None, None), (1, "en", ""),
            (3, "en", "A B C"), (4, None, "a a a a # a"), (6, "en", "same " * 200), (7, "en", "same " * 200), (8, "en", None)]
    labels = [(5, 1, 0), (5, 0, 1), (9, 1, None), (None, 1, 1), (3, 0, 1)]
    table = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, lang string, text string, failed int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_orders(filter_audit.failing_filters(table), marks).collect()
    expected = run_all_orders([(d, p or "", t or "") for d, p, t in docs], {5: (1, 1), 9: (1, 0), 3: (0, 1)})
    assert len(rows) == 3 * 600 and found(rows) == expected
    assert filter_audit.audit_orders(filter_audit.failing_filters(table.where("false")), marks).count() == 0
