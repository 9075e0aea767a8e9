"""Physical plans: no Python evaluation in the hot path, filters and columns pushed into the scan."""

import pytest

from lexibayes.plans import recipes

CORE = ["corpus_scan", "line_terms", "class_term_counts", "doc_class_scores", "predict_compat", "judge_job",
        "term_postings", "inverted_index", "inbox_current", "import_counts_job", "cross_validate_kfold"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(recipes, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_pushes_root_filter(spark, small):
    plan = _plan(recipes.corpus_scan(spark, small))
    assert "StringStartsWith(path,corpus/topics/)" in plan


def test_inventory_reads_no_content(spark, small):
    plan = _plan(recipes.doc_inventory(spark, small).select("label", "doc_name"))
    assert "content" not in plan.split("ReadSchema:")[-1].split("\n")[0] or "binary" not in plan
