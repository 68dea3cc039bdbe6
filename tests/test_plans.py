"""Physical plan shape: no Python in batch plans, pruned scans, pushed filters, top-k."""

from __future__ import annotations

import pytest

from quarry.plans import access_jobs, link_jobs, text_jobs, wide_jobs
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    text_jobs.title_count, text_jobs.top_titles, text_jobs.sampled_top_words,
    text_jobs.tokenize_sentences, link_jobs.in_degree, link_jobs.popularity_league,
    wide_jobs.wide_row_view, access_jobs.decide_object_access])
def test_batch_plans_stay_in_the_jvm(spark, job):
    text = plan(job(spark, f"{data_root()}/sf0.01"))
    assert not any(node in text for node in PYTHON_NODES)


def test_top_titles_plan(spark):
    df = text_jobs.top_titles(spark, f"{data_root()}/sf0.01")
    text = plan(df)
    assert "TakeOrderedAndProject" in text
    assert "EqualTo(path,misc/stopwords.txt)" in text
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final


def test_in_degree_reads_one_column_and_shuffles_once(spark):
    df = link_jobs.in_degree(spark, f"{data_root()}/sf0.01")
    text = plan(df)
    assert "ReadSchema: struct<value:string>" in df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert text.count("Exchange hashpartitioning") == 1
