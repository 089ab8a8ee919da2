"""Physical-plan properties of the feeds: JVM-only, one parse per JSON layer, no needless shuffles."""

import re

import pytest

from strideflow.plans import assessments, feeds


def _executed(df) -> str:
    """The final adaptive plan after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [feeds.risk_score_feed, feeds.birth_year_feed, feeds.risk_graph_rows,
                                   feeds.risk_graph_feed])
def test_no_python_in_the_feeds(spark, data_root, query):
    plan = _executed(query(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("query", [feeds.risk_score_feed, feeds.birth_year_feed])
def test_single_source_feeds_do_not_shuffle(spark, data_root, query):
    plan = _executed(query(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in plan


def test_each_json_layer_is_parsed_once(spark, data_root):
    plan = _optimized(feeds.birth_year_feed(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"from_json\(", plan)) == 2
    plan = _optimized(feeds.risk_score_feed(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"from_json\(", plan)) == 1


def test_feeds_read_only_the_value_column(spark, data_root):
    for query in (feeds.risk_score_feed, feeds.birth_year_feed):
        plan = _executed(query(spark, f"{data_root}/sf0.001"))
        assert re.findall(r"ReadSchema: struct<([^>]*)>", plan) == ["value:binary"]


def test_completion_shuffles_clicks_once(spark, data_root):
    plan = _executed(assessments.completed_assessments(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(customer), IsNotNull(assessment_id), IsNotNull(ts)]" in plan
