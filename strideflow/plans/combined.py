"""Queries that combine the change log, the risk topic and the step clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.operators import assessments as A
from strideflow.operators import envelopes, graph, insights, model, profiles, risk, sketches
from strideflow.plans import feeds
from strideflow.sources import tables


def _records(spark, base_dir):
    return envelopes.profile_records(tables.change_log(spark, base_dir))


def _current(spark, base_dir):
    return profiles.current_profiles(_records(spark, base_dir))


def _risk_rows(spark, base_dir):
    return risk.with_risk_ts(risk.decode_risk_records(tables.risk_feed(spark, base_dir)))


def _valid(spark, base_dir):
    return risk.valid_risk_events(tables.risk_feed(spark, base_dir))


def _distinct(spark, base_dir):
    return risk.distinct_risk_events(_valid(spark, base_dir))


def _completed(spark, base_dir):
    return A.completed_assessments(tables.step_events(spark, base_dir))


def premature_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores issued before the customer had four completed assessments."""
    return insights.premature_scores(_distinct(spark, base_dir), _completed(spark, base_dir))


def score_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible assessments against distinct scores received, per customer."""
    return insights.score_reconciliation(A.eligible_assessments(_completed(spark, base_dir)),
                                         _distinct(spark, base_dir))


def first_score_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from becoming eligible to the first score, per customer."""
    return insights.first_score_latency(A.eligible_assessments(_completed(spark, base_dir)),
                                        _valid(spark, base_dir))


def orphan_step_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers taking assessments without any valid profile."""
    return insights.orphan_step_customers(tables.step_events(spark, base_dir), _records(spark, base_dir))


def customer_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per current profile."""
    completed = _completed(spark, base_dir)
    valid = _valid(spark, base_dir)
    return insights.customer_scorecard(_current(spark, base_dir), completed,
                                       A.eligible_assessments(completed),
                                       risk.distinct_risk_events(valid),
                                       risk.latest_per_customer(valid))


def monthly_risk_by_birth_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean risk per month and birth decade."""
    return insights.monthly_risk_by_birth_decade(_distinct(spark, base_dir), _current(spark, base_dir))


def customers_without_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profiles that no risk record names."""
    return insights.customers_without_scores(_current(spark, base_dir), _risk_rows(spark, base_dir))


def unmatched_risk_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk records that no profile can ever enrich."""
    return insights.unmatched_risk_events(_risk_rows(spark, base_dir), _records(spark, base_dir))


def scores_before_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk records that arrived before their customer's first profile."""
    return insights.scores_before_profile(_risk_rows(spark, base_dir), _records(spark, base_dir))


def risk_graph_current_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk records enriched with the current profile only, with age at scoring."""
    return graph.enrich_with_current_profile(_risk_rows(spark, base_dir), _current(spark, base_dir))


def approx_score_quantiles_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile score per birth year of the graph feed."""
    return sketches.score_quantiles(feeds.risk_graph_rows(spark, base_dir))


def risk_graph_snapshot_batch(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Graph rows restricted to profile records written at or before ``as_of``."""
    records = _records(spark, base_dir)
    if as_of is not None:
        records = records.where(F.col("timestamp") <= F.lit(as_of))
    scores = risk.decode_risk_records(tables.risk_feed(spark, base_dir))
    return graph.graph_rows(scores, records)


def risk_score_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted risk score of every labelled assessment from its step timings."""
    steps = tables.step_events(spark, base_dir)
    labelled = model.labelled_assessments(A.step_intervals(steps), A.completed_assessments(steps),
                                          _distinct(spark, base_dir))
    return model.fit_and_score(labelled)


def assessment_cadence_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, the trend of mean step gap over completed assessments."""
    steps = tables.step_events(spark, base_dir)
    return insights.cadence_trend(A.step_intervals(steps), A.completed_assessments(steps))


def scored_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each completed assessment with the first score it earned, if any."""
    return insights.scored_assessments(_completed(spark, base_dir), _distinct(spark, base_dir))
