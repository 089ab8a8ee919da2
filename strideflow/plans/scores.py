"""Queries on risk scores by assessment, by person and among peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.config import work_dir
from strideflow.operators import assessments as A
from strideflow.operators import envelopes, profiles, risk, scores
from strideflow.sources import tables
from strideflow.sources.sinks import TopicSink, publish, write_table


def _eligible(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.eligible_assessments(A.completed_assessments(tables.step_events(spark, base_dir)))


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.distinct_risk_events(risk.valid_risk_events(tables.risk_feed(spark, base_dir)))


def _profile_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return envelopes.profile_records(tables.change_log(spark, base_dir))


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.current_profiles(_profile_records(spark, base_dir))


def _named_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.valid_assessment_scores(tables.assessment_scores(spark, base_dir))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_per_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each eligible assessment with the score issued for it, corrections included."""
    return scores.score_per_assessment(_eligible(spark, base_dir), _named_scores(spark, base_dir))


def score_delivery_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the score of each eligible assessment got on its way to the graph."""
    decoded = scores.decode_assessment_scores(tables.assessment_scores(spark, base_dir))
    return scores.score_delivery_trace(_eligible(spark, base_dir), decoded, _profile_records(spark, base_dir))


def publish_score_corrections(spark: SparkSession, base_dir: str, sink: TopicSink) -> DataFrame:
    """Publish outdated scores with their corrections as keyed JSON, and return them."""
    found = _stored(scores.score_corrections(_named_scores(spark, base_dir), _current(spark, base_dir)), "score-corrections")
    publish(found.select(F.col("customer").alias("key"), F.to_json(F.struct(*found.columns)).alias("value")), sink)
    return found


def score_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores on the graph that were corrected later, published to the graph topic."""
    return publish_score_corrections(spark, base_dir, TopicSink("parquet", "risk-graph", path=work_dir(spark, "risk-graph")))


def customer_risk_vs_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each customer's scores go with their step cadence."""
    return scores.risk_vs_cadence(_events(spark, base_dir), A.completed_assessments(tables.step_events(spark, base_dir)))


def risk_peer_standing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's latest score among customers born in the same year."""
    latest = risk.latest_per_customer(risk.valid_risk_events(tables.risk_feed(spark, base_dir)))
    return scores.peer_standing(_current(spark, base_dir), latest)


def person_risk_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk events by person, also where an email was typed differently or changed."""
    records = _profile_records(spark, base_dir)
    return scores.person_graph(_events(spark, base_dir), records, profiles.identity_clusters(records))


def research_dataset(spark: SparkSession, base_dir: str, secret: str = "trial", k: int = 5) -> DataFrame:
    """Scored assessments with cadence and birth year but no personal data, as a table of its own."""
    rows = scores.research_dataset(score_per_assessment(spark, base_dir), A.step_intervals(tables.step_events(spark, base_dir)),
                                   _current(spark, base_dir), secret, k)
    return _stored(rows, "research-dataset")


def silent_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who have been silent for longer than ever before, with their phone."""
    return scores.silent_customers(tables.step_events(spark, base_dir), _current(spark, base_dir))


def next_score_forecast(spark: SparkSession, base_dir: str, as_of: str = "2026-06-01T00:00:00Z") -> DataFrame:
    """Each customer's next risk score, forecast from the scores before ``as_of``."""
    return scores.forecast_next_score(_events(spark, base_dir), as_of)
