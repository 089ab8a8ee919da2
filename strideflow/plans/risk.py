"""Queries over the risk-score topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strideflow.operators import risk, sketches
from strideflow.sources import tables


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.valid_risk_events(tables.risk_feed(spark, base_dir))


def _distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.distinct_risk_events(_valid(spark, base_dir))


def risk_events_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, complete risk events with an ISO event time."""
    return _valid(spark, base_dir)


def risk_event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk records that are not valid events, with the reason."""
    return risk.risk_rejections(tables.risk_feed(spark, base_dir))


def risk_feed_dedup_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid events with their copy count and first record time."""
    return _distinct(spark, base_dir)


def latest_risk_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's most recent valid score."""
    return risk.latest_per_customer(_valid(spark, base_dir))


def risk_score_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct event with the change from the customer's previous score."""
    return risk.score_changes(_distinct(spark, base_dir))


def risk_trend_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares slope of each customer's score over time."""
    return risk.trend_per_customer(_distinct(spark, base_dir))


def daily_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: distinct events, customers and score statistics."""
    return risk.daily_summary(_distinct(spark, base_dir))


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events per one-point score bucket."""
    return risk.score_histogram(_distinct(spark, base_dir))


def late_risk_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records delivered more than ten minutes after their event time."""
    return risk.late_events(_valid(spark, base_dir))


def risk_key_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose transport key disagrees with the customer in the value."""
    return risk.key_mismatches(tables.risk_feed(spark, base_dir))


def approx_daily_scored_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct scored customers per day."""
    return sketches.daily_scored_customers(_distinct(spark, base_dir))


def approx_top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty customers with the most valid risk records."""
    return sketches.top_customers(_valid(spark, base_dir))
