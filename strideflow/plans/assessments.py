"""Queries over the step clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strideflow.operators import assessments as A
from strideflow.sources import tables


def _steps(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.step_events(spark, base_dir)


def assessment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every assessment: clicks, first and last click, completed or abandoned."""
    return A.assessment_summary(_steps(spark, base_dir))


def completed_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assessments that reached their 30th click, with start and completion times."""
    return A.completed_assessments(_steps(spark, base_dir))


def eligible_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fourth and later completed assessments of each customer."""
    return A.eligible_assessments(completed_assessments(spark, base_dir))


def abandonment_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each customer's assessments stop before the 30th step."""
    return A.abandonment_by_customer(assessment_summary(spark, base_dir))


def step_interval_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step cadence of each completed assessment."""
    return A.step_intervals(_steps(spark, base_dir))


def double_taps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks within 250 ms of the previous click of the same assessment."""
    return A.double_taps(_steps(spark, base_dir))


def daily_assessment_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assessments started and completed, and customers clicking, per day."""
    steps = _steps(spark, base_dir)
    return A.daily_activity(steps, A.assessment_summary(steps, counted=False), A.completed_assessments(steps))


def customer_assessment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime assessment counts per customer."""
    steps = _steps(spark, base_dir)
    return A.customer_history(A.assessment_summary(steps),
                              A.eligible_assessments(A.completed_assessments(steps)))


def step_events_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event id with its number of copies."""
    return A.dedupe_steps(_steps(spark, base_dir))


def late_step_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks received more than ten minutes after they happened."""
    return A.late_steps(_steps(spark, base_dir))


def step_event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks that cannot be attributed or timed, with the reason."""
    return A.step_rejections(_steps(spark, base_dir))


def clicks_per_assessment_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assessments per click count."""
    return A.clicks_histogram(assessment_summary(spark, base_dir))


def concurrent_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assessments begun while another of the same customer was still running."""
    return A.concurrent_assessments(assessment_summary(spark, base_dir))
