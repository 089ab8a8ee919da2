"""The three feeds of the service and the joined graph feed, over stored topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strideflow.operators import envelopes, graph, risk
from strideflow.sources import tables


def risk_score_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every risk record decoded to (customer, score); unparsable records stay as nulls."""
    return risk.risk_score_feed(tables.risk_feed(spark, base_dir))


def birth_year_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid profile write in the change log as (email, birthYear)."""
    return envelopes.birth_year_feed(tables.change_log(spark, base_dir))


def profile_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid profile write with all fields and record coordinates."""
    return envelopes.profile_records(tables.change_log(spark, base_dir))


def risk_graph_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each risk score with the birth year of every profile record of its customer."""
    scores = risk.decode_risk_records(tables.risk_feed(spark, base_dir))
    profiles = envelopes.birth_year_feed(tables.change_log(spark, base_dir))
    return graph.graph_rows(scores, profiles)


def risk_graph_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined rows as keyed JSON records for the graph topic."""
    return graph.keyed_graph_records(risk_graph_rows(spark, base_dir))


def graph_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graph totals per birth year over the whole joined bag."""
    return graph.by_birth_year(risk_graph_rows(spark, base_dir))
