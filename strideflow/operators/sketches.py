"""Approximate aggregates with stated error bounds, built on Spark's sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.functions.timefmt import utc_date


def daily_scored_customers(distinct_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct customers (HyperLogLog++) and exact distinct events.

    With a relative standard deviation of 1 % the estimate stays well
    within 5 % of the exact count; the sketch is merged map-side, so the
    state per task is a few kilobytes whatever the day's volume.
    """
    return (distinct_events.groupBy(utc_date(F.col("risk_ts")).alias("day"))
            .agg(F.approx_count_distinct("customer", rsd).cast("double").alias("customers_est"),
                 F.count(F.lit(1)).alias("events")))


def score_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per birth year: row count and approximate median and 90th percentile score.

    ``percentile_approx`` returns scores that occur in the group, with a
    rank error of at most rows / accuracy (0.01 % by default).
    """
    scored = rows.where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (scored.groupBy("birthYear")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("birthYear", "rows", F.col("_q")[0].cast("float").alias("p50"),
                    F.col("_q")[1].cast("float").alias("p90")))


def top_customers(valid: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the most valid risk records.

    Counts per customer are exact: a grouped count combines map-side into
    one row per customer and task, which is as cheap as a sketch and has no
    error.  The top k is taken with Spark's distributed take-ordered.
    """
    counts = valid.groupBy("customer").agg(F.count(F.lit(1)).alias("count_est"))
    return counts.orderBy(F.col("count_est").desc(), F.col("customer").asc()).limit(k)
