"""Event-time windows over the risk and click streams, finalised by watermark.

Risk events may be delivered up to three days after their event time, so
state is kept for four days of event time: a window is appended exactly
once, when the watermark has passed its end.  Distinct counts are built by
chaining aggregations (first per window and member, then per window), which
Spark supports in append mode and which keeps every group's state small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideflow.operators import risk
from strideflow.operators.assessments import fresh_clicks
from strideflow.streaming.replay import is_heartbeat

LATENESS = "4 days"


def valid_event_stream(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Valid risk events with a watermark on risk_ts; heartbeats only move the clock."""
    ev = risk.with_risk_ts(risk.decode_risk_records(records))
    valid = ev.where((F.col("customer").isNotNull() & F.col("score").isNotNull()
                      & F.col("risk_ts").isNotNull()) | (is_heartbeat() & F.col("risk_ts").isNotNull()))
    # The heartbeat filter names the event-time column so that the optimizer
    # keeps it above the watermark, which must still see the heartbeat.
    return (valid.select("topic", "partition", "offset", "timestamp", "customer", "score", "risk_ts")
            .withWatermark("risk_ts", lateness)
            .where(~(is_heartbeat() & F.col("risk_ts").isNotNull())))


def distinct_event_stream(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Distinct (customer, score, risk_ts) events; resends are dropped, also across batches."""
    return valid_event_stream(records, lateness).dropDuplicates(["customer", "score", "risk_ts"])


def _window_totals(events: DataFrame, window: F.Column) -> DataFrame:
    per_customer = (events.groupBy(window.alias("w"), "customer")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.col("score").cast("double")).alias("s")))
    return (per_customer.groupBy("w")
            .agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("customers"),
                 (F.sum("s") / F.sum("n")).alias("avg_score"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", "customers", "avg_score"))


def hourly_risk(records: DataFrame) -> DataFrame:
    """Distinct events, customers and mean score per UTC hour of risk_ts."""
    ev = distinct_event_stream(records)
    return _window_totals(ev, F.window("risk_ts", "1 hour"))


def sliding_day_risk(records: DataFrame) -> DataFrame:
    """The same totals over 24-hour windows starting on every whole hour."""
    ev = distinct_event_stream(records)
    return _window_totals(ev, F.window("risk_ts", "24 hours", "1 hour"))


def marked_clicks(steps: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Attributable, fresh clicks with a watermark on ts, copies included."""
    clicks = fresh_clicks(steps.where(F.col("event_id").isNotNull())).unionByName(
        steps.where(F.col("event_id").isNull() & F.col("ts").isNotNull()))
    return (clicks.withWatermark("ts", lateness)
            .where(~(F.col("event_id").isNull() & F.col("ts").isNotNull())))


def click_stream(steps: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Attributable, fresh clicks with a watermark on ts, one per event id."""
    return marked_clicks(steps, lateness).dropDuplicates(["event_id", "ts"])


def steps_per_minute(steps: DataFrame) -> DataFrame:
    """Clicks, active assessments and customers per UTC minute of click time."""
    clicks = click_stream(steps)
    w = F.window("ts", "1 minute")
    per_assessment = (clicks.groupBy(w.alias("w"), "customer", "assessment_id")
                      .agg(F.count(F.lit(1)).alias("n")))
    per_customer = (per_assessment.groupBy("w", "customer")
                    .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("a")))
    return (per_customer.groupBy("w")
            .agg(F.sum("n").alias("clicks"), F.sum("a").alias("assessments"),
                 F.count(F.lit(1)).alias("customers"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "clicks", "assessments", "customers"))


SESSION_GAP = 600  # seconds
SLICE = 3600


def session_pieces(steps: DataFrame, gap_seconds: int = SESSION_GAP, slice_seconds: int = SLICE) -> DataFrame:
    """Per customer and time slice, clicks grouped into sessions separated by idle gaps.

    The slice is part of the key, so the clicks of an active customer are spread
    over many tasks and state partitions. :func:`joined_sessions` joins the pieces of
    sessions that go on in the next slice.

    Spark's session window keeps a click that comes exactly one gap after the
    previous one in the same session, so the window gap is one microsecond
    shorter: a click starts a new session when it comes the full gap or more
    after the previous click.
    """
    clicks = click_stream(steps)
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    part = F.floor(F.unix_micros("ts") / (slice_seconds * 1_000_000))
    return (clicks.groupBy("customer", part.alias("slice"), F.session_window("ts", gap).alias("s"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("last_click"),
                 F.count(F.lit(1)).alias("clicks"), F.collect_set("assessment_id").alias("assessments"))
            .select("customer", "slice", "session_start", "last_click", "clicks", "assessments"))


def joined_sessions(pieces: DataFrame, gap_seconds: int = SESSION_GAP, slice_seconds: int = SLICE) -> DataFrame:
    """Whole sessions from their pieces, with the number of distinct assessments.

    Only pieces less than a gap away from a border of their slice can go on
    beyond it. These are ordered per customer: two a slice at most, however many
    clicks they hold (with slices longer than two gaps).
    """
    gap, size = gap_seconds * 1_000_000, slice_seconds * 1_000_000
    start, last = F.unix_micros("session_start"), F.unix_micros("last_click")
    at_border = (start - F.col("slice") * size < gap) | ((F.col("slice") + 1) * size - last < gap)
    whole = pieces.where(~at_border).select(
        "customer", "session_start", "last_click", "clicks", F.size("assessments").cast("long").alias("assessments"))
    in_order = Window.partitionBy("customer").orderBy("session_start")
    is_new = F.coalesce((start - F.lag(last).over(in_order) >= gap).cast("int"), F.lit(1))
    numbered = (pieces.where(at_border).withColumn("is_new", is_new)
                .withColumn("session", F.sum("is_new").over(in_order)))
    # Each piece counts its clicks once, with its first assessment.
    span = [F.min("session_start").alias("session_start"), F.max("last_click").alias("last_click"), F.sum("clicks").alias("clicks")]
    joined = (numbered.select("customer", "session", "session_start", "last_click", "clicks", F.posexplode("assessments").alias("pos", "assessment"))
              .withColumn("clicks", F.when(F.col("pos") == 0, F.col("clicks")).otherwise(0))
              .groupBy("customer", "session", "assessment").agg(*span)
              .groupBy("customer", "session").agg(*span, F.count(F.lit(1)).alias("assessments")))
    return whole.unionByName(joined.drop("session"))
