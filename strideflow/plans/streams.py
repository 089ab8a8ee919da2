"""Stream jobs replayed over stored tables: each run drains its input and returns its output.

Every query here starts a Structured Streaming query with an availableNow
trigger over the stored tables, lets it process everything, closes the
open event-time windows with a heartbeat, and reads the sink back as a
batch DataFrame.  Checkpoints and sinks go to a fresh folder under the
session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow import schemas
from strideflow.config import work_dir
from strideflow.operators import envelopes, graph, risk
from strideflow.sources import tables
from strideflow.sources.sinks import TopicSink
from strideflow.sources.tables import read_parquet_stream
from strideflow.streaming import alerts, state, supervised, windows
from strideflow.streaming import graph as live
from strideflow.streaming.replay import (AVAILABLE_NOW, append_heartbeat, closing_time, land,
                                         replay_stream, run_until_idle)

_CLOSE_RISK = dt.timedelta(days=5)
_CLOSE_CLICKS = dt.timedelta(days=5)


def _run_to_parquet(stream: DataFrame, work: str, close=None, output_mode: str = "append") -> DataFrame:
    """Run ``stream`` into a parquet sink until idle; optionally close windows and run again."""
    spark = stream.sparkSession
    out, ckpt = f"{work}/out", f"{work}/checkpoint"

    def once():
        q = (stream.writeStream.outputMode(output_mode).format("parquet")
             .option("path", out).option("checkpointLocation", ckpt)
             .trigger(**AVAILABLE_NOW).start())
        run_until_idle(q)

    once()
    if close is not None:
        close()
        once()
    return spark.read.parquet(out)


def _risk_window_job(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    work = work_dir(spark, name)
    beats = f"{work}/heartbeat"
    src = tables.table_path(base_dir, "risk_feed")
    stream = build(replay_stream(spark, src, beats))
    latest = closing_time(risk.valid_risk_events(tables.risk_feed(spark, base_dir)),
                          F.col("risk_ts"), _CLOSE_RISK)
    return _run_to_parquet(stream, work, close=lambda: append_heartbeat(spark, beats, latest))


def _click_job(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    work = work_dir(spark, name)
    beats = f"{work}/heartbeat"
    src = tables.table_path(base_dir, "step_events")
    stream = build(replay_stream(spark, src, beats, schemas.STEP_EVENT))
    latest = closing_time(tables.step_events(spark, base_dir), F.col("ts"), _CLOSE_CLICKS)
    return _run_to_parquet(stream, work, close=lambda: append_heartbeat(spark, beats, latest, kind="steps"))


def risk_events_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly event-time windows of distinct risk events, appended once final."""
    return _risk_window_job(spark, base_dir, "risk-hourly", windows.hourly_risk)


def risk_sliding_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling 24-hour windows every hour of event time, appended once final."""
    return _risk_window_job(spark, base_dir, "risk-sliding-day", windows.sliding_day_risk)


def risk_feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct risk event emitted once by a streaming de-duplication."""
    return _risk_window_job(spark, base_dir, "risk-dedup", state.distinct_risk_stream)


def steps_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click load per minute of device time, from the click stream."""
    return _click_job(spark, base_dir, "steps-per-minute", windows.steps_per_minute)


def assessment_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of click activity per customer, from the click stream."""
    return windows.joined_sessions(_click_job(spark, base_dir, "assessment-sessions", windows.session_pieces))


def stream_completed_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed assessments emitted once each from the click stream."""
    return _click_job(spark, base_dir, "stream-completed", state.completed_assessment_stream)


def _land_split(spark: SparkSession, base_dir: str, work: str):
    """Copy both topics into landing folders in two slices, split at the middle record time."""
    change = tables.change_log(spark, base_dir)
    scores = tables.risk_feed(spark, base_dir)
    both = change.select("timestamp").unionByName(scores.select("timestamp"))
    span = both.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    cut = span["lo"] + (span["hi"] - span["lo"]) / 2 if span["lo"] else dt.datetime(1970, 1, 1)
    change_in, risk_in = f"{work}/in/change_log", f"{work}/in/risk_feed"

    def first():
        land(change.where(F.col("timestamp") < F.lit(cut)), change_in)
        land(scores.where(F.col("timestamp") < F.lit(cut)), risk_in)

    def rest():
        land(change.where(F.col("timestamp") >= F.lit(cut)), change_in)
        land(scores.where(F.col("timestamp") >= F.lit(cut)), risk_in)

    return change_in, risk_in, first, rest


def risk_graph_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """The graph feed run in two parts around a restart from its checkpoint.

    The first half of both topics (by record time) is processed, the query
    stops, the second half lands and the query restarts from the same
    checkpoint; a third start with no new input must add nothing.  Returns
    every record published by the three runs.
    """
    work = work_dir(spark, "graph-resume")
    change_in, risk_in, first, rest = _land_split(spark, base_dir, work)
    sink = TopicSink(kind="parquet", topic="risk-graph", path=f"{work}/out")
    ckpt = f"{work}/checkpoint"

    def run():
        change = read_parquet_stream(spark, change_in)
        scores = read_parquet_stream(spark, risk_in)
        for q in live.start_graph_feed(spark, change, scores, sink, ckpt, trigger=AVAILABLE_NOW):
            run_until_idle(q)

    first()
    run()
    rest()
    run()
    run()
    return spark.read.parquet(sink.path).select("key", "value")


def live_graph_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-birth-year graph totals maintained by a stream over both topics.

    Both topics land in two slices and are read a file at a time, so the
    totals table is updated over several micro-batches; the result is its
    latest version.
    """
    work = work_dir(spark, "live-by-birth-year")
    change_in, risk_in, first, rest = _land_split(spark, base_dir, work)
    first()
    rest()
    change = read_parquet_stream(spark, change_in, max_files_per_trigger=4)
    scores = read_parquet_stream(spark, risk_in, max_files_per_trigger=4)
    q = live.start_live_by_birth_year(spark, change, scores, f"{work}/table", f"{work}/checkpoint",
                                      trigger=AVAILABLE_NOW)
    run_until_idle(q)
    return live.birth_year_totals(spark, f"{work}/table")


def risk_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores above all earlier ones of their customer, each alert written once by a stream."""
    work = work_dir(spark, "risk-alerts")
    beats = f"{work}/heartbeat"
    records = replay_stream(spark, tables.table_path(base_dir, "risk_feed"), beats)
    valid = risk.valid_risk_events(tables.risk_feed(spark, base_dir))
    for _ in range(2):
        run_until_idle(alerts.start_risk_alerts(records, work, f"{work}/checkpoint", trigger=AVAILABLE_NOW))
        append_heartbeat(spark, beats, closing_time(valid, F.col("risk_ts"), _CLOSE_RISK))
    return alerts.read_alerts(spark, work)


def live_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything that the three feeds deliver from the stored topics, started by one command."""
    work = work_dir(spark, "live-feeds")
    supervised.run_stored(spark, base_dir, work)
    return supervised.delivered(spark, work)


def risk_graph_snapshot(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Streamed risk records joined to a static snapshot of profiles written by ``as_of``.

    A stream-static join keeps no join state: each risk record is matched
    against the snapshot when it arrives.
    """
    work = work_dir(spark, "graph-snapshot")
    snapshot = envelopes.birth_year_feed(_snapshot_records(spark, base_dir, as_of))
    scores = read_parquet_stream(spark, tables.table_path(base_dir, "risk_feed"))
    rows = graph.graph_rows(risk.decode_risk_records(scores), snapshot)
    return _run_to_parquet(rows, work)


def _snapshot_records(spark: SparkSession, base_dir: str, as_of: dt.datetime | None) -> DataFrame:
    change = tables.change_log(spark, base_dir)
    if as_of is None:
        return change
    return change.where(F.col("timestamp") <= F.lit(as_of))
