"""The three live feeds, started together and watched.

The risk-score feed and the birth-year feed are printed; the graph feed is
published to its topic and printed too. Each stream has its own checkpoint under
one folder, so that the same call goes on where a stopped run was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strideflow.operators import envelopes, risk
from strideflow.sources import tables
from strideflow.sources.sinks import TopicSink, start_topic_sink
from strideflow.sources.tables import read_parquet_stream
from strideflow.streaming.consoles import start_birth_year_console, start_risk_console
from strideflow.streaming.graph import start_graph_feed
from strideflow.streaming.replay import AVAILABLE_NOW

CHANGE_TOPIC, RISK_TOPIC, GRAPH_TOPIC = "redis-server", "risk-events", "risk-graph"
DELIVERED = "feed string, customer string, score float, email string, birthYear string"


def start_feeds(spark: SparkSession, change_records: DataFrame, risk_records: DataFrame, sink: TopicSink,
                checkpoint: str, trigger: dict | None = None, kept: str | None = None) -> dict[str, StreamingQuery]:
    """Start all feeds and return their streams by name; none waits for another.

    With ``kept`` the rows of the two printed feeds are also stored, each once, as
    JSON records in folders below it.
    """
    graph = start_graph_feed(spark, change_records, risk_records, sink, f"{checkpoint}/risk_graph_feed", console=True, trigger=trigger)
    streams = dict(zip(("risk_graph_feed", "risk_graph_feed console"), graph))
    streams["risk_score_feed console"] = start_risk_console(risk_records, trigger, f"{checkpoint}/risk_score_feed")
    streams["birth_year_feed console"] = start_birth_year_console(change_records, trigger, f"{checkpoint}/birth_year_feed")
    if kept:
        for name, rows in (("risk_score_feed", risk.risk_score_feed(risk_records)), ("birth_year_feed", envelopes.birth_year_feed(change_records))):
            records = rows.select(F.col(rows.columns[0]).alias("key"), F.to_json(F.struct("*")).alias("value"))
            streams[name] = start_topic_sink(records, TopicSink("parquet", name, path=f"{kept}/{name}"), f"{checkpoint}/{name} kept", trigger)
    return streams


def supervise(streams: dict[str, StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until all streams have ended. When one fails, stop the others and
    raise an error that names it."""
    running = dict(streams)
    try:
        while running:
            for name, stream in list(running.items()):
                try:
                    ended = stream.awaitTermination(poll_seconds)
                except Exception as error:
                    raise RuntimeError(f"{name} failed") from error
                if ended:
                    del running[name]
    finally:
        for stream in running.values():
            stream.stop()


def run_stored(spark: SparkSession, base_dir: str, out: str) -> None:
    """Feed the stored topics through all feeds, until everything is processed."""
    topics = (read_parquet_stream(spark, tables.table_path(base_dir, name)) for name in ("change_log", "risk_feed"))
    sink = TopicSink("parquet", GRAPH_TOPIC, path=f"{out}/{GRAPH_TOPIC}")
    supervise(start_feeds(spark, *topics, sink, f"{out}/checkpoint", AVAILABLE_NOW, kept=out))


def run_live(spark: SparkSession, bootstrap_servers: str, out: str) -> None:
    """Run all feeds on the live topics until they are stopped or one fails."""
    topics = (tables.read_topic_stream(spark, bootstrap_servers, topic) for topic in (CHANGE_TOPIC, RISK_TOPIC))
    sink = TopicSink("kafka", GRAPH_TOPIC, bootstrap_servers=bootstrap_servers)
    supervise(start_feeds(spark, *topics, sink, f"{out}/checkpoint"))


def delivered(spark: SparkSession, out: str) -> DataFrame:
    """What ``run_stored`` delivered: feed, customer, score, email, birthYear, null where a feed has no such column."""
    fields = "customer string, score string, email string, birthYear string"
    parts = []
    for feed, folder in (("risk_score_feed", "risk_score_feed"), ("birth_year_feed", "birth_year_feed"), ("risk_graph_feed", GRAPH_TOPIC)):
        row = F.from_json("value", fields)
        parts.append(spark.read.schema("key string, value string").parquet(f"{out}/{folder}").select(
            F.lit(feed).alias("feed"), row["customer"].alias("customer"), row["score"].cast("float").alias("score"),
            row["email"].alias("email"), row["birthYear"].alias("birthYear")))
    return parts[0].union(parts[1]).union(parts[2])
