"""Transport settings: Kafka option maps and sink validation (no broker is contacted)."""

import pytest

from strideflow.sources.sinks import TopicSink
from strideflow.sources.tables import kafka_options, read_parquet_stream, table_path


def test_topic_scan_reads_from_the_earliest_offset():
    opts = kafka_options("broker:9092", "redis-server")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "redis-server",
                    "startingOffsets": "earliest"}
    assert kafka_options("b:1", "t", max_offsets_per_trigger=1000)["maxOffsetsPerTrigger"] == "1000"


def test_topic_sinks():
    assert TopicSink("kafka", "risk-graph", bootstrap_servers="b:1").options() == \
        {"kafka.bootstrap.servers": "b:1", "topic": "risk-graph"}
    assert TopicSink("parquet", "risk-graph", path="/out").options() == {"path": "/out"}
    with pytest.raises(ValueError):
        TopicSink("kafka", "risk-graph").options()
    with pytest.raises(ValueError):
        TopicSink("console", "x").options()


def test_single_file_tables_stream_from_their_folder(spark, data_root):
    stream = read_parquet_stream(spark, table_path(f"{data_root}/sf0.001", "risk_feed"))
    assert stream.isStreaming
    assert table_path("/data/", "risk_feed") == "/data/risk_feed.parquet"
