"""Sinks: the graph topic (Kafka, or parquet files offline), the console, tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class TopicSink:
    """Where keyed records are published.

    ``kind`` is "kafka" (needs the spark-sql-kafka connector and a broker) or
    "parquet" (an exactly-once file sink with the same key and value columns).
    """

    kind: str
    topic: str
    bootstrap_servers: str | None = None
    path: str | None = None

    def options(self) -> dict[str, str]:
        if self.kind == "kafka":
            if not self.bootstrap_servers:
                raise ValueError("a Kafka sink needs bootstrap servers")
            return {"kafka.bootstrap.servers": self.bootstrap_servers, "topic": self.topic}
        if self.kind == "parquet":
            if not self.path:
                raise ValueError("a parquet sink needs a path")
            return {"path": self.path}
        raise ValueError(f"unknown sink kind {self.kind!r}")


def start_topic_sink(records: DataFrame, sink: TopicSink, checkpoint: str,
                     trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Publish a streaming (key, value) DataFrame in append mode with its own checkpoint."""
    w = (records.select("key", "value").writeStream.outputMode("append")
         .format(sink.kind).options(**sink.options())
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {})).start()


def publish(records: DataFrame, sink: TopicSink) -> None:
    """Publish a batch of (key, value) records."""
    records.select("key", "value").write.format(sink.kind).options(**sink.options()).mode("append").save()


EVERY_ROW = 2**31 - 100  # show takes a number, and prints what there is


def start_console_sink(stream: DataFrame, truncate: bool = True, checkpoint: str | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Print every row of every micro-batch; ``truncate`` shortens long cells.

    Spark's own console sink sends rows to the driver as they are; those that
    ``show`` prints are compressed on their way.
    """
    def show(batch: DataFrame, number: int) -> None:
        print(f"Batch: {number}")
        batch.show(EVERY_ROW, truncate)

    w = stream.writeStream.outputMode("append").foreachBatch(show)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {})).start()


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a batch result as a parquet table."""
    df.write.mode(mode).parquet(path)
