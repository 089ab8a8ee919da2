"""Batch and streaming readers for the service's tables and topics.

A topic scan returns the transport columns ``key, value, topic, partition,
offset, timestamp, timestampType``.  Offline, the same columns come from a
parquet table, so every decoder works unchanged on either transport.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strideflow import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one parquet table as a batch DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key-value store's change feed (topic records with JSON envelopes)."""
    return load_table(spark, base_dir, "change_log")


def risk_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk-score topic records."""
    return load_table(spark, base_dir, "risk_feed")


def assessment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk-score topic records that name their assessment."""
    return load_table(spark, base_dir, "assessment_scores")


def step_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per step click."""
    return load_table(spark, base_dir, "step_events")


def read_parquet_stream(spark: SparkSession, path: str, schema=schemas.TOPIC_RECORD,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of a folder, or a single parquet file.

    A single file is streamed from its folder with a file-name filter, so a
    table stored as one file can be replayed as a stream.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_options(bootstrap_servers: str, topic: str,
                  starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of a Kafka topic scan from the earliest offset."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic from its earliest record.

    Needs the spark-sql-kafka connector on the class path.
    """
    opts = kafka_options(bootstrap_servers, topic,
                         max_offsets_per_trigger=max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**opts).load()


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
