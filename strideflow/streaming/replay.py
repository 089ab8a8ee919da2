"""Replay stored topics and click tables as file streams, and drain bounded runs.

A stored table is copied by Spark into a landing folder, in one or more
slices, and streamed from there with a file source; the source's
checkpoint records which files were processed, so a restarted query only
reads what arrived since.  Event-time jobs finalise a window once the
watermark has passed it; to close a bounded replay, :func:`append_heartbeat`
lands one control record whose only effect is to advance event time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strideflow import schemas
from strideflow.sources.tables import read_parquet_stream

# Topic name of control records that only advance the event-time clock.
HEARTBEAT_TOPIC = "__heartbeat__"

AVAILABLE_NOW = {"availableNow": True}


def land(df: DataFrame, folder: str) -> None:
    """Append a batch of rows to a landing folder as new parquet files."""
    df.write.mode("append").parquet(folder)


def run_until_idle(query: StreamingQuery) -> StreamingQuery:
    """Wait for an availableNow query to finish and surface its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def is_heartbeat(topic_col: Column | None = None) -> Column:
    """True for heartbeat control records of a topic stream."""
    col = topic_col if topic_col is not None else F.col("topic")
    return F.coalesce(col == HEARTBEAT_TOPIC, F.lit(False))


def topic_heartbeat(spark: SparkSession, event_time: dt.datetime) -> DataFrame:
    """One topic record that carries only an event time (as a riskDate)."""
    stamp = event_time.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    value = '{"customer":"","score":0.0,"riskDate":"%s"}' % stamp
    row = [(None, bytearray(value.encode()), HEARTBEAT_TOPIC, -1, -1, event_time, 0)]
    return spark.createDataFrame(row, schemas.TOPIC_RECORD)


def step_heartbeat(spark: SparkSession, event_time: dt.datetime) -> DataFrame:
    """One step row with no event id that carries only a click time."""
    return spark.createDataFrame([(None, None, None, event_time, event_time)], schemas.STEP_EVENT)


def append_heartbeat(spark: SparkSession, folder: str, event_time: dt.datetime,
                     kind: str = "topic") -> None:
    """Land a heartbeat so that windows and state up to ``event_time`` can close."""
    hb = topic_heartbeat(spark, event_time) if kind == "topic" else step_heartbeat(spark, event_time)
    land(hb, folder)


def closing_time(df: DataFrame, time_col: Column, slack: dt.timedelta) -> dt.datetime:
    """An event time ``slack`` past the latest one in ``df``: late enough to close everything."""
    latest = df.select(F.max(time_col).alias("m")).first()["m"]
    latest = latest or dt.datetime(1970, 1, 1)
    return latest + slack


def replay_stream(spark: SparkSession, table: str, heartbeat_folder: str,
                  schema=schemas.TOPIC_RECORD, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table (file or folder) together with a heartbeat folder.

    The heartbeat folder starts empty; landing a heartbeat there later lets
    a bounded replay close its last windows.
    """
    spark.createDataFrame([], schema).write.mode("append").parquet(heartbeat_folder)
    data = read_parquet_stream(spark, table, schema, max_files_per_trigger)
    beats = read_parquet_stream(spark, heartbeat_folder, schema)
    return data.unionByName(beats)
