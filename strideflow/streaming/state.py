"""Stateful stream jobs: completed assessments emitted once, and event de-duplication."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strideflow.operators.assessments import ASSESSMENT, STEPS_TO_COMPLETE
from strideflow.streaming.windows import marked_clicks, valid_event_stream

CLICK_LATENESS = "3 days"
SHARDS = 1024  # groups that assessments are dealt into by hash

# Times cross into Python as epoch microseconds, so the state logic does not
# depend on the session time zone.
_EMITTED_SCHEMA = T.StructType([
    T.StructField("customer", T.StringType()),
    T.StructField("assessment_id", T.StringType()),
    T.StructField("started_us", T.LongType()),
    T.StructField("completed_us", T.LongType()),
])

# Per shard, as a compressed Arrow table: the earliest clicks seen so far of each
# assessment (at most 30). An emitted assessment keeps one row without a click, so
# that later clicks cannot emit it again.
_STATE_SCHEMA = T.StructType([T.StructField("clicks", T.BinaryType())])
_CLICKS = pa.schema([("customer", pa.string()), ("assessment_id", pa.string()), ("event_id", pa.int64()), ("ts_us", pa.int64())])


def _packed(clicks: pd.DataFrame) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, _CLICKS, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(pa.Table.from_pandas(clicks, _CLICKS, preserve_index=False))
    return out.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_all().to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)


def _track_assessments(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the first 30 distinct clicks of each assessment; emit it once the watermark passes the 30th."""
    parts = [_unpacked(state.get[0])] if state.exists else []
    if not state.hasTimedOut:
        parts += [b[_CLICKS.names].astype({"event_id": "Int64", "ts_us": "Int64"}) for b in batches]
    clicks = pd.concat(parts, ignore_index=True)
    clicks["assessment"] = clicks.groupby(ASSESSMENT, sort=False).ngroup()
    is_mark = clicks["event_id"].isna()
    marks = clicks[is_mark]
    clicks = clicks[~is_mark & ~clicks["assessment"].isin(marks["assessment"])].drop_duplicates(["assessment", "event_id"])
    clicks = clicks.sort_values(["assessment", "ts_us", "event_id"])
    clicks = clicks[clicks.groupby("assessment").cumcount() < STEPS_TO_COMPLETE]
    whole = clicks.groupby("assessment").agg(n=("ts_us", "size"), customer=("customer", "first"), assessment_id=("assessment_id", "first"),
                                             started_us=("ts_us", "first"), completed_us=("ts_us", "last"))
    whole = whole[whole["n"] == STEPS_TO_COMPLETE]
    certain_ms = whole["completed_us"] // 1000 + 1
    is_certain = certain_ms <= state.getCurrentWatermarkMs()
    emitted = whole[is_certain]
    state.update((_packed(pd.concat([marks, emitted[ASSESSMENT].assign(event_id=pd.NA, ts_us=pd.NA),
                                     clicks[~clicks["assessment"].isin(emitted.index)]])[_CLICKS.names]),))
    if not is_certain.all():
        state.setTimeoutTimestamp(int(certain_ms[~is_certain].min()))
    if len(emitted):
        yield emitted[_EMITTED_SCHEMA.names].astype({"started_us": "int64", "completed_us": "int64"})


def completed_assessment_stream(steps: DataFrame) -> DataFrame:
    """Completed assessments, each appended once when no late click can change it.

    Clicks arrive at most three days late, so the watermark trails the
    latest click time by three days; once it passes an assessment's 30th
    click, no click still to come can precede it.  State per assessment is
    bounded by 30 clicks, and by a mark once it is emitted.  As an assessment
    may go on after any pause, none is ever forgotten: the state grows with the
    number of assessments.  Assessments are tracked many at a time, by shards of
    their hash, as a call of Python for each one takes far longer than its clicks.
    The kept clicks also tell copies, so these need no state of their own.
    """
    clicks = (marked_clicks(steps, CLICK_LATENESS)
              .select(*ASSESSMENT, "event_id", "ts", F.unix_micros("ts").alias("ts_us"),
                      F.pmod(F.xxhash64(*ASSESSMENT), F.lit(SHARDS)).alias("shard")))
    emitted = clicks.groupBy("shard").applyInPandasWithState(
        _track_assessments, _EMITTED_SCHEMA, _STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
    return emitted.select(*ASSESSMENT,
                          F.timestamp_micros("started_us").alias("started_at"),
                          F.timestamp_micros("completed_us").alias("completed_at"))


def distinct_risk_stream(records: DataFrame) -> DataFrame:
    """Each distinct valid event once, with its copy count and first record time.

    The aggregation is keyed by the event time itself, so Spark appends a key
    once the watermark passes it and then drops its state.
    """
    ev = valid_event_stream(records)
    return (ev.groupBy("customer", "score", "risk_ts")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_ts")))
