"""Streaming runs over file sources: equal to batch, restartable, fanned out.

All records are built by the tests; the emails are made up.
"""

import datetime as dt
import os
import subprocess
import sys

from strideflow import schemas
from strideflow.operators import envelopes, graph, risk
from strideflow.sources.sinks import TopicSink, start_console_sink
from strideflow.sources.tables import read_parquet_stream
from strideflow.streaming import graph as live
from strideflow.streaming import state
from strideflow.streaming.replay import AVAILABLE_NOW, land, run_until_idle
from tests.builders import b64, envelope, profile, record, records_df, risk_value
from tests.frames import spark_rows


def _profile(spark, offset, email, birth="1944-05-06"):
    return records_df(spark, [record(envelope([b64(profile(email, birth=birth))]), offset)])


def _score(spark, offset, email, score):
    return records_df(spark, [record(risk_value(email, score), offset, topic="risk-events")])


def _run_feed(spark, base, console=False):
    change = read_parquet_stream(spark, f"{base}/in/change")
    scores = read_parquet_stream(spark, f"{base}/in/risk")
    sink = TopicSink(kind="parquet", topic="risk-graph", path=f"{base}/out")
    for q in live.start_graph_feed(spark, change, scores, sink, f"{base}/ckpt", console=console,
                                   trigger=AVAILABLE_NOW):
        run_until_idle(q)
    return spark.read.parquet(sink.path)


def test_feed_survives_restart_in_both_arrival_orders(spark, tmp_path):
    base = str(tmp_path)
    # before the stop: a profile whose score comes later, and a score whose profile comes later
    land(_profile(spark, 0, "early.profile@example.com"), f"{base}/in/change")
    land(_score(spark, 0, "early.score@example.com", 3.5), f"{base}/in/risk")
    first = _run_feed(spark, base).count()
    assert first == 0
    land(_score(spark, 1, "early.profile@example.com", 7.0), f"{base}/in/risk")
    land(_profile(spark, 1, "early.score@example.com", birth="1930-01-01"), f"{base}/in/change")
    out = _run_feed(spark, base)
    got = sorted(r["value"] for r in out.collect())
    assert got == sorted([
        '{"customer":"early.profile@example.com","score":"7.0","email":"early.profile@example.com","birthYear":"1944"}',
        '{"customer":"early.score@example.com","score":"3.5","email":"early.score@example.com","birthYear":"1930"}',
    ])
    # a restart with no new input adds nothing
    assert _run_feed(spark, base).count() == 2


CONSOLE_SCRIPT = """
import sys, tempfile
from strideflow.config import build_session
from strideflow.sources.tables import read_parquet_stream
from strideflow.streaming import consoles
from strideflow.streaming.replay import AVAILABLE_NOW, land, run_until_idle
from tests.test_streaming import _profile, _run_feed, _score
spark = build_session("local[2]", shuffle_partitions=2)
base = tempfile.mkdtemp(prefix="console-test-")
land(_profile(spark, 0, "fan@example.com"), base + "/in/change")
land(_score(spark, 0, "fan@example.com", 1.5), base + "/in/risk")
for k in range(1, 31):
    land(_score(spark, k, "fan@example.com", k + 0.25), base + "/in/risk")
print("ROWS", _run_feed(spark, base, console=True).count(), flush=True)
run_until_idle(consoles.start_risk_console(read_parquet_stream(spark, base + "/in/risk"), trigger=AVAILABLE_NOW))
run_until_idle(consoles.start_birth_year_console(read_parquet_stream(spark, base + "/in/change"), trigger=AVAILABLE_NOW))
spark.stop()
"""


def test_console_sinks_print_every_row():
    """The console sinks run in a process of their own, whose output is read."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([root, *filter(None, sys.path)]))
    done = subprocess.run([sys.executable, "-c", CONSOLE_SCRIPT], capture_output=True, text=True,
                          env=env, cwd=root, timeout=600)
    out = done.stdout
    assert done.returncode == 0, done.stderr[-2000:]
    assert "ROWS 31" in out  # more than the console sink prints unless told
    # the graph feed's console copy is untruncated
    assert '{"customer":"fan@example.com","score":"1.5","email":"fan@example.com","birthYear":"1944"}' in out
    assert all(f'"score":"{k}.25"' in out for k in range(1, 31))
    # the risk and birth-year console feeds
    assert "|fan@example.com|  1.5|" in out
    assert "|fan@example.com|     1944|" in out


def test_printed_rows_reach_the_driver_compressed(spark, tmp_path, capsys):
    """``show`` compresses what it fetches, and prints from Python."""
    spark.range(50).selectExpr("concat('row ', id) as text").write.parquet(f"{tmp_path}/in")
    run_until_idle(start_console_sink(read_parquet_stream(spark, f"{tmp_path}/in", "text string"), trigger=AVAILABLE_NOW))
    out = capsys.readouterr().out
    assert "Batch: 0" in out and all(f"row {k}|" in out for k in range(50))


def test_stream_equals_batch_on_stored_tables(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    change = spark.read.parquet(f"{base}/change_log.parquet")
    scores = spark.read.parquet(f"{base}/risk_feed.parquet")
    batch = graph.keyed_graph_records(graph.graph_rows(risk.decode_risk_records(scores),
                                                       envelopes.birth_year_feed(change)))
    land(change, f"{tmp_path}/in/change")
    land(scores, f"{tmp_path}/in/risk")
    assert spark_rows(_run_feed(spark, str(tmp_path))) == spark_rows(batch)


def test_live_totals_equal_batch_totals(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    change = spark.read.parquet(f"{base}/change_log.parquet")
    scores = spark.read.parquet(f"{base}/risk_feed.parquet")
    cut = dt.datetime(2026, 5, 1)
    land(change.where(change.timestamp < cut), f"{tmp_path}/in/change")
    land(scores.where(scores.timestamp < cut), f"{tmp_path}/in/risk")
    land(change.where(change.timestamp >= cut), f"{tmp_path}/in/change")
    land(scores.where(scores.timestamp >= cut), f"{tmp_path}/in/risk")
    q = live.start_live_by_birth_year(spark, read_parquet_stream(spark, f"{tmp_path}/in/change", max_files_per_trigger=1),
                                      read_parquet_stream(spark, f"{tmp_path}/in/risk", max_files_per_trigger=1),
                                      f"{tmp_path}/table", f"{tmp_path}/ckpt", trigger=AVAILABLE_NOW)
    run_until_idle(q)
    assert len(q.recentProgress) > 1
    got = live.birth_year_totals(spark, f"{tmp_path}/table")
    want = graph.by_birth_year(graph.graph_rows(risk.decode_risk_records(scores), envelopes.birth_year_feed(change)))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def _replay_twice(spark, table, build, base, schema, heartbeat_kind, close_col):
    """Land the table in two halves around a restart, then close with a heartbeat."""
    from pyspark.sql import functions as F

    from strideflow.streaming.replay import append_heartbeat, closing_time

    landing, beats = f"{base}/in", f"{base}/beats"
    spark.createDataFrame([], schema).write.mode("append").parquet(beats)
    spark.createDataFrame([], schema).write.mode("append").parquet(landing)
    cut = dt.datetime(2026, 4, 15)
    time_col = "timestamp" if "timestamp" in table.columns else "received_at"
    stream = build(read_parquet_stream(spark, landing, schema).unionByName(read_parquet_stream(spark, beats, schema)))

    def run():
        q = (stream.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out")
             .option("checkpointLocation", f"{base}/ckpt").trigger(**AVAILABLE_NOW).start())
        run_until_idle(q)

    land(table.where(F.col(time_col) < cut), landing)
    run()
    land(table.where(F.col(time_col) >= cut), landing)
    run()
    append_heartbeat(spark, beats, closing_time(table, F.col(close_col), dt.timedelta(days=5)), kind=heartbeat_kind)
    run()
    run()
    return spark.read.parquet(f"{base}/out")


def test_completion_stream_survives_restart(spark, data_root, tmp_path):
    from strideflow import schemas
    from strideflow.operators import assessments as A
    from strideflow.streaming.state import completed_assessment_stream

    steps = spark.read.parquet(f"{data_root}/sf0.001/step_events.parquet")
    got = _replay_twice(spark, steps, completed_assessment_stream, str(tmp_path), schemas.STEP_EVENT, "steps", "ts")
    want = A.completed_assessments(A.fresh_clicks(steps))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_dedup_stream_emits_each_event_once_across_restarts(spark, data_root, tmp_path):
    from strideflow import schemas
    from strideflow.streaming.state import distinct_risk_stream

    feed = spark.read.parquet(f"{data_root}/sf0.001/risk_feed.parquet")
    got = _replay_twice(spark, feed, distinct_risk_stream, str(tmp_path), schemas.TOPIC_RECORD, "topic", "timestamp")
    want = risk.distinct_risk_events(risk.valid_risk_events(feed))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_sessions_across_slices_and_at_exactly_one_gap(spark, tmp_path):
    """Clicks made up for the test; slices are an hour long, and the first starts with the first click."""
    from strideflow import schemas
    from strideflow.streaming.windows import joined_sessions, session_pieces
    from tests.builders import T0, clicks_df

    # Exactly one gap of 600 s later a new session starts. The second session goes through a whole slice and ends in the third.
    times = [0, 600, *range(1199, 7900, 300), 9000, 10500, 11399, 11400]
    steps = clicks_df(spark, [(n, "s@example.com", "ab"[t > 7000], float(t), 1.0) for n, t in enumerate(times)])
    pieces = _replay_twice(spark, steps, session_pieces, str(tmp_path), schemas.STEP_EVENT, "steps", "ts")
    assert pieces.groupBy("slice").count().count() == 4
    rows = [((r["session_start"] - T0).seconds, (r["last_click"] - T0).seconds, r["clicks"], r["assessments"])
            for r in joined_sessions(pieces).sort("session_start").collect()]
    long = [t for t in times if 600 <= t < 7900]
    assert rows == [(0, 0, 1, 1), (600, long[-1], len(long), 2), (9000, 9000, 1, 1), (10500, 10500, 1, 1), (11399, 11400, 2, 1)]


def _clicks(spark, first_id, assessment, start, count):
    rows = [(first_id + k, "fan@example.com", assessment, start + dt.timedelta(seconds=k), start + dt.timedelta(seconds=k))
            for k in range(count)]
    return spark.createDataFrame(rows, schemas.STEP_EVENT)


def test_completion_survives_pauses_late_clicks_and_reuse(spark, tmp_path):
    """Clicks made up for the test: a long pause, a click after the end, more clicks later."""
    base, day = str(tmp_path), dt.timedelta(days=1)
    start = dt.datetime(2026, 3, 2)
    batches = [
        _clicks(spark, 0, "paused", start, 15).union(_clicks(spark, 100, "whole", start, 30)),
        _clicks(spark, 200, "paused", start + 10 * day, 15),
        _clicks(spark, 300, "whole", start + 10 * day, 30),
        _clicks(spark, 400, "other", start + 20 * day, 1),
        _clicks(spark, 500, "other", start + 30 * day, 1),
    ]
    for batch in batches:
        land(batch, f"{base}/in")
        stream = state.completed_assessment_stream(spark.readStream.schema(schemas.STEP_EVENT).parquet(f"{base}/in"))
        run_until_idle(stream.writeStream.format("parquet").outputMode("append").option("path", f"{base}/out")
                       .option("checkpointLocation", f"{base}/ckpt").trigger(**AVAILABLE_NOW).start())
    got = sorted((r["assessment_id"], r["completed_at"]) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [("paused", start + 10 * day + dt.timedelta(seconds=14)), ("whole", start + dt.timedelta(seconds=29))]


def test_completion_state_has_one_row_for_many_assessments(spark, tmp_path, monkeypatch):
    """Clicks made up for the test: ten whole and ten broken-off assessments, all clicks sent twice."""
    monkeypatch.setattr(state, "SHARDS", 3)
    start = dt.datetime(2026, 3, 2)
    rows = [(100 * n + k, "fan@example.com", f"a{n}", start + dt.timedelta(seconds=k), start + dt.timedelta(seconds=k))
            for n in range(20) for k in range(30 if n < 10 else 29)]
    for batch in (rows * 2, [(9999, "fan@example.com", "later", start + dt.timedelta(days=10), start + dt.timedelta(days=10))]):
        land(spark.createDataFrame(batch, schemas.STEP_EVENT), f"{tmp_path}/in")
        stream = state.completed_assessment_stream(spark.readStream.schema(schemas.STEP_EVENT).parquet(f"{tmp_path}/in"))
        query = run_until_idle(stream.writeStream.format("parquet").outputMode("append").option("path", f"{tmp_path}/out")
                               .option("checkpointLocation", f"{tmp_path}/ckpt").trigger(**AVAILABLE_NOW).start())
    assert sum(o["numRowsTotal"] for o in query.lastProgress["stateOperators"]) <= 3
    assert sorted(r["assessment_id"] for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [f"a{n}" for n in range(10)]
