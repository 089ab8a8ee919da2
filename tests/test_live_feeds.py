"""Live feeds, alerts and tables kept by changes. All records are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strideflow import schemas
from strideflow.sources.tables import read_parquet_stream
from strideflow.streaming import alerts, supervised
from strideflow.streaming.folded import FoldedTable, batches, totals
from strideflow.streaming.replay import AVAILABLE_NOW, land, run_until_idle
from tests.builders import record, records_df, risk_value


def test_changes_are_folded_and_repeated_batches_count_once(spark, tmp_path):
    table = FoldedTable(str(tmp_path), totals("k", n="sum", high="max"), every=3)
    assert table.read(spark) is None
    for number in (0, 1, 1, 2, 3, 3, 4, 7, 7):
        table.write(spark.createDataFrame([("a", 1, number), (f"b{number}", 1, 0)], "k string, n long, high int"), number)
    got = {r["k"]: (r["n"], r["high"]) for r in table.read(spark).collect()}
    assert got == {"a": (6, 7), **{f"b{n}": (1, 0) for n in (0, 1, 2, 3, 4, 7)}}
    assert table.read(spark, before=3).where("k = 'a'").first()["n"] == 3
    assert batches(spark, f"{tmp_path}/folded") == [2, 7]


def test_first_failure_stops_all_streams(spark, tmp_path):
    land(records_df(spark, [record("x", 1)]), f"{tmp_path}/in")
    fail = F.when(F.col("offset") > 0, F.raise_error(F.lit("broken by the test"))).cast("string")

    def start(name, rows):
        return (rows.writeStream.format("parquet").option("path", f"{tmp_path}/{name}")
                .option("checkpointLocation", f"{tmp_path}/{name}-checkpoint").start())

    rows = read_parquet_stream(spark, f"{tmp_path}/in")
    streams = {"endless": start("endless", rows), "broken": start("broken", rows.select(fail.alias("x")))}
    with pytest.raises(RuntimeError, match="^broken failed"):
        supervised.supervise(streams, 0.2)
    assert not streams["endless"].isActive


def _events(spark, rows, first_offset):
    """rows: (customer, score, day of March 2026)."""
    return records_df(spark, [record(risk_value(c, s, f"2026-03-{d:02}T12:00:00.000Z"), first_offset + k, topic="risk-events")
                              for k, (c, s, d) in enumerate(rows)])


def test_alerts_wait_for_late_events_and_survive_restarts(spark, tmp_path):
    steps = [
        [("a", 3.0, 1), ("a", 5.0, 4), ("b", -1.0, 2)],
        [("a", 9.0, 2), ("b", -1.0, 2), ("c", 1.0, 12)],        # a's late score makes 5.0 no alert
        [("a", 9.0, 13), ("a", 9.5, 14), ("a", 9.7, 14), ("c", 1.0, 20)],
        [("c", 0.0, 30)], []]
    found = []
    for number, rows in enumerate(steps):
        land(_events(spark, rows, 10 * number), f"{tmp_path}/in")
        stream = read_parquet_stream(spark, f"{tmp_path}/in", schemas.TOPIC_RECORD)
        run_until_idle(alerts.start_risk_alerts(stream, str(tmp_path), f"{tmp_path}/checkpoint", AVAILABLE_NOW))
        now = [tuple(r) for r in alerts.read_alerts(spark, str(tmp_path)).collect()]
        assert set(found) <= set(now)
        found = now
    day = lambda d: dt.datetime(2026, 3, d, 12)
    assert sorted((c, t, round(s, 1), h, n) for c, t, s, h, n in found) == [
        ("a", day(2), 9.0, 3.0, 1), ("a", day(14), 9.5, 9.0, 4), ("a", day(14), 9.7, 9.0, 4)]
