"""Replays of rejected records. All records are made up for the tests."""

import json

import pytest

from strideflow.plans import loads, replays
from strideflow.sources import versioned
from tests.builders import b64, envelope, profile, record, records_df, risk_value
from tests.frames import spark_rows

MS = 1772452800123  # 2026-03-02 12:00:00.123 UTC


@pytest.fixture()
def loaded(spark, tmp_path):
    """Clean tables of small topics in which most records have a fault."""
    member = b64(profile("late@example.com"))
    feed = [risk_value("a@example.com", 1.5), risk_value("a@example.com", "2.5"), risk_value("a@example.com", " 2.5"),
            risk_value("a@example.com", "1,5"), risk_value("a@example.com", 3.5, "2026-03-02 12:00:00.123"),
            risk_value("a@example.com", "-4e0", MS), risk_value("late@example.com", 5, str(MS)), risk_value("a@example.com", 1, "2026-03-02"),
            risk_value("a@example.com", 1, MS * 10), risk_value("a@example.com", "0x10"), risk_value("a@example.com", None),
            risk_value(None, "1"), "junk", None, risk_value("late@example.com", 6)]
    log = [envelope([b64(profile("a@example.com"))]), envelope([member], array="zsetEntries"), envelope(["?"]),
           envelope([b64("no profile")], array="zsetEntries"),
           json.dumps({"key": "Qw==", "zSetEntries": [{"element": "?"}], "zsetEntries": [{"element": member}]})]
    for name, values in (("risk_feed", feed), ("change_log", log)):
        records_df(spark, [record(v, n) for n, v in enumerate(values)]).write.parquet(f"{tmp_path}/{name}.parquet")
    out = str(tmp_path / "clean")
    loads.load_clean_tables(spark, str(tmp_path), out, replays.REPAIRS)
    return out


def test_repairable_records_move_to_the_clean_tables_once(spark, loaded):
    before = {name: versioned.read_all(spark, loaded, name).count() for name in replays.REPAIRS}
    found = replays.replay_quarantine(spark, loaded)
    events = {r["offset"]: (r["score"], r["risk_ts"].microsecond) for r in found.where("source = 'risk_feed'").collect()}
    assert events == {1: (2.5, 0), 4: (3.5, 123000), 5: (-4.0, 123000), 6: (5.0, 123000)}
    assert sorted(r["offset"] for r in found.where("source = 'change_log'").collect()) == [1, 4]
    after = {name: versioned.read_all(spark, loaded, name).count() for name in replays.REPAIRS}
    assert after == {"profiles": before["profiles"] + 2, "risk_events": before["risk_events"] + 4}
    stay = {name: sorted(r["offset"] for r in replays.quarantined(spark, loaded, name).collect()) for name in replays.REPAIRS}
    assert stay == {"profiles": [2, 3], "risk_events": [2, 3, 7, 8, 9, 10, 11, 12, 13]}
    # Three repaired events of a known customer; two events of one whose profile came twice.
    graph = versioned.read_all(spark, loaded, "graph")
    assert sorted(r["key"] for r in graph.collect()) == ["a@example.com"] * 3 + ["late@example.com"] * 4
    again = replays.replay_quarantine(spark, loaded)
    assert spark_rows(again) == spark_rows(found) and len(versioned.versions(spark, loaded)) == 2
    assert versioned.read_all(spark, loaded, "graph").count() == 7


def test_replayed_records_are_not_loaded_again(spark, loaded, tmp_path):
    replays.replay_quarantine(spark, loaded)
    loads.load_clean_tables(spark, str(tmp_path), loaded, replays.REPAIRS)
    assert len(versioned.versions(spark, loaded)) == 2
