"""Weekly loads of the profile table. All records are made up for the tests."""

import datetime as dt

import pytest

from strideflow.operators import envelopes, profiles
from strideflow.plans import changes, profile_loads
from strideflow.sources import tables, versioned
from tests.builders import b64, envelope, profile, record, records_df
from tests.frames import spark_rows

COLUMNS = ["email", "customerName", "phone", "birthDay", "birthYear", "updated_at", "versions"]
MONDAY = dt.datetime(2026, 3, 2)


def _records(spark, rows):
    """rows: (day after the first Monday, email, phone)."""
    return envelopes.profile_records(records_df(spark, [
        record(envelope([b64(profile(email, phone=phone))]), n + 100 * day, MONDAY + dt.timedelta(days=day, seconds=n))
        for n, (day, email, phone) in enumerate(rows)]))


def _log(spark, folder):
    return [tuple(r)[1:] for r in profile_loads.load_log(spark, folder).sort("week").collect()]


def test_log_counts_lasting_changes_only(spark, tmp_path):
    out = str(tmp_path / "table")
    rows = [(0, "a@example.com", "1"), (6, "b@example.com", "1"),            # first week
            (7, "a@example.com", "2"), (8, "a@example.com", "1"),            # an edit, undone
            (9, "b@example.com", None), (13, "c@example.com", "1"),          # a phone taken away
            (14, "b@example.com", None)]                                     # a resend
    profile_loads.load_weeks(spark, _records(spark, rows), out)
    assert _log(spark, out) == [(2, 2, 0, 2), (4, 1, 1, 3), (1, 0, 0, 3)]
    late = _records(spark, [*rows, (1, "d@example.com", "1"), (1, "a@example.com", "9")])   # older than what the table holds
    profile_loads.load_weeks(spark, late, out)
    assert _log(spark, out) == [(4, 3, 0, 4), (4, 1, 1, 3), (1, 0, 0, 3)]
    assert spark_rows(versioned.read_latest(spark, out, "profiles").select(COLUMNS)) == spark_rows(profiles.current_profiles(late))


def test_loads_repeat_after_old_versions_are_gone(spark, data_root, tmp_path):
    base, out = f"{data_root}/sf0.001", str(tmp_path / "table")
    records = envelopes.profile_records(tables.change_log(spark, base))
    profile_loads.load_weeks(spark, records, out, keep=2)
    table, log, written = versioned.read_latest(spark, out, "profiles"), _log(spark, out), versioned.versions(spark, out)
    assert spark_rows(table.select(COLUMNS)) == spark_rows(changes.customer_profiles_current(spark, base))
    assert len(written) == len(log) > 2
    assert len(list((tmp_path / "table").glob("version-*/profiles"))) == 2
    profile_loads.load_weeks(spark, records.where("offset % 2 = 0"), out, keep=2)
    assert versioned.versions(spark, out) == written and _log(spark, out) == log


def test_failed_version_leaves_nothing(spark, tmp_path):
    out = str(tmp_path / "table")
    versioned.write_next(spark, out, {"part": spark.range(3)})
    with pytest.raises(Exception, match="made up"):
        versioned.write_next(spark, out, {"part": spark.range(5), "bad": spark.range(1).selectExpr("raise_error('made up')")})
    assert len(list((tmp_path / "table").iterdir())) == 1
    assert versioned.read_latest(spark, out, "part").count() == 3
