"""Jobs that write their results: cleaned tables, quarantines, histories and upserted tables.

Each job reads the stored tables under ``base_dir`` and writes parquet
under ``out``.  The upsert jobs keep a keyed table current: a batch of new
records is merged into the latest version, and records seen before (by
partition and offset) are skipped, so replays and resends leave the table
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strideflow.operators import assessments, envelopes, profiles, records, risk
from strideflow.operators.upsert import fold_latest, unapplied
from strideflow.sources import tables, versioned
from strideflow.sources.sinks import write_table


def write_change_log_dedup(spark: SparkSession, base_dir: str, out: str) -> None:
    """The change log with resends dropped: each distinct value's earliest record, whole."""
    log = tables.change_log(spark, base_dir)
    kept = records.dedupe_change_log(log)
    write_table(log.join(kept, ["partition", "offset", "timestamp"], "inner"), out)


def write_change_log_quarantine(spark: SparkSession, base_dir: str, out: str) -> None:
    """Change records that yield no profile, with their reason and the raw record."""
    log = tables.change_log(spark, base_dir)
    write_table(log.join(envelopes.change_rejections(log), ["partition", "offset"]), out)


def write_risk_quarantine(spark: SparkSession, base_dir: str, out: str) -> None:
    """Risk records that are not valid events, with their reason and the raw record."""
    feed = tables.risk_feed(spark, base_dir)
    write_table(feed.join(risk.risk_rejections(feed), ["partition", "offset"]), out)


def write_valid_risk_events(spark: SparkSession, base_dir: str, out: str) -> None:
    """The typed table of valid risk events."""
    write_table(risk.valid_risk_events(tables.risk_feed(spark, base_dir)), out)


def write_step_events_dedup(spark: SparkSession, base_dir: str, out: str) -> None:
    """The step table with one row per event id."""
    write_table(assessments.dedupe_steps(tables.step_events(spark, base_dir)), out)


def write_step_quarantine(spark: SparkSession, base_dir: str, out: str) -> None:
    """Clicks that cannot be attributed or timed, with the reason."""
    write_table(assessments.step_rejections(tables.step_events(spark, base_dir)), out)


def write_profile_history(spark: SparkSession, base_dir: str, out: str) -> None:
    """Every profile version per email with its validity interval."""
    write_table(profiles.profile_history(envelopes.profile_records(tables.change_log(spark, base_dir))), out)


def merge_profile_records(spark: SparkSession, batch: DataFrame, table_dir: str) -> int:
    """Upsert a batch of change records into the current-profile table; return the new version.

    The table and the ids of the batch's records are committed together, so a
    merge that stopped halfway can be repeated.
    """
    fresh = unapplied(envelopes.profile_records(batch), versioned.read_all(spark, table_dir, "applied"), profiles.RECORD_ID)
    state = profiles.fold_profiles(current_profile_table(spark, table_dir), fresh)
    return versioned.write_next(spark, table_dir, {"profiles": state, "applied": fresh.select(*profiles.RECORD_ID)})


def merge_risk_records(spark: SparkSession, batch: DataFrame, table_dir: str) -> int:
    """Upsert a batch of risk records into the latest-score-per-customer table, as profiles are."""
    fresh = unapplied(risk.valid_risk_events(batch), versioned.read_all(spark, table_dir, "applied"), profiles.RECORD_ID)
    state = fold_latest(versioned.read_latest(spark, table_dir, "latest"), fresh, key="customer",
                        order=["risk_ts", "timestamp", "partition", "offset"], values=["score"], count_name="events")
    return versioned.write_next(spark, table_dir, {"latest": state, "applied": fresh.select(*profiles.RECORD_ID)})


def current_profile_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest version of the current-profile table."""
    return versioned.read_latest(spark, table_dir, "profiles")


def latest_risk_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest version of the latest-score table."""
    t = versioned.read_latest(spark, table_dir, "latest")
    return None if t is None else t.select("customer", "score", "risk_ts", "events")
