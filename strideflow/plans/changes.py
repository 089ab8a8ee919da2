"""Queries over the key-value store's change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.operators import envelopes, profiles, records, sorted_sets
from strideflow.sources import tables


def _profile_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return envelopes.profile_records(tables.change_log(spark, base_dir))


def envelope_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every zSetEntries entry of every envelope, decoded, all positions."""
    e = envelopes.envelope_entries(tables.change_log(spark, base_dir))
    return e.select("partition", "offset", "pos", "set_key", "member", "score")


def sorted_set_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members of every sorted set with their latest score and rank."""
    return sorted_sets.sorted_set_contents(envelopes.envelope_entries(tables.change_log(spark, base_dir)))


def customer_set_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current members of the Customer set decoded as profiles, with score and rank."""
    entries = envelopes.envelope_entries(tables.change_log(spark, base_dir)).where(F.col("set_key") == sorted_sets.CUSTOMER_SET)
    return sorted_sets.customer_set_profiles(sorted_sets.sorted_set_contents(entries))


def sorted_set_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sorted-set members re-encoded as change envelopes."""
    return sorted_sets.sorted_set_envelopes(sorted_set_contents(spark, base_dir))


def set_write_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes per sorted set, showing which applications share the store."""
    return envelopes.set_write_census(tables.change_log(spark, base_dir))


def multi_member_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes with several members, whose later members the profile feed never sees."""
    return envelopes.multi_member_writes(tables.change_log(spark, base_dir))


def change_log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change log with resent records dropped, keeping each value's earliest record."""
    return records.dedupe_change_log(tables.change_log(spark, base_dir))


def change_log_disorder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose timestamp runs behind an earlier offset of the same partition."""
    return records.timestamp_disorder(tables.change_log(spark, base_dir))


def change_log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change records that yield no profile, with the reason."""
    return envelopes.change_rejections(tables.change_log(spark, base_dir))


def topic_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset and record-time coverage per topic partition of both topics."""
    return records.offset_ranges(tables.change_log(spark, base_dir), tables.risk_feed(spark, base_dir))


def customer_profiles_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current profile per email, upserted in change order."""
    return profiles.current_profiles(_profile_records(spark, base_dir))


def customer_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile version per email with its validity interval."""
    return profiles.profile_history(_profile_records(spark, base_dir))


def profile_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails whose published profiles disagree."""
    return profiles.profile_conflicts(_profile_records(spark, base_dir))


def email_case_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct emails that differ only in case or surrounding white space."""
    return profiles.email_case_collisions(_profile_records(spark, base_dir))


def birthday_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published birthday formats, as a data-quality report."""
    return profiles.birthday_formats(_profile_records(spark, base_dir))


def birth_year_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per birth year from their current profiles."""
    return profiles.birth_year_distribution(customer_profiles_current(spark, base_dir))


def customer_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails grouped into probable persons by normal form or shared phone."""
    return profiles.identity_clusters(_profile_records(spark, base_dir))
