"""Sorted-set contents rebuilt from the change log, and their re-encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow import schemas
from strideflow.functions.codec import with_json_object
from strideflow.operators import envelopes
from strideflow.operators.sequence import rank_within

CUSTOMER_SET = "Customer"


def sorted_set_contents(entries: DataFrame) -> DataFrame:
    """Current members of every sorted set with their latest score and rank.

    ``entries`` are decoded envelope entries (set_key, member, score and the
    record coordinates timestamp, partition, offset, pos).  The latest entry
    of each (set_key, member) wins; the aggregation is partial, so a member
    written many times is combined before the shuffle.  rank numbers a set's
    members from 0 by score (nulls last), then member in byte order, without
    sending a large set to a single task.
    """
    latest = (entries.where(F.col("set_key").isNotNull() & F.col("member").isNotNull())
              .groupBy("set_key", "member")
              .agg(F.max_by("score", F.struct("timestamp", "partition", "offset", "pos")).alias("score")))
    ranked = rank_within(latest, "set_key", [F.col("score").asc_nulls_last(), F.col("member").asc()], "rank")
    return ranked.select("set_key", "member", "score", "rank")


def customer_set_profiles(contents: DataFrame, set_name: str = CUSTOMER_SET) -> DataFrame:
    """Members of one set that are JSON objects, decoded as profiles, with score and rank."""
    members = with_json_object(contents.where(F.col("set_key") == set_name), "member", schemas.PROFILE, "profile")
    return members.where("profile is not null").select(
        "member", *[F.col(f"profile.{f}") for f in envelopes.PROFILE_FIELDS], "score", "rank")


def sorted_set_envelopes(contents: DataFrame) -> DataFrame:
    """One change envelope per current member, for backfills and replays."""
    return envelopes.encode_envelopes(contents).select("set_key", "member", "value")
