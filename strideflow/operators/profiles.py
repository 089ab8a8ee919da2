"""Customer profiles derived from profile records: current state, history, quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideflow.functions.text import birthday_format, email_norm
from strideflow.functions.timefmt import hour_bucket
from strideflow.operators.components import connected_components
from strideflow.operators.sequence import previous_value, running_sum
from strideflow.operators.upsert import fold_latest, unapplied

CONTENT = ["customerName", "phone", "birthDay"]
CHANGE_ORDER = ["timestamp", "partition", "offset"]
RECORD_ID = ["partition", "offset"]


def fold_profiles(state: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """The one-profile-per-email table after profile records that it does not hold yet.

    The latest record by (timestamp, partition, offset) replaces the email's
    profile as a whole, null fields included; ``versions`` counts the email's
    records.
    """
    return fold_latest(
        None if state is None else state.withColumnRenamed("updated_at", "timestamp"),
        fresh, key="email", order=CHANGE_ORDER, values=["customerName", "phone", "birthDay", "birthYear"],
        count_name="versions").withColumnRenamed("timestamp", "updated_at")


def merge_profiles(state: DataFrame | None, ledger: DataFrame | None,
                   records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert profile records, skipping those already applied (by partition and offset)."""
    fresh = unapplied(records, ledger, RECORD_ID)
    applied = fresh.select(*RECORD_ID)
    return fold_profiles(state, fresh), applied if ledger is None else ledger.unionByName(applied)


def fold_profiles_with_changes(state: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """As :func:`fold_profiles`, with ``change``: what the new records did to each email.

    It is "added" for an email that the table did not hold, "changed" if name,
    phone or birthday differ from those before, and otherwise null. An edit that
    the same records undo is no change.
    """
    delta = fold_profiles(None, fresh)
    latest = F.struct("updated_at", "partition", "offset", *CONTENT, "birthYear")
    before = (delta.limit(0) if state is None else state).select("email", latest.alias("_old"), F.col("versions").alias("_n"))
    both = (before.join(delta.select("email", latest.alias("_new"), "versions"), "email", "full_outer")
            .withColumn("_rec", F.greatest("_old", "_new")))
    differs = reduce(Column.__or__, [~F.col("_old")[c].eqNullSafe(F.col("_rec")[c]) for c in CONTENT])
    return both.select("email", "_rec.*", (F.coalesce("_n", F.lit(0)) + F.coalesce("versions", F.lit(0))).alias("versions"),
                       F.when(F.col("_old").isNull(), "added").when(differs, "changed").alias("change"))


def current_profiles(records: DataFrame) -> DataFrame:
    """One current profile per exact email from all profile records, in one shuffle."""
    return fold_profiles(None, records).select("email", "customerName", "phone", "birthDay", "birthYear",
                                               "updated_at", "versions")


def profile_history(records: DataFrame) -> DataFrame:
    """Every distinct consecutive version of each email's profile with its validity interval.

    Records of an email are ordered by (timestamp, partition, offset); a
    version starts where (name, phone, birthday) differs from the previous
    record, null equal to null.  The ordered scans run per hour of the record
    time and carry over between hours, so an email with a very long history
    is spread over many tasks.
    """
    content = F.struct(*CONTENT)
    bucket = hour_bucket(F.col("timestamp"))
    prev = previous_value(records.select("email", *CHANGE_ORDER, content.alias("_c")),
                          ["email"], bucket, CHANGE_ORDER, "_c", "_prev")
    flagged = prev.withColumn("_new", F.when(F.col("_prev").isNull() | ~F.col("_c").eqNullSafe(F.col("_prev")), 1)
                              .otherwise(0))
    versioned = running_sum(flagged, ["email"], hour_bucket(F.col("timestamp")), CHANGE_ORDER,
                            F.col("_new"), "version")
    per_version = (versioned.groupBy("email", "version")
                   .agg(F.min_by("_c", F.struct(*CHANGE_ORDER)).alias("_c"),
                        F.min("timestamp").alias("valid_from")))
    # valid_to is the next version's start: the previous value in descending order.
    nxt = previous_value(per_version, ["email"], -hour_bucket(F.col("valid_from")),
                         [(-F.col("version")).alias("_rev")], "valid_from", "valid_to")
    return nxt.select("email", F.col("version").cast("int").alias("version"),
                      *[F.col("_c")[c].alias(c) for c in CONTENT], "valid_from", "valid_to")


def profile_conflicts(records: DataFrame) -> DataFrame:
    """Emails whose records carry more than one distinct (name, phone, birthday)."""
    agg = records.groupBy("email").agg(
        F.countDistinct(F.struct(*CONTENT)).alias("profiles"),
        F.count(F.lit(1)).alias("records"))
    return agg.where(F.col("profiles") > 1)


def email_case_collisions(records: DataFrame) -> DataFrame:
    """Normalised emails shared by two or more distinct exact emails."""
    emails = records.select("email").distinct().withColumn("norm", email_norm(F.col("email")))
    agg = emails.groupBy("norm").agg(F.count(F.lit(1)).alias("variants"),
                                     F.array_sort(F.collect_list("email")).alias("emails"))
    return agg.where(F.col("variants") >= 2).select("norm", "variants", "emails")


def birthday_formats(records: DataFrame) -> DataFrame:
    """Profile records and distinct emails per birthday format class."""
    return (records.withColumn("format", birthday_format(F.col("birthDay")))
            .groupBy("format")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("email").alias("emails")))


def birth_year_distribution(current: DataFrame) -> DataFrame:
    """Current profiles per birth-year text."""
    return current.groupBy("birthYear").agg(F.count(F.lit(1)).alias("customers"))


def identity_clusters(records: DataFrame) -> DataFrame:
    """Connected components of emails linked by equal normal form or a shared phone.

    Every email is linked to the smallest email that has the same attribute, so
    no pairs of emails are made; chains of any length are followed to their end.
    """
    norm_links = records.select("email", F.concat(F.lit("n:"), email_norm(F.col("email"))).alias("attr"))
    phone_links = (records.where(F.col("phone").isNotNull() & (F.col("phone") != ""))
                   .select("email", F.concat(F.lit("p:"), F.col("phone")).alias("attr")))
    links = norm_links.unionByName(phone_links).distinct()
    least = links.groupBy("attr").agg(F.min("email").alias("least"))
    components = connected_components(links.join(least, "attr").select("email", "least"))
    labels = (records.select("email").distinct().join(components.withColumnRenamed("node", "email"), "email", "left")
              .select("email", F.coalesce("component", "email").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("email", "cluster_id", "cluster_size")
