"""Change envelopes of the key-value store: decoding, profiles and encoding.

Each change-log record carries one JSON envelope
``{"key": base64(set), ..., "zSetEntries": [{"element": base64(member),
"score": float}], "zsetEntries": [...]}``.  Only the camel-case array is
read.  Members of the Customer set are JSON customer profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow import schemas
from strideflow.functions.codec import (base64_text, decode_base64_text, utf8_text,
                                        with_float_text, with_json_object)
from strideflow.functions.text import birth_year

PROFILE_FIELDS = ["customerName", "email", "phone", "birthDay"]


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Add ``value_text`` and the parsed envelope ``env`` (key, zSetEntries).

    Reading several envelope fields later still parses each record once; ``env``
    is null unless the value is one JSON object.
    """
    text = utf8_text(F.col("value"))
    with_text = records.select("*", text.alias("value_text"))
    return with_json_object(with_text, "value_text", schemas.ENVELOPE, "env")


def _first_member(env: DataFrame) -> DataFrame:
    """Decode the first entry's member and parse it as a profile.

    The decoded columns are materialised through ``inline(array(struct))``
    so that filters on profile fields are not pushed into copies of the
    whole decoding chain.
    """
    member = decode_base64_text(F.get(F.col("env.zSetEntries"), 0)["element"])
    decoded = env.select(
        "*",
        F.inline(F.array(F.struct(
            member.alias("member"),
        ))),
    )
    return with_json_object(decoded, "member", schemas.PROFILE, "profile").select(
        "*", *[F.col(f"profile.{f}") for f in PROFILE_FIELDS])


def profile_records(records: DataFrame) -> DataFrame:
    """Every valid customer profile in the change log, resends included.

    A record is a profile record when its first zSetEntries member is strict
    base64 of a JSON object whose email and birthDay are non-null (empty
    strings pass).  The set is not checked; later entries are ignored.
    Columns: partition, offset, timestamp, set_key, the four profile fields
    and birthYear.
    """
    decoded = _first_member(parse_envelopes(records))
    return (decoded.where(F.col("email").isNotNull() & F.col("birthDay").isNotNull())
            .select("partition", "offset", "timestamp",
                    decode_base64_text(F.col("env.key")).alias("set_key"),
                    *PROFILE_FIELDS,
                    birth_year(F.col("birthDay")).alias("birthYear")))


def birth_year_feed(records: DataFrame) -> DataFrame:
    """(email, birthYear) for every profile record, as the console feed prints it."""
    decoded = _first_member(parse_envelopes(records))
    return (decoded.where(F.col("email").isNotNull() & F.col("birthDay").isNotNull())
            .select("email", birth_year(F.col("birthDay")).alias("birthYear")))


def judged_changes(records: DataFrame) -> DataFrame:
    """Every change record, decoded, with the first reason why it yields no profile; null for profiles."""
    return _judged(parse_envelopes(records))


def repaired_changes(rejected: DataFrame) -> DataFrame:
    """Rejected change records, judged anew with the array zsetEntries in place of zSetEntries.

    Only records without usable entries (no_entries, bad_member) can be repaired so.
    """
    fixable = rejected.where(F.col("reason").isin("no_entries", "bad_member")).drop("reason")
    with_text = fixable.withColumn("value_text", utf8_text(F.col("value")))
    twin = with_json_object(with_text, "value_text", schemas.TWIN_ENVELOPE, "twin")
    env = F.when(F.col("twin").isNotNull(), F.col("twin").cast(schemas.ENVELOPE))
    return _judged(twin.withColumn("env", env)).where(F.col("reason").isNull())


def _judged(env: DataFrame) -> DataFrame:
    entries = F.col("env.zSetEntries")
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), "null_value")
              .when(F.col("env").isNull(), "bad_json")
              .when(entries.isNull() | (F.size(entries) == 0), "no_entries")
              .when(F.col("member").isNull(), "bad_member")
              .when(F.col("profile").isNull(), "not_profile")
              .when(F.col("email").isNull(), "no_email")
              .when(F.col("birthDay").isNull(), "no_birthday"))
    return _first_member(env).select("*", reason.alias("reason"), birth_year(F.col("birthDay")).alias("birthYear"))


def change_rejections(records: DataFrame) -> DataFrame:
    """Every change record that yields no profile, with the first failing check."""
    return judged_changes(records).select("partition", "offset", "reason").where(F.col("reason").isNotNull())


def envelope_entries(records: DataFrame) -> DataFrame:
    """One row per zSetEntries entry of every envelope, all positions.

    set_key and member are decoded from base64 (null when that fails);
    score is the lower-case score field as a float.
    """
    env = parse_envelopes(records)
    exploded = env.select("partition", "offset", "timestamp",
                          decode_base64_text(F.col("env.key")).alias("set_key"),
                          F.posexplode(F.col("env.zSetEntries")).alias("pos", "entry"))
    return exploded.select("partition", "offset", "timestamp",
                           F.col("pos").cast("int").alias("pos"), "set_key",
                           decode_base64_text(F.col("entry.element")).alias("member"),
                           F.col("entry.score").alias("score"))


def set_write_census(records: DataFrame) -> DataFrame:
    """Writes per decoded set name (null included): records, entries, memberless records."""
    env = parse_envelopes(records)
    entries = F.col("env.zSetEntries")
    decoded_members = F.transform(entries, lambda e: decode_base64_text(e["element"]))
    has_member = F.exists(decoded_members, lambda m: m.isNotNull())
    per_record = env.select(
        decode_base64_text(F.col("env.key")).alias("set_key"),
        F.coalesce(F.size(entries), F.lit(0)).cast("long").alias("n"),
        F.coalesce(has_member, F.lit(False)).alias("has_member"),
    ).withColumn("n", F.greatest(F.col("n"), F.lit(0)))
    return (per_record.groupBy("set_key")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("n").alias("entries"),
                 F.sum(F.when(~F.col("has_member"), 1).otherwise(0)).cast("long").alias("no_member")))


def multi_member_writes(records: DataFrame) -> DataFrame:
    """Writes with two or more entries; ``hidden`` counts decodable members after the first."""
    env = parse_envelopes(records)
    entries = F.col("env.zSetEntries")
    later = F.slice(entries, 2, F.greatest(F.size(entries) - 1, F.lit(1)))
    hidden = F.size(F.filter(later, lambda e: decode_base64_text(e["element"]).isNotNull()))
    return (env.where(F.size(entries) >= 2)
            .select("partition", "offset",
                    decode_base64_text(F.col("env.key")).alias("set_key"),
                    F.size(entries).cast("int").alias("entries"),
                    hidden.cast("int").alias("hidden")))


def encode_profile_members(profiles: DataFrame) -> DataFrame:
    """Add ``member``: the profile as compact JSON, fields in wire order, nulls left out."""
    return profiles.withColumn("member", F.to_json(F.struct(*PROFILE_FIELDS)))


def encode_envelopes(entries: DataFrame) -> DataFrame:
    """Add ``value``: one change envelope per (set_key, member, score) row.

    The wire layout is written text for text so that the output is byte-exact:
    both array spellings, ``existType`` NONE, ``ch`` and ``incr`` false, base64
    without line breaks, and the score as the shortest float decimal.  A null
    score leaves out the score field of both entries.
    """
    texts = with_float_text(entries, "score", "_score_text")
    score = F.when(F.col("score").isNull(), F.lit("")) \
        .otherwise(F.concat(F.lit(',"score":'), F.col("_score_text")))
    entry = F.concat(F.lit('[{"element":"'), base64_text(F.col("member")), F.lit('"'),
                     score, F.lit("}]"))
    value = F.concat(F.lit('{"key":"'), base64_text(F.col("set_key")),
                     F.lit('","existType":"NONE","ch":false,"incr":false,"zSetEntries":'),
                     entry, F.lit(',"zsetEntries":'), entry, F.lit("}"))
    return texts.withColumn("value", value).drop("_score_text")
