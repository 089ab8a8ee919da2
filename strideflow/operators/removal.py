"""Taking the records of an organisation's customers out of the raw tables.

A customer belongs to the organisation if their email has its domain. A text is
affected if such an address occurs anywhere in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideflow import schemas
from strideflow.functions.codec import decode_base64_text
from strideflow.operators import envelopes, risk

KEPT, REWRITTEN, REMOVED = "kept", "rewritten", "removed"
ENTRY_ARRAYS = ("zSetEntries", "zsetEntries")


def names_domain(text: Column, domain: str) -> Column:
    """Whether a text has an address of the domain, in any ASCII case; false for null.

    Longer domains that begin alike, such as example.network for example.net, are others.
    """
    return F.coalesce(text.rlike(rf"(?i)@\Q{domain}\E(?![A-Za-z0-9.-])"), F.lit(False))


def judged_envelopes(records: DataFrame, domain: str) -> DataFrame:
    """Change records without affected entries, with ``outcome``: kept, rewritten or removed.

    Entries of both arrays go if their member is affected or can't be decoded. A
    record that loses its last entry is removed, as is a value that is no JSON
    object. A rewritten value is compact JSON, with all other fields and their order
    as before; kept values are not touched.
    """
    def clean(entry: Column) -> Column:
        member = decode_base64_text(F.get_json_object(entry, "$.element"))
        return member.isNotNull() & ~names_domain(member, domain)

    # Spark hands out nested JSON in compact form, so the arrays' texts are looked up in the compact form of the value.
    compact = F.get(F.from_json(F.concat(F.lit("["), F.col("value_text"), F.lit("]")), "array<string>"), F.lit(0))
    env = (envelopes.parse_envelopes(records).withColumn("compact", F.when(F.col("env").isNotNull(), compact))
           .withColumn("fields", F.from_json("compact", "map<string, string>")))
    text, before, after = F.col("compact"), F.lit(0), F.lit(0)
    for number, name in enumerate(ENTRY_ARRAYS):
        source, every, good = (f"{part}_{number}" for part in ("source", "every", "good"))
        env = (env.withColumn(source, F.col("fields")[name])
               .withColumn(every, F.coalesce(F.from_json(source, "array<string>"), F.array().cast("array<string>")))
               .withColumn(good, F.filter(every, clean)))
        shorter = F.concat(F.lit("["), F.array_join(good, ","), F.lit("]"))
        text = F.when(F.size(good) < F.size(every), F.replace(text, F.col(source), shorter)).otherwise(text)
        before, after = before + F.size(every), after + F.size(good)
    outcome = (F.when(F.col("value").isNull() | (F.length("value") == 0), KEPT)
               .when(F.col("env").isNull(), REMOVED).when(after == before, KEPT)
               .when(after == 0, REMOVED).otherwise(REWRITTEN))
    value = F.when(outcome == REWRITTEN, text.cast("binary")).otherwise(F.col("value"))
    return env.select(*[value.alias(c) if c == "value" else F.col(c) for c in records.columns], outcome.alias("outcome"))


def assessments_of(clicks: DataFrame, domain: str) -> DataFrame:
    """Distinct ids of the assessments in which an affected customer clicked."""
    return (clicks.where(names_domain(F.col("customer"), domain) & F.col("assessment_id").isNotNull())
            .select("assessment_id").distinct())


def remaining_clicks(clicks: DataFrame, assessments: DataFrame, domain: str) -> DataFrame:
    """Clicks of other customers; those without a customer go with their assessment.

    Only clicks without a customer are joined, so most of the table is not shuffled.
    """
    nameless = clicks.where(F.col("customer").isNull()).join(assessments, "assessment_id", "left_anti")
    return clicks.where(F.col("customer").isNotNull() & ~names_domain(F.col("customer"), domain)).unionByName(nameless)


def remaining_scores(records: DataFrame, domain: str) -> DataFrame:
    """Score records with no affected text in key or value."""
    return records.where(~names_domain(F.col("key").cast("string"), domain) & ~names_domain(F.col("value").cast("string"), domain))


def remaining_assessment_scores(records: DataFrame, assessments: DataFrame, domain: str) -> DataFrame:
    """As :func:`remaining_scores`, and without scores of the given assessments."""
    decoded = risk.decode_risk_records(remaining_scores(records, domain), schemas.ASSESSMENT_SCORE)
    return (decoded.join(assessments, decoded["assessmentId"] == assessments["assessment_id"], "left_anti")
            .select(*records.columns))
