"""The risk graph: risk scores joined to customer profiles on email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.functions.codec import with_float_text
from strideflow.functions.text import four_digit_year
from strideflow.functions.timefmt import utc_year

GRAPH_COLUMNS = ["customer", "score", "email", "birthYear"]


def join_scores_to_profiles(risk: DataFrame, profiles: DataFrame, salt_buckets: int = 1) -> DataFrame:
    """Inner bag join of risk rows to profile rows on customer = email.

    Works on batch and streaming inputs alike; on two streams Spark keeps
    both sides in state without a time bound, so a score matches a profile
    published before or after it.  Equality is exact text; null never
    matches.  Both key columns are kept and no other profile field leaks.

    With ``salt_buckets`` > 1 a customer's risk rows are spread over that
    many join keys (by a hash of the row) and each profile row is repeated
    once per key, so one very active customer no longer lands in a single
    task or state partition.  Every score/profile pair still meets exactly
    once.  Batch joins can rely on adaptive skew splitting instead; stream
    joins cannot.
    """
    if salt_buckets <= 1:
        return risk.join(profiles, risk["customer"] == profiles["email"], "inner")
    salted_risk = risk.withColumn("_salt", F.pmod(F.xxhash64(*risk.columns), F.lit(salt_buckets)))
    salted_profiles = profiles.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
    joined = salted_risk.join(salted_profiles, (salted_risk["customer"] == salted_profiles["email"])
                              & (salted_risk["_salt"] == salted_profiles["_salt"]), "inner")
    return joined.drop(salted_risk["_salt"]).drop(salted_profiles["_salt"])


def graph_rows(risk_rows: DataFrame, profile_rows: DataFrame, salt_buckets: int = 1) -> DataFrame:
    """(customer, score, email, birthYear) for every matching score/profile pair."""
    keep = [c for c in ("customer", "score", "partition", "offset") if c in risk_rows.columns]
    risk = risk_rows.select(*keep)
    profiles = profile_rows.select("email", "birthYear")
    return join_scores_to_profiles(risk, profiles, salt_buckets).select(*GRAPH_COLUMNS)


def keyed_graph_records(rows: DataFrame) -> DataFrame:
    """(key, value) records for the graph topic.

    key is the customer; value is compact JSON with customer, score, email
    and birthYear, every field a JSON string and null fields left out.  The
    score is written as the shortest decimal of the float ("-1.5").
    """
    texts = with_float_text(rows, "score", "_score_text")
    value = F.to_json(F.struct(
        F.col("customer"),
        F.col("_score_text").alias("score"),
        F.col("email"),
        F.col("birthYear"),
    ))
    return texts.select(F.col("customer").cast("string").alias("key"), value.alias("value"))


def by_birth_year(rows: DataFrame) -> DataFrame:
    """Graph totals per birth year: rows, distinct customers, scored rows, mean score."""
    return (rows.where(F.col("birthYear").isNotNull())
            .groupBy("birthYear")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("customer").alias("customers"),
                 F.count("score").alias("scored"),
                 F.avg(F.col("score").cast("double")).alias("avg_score")))


def enrich_with_current_profile(risk_rows: DataFrame, current: DataFrame) -> DataFrame:
    """Each risk record joined to the one current profile of its customer, with age.

    ``age`` is the UTC year of risk_ts minus the birth year, when the birth
    year is four digits and risk_ts is known.  ``current`` has one row per
    email, so the join cannot multiply records.
    """
    prof = current.select("email", "birthYear")
    joined = risk_rows.join(prof, risk_rows["customer"] == prof["email"], "inner")
    age = utc_year(F.col("risk_ts")) - four_digit_year(F.col("birthYear"))
    return joined.select("partition", "offset", "customer", "score", "email", "birthYear",
                         age.cast("int").alias("age"))
