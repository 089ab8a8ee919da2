"""Risk scores by assessment, by person and among peers.

Scores of the newer producer name their assessment (``assessmentId``); those of
the risk feed are attributed by time.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideflow import schemas
from strideflow.functions.text import email_norm, four_digit_year
from strideflow.functions.timefmt import hour_bucket, seconds_between, utc_date
from strideflow.operators import risk
from strideflow.operators.assessments import ASSESSMENT, STEPS_TO_COMPLETE, step_fault
from strideflow.operators.profiles import CHANGE_ORDER
from strideflow.operators.sequence import last_known, max_before, previous_value, running_sum


def decode_assessment_scores(records: DataFrame) -> DataFrame:
    """Parse score records with their ``assessmentId``; see ``risk.decode_risk_records``."""
    return risk.decode_risk_records(records, schemas.ASSESSMENT_SCORE)


def valid_assessment_scores(records: DataFrame) -> DataFrame:
    """(assessment_id, customer, score, risk_ts) of the records that have all four."""
    decoded = risk.with_risk_ts(decode_assessment_scores(records))
    return decoded.select(F.col("assessmentId").alias("assessment_id"), "customer", "score", "risk_ts").na.drop()


def current_scores(valid: DataFrame) -> DataFrame:
    """The score in force of each assessment: the latest, and the greatest of equally late ones."""
    return (valid.groupBy("assessment_id").agg(F.max(F.struct("risk_ts", "score")).alias("last"))
            .select("assessment_id", "last.score", "last.risk_ts"))


def score_per_assessment(eligible: DataFrame, valid: DataFrame) -> DataFrame:
    """Each eligible assessment with its score in force, null if it has none."""
    return eligible.join(current_scores(valid), "assessment_id", "left").select(
        *ASSESSMENT, "assessment_no", "completed_at", "score", "risk_ts")


def score_delivery_trace(eligible: DataFrame, decoded: DataFrame, profile_records: DataFrame) -> DataFrame:
    """How far the score of each eligible assessment got: missing, unscored (no
    customer or score), unmatched (no profile) or delivered."""
    emails = profile_records.select(F.col("email").alias("customer"), F.lit(True).alias("known")).distinct()
    reached = (F.when(F.col("customer").isNull() | F.col("score").isNull(), 0)
               .when(F.col("known").isNull(), 1).otherwise(2))
    per_assessment = (decoded.where(F.col("assessmentId").isNotNull()).select("assessmentId", "customer", "score")
                      .join(emails, "customer", "left")
                      .groupBy(F.col("assessmentId").alias("assessment_id"))
                      .agg(F.count(F.lit(1)).alias("records"), F.max(reached).alias("reached")))
    stages = F.array(*map(F.lit, ("unscored", "unmatched", "delivered")))
    return eligible.join(per_assessment, "assessment_id", "left").select(
        *ASSESSMENT, "completed_at", F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce(F.get(stages, F.col("reached")), F.lit("missing")).alias("stage"))


def score_corrections(valid: DataFrame, current_profiles: DataFrame) -> DataFrame:
    """Scores that a later one of the same assessment replaced by another value, for
    customers whom the graph shows."""
    new = current_scores(valid).select("assessment_id", F.col("score").alias("new_score"))
    shown = current_profiles.select(F.col("email").alias("customer"), "birthYear")
    return (valid.distinct().join(new, "assessment_id").where(F.col("score") != F.col("new_score"))
            .join(shown, "customer")
            .select("assessment_id", "customer", "risk_ts", "score", "new_score", "birthYear"))


def risk_vs_cadence(distinct_events: DataFrame, completed: DataFrame) -> DataFrame:
    """Per customer, the correlation of scores with the step cadence of the
    assessment that each score follows.

    Scores and completions are merged into one time line, and the latest cadence
    is carried forward to the scores. Of completions at the same instant the one
    with the greatest assessment_id counts.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    cadence = seconds_between(F.col("completed_at"), F.col("started_at")) / (STEPS_TO_COMPLETE - 1)
    done = completed.select("customer", F.col("completed_at").alias("t"), F.lit(0).alias("kind"), "assessment_id",
                            cadence.alias("cadence"), nothing("double").alias("score"))
    scores = distinct_events.select("customer", F.col("risk_ts").alias("t"), F.lit(1).alias("kind"), nothing("string").alias("assessment_id"),
                                    nothing("double").alias("cadence"), F.col("score").cast("double").alias("score"))
    line = last_known(done.unionByName(scores), ["customer"], hour_bucket(F.col("t")), ["t", "kind", "assessment_id", "score"],
                      "cadence", "followed")
    varies = (F.min("score") < F.max("score")) & (F.min("followed") < F.max("followed"))
    correlation = F.try_divide(F.covar_samp("score", "followed"), F.stddev_samp("score") * F.stddev_samp("followed"))
    return (line.where((F.col("kind") == 1) & F.col("followed").isNotNull()).groupBy("customer")
            .agg(F.count(F.lit(1)).alias("events"), F.when(varies, correlation).alias("correlation")))


def peer_standing(current_profiles: DataFrame, latest: DataFrame) -> DataFrame:
    """The latest score of each customer among those of customers born in the same year.

    Ranks with ties come from running counts over the distinct scores of a year,
    so that a birth year of any size is never sorted in one task.
    """
    # Adding zero turns -0.0 into 0.0, which compares as its equal.
    people = (current_profiles.where(four_digit_year(F.col("birthYear")).isNotNull()).select("email", "birthYear")
              .join(latest.select(F.col("customer").alias("email"), "score"), "email")
              .withColumn("value", F.col("score") + F.lit(0).cast("float")))
    counts = people.groupBy("birthYear", "value").agg(F.count(F.lit(1)).alias("equal"))
    upto = running_sum(counts, ["birthYear"], F.floor("value"), ["value"], F.col("equal"), "upto")
    peers = counts.groupBy("birthYear").agg(F.sum("equal").alias("peers"))
    lower = F.col("upto") - F.col("equal")
    return people.join(upto.join(peers, "birthYear"), ["birthYear", "value"]).select(
        "email", "birthYear", "score", "peers", lower.alias("lower"),
        F.when(F.col("peers") > 1, lower / (F.col("peers") - 1)).alias("standing"))


def person_graph(distinct_events: DataFrame, profile_records: DataFrame, clusters: DataFrame) -> DataFrame:
    """Risk events by person: emails that differ in case and white space, or share a
    phone, belong to one person."""
    norm = email_norm(F.col("email")).alias("norm")
    latest = profile_records.groupBy(norm).agg(F.max_by("birthYear", F.struct(*CHANGE_ORDER)).alias("birthYear"))
    people = clusters.groupBy(norm).agg(F.min("cluster_id").alias("person"))
    return (distinct_events.withColumn("norm", email_norm(F.col("customer"))).join(people.join(latest, "norm"), "norm")
            .select("customer", "risk_ts", "score", "person", "birthYear"))


def research_dataset(scored: DataFrame, intervals: DataFrame, current_profiles: DataFrame, secret: str, k: int) -> DataFrame:
    """Scored assessments with their cadence, without personal data.

    Customers become keyed digests. A birth year is shown only if at least ``k``
    customers of the dataset have it.
    """
    years = current_profiles.where(four_digit_year(F.col("birthYear")).isNotNull()).select(F.col("email").alias("customer"), "birthYear")
    rows = scored.where(F.col("score").isNotNull()).join(intervals, ASSESSMENT).join(years, "customer", "left")
    common = (rows.select("customer", "birthYear").distinct().groupBy("birthYear").agg(F.count(F.lit(1)).alias("people"))
              .where(F.col("people") >= k).select("birthYear", F.col("birthYear").alias("shown")))
    return rows.join(common, "birthYear", "left").select(
        F.sha2(F.concat(F.lit(secret), "customer"), 256).alias("person"), "assessment_no", F.col("shown").alias("birthYear"),
        "mean_gap", "stddev_gap", "max_gap", "score")


def silent_customers(steps: DataFrame, current_profiles: DataFrame, as_of: str | None = None) -> DataFrame:
    """Customers whose last active day is longer ago than any earlier pause.

    ``as_of`` (yyyy-mm-dd) is by default the latest day with a click. Days are
    distinct per customer before they are ordered, so a customer has as many rows
    there as days.
    """
    days = steps.where(step_fault().isNull()).select("customer", utc_date(F.col("ts")).alias("day")).distinct()
    end = F.lit(as_of or days.agg(F.max("day")).first()[0]).cast("date")
    pause = F.date_diff("day", F.lag("day").over(Window.partitionBy("customer").orderBy("day")))
    quiet = (days.where(F.col("day") <= end).withColumn("pause", pause).groupBy("customer")
             .agg(F.max("day").alias("last_day"), F.max("pause").alias("longest_gap"))
             .withColumn("silent_days", F.date_diff(end, "last_day"))
             .where(F.col("silent_days") > F.col("longest_gap")))
    contacts = current_profiles.select(F.col("email").alias("customer"), "customerName", "phone")
    return quiet.join(contacts, "customer", "left").select(
        "customer", "last_day", "silent_days", "longest_gap", "customerName", "phone")


def forecast_next_score(distinct_events: DataFrame, as_of: str) -> DataFrame:
    """A forecast of each customer's next score from the scores before ``as_of``.

    A linear model of the last score and the mean of all scores is fitted to the
    latest past score of every customer with at least two, from the scores before
    it. Without such a customer the last score is the forecast.
    """
    past = distinct_events.where(F.col("risk_ts") < F.lit(as_of).cast("timestamp")).groupBy("customer", "risk_ts").agg(
        F.max("score").alias("score"))
    ordered = previous_value(past, ["customer"], hour_bucket(F.col("risk_ts")), ["risk_ts"], "score", "before")
    people = ordered.groupBy("customer").agg(
        F.max_by(F.struct("score", "before"), "risk_ts").alias("latest"), F.count(F.lit(1)).alias("n"),
        F.sum(F.col("score").cast("double")).alias("total")).select(
        "customer", "latest.*", "n", "total")
    last, known = F.col("score").cast("double"), F.col("n") > 1
    learn = people.where(known).select(F.col("before").cast("double").alias("last"), ((F.col("total") - last) / (F.col("n") - 1)).alias("mean"),
                                       last.alias("label"))
    ask = people.select("customer", F.col("score").alias("last_score"), last.alias("last"), (F.col("total") / F.col("n")).alias("mean"))
    if learn.isEmpty():
        return ask.select("customer", "last_score", F.col("last").alias("forecast"))
    features = VectorAssembler(inputCols=["last", "mean"], outputCol="features")
    fitted = LinearRegression(regParam=1e-3, solver="normal").fit(features.transform(learn))
    return fitted.transform(features.transform(ask)).select("customer", "last_score", F.col("prediction").alias("forecast"))


def rising_scores(distinct_events: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Events whose score is above all scores of the customer's strictly earlier events.

    ``known`` has the highest score and the number of events before all of these:
    customer, high, events. Events of one instant don't count for each other.
    """
    hour = hour_bucket(F.col("risk_ts"))
    instants = distinct_events.groupBy("customer", "risk_ts").agg(F.max("score").alias("top"), F.count(F.lit(1)).alias("n"))
    highs = max_before(instants, ["customer"], hour, ["risk_ts"], "top", "before")
    counted = running_sum(highs, ["customer"], hour, ["risk_ts"], F.col("n"), "upto")
    high, events = F.col("before"), F.col("upto") - F.col("n")
    if known is not None:
        counted = counted.join(known, "customer", "left")
        high, events = F.greatest(high, "high"), events + F.coalesce("events", F.lit(0))
    earlier = counted.select("customer", "risk_ts", high.alias("previous_high"), events.alias("earlier"))
    return (distinct_events.join(earlier, ["customer", "risk_ts"]).where(F.col("score") > F.col("previous_high"))
            .select("customer", "risk_ts", "score", "previous_high", "earlier"))
