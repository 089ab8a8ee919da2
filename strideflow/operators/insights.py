"""Questions that combine profiles, assessments and risk scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.functions.text import four_digit_year
from strideflow.functions.timefmt import hour_bucket, seconds_between, utc_date
from strideflow.operators.assessments import FIRST_SCORED
from strideflow.operators.sequence import last_known, running_sum


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def premature_scores(distinct_events: DataFrame, completed: DataFrame) -> DataFrame:
    """Distinct events issued before the customer had four completed assessments.

    Completions and scores of a customer are merged into one time line
    (completions first at equal times) and a running count of completions
    is read at every score, so no completion/score pairs are formed.
    """
    done = completed.select("customer", F.col("completed_at").alias("t"), F.lit(0).alias("kind"),
                            F.lit(None).cast("float").alias("score"))
    scores = distinct_events.select("customer", F.col("risk_ts").alias("t"), F.lit(1).alias("kind"), "score")
    line = done.unionByName(scores)
    counted = running_sum(line, ["customer"], hour_bucket(F.col("t")), ["t", "kind", "score"],
                          F.when(F.col("kind") == 0, 1).otherwise(0), "completed_before")
    return (counted.where((F.col("kind") == 1) & (F.col("completed_before") < FIRST_SCORED))
            .select("customer", F.col("t").alias("risk_ts"), "score",
                    F.col("completed_before").cast("long").alias("completed_before")))


def score_reconciliation(eligible: DataFrame, distinct_events: DataFrame) -> DataFrame:
    """Per customer: eligible assessments, distinct scores received and their difference."""
    e = _count_by(eligible, "customer", "eligible")
    s = _count_by(distinct_events, "customer", "scored")
    out = e.join(s, "customer", "full_outer")
    return out.select("customer",
                      F.coalesce("eligible", F.lit(0)).cast("long").alias("eligible"),
                      F.coalesce("scored", F.lit(0)).cast("long").alias("scored")) \
        .withColumn("difference", F.col("scored") - F.col("eligible"))


def first_score_latency(eligible: DataFrame, valid: DataFrame) -> DataFrame:
    """Time from a customer's fourth completed assessment to their first valid score."""
    fourth = eligible.where(F.col("assessment_no") == FIRST_SCORED) \
        .select("customer", F.col("completed_at").alias("eligible_at"))
    first = valid.groupBy("customer").agg(F.min("risk_ts").alias("first_score_ts"))
    return (fourth.join(first, "customer")
            .select("customer", "eligible_at", "first_score_ts",
                    seconds_between(F.col("first_score_ts"), F.col("eligible_at")).alias("latency_seconds")))


def orphan_step_customers(steps: DataFrame, profile_records: DataFrame) -> DataFrame:
    """Step customers that match the email of no profile record."""
    emails = profile_records.select(F.col("email").alias("customer")).distinct()
    orphans = steps.where(F.col("customer").isNotNull()).join(emails, "customer", "left_anti")
    return orphans.groupBy("customer").agg(
        F.countDistinct("event_id").alias("clicks"),
        F.countDistinct("assessment_id").alias("assessments"))


def customer_scorecard(current: DataFrame, completed: DataFrame, eligible: DataFrame,
                       distinct_events: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per current profile: birth year, assessment counts, scores and latest score."""
    c = _count_by(completed, "customer", "completed").withColumnRenamed("customer", "email")
    e = _count_by(eligible, "customer", "eligible").withColumnRenamed("customer", "email")
    s = _count_by(distinct_events, "customer", "scores").withColumnRenamed("customer", "email")
    lt = latest.select(F.col("customer").alias("email"), F.col("score").alias("latest_score"),
                       F.col("risk_ts").alias("latest_risk_ts"))
    out = (current.select("email", "birthYear")
           .join(c, "email", "left").join(e, "email", "left")
           .join(s, "email", "left").join(lt, "email", "left"))
    return out.select("email", "birthYear",
                      *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("completed", "eligible", "scores")],
                      "latest_score", "latest_risk_ts")


def monthly_risk_by_birth_decade(distinct_events: DataFrame, current: DataFrame) -> DataFrame:
    """Mean distinct-event score per UTC month and birth decade of the customer's current profile."""
    prof = current.select(F.col("email").alias("customer"),
                          four_digit_year(F.col("birthYear")).alias("year")) \
        .where(F.col("year").isNotNull())
    joined = distinct_events.join(prof, "customer")
    return (joined.groupBy(F.trunc(utc_date(F.col("risk_ts")), "month").alias("month"),
                           ((F.col("year") / 10).cast("int") * 10).alias("decade"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg(F.col("score").cast("double")).alias("avg_score")))


def customers_without_scores(current: DataFrame, risk_rows: DataFrame) -> DataFrame:
    """Current profiles whose email names no risk record at all."""
    named = risk_rows.where(F.col("customer").isNotNull()).select(F.col("customer").alias("email")).distinct()
    return current.join(named, "email", "left_anti").select("email", "birthYear", "updated_at")


def unmatched_risk_events(risk_rows: DataFrame, profile_records: DataFrame) -> DataFrame:
    """Risk records whose customer is the email of no profile record."""
    emails = profile_records.select(F.col("email").alias("customer")).distinct()
    return (risk_rows.where(F.col("customer").isNotNull())
            .join(emails, "customer", "left_anti")
            .select("partition", "offset", "customer", "score"))


def scores_before_profile(risk_rows: DataFrame, profile_records: DataFrame) -> DataFrame:
    """Risk records that arrived before the first profile record of their customer."""
    first = profile_records.groupBy(F.col("email").alias("customer")) \
        .agg(F.min("timestamp").alias("profile_ts"))
    joined = risk_rows.where(F.col("customer").isNotNull()).join(first, "customer")
    return (joined.where(F.col("timestamp") < F.col("profile_ts"))
            .select("partition", "offset", "customer", "timestamp", "profile_ts",
                    seconds_between(F.col("profile_ts"), F.col("timestamp")).alias("wait_seconds")))


def cadence_trend(intervals: DataFrame, completed: DataFrame) -> DataFrame:
    """Per customer: the least-squares slope of mean step gap over completion time (per day).

    A rising slope means the customer walks more slowly from one assessment
    to the next.  Built from additive co-moments, so the aggregation is
    partial and a customer with many assessments costs no more than others.
    Customers whose completions share one instant give no row.
    """
    x = F.unix_micros("completed_at") / 86_400_000_000.0
    joined = intervals.join(completed.select("customer", "assessment_id", "completed_at"),
                            ["customer", "assessment_id"])
    agg = (joined.withColumn("x", x)
           .groupBy("customer")
           .agg(F.count(F.lit(1)).alias("assessments"),
                F.avg("mean_gap").alias("mean_gap"),
                F.covar_samp("x", "mean_gap").alias("_cxy"),
                F.var_samp("x").alias("_vxx"),
                F.min("completed_at").alias("first_completed"),
                F.max("completed_at").alias("last_completed")))
    return (agg.where(F.col("first_completed") < F.col("last_completed"))
            .select("customer", "assessments", "mean_gap",
                    (F.col("_cxy") / F.col("_vxx")).alias("gap_slope_per_day"),
                    "first_completed", "last_completed"))


def scored_assessments(completed: DataFrame, distinct_events: DataFrame) -> DataFrame:
    """Each completed assessment with the first score issued after it and before the next one.

    Scores and completions of a customer are merged into one time line and
    each score is attributed to the latest completion at or before it (an
    as-of lookup by hour buckets, no pairs formed); of completions at the same
    instant, to the one with the greatest assessment_id.  Assessments that earned
    no score keep null score columns.
    """
    done = completed.select("customer", "assessment_id", F.col("completed_at").alias("t"),
                            F.lit(0).alias("kind"), F.lit(None).cast("float").alias("score"))
    scores = distinct_events.select("customer", F.lit(None).cast("string").alias("assessment_id"),
                                    F.col("risk_ts").alias("t"), F.lit(1).alias("kind"), "score")
    line = done.unionByName(scores)
    attributed = last_known(line, ["customer"], hour_bucket(F.col("t")), ["t", "kind", "assessment_id"],
                            "assessment_id", "scored_for")
    first = (attributed.where((F.col("kind") == 1) & F.col("scored_for").isNotNull())
             .groupBy("customer", F.col("scored_for").alias("assessment_id"))
             .agg(F.min_by(F.struct("t", "score"), F.struct("t", "score")).alias("_s"),
                  F.count(F.lit(1)).alias("scores")))
    return (completed.join(first, ["customer", "assessment_id"], "left")
            .select("customer", "assessment_id", "started_at", "completed_at",
                    F.col("_s.score").alias("score"), F.col("_s.t").alias("score_ts"),
                    F.coalesce("scores", F.lit(0)).alias("scores")))
