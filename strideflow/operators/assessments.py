"""Assessments built from step clicks.

A click is a step_events row with customer, assessment_id and ts present;
rows repeating an event_id are copies and count once.  An assessment is one
(customer, assessment_id); its clicks are ordered by ts, then event_id.
Thirty clicks complete an assessment, and from the fourth completed
assessment on each one earns a risk score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideflow.functions.timefmt import hour_bucket, seconds_between, utc_date
from strideflow.operators.sequence import max_before, number_within

ASSESSMENT = ["customer", "assessment_id"]
STEPS_TO_COMPLETE = 30
FIRST_SCORED = 4
CLICKS_PER_TASK = 100_000  # about; bounds the memory that a task sorts in


def clicks(steps: DataFrame, dedupe: bool = True) -> DataFrame:
    """Attributable, timed clicks, hash-partitioned by assessment.

    The one shuffle on (customer, assessment_id) also serves the
    de-duplication (copies share their assessment) and every later
    per-assessment window or aggregation.  It has as many partitions as the
    number of clicks asks for, so that larger tables make more tasks, not larger ones.
    """
    parts = steps.count() // CLICKS_PER_TASK + 1
    count = [parts] if parts > 1 else []  # Spark deals out small tables itself
    c = steps.where(F.col("customer").isNotNull() & F.col("assessment_id").isNotNull()
                    & F.col("ts").isNotNull()).repartition(*count, *ASSESSMENT)
    return c.dropDuplicates([*ASSESSMENT, "event_id"]) if dedupe else c


def ordered_clicks(steps: DataFrame, dedupe: bool = True) -> DataFrame:
    """Clicks with ``step`` (1-based position) and ``prev_ts`` within their assessment."""
    w = Window.partitionBy(*ASSESSMENT).orderBy("ts", "event_id")
    return (clicks(steps, dedupe)
            .withColumn("step", F.row_number().over(w))
            .withColumn("prev_ts", F.lag("ts").over(w)))


def assessment_summary(steps: DataFrame, counted: bool = True) -> DataFrame:
    """One row per assessment: clicks, first and last click, completed or abandoned.

    Distinct event ids are counted after one shuffle on the assessment key,
    in as many tasks as the clicks ask for. Without ``counted``, clicks and
    status are left out, and clicks collapse before a small shuffle.
    """
    times = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    if not counted:
        c = steps.where(F.col("customer").isNotNull() & F.col("assessment_id").isNotNull()
                        & F.col("ts").isNotNull())
        return c.groupBy(*ASSESSMENT).agg(*times)
    agg = clicks(steps, dedupe=False).groupBy(*ASSESSMENT).agg(F.countDistinct("event_id").alias("clicks"), *times)
    status = F.when(F.col("clicks") >= STEPS_TO_COMPLETE, "completed").otherwise("abandoned")
    return agg.withColumn("status", status)


def completed_assessments(steps: DataFrame, dedupe: bool = True) -> DataFrame:
    """Assessments that reached their 30th click: started_at and completed_at.

    Later clicks are ignored; double taps count like any click.
    """
    first30 = ordered_clicks(steps, dedupe).where(F.col("step") <= STEPS_TO_COMPLETE)
    agg = first30.groupBy(*ASSESSMENT).agg(F.count(F.lit(1)).alias("n"),
                                           F.min("ts").alias("started_at"),
                                           F.max("ts").alias("completed_at"))
    return agg.where(F.col("n") == STEPS_TO_COMPLETE).drop("n")


def eligible_assessments(completed: DataFrame) -> DataFrame:
    """The fourth and later completed assessments of each customer, numbered.

    Numbering runs by completed_at, then assessment_id.  The count runs per
    day of completion and carries over between days, so a customer with a
    large share of all assessments is spread over many tasks.
    """
    numbered = number_within(completed, ["customer"], hour_bucket(F.col("completed_at")),
                             ["completed_at", "assessment_id"], "assessment_no")
    return (numbered.where(F.col("assessment_no") >= FIRST_SCORED)
            .select(*ASSESSMENT, "started_at", "completed_at",
                    F.col("assessment_no").cast("int").alias("assessment_no")))


def abandonment_by_customer(summary: DataFrame) -> DataFrame:
    """Per customer: assessments, abandoned ones and the abandonment rate."""
    return (summary.groupBy("customer")
            .agg(F.count(F.lit(1)).alias("assessments"),
                 F.sum(F.when(F.col("status") == "abandoned", 1).otherwise(0)).cast("long").alias("abandoned"))
            .withColumn("abandonment_rate", F.col("abandoned") / F.col("assessments")))


def step_intervals(steps: DataFrame) -> DataFrame:
    """Cadence of each completed assessment from the 29 gaps of its first 30 clicks."""
    oc = ordered_clicks(steps).where(F.col("step") <= STEPS_TO_COMPLETE)
    gaps = oc.withColumn("gap", seconds_between(F.col("ts"), F.col("prev_ts")))
    agg = gaps.groupBy(*ASSESSMENT).agg(
        F.count(F.lit(1)).alias("n"),
        seconds_between(F.max("ts"), F.min("ts")).alias("duration_seconds"),
        F.avg("gap").alias("mean_gap"),
        F.stddev_samp("gap").alias("stddev_gap"),
        F.max("gap").alias("max_gap"))
    return agg.where(F.col("n") == STEPS_TO_COMPLETE).drop("n")


def double_taps(steps: DataFrame, gap_ms: float = 250.0) -> DataFrame:
    """Clicks that follow the previous click of their assessment within ``gap_ms``."""
    oc = ordered_clicks(steps)
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1000.0
    return (oc.where(F.col("prev_ts").isNotNull())
            .select("event_id", *ASSESSMENT, "ts", gap.alias("gap_ms"))
            .where(F.col("gap_ms") <= F.lit(gap_ms)))


def daily_activity(steps: DataFrame, summary: DataFrame, completed: DataFrame) -> DataFrame:
    """Per UTC day: assessments started, assessments completed, customers clicking."""
    started = summary.groupBy(utc_date(F.col("first_ts")).alias("day")).agg(F.count(F.lit(1)).alias("started"))
    done = completed.groupBy(utc_date(F.col("completed_at")).alias("day")).agg(F.count(F.lit(1)).alias("completed"))
    c = steps.where(F.col("customer").isNotNull() & F.col("assessment_id").isNotNull()
                    & F.col("ts").isNotNull())
    active = c.groupBy(utc_date(F.col("ts")).alias("day")).agg(F.countDistinct("customer").alias("customers"))
    out = started.join(done, "day", "full_outer").join(active, "day", "full_outer")
    return out.select("day", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                               for n in ("started", "completed", "customers")])


def customer_history(summary: DataFrame, eligible: DataFrame) -> DataFrame:
    """Per customer: assessments started, completed, abandoned, eligible; first and last click."""
    per = summary.groupBy("customer").agg(
        F.count(F.lit(1)).alias("assessments"),
        F.sum(F.when(F.col("status") == "completed", 1).otherwise(0)).cast("long").alias("completed"),
        F.sum(F.when(F.col("status") == "abandoned", 1).otherwise(0)).cast("long").alias("abandoned"),
        F.min("first_ts").alias("first_click"),
        F.max("last_ts").alias("last_click"))
    elig = eligible.groupBy("customer").agg(F.count(F.lit(1)).alias("eligible"))
    return (per.join(elig, "customer", "left")
            .select("customer", "assessments", "completed", "abandoned",
                    F.coalesce("eligible", F.lit(0)).cast("long").alias("eligible"),
                    "first_click", "last_click"))


def dedupe_steps(steps: DataFrame) -> DataFrame:
    """One row per event_id with the number of copies. Copies are identical rows, so
    grouping by all columns needs no sort."""
    return steps.groupBy("event_id", *ASSESSMENT, "ts", "received_at").agg(F.count(F.lit(1)).alias("copies"))


def late_steps(steps: DataFrame, lateness_seconds: float = 600.0) -> DataFrame:
    """Clicks received more than the lateness after they happened, one per event_id."""
    delay = seconds_between(F.col("received_at"), F.col("ts"))
    late = (steps.where(F.col("ts").isNotNull())
            .select("event_id", *ASSESSMENT, "ts", "received_at", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > F.lit(lateness_seconds)))
    return late.dropDuplicates(["event_id"])


def step_fault(max_delay_seconds: float = 30 * 86400.0) -> Column:
    """The first reason why a click cannot be attributed or timed; null for sound ones."""
    delay = seconds_between(F.col("received_at"), F.col("ts"))
    return (F.when(F.col("customer").isNull(), "no_customer")
            .when(F.col("assessment_id").isNull(), "no_assessment")
            .when(F.col("ts").isNull(), "no_ts")
            .when(F.col("ts") > F.col("received_at"), "future_ts")
            .when(delay > F.lit(max_delay_seconds), "stale_ts"))


def step_rejections(steps: DataFrame, max_delay_seconds: float = 30 * 86400.0) -> DataFrame:
    """Clicks that cannot be attributed or timed, one per event_id, with the first reason."""
    return (steps.select("event_id", step_fault(max_delay_seconds).alias("reason"))
            .where(F.col("reason").isNotNull()).dropDuplicates(["event_id"]))


def clicks_histogram(summary: DataFrame) -> DataFrame:
    """Number of assessments per click count."""
    return summary.groupBy("clicks").agg(F.count(F.lit(1)).alias("assessments"))


def concurrent_assessments(summary: DataFrame) -> DataFrame:
    """Assessments that began while an earlier one of the same customer was still running.

    Assessments are ordered by first_ts, then assessment_id; running_until is
    the latest last_ts among the earlier ones.
    """
    scanned = max_before(summary, ["customer"], hour_bucket(F.col("first_ts")),
                         ["first_ts", "assessment_id"], "last_ts", "running_until")
    return (scanned.where(F.col("first_ts") < F.col("running_until"))
            .select(*ASSESSMENT, "first_ts", "running_until"))


def fresh_clicks(steps: DataFrame, max_delay_seconds: float = 30 * 86400.0) -> DataFrame:
    """Clicks received no more than ``max_delay_seconds`` after they happened."""
    c = steps.where(F.col("customer").isNotNull() & F.col("assessment_id").isNotNull()
                    & F.col("ts").isNotNull())
    return c.where(seconds_between(F.col("received_at"), F.col("ts")) <= F.lit(max_delay_seconds))
