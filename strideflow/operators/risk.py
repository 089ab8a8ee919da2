"""Decoding, validation and per-customer views of risk-score records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strideflow import schemas
from strideflow.functions.codec import utf8_text, with_json_object
from strideflow.functions.timefmt import hour_bucket, iso_millis_instant, lenient_instant, seconds_between, utc_date
from strideflow.operators.sequence import previous_value

RECORD_COLUMNS = ["partition", "offset", "timestamp"]

# A risk event with every field as text, and the text of a JSON number.
TEXT_EVENT = StructType([StructField(name, StringType()) for name in schemas.RISK_EVENT.names])
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def decode_risk_records(records: DataFrame, schema: StructType = schemas.RISK_EVENT) -> DataFrame:
    """Parse every risk record's JSON value with a fixed schema, of three fields at least.

    One row per record, kept even when the value is null, empty or not JSON
    (customer and score are then null).  Field names match with exact case;
    a quoted or non-numeric score reads as null.  Adds ``customer``,
    ``score``, ``riskDate``, ``value_text`` and ``event`` (the parsed object, null
    if the value is no JSON object) to the transport columns, and further fields
    of the schema.
    """
    text = utf8_text(F.col("value"))
    with_text = records.select("*", text.alias("value_text"))
    return with_json_object(with_text, "value_text", schema, "event").select(
        "*", *(F.col("event")[name].alias(name) for name in schema.names))


def risk_score_feed(records: DataFrame) -> DataFrame:
    """(customer, score) for every risk record, as the console feed prints it."""
    return decode_risk_records(records).select("customer", "score")


def with_risk_ts(decoded: DataFrame) -> DataFrame:
    """Add ``risk_ts``: riskDate read as a UTC instant when it has the exact ISO form."""
    return decoded.withColumn("risk_ts", iso_millis_instant(F.col("riskDate")))


def judged_risk_records(records: DataFrame) -> DataFrame:
    """Every risk record, decoded, with the first reason why it is not a valid event; null for valid ones."""
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), "null_value")
              .when(F.col("event").isNull(), "bad_json")
              .when(F.col("customer").isNull(), "no_customer")
              .when(F.col("score").isNull(), "no_score")
              .when(F.col("risk_ts").isNull(), "bad_date"))
    return with_risk_ts(decode_risk_records(records)).withColumn("reason", reason)


def repaired_risk_records(rejected: DataFrame) -> DataFrame:
    """Rejected risk records that are valid events once score and date are read leniently.

    A quoted score counts if the text is exactly a JSON number. See
    :func:`lenient_instant` for the dates.
    """
    fixable = rejected.where(F.col("reason").isin("no_score", "bad_date")).drop("reason")
    score = F.when(F.col("score").rlike(JSON_NUMBER), F.col("score").try_cast("float"))
    return (decode_risk_records(fixable, TEXT_EVENT)
            .withColumns({"score": score, "risk_ts": lenient_instant(F.col("riskDate"))})
            .where(F.col("customer").isNotNull() & F.col("score").isNotNull() & F.col("risk_ts").isNotNull()))


def valid_risk_events(records: DataFrame) -> DataFrame:
    """Complete risk events: non-null customer and score and an ISO riskDate.

    Resends are kept.  Columns: partition, offset, timestamp, customer,
    score, risk_ts (millisecond precision).
    """
    ev = with_risk_ts(decode_risk_records(records))
    return (ev.where(F.col("customer").isNotNull() & F.col("score").isNotNull()
                     & F.col("risk_ts").isNotNull())
            .select("partition", "offset", "timestamp", "customer", "score", "risk_ts"))


def risk_rejections(records: DataFrame) -> DataFrame:
    """Every risk record that is not a valid event, with the first failing check."""
    return judged_risk_records(records).select("partition", "offset", "reason").where(F.col("reason").isNotNull())


def distinct_risk_events(valid: DataFrame) -> DataFrame:
    """Valid events with equal (customer, score, risk_ts) collapsed to one row.

    Keeps ``copies`` (records carrying the event) and ``first_ts`` (their
    earliest record timestamp).  Map-side partial aggregation collapses the
    resends before the shuffle.
    """
    return (valid.groupBy("customer", "score", "risk_ts")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_ts")))


def key_mismatches(records: DataFrame) -> DataFrame:
    """Records whose transport key is missing or differs from the customer in the value."""
    ev = decode_risk_records(records).withColumn("key_text", F.col("key").cast("string"))
    problem = (F.when(F.col("key").isNull(), "missing_key")
               .when(F.col("key_text") != F.col("customer"), "different_key"))
    return (ev.where(F.col("customer").isNotNull())
            .select("partition", "offset", "customer", "key_text", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def late_events(valid: DataFrame, lateness_seconds: float = 600.0) -> DataFrame:
    """Valid records whose record timestamp trails risk_ts by more than the lateness."""
    delay = seconds_between(F.col("timestamp"), F.col("risk_ts"))
    return (valid.select("partition", "offset", "customer", "risk_ts", "timestamp",
                         delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > F.lit(lateness_seconds)))


def latest_per_customer(valid: DataFrame) -> DataFrame:
    """Each customer's latest valid event (risk_ts, then record time, partition, offset).

    A single grouped aggregation with max_by, partially aggregated before the
    shuffle, so a customer holding a large share of events costs no more
    than any other.
    """
    order = F.struct("risk_ts", "timestamp", "partition", "offset")
    return (valid.groupBy("customer")
            .agg(F.max_by(F.struct("score", "risk_ts"), order).alias("latest"),
                 F.count(F.lit(1)).alias("events"))
            .select("customer", "latest.score", "latest.risk_ts", "events"))


def daily_summary(distinct_events: DataFrame) -> DataFrame:
    """Per UTC day of risk_ts: distinct events, customers and score statistics."""
    return (distinct_events.groupBy(utc_date(F.col("risk_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("customer").alias("customers"),
                 F.avg(F.col("score").cast("double")).alias("avg_score"),
                 F.min("score").alias("min_score"),
                 F.max("score").alias("max_score")))


def score_histogram(distinct_events: DataFrame) -> DataFrame:
    """Distinct events per one-point score bucket (floor of the score)."""
    return (distinct_events.groupBy(F.floor("score").cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("customer").alias("customers")))


def trend_per_customer(distinct_events: DataFrame) -> DataFrame:
    """Least-squares slope of score over time (in days) per customer.

    Computed from additive sums (n, Σx, Σy, Σxy, Σx²) so the aggregation is
    partial and skew-safe; Spark merges the co-moments stably.  Customers whose events share one risk_ts give no row.
    """
    x = F.unix_micros("risk_ts") / 86_400_000_000.0
    y = F.col("score").cast("double")
    agg = (distinct_events.withColumn("x", x).withColumn("y", y)
           .groupBy("customer")
           .agg(F.count(F.lit(1)).alias("events"),
                F.min("risk_ts").alias("first_ts"),
                F.max("risk_ts").alias("last_ts"),
                F.avg("y").alias("mean_score"),
                F.covar_samp("x", "y").alias("cxy"),
                F.var_samp("x").alias("vxx")))
    return (agg.where(F.col("first_ts") < F.col("last_ts"))
            .select("customer", "events",
                    (F.col("cxy") / F.col("vxx")).alias("slope_per_day"),
                    "mean_score", "first_ts", "last_ts"))


def encode_risk_events(events: DataFrame) -> DataFrame:
    """Add ``value``: the risk event as compact JSON (customer, score, riskDate).

    The inverse of :func:`decode_risk_records`; null fields are left out.
    """
    return events.withColumn("value", F.to_json(F.struct("customer", "score", "riskDate")))


def score_changes(distinct_events: DataFrame) -> DataFrame:
    """Each distinct event with the customer's previous score and the change.

    Events are ordered by risk_ts, then score.  The previous event is found
    per hour of risk_ts and carried over hour boundaries, so one customer with
    a large share of events is spread over many tasks.
    """
    prev = previous_value(distinct_events.select("customer", "risk_ts", "score"), ["customer"],
                          hour_bucket(F.col("risk_ts")), ["risk_ts", "score"], "score", "prev_score")
    return prev.select("customer", "risk_ts", "score", "prev_score",
                       (F.col("score").cast("double") - F.col("prev_score").cast("double")).alias("delta"))
