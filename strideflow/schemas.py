"""Payload schemas of the two topics and the transport record layout.

The payload schemas are fixed and applied on read; nothing is inferred.
All fields are nullable.
"""

from pyspark.sql import types as T

# Customer profile, the JSON member of the Customer sorted set.
PROFILE = T.StructType([
    T.StructField("customerName", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("birthDay", T.StringType()),
])

# One sorted-set entry of a change envelope.
ENTRY = T.StructType([
    T.StructField("element", T.StringType()),
    T.StructField("score", T.FloatType()),
])

# Change envelope published for every write to the key-value store.  Feeds
# read only the camel-case array; its lower-case twin serves repairs.
ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("zSetEntries", T.ArrayType(ENTRY)),
])

# The same envelope, read by the lower-case twin of the array.
TWIN_ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("zsetEntries", T.ArrayType(ENTRY)),
])

# Risk-score event.
RISK_EVENT = T.StructType([
    T.StructField("customer", T.StringType()),
    T.StructField("score", T.FloatType()),
    T.StructField("riskDate", T.StringType()),
])

# Risk-score event that names the assessment it belongs to.
ASSESSMENT_SCORE = T.StructType([*RISK_EVENT.fields, T.StructField("assessmentId", T.StringType())])

# Columns of a topic record as a topic scan returns them.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One step click of an assessment.
STEP_EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("customer", T.StringType()),
    T.StructField("assessment_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])
