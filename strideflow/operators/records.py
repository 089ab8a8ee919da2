"""Record-level checks of the two topics: resends, disorder and offset coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.functions.timefmt import seconds_between
from strideflow.operators.sequence import max_before


def dedupe_change_log(records: DataFrame) -> DataFrame:
    """One row per distinct non-null value: its earliest record and the number of copies.

    Copies are combined map-side, so even a value resent many times costs one
    small row per task before the shuffle.
    """
    order = F.struct("timestamp", "partition", "offset")
    return (records.where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("_first.partition").alias("partition"),
                    F.col("_first.offset").alias("offset"),
                    F.col("_first.timestamp").alias("timestamp"), "copies"))


def timestamp_disorder(records: DataFrame, offsets_per_bucket: int = 1_000_000) -> DataFrame:
    """Records whose timestamp is behind the latest timestamp of a lower offset in the partition.

    A topic partition can hold a large share of all records, so the running
    maximum is computed per block of ``offsets_per_bucket`` offsets and
    carried across blocks.
    """
    bucket = F.floor(F.col("offset") / F.lit(offsets_per_bucket))
    scanned = max_before(records.select("topic", "partition", "offset", "timestamp"),
                         ["topic", "partition"], bucket, ["offset"], "timestamp", "_high")
    return (scanned.where(F.col("timestamp") < F.col("_high"))
            .select("partition", "offset", "timestamp",
                    seconds_between(F.col("_high"), F.col("timestamp")).alias("behind_seconds")))


def offset_ranges(*topics: DataFrame) -> DataFrame:
    """Per (topic, partition): record count, offset range, gaps and record-time range."""
    cols = ["topic", "partition", "offset", "timestamp"]
    union = topics[0].select(*cols)
    for t in topics[1:]:
        union = union.unionByName(t.select(*cols))
    agg = union.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    return agg.select("topic", "partition", "records", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
                      "first_ts", "last_ts")
