"""Ordered scans within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends a whole group to one
task.  Here each group is first split into order-preserving buckets (for
example whole days of an event time), the scan runs per bucket, and a small
per-bucket summary carries the running state across bucket boundaries.
The result equals the plain window; the largest task holds one bucket of
one group instead of the whole group.

For ranks over a group that has no natural bucket (a sorted set's members),
:func:`rank_within` range-partitions on the full sort key and combines
per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideflow.config import checkpoint_root

_B = "_bucket"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _once(df: DataFrame) -> DataFrame:
    """The rows as a checkpoint in the shared folder. Both a scan and its summary
    read them, and Spark would compute them for each."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def running_sum(df: DataFrame, keys: Sequence[str], bucket: Column,
                order: Sequence[str | Column], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows up to and including this one.

    ``bucket`` must not decrease along ``order`` within a key (for example the
    day of the leading order column).
    """
    b = _once(df).withColumn(_B, bucket).withColumn("_v", value)
    w_local = (Window.partitionBy(*keys, _B).orderBy(*_cols(order))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.withColumn("_local", F.sum("_v").over(w_local))
    # The bucket total is the running value at the bucket's last row.
    per_bucket = local.groupBy(*keys, _B).agg(
        F.max_by("_local", F.struct(*_cols(order), F.col("_local"))).alias("_n"))
    w_prev = (Window.partitionBy(*keys).orderBy(_B)
              .rowsBetween(Window.unboundedPreceding, -1))
    prefix = per_bucket.select(*keys, _B, F.coalesce(F.sum("_n").over(w_prev), F.lit(0)).alias("_before"))
    return (local.join(prefix, [*keys, _B])
            .withColumn(out, F.col("_before") + F.col("_local"))
            .drop(_B, "_v", "_local", "_before"))


def number_within(df: DataFrame, keys: Sequence[str], bucket: Column,
                  order: Sequence[str | Column], out: str) -> DataFrame:
    """Add ``out``: 1-based position of the row within its key along ``order``."""
    return running_sum(df, keys, bucket, order, F.lit(1), out)


def max_before(df: DataFrame, keys: Sequence[str], bucket: Column,
               order: Sequence[str | Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the key (null for the first)."""
    b = _once(df).withColumn(_B, bucket)
    w_local = (Window.partitionBy(*keys, _B).orderBy(*_cols(order))
               .rowsBetween(Window.unboundedPreceding, -1))
    local = b.withColumn("_local", F.max(value).over(w_local))
    per_bucket = local.groupBy(*keys, _B).agg(F.max(F.greatest(F.col(value), F.col("_local"))).alias("_m"))
    w_prev = (Window.partitionBy(*keys).orderBy(_B)
              .rowsBetween(Window.unboundedPreceding, -1))
    prefix = per_bucket.select(*keys, _B, F.max("_m").over(w_prev).alias("_before"))
    return (local.join(prefix, [*keys, _B])
            .withColumn(out, F.greatest("_before", "_local"))
            .drop(_B, "_local", "_before"))


def previous_value(df: DataFrame, keys: Sequence[str], bucket: Column,
                   order: Sequence[str | Column], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row just before this one in its key (null for the first)."""
    b = _once(df).withColumn(_B, bucket)
    w_local = Window.partitionBy(*keys, _B).orderBy(*_cols(order))
    local = (b.withColumn("_local", F.lag(value).over(w_local))
             .withColumn("_first", F.row_number().over(w_local) == 1))
    order_struct = F.struct(*_cols(order))
    per_bucket = local.groupBy(*keys, _B).agg(
        F.max_by(F.col(value), F.struct(*_cols(order), F.col("_first"))).alias("_last"))
    w_prev = Window.partitionBy(*keys).orderBy(_B)
    prefix = per_bucket.select(*keys, _B, F.lag("_last").over(w_prev).alias("_before"))
    return (local.join(prefix, [*keys, _B])
            .withColumn(out, F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_local")))
            .drop(_B, "_local", "_first", "_before"))


def rank_within(df: DataFrame, key: str, order: Sequence[Column], out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: 0-based rank of each row within ``key`` along ``order``.

    Rows are range-partitioned on (key, order), so one key may span many
    tasks.  Each row is tagged with its partition and position, the tags are
    fixed by a checkpoint in the shared checkpoint folder, and a rank is the
    row's position within its partition plus the key's row count in earlier
    partitions.  ``order`` must make rows unique within a key.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, F.col(key), *order)
              .sortWithinPartitions(F.col(key), *order))
    tagged = ranged.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    per_part = tagged.groupBy(key, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                              F.min("_mid").alias("_start"))
    w_prev = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(key, "_pid", "_start",
                              F.coalesce(F.sum("_n").over(w_prev), F.lit(0)).alias("_before"))
    return (tagged.join(offsets, [key, "_pid"])
            .withColumn(out, (F.col("_before") + F.col("_mid") - F.col("_start")).cast("long"))
            .drop("_pid", "_mid", "_start", "_before"))


def last_known(df: DataFrame, keys: Sequence[str], bucket: Column,
               order: Sequence[str | Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row within its key.

    This is an as-of lookup on one merged time line: rows carrying a value
    and rows asking for one are unioned, and the value is carried forward
    per bucket and then across buckets, without pairing rows.
    """
    b = _once(df).withColumn(_B, bucket)
    w_local = (Window.partitionBy(*keys, _B).orderBy(*_cols(order))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.withColumn("_local", F.last(value, ignorenulls=True).over(w_local))
    valued = F.when(F.col(value).isNotNull(), F.struct(*_cols(order), F.col("_local")))
    per_bucket = local.groupBy(*keys, _B).agg(F.max_by(F.col(value), valued).alias("_last"))
    w_prev = (Window.partitionBy(*keys).orderBy(_B)
              .rowsBetween(Window.unboundedPreceding, -1))
    prefix = per_bucket.select(*keys, _B, F.last("_last", ignorenulls=True).over(w_prev).alias("_before"))
    return (local.join(prefix, [*keys, _B])
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_before")))
            .drop(_B, "_local", "_before"))
