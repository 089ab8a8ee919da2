"""The profile table, loaded week by week, with a log of what each load changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.config import scratch_dir, work_dir
from strideflow.functions.timefmt import utc_week
from strideflow.operators import envelopes, profiles
from strideflow.operators.upsert import unapplied
from strideflow.sources import tables, versioned

KEEP = 4  # table versions that stay readable


def load_weeks(spark: SparkSession, records: DataFrame, table_dir: str, keep: int = KEEP) -> None:
    """Merge profile records into the table at ``table_dir``, one UTC week after the other.

    Every week is one version, which commits the table, the ids of the applied
    records and the log entry together. So a load that stopped halfway can be
    repeated, and weeks without new records write nothing. Of the versions that
    this run writes, only the newest ``keep`` keep their copy of the table; ids
    and log stay for good, as they grow with the records and not with the loads.
    """
    retention = versioned.Retention(spark, "profiles", keep)
    with scratch_dir(spark, "profile-weeks") as work:
        # Each record is decoded once; a week then reads its own files only.
        (unapplied(records, versioned.read_all(spark, table_dir, "applied"), profiles.RECORD_ID)
         .withColumn("week", utc_week(F.col("timestamp"))).write.partitionBy("week").parquet(work))
        staged = spark.read.schema(f"{_columns(records)}, week date").parquet(work)
        for (week,) in staged.select("week").distinct().sort("week").collect():
            fresh = staged.where(F.col("week").eqNullSafe(F.lit(week))).drop("week")
            state = profiles.fold_profiles_with_changes(versioned.read_latest(spark, table_dir, "profiles"), fresh)
            retention.write_next(table_dir, {
                "profiles": state, "applied": fresh.select(*profiles.RECORD_ID),
                "log": lambda version: _log_entry(spark, version, week)})


def load_change_log(spark: SparkSession, base_dir: str, table_dir: str, keep: int = KEEP) -> None:
    """Bring the profile table at ``table_dir`` up to date with the stored change feed."""
    load_weeks(spark, envelopes.profile_records(tables.change_log(spark, base_dir)), table_dir, keep)


def _columns(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def _log_entry(spark: SparkSession, version: str, week) -> DataFrame:
    """What a load did, from the table and the record ids as written."""
    records = spark.read.parquet(f"{version}/applied").count()
    return spark.read.parquet(f"{version}/profiles").agg(
        F.lit(week).cast("date").alias("week"), F.lit(records).cast("long").alias("records"),
        F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "changed").alias("changed"),
        F.count(F.lit(1)).alias("customers"), F.current_timestamp().alias("loaded_at"))


def load_log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """One row per loaded week. Records that came after their week's load add to its counts."""
    log = versioned.read_all(spark, table_dir, "log")
    return None if log is None else log.groupBy("week").agg(
        *(F.sum(c).alias(c) for c in ("records", "added", "changed")), F.max_by("customers", "loaded_at").alias("customers"))


def weekly_profile_loads(spark: SparkSession, base_dir: str, keep: int = KEEP) -> DataFrame:
    """The log of loading the whole change feed into a new profile table."""
    table_dir = work_dir(spark, "weekly-profiles")
    load_change_log(spark, base_dir, table_dir, keep)
    log = load_log(spark, table_dir)
    return log if log is not None else spark.createDataFrame([], "week date, records long, added long, changed long, customers long")
