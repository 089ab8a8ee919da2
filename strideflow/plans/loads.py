"""Loading the raw tables into clean ones, with every input row accounted for."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.config import work_dir
from strideflow.operators import assessments, envelopes, risk
from strideflow.sources import tables, versioned

RECORD = ["topic", "partition", "offset"]
LOADED, REPEAT = "loaded", "repeat"

# Clean table: its source, what tells rows of the source apart, and the columns it keeps.
CLEAN_TABLES = {
    "profiles": ("change_log", RECORD, ["timestamp", *envelopes.PROFILE_FIELDS, "birthYear"]),
    "risk_events": ("risk_feed", RECORD, ["timestamp", "customer", "score", "risk_ts"]),
    "clicks": ("step_events", ["event_id"], ["customer", "assessment_id", "ts", "received_at"]),
}


def _judged(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The rows of a clean table's source, decoded, with their outcome: loaded or a reason.

    Clicks that share an event_id are one row, with the number of its copies.
    """
    if name == "clicks":
        rows, fault = assessments.dedupe_steps(tables.step_events(spark, base_dir)), assessments.step_fault()
    else:
        judge, read = ((envelopes.judged_changes, tables.change_log) if name == "profiles"
                       else (risk.judged_risk_records, tables.risk_feed))
        rows, fault = judge(read(spark, base_dir)).withColumn("copies", F.lit(1).cast("long")), F.col("reason")
    return rows.withColumn("outcome", F.coalesce(fault, F.lit(LOADED)))


def load_clean_tables(spark: SparkSession, base_dir: str, table_dir: str, names: Iterable[str] = CLEAN_TABLES) -> DataFrame:
    """Load the sources of the named clean tables, all by default, and count the outcomes.

    Each load commits clean and quarantine tables together, as a new version below
    ``table_dir``, with only the rows that no earlier load has put into either
    table. So a load that stopped halfway can be repeated, and loading the same
    input again writes nothing. Returns source, outcome, records: how the rows of
    this input were judged, whether they are new or not.
    """
    counts, parts, new = [], {}, False
    work = work_dir(spark, "clean-load")
    for name in names:
        judged = _judged(spark, base_dir, name)
        source, ids, columns = CLEAN_TABLES[name]
        kept = judged.select(*ids, *columns, *(["value"] if "value" in judged.columns else []), "outcome", "copies")
        kept.write.parquet(f"{work}/{name}", compression=versioned.COMPRESSION)
        rows = spark.read.schema(kept.schema).parquet(f"{work}/{name}")
        counts.append(rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("records")).select(F.lit(source).alias("source"), "outcome", "records"))
        counts.append(rows.agg(F.sum(F.col("copies") - 1).alias("records")).where(F.col("records") > 0)
                      .select(F.lit(source).alias("source"), F.lit(REPEAT).alias("outcome"), "records"))
        for part in (name, f"{name}_quarantine"):
            if (earlier := versioned.read_all(spark, table_dir, part)) is not None:
                rows = rows.join(earlier.select(*ids), ids, "left_anti")
        new = new or not rows.isEmpty()
        good = F.col("outcome") == LOADED
        parts[name] = rows.where(good).select(*ids, *columns)
        rejected = [*ids, "timestamp", "value"] if "value" in rows.columns else [*ids, *columns]
        parts[f"{name}_quarantine"] = rows.where(~good).select(*rejected, F.col("outcome").alias("reason"))
    if new:
        versioned.write_next(spark, table_dir, parts)
    return reduce(DataFrame.union, counts)


def clean_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """One load of all sources into new tables, with its account of the input."""
    return load_clean_tables(spark, base_dir, work_dir(spark, "clean-tables"))
