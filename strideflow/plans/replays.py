"""Loading rejected records after all, once their fault is repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.config import scratch_dir, work_dir
from strideflow.operators import envelopes, graph, risk
from strideflow.plans.loads import CLEAN_TABLES, RECORD, load_clean_tables
from strideflow.sources import versioned

REPAIRS = {"profiles": envelopes.repaired_changes, "risk_events": risk.repaired_risk_records}
REPLAYED = "source string, topic string, partition int, offset long, customer string, score float, risk_ts timestamp, birthYear string"


def quarantined(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """The rejected records of a clean table's source that no replay has loaded."""
    rejected = versioned.read_all(spark, table_dir, f"{name}_quarantine")
    done = versioned.read_all(spark, table_dir, "replayed")
    if done is None:
        return rejected
    return rejected.join(done.where(F.col("source") == CLEAN_TABLES[name][0]).select(*RECORD), RECORD, "left_anti")


def replay_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repair what can be repaired in the quarantine of ``table_dir`` and load it.

    The repaired events and profiles, the note that they left the quarantine and
    the graph records that they add (part "graph", key and value) are committed
    together. So a repeated replay adds nothing. Returns every record replayed so far.
    """
    with scratch_dir(spark, "replay") as work:
        fresh, clean = {}, {}
        for name, repair in REPAIRS.items():
            source, ids, columns = CLEAN_TABLES[name]
            repair(quarantined(spark, table_dir, name)).select(*ids, *columns).write.parquet(f"{work}/{name}")
            fresh[name] = spark.read.parquet(f"{work}/{name}")
            clean[name] = versioned.read_all(spark, table_dir, name)
        if not all(rows.isEmpty() for rows in fresh.values()):
            versioned.write_next(spark, table_dir, {
                **fresh, "graph": _graph_records(fresh, clean),
                "replayed": _replayed("risk_events", fresh).unionByName(_replayed("profiles", fresh))})
    done = versioned.read_all(spark, table_dir, "replayed")
    return spark.createDataFrame([], REPLAYED) if done is None else done


def _replayed(name: str, fresh: dict[str, DataFrame]) -> DataFrame:
    event = name == "risk_events"
    return fresh[name].select(
        F.lit(CLEAN_TABLES[name][0]).alias("source"), *RECORD, F.col("customer" if event else "email").alias("customer"),
        (F.col("score") if event else F.lit(None).cast("float")).alias("score"),
        (F.col("risk_ts") if event else F.lit(None).cast("timestamp")).alias("risk_ts"),
        (F.lit(None).cast("string") if event else F.col("birthYear")).alias("birthYear"))


def _graph_records(fresh: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Graph records with a repaired event or a repaired profile, each pair once."""
    every_profile = clean["profiles"].unionByName(fresh["profiles"])
    return graph.keyed_graph_records(graph.graph_rows(fresh["risk_events"], every_profile)
                                     .unionByName(graph.graph_rows(clean["risk_events"], fresh["profiles"])))


def quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load profiles and risk events into new tables, then replay what was rejected."""
    table_dir = work_dir(spark, "replayed-tables")
    load_clean_tables(spark, base_dir, table_dir, REPAIRS)
    return replay_quarantine(spark, table_dir).select("source", "partition", "offset", "customer", "score", "risk_ts", "birthYear")
