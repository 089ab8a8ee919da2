"""Removing a departing organisation's customers from all raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.config import scratch_dir, work_dir
from strideflow.operators import removal
from strideflow.sources import tables


def remove_domain(spark: SparkSession, base_dir: str, out_dir: str, domain: str) -> DataFrame:
    """Write the four raw tables without the domain's customers to ``out_dir``, a new folder.

    The result has the layout of the input, so every job runs on it as before.
    Returns source, outcome, records: how many input rows of each table were kept,
    rewritten or removed.
    """
    with scratch_dir(spark, "removal") as work:
        clicks = tables.step_events(spark, base_dir)
        removal.assessments_of(clicks, domain).write.parquet(f"{work}/assessments")
        gone = spark.read.parquet(f"{work}/assessments")
        log = removal.judged_envelopes(tables.change_log(spark, base_dir), domain)
        log.where(F.col("outcome") != removal.REMOVED).write.parquet(f"{work}/change_log")
        changes = spark.read.parquet(f"{work}/change_log")
        rewritten = changes.where(F.col("outcome") == removal.REWRITTEN).count()
        remaining = {
            "change_log": changes.drop("outcome"),
            "risk_feed": removal.remaining_scores(tables.risk_feed(spark, base_dir), domain),
            "assessment_scores": removal.remaining_assessment_scores(tables.assessment_scores(spark, base_dir), gone, domain),
            "step_events": removal.remaining_clicks(clicks, gone, domain)}
        account = []
        for name, rows in remaining.items():
            rows.select(*tables.load_table(spark, base_dir, name).columns).write.parquet(tables.table_path(out_dir, name))
            # Row counts come from the files' footers.
            before, after = (tables.load_table(spark, folder, name).count() for folder in (base_dir, out_dir))
            changed = rewritten if name == "change_log" else 0
            account += [(name, removal.KEPT, after - changed), (name, removal.REWRITTEN, changed), (name, removal.REMOVED, before - after)]
    return spark.createDataFrame([row for row in account if row[2]], "source string, outcome string, records long")


def offboard_domain(spark: SparkSession, base_dir: str, domain: str = "example.net") -> DataFrame:
    """The account of removing one domain's customers from the stored tables."""
    return remove_domain(spark, base_dir, work_dir(spark, "offboarded"), domain)
