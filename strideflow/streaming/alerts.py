"""Alerts on risk scores above all earlier ones of the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strideflow.operators.scores import rising_scores
from strideflow.streaming.folded import FoldedTable, batches, totals
from strideflow.streaming.state import distinct_risk_stream


def start_risk_alerts(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write alerts under ``out/alerts``, each once and for good.

    Events are held back in Spark's state until event time has passed them by four
    days. Then no earlier event can arrive, and each micro-batch holds events later
    than all before. They are compared with one another and with the highest score
    that earlier micro-batches left for each customer.
    """
    highs = FoldedTable(f"{out}/highs", totals("customer", high="max", events="sum"))

    def compare(batch: DataFrame, number: int) -> None:
        # Written first: the events are read several times, and the stream must not run again for it.
        place = f"{out}/events/batch={number}"
        batch.select("customer", "score", "risk_ts").write.mode("overwrite").parquet(place)
        events = batch.sparkSession.read.schema("customer string, score float, risk_ts timestamp").parquet(place)
        if events.isEmpty():
            return
        rising_scores(events, highs.read(batch.sparkSession, before=number)).write.mode("overwrite").parquet(f"{out}/alerts/batch={number}")
        highs.write(events.groupBy("customer").agg(F.max("score").alias("high"), F.count(F.lit(1)).alias("events")), number)

    return (distinct_risk_stream(records).writeStream.outputMode("append").foreachBatch(compare)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {})).start())


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far: customer, risk_ts, score, previous_high, earlier."""
    schema = "customer string, risk_ts timestamp, score float, previous_high float, earlier long"
    parts = [f"{out}/alerts/batch={n}" for n in batches(spark, f"{out}/alerts")]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
