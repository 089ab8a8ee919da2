"""The live risk graph: both topics as streams, joined without a time bound.

Decoded profiles and risk events are exposed as named views, the join is
written in SQL over those views, and the joined rows are published as keyed
JSON to the graph topic and, optionally, printed to the console.  Offsets
and join state live in the checkpoint, so a restart resumes exactly where
the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strideflow.operators import envelopes, graph, risk
from strideflow.sources.sinks import TopicSink, start_console_sink, start_topic_sink
from strideflow.streaming.folded import FoldedTable, totals

PROFILE_VIEW = "customer_profiles_stream"
RISK_VIEW = "customer_risk_stream"

# Salted join over the views: each risk row carries one of ``salts`` join keys
# (from its record coordinates) and each profile row is repeated once per key.
GRAPH_SQL = """
SELECT r.customer, r.score, p.email, p.birthYear
FROM (SELECT customer, score, pmod(xxhash64(partition, offset), {salts}) AS salt FROM {risk}) r
JOIN (SELECT email, birthYear, explode(sequence(0, {salts} - 1)) AS salt FROM {profiles}) p
  ON r.customer = p.email AND r.salt = p.salt
"""

# Risk rows spread over this many join keys in the stream join, so that one
# very active customer does not sit in a single state partition.
STREAM_SALTS = 8


def register_views(spark: SparkSession, change_records: DataFrame, risk_records: DataFrame) -> None:
    """Expose decoded profiles (email, birthYear) and risk rows (customer, score) to SQL."""
    envelopes.birth_year_feed(change_records).createOrReplaceTempView(PROFILE_VIEW)
    (risk.decode_risk_records(risk_records).select("partition", "offset", "customer", "score")
     .createOrReplaceTempView(RISK_VIEW))


def graph_stream(spark: SparkSession, change_records: DataFrame, risk_records: DataFrame,
                 salts: int = STREAM_SALTS) -> DataFrame:
    """The joined graph rows as a (streaming) DataFrame, via the named views."""
    register_views(spark, change_records, risk_records)
    return spark.sql(GRAPH_SQL.format(salts=int(salts), risk=RISK_VIEW, profiles=PROFILE_VIEW))


def start_graph_feed(spark: SparkSession, change_records: DataFrame, risk_records: DataFrame,
                     sink: TopicSink, checkpoint: str, console: bool = False,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the graph feed: publish keyed JSON to ``sink`` and optionally print every row.

    Both sinks are started before anyone waits on them; each has its own
    checkpoint (and its own join state) under ``checkpoint``.  Wait with
    ``spark.streams.awaitAnyTermination()`` or on the returned queries.
    """
    rows = graph_stream(spark, change_records, risk_records)
    queries = [start_topic_sink(graph.keyed_graph_records(rows), sink, f"{checkpoint}/topic", trigger)]
    if console:
        queries.append(start_console_sink(graph.keyed_graph_records(rows), truncate=False,
                                          checkpoint=f"{checkpoint}/console", trigger=trigger))
    return queries


def start_live_by_birth_year(spark: SparkSession, change_records: DataFrame, risk_records: DataFrame,
                             table_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-birth-year graph totals current after every micro-batch.

    The stream-stream join runs in Spark's state store. What a micro-batch adds to
    the totals, and the customers that it names first for a birth year, are written
    as changes under ``table_dir``; see ``birth_year_totals``.
    """
    known, sums = _known_customers(table_dir), _birth_year_sums(table_dir)
    key = ["birthYear", "customer"]

    def add(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        place = f"{table_dir}/added/batch={number}"
        (batch.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.count("score").alias("scored"),
                                 F.sum(F.col("score").cast("double")).alias("score_sum"))
         .write.mode("overwrite").parquet(place))
        added, before = session.read.parquet(place), known.read(session, before=number)
        new = added.select(*key) if before is None else added.select(*key).join(before, key, "left_anti")
        known.write(new, number)
        first = session.read.parquet(f"{known.folder}/changes/batch={number}").withColumn("first", F.lit(1))
        sums.write(added.join(first, key, "left").groupBy("birthYear").agg(
            F.sum("rows").alias("rows"), F.count("first").alias("customers"), F.sum("scored").alias("scored"),
            F.sum("score_sum").alias("score_sum")), number)

    rows = graph_stream(spark, change_records, risk_records)
    return (rows.writeStream.outputMode("append").foreachBatch(add)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {})).start())


def _known_customers(table_dir: str) -> FoldedTable:
    return FoldedTable(f"{table_dir}/customers", DataFrame.distinct)


def _birth_year_sums(table_dir: str) -> FoldedTable:
    return FoldedTable(f"{table_dir}/totals", totals("birthYear", rows="sum", customers="sum", scored="sum", score_sum="sum"))


def birth_year_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live totals as of the last micro-batch: birthYear, rows, customers, scored, avg_score."""
    sums = _birth_year_sums(table_dir).read(spark)
    if sums is None:
        return spark.createDataFrame([], "birthYear string, rows bigint, customers bigint, scored bigint, avg_score double")
    # Rows without a birth year (null) are no part of the graph.
    return sums.where(F.col("birthYear").isNotNull()).select(
        "birthYear", "rows", "customers", "scored", F.try_divide("score_sum", "scored").alias("avg_score"))
