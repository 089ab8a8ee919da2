"""Idempotent keyed upserts: keep the latest record per key, count each record once.

The table state is two DataFrames: ``state`` (one row per key with the
winning record's values, its order columns and a record count) and
``ledger`` (the ids of records already applied).  Applying a batch skips
records found in the ledger, so replays and resends leave the table as it
was, and batches may arrive in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unapplied(records: DataFrame, ledger: DataFrame | None, record_id: Sequence[str]) -> DataFrame:
    """The records whose ids are not in the ledger, each id once."""
    fresh = records.dropDuplicates(list(record_id))
    return fresh if ledger is None else fresh.join(ledger, list(record_id), "left_anti")


def fold_latest(state: DataFrame | None, fresh: DataFrame, key: str, order: Sequence[str],
                values: Sequence[str], count_name: str) -> DataFrame:
    """The state after records that it does not hold yet.

    The latest record by ``order`` wins per ``key`` and replaces the
    previous values as a whole; ``count_name`` counts the records per key.
    Both steps are grouped aggregations with map-side combining.
    """
    payload = F.struct(*values, *order)
    delta = (fresh.groupBy(key)
             .agg(F.max_by(payload, F.struct(*order)).alias("_rec"), F.count(F.lit(1)).alias(count_name)))
    if state is not None:
        old = state.select(key, payload.alias("_rec"), count_name)
        delta = (old.unionByName(delta).groupBy(key)
                 .agg(F.max_by("_rec", F.struct(*[F.col("_rec")[c] for c in order])).alias("_rec"),
                      F.sum(count_name).alias(count_name)))
    return delta.select(key, *[F.col("_rec")[c].alias(c) for c in (*values, *order)],
                        F.col(count_name).cast("long").alias(count_name))


def upsert_latest(state: DataFrame | None, ledger: DataFrame | None, records: DataFrame,
                  key: str, order: Sequence[str], values: Sequence[str],
                  record_id: Sequence[str], count_name: str) -> tuple[DataFrame, DataFrame]:
    """Merge ``records`` into ``state``, skipping applied ones; return the new state and ledger."""
    fresh = unapplied(records, ledger, record_id)
    applied = fresh.select(*record_id)
    return (fold_latest(state, fresh, key, order, values, count_name),
            applied if ledger is None else ledger.unionByName(applied))
