"""Keyed tables that a stream keeps current by writing only what each micro-batch changes.

Changes lie under ``changes/batch=N``; every few batches they are folded into one
table ``folded/batch=N``. Readers fold the latest of these with the changes since.
A micro-batch that is repeated after a failure writes its own folders again, so
it counts once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLD_EVERY = 16  # micro-batches


def batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the completely written ``batch=N`` folders, ascending."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = {status.getPath().getName(): status.getPath() for status in fs.listStatus(path)}
    return sorted(int(name.split("=", 1)[1]) for name, place in names.items()
                  if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(place, "_SUCCESS")))


class FoldedTable:
    """``fold`` turns rows of the table and of its changes, all together, into the table."""

    def __init__(self, folder: str, fold: Callable[[DataFrame], DataFrame], every: int = FOLD_EVERY):
        self.folder, self.fold, self.every = folder, fold, every

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The table, or as it was before a micro-batch; None without any changes."""
        earlier = lambda kind: [n for n in batches(spark, f"{self.folder}/{kind}") if before is None or n < before]
        folded = earlier("folded")[-1:]
        since = [n for n in earlier("changes") if not folded or n > folded[0]]
        parts = [f"{self.folder}/folded/batch={n}" for n in folded] + [f"{self.folder}/changes/batch={n}" for n in since]
        return self.fold(reduce(DataFrame.unionByName, [spark.read.parquet(p) for p in parts])) if parts else None

    def write(self, changes: DataFrame, batch: int) -> None:
        """Store the changes of a micro-batch."""
        spark = changes.sparkSession
        changes.write.mode("overwrite").parquet(f"{self.folder}/changes/batch={batch}")
        last = max([n for n in batches(spark, f"{self.folder}/folded") if n < batch], default=-1)
        if sum(last < n <= batch for n in batches(spark, f"{self.folder}/changes")) >= self.every:
            self.read(spark, before=batch + 1).write.mode("overwrite").parquet(f"{self.folder}/folded/batch={batch}")


def totals(*keys: str, **columns: str) -> Callable[[DataFrame], DataFrame]:
    """A fold by ``keys`` that combines each further column by the named aggregate (sum, max)."""
    return lambda rows: rows.groupBy(*keys).agg(*(getattr(F, how)(c).alias(c) for c, how in columns.items()))
