"""Vectors in blocks: many rows packed into one, so that numpy works on matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192  # vectors in a block, about
QUERY_ROWS = 512  # queries in a block, about


def dimension(vectors: DataFrame) -> int:
    """The usual number of components; 0 without vectors."""
    return vectors.where("embedding is not null").agg(F.mode(F.size("embedding"), True)).first()[0] or 0


def usable(vectors: DataFrame, size: int, zero: bool = True) -> DataFrame:
    """(vec_id, embedding as doubles) of the rows that can be compared: ``size``
    components, none null or not finite, and not all zero unless ``zero``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where((F.size("embedding") == size) & finite & F.col("vec_id").isNotNull())
    return rows if zero else rows.where(F.exists("embedding", lambda x: x != 0))


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def packed(rows: DataFrame, keys: list[str], size: int, prefix: str) -> DataFrame:
    """One row for each value of ``keys`` with its ids and vectors as bytes, in
    order of id. The keys must keep groups to about a block."""
    kinds = dict(rows.dtypes)
    ids, data = f"{prefix}_ids", f"{prefix}_data"

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        return pa.table({
            **{k: table.column(k)[:1] for k in keys},
            ids: pa.array([table.column("vec_id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
            data: pa.array([matrix(table.column("embedding"), size).tobytes()], pa.binary())})

    schema = ", ".join([*(f"{k} {kinds[k]}" for k in keys), f"{ids} binary", f"{data} binary"])
    return rows.groupBy(*keys).applyInArrow(pack, schema)


def unpack(ids: pa.Scalar, data: pa.Scalar, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids.as_py(), np.int64), np.frombuffer(data.as_py(), np.float64).reshape(-1, size)


def best_of_each(found: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each query_id with their rank from 1."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order, "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
