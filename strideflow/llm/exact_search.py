"""Exact search for the largest inner products with a vector-approximation file.

Each component is quantised to one of 256 cells. A scan of the cells bounds the
score of every vector from both sides; the vectors themselves are then read in
order of their upper bounds, until no bound can reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.llm import vectors as V

CELLS = 256
READ = 256  # vectors read at once
SCAN = 32  # queries whose bounds are held at once
AREAS = 128  # groups of blocks at most; each gets one copy of all queries


class ApproximationFile:
    """Cells of the rows of an integer matrix, and the matrix."""

    def __init__(self, exact: np.ndarray):
        self.exact = exact
        self.low = exact.min(0)
        self.width = (exact.max(0) - self.low) // CELLS + 1
        self.cells = ((exact - self.low) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(lowest, highest) score of each query with each row."""
        q = queries.astype(np.float64)
        corner = (q * self.width) @ self.cells.T.astype(np.float64) + (q @ self.low.astype(np.float64))[:, None]
        slack = (self.width - 1).astype(np.float64)
        margin = 1e-9 * (np.abs(q) @ np.abs(self.exact).max(0).astype(np.float64))[:, None] + 1e-6
        return (corner + (np.minimum(q, 0) @ slack)[:, None] - margin,
                corner + (np.maximum(q, 0) @ slack)[:, None] + margin)

    def search(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray, own: int,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, score) of the k best rows but ``own``, ties to smaller ids."""
        others = np.flatnonzero(ids != own)
        least = np.partition(low[others], len(others) - k)[len(others) - k] if len(others) > k else -np.inf
        order = others[high[others] >= least]
        order = order[np.argsort(-high[order], kind="stable")]
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(order), READ):
            if len(scores) >= k and high[order[at]] < scores[k - 1]:
                break
            part = order[at:at + READ]
            rows = np.append(rows, part)
            scores = np.append(scores, self.exact[part] @ query)
            best = np.lexsort((ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
        return rows, scores


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int) -> DataFrame:
    """For each query, the ``k`` rows with the largest inner product.

    Both inputs have vec_id and embedding. Components are turned into the
    integers floor(scale * x), so scores are exact (they must fit 64 bits). Rows
    with the query's vec_id are no results of it; other rows that repeat a vec_id
    are results of their own. Of queries that repeat a vec_id, the one with the
    smallest vector is answered. Rows that are null, have a null or
    non-finite component or an unusual number of components take no part.
    Output: query_id, rank (from 1), vec_id, score; ties to the smaller vec_id.
    """
    size = V.dimension(vectors)
    rows, asked = V.usable(vectors, size), V.usable(queries, size)
    blocks = rows.count() // V.BLOCK_ROWS + 1
    data = V.packed(rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), ["block"], size, "row")
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    groups = asked.count() // V.QUERY_ROWS + 1
    questions = V.packed(asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups))), ["part"], size, "query")
    # Copies of the queries for every block would grow with the square of the table. The merge join keeps
    # them out of the driver: judged by the size of the queries alone, Spark may broadcast all copies.
    areas = min(blocks, AREAS)
    data = data.withColumn("area", F.col("block") % areas)
    everywhere = questions.withColumn("area", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(areas - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, values = V.unpack(batch.column("row_ids")[i], batch.column("row_data")[i], size)
                names, asked = V.unpack(batch.column("query_ids")[i], batch.column("query_data")[i], size)
                file = ApproximationFile(np.floor(values * scale).astype(np.int64))
                asked = np.floor(asked * scale).astype(np.int64)
                found = []
                for at in range(0, len(names), SCAN):
                    low, high = file.bounds(asked[at:at + SCAN])
                    for j, (a, b) in enumerate(zip(low, high), at):
                        best, scores = file.search(asked[j], a, b, ids, names[j], k)
                        found.append((np.full(len(best), names[j]), ids[best], scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["query_id", "vec_id", "score"])

    found = data.join(everywhere.hint("merge"), "area").select("row_ids", "row_data", "query_ids", "query_data").mapInArrow(
        search, "query_id long, vec_id long, score long")
    return V.best_of_each(found, [F.desc("score")], k)
