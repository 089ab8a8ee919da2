"""Approximate nearest neighbours with an adaptive dimension scan.

Vectors are dealt to lists around trained centres, and a query looks into the
lists nearest to it. There, vectors are rotated at random and kept by blocks of
columns: after each block, a hypothesis test on the partial distance gives up
the vectors that are almost surely too far away. The few that are left are
measured exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.llm import vectors as V

SAMPLE_ROWS = 20_000  # rows that the lists are fitted on, about
MOST_LISTS = 1024
ROUNDS = 8  # of k-means
TRIALS = 400  # sampled queries that the number of probed lists is fitted on
COVERED = 0.97  # share of true neighbours that the probed lists must hold in the sample
COLUMNS = 16  # in a block
CAUTION = 2.1  # of the test: larger values give up fewer vectors


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


@dataclass
class ListIndex:
    centres: np.ndarray
    probes: int
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, k: int) -> ListIndex:
        """k-means on the sample; probes: as many lists as hold COVERED of the
        neighbours of sampled queries."""
        rng = np.random.default_rng(7)
        centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)].copy()
        for _ in range(ROUNDS):
            home = _squares(sample, centres).argmin(1)
            counts = np.bincount(home, minlength=len(centres))
            for d in range(sample.shape[1]):
                sums = np.bincount(home, sample[:, d], len(centres))
                centres[counts > 0, d] = sums[counts > 0] / counts[counts > 0]
        home = _squares(sample, centres).argmin(1)
        asked = sample[rng.choice(len(sample), min(TRIALS, len(sample)), replace=False)]
        near = np.argsort(_squares(asked, sample), 1, kind="stable")[:, 1:k + 1]
        turn = np.argsort(np.argsort(_squares(asked, centres), 1), 1)  # when each list is probed
        needed = np.sort(np.take_along_axis(turn, home[near], 1).ravel())
        probes = int(needed[int(np.ceil(COVERED * len(needed))) - 1]) + 1 if len(needed) else 1
        rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
        return cls(centres, probes, rotation)

    def home(self, rows: np.ndarray) -> list[np.ndarray]:
        """The list that each row belongs to."""
        return list(_squares(rows, self.centres).argmin(1).astype(np.int32)[:, None])

    def probed(self, rows: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """The lists to search for each row, nearest first: ``probes`` of them, or
        as many more as it takes to hold ``least`` vectors."""
        order = np.argsort(_squares(rows, self.centres), 1, kind="stable").astype(np.int32)
        counts = np.maximum((np.cumsum(sizes[order], 1) < least).sum(1) + 1, self.probes)
        return [lists[:count] for lists, count in zip(order, counts)]


class ColumnBlocks:
    """One part of a list: the vectors, and their rotation by blocks of columns."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, rotation: np.ndarray):
        self.ids, self.rows = ids, rows
        turned = rows @ rotation
        self.blocks = [np.ascontiguousarray(turned[:, a:a + COLUMNS]) for a in range(0, turned.shape[1], COLUMNS)]

    def search(self, query: np.ndarray, turned: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, distances) of the k nearest rows but ``own``, nearest first; fewer
        only if there are no more."""
        alive = np.flatnonzero(self.ids != own)
        size, first = len(query), alive[:4 * k]
        measured = ((self.rows[first] - query) ** 2).sum(1)
        first = first[np.argsort(measured, kind="stable")[:k]]
        reach = np.sort(measured)[k - 1] if len(first) == k else np.inf
        partial = np.zeros(len(alive))
        for b, block in enumerate(self.blocks):
            away = block[alive] - turned[b * COLUMNS:(b + 1) * COLUMNS]
            partial += np.einsum("ij,ij->i", away, away)
            seen = min((b + 1) * COLUMNS, size)
            slack = (1 + CAUTION / np.sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
            kept = partial <= reach * seen / size * slack + 1e-12
            alive, partial = alive[kept], partial[kept]
        alive = np.union1d(alive, first)  # the test may have given up some of these
        exact = np.sqrt(((self.rows[alive] - query) ** 2).sum(1))
        best = np.lexsort((self.ids[alive], exact))[:k]
        return self.ids[alive[best]], exact[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """For each query, ``k`` rows that are about the nearest by Euclidean distance,
    or all if there are fewer.

    Both inputs have vec_id and embedding. The lists are fitted on about
    ``sample_rows`` rows chosen by a hash of vec_id; every row is indexed. Rows
    that are null, all zero, have a null or non-finite component or an unusual
    number of components take no part; a row is no result of its own query.
    Output: query_id, rank (from 1), vec_id, score (the exact distance).
    """
    size = V.dimension(vectors)
    rows, asked = V.usable(vectors, size, zero=False), V.usable(queries, size, zero=False)
    steps = 1 << 20
    # A query's own rows are no results, so the lists must hold these besides k others.
    total, copies = rows.groupBy("vec_id").count().agg(F.sum("count"), F.max("count")).first()
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    chosen = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(steps)) * F.lit(total) <= sample_rows * steps)
    sample = np.array([r["embedding"] for r in chosen.orderBy("vec_id").toLocalIterator()]).reshape(-1, size)
    if not len(sample):
        sample = np.array([rows.first()["embedding"]])
    index = ListIndex.fit(sample, min(MOST_LISTS, int(total ** 0.5) // 2 + 1), k)
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def dealt(lists_of: Callable[[ListIndex, np.ndarray], list[np.ndarray]]):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = lists_of(shared.value, V.matrix(batch.column("embedding"), size))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))],
                                                 names=["vec_id", "embedding", "lists"])
        return deal

    schema = "vec_id long, embedding array<double>, lists array<int>"
    listed = rows.mapInArrow(dealt(ListIndex.home), schema).select("vec_id", "embedding", F.col("lists")[0].alias("list"))
    sizes = np.zeros(len(index.centres), np.int64)
    for name, held in listed.groupBy("list").count().collect():  # MOST_LISTS at most
        sizes[name] = held
    parts = F.create_map(*(F.lit(x) for name in np.flatnonzero(sizes).tolist() for x in (name, int(sizes[name]) // V.BLOCK_ROWS + 1)))
    data = V.packed(listed.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts[F.col("list")])), ["list", "part"], size, "row")
    groups = asked.count() // V.QUERY_ROWS + 1
    questions = V.packed(
        asked.mapInArrow(dealt(lambda index, points: index.probed(points, sizes, k + copies)), schema).select("vec_id", "embedding", F.explode("lists").alias("list"))
        .withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups))), ["list", "group"], size, "query")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = shared.value.rotation
        for batch in batches:
            for i in range(batch.num_rows):
                block = ColumnBlocks(*V.unpack(batch.column("row_ids")[i], batch.column("row_data")[i], size), rotation)
                names, points = V.unpack(batch.column("query_ids")[i], batch.column("query_data")[i], size)
                found = [(np.full(len(ids), name), ids, away) for name, point, turned in zip(names, points, points @ rotation)
                         for ids, away in [block.search(point, turned, name, k)]]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["query_id", "vec_id", "score"])

    found = data.join(questions, "list").select("row_ids", "row_data", "query_ids", "query_data").mapInArrow(
        search, "query_id long, vec_id long, score double")
    return V.best_of_each(found, ["score"], k)
