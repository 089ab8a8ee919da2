"""Exact Jaccard join of documents on their word shingles.

Jaccard distance is a metric, and unrelated documents are all at distance 1
from each other, so documents themselves cannot serve as the first pivots.
Single shingles do: each document belongs to the cells of its rarest shingles,
as many as guarantee that linked documents meet in one. Most texts have enough
shingles that nobody shares, and belong to no cell at all. Documents connected
by common cells form a region.

Within a region documents are the pivots. A large region is first compared with
one central document; what is linked with it needs no links among itself, and
only the rest meets the whole region, in blocks. Within a block each document
belongs to the cell of its nearest pivot, the triangle inequality tells which
other cells it may have a link in, and cells are joined in the same way until
they are small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.llm.tables import written
from strideflow.llm.textbytes import mix, shingles, text_slices
from strideflow.operators.components import connected_components

PARCEL_BYTES = 4 << 20  # text of the documents whose shingles are counted together
RANGE_BYTES = 6 << 20  # text whose shingles fall in one range of hashes, about a million
UNIT_SHINGLES = 250_000  # shingles of a block of a region
SENT_IDS = 4_000_000  # document ids sent to every executor at most, 32 MB
CELL = 64  # documents compared without further pivots
PIVOTS = 8
_U = np.uint64


def _meet(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Link all ids of a key to the smallest: (links a, links b, distinct keys, their smallest ids)."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    least = ids[first][np.cumsum(first) - 1] if len(keys) else ids
    linked = least != ids
    pairs = np.unique(np.stack([ids[linked], least[linked]], 1), axis=0)
    return pairs[:, 0], pairs[:, 1], keys[first], ids[first]


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each linked node to the smallest node that it is connected to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        for end in (x, y, label[x], label[y]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _parcel_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts of a parcel, and the bounds of each text's."""
    hashes, sizes = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
    for _, _, raw, offsets in text_slices(texts):
        found, bounds = shingles(raw, offsets, width)
        hashes.append(found)
        sizes.append(np.diff(bounds))
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)


def _rarest(hashes: np.ndarray, bounds: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    """Which shingles are pivots: so many of each set's rarest that two sets with
    ``percent`` similarity have one in common. ``rarity`` must be the same
    wherever a shingle occurs; 0 marks one that no other document has."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, rarity, owner))
    place = np.empty(len(hashes), np.int64)
    place[order] = np.arange(len(hashes)) - bounds[:-1][owner]
    return (place <= sizes[owner] - (sizes[owner] * percent + 99) // 100) & (rarity > 0)


def _sketches(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (kind, doc_id, other, n) of three kinds: "set" has a hash of the
    document's set and its size, "link" two documents with a common pivot, and
    "pivot" a pivot and a document that has it.

    How many documents have a shingle is counted over all of them: parcels of
    documents send their shingles to ranges of hashes, which answer with counts.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parcels = size // PARCEL_BYTES + 1
    bits = max((size // RANGE_BYTES).bit_length(), 1)
    texts = documents.withColumn("parcel", F.pmod(F.xxhash64("doc_id"), F.lit(parcels)))

    def ask(parcel: pa.Table) -> pa.Table:
        values, counts = np.unique(_parcel_shingles(parcel.column("text"), width)[0], return_counts=True)
        edges = np.searchsorted(values >> _U(64 - bits), np.arange((1 << bits) + 1, dtype=_U))
        used = np.flatnonzero(np.diff(edges))
        # 24 bits in a range nearly always tell shingles apart; a mix-up only makes one look less rare.
        short = (values >> _U(40 - bits)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
        few = np.minimum(counts, 255).astype(np.uint8)
        return pa.table({
            "parcel": pa.array(np.full(len(used), parcel.column("parcel")[0].as_py()), pa.int64()), "range": pa.array(used, pa.int64()),
            "shingles": pa.array([short[edges[i]:edges[i + 1]].tobytes() for i in used], pa.binary()),
            "counts": pa.array([few[edges[i]:edges[i + 1]].tobytes() for i in used], pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        three = np.frombuffer(b"".join(asked.column("shingles").to_pylist()), np.uint8).reshape(-1, 3).astype(np.uint32)
        counts = np.frombuffer(b"".join(asked.column("counts").to_pylist()), np.uint8)
        _, at = np.unique(three[:, 0] | three[:, 1] << 8 | three[:, 2] << 16, return_inverse=True)
        known = np.minimum(np.round(8 * np.log2(np.bincount(at, counts))), 255).astype(np.uint8)[at]
        edges = np.concatenate([[0], np.cumsum([len(c) for c in asked.column("counts").to_pylist()])])
        return pa.table({"parcel": asked.column("parcel"), "range": asked.column("range"),
                         "rarity": pa.array([known[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())})

    def choose(parcel: pa.Table, answers: pa.Table) -> pa.Table:
        ids = parcel.column("doc_id").to_numpy()
        hashes, bounds = _parcel_shingles(parcel.column("text"), width)
        rarity = np.frombuffer(b"".join(answers.sort_by("range").column("rarity").to_pylist()), np.uint8)
        rarity = rarity[np.unique(hashes, return_inverse=True)[1]]
        total = np.zeros(len(hashes) + 1, _U)
        np.cumsum(mix(hashes ^ _U(0x5555)), out=total[1:])
        sizes = np.diff(bounds)
        whole = mix(total[bounds[1:]] - total[bounds[:-1]] + sizes.astype(_U)).view(np.int64)
        pivot = _rarest(hashes, bounds, rarity, percent)
        a, b, keys, least = _meet(hashes[pivot], np.repeat(ids, sizes)[pivot])
        a, b = stars(a, b)
        return pa.table({
            "kind": pa.array(["set"] * len(ids) + ["link"] * len(a) + ["pivot"] * len(keys), pa.string()),
            "doc_id": np.concatenate([ids, a, least]).astype(np.int64),
            "other": np.concatenate([whole, b, keys.view(np.int64)]).astype(np.int64),
            "n": np.concatenate([sizes, np.zeros(len(a) + len(keys), np.int64)])})

    asked = texts.groupBy("parcel").applyInArrow(ask, "parcel long, range long, shingles binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(answer, "parcel long, range long, rarity binary")
    chosen = texts.groupBy("parcel").cogroup(answers.groupBy("parcel")).applyInArrow(
        choose, "kind string, doc_id long, other long, n long")
    return written(chosen, "sketches")


class Region:
    """Sets of documents, compared by counting what they share."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.percent, self.reach = percent, 1 - percent / 100 + 1e-9
        values, self.numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.distinct = len(values)
        self.links: list[tuple[int, int]] = []

    def common(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """How many shingles each of ``rows`` shares with each pivot."""
        at = np.concatenate([np.arange(self.bounds[r], self.bounds[r + 1]) for r in rows])
        numbers = self.numbers[at]
        place = np.repeat(np.arange(len(rows)), self.sizes[rows])
        out, has = np.empty((len(pivots), len(rows)), np.int64), np.zeros(self.distinct, bool)
        for k, p in enumerate(pivots):
            own = self.numbers[self.bounds[p]:self.bounds[p + 1]]
            has[own] = True
            out[k] = np.bincount(place[has[numbers]], minlength=len(rows))
            has[own] = False
        return out

    def compare(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Distances of the pivots to all rows; notes the links among them."""
        shared = self.common(rows, pivots)
        union = self.sizes[pivots][:, None] + self.sizes[rows] - shared
        for k, j in zip(*np.nonzero((100 * shared >= self.percent * union) & (pivots[:, None] != rows))):
            self.links.append((int(pivots[k]), int(rows[j])))
        return 1 - shared / union

    def join(self, rows: np.ndarray) -> None:
        """Find the links among ``rows``."""
        if len(rows) > CELL:
            chosen = rows[np.linspace(0, len(rows) - 1, PIVOTS).astype(int)]
            away = self.compare(rows, chosen)
            window = away <= away.min(0) + 2 * self.reach  # a linked document's nearest pivot is no farther
            if window.sum() < 0.7 * PIVOTS / 2 * len(rows) and window.sum(1).max() < 0.7 * len(rows):
                for cell in window:
                    self.join(rows[cell])
                return
        for at in range(0, len(rows), CELL):  # no pivot tells these apart
            self.compare(rows[at:], rows[at:at + CELL])


def similar_documents(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Group documents that are linked by similar texts.

    Words are runs without ASCII white space, with A-Z lower-cased; a document's
    set has its distinct shingles of ``width`` words, or its whole word sequence
    if that is shorter. Two documents are linked if the intersection of their
    sets has at least ``percent`` % of the union's size. Null texts and texts
    without words have an empty set and no links. doc_id must be an integer
    without repeats. Output: doc_id, n_shingles, component_id (the smallest
    doc_id that links lead to, its own included).
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    sketches = _sketches(rows, width, percent)
    # Equal sets count as one document, the one with the smallest id.
    known = sketches.where("kind = 'set'").select("doc_id", F.col("other").alias("whole"), "n")
    classes = known.where("n > 0").groupBy("whole", "n").agg(F.min("doc_id").alias("first"))
    pivots = sketches.where("kind = 'pivot'").select("doc_id", F.col("other").alias("pivot"))
    least = pivots.groupBy("pivot").agg(F.min("doc_id").alias("least"), F.count("*").alias("parcels")).where("parcels > 1")
    met = pivots.join(least, "pivot").where("doc_id != least").select("doc_id", "least")
    regions = connected_components(sketches.where("kind = 'link'").select("doc_id", "other").union(met))
    members = written(regions.join(classes.select(F.col("first").alias("node"), "n"), "node"), "members")
    shared = members.groupBy("component").agg(
        F.count("*").alias("members"), F.floor(F.sum("n") / UNIT_SHINGLES + 1).cast("int").alias("blocks")).where("members > 1")
    placed = members.join(shared, "component").select(F.col("node").alias("doc_id"), "component", "blocks", "n")
    if members.count() <= SENT_IDS:  # few texts are in a region: pick them out before any shuffle
        rows = rows.join(F.broadcast(members.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")
    texts = placed.join(rows, "doc_id")
    same = connected_components(_region_links(written(texts, "regions"), width, percent)).withColumnRenamed("node", "first")
    labels = classes.join(same, "first", "left").select("whole", "n", F.coalesce("component", "first").alias("label"))
    return known.join(labels, ["whole", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("label", "doc_id").alias("component_id"))


def _region_links(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what is linked within each component of rows
    (doc_id, component, blocks, n, text). The document that names the component
    is its centre."""
    def region(table: pa.Table) -> tuple[np.ndarray, Region]:
        hashes, bounds = _parcel_shingles(table.column("text"), width)
        return table.column("doc_id").to_numpy(), Region([hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])], percent)

    def near(table: pa.Table) -> pa.Table:
        ids, block = region(table)
        centre = np.flatnonzero(ids == table.column("component")[0].as_py())[:1]
        block.compare(np.arange(len(ids)), centre)
        linked = np.zeros(len(ids), bool)
        linked[[row for _, row in block.links]] = True
        linked[centre] = True
        return pa.table({"doc_id": ids, "component": table.column("component"), "linked": linked})

    def link(table: pa.Table) -> pa.Table:
        ids, block = region(table)
        block.join(np.argsort(block.sizes, kind="stable"))
        pairs = np.array(block.links, np.int64).reshape(-1, 2)
        same, least = stars(ids[pairs[:, 0]], ids[pairs[:, 1]])
        return pa.table({"a": same, "b": least})

    def block_of(count: str, seed: int):
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(count)).cast("int")

    def upto(count: str):
        return F.sequence(F.lit(0), F.col(count) - 1)

    large = texts.where("blocks > 1")
    with_centre = large.withColumn("block", F.explode(
        F.when(F.col("doc_id") == F.col("component"), upto("blocks")).otherwise(F.array(block_of("blocks", 0)))))
    central = written(with_centre.groupBy("component", "block").applyInArrow(
        near, "doc_id long, component long, linked boolean").distinct(), "central")
    # What is not linked with the centre meets all of its region.
    left = large.join(central.where("not linked").select("doc_id"), "doc_id", "left_semi").groupBy("component").agg(
        F.floor(F.sum("n") / UNIT_SHINGLES + 1).cast("int").alias("rest"))
    rest = large.join(left, "component").join(central.select("doc_id", "linked"), "doc_id")
    small = texts.where("blocks = 1").withColumns({"rest": F.lit(1), "linked": F.lit(False)})
    own, own_rest = block_of("blocks", 0), block_of("rest", 1)
    cells = F.array_distinct(F.concat(
        F.transform(upto("rest"), lambda i: F.struct(i.alias("i"), own.alias("j"))),
        F.transform(F.when(F.col("linked"), F.array().cast("array<int>")).otherwise(upto("blocks")),
                    lambda j: F.struct(own_rest.alias("i"), j.alias("j")))))
    units = small.unionByName(rest).select("doc_id", "component", "text", F.explode(cells).alias("cell"))
    links = units.select("doc_id", "component", "text", "cell.i", "cell.j").groupBy("component", "i", "j").applyInArrow(link, "a long, b long")
    return links.union(central.where("linked").select("doc_id", "component"))
