"""Merkle manifest of a dataset: one root for all rows, one witness for each.

Rows are leaves of a tree in which every 16 consecutive nodes become one, first
within each group of rows (a source, say), then over the groups. A leaf's witness
is the list of its siblings on every level; with it anyone can tell from the leaf
and the root alone whether the row is unchanged.

Trees grow by appending. A leaf gets its witness bit by bit: whenever a run of
siblings is complete, the witnesses of all leaves below it are extended by the
other siblings. Spark appends aligned blocks of leaves side by side; the roots of
these blocks are then appended in the same way, until one node is left.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideflow.llm.tables import written
from strideflow.operators.sequence import rank_within

FANOUT = 16
BLOCK_LEVELS = 3  # a task grows subtrees of 16**3 leaves
STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
NODE, ABOVE = "part string, place long, digest string", "subroot string, root string, steps array<struct<before string, after string>>"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class OpenTree:
    """A subtree under construction, with the witnesses of its leaves so far.

    A witness is a list of steps (siblings before, siblings after) from the leaf
    upwards. Leaves below one node share the step of that node.
    """

    def __init__(self, witnesses: bool = True):
        self.leaves = 0
        self.steps: list[list[tuple[str, str]]] | None = [] if witnesses else None
        self._runs: list[list[tuple[str, int]]] = []  # for each level, the open run: (digest, first leaf)

    def append(self, leaf: str) -> None:
        if self.steps is not None:
            self.steps.append([])
        self.leaves += 1
        self._add(0, leaf, self.leaves - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self._runs):
            self._runs.append([])
        self._runs[level].append((digest, first))
        if len(self._runs[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._runs[level] = self._runs[level], []
        text, firsts = "".join(d for d, _ in run), [first for _, first in run]
        if self.steps is not None:
            for k, (first, end) in enumerate(zip(firsts, [*firsts[1:], self.leaves])):
                step = text[:64 * k], text[64 * (k + 1):]
                for leaf in range(first, end):
                    self.steps[leaf].append(step)
        self._add(level + 1, _digest(text), firsts[0])

    def close(self, levels: int | None = None) -> str:
        """Complete the open runs and return the root: ``levels`` above the leaves,
        or on the first level that has a single node."""
        if levels is None:
            levels = 0
            while FANOUT ** levels < self.leaves:
                levels += 1
        for level in range(levels):
            if self._runs[level]:
                self._complete(level)
        return self._runs[levels][0][0]


def _grown(nodes: pa.Table, levels: int, witnesses: bool = True) -> tuple[OpenTree, str]:
    """The subtree of a block of nodes in order, and its root. Only a lone block may end early."""
    tree = OpenTree(witnesses)
    for digest in nodes.column("digest").to_pylist():
        tree.append(digest)
    alone = nodes.column("place")[0].as_py() == 0 and len(nodes) < FANOUT ** levels
    return tree, tree.close(None if alone else levels)


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / FANOUT ** levels).alias("block")


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        place = block.column("place")[0].as_py() // FANOUT ** levels
        return pa.table({"part": block.column("part")[:1], "place": [place], "digest": [_grown(block, levels, witnesses=False)[1]]})

    return nodes.select("part", "place", "digest").groupBy("part", _block(levels)).applyInArrow(root, NODE)


def _stages(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of blocks of these, and so
    on, up to a single node for each part."""
    stages = [nodes]
    while not stages[-1].where("place > 0").isEmpty():
        stages.append(written(_block_roots(stages[-1], levels), "manifest-nodes"))
    return stages


def _descend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Witnesses of ``nodes``, given those of the roots of their blocks."""
    def extend(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        upper = [(s["before"], s["after"]) for s in parent.column("steps")[0].as_py()]
        tree, _ = _grown(block, levels)
        steps = [[{"before": b, "after": a} for b, a in [*own, *upper]] for own in tree.steps]
        whole = {c: pa.array(parent.column(c).to_pylist() * len(block), pa.string()) for c in ("subroot", "root")}
        return pa.table({**{c: block.column(c) for c in ("part", "place", "digest")}, **whole, "steps": pa.array(steps, STEPS)})

    return _cogrouped(nodes.select("part", "place", "digest"), above, levels).applyInArrow(extend, f"{NODE}, {ABOVE}")


def _cogrouped(nodes: DataFrame, above: DataFrame, levels: int):
    parents = above.select("part", F.col("place").alias("block"), "subroot", "root", "steps")
    return nodes.groupBy("part", _block(levels)).cogroup(parents.groupBy("part", "block"))


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row: each field as its UTF-8 byte count, a colon and its text; null as ``-``."""
    parts = []
    for field in fields:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def merkle_manifest(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest and check every row's claimed digest against it.

    ``rows``: doc_id (whole number), source (the group, any text), leaf (digest of
    the row, see ``row_digest``) and claimed (digest of the row as found later);
    other columns are ignored. Within a source, leaves are in order of doc_id, nulls
    first, then of leaf; repeated rows are leaves of their own. Sources are in order
    of their bytes, null first.

    Returns for each row: doc_id, leaf, subroot (of its source), root, proof_sha256
    (digest of all siblings of the witness, from the leaf upwards), folded_root (the
    root that the claimed digest leads to) and verified. An empty table has no rows and no root.
    """
    part = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = written(rows.select(part.alias("part"), F.col("doc_id").cast("long").alias("doc_id"), F.col("leaf").alias("digest"), "claimed"),
                     "manifest-leaves")
    placed = written(rank_within(leaves, "part", [F.col("doc_id"), F.col("digest"), F.col("claimed")], "place"), "manifest-placed")

    in_parts = _stages(placed, block_levels)
    subroots = in_parts[-1].select("part", "digest")
    over_parts = _stages(written(rank_within(
        subroots.select(F.lit("").alias("part"), F.col("part").alias("name"), "digest"), "part", [F.col("name")], "place"), "manifest-parts"), block_levels)

    nothing = F.array().cast("array<struct<before: string, after: string>>")
    above = over_parts[-1].select("part", "place", "digest", F.lit(None).cast("string").alias("subroot"),
                                  F.col("digest").alias("root"), nothing.alias("steps"))
    for nodes in reversed(over_parts[:-1]):
        above = _descend(nodes, above, block_levels)
    names = over_parts[0].select("place", "name")
    above = above.join(names, "place").select(
        F.col("name").alias("part"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "steps")
    for nodes in reversed(in_parts[1:-1]):
        above = _descend(nodes, above, block_levels)
    return _checked(placed, above, block_levels)


def _checked(placed: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    def check(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        subroot, root = parent.column("subroot")[0].as_py(), parent.column("root")[0].as_py()
        upper = [(s["before"], s["after"]) for s in parent.column("steps")[0].as_py()]
        upper_text = "".join(b + a for b, a in upper).encode()
        tree, _ = _grown(block, levels)
        lifted: dict[str, str] = {}  # from a root of this block to the root of all, by the shared part of the witness
        proofs, folded = [], []
        for own, digest in zip(tree.steps, block.column("claimed").to_pylist()):
            proof = sha256("".join(b + a for b, a in own).encode())
            proof.update(upper_text)
            proofs.append(proof.hexdigest())
            for before, after in own:
                digest = _digest(before + digest + after)
            if digest not in lifted:
                up = digest
                for before, after in upper:
                    up = _digest(before + up + after)
                lifted[digest] = up
            folded.append(lifted[digest])
        n = len(block)
        return pa.table({"doc_id": block.column("doc_id"), "leaf": block.column("digest"), "subroot": pa.array([subroot] * n, pa.string()),
                         "root": pa.array([root] * n, pa.string()), "proof_sha256": proofs, "folded_root": folded,
                         "verified": [f == root for f in folded]})

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _cogrouped(placed, above, levels).applyInArrow(check, schema)
