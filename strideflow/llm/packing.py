"""Packing of tokenized documents into sequences of a fixed size.

Longer documents are cut into pieces. The lengths of all pieces form a
histogram with one bin per token count, which is all that packing needs: every
combination of up to three lengths that fills a sequence is a pattern,
non-negative least squares tells how often to use each, and best fit places
what rounding leaves over. Pieces then find their place by their running number
among the pieces of their length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideflow.llm.tables import written
from strideflow.llm.textbytes import with_columns
from strideflow.llm.tokens import byte_letters

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")  # words of byte-level tokenizers
TRIPLES_UP_TO = 2048  # longer sequences are filled from two lengths only
NUMBER, NUMBER_TYPES = ("_block", "_place"), "_block long, _place long"
STEPS = 300  # of the least-squares fit


class ByteTokenizer:
    """Fast encoder for a byte-level tokenizers JSON file whose merges follow its ids."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = {letter: b for b, letter in enumerate(byte_letters())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {bytes(letters[c] for c in label): i for label, i in spec["model"]["vocab"].items()
                      if label not in self.special}
        self.encoder = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "encoder": None}

    def encode(self, text: str) -> np.ndarray:
        if self.encoder is None:
            import tiktoken

            self.encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special)
        allowed = "all" if any(s in text for s in self.special) else set()
        return self.encoder.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task and a number, from 0, within the task and length."""
    block, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        lengths = batch.column("length").to_numpy(zero_copy_only=False)
        order = np.argsort(lengths, kind="stable")
        values, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        place = np.empty(len(lengths), np.int64)
        place[order] = np.arange(len(lengths)) + np.repeat(
            np.array([seen.get(v, 0) for v in values.tolist()], np.int64) - first, counts)
        for v, n in zip(values.tolist(), counts.tolist()):
            seen[v] = seen.get(v, 0) + n
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), block, np.int64)), pa.array(place)],
                                         names=[*batch.schema.names, *NUMBER])


def token_pieces(documents: DataFrame, tokenizer_path: str, size: int, end_token: int,
                 keep_ids: bool = False, numbered: bool = False) -> DataFrame:
    """Tokenize rows (doc_id, text) and cut documents longer than ``size``.

    A document is its ids and one ``end_token``; a null text is empty. Pieces
    are full but for the first, which takes the remainder. Output: doc_id, piece
    (from 0), start, length, ids_crc32 (of the ids as little-endian 32-bit
    numbers) and, with ``keep_ids``, those bytes as ids. With ``numbered`` the
    pieces also get the numbers that ``pack_pieces`` needs, in the same Python process.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(ByteTokenizer(file.read()))
    rows = documents.select("doc_id", "text")
    kind = dict(rows.dtypes)["doc_id"]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                owner, out = [], []
                for i, text in enumerate(batch.column("text")):
                    ids = np.append(tokenizer.encode(text.as_py() or ""), end_token).astype("<u4")
                    edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        part = ids[a:b].tobytes()
                        owner.append(i)
                        out.append((piece, a, b - a, zlib.crc32(part), *[part] * keep_ids))
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(owner)), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                    names=names)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    if numbered:
        return rows.mapInArrow(lambda batches: _numbered(cut(batches)), f"{schema}, {NUMBER_TYPES}")
    return rows.mapInArrow(cut, schema)


def fill_patterns(size: int) -> np.ndarray:
    """Every combination of up to three lengths, longest first, that adds up to
    ``size``; 0 stands for no piece."""
    first = np.arange(size, 0, -1)
    pairs = np.stack([first, size - first, np.zeros_like(first)], 1)
    patterns = [pairs[pairs[:, 0] >= pairs[:, 1]]]
    if size <= TRIPLES_UP_TO:
        a, b = np.meshgrid(np.arange(1, size), np.arange(1, size), indexing="ij")
        c = size - a - b
        fits = (a >= b) & (b >= c) & (c > 0)
        patterns.append(np.stack([a[fits], b[fits], c[fits]], 1))
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradient steps: how
    often to use each pattern, so that the lengths used match the histogram."""
    used = patterns > 0
    target = histogram.astype(float)
    target[0] = 0

    def lengths(x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(target))
        for k in range(3):
            out += np.bincount(patterns[:, k], x * used[:, k], len(target))
        return out

    def back(r: np.ndarray) -> np.ndarray:
        return sum(r[patterns[:, k]] * used[:, k] for k in range(3))

    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = back(lengths(probe))
        norm = np.linalg.norm(probe)
        probe /= norm
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(STEPS):
        new = np.maximum(ahead - back(lengths(ahead) - target) / (1.02 * norm), 0)
        following = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / following * (new - x)
        x, pace = new, following
    return x


@dataclass
class PackingPlan:
    """Runs of equally long pieces and their places: the pieces of ``length``
    numbered from ``number`` on go to the sequences from ``sequence`` on, all at
    ``offset``; a run ends where the next of its length begins."""

    size: int
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    placed: dict[int, int] = field(default_factory=dict)

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        number = self.placed.get(length, 0)
        self.runs.append((length, number, sequence, offset))
        self.placed[length] = number + count

    def table(self) -> tuple[np.ndarray, ...]:
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 4)
        return (runs[:, 0] << 44) + runs[:, 1], runs[:, 1], runs[:, 2], runs[:, 3]


def plan_packing(histogram: np.ndarray, size: int) -> PackingPlan:
    """Place all pieces of a histogram (entry n: pieces of n tokens, n from 1 to ``size``)."""
    plan, left = PackingPlan(size), histogram.astype(np.int64).copy()
    left[0] = 0
    patterns = fill_patterns(size)
    repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
    for p in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        parts = [int(n) for n in patterns[p] if n]
        count = min([int(repeats[p]), *(int(left[n]) // parts.count(n) for n in parts)])
        if count:
            offset = 0
            for n in parts:
                plan.place(n, count, plan.sequences, offset)
                left[n] -= count
                offset += n
            plan.sequences += count
    _best_fit(plan, left)
    return plan


def _best_fit(plan: PackingPlan, left: np.ndarray) -> None:
    """Longest pieces first, each into the fullest open sequence that has room."""
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, count)
    sizes: list[int] = []

    def put(free: int, sequence: int, count: int) -> None:
        if free and count:
            if free not in room:
                room[free] = []
                insort(sizes, free)
            room[free].append((sequence, count))

    for length in range(len(left) - 1, 0, -1):
        todo = int(left[length])
        while todo:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                each = plan.size // length
                count = max(todo // each, 1)
                for k in range(min(each, todo)):
                    plan.place(length, count, plan.sequences, k * length)
                done = count * min(each, todo)
                put(plan.size - min(each, todo) * length, plan.sequences, count)
                plan.sequences += count
                todo -= done
                continue
            free = sizes[at]
            sequence, count = room[free].pop()
            if not room[free]:
                del room[free], sizes[at]
            used = min(count, todo)
            plan.place(length, used, sequence, plan.size - free)
            put(free, sequence + used, count - used)
            put(free - length, sequence, used)
            todo -= used


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``size``.

    Sequences are numbered from 0 and hold their pieces without gaps. The driver
    receives the histogram of lengths, at most ``size`` numbers; the plan that
    it sends out grows with the patterns used, not with the rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    if NUMBER[0] not in pieces.columns:
        pieces = pieces.mapInArrow(_numbered, with_columns(pieces, NUMBER_TYPES))
    rows = written(pieces, "pieces")
    counts = rows.groupBy("length", "_block").agg(F.count("*").alias("_rows"))
    histogram = np.zeros(size + 1, np.int64)
    for r in counts.groupBy("length").agg(F.sum("_rows").alias("n")).collect():
        histogram[r["length"]] = r["n"]
    plan = rows.sparkSession.sparkContext.broadcast(plan_packing(histogram, size).table())
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    numbered = rows.join(before, ["length", "_block"]).select(
        *pieces.drop(*NUMBER).columns, (F.col("_before") + F.col("_place")).alias("_number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers, sequences, offsets = plan.value
        for batch in batches:
            number = batch.column("_number").to_numpy()
            run = np.searchsorted(keys, (batch.column("length").to_numpy() << 44) + number, side="right") - 1
            kept = batch.drop_columns(["_number"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequences[run] + number - numbers[run]), pa.array(offsets[run])],
                names=[*kept.schema.names, "sequence_id", "offset"])

    return numbered.mapInArrow(place, with_columns(numbered.drop("_number"), "sequence_id long, offset long"))
