"""Removal of long passages that occur more than once, by suffixes in buckets.

A passage is removed if it belongs to a string of ``length`` bytes that starts
at another place too. Sorting all suffixes would take many times the size of
the text. Instead, a difference cover picks a few positions of each text such
that any two places are followed, at one common distance, by two picked
positions. Suffixes at picked positions are sorted one bucket at a time, first
by what follows at once and then as far as a whole string, and only the suffixes
that this leaves undecided are compared themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.llm.textbytes import prefix_hashes, span_hashes, text_slices

BLOCK_BYTES = 8 << 20  # text that a task is given at once, about; it is worked through in slices
PRIMES = (3, 5, 7, 11, 13, 17, 19, 23, 29, 31)
_U = np.uint64


@lru_cache(maxsize=4)
def difference_cover(most: int) -> tuple[int, np.ndarray]:
    """(period, offsets) with q + 1 offsets in a period of q*q + q + 1 up to
    ``most``, whose differences take every value once: the powers of a cubic
    field element that lie in one plane."""
    q = max((p for p in PRIMES if p * p + p + 1 <= most), default=0)
    if not q:
        return 1, np.zeros(1, np.int64)
    period = q * q + q + 1
    for a, b, c in np.ndindex(q, q, q):
        x, offsets = (1, 0, 0), []
        for i in range(period):
            if x[2] == 0:
                offsets.append(i)
            x = (x[2] * c % q, (x[0] + x[2] * b) % q, (x[1] + x[2] * a) % q)
        if len(offsets) == q + 1:
            found = np.array(offsets)
            if len(np.unique((found[:, None] - found) % period)) == period:
                return period, found
    raise AssertionError("every prime has such a field")


class Texts:
    """The texts of a block of rows, as bytes, with hashes of any span."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        self.offsets, self.prefix = offsets, prefix_hashes(raw)
        self.ends = np.repeat(offsets[1:], np.diff(offsets))  # of the text around each byte

    def picked(self, length: int) -> tuple[np.ndarray, int, int]:
        """(picked positions, period, bytes that follow a picked position for sure)."""
        period, cover = difference_cover(length // 3)
        sizes = np.diff(self.offsets)
        rounds = -(-sizes // period)
        starts = np.repeat(self.offsets[:-1], rounds)
        turn = np.arange(len(starts)) - np.repeat(np.cumsum(rounds) - rounds, rounds)
        at = ((starts + turn * period)[:, None] + cover).ravel()
        sure = length - period + 1
        inside = np.repeat(np.repeat(self.offsets[1:], rounds), len(cover))
        return at[at + sure <= inside], period, sure

    def names(self, at: np.ndarray, size: int) -> np.ndarray:
        return span_hashes(self.prefix, at, at + size)


def _spread(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in some range [start, end)."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def _shared(names: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    if not len(repeated):
        return np.zeros(len(names), bool)
    at = np.minimum(np.searchsorted(repeated, names), len(repeated) - 1)
    return repeated[at] == names


def _whole(texts: Texts, length: int, far: np.ndarray) -> np.ndarray:
    """The bytes of whole strings at picked positions that are repeated."""
    at = texts.picked(length)[0]
    at = at[at + length <= texts.ends[at]]
    at = at[_shared(texts.names(at, length), far)]
    return _spread(len(texts.ends), at, at + length)


def _starts_before(texts: Texts, length: int, at: np.ndarray, period: int) -> np.ndarray:
    """Starts of strings that have one of the picked positions in their first period."""
    first = np.repeat(texts.offsets[:-1], np.diff(texts.offsets))
    starts = np.flatnonzero(_spread(len(texts.ends), np.maximum(at - period + 1, first[at]), at + 1))
    return starts[starts + length <= texts.ends[starts]]


def _undecided(texts: Texts, length: int, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Names at picked positions around which a string may be repeated that has
    bytes not yet known to be."""
    at, period, sure = texts.picked(length)
    names = texts.names(at, sure)
    at, names = at[shared := _shared(names, near)], names[shared]
    starts = _starts_before(texts, length, at, period)
    missing = np.concatenate([[0], np.cumsum(~_whole(texts, length, far))])
    starts = starts[missing[starts + length] > missing[starts]]
    before = np.searchsorted(starts, at, side="right") > np.searchsorted(starts, at - period, side="right")
    return names[before]


def _stored(names: np.ndarray) -> bytes:
    """Sorted names as the bytes of their differences, highest bytes together:
    those are zero and take no room in a compressed shuffle."""
    return np.diff(names, prepend=_U(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _loaded(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(_U).ravel(), dtype=_U)


def _passed(block: int, names: np.ndarray, buckets: int) -> pa.Table:
    """Names by bucket, sorted, at most twice each."""
    names = np.sort(names)
    names = names[np.concatenate([np.ones(min(len(names), 2), bool), names[2:] != names[:-2]])]
    shift = _U(64 - buckets.bit_length() + 1)
    cuts = np.append(np.searchsorted(names, np.arange(buckets, dtype=_U) << shift), len(names))
    used = np.flatnonzero(np.diff(cuts))
    return pa.table({"bucket": pa.array(used, pa.int32()), "block": pa.array(np.full(len(used), block), pa.int32()),
                     "names": pa.array([_stored(names[cuts[b]:cuts[b + 1]]) for b in used], pa.binary())})


def _sort_bucket(table: pa.Table) -> pa.Table:
    """The names that occur twice in a bucket, for each block that has them."""
    parts = [_loaded(n.as_py()) for n in table.column("names")]
    names = np.sort(np.concatenate(parts))
    repeated = np.unique(names[1:][names[1:] == names[:-1]])
    found = [np.unique(p[_shared(p, repeated)]) for p in parts]
    kept = [i for i, f in enumerate(found) if len(f)]
    return pa.table({"block": table.column("block").take(pa.array(kept, pa.int64())).combine_chunks(),
                     "names": pa.array([_stored(found[i]) for i in kept], pa.binary())})


def _wanted_in_bucket(table: pa.Table) -> pa.Table:
    """The names that some block asks for (rows of block -1), for each block that has them."""
    parts = [_loaded(n.as_py()) for n in table.column("names")]
    blocks = table.column("block").to_pylist()
    wanted = np.unique(np.concatenate([np.zeros(0, _U), *(p for p, b in zip(parts, blocks) if b < 0)]))
    found = [(b, np.unique(p[_shared(p, wanted)])) for p, b in zip(parts, blocks) if b >= 0]
    return pa.table({"block": pa.array([b for b, f in found if len(f)], pa.int32()),
                     "names": pa.array([_stored(f) for _, f in found if len(f)], pa.binary())})


def _gathered(table: pa.Table, step: int) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, _U)
    own = table.filter(pc.equal(table.column("step"), step)).column("names")
    return np.sort(np.concatenate([np.zeros(0, _U), *(_loaded(n.as_py()) for n in own)]))


def remove_repeats(documents: DataFrame, length: int, digest_only: bool = False) -> DataFrame:
    """Remove every byte that belongs to a string of ``length`` bytes which also
    starts elsewhere, in the same or in another text.

    Input: doc_id (unique) and text; null texts are empty. Strings never reach
    over the end of a text and are judged on the input; all places of a repeated
    string go. Texts are seen as UTF-8 bytes. Output: doc_id, n_bytes, n_removed,
    n_spans (removed runs), kept_sha256 (of the rest) and, unless ``digest_only``,
    text (the rest, without letters that were cut in two) and spans (start and
    end of each removed run). A text is worked on as a whole, which takes about
    50 times its size in memory where it is longer than a slice.
    """
    kind = dict(documents.dtypes)["doc_id"]
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_BYTES) + 1
    buckets = 1 << max(blocks - 1, 3).bit_length()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                             F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))

    def parts(table: pa.Table) -> Iterator[Texts]:
        return (Texts(raw, offsets) for _, _, raw, offsets in text_slices(table.column("text")))

    def joined(names: Iterable[np.ndarray]) -> np.ndarray:
        return np.concatenate([np.zeros(0, _U), *names])

    def near_names(table: pa.Table) -> pa.Table:
        def found(part: Texts) -> np.ndarray:
            at, _, sure = part.picked(length)
            return part.names(at, sure)

        return _passed(table.column("block")[0].as_py(), joined(map(found, parts(table))), buckets)

    def far_names(key, table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows or not found.num_rows:
            return _passed(0, np.zeros(0, _U), buckets)
        near = _gathered(found, 1)

        def whole(part: Texts) -> np.ndarray:
            at, _, sure = part.picked(length)
            at = at[at + length <= part.ends[at]]
            return part.names(at[_shared(part.names(at, sure), near)], length)

        return _passed(key[0].as_py(), joined(map(whole, parts(table))), buckets)

    def undecided_names(key, table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows or not found.num_rows:
            return _passed(0, np.zeros(0, _U), buckets)
        near, far = _gathered(found, 1), _gathered(found, 2)
        asked = joined(_undecided(part, length, near, far) for part in parts(table))
        return pa.concat_tables([_passed(key[0].as_py(), near, buckets), _passed(-1, asked, buckets)])

    def compared(part: Texts, wanted: np.ndarray) -> np.ndarray:
        at, period, sure = part.picked(length)
        return _starts_before(part, length, at[_shared(part.names(at, sure), wanted)], period)

    def whole_names(key, table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows or not found.num_rows:
            return _passed(0, np.zeros(0, _U), buckets)
        wanted = _gathered(found, 3)
        return _passed(key[0].as_py(), joined(part.names(compared(part, wanted), length) for part in parts(table)), buckets)

    def remove(key, table: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        far, wanted, whole = (_gathered(found, step) for step in (2, 3, 4))
        for _, _, raw, offsets in text_slices(table.column("text")):
            gone = np.zeros(len(raw), bool)
            if found.num_rows:
                part = Texts(raw, offsets)
                starts = compared(part, wanted)
                starts = starts[_shared(part.names(starts, length), whole)]
                gone = _whole(part, length, far) | _spread(len(raw), starts, starts + length)
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                out = gone[a:b]
                turns = np.flatnonzero(np.diff(np.concatenate([[False], out, [False]]).astype(np.int8)))
                kept = raw[a:b][~out].tobytes()
                rows.append((b - a, int(out.sum()), len(turns) // 2, hashlib.sha256(kept).hexdigest(),
                             *(() if digest_only else (kept.decode(errors="ignore"), turns.reshape(-1, 2).tolist()))))
        columns = list(zip(*rows)) or [[]] * len(fields)
        return pa.table({"doc_id": table.column("doc_id"), **{n: pa.array(c, t) for (n, t), c in zip(fields, columns)}})

    fields = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    if not digest_only:
        fields += [("text", pa.string()), ("spans", pa.list_(pa.list_(pa.int64())))]
        schema += ", text string, spans array<array<long>>"

    names = "bucket int, block int, names binary"

    def sorted_buckets(passed: DataFrame, step: int, f=_sort_bucket) -> DataFrame:
        return passed.groupBy("bucket").applyInArrow(f, "block int, names binary").withColumn("step", F.lit(step))

    # The text is shuffled once: every step reads the same exchange.
    by_block = texts.groupBy("block")
    with_found = lambda found, f, out: by_block.cogroup(found.groupBy("block")).applyInArrow(f, out)
    near = sorted_buckets(by_block.applyInArrow(near_names, names), 1)
    far = sorted_buckets(with_found(near, far_names, names), 2)
    asked = sorted_buckets(with_found(near.union(far), undecided_names, names), 3, _wanted_in_bucket)
    whole = sorted_buckets(with_found(asked, whole_names, names), 4)
    return with_found(far.union(asked).union(whole), remove, schema)
