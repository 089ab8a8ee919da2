"""URL filter: host rules first, a character language model for the rest.

Two smoothed Markov models, one of accepted and one of rejected URLs, give each
URL a log-likelihood difference per character. The models learn from all URLs
that a rule decides; a fifth of these are held back to calibrate the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideflow.llm.textbytes import text_slices, with_columns

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_ORDER = 5  # characters of context
BINS = 1 << 18  # hashed n-gram counts for each order: bounds the models' size
WEIGHT = 3.0  # pseudo-count that the next shorter context has
SCORE_STEPS = 200  # score bins for each unit, for the threshold


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host is what follows the first :// up to /, ? or #, with
    A-Z lower-cased; the path then reaches to ? or #. Both are empty without ://."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], value: str) -> Column:
    """The text or verdict of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def _grams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Text of each character, with an end mark each; and for each order the bins
    of the character with its context (of the context alone: one order less, one
    character before)."""
    n = len(offsets) - 1
    lengths = np.diff(offsets) + 1
    owner = np.repeat(np.arange(n), lengths)
    codes = np.ones(len(owner), np.uint64)
    codes[np.arange(len(raw)) + np.repeat(np.arange(n), lengths - 1)] = raw.astype(np.uint64) + np.uint64(2)
    start = np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = np.arange(len(owner)) - start
    gram, bins = codes * np.uint64(0x9E3779B97F4A7C15), []
    for order in range(MAX_ORDER + 1):
        if order:
            before = np.zeros_like(codes)
            before[order:] = codes[:-order]
            before[place < order] = 0
            gram = (gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + before * np.uint64(2 * order + 1)
        bins.append(((gram ^ (gram >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) >> np.uint64(46)).astype(np.int64))
    return owner, bins


def _context_bins(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """As _grams, with the bins of each order's contexts, counted apart."""
    owner, bins = _grams(raw, offsets)
    first = np.ones(len(owner), bool)
    first[1:] = owner[1:] != owner[:-1]
    contexts = []
    for order in range(MAX_ORDER + 1):
        if order == 0:
            contexts.append(np.zeros(len(owner), np.int64))
            continue
        before = np.zeros(len(owner), np.int64)
        before[1:] = bins[order - 1][:-1] + 1
        before[first] = 0
        contexts.append(before % BINS)
    return owner, bins, contexts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2 * (MAX_ORDER + 1) * BINS), np.int64)
    for batch in batches:
        accepted = batch.column("accepted").to_numpy(zero_copy_only=False).astype(bool)
        for a, b, raw, offsets in text_slices(batch.column("url")):
            owner, bins, contexts = _context_bins(raw, offsets)
            side = accepted[a:b][owner]
            for k, where in enumerate([*bins, *contexts]):
                for s in (0, 1):
                    counts[s, k * BINS:(k + 1) * BINS] += np.bincount(where[side == s], minlength=BINS)
    used = np.flatnonzero(counts.any(0))
    if len(used):
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])],
                                         names=["bin", "rejected", "accepted"])


class UrlModel:
    """Counts of hashed n-grams in rejected (0) and accepted (1) URLs."""

    def __init__(self, bins: np.ndarray, rejected: np.ndarray, accepted: np.ndarray):
        self.counts = np.zeros((2, 2 * (MAX_ORDER + 1), BINS), np.float32)
        self.counts.reshape(2, -1)[:, bins] = rejected, accepted

    def scores(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-likelihood difference per character, above 0 for the accepted side."""
        owner, bins, contexts = _context_bins(raw, offsets)
        logs = []
        for side in self.counts:
            p = np.full(len(owner), 1 / 256)
            for order in range(MAX_ORDER + 1):
                seen = side[order][bins[order]]
                total = np.maximum(side[MAX_ORDER + 1 + order][contexts[order]], seen)
                p = (seen + WEIGHT * p) / (total + WEIGHT)
            logs.append(np.log(p))
        rows = len(offsets) - 1
        return np.bincount(owner, logs[1] - logs[0], rows) / np.bincount(owner, minlength=rows)


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Count the n-grams of all rows (url, accepted). The driver receives at most
    2 * (MAX_ORDER + 1) * BINS sums, however many URLs there are."""
    parts = labelled.select("url", "accepted").mapInArrow(_count, "bin long, rejected long, accepted long")
    sums = parts.groupBy("bin").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")).toPandas()
    return UrlModel(*(sums[c].to_numpy(np.int64) for c in ("bin", "rejected", "accepted")))


def url_scores(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``score`` to the rows; a null url scores as an empty one."""
    shared = urls.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(raw, offsets) for _, _, raw, offsets in text_slices(batch.column("url"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *parts]))],
                                             names=[*batch.schema.names, "score"])

    return urls.mapInArrow(score, with_columns(urls, "score double"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best separates rows by ``accepted``: both sides count alike.
    Without rows of both sides it is 0."""
    bins = (scored.groupBy(F.floor(F.col("score") * SCORE_STEPS).alias("step"))
            .agg(F.sum(F.col("accepted").cast("long")).alias("yes"), F.count("*").alias("all"))
            .toPandas().sort_values("step"))
    yes, no = bins["yes"].to_numpy(float), (bins["all"] - bins["yes"]).to_numpy(float)
    if not yes.sum() or not no.sum():
        return 0.0
    kept = yes[::-1].cumsum()[::-1] / yes.sum() + 1 - no[::-1].cumsum()[::-1] / no.sum()
    best = np.flatnonzero(kept == kept.max())
    return float(bins["step"].iloc[int(best[len(best) // 2])]) / SCORE_STEPS


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Give every row (page_id, url) a verdict.

    Output: page_id, host, path, rule (the deciding rule or null), verdict
    (``allow`` or ``block``), score. A null url, or one without ://, has an empty
    host and path and is judged by its characters; an empty one is blocked.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules, "text").alias("rule"),
                         matching_rule(F.col("host"), F.col("path"), rules, "verdict").alias("ruled"))
    labelled = ruled.where("ruled is not null").select("url", (F.col("ruled") == "allow").alias("accepted"))
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    model = fit_url_model(labelled.where(~held))
    threshold = calibrated_threshold(url_scores(labelled.where(held), model))
    by_model = F.when((F.col("score") >= threshold) & (F.length("url") > 0), "allow").otherwise("block")
    return url_scores(ruled, model).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "score")
