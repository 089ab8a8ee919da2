"""Language identification with rank-order profiles.

A profile is the list of the most frequent letter n-grams, most frequent first.
The distance of a text to a language adds up, over the text's own profile, how
far each n-gram is out of place in the language's profile; the language with
the smallest distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strideflow.llm.textbytes import text_slices, with_columns

PROFILE = 300  # n-grams in a profile
PIECE = 1 << 20  # bytes whose n-grams are counted at once
SAMPLE_DOCUMENTS = 2000  # about so many training texts for each language
UNKNOWN = "und"

# Bytes of letters keep their value; anything else separates words.
_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _grams(raw: np.ndarray) -> np.ndarray:
    letters = np.zeros(len(raw) + 2, np.uint32)
    letters[1:-1] = _LETTER[raw]
    keep = letters > 0
    keep[1:] |= keep[:-1]  # one word end after each word, however long the gap
    keep[0] = True
    a = letters[keep]
    pairs = a[:-1] << np.uint32(8) | a[1:]
    triples = (pairs[:-1] << np.uint32(8) | a[2:])[a[1:-1] > 0]  # none reaches over a word end
    return np.concatenate([a[a > 0], pairs[pairs > 0] | np.uint32(1 << 24), triples | np.uint32(2 << 24)])


def gram_counts(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three bytes of a lower-cased UTF-8 text, as
    codes, with their counts. Long texts are counted in pieces, cut between words."""
    codes, counts, at = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], 0
    while at < len(raw):
        end = min(at + PIECE, len(raw))
        if end < len(raw):
            gaps = np.flatnonzero(_LETTER[raw[at:end]] == 0)
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        found = np.sort(_grams(raw[at:end]))
        first = np.flatnonzero(np.concatenate([found[:1] >= 0, found[1:] != found[:-1]]))
        codes.append(found[first])
        counts.append(np.diff(np.append(first, len(found))))
        at = end
    if len(codes) <= 2:
        return codes[-1], counts[-1]
    merged, where = np.unique(np.concatenate(codes), return_inverse=True)
    return merged, np.bincount(where, np.concatenate(counts)).astype(np.int64)


def ranked(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The profile: the most frequent codes first, ties by code."""
    if len(codes) > PROFILE:
        least = np.partition(counts, len(counts) - PROFILE)[len(counts) - PROFILE]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.argsort(-counts, kind="stable")][:PROFILE]


@dataclass
class LanguageProfiles:
    """languages in order of name; codes: all their n-grams, sorted; places: the
    rank of each n-gram in each language, PROFILE where it is missing."""

    languages: list[str]
    codes: np.ndarray
    places: np.ndarray

    def nearest(self, profile: np.ndarray) -> tuple[int, float]:
        """(language, closeness from 0 to 1) of a text's profile."""
        at = np.minimum(np.searchsorted(self.codes, profile), len(self.codes) - 1)
        known = self.codes[at] == profile
        away = np.abs(self.places[at[known]] - np.flatnonzero(known)[:, None])
        away[self.places[at[known]] == PROFILE] = PROFILE
        distance = away.sum(0) + PROFILE * (len(profile) - known.sum())
        best = int(distance.argmin())
        return best, 1 - float(distance[best]) / (PROFILE * max(len(profile), 1))


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, texts = batch.column("lang").to_pylist(), batch.column("text")
        for a, b, raw, offsets in text_slices(_lowered(texts)):
            parts: dict[str, list] = {}
            for i in range(b - a):
                parts.setdefault(langs[a + i], []).append(gram_counts(raw[offsets[i]:offsets[i + 1]]))
            for lang, found in parts.items():
                codes, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                sums = np.bincount(where, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(sums)],
                                                 names=["lang", "gram", "n"])


def fit_language_profiles(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageProfiles:
    """Learn a profile for each non-null ``lang`` from rows (doc_id, text, lang).

    About ``sample`` texts for each language are read, chosen by a hash of
    doc_id; languages with fewer texts are read whole. The driver receives
    PROFILE n-grams for each language.
    """
    rows = labelled.where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("texts"))
    steps = 1 << 20
    chosen = (F.pmod(F.xxhash64("doc_id"), F.lit(steps)) * F.col("texts") < sample * steps)
    counts = (rows.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text")
              .mapInArrow(_count_by_language, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < PROFILE).toPandas()
    languages = sorted(top["lang"].unique())
    codes = np.unique(top["gram"].to_numpy(np.uint32))
    places = np.full((len(codes), len(languages)), PROFILE, np.int64)
    places[np.searchsorted(codes, top["gram"].to_numpy(np.uint32)),
           np.searchsorted(np.array(languages, object), top["lang"].to_numpy(object)) if languages else []] = top["place"]
    return LanguageProfiles(languages, codes, places)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to rows with a ``text``, keeping all columns
    (columns of these two names are replaced).

    lang_pred is a learned language, or ``und`` with score 0 for a text that is
    null or has no letter, and for all texts if no language was learned. score
    runs from 0 (no n-gram of the language) to 1 (its very profile).
    """
    documents = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            langs, scores = [], []
            for a, b, raw, offsets in text_slices(_lowered(texts)):
                for i in range(b - a):
                    lang, score = UNKNOWN, 0.0
                    if lettered[a + i] and model.languages:
                        best, score = model.nearest(ranked(*gram_counts(raw[offsets[i]:offsets[i + 1]])))
                        lang = model.languages[best]
                    langs.append(lang)
                    scores.append(score)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    return documents.mapInArrow(predict, with_columns(documents, "lang_pred string, score double"))
