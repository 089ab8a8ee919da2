"""Toxicity scores from a small convolutional text classifier.

Words are looked up by hash in a table of embeddings; filters of one, two and
three words slide over the whole text, the strongest response of each filter
is kept, and a logistic unit weighs these. The network learns from all labelled
texts: these are dealt into shards, each shard trains a copy of the network, and
the copies are averaged after every pass. The decision threshold is calibrated for
each language, which is told from function words of the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideflow.config import checkpoint_root
from strideflow.llm.textbytes import text_slices, with_columns, word_hashes

THRESHOLD = 0.7
SHARD = 5000  # about so many texts train each copy of the network
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
DIMENSIONS = 8
SEEN = 4  # training texts that a word must occur in to have an embedding
VOCABULARY = 1 << 16  # size of the table of embeddings; the words that tell the labels apart best have one
EPOCHS = 4
BATCH = 64
CALIBRATION = 5  # about every fifth text calibrates thresholds instead of training
LOGIT_STEPS = 256  # calibration counts logits in steps of this part of one
HASH_BYTES = 1 << 20  # of word hashes that are worked on at a time
GAP = max(WIDTHS)

# Function words that tell the language of a text.
FUNCTION_WORDS = {
    "de": "der die das und ist nicht zu den von mit",
    "en": "the of and to is that was for with are",
    "es": "el los que una por las con del para es",
    "fr": "le et les des est une pour dans qui au",
}


def _hashes_of(words: list[str]) -> np.ndarray:
    raw = np.frombuffer(" ".join(words).encode(), np.uint8)
    return word_hashes(raw, np.array([0, len(raw)]))[0]


@dataclass
class Layout:
    """Texts laid out in one row of word numbers, GAP empty words after each."""

    words: np.ndarray
    starts: np.ndarray  # of each text
    counts: np.ndarray  # words of each text

    @classmethod
    def of(cls, rows: np.ndarray, counts: np.ndarray) -> Layout:
        starts = np.cumsum(counts + GAP) - counts - GAP
        words = np.zeros(int((counts + GAP).sum()) + GAP, np.int32)
        words[np.arange(len(rows)) + np.repeat(np.arange(len(counts)) * GAP, counts)] = rows
        return cls(words, starts, counts)

    def segments(self) -> np.ndarray:
        """Where windows of each text begin and end, for reduceat: an empty text has one."""
        return np.stack([self.starts, self.starts + self.counts + 1], 1).ravel()


@dataclass
class ToxicityModel:
    vocabulary: np.ndarray  # sorted word hashes; word number i + 1 is vocabulary[i]
    embeddings: np.ndarray  # row 0: any other word
    filters: list[np.ndarray]  # for each width: width x DIMENSIONS x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray  # one number
    voices: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int8))  # language of each word, from 1
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.int32)

    def responses(self, text: Layout, tables: list[np.ndarray]) -> np.ndarray:
        """Filter responses at every position; columns by width, then filter."""
        size = len(text.words) - GAP + 1
        out = np.empty((size, len(WIDTHS) * FILTERS), np.float32)
        for k, f in enumerate(tables):
            part = f[0][text.words[:size]]
            for o in range(1, len(f)):
                part += f[o][text.words[o:size + o]]
            out[:, k * FILTERS:(k + 1) * FILTERS] = part
        return out

    def tables(self, words: np.ndarray | slice = slice(None)) -> list[np.ndarray]:
        """Each word's contribution to each filter at each place in its window."""
        return [self.embeddings[words] @ f for f in self.filters]

    def logits(self, text: Layout, tables: list[np.ndarray]) -> np.ndarray:
        pooled = np.maximum.reduceat(self.responses(text, tables), text.segments())[::2]
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.offset

    def languages(self, text: Layout) -> np.ndarray:
        """The language with most function words in each text, 0 if there is none."""
        voice = self.voices[text.words]
        spoken = np.flatnonzero(voice)
        owner = np.searchsorted(text.starts, spoken, side="right") - 1
        kinds = len(FUNCTION_WORDS) + 1
        votes = np.bincount(owner * kinds + voice[spoken], minlength=len(text.starts) * kinds).reshape(-1, kinds)
        return votes.argmax(1)

    def scores(self, text: Layout, tables: list[np.ndarray]) -> np.ndarray:
        """From 0 to 1; THRESHOLD is reached where the language's threshold is."""
        at = self.logits(text, tables) - self.thresholds[self.languages(text)]
        return 1 / (1 + np.exp(-np.clip(at + np.log(THRESHOLD / (1 - THRESHOLD)) + 1e-9, -50, 50)))


def _shapes(words: int) -> list[tuple[int, ...]]:
    n = len(WIDTHS) * FILTERS
    return [(words + 1, DIMENSIONS), *((w, DIMENSIONS, FILTERS) for w in WIDTHS), (n,), (n,), (1,)]


def _parts(values: np.ndarray, words: int) -> list[np.ndarray]:
    """Embeddings, filters, bias, weights and offset as views of one array of numbers."""
    shapes = _shapes(words)
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(values, ends), shapes)]


def _model(vocabulary: np.ndarray, voices: np.ndarray, values: np.ndarray) -> ToxicityModel:
    embeddings, *filters, bias, weights, offset = _parts(values, len(vocabulary))
    return ToxicityModel(vocabulary, embeddings, filters, bias, weights, offset, voices)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as the hashes of their words."""
    for batch in batches:
        for a, b, raw, offsets in text_slices(batch.column("text")):
            found, first = word_hashes(raw, offsets)
            words = pa.array([found[i:j].tobytes() for i, j in zip(first[:-1], first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c)[a:b] for c in ("doc_id", "toxic")), words],
                                             names=["doc_id", "toxic", "words"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word hashes, words of each text, whether each is toxic) for a number of texts at a time."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
        for a, b, raw, offsets in text_slices(batch.column("words"), HASH_BYTES):
            yield np.frombuffer(raw.tobytes(), np.uint64), np.diff(offsets) // 8, toxic[a:b]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many clean texts use each word."""
    for hashes, counts, toxic in _texts(batches):
        vocabulary, number = np.unique(hashes, return_inverse=True)
        pairs = np.unique(number.astype(np.int64) * len(counts) + np.repeat(np.arange(len(counts)), counts))
        word, bad = pairs // len(counts), toxic[pairs % len(counts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(vocabulary.view(np.int64)), *(pa.array(np.bincount(word[own], minlength=len(vocabulary))) for own in (bad, ~bad))],
            names=["word", "bad", "good"])


def _initial(texts: DataFrame, toxic: int, clean: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary, language of each word, and the numbers of a network whose embeddings
    start from how much more often toxic texts use the word."""
    voices = {}
    for k, words in enumerate(FUNCTION_WORDS.values(), 1):
        voices.update(dict.fromkeys(_hashes_of(words.split()).view(np.int64).tolist(), k))
    counted = (texts.mapInArrow(_word_counts, "word long, bad long, good long")
               .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    speaks = F.col("word").isin(list(voices))
    seen = F.col("bad") + F.col("good")
    telling = F.pow(F.col("bad") / toxic - F.col("good") / clean, F.lit(2)) / seen
    found = (counted.where((seen >= SEEN) | speaks).orderBy(speaks.desc(), telling.desc(), "word").limit(VOCABULARY)
             .toArrow().to_pandas().astype("int64"))
    if found.empty:
        found.loc[0] = 0
    vocabulary = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(vocabulary)
    vocabulary, bad, good = vocabulary[order], found["bad"].to_numpy()[order], found["good"].to_numpy()[order]
    rng = np.random.default_rng(1)
    size = sum(int(np.prod(shape)) for shape in _shapes(len(vocabulary)))
    values = np.zeros(-(-size // DIMENSIONS) * DIMENSIONS, np.float32)  # whole rows
    embeddings, *filters, bias, weights, offset = _parts(values, len(vocabulary))
    embeddings[1:] = rng.normal(0, 0.05, (len(vocabulary), DIMENSIONS))
    embeddings[1:, 0] += np.log((bad / toxic + 2e-3) / (good / clean + 2e-3))
    for f in filters:
        f[:] = rng.normal(0, 0.1, f.shape)
        f[:, 0] += 1 / len(f)
    bias[:], weights[:], offset[:] = -0.5, 1 / len(weights), -1
    return vocabulary, np.array([0, *(voices.get(h, 0) for h in vocabulary.view(np.int64).tolist())], np.int8), values


def _descend(model: ToxicityModel, sums: list[np.ndarray], text: Layout, toxic: np.ndarray, balance: np.ndarray) -> None:
    """One step down the log loss of some texts, with momentum-free Adagrad."""
    used, own_words = np.unique(text.words, return_inverse=True)  # the first is the empty word
    near = Layout(own_words, text.starts, text.counts)
    response = model.responses(near, model.tables(used))
    where = np.stack([a + response[a:b].argmax(0) for a, b in text.segments().reshape(-1, 2)])
    pooled = np.take_along_axis(response, where, 0) + model.bias
    active = np.maximum(pooled, 0)
    p = 1 / (1 + np.exp(-np.clip(active @ model.weights + model.offset, -50, 50)))
    error = ((p - toxic) * balance / len(toxic)).astype(np.float32)
    back = error[:, None] * model.weights * (pooled > 0)
    embeddings = model.embeddings[used]
    slopes = [np.zeros_like(embeddings), *map(np.zeros_like, model.filters), back.sum(0), active.T @ error]
    for k, width in enumerate(WIDTHS):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        for o in range(width):
            words = near.words[where[:, own] + o]
            slopes[1 + k][o] += np.einsum("nfd,nf->df", embeddings[words], back[:, own])
            np.add.at(slopes[0], words, back[:, own][..., None] * model.filters[k][o].T)
    slopes[0][0] = 0
    places = [used, *[slice(None)] * (len(slopes) - 1)]
    for part, slope, total, at in zip([model.embeddings, *model.filters, model.bias, model.weights], slopes, sums, places):
        total[at] += slope * slope
        part[at] -= 0.05 * slope / np.sqrt(total[at])
    model.offset -= 0.05 * error.sum()


def _trained(texts: DataFrame, vocabulary: np.ndarray, voices: np.ndarray, values: np.ndarray, share: float) -> np.ndarray:
    """The numbers of the network after one pass over all texts.

    Each partition trains a copy and returns the rows of numbers that it changed;
    a row becomes the average over the copies that changed it. ``share`` of the
    texts are toxic; both labels weigh the same.
    """
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, voices, values))
    columns = [f"v{i}" for i in range(DIMENSIONS)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, voices, before = shared.value
        after = before.copy()
        model = _model(vocabulary, voices, after)
        sums = [np.full_like(p, 1e-2) for p in _parts(after, len(vocabulary))[:-1]]
        for hashes, counts, toxic in _texts(batches):
            numbers, first = model.numbers(hashes), np.concatenate([[0], np.cumsum(counts)])
            for a in range(0, len(counts), BATCH):
                b = min(a + BATCH, len(counts))
                _descend(model, sums, Layout.of(numbers[first[a]:first[b]], counts[a:b]), toxic[a:b],
                         np.where(toxic[a:b], 0.5 / share, 0.5 / (1 - share)))
        rows = after.reshape(-1, DIMENSIONS)
        changed = np.flatnonzero((rows != before.reshape(-1, DIMENSIONS)).any(1))
        yield pa.RecordBatch.from_arrays([pa.array(changed), *(pa.array(c) for c in rows[changed].T.copy())], names=["row", *columns])

    averaged = (texts.mapInArrow(train, ", ".join(["row long", *(f"{c} float" for c in columns)]))
                .groupBy("row").agg(*(F.avg(c).cast("float").alias(c) for c in columns)).toArrow().to_pandas())
    shared.unpersist()
    out = values.copy()
    out.reshape(-1, DIMENSIONS)[averaged["row"].to_numpy()] = averaged[columns].to_numpy()
    return out


def _best_threshold(values: np.ndarray, bad: np.ndarray, clean: np.ndarray) -> float:
    """Midway in the widest gap where toxic and clean texts are told apart best, from
    the numbers of both at each of the ascending values."""
    caught = 1 - np.concatenate([[0], np.cumsum(bad)]) / bad.sum()
    spared = np.concatenate([[0], np.cumsum(clean)]) / clean.sum()
    edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    good = np.flatnonzero(caught + spared >= (caught + spared).max() - 1e-12)
    best = good[np.argmax(edges[good + 1] - edges[good])]
    return float(edges[best] + edges[best + 1]) / 2


def _calibrate(model: ToxicityModel, texts: DataFrame) -> None:
    """Set the threshold of each language from counts of the texts' logits."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        tables = net.tables()
        for hashes, counts, toxic in _texts(batches):
            text = Layout.of(net.numbers(hashes), counts)
            steps = np.rint(np.clip(net.logits(text, tables), -50, 50) * LOGIT_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(net.languages(text)), pa.array(steps), pa.array(toxic.astype(np.int64))],
                                             names=["language", "step", "toxic"])

    counted = (texts.mapInArrow(judge, "language long, step long, toxic long").groupBy("language", "step")
               .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("clean")).toArrow().to_pandas())
    total = counted.groupby("step")[["bad", "clean"]].sum().reset_index()
    best = lambda rows: _best_threshold(rows["step"].to_numpy() / LOGIT_STEPS, rows["bad"].to_numpy(), rows["clean"].to_numpy())
    model.thresholds[:] = best(total)
    for language, rows in counted.sort_values("step").groupby("language"):
        if min(rows["bad"].sum(), rows["clean"].sum()) >= 10:
            model.thresholds[language] = best(rows)


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on all texts (doc_id, text) labelled 0 or 1 by (doc_id, toxic).

    Texts are dealt by doc_id into shards, which the join with the labels shares, and
    kept as word hashes in the checkpoint folder. Only counts and the network itself reach the driver. Null labels are left out.
    Returns None if either label is missing.
    """
    checkpoint_root(documents.sparkSession)
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    mixed = F.xxhash64("doc_id")
    texts = (documents.select("doc_id", "text").repartition(known.count() // SHARD + 1, "doc_id").join(known, "doc_id")
             .select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "text")
             .mapInArrow(_hashed, "doc_id long, toxic int, words binary")
             .sortWithinPartitions(mixed, "doc_id", "toxic", "words")
             .withColumn("kept", F.pmod(mixed, F.lit(CALIBRATION)) == 0).checkpoint())
    sizes = {(r["kept"], r["toxic"]): r["count"] for r in texts.groupBy("kept", "toxic").count().collect()}
    toxic, clean = (sum(n for (_, label), n in sizes.items() if label == k) for k in (1, 0))
    if not toxic or not clean:
        return None
    training = kept = texts
    if len(sizes) == 4:  # else there are too few to keep any back
        training, kept = texts.where(~F.col("kept")), texts.where("kept")
        toxic, clean = sizes[False, 1], sizes[False, 0]
    vocabulary, voices, values = _initial(training, toxic, clean)
    for _ in range(EPOCHS):
        values = _trained(training, vocabulary, voices, values, toxic / (toxic + clean))
    model = _model(vocabulary, voices, values)
    _calibrate(model, kept)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from
    THRESHOLD on) to rows with a ``text``, keeping all other columns.

    Null and empty texts are scored as a text without words. Without a model
    every score is 0.
    """
    documents = documents.drop("score", "predicted")
    if model is None:
        return documents.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        tables = net.tables()
        for batch in batches:
            scores = [np.zeros(0)]
            for _, _, raw, offsets in text_slices(batch.column("text")):
                hashes, first = word_hashes(raw, offsets)
                scores.append(net.scores(Layout.of(net.numbers(hashes), np.diff(first)), tables))
            found = np.concatenate(scores).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"])

    return documents.mapInArrow(score, with_columns(documents, "score double, predicted int"))
