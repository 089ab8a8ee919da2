"""Byte-pair encoding with a tokenization automaton.

Byte-pair encoding makes exactly the token sequences that a deterministic
automaton over tokens accepts. The merge of a and b to c changes the automaton
by a gadget: after a, the arc b is taken away; wherever a could be read, the arc
c is added; and c leads on as b did at that time. As nearly every token may
follow every other, the arcs are not stored in a table. Only the merges are, and
whether an arc exists is worked out from them when it is first needed. A word is
encoded by trying its longest tokens first and going back where no arc leads on;
ids are decoded by writing down the arcs' labels.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from strideflow.llm.textbytes import with_columns

CACHED = 400_000  # encoded words that a task keeps at most
_ID = struct.Struct("<I")
_SPACES = regex.compile(r"\p{White_Space}+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")  # space to str.split, but not to tokenizers


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class MergeAutomaton:
    """States are named by the token last read; step 0 stands before all merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.vocab, self.suffix = vocab, suffix
        size = max(vocab.values()) + 1
        self.labels = [""] * size
        for label, token in vocab.items():
            self.labels[token] = label
        self.step = [0] * size  # of the merge that made the token
        self.first, self.second = [-1] * size, [-1] * size
        self.removed: dict[int, int] = {}  # arc (after, token) -> step that took it away
        self.span = size
        self.arcs: dict[int, bool] = {}
        for step, (a, b) in enumerate(merges, 1):
            self._add_gadget(step, vocab[a], vocab[b], vocab[a + b])
        self.spelled = {label[:k]: -1 for label in vocab for k in range(1, len(label))}  # beginnings of tokens
        self.spelled.update(vocab)
        self.lengths = [len(label.removesuffix(suffix)) if suffix else len(label) for label in self.labels]
        self.shorter = [-1] * size  # the longest token that a token begins with
        for label, token in vocab.items():
            letters = label[:self.lengths[token]]
            starts = (label[:k] for k in range(len(letters) - (len(letters) == len(label)), 0, -1))
            self.shorter[token] = next((vocab[s] for s in starts if s in vocab and (s != letters)), -1)

    def _add_gadget(self, step: int, a: int, b: int, c: int) -> None:
        self.removed.setdefault(a * self.span + b, step)
        if not self.step[c]:
            self.step[c], self.first[c], self.second[c] = step, a, b

    def leads(self, after: int, token: int) -> bool:
        """Whether ``token`` can be read in the state after ``after``."""
        key = after * self.span + token
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) > 4 * CACHED:
                self.arcs.clear()
            known = self.arcs[key] = self._follow(after, token)
        return known

    def _follow(self, after: int, token: int) -> bool:
        before = len(self.labels) + 1  # only merges of earlier steps count
        while True:
            if self.removed.get(after * self.span + token, before) < before:
                return False
            if self.step[after] > self.step[token]:  # its arcs are those of its second part
                before, after = self.step[after], self.second[after]
            elif self.step[token]:  # the arc was added where its first part could be read
                before, token = self.step[token] + 1, self.first[token]
            else:
                return True

    def _longest(self, word: str, at: int) -> int:
        """The longest token that the word has at a place."""
        spelled, best, token = self.spelled, -1, -1
        for end in range(at + 1, len(word)):
            token = spelled.get(word[at:end])
            if token is None:
                return best
            if token >= 0:
                best = token
        token = spelled.get(word[at:] + self.suffix, -1)
        return token if token >= 0 else best

    def encode_word(self, word: str) -> list[int]:
        """Ids of a non-empty word in byte letters.

        Follows the longest arc first and goes back where no arc leads on; a
        place from which the word cannot be finished is not tried again.
        """
        n, arcs, span, lengths, shorter = len(word), self.arcs, self.span, self.lengths, self.shorter
        ids, at, dead, token = [], 0, set(), self._longest(word, 0)
        while True:
            end = at + lengths[token]
            if end not in dead:
                leads = True
                if ids and (leads := arcs.get(ids[-1] * span + token)) is None:
                    leads = self.leads(ids[-1], token)
                if leads:
                    ids.append(token)
                    if end == n:
                        return ids
                    at, token = end, self._longest(word, end)
                    continue
            token = shorter[token]
            while token < 0:
                dead.add(at)
                token = ids.pop()
                at -= lengths[token]
                token = shorter[token]


class WordTokenizer:
    """A tokenizer that lower-cases, drops white space and marks word ends.

    Made from the text of a tokenizers JSON file of that kind.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.pattern = regex.compile(next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: label for i, label in enumerate(self.automaton.labels)}
        self.labels.update({i: label for label, i in self.special.items()})
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}
        self.words: dict[str, bytes] = {}

    def chunks(self, text: str) -> list[str]:
        """The normalised text, split at white space: no token reaches over it."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # letter by letter: no final sigma
        if _SEPARATORS.search(text):
            return [c for c in _SPACES.split(text) if c]
        return text.split()

    def decode(self, ids: bytes) -> str:
        """The labels of little-endian 32-bit ids, as this kind of tokenizer joins them."""
        return " ".join([self.labels[i] for (i,) in _ID.iter_unpack(ids)])

    def _learn(self, chunk: str) -> None:
        found = []
        for word in self.pattern.findall(chunk):
            known = self.words.get(word)
            if known is None:
                spelled = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
                ids = self.automaton.encode_word(spelled)
                known = self.words[word] = struct.pack(f"<{len(ids)}I", *ids)
            found.append(known)
        ids = self.ids[chunk] = b"".join(found)
        self.texts[chunk] = self.decode(ids)

    def _plain(self, text: str) -> tuple[bytes, list[str]]:
        chunks = self.chunks(text)
        ids, texts = [], []
        for at in range(0, len(chunks), CACHED // 4):  # what one part needs is never cleared meanwhile
            part = chunks[at:at + CACHED // 4]
            new = set(part).difference(self.ids)
            if len(self.ids) + len(new) >= CACHED:
                for cache in (self.ids, self.texts, self.words):
                    cache.clear()
                new = set(part)
            for chunk in new:
                self._learn(chunk)
            ids.append(b"".join(map(self.ids.__getitem__, part)))
            texts += map(self.texts.__getitem__, part)
        return b"".join(ids), [t for t in texts if t] if "" in texts else texts

    def encode(self, text: str) -> tuple[bytes, str]:
        """(ids as little-endian 32-bit numbers, the text decoded from them)."""
        if self.marks is None or "<|" not in text or not self.marks.search(text):
            ids, texts = self._plain(text)
            return ids, " ".join(texts)
        all_ids, all_texts = [], []
        for part in self.marks.split(text):
            if part in self.special:
                all_ids.append(self.special[part].to_bytes(4, "little"))
                all_texts.append(part)
            else:
                ids, texts = self._plain(part)
                all_ids.append(ids)
                all_texts += texts
        return b"".join(all_ids), " ".join(all_texts)


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids`` (binary, little-endian 32-bit token ids) and ``decoded`` to rows
    with a ``text``, keeping all other columns. A null text counts as empty.

    The driver reads the tokenizer's file and sends the merges along.
    """
    return _tokenized(documents, tokenizer_path, "ids binary, decoded string",
                      lambda ids, text: (ids, text))


def token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """As encode_and_decode, with ``n_tokens`` and the SHA-256 hex digests
    ``ids_sha256`` and ``decoded_sha256`` in place of the long columns."""
    return _tokenized(documents, tokenizer_path, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                      lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                         hashlib.sha256(text.encode()).hexdigest()))


def _tokenized(documents: DataFrame, tokenizer_path: str, columns: str, made) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]
    types = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64()}
    kinds = [types[c.split()[1]] for c in columns.split(", ")]
    kept = documents.drop(*names)
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(WordTokenizer(file.read()))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = [made(*tokenizer.encode(t.as_py() or "")) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    names=[*part.schema.names, *names])

    return kept.mapInArrow(tokenize, with_columns(kept, columns))
