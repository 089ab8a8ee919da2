"""Text operators against brute force, on rows made up for the tests."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from strideflow.llm import languages, packing, repeats, similar, tokens, toxicity

ODD_TEXTS = [None, "", "   ", "one", "One  two", "one two", "1 2 3", "é ß 日本", "\n\t", "a\x1cb",
             "It's <|endoftext|> HERE's", "Σας ΣΑΣ", "x" * 3000]


def _near_copies(rng, count=60):
    base = [rng.choice("red blue green sun moon tree car dog".split()) + str(rng.randrange(40)) for _ in range(60)]
    texts = []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = str(rng.random())
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + _near_copies(rng) + _near_copies(rng, 20) + ["only copy"] * 4
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, component_id string").repartition(3)


def _texts(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}


def _sets(texts, width):
    out = {}
    for i, text in texts.items():
        ascii_lower = "".join(c.lower() if c.isascii() else c for c in text)
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in ascii_lower).split(" ") if w]
        out[i] = {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()
    return out


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (1, 50)])
def test_similar_documents_match_all_pairs(documents, width, percent):
    sets = _sets(_texts(documents), width)
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if v == b else v for k, v in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in similar.similar_documents(documents, width, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_large_regions_are_joined_in_blocks(documents, monkeypatch):
    whole = similar.similar_documents(documents, 4, 85).orderBy("doc_id").collect()
    monkeypatch.setattr(similar, "UNIT_SHINGLES", 600)
    assert similar.similar_documents(documents, 4, 85).orderBy("doc_id").collect() == whole


@pytest.mark.parametrize("length", [20, 60])
def test_repeats_match_counting_every_string(documents, length):
    texts = {i: t.encode() for i, t in _texts(documents).items()}
    seen = collections.Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    for row in repeats.remove_repeats(documents, length).collect():
        text = texts[row["doc_id"]]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (row["n_bytes"], row["n_removed"]) == (len(text), gone.sum())
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert row["text"] == kept.decode(errors="ignore")
        assert row["n_spans"] == len(row["spans"]) and sum(b - a for a, b in row["spans"]) == gone.sum()


def test_difference_cover_has_every_distance():
    period, cover = repeats.difference_cover(140)
    assert period == 133
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_automaton_agrees_with_the_tokenizer(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    for row in tokens.encode_and_decode(documents, path).collect():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == np.array(ids, "<u4").tobytes()
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_packed_pieces_rebuild_the_documents(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, size = Tokenizer.from_file(path), 64
    pieces = packing.pack_pieces(packing.token_pieces(documents, path, size, 2, keep_ids=True), size).collect()
    found, places = collections.defaultdict(dict), collections.defaultdict(list)
    for p in pieces:
        found[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in _texts(documents).items():
        assert sum((ids for _, ids in sorted(found[i].items())), []) == [*reference.encode(text, add_special_tokens=False).ids, 2]
    for parts in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= size
    assert len(places) <= 1.1 * sum(p["length"] for p in pieces) / size + 1


def test_languages_are_told_apart(spark):
    made = {"aa": "kolo miro tesa", "bb": "schun grat wolp"}
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(made[k].split()) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    train = spark.createDataFrame([*rows, (90, None, "aa"), (91, "kolo", None)], "doc_id long, text string, lang string")
    profiles = languages.fit_language_profiles(train)
    asked = spark.createDataFrame([(1, "miro kolo tesa"), (2, "GRAT wolp"), (3, "12 !"), (4, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in languages.identify_languages(asked, profiles).collect()}
    assert got == {1: "aa", 2: "bb", 3: "und", 4: "und"}
    nothing = languages.fit_language_profiles(train.limit(0))
    assert {r["lang_pred"] for r in languages.identify_languages(asked, nothing).collect()} == {"und"}


def test_toxicity_holds_out(spark):
    """The marked words are made up and stand for insults."""
    rng = random.Random(6)
    plain = [f"w{k}" for k in range(80)]
    rows = []
    for i in range(600):
        words, bad = rng.choices(plain, k=40), i % 3 == 0
        if bad:
            words[rng.randrange(40)] = rng.choice(["glorp", "snark"])
        rows.append((i, " ".join(words), int(bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(df, df.where("doc_id < 400").select("doc_id", "toxic"))
    held = toxicity.score_toxicity(df, model).where("doc_id >= 400").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in held]) > 0.95
    assert toxicity.fit_toxicity_model(df, df.limit(0).select("doc_id", "toxic")) is None


def test_toxicity_learns_from_all_texts(spark):
    """Each made-up word stands in eight texts only, which are dealt over shards."""
    rows = [(i, f"a{i // 8} b{i // 8}" + " glorp" * (i % 8 == 7 and i % 3 == 0), int(i % 8 == 7 and i % 3 == 0)) for i in range(8000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(df, df.select("doc_id", "toxic"))
    assert len(model.vocabulary) > 0.9 * 2000
    asked = toxicity.score_toxicity(df, model).collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in asked]) > 0.99


def test_empty_tables_give_empty_results(documents):
    none = documents.limit(0)
    assert similar.similar_documents(none, 4, 85).count() == 0
    assert repeats.remove_repeats(none, 20).count() == 0
    assert packing.pack_pieces(none.selectExpr("doc_id", "1L as length"), 8).count() == 0
    assert toxicity.score_toxicity(none, None).count() == 0
