"""The stages from documents to packed sequences, on rows made up for the tests."""

import collections
import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", t and len(t)) for i, t in rows], SCHEMA)


def test_packed_sequences_hold_the_token_ids(spark):
    texts = {1: "one small text", 2: "word " * 1500, 3: None}
    found = collections.defaultdict(list)
    for p in corpus_pipeline.packed(spark, _documents(spark, texts.items()), "").orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        found[p["doc_id"]].append((p["start"], ids))
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in texts.items():
        assert reference.decode(sum((ids for _, ids in sorted(found[i])), [])[:-1]) == (text or "")


def test_documents_with_repeated_or_null_ids_stay(spark):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in ("red", "blue", "green", "sun", "moon")]
    passage = " ".join(f"shared{k}" for k in range(40))
    rows = [(7, texts[0]), (7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3] + "A" + passage),
            (9, texts[4] + "B" + passage), (3, texts[4] + "B" + passage)]
    docs = _documents(spark, rows).repartition(3)
    single = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert single.columns == docs.columns
    want = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3] + "A" + passage), (3, texts[4] + "B" + passage)]
    assert collections.Counter((r["doc_id"], r["text"]) for r in single.collect()) == collections.Counter(want)
    cut = corpus_pipeline.without_repeated_passages(spark, _documents(spark, want), "").collect()
    want = [(i, t.removesuffix(passage)) for i, t in want]
    assert collections.Counter((r["doc_id"], r["text"]) for r in cut) == collections.Counter(want)
    assert all(r["n_chars"] == len(r["text"]) for r in cut)


def test_further_columns_keep_their_values(spark, tmp_path):
    rows = [(i, f"kolo miro tesa number {i} " * 3) for i in range(8)]
    own = {"score": "mine", "Lang_Pred": "mine too", "predicted": "0", "_row": "first", "my note": None}
    docs = _documents(spark, rows).selectExpr("*", *(f"string({v!r}) as `{c}`" if v else f"string(null) as `{c}`" for c, v in own.items()))
    spark.createDataFrame([(i, 0) for i in range(8)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.known_languages, corpus_pipeline.without_toxic, corpus_pipeline.one_of_each_group):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all([r[c] for c in own] == list(own.values()) for r in found)
