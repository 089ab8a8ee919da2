"""The training-text operators applied to the stored tables.

Every query takes (spark, base) and reads whole tables ``base/<name>.parquet``.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm import (
    chat, exact_search, languages, manifest, neighbours, packing, repeats, similar, tokens, toxicity, trie, urls, webarchive)
from strideflow.llm.tables import table

URL_RULES = (
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
)

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
CAPTURED = "2026-01-01T00:00:00Z"  # the pages table has no time of capture


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """The part, from 0, that a document belongs to in held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = table(spark, base, "documents")
    held_out = _fold(4) == 2
    profiles = languages.fit_language_profiles(documents.where(~held_out).select("doc_id", "text", "lang"))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return languages.identify_languages(rows, profiles).select("doc_id", "held_out", "lang_pred", "score")


def chat_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every logged conversation that is no prefix of another, as one text."""
    return chat.format_chats(table(spark, base, "conversations"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages to keep, by host rules and a language model of their URLs."""
    return urls.judge_urls(table(spark, base, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels."""
    documents = table(spark, base, "documents")
    held_out = _fold(3) == 1
    model = toxicity.fit_toxicity_model(documents, table(spark, base, "labels").where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return toxicity.score_toxicity(rows, model).select("doc_id", "held_out", "score", "predicted")


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    rows = table(spark, base, "documents").select("doc_id", "text")
    return tokens.token_digests(rows, _tokenizer("word_bpe_49k.json")).drop("text")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents tokenized and packed into as few training sequences as possible."""
    return pack_documents(table(spark, base, "documents"))


def pack_documents(documents: DataFrame, keep_ids: bool = False) -> DataFrame:
    """The packed pieces of the documents; with ``keep_ids`` they have their token ids, not only digests."""
    pieces = packing.token_pieces(documents, _tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS, END_TOKEN, keep_ids, numbered=True)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def exact_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = table(spark, base, "embeddings")
    return exact_search.exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """About the ten nearest vectors for every hundredth vector."""
    vectors = table(spark, base, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def similar_groups(spark: SparkSession, base: str) -> DataFrame:
    """Documents grouped by texts that share 85 % of their four-word shingles."""
    return similar.similar_documents(table(spark, base, "documents"), width=4, percent=85)


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice."""
    return repeats.remove_repeats(table(spark, base, "documents"), length=400, digest_only=True)


def conversation_trie(spark: SparkSession, base: str) -> DataFrame:
    """The prefix trie of all conversations, most of which start with turns of another one."""
    turns = table(spark, base, "conversations")
    conv = F.col("conv_id")
    branches = turns.select(conv, (conv - conv % 5).alias("base_id"), (F.crc32(conv.cast("string")) % 9).alias("head")).distinct()
    return trie.prefix_trie(turns, branches)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    archives = webarchive.write_archives(table(spark, base, "pages"), CAPTURED)
    records = webarchive.read_records(webarchive.archive_records(archives), keep_payload=False)
    return records.select(
        webarchive.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        webarchive.page_of("refers_to").alias("refers_to"))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against a copy in which a
    fifth of the texts have lost their capital letters."""
    documents = table(spark, base, "documents")
    fields = lambda text: manifest.row_digest("doc_id", "source", "lang", "n_chars", text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaf = fields(F.col("text"))
    return manifest.merkle_manifest(documents.select(
        "doc_id", "source", leaf.alias("leaf"), F.when(altered, fields(lowered)).otherwise(leaf).alias("claimed")))
