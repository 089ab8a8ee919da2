"""Builds packed training sequences from raw documents, stage by stage.

Every stage takes the documents that the stage before it kept. All but the last
return the columns of the documents table; the last returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideflow.llm import languages, queries, repeats, similar, toxicity
from strideflow.llm.tables import table, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")  # of the standard documents table
LEAST_CLOSENESS = 0.2  # to the nearest language profile; running text has 0.4 and more
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
REPEATED_BYTES = 200  # shorter passages stay, however many words they have


def keeps_columns(stage: Stage) -> Stage:
    """Let a stage see further columns under names of their own, so that no
    column that it adds meanwhile replaces one of them."""

    @wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        apart = docs.toDF(*(c if c in COLUMNS else f"_further{i}" for i, c in enumerate(docs.columns)))
        return stage(spark, apart, sf_dir).toDF(*docs.columns)

    return kept


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number that is never null or repeated and keeps the order of doc_id.

    It is doc_id itself where no row lacks or shares one. Else the rows are
    counted, nulls last, and written, so that every later read finds the same numbers.
    """
    unfit = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unfit.isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    ordered = docs.withColumn("_row", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "_row")
    return written(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered")


@keeps_columns
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every labelled language."""
    profiles = languages.fit_language_profiles(docs.select("doc_id", "text", "lang"))
    found = languages.identify_languages(docs, profiles)
    return found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_CLOSENESS)).select(docs.columns)


@keeps_columns
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier finds toxic."""
    model = toxicity.fit_toxicity_model(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


@keeps_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    rows = numbered(docs)
    groups = similar.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), SHINGLE_WORDS, SIMILAR_PERCENT)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(others, "_row", "left_anti").select(docs.columns)


@keeps_columns
def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts. Letters cut in
    two go too; a document may end up empty, and a null text does."""
    rows = numbered(docs)
    kept = repeats.remove_repeats(rows.select(F.col("_row").alias("doc_id"), "text"), REPEATED_BYTES)
    cut = rows.drop("text", "n_chars").join(kept.select(F.col("doc_id").alias("_row"), "text"), "_row")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack what is left. The ids of a sequence are those of its
    pieces in order of offset, as little-endian 32-bit numbers."""
    return queries.pack_documents(docs, keep_ids=True)


STAGES = [
    ("language identification", known_languages),
    ("toxicity", without_toxic),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeated_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table; each result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
