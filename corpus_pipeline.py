"""From raw documents to packed training sequences.

``run(spark, folder)`` applies the stages in order.  Each stage reads what the
stage before it kept, from a table written to the shared checkpoint folder, so
a lost executor never sends work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.llm.decontamination import without_benchmark_copies
from lakewarden.llm.frames import corpus_table, kept_table
from lakewarden.llm.language import fit_languages, predict_languages
from lakewarden.llm.packing import packed_sequences
from lakewarden.llm.personal_data import without_personal_data
from lakewarden.llm.simhash import without_near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text belongs to no language of the corpus; ``lang`` becomes the language found."""
    found = predict_languages(docs, fit_languages(docs)).where("not rejected")
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    return without_benchmark_copies(docs, corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark_copies", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents table in ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
