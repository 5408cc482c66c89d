"""Turns raw documents into packed training sequences, in stages that each write a table.

Each stage takes all documents that the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm import compression_quality, contamination, language_id, near_duplicates, packing
from weir.llm.storage import saved
from weir.llm.tokens import tokenizer_file

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that the compression classifier takes for good ones."""
    classifier = compression_quality.fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(classifier.column(spark, F.col("text")) >= compression_quality.ACCEPTED)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents in one of the corpus's languages; those without letters or a clear language go."""
    model = language_id.fit_on_documents(docs, language_id.vocabulary())
    found = model.column(spark, F.col("text"))
    return docs.where((found["lang_pred"] != language_id.UNKNOWN) & (found["score"] >= 0.5))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.without_copies(docs, near_duplicates.near_duplicate_groups(docs))


def free_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a question of the benchmark."""
    leaks = contamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return contamination.without_leaks(docs, leaks)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file()))


STAGES: list[tuple[str, Stage]] = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", free_of_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
