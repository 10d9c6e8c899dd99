"""Prepare documents for language-model training, one stage after the other.

Documents of poor quality go, one document of each group of near copies stays, documents
that give away benchmark items go, sources are mixed to their target weights, and the mix
is written as token files. Every stage's result is a Parquet table that the next one
reads, so a run that stops can be taken up from its last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callsift.llm.decontamination import without_leaks
from callsift.llm.mixing import mixed_documents
from callsift.llm.neardup import without_near_duplicates
from callsift.llm.quality import good_documents
from callsift.llm.tables import read_table
from callsift.llm.tokens import tokenised
from callsift.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of all sources at their target weights; a document may occur up to three times."""
    return mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix; per document, what the files hold."""
    return tokenised(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``; returns the last stage's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
