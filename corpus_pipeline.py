"""Turns raw documents into packed training sequences.

Each stage gets what its predecessor kept, written as Parquet and read again. All but
the last return the columns of ``documents``:

1. ``quality``: documents that the quality rules reject go.
2. ``copies``: one document of each near-duplicate group stays.
3. ``privacy``: personal data and the terms that give it away are replaced.
4. ``packing``: texts are tokenised and packed into sequences.

Null and empty texts are rejected by the first stage; repeated rows are copies of each
other for the second.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from timberflow.llm.bpe import default_vocabulary
from timberflow.llm.graphs import saved
from timberflow.llm.near_duplicates import keep_one
from timberflow.llm.packing import pack_documents
from timberflow.llm.privacy import sanitise
from timberflow.llm.quality import keep_good


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose text passes the weighted quality rules."""
    return keep_good(spark, docs)


def copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, on five-word shingles."""
    return keep_one(spark, docs)


def privacy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data replaced in their text."""
    return sanitise(spark, docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in sequences."""
    return pack_documents(docs, default_vocabulary("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("copies", copies),
    ("privacy", privacy),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
