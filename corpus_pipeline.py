"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finsheets.llm.exact_dedup import drop_exact_duplicates
from finsheets.llm.mixing import repeat_documents
from finsheets.llm.near_dedup import drop_near_duplicates
from finsheets.llm.packing import default_vocabulary, pack_documents
from finsheets.llm.quality import accepted
from finsheets.llm.tables import read
from finsheets.store import stage


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return accepted(docs, read(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return repeat_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to ``documents``; each result is written and read again by the next."""
    docs = read(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, folder), name.replace(" ", "-"))
    return docs
