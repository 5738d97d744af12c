"""Exact deduplication by content hash.

Texts are equal when they are identical after each run of white space is
replaced by one space.  Rows are grouped by a 128-bit hash of that text
together with the text itself, so the aggregation compares the bytes inside
each hash group and a hash collision never merges two texts.  Spark
aggregates before it shuffles, so a text with a billion copies leaves each
task once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.llm.tables import WHITE_SPACE, read, whole_text


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among rows with an equal text, and ``kept``
    marks the row that has it.  A null text counts as empty.  A row without an
    id never stands for others; it is kept, because no id could replace it.
    Repeated rows with one id count as copies and share its ``kept``.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        F.regexp_replace(whole_text(text_col), WHITE_SPACE, " ").alias("same_text"))
    hashed = texts.select("doc_id", "same_text", content_hash(F.col("same_text")).alias("content_hash"))
    groups = (hashed.groupBy("content_hash", "same_text")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("content_hash", F.sha2("same_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    # The rows find their group without carrying the text through another shuffle.
    rows = hashed.select("doc_id", "content_hash", F.sha2("same_text", 256).alias("text_sha256"))
    return (rows.join(groups, ["content_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("keep_id"))).alias("kept"),
                    "text_sha256"))


def kept_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose id is a ``doc_id`` of ``kept``, once for each id and text, and all without an id."""
    ids = kept.where("doc_id is not null").select(F.col("doc_id").alias("__kept_id")).distinct()
    same_text = F.md5(F.regexp_replace(whole_text(text_col), WHITE_SPACE, " "))
    once = (docs.join(ids, F.col(id_col) == F.col("__kept_id"), "left_semi")
            .withColumn("__same_text", same_text).dropDuplicates([id_col, "__same_text"]).drop("__same_text"))
    return once.unionByName(docs.where(F.col(id_col).isNull()))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that :func:`exact_duplicates` keeps.

    Of rows that repeat both id and text one stays; rows without an id all stay.
    """
    return kept_rows(docs, exact_duplicates(docs, id_col, text_col).where("kept"), id_col, text_col)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of ``documents`` stays for each text, for every document."""
    return exact_duplicates(read(spark, folder, "documents"))
