"""Cross-cutting audits: hashed-key collisions and duplicated workbook deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finsheets.functions.hashing import four_digit_year, key_text
from finsheets.plans.ledger import GL, family_records
from finsheets.plans.statement import STATEMENT, facts
from finsheets.sources.tables import Inputs


def key_collisions(parts: DataFrame, source: str, columns: list[str]) -> DataFrame:
    """Key texts reached by two or more distinct part tuples (NULL distinct from any text)."""
    tuples = parts.select(key_text(*columns).alias("key_text"), F.struct(*columns).alias("_t")).distinct()
    return (tuples.groupBy("key_text").agg(F.count(F.lit(1)).alias("n_tuples"))
                  .filter(F.col("n_tuples") >= 2)
                  .select(F.lit(source).alias("source"), "key_text", "n_tuples"))


def hash_collision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct business keys whose hashed key text is the same."""
    inp = Inputs.of(spark, root)
    stmt = facts(inp, STATEMENT).select("Line_No", "Dimension", four_digit_year("Year").alias("Year4"), "Month")
    gl = family_records(inp, GL).select(*GL.key)
    return (key_collisions(stmt, "statement", ["Line_No", "Dimension", "Year4", "Month"])
            .unionByName(key_collisions(gl, "gl", list(GL.key))))


def _fingerprints(workbook_sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """An order-independent fingerprint of each workbook's distinct sheets and rows.

    Two independent 64-bit hashes of every distinct element are summed per
    workbook (as decimals, so the sums cannot overflow), together with the
    element counts.  The sums are partial aggregates: a huge workbook is
    reduced in parallel.
    """
    sheets = workbook_sheets.select("path", F.struct("sheet_index", "sheet", "hidden").alias("_e")).distinct()
    rows = sheet_rows.select("path", F.struct("sheet_index", "row_no", "cells").alias("_e")).distinct()

    def summed(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("path").agg(
            F.count(F.lit(1)).alias(f"{tag}_n"),
            F.sum(F.xxhash64("_e").cast("decimal(38,0)")).alias(f"{tag}_h1"),
            F.sum(F.hash(F.lit(tag), "_e").cast("decimal(38,0)") * F.lit(4294967311)
                  + F.hash("_e", F.lit(1)).cast("decimal(38,0)")).alias(f"{tag}_h2"),
        )

    fp = summed(sheets, "s").join(summed(rows, "r"), "path", "left")
    return fp.select("path", F.struct("s_n", "s_h1", "s_h2", F.coalesce("r_n", F.lit(0)).alias("r_n"),
                                      "r_h1", "r_h2").alias("fingerprint"))


def duplicate_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks delivered more than once under different names with identical content.

    Candidates share a fingerprint; each candidate is then compared element
    by element with the first workbook of its group only (one join per
    member, never all pairs), and only exact matches are reported.
    """
    inp = Inputs.of(spark, root)
    sheets, rows = inp.workbook_sheets, inp.sheet_rows
    fp = _fingerprints(sheets, rows)
    w = Window.partitionBy("fingerprint")
    groups = fp.withColumns({"group_first": F.min("path").over(w), "_size": F.count(F.lit(1)).over(w)}) \
               .filter(F.col("_size") >= 2).select("path", "group_first")

    def matched(elements: DataFrame, tag: str) -> DataFrame:
        mine = elements.join(groups, "path").select("path", "group_first", "_e").distinct()
        first = elements.select(F.col("path").alias("group_first"), "_e").distinct()
        both = mine.join(first, ["group_first", "_e"], "inner")
        return both.groupBy("path").agg(F.count(F.lit(1)).alias(f"{tag}_matched"))

    s_el = sheets.select("path", F.struct("sheet_index", "sheet", "hidden").alias("_e"))
    r_el = rows.select("path", F.struct("sheet_index", "row_no", "cells").alias("_e"))
    counts = fp.select("path", F.col("fingerprint.s_n").alias("s_n"), F.col("fingerprint.r_n").alias("r_n"))
    check = (groups.join(counts, "path")
             .join(counts.select(F.col("path").alias("group_first"), F.col("s_n").alias("fs_n"),
                                 F.col("r_n").alias("fr_n")), "group_first")
             .join(matched(s_el, "s"), "path", "left").join(matched(r_el, "r"), "path", "left"))
    same = ((F.col("s_n") == F.col("fs_n")) & (F.col("r_n") == F.col("fr_n"))
            & (F.coalesce("s_matched", F.lit(0)) == F.col("s_n"))
            & (F.coalesce("r_matched", F.lit(0)) == F.col("r_n")))
    exact = check.filter(same).select("path", "group_first")
    wg = Window.partitionBy("group_first")
    return (exact.withColumn("n", F.count(F.lit(1)).over(wg)).filter(F.col("n") >= 2)
                 .select("path", "group_first", F.col("n").cast("bigint").alias("n")))
