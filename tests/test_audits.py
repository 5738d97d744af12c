"""Duplicate workbooks and key-text collisions on built snapshots (contents made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from finsheets.plans import audits
from sheets_builder import n, row, snapshot, t

ROOT = "/landing/finance/C0300"


def books(spark):
    a, b, c, d = (f"{ROOT}/20240101_Data_A2024{s}.xlsx" for s in ("", " - Copy", "_v2", "_v3"))
    rows = []
    for p in (a, b, c, d):
        rows.append((p, "A2024", 6, row(None, n(1), t("North"), t("Sales"), None, None, n(5))))
        rows.append((p, "A2024", 7, row(None, n(2), t("North"), t("Costs"), None, None, n(-1))))
    rows[4] = (c, "A2024", 6, row(None, n(1), t("North"), t("Sales"), None, None, n(5.5)))
    files = [(p, "2024-01-01 10:00:00") for p in (a, b, c, d)]
    sheets = [(p, 0, "A2024") for p in (a, b, c, d)]
    inp = snapshot(spark, files, sheets, rows, [])
    hidden = inp.workbook_sheets.withColumn("hidden", F.col("path") == F.lit(d))
    return inp.with_tables(workbook_sheets=hidden), (a, b, c, d)


def test_only_exact_copies_are_reported(spark):
    inp, (a, b, c, d) = books(spark)
    got = {(r.path, r.group_first, r.n) for r in audits.duplicate_workbooks(spark, inp).collect()}
    first = min(a, b)
    assert got == {(a, first, 2), (b, first, 2)}


def test_key_text_collisions(spark):
    df = spark.createDataFrame([("a_b", "c"), ("a", "b_c"), (None, "x"), ("x", None), ("q", "r")], "p1 string, p2 string")
    got = {(r.key_text, r.n_tuples) for r in audits.key_collisions(df, "s", ["p1", "p2"]).collect()}
    assert got == {("a_b_c", 2), ("x", 2)}
