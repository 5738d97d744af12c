"""Statement, cost, rate and range sheets on hand-built sheet rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finsheets.plans import  statement
from sheets_builder import e, n, row, snapshot, t

PATH = "/landing/finance/C0300/20240318_Data_A2023.xlsx"


def periods(*vals):
    return list(vals) + [None] * (31 - len(vals))


def statement_snapshot(spark):
    rows = [
        (PATH, "A2023", 5, row(None, t("Line"), t("Dimension"), t("Account"), None, None, t("Jan"), t("Feb"))),
        (PATH, "A2023", 6, row(None, n(1), t("North"), t("Sales"), None, None, n(100), n(110.5))),
        (PATH, "A2023", 7, row(None, n(2), t("North"), t("Costs"), None, None, n(-40))),
        (PATH, "A2023", 8, row(None, n(3), t("North"), None, None, None, n(5), n(5))),
        (PATH, "A2023", 9, row(None, n(4), t("North"), n(0), None, None, n(5), n(5))),
        (PATH, "A2023", 10, row(None, n(5), t("North"), t("0"), None, None, n(1), e("#DIV/0!"))),
        (PATH, "A2023", 11, row(None, n(6), t("North"), t("Note"), None, None, n(9), n(9))),
        (PATH, "A2023", 16, row(None, n(1), t("South"), t("Sales"), None, None, n(7), n(8))),
        (PATH, "CostA2023", 6, row(None, n(1), t("North"), t("Power"), t("kWh"), None, n(12.5))),
        (PATH, "CostA2023", 7, row(None, n(2), t("North"), t("Heading"), None, None, n(1))),
        (PATH, "CostA2023", 8, row(None, n(0), t("North"), t("Water"), t("m3"), None, n(1))),
        (PATH, "CostA2023", 9, row(None, n(4), t("North"), t("Steam"), n(0), None, n(1))),
        (PATH, "CostA2023", 10, row(None, None, t("North"), t("Fuel"), t("litre"), None, n(3))),
        (PATH, "CostA2023", 11, row(None, n(6), t("North"), None, t("ton"), None, n(4))),
    ]
    layouts = [("statement", "S1", 6, 10), ("statement", "S2", 16, 17), ("cost", "C1", 6, 11)]
    return snapshot(spark, [(PATH, "2024-03-18 10:00:00")],
                    [(PATH, 0, "A2023"), (PATH, 1, "CostA2023")], rows, layouts)


def test_statement_golden_case(spark):
    inp = statement_snapshot(spark)
    f = statement.facts(inp, statement.STATEMENT).collect()
    assert len(f) == 4 * 31
    assert sum(1 for r in f if r.Amount != 0) == 6
    assert sum(r.Amount for r in f if r.Month == "Jan") == Decimal("68")
    assert sum(r.Amount for r in f if r.Month == "Feb") == Decimal("118.5")
    assert {r.row_no for r in f} == {6, 7, 10, 16}
    assert {r.Account for r in f if r.row_no == 10} == {"0"}
    assert [r.Month for r in f if r.row_no == 6][:3] == ["Jan", "Feb", "Mar"]
    assert {r.Year for r in f} == {2023} and {r.Entity for r in f} == {"C0300"}
    assert {r.Line_No for r in f} == {"1", "2", "5"}


def test_statement_rejections(spark):
    inp = statement_snapshot(spark)
    got = {(r.row_no, r.reason) for r in statement.rejected_rows(inp, statement.STATEMENT).collect()}
    assert got == {(8, "blank account"), (9, "zero account")}


def test_cost_golden_case(spark):
    inp = statement_snapshot(spark)
    f = statement.facts(inp, statement.COST).collect()
    assert len(f) == 3 * 31
    assert sum(r.Amount for r in f if r.Month == "Jan") == Decimal("19.5")
    got = {(r.row_no, r.reason) for r in statement.rejected_rows(inp, statement.COST).collect()}
    assert got == {(7, "blank unit"), (8, "zero line"), (9, "zero unit")}


def test_overlapping_blocks_keep_a_row_once(spark):
    inp = statement_snapshot(spark)
    inp = inp.with_tables(sheet_layouts=spark.createDataFrame(
        [("statement", "S1", 6, 10), ("statement", "S9", 6, 7)], "layout string, block string, row_from int, row_to int"))
    f = statement.facts(inp, statement.STATEMENT)
    assert f.filter("row_no = 6").count() == 31


RATE = "/landing/finance/C0300/Exchange rate 2025.xlsx"


def rate_snapshot(spark, type_row=None):
    rows = [
        (RATE, "2025", 1, row(t("Monthly rates"))),
        (RATE, "2025", 2, row(t("Year 2025"), t("USD"), None, None, t("EUR"))),
        (RATE, "2025", 3, type_row or row(None, t("Buy1"), t("Sell1"), t("Mid1"), t("Buy2"), t("Sell2"), t("Mid2"))),
        (RATE, "2025", 4, row(t("Jan"), n(33), n(34), n(33.5), n(36), n(37), n(36.5))),
        (RATE, "2025", 5, row(t("Feb"), n(32), n(33), n(32.5), n(35), None, n(35.5))),
        (RATE, "2024", 4, row(t("Jan"), n(1), n(1), n(1), n(1), n(1), n(1))),
    ]
    return snapshot(spark, [(RATE, "2025-01-05 09:00:00")], [(RATE, 0, "2024"), (RATE, 1, "2025")], rows, [])


RATIO = "/landing/finance/C0300/20240114_Ratio Pack_KG03.xlsx"


def test_cost_restatement_changes_between_deliveries(spark):
    later = "/landing/finance/C0300/20240418_Data_A2023.xlsx"
    inp = statement_snapshot(spark)
    rows = inp.sheet_rows.filter("sheet = 'CostA2023'").withColumn("path", F.lit(later))
    changed = rows.withColumn("cells", F.when(F.col("row_no") == 6, F.array(
        F.lit(None).cast("struct<kind:string,value:string>"),
        F.struct(F.lit("number").alias("kind"), F.lit("1").alias("value")),
        F.struct(F.lit("text").alias("kind"), F.lit("North").alias("value")),
        F.struct(F.lit("text").alias("kind"), F.lit("Power").alias("value")),
        F.struct(F.lit("text").alias("kind"), F.lit("MWh").alias("value")))).otherwise(F.col("cells")))
    import datetime as dt
    landing = inp.landing_files.unionByName(spark.createDataFrame(
        [(later, later.rsplit("/", 1)[-1], 100, dt.datetime(2024, 4, 18))],
        "path string, file_name string, size_bytes bigint, modified_at timestamp"))
    sheets = inp.workbook_sheets.unionByName(spark.createDataFrame([(later, 1, "CostA2023", False)],
                                                                   "path string, sheet_index int, sheet string, hidden boolean"))
    both = inp.with_tables(landing_files=landing, workbook_sheets=sheets, sheet_rows=inp.sheet_rows.unionByName(changed))
    out = statement.changes_between_deliveries(both, statement.COST, ("Items", "Unit", "Amount")).collect()
    assert {(r.Month, r.old_unit, r.new_unit, str(r.old_amount), str(r.new_amount)) for r in out if r.Month == "Jan"} == \
        {("Jan", "kWh", "MWh", "12.5000", "0.0000")}
    assert len(out) == 31
