"""Reports over the histories of two entities, against plain computations over their active versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from finsheets.functions.cells import PERIODS
from finsheets.plans import analysis, ledger
from sheets_builder import n, row, snapshot, t

FOLDER = "/landing/finance"
FOURTH = Decimal("0.0001")


def statement(line, dimension, account, amounts):
    """A statement row whose months are ``amounts`` and whose other periods are 1."""
    return row(None, line and t(line), dimension and t(dimension), account and t(account), None, None,
               *[n(a) for a in amounts], *[n(1)] * (len(PERIODS) - 12))


@pytest.fixture(scope="module")
def inp(spark):
    """Made-up deliveries: restated amounts, a vanished line, a line without number, labels in several spellings."""
    files, sheets, rows, ledgers = [], [], [], []

    def book(entity, name, at, sheet, body):
        path = f"{FOLDER}/{entity}/{name}"
        files.append((path, at))
        if sheet:
            sheets.append((path, 0, sheet))
            rows.extend((path, sheet, no, cells) for no, cells in body)

    for e, entity in enumerate(("C1", "C2")):
        year = lambda *first: [*first, *[0] * (12 - len(first))]
        first = [(6, statement("1", "CONSOL", "Sales", year(10 + e, 20, 30))), (7, statement("2", "consol ", "Rent", year(5, 5, 5.55555))),
                 (8, statement(None, None, "sales", year(1, 1, 1))), (9, statement("2", "consol ", "Rent", year(7, 0, 0)))]
        later = [(6, statement("1", "CONSOL", " SALES ", year(10 + e, 21, 30))), (8, statement(None, None, "sales", year(1, 1, 1)))]
        book(entity, "20240410_Data_A2024.xlsx", "2024-04-10 08:00:00", "A2024", first)
        book(entity, "20240510_Data_A2024.xlsx", "2024-05-10 08:00:00", "A2024", later if e else first)
        book(entity, "20240511_Data_A2024.xlsx", "2024-05-11 08:00:00", None, [])
        book(entity, "20240115_Data_E2024.xlsx", "2024-01-15 08:00:00", "A2024",
             [(6, statement("1", "CONSOL", "Sales", [9] * 6 + [0] * 6)), (7, statement("3", "Other", "Wages", [2] * 12))])
        book(entity, "20231110_Data_P2024.xlsx", "2023-11-10 08:00:00", "P2024", [(6, statement("1", "CONSOL", "Plan", [8] * 12))])
        rate = [(2, row(t("Year 2024"), t("USD "), None, None)), (3, row(None, t("Buying1"), t("Selling1"), t("Mid1")))]
        rate += [(4 + m, row(t(PERIODS[m]), n(1), n(2), n((3 + e, 7, 0)[m]))) for m in range(3)]
        book(entity, "Exchange rate 2024.xlsx", "2024-01-01 08:00:00", "2024", rate)
        for k, lines in enumerate((["1,a,1,2024,10.00005,x", "1,a,01,2024,5,y", ",b,2,2024,,x"],
                                   ["1,a,1,2024,10.00005,x", "1,a,1,2024,12,x", "2,c,1,2024,3,x"], ["2,c,1,2024,0,x"][:e])):
            path = f"{FOLDER}/{entity}/GL_{k}.csv"
            files.append((path, f"2024-0{k + 1}-05 08:00:00"))
            ledgers.append((path, "gl_account_number,gl_account_name,gl_month,gl_year,gl_amount,gl_src\n" + "\n".join(lines)))
    due = [("C1", "A", 2024, dt.date(2024, 4, 1)), ("C1", "A", 2024, dt.date(2024, 6, 1)), ("C2", "A", 2025, dt.date(2024, 4, 1)),
           ("C9", "P", 2024, dt.date(2023, 11, 1))]
    calendar = spark.createDataFrame(due, "entity string, feed string, year int, due_month date")
    return snapshot(spark, files, sheets, rows, [("statement", "all", 6, 20), ("cost", "none", 6, 7)], ledgers).with_tables(
        delivery_calendar=calendar)


def summed(pairs):
    out = defaultdict(Decimal)
    for key, amount in pairs:
        out[key] += amount
    return dict(out)


def test_vanished_lines(spark, inp):
    found = analysis.vanished_statement_lines(spark, inp).collect()
    # Only the second entity's last delivery lacks the rent line, which had been delivered twice.
    assert {(r.feed, r.Entity, r.Line_No, r.Account) for r in found} == {("A", "C2", "2", "Rent")}
    assert len(found) == 2 * len(PERIODS) and {r.last_path for r in found} == {f"{FOLDER}/C2/20240510_Data_A2024.xlsx"}


def test_balance_movements(spark, inp):
    versions = ledger.gl_ledger_load(spark, inp).collect()
    found = {(r.Entity, r.gl_account_number, r.gl_year, r.gl_month, r.load_dts): (r.previous_amount, r.amount, r.change)
             for r in analysis.gl_balance_movements(spark, inp).collect()}
    amount = lambda v: Decimal(repr(v.gl_amount)).quantize(FOURTH, ROUND_HALF_UP) if v.gl_amount is not None else Decimal(0)
    want = {}
    for entity in ("C1", "C2"):
        own = [v for v in versions if v.Entity == entity]
        for balance in {(v.gl_account_number, v.gl_year, v.gl_month) for v in own}:
            before = Decimal(0)
            for at in sorted({v.load_dts for v in own}):
                now = sum((amount(v) for v in own if (v.gl_account_number, v.gl_year, v.gl_month) == balance
                           and v.load_dts <= at < v.scd_end), Decimal(0))
                if now != before:
                    want[(entity, *balance, at)] = (before, now, now - before)
                before = now
    assert found == want and len(want) > 5


def test_delivery_gaps(spark, inp):
    found = {(r.Entity, r.feed, r.Year, str(r.due_month), r.unusable_files) for r in analysis.delivery_gaps(spark, inp).collect()}
    assert found == {("C1", "A", 2024, "2024-06-01", 0), ("C2", "A", 2025, "2024-04-01", 0), ("C9", "P", 2024, "2023-11-01", 0)}
    may = inp.delivery_calendar.limit(1).withColumn("due_month", F.lit(dt.date(2024, 5, 1)))
    only_broken = inp.with_tables(delivery_calendar=may, landing_files=inp.landing_files.where("path not like '%20240510%'"))
    assert [r.unusable_files for r in analysis.delivery_gaps(spark, only_broken).collect()] == [1]
