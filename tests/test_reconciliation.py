"""Forecasts, currency effects, ledger packs, repaired ledger keys and averages against plain computations.

All deliveries are made up for the tests.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from hashlib import sha256

import pytest

from finsheets.functions.cells import PERIODS
from finsheets.plans import analysis, ledger, statement
from sheets_builder import e, n, row, snapshot, t

FOLDER = "/landing/finance"
FOURTH = Decimal("0.0001")
MONTHS = PERIODS[:12]


def fourth(x) -> Decimal:
    return Decimal(repr(x) if isinstance(x, float) else x or 0).quantize(FOURTH, ROUND_HALF_UP)


def line(number, dimension, months, averages=()):
    """A statement row; averages not given are blank."""
    return row(None, number and t(number), t(dimension), t("Account"), None, None,
               *[n(a) if isinstance(a, (int, float)) else a for a in months], *averages)


@pytest.fixture(scope="module")
def inp(spark):
    """Two entities with forecasts, two years of actuals, rates, ledgers and ratio packs."""
    files, sheets, rows, ledgers = [], [], [], []

    def book(entity, name, at, sheet, body):
        path = f"{FOLDER}/{entity}/{name}"
        files.append((path, at))
        sheets.append((path, 0, sheet))
        rows.extend((path, sheet, no, cells) for no, cells in body)

    def pack(entity, name, at, period, accounts):
        head = row(None, None, t("ID"), t("Description"), t("G0000 - Statutory View"))
        data = [(5 + i, row(None, None, number, t("Cash"), n(amount))) for i, (number, amount) in enumerate(accounts)]
        data += [(8, row(None, period))] if len(data) < 4 else []
        book(entity, name, at, "Fin Ratio BS", [(4, head), *data])

    for k, entity in enumerate(("C1", "C2")):
        for year in (2023, 2024):
            open_months = [0] * (9 if year == 2024 else 2 * k)
            fill = lambda first: [first + m for m in range(12 - len(open_months))] + open_months
            body = [(6, line("1", "CONSOL", fill(10 + k))), (7, line("1", "CONSOL", fill(3.33335))), (8, line(None, "Other", fill(year)))]
            body += [(9, line("4", "Closed", fill(-7)))] if year == 2023 else [(9, line("5", "Opened", fill(8)))]
            book(entity, f"{year}0410_Data_A{year}.xlsx", f"{year}-04-10 08:00:00", f"A{year}", body)
            rate = [(2, row(t(f"Year {year}"), t("USD"), None, None)), (3, row(None, t("Buying1"), t("Selling1"), t("Mid1")))]
            rate += [(4 + m, row(t(MONTHS[m]), n(1), n(2), n(per and per + k + year - 2023))) for m, per in enumerate((3, 7, 0, 1.7))]
            book(entity, f"Exchange rate {year}.xlsx", f"{year}-01-01 08:00:00", str(year), rate)
        book(entity, "20231110_Data_P2024.xlsx", "2023-11-10 08:00:00", "P2024", [(6, line("1", "CONSOL", [8] * 12)), (7, line("9", "New", [2] * 12))])
        book(entity, "undated_Data_E2024.xlsx", "2024-02-15 08:00:00", "A2024", [(6, line(None, "Other", [9] * 12)), (7, line(None, "Other", [1] * 12))])
        for i, lines in enumerate((["1,a,1,2024,10.00005,x", "1,a,01,2024,10.00005,x", "2,b,1,2024,-0.00001,x", ",b,01,2024,,x", ",b,1,2024,,x"],
                                   ["1,a,01,2024,12,x", "1,a,1,2024,12.0,x", "2,b,01,2024,0,x", "3,,1,2024,4,", "3,,1,2024,4,"],
                                   ["1,a,1,2024,13,y", "1,a,1,2024,10.0001,x", "3,c,02,2024,5,x"][:1 + 2 * k])):
            path = f"{FOLDER}/{entity}/GL_{i}.csv"
            files.append((path, f"2024-0{i + 1}-05 08:00:00"))
            ledgers.append((path, "gl_account_number,gl_account_name,gl_month,gl_year,gl_amount,gl_src\n" + "\n".join(lines)))
        pack(entity, "20240201_Ratio Pack_U1.xlsx", "2024-02-01 08:00:00", t("2024.01"), [(n(1), 99), (n(7), 5)])
        pack(entity, "20240301_Ratio Pack_U1.xlsx", "2024-03-01 08:00:00", t("2024.01"), [(n(1), 9), (n(1), 1.00005), (t("-"), 5)])
        pack(entity, "20240201_Ratio Pack_U2.xlsx", "2024-02-01 08:00:00", t("2024.01"), [(n(1), 2), (n(8), 0)])
        pack(entity, "20240201_Ratio Pack_U3.xlsx", "2024-02-01 08:00:00", t("January"), [(n(1), 1000)])
    return snapshot(spark, files, sheets, rows, [("statement", "all", 6, 20), ("cost", "none", 6, 7)], ledgers)


def summed(pairs):
    out = defaultdict(Decimal)
    for key, amount in pairs:
        out[key] += amount
    return out


def test_currency_effect(spark, inp):
    rows = [r for r in analysis.statement_in_currency(spark, inp).collect() if r.feed == "A"]
    closed = {(r.Entity, r.Year, r.Month) for r in rows if r.Amount}
    rate = {(r.Entity, r.Year, r.Month): r.Conversion_Rate for r in rows}
    amounts = summed(((r.Entity, r.Year, r.Month, r.Line_No, r.Dimension), r.Amount) for r in rows)
    usd = lambda amount, per: (amount / per).quantize(FOURTH, ROUND_HALF_UP) if per else None
    minus = lambda a, b: None if None in (a, b) else a - b
    want = {}
    for entity, year, month in closed:
        if (entity, year - 1, month) in closed:
            for number, dimension in {k[3:] for k in amounts if k[0] == entity and k[2] == month and k[1] in (year, year - 1)}:
                before, now = (amounts.get((entity, y, month, number, dimension), Decimal(0)) for y in (year - 1, year))
                old, new = rate[entity, year - 1, month], rate[entity, year, month]
                was, same, now_usd = usd(before, old), usd(now, old), usd(now, new)
                want[entity, year, month, number, dimension] = (before, now, was, now_usd, same, minus(same, was), minus(now_usd, same))
    found = {tuple(r)[:5]: tuple(r)[5:] for r in analysis.currency_effect(spark, inp).collect()}
    assert found == want and len(found) == 2 * 3 * 4


def test_rekeyed_history(spark, inp):
    digest = lambda *parts: sha256("_".join(str(p) for p in parts if p is not None).encode()).hexdigest()
    untouched, versions = [], []
    for r in ledger.gl_ledger_load(spark, inp).collect():
        v = r.asDict()
        if None in (r.gl_account_number, r.gl_month, r.gl_year):
            untouched.append(v)
        else:
            amount = None if r.gl_amount is None else f"{fourth(r.gl_amount) + 0:.4f}"
            versions.append(v | {"src_hash_key": digest(r.gl_account_number, r.gl_month, r.gl_year, r.gl_src),
                                 "src_hash_diff": digest(r.gl_account_name, amount.replace("-0.0000", "0.0000"))})
    same = lambda v: (v["Entity"], v["src_hash_key"], v["src_hash_diff"])
    kept = [v for v in versions if not any(same(o) == same(v) and o["load_dts"] < v["load_dts"] for o in versions)]
    end = max(v["scd_end"] for v in untouched)
    for v in kept:
        later = [o["load_dts"] for o in kept if same(o)[:2] == same(v)[:2] and o["load_dts"] > v["load_dts"]]
        v["scd_active"], v["scd_end"] = not later, min(later, default=end)
    table = ledger.gl_history_rekey(spark, inp)
    plain = lambda found: sorted(str(sorted(v.items())) for v in found)
    found = plain(r.asDict() for r in table.collect())
    assert table.columns == list(ledger.target(ledger.GL).columns)
    assert found == plain(untouched + kept) and len(versions) > len(kept) > 5
    assert plain(r.asDict() for r in ledger.rekeyed(table).collect()) == found


def test_wrong_averages(spark):
    full = [float(m) for m in range(1, 13)]
    right = [sum(full[:m]) / m for m in range(1, 13)] + [2, 5, 8, 11, 3.5, 9.5, 6.5]
    changed = right[:12] + [2.01, 5.02, *right[14:]]
    gaps = [4, None, 2, *[None] * 9]
    # As mean of the filled months, or with blanks as 0; the second quarter has no month at all.
    either = [4, 4, 2, 1.5, 3, 1, *[3] * 6, 3, None, 0, 5, 3, None, 0.5]
    broken = [e("#N/A"), *full[1:]]
    numbers = lambda values: [v if isinstance(v, dict) or v is None else n(v) for v in values]
    rows = {6: (full, right), 7: (full, changed), 8: (gaps, either), 9: (broken, right), 10: (full, [t("NA"), *right[1:]])}
    path = f"{FOLDER}/C1/20240410_Data_A2024.xlsx"
    inp = snapshot(spark, [(path, "2024-04-10 08:00:00")], [(path, 0, "A2024"), (path, 1, "CostA2024")],
                   [(path, "A2024", no, line("1", "CONSOL", months, numbers(averages))) for no, (months, averages) in rows.items()]
                   + [(path, "CostA2024", 6, row(None, t("1"), t("D"), t("Item"), t("kg"), None, *numbers(full), *numbers(changed)))],
                   [("statement", "all", 6, 20), ("cost", "all", 6, 7)])
    found = {(r.sheet, r.row_no, r.Month): (r.problem, r.average, r.expected) for r in statement.period_average_check(spark, inp).collect()}
    want = {(sheet, no, "avg_Q2"): ("differs", 5.02, 5.0) for sheet, no in (("A2024", 7), ("CostA2024", 6))}
    want |= {("A2024", 8, "avg_Q4"): ("differs", 5.0, 0.0)}
    with_january = [p for p in PERIODS[12:] if p.startswith("avg_Jan") or p in ("avg_Q1", "avg_H1", "avg_Year")]
    want |= {("A2024", 9, p): ("not a number", right[PERIODS.index(p) - 12], None) for p in with_january}
    want |= {("A2024", 10, "avg_Jan"): ("not a number", None, 1.0)}
    assert found == want


def test_too_large_amounts_are_not_lost(spark):
    path = f"{FOLDER}/C1/20240410_Data_A2024.xlsx"
    inp = snapshot(spark, [(path, "2024-04-10 08:00:00")], [(path, 0, "A2024")], [(path, "A2024", 6, line("1", "D", [1e17] * 12))],
                   [("statement", "all", 6, 20)])
    with pytest.raises(Exception, match="does not fit"):
        statement.statement_facts(spark, inp).collect()
