"""Builds small landing snapshots (sheet rows, layouts, listings) for tests.

All workbook contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from finsheets.sources.tables import Inputs

CELLS = "array<struct<kind:string,value:string>>"


def n(v):
    return {"kind": "number", "value": str(v)}


def t(v):
    return {"kind": "text", "value": v}


def e(v):
    return {"kind": "error", "value": v}


def row(*cells):
    out = list(cells)
    while out and out[-1] is None:
        out.pop()
    return out


def snapshot(spark, files, sheets, rows, layouts, ledgers=()):
    """``files``: (path, modified); ``sheets``: (path, index, name); ``rows``: (path, sheet, row_no, cells)."""
    landing = spark.createDataFrame(
        [(p, p.rsplit("/", 1)[-1], 100, dt.datetime.fromisoformat(m)) for p, m in files],
        "path string, file_name string, size_bytes bigint, modified_at timestamp")
    index = {(p, s): i for p, i, s in sheets}
    wsheets = spark.createDataFrame([(p, i, s, False) for p, i, s in sheets],
                                    "path string, sheet_index int, sheet string, hidden boolean")
    srows = spark.createDataFrame([(p, s, index[(p, s)], r, c) for p, s, r, c in rows],
                                  f"path string, sheet string, sheet_index int, row_no int, cells {CELLS}")
    lay = spark.createDataFrame(list(layouts), "layout string, block string, row_from int, row_to int")
    led = spark.createDataFrame(list(ledgers), "path string, content string")
    return Inputs(spark, "/nonexistent", {"landing_files": landing, "workbook_sheets": wsheets,
                                          "sheet_rows": srows, "sheet_layouts": lay, "ledger_files": led})
