"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


TABLES = ("landing_files", "workbook_sheets", "sheet_rows", "ledger_files", "sheet_layouts", "delivery_calendar")


def duck(folder: str):
    """A DuckDB connection with the tables of a snapshot folder as views."""
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("dec", Decimal(repr(v)).normalize() if v != 0 else Decimal(0))
    if isinstance(v, int):
        return ("dec", Decimal(v).normalize() if v != 0 else Decimal(0))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(got: Counter, want: Counter, label: str = "") -> None:
    if got != want:
        extra = list((got - want).items())[:3]
        missing = list((want - got).items())[:3]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())}; "
                             f"unexpected {extra}; missing {missing}")
