"""Reshaping: unpivoting period and rate columns, attaching single cells.

Unpivots are generators (``inline`` of an array of structs) inside the same
stage as the scan, so no shuffle is involved and NULLs are kept (SQL
``UNPIVOT`` would drop them by default).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finsheets.functions.cells import cell, text_of


def unpivot_columns(df: DataFrame, ids: list[str], values: dict[str, Column], name_col: str,
                    value_col: str) -> DataFrame:
    """One row per input row and entry of ``values`` (label → expression), NULLs kept."""
    pairs = F.array(*[F.struct(F.lit(label).alias(name_col), expr.alias(value_col))
                      for label, expr in values.items()])
    return df.select(*ids, F.inline(pairs))


def unpivot_periods(df: DataFrame, ids: list[str], periods: list[str], name_col: str = "Month",
                    value_col: str = "Amount") -> DataFrame:
    """``melt``: the named period columns become ``(Month, Amount)`` rows."""
    return unpivot_columns(df, ids, {p: F.col(f"`{p}`") for p in periods}, name_col, value_col)


def union_all(frames: list[DataFrame], schema=None, spark=None) -> DataFrame:
    """Appends frames by position, keeping duplicates; an empty list gives an empty frame."""
    if not frames:
        if schema is None or spark is None:
            raise ValueError("an empty union needs a schema and a session")
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def attach_cell(df: DataFrame, rows: DataFrame, row_no: int, column: int, name: str,
                on: list[str] = ("path", "sheet")) -> DataFrame:
    """Copies one cell (by row and column number) of each sheet onto every row of ``df``.

    The cell is looked up as one row per sheet and left-joined on ``on``; no
    value passes through the driver.
    """
    one = rows.filter(F.col("row_no") == F.lit(row_no)).select(*on, cell("cells", column).alias(name))
    return df.join(one, list(on), "left")


def attach_cell_text(df: DataFrame, rows: DataFrame, row_no: int, column: int, name: str,
                     on: list[str] = ("path", "sheet")) -> DataFrame:
    one = rows.filter(F.col("row_no") == F.lit(row_no)).select(*on, text_of(cell("cells", column)).alias(name))
    return df.join(one, list(on), "left")
