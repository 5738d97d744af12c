"""Row and column cleaning rules of the sheet and ledger loads.

All rules are Spark column expressions.  Labels keep their cell kind until
the rules have run, so that the number 0 (dropped) and the text ``"0"``
(kept) stay distinguishable, and missing values are tested null-safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finsheets.functions.cells import is_zero_number


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keeps the named columns and renames them; names may hold spaces and hyphens."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.drop(*names)


def drop_unnamed(df: DataFrame, prefix: str = "_c") -> DataFrame:
    """Drops columns whose header was blank (named by position with ``prefix``)."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not c.startswith(prefix)])


def require_columns(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drops rows where any of ``subset`` is NULL."""
    return df.dropna(how="any", subset=subset)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drops a row if any cell of ``subset`` (default: all columns) is missing."""
    return df.dropna(how="any", subset=subset)


def not_zero_label(cell: Column) -> Column:
    """Null-safe keep test of a label cell: False only for the number 0."""
    return ~is_zero_number(cell)


def drop_zero_labels(df: DataFrame, cells: list[str]) -> DataFrame:
    """Drops rows whose label cell is the number 0; blank labels and text ``"0"`` pass."""
    cond = F.lit(True)
    for c in cells:
        cond = cond & not_zero_label(F.col(c))
    return df.filter(cond)


def fill_amounts(df: DataFrame, columns: list[str], value=0) -> DataFrame:
    """A missing amount becomes ``value``."""
    return df.fillna(value, subset=columns)


def tag_rows(df: DataFrame, **values) -> DataFrame:
    """Adds per-delivery constants or expressions."""
    return df.withColumns({k: (v if isinstance(v, Column) else F.lit(v)) for k, v in values.items()})


def cast_columns(df: DataFrame, types: dict[str, str], on_error: str = "fail") -> DataFrame:
    """Casts columns; ``on_error="null"`` turns bad values into NULL instead of failing."""
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    cols = {}
    for name, typ in types.items():
        c = F.col(name)
        cols[name] = c.try_cast(typ) if on_error == "null" else c.cast(typ)
    return df.withColumns(cols)


# Strict number syntax of CSV fields, spaces around the value allowed.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DOUBLE_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_int(text: Column) -> Column:
    """INT from text with an optional sign and leading zeros; NULL if not such a number."""
    return F.when(text.rlike(INT_PATTERN), F.trim(text).try_cast("int"))


def parse_double(text: Column) -> Column:
    """DOUBLE from plain decimal or exponent text; NULL otherwise (no thousands separators)."""
    return F.when(text.rlike(DOUBLE_PATTERN), F.trim(text).try_cast("double"))
