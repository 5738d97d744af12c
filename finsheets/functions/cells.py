"""Column expressions over decoded sheet cells.

A sheet row carries ``cells: ARRAY<STRUCT<kind STRING, value STRING>>`` where
element 1 is column A, a blank cell is NULL and the list stops at the last
non-blank cell.  Everything here is a built-in Spark expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the 31 period columns G..AK of statement and cost sheets, in sheet order:
# 12 months, 12 year-to-date averages, 4 quarters, 2 halves and the year.
PERIODS = [
    "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
    "avg_Jan", "avg_Jan-Feb", "avg_Jan-Mar", "avg_Jan-Apr", "avg_Jan-May", "avg_Jan-Jun",
    "avg_Jan-Jul", "avg_Jan-Aug", "avg_Jan-Sep", "avg_Jan-Oct", "avg_Jan-Nov", "avg_Jan-Dec",
    "avg_Q1", "avg_Q2", "avg_Q3", "avg_Q4",
    "avg_H1", "avg_H2",
    "avg_Year",
]

_LETTERS = re.compile(r"^[A-Za-z]+$")
_A1 = re.compile(r"^\$?([A-Za-z]+)\$?(\d+)$")


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based number: ``A`` → 1, ``AK`` → 37."""
    if not _LETTERS.match(letters):
        raise ValueError(f"not a column name: {letters!r}")
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def column_letters(number: int) -> str:
    """1-based column number to letters: 37 → ``AK``."""
    if number < 1:
        raise ValueError(f"column numbers start at 1, got {number}")
    out = ""
    while number:
        number, rem = divmod(number - 1, 26)
        out = chr(65 + rem) + out
    return out


def parse_cell_ref(ref: str) -> tuple[int, int]:
    """``B8`` → ``(row 8, column 2)``."""
    m = _A1.match(ref.strip())
    if not m:
        raise ValueError(f"not a cell reference: {ref!r}")
    return int(m.group(2)), column_number(m.group(1))


def parse_range(address: str) -> tuple[str | None, int, int, int, int]:
    """Parse an A1 range such as ``'Fin Ratio BS'!B4:EP286``.

    Returns ``(sheet or None, first_row, last_row, first_col, last_col)``, all
    1-based and inclusive.  A quoted sheet name may hold spaces; a doubled
    quote inside it stands for one quote.
    """
    text = address.strip()
    sheet = None
    if "!" in text:
        sheet_part, text = text.rsplit("!", 1)
        if sheet_part.startswith("'") and sheet_part.endswith("'") and len(sheet_part) >= 2:
            sheet = sheet_part[1:-1].replace("''", "'")
        else:
            sheet = sheet_part
    parts = text.split(":")
    if len(parts) == 1:
        parts = parts * 2
    if len(parts) != 2:
        raise ValueError(f"not a range: {address!r}")
    r1, c1 = parse_cell_ref(parts[0])
    r2, c2 = parse_cell_ref(parts[1])
    return sheet, min(r1, r2), max(r1, r2), min(c1, c2), max(c1, c2)


def column_span(spec: str) -> tuple[int, int]:
    """``"B:Y"`` → ``(2, 25)``; ``"A"`` → ``(1, 1)``."""
    parts = spec.split(":")
    first = column_number(parts[0].strip())
    last = column_number(parts[-1].strip())
    return min(first, last), max(first, last)


def cell(cells: Column | str, number: int) -> Column:
    """The cell struct at 1-based column ``number``; NULL if blank or past the end."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.get(c, number - 1)


def cell_at(cells: Column | str, letters: str) -> Column:
    return cell(cells, column_number(letters))


def text_of(c: Column) -> Column:
    """The value text of a cell struct, NULL for a blank cell."""
    return c.getField("value")


def kind_of(c: Column) -> Column:
    return c.getField("kind")


def is_number(c: Column) -> Column:
    """True for a number cell, False otherwise (never NULL)."""
    return F.coalesce(kind_of(c) == F.lit("number"), F.lit(False))


def is_zero_number(c: Column) -> Column:
    """True when the cell is a number equal to 0; text ``"0"`` and blanks give False."""
    return F.coalesce(is_number(c) & (text_of(c).try_cast("double") == F.lit(0.0)), F.lit(False))


def number_or_zero(c: Column, decimal_type: str) -> Column:
    """A number cell's text cast exactly (half-up) to ``decimal_type``; any other cell 0.

    The text is cast directly, never through a double, so ``0.00015`` becomes
    ``0.0002`` in ``decimal(20,4)``.  A number too large for the type fails the
    job with its text, since 0 would be a wrong amount.
    """
    too_large = F.raise_error(F.concat(F.lit(f"number does not fit {decimal_type}: "), text_of(c))).cast(decimal_type)
    return F.when(is_number(c) & text_of(c).isNotNull(), F.coalesce(text_of(c).try_cast(decimal_type), too_large)) \
        .otherwise(F.lit(0).cast(decimal_type))


def number_or_null(c: Column, decimal_type: str) -> Column:
    """A number cell's value as ``decimal_type``; NULL for any other cell."""
    return F.when(is_number(c), text_of(c).try_cast(decimal_type))


def slice_cells(cells: Column | str, first: int, last: int) -> Column:
    """Exactly ``last - first + 1`` cells of columns ``first..last``, NULL past the row end."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.array(*[F.get(c, i - 1) for i in range(first, last + 1)])


def row_has_value(cells: Column | str, first: int, last: int) -> Column:
    """True if any cell of columns ``first..last`` is non-blank."""
    c = F.col(cells) if isinstance(cells, str) else cells
    part = F.slice(c, first, last - first + 1)
    return F.coalesce(F.exists(part, lambda x: x.isNotNull()), F.lit(False))
