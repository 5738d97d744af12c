"""Expressions over file paths, file names and label texts.

Feeds are routed and tagged by their file names; these helpers turn the
naming rules into built-in Spark expressions so that many files are handled
by one projection instead of a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def strip_scheme(path) -> Column:
    """Drops a URI scheme and authority such as ``file:`` or ``s3://bucket``."""
    return F.regexp_replace(_c(path), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def file_name(path) -> Column:
    """The last path segment."""
    return F.substring_index(_c(path), "/", -1)


def parent_folder(path) -> Column:
    """The name of the folder holding the file: the reporting entity."""
    parts = F.split(_c(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def year_from_name(name) -> Column:
    """Characters 2-5 of the third ``_`` token, cut at its first dot, as text.

    ``20240318_Data_E2023.xlsx`` gives ``2023``.  NULL when the name has fewer
    than three tokens.
    """
    token = F.split_part(_c(name), F.lit("_"), F.lit(3))
    token = F.substring_index(token, ".", 1)
    return F.when(F.length(token) > 0, F.substring(token, 2, 4))


def year_int(text) -> Column:
    """A four-character year text to INT; NULL unless it is four digits."""
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]{4}$"), t.cast("int"))


def first_four_digits(name) -> Column:
    """The first run of four digits: ``Exchange rate 2024 (revised).xlsx`` gives ``2024``."""
    found = F.regexp_extract(_c(name), r"([0-9]{4})", 1)
    return F.when(found != F.lit(""), found)


def year_from_title(text) -> Column:
    """The last four characters of a title such as ``Year 2025``, then trimmed."""
    return F.trim(F.right(_c(text), F.lit(4)))


def strip_trailing_digits(text) -> Column:
    """``Selling2`` → ``Selling``."""
    return F.regexp_replace(_c(text), r"[0-9]+$", "")


def sheet_for_year(template: str, year) -> Column:
    """A sheet name from a template such as ``A{year}`` or ``CostP{year}``."""
    before, _, after = template.partition("{year}")
    return F.concat(F.lit(before), _c(year), F.lit(after))


def delivery_date(name) -> Column:
    """The first eight characters of the name as a ``yyyyMMdd`` date, NULL if invalid."""
    head = F.substring(_c(name), 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def period_start(year, month) -> Column:
    """First day of the year-month as a timestamp; NULL unless month is 1-12."""
    y, m = _c(year), _c(month)
    return F.when(m.between(1, 12) & y.isNotNull(), F.make_date(y, m, F.lit(1)).cast("timestamp"))


OPEN_END = "9999-12-31 00:00:00"


def open_end() -> Column:
    """The end timestamp of a version that is still open."""
    return F.lit(OPEN_END).cast("timestamp")
