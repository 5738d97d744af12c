"""Change-detection hashes of history tables.

``src_hash_key`` identifies a business key and ``src_hash_diff`` the tracked
attributes of one version.  Both are the lower-case hex SHA-256 of the UTF-8
text of the parts joined by ``_``, with NULL parts left out together with
their separator (``concat_ws`` semantics).  The joined text is not escaped,
so ``("a_b", "c")`` and ``("a", "b_c")`` collide; :func:`key_text` exposes
that text so the collisions can be audited.  ``safe=True`` gives a
collision-free variant (length-prefixed parts, NULL marked) for new tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(columns) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in columns]


def key_text(*columns) -> Column:
    """The text that is hashed: non-NULL parts joined by ``_``."""
    return F.concat_ws("_", *[c.cast("string") for c in _cols(columns)])


def safe_key_text(*columns) -> Column:
    """An unambiguous encoding: each part as ``<length>:<text>``, NULL as ``~``."""
    parts = []
    for c in _cols(columns):
        s = c.cast("string")
        parts.append(F.when(s.isNull(), F.lit("~")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.concat_ws("|", *parts)


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def hash_key(*columns, safe: bool = False) -> Column:
    """SHA-256 hex of the business key parts."""
    return sha256_hex(safe_key_text(*columns) if safe else key_text(*columns))


def hash_diff(*columns, safe: bool = False) -> Column:
    """SHA-256 hex of the tracked attributes; same formula as :func:`hash_key`."""
    return hash_key(*columns, safe=safe)


def fixed_decimals(column, scale: int) -> Column:
    """A decimal written with exactly ``scale`` decimals: ``100.0000``, ``-0.5000``, ``0.0000``."""
    c = F.col(column) if isinstance(column, str) else column
    return c.cast(f"decimal(38,{scale})").cast("string")


def four_digit_year(column) -> Column:
    """An integer year as four digits, zero padded."""
    c = F.col(column) if isinstance(column, str) else column
    return F.lpad(c.cast("string"), 4, "0")
