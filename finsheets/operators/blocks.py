"""Row blocks: cutting declared row ranges out of sheets.

A layout is a small table ``(layout, block, row_from, row_to)`` of 1-based,
inclusive row ranges.  Instead of a range (non-equi) join, which Spark plans
as a nested loop, the ranges are expanded to one row per sheet row number and
joined on ``row_no`` as an equi-join.  The expanded layout is broadcast only
after its size has been checked; a larger layout takes a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Expanded layouts up to this many rows are broadcast (a full statement layout has 45,753).
BROADCAST_ROW_LIMIT = 2_000_000


def layout_rows(layouts: DataFrame, layout: str | None = None) -> DataFrame:
    """One row per ``(layout, block, row_no)`` covered by a block."""
    src = layouts if layout is None else layouts.filter(F.col("layout") == F.lit(layout))
    src = src.filter(F.col("row_from").isNotNull() & F.col("row_to").isNotNull()
                     & (F.col("row_to") >= F.col("row_from")))
    return (src.select("layout", "block", F.explode(F.sequence("row_from", "row_to")).alias("row_no"))
               .dropDuplicates(["layout", "block", "row_no"]))


def expanded_size(layouts: DataFrame, layout: str | None = None) -> int:
    """Number of rows the expanded layout would have (a driver-side aggregate of one row)."""
    src = layouts if layout is None else layouts.filter(F.col("layout") == F.lit(layout))
    n = src.agg(F.sum(F.greatest(F.col("row_to") - F.col("row_from") + 1, F.lit(0)))).first()[0]
    return int(n or 0)


def sized_broadcast(small: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` marked for broadcast when its checked row count is within ``limit``."""
    return F.broadcast(small) if rows <= limit else small


def block_rows(rows: DataFrame, layouts: DataFrame, layout: str, distinct_rows: bool = False,
               size: int | None = None) -> DataFrame:
    """Sheet rows inside the blocks of ``layout``.

    With ``distinct_rows`` a row in several overlapping blocks is kept once
    (a semi-join); otherwise it appears once per block with a ``block`` column.
    """
    n = expanded_size(layouts, layout) if size is None else size
    expanded = layout_rows(layouts, layout)
    if distinct_rows:
        expanded = expanded.select("row_no").distinct()
        return rows.join(sized_broadcast(expanded, n), "row_no", "left_semi")
    expanded = expanded.select("row_no", "block", "layout")
    return rows.join(sized_broadcast(expanded, n), "row_no", "inner")
