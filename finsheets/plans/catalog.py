"""The delivery catalog: which landed file feeds which load, and which sheets it holds.

Every workbook load starts here.  Routing, the expected sheet names and the
readability checks are projections and joins over the folder listing and
the sheet list; no workbook content is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.functions.names import (delivery_date, first_four_digits, sheet_for_year, year_from_name,
                                       year_int)
from finsheets.sources.landing import FEED_ROUTES, first_file, last_file, route_files
from finsheets.sources.tables import Inputs

# Statement sheet name per feed; the cost sheet is "Cost" followed by it.
STATEMENT_SHEETS = {"A": "A{year}", "E": "A{year}", "P": "P{year}"}
RATIO_SHEET = "Fin Ratio BS"


def _feed_of_route() -> F.Column:
    expr = None
    for route, feed in FEED_ROUTES.items():
        cond = F.col("route") == F.lit(route)
        expr = F.when(cond, F.lit(feed)) if expr is None else expr.when(cond, F.lit(feed))
    return expr


def _statement_sheet(feed: F.Column, year_text: F.Column) -> F.Column:
    expr = None
    for f, template in STATEMENT_SHEETS.items():
        cond = feed == F.lit(f)
        val = sheet_for_year(template, year_text)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def feed_workbooks(landing: DataFrame, feeds: tuple[str, ...] = ("A", "E", "P")) -> DataFrame:
    """Statement and cost workbooks routed to the given feeds.

    Columns: ``path``, ``file_name``, ``Entity``, ``feed``, ``year_text``,
    ``Year``, ``statement_sheet``, ``cost_sheet``, ``modified_at``.
    """
    routes = [r for r, f in FEED_ROUTES.items() if f in feeds]
    routed = route_files(landing).filter(F.col("route").isin(routes))
    year_text = year_from_name(F.col("file_name"))
    out = routed.select(
        "path", "file_name", "Entity", "modified_at",
        _feed_of_route().alias("feed"),
        # Four characters that are no year name no sheet either.
        F.when(year_int(year_text).isNotNull(), year_text).alias("year_text"),
    )
    return out.select(
        "path", "file_name", "Entity", "feed", "year_text",
        year_int(F.col("year_text")).alias("Year"),
        _statement_sheet(F.col("feed"), F.col("year_text")).alias("statement_sheet"),
        F.concat(F.lit("Cost"), _statement_sheet(F.col("feed"), F.col("year_text"))).alias("cost_sheet"),
        "modified_at",
    )


def rate_workbooks(landing: DataFrame) -> DataFrame:
    """Rate workbooks; the sheet is named by the first four digits of the file name."""
    routed = route_files(landing).filter(F.col("route") == "rates")
    return routed.select("path", "file_name", "Entity", "modified_at",
                         first_four_digits(F.col("file_name")).alias("sheet"))


def ratio_workbooks(landing: DataFrame) -> DataFrame:
    routed = route_files(landing).filter(F.col("route") == "ratio")
    return routed.select("path", "file_name", "Entity", "modified_at", F.lit(RATIO_SHEET).alias("sheet"))


def sheets_present(workbook_sheets: DataFrame) -> DataFrame:
    """Distinct ``(path, sheet)`` names of readable workbooks."""
    return workbook_sheets.select("path", "sheet").distinct()


def pick_sheet_rows(sheet_rows: DataFrame, wanted: DataFrame, sheet_col: str = "sheet") -> DataFrame:
    """Rows of the sheets named in ``wanted`` (``path`` and ``sheet_col``), by exact name.

    Every other column of ``wanted`` is carried onto the rows.
    """
    w = wanted.withColumnRenamed(sheet_col, "sheet") if sheet_col != "sheet" else wanted
    return sheet_rows.join(w, ["path", "sheet"], "inner")


# ---------------------------------------------------------------- registered jobs

def routed_files(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file with every load route that its name matches."""
    return route_files(Inputs.of(spark, root).landing_files).select("path", "Entity", "route")


def delivery_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every statement workbook delivery with feed, year, date and the expected sheets it holds."""
    inp = Inputs.of(spark, root)
    books = feed_workbooks(inp.landing_files)
    present = sheets_present(inp.workbook_sheets)
    stmt = present.select("path", F.col("sheet").alias("statement_sheet"), F.lit(True).alias("has_statement"))
    cost = present.select("path", F.col("sheet").alias("cost_sheet"), F.lit(True).alias("has_cost"))
    out = (books.join(stmt, ["path", "statement_sheet"], "left")
                .join(cost, ["path", "cost_sheet"], "left"))
    return out.select(
        "path", "Entity", "feed", "Year",
        delivery_date(F.col("file_name")).alias("delivery_date"),
        "statement_sheet", "cost_sheet",
        F.coalesce("has_statement", F.lit(False)).alias("has_statement"),
        F.coalesce("has_cost", F.lit(False)).alias("has_cost"),
    )


def first_matching_file(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and route, the first file in listing (code-point name) order."""
    routed = route_files(Inputs.of(spark, root).landing_files).filter(F.col("route") != "none")
    return first_file(routed, ["Entity", "route"]).select("Entity", "route", "path", "n_files")


def latest_delivery_per_feed_year(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, feed and year, the delivery whose file name sorts last."""
    inp = Inputs.of(spark, root)
    books = feed_workbooks(inp.landing_files)
    present = sheets_present(inp.workbook_sheets).withColumnRenamed("sheet", "statement_sheet")
    with_sheet = books.join(present, ["path", "statement_sheet"], "left_semi")
    return last_file(with_sheet, ["Entity", "feed", "Year"]).select("Entity", "feed", "Year", "path", "n_files")


def expected_sheets(landing: DataFrame) -> DataFrame:
    """One row per routed workbook and sheet that a load expects: ``path``, ``route``, ``expected_sheet``."""
    books = feed_workbooks(landing)
    feeds = books.select(
        "path",
        F.concat(F.lit("feed_"), F.lower("feed")).alias("route"),
        F.explode(F.array("statement_sheet", "cost_sheet")).alias("expected_sheet"),
    )
    rates = rate_workbooks(landing).select("path", F.lit("rates").alias("route"),
                                           F.col("sheet").alias("expected_sheet"))
    ratio = ratio_workbooks(landing).select("path", F.lit("ratio").alias("route"),
                                            F.col("sheet").alias("expected_sheet"))
    # Without a year in its name a workbook has one row, not one for each sheet that cannot be named.
    return feeds.unionByName(rates).unionByName(ratio).distinct()


def workbook_errors(landing: DataFrame, workbook_sheets: DataFrame) -> DataFrame:
    """Routed workbooks that cannot be read or lack an expected sheet.

    ``error`` is ``unreadable`` when the workbook has no decoded sheet at all,
    else ``missing sheet`` when no sheet carries exactly the expected name.
    """
    expected = expected_sheets(landing)
    readable = workbook_sheets.select("path").distinct().withColumn("readable", F.lit(True))
    present = sheets_present(workbook_sheets).select(
        "path", F.col("sheet").alias("expected_sheet"), F.lit(True).alias("present"))
    joined = (expected.join(readable, "path", "left")
                      .join(present, ["path", "expected_sheet"], "left"))
    error = (F.when(F.col("readable").isNull(), F.lit("unreadable"))
              .when(F.col("present").isNull(), F.lit("missing sheet")))
    return (joined.select("path", "route", "expected_sheet", error.alias("error"))
                  .filter(F.col("error").isNotNull()))


def read_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every routed workbook that cannot be read or lacks an expected sheet."""
    inp = Inputs.of(spark, root)
    return workbook_errors(inp.landing_files, inp.workbook_sheets)


def read_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The statement sheet of every routed workbook, chosen by exact name, rows as decoded."""
    inp = Inputs.of(spark, root)
    books = feed_workbooks(inp.landing_files).select("path", F.col("statement_sheet").alias("sheet"))
    rows = pick_sheet_rows(inp.sheet_rows, books)
    return rows.select("path", "sheet", "sheet_index", "row_no", "cells")
