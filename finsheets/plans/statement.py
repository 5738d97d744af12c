"""Statement and cost sheets: cutting blocks, cleaning and unpivoting to facts.

A statement sheet (``A{year}`` for feeds A and E, ``P{year}`` for feed P)
holds its data in the row blocks of the ``statement`` layout: column B
Line_No, C Dimension, D Account, E-F spacers and G..AK the 31 periods.  A
cost sheet (``Cost`` + that name, layout ``cost``) has B Line_No,
C Dimension, D Items, E Unit, F a spacer and the same periods.

Many workbooks are processed by one plan: rows are selected by an equi-join
on ``(path, sheet)``, blocks by a broadcast equi-join on ``row_no``, and the
31 periods are unpivoted by a generator in the same stage.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finsheets.functions.cells import PERIODS, cell_at, column_number, is_number, is_zero_number, number_or_zero, text_of
from finsheets.functions.hashing import fixed_decimals, four_digit_year, hash_diff, hash_key, key_text
from finsheets.operators.blocks import block_rows, expanded_size
from finsheets.plans.catalog import feed_workbooks, pick_sheet_rows
from finsheets.sources.tables import Inputs

AMOUNT_TYPE = "decimal(20,4)"
#: Sheet rows for one task where the rows of a line are brought together; each has 31 facts.
TASK_ROWS = 10_000


@dataclass(frozen=True)
class SheetSpec:
    """Where the labels of a sheet kind are and which rows the cleaning rules keep."""

    layout: str
    sheet_col: str
    labels: tuple[tuple[str, str], ...]      # (output column, sheet column letter)
    reject: tuple[tuple[str, str, str], ...]  # (reason, test, column letter) in priority order
    key: tuple[str, ...]
    diff: tuple[str, ...]
    first_period: str = "G"

    def period_cells(self) -> dict[str, Column]:
        first = column_number(self.first_period)
        return {p: F.get(F.col("cells"), first - 1 + i) for i, p in enumerate(PERIODS)}


STATEMENT = SheetSpec(
    layout="statement",
    sheet_col="statement_sheet",
    labels=(("Line_No", "B"), ("Dimension", "C"), ("Account", "D")),
    reject=(("blank account", "blank", "D"), ("zero account", "zero", "D")),
    key=("Line_No", "Dimension", "Year", "Month"),
    diff=("Account", "Amount"),
)

COST = SheetSpec(
    layout="cost",
    sheet_col="cost_sheet",
    labels=(("Line_No", "B"), ("Dimension", "C"), ("Items", "D"), ("Unit", "E")),
    reject=(("blank unit", "blank", "E"), ("zero line", "zero", "B"), ("zero unit", "zero", "E")),
    key=("Line_No", "Dimension", "Year", "Month"),
    diff=("Items", "Unit", "Amount"),
)

SPECS = {"statement": STATEMENT, "cost": COST}


def _test(test: str, letter: str) -> Column:
    c = cell_at("cells", letter)
    if test == "blank":
        return c.isNull()
    if test == "zero":
        return is_zero_number(c)
    raise ValueError(test)


def reject_reason(spec: SheetSpec) -> Column:
    """The first cleaning rule that drops the row, NULL for a kept row."""
    expr = None
    for reason, test, letter in spec.reject:
        cond = _test(test, letter)
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def sheet_rows_of(inp: Inputs, spec: SheetSpec, feeds: tuple[str, ...] = ("A", "E", "P"), spread: bool = True) -> DataFrame:
    """Rows of the spec's sheet of every routed workbook, with the delivery columns.

    Callers that deal the rows out themselves do without ``spread``.
    """
    books = feed_workbooks(inp.landing_files, feeds).select(
        "path", "Entity", "feed", "Year", "year_text", "modified_at", F.col(spec.sheet_col).alias("sheet"))
    rows = pick_sheet_rows(inp.sheet_rows, books)
    return inp.spread(rows, "sheet_rows") if spread else rows


def sheet_deliveries(inp: Inputs, spec: SheetSpec, feeds: tuple[str, ...] = ("A", "E", "P")) -> DataFrame:
    """Routed workbooks that hold the spec's sheet: ``path, Entity, feed, Year, modified_at``."""
    books = feed_workbooks(inp.landing_files, feeds).select(
        "path", "Entity", "feed", "Year", "modified_at", F.col(spec.sheet_col).alias("sheet"))
    present = inp.workbook_sheets.select("path", "sheet").distinct()
    return books.join(present, ["path", "sheet"], "left_semi").drop("sheet")


def block_sheet_rows(inp: Inputs, spec: SheetSpec, feeds: tuple[str, ...] = ("A", "E", "P"),
                     per_block: bool = False, spread: bool = True) -> DataFrame:
    """Sheet rows inside the layout's blocks; once per row, or once per row and block."""
    rows = sheet_rows_of(inp, spec, feeds, spread)
    layouts = inp.sheet_layouts
    size = inp.remember(("layout_rows", spec.layout), lambda: expanded_size(layouts, spec.layout))
    return block_rows(rows, layouts, spec.layout, distinct_rows=not per_block, size=size)


def amount_rows(rows: DataFrame, spec: SheetSpec, keep_cols: tuple[str, ...] = ()) -> DataFrame:
    """Kept block rows with their labels and the ``amounts`` of the 31 periods.

    Labels are the cells' value texts verbatim (NULL if blank); the amount
    is a number cell as ``decimal(20,4)`` rounded half up, any other cell 0.
    """
    kept = rows.filter(reject_reason(spec).isNull())
    labels = [text_of(cell_at("cells", letter)).alias(name) for name, letter in spec.labels]
    amounts = F.transform(F.array(*spec.period_cells().values()), lambda c: number_or_zero(c, AMOUNT_TYPE))
    return kept.select("path", "Entity", "feed", "Year", "row_no", *labels, *keep_cols, amounts.alias("amounts"))


def one_per_period(rows: DataFrame) -> DataFrame:
    """Rows with ``amounts`` unpivoted to one fact (``Month``, ``Amount``) per period."""
    others = [c for c in rows.columns if c != "amounts"]
    month = F.element_at(F.array(*[F.lit(p) for p in PERIODS]), F.col("_p") + 1)
    return (rows.select(*others, F.posexplode("amounts").alias("_p", "Amount"))
            .select(*others, month.alias("Month"), "Amount"))


def facts_from_rows(rows: DataFrame, spec: SheetSpec, keep_cols: tuple[str, ...] = ()) -> DataFrame:
    """Kept block rows unpivoted to one fact per period."""
    return one_per_period(amount_rows(rows, spec, keep_cols))


def lines_together(rows: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Deals sheet rows out so that a task has all rows of its lines, from every delivery.

    A line is what ``Line_No``, ``Dimension`` and ``Year`` of an entity name
    in the business key.  The rows are moved before they are unpivoted and
    hashed, when they are many times smaller.  Facts that are then grouped or
    joined by ``line_part`` and further columns stay where they are.  A part
    lies in one entity and year, so that a table with a folder for each gets
    few files.  ``counted`` has about as many rows and is cheaper to count.
    """
    n, groups = (rows if counted is None else counted).agg(
        F.count(F.lit(1)), F.count_distinct(F.struct("Entity", "Year"))).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, ceil(n / min(TASK_ROWS, max(1_000, n // cores))))
    # Several parts for each task even out their sizes.
    parts = ceil(4 * tasks / max(1, groups))
    line = F.xxhash64(key_text("Line_No", "Dimension", four_digit_year("Year")))
    return (rows.withColumn("line_part", F.xxhash64("Entity", "Year", F.pmod(line, F.lit(parts))))
            .repartition(tasks, "line_part"))


def rows_by_line(inp: Inputs, spec: SheetSpec, feeds: tuple[str, ...] = ("A", "E", "P"),
                 keep_cols: tuple[str, ...] = ()) -> DataFrame:
    """The kept rows with their ``amounts`` and ``line_part``, those of a line in one task."""
    rows = amount_rows(block_sheet_rows(inp, spec, feeds, spread=False), spec, keep_cols)
    return lines_together(rows, sheet_rows_of(inp, spec, feeds, spread=False))


def facts_by_line(inp: Inputs, spec: SheetSpec, feeds: tuple[str, ...] = ("A", "E", "P"),
                  keep_cols: tuple[str, ...] = ()) -> DataFrame:
    """The facts with ``line_part``, those of a line in one task."""
    return one_per_period(rows_by_line(inp, spec, feeds, keep_cols))


def facts(inp: Inputs, spec: SheetSpec, feeds: tuple[str, ...] = ("A", "E", "P"),
          keep_cols: tuple[str, ...] = ()) -> DataFrame:
    return facts_from_rows(block_sheet_rows(inp, spec, feeds), spec, keep_cols)


def with_hashes(df: DataFrame, spec: SheetSpec) -> DataFrame:
    """Adds ``src_hash_key`` and ``src_hash_diff`` over the typed values.

    Year is written with four digits and Amount with exactly four decimals.
    """
    def part(name: str) -> Column:
        if name == "Year":
            return four_digit_year("Year")
        if name == "Amount":
            return fixed_decimals("Amount", 4)
        return F.col(name)

    return df.withColumns({
        "src_hash_key": hash_key(*[part(c) for c in spec.key]),
        "src_hash_diff": hash_diff(*[part(c) for c in spec.diff]),
    })


def statement_key_text() -> Column:
    return key_text(F.col("Line_No"), F.col("Dimension"), four_digit_year("Year"), F.col("Month"))


# ---------------------------------------------------------------- registered jobs

FACT_COLUMNS = {
    "statement": ["path", "Entity", "feed", "Year", "row_no", "Line_No", "Dimension", "Account", "Month", "Amount"],
    "cost": ["path", "Entity", "feed", "Year", "row_no", "Line_No", "Dimension", "Items", "Unit", "Month", "Amount"],
}


def statement_facts(spark: SparkSession, root: str) -> DataFrame:
    """Statement blocks of every feed A, E and P workbook, cleaned and unpivoted to facts."""
    return facts(Inputs.of(spark, root), STATEMENT).select(*FACT_COLUMNS["statement"])


def cost_facts(spark: SparkSession, root: str) -> DataFrame:
    """Cost blocks of every feed A, E and P workbook, cleaned and unpivoted to facts."""
    return facts(Inputs.of(spark, root), COST).select(*FACT_COLUMNS["cost"])


def statement_hashes(spark: SparkSession, root: str) -> DataFrame:
    """The business-key and tracked-attribute hashes of every statement fact.

    Deliveries repeat the lines of earlier ones.  A line's rows follow each
    other here, so that a columnar file stores its repeated hashes once.
    """
    rows = rows_by_line(Inputs.of(spark, root), STATEMENT).sortWithinPartitions("Line_No", "Dimension", "Year", "path", "row_no")
    f = with_hashes(one_per_period(rows), STATEMENT)
    return f.select("path", "row_no", "Month", "src_hash_key", "src_hash_diff")


def layout_block_rows(spark: SparkSession, root: str) -> DataFrame:
    """Statement and cost sheet rows that fall inside their layout's blocks, per block."""
    inp = Inputs.of(spark, root)
    parts = []
    for spec in (STATEMENT, COST):
        rows = block_sheet_rows(inp, spec, per_block=True)
        parts.append(rows.select("path", "sheet", "layout", "block", "row_no"))
    return parts[0].unionByName(parts[1])


def rejected_rows(inp: Inputs, spec: SheetSpec) -> DataFrame:
    rows = block_sheet_rows(inp, spec)
    return (rows.select("path", "row_no", reject_reason(spec).alias("reason"))
                .filter(F.col("reason").isNotNull()))


def statement_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Statement block rows that the cleaning rules drop, with the reason."""
    return rejected_rows(Inputs.of(spark, root), STATEMENT)


def cost_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cost block rows that the cleaning rules drop, with the first reason that applies."""
    return rejected_rows(Inputs.of(spark, root), COST)


def block_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet and block: present and kept rows and the first and last present row."""
    inp = Inputs.of(spark, root)
    parts = []
    for spec in (STATEMENT, COST):
        rows = block_sheet_rows(inp, spec, per_block=True)
        kept = reject_reason(spec).isNull()
        parts.append(rows.groupBy("path", "sheet", "layout", "block").agg(
            F.count(F.lit(1)).alias("rows_present"),
            F.count(F.when(kept, F.lit(1))).alias("rows_kept"),
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
        ))
    return parts[0].unionByName(parts[1])


def duplicate_keys_in_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Business keys that occur more than once within one statement delivery.

    Every row has all periods, so only rows of a repeated line are unpivoted.
    """
    line = ["line_part", "path", "Entity", "feed", "Year", "Line_No", "Dimension"]
    rows = rows_by_line(Inputs.of(spark, root), STATEMENT).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*line)))
    return one_per_period(rows.filter(F.col("_n") > 1)).groupBy(*line, "Month").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct(F.struct("Account", "Amount")).alias("n_distinct"),
    ).drop("line_part")


def changes_between_deliveries(inp: Inputs, spec: SheetSpec, tracked: tuple[str, ...]) -> DataFrame:
    """Facts that a delivery changed compared with the delivery before it, old and new.

    Each delivery of an entity, feed and year (a workbook holding the spec's
    sheet) is compared with the previous one by ``modified_at``, then path,
    on ``(Line_No, Dimension, Month)`` NULL-safely, using only keys that
    occur once in both deliveries; a key is reported when any ``tracked``
    column differs (NULL-safe).

    A sheet row has the amounts of all periods, so whole rows are compared: a
    window over the deliveries of a line pairs each row with its predecessor,
    which must sit in the immediately preceding delivery.  Only rows that
    differ are unpivoted, and the rows of a line stay in one task throughout.
    """
    line = ["Line_No", "Dimension"]
    labels = [c for c in tracked if c != "Amount"]
    in_delivery = Window.partitionBy("line_part", "path", "Entity", "Year", *line)
    unique = rows_by_line(inp, spec).withColumn("_n", F.count(F.lit(1)).over(in_delivery)).filter(F.col("_n") == 1)
    deliveries = sheet_deliveries(inp, spec)
    order = Window.partitionBy("Entity", "feed", "Year").orderBy("modified_at", "path")
    chain = (deliveries.withColumn("_seq", F.row_number().over(order))
             .withColumn("old_path", F.lag("path").over(order))
             .select("path", "_seq", "old_path"))
    # The list has a row for each file, so the rows can stay where they are.
    u = unique.join(F.broadcast(chain), "path", "inner")
    w = Window.partitionBy("line_part", "Entity", "feed", "Year", *line).orderBy("_seq")
    with_prev = u.withColumns({f"_old_{c}": F.lag(c).over(w) for c in ("path", "amounts", *labels)})
    relabelled = F.lit(False)
    for c in labels:
        relabelled = relabelled | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    rows = (with_prev.filter((F.col("_old_path") == F.col("old_path")) & (relabelled | (F.col("amounts") != F.col("_old_amounts"))))
            .withColumn("amounts", F.arrays_zip(F.col("_old_amounts").alias("old"), F.col("amounts").alias("new"))))
    changed = one_per_period(rows).filter(relabelled | (F.col("Amount.old") != F.col("Amount.new")))
    pairs_out = []
    for c in tracked:
        old, new = ("Amount.old", "Amount.new") if c == "Amount" else (f"_old_{c}", c)
        pairs_out += [F.col(old).alias(f"old_{c.lower()}"), F.col(new).alias(f"new_{c.lower()}")]
    return changed.select("Entity", "feed", "Year", *line, "Month", *pairs_out, "old_path", F.col("path").alias("new_path"))


def restatement_changes(spark: SparkSession, root: str) -> DataFrame:
    """Statement amounts or account labels that a restated delivery changed, old and new."""
    out = changes_between_deliveries(Inputs.of(spark, root), STATEMENT, ("Account", "Amount"))
    return out.select("Entity", "feed", "Year", "Line_No", "Dimension", "Month", "old_account", "new_account",
                      "old_amount", "new_amount", "old_path", "new_path")


def cost_restatement_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cost amounts, items or units that a restated cost sheet changed, old and new."""
    out = changes_between_deliveries(Inputs.of(spark, root), COST, ("Items", "Unit", "Amount"))
    return out.select("Entity", "feed", "Year", "Line_No", "Dimension", "Month", "old_items", "new_items",
                      "old_unit", "new_unit", "old_amount", "new_amount", "old_path", "new_path")


#: The months (1-based, inclusive) that each average period covers.
AVERAGES = ({f"avg_{'Jan' if m == 'Jan' else 'Jan-' + m}": (1, i) for i, m in enumerate(PERIODS[:12], 1)}
            | {f"avg_Q{q}": (3 * q - 2, 3 * q) for q in range(1, 5)}
            | {"avg_H1": (1, 6), "avg_H2": (7, 12), "avg_Year": (1, 12)})
#: How far a delivered average may be from the mean of its months; the rest is for binary rounding.
AVERAGE_TOLERANCE = 0.01 + 1e-9


def wrong_averages(rows: DataFrame, spec: SheetSpec) -> DataFrame:
    """The averages in kept block rows that do not match their months or cannot be checked.

    Blank months may count as 0 or be left out of the mean; a blank average
    is 0.  Each row is checked where it is read, without a shuffle.
    """
    cells = [F.struct(F.when(is_number(c), text_of(c).try_cast("double")).alias("number"), c.isNull().alias("blank"))
             for c in spec.period_cells().values()]
    checks = F.array(*[F.struct(F.lit(label).alias("Month"), F.lit(first).alias("first"), F.lit(last).alias("last"),
                                F.lit(PERIODS.index(label) + 1).alias("at")) for label, (first, last) in AVERAGES.items()])
    each = (rows.where(reject_reason(spec).isNull()).select("path", "sheet", "row_no", F.array(*cells).alias("cells"))
            .select("path", "sheet", "row_no", "cells", F.inline(checks)))
    each = each.select("path", "sheet", "row_no", "Month", F.element_at("cells", F.col("at")).alias("given"),
                       F.slice("cells", F.col("first"), F.col("last") - F.col("first") + 1).alias("months"))
    unreadable = lambda c: c["number"].isNull() & ~c["blank"]
    each = each.withColumns({
        "total": F.aggregate("months", F.lit(0.0), lambda s, c: s + F.coalesce(c["number"], F.lit(0.0))),
        "filled": F.size(F.filter("months", lambda c: ~c["blank"])),
        "readable": ~F.exists("months", unreadable)})
    average = F.coalesce(F.col("given.number"), F.lit(0.0))
    mean = F.when(F.col("filled") > 0, F.col("total") / F.col("filled")).otherwise(0.0)
    fits = ((F.abs(average - mean) <= AVERAGE_TOLERANCE)
            | (F.abs(average - F.col("total") / F.size("months")) <= AVERAGE_TOLERANCE))
    problem = F.when(~F.col("readable") | unreadable(F.col("given")), "not a number").when(~fits, "differs")
    return each.select("path", "sheet", "row_no", "Month", problem.alias("problem"), F.col("given.number").alias("average"),
                       F.when(F.col("readable"), mean).alias("expected")).where("problem is not null")


def period_average_check(spark: SparkSession, root: str) -> DataFrame:
    """Delivered averages in statement and cost sheets that do not match the months they average."""
    inp = Inputs.of(spark, root)
    statements, costs = (wrong_averages(block_sheet_rows(inp, spec), spec) for spec in (STATEMENT, COST))
    return statements.unionByName(costs)
