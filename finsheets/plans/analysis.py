"""Reports over the loaded histories: currencies, feeds side by side, outlooks, movements and gaps.

They start from the versions that are active once every delivery is loaded.
The statement histories of all feeds come from one reading of the sheets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finsheets.functions.cells import PERIODS
from finsheets.functions.names import delivery_date, file_name
from finsheets.operators import history as H
from finsheets.plans.catalog import delivery_catalog, ratio_workbooks
from finsheets.plans.ledger import gl_current_balances, gl_history
from finsheets.plans.loads import in_memory_history
from finsheets.plans.ranges import ledger_range_extract
from finsheets.plans.rates import RATE_TARGET, rate_batch, rate_deliveries
from finsheets.plans.statement import STATEMENT, facts_by_line, sheet_deliveries, with_hashes
from finsheets.sources.tables import Inputs
from finsheets.store import stage

AMOUNT = "decimal(30,4)"
#: The other periods are averages of these.
MONTHS = PERIODS[:12]
LINE = ("Line_No", "Dimension")


def statement_facts_of_feeds(inp: Inputs, feeds: tuple[str, ...] = ("A", "E", "P")) -> DataFrame:
    """Hashed statement facts of the feeds with their ``load_ts``, those of a line in one task."""
    return (with_hashes(facts_by_line(inp, STATEMENT, feeds, keep_cols=("modified_at",)), STATEMENT)
            .withColumn("load_ts", F.col("modified_at").cast("timestamp")))


def current_statements(inp: Inputs, batch: DataFrame | None = None,
                       feeds: tuple[str, ...] = ("A", "E", "P")) -> DataFrame:
    """The active versions of the statement histories of the feeds, with ``feed``.

    They keep ``line_part``: grouped by it and the line, they stay in their tasks.
    """
    deliveries = sheet_deliveries(inp, STATEMENT, feeds).select(
        "feed", "Entity", "path", F.col("modified_at").cast("timestamp").alias("load_ts"))
    batch = statement_facts_of_feeds(inp, feeds) if batch is None else batch
    merged = H.scd2_merge(batch, None, parts=["feed", "Entity"], t="load_ts", delivery="path", deliveries=deliveries,
                          dealt_by=("line_part",))
    return merged.history.where("scd_active")


def null_safe(one: str, other: str, columns) -> Column:
    """Equality of the columns on both sides of a join (by alias), where null equals null."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(f"{one}.{c}").eqNullSafe(F.col(f"{other}.{c}"))
    return condition


def feed_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The current amounts of feeds A, E and P for every line and period, and how far A is from the others."""
    of_feed = {feed: F.sum(F.when(F.col("feed") == feed, F.col("Amount"))).cast(AMOUNT) for feed in "AEP"}
    sides = current_statements(Inputs.of(spark, root)).groupBy("line_part", "Entity", "Year", *LINE, "Month").agg(
        *[amount.alias(f"amount_{feed.lower()}") for feed, amount in of_feed.items()])
    return sides.drop("line_part").withColumns({f"a_minus_{other}": (F.col("amount_a") - F.col(f"amount_{other}")).cast(AMOUNT)
                              for other in "ep"})


def current_rates(inp: Inputs, currency: str, rate_type: str) -> DataFrame:
    """``Entity, Year, Month, Conversion_Rate``: the rate that counts for each month.

    Of several active versions it is the one that was loaded last, then the greatest.
    """
    history = in_memory_history(RATE_TARGET, rate_batch(inp), rate_deliveries(inp)).history
    wanted = (F.col("scd_active") & (F.trim("Currency") == currency) & (F.trim("Currency_Type") == rate_type))
    return (history.where(wanted).groupBy("Entity", "Year", "Month")
            .agg(F.max(F.struct("scd_start", "Conversion_Rate")).alias("last"))
            .select("Entity", "Year", "Month", "last.Conversion_Rate"))


def in_currency(amount: Column, rate: Column) -> Column:
    """An amount in local currency at a rate in local currency per unit; null without a rate or at rate 0."""
    return F.round(amount / F.nullif(rate, F.lit(0)), 4)


def converted_statements(inp: Inputs, currency: str = "USD", rate_type: str = "Mid",
                         feeds: tuple[str, ...] = ("A", "E", "P")) -> DataFrame:
    """The current monthly amounts of the feeds with their value in another currency, and ``line_part``."""
    rates = current_rates(inp, currency, rate_type).withColumnRenamed("Year", "rate_year")
    amounts = current_statements(inp, feeds=feeds).where(F.col("Month").isin(*MONTHS)).withColumn("rate_year", F.col("Year").cast("string"))
    # There is one rate for each entity and month, so the many amounts can stay where they are.
    return amounts.join(F.broadcast(rates), ["Entity", "rate_year", "Month"], "left").select(
        "line_part", "feed", "Entity", "Year", *LINE, "Account", "Month", "Amount", "Conversion_Rate",
        in_currency(F.col("Amount"), F.col("Conversion_Rate")).cast("decimal(20,4)").alias("amount_usd"))


def statement_in_currency(spark: SparkSession, root: str, currency: str = "USD", rate_type: str = "Mid",
                          feeds: tuple[str, ...] = ("A", "E", "P")) -> DataFrame:
    """The current monthly amounts of the feeds with their value in another currency."""
    return converted_statements(Inputs.of(spark, root), currency, rate_type, feeds).drop("line_part")


def vanished_statement_lines(spark: SparkSession, root: str) -> DataFrame:
    """Active statement versions whose key the last delivery of their feed and year no longer holds."""
    inp = Inputs.of(spark, root)
    group = ["feed", "Entity", "Year"]
    in_order = Window.partitionBy(*group).orderBy(F.desc("modified_at"), F.desc("path"))
    last = (sheet_deliveries(inp, STATEMENT, ("A", "E", "P")).withColumn("at", F.row_number().over(in_order))
            .where("at = 1").select(*group, F.col("path").alias("last_path")))
    # The last deliveries are a file-level list; whether one holds a key is noted on all facts of the key.
    of_key = Window.partitionBy("line_part", *group, "src_hash_key")
    batch = (statement_facts_of_feeds(inp).join(F.broadcast(last), group)
             .withColumn("held", F.bool_or(F.col("path") == F.col("last_path")).over(of_key)))
    return (current_statements(inp, batch).where(~F.col("held"))
            .select("feed", "Entity", "Year", *LINE, "Month", "Account", "Amount", "scd_start", "last_path"))


def year_end_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Every line's months from the first feed of A, E and P that covers them, and their sum since January.

    Months still to come are delivered as 0, so a feed covers a month of an
    entity and year if any of its amounts there is not 0.
    """
    month = ["Entity", "Year", "Month"]
    amounts = (current_statements(Inputs.of(spark, root)).where(F.col("Month").isin(*MONTHS))
               .groupBy("line_part", "feed", *month, *LINE)
               .agg(F.sum("Amount").cast(AMOUNT).alias("Amount"), F.bool_or(F.col("Amount") != 0).alias("_filled")))
    source = amounts.where("_filled").groupBy(*month).agg(F.min("feed").alias("source"))
    taken = (amounts.join(F.broadcast(source), month).where(F.col("feed") == F.col("source"))
             .withColumn("_no", F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.col("Month"))))
    so_far = Window.partitionBy("line_part", "Entity", "Year", *LINE).orderBy("_no")
    return taken.select("Entity", "Year", *LINE, "Month", "source", "Amount",
                        F.sum("Amount").over(so_far).cast(AMOUNT).alias("year_to_date"))


def group_statement(spark: SparkSession, root: str) -> DataFrame:
    """The current statements of all entities added up in US dollars, with one spelling for each label.

    Labels that differ only in case or outer spaces are one; it is written in
    its most frequent spelling, ties by the smallest in binary order.
    """
    rows = converted_statements(Inputs.of(spark, root)).withColumns({c: F.trim(c) for c in ("Dimension", "Account")})
    # The groups and the spellings read these sums, so the histories are computed once.
    rows = stage(spark, rows.groupBy("line_part", "feed", "Entity", "Year", "Month", "Dimension", "Account").agg(
        F.sum("amount_usd").cast(AMOUNT).alias("amount_usd"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("amount_usd").isNull()).alias("unconverted")), "amounts_by_label")
    rows = rows.withColumns({f"_{label}": F.lower(label) for label in ("Dimension", "Account")})
    groups = rows.groupBy("feed", "Year", "Month", "_Dimension", "_Account").agg(
        F.sum("amount_usd").cast(AMOUNT).alias("amount_usd"), F.countDistinct("Entity").alias("entities"),
        F.sum("unconverted").alias("unconverted"))
    for label in ("Dimension", "Account"):
        spelling = (rows.groupBy(f"_{label}", label).agg(F.sum("n").alias("n")).groupBy(f"_{label}")
                    .agg(F.min(F.struct(-F.col("n"), F.col(label))).alias("s")).select(f"_{label}", f"s.{label}"))
        groups = (groups.alias("g").join(spelling.alias("s"), null_safe("g", "s", [f"_{label}"]), "left")
                  .select("g.*", f"s.{label}"))
    return groups.select("feed", "Year", "Month", "Dimension", "Account", "amount_usd", "entities", "unconverted")


def gl_balance_movements(spark: SparkSession, root: str) -> DataFrame:
    """How each delivery changed the active amount of every GL account and month.

    A version adds its amount when it is loaded and takes it back when a later
    one closes it; the running sum of both is the balance.
    """
    balance = ["Entity", "gl_account_number", "gl_year", "gl_month"]
    amount = F.coalesce(F.col("gl_amount").cast(AMOUNT), F.lit(0).cast(AMOUNT))
    steps = F.array(F.struct(F.col("load_dts").alias("at"), amount.alias("step")),
                    F.struct(F.when(~F.col("scd_active"), F.col("scd_end")).alias("at"), (-amount).cast(AMOUNT).alias("step")))
    changes = (gl_history(spark, root).select(*balance, F.inline(steps)).where("at is not null")
               .groupBy(*balance, "at").agg(F.sum("step").cast(AMOUNT).alias("change")).where("change <> 0"))
    so_far = F.sum("change").over(Window.partitionBy(*balance).orderBy("at"))
    return (changes.withColumn("amount", so_far.cast(AMOUNT))
            .select(*balance, F.col("at").alias("load_dts"), (F.col("amount") - F.col("change")).cast(AMOUNT).alias("previous_amount"),
                    "amount", "change"))


def delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Due months without a usable statement workbook, and how many unusable ones landed instead."""
    inp = Inputs.of(spark, root)
    landed = (delivery_catalog(spark, inp)
              .groupBy("Entity", "feed", "Year", F.trunc("delivery_date", "month").alias("due_month"))
              .agg(F.bool_or("has_statement").alias("met"), F.count_if(~F.col("has_statement")).alias("unusable_files")))
    due = inp.delivery_calendar.select(F.col("entity").alias("Entity"), "feed", F.col("year").alias("Year"), "due_month")
    return (due.join(landed, ["Entity", "feed", "Year", "due_month"], "left").where("met is null or not met")
            .select("Entity", "feed", "Year", "due_month", F.coalesce("unusable_files", F.lit(0)).alias("unusable_files")))


def month_number(month: str) -> Column:
    """1 to 12 for the labels ``Jan`` to ``Dec``."""
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.col(month)).cast("int")


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far each feed E and P delivery was from the current feed A amounts, by month.

    Months that feed A has not filled yet (all amounts 0) are left out.
    ``lead_months`` counts from the month of delivery to the month forecast.
    Forecast and actual rows are summed line by line in one grouping, so a
    line that one side lacks counts as 0 there.
    """
    inp = Inputs.of(spark, root)
    month, nothing = ["Entity", "Year", "Month"], F.lit(0).cast("decimal(20,4)")
    batch = statement_facts_of_feeds(inp)
    forecasts = batch.where(F.col("feed").isin("E", "P") & F.col("Month").isin(*MONTHS)).select(
        "line_part", "path", "feed", *month, *LINE, F.col("Amount").alias("forecast"), nothing.alias("actual"), F.lit(True).alias("_forecast"))
    files = sheet_deliveries(inp, STATEMENT, ("E", "P")).select("path", "feed", "Entity", "Year")
    # Each forecast is compared with all lines of its entity and year, about as many as it holds itself.
    actuals = (current_statements(inp, batch.where(F.col("feed") == "A"), ("A",)).where(F.col("Month").isin(*MONTHS))
               .select("line_part", *month, *LINE, nothing.alias("forecast"), F.col("Amount").alias("actual"), F.lit(False).alias("_forecast"))
               .join(files, ["Entity", "Year"]))
    lines = forecasts.unionByName(actuals).groupBy("line_part", "path", "feed", *month, *LINE).agg(
        F.sum("forecast").cast(AMOUNT).alias("forecast"), F.sum("actual").cast(AMOUNT).alias("actual"),
        F.bool_or(F.col("actual") != 0).alias("_closed"), F.bool_or("_forecast").alias("_forecast"))
    months = lines.groupBy("path", "feed", *month).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("forecast").cast(AMOUNT).alias("forecast"),
        F.sum("actual").cast(AMOUNT).alias("actual"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).cast(AMOUNT).alias("abs_error"),
        F.sum(F.abs("actual")).cast("double").alias("_size"),
        F.bool_or("_closed").alias("_closed"), F.bool_or("_forecast").alias("_forecast"))
    delivered = delivery_date(file_name("path"))
    lead = (F.col("Year") - F.year(delivered)) * 12 + month_number("Month") - F.month(delivered)
    return months.where("_closed and _forecast").select(
        "path", "Entity", "feed", "Year", "Month", lead.alias("lead_months"), "lines", "forecast", "actual", "abs_error",
        (F.col("abs_error").cast("double") / F.nullif(F.col("_size"), F.lit(0.0))).alias("error_ratio"))


def sum_in_currency(amount: Column, rate: Column) -> Column:
    """A summed amount at a rate; sums below 1e16 keep enough decimals in the quotient to be rounded once."""
    return F.coalesce(in_currency(amount.try_cast("decimal(20,4)"), rate).cast(AMOUNT), in_currency(amount, rate).cast(AMOUNT))


def currency_effect(spark: SparkSession, root: str) -> DataFrame:
    """The year-on-year change of feed A in US dollars, split into business and exchange-rate parts.

    Last year's rate turns both years' amounts into dollars for the business
    part; what this year's rate changes is the currency part.  Months still
    open (all amounts 0) in either year are left out.
    """
    month = ["Entity", "Year", "Month"]
    lines = stage(spark, converted_statements(Inputs.of(spark, root), feeds=("A",)).groupBy("line_part", *month, *LINE).agg(
        F.sum("Amount").cast(AMOUNT).alias("amount"), F.bool_or(F.col("Amount") != 0).alias("filled"),
        F.max("Conversion_Rate").alias("rate")), "amounts_by_line")
    closed = lines.groupBy(*month).agg(F.max("rate").alias("rate"), F.bool_or("filled").alias("filled")).where("filled")
    before = closed.select("Entity", (F.col("Year") + 1).alias("Year"), "Month", F.col("rate").alias("rate_before"))
    compared = closed.join(before, month).select(*month, "rate_before", F.col("rate").alias("rate_now"))
    nothing = F.lit(0).cast(AMOUNT)
    in_both_years = F.array(F.struct(F.col("Year"), nothing.alias("before"), F.col("amount").alias("now")),
                            F.struct((F.col("Year") + 1).alias("Year"), F.col("amount").alias("before"), nothing.alias("now")))
    amounts = (lines.select("Entity", "Month", *LINE, F.inline(in_both_years)).groupBy(*month, *LINE)
               .agg(F.sum("before").cast(AMOUNT).alias("amount_before"), F.sum("now").cast(AMOUNT).alias("amount_now")))
    # There is one row for each entity and month, so the many amounts can stay where they are.
    dollars = amounts.join(F.broadcast(compared), month).withColumns({
        "usd_before": sum_in_currency(F.col("amount_before"), F.col("rate_before")),
        "usd_now": sum_in_currency(F.col("amount_now"), F.col("rate_now")),
        "usd_constant": sum_in_currency(F.col("amount_now"), F.col("rate_before"))})
    return dollars.select(*month, *LINE, "amount_before", "amount_now", "usd_before", "usd_now", "usd_constant",
                          (F.col("usd_constant") - F.col("usd_before")).cast(AMOUNT).alias("business_effect"),
                          (F.col("usd_now") - F.col("usd_constant")).cast(AMOUNT).alias("currency_effect"))


def ledger_pack_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Statutory amounts of the ratio packs beside the GL ledger's, for every month with a pack.

    A pack delivered again for its period, under the same name from
    ``Ratio Pack`` on, replaces the earlier one; packs of different names add up.
    """
    inp = Inputs.of(spark, root)
    rows = (ledger_range_extract(spark, inp).where("gl_account_number is not null")
            .where(F.col("year_month").rlike(r"^[0-9]{4}\.(0[1-9]|1[0-2])$"))
            .groupBy("path", "year_month", "gl_account_number")
            .agg(F.sum(F.coalesce(F.col("amount").cast(AMOUNT), F.lit(0).cast(AMOUNT))).cast(AMOUNT).alias("pack_amount")))
    name = F.expr("substring(file_name, instr(file_name, 'Ratio Pack'))")
    packs = (rows.select("path", "year_month").distinct().join(ratio_workbooks(inp.landing_files), "path")
             .groupBy("Entity", "year_month", name.alias("name")).agg(F.max(F.struct("modified_at", "path")).alias("last"))
             .select("Entity", F.left("year_month", F.lit(4)).cast("int").alias("gl_year"),
                     F.right("year_month", F.lit(2)).cast("int").alias("gl_month"), F.col("last.path").alias("path")))
    month = ["Entity", "gl_year", "gl_month"]
    missing = F.lit(None).cast(AMOUNT)
    account = F.col("gl_account_number").cast("bigint").alias("gl_account_number")
    packed = rows.join(packs, "path").select(*month, account, "pack_amount", missing.alias("ledger_amount"))
    booked = (gl_current_balances(spark, inp).join(packs.select(*month).distinct(), month, "left_semi")
              .select(*month, account, missing.alias("pack_amount"),
                      F.coalesce(F.col("gl_amount").cast(AMOUNT), F.lit(0).cast(AMOUNT)).alias("ledger_amount")))
    sides = packed.unionByName(booked).groupBy(*month, "gl_account_number").agg(
        *[F.sum(c).cast(AMOUNT).alias(c) for c in ("pack_amount", "ledger_amount")])
    pack, ledger = (F.coalesce(F.col(c), F.lit(0).cast(AMOUNT)) for c in ("pack_amount", "ledger_amount"))
    return sides.withColumn("difference", (pack - ledger).cast(AMOUNT))
