"""Ledger CSV families (GL, BS, PS): parsing, hashing, histories and audits.

Files named ``GL_*.csv``, ``BS_*.csv`` and ``PS_*.csv`` are year-to-date
deliveries of one entity (the parent folder).  Fields are taken by header
name, so reordered columns load correctly.  Hashes are computed over the
raw texts, casts come after hashing.  The history appends versions whose
key and diff no earlier delivery held and closes every version that has a
later version of its key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finsheets.functions.hashing import fixed_decimals, hash_diff, hash_key
from finsheets.functions.names import open_end, period_start
from finsheets.operators import history as H
from finsheets.operators.clean import INT_PATTERN, DOUBLE_PATTERN, parse_double, parse_int
from finsheets.plans.loads import Target, apply_batch, in_memory_history, stored_columns
from finsheets.session import work_dir
from finsheets.sources.csv import csv_fields, header_of, read_csv_family
from finsheets.sources.landing import route_files
from finsheets.sources.tables import Inputs
from finsheets.store import Layout, read_table, stage, write_in_layout

REFRESH_TIME = "2026-01-01 00:00:00"


@dataclass(frozen=True)
class Family:
    """One CSV family: its columns in standard order, hash inputs and typed columns."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    diff: tuple[str, ...]
    ints: tuple[str, ...]
    doubles: tuple[str, ...]
    month: str
    year: str


GL = Family("gl",
            ("gl_account_number", "gl_account_name", "gl_month", "gl_year", "gl_amount", "gl_src"),
            key=("gl_account_number", "gl_month", "gl_year", "gl_src"),
            diff=("gl_account_name", "gl_amount"),
            ints=("gl_account_number", "gl_month", "gl_year"), doubles=("gl_amount",),
            month="gl_month", year="gl_year")
BS = Family("bs",
            ("bs_account_name", "bs_month", "bs_year", "bs_amount", "bs_src"),
            key=("bs_account_name", "bs_month", "bs_year", "bs_src"),
            diff=("bs_amount",),
            ints=("bs_month", "bs_year"), doubles=("bs_amount",),
            month="bs_month", year="bs_year")
PS = Family("ps",
            ("ps_account", "ps_product", "ps_plant", "ps_month", "ps_year", "ps_amount", "ps_src"),
            key=("ps_account", "ps_product", "ps_month", "ps_year", "ps_src"),
            diff=("ps_amount", "ps_plant"),
            ints=("ps_month", "ps_year"), doubles=("ps_amount",),
            month="ps_month", year="ps_year")
FAMILIES = {"gl": GL, "bs": BS, "ps": PS}


def family_files(inp: Inputs, family: str | None = None) -> DataFrame:
    """Ledger texts (``path``, ``content``) of files routed to a family, with ``family``,
    ``Entity`` and ``modified_at``."""
    routed = route_files(inp.landing_files).filter(F.col("route").isin(*FAMILIES))
    if family is not None:
        routed = routed.filter(F.col("route") == family)
    routed = routed.select("path", "Entity", "modified_at", F.col("route").alias("family"))
    return inp.spread(inp.ledger_files.join(routed, "path", "inner"), "ledger_files")


def family_records(inp: Inputs, fam: Family, check: bool = True) -> DataFrame:
    """All records of a family as raw texts by header name, with ``Entity`` and ``modified_at``."""
    files = family_files(inp, fam.name)
    return read_csv_family(files, list(fam.columns), check=check, family=fam.name, keep=("Entity", "modified_at"))


def typed_schema(fam: Family) -> T.StructType:
    fields = [T.StructField("Entity", T.StringType())]
    for c in fam.columns:
        t = T.IntegerType() if c in fam.ints else T.DoubleType() if c in fam.doubles else T.StringType()
        fields.append(T.StructField(c, t))
    fields += [T.StructField(n, t) for n, t in [
        ("scd_active", T.BooleanType()), ("scd_start", T.TimestampType()), ("scd_end", T.TimestampType()),
        ("src_hash_key", T.StringType()), ("src_hash_diff", T.StringType()), ("load_dts", T.TimestampType()),
        ("load_path", T.StringType()), ("record_no", T.LongType())]]
    return T.StructType(fields)


def target(fam: Family) -> Target:
    schema = typed_schema(fam)
    cols = [f.name for f in schema.fields if f.name not in ("load_path", "record_no")]
    return Target(name=f"{fam.name}_ledger", schema=schema, columns=tuple(cols),
                  partition_by=("Entity", fam.year), strategy="append_close", load_time="load_dts")


def hashed(recs: DataFrame, fam: Family) -> DataFrame:
    """Raw records with hashes over the raw texts, then the typed columns."""
    out = recs.withColumns({
        "src_hash_key": hash_key(*fam.key),
        "src_hash_diff": hash_diff(*fam.diff),
    })
    casts = {}
    for c in fam.ints:
        casts[c] = parse_int(F.col(c))
    for c in fam.doubles:
        casts[c] = parse_double(F.col(c))
    out = out.withColumns(casts)
    return out.withColumn("scd_start", period_start(F.col(fam.year), F.col(fam.month)))


def ledger_batch(inp: Inputs, fam: Family) -> DataFrame:
    recs = family_records(inp, fam)
    return hashed(recs, fam).withColumn("load_dts", F.col("modified_at").cast("timestamp"))


def ledger_deliveries(inp: Inputs, fam: Family) -> DataFrame:
    """File-level list of a family's deliveries."""
    return family_files(inp, fam.name).select("path", "Entity", F.col("modified_at").cast("timestamp").alias("load_ts"))


def load_ledger(spark: SparkSession, inp: Inputs, fam: Family, table_path: str) -> DataFrame:
    """Loads every not yet applied delivery of a family into the history at ``table_path``."""
    return apply_batch(spark, target(fam), table_path, ledger_batch(inp, fam), ledger_deliveries(inp, fam))


def _load_job(spark: SparkSession, root: str, fam: Family) -> DataFrame:
    t = target(fam)
    table = work_dir(spark, t.name)
    return load_ledger(spark, Inputs.of(spark, root), fam, table).select(*t.columns)


def gl_ledger_load(spark: SparkSession, root: str) -> DataFrame:
    """Every GL delivery into an append-and-close history."""
    return _load_job(spark, root, GL)


def bs_ledger_load(spark: SparkSession, root: str) -> DataFrame:
    """Every BS delivery into an append-and-close history."""
    return _load_job(spark, root, BS)


def ps_ledger_load(spark: SparkSession, root: str) -> DataFrame:
    """Every PS delivery into an append-and-close history."""
    return _load_job(spark, root, PS)


def refresh_frame(inp: Inputs, fam: Family, run_time: str = REFRESH_TIME) -> DataFrame:
    """Every record of every file as one batch, stamped at ``run_time``, nothing closed."""
    recs = hashed(family_records(inp, fam), fam)
    return recs.withColumns({
        "scd_active": F.lit(True),
        "scd_end": open_end(),
        "load_dts": F.lit(run_time).cast("timestamp"),
        "load_path": F.col("path"),
    })


def refresh_ledger(spark: SparkSession, inp: Inputs, fam: Family, table_path: str,
                   run_time: str = REFRESH_TIME) -> DataFrame:
    """Full-refresh mode: the target is emptied, then every file loads as one batch.

    The whole table is replaced (static overwrite, so nothing from earlier
    runs survives and the comparison with it removes nothing), then
    rewritten into as few files as its size asks for.
    """
    t = target(fam)
    df = stored_columns(t, refresh_frame(inp, fam, run_time))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(*t.partition_by).parquet(table_path))
    return compact_table(spark, table_path, t.schema, partition_by=t.partition_by, order_by=("src_hash_key",))


def _refresh_job(spark: SparkSession, root: str, fam: Family) -> DataFrame:
    t = target(fam)
    table = work_dir(spark, f"{fam.name}_refresh")
    return refresh_ledger(spark, Inputs.of(spark, root), fam, table).select(*t.columns)


def gl_ledger_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full-refresh mode of the GL load: empty the target, load every GL file as one batch."""
    return _refresh_job(spark, root, GL)


def bs_ledger_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full-refresh mode of the BS load."""
    return _refresh_job(spark, root, BS)


def ps_ledger_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full-refresh mode of the PS load."""
    return _refresh_job(spark, root, PS)


# ---------------------------------------------------------------- parsing jobs

def read_csv_file(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered ledger CSV file parsed into fields, one row per record and column."""
    inp = Inputs.of(spark, root)
    return csv_fields(inp.ledger_files.select("path", "content"))


def read_gl_family(spark: SparkSession, root: str) -> DataFrame:
    """All GL deliveries as one all-string table, columns matched by header name."""
    recs = family_records(Inputs.of(spark, root), GL)
    return recs.select("path", *GL.columns)


def csv_header_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Ledger files whose header differs from their family's standard column order."""
    files = family_files(Inputs.of(spark, root))
    heads = header_of(files.select("path", "content")).join(files.select("path", "family"), "path")
    std = F.create_map(*[x for f in FAMILIES.values() for x in (F.lit(f.name), F.array(*[F.lit(c) for c in f.columns]))])
    standard = F.element_at(std, F.col("family"))
    return heads.filter(F.col("header") != standard).select(
        "path", "family", "header",
        (F.array_sort(F.col("header")) == F.array_sort(standard)).alias("same_names"))


def ledger_cast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Ledger fields that do not cast to their target type, and months outside 1-12."""
    inp = Inputs.of(spark, root)
    files = family_files(inp)
    fields = csv_fields(files.select("path", "content"))
    int_cols = sorted({c for f in FAMILIES.values() for c in f.ints})
    dbl_cols = sorted({c for f in FAMILIES.values() for c in f.doubles})
    months = sorted({f.month for f in FAMILIES.values()})
    v = F.col("value")
    is_int = F.col("header").isin(*int_cols)
    is_dbl = F.col("header").isin(*dbl_cols)
    bad_int = is_int & (~v.rlike(INT_PATTERN) | F.trim(v).try_cast("int").isNull())
    bad_dbl = is_dbl & (~v.rlike(DOUBLE_PATTERN) | F.trim(v).try_cast("double").isNull())
    out_of_range = F.col("header").isin(*months) & ~bad_int & ~F.trim(v).try_cast("int").between(1, 12)
    reason = (F.when(v.isNull(), F.lit(None))
               .when(bad_int | bad_dbl, F.lit("not a number"))
               .when(out_of_range, F.lit("month out of range")))
    routed = fields.join(files.select("path"), "path", "left_semi")
    return (routed.select("path", "record_no", F.col("header").alias("column"), "value", reason.alias("reason"))
                  .filter(F.col("reason").isNotNull()))


def ps_multi_plant_keys(spark: SparkSession, root: str) -> DataFrame:
    """PS keys that carry several plants in one file, which the plant-less key merges."""
    recs = family_records(Inputs.of(spark, root), PS)
    keys = ["ps_account", "ps_product", "ps_month", "ps_year", "ps_src"]
    g = recs.groupBy("path", *keys).agg(
        F.array_sort(F.collect_set("ps_plant")).alias("plants"),
        F.count(F.lit(1)).alias("n_records"))
    return g.filter(F.size("plants") >= 2)


def ledger_month_format_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """GL keys split in two because the month is written with and without a leading zero."""
    recs = family_records(Inputs.of(spark, root), GL)
    month = parse_int(F.col("gl_month"))
    g = (recs.filter(month.isNotNull())
             .groupBy("Entity", "gl_account_number", "gl_year", "gl_src", month.alias("month"))
             .agg(F.array_sort(F.collect_set("gl_month")).alias("month_texts")))
    return g.filter(F.size("month_texts") >= 2)


# ---------------------------------------------------------------- GL history audits

def ledger_unseen_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per GL delivery, the records whose key and values match no version of earlier deliveries."""
    inp = Inputs.of(spark, root)
    result = in_memory_history(target(GL), ledger_batch(inp, GL), ledger_deliveries(inp, GL))
    return result.inserted.select("path", "record_no", "src_hash_key", "src_hash_diff", "load_dts")


def gl_history(spark: SparkSession, root: str) -> DataFrame:
    """The GL history that loading every GL delivery produces, computed without writing it."""
    inp = Inputs.of(spark, root)
    return in_memory_history(target(GL), ledger_batch(inp, GL), ledger_deliveries(inp, GL)).history


def ledger_next_version_time(spark: SparkSession, root: str) -> DataFrame:
    """For every GL version, the load time of the next later version of the same key."""
    inp = Inputs.of(spark, root)
    appended = H.scd2_append_close(ledger_batch(inp, GL), None, parts=["Entity"], t="load_dts", close=False,
                                   deliveries=ledger_deliveries(inp, GL)).history
    return H.next_version_time(appended).select("Entity", "src_hash_key", "src_hash_diff", "load_dts", "next_load_dts")


def ledger_close_superseded(spark: SparkSession, root: str) -> DataFrame:
    """Closes every appended GL version that has a later version of its key."""
    inp = Inputs.of(spark, root)
    appended = H.scd2_append_close(ledger_batch(inp, GL), None, parts=["Entity"], t="load_dts", close=False,
                                   deliveries=ledger_deliveries(inp, GL)).history
    return H.close_superseded(appended).select("Entity", "src_hash_key", "src_hash_diff", "load_dts",
                                               "scd_active", "scd_end")


def ledger_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per GL delivery: its records, the history rows before it and the rows it inserts."""
    inp = Inputs.of(spark, root)
    batch = ledger_batch(inp, GL)
    result = in_memory_history(target(GL), batch, ledger_deliveries(inp, GL))
    files = family_files(inp, "gl").select("path", "Entity", F.col("modified_at").cast("timestamp").alias("load_dts"))
    src = batch.groupBy("path").agg(F.count(F.lit(1)).alias("source_rows"))
    new = result.inserted.groupBy("path").agg(F.count(F.lit(1)).alias("new_rows"))
    j = files.join(src, "path", "left").join(new, "path", "left").fillna(0, ["source_rows", "new_rows"])
    w = Window.partitionBy("Entity").orderBy("load_dts", "path").rowsBetween(Window.unboundedPreceding, -1)
    return j.select("path", "load_dts",
                    F.col("source_rows").cast("bigint").alias("source_rows"),
                    F.coalesce(F.sum("new_rows").over(w), F.lit(0)).cast("bigint").alias("existing_rows"),
                    F.col("new_rows").cast("bigint").alias("new_rows"))


def ledger_preview(spark: SparkSession, root: str, n: int = 200) -> DataFrame:
    """Any ``n`` rows of the GL history, for a quick look."""
    return gl_history(spark, root).select(*target(GL).columns).limit(n)


def gl_current_balances(spark: SparkSession, root: str) -> DataFrame:
    """The active version of each GL account, month, year and source."""
    h = gl_history(spark, root)
    return h.filter(F.col("scd_active")).select(
        "Entity", "gl_account_number", "gl_account_name", "gl_month", "gl_year", "gl_src", "gl_amount",
        "scd_start", "load_dts")


# ---------------------------------------------------------------- table upkeep

def compact_table(spark: SparkSession, path: str, schema: T.StructType, n_files: int = 0,
                  partition_by: tuple[str, ...] = (), order_by: tuple[str, ...] = ("src_hash_key",)) -> DataFrame:
    """Rewrites a table into fewer, larger files, rows unchanged.

    Without ``partition_by`` there are at most ``n_files`` files, whatever the
    table was partitioned by; 0 takes as many as its size asks for.  Rows are
    range-partitioned, so a large partition is still split over tasks.  Later
    loads keep the table this way.
    """
    layout = Layout(tuple(partition_by), (*partition_by, *order_by), tuple(order_by), n_files)
    write_in_layout(spark, read_table(spark, path, schema), path, layout)
    return read_table(spark, path, schema)


def cluster_table(spark: SparkSession, path: str, schema: T.StructType, columns: list[str],
                  n_files: int = 0) -> DataFrame:
    """Rewrites a table range-partitioned by the first and sorted by all of ``columns``.

    No two data files share a value of the first column, and each is sorted,
    so readers skip files and row groups by their min/max statistics.  Later
    loads keep the table this way.
    """
    write_in_layout(spark, read_table(spark, path, schema), path, Layout((), (columns[0],), tuple(columns), n_files))
    return read_table(spark, path, schema)


def _gl_table(spark: SparkSession, root: str) -> tuple[str, Target]:
    t = target(GL)
    table = work_dir(spark, t.name)
    load_ledger(spark, Inputs.of(spark, root), GL, table)
    return table, t


def compact_history_table(spark: SparkSession, root: str, n_files: int = 4) -> DataFrame:
    """Writes the GL history, then rewrites it into at most ``n_files`` files."""
    table, t = _gl_table(spark, root)
    return compact_table(spark, table, t.schema, n_files).select(*t.columns)


LOOKUP_COLUMNS = ["gl_account_number", "gl_month", "gl_year"]


def cluster_ledger_table(spark: SparkSession, root: str) -> DataFrame:
    """Writes the GL history, then rewrites it clustered by account, month and year."""
    table, t = _gl_table(spark, root)
    return cluster_table(spark, table, t.schema, LOOKUP_COLUMNS).select(*t.columns)


def gl_load_after_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Loads the first half of each entity's GL files, clusters the table, loads the rest and compacts it.

    The result is the history of all files: later files find the versions
    stored before the rewrite, repeat none of them and close those they replace.
    """
    inp, t = Inputs.of(spark, root), target(GL)
    table = work_dir(spark, t.name)
    by_time = Window.partitionBy("Entity").orderBy("load_ts", "path")
    early = (ledger_deliveries(inp, GL)
             .withColumns({"at": F.row_number().over(by_time), "n": F.count(F.lit(1)).over(Window.partitionBy("Entity"))})
             .where(2 * F.col("at") <= F.col("n") + 1).select("path"))
    load_ledger(spark, inp.with_tables(landing_files=inp.landing_files.join(early, "path", "left_semi")), GL, table)
    cluster_table(spark, table, t.schema, LOOKUP_COLUMNS)
    load_ledger(spark, inp, GL, table)
    return compact_table(spark, table, t.schema, 4).select(*t.columns)


def rekeyed(history: DataFrame) -> DataFrame:
    """A GL history whose hashes are made anew from the stored values, so each balance has one key.

    Hashes of raw texts tell month ``1`` from ``01``.  Versions that turn out
    to repeat an earlier one are dropped, and each version closes when the
    next one of its key was loaded.  Versions without account, month or year
    stay as they are.  Doing it again changes nothing.
    """
    complete = F.col("gl_account_number").isNotNull() & F.col("gl_month").isNotNull() & F.col("gl_year").isNotNull()
    versions = history.where(complete).withColumns({
        "src_hash_key": hash_key(*GL.key),
        "src_hash_diff": hash_diff("gl_account_name", fixed_decimals("gl_amount", 4)),
        "scd_active": F.lit(True),
        "scd_end": open_end()})
    same = ["Entity", "src_hash_key", "src_hash_diff"]
    first = versions.groupBy(*same).agg(F.min("load_dts").alias("load_dts"))
    kept = versions.join(first, [*same, "load_dts"], "left_semi")
    return H.close_superseded(kept).unionByName(history.where(~complete)).select(*history.columns)


def gl_history_rekey(spark: SparkSession, root: str) -> DataFrame:
    """The GL history with one key for each balance, written as a table of its own.

    The loaded table keeps its raw hashes, by which later loads recognise
    what they have already stored.
    """
    t = target(GL)
    return stage(spark, rekeyed(gl_history(spark, root).select(*t.columns)), "gl_rekeyed")
