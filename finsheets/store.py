"""History tables on plain Parquet folders.

Parquet has no row-level ``MERGE``, so a load computes the new history of the
partitions that its batch touches and overwrites exactly those (dynamic
partition overwrite).  The rewrite is per partition and assumes a single
writer per table; it is not atomic across partitions.

Two folders beside a table make up for that.  ``<table>__facts`` keeps the
hashed facts of every delivery, one subfolder per load.  ``<table>__log``
names the deliveries whose facts count, and the loads whose changes have
reached the table.  The table can always be computed again from both, so a
load that broke off, a late file and a withdrawn one are all mended by
rebuilding the partitions they touch.  ``<table>__layout`` remembers how the
table was last laid out, so that later loads keep it.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finsheets.session import work_dir

LOG_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("Entity", T.StringType()),
    T.StructField("load_ts", T.TimestampType()),
    T.StructField("run", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("event_no", T.LongType()),
])
#: Events of the log: the facts of a delivery count, no longer count, or all changes of a load are in the table.
LOADED, WITHDRAWN, APPLIED = "loaded", "withdrawn", "applied"
FILE_BYTES = 128 << 20
#: Hashes are random digits, which only a codec with entropy coding makes smaller, by half.
CODEC = "zstd"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder has a Parquet data file; an empty folder is not yet a table."""
    return next(_data_paths(spark, path), None) is not None


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` with ``schema`` (column order included); empty if absent."""
    if not holds_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_folders(spark: SparkSession, path: str, folders: list[str], schema: T.StructType) -> DataFrame:
    """The rows in some partition folders of the table at ``path``; the others are not even listed."""
    found = [f"{path}/{folder}" for folder in folders if holds_data(spark, f"{path}/{folder}")]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found).select(*schema.fieldNames())


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder of the shared work area and reads it back.

    The result no longer depends on the inputs of ``df``: it is safe to
    overwrite a table that ``df`` was computed from.
    """
    target = work_dir(spark, name)
    df.write.mode("overwrite").option("compression", CODEC).parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrites the partitions of ``path`` present in ``df``; others stay as they are."""
    (df.write.mode("overwrite").option("compression", CODEC)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def new_run() -> str:
    return f"r{uuid.uuid4().hex[:16]}"


def read_events(spark: SparkSession, table_path: str) -> DataFrame:
    return read_table(spark, f"{table_path}__log", LOG_SCHEMA)


def read_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The deliveries whose facts count: ``path, Entity, load_ts, run``."""
    events = read_events(spark, table_path).where(F.col("event") != APPLIED)
    last = events.groupBy("path").agg(F.max_by(F.struct("Entity", "load_ts", "run", "event"), "event_no").alias("last"))
    return last.where(F.col("last.event") == LOADED).select("path", "last.Entity", "last.load_ts", "last.run")


def append_log(spark: SparkSession, table_path: str, deliveries: DataFrame | None, event: str, *runs: str) -> None:
    """Records an event of loads, for each delivery (``path``, ``Entity``, ``load_ts``) or for the loads themselves.

    One task writes one file, so an event is recorded for all deliveries or for none.
    """
    if deliveries is None:
        deliveries = spark.range(1).select(F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("Entity"),
                                           F.lit(None).cast("timestamp").alias("load_ts"))
    (deliveries.select("path", "Entity", "load_ts", F.explode(F.array(*[F.lit(run) for run in runs])).alias("run"),
                       F.lit(event).alias("event"), F.lit(time.time_ns()).alias("event_no"))
        .coalesce(1).write.mode("append").parquet(f"{table_path}__log"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _data_paths(spark: SparkSession, path: str):
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return
    root = len(fs.makeQualified(jpath).toString())
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        found = files.next().getPath().toString()
        if found.endswith(".parquet") and not any(part.startswith(("_", ".")) for part in found[root:].split("/")):
            yield found


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet data files of a table folder, recursively (hidden and log folders excluded)."""
    return list(_data_paths(spark, path))


def data_folders(spark: SparkSession, path: str) -> list[str]:
    """The partition folders in which a table has data files, relative to the table."""
    fs, jpath = _fs(spark, path)
    root = len(fs.makeQualified(jpath).toString()) + 1
    return sorted({found[root:].rpartition("/")[0] for found in _data_paths(spark, path)})


def files_by_size(spark: SparkSession, path: str) -> int:
    """How many files of the usual size hold the table at ``path``; one if there is none yet."""
    fs, jpath = _fs(spark, path)
    return max(1, -(-fs.getContentSummary(jpath).getLength() // FILE_BYTES)) if fs.exists(jpath) else 1


# ---------------------------------------------------------------- table layouts

@dataclass(frozen=True)
class Layout:
    """How the files of a table are laid out.

    With ``partition_by`` there is a folder per partition.  Otherwise the rows
    lie in ``n_files`` files (0: by size) that cover ranges of ``range_by``
    and are sorted by ``sort_by``.
    """

    partition_by: tuple[str, ...] = ()
    range_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    n_files: int = 0


LAYOUT_DDL = "partition_by array<string>, range_by array<string>, sort_by array<string>, n_files int, event_no long"


def read_layout(spark: SparkSession, table_path: str, usual: Layout) -> Layout:
    """The layout that the table was last rewritten to, or ``usual``."""
    if not holds_data(spark, f"{table_path}__layout"):
        return usual
    last = spark.read.schema(LAYOUT_DDL).parquet(f"{table_path}__layout").orderBy(F.desc("event_no")).first()
    return Layout(tuple(last.partition_by), tuple(last.range_by), tuple(last.sort_by), last.n_files)


def write_in_layout(spark: SparkSession, df: DataFrame, table_path: str, layout: Layout) -> None:
    """Replaces the whole table with ``df``, laid out as told; later loads keep the layout."""
    record = (list(layout.partition_by), list(layout.range_by), list(layout.sort_by), layout.n_files, time.time_ns())
    if layout.range_by:
        n_files = layout.n_files or files_by_size(spark, table_path)
        df = df.repartitionByRange(n_files, *layout.range_by)
    elif layout.n_files:
        df = df.repartition(layout.n_files)
    if layout.sort_by:
        df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
    fresh = write_beside(df, table_path, layout.partition_by)
    # The layout is known before the table has it: a load that finds the old one rewrites the table anyway.
    spark.createDataFrame([record], LAYOUT_DDL).coalesce(1).write.mode("append").parquet(f"{table_path}__layout")
    swap_in(spark, fresh, table_path)


def write_beside(df: DataFrame, path: str, partition_by=()) -> str:
    """Writes ``df`` completely to a new sibling folder of the table at ``path`` and returns its name."""
    fresh = f"{path}__rewrite-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(fresh)
    return fresh


def move_aside(spark: SparkSession, path: str, table_path: str) -> None:
    """Renames a table's folder, or one in it, to a new folder beside the table (``<table>__replaced-<id>``)."""
    fs, current = _fs(spark, path)
    aside = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path}__replaced-{uuid.uuid4().hex[:12]}")
    if fs.exists(current) and not fs.rename(current, aside):
        raise RuntimeError(f"could not move {path} aside")


def swap_in(spark: SparkSession, fresh: str, path: str) -> None:
    """Puts the folder ``fresh`` in the place of the table at ``path``, whose old files are kept beside it.

    A reader sees the old table, the new table or (for the instant between two
    renames) no table, never a partial one.
    """
    move_aside(spark, path, path)
    fs, current = _fs(spark, path)
    if not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fresh), current):
        raise RuntimeError(f"could not move the rewritten table into {path}")


# ---------------------------------------------------------------- catalog tables and views

def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a catalog table or temporary view."""
    return spark.table(name)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str, comment: str = "",
                 replace: bool = False, partition_by: tuple[str, ...] = ()) -> None:
    """Creates a typed external Parquet table at ``location`` (dropping it first with ``replace``)."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    text = comment.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} "
              f"COMMENT '{text}' LOCATION '{location}'")


def append_table(df: DataFrame, name: str) -> None:
    """Appends by column name, creating the table on first use."""
    df.write.mode("append").saveAsTable(name)


def insert_columns(spark: SparkSession, df: DataFrame, name: str, columns: list[str]) -> None:
    """Inserts ``df`` into an existing table through an explicit column list."""
    view = f"_insert_{uuid.uuid4().hex[:12]}"
    with staged_view(df.select(*columns), view):
        cols = ", ".join(f"`{c}`" for c in columns)
        spark.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {view}")


class staged_view:
    """Publishes a DataFrame to SQL as a temporary view for the duration of a block."""

    def __init__(self, df: DataFrame, name: str):
        self.df, self.name = df, name

    def __enter__(self) -> DataFrame:
        self.df.createOrReplaceTempView(self.name)
        return self.df

    def __exit__(self, *exc) -> None:
        self.df.sparkSession.catalog.dropTempView(self.name)
