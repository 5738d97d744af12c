"""Reading the decoded landing tables from a folder of Parquet files.

The loads work on five inputs: ``landing_files`` (the folder listing),
``workbook_sheets`` and ``sheet_rows`` (workbooks decoded to sheet rows),
``ledger_files`` (CSV files as text) and ``sheet_layouts`` (block maps).
``delivery_calendar`` says in which months statement workbooks are due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUTS = ("landing_files", "workbook_sheets", "sheet_rows", "ledger_files", "sheet_layouts", "delivery_calendar")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy access to the input tables of one landing snapshot.

    ``overrides`` replaces single tables by DataFrames, for example the
    files of one micro-batch in place of the whole folder listing.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})
        self.memo: dict = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("spark", "root", "overrides", "memo"):
            raise AttributeError(name)
        if name in self.overrides:
            return self.overrides[name]
        if name in INPUTS:
            return read_input(self.spark, self.root, name)
        raise AttributeError(name)

    @classmethod
    def of(cls, spark: SparkSession, source) -> "Inputs":
        """``source`` as a snapshot: a folder of input tables, or an ``Inputs`` already built."""
        return source if isinstance(source, Inputs) else cls(spark, source)

    def with_tables(self, **tables: DataFrame) -> "Inputs":
        out = Inputs(self.spark, self.root, {**self.overrides, **tables})
        if "sheet_layouts" not in tables:
            out.memo = self.memo
        return out

    def spread(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` spread round-robin over the session's parallelism when table ``name``
        is read in fewer splits than there are cores (a single large file or row
        group); a table that already arrives in many splits is left as it is."""
        want = self.spark.sparkContext.defaultParallelism
        have = self.remember(("splits", name, name in self.overrides), lambda: getattr(self, name).rdd.getNumPartitions())
        return df.repartition(want) if have < want else df

    def remember(self, key, compute):
        """A value computed once per snapshot (such as a checked table size)."""
        if key not in self.memo:
            self.memo[key] = compute()
        return self.memo[key]
