"""Landing folders: listing delivered files and routing them to loads.

A landing folder holds one sub-folder per reporting entity.  File names
route files to loads; no content is read for routing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.functions.names import file_name, parent_folder, strip_scheme

# Routing rules by file name, case-sensitive: (route, test, text).
# "contains" tests a substring; "csv_prefix" a name prefix together with the .csv suffix.
ROUTES = [
    ("feed_a", "contains", "Data_A"),
    ("feed_e", "contains", "Data_E"),
    ("feed_p", "contains", "Data_P"),
    ("rates", "contains", "Exchange rate"),
    ("ratio", "contains", "Ratio Pack"),
    ("gl", "csv_prefix", "GL_"),
    ("bs", "csv_prefix", "BS_"),
    ("ps", "csv_prefix", "PS_"),
]

FEED_ROUTES = {"feed_a": "A", "feed_e": "E", "feed_p": "P"}


def route_test(name: Column, test: str, text: str) -> Column:
    if test == "contains":
        return name.contains(text)
    if test == "prefix":
        return name.startswith(text)
    if test == "suffix":
        return name.endswith(text)
    if test == "csv_prefix":
        return name.startswith(text) & name.endswith(".csv")
    raise ValueError(f"unknown routing test {test!r}")


def list_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Lists a folder tree: ``path``, ``file_name``, ``size_bytes``, ``modified_at``.

    Uses the ``binaryFile`` source with the ``content`` column pruned, so the
    listing is distributed and no file is opened.  ``path`` has the URI
    scheme removed; names keep spaces and non-ASCII characters verbatim.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder).select("path", "length", "modificationTime")
    return df.select(
        strip_scheme(F.col("path")).alias("path"),
        file_name(F.col("path")).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def with_entity(files: DataFrame) -> DataFrame:
    return files.withColumn("Entity", parent_folder(F.col("path")))


def route_files(files: DataFrame) -> DataFrame:
    """One row per file and route it matches; ``none`` when it matches no rule.

    Output: ``path``, ``Entity``, ``route`` plus the other input columns.
    """
    name = F.col("file_name")
    matches = F.filter(
        F.array(*[F.when(route_test(name, test, text), F.lit(route)) for route, test, text in ROUTES]),
        lambda r: r.isNotNull(),
    )
    routes = F.when(F.size(matches) > 0, matches).otherwise(F.array(F.lit("none")))
    return with_entity(files).withColumn("route", F.explode(routes))


def filter_files(files: DataFrame, contains: str | None = None, prefix: str | None = None,
                 suffix: str | None = None) -> DataFrame:
    """Files whose name contains / starts with / ends with the given texts (case-sensitive)."""
    cond = F.lit(True)
    name = F.col("file_name")
    if contains is not None:
        cond = cond & name.contains(contains)
    if prefix is not None:
        cond = cond & name.startswith(prefix)
    if suffix is not None:
        cond = cond & name.endswith(suffix)
    return files.filter(cond)


def first_file(files: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the file with the smallest name in code-point order (ties: path)."""
    pick = F.min_by(F.col("path"), F.struct(F.col("file_name"), F.col("path")))
    return files.groupBy(*by).agg(pick.alias("path"), F.count(F.lit(1)).alias("n_files"))


def last_file(files: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the file with the greatest name (ties: greatest path)."""
    pick = F.max_by(F.col("path"), F.struct(F.col("file_name"), F.col("path")))
    return files.groupBy(*by).agg(pick.alias("path"), F.count(F.lit(1)).alias("n_files"))
