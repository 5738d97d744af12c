"""Quote-aware CSV parsing of delivered ledger files, inside Spark.

A ledger file arrives as one text value per file (``path``, ``content``),
for example from ``spark.read.text(paths, wholetext=True)``.  Records and
fields are cut with two regular expressions evaluated by Spark
(``regexp_extract_all``), so parsing runs in the JVM, one file per row:

- a record is a run of fields and commas; a field that begins with a quote
  may hold commas, doubled quotes and line breaks, and a quote further inside
  a field is an ordinary character; records end at LF or CRLF outside quotes,
  empty lines are skipped and a final line end adds no record;
- a field starts after a comma (one is prepended to the record); a quoted
  field is unquoted and ``""`` becomes ``"``; an empty unquoted field is NULL.

The patterns use possessive quantifiers, so Java's regex engine advances
segment by segment rather than recursing per character.  A file with
quoted line breaks cannot be split between tasks by any reader, so the unit
of parallelism is the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.functions.names import strip_scheme

RECORD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\r\n]*+|[^",\r\n][^,\r\n]*+|,)++'
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def read_texts(spark: SparkSession, paths, glob: str | None = None) -> DataFrame:
    """Whole files as ``(path, content)`` rows, one row per file."""
    reader = spark.read.option("wholetext", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(paths)
    return df.select(strip_scheme(F.input_file_name()).alias("path"), F.col("value").alias("content"))


def unquote(field: Column) -> Column:
    """A raw field to its value: quotes removed, ``""`` → ``"``, empty unquoted → NULL."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substr(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field == F.lit(""), F.lit(None).cast("string")).when(quoted, inner).otherwise(field)


def split_records(content: Column) -> Column:
    """``ARRAY<STRING>`` of the records of a file's text."""
    return F.regexp_extract_all(content, F.lit(RECORD_PATTERN), F.lit(0))


def split_fields(record: Column) -> Column:
    """``ARRAY<STRING>`` of the unquoted values of one record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(raw, unquote)


def records(texts: DataFrame) -> DataFrame:
    """One row per record: ``path``, ``record_no`` (0 for the header), ``fields``."""
    return texts.select(
        "path", F.posexplode(split_records(F.col("content"))).alias("record_no", "_rec")
    ).select("path", F.col("record_no").cast("bigint").alias("record_no"), split_fields(F.col("_rec")).alias("fields"))


def headed_records(texts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data records with their file's header: ``path``, ``record_no`` (1-based), ``header``, ``fields``.

    The header travels inside each file's row, so no join is needed.  It is
    taken before the records are exploded: Spark then drops the array of all
    records instead of copying it onto each of them.
    ``keep`` names per-file columns carried onto every record.
    """
    recs = texts.select("path", *keep, split_records(F.col("content")).alias("_recs"))
    recs = recs.select("path", *keep, split_fields(F.element_at(F.col("_recs"), 1)).alias("header"), "_recs")
    recs = recs.select("path", *keep, "header", F.posexplode(F.col("_recs")).alias("_pos", "_rec"))
    return recs.filter(F.col("_pos") > 0).select(
        "path", *keep, F.col("_pos").cast("bigint").alias("record_no"), "header",
        split_fields(F.col("_rec")).alias("fields"))


def csv_fields(texts: DataFrame) -> DataFrame:
    """One row per data record and header column: ``path, record_no, field_no, header, value``."""
    recs = headed_records(texts)
    return recs.select(
        "path", "record_no",
        F.posexplode(F.col("header")).alias("_i", "header"), "fields",
    ).select("path", "record_no", (F.col("_i") + 1).cast("int").alias("field_no"), "header",
             F.get(F.col("fields"), F.col("_i")).alias("value"))


def header_of(texts: DataFrame) -> DataFrame:
    """``path`` and ``header`` (the first record's names) of every file."""
    return texts.select("path", split_fields(F.element_at(split_records(F.col("content")), 1)).alias("header"))


def fields_by_name(recs: DataFrame, columns: list[str], check: bool = True, family: str = "",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Data records as one column per name in ``columns``, taken by header name.

    With ``check`` a file whose header names are not exactly ``columns`` (in
    any order) fails the job; without it, missing names give NULL.
    """
    expected = F.array_sort(F.array(*[F.lit(c) for c in columns]))
    ok = F.array_sort(F.col("header")) == expected
    cols = []
    for c in columns:
        pos = F.array_position(F.col("header"), F.lit(c))
        value = F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))
        if check:
            value = F.when(ok, value).otherwise(F.raise_error(F.concat(
                F.lit(f"header of {family} file does not match its columns: "), F.col("path"))).cast("string"))
        cols.append(value.alias(c))
    return recs.select("path", *keep, "record_no", *cols)


def read_csv_family(texts: DataFrame, columns: list[str], check: bool = True, family: str = "",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """All files of one family as one all-string table, columns matched by header name."""
    return fields_by_name(headed_records(texts, keep), columns, check=check, family=family, keep=keep)
