"""Applying a batch of deliveries to a stored history table.

The same steps serve every target: keep the facts of the deliveries that the
table does not have yet, record them in its log, and compute the new history
of the partitions they touch with the target's strategy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finsheets.operators import history as H
from finsheets.store import (APPLIED, CODEC, LOADED, WITHDRAWN, Layout, append_log, data_folders, holds_data, move_aside,
                             new_run, read_events, read_folders, read_layout, read_log, read_table, replace_partitions,
                             stage, write_in_layout)

STRATEGIES = {
    "merge": H.scd2_merge,
    "flag_only": H.scd2_flag_only,
    "append_close": H.scd2_append_close,
}


@dataclass(frozen=True)
class Packing:
    """How a table's facts are kept when one stored row holds many.

    ``schema`` is that of the stored rows, ``facts`` makes the hashed facts
    of them.  ``gather`` deals the rows out by the columns ``dealt_by``, so
    that facts of equal keys come to be in one task.
    """

    schema: T.StructType
    facts: Callable[[DataFrame], DataFrame]
    gather: Callable[[DataFrame], DataFrame]
    dealt_by: tuple[str, ...]


@dataclass(frozen=True)
class Target:
    """A history table: its stored schema, the output columns, partitioning and strategy."""

    name: str
    schema: T.StructType
    columns: tuple[str, ...]
    partition_by: tuple[str, ...]
    strategy: str
    load_time: str = "load_ts"
    packing: Packing | None = None

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.schema)


def stored_columns(target: Target, df: DataFrame) -> DataFrame:
    """``df`` conformed to the stored schema (missing lineage columns as NULL)."""
    cols = []
    for f in target.schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def compute(target: Target, batch: DataFrame, history: DataFrame | None,
            deliveries: DataFrame | None = None) -> H.MergeResult:
    """The new history by the target's strategy."""
    fn = STRATEGIES[target.strategy]
    dealt_by = target.packing.dealt_by if target.packing else ()
    # A stored history is not dealt out like the batch.
    dealt = {"dealt_by": dealt_by} if dealt_by and history is None and set(dealt_by) <= set(batch.columns) else {}
    return fn(batch, history, parts=["Entity"], t=target.load_time, delivery="path", deliveries=deliveries, **dealt)


def usual_layout(target: Target) -> Layout:
    return Layout(partition_by=target.partition_by)


def fact_schema(target: Target) -> T.StructType:
    """What a delivery brings to the table: its columns without those that the history sets, path and load time."""
    if target.packing:
        return target.packing.schema
    made = {"scd_active", "scd_end", "load_path", "closed_by"} | ({"scd_start"} if target.strategy != "append_close" else set())
    fields = [f for f in target.schema.fields if f.name not in made | {target.load_time}]
    return T.StructType(fields + [T.StructField("path", T.StringType()), T.StructField(target.load_time, T.TimestampType())])


def _keep_facts(target: Target, table_path: str, facts: DataFrame, run: str) -> None:
    (facts.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fact_schema(target).fields])
          .write.option("compression", CODEC).partitionBy(*target.partition_by).parquet(f"{table_path}__facts/run={run}"))


def all_facts(spark: SparkSession, target: Target, table_path: str) -> DataFrame:
    """The kept facts of every load (``run``) as stored, those of withdrawn deliveries and broken-off loads included."""
    schema = T.StructType([*fact_schema(target).fields, T.StructField("run", T.StringType())])
    return read_table(spark, f"{table_path}__facts", schema)


def _facts_of(spark: SparkSession, target: Target, table_path: str, run: str) -> DataFrame:
    """The kept facts of one load as stored."""
    return read_folders(spark, f"{table_path}__facts", [f"run={run}"], fact_schema(target))


def _held(spark: SparkSession, target: Target, table_path: str) -> DataFrame:
    """The facts of the deliveries that the table holds, as stored."""
    deliveries = read_log(spark, table_path).select("path", "run")
    return all_facts(spark, target, table_path).join(deliveries, ["path", "run"], "left_semi").drop("run")


def kept_facts(spark: SparkSession, target: Target, table_path: str) -> DataFrame:
    """The facts of the deliveries that the table holds."""
    held = _held(spark, target, table_path)
    return target.packing.facts(held) if target.packing else held


def _same_partition(target: Target, one: DataFrame, other: DataFrame) -> Column:
    # A year that could not be read is a partition too, so nulls have to match.
    return reduce(and_, [one[c].eqNullSafe(other[f"_{c}"]) for c in target.partition_by])


def apply_batch(spark: SparkSession, target: Target, table_path: str, batch: DataFrame,
                deliveries: DataFrame | None = None) -> DataFrame:
    """Applies the not yet applied deliveries of ``batch`` to the table at ``table_path``.

    ``batch`` holds the facts with ``Entity``, ``path`` (the delivery), the
    load time column and the hashes, or the rows that the target packs them in.  ``deliveries`` is the file-level list
    of the batch's deliveries (``path``, ``Entity``, ``load_ts``); when given,
    the emptiness test and the delivery log use it instead of the facts.
    Returns the table as stored afterwards.
    """
    load_batch(spark, target, table_path, batch, deliveries)
    return read_table(spark, table_path, target.schema)


def load_batch(spark: SparkSession, target: Target, table_path: str, batch: DataFrame,
               deliveries: DataFrame | None = None) -> None:
    """Does the work of :func:`apply_batch` without reading the table afterwards.

    Deliveries may come in any order and any split over loads: the table is
    always the history of all of them in order of load time, then path.
    Rerunning with deliveries already applied changes nothing, and rerunning
    after a load broke off completes it.
    """
    if deliveries is None:
        deliveries = batch.select("path", "Entity", F.col(target.load_time).cast("timestamp").alias("load_ts")).distinct()
    if holds_data(spark, f"{table_path}__log"):
        known = read_log(spark, table_path).select("path")
        deliveries, batch = (df.join(known, "path", "left_anti") for df in (deliveries, batch))
    run = None
    if not deliveries.isEmpty():
        run = new_run()
        _keep_facts(target, table_path, batch, run)
        append_log(spark, table_path, deliveries, LOADED, run)
    bring_up_to_date(spark, target, table_path, run)


def withdraw(spark: SparkSession, target: Target, table_path: str, paths: DataFrame) -> DataFrame:
    """Takes the deliveries in ``paths`` (``path``) back out of the table, as if they had never been loaded.

    A withdrawn delivery is loaded again when a later load brings it.
    Withdrawing one that is not in the table changes nothing.
    """
    found = read_log(spark, table_path).join(paths.select("path").distinct(), "path", "left_semi")
    if not found.isEmpty():
        append_log(spark, table_path, found, WITHDRAWN, new_run())
    bring_up_to_date(spark, target, table_path)
    return read_table(spark, table_path, target.schema)


def _comes_last(deliveries: DataFrame, run: str) -> bool:
    """Whether every delivery of the load ``run`` is later than all others of its entity."""
    place = F.struct("load_ts", "path")
    sides = deliveries.groupBy("Entity").agg(F.min(F.when(F.col("run") == run, place)).alias("first_new"),
                                             F.max(F.when(F.col("run") != run, place)).alias("last_old"))
    return sides.where(F.col("first_new") <= F.col("last_old")).isEmpty()


def bring_up_to_date(spark: SparkSession, target: Target, table_path: str, run: str | None = None) -> None:
    """Brings the changes of all unfinished loads into the table.

    Usually only the load ``run`` is open and its deliveries follow those in
    the table; then the touched partitions are carried on from their stored
    state, and neither older facts nor other partitions are read, so that many
    small loads in a row do not get slower.  Otherwise they are computed again
    from the kept facts.
    """
    events = read_events(spark, table_path)
    applied = events.where(F.col("event") == APPLIED).select("run")
    open_events = events.join(applied, "run", "left_anti")
    open_runs = [r.run for r in open_events.select("run").distinct().collect()]
    stored = holds_data(spark, table_path)
    if not open_runs and (stored or events.isEmpty()):
        return
    deliveries = read_log(spark, table_path)
    carry_on = stored and open_runs == [run] and _comes_last(deliveries, run)
    if carry_on and read_layout(spark, table_path, usual_layout(target)).partition_by == target.partition_by:
        # The facts of a load lie in folders of the same names as the partitions that they touch.
        touched = read_folders(spark, table_path, data_folders(spark, f"{table_path}__facts/run={run}"), target.schema)
        _replace(spark, target, table_path, _carried_on(spark, target, table_path, touched, deliveries, run), None, True)
        append_log(spark, table_path, None, APPLIED, run)
        return
    facts = all_facts(spark, target, table_path)
    scope = (facts.join(open_events.select("path"), "path", "left_semi")
             .select(*[F.col(c).alias(f"_{c}") for c in target.partition_by]).distinct())
    if stored:
        scope = stage(spark, scope, f"{target.name}-scope")
    if carry_on:
        table = read_table(spark, table_path, target.schema)
        touched = table.join(scope, _same_partition(target, table, scope), "left_semi")
        history = _carried_on(spark, target, table_path, touched, deliveries, run)
    else:
        current = _held(spark, target, table_path)
        if stored:
            current = current.join(scope, _same_partition(target, current, scope), "left_semi")
        if target.packing:
            current = target.packing.facts(target.packing.gather(current))
        history = compute(target, current, None, deliveries.drop("run")).history
    _replace(spark, target, table_path, history, scope if stored else None, carry_on)
    if stored and open_runs != [run]:
        _drop_emptied(spark, target, table_path, deliveries, open_events.where(F.col("event") == WITHDRAWN))
    if open_runs:
        append_log(spark, table_path, None, APPLIED, *open_runs)


def _carried_on(spark: SparkSession, target: Target, table_path: str, touched: DataFrame, deliveries: DataFrame,
                run: str) -> DataFrame:
    """The history ``touched`` after the deliveries of the load ``run``, which follow all others."""
    added = _facts_of(spark, target, table_path, run)
    added = target.packing.facts(added) if target.packing else added
    return compute(target, added, touched, deliveries.where(F.col("run") == run).drop("run")).history


def _replace(spark: SparkSession, target: Target, table_path: str, history: DataFrame, scope: DataFrame | None,
             reads_table: bool) -> None:
    """Puts ``history`` in the place of the partitions in ``scope``, or of the whole table, in the table's layout.

    Only a history that is read from the table itself has to be written elsewhere first.
    """
    history, layout = stored_columns(target, history), read_layout(spark, table_path, usual_layout(target))
    if not reads_table and layout.partition_by:
        replace_partitions(spark, history, table_path, list(layout.partition_by))
        return
    history = stage(spark, history, f"{target.name}-staged")
    if not layout.partition_by:
        if scope is not None:
            table = read_table(spark, table_path, target.schema)
            history = history.unionByName(table.join(scope, _same_partition(target, table, scope), "left_anti"))
        write_in_layout(spark, history, table_path, layout)
        return
    replace_partitions(spark, history, table_path, list(layout.partition_by))


def _drop_emptied(spark: SparkSession, target: Target, table_path: str, deliveries: DataFrame, withdrawn: DataFrame) -> None:
    """Moves the partitions aside that lost their last row: there is nothing to overwrite them with.

    Only withdrawn deliveries leave such partitions, so the driver sees no more folders than these held.
    """
    if withdrawn.isEmpty() or not read_layout(spark, table_path, usual_layout(target)).partition_by:
        return
    table = read_table(spark, table_path, target.schema).withColumn("_file", F.input_file_name())
    gone = withdrawn.select("path").join(deliveries, "path", "left_anti").distinct()
    # Versions of a withdrawn delivery are only left where nothing was written over them.
    folders = (table.join(gone, table["load_path"] == gone["path"], "left_semi")
               .select(F.regexp_replace("_file", "/[^/]*$", "").alias("folder")).distinct())
    for row in folders.collect():
        move_aside(spark, unquote(row.folder), table_path)


def in_memory_history(target: Target, batch: DataFrame, deliveries: DataFrame | None = None) -> H.MergeResult:
    """The history that loading ``batch`` into an empty table produces, without writing it."""
    return compute(target, batch, None, deliveries)
