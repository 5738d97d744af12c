"""Type-2 history operators, applied to many deliveries at once.

A history keeps one row per version: the business columns, ``src_hash_key``,
``src_hash_diff``, ``scd_active``, ``scd_start``, ``scd_end`` and lineage
columns (the delivery that loaded a version and the one that closed it).
Deliveries of one entity apply one after another, in order of load time and
then path.  The operators here do not loop over deliveries: they express
the sequential semantics with a fixed number of joins, aggregates and
windows, so the work does not grow with the number of deliveries in a batch.

Deliveries are numbered per entity from the small file-level delivery list
(existing history is delivery 0).  For every occurrence of a ``(key, diff)``
pair in a delivery, a window over ``(entity, key, diff)`` finds the previous
delivery holding the same pair.  This tells whether a delivery's values are
contained in an earlier delivery's values.  What remains sequential is a fold
over the short list of deliveries of one key (one small struct per delivery,
never the rows).

Strategies
    ``merge`` (:func:`scd2_merge`)
        A fact is new unless an active version has equal key and diff.  A key
        with a new fact has its active versions closed at the load time and
        all its facts of that delivery inserted.
    ``flag_only`` (:func:`scd2_flag_only`)
        Active versions whose key has a fact with a different diff lose the
        flag (their end stays open); then facts whose key has no active
        version are inserted.
    ``append_close`` (:func:`scd2_append_close`)
        Rows whose key and diff match no earlier version (active or not) are
        appended; then every version with a later version of its key closes
        at that later load time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finsheets.functions.names import open_end

KEY = "src_hash_key"
DIFF = "src_hash_diff"
SEQ = "_seq"

@dataclass
class MergeResult:
    """The new history and the intermediate tables that audits read."""

    history: DataFrame
    inserted: DataFrame
    closed: DataFrame | None
    occurrences: DataFrame | None
    deliveries: DataFrame | None
    batch: DataFrame | None = None


def delivery_sequence(batch: DataFrame, deliveries: DataFrame | None, scope: list[str], t: str,
                      delivery: str) -> tuple[DataFrame, DataFrame]:
    """Numbers the deliveries of each scope 1, 2, ... in order of load time, then delivery id.

    ``deliveries`` is the file-level list (``scope``, ``delivery``, ``load_ts``);
    without it the list is derived from the batch.  Returns the batch with
    ``_seq`` and the numbered list (``scope``, ``_seq``, ``_t``, ``_path``).
    Existing history counts as delivery 0.
    """
    if deliveries is None:
        listed = batch.select(*scope, F.col(delivery).alias("_path"), F.col(t).cast("timestamp").alias("_t")).distinct()
    else:
        listed = deliveries.select(*scope, F.col(delivery).alias("_path"), F.col("load_ts").cast("timestamp").alias("_t"))
    w = Window.partitionBy(*scope).orderBy("_t", "_path")
    seqs = listed.withColumn(SEQ, F.dense_rank().over(w).cast("long"))
    # A delivery belongs to one entity, but may be routed to several feeds.
    also = [c for c in scope if c != "Entity"]
    # The list has a row for each file, so the facts can stay where they are.
    numbered = batch.join(F.broadcast(seqs.select(F.col("_path").alias(delivery), *also, SEQ)), [delivery, *also], "inner")
    return numbered, seqs


def _occurrences(keys: list[str], b: DataFrame, history: DataFrame | None) -> DataFrame:
    """Distinct ``(keys, diff, _seq)`` with ``_prev``: the previous delivery holding the same pair.

    The distinct is a partial aggregate, so a pair repeated in many rows
    reaches the window as one row per delivery.
    """
    occ = b.select(*keys, DIFF, SEQ)
    if history is not None:
        occ = occ.unionByName(history.filter(F.col("scd_active")).select(*keys, DIFF, F.lit(0).cast("long").alias(SEQ)))
    occ = occ.distinct()
    w = Window.partitionBy(*keys, DIFF).orderBy(SEQ)
    return occ.withColumn("_prev", F.lag(SEQ).over(w))


def _next_info(df: DataFrame, seqs: DataFrame, scope: list[str], col: str, prefix: str) -> DataFrame:
    """Adds the load time and id of the delivery numbered ``col``."""
    info = seqs.select(*scope, F.col(SEQ).alias(col), F.col("_t").alias(f"{prefix}_t"), F.col("_path").alias(f"{prefix}_path"))
    return df.join(info, scope + [col], "left")


def scd2_merge(batch: DataFrame, history: DataFrame | None = None, *, parts: list[str] = ("Entity",),
               t: str = "load_ts", delivery: str = "path", deliveries: DataFrame | None = None,
               dealt_by: tuple[str, ...] = ()) -> MergeResult:
    """Applies the deliveries of ``batch`` to ``history`` with the ``merge`` strategy.

    ``batch`` holds the facts of all deliveries with ``parts`` (the history
    scope, such as the entity), ``src_hash_key``, ``src_hash_diff``, the
    load time column ``t`` and the delivery id ``delivery``.  ``history`` has
    the history columns.  Returns the full new history of the scopes given.
    ``dealt_by`` names columns that are equal for equal keys and by which the
    rows are already partitioned; with them the facts are not moved again.
    """
    scope = list(parts)
    keys = scope + [*dealt_by, KEY]
    b, seqs = delivery_sequence(batch, deliveries, scope, t, delivery)
    rows = b.dropna(subset=scope).withColumns({
        "scd_start": F.col(t).cast("timestamp"),
        "scd_end": open_end(),
        "load_path": F.col(delivery),
        "closed_by": F.lit(None).cast("string"),
    })
    if history is not None:
        rows = rows.unionByName(history.filter(F.col("scd_active")).withColumn(SEQ, F.lit(0).cast("long")), allowMissingColumns=True)
    if not dealt_by:
        rows = rows.repartition(*keys)
    same = Window.partitionBy(*keys, DIFF).orderBy(SEQ).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev", F.max(SEQ).over(same))
    # A delivery changes its key when the active versions lack one of its diffs, i.e. when
    # that was last delivered before the key last changed, or never.
    steps = F.collect_set(F.struct(SEQ, F.coalesce("_prev", F.lit(-1)).alias("_prev"))).over(Window.partitionBy(*keys))
    rows = rows.withColumn("_steps", F.array_sort(steps)).withColumn("_changes", F.expr("""
        aggregate(_steps, CAST(array() AS array<bigint>), (done, x) -> CASE
            WHEN size(done) = 0 OR (x._seq > done[size(done) - 1] AND x._prev < done[size(done) - 1])
            THEN concat(done, array(x._seq)) ELSE done END)"""))
    versions = rows.filter((F.col(SEQ) == 0) | F.array_contains("_changes", F.col(SEQ)))
    versions = versions.withColumn("_next", F.array_min(F.filter("_changes", lambda c: c > F.col(SEQ)))).drop("_steps", "_changes")
    versions = _next_info(versions, F.broadcast(seqs), scope, "_next", "_next").withColumns({
        "scd_active": F.col("_next").isNull(),
        "scd_end": F.coalesce("_next_t", "scd_end"),
        "closed_by": F.coalesce("_next_path", "closed_by"),
    })
    inserted = versions.filter(F.col(SEQ) >= 1)
    return MergeResult(
        history=_union([versions] if history is None else [versions, history.filter(~F.col("scd_active"))], history),
        inserted=inserted,
        closed=versions.filter((F.col(SEQ) == 0) & ~F.col("scd_active")),
        occurrences=rows.filter(F.col(SEQ) >= 1),
        deliveries=None,
        batch=b,
    )


def new_facts(result: MergeResult) -> DataFrame:
    """Facts of a merged batch with no active version of equal key and diff just before their delivery."""
    last_change = F.array_max(F.filter("_changes", lambda c: c < F.col(SEQ)))
    return result.occurrences.filter(F.col("_prev").isNull() | last_change.isNull() | (F.col("_prev") < last_change))


def scd2_flag_only(batch: DataFrame, history: DataFrame | None = None, *, parts: list[str] = ("Entity",),
                   t: str = "load_ts", delivery: str = "path", deliveries: DataFrame | None = None) -> MergeResult:
    """Applies the deliveries of ``batch`` with the ``flag_only`` strategy.

    A version stays active while every later delivery of its key holds
    exactly its diff and nothing else; the first delivery that does not
    clears its flag (``closed_by``), and the end time stays open.  A delivery
    inserts all its facts of a key when it holds two or more distinct diffs
    or a diff that the previous delivery of the key did not hold.
    """
    scope = list(parts)
    keys = scope + [KEY]
    b, seqs = delivery_sequence(batch, deliveries, scope, t, delivery)
    occ = _occurrences(keys, b, history)
    summ = occ.groupBy(*keys, SEQ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(DIFF).alias("_single"),
        F.min("_prev").alias("_mprev"),
        F.bool_or(F.col("_prev").isNull()).alias("_any_new"),
    )
    w = Window.partitionBy(*keys).orderBy(SEQ)
    after = Window.partitionBy(*keys).orderBy(SEQ).rowsBetween(1, Window.unboundedFollowing)
    same_as_prev = ((F.col("_n") == 1) & (F.lag("_n").over(w) == 1)
                    & (F.col("_single") == F.lag("_single").over(w)))
    summ = summ.withColumns({"_p": F.lag(SEQ).over(w), "_run_start": ~F.coalesce(same_as_prev, F.lit(False))})
    summ = summ.withColumns({
        "_inserting": F.col("_p").isNull() | (F.col("_n") >= 2) | F.col("_any_new") | (F.col("_mprev") < F.col("_p")),
        "_next_break": F.min(F.when(F.col("_run_start"), F.col(SEQ))).over(after),
    })
    summ = summ.withColumns({
        "_i1": F.lead(SEQ).over(w),
        "_n1": F.lead("_n").over(w),
        "_s1": F.lead("_single").over(w),
        "_nb1": F.lead("_next_break").over(w),
    })

    def deactivated_by() -> Column:
        keeps = (F.col("_n1") == 1) & (F.col("_s1") == F.col(DIFF))
        return (F.when(F.col("_i1").isNull(), F.lit(None).cast("long"))
                 .when(keeps, F.col("_nb1"))
                 .otherwise(F.col("_i1")))

    follow = ["_i1", "_n1", "_s1", "_nb1"]
    inserting = summ.filter((F.col(SEQ) >= 1) & F.col("_inserting")).select(*keys, SEQ, *follow)
    inserted = b.join(inserting, keys + [SEQ], "inner").withColumn("_deact", deactivated_by())
    inserted = _next_info(inserted, seqs, scope, "_deact", "_deact")
    inserted = inserted.withColumns({
        "scd_active": F.col("_deact").isNull(),
        "scd_start": F.col(t).cast("timestamp"),
        "scd_end": open_end(),
        "load_path": F.col(delivery),
        "closed_by": F.col("_deact_path"),
    }).drop(*follow, "_deact", "_deact_t", "_deact_path")

    pieces = [inserted]
    closed = None
    if history is not None:
        base = summ.filter(F.col(SEQ) == 0).select(*keys, *follow)
        active = history.filter(F.col("scd_active")).join(base, keys, "left").withColumn("_deact", deactivated_by())
        active = _next_info(active, seqs, scope, "_deact", "_deact")
        is_closed = F.col("_deact").isNotNull()
        active = active.withColumns({
            "scd_active": ~is_closed,
            "closed_by": F.when(is_closed, F.col("_deact_path")).otherwise(F.col("closed_by")),
        }).drop(*follow, "_deact_t", "_deact_path")
        closed = active.filter(is_closed).drop("_deact")
        pieces.append(active.drop("_deact"))
        pieces.append(history.filter(~F.col("scd_active")))
    return MergeResult(
        history=_union(pieces, history),
        inserted=inserted,
        closed=closed,
        occurrences=occ,
        deliveries=summ,
        batch=b,
    )


def scd2_append_close(batch: DataFrame, history: DataFrame | None = None, *, parts: list[str] = ("Entity",),
                      t: str = "load_dts", delivery: str = "path", close: bool = True,
                      deliveries: DataFrame | None = None) -> MergeResult:
    """Applies the deliveries of ``batch`` with the ``append_close`` strategy.

    A row is appended unless an earlier delivery (or the history) holds a
    version of equal key and diff; all repeated rows of the first delivery
    holding a pair are appended.  Then each version whose key has a later
    load time closes at the earliest such time.  A value that returns to an
    earlier one is therefore not appended again.  The rows are dealt out by
    key once and compared there, so that no list of keys is sent around.
    """
    scope = list(parts)
    keys = scope + [KEY]
    b, _ = delivery_sequence(batch, deliveries, scope, t, delivery)
    rows = b.dropna(subset=[*keys, DIFF])
    if "scd_start" not in rows.columns:
        rows = rows.withColumn("scd_start", F.col(t).cast("timestamp"))
    rows = rows.withColumns({
        "scd_active": F.lit(True),
        "scd_end": open_end(),
        "load_path": F.col(delivery),
        "closed_by": F.lit(None).cast("string"),
    })
    if history is not None:
        rows = rows.unionByName(history.withColumn(SEQ, F.lit(0).cast("long")), allowMissingColumns=True)
    first = F.min(SEQ).over(Window.partitionBy(*keys, DIFF))
    versions = rows.repartition(*keys).withColumn("_first", first).filter((F.col(SEQ) == 0) | (F.col(SEQ) == F.col("_first")))
    inserted = versions.filter(F.col(SEQ) >= 1)
    if close:
        versions = close_superseded(versions, parts=scope, t=t)
    keep = [c for c in versions.columns if not c.startswith("_")]
    return MergeResult(history=versions.select(*keep), inserted=inserted, closed=None, occurrences=None,
                       deliveries=None, batch=b)


def stamp_versions(df: DataFrame, load_ts, start=None, with_load_dts: bool = False) -> DataFrame:
    """New versions: active, starting at ``start`` (default the load time), open end.

    ``load_ts`` is read once for the whole batch; ``with_load_dts`` also adds
    the load time as ``load_dts`` (ledger tables).
    """
    ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp")
    cols = {"scd_active": F.lit(True), "scd_start": ts if start is None else start, "scd_end": open_end()}
    if with_load_dts:
        cols["load_dts"] = ts
    return df.withColumns(cols)


def next_version_time(versions: DataFrame, parts: list[str] = ("Entity",), t: str = "load_dts") -> DataFrame:
    """Adds ``next_load_dts``: the smallest later load time of a version of the same key.

    Versions of one load never precede each other.
    """
    keys = list(parts) + [KEY]
    # Latest first, the frame of all later times only ever grows.
    later = (Window.partitionBy(*keys).orderBy(F.desc(F.unix_micros(F.col(t).cast("timestamp"))))
             .rangeBetween(Window.unboundedPreceding, -1))
    known = F.lit(True)
    for c in [*keys, t]:
        known = known & F.col(c).isNotNull()
    return versions.withColumn("next_load_dts", F.when(known, F.min(t).over(later)))


def close_superseded(versions: DataFrame, parts: list[str] = ("Entity",), t: str = "load_dts") -> DataFrame:
    """Closes each version that has a later version of its key, at that later load time."""
    with_next = next_version_time(versions, parts, t)
    has_next = F.col("next_load_dts").isNotNull()
    return with_next.withColumns({
        "scd_active": F.when(has_next, F.lit(False)).otherwise(F.col("scd_active")),
        "scd_end": F.when(has_next, F.col("next_load_dts")).otherwise(F.col("scd_end")),
    }).drop("next_load_dts")


def _union(pieces: list[DataFrame], history: DataFrame | None) -> DataFrame:
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    cols = history.columns if history is not None else [c for c in out.columns if not c.startswith("_")]
    return out.select(*cols)


def as_of(history: DataFrame, moment) -> DataFrame:
    """Versions valid at ``moment``: ``scd_start <= moment < scd_end``."""
    m = F.lit(moment).cast("timestamp") if not isinstance(moment, Column) else moment
    return history.filter((F.col("scd_start") <= m) & (m < F.col("scd_end")))


def integrity_problems(history: DataFrame, parts: list[str] = ("Entity",)) -> DataFrame:
    """Keys with several active versions or with overlapping validity intervals.

    Versions are first counted per distinct interval, so the overlap window
    runs over the few distinct intervals of a key, not over its rows.  Both
    problems are found in one reading of the history.
    Output: ``parts``, ``src_hash_key``, ``problem``, ``n``.
    """
    keys = list(parts) + [KEY]
    spans = (history.groupBy(*keys, "scd_start", "scd_end")
             .agg(F.count(F.lit(1)).alias("_c"), F.count_if("scd_active").alias("_active"))
             .withColumn("_lasts", F.coalesce(F.col("scd_start") < F.col("scd_end"), F.lit(False))))
    w = Window.partitionBy(*keys, "_lasts").orderBy("scd_start", "scd_end")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumns({
        "_max_end_before": F.max("scd_end").over(before),
        "_next_start": F.lead("scd_start").over(w),
    })
    involved = F.col("_lasts") & ((F.col("_c") > 1)
                                  | F.coalesce(F.col("_max_end_before") > F.col("scd_start"), F.lit(False))
                                  | F.coalesce(F.col("_next_start") < F.col("scd_end"), F.lit(False)))
    found = spans.groupBy(*keys).agg(F.sum("_active").alias("_active"),
                                     F.coalesce(F.sum(F.when(involved, F.col("_c"))), F.lit(0)).alias("_overlap"))
    problems = F.array(F.struct(F.lit("several active").alias("problem"), F.col("_active").alias("n")),
                       F.struct(F.lit("overlap").alias("problem"), F.col("_overlap").alias("n")))
    return found.select(*keys, F.inline(problems)).filter(F.col("n") > F.when(F.col("problem") == "overlap", 0).otherwise(1))
