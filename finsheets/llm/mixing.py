"""Mixes sources to target weights by fitting each source's budget of words.

A source's target is first met in whole passes over its documents.  What
remains is a subset-sum problem over the source's histogram of document
sizes: the same share of every size is taken, and a bounded-knapsack dynamic
program closes the small gap that is left by choosing how many further
documents of each size to take.  Only these counts are computed per source;
which documents fill them is decided by a seeded hash, in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finsheets.llm.tables import WORD, read, whole_text
from finsheets.store import stage

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
SEED = 20_240_601
RANK_BUCKETS = 256
#: Largest gap in words that the dynamic program closes; larger ones are first reduced greedily.
GAP_WORDS = 1 << 16


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """``source, source_size, target`` from ``sizes`` (``source, size``).

    Sources in order of their names (null last) take the weights in turn.
    They share ``total_share`` times all words; a target stops at
    ``max_passes`` times its source, and the excess goes to the others by
    weight until none is above.  That end state is a common level: each target
    is the smaller of its limit and ``level * weight``, so the level follows
    from running sums over the sources sorted by limit per weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    choices = F.array(*[F.lit(float(w)) for w in weights])
    every = Window.partitionBy(F.lit(0))
    by_limit = Window.partitionBy(F.lit(0)).orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    limited = (by_source
               .withColumn("weight", F.get(choices, (F.row_number().over(in_order) - 1) % len(weights)))
               .withColumn("limit", F.col("source_size") * float(max_passes))
               .withColumn("limit_per_weight", F.col("limit") / F.col("weight")))
    # Were this source the first below its limit, the level would be what the limited ones leave, by weight.
    levels = (limited
              .withColumn("total", F.sum("source_size").over(every) * float(total_share))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onwards))
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("limit_per_weight"),
                                                F.struct("limit_per_weight", "level"))).over(every)["level"]))
    return levels.select("source", "source_size",
                         F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
                         .alias("target"))


def closing_counts(sizes: np.ndarray, counts: np.ndarray, gap: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as near ``gap`` as possible.

    A bounded knapsack: the documents of one size are bundled in powers of
    two, and ``reached_by[w]`` names the first bundle with which a sum of
    ``w`` words is reached, from which the choice is read back.
    """
    taken = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        if gap <= GAP_WORDS:
            break
        taken[i] = min(int(counts[i]), (gap - GAP_WORDS // 2) // int(sizes[i]))
        gap -= int(taken[i] * sizes[i])
    # One more document may overshoot the gap by less than it falls short.
    span = int(2 * gap)
    reached_by = np.full(span + 1, -1, np.int32)
    reached = np.zeros(span + 1, bool)
    reached[0] = True
    bundles = []
    for i in np.argsort(sizes, kind="stable"):
        left, bundle = int(min(counts[i] - taken[i], span // int(sizes[i]))), 1
        while left > 0 and not reached[gap]:
            n = min(bundle, left)
            weight = n * int(sizes[i])
            if weight <= span:
                new = np.zeros(span + 1, bool)
                new[weight:] = reached[:span + 1 - weight]
                new &= ~reached
                reached_by[new] = len(bundles)
                reached |= new
                bundles.append((i, n))
            left -= n
            bundle *= 2
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - gap))])
    while at:
        i, n = bundles[reached_by[at]]
        taken[i] += n
        at -= n * int(sizes[i])
    return taken


def _size_counts(histogram: pd.DataFrame) -> pd.DataFrame:
    """For one source: the documents of each size that the last, partial pass takes."""
    histogram = histogram.sort_values("size", ignore_index=True)
    sizes, counts = histogram["size"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64)
    words = int((sizes * counts).sum())
    budget = int(round(float(histogram["target"].iloc[0]))) - words * int(histogram["passes"].iloc[0])
    taken = (counts * min(1.0, budget / max(words, 1))).astype(np.int64)
    histogram["more"] = taken + closing_counts(sizes, counts - taken, max(0, budget - int((taken * sizes).sum())))
    return histogram[["source", "size", "more"]]


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights=WEIGHTS, total_share: float = TOTAL_SHARE, max_passes: int = MAX_PASSES,
                seed: int = SEED) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, taken, times``.

    ``size`` is the document's number of words and ``taken`` the words that the
    mix takes from it, repeats counted: ``times`` is at most ``max_passes``.
    Documents without words are never taken.  The choice depends only on the
    ids, sizes and the seed.  Rows with the same id and size are told apart
    arbitrarily, as they are the same document.
    """
    spark = docs.sparkSession
    sized = stage(spark, docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw")), "mix-sizes")
    sized = sized.withColumn("bucket", F.shiftrightunsigned("draw", 56).cast("int") % RANK_BUCKETS)
    targets = stage(spark, source_targets(sized, weights, total_share, max_passes)
                    .withColumn("passes", F.least(F.lit(max_passes), F.floor(
                        F.col("target") / F.greatest(F.col("source_size"), F.lit(1)) + F.lit(1e-12))).cast("int")),
                    "mix-targets")

    in_bucket = sized.where("size > 0").groupBy("source", "size", "bucket").agg(F.count(F.lit(1)).alias("n"))
    histogram = in_bucket.groupBy("source", "size").agg(F.sum("n").alias("n"))
    same_source = F.col("h.source").eqNullSafe(F.col("t.source"))
    wanted = (histogram.alias("h").join(F.broadcast(targets).alias("t"), same_source)
              .select("h.source", "size", "n", "target", "passes")
              .groupBy("source").applyInPandas(_size_counts, "source string, size long, more long"))

    # A document's rank among those of its size is its rank in its hash bucket after the buckets before it,
    # so that no task has to order all documents of one size.
    earlier = (Window.partitionBy("source", "size").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = in_bucket.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    quota = (starts.alias("b").join(wanted.alias("w"), F.col("b.source").eqNullSafe(F.col("w.source"))
                                    & (F.col("b.size") == F.col("w.size")))
             .select("b.source", "b.size", "bucket", (F.col("more") - F.col("start")).alias("quota")))
    rank = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("draw", "doc_id"))
    ranked = sized.withColumn("rank", rank)
    chosen = (ranked.alias("d").join(quota.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source"))
                                     & (F.col("d.size") == F.col("q.size"))
                                     & (F.col("d.bucket") == F.col("q.bucket")), "left")
              .select("doc_id", "d.source", "d.size",
                      F.coalesce(F.col("rank") <= F.col("quota"), F.lit(False)).cast("int").alias("extra")))
    times = F.when(F.col("size") > 0, F.col("passes") + F.col("extra")).otherwise(0)
    return (chosen.alias("h").join(F.broadcast(targets).alias("t"), same_source)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"),
                    times.alias("times")))


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: each row of ``docs``, all columns unchanged, as often as :func:`mix_sources` takes it.

    Rows without an id are told apart by their texts.
    """
    key = F.struct(id_col, F.when(F.col(id_col).isNull(), F.xxhash64(text_col)))
    keyed = docs.withColumn("__key", key)
    times = mix_sources(keyed, "__key", text_col, **options).groupBy("doc_id").agg(F.max("times").alias("__times"))
    times = times.where("__times > 0").withColumnRenamed("doc_id", "__mixed_key")
    return (keyed.join(times, F.col("__key") == F.col("__mixed_key"))
            .withColumn("__turn", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .select(*[keyed[c] for c in docs.columns]))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of the ``documents`` the mix takes."""
    return mix_sources(read(spark, folder, "documents")).drop("times")
