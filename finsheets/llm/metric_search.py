"""Exact search for the highest inner products with paged metric trees (M-trees).

One more coordinate gives all vectors the same length, which turns the
highest inner product into the smallest distance.  Vectors are dealt to
subtrees by their nearest pivot.  A subtree consists of pages, each with a
centre, a covering radius, its distance to the pivot, and the distances of its
entries to the centre.  A query visits pages from the most to the least
promising; stored distances and the triangle inequality rule out pages and
entries without computing their distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.llm.tables import read
from finsheets.store import stage

NEIGHBOURS = 20
SCALE = 64
QUERY_EVERY = 20
#: Pivots are drawn from the vectors by a hash.
PIVOTS = 16
#: More vectors than this that share a pivot are dealt to several subtrees.
SUBTREE_ROWS = 1 << 16
PAGE_ROWS = 256
#: Queries that travel to a subtree together, and those that search it at a time.
QUERY_BLOCK, QUERIES_AT_ONCE = 1 << 14, 2048
#: Distances are floating-point numbers; bounds are widened by this share of them.
SLACK = 1e-7


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component, or null where the vector or one of them is missing or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """Whole numbers as rows; shorter vectors end in zeros."""
    if len(column) and column.map(len).eq(width).all():
        return np.stack(column.to_numpy()).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    for row, values in zip(out, column):
        row[:len(values)] = values
    return out


class Subtree:
    """The pages of one pivot's vectors, held in memory by the task that searches them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        # Of equal scores the smaller id wins, so it gets the higher row number.
        order = np.argsort(-ids, kind="stable")
        self.ids, vectors, self.longest = ids[order], vectors[order], longest
        #: Products of doubles are exact up to this length; longer vectors need Python's whole numbers.
        self.number = np.float64 if longest < 2 ** 53 and longest * len(ids) < 2 ** 62 else object
        self.vectors = vectors.astype(self.number)
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(0.0, longest - squares))])
        self.pivot = self.points.mean(axis=0)
        self.pages = self._pages(np.arange(len(ids)))
        self.centres = np.array([self.points[page].mean(axis=0) for page in self.pages])
        self.to_centre = [np.linalg.norm(self.points[page] - centre, axis=1)
                          for page, centre in zip(self.pages, self.centres)]
        self.radii = np.array([distances.max() for distances in self.to_centre])
        self.to_pivot = np.linalg.norm(self.centres - self.pivot, axis=1)

    def _pages(self, rows: np.ndarray) -> list[np.ndarray]:
        """Halves the rows between two distant points until they fit into pages."""
        pages, todo = [], [rows]
        while todo:
            rows = todo.pop()
            if len(rows) <= PAGE_ROWS:
                pages.append(rows)
                continue
            points = self.points[rows]
            one = points[np.linalg.norm(points - points[0], axis=1).argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            order = np.argsort(points @ (other - one), kind="stable")
            todo += [rows[order[len(rows) // 2:]], rows[order[:len(rows) // 2]]]
        return pages

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best candidates of every query, without itself: query ids, candidate ids and scores.

        Each query opens its own most promising page next; queries that want the same page share the work.
        """
        n, every = len(self.ids), np.arange(len(queries))
        points = np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])
        queries = queries.astype(self.number)
        base = (points ** 2).sum(axis=1) + self.longest
        slack = SLACK * (1.0 + np.sqrt(base))
        # A score and its row in one number: the k largest are the answer.
        whole = np.int64 if self.number is np.float64 else object
        none = -(2 ** 63) if whole is np.int64 else -(2 ** 200)
        best = np.full((len(queries), k), none, whole)
        reach = np.full(len(queries), np.inf)  # the distance of the worst of k neighbours
        # Before its own distance is known, a page's promise comes from the distances to the pivot.
        low = np.abs(np.linalg.norm(points - self.pivot, axis=1)[:, None] - self.to_pivot) - self.radii - slack[:, None]
        distance = np.full(low.shape, np.nan)
        while True:
            page = low.argmin(axis=1)
            # An opened page is infinitely far away, even for a query that still lacks neighbours.
            waiting = (low[every, page] <= reach) & np.isfinite(low[every, page])
            if not waiting.any():
                break
            unknown = waiting & np.isnan(distance[every, page])
            at, to = every[unknown], page[unknown]
            distance[at, to] = np.linalg.norm(points[at] - self.centres[to], axis=1)
            low[at, to] = np.maximum(low[at, to], distance[at, to] - self.radii[to] - slack[at])
            opening = waiting & ~unknown
            for one in np.unique(page[opening]):
                asked = every[opening & (page == one)]
                low[asked, one] = np.inf
                near = (np.abs(distance[asked, one][:, None] - self.to_centre[one])
                        <= (reach[asked] + slack[asked])[:, None])
                asked, rows = asked[near.any(axis=1)], self.pages[one][near.any(axis=0)]
                found = (queries[asked] @ self.vectors[rows].T).astype(whole) * n + rows
                found[query_ids[asked][:, None] == self.ids[rows]] = none
                best[asked] = np.partition(np.concatenate([best[asked], found], axis=1), -k, axis=1)[:, -k:]
                worst = best[asked].min(axis=1)
                reach[asked] = np.where(worst == none, np.inf, np.sqrt(np.maximum(
                    0.0, base[asked] - 2.0 * (worst // n).astype(np.float64))))
        at, place = np.nonzero(best != none)
        found = best[at, place]
        return query_ids[at], self.ids[(found % n).astype(np.int64)], found // n


def nearest_pivot(vectors: DataFrame, pivots: list[list[int]]) -> DataFrame:
    """Adds the number of the pivot with the smallest distance."""
    def place(batches):
        width = max(map(len, pivots), default=0)
        for batch in batches:
            n = max([width, *map(len, batch["vector"])]) if len(batch) else width
            points, centres = matrix(batch["vector"], n).astype(np.float64), matrix(pd.Series(pivots), n).astype(np.float64)
            yield batch.assign(pivot=((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1))
    return vectors.mapInPandas(place, "vec_id long, vector array<long>, pivot int")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query, ties to smaller ids.

    Both tables have ``vec_id, vector`` with whole numbers; rows with a null take no part, and a
    query is never its own neighbour.  With fewer candidates than ``k`` all are returned.
    """
    spark = vectors.sparkSession
    vectors = stage(spark, vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector"), "vectors")
    longest = float(vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2)))
                    .first()[0] or 0.0)
    drawn = [row.vector for row in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]
    placed = stage(spark, nearest_pivot(vectors, drawn), "placed")
    # Subtrees stay small however many vectors share a pivot: its parts are dealt by a hash of the id.
    parts = stage(spark, placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / SUBTREE_ROWS).alias("parts")), "parts")
    placed = (placed.join(F.broadcast(parts), "pivot")
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts"))
    # Renamed, so that Spark can tell this column from the one that the vectors got from the same table.
    subtrees = parts.select(F.col("pivot").alias("pivot"), F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part"))

    queries = queries.where("vec_id is not null and vector is not null").select("vec_id", "vector")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # Each subtree meets the stated queries block by block.
    meeting = subtrees.withColumn("block", every_block)
    asked = asked.join(meeting, "block")
    held = placed.withColumn("block", every_block)

    def search(candidates: pd.DataFrame, asked_here: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(asked_here):
            width = max(candidates["vector"].map(len).max(), asked_here["vector"].map(len).max())
            tree = Subtree(candidates["vec_id"].to_numpy(), matrix(candidates["vector"], width), longest)
            for at in range(0, len(asked_here), QUERIES_AT_ONCE):
                part = asked_here.iloc[at:at + QUERIES_AT_ONCE]
                found.append(tree.search(part["vec_id"].to_numpy(), matrix(part["vector"], width), k))
        columns = [np.concatenate(column) for column in zip(*found)] or [[]] * 3
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns))).astype("int64")

    keys = ["pivot", "part", "block"]
    found = (held.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id")))
    return (found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.order")).alias("score")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches in ``embeddings`` of every vector whose id is divisible by ``QUERY_EVERY``."""
    vectors = read(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
