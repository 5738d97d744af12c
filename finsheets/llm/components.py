"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finsheets.store import stage


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("smallest"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``): the smallest id that it is linked with.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour.
    Both keep components whole and turn them into stars around their smallest
    id, in a number of rounds that grows with the logarithm of the links.
    """
    spark = links.sparkSession
    links = stage(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = _smallest_neighbour(both).select("a", F.least("a", "smallest").alias("smallest"))
        large = (both.join(centre, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct())
        small = large.join(_smallest_neighbour(large), "a")
        small = (small.select(F.explode(F.array(F.struct("a", F.col("smallest").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("smallest").alias("b"))))
                              .alias("link")).select("link.*").where("a <> b").distinct())
        links = stage(spark, small, "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
