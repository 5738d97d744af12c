"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A sketch divides the hashes of a document's shingles over buckets and keeps,
of each bucket's smallest hash, only its number of leading zeros and the bits
that follow them.  Bands of registers propose candidates: each band links its
members to one of them, drawn anew for every band, so the candidates grow
with the documents and not with the square of a group.  The sketches
themselves give an estimate of the similarity, corrected for registers that
agree by chance; only pairs whose estimate allows a link are compared in full.
What such representatives leave open in larger bands is settled by a search
for documents that share one of their rarest shingles, which misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finsheets.llm.components import connected_components
from finsheets.llm.exact_dedup import kept_rows
from finsheets.llm.shingles import mix, shingle_sets
from finsheets.llm.tables import read
from finsheets.store import stage

BUCKETS = 256
MANTISSA_BITS = 10
#: Over the number of registers that agree, a pair at the threshold misses all bands once in 540,000 times.
BANDS, BAND_REGISTERS = 64, 5
SIMILAR_PERCENT = 75
#: Of a band with so few members every pair contains one of its representatives.
COMPARED_WHOLE = 3
#: The estimate's standard deviation at the threshold is 0.027; pairs down to 4.5 of them below are compared.
ESTIMATE_MARGIN = 0.125
#: Two registers agree by chance with this probability times two to the power of minus the mantissa's bits.
CHANCE = 0.169919

_random = np.random.default_rng(11)
_BAND_BUCKETS = np.array([_random.permutation(BUCKETS)[:BAND_REGISTERS] for _ in range(BANDS)])
_BAND_FACTORS = _random.integers(1, 1 << 63, (BANDS, BAND_REGISTERS), np.uint64) | np.uint64(1)
#: Where an empty bucket looks for a register, in turn; the last rows reach every bucket.
_DETOURS = np.array([_random.permutation(BUCKETS) for _ in range(64)]
                    + [np.roll(np.arange(BUCKETS), i) for i in range(BUCKETS)])


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes: leading zeros and mantissa for each bucket.

    A bucket without a hash borrows the register of another one, in an order
    that is fixed for each bucket, so that small sets fill all registers too.
    """
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    value = shingles << np.uint64(8)
    order = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))  # sorted: the first is the smallest
    smallest, full = value[order], bucket[order]
    # A float's exponent gives the leading zeros, and its fraction the bits after them.
    bits = np.maximum(smallest >> np.uint64(11), np.uint64(1)).astype(np.float64).view(np.uint64)
    found = ((bits >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)
    sketch, filled = np.zeros(BUCKETS, np.uint16), np.zeros(BUCKETS, bool)
    sketch[full], filled[full] = found, True
    for detours in (_DETOURS[:16], _DETOURS[16:]):
        empty = np.flatnonzero(~filled)
        if len(empty):
            ways = np.isin(detours[:, empty], full)
            found_in, reached = ways.argmax(axis=0), ways.any(axis=0)
            lender = detours[found_in, empty][reached]
            sketch[empty[reached]], filled[empty[reached]] = sketch[lender], True
    return sketch


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, mixed, sketches = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            sums.append(int(shingles.sum(dtype=np.uint64)))
            mixed.append(int(mix(shingles).sum(dtype=np.uint64)))
            sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        same_set = [f"{a:016x}{b:016x}" for a, b in zip(sums, mixed)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(same_set, pa.string()),
             pa.array(sketches, pa.binary())], ["doc_id", "text_hash", "n_shingles", "same_set", "sketch"])


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A 64-bit key for each sketch (row) and band (column)."""
    return np.stack([mix((sketches[:, buckets].astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)
                         + np.uint64(band)) for band, (buckets, factors)
                     in enumerate(zip(_BAND_BUCKETS, _BAND_FACTORS))], axis=1)


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = band_keys(_sketch_matrix(batch.column(1))).view(np.int64)
            ids = np.repeat(np.asarray(batch.column(0)), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel())], ["doc_id", "band"])


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of registers that agree, less those that agree by chance."""
    chance = CHANCE / 2 ** MANTISSA_BITS
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            value = estimated_similarity(_sketch_matrix(batch.column(2)), _sketch_matrix(batch.column(3)))
            near = pa.array(value >= SIMILAR_PERCENT / 100 - ESTIMATE_MARGIN)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(value)],
                                             ["a", "b", "estimate"]).filter(near)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share 75 % of their union, in whole numbers."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared > 0 and 100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Rows come sorted by b, so a text that many are compared with is hashed once in a row.
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            second = part.column(3).dictionary_encode()
            others = list(shingle_sets(second.dictionary))
            linked = [similar(one, others[i]) for one, i in
                      zip(shingle_sets(part.column(2)), second.indices.to_pylist())]
            yield pa.RecordBatch.from_arrays(part.columns[:2], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def crowded_bands(sketches: DataFrame) -> DataFrame:
    """``band, doc_id, company``: the bands whose key several documents share.

    ``company`` counts a document's fellows over all its bands: in a group of
    copies it is largest for the text that the others were made from.
    """
    spark = sketches.sparkSession
    bands = sketches.select("doc_id", "sketch").mapInArrow(_bands, "doc_id long, band long")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = stage(spark, bands.join(shared, "band"), "bands")
    company = crowded.groupBy("doc_id").agg(F.sum("n").alias("company"))
    return stage(spark, crowded.join(company, "doc_id").select("band", "doc_id", "company"), "bands")


def with_component(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """``rows`` with the ``component`` of each ``doc_id``: its own id where it is linked with nothing yet."""
    return (rows.join(joined, F.col("doc_id") == F.col("id"), "left")
            .select(*[rows[c] for c in rows.columns], F.coalesce("component", "doc_id").alias("component")))


def pairs_with_original(crowded: DataFrame) -> DataFrame:
    """``a, b``: each member of a band with the one that has the most company there.

    Copies of one text mostly find that text in all their bands, so a group
    gives little more than one pair for each of its documents.
    """
    most = (crowded.groupBy("band").agg(F.max(F.struct("company", "doc_id")).alias("most"))
            .select("band", F.col("most.doc_id").alias("original")))
    return (crowded.join(most, "band").where("doc_id <> original")
            .select(F.greatest("doc_id", "original").alias("a"), F.least("doc_id", "original").alias("b")).distinct())


def candidate_pairs(crowded: DataFrame, joined: DataFrame) -> DataFrame:
    """``a, b``: pairs that share a band and are not yet ``joined``.

    In every band three members stand for all, and each other member is
    paired with them: the one with the most company and two drawn by a hash.
    """
    placed = with_component(crowded, joined).withColumn("drawn", F.xxhash64("band", "doc_id"))
    member = F.struct("doc_id", "component")
    centres = (placed.groupBy("band")
               .agg(F.max(F.struct("company", "drawn", member.alias("m"))).alias("most"),
                    F.min(F.struct("drawn", member.alias("m"))).alias("first"),
                    F.max(F.struct("drawn", member.alias("m"))).alias("last"),
                    F.min("component").alias("least"), F.max("component").alias("greatest"))
               .where("least < greatest")
               .select("band", F.array("most.m", "first.m", "last.m").alias("centres")))
    return (placed.join(centres, "band")
            .select("doc_id", F.explode(F.filter("centres", lambda c: c.component != F.col("component"))).alias("c"))
            .select(F.greatest("doc_id", "c.doc_id").alias("a"), F.least("doc_id", "c.doc_id").alias("b")).distinct())


def undecided(crowded: DataFrame, joined: DataFrame) -> DataFrame:
    """``doc_id`` of the members of bands in which representatives may have left a link unseen."""
    placed = with_component(crowded, joined)
    bands = (placed.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("least"),
                                        F.max("component").alias("greatest"))
             .where((F.col("n") > COMPARED_WHOLE) & (F.col("least") < F.col("greatest"))))
    return placed.join(bands, "band", "left_semi").select("doc_id").distinct()


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            sets = list(shingle_sets(part.column(1)))
            sizes = np.array([len(shingles) for shingles in sets])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.asarray(part.column(0)), sizes)), pa.array(np.repeat(sizes, sizes)),
                 pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "size", "shingle"])


def pairs_by_rare_shingles(texts: DataFrame, joined: DataFrame) -> DataFrame:
    """``a, b``: every pair of ``texts`` not yet ``joined`` that can be similar, and few others.

    With each set's shingles in one order, the rarest first, two sets share at
    most what follows their first common shingle in either.  So a similar pair
    has a common shingle near the start of both, and nearer still in the
    smaller set: text that a whole family shares comes too late to pair it.
    """
    spark = texts.sparkSession
    shingles = texts.select("doc_id", "text").mapInArrow(_shingles, "doc_id long, size long, shingle long")
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_docs")).where("n_docs > 1")
    from_the_end = Window.partitionBy("doc_id").orderBy(F.desc("n_docs"), F.desc("shingle"))
    early = (shingles.join(shared, "shingle").withColumn("rest", F.row_number().over(from_the_end))
             .where(100 * F.col("rest") >= SIMILAR_PERCENT * F.col("size")).select("shingle", "doc_id", "size", "rest"))
    early = stage(spark, with_component(early, joined), "shingles")
    # Members of a shingle's largest component are only paired with the others, never among themselves.
    largest = (early.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("parts"))
               .where("parts > 1").select("shingle", F.col("most.component").alias("largest")))
    early = stage(spark, early.join(largest, "shingle")
                  .withColumn("in_largest", F.col("component") == F.col("largest")).drop("largest"), "shingles")
    smaller = early.where((100 + SIMILAR_PERCENT) * F.col("rest") >= 2 * SIMILAR_PERCENT * F.col("size"))
    can_be_similar = ((F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
                      & (F.struct("a.size", "a.doc_id") < F.struct("b.size", "b.doc_id"))
                      & ((100 + SIMILAR_PERCENT) * F.least("a.rest", "b.rest")
                         >= SIMILAR_PERCENT * (F.col("a.size") + F.col("b.size"))))
    found = [one.alias("a").join(other.alias("b"), can_be_similar)
             .select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b"))
             for one, other in ((smaller.where("not in_largest"), early),
                                (smaller.where("in_largest"), early.where("not in_largest")))]
    return found[0].unionByName(found[1]).distinct()


def likely_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``a, b, estimate`` of the pairs whose sketches allow a link."""
    one, other = (sketches.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    return (pairs.join(one, "a").join(other, "b").select("a", "b", "sketch_a", "sketch_b")
            .mapInArrow(_estimate, "a long, b long, estimate double"))


def likeliest_partners(pairs: DataFrame) -> DataFrame:
    """Of each document's pairs the one with the highest estimate."""
    best = [pairs.groupBy(one).agg(F.max(F.struct("estimate", other)).alias("best"))
            .select(F.greatest(one, f"best.{other}").alias("a"), F.least(one, f"best.{other}").alias("b"))
            for one, other in ("ab", "ba")]
    return best[0].unionByName(best[1]).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar."""
    one, other = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return (pairs.select("a", "b").join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm, "a long, b long"))


def linked_components(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """``id, component`` of the documents that are linked with another one.

    Confirms first each document's likeliest partner among the originals of
    its bands, which joins most groups, and then every candidate between
    documents that are still apart.  Members of larger bands that remain apart
    go through the search by rare shingles, as two of them may not have met a
    common representative.
    """
    spark = sketches.sparkSession
    crowded = crowded_bands(sketches)
    shared = crowded.select("doc_id").distinct()
    sketches = stage(spark, sketches.join(shared, "doc_id", "left_semi").select("doc_id", "text_hash", "sketch"), "sketches")
    texts = stage(spark, texts.join(sketches, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id"]), "compared")
    pairs = stage(spark, likely_pairs(pairs_with_original(crowded), sketches), "pairs")
    links = stage(spark, confirmed(likeliest_partners(pairs), texts), "links")
    joined = connected_components(links)
    found = stage(spark, confirmed(likely_pairs(candidate_pairs(crowded, joined), sketches), texts), "links")
    if not found.isEmpty():
        links = links.unionByName(found)
        joined = connected_components(links)
    rest = stage(spark, undecided(crowded, joined), "undecided")
    if rest.isEmpty():
        return joined
    pairs = pairs_by_rare_shingles(texts.join(rest, "doc_id", "left_semi"), joined)
    found = stage(spark, confirmed(likely_pairs(pairs, sketches), texts), "links")
    return joined if found.isEmpty() else connected_components(links.unionByName(found))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when they share at least 75 % of their distinct
    shingles, and ``component_id`` is the smallest id reachable over links.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows without an id form no component; they are kept.  Rows that share an
    id are one document, which is compared with others by one of its texts:
    that with the greatest hash among those that stand for a set of shingles.
    """
    spark = docs.sparkSession
    texts = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
             .withColumn("text_hash", F.xxhash64("text")))
    sketches = stage(spark, texts.mapInArrow(
        _sketch, "doc_id long, text_hash long, n_shingles long, same_set string, sketch binary"), "sketches")
    # Documents with the same set need no comparison: the smallest id stands for them.
    with_id = sketches.where("doc_id is not null and n_shingles > 0")
    same = stage(spark, with_id.groupBy("n_shingles", "same_set").agg(F.min("doc_id").alias("first_id")), "sets")
    firsts = same.select(F.col("first_id").alias("doc_id")).distinct()
    distinct_sets = (with_id.join(firsts, "doc_id", "left_semi").groupBy("doc_id")
                     .agg(F.max(F.struct("text_hash", "sketch")).alias("one")).select("doc_id", "one.*"))
    joined = linked_components(distinct_sets, texts)
    groups = (same.join(joined, F.col("first_id") == F.col("id"), "left")
              .select("n_shingles", "same_set", F.coalesce("component", "first_id").alias("component")))
    found = sketches.join(groups, ["n_shingles", "same_set"], "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"),
                        (F.col("doc_id").isNull() | (F.col("doc_id") == component_id)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that :func:`near_duplicates` keeps: one document of each group.

    Of rows that repeat both id and text one stays; rows without an id all stay.
    """
    kept = near_duplicates(docs, id_col, text_col).where("kept")
    return kept_rows(docs, kept, id_col, text_col)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document of ``documents``."""
    return near_duplicates(read(spark, folder, "documents"))
