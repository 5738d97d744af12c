"""Draws documents that resemble a target, by importance weights and a distributed radix sort.

Every document is scored by hashed runs of one and two words: how much more
often the target texts hold each of them than the corpus does.  Noise from a
seeded hash turns the highest scores into a draw without replacement, whose
chances follow the weights.  The order of the scores comes from stable
counting-sort passes over the digits of (score, id), from the last digit to
the first: a row's place after a pass is the number of rows with a smaller
digit, of those with its digit in earlier blocks, and of those before it in
its own block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finsheets.llm.shingles import text_buffers
from finsheets.llm.tables import read
from finsheets.store import stage

BUCKETS = 10_000
SHARE_PERCENT = 25
LEAST_WORDS = 20
SEED = 7
DIGIT_BITS = 10
#: Rows of a counting-sort block; a task orders at most so many rows of one digit at a time.
BLOCK_ROWS = 1 << 13
#: Texts whose features are computed at a time.
TEXTS_AT_ONCE = 256

_BYTES = np.arange(256)
_IS_WORD = (_BYTES >= 128) | np.array([chr(b).isalnum() for b in range(128)] + [False] * 128)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: What each byte adds to a checksum: that of the byte itself, less that of no byte.
_CRC = np.array([zlib.crc32(bytes([b ^ 255]), 0) ^ 0xFF000000 for b in range(256)], np.uint32)
#: Longer words are summed up one by one.
LONG_WORD = 48


def crc32_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run of ``data``, continued from the checksums ``before``."""
    crc = ~before
    length = ends - starts
    rows = np.flatnonzero((length > 0) & (length <= LONG_WORD))
    at = starts[rows]
    while len(rows):
        state = crc[rows]
        crc[rows] = _CRC[(state ^ data[at]) & np.uint32(255)] ^ (state >> np.uint32(8))
        at = at + 1
        more = at < ends[rows]
        rows, at = rows[more], at[more]
    crc = ~crc
    for i in np.flatnonzero(length > LONG_WORD).tolist():
        crc[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes(), int(before[i]))
    return crc


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, bucket`` of every feature, and the number of words of each text.

    A feature is a word, or two consecutive words joined by a space.  Words
    are runs of letters, digits and characters beyond ASCII, with A-Z read as
    lower case.
    """
    data, offsets = text_buffers(texts)
    data, offsets = _LOWER[data[offsets[0]:offsets[-1]]], offsets - offsets[0]
    word = np.concatenate([[False], _IS_WORD[data], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word at the end of one text touches the first word of the next: cut it there.
    inner = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    inner = inner[word[inner] & word[inner + 1]]
    starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
    text = np.searchsorted(offsets, starts, "right") - 1
    one = crc32_of(data, starts, ends, np.zeros(len(starts), np.uint32))
    pairs = np.flatnonzero(text[1:] == text[:-1])
    space = np.full(len(pairs), 32, np.uint8)
    places = np.arange(len(pairs))
    joined = crc32_of(space, places, places + 1, one[pairs])
    two = crc32_of(data, starts[pairs + 1], ends[pairs + 1], joined)
    return (np.concatenate([text, text[pairs]]), np.concatenate([one, two]).astype(np.int64) % buckets,
            np.bincount(text, minlength=len(texts)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in _slices(batches):
            total += np.bincount(feature_buckets(part.column(0), buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = (texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, as whole numbers."""
    all_corpus, all_target, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + buckets) / ((s + 1.0) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean of the gains of each document's features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            text, bucket, words = feature_buckets(part.column(1), len(gains))
            features = np.bincount(text, minlength=part.num_rows)
            total = np.zeros(part.num_rows, np.int64)
            np.add.at(total, text, gains[bucket])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))


def noise(id_column: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id; a missing id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(drawn)))


def radix_ranked(rows: DataFrame, keys: list[tuple[Column, int, int]]) -> DataFrame:
    """``rows`` with ``place``, from 0: their order by ``keys``, each a whole number with its least and greatest value.

    Keys are named from the most to the least significant.  Only the digits in
    which values can differ are sorted, so the number of passes grows with the
    logarithm of the keys' ranges.  Rows with equal keys get places in any order.
    """
    spark = rows.sparkSession
    names = [f"__key{i}" for i in range(len(keys))]
    # Flipping the sign bit lets the digits of negative numbers sort before those of others.
    placed = stage(spark, rows.withColumns({name: key.cast("long").bitwiseXOR(F.lit(-1 << 63))
                                            for name, (key, _, _) in zip(names, keys)})
                   .withColumn("place", F.xxhash64(*names)), "radix")
    # Places are not ranks before the first pass; blocks are then drawn by the hash.
    block = F.pmod(F.col("place"), F.lit(max(1, -(-placed.count() // BLOCK_ROWS))))
    digits = [(name, shift) for name, (_, low, high) in reversed(list(zip(names, keys)))
              for shift in range(0, ((low + (1 << 63)) ^ (high + (1 << 63))).bit_length(), DIGIT_BITS)]
    # The first pass also turns hashes into places, so it runs even if all keys are equal.
    for name, shift in digits or [(names[-1], 0)]:
        digit = F.shiftrightunsigned(name, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        dealt = placed.withColumns({"__digit": digit.cast("int"), "__block": block.cast("long")})
        counts = dealt.groupBy("__digit", "__block").agg(F.count(F.lit(1)).alias("n"))
        of_digit = counts.groupBy("__digit").agg(F.sum("n").alias("n"))
        smaller = Window.partitionBy(F.lit(0)).orderBy("__digit").rowsBetween(Window.unboundedPreceding, -1)
        starts = of_digit.select("__digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("__start"))
        earlier = Window.partitionBy("__digit").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (counts.withColumn("__before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
                   .join(F.broadcast(starts), "__digit")
                   .select("__digit", "__block", (F.col("__start") + F.col("__before")).alias("__offset")))
        own = F.row_number().over(Window.partitionBy("__digit", "__block").orderBy("place")) - 1
        placed = stage(spark, dealt.withColumn("__own", own).join(offsets, ["__digit", "__block"])
                       .withColumn("place", F.col("__offset") + F.col("__own"))
                       .drop("__digit", "__block", "__own", "__offset"), "radix")
        block = F.shiftrightunsigned("place", BLOCK_ROWS.bit_length() - 1)
    return placed.drop(*names)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             share_percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
             buckets: int = BUCKETS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_features, weight, score, rank``.

    Of the documents with ``least_words`` words or more, ``share_percent`` in a
    hundred are drawn: those with the highest scores, ties to the smaller id.
    ``rank`` counts them from 1 and is null for all others.  A null text has no
    features and weight 0.  Repeated rows count as documents of their own; a
    row without an id comes after those with equal scores.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))
    scored = stage(spark, weighted(docs, gains, id_col, text_col)
                   .withColumn("score", F.col("weight") + noise("doc_id", seed)), "scores")
    eligible = scored.where(F.col("n_words") >= least_words)
    n, low, high, first, last = eligible.agg(F.count(F.lit(1)), F.min("score"), F.max("score"),
                                             F.min("doc_id"), F.max("doc_id")).first()
    columns = ["doc_id", "n_features", "weight", "score"]
    if not n:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    first, last = (0, 0) if first is None else (first, last)
    ranked = radix_ranked(eligible, [(F.lit(high) - F.col("score"), 0, high - low),
                                     (F.coalesce("doc_id", F.lit(last)), first, last)])
    rank = F.when(F.col("place") < share_percent * n // 100, F.col("place") + 1).cast("long")
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the ``documents``, drawn to resemble the ``benchmark`` texts."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
