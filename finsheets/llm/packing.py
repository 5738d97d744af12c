"""Packs tokenized documents into sequences of bounded length.

Every document is encoded whole and ends with one end token; only documents
longer than a sequence are cut.  Pieces are dealt to shards of a fixed number
of tokens, and each shard is packed by the sum-of-squares rule: a piece goes
to the open bin for which the squared counts of open bins per remaining gap
add up to the least.  Only lengths are shuffled, never tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.llm.tables import read
from finsheets.store import stage

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: Tokens that one task packs.  The last bin of a shard may stay partly empty: one sequence in 4,096.
SHARD_TOKENS = 1 << 24
CACHED_WORDS = 700_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of strings without spaces.

    The vocabulary's tokens never reach across a space, nor from a letter to
    a following mark, so a text's ids are those of its words one after
    another, and each word is encoded once.  Only plain words take the short
    way to the merges; anything else goes through the whole tokenizer.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges, self.letters = self.tokenizer.model, byte_letters()

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(punctuation)
        if not bare.isalpha() or max(word) > "ÿ":
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        elif bare != word:
            ids = self[bare] + self[word[len(bare):]]
        elif word.lower() != word:
            ids = self[word.lower()]
        else:
            tokens = self.merges.tokenize("".join([self.letters[b] for b in word.encode()]))
            ids = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        if len(self) >= CACHED_WORDS:
            self.clear()
            self[""] = b""
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def cut(ids: bytes, limit: int) -> list[tuple[int, int, int, int]]:
    """``piece, start, length, crc32`` of each run of at most ``limit`` ids."""
    return [(i // limit, i, min(limit, len(ids) // 4 - i), zlib.crc32(ids[4 * i:4 * (i + limit)]))
            for i in range(0, len(ids) // 4, limit)]


def _encoder(vocabulary, limit: int, end_token: int):
    end = np.array([end_token], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*[column.to_pylist() for column in batch.columns]):
                words = (text or "").replace("\n", " ").split(" ")
                rows += [(doc_id, *piece) for piece in cut(b"".join([ids_of[w] for w in words]) + end, limit)]
            doc_id, piece, start, length, crc = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return encode


def tokenized_pieces(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                     limit: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """The lengths and checksums of every document's pieces of at most ``limit`` tokens.

    A null text counts as empty and gives one piece that holds the end token.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_encoder(vocabulary, limit, end_token), PIECES)


def sum_of_squares_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its place there.

    Long pieces go first.  A new bin is opened only if a piece fits into no
    open one.  ``open_bins[g]`` counts the open bins with a gap of ``g``;
    moving one of them from gap ``g`` to ``g - length`` changes the sum of
    squares by ``2 * (open_bins[g - length] - open_bins[g] + 1)``.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins = np.zeros(capacity + 1, np.int64)
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    n_bins = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        here = open_bins[length:]
        change = np.where(here > 0, open_bins[:capacity + 1 - length] - here, capacity * len(lengths))
        gap = length + int(np.argmin(change))
        if open_bins[gap]:
            open_bins[gap] -= 1
            chosen = with_gap[gap].pop()
        else:
            gap, chosen, n_bins = capacity, n_bins, n_bins + 1
        bins[i], offsets[i] = chosen, capacity - gap
        if gap > length:
            open_bins[gap - length] += 1
            with_gap[gap - length].append(chosen)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Repeated rows are packed as often as they occur.
    """
    pieces = stage(pieces.sparkSession, pieces, "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    shards, columns = max(1, -(-tokens // shard_tokens)), [*pieces.columns, "sequence_id", "offset"]

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        bins, shard["offset"] = sum_of_squares_bins(shard["length"].to_numpy(), capacity)
        shard["sequence_id"] = bins * shards + shard["shard"]
        return shard[columns]

    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(pack_shard, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary_file: str, **columns: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack(tokenized_pieces(docs, vocabulary_file, **columns))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs ``documents`` with the word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return pack_documents(read(spark, folder, "documents"), default_vocabulary())


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
