"""Packs documents into training sequences without changing their order.

A task lays the tokens of its documents end to end and decides where to cut
this stream into sequences.  Cuts fall between documents or, at a penalty, at
the end of a sentence; only a passage without such ends is cut within.  A
dynamic program finds the cuts with the least padding and penalties: the best
start of the sequence that ends at a place is the least of a sliding window of
earlier places, which a monotone queue keeps at hand.  Nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.llm.packing import byte_letters
from finsheets.llm.tables import read

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Sequences are padded to full length, except those as long as a power of two from here on.
SHORTEST_UNPADDED = 256
#: What a cut within a document costs, in tokens of padding: at the end of a sentence and elsewhere.
SENTENCE_PENALTY, OTHER_PENALTY = 4, 12
#: A passage longer than this may be cut at every multiple of it.
PASSAGE_TOKENS = 64
#: Tokens that are cut together; the last sequence of them may stay partly empty.
STREAM_TOKENS = 1 << 20
#: How byte-level vocabularies split a text before merging bytes to tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class SentenceTokens:
    """Token ids of whole texts by a byte-level vocabulary, and which tokens end a sentence.

    Strings of special tokens count as ordinary text.
    """

    def __init__(self, vocabulary: str):
        from tiktoken import Encoding
        described = json.loads(vocabulary)
        special = {token["content"] for token in described["added_tokens"]}
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        tokens = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items()
                  if token not in special}
        self.encoding = Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        size = max(tokens.values()) + 2
        self.may_end, self.ends, self.begins = np.zeros(size, bool), np.zeros(size, bool), np.zeros(size, bool)
        for token, i in tokens.items():
            self.may_end[i] = re.search(rb"[.!?][\"')\]]*$", token) is not None
            self.ends[i] = token.endswith((b"\n", "。".encode(), "！".encode(), "？".encode()))
            self.begins[i] = token[:1].isspace()

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """The places after a token that ends a sentence, but for the last."""
        return np.flatnonzero(self.ends[ids[:-1]] | (self.may_end[ids[:-1]] & self.begins[ids[1:]])) + 1


@lru_cache(maxsize=1)
def _sentence_tokens(vocabulary: str) -> SentenceTokens:
    return SentenceTokens(vocabulary)


def places_to_cut(doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of documents may be cut, its start and end included, and the penalty of each place."""
    natural = np.unique(np.concatenate([[0], doc_ends, sentence_ends]))
    extra = (np.diff(natural) - 1) // PASSAGE_TOKENS
    first = np.repeat(natural[:-1], extra)
    nth = np.arange(len(first)) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    places = np.concatenate([natural, first + nth * PASSAGE_TOKENS])
    penalties = np.concatenate([np.full(len(natural), SENTENCE_PENALTY), np.full(len(first), OTHER_PENALTY)])
    penalties[np.isin(places, doc_ends)] = 0
    order = np.argsort(places)
    return places[order], penalties[order]


def best_cuts(places: np.ndarray, penalties: np.ndarray, capacity: int = SEQUENCE_TOKENS,
              shortest_unpadded: int = SHORTEST_UNPADDED) -> list[int]:
    """The places at which sequences start, and the end, with the least padding and penalties in all.

    Neighbouring places are at most ``capacity`` apart.
    """
    places, penalties = places.tolist(), penalties.tolist()
    unpadded = [1 << k for k in range(capacity.bit_length()) if shortest_unpadded <= 1 << k < capacity]
    cost, start, at = [0] * len(places), [0] * len(places), {places[0]: 0}
    # Sequences that start at the queue's places end here; the first is the cheapest, the others may outlive it.
    queue = deque([(places[0], 0, 0)])
    for j in range(1, len(places)):
        place = places[j]
        while queue[0][0] < place - capacity:
            queue.popleft()
        _, least, i = queue[0]
        least += capacity - place
        for length in unpadded:
            other = at.get(place - length)
            if other is not None and cost[other] < least:
                least, i = cost[other], other
        cost[j], start[j], at[place] = least + penalties[j], i, j
        reach = cost[j] + place
        while queue and queue[-1][1] >= reach:
            queue.pop()
        queue.append((place, reach, j))
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = start[j]
        cuts.append(places[j])
    return cuts[::-1]


def _packer(vocabulary, capacity: int, end_token: int, keep_tokens: bool):
    def packed(doc_ids: list, texts: list[np.ndarray], tokens: SentenceTokens, first_sequence: int):
        ids = np.concatenate(texts).astype("<u4")
        ends = np.cumsum([len(text) for text in texts])
        within = [tokens.sentence_ends(text) + (end - len(text)) for text, end in zip(texts, ends)]
        # The token after a text belongs to it: no cut parts them.
        places, penalties = places_to_cut(ends, np.setdiff1d(np.concatenate(within), ends - 1))
        cuts = np.array(best_cuts(places, penalties, capacity))
        starts = np.union1d(cuts[:-1], ends[:-1])
        stops = np.append(starts[1:], ends[-1])
        doc = np.searchsorted(ends, starts, "right")
        sequence = np.searchsorted(cuts, starts, "right") - 1
        lengths = np.array([len(text) for text in texts])
        columns = [pa.array([doc_ids[i] for i in doc], pa.int64()), pa.array(starts - (ends - lengths)[doc]),
                   pa.array(stops - starts),
                   pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), stops.tolist())], pa.int64()),
                   pa.array(lengths[doc]), pa.array(sequence + first_sequence), pa.array(starts - cuts[sequence])]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        if keep_tokens:
            columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()),
                                                    pa.array(ids.astype(np.int32))))
            names.append("tokens")
        return pa.RecordBatch.from_arrays(columns, names), len(cuts) - 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = _sentence_tokens(vocabulary.value), np.array([end_token], np.uint32)
        sequence = TaskContext.get().partitionId() << 36
        doc_ids, texts, waiting = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                texts.append(np.concatenate([tokens.encode(text.as_py() or ""), end]))
                waiting += len(texts[-1])
                if waiting >= STREAM_TOKENS:
                    rows, n = packed(doc_ids, texts, tokens, sequence)
                    yield rows
                    doc_ids, texts, waiting, sequence = [], [], 0, sequence + n
        if texts:
            yield packed(doc_ids, texts, tokens, sequence)[0]
    return pack


def pack_in_order(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                  capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, keep_tokens: bool = False) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Documents keep the order in which the table is read.  Each is encoded whole
    and ends with ``end_token``; a null text counts as empty.  Repeated rows are
    packed as often as they occur, and rows without an id keep a null one.
    ``keep_tokens`` adds the pieces' token ids as ``tokens``.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + (", tokens array<int>" if keep_tokens else ""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_packer(vocabulary, capacity, end_token, keep_tokens), schema)


def documents_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Packs ``documents`` with the byte vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_in_order(read(spark, folder, "documents"), vocabulary)
