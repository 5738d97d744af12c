"""Order-preserving packing: exact round trip, and cuts no worse than those of a search over all."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from finsheets.llm.ordered_packing import best_cuts, pack_in_order, places_to_cut
from finsheets.llm.tables import read

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_ids(text):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def check(rows, found, capacity):
    """Every id of every document lies in one piece, and pieces fill their sequences without gaps."""
    left = {i: token_ids(text) for i, text in rows}
    for i, ids in left.items():
        pieces = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        assert [t for r in pieces for t in r.tokens] == ids
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4")) and r.doc_tokens == len(ids) for r in pieces)
    filled = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and r.length > 0
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= capacity for n in filled.values())
    return filled


@pytest.mark.parametrize("capacity", [64, 2048])
def test_round_trip_of_odd_texts(documents, capacity):
    rows = [(1, None), (2, ""), (3, "One. Two!\nThree  <|endoftext|> 日本。"), (4, "x" * 50_000), (5, " " * 3000),
            (6, "Word and word. " * 3000), (None, "no id")]
    found = pack_in_order(documents(rows), VOCABULARY, capacity=capacity, keep_tokens=True).collect()
    check([r for r in rows if r[0]], found, capacity)
    assert sum(r.doc_tokens for r in found if r.doc_id is None) == len(token_ids("no id"))
    assert pack_in_order(documents([]), VOCABULARY).count() == 0


def test_little_padding_in_order(spark, mid_dir):
    docs = read(spark, mid_dir, "documents").coalesce(1)
    found = pack_in_order(docs, VOCABULARY).collect()
    filled = {}
    for r in found:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in filled.values())
    assert padding < 0.01 * sum(filled.values())
    order = [r.doc_id for r in docs.select("doc_id").collect()]
    assert list(dict.fromkeys(r.doc_id for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)))) == order


def test_cuts_cost_the_least():
    draw = random.Random(2)
    for _ in range(200):
        doc_ends = np.cumsum([draw.randint(1, 90) for _ in range(draw.randint(1, 12))])
        sentences = np.array(sorted({draw.randrange(1, int(doc_ends[-1]) + 1) for _ in range(9)}))
        places, penalties = places_to_cut(doc_ends, sentences)
        padding = lambda n: 0 if n in (16, 32, 64) else 64 - n
        cost = [0]
        for j in range(1, len(places)):
            cost.append(penalties[j] + min(cost[i] + padding(places[j] - places[i]) for i in range(j)
                                           if places[j] - places[i] <= 64))
        cuts = best_cuts(places, penalties, 64, 16)
        penalty = dict(zip(places.tolist(), penalties.tolist()))
        assert sum(padding(b - a) + penalty[b] for a, b in zip(cuts, cuts[1:])) == cost[-1]
