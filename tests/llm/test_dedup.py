"""Exact and near deduplication against plain comparisons of every pair."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from finsheets.llm.components import connected_components
from finsheets.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from finsheets.llm.near_dedup import drop_near_duplicates, near_duplicates

ODD = [(1, "a  b"), (2, "a b"), (3, None), (4, ""), (5, "a\tb"), (6, " a b"), (None, "a b"), (7, "x" * 200_000), (8, "c")]


def test_exact_groups(documents):
    rows = {r.doc_id: r for r in exact_duplicates(documents(ODD)).collect()}
    assert {i: r.keep_id for i, r in rows.items()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 1, 6: 6, None: 1, 7: 7, 8: 8}
    assert rows[2].group_size == 4 and rows[1].kept and not rows[2].kept and rows[None].kept


def test_colliding_hashes_do_not_merge_texts(documents):
    one_hash = lambda text: F.lit("same for all")
    rows = exact_duplicates(documents([(1, "a"), (2, "b"), (3, "a")]), content_hash=one_hash).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {1: 1, 2: 2, 3: 1}


def test_dropping_keeps_all_columns(documents, spark):
    kept = drop_exact_duplicates(documents(ODD).withColumn("keep_id", F.lit("clash")))
    assert {r.doc_id for r in kept.collect()} == {1, 3, 6, 7, 8, None} and kept.columns[-1] == "keep_id"
    assert drop_exact_duplicates(documents([])).count() == 0


def test_components_are_whole(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    """The component of each document, from every pair of documents."""
    sets, component = {i: shingles(text) for i, text in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return component, sets


def near_copies():
    """Made-up texts: groups of changed copies, a passage that many share, short and odd ones."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    passage, rows = [word() for _ in range(40)], [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO"), (5, "one")]
    for group in range(12):
        base = [word() for _ in range(draw.choice([6, 30, 120, 400]))] + passage * (group % 2)
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(len(base) // 60 + draw.randrange(2)):
                copy[draw.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_near_groups_match_all_pairs(documents):
    rows = near_copies()
    component, sets = all_pairs(rows)
    found = near_duplicates(documents(rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_single_links_in_a_large_family_are_found(documents):
    # Made-up letters from one template, alike at 73 %; each of the last 20 repeats more of an earlier one, which makes 77 %.
    draw = random.Random(5)
    words = lambda n: ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]
    template, own = words(324), [words(60) for _ in range(1500)]
    own += [own[i][:10] + words(50) for i in range(20)]
    rows = [(i, " ".join(template + end)) for i, end in enumerate(own)]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(rows)).collect()}
    assert found == {i: i if i < 1500 else i - 1500 for i in range(1520)}


@pytest.mark.parametrize("rows, left", [([], 0), ([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)], 3)])
def test_near_odd_rows(documents, rows, left):
    assert near_duplicates(documents(rows)).count() == len(rows)
    assert drop_near_duplicates(documents(rows)).count() == left


def test_repeated_rows_are_dropped_once(documents):
    rows = [(1, "a b"), (1, "a b"), (1, "a  b"), (2, "a b"), (None, "a b"), (None, "a b"), (3, None), (3, "")]
    left = drop_exact_duplicates(documents(rows)).collect()
    assert sorted(str(r.doc_id) for r in left) == ["1", "3", "None", "None"]


def test_rows_that_share_an_id_are_one_document(documents):
    words = [f"w{i}" for i in range(60)]
    one, other = " ".join(words), " ".join(words[::-1])
    rows = [(5, one), (5, other), (6, one), (7, other), (8, "something else entirely")]
    found = near_duplicates(documents(rows)).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(5, 5), (6, 5), (7, 5), (8, 8)}
