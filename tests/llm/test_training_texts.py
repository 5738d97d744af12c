"""Mixing, packing, chat format and quality rules."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finsheets.llm import mixing, packing, quality
from finsheets.llm.chat import format_conversations, masked_text, parse
from finsheets.llm.tables import read


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # The limit of a is 20; the rest of 315 is shared 1 to 2 by b and c, up to the limit of 200.
    assert found == pytest.approx({"a": 20, "b": 295 / 3, "c": 590 / 3, None: 0})


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4), min_size=1, max_size=6), st.integers(0, 300))
def test_knapsack_comes_as_near_as_possible(histogram, gap):
    sizes, counts = np.array(list(histogram)), np.array(list(histogram.values()))
    sums = {0}
    for size, count in histogram.items():
        sums = {s + k * size for s in sums for k in range(count + 1)}
    taken = mixing.closing_counts(sizes, counts, gap)
    assert (taken <= counts).all() and abs(int(taken @ sizes) - gap) == min(abs(s - gap) for s in sums)


def test_mix_meets_targets_and_repeats(spark, mid_dir):
    docs = read(spark, mid_dir, "documents")
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    taken = {}
    for r in rows:
        taken[r.target] = taken.get(r.target, 0) + r.taken
    sources = len({(r.source_size, r.target) for r in rows})
    assert abs(sum(taken.values()) - 1.5 * sum(r.size for r in rows)) < 20 * sources
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in mixing.mix_sources(docs).collect()}
    assert mixing.repeat_documents(docs).agg(F.count("*")).first()[0] == sum(r.times for r in rows)


def test_mix_of_odd_rows(documents):
    odd = documents([(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "c")]).withColumn("source", F.lit(None).cast("string"))
    assert mixing.mix_sources(odd).count() == 5 and mixing.mix_sources(documents([])).count() == 0


def test_mix_takes_rows_without_id(documents):
    docs = documents([(None, f"w{i} x y") for i in range(40)] + [(None, None)]).withColumn("source", F.lit("s"))
    texts = [r.text for r in mixing.repeat_documents(docs).collect()]
    # Half of all words are taken twice, as a single source is to give 150 % of its words.
    assert len(texts) == 60 and len(set(texts)) == 40 and None not in texts


def test_packed_pieces_are_whole_and_gapless(spark, mid_dir):
    from tokenizers import Tokenizer
    docs = read(spark, mid_dir, "documents")
    rows = packing.pack_documents(docs, packing.default_vocabulary()).toPandas()
    ids = Tokenizer.from_file(packing.default_vocabulary())
    for r in docs.limit(40).collect():
        own = np.array([*ids.encode(r.text, add_special_tokens=False).ids, 1], "<u4")
        got = rows[rows.doc_id == r.doc_id].sort_values("piece")
        assert [tuple(x) for x in got[["piece", "start", "length", "ids_crc32"]].values.tolist()] == packing.cut(own.tobytes(), 4096)
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 4096
    assert rows.sequence_id.nunique() <= 1.01 * rows.length.sum() / 4096 + 1


def test_words_encode_like_whole_texts():
    with open(packing.default_vocabulary(), encoding="utf-8") as file:
        ids = packing.WordIds(file.read())
    for text in ["<|endoftext|> x", "Straße ΣΑΣ Σ.", "it's. don't!! é́ éa", "a\x1cb\tc\xa0d 12.5 ", "İx..,'s 's' x's", ""]:
        whole = np.array(ids.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert b"".join([ids[word] for word in text.replace("\n", " ").split(" ")]) == whole


def test_pack_odd_rows(documents):
    rows = packing.pack_documents(documents([(1, None), (2, ""), (2, ""), (None, "a")]), packing.default_vocabulary())
    assert sorted(rows.select("length").toPandas().length) == [1, 1, 1, 2]
    assert packing.pack_documents(documents([]), packing.default_vocabulary()).count() == 0


# Made up to hold every marker of the format, whole and in parts.
piece = st.sampled_from(["###", "### ", "#", "</turn>", "</", "\\", ": ", ":", "\n", "user", " ", "é", "<\\/turn>", "\\#"])
chat_text = st.one_of(st.none(), st.lists(piece, max_size=7).map("".join))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(chat_text, chat_text), min_size=1, max_size=12))
def test_conversations_are_read_back(spark, turns):
    turns = [("assistant" if i % 3 == 1 else role, text) for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([(1, i, role, text) for i, (role, text) in enumerate(turns)],
                                  "conv_id long, turn long, role string, text string")
    row = format_conversations(table).select(parse(F.col("formatted")).alias("turns"),
                                             masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    assert [tuple(t) for t in row.turns] == [(role or "", text or "") for role, text in turns]
    assert row.loss == "".join(text or "" for role, text in turns if role == "assistant")


def test_plain_turns_are_not_escaped(spark):
    table = spark.createDataFrame([(1, 0, "user", "a # b: c"), (1, 1, "assistant", "x </turn> y")],
                                  "conv_id long, turn long, role string, text string")
    assert format_conversations(table).first().formatted == (
        "### user: a # b: c</turn>\n### assistant: x <\\/turn> y</turn>\n")


def test_quality_on_held_out_documents(spark, mid_dir):
    docs, labels = read(spark, mid_dir, "documents"), read(spark, mid_dir, "labels")
    scored = quality.classify(docs, labels).join(labels, "doc_id").where("held_out")
    right, n = scored.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right / n > 0.93


def test_tree_paths_become_rules():
    tree = ("DecisionTree\n  If (feature 0 <= 1.5)\n   If (feature 1 > 2.0)\n    Predict: 0.0\n"
            "   Else (feature 1 <= 2.0)\n    Predict: 1.0\n  Else (feature 0 > 1.5)\n   Predict: 1.0\n")
    assert quality.tree_rules(tree, ["a", "b"]) == {
        (("a", "<=", 1.5),), (("a", "<=", 1.5), ("b", ">", 2.0)), (("a", "<=", 1.5), ("b", "<=", 2.0)), (("a", ">", 1.5),)}


def test_quality_without_labels(documents, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    odd = documents([(1, None), (2, ""), (None, "a"), (3, "x" * 100_000)])
    assert [r.predicted for r in quality.classify(odd, none).collect()] == [1] * 4
    assert quality.accepted(odd, none).columns == odd.columns
