"""Importance resampling against a plain version that scores and sorts everything in one place."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from finsheets.llm.resampling import crc32_of, feature_buckets, radix_ranked, resample


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]], len(words)


def plain_draw(rows, target):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(features(text)[0])
    for text in target:
        wanted.update(features(text)[0])
    s_all, t_all, out = sum(corpus.values()), sum(wanted.values()), []
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
    for i, text in rows:
        found, words = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        drawn = (int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        out.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(drawn))), words))
    eligible = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(eligible[:25 * len(eligible) // 100])}
    return {(*r[:4], rank.get(r[0])) for r in out}


def test_draw_matches_plain_version(documents):
    draw = random.Random(4)
    word = lambda: draw.choice(["Apple", "pear", "ÄPFEL", "fig7", "x" * 60, "naïve", "kiwi", "日本", "plum"]) + draw.choice("abc")
    rows = [(i * 7919, " ".join(word() for _ in range(draw.choice([1, 19, 20, 45])))) for i in range(700)]
    rows += [(1, None), (2, ""), (3, "--- ..."), (4, "one"), (5, "a-b  C\x00d e"), (6, "long " * 30_000)]
    target = ["apple pear " * 30, None, "plum KIWI fig7a"]
    docs = documents(rows).withColumn("score", F.lit("clash"))
    found = resample(docs, documents(list(enumerate(target)))).collect()
    assert {tuple(r) for r in found} == plain_draw(rows, target)


def test_features_do_not_cross_texts():
    text, bucket, words = feature_buckets(pa.array(["ab", "cd", None, "", "e f"]))
    assert words.tolist() == [1, 1, 0, 0, 2]
    assert sorted(zip(text.tolist(), bucket.tolist())) == sorted(
        (i, zlib.crc32(f) % 10_000) for i, f in [(0, b"ab"), (1, b"cd"), (4, b"e"), (4, b"f"), (4, b"e f")])


def test_checksums_continue():
    data = np.frombuffer(b"hello world" + b"y" * 100, np.uint8)
    found = crc32_of(data, np.array([0, 5, 11]), np.array([5, 5, 111]), np.array([7, 9, 3], np.uint32))
    assert found.tolist() == [zlib.crc32(b"hello", 7), 9, zlib.crc32(b"y" * 100, 3)]


@pytest.mark.parametrize("low, high", [(-2 ** 63, 2 ** 63 - 1), (5, 5), (0, 90_000)])
def test_radix_order(spark, low, high):
    draw = random.Random(1)
    rows = [(draw.randint(0, 3), draw.randint(low, high)) for _ in range(9000)]
    ranked = radix_ranked(spark.createDataFrame(rows, "a long, b long"), [(F.col("a"), 0, 3), (F.col("b"), low, high)])
    found = sorted(ranked.collect(), key=lambda r: r.place)
    assert [r.place for r in found] == list(range(9000)) and [(r.a, r.b) for r in found] == sorted(rows)


@pytest.mark.parametrize("rows", [[], [(None, None)], [(None, "w " * 30), (3, "w " * 30), (3, "w " * 30), (4, "w " * 30)]])
def test_odd_tables(documents, rows):
    found = resample(documents(rows), documents([])).collect()
    assert len(found) == len(rows) and [r.rank for r in found if r.rank] == [1] * (len(rows) == 4)
