"""History strategies: golden three-delivery case and randomized comparison with replays."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from finsheets.operators import history as H
from replay import replay_append_close, replay_flag_only, replay_merge

T1, T2, T3 = "2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00"
OPEN = "9999-12-31 00:00:00"

# Three deliveries: t1 = {a: 10, b: 20, c: 30}, t2 = {a: 10, b: 25, d: 40}, t3 = {b: 20}.
GOLDEN = [("d1", T1, "a", "10"), ("d1", T1, "b", "20"), ("d1", T1, "c", "30"),
          ("d2", T2, "a", "10"), ("d2", T2, "b", "25"), ("d2", T2, "d", "40"),
          ("d3", T3, "b", "20")]


def batch_of(spark, rows, entity="E1"):
    data = [(entity, p, t, k, d) for p, t, k, d in rows]
    return spark.createDataFrame(data, "Entity string, path string, load_ts string, src_hash_key string, "
                                       "src_hash_diff string").selectExpr(
        "Entity", "path", "cast(load_ts as timestamp) as load_ts", "cast(load_ts as timestamp) as load_dts",
        "src_hash_key", "src_hash_diff")


def versions(df, *cols):
    return Counter(tuple(str(x) for x in r) for r in df.select(*cols).collect())


def test_merge_golden(spark):
    h = H.scd2_merge(batch_of(spark, GOLDEN), None).history
    assert versions(h, "src_hash_key", "src_hash_diff", "scd_active", "scd_end") == Counter({
        ("a", "10", "True", OPEN): 1, ("b", "20", "False", T2): 1, ("b", "25", "False", T3): 1,
        ("b", "20", "True", OPEN): 1, ("c", "30", "True", OPEN): 1, ("d", "40", "True", OPEN): 1})


def test_flag_only_golden(spark):
    h = H.scd2_flag_only(batch_of(spark, GOLDEN), None).history
    assert versions(h, "src_hash_key", "src_hash_diff", "scd_active", "scd_end") == Counter({
        ("a", "10", "True", OPEN): 1, ("b", "20", "False", OPEN): 1, ("b", "25", "False", OPEN): 1,
        ("b", "20", "True", OPEN): 1, ("c", "30", "True", OPEN): 1, ("d", "40", "True", OPEN): 1})


def test_append_close_golden(spark):
    h = H.scd2_append_close(batch_of(spark, GOLDEN), None, t="load_dts").history
    assert versions(h, "src_hash_key", "src_hash_diff", "scd_active", "scd_end") == Counter({
        ("a", "10", "True", OPEN): 1, ("b", "20", "False", T2): 1, ("b", "25", "True", OPEN): 1,
        ("c", "30", "True", OPEN): 1, ("d", "40", "True", OPEN): 1})


def random_deliveries(seed: int, n_deliveries: int = 6, n_keys: int = 5, n_values: int = 3):
    """Deliveries with repeated keys, repeated rows, ties in load time and absent keys."""
    rng = random.Random(seed)
    rows = []
    times = sorted(rng.choice(["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"]) + " 00:00:00"
                   for _ in range(n_deliveries))
    for i, t in enumerate(times):
        path = f"p{rng.randint(0, 9)}{i}"
        for k in range(n_keys):
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                rows.append((path, t, f"k{k}", f"v{rng.randint(0, n_values - 1)}"))
    return rows


def as_facts(rows, entity="E1"):
    return [dict(entity=entity, key=k, diff=d, t=t, path=p) for p, t, k, d in rows]


@pytest.mark.parametrize("seed", range(12))
def test_merge_equals_replay(spark, seed):
    rows = random_deliveries(seed)
    got = H.scd2_merge(batch_of(spark, rows), None).history
    want = replay_merge(as_facts(rows))
    assert versions(got, "src_hash_key", "src_hash_diff", "scd_active", "scd_start", "scd_end", "closed_by") == \
        Counter((v["key"], v["diff"], str(v["active"]), v["start"], v["end"], str(v["closed_by"])) for v in want)


@pytest.mark.parametrize("seed", range(12))
def test_flag_only_equals_replay(spark, seed):
    rows = random_deliveries(100 + seed)
    got = H.scd2_flag_only(batch_of(spark, rows), None).history
    want = replay_flag_only(as_facts(rows))
    assert versions(got, "src_hash_key", "src_hash_diff", "scd_active", "scd_start", "closed_by") == \
        Counter((v["key"], v["diff"], str(v["active"]), v["start"], str(v["closed_by"])) for v in want)


@pytest.mark.parametrize("seed", range(8))
def test_append_close_equals_replay(spark, seed):
    rows = random_deliveries(200 + seed)
    got = H.scd2_append_close(batch_of(spark, rows), None, t="load_dts").history
    want = replay_append_close(as_facts(rows))
    assert versions(got, "src_hash_key", "src_hash_diff", "scd_active", "scd_end", "load_dts") == \
        Counter((v["key"], v["diff"], str(v["active"]), str(v["end"]), v["t"]) for v in want)


@pytest.mark.parametrize("strategy", ["merge", "flag_only", "append_close"])
def test_incremental_equals_all_at_once(spark, strategy):
    """Applying deliveries in two batches (history first) gives the same history as one batch."""
    fn = {"merge": H.scd2_merge, "flag_only": H.scd2_flag_only, "append_close": H.scd2_append_close}[strategy]
    t = "load_dts" if strategy == "append_close" else "load_ts"
    cols = ["src_hash_key", "src_hash_diff", "scd_active", "scd_start", "scd_end"]
    for seed in range(4):
        rows = sorted(random_deliveries(300 + seed), key=lambda r: (r[1], r[0]))
        cut = rows[len(rows) // 2][1:]
        first = [r for r in rows if (r[1], r[0]) < (cut[0], rows[len(rows) // 2][0])]
        second = [r for r in rows if r not in first]
        whole = fn(batch_of(spark, rows), None, t=t).history
        step = fn(batch_of(spark, first), None, t=t).history
        step = fn(batch_of(spark, second), step, t=t).history
        assert versions(step, *cols) == versions(whole, *cols)


def test_integrity_problems(spark):
    df = spark.createDataFrame([
        ("E", "k1", True, "2024-01-01", "9999-12-31"), ("E", "k1", True, "2024-01-01", "9999-12-31"),
        ("E", "k2", False, "2024-01-01", "2024-03-01"), ("E", "k2", True, "2024-02-01", "9999-12-31"),
        ("E", "k3", False, "2024-01-01", "2024-02-01"), ("E", "k3", True, "2024-02-01", "9999-12-31"),
    ], "Entity string, src_hash_key string, scd_active boolean, scd_start string, scd_end string")
    df = df.selectExpr("Entity", "src_hash_key", "scd_active", "cast(scd_start as timestamp) scd_start",
                       "cast(scd_end as timestamp) scd_end")
    got = {(r.src_hash_key, r.problem, r.n) for r in H.integrity_problems(df).collect()}
    assert got == {("k1", "several active", 2), ("k1", "overlap", 2), ("k2", "overlap", 2)}
