"""Stored histories: reruns add nothing, later deliveries extend the table, upkeep keeps rows."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from finsheets.plans import ledger, loads
from finsheets.plans.statement import STATEMENT
from finsheets.session import local_path, work_dir
from finsheets.store import data_files, replace_partitions
from sheets_builder import snapshot


def rows(df):
    return Counter(tuple(str(x) for x in r) for r in df.collect())


def test_refresh_keeps_every_record(spark, small_dir):
    df = ledger.gl_ledger_refresh(spark, small_dir)
    recs = ledger.read_gl_family(spark, small_dir)
    assert df.count() == recs.count()
    assert df.filter(~F.col("scd_active")).count() == 0
    assert {str(r[0]) for r in df.select("load_dts").distinct().collect()} == {"2026-01-01 00:00:00"}


ENTITIES = ["C1", "C2", "C3", "C4", "C5", "C 6%"]


def gl_deliveries(spark):
    """Made-up GL files: four deliveries for each of six entities, later ones repeating and restating earlier rows."""
    files, ledgers = [], []
    for e, entity in enumerate(ENTITIES):
        for k in range(4):
            path = f"/landing/finance/{entity}/GL_{k}.csv"
            amounts = [(acct, month, 2023 + acct % 2, 100 * acct + (k if (acct + month + e) % 3 == 0 else 0))
                       for acct in range(1, 6) for month in range(1, 3 + k)]
            amounts += [(1, 1, 2023 + 1, 500 + k // 2)] * 2
            lines = [f"{a},name {a},{m},{y},{v},src" for a, m, y, v in amounts] + [f"7,odd year,1,none,{k // 3},src"]
            files.append((path, f"2024-0{k + 1}-10 08:00:00"))
            ledgers.append((path, "gl_account_number,gl_account_name,gl_month,gl_year,gl_amount,gl_src\n" + "\n".join(lines)))
    return snapshot(spark, files, [], [], [], ledgers)


def only(inp, *deliveries):
    """The snapshot with only the numbered deliveries of every entity in its folder listing."""
    names = [f"GL_{k}.csv" for k in deliveries]
    return inp.with_tables(landing_files=inp.landing_files.filter(F.col("file_name").isin(names)))


def history(df):
    return rows(df.select(*ledger.target(ledger.GL).columns))


def test_compaction_and_clustering_keep_rows(spark):
    t, table = ledger.target(ledger.GL), work_dir(spark, "gl-upkeep")
    before = rows(ledger.load_ledger(spark, gl_deliveries(spark), ledger.GL, table))
    assert len(data_files(spark, table)) > 4
    assert rows(ledger.compact_table(spark, table, t.schema, 4)) == before and len(data_files(spark, table)) <= 4
    assert rows(ledger.cluster_table(spark, table, t.schema, ledger.LOOKUP_COLUMNS, n_files=3)) == before
    ranges = []
    for f in data_files(spark, table):
        tab = pq.read_table(local_path(f), columns=ledger.LOOKUP_COLUMNS).to_pylist()
        keys = [tuple(-1 if r[c] is None else r[c] for c in ledger.LOOKUP_COLUMNS) for r in tab]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_loads_after_a_rewrite_keep_all_rows_and_the_layout(spark):
    inp, t, table = gl_deliveries(spark), ledger.target(ledger.GL), work_dir(spark, "gl-rewritten")
    ledger.load_ledger(spark, only(inp, 0, 1), ledger.GL, table)
    ledger.cluster_table(spark, table, t.schema, ledger.LOOKUP_COLUMNS, n_files=2)
    one_entity = inp.with_tables(landing_files=only(inp, 2).landing_files.filter(F.col("path").contains("/C3/")))
    ledger.load_ledger(spark, one_entity, ledger.GL, table)
    assert len(data_files(spark, table)) == 2
    again = ledger.load_ledger(spark, inp, ledger.GL, table)
    assert history(again) == history(ledger.gl_ledger_load(spark, inp)) == history(ledger.gl_load_after_rewrite(spark, inp))


@pytest.mark.parametrize("parts", [[[3], [1], [0, 2]], [[0, 1], [3], [2]], [[2], [0, 1, 3]]])
def test_any_order_and_split_gives_the_history_of_one_load(spark, parts):
    inp, table = gl_deliveries(spark), work_dir(spark, "gl-late")
    for deliveries in parts:
        stored = ledger.load_ledger(spark, only(inp, *deliveries), ledger.GL, table)
    assert history(stored) == history(ledger.gl_ledger_load(spark, inp))


@pytest.mark.parametrize("step", ["append_log", "_replace", "replace_partitions"])
def test_a_load_that_broke_off_is_completed_by_the_next(spark, monkeypatch, step):
    inp, table = gl_deliveries(spark), work_dir(spark, "gl-broken")
    ledger.load_ledger(spark, only(inp, 0, 1), ledger.GL, table)

    def fail(*args, **options):
        if step == "replace_partitions":
            # The executors finish one partition's files, then the job dies.
            done = args[1].filter(F.col("Entity") == "C2")
            replace_partitions(args[0], done, *args[2:])
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(loads, step, fail)
        with pytest.raises(RuntimeError, match="made up"):
            ledger.load_ledger(spark, only(inp, 2), ledger.GL, table)
    assert history(ledger.load_ledger(spark, inp, ledger.GL, table)) == history(ledger.gl_ledger_load(spark, inp))


def test_withdrawn_deliveries_leave_no_trace(spark):
    inp, t, table = gl_deliveries(spark), ledger.target(ledger.GL), work_dir(spark, "gl-withdrawn")
    ledger.load_ledger(spark, inp, ledger.GL, table)
    wrong = inp.landing_files.filter(F.col("file_name") == "GL_1.csv")
    for _ in range(2):
        stored = loads.withdraw(spark, t, table, wrong)
        assert history(stored) == history(ledger.gl_ledger_load(spark, only(inp, 0, 2, 3)))
    assert history(ledger.load_ledger(spark, inp, ledger.GL, table)) == history(ledger.gl_ledger_load(spark, inp))
    of_one = inp.landing_files.filter(F.col("path").contains("/C 6%/"))
    left = inp.with_tables(landing_files=inp.landing_files.filter(~F.col("path").contains("/C 6%/")))
    assert history(loads.withdraw(spark, t, table, of_one)) == history(ledger.gl_ledger_load(spark, left))
