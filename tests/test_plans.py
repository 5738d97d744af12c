"""Plan shape: pushed filters, no Python after the scan, no nested-loop joins, one scan per family."""

from __future__ import annotations

import pytest

from finsheets.plans import analysis, ledger, statement
from finsheets.plans.loads import in_memory_history


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statement_facts_plan(spark, small_dir):
    p = plan(statement.statement_facts(spark, small_dir))
    assert "BroadcastHashJoin" in p
    assert "NestedLoop" not in p
    assert "Python" not in p and "ArrowEval" not in p
    assert "PushedFilters" in p


def test_csv_family_scans_ledger_files_once(spark, small_dir):
    p = plan(ledger.read_gl_family(spark, small_dir))
    assert p.count("ledger_files.parquet") == 1
    assert "Python" not in p


@pytest.mark.parametrize("job", [statement.restatement_changes, statement.duplicate_keys_in_delivery], ids=lambda job: job.__name__)
def test_rows_are_compared_before_they_are_unpivoted(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert p.index("Generate ") < p.index("Window ")


def test_ledger_versions_are_compared_without_joining_them(spark, small_dir):
    assert "Join" not in plan(ledger.ledger_next_version_time(spark, small_dir)).split("Window ")[0]


def test_hashes_of_a_line_follow_each_other(spark, small_dir):
    p = plan(statement.statement_hashes(spark, small_dir))
    assert p.index("Generate ") < p.index("Sort [Line_No")


def test_group_statement_computes_the_histories_once(spark, small_dir):
    assert "sheet_rows.parquet" not in plan(analysis.group_statement(spark, small_dir))


def test_currency_effect_sends_months_to_the_amounts(spark, small_dir):
    p = analysis.currency_effect(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    outermost = next(line for line in p.splitlines() if "Join Inner" in line)
    assert "rightHint=(strategy=broadcast)" in outermost
