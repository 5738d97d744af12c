"""Ledger audits on built CSV deliveries with odd values (all values made up for the test)."""

from __future__ import annotations

from finsheets.plans import ledger
from sheets_builder import snapshot

ROOT = "/landing/finance/C0300"
GL1 = ("gl_account_number,gl_account_name,gl_month,gl_year,gl_amount,gl_src\n"
       "1000,Cash,1,2024,10.5,ACT\n"
       "1000,Cash,01,2024,10.5,ACT\n"
       "1100,Stock,13,2024,1,ACT\n"
       "x12,Bad,2,2024,\"1,234.5\",ACT\n"
       "1200,Ok, 3 ,2024, -2e3 ,ADJ\n")
GL2 = ("gl_account_number,gl_month,gl_year,gl_account_name,gl_amount,gl_src\n"
       "1000,1,2024,Cash,11,ACT\n")
PS1 = ("ps_account,ps_product,ps_plant,ps_month,ps_year,ps_amount,ps_src\n"
       "5100,P1,PL01,1,2024,5,ACT\n"
       "5100,P1,PL02,1,2024,6,ACT\n"
       "5100,P1,,1,2024,7,ACT\n"
       "5200,P2,PL01,1,2024,8,ACT\n")


def ledger_snapshot(spark):
    files = [(f"{ROOT}/GL_20240101_a.csv", "2024-02-01 10:00:00"), (f"{ROOT}/GL_20240201_b.csv", "2024-03-01 10:00:00"),
             (f"{ROOT}/PS_20240101_a.csv", "2024-02-01 11:00:00")]
    texts = [(files[0][0], GL1), (files[1][0], GL2), (files[2][0], PS1)]
    return snapshot(spark, files, [], [], [], texts)


def test_cast_errors(spark):
    inp = ledger_snapshot(spark)
    got = {(r.path.rsplit("/", 1)[-1], r.record_no, r.column, r.reason)
           for r in ledger.ledger_cast_errors(spark, inp).collect()}
    assert got == {("GL_20240101_a.csv", 3, "gl_month", "month out of range"),
                   ("GL_20240101_a.csv", 4, "gl_account_number", "not a number"),
                   ("GL_20240101_a.csv", 4, "gl_amount", "not a number")}


def with_inputs(fn, spark, inp):
    return fn(spark, inp).collect()


def test_header_mismatch_and_family_by_name(spark):
    inp = ledger_snapshot(spark)
    got = with_inputs(ledger.csv_header_mismatch, spark, inp)
    assert [(r.path.rsplit("/", 1)[-1], r.family, r.same_names) for r in got] == [("GL_20240201_b.csv", "gl", True)]
    fam = with_inputs(ledger.read_gl_family, spark, inp)
    assert {(r.gl_account_number, r.gl_account_name, r.gl_amount) for r in fam if r.path.endswith("_b.csv")} == \
        {("1000", "Cash", "11")}


def test_multi_plant_keys_and_month_texts(spark):
    inp = ledger_snapshot(spark)
    plants = with_inputs(ledger.ps_multi_plant_keys, spark, inp)
    assert [(r.ps_account, r.plants, r.n_records) for r in plants] == [("5100", ["PL01", "PL02"], 3)]
    months = with_inputs(ledger.ledger_month_format_conflicts, spark, inp)
    assert [(r.gl_account_number, r.month, r.month_texts) for r in months] == [("1000", 1, ["01", "1"])]


def test_gl_history_on_built_files(spark):
    inp = ledger_snapshot(spark)
    h = ledger.in_memory_history(ledger.target(ledger.GL), ledger.ledger_batch(inp, ledger.GL),
                                 ledger.ledger_deliveries(inp, ledger.GL)).history.collect()
    cash = sorted((r.gl_month, r.gl_amount, r.scd_active, str(r.scd_end)) for r in h if r.gl_account_number == 1000)
    # Month "1" and "01" are different raw keys; the later delivery supersedes only key "1".
    assert cash == [(1, 10.5, False, "2024-03-01 10:00:00"), (1, 10.5, True, "9999-12-31 00:00:00"),
                    (1, 11.0, True, "9999-12-31 00:00:00")]
    bad = [r for r in h if r.gl_account_name == "Bad"][0]
    assert bad.gl_account_number is None and bad.gl_amount is None
    ok = [r for r in h if r.gl_account_name == "Ok"][0]
    assert ok.gl_month == 3 and ok.gl_amount == -2000.0 and str(ok.scd_start) == "2024-03-01 00:00:00"
    assert [r for r in h if r.gl_month == 13][0].scd_start is None
