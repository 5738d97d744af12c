"""CSV parsing of ledger texts: quotes, escaped quotes, line breaks, CRLF and header names."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from finsheets.sources.csv import csv_fields, read_csv_family

GL_COLS = ["gl_account_number", "gl_account_name", "gl_month", "gl_year", "gl_amount", "gl_src"]


def texts(spark, items):
    return spark.createDataFrame(items, "path string, content string")


def parsed(spark, content):
    rows = csv_fields(texts(spark, [("f.csv", content)])).orderBy("record_no", "field_no").collect()
    out = {}
    for r in rows:
        out.setdefault(r.record_no, []).append(r.value)
    return [out[k] for k in sorted(out)]


def test_fixture_file(spark):
    content = ('gl_account_number,gl_account_name,gl_month,gl_year,gl_amount,gl_src\n'
               '1000,"Cash, ""petty""",1,2024,10.50,ACT\n'
               '1100,"Trade\nreceivables",12,2023,-3,ACT\n'
               '1200,Stock,02,2024,,ACT\n')
    assert parsed(spark, content) == [
        ["1000", 'Cash, "petty"', "1", "2024", "10.50", "ACT"],
        ["1100", "Trade\nreceivables", "12", "2023", "-3", "ACT"],
        ["1200", "Stock", "02", "2024", None, "ACT"],
    ]


def test_crlf_and_no_final_newline(spark):
    assert parsed(spark, 'a,b\r\n1,"x\r\ny"\r\n,2') == [["1", "x\r\ny"], [None, "2"]]


def test_quoted_empty_is_empty_text(spark):
    assert parsed(spark, 'a,b,c\n"",,x\n') == [["", None, "x"]]


def test_short_record_gives_null_for_missing_fields(spark):
    assert parsed(spark, 'a,b,c\n1\n') == [["1", None, None]]


field = st.text(alphabet=st.sampled_from(list('ab ,"\n\r1é')), min_size=0, max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(field, min_size=3, max_size=3), min_size=1, max_size=5))
def test_matches_python_csv_writer(spark, records):
    buf = io.StringIO()
    w = csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
    w.writerow(["h1", "h2", "h3"])
    for r in records:
        w.writerow(r)
    content = buf.getvalue()
    expected = [rec for rec in list(csv.reader(io.StringIO(content, newline="")))[1:] if rec != []]
    got = parsed(spark, content)
    # The python reader cannot tell "" from an empty field; compare with NULL folded to "".
    assert [[v or "" for v in r] for r in got] == [[v or "" for v in r] for r in expected]


plain = st.text(alphabet=st.sampled_from(list('ab "1é')), min_size=1, max_size=6).filter(lambda x: x[0] != '"')


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(plain, min_size=2, max_size=2), min_size=1, max_size=5))
def test_quotes_inside_unquoted_fields(spark, records):
    content = "\n".join(",".join(r) for r in [["h1", "h2"], *records])
    assert parsed(spark, content) == list(csv.reader(io.StringIO(content)))[1:]


def test_inch_marks_stay_in_their_records(spark):
    assert parsed(spark, 'name,n\n12" pipe,5\n6" rod,7\n') == [['12" pipe', "5"], ['6" rod', "7"]]


def test_one_large_file(spark):
    content = "a,b\n" + "\n".join(f"{i},x" for i in range(100_000))
    rows = read_csv_family(texts(spark, [("f", content)]), ["a", "b"])
    assert rows.selectExpr("count(*)", "sum(cast(a as bigint))").first() == (100_000, 4_999_950_000)


def test_family_by_header_name_and_check(spark):
    a = "gl_account_number,gl_account_name,gl_month,gl_year,gl_amount,gl_src\n1,A,1,2024,5,ACT\n"
    b = "gl_account_number,gl_month,gl_year,gl_account_name,gl_amount,gl_src\n2,02,2024,B,6,ADJ\n"
    got = {tuple(r) for r in read_csv_family(texts(spark, [("a", a), ("b", b)]), GL_COLS).drop("record_no").collect()}
    assert got == {("a", "1", "A", "1", "2024", "5", "ACT"), ("b", "2", "B", "02", "2024", "6", "ADJ")}
    bad = "gl_account_number,gl_name,gl_month,gl_year,gl_amount,gl_src\n3,C,1,2024,7,ACT\n"
    with pytest.raises(Exception, match="does not match"):
        read_csv_family(texts(spark, [("bad", bad)]), GL_COLS, family="gl").collect()


def test_real_files_match_python_csv(spark, small_dir):
    ledger = spark.read.parquet(f"{small_dir}/ledger_files.parquet")
    got = {(r.path, r.record_no, r.field_no, r.value) for r in csv_fields(ledger).collect()}
    want = set()
    for r in ledger.collect():
        recs = [x for x in csv.reader(io.StringIO(r.content, newline="")) if x != []]
        for i, rec in enumerate(recs[1:], 1):
            for j in range(len(recs[0])):
                v = rec[j] if j < len(rec) else None
                want.add((r.path, i, j + 1, v if v != "" else None))
    assert got == want
