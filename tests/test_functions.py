"""Column helpers: cell addressing, names, hashes and number parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from finsheets.functions.cells import column_letters, column_number, parse_range
from finsheets.functions.hashing import fixed_decimals, four_digit_year, hash_key
from finsheets.functions.names import (delivery_date, first_four_digits, parent_folder, period_start,
                                       strip_trailing_digits, year_from_name, year_from_title)
from finsheets.operators.clean import parse_double, parse_int


def test_column_letters_round_trip():
    assert column_number("A") == 1
    assert column_number("AK") == 37
    assert column_number("EP") == 146
    for n in (1, 26, 27, 52, 146, 702, 703, 16384):
        assert column_number(column_letters(n)) == n


def test_parse_range_with_quoted_sheet():
    assert parse_range("'Fin Ratio BS'!B4:EP286") == ("Fin Ratio BS", 4, 286, 2, 146)
    assert parse_range("B6:AK10") == (None, 6, 10, 2, 37)
    assert parse_range("'It''s'!A1") == ("It's", 1, 1, 1, 1)
    with pytest.raises(ValueError):
        parse_range("B:7")


def test_hash_vectors(spark):
    df = spark.createDataFrame([("1", "North", 2023, "Jan", "Sales", "100.0000")],
                               "l string, d string, y int, m string, a string, amt string")
    row = df.select(
        hash_key("l", "d", four_digit_year("y"), "m").alias("k"),
        hash_key("a", F.col("amt").cast("decimal(20,4)").cast("string")).alias("d"),
        hash_key(F.lit(None).cast("string")).alias("empty"),
    ).first()
    assert row.k == "f4d927be42d52b3005dab9d18eb22a14e20f9f4da7980883c5f2317a55e81601"
    assert row.d == "e1cf56de744df7e349444a85222e0396fd0629a8a0fe1300883f9ed7867de236"
    assert row.empty == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_fixed_decimals(spark):
    df = spark.createDataFrame([("100",), ("-0.5",), ("0",), ("0.00015",)], "v string")
    got = [r[0] for r in df.select(fixed_decimals(F.col("v").cast("decimal(20,4)"), 4)).collect()]
    assert got == ["100.0000", "-0.5000", "0.0000", "0.0002"]
    got10 = df.select(fixed_decimals(F.col("v").cast("decimal(30,10)"), 10)).first()[0]
    assert got10 == "100.0000000000"


def test_name_rules(spark):
    names = ["20240318_Data_E2023.xlsx", "20240415_Data_E2024 - Copy.xlsx", "~$20240318_Data_P2024.xlsx",
             "Exchange rate 2024 (revised).xlsx", "readme.txt"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(year_from_name("n"), first_four_digits("n"), delivery_date("n")).collect()
    assert [r[0] for r in rows] == ["2023", "2024", "2024", None, None]
    assert rows[3][1] == "2024" and rows[4][1] is None
    assert str(rows[0][2]) == "2024-03-18" and rows[2][2] is None


def test_texts(spark):
    df = spark.createDataFrame([("Selling2", "Year 2025 ", "/landing/finance/C0300/x.csv")], "a string, b string, p string")
    r = df.select(strip_trailing_digits("a"), year_from_title("b"), parent_folder("p")).first()
    assert r[0] == "Selling" and r[1] == "025" and r[2] == "C0300"


def test_period_start(spark):
    df = spark.createDataFrame([(2024, 1), (2023, 12), (2024, 13), (None, 2)], "y int, m int")
    got = [r[0] for r in df.select(period_start("y", "m")).collect()]
    assert [str(g) if g else None for g in got] == ["2024-01-01 00:00:00", "2023-12-01 00:00:00", None, None]


def test_strict_number_parsing(spark):
    vals = ["01", " 12 ", "+7", "1,234.5", "1e3", "abc", None, "NaN", "-0.5", ".5"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    rows = df.select(parse_int(F.col("v")), parse_double(F.col("v"))).collect()
    assert [r[0] for r in rows] == [1, 12, 7, None, None, None, None, None, None, None]
    assert [r[1] for r in rows] == [1.0, 12.0, 7.0, None, 1000.0, None, None, None, -0.5, 0.5]
