"""Small operators: positional naming, cleaning rules, unions, stamping and catalog tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from finsheets.operators.clean import cast_columns, drop_unnamed, fill_amounts, select_rename
from finsheets.operators.history import stamp_versions
from finsheets.operators.reshape import attach_cell_text, union_all, unpivot_periods
from finsheets.session import work_dir
from finsheets.store import append_table, create_table, insert_columns, scan_table, staged_view
from sheets_builder import CELLS, n, row, t


def rows_df(spark):
    data = [("p", "S", 6, row(None, n(1), t("North"), t("Sales"))),
            ("p", "S", 7, row(None, n(0), t("North"), n(0))),
            ("p", "S", 8, row(None, None, t("South"), t("0"))),
            ("p", "S", 2, row(t("Year 2025")))]
    return spark.createDataFrame(data, f"path string, sheet string, row_no int, cells {CELLS}")


def test_unpivot_keeps_nulls_and_fill(spark):
    df = spark.createDataFrame([("a", 1.0, None)], "id string, Jan double, Feb double")
    long = unpivot_periods(df, ["id"], ["Jan", "Feb"])
    assert long.count() == 2 and long.filter(F.col("Amount").isNull()).count() == 1
    assert fill_amounts(long, ["Amount"]).filter(F.col("Amount") == 0).count() == 1


def test_attach_cell_per_sheet(spark):
    rows = rows_df(spark)
    out = attach_cell_text(rows.filter("row_no > 5"), rows, 2, 1, "title")
    assert {r.title for r in out.collect()} == {"Year 2025"}


def test_select_rename_and_unnamed(spark):
    df = spark.createDataFrame([(1, "x", 2)], "`ID` int, `R1 - Group Total` string, `_c3` int")
    assert select_rename(df, {"ID": "gl_account_number", "R1 - Group Total": "amount"}).columns == \
        ["gl_account_number", "amount"]
    assert drop_unnamed(df).columns == ["ID", "R1 - Group Total"]


def test_cast_on_error_null(spark):
    df = spark.createDataFrame([("12",), ("1,5",)], "v string")
    assert [r.v for r in cast_columns(df, {"v": "int"}, on_error="null").collect()] == [12, None]


def test_union_and_stamp(spark):
    a = spark.createDataFrame([(1,)], "x int")
    assert union_all([a, a]).count() == 2
    assert union_all([], schema="x int", spark=spark).count() == 0
    s = stamp_versions(a, "2024-01-01 00:00:00", with_load_dts=True).first()
    assert s.scd_active and str(s.scd_end) == "9999-12-31 00:00:00" and str(s.load_dts) == "2024-01-01 00:00:00"


def test_catalog_table_helpers(spark):
    loc = work_dir(spark, "catalog-table")
    df = spark.createDataFrame([("C1", 1, 2.5)], "Entity string, month int, amount double")
    create_table(spark, "finsheets_test_t", df.schema, loc, comment="test's table", replace=True)
    insert_columns(spark, df, "finsheets_test_t", ["Entity", "month", "amount"])
    append_table(df, "finsheets_test_t")
    assert scan_table(spark, "finsheets_test_t").count() == 2
    with staged_view(df, "finsheets_test_v"):
        assert spark.sql("SELECT count(*) FROM finsheets_test_v").first()[0] == 1
    assert not spark.catalog.tableExists("finsheets_test_v")
    spark.sql("DROP TABLE finsheets_test_t")
