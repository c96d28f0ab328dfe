"""Tests for CSV ingestion and monthly cleaning. The malformed lines and values are synthetic."""

from datetime import date

import pytest

from factorloom.columns import PANEL_SCHEMA
from factorloom.frames import create_small_df
from factorloom.functions.calendar import month_start_before
from factorloom.operators import cleaning
from factorloom.plans.ingest import project_by_list
from factorloom.plans.ingest_sql import CSV_REJECT_REPORT, CSV_TO_PARQUET
from factorloom.sources.tables import read_table
from tests.support import INF, NAN, make_panel, panel_row, collect_sorted_tuples

RAW_DDL = "gvkey int, iid string, excntry string, stock_ret double, me double"


def make_csv_line(**fields):
    record = {"id": "1", "year": "2024", "month": "7"} | fields
    return ",".join(record.get(name, "") for name in PANEL_SCHEMA.names)


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (
            month_start_before,
            {"2015-03-01": date(2015, 2, 1), "2015-03-31": date(2015, 3, 1)},
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, reader, cases):
    fields_df = create_small_df(spark, [(text,) for text in cases], "field string")
    assert dict(fields_df.selectExpr("field", reader("field")).collect()) == cases


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("ret_12_1", "winsorize_clip"),
        ("me", "none"),
    ],
)
def test_column_name_determines_cleaning_rule(name, expected):
    assert cleaning.get_cleaning_rule(name) == expected


def test_project_by_list_selects_only_listed_factors(spark, tmp_path):
    panel_df = make_panel(
        spark, [panel_row(1, 202001, a=1.0, b=2.0, c=INF)], "a", "b", "c"
    )
    factor_list_df = create_small_df(
        spark, [(" c ",), ("a",), ("a",), ("B",), ("id",), (None,)], "variable string"
    )
    panel_df.write.parquet(str(tmp_path / "stock_panel.parquet"))
    factor_list_df.write.parquet(str(tmp_path / "ratio_list.parquet"))
    assert collect_sorted_tuples(project_by_list(spark, str(tmp_path))) == [
        (1, 2020, 1, date(2019, 12, 31), 1.0, None)
    ]


def test_quantiles_include_rows_missing_returns_but_exclude_rows_missing_identifiers(
    spark,
):
    rows = [
        panel_row(1, 202001, stock_ret=-2.0, gp_at=0.0, me=INF),
        panel_row(2, 202001, stock_ret=9.0, gp_at=2000.0, me=7.0),
        panel_row(3, 202001, stock_ret=NAN, gp_at=100.0),
        panel_row(4, 202001, stock_ret=0.0, gp_at=-1e9, iid=None),
    ]
    cleaned_df = cleaning.clean(make_panel(spark, rows, "gp_at", "me"), ["gp_at", "me"])
    assert collect_sorted_tuples(cleaned_df, "id", "stock_ret", "gp_at", "me") == [
        (1, -1, 2, None),
        (2, 3, 1962, 7),
    ]
