"""Tests for applying deliveries to a stored panel by partition overwrite or upsert."""

from datetime import datetime

import pytest

from factorloom.columns import CORE_SCHEMA, DELIVERY_SCHEMA
from factorloom.jobs import maintenance
from tests.support import INF, panel_row, make_dataframe, collect_sorted_tuples


def make_delivery(spark, delivery_no, month, returns, day=1):
    rows = (
        panel_row(security_id, 202000 + month, stock_ret=value, year="n/a", month="12")
        | {
            "row_id": 100 * delivery_no + security_id,
            "delivery_no": delivery_no,
            "folder_year": 2020,
            "folder_month": month,
            "revised_at": datetime(2021, 1, day),
        }
        for security_id, value in returns.items()
    )
    return make_dataframe(spark, rows, DELIVERY_SCHEMA)


@pytest.fixture
def dataset(spark, tmp_path):
    keys = [(1, 202001), (1, 202002), (1, 202002), (2, 202002), (2, 202002)]
    rows = [panel_row(*key, stock_ret=0.0) for key in keys]
    maintenance.store_core_panel(
        make_dataframe(spark, rows, CORE_SCHEMA), str(tmp_path)
    )
    january_files = set(tmp_path.glob("year=2020/month=1/*"))
    yield str(tmp_path)
    assert january_files and set(tmp_path.glob("year=2020/month=1/*")) == january_files


def test_latest_delivery_overwrites_partition_regardless_of_arrival_order(
    spark, dataset
):
    older_df = make_delivery(spark, 1, 2, {1: 0.1, 2: 0.1}).union(
        make_delivery(spark, 2, 3, {7: 0.2})
    )
    maintenance.replace_months(make_delivery(spark, 3, 2, {1: INF}), dataset)
    stored_df = maintenance.replace_months(older_df, dataset)
    assert collect_sorted_tuples(
        stored_df, "month", "id", "stock_ret", "delivery_no"
    ) == [
        (1, 1, 0.0, None),
        (2, 1, None, 3),
        (3, 7, 0.2, 2),
    ]


def test_upsert_keeps_latest_revision_and_is_idempotent(spark, dataset):
    latest_df = make_delivery(spark, 1, 2, {1: None, 3: 0.3}, day=9)
    expected = [
        (1, 1, 0.0, "original"),
        (2, 1, None, "updated"),
        (2, 2, 0.0, "original"),
        (2, 2, 0.0, "original"),
        (2, 3, 0.3, "inserted"),
    ]
    for delivery_df in (
        latest_df,
        make_delivery(spark, 2, 2, {1: 0.5, 3: 0.5}, day=2),
        latest_df,
    ):
        stored_df = maintenance.upsert_rows(delivery_df, dataset)
        assert (
            collect_sorted_tuples(stored_df, "month", "id", "stock_ret", "origin")
            == expected
        )
