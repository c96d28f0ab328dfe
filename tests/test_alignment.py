"""Tests for temporal joins."""

import gzip
from datetime import date

from factorloom.frames import create_small_df
from factorloom.operators import alignment
from tests.support import month_keys, make_panel, panel_row, collect_sorted_tuples


def test_next_return_is_null_when_next_month_is_missing(spark):
    returns = {201511: 1.0, 201512: 2.0, 201601: 3.0, 201603: 4.0}
    panel_df = make_panel(
        spark,
        [panel_row(1, month, stock_ret=value) for month, value in returns.items()],
    )
    labeled_df = alignment.with_next_return(panel_df)
    assert collect_sorted_tuples(labeled_df, "stock_ret", "stock_ret_t1") == [
        (1, 2),
        (2, 3),
        (3, None),
        (4, None),
    ]


def test_shifted_ratios_are_lagged_and_preserve_day_of_month(spark):
    panel_df = make_panel(
        spark,
        [panel_row(1, m, gp_at=m % 100) for m in month_keys(2015, 2015, range(2, 8))],
        "gp_at",
    )

    def collect_matches(joined_df):
        return collect_sorted_tuples(
            joined_df.dropna(subset="gp_at_lead4"), "month", "gp_at_lead4"
        )

    assert collect_matches(alignment.with_shifted_ratios(panel_df, ["gp_at"])) == [
        (5, 2),
        (7, 4),
    ]
    assert collect_matches(
        alignment.with_shifted_ratios(panel_df, ["gp_at"], align_month_end=True)
    ) == [(5, 2), (6, 3), (7, 4)]
    assert (
        collect_matches(
            alignment.with_future_ratios(panel_df.union(panel_df), ["gp_at"])
        )
        == [(2, 7)] * 4
    )
    assert (
        collect_matches(
            alignment.with_ratio_targets(panel_df.union(panel_df), ["gp_at"])
        )
        == [(2, 7)] * 2
    )


def test_as_of_join_picks_latest_link_then_highest_link_id(spark):
    links_df = create_small_df(
        spark,
        [
            (1, 1, 11, "First", date(2020, 2, 1)),
            (2, 1, None, None, date(2020, 2, 1)),
            (2, 1, None, None, date(2020, 2, 1)),
            (0, 1, 33, "Third", date(2020, 3, 2)),
            (9, 1, 99, "Undated", None),
        ],
        "link_id long, gvkey long, cik long, firm_name string, valid_from date",
    )
    rows = [panel_row(1, 202000 + month) for month in (1, 2, 3, 4)] + [
        panel_row(1, 202005, gvkey=None)
    ]
    linked_df = alignment.with_firm_links(make_panel(spark, rows), links_df)
    assert collect_sorted_tuples(linked_df, "month", "link_id", "cik") == [
        (1, None, None),
        (2, 2, None),
        (3, 2, None),
        (4, 0, 33),
        (5, None, None),
    ]
