"""Physical plan tests for scan pruning, shuffle counts and skew join handling."""

import re

import pytest

from factorloom.columns import CORE_COLUMNS, CORE_FACTORS
from factorloom.operators import alignment, exposures, revisions
from factorloom.operators.splits import MonthWindow
from factorloom.plans import portfolios, screening
from factorloom.sources.months import (
    month_partition_filter,
    replace_exports,
    store_months,
)
from factorloom.sources.storage import checkpoint
from tests.support import final_plan, month_keys, make_panel, panel_row


def executed_plan(df):
    return final_plan(df).partition("== Initial Plan ==")[0]


def test_month_filters_prune_partitions_and_columns(spark, tmp_path):
    stored_df = store_months(
        make_panel(spark, [panel_row(1, m) for m in month_keys(2019, 2020, (1, 2, 3))]),
        str(tmp_path),
    )
    for filtered_df in (
        MonthWindow(201903, 202001).rows(stored_df),
        stored_df.filter(month_partition_filter([201903, 202001])),
    ):
        plan = executed_plan(filtered_df.select("id"))
        assert filtered_df.count() == 2
        assert "Filter (" not in plan and "ReadSchema: struct<id:bigint>" in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (screening.mean_abs_correlation, 2),
    ],
)
def test_chained_transforms_share_one_input_shuffle(spark, tiny_data, query, shuffles):
    plan = executed_plan(query(spark, tiny_data))
    assert (
        len(re.findall(r"Exchange (?:\w+partitioning|shufflepartitionid)", plan))
        == shuffles
    )
    assert plan.count("InArrow") == 1


def test_top_n_portfolio_applies_partial_limit_before_shuffle(spark, tiny_data):
    plan = executed_plan(portfolios.top_n_portfolio(spark, tiny_data))
    assert len(re.findall("WindowGroupLimit.*Partial", plan)) == 2


def test_exposures_never_broadcast_the_standardized_panel(spark, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(final_plan(df))
        return df

    monkeypatch.setattr(exposures, "checkpoint", capture_plan)
    panel = make_panel(spark, [panel_row(i, 202001, x=i) for i in range(4)], "x")
    holdings = panel.selectExpr(
        "*", "'m' AS model", "if(id < 2, 'short', 'long') AS leg"
    )
    assert (
        exposures.leg_exposures(holdings, panel, ["m"], ["x"]).first().net_exposure > 0
    )
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_labels_are_joined_without_sorting_the_panel(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    panel = make_panel(
        spark, [panel_row(1, month, stock_ret=0.1) for month in (202001, 202002)]
    )
    plan = executed_plan(alignment.with_next_return(panel))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_new_export_is_stored_without_rewriting_existing_exports(spark, tmp_path):
    def ingest(name):
        export_df = make_panel(spark, [panel_row(1, 202001)]).selectExpr(
            "*", f"'{name}' AS export_name"
        )
        replace_exports(
            export_df, str(tmp_path / "panel"), export_df.select("export_name")
        )
        return set(tmp_path.glob("panel/year=*/*/*.parquet"))

    assert ingest("a") < ingest("b")
    ingest("b")
    stored_df = spark.read.parquet(str(tmp_path / "panel"))
    assert sorted(row.export_name for row in stored_df.collect()) == ["a", "b"]


def apply_revisions(panel):
    stored_df = panel.selectExpr(
        *CORE_COLUMNS,
        "'original' AS origin",
        "timestamp(NULL) AS revised_at",
        "0L AS row_id",
    )
    updates_df = stored_df.selectExpr(
        "*", "year AS folder_year", "month AS folder_month"
    ).filter("id % 5 = 1")
    return revisions.merge_revisions(stored_df, updates_df, CORE_COLUMNS)


def link(panel):
    links = panel.selectExpr(
        "id AS link_id", "gvkey", "id AS cik", "iid AS firm_name", "date AS valid_from"
    )
    return alignment.with_firm_links(panel, links)


@pytest.mark.parametrize(
    ("join", "matched"),
    [
        (alignment.with_next_return, "stock_ret_t1"),
        (
            lambda panel: alignment.with_forward_returns(panel, {"soon": 1, "late": 4}),
            "late",
        ),
        (lambda panel: alignment.with_shifted_ratios(panel, ["gp_at"]), "gp_at_lead4"),
        (lambda panel: alignment.with_future_ratios(panel, ["gp_at"]), "gp_at_lead4"),
        (lambda panel: alignment.with_ratio_targets(panel, ["gp_at"]), "gp_at_lead4"),
        (link, "cik"),
        (apply_revisions, "nullif(origin, 'original')"),
    ],
    ids=[
        "next_return",
        "horizons",
        "shifted",
        "future",
        "targets",
        "links",
        "revisions",
    ],
)
def test_skew_join_splits_key_skewed_on_both_sides(spark, configure, join, matched):
    """Security 0 is the skewed key, with a third of the rows in two months four months apart."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 1.5)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    month_expr = "int(if(id < 400, 1 + 4 * (id % 2), 1 + id % 5))"
    panel = (
        spark.range(1_200)
        .repartition(6)
        .selectExpr(
            *(f"if(id < 400, 0, id DIV 5) AS {name}" for name in ("id", "gvkey")),
            *(
                f"make_date(2020, {month_expr}, 20) AS {name}"
                for name in ("date", "ret_eom", "char_date", "char_eom")
            ),
            *(
                f"sin(id + {offset}) AS {name}"
                for offset, name in enumerate(("stock_ret", *CORE_FACTORS))
            ),
            "'01' AS iid",
            "'XAA' AS excntry",
            "2020 AS year",
            f"{month_expr} AS month",
        )
    )
    joined_df = join(checkpoint(panel))
    assert "skew=true" in executed_plan(joined_df)
    assert joined_df.filter(f"{matched} IS NOT NULL").count() >= 160
