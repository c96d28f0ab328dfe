"""Temporal joins: forward returns, shifted ratios and point-in-time firm records.

Both sides of every join come directly from a shuffle, which adaptive query execution (AQE)
requires to split a skewed key across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.columns import NEXT_RETURN_COL, RETURN_COL, SECURITY_KEYS
from factorloom.frames import aggregate_for_skew_join, union_by_name
from factorloom.functions.calendar import (
    date_month_index,
    month_index,
    month_start_before,
)
from factorloom.functions.values import array, finite_or_null, quoted, text
from factorloom.operators.cleaning import drop_missing_identifiers

RATIO_SHIFT_MONTHS = 4


def with_forward_returns(panel: DataFrame, horizons: Mapping[str, int]) -> DataFrame:
    """Add a column for each horizon: the same security's return that many calendar months later.

    The return is null if the security has no row or multiple rows in the target month.
    All horizons are aggregated on the narrow side, so the panel is joined only once. A shuffle
    hash join is used because sorting the wide rows would spill them all to disk.
    """
    join_keys = [*SECURITY_KEYS, "seen_from"]
    forward_returns = (
        drop_missing_identifiers(panel)
        .withColumn("horizon", F.explode(F.lit(sorted(set(horizons.values())))))
        .withColumn("seen_from", F.expr(f"{month_index()} - horizon"))
    )
    label_exprs = [
        f"""if(count_if(horizon = {months}) = 1,
            max(if(horizon = {months}, {finite_or_null(RETURN_COL)}, NULL)), NULL) AS {quoted(name)}"""
        for name, months in horizons.items()
    ]
    keyed_panel = panel.withColumn("seen_from", F.expr(month_index()))
    joined = keyed_panel.join(
        aggregate_for_skew_join(forward_returns, join_keys, label_exprs).hint(
            "shuffle_hash"
        ),
        join_keys,
        "left",
    )
    return joined.selectExpr(*map(quoted, [*panel.columns, *horizons]))


def with_next_return(panel: DataFrame, horizon: int = 1) -> DataFrame:
    """Add the label `stock_ret_t1`; at horizon 0 it is the row's own return."""
    if horizon == 0:
        return panel.withColumn(NEXT_RETURN_COL, F.expr(finite_or_null(RETURN_COL)))
    return with_forward_returns(panel, {NEXT_RETURN_COL: horizon})


def lead_name(ratio: str, months: int = RATIO_SHIFT_MONTHS) -> str:
    """Return the name of a ratio's shifted column."""
    return f"{ratio}_lead{months}"


def _lead_aliases(ratios: Sequence[str], months: int) -> list[str]:
    return [
        f"{quoted(ratio)} AS {quoted(lead_name(ratio, months))}" for ratio in ratios
    ]


def _skew_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames whose keys may be skewed on either side.

    AQE cannot split the right side of a left join. To use an inner join instead, the narrow right
    side is padded with one row of nulls for each unmatched key.
    """
    key = F.struct(*join_keys).alias("matched_on")
    right_df = right_df.dropna(subset=join_keys)
    unmatched_keys = (
        union_by_name(
            [left_df.select(key), right_df.select(key, F.lit(True).alias("is_offered"))]
        )
        .groupBy("matched_on")
        .agg(F.count("is_offered").alias("matches"))
        .filter("matches = 0")
    )
    padded_df = union_by_name(
        [right_df.select(key, "*").drop(*join_keys), unmatched_keys.drop("matches")]
    )
    return left_df.select("*", key).join(padded_df.hint("merge"), "matched_on")


def with_shifted_ratios(
    panel: DataFrame,
    ratios: Sequence[str],
    months: int = RATIO_SHIFT_MONTHS,
    align_month_end: bool = False,
) -> DataFrame:
    """Add `<ratio>_lead4` from each row of the same id whose `char_eom` + 4 months is `ret_eom`.

    The values are therefore lagged; `with_future_ratios` looks ahead. The shift preserves the day
    of the month, so February 28 does not match June 30 unless `align_month_end` is set.
    """
    shifted_date = f"add_months(char_eom, {months})"
    join_date = f"last_day({shifted_date})" if align_month_end else shifted_date
    lagged_ratios = panel.selectExpr(
        "id", f"{join_date} AS ret_eom", *_lead_aliases(ratios, months)
    )
    joined = _skew_safe_left_join(panel, lagged_ratios, ["id", "ret_eom"])
    return joined.selectExpr(*map(quoted, [*panel.columns, *lagged_ratios.columns[2:]]))


def with_future_ratios(
    panel: DataFrame, ratios: Sequence[str], months: int = RATIO_SHIFT_MONTHS
) -> DataFrame:
    """Add `label_date` and `<ratio>_lead4` as of 4 calendar months after the return month."""
    future_ratios = panel.selectExpr(
        "id",
        f"{date_month_index('char_eom')} - {months} AS seen_from",
        "char_eom AS label_date",
        *_lead_aliases(ratios, months),
    )
    keyed_panel = panel.withColumn("seen_from", F.expr(date_month_index("ret_eom")))
    joined = _skew_safe_left_join(keyed_panel, future_ratios, ["id", "seen_from"])
    return joined.selectExpr(*map(quoted, [*panel.columns, *future_ratios.columns[2:]]))


def with_ratio_targets(
    panel: DataFrame, ratios: Sequence[str], months: int = RATIO_SHIFT_MONTHS
) -> DataFrame:
    """Add the labels of `with_future_ratios`, averaging multiple matches to avoid join fan-out."""
    origin_month_expr = f"{date_month_index('char_eom')} - {months} AS seen_from"
    mean_exprs = [
        f"avg({finite_or_null(quoted(ratio))}) AS {quoted(lead_name(ratio, months))}"
        for ratio in ratios
    ]
    future_ratios = aggregate_for_skew_join(
        panel.selectExpr("*", origin_month_expr), ["id", "seen_from"], mean_exprs
    )
    keyed_panel = panel.withColumn("seen_from", F.expr(date_month_index("ret_eom")))
    return keyed_panel.join(future_ratios, ["id", "seen_from"], "left").drop(
        "seen_from"
    )


def unpivot_ratios(
    wide_df: DataFrame, ratios: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ratio columns into `ratio`, the row's `own_value` and the shifted `lead4`."""
    entries = array(
        f"struct({text(ratio)}, {finite_or_null(quoted(ratio))}, {finite_or_null(quoted(lead_name(ratio)))})"
        for ratio in ratios
    )
    typed_entries = f"CAST({entries} AS array<struct<ratio string, own_value double, lead4 double>>)"
    return wide_df.selectExpr(*passthrough_cols, f"inline({typed_entries})")


def with_month_start_matches(df: DataFrame) -> DataFrame:
    """Count each row's same-id matches on `rolled_date`, the month start before its `date`.

    A date after the first of a month rolls back within that month, flagged by `same_month`. This is
    why turnover is joined on calendar month rather than on date.
    """
    join_keys = ["id", "rolled_date"]
    id_dates = df.select("id", "date")
    return (
        id_dates.withColumn("rolled_date", F.expr(month_start_before("date")))
        .join(
            aggregate_for_skew_join(
                id_dates.toDF(*join_keys), join_keys, ["count(*) AS matches"]
            ),
            join_keys,
            "left",
        )
        .selectExpr(
            "id",
            "date",
            "rolled_date",
            "rolled_date = trunc(date, 'month') AS same_month",
            "coalesce(matches, 0) AS matched_rows",
        )
    )


def with_firm_links(panel: DataFrame, links: DataFrame) -> DataFrame:
    """Add `link_id`, `cik` and `firm_name` of the issuer's latest link on or before `date`.

    Both sides are first reduced to one row per issuer and day, so the forward-fill window is
    bounded by the number of dates regardless of how many rows or links an issuer has. The resulting
    timeline is the build side of a shuffle hash join, which avoids sorting the panel's wide rows.
    """
    join_keys = ["gvkey", "date"]
    link_changes = links.filter("valid_from IS NOT NULL").selectExpr(
        "gvkey", "valid_from AS date", "struct(link_id, cik, firm_name) AS link"
    )
    latest_link = F.last("link", ignorenulls=True).over(
        Window.partitionBy("gvkey").orderBy("date")
    )
    timeline = (
        union_by_name(
            [link_changes, panel.select(*join_keys).filter("gvkey IS NOT NULL")]
        )
        .groupBy(*join_keys)
        .agg(F.max("link").alias("link"))
        .withColumn("link", latest_link)
    )
    return panel.join(timeline.hint("shuffle_hash"), join_keys, "left").selectExpr(
        *map(quoted, panel.columns), "link.*"
    )
