"""DuckDB definitions of the factor screens."""

from collections.abc import Sequence

from factorloom.columns import CORE_FACTORS, FACTORS, RETURN_COL
from factorloom.plans.shared_sql import (
    SELECTION_ROWS,
    ROWS_WITH_RETURN,
    average_rank,
    cells,
    finite_or_null,
    with_forward_label,
    winsorized,
)

_FEATURE_MONTH = "feature, year, month"


def _rank_ic_sql(table: str, factors: Sequence[str], horizon: int = 1) -> str:
    labeled_sql = (
        with_forward_label(table, horizon)
        if horizon
        else f"(SELECT *, {finite_or_null(RETURN_COL)} AS label FROM {table})"
    )
    return f"""
        SELECT {_FEATURE_MONTH}, count(*) AS pairs, corr(a, b) AS ic
        FROM (SELECT *, {average_rank("x", _FEATURE_MONTH)} AS a,
                  {average_rank("label", _FEATURE_MONTH)} AS b
              FROM {cells(labeled_sql, factors, "year, month, label")}
              WHERE x IS NOT NULL AND label IS NOT NULL)
        GROUP BY ALL HAVING pairs >= 10 AND min(a) < max(a) AND min(b) < max(b)"""


def _rank_ic_summary_sql(table: str) -> str:
    return f"""
        WITH monthly AS ({_rank_ic_sql(table, FACTORS)})
        SELECT feature, count(*) AS ic_months, median(ic) AS median_ic,
            count(*) FILTER (round(ic, 12) > 0)
                / (SELECT count(DISTINCT (year, month)) FROM monthly) AS sign_stability
        FROM monthly GROUP BY feature"""


LOW_VARIATION_FILTER = f"""
    SELECT feature, count(*) AS months, count(*) FILTER (deviation > 1e-8) AS active_months,
        active_months / months AS active_share, active_share >= 0.6 AS kept
    FROM (SELECT {_FEATURE_MONTH}, stddev_pop(x) AS deviation
          FROM {cells(SELECTION_ROWS, FACTORS, "year, month")} GROUP BY ALL)
    GROUP BY feature"""

MEAN_ABS_CORRELATION = f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS panel_row FROM stock_panel
        QUALIFY count(*) OVER (PARTITION BY year, month) >= 3),
    clipped AS MATERIALIZED (
        SELECT panel_row, year * 100 + month AS t, list_position({list(FACTORS)}, feature) AS slot,
            {winsorized("x", _FEATURE_MONTH)} AS w
        FROM {cells("numbered", FACTORS, "panel_row, year, month")} WHERE x IS NOT NULL)
    SELECT {list(FACTORS)}[first] AS f1, {list(FACTORS)}[second] AS f2,
        count(*) AS months, avg(strength) AS mean_abs_corr
    FROM (SELECT a.slot AS first, b.slot AS second, a.t, abs(corr(a.w, b.w)) AS strength
          FROM clipped a JOIN clipped b ON a.panel_row = b.panel_row AND a.slot < b.slot
          GROUP BY ALL HAVING min(a.w) < max(a.w) AND min(b.w) < max(b.w))
    GROUP BY first, second"""

MONTHLY_RANK_IC = _rank_ic_sql("stock_panel", FACTORS)

RANK_IC_SUMMARY = _rank_ic_summary_sql("stock_panel")

RANK_IC_SCREEN = f"""
    WITH summary AS ({_rank_ic_summary_sql(SELECTION_ROWS)})
    SELECT * EXCLUDE (passes),
        if(passes,
            row_number() OVER (PARTITION BY passes ORDER BY round(median_ic, 12) DESC, feature),
            NULL)::INT AS position,
        coalesce(position <= 60, false) AS kept
    FROM (SELECT *, round(median_ic, 12) > 0 AND sign_stability >= 0.6 AS passes FROM summary)"""

RANK_IC_DECAY = " UNION ALL ".join(
    f"""SELECT feature, {horizon} AS horizon, count(*) AS ic_months, avg(ic) AS mean_ic,
            median(ic) AS median_ic
        FROM ({_rank_ic_sql("stock_panel", CORE_FACTORS, horizon)}) GROUP BY feature"""
    for horizon in (0, 1, 3, 6, 12)
)

RANK_IC_TREND = f"""
    WITH monthly AS ({_rank_ic_sql("stock_panel", CORE_FACTORS)})
    SELECT now.feature, now.year, now.month, count(*)::INT AS window_months,
        avg(past.ic) AS trailing_ic, count(*) FILTER (past.ic > 1e-12) / count(*) AS positive_share
    FROM monthly now JOIN monthly past ON now.feature = past.feature
        AND (now.year - past.year) * 12 + now.month - past.month BETWEEN 0 AND 11
    GROUP BY ALL"""

FACTOR_LONG_SHORT = f"""
    WITH bucketed AS (
        SELECT *, floor(10 * ({average_rank("x", _FEATURE_MONTH)})
            / (count(x) OVER (PARTITION BY {_FEATURE_MONTH}) + 1)) AS bucket
        FROM {cells(ROWS_WITH_RETURN, FACTORS, "year, month, stock_ret")}),
    monthly AS (
        SELECT {_FEATURE_MONTH}, CASE WHEN count(DISTINCT bucket) = 10
            THEN avg(stock_ret) FILTER (bucket = 9) - avg(stock_ret) FILTER (bucket = 0)
        END AS spread
        FROM bucketed GROUP BY {_FEATURE_MONTH})
    SELECT feature, count(spread) AS months, avg(spread) AS mean_spread, min(spread) AS max_loss,
        sqrt(12) * avg(spread) / nullif(stddev_samp(spread), 0) AS sharpe
    FROM monthly GROUP BY feature"""

BLOCKED_MONTH_SPLITS = f"""
    WITH months AS (
        SELECT year * 100 + month AS month_key, count(*) AS size,
            row_number() OVER (ORDER BY month_key) - 1 AS place, count(*) OVER () AS n
        FROM {SELECTION_ROWS} GROUP BY month_key),
    folds AS (
        SELECT *, unnest(range(k)) AS fold, n // (k + 1) AS t
        FROM (SELECT *, if(n <= 5, greatest(2, n - 1), 5) AS k FROM months))
    SELECT fold::INT AS fold, if(place < n - (k - fold) * t, 'train', 'validation') AS role,
        min(month_key) AS first_month, max(month_key) AS last_month, count(*)::INT AS months,
        sum(size)::BIGINT AS row_count
    FROM folds WHERE place < n - (k - fold - 1) * t GROUP BY ALL"""
