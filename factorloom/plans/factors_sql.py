"""DuckDB reference SQL for the monthly summary statistics and transforms."""

from factorloom.columns import CORE_FACTORS, FACTORS, PREDICTORS, RETURN_COL
from factorloom.plans.shared_sql import (
    ROWS_WITH_RETURN,
    average_rank,
    cells,
    finite_or_null,
    comma_join,
    winsorized,
)

_MEASURES = cells("stock_panel", (RETURN_COL, *FACTORS), "year, month")

MONTHLY_QUANTILES = f"""
    SELECT year, month, feature AS column_name, count(x) AS value_count,
        quantile_cont(x, 0.01) AS q01, quantile_cont(x, 0.99) AS q99
    FROM {_MEASURES} GROUP BY ALL"""

MONTHLY_MOMENTS = f"""
    SELECT year, month, feature AS column_name, count(x) AS value_count, avg(x) AS mean,
        stddev_pop(x) AS deviation, median(x) AS median, max(x) AS maximum
    FROM {_MEASURES} GROUP BY ALL"""

WINSORIZE = f"""
    SELECT id, year, month,
        {comma_join(f"{winsorized(finite_or_null(name), 'year, month')} AS {name}" for name in CORE_FACTORS)}
    FROM stock_panel"""

WINSORIZE_ZSCORE = f"""
    SELECT id, year, month, feature,
        CASE WHEN min(w) OVER m < max(w) OVER m
            THEN (w - avg(w) OVER m) / stddev_pop(w) OVER m END AS scaled_value
    FROM (SELECT *, {winsorized("x", "feature, year, month")} AS w
          FROM {cells("stock_panel", FACTORS, "id, year, month")})
    WINDOW m AS (PARTITION BY feature, year, month)"""

AVERAGE_RANK = f"""
    SELECT id, year, month,
        {comma_join(f"{average_rank(finite_or_null(name), 'year, month')} AS {name}" for name in CORE_FACTORS)}
    FROM stock_panel"""

MEDIAN_IMPUTE = f"""
    SELECT id, date, stock_ret, feature,
        coalesce(x, median(x) OVER (PARTITION BY feature, date)) AS filled_value
    FROM {cells(ROWS_WITH_RETURN, PREDICTORS, "id, date, stock_ret")}"""

DENSE_RANK_SCALE = f"""
    SELECT id, date, stock_ret, feature,
        coalesce(2 * d / nullif(max(d) OVER (PARTITION BY feature, date), 0) - 1, 0) AS scaled_value
    FROM (SELECT *, dense_rank() OVER (PARTITION BY feature, date ORDER BY filled_value) - 1 AS d
          FROM ({MEDIAN_IMPUTE}))"""
