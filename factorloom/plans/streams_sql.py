"""DuckDB definitions of the streaming jobs' output after all input has been processed."""

from factorloom.columns import RETURN_COL
from factorloom.plans.ingest_sql import COERCE_MONTH_KEYS, CSV_TO_PARQUET, cleaned
from factorloom.plans.portfolios_sql import LONG_SHORT_RETURNS
from factorloom.plans.shared_sql import (
    UNPIVOTED_FORECASTS,
    HAS_IDENTIFIERS,
    finite_or_null,
)

STREAM_CSV_INGEST = f"""
    SELECT year, month, count(*) AS row_count, count(DISTINCT id) AS securities,
        count({finite_or_null(RETURN_COL)}) AS return_count, avg({finite_or_null(RETURN_COL)}) AS mean_return
    FROM ({CSV_TO_PARQUET}) GROUP BY ALL"""

STREAM_CLEAN_MONTHS = cleaned(
    f"""(SELECT d.* REPLACE (k.year AS year, k.month AS month)
         FROM panel_deliveries d JOIN ({COERCE_MONTH_KEYS}) k USING (row_id)
         QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY folder_year, folder_month))""",
    partition="folder_year, folder_month, year, month",
    carry="row_id, delivery_no, folder_year, folder_month,",
)

STREAM_LATEST_REVISION = f"""
    SELECT id, folder_year AS year, folder_month AS month, row_id, delivery_no,
        {finite_or_null(RETURN_COL)} AS stock_ret, count(*) OVER k AS revisions
    FROM panel_deliveries WINDOW k AS (PARTITION BY id, folder_year, folder_month)
    QUALIFY row_number() OVER (k ORDER BY revised_at DESC, row_id DESC) = 1"""

STREAM_DELIVERY_MONITOR = f"""
    SELECT revised_at::DATE AS revised_day, folder_year, folder_month, count(*) AS row_count,
        count(*) FILTER (NOT ({HAS_IDENTIFIERS})) AS no_identifier,
        count(*) - count({finite_or_null(RETURN_COL)}) AS no_return,
        count(*) FILTER (isfinite(stock_ret) AND (stock_ret < -1 OR stock_ret > 3))
            AS extreme_returns
    FROM panel_deliveries GROUP BY ALL"""

STREAM_OOS_R2 = f"""
    SELECT model, year, count(*) AS row_count,
        1 - sum((stock_ret - forecast) ** 2) / nullif(sum(stock_ret ** 2), 0) AS year_r2,
        1 - sum(sum((stock_ret - forecast) ** 2)) OVER w
            / nullif(sum(sum(stock_ret ** 2)) OVER w, 0) AS to_date_r2
    FROM {UNPIVOTED_FORECASTS} WHERE stock_ret IS NOT NULL AND forecast IS NOT NULL
    GROUP BY model, year WINDOW w AS (PARTITION BY model ORDER BY year)"""

STREAM_LONG_SHORT = f"""
    SELECT model, year, month, stocks, port_10 AS long_return, port_1 AS short_return,
        port_11 AS spread
    FROM ({LONG_SHORT_RETURNS})
    JOIN (SELECT year, month, count(*) AS stocks FROM forecasts GROUP BY ALL) USING (year, month)"""

STREAM_SCORE_OUTCOMES = """
    SELECT gvkey, iid, excntry, year, month, id, stock_ret, score, stock_ret - score AS error
    FROM raw_scores JOIN stock_panel USING (gvkey, iid, excntry, year, month)
    WHERE isfinite(score) AND isfinite(stock_ret)"""
