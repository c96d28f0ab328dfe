"""DuckDB reference SQL for the forecast accuracy queries."""

from factorloom.columns import RETURN_COL
from factorloom.plans.shared_sql import (
    UNPIVOTED_FORECASTS,
    average_rank,
    finite_or_null,
)

OOS_R2 = f"""
    SELECT model, count(error) AS row_count, avg(error) AS mse,
        1 - sum(error) / nullif(sum(stock_ret ** 2) FILTER (error IS NOT NULL), 0) AS oos_r2
    FROM (SELECT *, (stock_ret - forecast) ** 2 AS error FROM {UNPIVOTED_FORECASTS}) GROUP BY model"""

BEST_MODEL_BY_YEAR = """
    WITH errors AS (
        SELECT year, model, (stock_ret - forecast) ** 2 AS error,
            year + unnest([0, 1, 2]) AS test_year
        FROM (FROM forecasts WHERE isfinite(stock_ret) AND isfinite(COLUMNS('model_')))
        UNPIVOT (forecast FOR model IN (model_a, model_b, model_c, model_d)))
    SELECT test_year, model,
        count(*) FILTER (year < test_year) AS validation_rows,
        avg(error) FILTER (year < test_year) AS validation_mse,
        count(*) FILTER (year = test_year) AS test_rows,
        avg(error) FILTER (year = test_year) AS test_mse
    FROM errors GROUP BY test_year, model HAVING validation_rows > 0 AND test_rows > 0
    QUALIFY row_number() OVER (PARTITION BY test_year ORDER BY validation_mse, model) = 1"""

DEDUPE_PREDICTIONS = f"""
    SELECT gvkey, iid, excntry, year, month, count(*) AS copies,
        avg({finite_or_null("score")})::FLOAT AS pred_ret_t1
    FROM raw_scores GROUP BY ALL"""

PREDICTION_DISPERSION = f"""
    SELECT year, month, count(mean) AS securities, avg(mean) AS mean_pred,
        stddev_samp(mean) AS sigma_pred
    FROM (SELECT gvkey, iid, excntry, year, month, avg({finite_or_null("score")}) AS mean
          FROM raw_scores GROUP BY ALL)
    GROUP BY ALL"""

SCORE_PORTFOLIO_RETURNS = f"""
    WITH realized AS (
        SELECT gvkey, iid, excntry, year, month, avg({finite_or_null(RETURN_COL)}) AS earned
        FROM stock_panel GROUP BY ALL),
    bucketed AS (
        SELECT *, floor(10 * ({average_rank("pred_ret_t1", "year, month")})
            / (count(*) OVER (PARTITION BY year, month) + 1)) AS bucket
        FROM ({DEDUPE_PREDICTIONS}) JOIN realized USING (gvkey, iid, excntry, year, month)
        WHERE pred_ret_t1 IS NOT NULL AND earned IS NOT NULL)
    SELECT year, month, count(*) AS securities, avg(earned) FILTER (bucket = 9) AS long_return,
        avg(earned) FILTER (bucket = 0) AS short_return, long_return - short_return AS spread
    FROM bucketed GROUP BY year, month HAVING count(DISTINCT bucket) = 10"""
