"""DuckDB reference SQL for the linear backtest's windows and scalers."""

from factorloom.plans.factors_sql import DENSE_RANK_SCALE

WALK_FORWARD_SCHEDULE = """
    WITH windows AS (
        SELECT y::INT AS test_year, unnest(['train', 'validation', 'test']) AS role,
            make_date(unnest([2005, y - 2, y]), 1, 1) AS start_date,
            make_date(unnest([y - 2, y, y + 1]), 1, 1) AS end_date
        FROM range(2015, 2026) years(y))
    SELECT windows.*, count(id) AS row_count, count(DISTINCT id) AS securities,
        avg(stock_ret) AS mean_return
    FROM windows LEFT JOIN (FROM stock_panel WHERE isfinite(stock_ret))
        ON date >= start_date AND date < end_date
    GROUP BY ALL"""

DATE_SPLIT = """
    SELECT id, date, stock_ret,
        CASE WHEN date < '2023-01-01' THEN 'train' WHEN date < '2025-01-01' THEN 'validation'
            ELSE 'test' END AS role
    FROM stock_panel WHERE isfinite(stock_ret) AND date >= '2005-01-01' AND date < '2026-01-01'"""

TRAIN_STANDARDIZE = f"""
    SELECT test_year::INT AS test_year, feature,
        avg(scaled_value) FILTER (age >= 3) AS train_mean,
        coalesce(nullif(stddev_pop(scaled_value) FILTER (age >= 3), 0), 1) AS train_scale,
        (avg(scaled_value) FILTER (age IN (1, 2)) - train_mean) / train_scale AS validation_mean,
        (avg(scaled_value) FILTER (age = 0) - train_mean) / train_scale AS test_mean
    FROM (SELECT *, test_year - year(date) AS age
          FROM (SELECT *, unnest(range(2015, 2026)) AS test_year FROM ({DENSE_RANK_SCALE}))
          WHERE year(date) >= 2005)
    GROUP BY test_year, feature HAVING train_mean IS NOT NULL"""
