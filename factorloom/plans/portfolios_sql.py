"""DuckDB reference SQL for the portfolio queries."""

from factorloom.columns import FACTORS, FORECAST_MODELS
from factorloom.plans.factors_sql import WINSORIZE_ZSCORE
from factorloom.plans.shared_sql import UNPIVOTED_FORECASTS, average_rank, comma_join

_MODEL_MONTH = "model, year, month"

_HOLDINGS = f"""(
    SELECT *, {average_rank("forecast", _MODEL_MONTH)} AS avg_rank,
        floor(10 * avg_rank / (count(*) OVER (PARTITION BY {_MODEL_MONTH}) + 1))::INT AS bucket,
        CASE bucket WHEN 9 THEN 'long' WHEN 0 THEN 'short' END AS leg
    FROM {UNPIVOTED_FORECASTS})"""

DECILE_HOLDINGS = f"SELECT * EXCLUDE (stock_ret) FROM {_HOLDINGS}"

DECILE_RETURNS = f"""
    SELECT {_MODEL_MONTH}, bucket, count(*) AS stocks, avg(forecast) AS mean_forecast,
        CASE WHEN bool_and(stock_ret IS NOT NULL) THEN avg(stock_ret) END AS mean_return
    FROM {_HOLDINGS} WHERE bucket IS NOT NULL GROUP BY {_MODEL_MONTH}, bucket"""

LONG_SHORT_RETURNS = f"""
    SELECT {_MODEL_MONTH},
        {comma_join(f"max(mean_return) FILTER (bucket = {b}) AS port_{b + 1}" for b in range(10))},
        port_10 - port_1 AS port_11
    FROM ({DECILE_RETURNS}) GROUP BY {_MODEL_MONTH} HAVING count(mean_return) = 10"""

TOP_N_PORTFOLIO = f"""
    WITH legs AS (
        SELECT {_MODEL_MONTH}, least(50, count(*) // 2)::INT AS leg_size,
            list(stock_ret ORDER BY forecast, id, stock_ret NULLS LAST) AS earned,
            earned[-leg_size:] AS top, earned[:leg_size] AS bottom
        FROM {UNPIVOTED_FORECASTS} WHERE forecast IS NOT NULL
        GROUP BY {_MODEL_MONTH} HAVING count(*) >= 2)
    SELECT {_MODEL_MONTH}, leg_size,
        if(list_count(top) = leg_size, list_avg(top), NULL) AS long_return,
        if(list_count(bottom) = leg_size, list_avg(bottom), NULL) AS short_return,
        long_return - short_return AS spread
    FROM legs"""

MONTHLY_TURNOVER = f"""
    WITH legs AS MATERIALIZED (
        SELECT *, row_number() OVER () AS holding FROM {_HOLDINGS} WHERE leg IS NOT NULL)
    SELECT now.model, now.leg, now.year, now.month, count(DISTINCT now.holding) AS held,
        count(later.id) AS retained, (held - nullif(retained, 0)) / held AS turnover
    FROM legs now LEFT JOIN legs later
        ON now.model = later.model AND now.leg = later.leg AND now.id = later.id
        AND now.year * 12 + now.month + 1 = later.year * 12 + later.month
    GROUP BY now.model, now.leg, now.year, now.month"""

PORTFOLIO_PERFORMANCE = f"""
    SELECT model, name[6:]::INT AS portfolio, count(*) AS months, avg(earned) AS mean_return,
        stddev_samp(earned) AS volatility, min(earned) AS max_loss,
        sqrt(12) * mean_return / nullif(volatility, 0) AS sharpe
    FROM (UNPIVOT ({LONG_SHORT_RETURNS}) ON COLUMNS('port_') INTO NAME name VALUE earned)
    GROUP BY model, name"""

_SPREADS = f"""(
    SELECT {_MODEL_MONTH}, port_11 AS spread, mkt_rf
    FROM ({LONG_SHORT_RETURNS}) JOIN market_months USING (year, month) WHERE isfinite(mkt_rf))"""

DRAWDOWN_SERIES = f"""
    WITH spreads AS {_SPREADS},
    levels AS (
        SELECT {_MODEL_MONTH},
            sum(ln(1 + spread)) OVER (PARTITION BY model ORDER BY year, month) AS cum_log_return
        FROM spreads WHERE spread > -1)
    SELECT {_MODEL_MONTH}, spread, cum_log_return, peak, peak - cum_log_return AS drawdown
    FROM spreads LEFT JOIN (
        SELECT *, max(cum_log_return) OVER (PARTITION BY model ORDER BY year, month) AS peak
        FROM levels) USING ({_MODEL_MONTH})"""

PORTFOLIO_REPORT = f"""
    WITH fitted AS (
        SELECT *, regr_intercept(spread, mkt_rf) OVER m AS alpha,
            spread - alpha - mkt_rf * regr_slope(spread, mkt_rf) OVER m AS residual,
            residual * (avg(mkt_rf ** 2) OVER m - mkt_rf * avg(mkt_rf) OVER m)
                / regr_sxx(spread, mkt_rf) OVER m AS score,
            row_number() OVER (PARTITION BY model ORDER BY year, month) AS t
        FROM {_SPREADS} WINDOW m AS (PARTITION BY model)),
    errors AS (
        SELECT a.model, sqrt(abs(sum(a.score * b.score * (1 - abs(a.t - b.t) / 4)))) AS error
        FROM fitted a JOIN fitted b ON a.model = b.model AND abs(a.t - b.t) <= 3 GROUP BY ALL),
    alphas AS (
        SELECT model, max(alpha) AS alpha,
            if(count(*) > 2, max(alpha) / max(error), NULL) AS alpha_t,
            if(count(*) > 2, max(alpha) * sqrt(12 * (count(*) - 2) / sum(residual ** 2)), NULL)
                AS information_ratio
        FROM fitted JOIN errors USING (model) GROUP BY model),
    losses AS (
        SELECT model, min(spread) AS max_loss, max(drawdown) AS max_drawdown
        FROM ({DRAWDOWN_SERIES}) GROUP BY model),
    turnovers AS (
        SELECT model, avg(turnover) FILTER (leg = 'long') AS long_turnover,
            avg(turnover) FILTER (leg = 'short') AS short_turnover
        FROM ({MONTHLY_TURNOVER}) GROUP BY model)
    SELECT * REPLACE (coalesce(months, 0) AS months)
    FROM (SELECT unnest(['model_a', 'model_b', 'model_c', 'model_d']) AS model)
    LEFT JOIN (SELECT model, months, sharpe FROM ({PORTFOLIO_PERFORMANCE}) WHERE portfolio = 11)
        USING (model)
    LEFT JOIN alphas USING (model) LEFT JOIN losses USING (model)
    LEFT JOIN turnovers USING (model)"""

MARKET_JOIN = f"""
    SELECT year, month, model, stocks, port_10 AS long_return, port_1 AS short_return,
        port_11 AS spread, mkt_rf
    FROM ({LONG_SHORT_RETURNS}) JOIN market_months USING (year, month)
    JOIN (SELECT year, month, count(*) AS stocks FROM forecasts GROUP BY ALL) USING (year, month)
    WHERE isfinite(mkt_rf)"""

TURNOVER = f"""
    WITH monthly AS ({MONTHLY_TURNOVER})
    SELECT now.model, now.leg, avg(now.turnover) AS turnover,
        avg(1 - now.retained / now.held) FILTER (later.held > 0) AS overall_turnover
    FROM monthly now LEFT JOIN monthly later ON now.model = later.model AND now.leg = later.leg
        AND now.year * 12 + now.month + 1 = later.year * 12 + later.month
    GROUP BY now.model, now.leg"""

MAX_DRAWDOWN = f"""
    SELECT model, min(spread) AS max_loss, max(drawdown) AS max_drawdown,
        max(greatest(peak, 0) - cum_log_return) AS drawdown_from_inception,
        count(*) - count(peak) AS wipeout_months
    FROM ({DRAWDOWN_SERIES}) GROUP BY model"""

MONTH_BEGIN_ROLLBACK = """
    SELECT id, date, date_trunc('month', date - 1)::DATE AS rolled_date,
        day(date) > 1 AS same_month,
        (SELECT count(*) FROM forecasts earlier
         WHERE earlier.id = own.id AND earlier.date = date_trunc('month', own.date - 1))
            AS matched_rows
    FROM forecasts own"""

LEG_FACTOR_EXPOSURES = f"""
    WITH exposures AS (
        SELECT id, year, month, feature, avg(scaled_value) AS z
        FROM ({WINSORIZE_ZSCORE}) GROUP BY ALL),
    monthly AS (
        SELECT {_MODEL_MONTH}, feature, avg(z) FILTER (leg = 'long') AS long_leg,
            avg(z) FILTER (leg = 'short') AS short_leg
        FROM {_HOLDINGS} JOIN exposures USING (id, year, month)
        GROUP BY ALL HAVING long_leg - short_leg IS NOT NULL)
    SELECT model, feature, count(long_leg) AS months, avg(long_leg) AS long_exposure,
        avg(short_leg) AS short_exposure, long_exposure - short_exposure AS net_exposure
    FROM (FROM unnest({list(FORECAST_MODELS)}) m(model), unnest({list(FACTORS)}) f(feature))
    LEFT JOIN monthly USING (model, feature) GROUP BY model, feature"""
