"""Queries that build portfolios from external forecasts and evaluate their performance."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import FACTORS, FORECAST_MODELS, MONTH_KEYS
from factorloom.functions.values import array
from factorloom.jobs import evaluation, exports
from factorloom.operators import market_model, performance, portfolios, sketches
from factorloom.operators.alignment import with_month_start_matches
from factorloom.operators.exposures import leg_exposures
from factorloom.sources.storage import new_run_dir
from factorloom.sources.tables import read_panel, read_table, table_path


def _load_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolios.decile_holdings(
        read_table(spark, data_dir, "forecasts"), FORECAST_MODELS
    )


def market_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each model's monthly leg returns and spread to the market excess return."""
    leg_returns_df = portfolios.leg_returns(
        portfolios.monthly_portfolios(_load_holdings(spark, data_dir))
    )
    return market_model.with_market(
        leg_returns_df, read_table(spark, data_dir, "market_months")
    )


def decile_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stock's monthly decile and leg per model and read the result back."""
    forecasts_df = read_table(spark, data_dir, "forecasts")
    return exports.export_holdings(
        forecasts_df, FORECAST_MODELS, new_run_dir(spark, "holdings")
    )


def approx_decile_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign monthly deciles using approximate quantiles to avoid ranking each month."""
    return sketches.approx_deciles(
        read_table(spark, data_dir, "forecasts"), FORECAST_MODELS
    )


def decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean realized and forecast returns by model, month and decile."""
    return portfolios.decile_returns(_load_holdings(spark, data_dir)).drop(
        "month_stocks"
    )


def long_short_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly decile returns and top-minus-bottom spread."""
    return portfolios.monthly_portfolios(_load_holdings(spark, data_dir)).drop("stocks")


def top_n_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns for each model's top 50 and bottom 50 stocks by forecast."""
    return portfolios.top_n_portfolios(
        read_table(spark, data_dir, "forecasts"), FORECAST_MODELS
    )


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each model's long and short legs replaced in the next month."""
    return portfolios.monthly_turnover(_load_holdings(spark, data_dir))


def turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each leg's mean turnover, excluding and including months with 100% turnover."""
    turnover_df = portfolios.monthly_turnover(
        _load_holdings(spark, data_dir), count_full_turnover=True
    )
    return performance.mean_turnover(turnover_df)


def month_begin_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each forecast date back to a month start and count the security's rows on that date."""
    return with_month_start_matches(read_table(spark, data_dir, "forecasts"))


def leg_factor_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the factor exposures (mean z-scores) of each model's long and short legs."""
    panel_df = read_panel(spark, data_dir)
    return leg_exposures(
        _load_holdings(spark, data_dir), panel_df, FORECAST_MODELS, FACTORS
    )


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics for each decile and the long-short spread.

    Metrics are mean return, volatility, worst monthly return and Sharpe ratio.
    """
    returns_df = (
        long_short_returns(spark, data_dir)
        .selectExpr(
            "model", f"posexplode({array(portfolios.PORTFOLIOS)}) AS (slot, earned)"
        )
        .selectExpr("model", "slot + 1 AS portfolio", "earned")
    )
    return performance.return_statistics(returns_df, ["model", "portfolio"], "earned")


def capm_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CAPM alpha and beta for each model's legs and spread.

    Standard errors are robust to autocorrelation.
    """
    unpivot_expr = (
        "stack(3, 'long', long_return, 'short', short_return, 'spread', spread)"
    )
    returns_df = market_join(spark, data_dir).selectExpr(
        "*", f"{unpivot_expr} AS (portfolio, earned)"
    )
    group_cols = ["model", "portfolio"]
    return market_model.coefficient_table(
        market_model.fit_market_model(returns_df, group_cols, "earned"), group_cols
    )


def regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each model's spread on the market and report goodness of fit and residual tests."""
    fits_df = market_model.fit_market_model(
        market_join(spark, data_dir), ["model"], "spread"
    )
    return market_model.diagnostics(fits_df, ["model"])


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative log spread return, running peak and drawdown by model and month."""
    return performance.drawdowns(
        market_join(spark, data_dir).select("model", *MONTH_KEYS, "spread")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's worst monthly return, maximum drawdown and count of total-loss months."""
    return performance.worst_losses(market_join(spark, data_dir))


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a performance report for each model.

    Includes Sharpe ratio, alpha, information ratio, worst monthly return, drawdown and turnover.
    """
    forecasts_path = table_path(data_dir, "forecasts")
    market_path = table_path(data_dir, "market_months")
    output_dir = new_run_dir(spark, "evaluation")
    return evaluation.evaluate_files(
        spark, forecasts_path, market_path, FORECAST_MODELS, output_dir
    )
