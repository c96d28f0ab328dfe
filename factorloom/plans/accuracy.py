"""Queries that evaluate external forecasts and tree model scores."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import FORECAST_MODELS, PREDICTION_COL
from factorloom.operators import accuracy, portfolios
from factorloom.sources.months import store_months
from factorloom.sources.storage import checkpoint, new_run_dir
from factorloom.sources.tables import read_panel, read_table


def oos_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's pooled out-of-sample R2 against a zero-forecast baseline."""
    return accuracy.pooled_r2(read_table(spark, data_dir, "forecasts"), FORECAST_MODELS)


def best_model_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each year's best model by MSE over the prior two years and report its test MSE."""
    return accuracy.best_model_by_year(
        read_table(spark, data_dir, "forecasts"), FORECAST_MODELS
    )


def dedupe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate predictions by averaging per security-month, then write monthly partitions."""
    predictions_df = accuracy.dedupe_predictions(
        read_table(spark, data_dir, "raw_scores"), "score"
    )
    return store_months(predictions_df, f"{new_run_dir(spark, 'scores')}/predictions")


def prediction_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cross-sectional dispersion of per-security mean scores."""
    mean_scores_df = accuracy.mean_scores(
        read_table(spark, data_dir, "raw_scores"), "score"
    )
    return accuracy.monthly_dispersion(mean_scores_df, "score")


def score_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly long-short decile returns from tree model scores and panel returns."""
    predictions_df = accuracy.dedupe_predictions(
        read_table(spark, data_dir, "raw_scores"), "score"
    )
    forecasts_df = checkpoint(
        portfolios.with_realized_returns(predictions_df, read_panel(spark, data_dir))
    )
    monthly_df = portfolios.monthly_portfolios(
        portfolios.decile_holdings(forecasts_df, [PREDICTION_COL])
    )
    return (
        portfolios.leg_returns(monthly_df)
        .drop("model")
        .withColumnRenamed("stocks", "securities")
    )
