"""Run the streaming jobs over all available data in their source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.columns import (
    DELIVERY_SCHEMA,
    FORECAST_MODELS,
    LINE_SCHEMA,
    MONTH_KEYS,
    PANEL_SCHEMA,
    RETURN_COL,
    SCORE_SCHEMA,
    forecast_schema,
)
from factorloom.functions.values import finite_or_null
from factorloom.jobs.boosting import BoostedBacktest
from factorloom.models.boosting.params import BoostParams
from factorloom.plans.boosting import cleaned_sample
from factorloom.sources.storage import new_run_dir
from factorloom.sources.tables import stream_parquet, table_path
from factorloom.streaming import deliveries, forecasts, ingest


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table_name), schema)


def _read_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table_stream(spark, data_dir, "panel_deliveries", DELIVERY_SCHEMA)


def _read_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table_stream(spark, data_dir, "forecasts", forecast_schema())


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming CSV ingestion and compute the counts and mean return for each month."""
    lines = _read_table_stream(spark, data_dir, "panel_lines", LINE_SCHEMA)
    ingested = ingest.ingest_stream(lines, new_run_dir(spark, "stream")).catch_up()
    return ingested.groupBy(*MONTH_KEYS).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT id) AS securities"),
        F.expr(f"count({finite_or_null(RETURN_COL)}) AS return_count"),
        F.expr(f"avg({finite_or_null(RETURN_COL)}) AS mean_return"),
    )


def stream_clean_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows from each folder's latest delivery."""
    output_dir = new_run_dir(spark, "stream")
    return deliveries.cleaning_stream(
        _read_delivery_stream(spark, data_dir), output_dir
    ).catch_up()


def stream_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest revision of the return for each delivered security-month."""
    output_dir = new_run_dir(spark, "stream")
    return deliveries.latest_revision_stream(
        _read_delivery_stream(spark, data_dir), output_dir
    ).catch_up()


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered rows and data quality issues by revision date and folder."""
    output_dir = new_run_dir(spark, "stream")
    return deliveries.monitor_stream(
        _read_delivery_stream(spark, data_dir), output_dir
    ).catch_up()


def stream_score_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score delivered rows with the model for the year after the backtest's last test year."""
    backtest = BoostedBacktest()
    output_dir = new_run_dir(spark, "stream")
    last_year = backtest.schedule.last_test_year
    model = backtest.live_model(
        spark,
        lambda: cleaned_sample(spark, data_dir, last_year),
        BoostParams(),
        output_dir,
    )
    return deliveries.scoring_stream(
        _read_delivery_stream(spark, data_dir), model, output_dir
    ).catch_up()


def stream_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scores to realized returns by security-month and compute the prediction error."""
    scores = _read_table_stream(spark, data_dir, "raw_scores", SCORE_SCHEMA)
    panel = _read_table_stream(spark, data_dir, "stock_panel", PANEL_SCHEMA)
    return forecasts.outcome_stream(
        scores, panel, new_run_dir(spark, "stream")
    ).catch_up()


def stream_oos_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's yearly and cumulative out-of-sample R2."""
    output_dir = new_run_dir(spark, "stream")
    return forecasts.r2_stream(
        _read_forecast_stream(spark, data_dir), FORECAST_MODELS, output_dir
    ).catch_up()


def stream_long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly long-short return."""
    output_dir = new_run_dir(spark, "stream")
    return forecasts.long_short_stream(
        _read_forecast_stream(spark, data_dir), FORECAST_MODELS, output_dir
    ).catch_up()
