"""Profiling and data quality queries to run on the raw panel before modelling."""

import logging

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import CORE_COLUMNS, CORE_FACTORS, FACTORS, RETURN_COL
from factorloom.jobs import boosting
from factorloom.operators import audits, cleaning, feature_lists, sketches
from factorloom.sources.storage import new_run_dir
from factorloom.sources.tables import read_panel, read_table

log = logging.getLogger(__name__)


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the panel schema and return the 100 earliest rows."""
    panel_df = read_panel(spark, data_dir)
    log.info(
        "Columns of the panel: %s",
        ", ".join(f"{name} {dtype}" for name, dtype in panel_df.dtypes),
    )
    return audits.earliest_rows(panel_df)


def month_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month in the panel's date range with its row count, including missing months."""
    return audits.month_catalog(read_panel(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities that occur more than once in a month."""
    return audits.duplicate_keys(read_panel(spark, data_dir))


def date_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count misaligned, stale and look-ahead dates per month."""
    return audits.date_alignment(read_panel(spark, data_dir))


def security_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each security's date range and the gaps that cause missing next-month returns."""
    return audits.history_gaps(read_panel(spark, data_dir))


def factor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each factor's missing and invalid values by year to show when it becomes usable."""
    return audits.factor_coverage(read_panel(spark, data_dir), FACTORS)


def factor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's histogram over the full panel, using 20 bins plus two tail bins."""
    return audits.factor_histograms(read_panel(spark, data_dir), FACTORS)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and values set to null by cleaning in each month."""
    return cleaning.cleaning_funnel(read_panel(spark, data_dir), CORE_FACTORS)


def clip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaning rule and number of changed values for the return and each factor."""
    return cleaning.clip_audit(read_panel(spark, data_dir), [RETURN_COL, *FACTORS])


def approx_universe_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct security and issuer counts by country and year, by year, and overall."""
    return sketches.approx_universe(read_panel(spark, data_dir))


def resolve_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the requested columns against the core panel and report each feature's coverage."""
    panel_df = read_panel(spark, data_dir).selectExpr(*CORE_COLUMNS)
    requested_df = read_table(spark, data_dir, "requested_columns")
    feature_cols, resolved_df = boosting.resolve_features(
        requested_df, panel_df, new_run_dir(spark, "features")
    )
    coverage_df = feature_lists.feature_coverage(panel_df, feature_cols)
    return resolved_df.drop("first_line").join(coverage_df, "column_name", "left")
