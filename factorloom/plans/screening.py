"""Model-free factor screening: variation, redundancy, rank IC and decile spreads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import CORE_FACTORS, FACTORS
from factorloom.operators import performance, portfolios, rank_ic, screens, splits
from factorloom.operators.alignment import with_next_return
from factorloom.operators.scaling import winsorize
from factorloom.sections.panel import CrossSections
from factorloom.sources.tables import read_panel


def _read_selection_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.SELECTION_WINDOW.rows(read_panel(spark, data_dir))


def _compute_factor_correlations(panel: DataFrame) -> DataFrame:
    return screens.mean_abs_correlation(winsorize(CrossSections.of(panel, FACTORS)))


def _compute_next_month_ic(panel: DataFrame, factors: Sequence[str]) -> DataFrame:
    return rank_ic.monthly_rank_ic(with_next_return(panel), factors)


def low_variation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag factors with cross-sectional variation in enough months of the selection window."""
    return screens.variation_screen(
        CrossSections.of(_read_selection_window(spark, data_dir), FACTORS)
    )


def mean_abs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute monthly correlation for each pair of winsorized factors."""
    return _compute_factor_correlations(read_panel(spark, data_dir))


def redundancy_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify redundant factors in the selection window and the factor kept in place of each."""
    return screens.prune_redundant(
        _compute_factor_correlations(_read_selection_window(spark, data_dir)), FACTORS
    )


def monthly_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's monthly rank correlation with next-month returns (rank IC)."""
    return _compute_next_month_ic(read_panel(spark, data_dir), FACTORS)


def rank_ic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's median rank IC and sign stability over the full panel."""
    return rank_ic.summarize_rank_ic(monthly_rank_ic(spark, data_dir))


def rank_ic_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for factors with a positive, stable rank IC in the selection window."""
    summary = rank_ic.summarize_rank_ic(
        _compute_next_month_ic(_read_selection_window(spark, data_dir), FACTORS)
    )
    return rank_ic.rank_ic_screen(summary)


def rank_ic_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each core factor's rank IC decay over horizons of up to 12 months."""
    return rank_ic.rank_ic_decay(read_panel(spark, data_dir), CORE_FACTORS)


def rank_ic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each core factor's trailing 12-month mean rank IC."""
    return rank_ic.trailing_rank_ic(
        _compute_next_month_ic(read_panel(spark, data_dir), CORE_FACTORS)
    )


def factor_long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each factor's long-short returns (top decile minus bottom decile)."""
    spreads = portfolios.factor_spreads(read_panel(spark, data_dir), FACTORS)
    return performance.return_statistics(spreads, ["feature"], "spread").selectExpr(
        "feature", "months", "mean_return AS mean_spread", "max_loss", "sharpe"
    )


def blocked_month_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the expanding time-series cross-validation folds of the selection window."""
    return splits.describe_folds(_read_selection_window(spark, data_dir))


def month_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 20 bootstrap samples of whole months from the selection window."""
    return splits.resample_months(_read_selection_window(spark, data_dir))
