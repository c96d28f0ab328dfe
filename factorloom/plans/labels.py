"""Temporal joins that attach past or future values to panel rows."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import RETURN_COL, SECURITY_MONTH_KEYS
from factorloom.jobs import exports
from factorloom.operators import alignment
from factorloom.operators.cleaning import nullify_nonfinite
from factorloom.operators.feature_lists import listed_factors, numeric_factors
from factorloom.sources.storage import new_run_dir
from factorloom.sources.tables import read_panel, read_table


def next_month_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row with its security's return in the next calendar month."""
    returns_df = nullify_nonfinite(
        read_panel(spark, data_dir).select("id", *SECURITY_MONTH_KEYS, RETURN_COL)
    )
    exports.report_repeated_keys(returns_df, new_run_dir(spark, "labels"))
    return alignment.with_next_return(returns_df)


def shifted_ratio_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel with listed ratios shifted by four months and return it in long format."""
    panel_df = read_panel(spark, data_dir)
    output_dir = new_run_dir(spark, "ratios")
    ratio_cols = exports.resolve_ratios(
        panel_df, read_table(spark, data_dir, "ratio_list"), output_dir
    )
    wide_df = exports.export_shifted_ratios(panel_df, ratio_cols, output_dir)
    return alignment.unpivot_ratios(wide_df, ratio_cols, ["id", "ret_eom"])


def future_ratio_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed ratio's value four calendar months after each row's return month."""
    panel_df = read_panel(spark, data_dir)
    ratio_cols = listed_factors(
        read_table(spark, data_dir, "ratio_list"), numeric_factors(panel_df)
    )
    wide_df = alignment.with_future_ratios(panel_df, ratio_cols)
    labels_df = alignment.unpivot_ratios(
        wide_df, ratio_cols, ["id", "ret_eom", "label_date"]
    )
    return labels_df.select("id", "ret_eom", "ratio", "label_date", "lead4")


def attach_firm_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row to the filer ID (CIK) and firm name effective as of its date."""
    panel_df = read_panel(spark, data_dir).select("id", "date", "gvkey")
    return alignment.with_firm_links(
        panel_df, read_table(spark, data_dir, "firm_links")
    )
