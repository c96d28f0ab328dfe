"""Queries that ingest raw data, update the stored panel and export extracts."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.columns import CORE_COLUMNS, CORE_FACTORS, MONTH_KEYS, OTHER_FACTORS
from factorloom.frames import repartition_if_small
from factorloom.functions.values import array
from factorloom.jobs import exports, ingest, maintenance
from factorloom.operators import cleaning, records, revisions
from factorloom.operators.feature_lists import listed_factors, numeric_factors
from factorloom.operators.splits import SELECTION_WINDOW
from factorloom.sources.months import read_raw_folders
from factorloom.sources.storage import new_run_dir
from factorloom.sources.tables import read_panel, read_table, table_path


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines into a typed dataset partitioned by month, quarantining invalid lines."""
    lines_df = read_table(spark, data_dir, "panel_lines")
    return ingest.ingest_lines(lines_df, new_run_dir(spark, "ingest"))


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected CSV lines with their rejection reasons so the source can resend them."""
    lines_df = read_table(spark, data_dir, "panel_lines")
    return ingest.quarantine_lines(lines_df, new_run_dir(spark, "rejects"))


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type and report the value counts used to infer it."""
    return records.profile_fields(
        repartition_if_small(read_table(spark, data_dir, "panel_lines"))
    )


def coerce_month_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast delivered month keys to integers and flag those filled from the partition path."""
    deliveries_df = read_raw_folders(spark, table_path(data_dir, "panel_deliveries"))
    return cleaning.coerce_month_keys(deliveries_df).select(
        "row_id", "id", *MONTH_KEYS, "year_from_folder", "month_from_folder", "misfiled"
    )


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the core panel month by month and write the result."""
    source_path = table_path(data_dir, "stock_panel")
    cleaned_df = ingest.clean_dataset(
        spark, source_path, new_run_dir(spark, "clean"), CORE_FACTORS
    )
    return cleaned_df or cleaning.clean(
        spark.read.parquet(source_path).select(*CORE_COLUMNS), CORE_FACTORS
    )


def panel_window_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the selection window's core columns as sorted CSV and read them back."""
    output_dir = new_run_dir(spark, "export")
    return exports.export_window(
        read_panel(spark, data_dir), SELECTION_WINDOW, output_dir
    )


def replace_restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the core panel, then overwrite each delivered month with its latest delivery."""
    dataset_path = f"{new_run_dir(spark, 'restate')}/panel"
    maintenance.store_core_panel(read_panel(spark, data_dir), dataset_path)
    return maintenance.replace_months(
        read_table(spark, data_dir, "panel_deliveries"), dataset_path
    )


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the core panel, then upsert the latest revision of each security-month."""
    dataset_path = f"{new_run_dir(spark, 'upsert')}/panel"
    maintenance.store_core_panel(read_panel(spark, data_dir), dataset_path)
    return maintenance.upsert_rows(
        read_table(spark, data_dir, "panel_deliveries"), dataset_path
    )


def project_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the panel keys and the accounting ratios in the manually maintained `ratio_list`."""
    panel_df = read_panel(spark, data_dir)
    ratio_cols = listed_factors(
        read_table(spark, data_dir, "ratio_list"), numeric_factors(panel_df)
    )
    return cleaning.nullify_nonfinite(
        panel_df.select("id", *MONTH_KEYS, "char_eom", *ratio_cols)
    )


def union_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the panel and deliveries by name and count each row's non-null non-core factors."""
    deliveries_df = read_table(spark, data_dir, "panel_deliveries")
    return revisions.union_with_deliveries(
        read_panel(spark, data_dir), deliveries_df
    ).selectExpr(
        *CORE_COLUMNS,
        "delivery_no",
        f"size(array_compact({array(OTHER_FACTORS)})) AS other_factor_count",
    )
