"""Apply restatement deliveries to a stored panel by partition overwrite or row-level upsert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from factorloom.columns import CORE_COLUMNS, CORE_SCHEMA, PARTITION_KEYS, build_schema
from factorloom.functions.calendar import month_key
from factorloom.operators.cleaning import nullify_nonfinite
from factorloom.operators.revisions import (
    with_partition_month,
    merge_revisions,
    get_latest_deliveries,
)
from factorloom.sources.months import (
    month_partition_filter,
    collect_months,
    read_months,
    update_months,
    write_months,
)

RESTATED_SCHEMA = StructType([*CORE_SCHEMA, *build_schema(delivery_no=IntegerType())])
REVISED_SCHEMA = StructType(
    [
        *CORE_SCHEMA,
        *build_schema(
            origin=StringType(), revised_at=TimestampNTZType(), row_id=LongType()
        ),
    ]
)


def store_core_panel(panel: DataFrame, dataset_path: str) -> None:
    """Write base columns and core factors partitioned by month, with non-finite values as null."""
    write_months(nullify_nonfinite(panel.selectExpr(*CORE_COLUMNS)), dataset_path)


def _get_latest_delivery_numbers(df: DataFrame) -> dict[int, int]:
    delivered_df = df.filter("delivery_no IS NOT NULL")
    return dict(
        delivered_df.groupBy(F.expr(month_key())).agg(F.max("delivery_no")).collect()
    )


def replace_months(deliveries: DataFrame, dataset_path: str) -> DataFrame:
    """Overwrite or add each delivered month using its latest delivery, and return the dataset.

    Months that already contain a later delivery are skipped, so run order does not matter.
    """
    spark = deliveries.sparkSession
    incoming_versions = _get_latest_delivery_numbers(with_partition_month(deliveries))
    existing_versions = _get_latest_delivery_numbers(
        read_months(spark, dataset_path, RESTATED_SCHEMA).filter(
            month_partition_filter(incoming_versions)
        )
    )
    months_to_write = [
        month
        for month, version in incoming_versions.items()
        if version >= existing_versions.get(month, version)
    ]
    restated_df = with_partition_month(
        get_latest_deliveries(
            deliveries.filter(month_partition_filter(months_to_write, PARTITION_KEYS))
        )
    )
    write_months(
        nullify_nonfinite(restated_df.selectExpr(*RESTATED_SCHEMA.names)), dataset_path
    )
    return read_months(spark, dataset_path, RESTATED_SCHEMA)


def upsert_rows(deliveries: DataFrame, dataset_path: str) -> DataFrame:
    """Upsert delivered rows into their month partitions and return the dataset."""
    spark = deliveries.sparkSession
    origin_default = {"origin": "original"}

    def merge_deliveries(existing_df: DataFrame) -> DataFrame:
        return merge_revisions(
            existing_df.fillna(origin_default), deliveries, CORE_COLUMNS
        )

    update_months(
        spark,
        dataset_path,
        REVISED_SCHEMA,
        collect_months(deliveries, PARTITION_KEYS),
        merge_deliveries,
    )
    return (
        read_months(spark, dataset_path, REVISED_SCHEMA)
        .fillna(origin_default)
        .drop("revised_at", "row_id")
    )
