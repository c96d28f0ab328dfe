"""Reconcile deliveries of new and restated months with the panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.columns import PARTITION_KEYS, MONTH_KEYS
from factorloom.frames import aggregate_for_skew_join, union_by_name
from factorloom.functions.values import quoted
from factorloom.operators.cleaning import nullify_nonfinite

REVISION_KEY = ("id", *MONTH_KEYS)


def with_partition_month(deliveries: DataFrame) -> DataFrame:
    """Overwrite `year` and `month` with each row's partition values."""
    return deliveries.withColumns(
        {
            key: F.col(partition_col)
            for key, partition_col in zip(MONTH_KEYS, PARTITION_KEYS)
        }
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return all rows with the highest `delivery_no` in each partition folder."""
    max_delivery_df = deliveries.groupBy(*PARTITION_KEYS).agg(
        F.expr("max(delivery_no) AS delivery_no")
    )
    # Safe to broadcast: there is only one row per monthly partition.
    latest_df = deliveries.join(
        F.broadcast(max_delivery_df), [*PARTITION_KEYS, "delivery_no"], "left_semi"
    )
    return latest_df.selectExpr(*map(quoted, deliveries.columns))


def union_with_deliveries(panel: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union the panel with the deliveries, keeping the panel's columns plus `delivery_no`."""
    common_cols = [name for name in panel.columns if name in deliveries.columns]
    incoming_df = with_partition_month(deliveries).selectExpr(
        *map(quoted, common_cols), "delivery_no"
    )
    return nullify_nonfinite(union_by_name([panel, incoming_df]))


def revision_sort_order() -> list[Column]:
    """Return the sort order for a key's revisions: latest first, unrevised rows last."""
    return [F.desc_nulls_last("revised_at"), F.desc_nulls_last("row_id")]


def merge_revisions(
    target: DataFrame, deliveries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Upsert the latest revision of each security-month, replacing all target rows for that key.

    `target` contains `columns`, `origin`, and the `revised_at` and `row_id` from earlier merges.
    Those revisions are ranked with the deliveries, so merges are idempotent and order-independent.
    """
    merge_keys = list(REVISION_KEY)
    revision_cols = [*map(quoted, columns), "revised_at", "row_id"]
    revisions_df = union_by_name(
        [
            nullify_nonfinite(
                with_partition_month(deliveries).selectExpr(*revision_cols)
            ),
            target.filter("origin != 'original'").selectExpr(*revision_cols),
        ]
    )
    # Spark keeps only the top row per key within each task before this window's shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*merge_keys).orderBy(*revision_sort_order())
    )
    latest_df = (
        revisions_df.withColumn("place", row_number).filter("place = 1").drop("place")
    )
    original_keys_df = (
        target.filter("origin != 'inserted'")
        .select(*merge_keys)
        .distinct()
        .withColumn("origin", F.lit("updated"))
    )
    upserts_df = latest_df.join(original_keys_df, merge_keys, "left").fillna(
        {"origin": "inserted"}
    )
    revised_keys_df = aggregate_for_skew_join(
        revisions_df, merge_keys, ["count(*) AS revisions"]
    )
    unchanged_df = target.filter("origin = 'original'").join(
        revised_keys_df, merge_keys, "left_anti"
    )
    return unchanged_df.unionByName(upserts_df).selectExpr(*map(quoted, target.columns))
