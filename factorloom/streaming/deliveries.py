"""Streaming jobs over delivered panel rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.columns import (
    CORE_FACTORS,
    PARTITION_KEYS,
    BASE_COLUMNS,
    MONTH_KEYS,
    PREDICTION_COL,
    RETURN_COL,
    SECURITY_KEYS,
)
from factorloom.frames import create_empty_df
from factorloom.functions.values import (
    all_not_null,
    double,
    finite_or_null,
    is_finite,
    quoted,
)
from factorloom.models.boosting.model import BoostedModel
from factorloom.operators.cleaning import (
    RETURN_LIMITS,
    clean,
    coerce_month_keys,
    drop_missing_identifiers,
    filter_finite,
)
from factorloom.operators.revisions import (
    REVISION_KEY,
    with_partition_month,
    get_latest_deliveries,
)
from factorloom.sources.months import (
    collect_months,
    read_months,
    update_months,
    write_empty_months,
    write_months,
)
from factorloom.sources.storage import checkpoint
from factorloom.streaming.runner import (
    StreamJob,
    append_to,
    write_running_totals,
    store_batch_and_read_months,
)


def monitor_stream(deliveries: DataFrame, output: str) -> StreamJob:
    """Count rows, missing identifiers and invalid returns per revision date and partition."""
    low, high = map(double, RETURN_LIMITS)
    counts = deliveries.groupBy(
        F.expr("date(revised_at) AS revised_day"), *PARTITION_KEYS
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if(NOT {all_not_null(SECURITY_KEYS)}) AS no_identifier"),
        F.expr(f"count_if({is_finite(RETURN_COL)} IS NOT TRUE) AS no_return"),
        F.expr(
            f"count_if({finite_or_null(RETURN_COL)} NOT BETWEEN {low} AND {high}) AS extreme_returns"
        ),
    )
    return write_running_totals(counts, output)


def cleaning_stream(
    deliveries: DataFrame, output: str, factors: Sequence[str] = CORE_FACTORS
) -> StreamJob:
    """Maintain the `cleaned` table with the cleaned rows of each partition's latest delivery.

    A late row changes its month's quantiles, so each affected partition is recomputed from the
    raw rows stored in `received`.
    """
    location = f"{output}/cleaned"

    def clean_rows(df: DataFrame) -> DataFrame:
        keyed_df = coerce_month_keys(df).selectExpr(
            "row_id", "delivery_no", *PARTITION_KEYS, *BASE_COLUMNS, *factors
        )
        return clean(keyed_df, factors, keys=PARTITION_KEYS + MONTH_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        received_df, affected_months = store_batch_and_read_months(
            batch_df, batch_id, f"{output}/received", PARTITION_KEYS
        )
        latest_df = get_latest_deliveries(received_df)
        nonempty_months = collect_months(
            filter_finite(drop_missing_identifiers(latest_df)), PARTITION_KEYS
        )
        cleaned_df = clean_rows(latest_df)
        write_months(cleaned_df, location, PARTITION_KEYS, grouped=True)
        write_empty_months(
            cleaned_df,
            location,
            set(affected_months) - set(nonempty_months),
            PARTITION_KEYS,
        )

    def read_result() -> DataFrame:
        spark = deliveries.sparkSession
        return read_months(
            spark,
            location,
            clean_rows(create_empty_df(spark, deliveries.schema)).schema,
        )

    return StreamJob(
        output,
        {"cleaned": deliveries.writeStream.foreachBatch(process_batch)},
        read_result,
    )


def latest_revision_stream(deliveries: DataFrame, output: str) -> StreamJob:
    """Upsert each security-month's latest return and revision count into `current`.

    The table is the only state. Each row records the ID of the last batch merged into it, so a
    replayed batch is not double-counted.
    """
    spark = deliveries.sparkSession
    location = f"{output}/current"
    order_cols = ("revised_at", "row_id", "delivery_no")

    def aggregate_revisions(
        df: DataFrame, revisions_expr: str, batch_id_expr: str
    ) -> DataFrame:
        return (
            df.groupBy(*REVISION_KEY)
            .agg(
                F.max(
                    F.struct(
                        *order_cols,
                        F.expr(finite_or_null(RETURN_COL)).alias(RETURN_COL),
                    )
                ).alias("latest"),
                F.expr(f"{revisions_expr} AS revisions"),
                F.expr(f"{batch_id_expr} AS batch_id"),
            )
            .select(*REVISION_KEY, "latest.*", "revisions", "batch_id")
        )

    schema = aggregate_revisions(
        with_partition_month(deliveries), "count(*)", "0L"
    ).schema

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(
            aggregate_revisions(
                with_partition_month(batch_df), "count(*)", f"{batch_id}L"
            )
        )
        # A stored row that includes this batch has at least as many revisions as the batch alone.
        revisions_expr = f"""sum(if(batch_id < {batch_id}, revisions, 0))
            + max(if(batch_id < {batch_id}, 0, revisions))"""

        def merge(existing_df: DataFrame) -> DataFrame:
            return aggregate_revisions(
                existing_df.unionByName(updates_df), revisions_expr, "max(batch_id)"
            )

        update_months(spark, location, schema, collect_months(updates_df), merge)

    return StreamJob(
        output,
        {"current": deliveries.writeStream.foreachBatch(upsert_batch)},
        lambda: read_months(spark, location, schema).drop("revised_at", "batch_id"),
    )


def scoring_stream(
    deliveries: DataFrame, model: BoostedModel, output: str
) -> StreamJob:
    """Score rows that have identifiers and append them to `predictions`, by delivery partition.

    Features are not clipped, since their month is still incomplete. They are only cast to float32
    to match the cleaned panel, so that a value on a bin edge falls in the same bin as in training.
    """
    spark = deliveries.sparkSession
    location = f"{output}/predictions"
    score = model.prediction().cast("float").alias(PREDICTION_COL)
    float_features = {name: F.expr(f"float({quoted(name)})") for name in model.features}
    scored_df = (
        drop_missing_identifiers(deliveries)
        .withColumns(float_features)
        .select("row_id", "id", *PARTITION_KEYS, score)
    )
    writer = append_to(scored_df, location, PARTITION_KEYS)
    return StreamJob(
        output,
        {"predictions": writer},
        lambda: read_months(spark, location, scored_df.schema),
    )
