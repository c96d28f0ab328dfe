"""Streaming jobs that evaluate forecasts against realized returns."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from factorloom.columns import MONTH_KEYS, RETURN_COL, SECURITY_MONTH_KEYS
from factorloom.frames import union_by_name
from factorloom.operators.accuracy import error_sums, cumulative_r2
from factorloom.operators.cleaning import drop_missing_identifiers, filter_finite
from factorloom.operators.portfolios import (
    decile_holdings,
    leg_returns,
    monthly_portfolios,
)
from factorloom.sources.months import (
    collect_months,
    read_months,
    write_empty_months,
    write_months,
)
from factorloom.sources.storage import checkpoint
from factorloom.streaming.runner import (
    StreamJob,
    write_running_totals,
    store_batch_and_read_months,
)

_SPREAD_DDL = (
    "model string, year int, month int, stocks long, "
    "long_return double, short_return double, spread double"
)
_OUTCOME_DDL = (
    "gvkey long, iid string, excntry string, year int, month int, "
    "id long, stock_ret double, score float, error double"
)


def r2_stream(forecasts: DataFrame, models: Sequence[str], output: str) -> StreamJob:
    """Maintain each model's error sums by year; the result is its yearly and cumulative R2."""
    totals_job = write_running_totals(error_sums(forecasts, models, ["year"]), output)
    return replace(totals_job, result=lambda: cumulative_r2(totals_job.result()))


def long_short_stream(
    forecasts: DataFrame, models: Sequence[str], output: str
) -> StreamJob:
    """Maintain monthly long-short returns in `spreads`, re-ranking months that receive new rows.

    If a late row leaves a month without ten valid deciles, that month's output is cleared.
    """
    spark = forecasts.sparkSession
    location = f"{output}/spreads"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        received_df, affected_months = store_batch_and_read_months(
            batch_df, batch_id, f"{output}/received"
        )
        spreads = checkpoint(
            leg_returns(monthly_portfolios(decile_holdings(received_df, models)))
        )
        write_months(spreads, location)
        write_empty_months(
            spreads, location, set(affected_months) - set(collect_months(spreads))
        )

    writer = forecasts.writeStream.foreachBatch(process_batch)
    return StreamJob(
        output,
        {"spreads": writer},
        lambda: read_months(spark, location, StructType.fromDDL(_SPREAD_DDL)),
    )


def outcome_stream(scores: DataFrame, panel: DataFrame, output: str) -> StreamJob:
    """Join scores to realized returns by security-month and append the pairs to `outcomes`.

    Either side may arrive arbitrarily late. A stream-stream join would hold both tables in state
    indefinitely and could not split a hot key, so rows are staged in `received` instead, and each
    batch joins its new rows to the affected months. A pair is written by the batch that
    completes it.
    """
    spark = scores.sparkSession
    location = f"{output}/outcomes"
    schema = StructType.fromDDL(_OUTCOME_DDL)
    join_keys = list(SECURITY_MONTH_KEYS)
    combined_df = union_by_name(
        [
            filter_finite(scores, "score").select(*join_keys, "score"),
            filter_finite(drop_missing_identifiers(panel)).select(
                *join_keys, "id", RETURN_COL
            ),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        received_df, _ = store_batch_and_read_months(
            batch_df, batch_id, f"{output}/received"
        )
        is_new = f"batch_id = {batch_id}"

        def join_returns(score_filter: str, return_filter: str) -> DataFrame:
            scored_df = received_df.filter(
                f"score IS NOT NULL AND {score_filter}"
            ).select(*join_keys, "score")
            realized_df = received_df.filter(
                f"{RETURN_COL} IS NOT NULL AND {return_filter}"
            )
            return scored_df.join(
                realized_df.select(*join_keys, "id", RETURN_COL), join_keys
            )

        pairs = join_returns(is_new, "true").unionByName(
            join_returns(f"NOT {is_new}", is_new)
        )
        pairs = pairs.selectExpr(
            "*", f"{RETURN_COL} - score AS error"
        ).sortWithinPartitions(*MONTH_KEYS)
        pairs.write.parquet(f"{location}/batch_id={batch_id}", mode="overwrite")

    writer = combined_df.writeStream.foreachBatch(process_batch)
    return StreamJob(
        output, {"outcomes": writer}, lambda: read_months(spark, location, schema)
    )
