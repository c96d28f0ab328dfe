"""Sort stocks into monthly portfolios by forecast and compute holdings, returns and turnover."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.columns import (
    MONTH_KEYS,
    PREDICTION_COL,
    RETURN_COL,
    SECURITY_MONTH_KEYS,
)
from factorloom.functions.calendar import month_index
from factorloom.functions.values import (
    UNBOUNDED_FRAME,
    mean_if_complete,
    finite_or_null,
    explode_with_position,
)
from factorloom.operators.accuracy import by_model
from factorloom.operators.cleaning import filter_finite
from factorloom.operators.ranking import DECILES, average_ranks, rank_buckets
from factorloom.sections.arrays import PACKED, Block, pack_columns_sql
from factorloom.sections.panel import CrossSections, Results

MODEL_MONTH = ("model", *MONTH_KEYS)
SHORT_BUCKET, LONG_BUCKET = 0, DECILES - 1
PORTFOLIOS = tuple(f"port_{number}" for number in range(1, DECILES + 2))
SHORT_LEG = PORTFOLIOS[SHORT_BUCKET]
LONG_LEG = PORTFOLIOS[LONG_BUCKET]
LONG_SHORT = PORTFOLIOS[-1]


def _rank_forecasts(
    sections: CrossSections, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Rank forecasts per model (`slot`) and month, adding `avg_rank` and the row count `stocks`."""
    window_sql = "PARTITION BY slot, year, month ORDER BY forecast NULLS LAST"
    avg_rank_sql = f"(rank() OVER ({window_sql}) + count(*) OVER ({window_sql})) / 2"
    unsalted_ranks_df = sections.whole.selectExpr(
        *passthrough_cols, explode_with_position(PACKED, "forecast")
    ).selectExpr(
        "*",
        f"if(forecast IS NULL, NULL, {avg_rank_sql}) AS avg_rank",
        f"count(*) OVER ({window_sql} {UNBOUNDED_FRAME}) AS stocks",
    )
    if not sections.salted:
        return unsalted_ranks_df
    salted_ranks_df = (
        average_ranks(sections)
        .salted.rows()
        .selectExpr("*", explode_with_position(PACKED, "avg_rank"))
        .selectExpr(
            *passthrough_cols,
            "slot",
            "forecasts[slot] AS forecast",
            "avg_rank",
            "section_rows AS stocks",
        )
    )
    return unsalted_ranks_df.unionByName(salted_ranks_df)


def decile_holdings(forecasts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Assign each row a monthly decile `bucket` (0 to 9) per `model`, and a `leg` if applicable.

    The bucket is floor(10 * rank / (stocks + 1)). Tied forecasts get the same rank and bucket.
    Rows with a missing forecast count towards `stocks` but get a null bucket.
    """
    packed_df = forecasts.withColumns(
        {
            RETURN_COL: F.expr(finite_or_null(RETURN_COL)),
            "forecasts": F.expr(pack_columns_sql(models)),
        }
    )
    sections = CrossSections.of(
        packed_df, models, carry=["id", RETURN_COL, "forecasts"]
    )
    passthrough_cols = [*MONTH_KEYS, "id", RETURN_COL]
    leg_sql = f"CASE bucket WHEN {LONG_BUCKET} THEN 'long' WHEN {SHORT_BUCKET} THEN 'short' END"
    return (
        _rank_forecasts(sections, passthrough_cols)
        .selectExpr(
            f"{sections.name_of()} AS model",
            *passthrough_cols,
            "forecast",
            "avg_rank",
            "stocks",
            f"int(floor({DECILES} * avg_rank / (stocks + 1))) AS bucket",
        )
        .selectExpr("*", f"{leg_sql} AS leg")
    )


def decile_returns(holdings: DataFrame) -> DataFrame:
    """Compute each bucket's size, mean forecast and equal-weighted return.

    A bucket's return is null if any of its holdings has a null return.
    """
    return (
        holdings.filter("bucket IS NOT NULL")
        .groupBy(*MODEL_MONTH, "bucket")
        .agg(
            F.expr("count(*) AS stocks"),
            F.expr("avg(forecast) AS mean_forecast"),
            F.expr(f"{mean_if_complete(RETURN_COL)} AS mean_return"),
            F.expr("max(stocks) AS month_stocks"),
        )
    )


def monthly_portfolios(holdings: DataFrame) -> DataFrame:
    """Pivot decile returns into `port_1` to `port_10` and add the long-short spread `port_11`.

    Months with any missing decile return are dropped.
    """
    decile_cols = (
        F.expr(f"max(if(bucket = {bucket}, mean_return, NULL)) AS {PORTFOLIOS[bucket]}")
        for bucket in range(DECILES)
    )
    return (
        decile_returns(holdings)
        .groupBy(*MODEL_MONTH)
        .agg(F.expr("max(month_stocks) AS stocks"), *decile_cols)
        .dropna(subset=PORTFOLIOS[:DECILES])
        .selectExpr("*", f"{LONG_LEG} - {SHORT_LEG} AS {LONG_SHORT}")
    )


def leg_returns(portfolios: DataFrame) -> DataFrame:
    """Select `long_return`, `short_return` and `spread` from the `monthly_portfolios` output."""
    return portfolios.selectExpr(
        *MODEL_MONTH,
        "stocks",
        f"{LONG_LEG} AS long_return",
        f"{SHORT_LEG} AS short_return",
        f"{LONG_SHORT} AS spread",
    )


def monthly_turnover(
    holdings: DataFrame, count_full_turnover: bool = False
) -> DataFrame:
    """Compute the fraction of each leg's holdings not retained in the next calendar month.

    Duplicate ids count as in a many-to-many join, computed by multiplying counts instead of joining
    rows. Holdings with a null id are never retained. Turnover is null when nothing is retained,
    unless `count_full_turnover` is set and the leg has holdings in the next month.
    """

    def build_next_month_sql(value_sql: str, partition_by: str) -> str:
        frame_sql = (
            f"ORDER BY {month_index()} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
        )
        return f"max({value_sql}) OVER (PARTITION BY {partition_by} {frame_sql})"

    next_copies_sql = build_next_month_sql(
        "if(id IS NULL, 0, copies)", "model, leg, id"
    )
    is_turnover_defined = (
        f"{build_next_month_sql('held', 'model, leg')} > 0"
        if count_full_turnover
        else "retained > 0"
    )
    return (
        holdings.filter("leg IS NOT NULL")
        .groupBy("model", "leg", *MONTH_KEYS, "id")
        .agg(F.expr("count(*) AS copies"))
        .selectExpr("*", f"coalesce({next_copies_sql}, 0) AS next_copies")
        .groupBy("model", "leg", *MONTH_KEYS)
        .agg(
            F.expr("sum(copies) AS held"),
            F.expr("sum(copies * next_copies) AS retained"),
        )
        .selectExpr(
            "*",
            f"if({is_turnover_defined}, (held - retained) / held, NULL) AS turnover",
        )
    )


def top_n_portfolios(
    forecasts: DataFrame, models: Sequence[str], leg_size: int = 50
) -> DataFrame:
    """Compute monthly returns of the top and bottom `leg_size` stocks by forecast.

    Months with too few stocks are split in half instead. Taking 2 * `leg_size` rows from each end
    is enough to determine the actual leg size. Spark applies this limit within each task before
    the shuffle, which avoids sorting an entire month.
    """
    forecasts_df = by_model(
        forecasts,
        models,
        [*MONTH_KEYS, "id", f"{finite_or_null(RETURN_COL)} AS {RETURN_COL}"],
    )
    forecasts_df = forecasts_df.filter("forecast IS NOT NULL")
    month_window = Window.partitionBy(*MODEL_MONTH)

    def compute_leg_returns(
        output_col: str, sort_fn: Callable[[str], Column]
    ) -> DataFrame:
        order_by = [sort_fn(column) for column in ("forecast", "id", RETURN_COL)]
        return (
            forecasts_df.withColumn(
                "place", F.row_number().over(month_window.orderBy(*order_by))
            )
            .filter(f"place <= {2 * leg_size}")
            .withColumn("available", F.count("*").over(month_window))
            .filter("2 * place <= available")
            .groupBy(*MODEL_MONTH)
            .agg(
                F.expr("int(count(*)) AS leg_size"),
                F.expr(f"{mean_if_complete(RETURN_COL)} AS {output_col}"),
            )
        )

    legs_df = compute_leg_returns("long_return", F.desc_nulls_first).join(
        compute_leg_returns("short_return", F.asc_nulls_last).drop("leg_size"),
        list(MODEL_MONTH),
    )
    return legs_df.selectExpr("*", "long_return - short_return AS spread")


def with_realized_returns(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Build portfolio input by joining predictions to each security-month's mean return and `id`."""
    realized_df = (
        filter_finite(panel)
        .groupBy(*SECURITY_MONTH_KEYS)
        .agg(F.expr("min(id) AS id"), F.expr(f"avg({RETURN_COL}) AS {RETURN_COL}"))
    )
    return predictions.filter(f"{PREDICTION_COL} IS NOT NULL").join(
        realized_df, list(SECURITY_MONTH_KEYS)
    )


def factor_spreads(panel: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Compute each factor's monthly top-minus-bottom decile `spread`; null if a decile is empty."""
    num_factors = len(factors)

    def compute_bucket_totals(block: Block) -> np.ndarray:
        row_indices, factor_indices = np.nonzero(~np.isnan(block.values))
        bin_indices = (
            block.values[row_indices, factor_indices].astype(int) * num_factors
            + factor_indices
        )
        return_sums = np.bincount(
            bin_indices, block.column(RETURN_COL)[row_indices], DECILES * num_factors
        )
        return np.concatenate(
            [np.bincount(bin_indices, None, DECILES * num_factors), return_sums],
            dtype=float,
        )

    def compute_spreads(totals: np.ndarray) -> Results:
        stock_counts, return_sums = totals.reshape(2, DECILES, num_factors)
        mean_returns = return_sums / np.maximum(stock_counts, 1)
        spread = np.where(
            stock_counts.all(axis=0),
            mean_returns[LONG_BUCKET] - mean_returns[SHORT_BUCKET],
            np.nan,
        )
        return {"feature": factors, "spread": spread}

    sections = CrossSections.of(filter_finite(panel), factors, carry=[RETURN_COL])
    return rank_buckets(sections).aggregate(
        compute_bucket_totals, compute_spreads, "feature string, spread double"
    )
