"""Approximate versions of the exact operators, using mergeable sketches to avoid shuffling rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.columns import MONTH_KEYS
from factorloom.frames import broadcast_if_small
from factorloom.functions.values import (
    array,
    clip,
    double,
    finite_or_null,
    quoted,
    text,
)
from factorloom.operators.accuracy import by_model
from factorloom.operators.ranking import DECILES
from factorloom.operators.scaling import WINSOR_LEVELS
from factorloom.sources.storage import checkpoint

RANK_ERROR = 0.001

# A theta sketch with 2^14 entries is exact up to that cardinality and has about 0.8% error above it.
_SKETCH_LOG_SIZE = 14


def _percentile_approx_sql(
    value_sql: str, levels: Sequence[float], rank_error: float
) -> str:
    return f"percentile_approx({value_sql}, {array(map(double, levels))}, {round(2 / rank_error)})"


def _with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    values_per_group: int,
) -> DataFrame:
    """Join per-group aggregates back to `df`, estimating broadcast size from `values_per_group`."""
    aggregates_df = checkpoint(df.groupBy(*keys).agg(*agg_exprs))
    return df.join(
        broadcast_if_small(
            aggregates_df, aggregates_df.count() * values_per_group * 32
        ),
        list(keys),
    )


def _select_finite_columns(
    panel: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    finite_exprs = (
        f"{finite_or_null(quoted(name))} AS {quoted(name)}" for name in columns
    )
    return panel.selectExpr(*passthrough_cols, *MONTH_KEYS, *finite_exprs)


def approx_quantiles(
    panel: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float],
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Compute `quantiles` within `rank_error` and an exact `value_count` per month and column."""
    summaries_sql = array(
        f"""named_struct('column_name', {text(name)}, 'value_count', count({quoted(name)}),
            'quantiles', {_percentile_approx_sql(quoted(name), levels, rank_error)})"""
        for name in columns
    )
    monthly_df = (
        _select_finite_columns(panel, columns)
        .groupBy(*MONTH_KEYS)
        .agg(F.expr(f"{summaries_sql} AS summaries"))
    )
    return monthly_df.selectExpr(*MONTH_KEYS, "inline(summaries)")


def approx_winsorize(
    panel: DataFrame,
    columns: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    levels: tuple[float, float] = WINSOR_LEVELS,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Clip each column to its approximate monthly quantiles."""
    bounds_by_col = {
        quoted(name): f"bounds_{index}" for index, name in enumerate(columns)
    }
    agg_exprs = [
        F.expr(f"{_percentile_approx_sql(col, levels, rank_error)} AS {bounds}")
        for col, bounds in bounds_by_col.items()
    ]
    joined_df = _with_group_aggregates(
        _select_finite_columns(panel, columns, passthrough_cols),
        MONTH_KEYS,
        agg_exprs,
        2 * len(columns),
    )
    clip_exprs = (
        f"{clip(col, f'{bounds}[0]', f'{bounds}[1]')} AS {col}"
        for col, bounds in bounds_by_col.items()
    )
    return joined_df.selectExpr(*passthrough_cols, *MONTH_KEYS, *clip_exprs)


def approx_deciles(
    forecasts: DataFrame, models: Sequence[str], rank_error: float = RANK_ERROR
) -> DataFrame:
    """Assign each finite forecast to a monthly decile using nine approximate breakpoints.

    Missing forecasts are sketched as infinity because they count towards the monthly row count.
    The breakpoints below a forecast give its minimum rank, which also keeps very small months exact.
    """
    levels = [decile / DECILES for decile in range(1, DECILES)]
    breakpoints_sql = _percentile_approx_sql(
        "coalesce(forecast, double('inf'))", levels, rank_error
    )
    agg_exprs = [F.expr(f"{breakpoints_sql} AS cuts"), F.expr("count(*) AS stocks")]
    joined_df = _with_group_aggregates(
        by_model(forecasts, models, [*MONTH_KEYS, "id"]),
        ["model", *MONTH_KEYS],
        agg_exprs,
        DECILES,
    )
    min_rank_sql = (
        f"ceil(size(filter(cuts, cut -> cut < forecast)) * stocks / {DECILES}) + 1"
    )
    return joined_df.filter("forecast IS NOT NULL").selectExpr(
        "model",
        *MONTH_KEYS,
        "id",
        "forecast",
        f"int({DECILES} * ({min_rank_sql}) DIV (stocks + 1)) AS bucket",
    )


def approx_universe(panel: DataFrame) -> DataFrame:
    """Estimate distinct security and issuer counts by country and year, by year, and overall.

    Sketches are built once at the finest grain, then merged for the higher rollup levels.
    """
    sketch_cols = {"securities": "id", "issuers": "gvkey"}
    level_sql = (
        "CASE grouping_id() WHEN 0 THEN 'country' WHEN 1 THEN 'year' ELSE 'all' END"
    )
    sketches_df = panel.groupBy("year", "excntry").agg(
        F.expr("count(*) AS row_count"),
        *(
            F.expr(f"theta_sketch_agg({col}, {_SKETCH_LOG_SIZE}) AS {alias}")
            for alias, col in sketch_cols.items()
        ),
    )
    return (
        sketches_df.rollup("year", "excntry")
        .agg(
            F.expr(f"{level_sql} AS level"),
            F.expr("sum(row_count) AS row_count"),
            *(
                F.expr(
                    f"theta_sketch_estimate(theta_union_agg({alias}, {_SKETCH_LOG_SIZE})) AS {alias}"
                )
                for alias in sketch_cols
            ),
        )
        .select("level", "year", "excntry", "row_count", *sketch_cols)
    )
