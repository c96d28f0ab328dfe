"""Exact quantiles and moments of every packed column in each cross-section."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.values import UNBOUNDED_FRAME
from factorloom.sections.arrays import Block, keyed_table, iter_column_batches
from factorloom.sections.brackets import quantiles_across_blocks
from factorloom.sections.panel import CrossSections, Results
from factorloom.sections.salting import SaltedGroups

_VALUE_COUNT_DDL = "slot long, value_count long"


def value_counts(values: np.ndarray) -> np.ndarray:
    """Count the non-NaN values in each column of a matrix."""
    return np.count_nonzero(~np.isnan(values), axis=0)


def matrix_quantiles(values: np.ndarray, probabilities: Sequence[float]) -> np.ndarray:
    """Return a quantile matrix with one row per probability and one column per input column.

    Quantiles are linearly interpolated at position p * (n - 1). All-NaN columns yield NaN.
    """
    sorted_values = np.sort(values, axis=0)
    position = np.outer(probabilities, np.maximum(value_counts(values) - 1, 0))
    lower = np.take_along_axis(sorted_values, np.floor(position).astype(int), axis=0)
    upper = np.take_along_axis(sorted_values, np.ceil(position).astype(int), axis=0)
    return lower + (upper - lower) * (position % 1)


def matrix_moments(values: np.ndarray) -> Results:
    """Compute the `mean`, `deviation` and `maximum` of each column.

    `deviation` is the population standard deviation and is exactly 0 for constant columns.
    Values are summed in sorted order so that floating-point rounding is independent of row order.
    """
    values = np.sort(values, axis=0)
    counts = value_counts(values)
    counts = np.where(counts > 0, counts, np.nan)
    mean = np.nansum(values, axis=0) / counts
    stddev = np.sqrt(np.nansum(np.square(values - mean), axis=0) / counts)
    maximum = np.fmax.reduce(values)
    stddev[np.fmin.reduce(values) == maximum] = 0.0
    return {"mean": mean, "deviation": stddev, "maximum": maximum}


def _summarize_columns(
    block: Block, stats_fn: Callable[[np.ndarray], Results]
) -> Results:
    """Compute each column's `slot`, `value_count` and `stats_fn` statistics in column batches."""
    batch_stats = [
        {"value_count": value_counts(batch.values), **stats_fn(batch.values)}
        for batch in iter_column_batches(block)
    ]
    combined = {
        name: np.concatenate([stats[name] for stats in batch_stats])
        for name in batch_stats[0]
    }
    return {"slot": np.arange(block.width)} | combined


def moments_across_blocks(salted: SaltedGroups) -> DataFrame:
    """Compute `matrix_moments` per block and merge the partial results by `section` and `slot`."""
    block_stats_df = salted.map_blocks(
        lambda block: keyed_table(
            block.rows, ["section", "block"], _summarize_columns(block, matrix_moments)
        ),
        "section int, block int, slot long, n long, mean double, deviation double, maximum double",
    )
    window = f"OVER (PARTITION BY section, slot ORDER BY block {UNBOUNDED_FRAME})"
    sum_of_squares = "n * (pow(deviation, 2) + pow(mean - overall, 2))"
    is_constant = "max(deviation) = 0 AND min(maximum) = max(maximum)"
    return (
        block_stats_df.selectExpr(
            "*", f"sum(n * mean) {window} / sum(n) {window} AS overall"
        )
        .selectExpr(
            "*", f"sum({sum_of_squares}) {window} / sum(n) {window} AS variance"
        )
        .groupBy("section", "slot")
        .agg(
            F.expr("max(overall) AS mean"),
            F.expr(f"if({is_constant}, 0D, sqrt(max(variance))) AS deviation"),
            F.expr("max(maximum) AS maximum"),
        )
    )


def _with_column_names(sections: CrossSections, stats_df: DataFrame) -> DataFrame:
    stat_cols = [
        name for name in stats_df.columns if name not in (*sections.keys, "slot")
    ]
    return stats_df.selectExpr(
        *sections.keys, f"{sections.name_of()} AS column_name", *stat_cols
    )


def column_quantiles(
    sections: CrossSections, probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact quantiles of each column per cross-section.

    Returns the section keys, `column_name`, `value_count` and a `quantiles` array with one
    element per probability.
    """
    stats_df = sections.summarize(
        lambda block: _summarize_columns(
            block, lambda x: {"quantiles": matrix_quantiles(x, probabilities).T}
        ),
        f"{_VALUE_COUNT_DDL}, quantiles array<double>",
        lambda salted: quantiles_across_blocks(salted, sections.width, probabilities),
    )
    return _with_column_names(sections, stats_df)


def column_moments(sections: CrossSections) -> DataFrame:
    """Compute summary statistics of each column per cross-section.

    Returns the section keys, `column_name`, `value_count`, `mean`, `deviation` (population
    standard deviation), `median` and `maximum`.
    """

    def summarize_block(block: Block) -> Results:
        return _summarize_columns(
            block,
            lambda x: {**matrix_moments(x), "median": matrix_quantiles(x, [0.5])[0]},
        )

    def summarize_salted_groups(salted: SaltedGroups) -> DataFrame:
        medians_df = quantiles_across_blocks(salted, sections.width, [0.5])
        medians_df = medians_df.selectExpr(
            "* EXCEPT (quantiles)", "quantiles[0] AS median"
        )
        return medians_df.join(moments_across_blocks(salted), ["section", "slot"])

    ddl = f"{_VALUE_COUNT_DDL}, mean double, deviation double, median double, maximum double"
    return _with_column_names(
        sections, sections.summarize(summarize_block, ddl, summarize_salted_groups)
    )


def column_deviations(sections: CrossSections) -> DataFrame:
    """Compute the population standard deviation of each column per cross-section.

    Returns the section keys, `column_name` and `deviation`. Raw values do not need to be
    shuffled between blocks.
    """
    stats_df = sections.summarize(
        lambda block: _summarize_columns(block, matrix_moments),
        "slot long, deviation double",
        lambda salted: moments_across_blocks(salted).drop("mean", "maximum"),
    )
    return _with_column_names(sections, stats_df)
