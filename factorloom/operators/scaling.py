"""Cross-sectional factor normalization: winsorization, centring, scaling and imputation."""

from collections.abc import Callable, Collection, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.values import ordered_list
from factorloom.operators.summaries import (
    matrix_moments,
    matrix_quantiles,
    moments_across_blocks,
)
from factorloom.sections.arrays import Block, Step, apply_by_column_batch
from factorloom.sections.brackets import quantiles_across_blocks
from factorloom.sections.panel import CrossSections
from factorloom.sections.salting import SaltedGroups

WINSOR_LEVELS = (0.01, 0.99)

Adjustment = Callable[..., np.ndarray]


def _adjust_blocks(
    salted: SaltedGroups,
    column_stats_df: DataFrame,
    stats_sql: str,
    stats_per_section: int,
    block_fn: Step,
) -> SaltedGroups:
    """Apply `block_fn` using the statistics array `stats_sql` of each section and column."""
    section_stats_df = column_stats_df.groupBy("section").agg(
        F.expr(f"flatten({ordered_list('slot', stats_sql)})")
    )
    return salted.with_figures(
        section_stats_df, salted.section_count * stats_per_section
    ).then(apply_by_column_batch(block_fn))


def _adjust_by_quantiles(
    sections: CrossSections,
    levels: Sequence[float],
    adjust_fn: Adjustment,
    only: Collection[str] | None = None,
) -> CrossSections:
    column_mask = [only is None or name in only for name in sections.names]

    def adjust_block(block: Block) -> np.ndarray:
        return np.where(
            column_mask[block.slots],
            adjust_fn(block.values, *block.figures),
            block.values,
        )

    def adjust_salted(salted: SaltedGroups) -> SaltedGroups:
        quantiles_df = quantiles_across_blocks(salted, sections.width, levels)
        return _adjust_blocks(
            salted,
            quantiles_df,
            "quantiles",
            sections.width * len(levels),
            adjust_block,
        )

    return sections.transform(
        lambda block: adjust_block(
            block._replace(figures=matrix_quantiles(block.values, levels))
        ),
        adjust_salted,
    )


def winsorize(
    sections: CrossSections,
    levels: tuple[float, float] = WINSOR_LEVELS,
    only: Collection[str] | None = None,
) -> CrossSections:
    """Clip all columns, or those in `only`, to their exact cross-sectional quantiles at `levels`."""
    return _adjust_by_quantiles(sections, levels, np.clip, only)


def zscore(sections: CrossSections) -> CrossSections:
    """Compute z-scores using the population standard deviation; constant columns become null."""

    def scale_block(block: Block) -> np.ndarray:
        mean, stddev = block.figures
        return (block.values - mean) / np.where(stddev > 0, stddev, np.nan)

    def scale_unsalted(block: Block) -> np.ndarray:
        moments = matrix_moments(block.values)
        return scale_block(
            block._replace(figures=np.array([moments["mean"], moments["deviation"]]))
        )

    def scale_salted(salted: SaltedGroups) -> SaltedGroups:
        moments_df = moments_across_blocks(salted)
        return _adjust_blocks(
            salted,
            moments_df,
            "array(mean, deviation)",
            2 * sections.width,
            scale_block,
        )

    return sections.transform(scale_unsalted, scale_salted)


def standardize(
    sections: CrossSections, levels: tuple[float, float] = WINSOR_LEVELS
) -> CrossSections:
    """Winsorize, then z-score the clipped values so outliers do not dominate a factor's scale."""
    return zscore(winsorize(sections, levels))


def fill_with_median(sections: CrossSections) -> CrossSections:
    """Impute missing values with the median; an all-null column stays null."""
    return _adjust_by_quantiles(
        sections, [0.5], lambda x, median: np.where(np.isnan(x), median, x)
    )


def centre_on_median(sections: CrossSections) -> CrossSections:
    """Subtract the median to keep sums of squares numerically stable, even with outliers."""
    return _adjust_by_quantiles(sections, [0.5], np.subtract)
