"""Cross-sectional ranking of packed columns, with rank-based bucketing and scaling."""

from collections.abc import Callable

import numpy as np

from factorloom.operators.scaling import fill_with_median
from factorloom.operators.summaries import value_counts
from factorloom.sections.panel import CrossSections
from factorloom.sections.ranges import rank_across_blocks

DECILES = 10


def matrix_ranks(values: np.ndarray, dense: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's 1-based ascending ranks and value count (distinct count if `dense`).

    Ties get their average rank, or the same dense rank if `dense`. NaN values are not ranked.
    """
    is_missing = np.isnan(values)
    columns = np.ascontiguousarray(np.where(is_missing, np.inf, values).T)
    sort_indices = columns.argsort(axis=1)
    sorted_values = np.take_along_axis(columns, sort_indices, axis=1)
    is_tie_start = np.ones(columns.shape, dtype=bool)
    is_tie_start[:, 1:] = sorted_values[:, 1:] != sorted_values[:, :-1]
    if dense:
        sorted_ranks = is_tie_start.cumsum(axis=1)
    else:
        tie_starts = np.flatnonzero(is_tie_start)
        tie_sizes = np.diff(tie_starts, append=columns.size)
        sorted_ranks = np.repeat(
            tie_starts % len(values) + (tie_sizes + 1) / 2, tie_sizes
        ).reshape(columns.shape)
    np.put_along_axis(columns, sort_indices, sorted_ranks, axis=1)
    ranks = np.where(is_missing, np.nan, columns.T)
    return ranks, np.fmax.reduce(ranks, initial=0) if dense else value_counts(values)


def _transform_ranks(
    sections: CrossSections,
    transform_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    dense: bool = False,
) -> CrossSections:
    return sections.transform(
        lambda block: transform_fn(*matrix_ranks(block.values, dense)),
        lambda salted: rank_across_blocks(salted, sections.width, dense, transform_fn),
    )


def average_ranks(sections: CrossSections) -> CrossSections:
    """Compute 1-based ascending ranks, averaging ties and preserving missing values."""
    return _transform_ranks(sections, lambda ranks, _: ranks)


def centre_ranks(ranks: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """Subtract the mean rank from the average ranks of `count` values."""
    return ranks - (count + 1) / 2


def centred_ranks(sections: CrossSections) -> CrossSections:
    """Compute mean-centred average ranks, which avoid numerical cancellation in sums of products."""
    return _transform_ranks(sections, centre_ranks)


def rank_buckets(sections: CrossSections, buckets: int = DECILES) -> CrossSections:
    """Bucket each column's n values as floor(buckets * rank / (n + 1)).

    Unlike `ntile`, this always assigns tied values to the same bucket.
    """
    return _transform_ranks(
        sections, lambda ranks, count: np.floor(buckets * ranks / (count + 1))
    )


def rank_scale(sections: CrossSections) -> CrossSections:
    """Impute missing values with the median, then scale dense ranks linearly to [-1, 1].

    A column that is constant or all null in a cross-section is set to 0 there, so no nulls remain.
    """

    def scale_ranks(ranks: np.ndarray, distinct_counts: np.ndarray) -> np.ndarray:
        return np.where(
            distinct_counts > 1,
            2 * (ranks - 1) / np.maximum(distinct_counts - 1, 1) - 1,
            0.0,
        )

    return _transform_ranks(fill_with_median(sections), scale_ranks, dense=True)
