"""Compute exact ranks for cross-sections that span multiple tasks.

Each column's values are partitioned into ranges of roughly equal size. Every block pre-aggregates
its values into distinct values and counts per range, so even a skewed value that makes up a third
of the table produces only one entry per block. Each task then only needs to process one range of
one column at a time.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.sections.arrays import (
    Block,
    flatten,
    apply_by_column_batch,
    keyed_table,
    iter_column_batches,
    to_list_array,
)
from factorloom.sections.grouping import repartition_by_hash, map_groups
from factorloom.sections.salting import SaltedGroups
from factorloom.session import block_cells

_RANGE_KEYS = ("section", "slot", "value_range")
_RANGE_DDL = "section int, slot long, value_range long"


def rows_per_range(salted: SaltedGroups) -> int:
    """Return the target number of values from one column that a task processes at a time."""
    return max(1, block_cells(salted.blocks.sparkSession) // 4)


def _with_boundaries(salted: SaltedGroups, num_columns: int) -> SaltedGroups:
    """Attach range boundaries to each block as `figures`, sampled from its section's first block.

    The boundaries only affect load balancing, not the results. The number of ranges is capped at
    the sample block's row count, so the per-block value counts never exceed the input table's size.
    """
    target_rows = rows_per_range(salted)

    def compute_boundaries(sample: Block) -> pa.Table:
        num_ranges = min(
            -(-sample.rows["section_rows"][0].as_py() // target_rows),
            len(sample.values),
        )
        boundaries = np.sort(sample.values, axis=0)[
            np.arange(1, num_ranges) * len(sample.values) // num_ranges
        ]
        return keyed_table(
            sample.rows, ["section"], {"figures": boundaries.T.reshape(1, -1)}
        )

    boundaries_df = salted.first_blocks().map_blocks(
        compute_boundaries, "section int, figures array<double>"
    )
    return salted.with_figures(
        boundaries_df,
        (salted.row_count // target_rows + salted.section_count) * num_columns,
    )


def _count_values(strip: Block) -> pa.Table:
    """Return the row count, sorted distinct values and value counts per column (`slot`) and range."""
    values, counts, lengths = [], [], []
    for column, boundaries in zip(strip.values.T, strip.figures.T):
        distinct, value_counts = np.unique(
            column[~np.isnan(column)], return_counts=True
        )
        values.append(distinct)
        counts.append(value_counts)
        lengths.append(
            np.diff(np.r_[0, distinct.searchsorted(boundaries), len(distinct)])
        )
    values, counts, lengths = map(np.concatenate, (values, counts, lengths))
    slot, value_range = np.divmod(np.arange(len(lengths)), len(strip.figures) + 1)
    row_counts = np.diff(np.r_[0, counts.cumsum()][np.r_[0, lengths.cumsum()]])
    return (
        keyed_table(
            strip.rows,
            ["block", "section"],
            {
                "slot": strip.slots.start + slot,
                "value_range": value_range,
                "rows": row_counts,
            },
        )
        .append_column("distinct_values", to_list_array(values, lengths))
        .append_column("counts", to_list_array(counts, lengths))
    )


def _value_counts(groups_with_boundaries: SaltedGroups) -> DataFrame:
    schema = f"block int, {_RANGE_DDL}, rows long, distinct_values array<double>, counts array<long>"
    return groups_with_boundaries.map_blocks(
        lambda block: map(_count_values, iter_column_batches(block)), schema
    )


def _merge_value_counts(
    partial_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the per-block value counts for one range.

    Return the distinct values, their total counts, and each input value's index in the distinct
    values.
    """
    distinct, inverse_indices = np.unique(
        flatten(partial_counts["distinct_values"]), return_inverse=True
    )
    return (
        distinct,
        np.bincount(inverse_indices, flatten(partial_counts["counts"])),
        inverse_indices,
    )


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().value_lengths().to_numpy()


def rank_across_blocks(
    salted: SaltedGroups,
    num_columns: int,
    dense: bool,
    finalize: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> SaltedGroups:
    """Replace the values with `finalize(ranks, counts)`, called once per column batch.

    `counts` holds the number of values in each column across the whole cross-section, or the
    number of distinct values if `dense` is true.
    """

    def rank_range(partial_counts: pa.Table) -> pa.Table:
        distinct, value_counts, inverse_indices = _merge_value_counts(partial_counts)
        rank_increments = np.ones(len(distinct)) if dense else value_counts
        ranks = rank_increments.cumsum() - (rank_increments - 1) / 2
        return (
            partial_counts.select([*_RANGE_KEYS, "block"])
            .append_column(
                "span", pa.repeat(float(rank_increments.sum()), len(partial_counts))
            )
            .append_column(
                "ranks",
                to_list_array(
                    ranks[inverse_indices], _list_lengths(partial_counts["counts"])
                ),
            )
        )

    def rank_block(block: Block, range_results: pa.Table) -> np.ndarray:
        indices_by_slot = np.lexsort(
            [range_results["value_range"], range_results["slot"]]
        ).reshape(num_columns, -1)
        spans = range_results["span"].to_numpy()[indices_by_slot]
        local_ranks = range_results["ranks"]
        rank_offsets = spans.cumsum(axis=1) - spans

        def rank_column_batch(strip: Block) -> np.ndarray:
            for slot, column in enumerate(strip.values.T, strip.slots.start):
                ranks_by_range = (
                    local_ranks[row].values.to_numpy() for row in indices_by_slot[slot]
                )
                ranks = np.concatenate(
                    list(map(np.add, ranks_by_range, rank_offsets[slot]))
                )
                valid_mask = ~np.isnan(column)
                column[valid_mask] = ranks[
                    np.unique(column[valid_mask], return_inverse=True)[1]
                ]
            return finalize(strip.values, spans[strip.slots].sum(axis=1))

        return apply_by_column_batch(rank_column_batch)(block)

    counts_df = _value_counts(_with_boundaries(salted, num_columns))
    partitioned_df = repartition_by_hash(
        counts_df, _RANGE_KEYS, 2 * salted.row_count * num_columns
    )
    schema = f"{_RANGE_DDL}, block int, span double, ranks array<double>"
    return salted.combine(
        map_groups(partitioned_df, _RANGE_KEYS, rank_range, schema), rank_block
    )
