"""Exact quantiles for cross-sections spanning multiple tasks, using iterative histogram refinement.

A bracket is a closed interval of one column's values that contains a target rank. Each pass splits
every bracket into a fixed number of bins, counts the values per bin, and keeps the bins containing
a target rank. Values are shuffled only once each bracket fits in a task. The output per block does
not grow with the table, so shuffle volume scales linearly with the row count.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.values import array, double, ordered_list
from factorloom.sections.arrays import Block, flatten, keyed_table, to_list_array
from factorloom.sections.grouping import repartition_by_hash, map_groups
from factorloom.sections.ranges import rows_per_range
from factorloom.sections.salting import SaltedGroups
from factorloom.sources.storage import checkpoint

_HISTOGRAM_BINS = 256
_COLUMN_KEYS = ("section", "slot", "value_count")
_BRACKET_STATS = ("low", "high", "below", "value_count")
_BRACKET_DDL = "section int, slot long, value_count long, below long"


def _to_sortable_uint(values: np.ndarray) -> np.ndarray:
    """Encode doubles as order-preserving uint64s, so eight passes narrow any range to one value."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(values < 0, ~bits, bits | np.uint64(1 << 63))


def _compute_min_max(block: Block) -> pa.Table:
    stats = {
        "slot": np.arange(block.width),
        "rows": np.count_nonzero(~np.isnan(block.values), axis=0),
        "low": np.fmin.reduce(block.values),
        "high": np.fmax.reduce(block.values),
    }
    return keyed_table(block.rows, ["section"], stats)


def _merge_partial_stats(partial_stats: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = "sum(rows) AS rows", "min(low) AS low", "max(high) AS high"
    return partial_stats.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _iter_bracket_values(
    block: Block,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each column's index, distinct in-bracket values, their counts and bracket stats."""
    for slot, (column, stats) in enumerate(zip(block.values.T, block.figures.T)):
        brackets = stats.reshape(-1, len(_BRACKET_STATS))
        values, counts = np.unique(column[column >= brackets[0, 0]], return_counts=True)
        candidate_brackets = brackets[
            brackets[:, 0].searchsorted(values, side="right") - 1
        ]
        in_bracket = values <= candidate_brackets[:, 1]
        yield slot, values[in_bracket], counts[in_bracket], candidate_brackets[
            in_bracket
        ].T


def _build_bracket_table(
    block: Block, slot: int, figures: np.ndarray, **extra_columns: np.ndarray
) -> pa.Table:
    count_below, value_count = figures[2:].astype(np.int64)
    keys = {
        "slot": np.full(len(count_below), slot),
        "value_count": value_count,
        "below": count_below,
    }
    return keyed_table(block.rows, ["section"], keys | extra_columns)


def _compute_bin_counts(block: Block) -> pa.Table:
    tables = []
    for slot, values, counts, bracket_stats in _iter_bracket_values(block):
        low, high = _to_sortable_uint(bracket_stats[:2])
        bins = (
            (_to_sortable_uint(values) - low) // ((high - low) // _HISTOGRAM_BINS + 1)
        ).astype(np.int64)
        bin_keys = bracket_stats[2].astype(np.int64) * _HISTOGRAM_BINS + bins
        _, starts, sizes = np.unique(bin_keys, return_index=True, return_counts=True)
        bin_stats = {
            "part": bins[starts],
            "rows": np.add.reduceat(counts, starts),
            "low": values[starts],
            "high": values[starts + sizes - 1],
        }
        tables.append(
            _build_bracket_table(block, slot, bracket_stats[:, starts], **bin_stats)
        )
    return pa.concat_tables(tables).combine_chunks()


def _list_bracket_values(block: Block) -> Iterator[pa.Table]:
    for slot, values, counts, bracket_stats in _iter_bracket_values(block):
        _, starts, sizes = np.unique(
            bracket_stats[2], return_index=True, return_counts=True
        )
        yield (
            _build_bracket_table(block, slot, bracket_stats[:, starts])
            .append_column("distinct_values", to_list_array(values, sizes))
            .append_column("counts", to_list_array(counts, sizes))
        )


def _with_brackets(
    salted: SaltedGroups, width: int, brackets: DataFrame, max_brackets: int
) -> SaltedGroups:
    """Attach each column's sorted brackets as `Block.figures`, null-padded to `max_brackets`."""
    size = max_brackets * len(_BRACKET_STATS)
    flattened = f"flatten({ordered_list('below', array(_BRACKET_STATS))})"
    padded = (
        f"slice(concat({flattened}, array_repeat(double(NULL), {size})), 1, {size})"
    )
    bracket_stats = (
        brackets.groupBy("section", "slot")
        .agg(F.expr(f"{padded} AS figures"))
        .groupBy("section")
        .agg(F.expr(f"flatten({ordered_list('slot', 'figures')})"))
    )
    return salted.with_figures(bracket_stats, salted.section_count * width * size)


def _narrow_brackets(
    salted: SaltedGroups, width: int, column_stats: DataFrame, levels: Sequence[float]
) -> SaltedGroups:
    """Refine and attach brackets until each fits in a task or contains one distinct value."""
    contains_target_rank = f"""exists({array(map(double, levels))}, p ->
        ceil(p * (value_count - 1)) >= below AND floor(p * (value_count - 1)) < below + rows)"""
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*_COLUMN_KEYS, "below").orderBy("low")
    )
    brackets = column_stats
    while True:
        sizes = brackets.groupBy(*_COLUMN_KEYS).agg(
            F.expr("count(*) AS brackets"),
            F.expr("max(if(low < high, rows, 0)) AS largest"),
        )
        max_brackets, max_bracket_rows = sizes.selectExpr(
            "max(brackets)", "max(largest)"
        ).first()
        bracketed = _with_brackets(salted, width, brackets, max_brackets)
        if max_bracket_rows <= rows_per_range(salted):
            return bracketed
        ddl = f"{_BRACKET_DDL}, part long, rows long, low double, high double"
        brackets = checkpoint(
            _merge_partial_stats(
                bracketed.map_blocks(_compute_bin_counts, ddl),
                *_COLUMN_KEYS,
                "below",
                "part",
            )
            .withColumn("below", F.col("below") + cumulative_count - F.col("rows"))
            .filter(contains_target_rank)
            .drop("part")
            .unionByName(column_stats.filter("value_count = 0"))
        )


def quantiles_across_blocks(
    salted: SaltedGroups, width: int, levels: Sequence[float]
) -> DataFrame:
    """Compute linearly interpolated quantiles as (`section`, `slot`, `value_count`, `quantiles`)."""

    def find_interpolation_bounds(group: pa.Table) -> pa.Table:
        distinct_values, inverse = np.unique(
            flatten(group["distinct_values"]), return_inverse=True
        )
        counts = np.bincount(inverse, flatten(group["counts"]))
        target_ranks = np.multiply(levels, group["value_count"][0].as_py() - 1)
        start_ranks = group["below"][0].as_py() + np.r_[0, counts.cumsum()]
        padded_values = np.r_[np.nan, distinct_values, np.nan]
        lower, upper = padded_values[
            start_ranks.searchsorted(
                [np.floor(target_ranks), np.ceil(target_ranks)], "right"
            )
        ]
        level_idx = np.flatnonzero(~np.isnan(np.fmin(lower, upper)))
        bounds = {
            "fraction": target_ranks[level_idx] % 1,
            "lower": lower[level_idx],
            "upper": upper[level_idx],
        }
        return keyed_table(group, _COLUMN_KEYS, {"level": level_idx} | bounds)

    ddl = "section int, slot long, rows long, low double, high double"
    column_stats = _merge_partial_stats(
        salted.map_blocks(_compute_min_max, ddl), "section", "slot"
    )
    column_stats = checkpoint(
        column_stats.selectExpr("*", "rows AS value_count", "0L AS below")
    )
    bracket_values = _narrow_brackets(salted, width, column_stats, levels).map_blocks(
        _list_bracket_values,
        f"{_BRACKET_DDL}, distinct_values array<double>, counts array<long>",
    )
    keys = (*_COLUMN_KEYS, "below")
    max_rows = salted.section_count * 2 * len(levels) * rows_per_range(salted)
    estimated_cells = 2 * width * min(max_rows, salted.row_count)
    ddl = (
        "section int, slot long, value_count long, "
        "level long, fraction double, lower double, upper double"
    )
    null_quantiles = f"array_repeat(double(NULL), {len(levels)}) AS quantiles"
    return (
        map_groups(
            repartition_by_hash(bracket_values, keys, estimated_cells),
            keys,
            find_interpolation_bounds,
            ddl,
        )
        .groupBy(*_COLUMN_KEYS, "level")
        .agg(
            F.expr("max(lower) + (max(upper) - max(lower)) * max(fraction) AS quantile")
        )
        .groupBy(*_COLUMN_KEYS)
        .agg(F.expr(f"{ordered_list('level', 'quantile')} AS quantiles"))
        .unionByName(
            column_stats.filter("value_count = 0").selectExpr(
                *_COLUMN_KEYS, null_quantiles
            )
        )
    )
