"""Conversions between Spark `array<double>` columns and the NumPy matrices used within tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from factorloom.functions.values import array, finite_or_null, quoted

PACKED = "packed"

_STRIP_CELLS = 2**17


class Block(NamedTuple):
    """Rows from one cross-section, split into a numeric matrix and passthrough columns.

    Attributes:
        rows: The passthrough (non-packed) columns.
        values: The packed columns as a matrix, with NaN for null.
        figures: Optional statistics for the entire cross-section, shaped (statistics, columns).
        slots: The slice of packed columns contained in `values`.
    """

    rows: pa.Table
    values: np.ndarray
    figures: np.ndarray | None = None
    slots: slice = slice(None)

    @property
    def width(self) -> int:
        """The number of packed columns."""
        return self.values.shape[1]

    def column(self, name: str) -> np.ndarray:
        """Return a passthrough column as a NumPy array; numeric nulls become NaN."""
        return self.rows[name].to_numpy()


Step = Callable[[Block], np.ndarray]


def iter_column_batches(block: Block) -> Iterator[Block]:
    """Yield copies of a few columns at a time to limit memory use when sorting or ranking."""
    batch_width = max(1, _STRIP_CELLS // len(block.values))
    for start in range(0, max(block.width, 1), batch_width):
        slots = slice(start, start + batch_width)
        stats = None if block.figures is None else block.figures[:, slots]
        yield Block(block.rows, block.values[:, slots].copy(), stats, slots)


def apply_by_column_batch(step: Step) -> Step:
    """Wrap a column-wise step to update the block in place, one column batch at a time."""

    def apply_in_place(block: Block) -> np.ndarray:
        for batch in iter_column_batches(block):
            block.values[:, batch.slots] = step(batch)
        return block.values

    return apply_in_place


def pack_columns_sql(columns: Iterable[str]) -> str:
    """Build SQL that packs columns into an array of doubles; non-finite values become null."""
    return array(finite_or_null(f"double({quoted(name)})") for name in columns)


def flatten(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional NumPy array."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten(list_array).reshape(len(list_array), -1)


def to_list_array(elements: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `elements` into consecutive lists of the given lengths; NaN becomes null."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(elements, from_pandas=True))


def to_column(values: np.ndarray | pa.Array | list) -> pa.Array:
    """Convert a vector to an Arrow array, or a matrix to a list array; NaN becomes null."""
    if isinstance(values, np.ndarray) and values.ndim == 2:
        return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
    return pa.array(values, from_pandas=True)


def block_from_tables(tables: Iterable[pa.Table], total_rows: int) -> Block:
    """Build a block from tables with `total_rows` rows combined, consuming one table at a time."""
    values, passthrough_tables, offset = None, [], 0
    for table in tables:
        passthrough_tables.append(table.drop_columns(PACKED))
        for chunk in filter(len, table[PACKED].chunks):
            if values is None:
                values = np.empty((total_rows, len(chunk[0])))
            values[offset : offset + len(chunk)] = to_matrix(chunk)
            offset += len(chunk)
    return Block(pa.concat_tables(passthrough_tables).combine_chunks(), values)


def to_block(table: pa.Table) -> Block:
    """Split a table into a writable copy of its packed matrix and its passthrough columns."""
    return block_from_tables([table], len(table))


def from_block(block: Block) -> pa.Table:
    """Convert a block back to an Arrow table, with the packed column last."""
    return block.rows.append_column(PACKED, to_column(block.values))


def keyed_table(
    group: pa.Table, keys: Iterable[str], results: Mapping[str, np.ndarray]
) -> pa.Table:
    """Build a table of one group's results, with the group key repeated on every row."""
    columns = {name: to_column(values) for name, values in results.items()}
    num_rows = len(next(iter(columns.values())))
    return pa.table({key: pa.repeat(group[key][0], num_rows) for key in keys} | columns)
