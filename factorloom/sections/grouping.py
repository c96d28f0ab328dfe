"""Apply a function to groups whose sizes are known to be bounded."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from heapq import heappush, heapreplace
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.frames import constant
from factorloom.session import block_cells

# Groups are sized and assigned to partitions by hash bucket, which bounds what the driver collects.
_NUM_HASH_BUCKETS = 4093
_CHUNK_BYTES = 8 << 20
_BATCH_BYTES = 1 << 20

PartitionFunc = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _task_count(df: DataFrame, total_cells: int) -> int:
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, ceil(total_cells / block_cells(spark) / cores))


def repartition_by_hash(
    df: DataFrame, keys: Sequence[str], total_cells: int
) -> DataFrame:
    """Hash-partition about `total_cells` values by key, for groups much smaller than a partition."""
    return df.repartition(_task_count(df, total_cells), *keys)


def hash_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket of a row's group key. A few groups may share a bucket."""
    return F.pmod(F.hash(*keys), F.lit(_NUM_HASH_BUCKETS))


def repartition_by_load(
    df: DataFrame, keys: Sequence[str], bucket_cells: Mapping[int, int]
) -> DataFrame:
    """Repartition to balance task load, using the measured cell count of each `hash_bucket`.

    Buckets are assigned largest first to the least-loaded partition. If that partition is non-empty
    and would exceed the block size, the bucket goes to a new partition instead.
    """
    loads = [
        (0, partition_id)
        for partition_id in range(_task_count(df, sum(bucket_cells.values())))
    ]
    assignments = [0] * _NUM_HASH_BUCKETS
    max_cells = block_cells(df.sparkSession)
    for bucket in sorted(
        bucket_cells, key=lambda bucket: (-bucket_cells[bucket], bucket)
    ):
        if loads[0][0] and loads[0][0] + bucket_cells[bucket] > max_cells:
            heappush(loads, (0, len(loads)))
        load, assignments[bucket] = loads[0]
        heapreplace(loads, (load + bucket_cells[bucket], assignments[bucket]))
    partition_id = F.get(constant(assignments, "array<int>"), hash_bucket(keys))
    return df.repartitionById(len(loads), partition_id)


def chunks(
    batches: Iterable[pa.RecordBatch], size_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing when the buffer reaches `size_bytes`."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.Table:
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        return table

    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= size_bytes:
            yield flush()
            buffered_bytes = 0
    if buffer:
        yield flush()


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 1 MiB to limit the memory needed to copy each one."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def copy_sliced_batches(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield a copy of each slice that `slice_batches` produces for the table.

    Spark retains the last batch, so a zero-copy slice would keep all rows in memory.
    """
    for batch in slice_batches(table.to_batches()):
        yield pa.record_batch(
            [pa.concat_arrays([column]) for column in batch.columns], batch.schema
        )


def split_by_key(table: pa.Table, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Split a single-chunk table, as produced by `chunks`, into one table per key."""
    codes = np.array(
        [table[key].chunk(0).dictionary_encode("encode").indices for key in keys]
    )
    if not codes.any():
        yield table
        return
    order = np.lexsort(codes)
    for indices in np.split(
        order, np.flatnonzero(np.diff(codes[:, order]).any(axis=0)) + 1
    ):
        yield table.take(indices)


def iter_buffered_groups(
    tables: Iterable[pa.Table], keys: Sequence[str], size_bytes: float = inf
) -> Iterator[Iterator[pa.Table]]:
    """Buffer rows from `chunks` by key, flushing the groups at `size_bytes` and at end of input.

    Each chunk is released once it is split, and each group leaves the buffer when it is yielded.
    """
    buffers, buffered_bytes = defaultdict(list), 0

    def flush() -> Iterator[pa.Table]:
        for key in list(buffers):
            yield pa.concat_tables(buffers.pop(key))

    for table in tables:
        for group in split_by_key(table, keys):
            buffers[repr([group[key][0].as_py() for key in keys])].append(group)
        buffered_bytes += table.nbytes
        del table, group
        if buffered_bytes >= size_bytes:
            yield flush()
            buffered_bytes = 0
    if buffers:
        yield flush()


def with_memory_release(func: PartitionFunc) -> PartitionFunc:
    """Wrap a partition function to release the Arrow and NumPy memory an idle worker would retain."""

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return run_and_release


def map_groups(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each group, like `groupBy(keys).applyInArrow(func)`.

    The input must come from `repartition_by_hash` or `repartition_by_load`, which size partitions
    so that a task can buffer all its input before emitting output. This avoids sorting wide rows.
    It also avoids large simultaneous transfers in both directions over a worker's socket, which
    can hang indefinitely on some Linux kernels.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in iter_buffered_groups(chunks(batches), keys):
            for result in map(func, groups):
                yield from copy_sliced_batches(result)
                del result

    return partitioned_df.mapInArrow(with_memory_release(process_partition), schema)
