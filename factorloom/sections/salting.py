"""Detect groups that are too large for one task and salt their rows into blocks of bounded size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.frames import broadcast_if_small, union_by_name
from factorloom.functions.values import quoted
from factorloom.sections.arrays import Block, Step, flatten, from_block
from factorloom.sections.grouping import (
    hash_bucket,
    with_memory_release,
    copy_sliced_batches,
)
from factorloom.sections.parcels import (
    PAYLOAD,
    serialize_by_key,
    merge_payloads,
    seal,
    deserialize_block,
)
from factorloom.sources.storage import checkpoint

SALT_COLUMNS = ("section", "section_rows", "block")

_BLOCK = ("section", "block")
_SEALED_DDL = f"section int, block int, {PAYLOAD} binary"
_INDEX_ENTRY_BYTES = 256
_RUNS_A_BLOCK = 64


@dataclass(frozen=True)
class _StepWithExtras:
    """A step that also receives the block's matching rows from `SaltedGroups.extras`."""

    step: Callable[[Block, pa.Table], np.ndarray]


def _merge_block_payloads(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield from merge_payloads(parcels, _BLOCK).to_batches()


def _load_block(
    serialized: pa.Table | pa.RecordBatch,
    steps: Sequence[Step | _StepWithExtras | str],
    extras: pa.Table | None = None,
) -> Block:
    block = deserialize_block(serialized)
    for step in steps:
        if isinstance(step, str):
            block = block._replace(
                figures=flatten(serialized[step]).reshape(block.width, -1).T
            )
        elif isinstance(step, _StepWithExtras):
            block = block._replace(values=step.step(block, extras), figures=None)
        else:
            block = block._replace(values=step(block))
    return block


@dataclass(frozen=True)
class SaltedGroups:
    """The oversized groups of a table, stored as checkpointed blocks of bounded size.

    `blocks` has one row and one partition per block; `schema` describes the serialized rows.
    Block IDs are unique across groups, and a group's `section` is the ID of its first block.
    `index` maps sections to the `section_key` struct. `steps` are applied lazily on every read;
    a string step names a column of `blocks` that holds the section's statistics (`figures`).
    `extras` is a side input, keyed by `block`, that one of the steps requires.
    """

    blocks: DataFrame
    schema: StructType
    index: DataFrame
    section_count: int
    block_count: int
    row_count: int
    steps: tuple[Step | _StepWithExtras | str, ...] = ()
    extras: DataFrame | None = None

    def then(self, step: Step) -> SaltedGroups:
        """Append a step that transforms the values of every block."""
        return replace(self, steps=(*self.steps, step))

    def with_figures(self, figures: DataFrame, value_count: int) -> SaltedGroups:
        """Join section statistics (column-major, `value_count` values in total) to each block."""
        column_name = f"figures_{len(self.steps)}"
        lookup_df = broadcast_if_small(
            checkpoint(figures.toDF("section", column_name)), 8 * value_count
        )
        return replace(
            self,
            blocks=self.blocks.join(lookup_df, "section", "left"),
            steps=(*self.steps, column_name),
        )

    def first_blocks(self) -> SaltedGroups:
        """Return the first block of each section, which is a uniform sample of its rows."""
        return replace(self, blocks=self.blocks.filter("block = section"))

    def map_blocks(
        self,
        func: Callable[[Block], pa.Table | Iterable[pa.Table]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func`, which returns a table or an iterable of tables, to every block.

        Blocks are shuffled only to co-locate them with their `extras`.
        """
        steps = self.steps
        extra_columns = [] if self.extras is None else self.extras.columns

        def process_block(block: Block) -> Iterator[pa.RecordBatch]:
            result = func(block)
            for table in [result] if isinstance(result, pa.Table) else result:
                yield from copy_sliced_batches(table)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    yield from process_block(
                        _load_block(batch.slice(row_idx, 1), steps)
                    )

        def process_partition_with_extras(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (buffered := list(batches)):
                return
            table = pa.Table.from_batches(buffered)
            if (payload_idx := table[PAYLOAD].is_valid().index(True).as_py()) >= 0:
                extras = pa.concat_tables(
                    [table[:payload_idx], table[payload_idx + 1 :]]
                ).select(extra_columns)
                yield from process_block(
                    _load_block(table.slice(payload_idx, 1), steps, extras)
                )

        if self.extras is None:
            return self.blocks.mapInArrow(
                with_memory_release(process_partition), schema
            )
        partitioned_df = union_by_name([self.blocks, self.extras]).repartitionById(
            self.block_count, "block"
        )
        return partitioned_df.mapInArrow(
            with_memory_release(process_partition_with_extras), schema
        )

    def combine(
        self, extras: DataFrame, step: Callable[[Block, pa.Table], np.ndarray]
    ) -> SaltedGroups:
        """Transform each block's values using the rows of `extras` with the same `block` ID.

        Like other steps, it runs lazily on the next read, so no second worker holds the block.
        """
        blocks, steps = self.blocks, self.steps
        if self.extras is not None:
            blocks = self.map_blocks(
                lambda block: seal(from_block(block), _BLOCK), _SEALED_DDL
            )
            steps = ()
        return replace(
            self, blocks=blocks, steps=(*steps, _StepWithExtras(step)), extras=extras
        )

    def rows(self) -> DataFrame:
        """Return all rows with their current values and the `SALT_COLUMNS`."""
        return self.map_blocks(from_block, self.schema)

    def with_keys(self, results_df: DataFrame) -> DataFrame:
        """Replace the `section` ID in per-group results with the group's key columns."""
        index_df = self.index.select("section", "section_key.*")
        index_df = broadcast_if_small(index_df, self.section_count * _INDEX_ENTRY_BYTES)
        return results_df.join(index_df, "section").drop("section")


def _salt(large_groups_df: DataFrame, max_rows: int) -> DataFrame:
    """Assign each row to one of its section's blocks and checkpoint the serialized payloads.

    Salts depend on row position rather than content, so duplicate rows are spread out too.
    Checkpointing keeps the assignment stable across shuffle retries. The first block gets evenly
    spaced rows from every task. The others get contiguous runs, which keeps the payloads large.
    """
    run_length = max(1, max_rows // 2 // _RUNS_A_BLOCK)

    def assign_blocks(chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        offset = np.random.default_rng(TaskContext.get().partitionId()).integers(
            1 << 32
        )
        assigned_counts = Counter()
        for chunk in chunks:
            sections = chunk["section"].to_numpy()
            order = sections.argsort(kind="stable")
            block_ids = sections.copy()
            for row_indices in np.split(
                order, np.flatnonzero(np.diff(sections[order])) + 1
            ):
                section = sections[row_indices[0]]
                block_count = -(
                    -2 * chunk["section_rows"][row_indices[0]].as_py() // max_rows
                )
                positions = (
                    offset + assigned_counts[section] + np.arange(len(row_indices))
                )
                block_ids[row_indices] += np.where(
                    positions % block_count,
                    1 + positions // run_length % (block_count - 1),
                    0,
                )
                assigned_counts[section] += len(row_indices)
            yield chunk.set_column(
                SALT_COLUMNS.index("block"), "block", pa.array(block_ids)
            )

    return checkpoint(serialize_by_key(large_groups_df, _BLOCK, assign_blocks))


def salt_large_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, dict[int, int], SaltedGroups | None]:
    """Salt the groups that have more than `max_rows` rows.

    Returns the unsalted rows, their row counts by `hash_bucket`, and the salted groups, if any.
    Sizing reads only the key columns. Blocks target half the limit to allow for random variation.
    """
    keyed_df = rows.withColumn("section_key", F.struct(*keys))
    sizes_df = keyed_df.groupBy("section_key").agg(
        F.expr("count(*) AS section_rows"),
        F.expr(
            f"if(count(*) > {max_rows}, ceil(2 * count(*) / {max_rows}), NULL) AS blocks"
        ),
    )
    bucket_stats_df = sizes_df.groupBy(
        hash_bucket([f"section_key.{key}" for key in keys])
    ).agg(
        F.expr("sum(if(blocks IS NULL, section_rows, 0))"),
        F.expr("sum(if(blocks IS NULL, 0, section_rows))"),
        F.expr("count(blocks)"),
        F.expr("sum(coalesce(blocks, 0))"),
    )
    bucket_stats = np.array(bucket_stats_df.collect(), np.int64).reshape(-1, 5)
    unsalted_counts = {
        bucket: count for bucket, count in bucket_stats[:, :2].tolist() if count
    }
    salted_row_count, section_count, block_count = (
        bucket_stats[:, 2:].sum(axis=0).tolist()
    )
    if not section_count:
        return rows, unsalted_counts, None

    section_id_sql = "int(sum(blocks) OVER (ORDER BY section_key) - blocks) AS section"
    index_df = checkpoint(
        sizes_df.filter("blocks IS NOT NULL").selectExpr("*", section_id_sql)
    )
    lookup_df = broadcast_if_small(index_df, section_count * _INDEX_ENTRY_BYTES)
    large_groups_df = (
        keyed_df.join(lookup_df, "section_key")
        .withColumn("block", F.col("section"))
        .selectExpr(*SALT_COLUMNS, *map(quoted, rows.columns))
    )
    blocks_df = (
        _salt(large_groups_df, max_rows)
        .repartitionById(block_count, "block")
        .groupBy("block")
        .applyInArrow(with_memory_release(_merge_block_payloads), _SEALED_DDL)
    )
    salted = SaltedGroups(
        checkpoint(blocks_df),
        large_groups_df.schema,
        index_df,
        section_count,
        block_count,
        salted_row_count,
    )
    if not unsalted_counts:
        return rows.limit(0), unsalted_counts, salted
    return (
        keyed_df.join(lookup_df, "section_key", "left_anti").drop("section_key"),
        unsalted_counts,
        salted,
    )
