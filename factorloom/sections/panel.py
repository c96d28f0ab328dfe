"""`CrossSections`: a panel with numeric columns packed into an array for cross-sectional operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.columns import MONTH_KEYS
from factorloom.functions.values import array, quoted, text, explode_with_position
from factorloom.sections.arrays import (
    PACKED,
    Block,
    Step,
    from_block,
    apply_by_column_batch,
    keyed_table,
    pack_columns_sql,
    to_block,
)
from factorloom.sections.grouping import map_groups, repartition_by_load
from factorloom.sections.parcels import serialize_by_key, deserialize_block
from factorloom.sections.salting import SALT_COLUMNS, SaltedGroups, salt_large_groups
from factorloom.session import block_cells

Results = Mapping[str, np.ndarray]

# Inputs of up to this many blocks are shuffled as plain rows; serializing is not worth the overhead.
_PLAIN_BLOCKS = 4


def _apply(steps: Sequence[Step], block: Block) -> Block:
    for step in steps:
        block = block._replace(values=step(block))
    return block


def aggregate_salted_blocks(
    salted: SaltedGroups,
    partial_sums: Step,
    finalize: Callable[[np.ndarray], Results],
    ddl: str,
) -> DataFrame:
    """Total each block's `partial_sums` by `section`, then `finalize` them into the `ddl` columns."""

    def sum_block(block: Block) -> pa.Table:
        return keyed_table(
            block.rows, ["section"], {"sums": np.array([partial_sums(block)], float)}
        )

    def finalize_section(totals: pa.Table) -> pa.Table:
        results = finalize(totals.sort_by("term")["total"].to_numpy())
        return keyed_table(totals, ["section"], results)

    return (
        salted.map_blocks(sum_block, "section int, sums array<double>")
        .selectExpr("section", "posexplode(sums) AS (term, part)")
        .groupBy("section", "term")
        .agg(F.sum("part").alias("total"))
        .groupBy("section")
        .applyInArrow(finalize_section, f"section int, {ddl}")
    )


@dataclass(frozen=True)
class CrossSections:
    """Rows grouped by `keys`, with the columns `names` packed into one array.

    `whole` holds the cross-sections that fit in one task and `salted` holds the oversized ones.
    Pending `steps` on `whole` are fused, so a chain of operators shuffles those rows only once.
    """

    keys: tuple[str, ...]
    names: tuple[str, ...]
    whole: DataFrame
    whole_cells: Mapping[int, int]
    salted: SaltedGroups | None
    steps: tuple[Step, ...] = ()

    @classmethod
    def of(
        cls,
        panel: DataFrame,
        names: Sequence[str],
        keys: Sequence[str] = MONTH_KEYS,
        carry: Sequence[str] = (),
        growth: int = 1,
    ) -> CrossSections:
        """Pack `names`, pass through `keys` and `carry`, and compute the cross-section sizes.

        Non-finite values become null. Set `growth` if later steps multiply the packed column count.
        """
        packed_df = panel.selectExpr(
            *map(quoted, [*keys, *carry]), f"{pack_columns_sql(names)} AS {PACKED}"
        )
        return cls.of_packed(packed_df, names, keys, growth)

    @classmethod
    def of_packed(
        cls,
        df: DataFrame,
        names: Sequence[str],
        keys: Sequence[str] = MONTH_KEYS,
        growth: int = 1,
    ) -> CrossSections:
        """Like `of`, for a DataFrame whose last column, `packed`, already holds `names`."""
        cells_per_row = len(names) * growth + len(df.columns)
        max_rows = max(1, block_cells(df.sparkSession) // cells_per_row)
        unsalted_df, bucket_row_counts, salted = salt_large_groups(df, keys, max_rows)
        width = len(names) + len(df.columns)
        cell_counts = {
            bucket: row_count * width for bucket, row_count in bucket_row_counts.items()
        }
        return cls(tuple(keys), tuple(names), unsalted_df, cell_counts, salted)

    @property
    def width(self) -> int:
        """The number of packed columns."""
        return len(self.names)

    def name_of(self, slot: str = "slot") -> str:
        """Return a SQL expression for the name of the packed column at zero-based index `slot`."""
        return f"{array(map(text, self.names))}[int({slot})]"

    def _map_whole(
        self, func: Callable[[Block], pa.Table], schema: StructType
    ) -> DataFrame:
        steps, cell_counts = self.steps, self.whole_cells
        is_serialized = sum(cell_counts.values()) > _PLAIN_BLOCKS * block_cells(
            self.whole.sparkSession
        )

        def process_group(group: pa.Table) -> pa.Table:
            return func(
                _apply(
                    steps,
                    deserialize_block(group) if is_serialized else to_block(group),
                )
            )

        df = serialize_by_key(self.whole, self.keys) if is_serialized else self.whole
        return map_groups(
            repartition_by_load(df, self.keys, cell_counts),
            self.keys,
            process_group,
            schema,
        )

    def transform(
        self, step: Step, transform_salted: Callable[[SaltedGroups], SaltedGroups]
    ) -> CrossSections:
        """Transform unsalted cross-sections with `step` and salted ones with `transform_salted`.

        `step` must process each column independently, because it receives columns in batches.
        """
        salted = self.salted and transform_salted(self.salted)
        return replace(
            self, salted=salted, steps=(*self.steps, apply_by_column_batch(step))
        )

    def map_rows(self, step: Step, names: Sequence[str]) -> CrossSections:
        """Replace the packed columns with `names`, which `step` computes independently per row."""
        salted = self.salted and self.salted.then(step)
        return replace(
            self, names=tuple(names), salted=salted, steps=(*self.steps, step)
        )

    def summarize(
        self,
        summarize_block: Callable[[Block], Results],
        ddl: str,
        summarize_salted: Callable[[SaltedGroups], DataFrame],
    ) -> DataFrame:
        """Return the keys and the summary columns defined by `ddl` for each cross-section.

        `summarize_block` handles unsalted ones; `summarize_salted` the rest, keyed by `section`.
        """
        keys = self.keys
        schema = StructType(
            [*(self.whole.schema[key] for key in keys), *StructType.fromDDL(ddl)]
        )
        summary_df = self._map_whole(
            lambda block: keyed_table(block.rows, keys, summarize_block(block)).select(
                schema.names
            ),
            schema,
        )
        if self.salted:
            summary_df = summary_df.unionByName(
                self.salted.with_keys(summarize_salted(self.salted))
            )
        return summary_df

    def aggregate(
        self, partial_sums: Step, finalize: Callable[[np.ndarray], Results], ddl: str
    ) -> DataFrame:
        """Like `summarize`, for statistics derived from a vector of sums over the rows."""
        return self.summarize(
            lambda block: finalize(partial_sums(block)),
            ddl,
            lambda salted: aggregate_salted_blocks(salted, partial_sums, finalize, ddl),
        )

    def packed(self) -> DataFrame:
        """Return all rows, with the current values in the array column `packed`."""
        df = (
            self._map_whole(from_block, self.whole.schema) if self.steps else self.whole
        )
        return (
            df.unionByName(self.salted.rows().drop(*SALT_COLUMNS))
            if self.salted
            else df
        )

    def wide(self) -> DataFrame:
        """Return all rows in wide format, with the current values unpacked into named columns."""
        unpacked = (
            f"{PACKED}[{slot}] AS {quoted(name)}"
            for slot, name in enumerate(self.names)
        )
        return self.packed().selectExpr(f"* EXCEPT ({PACKED})", *unpacked)

    def long(self, name_col: str, value_col: str) -> DataFrame:
        """Unpivot to long format, with one name/value row per input row and packed column."""
        exploded_df = self.packed().selectExpr(
            f"* EXCEPT ({PACKED})", explode_with_position(PACKED, "cell")
        )
        return exploded_df.selectExpr(
            "* EXCEPT (slot, cell)",
            f"{self.name_of()} AS {name_col}",
            f"cell AS {value_col}",
        )
