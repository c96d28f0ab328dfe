"""Global row numbering that avoids the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.frames import constant
from factorloom.sources.storage import checkpoint

# `monotonically_increasing_id` stores the row number in these low bits and the partition ID above.
_ROW_NUMBER_BITS = 33


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers in the given order; ties get distinct numbers.

    The rows are range-partitioned by the sort and checkpointed. Only the partition row counts are
    collected to the driver.
    """
    numbered_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_NUMBER_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    local_index = F.col(output_col).bitwiseAND((1 << _ROW_NUMBER_BITS) - 1)
    return numbered_df.withColumn(
        output_col,
        F.get(constant(list(offsets), "array<bigint>"), partition_id) + local_index,
    )
