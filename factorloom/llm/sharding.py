"""A uniform shuffle into shards of exact sizes, through a hypergeometric communication matrix.

The method is that of Gustedt, "Efficient sampling of random permutations" (2008). How many rows
each source partition sends to each target is drawn first, from the law that a uniform permutation
would give. Every source then permutes its rows and cuts them at those counts, and every target
permutes what it receives. Only SQL functions touch the rows.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.frames import constant
from factorloom.llm.tables import row_hash, unique_column_names

MIN_TASKS, MAX_TASKS = 16, 1 << 17
# The matrix travels with every task, so its size is bounded whatever that of the table.
MAX_CELLS = 1 << 20


def even_sizes(total: int, parts: int) -> np.ndarray:
    """Sizes that add up to `total` and lie at most one apart, the larger ones first."""
    return total // parts + (np.arange(parts) < total % parts)


def sample_communication_matrix(
    sent: np.ndarray, received: np.ndarray, seed: int
) -> np.ndarray:
    """Draw how many rows go from each source to each target, given the totals of both.

    The sources, a power of two in number, are halved again and again. At each halving the first
    half draws its rows without replacement from what the pair sends to every target.
    """
    # Unlike the newer generators, this one takes populations of over a billion.
    random = np.random.RandomState(seed % (1 << 32))
    matrix = received[None, :].astype(np.int64)
    while len(matrix) < len(sent):
        wanted = sent.reshape(2 * len(matrix), -1).sum(axis=1)[::2]
        later = matrix.sum(axis=1)
        first = np.zeros_like(matrix)
        for target, here in enumerate(matrix.T):
            later -= here
            short = wanted > 0
            first[short, target] = random.hypergeometric(
                here[short], later[short], wanted[short]
            )
            wanted -= first[:, target]
        matrix = np.stack([first, matrix - first], axis=1).reshape(-1, len(received))
    return matrix


def _plan_shuffle(rows: int, shards: int, rows_per_task: int) -> tuple[int, int, int]:
    """The numbers of sending tasks, of the sources that they form, and of targets in one shard.

    Each task is a source of its own for as long as the matrix allows.
    """
    tasks = MIN_TASKS
    while tasks * rows_per_task < rows and tasks < MAX_TASKS:
        tasks *= 2
    sources, pieces = tasks, -(-tasks // shards)
    while sources * shards * pieces > MAX_CELLS:
        sources //= 2
    return tasks, sources, pieces


def _segment_starts(sizes: np.ndarray) -> Column:
    """Where each of consecutive runs starts, counting anew in each row of `sizes`."""
    return constant((sizes.cumsum(axis=-1) - sizes).ravel().tolist(), "array<bigint>")


def _find_segment(position: Column, sizes: np.ndarray) -> Column:
    """Which of consecutive runs of these sizes a position lies in, by binary search."""
    starts = _segment_starts(sizes)

    def advance(run: Column, step: Column) -> Column:
        return F.when(F.get(starts, run + step) <= position, run + step).otherwise(run)

    steps = [1 << bit for bit in reversed(range(len(sizes).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _row_index(partition: str, *order: Column | str) -> Column:
    return (
        F.row_number().over(Window.partitionBy(partition).orderBy(*order)).cast("long")
        - 1
    )


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, rows_per_task: int = 8192
) -> DataFrame:
    """Add `shard` (from 0) and `slot` (gapless from 0 in each shard) by a uniform permutation.

    Shard sizes lie at most one row apart. A large shard is made of several targets with
    consecutive slots, so no task sorts a whole one. Sources are defined by a hash of the row and
    not by the file layout: the same rows and seed always give the same result, also after the loss
    of an executor. The input is counted, hashed and then moved, and must not change in between.

    Nulls and texts of any length are ordinary values, and each repeated row gets a slot of its
    own. With fewer rows than shards the last shards stay empty; an empty table gives no rows.
    Input columns named `shard` or `slot` are replaced and all others are kept.
    """
    if not 0 < shards <= MAX_TASKS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_TASKS}")
    total = rows.count()
    tasks, sources, pieces = _plan_shuffle(total, shards, rows_per_task)
    working = unique_column_names(rows, "draw", "task", "rank", "target")
    draw, task, rank, target = working
    drawn = rows.withColumn(draw, row_hash(rows, seed))
    drawn = drawn.withColumn(task, F.pmod(draw, F.lit(tasks)).cast("int"))

    counts = dict(drawn.groupBy(task).count().collect())
    sent = np.array([counts.get(number, 0) for number in range(tasks)])
    sizes = np.array([even_sizes(size, pieces) for size in even_sizes(total, shards)])
    matrix = sample_communication_matrix(
        sent.reshape(sources, -1).sum(axis=1), sizes.ravel(), seed
    )

    # Ranks run on from one source to the next, as do the cells of the matrix from row to row.
    arrival = _row_index(target, F.xxhash64(F.lit(seed), rank), rank)
    return (
        drawn.repartitionById(tasks, task)
        .withColumn(
            rank, F.get(_segment_starts(sent), F.col(task)) + _row_index(task, draw)
        )
        .withColumn(target, _find_segment(F.col(rank), matrix.ravel()) % sizes.size)
        .repartitionById(sizes.size, target)
        .withColumn("shard", F.expr(f"int({target} div {pieces})"))
        .withColumn("slot", F.get(_segment_starts(sizes), F.col(target)) + arrival)
        .drop(*working)
    )


def write_shards(sharded: DataFrame, location: str) -> None:
    """Store the result of `shuffle_into_shards` as `shard=N` folders of files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )
