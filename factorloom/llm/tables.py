"""DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.frames import broadcast_if_small
from factorloom.functions.values import quoted
from factorloom.session import setting
from factorloom.sources.storage import checkpoint, new_run_dir

# Estimated size in a broadcast hash table of a row with a few numeric columns.
NARROW_ROW_BYTES = 128


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Prefix temporary column names with enough underscores to avoid collisions in `df`."""
    existing_names = {column.lower() for column in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def row_hash(
    df: DataFrame, seed: int = 0, columns: Sequence[str] | None = None
) -> Column:
    """Return a seeded 64-bit hash of `columns` (all by default).

    Maps and variants are cast to strings before hashing.
    """
    values = [
        (
            F.col(quoted(name)).cast("string")
            if "map<" in dtype or "variant" in dtype
            else quoted(name)
        )
        for name, dtype in df.dtypes
        if columns is None or name in columns
    ]
    return F.xxhash64(F.lit(seed), *values)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a document join key from the id and text hash, tolerating null or duplicate ids."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Return a hash-based uniform value in the open interval (0, 1), stable across task retries."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.lit(seed), key), 12)
    return (bits + 0.5) / float(1 << 52)


def bounded_sample(
    df: DataFrame, key: Column | str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of at most `max_rows` rows, based on a hash of `key`.

    The input is pre-filtered to slightly more than `max_rows` rows, so only those are sorted.
    """
    random_value = uniform(key, "sample", seed)
    fraction = (max_rows + 10 * max_rows**0.5) / max(df.count(), 1)
    return (
        df.filter(random_value < fraction)
        .orderBy(random_value, row_hash(df))
        .limit(max_rows)
    )


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables eager shuffle file cleanup.

    Use it for steps that end in a checkpoint and so read their shuffle files only once. Spark
    deletes the files of each DataFrame created in the block as soon as it has run. They would
    otherwise stay on the executors until garbage collection triggers a cleanup.
    """
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize_join_side(narrow_df: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow join side; it is broadcast if small and shuffled otherwise."""
    checkpointed_df = checkpoint(narrow_df)
    return broadcast_if_small(
        checkpointed_df, checkpointed_df.count() * NARROW_ROW_BYTES
    )


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Prepare an aggregated lookup table so adaptive query execution (AQE) can split skewed keys.

    AQE only splits joins whose sides both come directly from a shuffle. The `coalesce` moves no
    data, but prevents the join from reusing the aggregate's partitioning.
    """
    return lookup.coalesce(
        int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def repeat_until(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until `is_done`, writing each iteration to shared storage in place of the last.

    A checkpoint would also truncate the lineage, but would retain the optimizer's size estimate,
    which every self-join squares.
    """
    spark, previous_path = state.sparkSession, None
    while True:
        output_dir = new_run_dir(spark, "round")
        state.write.parquet(output_dir)
        if previous_path is not None:
            previous_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                previous_path, True
            )
        state = spark.read.schema(state.schema).parquet(output_dir)
        if is_done(state):
            return state
        state = step(state)
        previous_path = spark._jvm.org.apache.hadoop.fs.Path(output_dir)
