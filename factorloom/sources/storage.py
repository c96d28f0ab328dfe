"""Cluster-wide shared storage for checkpoints and the output of ad-hoc runs."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factorloom.frames import create_small_df

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` directory, setting it on the SparkContext if needed.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="factorloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/factorloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage so that it survives executor loss."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern, on any file system that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def write_marker(spark: SparkSession, path: str, value: str) -> None:
    """Write a single-line text marker for later runs to read."""
    create_small_df(spark, [(value,)], "value string").write.mode("overwrite").text(
        path
    )


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the value written by `write_marker`, or None if it is missing or incomplete."""
    return spark.read.text(path).first().value if is_complete(spark, path) else None


def has_pending_swap(spark: SparkSession, staging_dir: str) -> bool:
    """Return whether an interrupted `rewrite_in_place` left uncommitted rows in `staging_dir`."""
    return read_marker(spark, f"{staging_dir}/state") == "staged"


def rewrite_in_place(
    spark: SparkSession,
    staging_dir: str,
    build_df: Callable[[], DataFrame],
    commit: Callable[[DataFrame], None],
) -> None:
    """Use `commit` to write the result of `build_df` over its own source files.

    A failure during the commit could lose the only copy of some rows. The new rows are therefore
    fully written to `staging_dir` first, and the next rewrite starts by retrying a pending commit.
    """
    staged_path = f"{staging_dir}/rows"
    state_path = f"{staging_dir}/state"

    def commit_staged() -> None:
        commit(spark.read.parquet(staged_path))
        write_marker(spark, state_path, "swapped")

    if has_pending_swap(spark, staging_dir):
        commit_staged()
    build_df().write.parquet(staged_path, mode="overwrite")
    write_marker(spark, state_path, "staged")
    commit_staged()
