"""Tests for the DataFrame helpers used by the corpus operators."""

import time
from pathlib import Path

from factorloom.llm.tables import shuffle_cleanup_scope
from factorloom.sources.storage import checkpoint
from tests.support import collect_sorted_tuples


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_checkpoint_is_readable_after_shuffle_cleanup(spark):
    files_before = list_shuffle_files(spark)
    conf_before = spark.conf.getAll
    with shuffle_cleanup_scope(spark):
        counts_df = checkpoint(
            spark.range(99).selectExpr("id % 3 AS key").groupBy("key").count()
        )
    # Executors delete shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files(spark) <= files_before
    assert spark.conf.getAll == conf_before
    assert collect_sorted_tuples(counts_df) == [(0, 33), (1, 33), (2, 33)]
