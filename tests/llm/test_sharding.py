"""Tests for uniformly shuffling rows into shards."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from factorloom.llm import sharding
from factorloom.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import documents, preserves_columns, with_conflicting_columns
from tests.support import final_plan, collect_sorted_tuples


def test_communication_matrix_matches_marginals_and_hypergeometric_moments():
    sent = np.array([5, 0, 12, 3])
    received = np.array([7, 7, 6, 0])
    samples = np.array(
        [sample_communication_matrix(sent, received, seed) for seed in range(3000)]
    )
    assert (samples.sum(axis=2) == sent).all() and (
        samples.sum(axis=1) == received
    ).all()
    mean = np.outer(sent, received) / 20
    np.testing.assert_allclose(samples.mean(axis=0), mean, atol=0.06)
    variance = mean * np.outer(20 - sent, 20 - received) / (20 * 19)
    np.testing.assert_allclose(samples.var(axis=0), variance, rtol=0.1)


def test_communication_matrix_scales_to_tens_of_billions_of_rows():
    matrix = sample_communication_matrix(np.full(4, 10**10), np.full(5, 8 * 10**9), 0)
    assert (
        matrix.sum(axis=0).tolist() == [8 * 10**9] * 5 and abs(matrix - 2e9).max() < 3e5
    )


@pytest.mark.parametrize("cells", [300, sharding.MAX_CELLS])
def test_shards_are_balanced_contiguous_shuffled_and_partition_independent(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(sharding, "MAX_CELLS", cells)

    def shuffle(num_partitions, seed):
        df = spark.range(0, 5003, 1, num_partitions)
        return shuffle_into_shards(df, 7, seed, rows_per_task=100)

    sharded_pdf = shuffle(3, seed=1).toPandas()
    assert sorted(sharded_pdf.id) == list(range(5003))
    assert sharded_pdf.groupby("shard").slot.agg(sorted).tolist() == [
        list(range(size)) for size in [715] * 5 + [714] * 2
    ]
    assert sharded_pdf.corr().id[["shard", "slot"]].abs().max() < 0.05
    assert collect_sorted_tuples(shuffle(5, seed=1)) == sorted(
        sharded_pdf.itertuples(index=False)
    )
    assert collect_sorted_tuples(shuffle(3, seed=2)) != sorted(
        sharded_pdf.itertuples(index=False)
    )


def test_plan_is_native_and_shuffles_only_by_source_and_target(spark):
    plan = final_plan(shuffle_into_shards(spark.range(100), 3)).partition(
        "== Initial Plan"
    )[0]
    assert plan.count(" Exchange ") == 2 and "Python" not in plan and "RDD" not in plan


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, None), (1, ""), (2, "x" * 3_000_000), (3, "copy"), (3, "copy")]
    input_df = with_conflicting_columns(
        documents(spark, rows), "shard", "draw", "rank", "target"
    )
    sharded_df = shuffle_into_shards(input_df.selectExpr("*", "map(1, 2) AS tags"), 8)
    assert Counter(collect_sorted_tuples(sharded_df, "doc_id", "text")) == Counter(rows)
    assert collect_sorted_tuples(sharded_df, "shard", "slot") == [
        (shard, 0) for shard in range(5)
    ]
    assert preserves_columns(sharded_df, input_df, "shard")
    assert shuffle_into_shards(input_df.limit(0), 8).count() == 0
    with pytest.raises(ValueError, match="number of shards"):
        shuffle_into_shards(input_df, 0)


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(200), 2), str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(100))
