"""Tests for exact deduplication."""

from hashlib import md5

import pytest

from factorloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import documents, preserves_columns, with_conflicting_columns
from tests.support import collect_sorted_tuples

# A published pair of printable texts with the same MD5 hash.
MD5_COLLISION_TEXTS = (
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
)
LONG_TEXT = "word " * 500_000
EDGE_CASE_ROWS = [
    *[(None, "a"), (None, "alone"), (1, "a"), (2, "a"), (2, "a"), (3, "A"), (4, "a ")],
    *[
        (5, None),
        (6, ""),
        (7, LONG_TEXT + "x"),
        (8, LONG_TEXT + "y"),
        (9, LONG_TEXT + "x"),
    ],
]


@pytest.mark.parametrize(
    ("keep", "keep_ids"),
    [
        ("smallest", [None, 1, 1, 1, 1, 3, 4, 5, 5, 7, 8, 7]),
        ("largest", [None, 2, 2, 2, 2, 3, 4, 6, 6, 9, 8, 9]),
    ],
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, keep, keep_ids):
    input_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "kept", "digest", "content", "size", "row"
    )
    marked_df = mark_exact_duplicates(input_df, keep)
    rows = collect_sorted_tuples(marked_df, "doc_id", "keep_id", "group_size", "kept")
    assert [row[1] for row in rows] == keep_ids
    assert [row[2] for row in rows] == [1, 4, 4, 4, 4, 1, 1, 2, 2, 2, 1, 2]
    assert all(kept == (doc_id == keep_id) for doc_id, keep_id, _, kept in rows)
    deduplicated_df = drop_exact_duplicates(input_df, keep)
    expected_df = marked_df.where("kept").select("doc_id", "text").distinct()
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text"
    ) == collect_sorted_tuples(expected_df)
    assert preserves_columns(marked_df, input_df, "kept") and preserves_columns(
        deduplicated_df, input_df
    )
    assert deduplicated_df.dtypes == input_df.dtypes


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    assert len({md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    docs = documents(
        spark,
        enumerate(
            [
                *MD5_COLLISION_TEXTS,
                *MD5_COLLISION_TEXTS,
                MD5_COLLISION_TEXTS[0],
                "other",
            ]
        ),
    )
    marked_rows = collect_sorted_tuples(
        mark_exact_duplicates(docs), "doc_id", "keep_id", "group_size"
    )
    assert marked_rows == [
        (0, 0, 3),
        (1, 1, 2),
        (2, 0, 3),
        (3, 1, 2),
        (4, 0, 3),
        (5, 5, 1),
    ]
    assert collect_sorted_tuples(drop_exact_duplicates(docs), "doc_id") == [
        (0,),
        (1,),
        (5,),
    ]


def test_hot_key_does_not_skew_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    partition_ids_df = mark_exact_duplicates(docs).selectExpr(
        "spark_partition_id() AS task", "group_size"
    )
    rows = partition_ids_df.toPandas()
    assert (rows.group_size == 3000).sum() == 3000
    assert rows.task.value_counts().max() < 1.3 * 9000 / rows.task.nunique()


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        mark_exact_duplicates(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )
