"""Tests for importance resampling. The low-quality texts are synthetic."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorloom.frames import create_small_df
from factorloom.llm.quality import (
    ImportanceModel,
    gumbel_top_k,
    filter_resampled,
    resample_by_importance,
)
from tests.llm.support import (
    documents,
    prose,
    preserves_columns,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def make_mixed_quality_corpus():
    """Generate a corpus where every fifth document is one of three kinds of low-quality text."""
    rng = Random(2)
    low_quality_generators = [
        lambda: "$$$ ".join(words(rng, 60)),
        lambda: "!! ".join(words(rng, 60)).upper(),
        lambda: " ".join(words(rng, 1) * 60),
    ]
    return [
        (i, prose(rng, 60) if i % 5 else low_quality_generators[i % 3]())
        for i in range(400)
    ]


def test_log_weights_match_exact_ngram_counts(spark):
    texts = ["a b c a b", "b c d", "d ! a d", ""]

    def count_ngrams(text):
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    buckets = 1 << 20
    raw_counts = sum(map(count_ngrams, texts), Counter())
    target_counts = count_ngrams(texts[0]) + count_ngrams(texts[1])

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            (target_counts[ngram] + buckets * raw_prob)
            / (target_counts.total() + buckets)
            / raw_prob
        )

    docs = documents(spark, enumerate(texts))
    model = ImportanceModel.fit(docs, F.col("doc_id") < 2, buckets=buckets)
    actual = dict(docs.select("text", model.log_weight("text")).collect())
    assert actual == pytest.approx(
        {t: sum(map(log_ratio, count_ngrams(t).elements())) for t in texts}
    )


def test_sampling_is_proportional_to_weights(spark):
    weights = spark.range(60_000).selectExpr(
        "id AS row_key", "ln(1 + id % 3) AS log_weight"
    )
    sample = gumbel_top_k(weights, 1800).where("kept").toPandas()
    assert sorted(sample["rank"]) == list(range(1800))
    np.testing.assert_allclose(
        np.bincount(sample.row_key % 3), [300, 600, 900], atol=60
    )


def test_filters_unlabelled_documents_by_quality(spark):
    docs = documents(spark, make_mixed_quality_corpus())
    labels = make_labels(spark, [(i, int(i % 5 > 0)) for i in range(200)])
    filtered_df = filter_resampled(docs, resample_by_importance(docs, labels))
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (i,) for i in range(400) if i % 5
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, [row for row in make_mixed_quality_corpus() if row[0] % 5])
    for labels in ([(i, 1) for i in range(200)], []):
        assert (
            resample_by_importance(docs, make_labels(spark, labels))
            .where("kept")
            .count()
            == 320
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(Random(3), 200_000)
    edge_case_rows = [
        (None, long_text),
        (500, None),
        (501, ""),
        (502, "ka lo"),
        (502, "ka lo"),
        (503, "ka lo"),
    ]
    input_df = with_conflicting_columns(
        documents(spark, make_mixed_quality_corpus() + edge_case_rows),
        "id",
        "good",
        "row_key",
        "quality",
    )
    labels = make_labels(
        spark, [(i, 1) for i in range(5)] + [(0, 0), (None, 1), (6, None)]
    )
    ranked_df = resample_by_importance(
        input_df, with_conflicting_columns(labels, "text", "id"), k=123
    )
    assert collect_sorted_tuples(ranked_df, "rank", "kept") == [
        (rank, rank < 123) for rank in range(406)
    ]
    assert collect_sorted_tuples(
        ranked_df.where("doc_id IN (500, 501)"), "log_weight"
    ) == [(0,), (0,)]
    assert ranked_df.where("doc_id >= 502").select("gumbel_key").distinct().count() == 2
    assert preserves_columns(filter_resampled(input_df, ranked_df), input_df)
    assert resample_by_importance(input_df.limit(0), labels).count() == 0
