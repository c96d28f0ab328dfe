"""Quality filtering by importance resampling (Xie et al., 2023).

Two hashed bag-of-n-grams models are fitted, one on the target text and one on the raw corpus. A
document's importance weight is its likelihood ratio under the two. Taking the top k by log weight
plus Gumbel noise gives a weighted sample without replacement.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.tables import (
    bounded_sample,
    materialize_join_side,
    row_key,
    unique_column_names,
    uniform,
)
from factorloom.llm.text import (
    GOLDEN_RATIO_64,
    WORDS_AND_SYMBOLS,
    Hashes,
    bucket_counts,
    make_text_udf,
)
from factorloom.operators.numbering import with_rank
from factorloom.sources.storage import checkpoint

# Number of candidate quality thresholds per unit of asinh(log weight).
_THRESHOLD_STEPS = 8
# The target model favours its training data, so hold out 1 in N positives to tune the threshold.
_HOLDOUT_INTERVAL = 4


def ngram_buckets(texts: pa.Array, buckets: int) -> list[Hashes]:
    """Hash unigrams and bigrams of case-sensitive words and symbol sequences into buckets.

    A token equal to the previous one is replaced by a sentinel token. This gives repetition its own
    buckets, so the signal is not diluted by other n-grams as the corpus grows.
    """
    tokens = Hashes.of_tokens(texts, WORDS_AND_SYMBOLS, fold_case=False)
    is_repeat = np.zeros(len(tokens.values) + 1, bool)
    is_repeat[1:-1] = tokens.values[1:] == tokens.values[:-1]
    is_repeat[tokens.offsets] = False
    tokens = Hashes(
        np.where(is_repeat[:-1], GOLDEN_RATIO_64, tokens.values), tokens.offsets
    )
    return [tokens.buckets(buckets), tokens.ngrams(2).buckets(buckets)]


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw corpus probability."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        is_target: Column,
        text_col: str = "text",
        buckets: int = 10_000,
    ) -> "ImportanceModel":
        """Fit the raw model on all rows and the target model on `is_target` rows in one scan.

        The target model is smoothed towards the raw model with one pseudocount per bucket, so with
        no target text the models are identical and all weights are 1.
        """
        labelled = docs.select(text_col, F.when(is_target, 1).otherwise(0))
        other_counts, target_counts = bucket_counts(
            labelled, partial(ngram_buckets, buckets=buckets), 2, buckets
        )
        raw_probs = (other_counts + target_counts + 1) / (
            other_counts.sum() + target_counts.sum() + buckets
        )
        return cls(
            np.log(
                (target_counts / raw_probs + buckets) / (target_counts.sum() + buckets)
            )
        )

    def log_weight(self, text: Column | str, passage_ngrams: int = 256) -> Column:
        """Return the log importance weight of the full text, or 0 if it is null or empty.

        The method assumes equal-length passages, so longer texts are averaged over their passages.
        Otherwise, length would amplify a small bias until it outweighed short low-quality text.
        """

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            features = ngram_buckets(texts, len(self.log_ratios))
            num_passages = np.maximum(
                sum(ngrams.sizes for ngrams in features) / passage_ngrams, 1
            )
            return pa.array(
                sum(ngrams.total(self.log_ratios) for ngrams in features) / num_passages
            )

        return make_text_udf(compute_log_weights, "double")(text)


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add `gumbel_key`, 0-based `rank` and `kept` to materialized (`row_key`, `log_weight`) rows."""
    noise = -F.log(-F.log(uniform("row_key", "gumbel", seed)))
    keyed = weights.withColumn("gumbel_key", F.col("log_weight") + noise)
    ranked = with_rank(keyed, [F.desc("gumbel_key"), "row_key"], "rank")
    return ranked.withColumn("kept", F.col("rank") < k)


def _count_above_best_threshold(weights: DataFrame) -> int:
    """Count documents above the threshold that best separates held-out positives from negatives.

    Ties go to the middle threshold. With no negative examples, all documents are counted.
    """
    weight_bin = F.floor(F.asinh("log_weight") * _THRESHOLD_STEPS).alias("step")
    count_exprs = "count(*)", "count_if(good and not is_target)", "count_if(not good)"
    histogram = weights.groupBy(weight_bin).agg(*map(F.expr, count_exprs))
    _, doc_counts, positives, negatives = (
        np.array(sorted(histogram.collect()), np.int64).reshape(-1, 4).T
    )
    gain = np.concatenate([[0], np.cumsum(negatives - _HOLDOUT_INTERVAL * positives)])
    best_bins = np.flatnonzero(gain == gain.max())
    return int(
        doc_counts[best_bins[(len(best_bins) - 1) // 2] if gain.max() else 0 :].sum()
    )


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    *,
    label_col: str = "quality",
    max_labelled: int = 100_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample exactly `k` documents (or all, if there are fewer) that resemble those labelled 1.

    Returns one row per input row with its ID, `log_weight`, `gumbel_key`, `rank`, `kept` and the
    `row_key` required by `filter_resampled`. The raw model and the sampling use all documents. The
    target model is fitted on a uniform sample of at most `max_labelled` labelled IDs, and only that
    sample is broadcast. By default, `k` is the number of documents above the threshold that best
    separates labels 1 and 0, which drops low-quality text and retains clean text.

    Null or empty text has weight 1, and long text is not truncated. Null labels are ignored, and an
    ID with conflicting labels is treated as negative. The noise depends on both ID and text, so it
    breaks ties between identical texts; duplicate rows get consecutive ranks. Null IDs are sampled
    like any other. With no labels, every row is kept. Empty input yields no rows. Other columns are
    ignored.
    """
    resolved_labels = (
        labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good"))
        .dropna()
        .groupBy("id")
        .agg(F.min("good").alias("good"))
        .withColumn(
            "is_target", F.expr(f"good and pmod(xxhash64(id), {_HOLDOUT_INTERVAL}) > 0")
        )
    )
    sampled_labels = F.broadcast(
        checkpoint(bounded_sample(resolved_labels, "id", max_labelled, seed))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.join(sampled_labels, "id", "left")
    log_weight = ImportanceModel.fit(texts, F.col("is_target")).log_weight("text")
    weights = texts.withColumns(
        {"row_key": row_key("id", "text"), "log_weight": log_weight}
    )
    weights = checkpoint(weights.drop("id", "text"))
    resampled = gumbel_top_k(
        weights, _count_above_best_threshold(weights) if k is None else k, seed
    )
    return resampled.select(
        F.col("row_key.id").alias(id_col),
        "log_weight",
        "gumbel_key",
        "rank",
        "kept",
        "row_key",
    )


def filter_resampled(
    docs: DataFrame,
    resampled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Filter `docs` to the rows kept by resampling. Duplicate rows are kept or dropped together."""
    (key_col,) = unique_column_names(docs, "row_key")
    rejected = materialize_join_side(
        resampled.filter("not kept").select(F.col("row_key").alias(key_col)).distinct()
    )
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .join(rejected, key_col, "anti")
        .drop(key_col)
    )
