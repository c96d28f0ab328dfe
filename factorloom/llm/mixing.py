"""Resample a corpus to target mixture weights using soft domain assignments.

A classifier trained on labelled data gives each document a posterior over the domains. A domain's
expected token count is then linear in the per-document sampling rates. Projected gradient descent
fits rates between 0 and an upper bound that bring those counts to their targets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.tables import (
    materialize_join_side,
    row_key,
    unique_column_names,
    uniform,
)
from factorloom.llm.text import (
    WHITESPACE_DELIMITED,
    Hashes,
    bucket_counts,
    matrix_to_list_array,
    make_text_udf,
)
from factorloom.sources.storage import checkpoint

# Words in a text are far from independent, so its log-likelihood is scaled down to this effective
# word count. This keeps the posterior of a multi-domain text spread across its domains.
EVIDENCE_WORDS = 16
# Checkpoint interval for the rates. Steps in between are recomputed from the last checkpoint.
_STEPS_PER_CHECKPOINT = 8


def _word_buckets(texts: pa.Array, buckets: int) -> list[Hashes]:
    return [Hashes.of_tokens(texts, WHITESPACE_DELIMITED).buckets(buckets)]


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes on hashed words. The last class covers all unlisted domains."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray
    priors: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label_col: str,
        domains: Sequence[str],
        text_col: str = "text",
        buckets: int = 1 << 15,
    ) -> "DomainClassifier":
        """Fit on word counts from all labelled rows. A domain with no words is never predicted."""
        label = F.col(label_col).cast("string")
        position = F.array_position(F.array(*map(F.lit, domains)), label)
        class_index = F.pmod(position - 1, F.lit(len(domains) + 1))
        labelled_df = train_df.filter(label.isNotNull()).select(text_col, class_index)
        featurize = partial(_word_buckets, buckets=buckets)
        counts = bucket_counts(labelled_df, featurize, len(domains) + 1, buckets)
        totals = counts.sum(axis=1)
        pooled_probs = (counts.sum(axis=0) + 1) / (totals.sum() + buckets)
        smoothed_probs = (
            0.99 * counts / totals.clip(min=1)[:, None] + 0.01 * pooled_probs
        )
        priors = totals / totals.sum() if totals.any() else np.eye(len(totals))[-1]
        return cls(tuple(domains), np.log(smoothed_probs).T.copy(), priors)

    def membership(self, text: Column | str) -> Column:
        """Return a struct of `n_tokens` (whitespace-delimited words) and the class `posterior`."""

        def classify(texts: pa.Array) -> pa.Array:
            (word_hashes,) = _word_buckets(texts, len(self.log_likelihoods))
            log_likelihood = word_hashes.total(self.log_likelihoods)
            log_likelihood *= (
                EVIDENCE_WORDS / word_hashes.sizes.clip(min=EVIDENCE_WORDS)
            )[:, None]
            unnormalized = self.priors * np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = matrix_to_list_array(
                unnormalized / unnormalized.sum(axis=1, keepdims=True)
            )
            return pa.StructArray.from_arrays(
                [word_hashes.sizes, posterior], ["n_tokens", "posterior"]
            )

        return make_text_udf(classify, "n_tokens long, posterior array<double>")(text)


def expected_tokens(
    membership_df: DataFrame, num_classes: int, rate: Column
) -> np.ndarray:
    """Return the expected token count per class when each document is sampled at `rate`."""
    sampled_tokens = rate * F.col("n_tokens")
    totals_df = membership_df.agg(
        *(
            F.sum(sampled_tokens * F.col("posterior")[index])
            for index in range(num_classes)
        )
    )
    return np.array([total or 0.0 for total in totals_df.first()])


def fit_rates(
    membership_df: DataFrame,
    weights: Sequence[float],
    token_budget: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-5,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling `rate` in [0, `max_rate`] to materialized `n_tokens` and `posterior` rows.

    The rates minimise the sum over classes of (expected tokens - target)^2 / available tokens. With
    this scaling, and each document's update divided by its length, a step size of 1 is stable for
    any data. Each step uses Nesterov momentum and runs one aggregation that returns a total per
    class. Iteration stops when no total changes by more than `tolerance` times `token_budget`.
    """
    available_tokens = expected_tokens(membership_df, len(weights), F.lit(1.0))
    target_shares = np.where(available_tokens > 0, weights, 0.0)
    if not target_shares.any():
        return membership_df.withColumn("rate", F.lit(min(1.0, max_rate)))
    target_shares /= target_shares.sum()
    if token_budget is None:
        token_budget = (
            max_rate
            * (
                available_tokens[target_shares > 0] / target_shares[target_shares > 0]
            ).min()
        )

    initial_rate = float(min(token_budget / available_tokens.sum(), max_rate))
    state_df = membership_df.withColumns(
        {"rate": F.lit(initial_rate), "earlier": F.lit(initial_rate)}
    )
    totals = prev_totals = initial_rate * available_tokens
    rate = F.col("rate")
    for step in range(1, max_steps + 1):
        momentum = (step - 1) / (step + 2)
        residuals = (
            totals + momentum * (totals - prev_totals) - token_budget * target_shares
        )
        gradient = sum(
            F.col("posterior")[index]
            * float(residuals[index] / available_tokens[index])
            for index in np.flatnonzero(available_tokens).tolist()
        )
        updated_rate = rate + momentum * (rate - F.col("earlier")) - gradient
        projected_rate = F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
        )
        state_df = state_df.withColumns({"rate": projected_rate, "earlier": rate})
        if step % _STEPS_PER_CHECKPOINT == 0:
            state_df = checkpoint(state_df)
        prev_totals = totals
        totals = expected_tokens(state_df, len(weights), rate)
        if np.abs(totals - prev_totals).max() <= tolerance * token_budget:
            break
    return state_df.drop("earlier")


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    *,
    max_rate: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute how many times to sample each document to meet `weights` and `token_budget`.

    Returns one row per input row with its id, `n_tokens`, most likely `domain`, `posterior`,
    `rate`, the integer number of `copies` sampled at that rate, and the `row_key` that
    `apply_mixture` joins on. `token_budget` defaults to the most that the scarcest domain allows at
    `max_rate`. Infeasible targets are approximated as closely as `max_rate` permits.

    Domains without a weight have target 0. The weight of a domain absent from the data is
    redistributed to the others; if all are absent, every rate is 1. Null or blank text has no
    tokens and uses the prior as its posterior. Ties resolve to the first domain. Duplicate rows are
    each counted and get the same `copies`, and null ids are sampled like any other. Empty input
    returns no rows, and other columns are ignored.
    """
    if (
        weights.keys() - set(classifier.domains)
        or min(weights.values()) < 0
        or max_rate <= 0
    ):
        raise ValueError(
            "Weights must be of the classifier's domains, and nothing negative"
        )
    membership = classifier.membership(text_col).alias("membership")
    membership_df = docs.select(row_key(id_col, text_col).alias("row_key"), membership)
    membership_df = checkpoint(membership_df.select("row_key", "membership.*"))
    class_weights = [*(weights.get(domain, 0.0) for domain in classifier.domains), 0.0]
    predicted_index = (
        F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    )
    return fit_rates(membership_df, class_weights, token_budget, max_rate).select(
        F.col("row_key.id").alias(id_col),
        "n_tokens",
        F.get(F.array(*map(F.lit, classifier.domains)), predicted_index).alias(
            "domain"
        ),
        "posterior",
        "rate",
        F.floor(F.col("rate") + uniform("row_key", "mixture", seed)).alias("copies"),
        "row_key",
    )


def apply_mixture(
    docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Emit each row of `docs`, unmodified, the number of times specified in `plan`."""
    key_col, copies_col, exploded_col = unique_column_names(
        docs, "row_key", "copies", "copy"
    )
    overrides_df = (
        plan.filter("copies != 1")
        .select("row_key", "copies")
        .distinct()
        .toDF(key_col, copies_col)
    )
    repeat_array = F.array_repeat(
        F.lit(0), F.coalesce(copies_col, F.lit(1)).cast("int")
    )
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .join(materialize_join_side(overrides_df), key_col, "left")
        .withColumn(exploded_col, F.explode(repeat_array))
        .drop(key_col, copies_col, exploded_col)
    )
