"""Tests for mixing to target weights with soft domain membership."""

from random import Random

import numpy as np
import pytest

from factorloom.frames import create_small_df
from factorloom.llm.mixing import (
    DomainClassifier,
    apply_mixture,
    fit_rates,
    plan_mixture,
)
from tests.llm.support import prose, preserves_columns, with_conflicting_columns
from tests.support import collect_sorted_tuples

SYLLABLES_BY_DOMAIN = {
    "a": "ka lo mi nu".split(),
    "b": "pe ra si tu".split(),
    "c": "ve zo an el".split(),
}
DDL = "doc_id long, text string, domain string"


def corpus():
    """Generate texts from three synthetic domains in a 6:3:1 ratio, labelling every other one."""
    rng = Random(4)
    domains = rng.choices("abc", [6, 3, 1], k=900)
    return [
        (i, prose(rng, 30, SYLLABLES_BY_DOMAIN[d]), d if i % 2 else None)
        for i, d in enumerate(domains)
    ]


def get_fitted_rates(spark, token_counts, posteriors, *args):
    rows = zip(token_counts.tolist(), posteriors.tolist())
    memberships = create_small_df(spark, rows, "n_tokens long, posterior array<double>")
    return fit_rates(memberships, *args).toPandas().rate.to_numpy()


def test_rates_meet_targets_with_overlapping_memberships(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 600)
    posteriors = rng.dirichlet([1.2, 0.6, 0.3], 600)
    rates = get_fitted_rates(spark, token_counts, posteriors, [1, 1, 1], 60_000, 3.0)
    assert 0 <= rates.min() < 0.01 and 1 < rates.max() <= 3
    np.testing.assert_allclose(rates * token_counts @ posteriors, 20_000, rtol=2e-3)


def test_rate_is_capped_when_target_is_unreachable(spark):
    rates = get_fitted_rates(spark, np.array([900, 100]), np.eye(2), [1, 1], 900, 2.0)
    np.testing.assert_allclose(rates, [0.5, 2.0])


def test_classifies_unlabelled_and_mixed_domain_texts(spark):
    rows = corpus()
    classifier = DomainClassifier.fit(
        create_small_df(spark, rows, DDL), "domain", ["a", "b"]
    )
    rows.append((900, "ka lo mi nu pe ra si tu " * 50, None))
    plan = plan_mixture(create_small_df(spark, rows, DDL), classifier, {"a": 1, "b": 1})
    *single_domain_rows, mixed_row = plan.orderBy("doc_id").collect()
    for (_, text, _), row in zip(rows, single_domain_rows):
        assert row.domain == next(
            (d for d in "ab" if text[:2] in SYLLABLES_BY_DOMAIN[d]), None
        )
        assert row.domain or row.copies == 0
    assert min(mixed_row.posterior[:2]) > 1e-3


def test_mixture_matches_target_weights(spark):
    docs = create_small_df(spark, corpus(), DDL)
    weights = {"a": 0.2, "b": 0.3, "c": 0.5}
    classifier = DomainClassifier.fit(docs, "domain", list(weights))
    mixture = apply_mixture(
        docs, plan_mixture(docs, classifier, weights, 30_000, max_rate=9)
    )
    prefixes = [text[:2] for (text,) in mixture.select("text").collect()]
    for domain, weight in weights.items():
        count = sum(prefix in SYLLABLES_BY_DOMAIN[domain] for prefix in prefixes)
        assert count == pytest.approx(1000 * weight, abs=30)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    edge_case_rows = [
        (1, None, "a"),
        (2, " ", None),
        (None, "ka " * 300_000, "a"),
        *[(3, "pe ra", "b")] * 2,
    ]
    input_df = with_conflicting_columns(
        create_small_df(spark, edge_case_rows, DDL), "row_key", "copies", "copy", "rate"
    )
    weights = {"a": 3, "b": 1, "absent": 5}
    classifier = DomainClassifier.fit(input_df, "domain", list(weights))
    plan = plan_mixture(input_df, classifier, weights, 600_000, max_rate=2)
    assert collect_sorted_tuples(plan, "doc_id", "n_tokens") == [
        (None, 300_000),
        (1, 0),
        (2, 0),
        (3, 2),
        (3, 2),
    ]
    assert plan.where("doc_id = 1").first().posterior == pytest.approx(
        classifier.priors
    )
    mixture = apply_mixture(input_df, plan)
    assert mixture.where("doc_id = 3").count() == 4 and preserves_columns(
        mixture, input_df
    )

    untrained_classifier = DomainClassifier.fit(
        input_df.limit(0), "domain", list(weights)
    )
    assert (
        collect_sorted_tuples(
            plan_mixture(input_df, untrained_classifier, weights), "copies"
        )
        == [(1,)] * 5
    )
    assert plan_mixture(input_df.limit(0), classifier, weights).count() == 0
    with pytest.raises(ValueError, match="classifier's domains"):
        plan_mixture(input_df, classifier, {"z": 1})
