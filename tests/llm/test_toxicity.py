"""Tests for weakly supervised toxicity scoring. The abusive texts and the slur are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from factorloom.frames import create_small_df
from factorloom.llm.toxicity import fit_toxicity, score_toxicity
from factorloom.llm.toxicity.label_model import LabelModel, pack_votes
from factorloom.llm.toxicity.voters import Voters
from tests.llm.support import (
    documents,
    prose,
    preserves_columns,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples

LABEL_DDL = "doc_id long, toxic int"


def corpus():
    """Generate documents: 10% with known insults, 10% with invented slurs, 10% benign all-caps."""
    rng, rows = Random(12), []
    for doc_id in range(600):
        tokens = words(rng, rng.randint(10, 150))
        if doc_id % 10 == 0:
            tokens += rng.sample(["idiot", "Moron", "stupid", "loser!", "scum,"], 3)
        if doc_id % 10 == 5:
            tokens += [f"grox{suffix}" for suffix in words(rng, 3)]
        rng.shuffle(tokens)
        rows.append(
            (
                doc_id,
                "!!! ".join(tokens).upper() if doc_id % 10 == 1 else " ".join(tokens),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (None, 1),
        (201, None),
        (0, 0),
    ]
    docs_df = documents(
        spark, [*corpus(), (None, "ka"), (700, None), (701, ""), (701, "")]
    )
    input_dfs = docs_df, create_small_df(spark, labels, LABEL_DDL)
    return fit_toxicity(
        *(with_conflicting_columns(df, "id", "is_toxic", "votes") for df in input_dfs)
    )


@pytest.mark.parametrize(
    ("text", "firing"),
    [
        ("The stupidity of a grox", {"no listed word"}),
        ("“Idiots”", {"stupidity"}),
        ("stupid GROXY", {"two listed", "stupidity", "mined grox+"}),
        (
            "scum\nand scum, scum. Shut up",
            {"two listed", "three listed", "contempt", "dismissal"},
        ),
        (None, {"no listed word"}),
    ],
)
def test_voters_match_whole_words_and_stems(text, firing):
    voters = Voters.with_mined(["grox+"])
    (votes,) = voters.vote(pa.array([text], pa.string()))
    assert set(np.array(voters.names)[votes]) == firing


def test_label_model_estimates_accuracies_and_counts_duplicate_voters_once(spark):
    rng = np.random.default_rng(5)
    samples = rng.random((4, 40_000))
    is_toxic = samples[0] < 0.2
    lexicon_hits = np.where(
        is_toxic, rng.choice(4, 40_000, p=[0.02, 0.1, 0.3, 0.58]), samples[1] < 0.03
    )
    strong_votes = samples[2] < np.where(is_toxic, 0.7, 0.02)
    weak_votes = samples[3] < np.where(is_toxic, 0.4, 0.2)
    votes = np.column_stack(
        [
            lexicon_hits == 0,
            lexicon_hits >= 2,
            lexicon_hits >= 3,
            strong_votes,
            weak_votes,
            weak_votes,
            weak_votes,
        ]
    )
    patterns, counts = np.unique(pack_votes(votes), return_counts=True)
    rows = [
        (pattern, None, count)
        for pattern, count in zip(patterns.tolist(), counts.tolist())
    ]
    model = LabelModel.fit(
        create_small_df(spark, rows, "votes long, is_toxic boolean, count long"), 7
    )
    assert model.prevalence == pytest.approx(0.2, abs=0.015)
    np.testing.assert_allclose(
        model.fire_rates[:, 3:5], [[0.02, 0.2], [0.7, 0.4]], atol=0.04
    )
    assert (
        model.correlations[:, 4, 5].min()
        > 0.99
        > 0.05
        > abs(model.correlations[:, 3, 4]).max()
    )
    p_baseline, p_duplicates = model.posterior(np.array([[0] * 7, [0] * 4 + [1] * 3]))
    odds_ratio = p_duplicates / (1 - p_duplicates) * (1 - p_baseline) / p_baseline
    effective_votes = np.log(odds_ratio) / np.log(0.4 / 0.2 * 0.8 / 0.6)
    assert round(effective_votes) == 1


def test_classifies_held_out_texts_correctly(spark, model):
    assert [name for name in model.voters.names if "mined gro" in name] == [
        "mined grox+"
    ]
    scored_df = score_toxicity(documents(spark, corpus()[200:]), model)
    assert collect_sorted_tuples(scored_df.filter("predicted = 1"), "doc_id") == [
        (n,) for n in range(200, 600, 5)
    ]


def test_trains_on_built_in_voters_without_labels(spark):
    docs_df = documents(spark, corpus())
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_small_df(spark, [], LABEL_DDL))
    )
    assert collect_sorted_tuples(scored_df.filter("predicted = 1"), "doc_id") == [
        (n,) for n in range(0, 600, 10)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = prose(Random(13), 300_000)
    texts = [
        None,
        "",
        long_text,
        f"{long_text} you stupid idiot loser",
        "ka lo",
        "ka lo",
    ]
    input_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score", "predicted"
    )
    scored_df = score_toxicity(input_df, model)
    rows = scored_df.collect()
    assert [row.predicted for row in rows] == [0, 0, 0, 1, 0, 0]
    assert 0 < rows[0].score == rows[1].score and rows[4].score == rows[5].score
    assert preserves_columns(scored_df, input_df, "score", "predicted")
    empty_df = input_df.limit(0)
    untrained_model = fit_toxicity(empty_df, create_small_df(spark, [], LABEL_DDL))
    assert score_toxicity(empty_df, untrained_model).isEmpty()
