"""A generative model of the votes, fitted by expectation maximisation (EM) over the whole corpus.

Given the latent label, each voter depends on one parent voter. The dependencies form the tree that
maximises conditional mutual information (Chow and Liu, 1968), so correlated voters are not counted
as independent evidence.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.llm.optimize import sigmoid
from factorloom.llm.text import sum_batches
from factorloom.llm.toxicity.voters import count_lexicon_matches

# Pseudocount for each cell of a contingency table, to avoid zero probabilities.
_SMOOTHING = 0.05
# Initial probability that a text is toxic, indexed by its number of lexicon matches.
_INITIAL_PROBABILITIES = np.array([0.01, 0.5, 0.95, 0.999])
# Weight of the initial estimate as a prior. Without it, EM slowly increases the likelihood by
# assigning the toxic class to an arbitrary cluster of votes, such as those for one language.
_PRIOR_WEIGHT = 0.5


def pack_votes(votes: np.ndarray) -> np.ndarray:
    """Encode each row of votes as an integer bitmask."""
    return votes @ (1 << np.arange(votes.shape[1]))


def unpack_votes(packed: np.ndarray, voters: int) -> np.ndarray:
    """Decode bitmasks from `pack_votes` into rows of votes."""
    return (packed[:, None] >> np.arange(voters)) & 1


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree. The root, node 0, is its own parent."""
    parents = np.zeros(len(weights), np.int64)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """The prevalence of toxic texts and each voter's class-conditional distribution.

    `fire_rates[label, voter]` gives the voters' accuracies and `correlations[label]` their pairwise
    correlations. `evidence[voter, parent_vote, vote]` is the toxic-to-clean log-likelihood ratio.
    """

    prevalence: float
    fire_rates: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    evidence: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "LabelModel":
        """Estimate the model from expected `counts[label, voter_i, vote_i, voter_j, vote_j]`."""
        totals = counts[:, 0, :, 0, :].sum(axis=(1, 2)) + 1
        priors = totals / totals.sum()
        joint = counts + _SMOOTHING * priors.reshape(2, 1, 1, 1, 1) / priors.min()
        joint /= joint.sum(axis=(2, 4), keepdims=True)
        marginal_i = joint.sum(axis=4, keepdims=True)
        marginal_j = joint.sum(axis=2, keepdims=True)
        mutual_info = np.einsum(
            "y,yiajb->ij", priors, joint * np.log(joint / marginal_i / marginal_j)
        )
        parents = _maximum_spanning_tree(mutual_info.round(12))

        voter_indices = np.arange(len(parents))
        conditional_probs = (joint / marginal_i)[:, parents, :, voter_indices, :]
        conditional_probs[0] = marginal_j[:, 0, :, 0, :]
        rates = marginal_j[:, 0, 0, :, 1]
        stddev = np.sqrt(rates * (1 - rates))
        covariance = joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None]
        correlations = covariance / stddev[:, :, None] / stddev[:, None]
        evidence = np.log(conditional_probs[:, 1] / conditional_probs[:, 0])
        return cls(float(priors[1]), rates, correlations, parents, evidence)

    @classmethod
    def fit(
        cls,
        pattern_counts: DataFrame,
        voters: int,
        max_steps: int = 30,
        tolerance: float = 2e-3,
    ) -> "LabelModel":
        """Fit to rows of packed `votes`, `is_toxic` (null if unknown) and their `count`.

        Known labels stay fixed. Each EM step is one distributed sum, and the fit converges when
        every voter's accuracy changes by less than `tolerance`. The returned accuracies come from
        the fitted labels without the prior's pseudocounts, which bias them towards chance.
        """

        def run_e_step(model: LabelModel | None) -> np.ndarray:
            count_batch = partial(_expected_counts, voters=voters, model=model)
            return sum_batches(pattern_counts, count_batch, (2, voters, 2, voters, 2))

        initial_counts = expected_counts = run_e_step(None)
        model = cls.from_counts(initial_counts)
        for _ in range(max_steps):
            expected_counts = run_e_step(model)
            previous_model, model = model, cls.from_counts(
                expected_counts + _PRIOR_WEIGHT * initial_counts
            )
            if np.abs(model.fire_rates - previous_model.fire_rates).max() < tolerance:
                break
        empirical = cls.from_counts(expected_counts)
        return replace(
            model, fire_rates=empirical.fire_rates, correlations=empirical.correlations
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of votes."""
        votes = votes.astype(np.int64)
        evidence = self.evidence[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        return sigmoid(
            evidence.sum(axis=1) + np.log(self.prevalence / (1 - self.prevalence))
        )


def override_with_known_labels(
    estimated_probs: np.ndarray, is_toxic: pa.Array
) -> np.ndarray:
    """Replace estimated probabilities with known labels where available."""
    known_labels = is_toxic.cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.where(np.isnan(known_labels), estimated_probs, known_labels)


def _expected_counts(
    batch: pa.RecordBatch, voters: int, model: LabelModel | None
) -> np.ndarray:
    votes = unpack_votes(batch["votes"].to_numpy(), voters)
    estimated_probs = (
        model.posterior(votes)
        if model
        else _INITIAL_PROBABILITIES[count_lexicon_matches(votes)]
    )
    toxic_probs = override_with_known_labels(estimated_probs, batch["is_toxic"])
    row_counts = batch["count"].to_numpy()
    one_hot = np.eye(2)[votes].reshape(len(votes), -1)
    counts = [
        (one_hot.T * (row_counts * probs)) @ one_hot
        for probs in (1 - toxic_probs, toxic_probs)
    ]
    return np.reshape(counts, (2, voters, 2, voters, 2))
