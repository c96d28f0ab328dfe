"""A linear-chain conditional random field with two states (Lafferty et al., 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from factorloom.llm.optimize import minimize
from factorloom.llm.text import sizes_to_offsets, segment_sums


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition function, per-position marginals for state 1, and expected
    transition counts. Chains must be non-empty. Positive `scores` favour state 1 over state 0.
    """
    starts, sizes = offsets[:-1], np.diff(offsets)
    emissions = np.stack([np.zeros_like(scores), scores])
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    step_indices = [
        starts[sizes > step] + step for step in range(1, sizes.max(initial=0))
    ]
    for idx in step_indices:
        forward[:, idx] += np.logaddexp(
            *(forward[:, None, idx - 1] + transitions[..., None])
        )
    log_partition = np.logaddexp(*forward[:, offsets[1:] - 1])
    forward -= np.repeat(log_partition, sizes)
    expected_counts = np.zeros((2, 2))
    for idx in reversed(step_indices):
        suffix_scores = transitions[..., None] + emissions[:, idx] + backward[:, idx]
        backward[:, idx - 1] = np.logaddexp(suffix_scores[:, 0], suffix_scores[:, 1])
        expected_counts += np.exp(forward[:, None, idx - 1] + suffix_scores).sum(axis=2)
    return log_partition.sum(), np.exp(forward[1] + backward[1]), expected_counts


@dataclass(frozen=True)
class ChainCrf:
    """A two-state CRF, defined by feature weights for state 1 and a transition score matrix."""

    weights: dict[str, float]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: pa.Array, labels: pa.Array, penalty: float = 0.3
    ) -> "ChainCrf":
        """Maximise the L2-penalised likelihood of chains of feature lists and boolean labels."""
        offsets = sizes_to_offsets(labels.value_lengths().to_numpy())
        states = labels.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        feature_counts = features.flatten().value_lengths().to_numpy()
        encoded = features.flatten().flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        code_offsets = sizes_to_offsets(feature_counts)
        non_start_idx = np.setdiff1d(np.arange(len(states)), offsets)
        observed_counts = np.bincount(
            2 * states[non_start_idx - 1] + states[non_start_idx], minlength=4
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            transitions, weights = params[:4], params[4:]
            scores = segment_sums(weights[codes], code_offsets)
            log_partition, marginals, expected_counts = forward_backward(
                scores, offsets, transitions.reshape(2, 2)
            )
            weight_gradient = np.bincount(
                codes, np.repeat(marginals - states, feature_counts), len(weights)
            )
            loss = (
                log_partition
                - scores @ states
                - transitions @ observed_counts
                + penalty / 2 * params @ params
            )
            return (
                loss,
                np.concatenate(
                    [expected_counts.ravel() - observed_counts, weight_gradient]
                )
                + penalty * params,
            )

        params = minimize(objective, 4 + len(encoded.dictionary))
        weights = dict(
            zip(encoded.dictionary.to_pylist(), params[4:].tolist(), strict=True)
        )
        return cls(weights, params[:4].reshape(2, 2))

    def viterbi(self, chain: Sequence[Sequence[str]]) -> list[bool]:
        """Return the most likely states for a chain of feature lists. Ties resolve to state 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = [
            sum(self.weights.get(name, 0.0) for name in features) for features in chain
        ]
        if not scores:
            return []
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            scores_to_0 = best_0 + trans_00, best_1 + trans_10
            scores_to_1 = best_0 + trans_01, best_1 + trans_11
            backpointers.append(
                (scores_to_0[1] > scores_to_0[0], scores_to_1[1] > scores_to_1[0])
            )
            best_0 = max(scores_to_0)
            best_1 = max(scores_to_1) + score
        states = [best_1 > best_0]
        for previous_states in reversed(backpointers):
            states.append(previous_states[states[-1]])
        return states[::-1]
