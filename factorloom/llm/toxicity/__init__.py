"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Lexicon and regex labelling functions (voters) are applied to each text. A generative label model
estimates their accuracies and dependencies, and its posteriors train a linear classifier.
"""

from factorloom.llm.toxicity.classifier import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)

__all__ = ["ToxicityModel", "fit_toxicity", "score_toxicity"]
