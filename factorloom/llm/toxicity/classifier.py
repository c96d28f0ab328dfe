"""Linear classifier trained on the label model's posteriors, and the full training pipeline."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.optimize import minimize, sigmoid
from factorloom.llm.tables import bounded_sample
from factorloom.llm.text import (
    CHUNK_BYTES,
    WORDS,
    Hashes,
    to_list_array,
    sizes_to_offsets,
    make_text_udf,
    iter_text_chunks,
)
from factorloom.llm.toxicity.label_model import (
    LabelModel,
    pack_votes,
    override_with_known_labels,
    unpack_votes,
)
from factorloom.llm.toxicity.voters import Voters, mine_terms
from factorloom.sources.storage import checkpoint

WORD_BUCKETS = 1 << 18
# The voters' regexes are compiled once per chunk, so use larger chunks to amortise the cost.
_VOTING_CHUNK_BYTES = 16 * CHUNK_BYTES
_PATTERNS_PER_TASK = 100_000


def _words(texts: pa.Array) -> Hashes:
    return Hashes.of_tokens(texts, WORDS).distinct().buckets(WORD_BUCKETS)


def _word_l2_scale(words: Hashes) -> np.ndarray:
    """Return the factor that scales each text's word features to unit L2 norm."""
    return words.sizes.clip(min=1) ** -0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on a text's votes and its hashed set of words.

    Word features capture abuse that no voter covers. They are normalised by text length and the
    votes are not, so a single insult still counts in a very long text.
    """

    voters: Voters
    label_model: LabelModel
    bias: float
    vote_weights: np.ndarray
    word_weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        logits = self.bias + self.voters.vote(texts) @ self.vote_weights
        for chunk in iter_text_chunks(texts):
            words = _words(texts[chunk])
            logits[chunk] += words.total(self.word_weights) * _word_l2_scale(words)
        return pa.array(sigmoid(logits))


def _train(
    sample: pa.Table, voters: Voters, label_model: LabelModel, penalty: float
) -> ToxicityModel:
    """Minimise the L2-penalised cross-entropy against the posterior labels."""
    num_voters, batches = len(voters.names), []
    for batch in sample.to_batches(1000):
        votes, word_lists = (
            unpack_votes(batch["votes"].to_numpy(), num_voters),
            batch["words"],
        )
        words = Hashes(
            word_lists.flatten().to_numpy(),
            sizes_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        targets = override_with_known_labels(
            label_model.posterior(votes), batch["is_toxic"]
        )
        batches.append((votes, words, targets))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, vote_weights, word_weights = np.split(params, [1, 1 + num_voters])
        loss = penalty / 2 * params @ params
        gradient = penalty * params
        bias_grad, vote_grad, word_grad = np.split(gradient, [1, 1 + num_voters])
        for votes, words, targets in batches:
            scale = _word_l2_scale(words)
            logits = bias + votes @ vote_weights + words.total(word_weights) * scale
            errors = sigmoid(logits) - targets
            loss += np.logaddexp(0, logits).sum() - logits @ targets
            bias_grad += errors.sum()
            vote_grad += errors @ votes
            np.add.at(word_grad, words.values, np.repeat(errors * scale, words.sizes))
        return loss, gradient

    params = minimize(objective, 1 + num_voters + WORD_BUCKETS, tolerance=1e-5)
    return ToxicityModel(
        voters, label_model, float(params[0]), *np.split(params[1:], [num_voters])
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    max_labelled: int = 20_000,
    max_examples: int = 10_000,
    penalty: float = 0.3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the voters, label model and classifier. Ids are only used for joining and sampling.

    A uniform sample of at most `max_labelled` labelled ids is used to mine additional lexicons and
    supervise the label model; no other labels are broadcast. The label model is fitted on the votes
    for every document. The classifier is fitted on a uniform sample of at most `max_examples`
    documents with their posterior labels.

    Null labels and labels with null ids are ignored, and an id with conflicting labels counts as
    toxic. Without labels, only the built-in voters are used. Documents are not deduplicated.
    """
    deduped_labels = (
        labels.select(
            F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("is_toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("is_toxic").alias("is_toxic"))
    )
    known_labels = F.broadcast(
        checkpoint(bounded_sample(deduped_labels, "id", max_labelled, seed))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    voters = Voters.with_mined(mine_terms(texts.join(known_labels, "id")))

    def compute_packed_votes(batch: pa.Array) -> pa.Array:
        return pa.array(pack_votes(voters.vote(batch)))

    def extract_word_features(batch: pa.Array) -> pa.Array:
        words = _words(batch)
        return to_list_array(words.values.astype(np.int32), words.offsets)

    votes = make_text_udf(compute_packed_votes, "long", _VOTING_CHUNK_BYTES)(
        "text"
    ).alias("votes")
    doc_votes = texts.join(known_labels, "id", "left").select(votes, "is_toxic")
    pattern_counts = checkpoint(doc_votes.groupBy("votes", "is_toxic").count())
    num_partitions = 1 + pattern_counts.count() // _PATTERNS_PER_TASK
    label_model = LabelModel.fit(
        pattern_counts.coalesce(num_partitions), len(voters.names)
    )

    words = make_text_udf(extract_word_features, "array<int>")("text").alias("words")
    sampled_ids = F.broadcast(
        bounded_sample(texts.select("id"), "id", max_examples, seed + 1)
    )
    examples = texts.join(sampled_ids, "id", "semi").join(known_labels, "id", "left")
    sample = examples.select(votes, words, "is_toxic").limit(max_examples).toArrow()
    return _train(sample, voters, label_model, penalty)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `score` in [0, 1] for each full text, and `predicted` (1 if score >= 0.5, else 0).

    Null and empty texts are scored as texts with no words. Rows are scored independently without a
    shuffle, so duplicate rows and empty DataFrames pass through. Existing `score` and `predicted`
    columns are overwritten and all others are preserved.
    """
    score = make_text_udf(model.score, "double", _VOTING_CHUNK_BYTES)(text_col)
    return docs.withColumn("score", score).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )
