"""Toxicity scoring with logistic regression over hashed unigrams, bigrams and skip-grams.

Weights are trained with FTRL-proximal (McMahan et al., "Ad click prediction: a view from the
trenches", 2013). Per-coordinate learning rates let a rare slur gain weight as fast as a common one,
and L1 regularization zeroes all but a few hundred of the millions of weights. Shards of the
training set are fitted in parallel, and the averaged weights are broadcast to score documents.

Each feature is scaled by the confidence of its association with toxic examples (following Wang and
Manning, "Baselines and bigrams", 2012). Neutral words therefore get no weight, so in a long text
they neither accumulate into a false positive nor dilute the signal of an insult.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tierlake.llm.documents import bounded_sample, sanitized_text
from tierlake.llm.hashing import hash_ngrams, sorted_distinct, hash_words
from tierlake.scratch import materialize_with_metrics, scratch_scope
from tierlake.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

THRESHOLD = 0.3

# Feature index layout: words, then word pairs, then the intercept. Hashing bounds the model size.
HASH_BITS = 22
PAIR_FEATURE_OFFSET = 1 << HASH_BITS
INTERCEPT_INDEX = 2 << HASH_BITS

# Bigrams, and skip-grams that skip one or two words.
PAIR_OFFSETS = ((0, 1), (0, 2), (0, 3))

# Each word also emits a prefix stem of this length, so the model generalizes to unseen inflections.
STEM_LENGTH = 5

# Down-weight pair features so that L1 regularization prefers a word to the pairs containing it.
PAIR_FEATURE_VALUE = 0.5

# One (feature indices, label) tuple per text, with labels between 0 and 1.
Examples = Sequence[tuple[np.ndarray, float]]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the toxicity model.

    At most `max_examples` labelled ids are sampled, and each task fits about `shard_bytes` of text.
    `doubt` is the z-score of the lower confidence bound on each feature's toxic rate.
    """

    max_examples: int = 30_000
    shard_bytes: int = 24 << 20
    epochs: int = 3
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    doubt: float = 2.0

    def weights(self, features: np.ndarray, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from adjusted gradient sums `z` and squared gradient sums `n`."""
        excess = np.maximum(
            np.abs(z) - np.float32(self.l1) * (features != INTERCEPT_INDEX), 0
        )
        return -np.sign(z) * excess / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def extract_features(text: str) -> np.ndarray:
    """Return the sorted, distinct indices of the features present in the text."""
    tokens = re.findall(r"\w+", text.casefold())
    word_hashes = hash_words(map(str.encode, tokens))
    stem_hashes = hash_words(map(str.encode, {token[:STEM_LENGTH] for token in tokens}))
    pair_hashes = np.concatenate(
        [hash_ngrams(word_hashes, offsets) for offsets in PAIR_OFFSETS]
    )
    shift = 64 - HASH_BITS
    unigram_hashes = np.concatenate([word_hashes, stem_hashes])
    indices = [
        unigram_hashes >> shift,
        (pair_hashes >> shift) + PAIR_FEATURE_OFFSET,
        np.array([INTERCEPT_INDEX], np.uint64),
    ]
    return sorted_distinct(np.concatenate(indices).astype(np.int32))


def _sigmoid(logit: float) -> float:
    return 1 / (1 + math.exp(-max(float(logit), -700.0)))


def compute_feature_scales(examples: Examples, z_score: float) -> np.ndarray:
    """Compute the value each feature takes when present, from 0 (no sign of toxicity) to 1.

    The scale measures how far the Wilson lower bound of its toxic rate exceeds the base rate.
    """
    total_counts, toxic_counts = np.zeros((2, INTERCEPT_INDEX + 1), np.float32)
    for features, label in examples:
        total_counts[features] += 1
        toxic_counts[features] += label
    # If toxic texts tend to be longer, even neutral words exceed the per-document toxic rate.
    base_rate = max(
        toxic_counts.sum() / (total_counts.sum() + 1),
        toxic_counts[INTERCEPT_INDEX] / (total_counts[INTERCEPT_INDEX] + 1),
    )
    candidates = np.flatnonzero(toxic_counts > base_rate * total_counts)
    positives = toxic_counts[candidates]
    totals = total_counts[candidates]
    margin = z_score * np.sqrt(
        positives * (totals - positives) / totals + z_score**2 / 4
    )
    lower_bound = (positives + z_score**2 / 2 - margin) / (totals + z_score**2)
    scales = np.zeros(INTERCEPT_INDEX + 1, np.float32)
    scales[candidates] = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
    scales[PAIR_FEATURE_OFFSET:] *= PAIR_FEATURE_VALUE
    scales[INTERCEPT_INDEX] = 1
    return scales


def fit_weights(
    examples: Examples, scales: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-proximal and return the active feature indices and their logit contributions."""
    filtered_examples = [
        (features[scales[features] > 0], label) for features, label in examples
    ]
    grad_sums, squared_grad_sums = np.zeros((2, INTERCEPT_INDEX + 1), np.float32)
    for _ in range(config.epochs):
        for features, label in filtered_examples:
            z = grad_sums[features]
            n = squared_grad_sums[features]
            values = scales[features]
            weights = config.weights(features, z, n)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            squared_grad_sums[features] = new_n = n + gradient**2
            grad_sums[features] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / config.alpha * weights
            )
    active = np.union1d(
        np.flatnonzero(np.abs(grad_sums) > config.l1), [INTERCEPT_INDEX]
    )
    return (
        active,
        config.weights(active, grad_sums[active], squared_grad_sums[active])
        * scales[active],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: sorted feature indices (intercept last) and weights."""

    features: np.ndarray
    weights: np.ndarray

    def probability(self, text: str) -> float:
        text_features = extract_features(text)
        positions = np.searchsorted(self.features, text_features)
        return _sigmoid(
            self.weights[positions][self.features[positions] == text_features].sum()
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Weights are broadcast with the tasks."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.probability(value.as_py()) for value in texts], pa.float64()
            )

        return toxicity(text)


@scratch_scope()
def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label (0 or 1) in `labels`.

    Null labels and null ids are ignored. Duplicate ids and texts are merged into one example with
    their mean label, so frequently duplicated texts are not overweighted. With no examples, the
    model scores every text near 0. Training is deterministic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("double")).dropna()
    mean_label = avg("toxic").alias("toxic")
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(mean_label), "doc_id", config.max_examples
    )
    labelled_docs = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples, metrics = materialize_with_metrics(
        labelled_docs.groupBy("text").agg(mean_label),
        size=F.sum(octet_length("text") + 1),
    )
    if not metrics["size"]:
        return ToxicityModel(np.array([INTERCEPT_INDEX]), np.array([-10.0]))

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard_features = [extract_features(text.as_py()) for text in shard["text"]]
        shard_labels = shard["toxic"].to_pylist()
        shuffled = [
            (shard_features[i], shard_labels[i])
            for i in np.argsort(shard["lot"].to_numpy())
        ]
        scales = compute_feature_scales(shuffled, config.doubt)
        features, weights = fit_weights(shuffled, scales, config)
        return pa.table({"feature": features, "weight": weights.astype(np.float64)})

    n_shards = math.ceil(metrics["size"] / config.shard_bytes)
    mean_weights = (
        examples.withColumn("lot", xxhash64("text"))
        .withColumn("shard", pmod("lot", lit(n_shards)).cast("int"))
        .repartitionById(n_shards, col("shard"))
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / n_shards).alias("weight"))
    )
    weights_table = mean_weights.toArrow().sort_by("feature")
    return ToxicityModel(
        weights_table["feature"].to_numpy(), weights_table["weight"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1 to each document, based only on its text.

    Null or empty text gets the intercept-only score, and long text is never truncated. All rows are
    preserved, including duplicates and rows with a null id. An existing `score` column is replaced
    and other columns are unchanged. Empty input produces empty output.
    """
    return docs.withColumn("score", model.score(sanitized_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    return docs.filter(model.score(sanitized_text()) < threshold)
