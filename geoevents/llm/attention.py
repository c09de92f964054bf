"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Only bags have labels. The network encodes each instance from its features and an embedding of its terms,
learns an attention weight for it within its bag, and classifies the attention-weighted mean of the encodings.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from geoevents.llm.arrays import lengths_to_offsets, parent_indices, ranges

# Keeps standardization from amplifying features that are nearly constant in training but vary at inference.
MIN_FEATURE_STD = 0.05
# Vocabulary size. Term IDs are below this value, and 0 is padding.
TERMS = 2**15
# Adam's beta1 and beta2, and the epsilon that prevents division by zero.
MOMENT_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


@dataclass(frozen=True)
class TrainingConfig:
    embedding_units: int = 2
    hidden_units: int = 32
    attention_units: int = 16
    steps: int = 1200
    bags_per_step: int = 64
    learning_rate: float = 0.005
    weight_decay: float = 0.1
    seed: int = 0


class Bags(NamedTuple):
    """Features and term IDs with one row per instance, and the instance count of each bag (at least one)."""

    instances: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray


class Activations(NamedTuple):
    """Layer outputs of a forward pass. `pooled` and `score` have one row per bag, the rest one per instance."""

    inputs: np.ndarray
    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class GatedAttention:
    """Gated attention classifier for bags. An unfitted model scores every bag 0.5."""

    def __init__(
        self, features: int, training: TrainingConfig = TrainingConfig()
    ) -> None:
        rng = np.random.default_rng(training.seed)
        hidden_dim = training.hidden_units
        attention_dim = training.attention_units
        self.training = training
        self.center = np.zeros(features, np.float32)
        self.spread = np.ones(features, np.float32)
        self.weights = {
            "embedding": np.zeros((training.embedding_units, TERMS)),
            "encoder": rng.normal(
                0, features**-0.5, (training.embedding_units + features, hidden_dim)
            ),
            "encoder_bias": np.zeros(hidden_dim),
            "signal": rng.normal(0, hidden_dim**-0.5, (hidden_dim, attention_dim)),
            "gate": rng.normal(0, hidden_dim**-0.5, (hidden_dim, attention_dim)),
            "attention": rng.normal(0, attention_dim**-0.5, attention_dim),
            "classifier": np.zeros(hidden_dim),
            "classifier_bias": np.zeros(1),
        }

    def forward(self, bags: Bags) -> Activations:
        weights = self.weights
        bag_starts = lengths_to_offsets(bags.sizes)[:-1]
        bag_idx = parent_indices(bags.sizes)
        embedded = weights["embedding"].take(bags.terms, axis=1).sum(axis=2)
        inputs = np.column_stack(
            [embedded.T, (bags.instances - self.center) / self.spread]
        )
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        signal = np.tanh(encoded @ weights["signal"])
        gate = _sigmoid(encoded @ weights["gate"])
        attention_logits = (signal * gate) @ weights["attention"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_idx]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        score = _sigmoid(pooled @ weights["classifier"] + weights["classifier_bias"])
        return Activations(inputs, encoded, signal, gate, attention, pooled, score)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss over `bags`, keyed like `weights`."""
        weights = self.weights
        bag_idx = parent_indices(bags.sizes)
        inputs, encoded, signal, gate, attention, pooled, score = self.forward(bags)
        d_logit = (score - labels) / len(labels)
        d_pooled = np.outer(d_logit, weights["classifier"])[bag_idx]
        d_attention_logits = attention * (d_pooled * (encoded - pooled[bag_idx])).sum(
            axis=1
        )
        d_gated = np.outer(d_attention_logits, weights["attention"])
        d_signal = d_gated * gate * (1 - signal**2)
        d_gate = d_gated * signal * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_signal @ weights["signal"].T
            + d_gate @ weights["gate"].T
        )
        d_encoded *= 1 - encoded**2
        instance_idx, term_pos = np.nonzero(bags.terms)
        d_embedded = (weights["encoder"][: len(weights["embedding"])] @ d_encoded.T)[
            :, instance_idx
        ]
        return {
            "embedding": np.array(
                [
                    np.bincount(bags.terms[instance_idx, term_pos], d_unit, TERMS)
                    for d_unit in d_embedded
                ]
            ),
            "encoder": inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "signal": encoded.T @ d_signal,
            "gate": encoded.T @ d_gate,
            "attention": (signal * gate).T @ d_attention_logits,
            "classifier": pooled.T @ d_logit,
            "classifier_bias": d_logit.sum(keepdims=True),
        }

    def fit(self, bags: Bags, labels: np.ndarray) -> None:
        """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
        config = self.training
        bag_starts = lengths_to_offsets(bags.sizes)[:-1]
        rng = np.random.default_rng(config.seed)
        sampled_instances = bags.instances[
            bag_starts + rng.integers(bags.sizes)
        ].astype(np.float32)
        self.center, self.spread = sampled_instances.mean(
            axis=0
        ), sampled_instances.std(axis=0).clip(MIN_FEATURE_STD)

        first_moments = dict.fromkeys(self.weights, 0.0)
        second_moments = dict.fromkeys(self.weights, 0.0)
        for step in range(1, config.steps + 1):
            batch_idx = rng.integers(len(labels), size=config.bags_per_step)
            instance_idx = ranges(bag_starts[batch_idx], bags.sizes[batch_idx])
            batch = Bags(
                bags.instances[instance_idx],
                bags.terms[instance_idx],
                bags.sizes[batch_idx],
            )
            learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
            bias_correction = np.sqrt(1 - SQUARE_DECAY**step) / (1 - MOMENT_DECAY**step)
            for name, gradient in self.gradients(batch, labels[batch_idx]).items():
                first_moments[name] = (
                    MOMENT_DECAY * first_moments[name] + (1 - MOMENT_DECAY) * gradient
                )
                # All term embeddings share one step size. Per-term step sizes would overfit terms seen only once.
                squared_grad = (
                    np.max(gradient**2) if name == "embedding" else gradient**2
                )
                second_moments[name] = (
                    SQUARE_DECAY * second_moments[name]
                    + (1 - SQUARE_DECAY) * squared_grad
                )
                update = (
                    bias_correction
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + EPSILON)
                )
                self.weights[name] -= learning_rate * (
                    update + config.weight_decay * self.weights[name]
                )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
