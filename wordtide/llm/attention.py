"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Bags are labeled and their instances are not. Each instance is encoded as ``h = tanh(W x + b)`` and assigned the
attention weight ``softmax(w . (tanh(V h) * sigmoid(U h)))`` within its bag; a logistic model scores the weighted sum.
Instances are the rows of one matrix, stored contiguously by bag. Every bag must be non-empty.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from wordtide.llm.arrays import expand_indices, lengths_to_offsets

# Clip standardized features to this magnitude so that an outlier passage cannot saturate every unit.
_MAX_Z_SCORE = 6


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and minibatch training hyperparameters."""

    hidden: int = 24
    attention: int = 12
    steps: int = 800
    bags_per_step: int = 96
    learning_rate: float = 0.01
    weight_decay: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class _ForwardPass:
    """Forward pass outputs. ``pooled`` and ``score`` are per bag; all other fields are per instance."""

    bag: np.ndarray
    encoded: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class _AdamState:
    """Adam gradient moment estimates for one parameter array (Kingma and Ba, 2015)."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999

    def __init__(self) -> None:
        self.mean = self.square = self.steps = 0

    def direction(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean = self.MEAN_DECAY * self.mean + (1 - self.MEAN_DECAY) * gradient
        self.square = (
            self.SQUARE_DECAY * self.square + (1 - self.SQUARE_DECAY) * gradient**2
        )
        rms = np.sqrt(self.square / (1 - self.SQUARE_DECAY**self.steps))
        return self.mean / (1 - self.MEAN_DECAY**self.steps) / (rms + 1e-8)


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention model, holding feature standardization statistics and network weights."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> Self:
        """Train by minimizing bag-level cross-entropy. With no training bags, the model always predicts 0.5."""
        rng = np.random.default_rng(config.seed)
        features = (
            instances
            if len(instances)
            else np.zeros((1, instances.shape[1]), instances.dtype)
        )
        model = cls(
            features.mean(axis=0),
            features.std(axis=0) + 0.02,
            _init_weights(features, config, rng),
        )
        offsets = lengths_to_offsets(bag_sizes)
        optimizers = {name: _AdamState() for name in model.weights}
        for step in range(config.steps if len(bag_sizes) else 0):
            batch = rng.integers(len(bag_sizes), size=config.bags_per_step)
            bag_ids, positions = expand_indices(bag_sizes[batch])
            gradients = model.gradients(
                instances[offsets[batch][bag_ids] + positions],
                bag_sizes[batch],
                labels[batch],
            )
            learning_rate = config.learning_rate * (1 - step / config.steps)
            for name, param in model.weights.items():
                decay = 0 if name.endswith("bias") else config.weight_decay
                param -= learning_rate * optimizers[name].direction(
                    gradients[name] + decay * param
                )
        return model

    def predict(
        self, instances: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score of each bag and the attention weight of each instance."""
        result = self._forward(self._standardized(instances), bag_sizes)
        return result.score, result.attention

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by weight name."""
        weights = self.weights
        inputs = self._standardized(instances)
        result = self._forward(inputs, bag_sizes)
        d_logit = (result.score - labels) / len(bag_sizes)
        d_instance_logit = d_logit[result.bag] * result.attention
        d_attention_logit = d_instance_logit * (
            (result.encoded - result.pooled[result.bag]) @ weights["output"]
        )
        d_gated = np.outer(d_attention_logit, weights["attend"]) * result.gate
        d_value = d_gated * (1 - result.value**2)
        d_gate = d_gated * result.value * (1 - result.gate)
        d_encoded = (
            np.outer(d_instance_logit, weights["output"])
            + d_value @ weights["value"].T
            + d_gate @ weights["gate"].T
        )
        d_linear = (d_encoded * (1 - result.encoded**2)).astype(inputs.dtype)
        return {
            "encode": inputs.T @ d_linear,
            "encode_bias": d_linear.sum(axis=0),
            "value": result.encoded.T @ d_value,
            "gate": result.encoded.T @ d_gate,
            "attend": d_attention_logit @ (result.value * result.gate),
            "output": d_logit @ result.pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _standardized(self, instances: np.ndarray) -> np.ndarray:
        return ((instances - self.mean) / self.deviation).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )

    def _forward(self, inputs: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        weights, starts, (bag_ids, _) = (
            self.weights,
            lengths_to_offsets(bag_sizes)[:-1],
            expand_indices(bag_sizes),
        )
        encoded = np.tanh(inputs @ weights["encode"] + weights["encode_bias"])
        value = np.tanh(encoded @ weights["value"])
        gate = _sigmoid(encoded @ weights["gate"])
        attention_logit = (value * gate) @ weights["attend"]
        attention = np.exp(
            attention_logit - np.maximum.reduceat(attention_logit, starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        score = _sigmoid(
            (pooled @ weights["output"] + weights["output_bias"]).astype(np.float64)
        )
        return _ForwardPass(bag_ids, encoded, value, gate, attention, pooled, score)


def _init_weights(
    instances: np.ndarray, config: TrainingConfig, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape).astype(instances.dtype)

    return {
        "encode": sample_normal(instances.shape[1], config.hidden),
        "encode_bias": np.zeros(config.hidden, instances.dtype),
        "value": sample_normal(config.hidden, config.attention),
        "gate": sample_normal(config.hidden, config.attention),
        "attend": sample_normal(config.attention),
        "output": np.zeros(config.hidden, instances.dtype),
        "output_bias": np.zeros(1, instances.dtype),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
