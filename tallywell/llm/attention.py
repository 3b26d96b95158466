"""A gated-attention network for multiple instance learning (Ilse, Tomczak and Welling, 2018)."""

from typing import NamedTuple

import numpy as np

from tallywell.llm.arrays import offsets_from_sizes, spread

Weights = dict[str, np.ndarray]

_BAGS_PER_STEP = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.001


class Activations(NamedTuple):
    """The per-instance and per-bag activations of a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def initial_weights(
    n_features: int, n_hidden: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights so that every bag has a predicted probability of 0.5."""

    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": lecun_normal(n_features, n_hidden),
        "encoder_bias": np.zeros(n_hidden),
        "content": lecun_normal(n_hidden, n_hidden),
        "gate": lecun_normal(n_hidden, n_hidden),
        "attention": lecun_normal(n_hidden),
        "output": np.zeros(n_hidden),
        "output_bias": np.zeros(1),
    }


def forward(weights: Weights, instances: np.ndarray, sizes: np.ndarray) -> Activations:
    """Run a forward pass over consecutive bags of the given sizes. Bags must be non-empty."""
    starts = offsets_from_sizes(sizes)[:-1]
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    attention = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
    attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    probability = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Activations(encoded, content, gate, attention, pooled, probability)


def gradients(
    weights: Weights, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean bag-level log loss with respect to each weight."""
    encoded, content, gate, attention, pooled, probability = forward(
        weights, instances, sizes
    )
    bag_ids = spread(sizes)[0]
    error = (probability - labels) / len(labels)
    weighted_error = error[bag_ids] * attention
    d_logits = weighted_error * ((encoded - pooled[bag_ids]) @ weights["output"])
    d_product = np.outer(d_logits, weights["attention"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_encoder = (d_encoded + np.outer(weighted_error, weights["output"])) * (
        1 - encoded**2
    )
    return {
        "encoder": instances.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": (content * gate).T @ d_logits,
        "output": pooled.T @ error,
        "output_bias": error.sum(keepdims=True),
    }


def train(
    instances: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    n_hidden: int,
    steps: int,
    seed: int,
) -> Weights:
    """Train on bag labels with Adam, decaying the learning rate linearly to zero over `steps`."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(instances.shape[1], n_hidden, rng)
    if not len(labels):
        return weights
    starts = offsets_from_sizes(sizes)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch = rng.choice(len(labels), min(_BAGS_PER_STEP, len(labels)), replace=False)
        bag, pos = spread(sizes[batch])
        grads = gradients(
            weights, instances[starts[batch][bag] + pos], sizes[batch], labels[batch]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for name, grad in grads.items():
            grad += _WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            scale = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
            weights[name] -= (
                learning_rate * first_moment[name] / (1 - 0.9**step) / scale
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
