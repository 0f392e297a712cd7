"""Gated attention pooling over bags of vectors (Ilse, Tomczak and Welling, 2018), in NumPy.

h = tanh(E x + e)                                     passage encoding
a = softmax(w^T (tanh(V h + v) * sigmoid(U h + u)))   attention weight within the bag
p = sigmoid(c^T sum(a h) + b)                         bag score
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyword.llm.passages import PassageBags
from tallyword.llm.tasks import lengths_to_offsets, positions_within_segments

# Each layer is a weight matrix with the bias as its last row.
Layers = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Layer widths and hyperparameters for training with Adam on mini-batches of bags."""

    encoding_width: int = 32
    attention_width: int = 16
    steps: int = 600
    bags_per_step: int = 96
    learning_rate: float = 0.01
    weight_decay: float = 1e-3
    seed: int = 0


class ForwardPass(NamedTuple):
    """Intermediate activations and output scores for a batch of bags."""

    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Layer parameters and the mean training passage vector, used to centre the inputs."""

    centre: np.ndarray
    layers: Layers

    def forward(self, bags: PassageBags) -> ForwardPass:
        """Encode the passages, apply attention pooling within each bag and score the bags."""
        offsets = lengths_to_offsets(bags.sizes)[:-1]
        encodings = np.tanh(self._apply("encoder", bags.vectors - self.centre))
        contents = np.tanh(self._apply("content", encodings))
        gates = _sigmoid(self._apply("gate", encodings))
        logits = self._apply("attention", contents * gates)
        weights = np.exp(
            logits - np.maximum.reduceat(logits, offsets).repeat(bags.sizes, axis=0)
        )
        weights /= np.add.reduceat(weights, offsets).repeat(bags.sizes, axis=0)
        pooled = np.add.reduceat(weights * encodings, offsets)
        scores = _sigmoid(self._apply("classifier", pooled))[:, 0]
        return ForwardPass(encodings, contents, gates, weights, pooled, scores)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> Layers:
        """Return the gradient of the mean cross-entropy loss with respect to each layer."""
        encodings, contents, gates, weights, pooled, scores = self.forward(bags)
        grads = {}

        def backprop(
            layer: str, inputs: np.ndarray, d_outputs: np.ndarray
        ) -> np.ndarray:
            grads[layer] = np.vstack([inputs.T @ d_outputs, d_outputs.sum(axis=0)])
            return d_outputs @ self.layers[layer][:-1].T

        d_pooled = backprop(
            "classifier", pooled, (scores - labels)[:, None] / len(labels)
        )
        d_pooled = d_pooled.repeat(bags.sizes, axis=0)
        pooled = pooled.repeat(bags.sizes, axis=0)
        d_logits = weights * (d_pooled * (encodings - pooled)).sum(
            axis=1, keepdims=True
        )
        d_gated = backprop("attention", contents * gates, d_logits)
        d_encodings = (
            weights * d_pooled
            + backprop("content", encodings, d_gated * gates * (1 - contents**2))
            + backprop("gate", encodings, d_gated * contents * gates * (1 - gates))
        )
        backprop(
            "encoder", bags.vectors - self.centre, d_encodings * (1 - encodings**2)
        )
        return grads

    def _apply(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.layers[layer][:-1] + self.layers[layer][-1]


def fit_attention(
    bags: PassageBags, labels: np.ndarray, config: TrainingConfig
) -> AttentionModel:
    """Train all layers on bag-level labels. With no training bags, the model always scores 0.5."""
    rng = np.random.RandomState(config.seed)
    encoding_width = config.encoding_width
    attention_width = config.attention_width
    shapes = {
        "encoder": (bags.vectors.shape[1] + 1, encoding_width),
        "content": (encoding_width + 1, attention_width),
        "gate": (encoding_width + 1, attention_width),
        "attention": (attention_width + 1, 1),
    }
    layers = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    layers["classifier"] = np.zeros((encoding_width + 1, 1))
    centre = bags.vectors.sum(axis=0, dtype=np.float64) / max(len(bags.vectors), 1)
    model = AttentionModel(centre, layers)
    offsets = lengths_to_offsets(bags.sizes)
    first_moments = dict.fromkeys(layers, 0.0)
    second_moments = dict.fromkeys(layers, 0.0)
    for step in range(1, config.steps + 1 if len(labels) else 0):
        indices = rng.randint(len(labels), size=config.bags_per_step)
        sizes = bags.sizes[indices]
        batch = PassageBags(
            bags.vectors[
                offsets[indices].repeat(sizes) + positions_within_segments(sizes)
            ],
            sizes,
        )
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, gradient in model.gradients(batch, labels[indices]).items():
            gradient[:-1] += config.weight_decay * layers[name][:-1]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            denominator = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
            layers[name] -= lr * first_moments[name] / (1 - 0.9**step) / denominator
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
