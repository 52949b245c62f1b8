"""Gated attention over a bag of instances (Ilse, Tomczak and Welling, 2018).

Each instance is encoded as ``h``. Its weight is the softmax over its bag of
``w . (tanh(V h) * sigmoid(U h))``, and the bag's score is a logistic function of the weighted sum
of encodings. The weights are learned from bag-level labels only.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, offsets_to_run_ids, ranges
from tallyhouse.llm.learning import (
    Adam,
    ModelParameters,
    initialize_parameters,
    sigmoid,
)

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_BATCH = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-5


class AttentionForwardPass:
    """A forward pass over bags of ``instances`` delimited by ``offsets``. No bag may be empty."""

    def __init__(
        self, parameters: ModelParameters, offsets: np.ndarray, instances: np.ndarray
    ) -> None:
        self.parameters = parameters
        self.instances = instances
        self.bag = offsets_to_run_ids(offsets)
        starts = offsets[:-1]
        self.encoded = np.tanh(
            instances @ parameters["encoder"] + parameters["encoder_bias"]
        )
        self.content = np.tanh(self.encoded @ parameters["content"])
        self.gate = sigmoid(self.encoded @ parameters["gate"])
        energy = (self.content * self.gate) @ parameters["attention"]
        exp_energy = np.exp(energy - np.maximum.reduceat(energy, starts)[self.bag])
        self.weights = exp_energy / np.add.reduceat(exp_energy, starts)[self.bag]
        self.pooled = np.add.reduceat(self.weights * self.encoded, starts)
        logits = self.pooled @ parameters["output"] + parameters["output_bias"]
        self.scores = sigmoid(logits)

    def gradients(self, labels: np.ndarray) -> ModelParameters:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        params = self.parameters
        d_logit = (self.scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, params["output"])[self.bag]
        centered = self.encoded - self.pooled[self.bag]
        d_energy = self.weights * (d_pooled * centered).sum(axis=1, keepdims=True)
        d_gated = d_energy * params["attention"].T
        d_content = d_gated * self.gate * (1 - self.content**2)
        d_gate = d_gated * self.content * self.gate * (1 - self.gate)
        d_encoded = (
            self.weights * d_pooled
            + d_content @ params["content"].T
            + d_gate @ params["gate"].T
        )
        d_encoded *= 1 - self.encoded**2
        return {
            "encoder": self.instances.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": self.encoded.T @ d_content,
            "gate": self.encoded.T @ d_gate,
            "attention": (self.content * self.gate).T @ d_energy,
            "output": self.pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def fit_attention(
    offsets: np.ndarray,
    instances: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> ModelParameters:
    """Train the model on labelled bags. With no training data, it scores every bag 0.5.

    ``instances`` may be in half precision; only one mini-batch is upcast at a time.
    """
    shapes = {
        "encoder": (instances.shape[1], _ENCODING_SIZE),
        "encoder_bias": (_ENCODING_SIZE,),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": (_ATTENTION_SIZE, 1),
        "output": (_ENCODING_SIZE,),
        "output_bias": (1,),
    }
    optimizer = Adam(initialize_parameters(shapes, seed))
    parameters = optimizer.parameters
    bag_sizes = np.diff(offsets)
    rng = np.random.default_rng(seed)
    for step in range(steps if len(labels) else 0):
        bag_ids = rng.choice(
            len(labels), min(_BAGS_PER_BATCH, len(labels)), replace=False
        )
        batch = instances[ranges(offsets[bag_ids], bag_sizes[bag_ids])]
        batch = batch.astype(np.promote_types(batch.dtype, np.float32), copy=False)
        grads = AttentionForwardPass(
            parameters, lengths_to_offsets(bag_sizes[bag_ids]), batch
        ).gradients(labels[bag_ids])
        regularized_grads = {
            name: grads[name] + _WEIGHT_DECAY * parameters[name] for name in grads
        }
        optimizer.descend(regularized_grads, _LEARNING_RATE * (1 - step / steps))
    return parameters
