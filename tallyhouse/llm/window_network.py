"""A neural network that predicts the class of a masked token from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. Activations are stored
with one column per token, which makes reductions over the short axis fast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import offsets_to_run_ids
from tallyhouse.llm.learning import ModelParameters, initialize_parameters

#: The input index for positions before the start or after the end of a text.
PADDING_INDEX = 0


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. The context spans ``reach`` tokens on each side. The ``own_inputs`` most
    frequent tokens have dedicated embeddings; all others use the embedding of their class.
    """

    reach: int = 2
    own_inputs: int = 2048
    embedding_size: int = 8
    hidden_size: int = 32
    classes: int = 64

    def initial(self, class_priors: np.ndarray, seed: int) -> ModelParameters:
        """Initialize parameters so that predictions start close to the corpus class priors."""
        shapes = {
            "embedding": (1 + self.classes + self.own_inputs, self.embedding_size),
            "hidden": (2 * self.reach * self.embedding_size, self.hidden_size),
            "hidden_bias": (self.hidden_size,),
            "output": (self.hidden_size, self.classes),
        }
        return initialize_parameters(shapes, seed) | {
            "output_bias": np.log(class_priors, dtype="f4")
        }

    def windows(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's context window, excluding the token and padded at text boundaries."""
        positions = np.arange(len(inputs)) + self.reach * (
            offsets_to_run_ids(offsets) + 1
        )
        padded = np.full(
            len(inputs) + self.reach * len(offsets), PADDING_INDEX, np.int32
        )
        padded[positions] = inputs
        shifts = [shift for shift in range(-self.reach, self.reach + 1) if shift]
        return np.stack([padded[positions + shift] for shift in shifts], axis=1)


class WindowForwardPass:
    """One forward pass that predicts the ``targets`` from their ``windows``."""

    def __init__(
        self, parameters: ModelParameters, windows: np.ndarray, targets: np.ndarray
    ) -> None:
        self.parameters = parameters
        self.windows = windows
        self.true_cells = targets, np.arange(len(targets))
        self.embedded = (
            parameters["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        self.hidden = parameters["hidden"].T @ self.embedded.T
        self.hidden += parameters["hidden_bias"][:, None]
        np.tanh(self.hidden, out=self.hidden)
        logits = parameters["output"].T @ self.hidden
        logits += parameters["output_bias"][:, None]
        logits -= logits.max(axis=0)
        target_logits = logits[self.true_cells]
        self.odds = np.exp(logits, out=logits)
        self.total_odds = self.odds.sum(axis=0)
        self.log_probabilities = target_logits - np.log(self.total_odds)

    def gradients(self) -> ModelParameters:
        """Return the gradients of the mean negative log-likelihood."""
        params = self.parameters
        batch_size = len(self.windows)
        d_logits = self.odds * (1 / (batch_size * self.total_odds))
        d_logits[self.true_cells] -= 1 / batch_size
        d_hidden = params["output"] @ d_logits
        d_hidden *= 1 - self.hidden * self.hidden
        num_embeddings, dim = params["embedding"].shape
        weights_by_dim = (
            params["hidden"].reshape(-1, dim, len(d_hidden)).transpose(1, 0, 2)
        )
        d_embedded = (
            weights_by_dim.reshape(params["hidden"].shape) @ d_hidden
        ).reshape(dim, -1)
        inputs = self.windows.T.ravel().astype(np.intp)
        d_embedding = [
            np.bincount(inputs, component, num_embeddings) for component in d_embedded
        ]
        return {
            "embedding": np.stack(d_embedding, axis=1, dtype=d_hidden.dtype),
            "hidden": (d_hidden @ self.embedded).T,
            "hidden_bias": d_hidden.sum(axis=1),
            "output": self.hidden @ d_logits.T,
            "output_bias": d_logits.sum(axis=1),
        }
