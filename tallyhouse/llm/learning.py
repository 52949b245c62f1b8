"""Parameter utilities and the optimizer shared by this package's small neural networks."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

ModelParameters = dict[str, np.ndarray]


def initialize_parameters(
    shapes: Mapping[str, tuple[int, ...]], seed: int
) -> ModelParameters:
    """Initialize vectors to zero and matrices with variance-preserving (LeCun normal) weights."""
    rng = np.random.default_rng(seed)
    return {
        name: rng.normal(0, shape[0] ** -0.5 if len(shape) > 1 else 0, shape).astype(
            np.float32
        )
        for name, shape in shapes.items()
    }


def flatten_parameters(parameters: ModelParameters) -> np.ndarray:
    return np.concatenate([values.ravel() for values in parameters.values()])


def unflatten_parameters(
    parameters: ModelParameters, flat: np.ndarray
) -> ModelParameters:
    """Invert ``flatten_parameters``, using the names and shapes in ``parameters``."""
    end_offsets = np.cumsum([values.size for values in parameters.values()])
    parts = np.split(flat.astype(np.float32), end_offsets[:-1])
    return {
        name: part.reshape(param.shape)
        for (name, param), part in zip(parameters.items(), parts)
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates its own copy of the parameters."""

    def __init__(self, parameters: ModelParameters) -> None:
        self.parameters = {name: values.copy() for name, values in parameters.items()}
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._steps = 0

    def descend(self, gradients: ModelParameters, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            # The 1e-20 term keeps zero-gradient first moments from decaying into slow subnormals.
            first_moment += 0.1 * (gradient - first_moment + 1e-20)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self.parameters[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
