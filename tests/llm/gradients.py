"""Check analytic gradients against finite differences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pytest

from tallyhouse.llm.learning import ModelParameters


def assert_gradients(
    loss_fn: Callable[[ModelParameters], float],
    parameters: ModelParameters,
    gradients: ModelParameters,
) -> None:
    rng = np.random.default_rng(0)
    for name, values in parameters.items():
        delta = 1e-6 * rng.normal(size=values.shape)
        loss_diff = loss_fn(parameters | {name: values + delta}) - loss_fn(
            parameters | {name: values - delta}
        )
        assert (gradients[name] * delta).sum() == pytest.approx(
            loss_diff / 2, rel=1e-4, abs=1e-14
        ), name
