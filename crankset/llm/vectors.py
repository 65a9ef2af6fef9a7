"""Vectors as numpy arrays inside tasks, shared by the embedding operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def unit_vector(values: Sequence[float] | None) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None when it is null, empty
    or zero, or holds a null or non-finite component."""
    if values is None or not len(values):
        return None
    vector = np.asarray(values, np.float64)
    if not np.isfinite(vector).all():
        return None
    largest = np.abs(vector).max()
    if not largest:
        return None
    vector = vector / largest  # so that squares neither overflow nor vanish
    return vector / np.sqrt(vector @ vector)


def directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """``count`` random unit directions as columns, the same in every task."""
    columns = np.random.default_rng([seed, dimensions]).normal(size=(dimensions, count))
    return columns / np.linalg.norm(columns, axis=0)


def stacked(packed: Sequence[bytes]) -> np.ndarray:
    """Rows of double-precision vectors that travel as binary values."""
    return np.frombuffer(b"".join(packed)).reshape(len(packed), -1)
