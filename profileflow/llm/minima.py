"""Smallest hashes of sliding spans, which pick the same places in equal texts."""

from __future__ import annotations

import numpy as np


def slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """The `best` (np.minimum or np.maximum) of every `width` neighbouring values along the last axis."""
    step = 1
    while step * 2 <= width:
        values, step = best(values[..., :-step], values[..., step:]), step * 2
    rest = width - step
    return best(values[..., : values.shape[-1] - rest], values[..., rest:]) if rest else values


def smallest_of_some_span(values: np.ndarray, span: int) -> np.ndarray:
    """For each value, whether it is the smallest of any `span` neighbouring values around it."""
    smallest = slide(values, span, np.minimum)
    edge = np.zeros((*values.shape[:-1], span - 1), dtype=values.dtype)
    return slide(np.concatenate([edge, smallest, edge], axis=-1), span, np.maximum) == values
