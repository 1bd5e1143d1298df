"""Hashing of whole arrays."""

from __future__ import annotations

import numpy as np

# An odd constant whose bits look random (2^64 divided by the golden ratio).
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit numbers over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))
