"""Chains of links between a bounded number of things."""

from __future__ import annotations

import numpy as np


def smallest_reachable(links: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` things, the smallest number among those that any chain of ``links`` (pairs of numbers) joins to it."""
    number = np.arange(count)
    while True:
        least = number.copy()
        np.minimum.at(least, links[:, 0], number[links[:, 1]])
        np.minimum.at(least, links[:, 1], number[links[:, 0]])
        least = least[least]
        if (least == number).all():
            return number
        number = least
