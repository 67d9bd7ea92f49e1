"""Texts of an Arrow batch as one array of code points, so that positions are character positions."""

from __future__ import annotations

import numpy as np


class Codes:
    """``data`` holds all texts, each followed by a line feed; ``starts[i]`` is where text i begins."""

    def __init__(self, texts: list[str]):
        self.data = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
        self.starts = np.cumsum([0, *(len(t) + 1 for t in texts)])

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, "right") - 1


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; the last element must be False."""
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.append(0, edges)
    return edges[0::2], edges[1::2]
