"""Suffix order of one task's byte strings by a difference cover of three.

Suffixes at positions 1 and 2 modulo 3 are named by their sorted triples; if
names repeat, the order comes from the string of names. The other suffixes
are sorted by their first symbol and the next suffix's rank, and merged in.
Only the first ``depth`` symbols matter, which bounds the recursion.
"""

from __future__ import annotations

import numpy as np


def bits(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length() + 1


def joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """One number for each pair, in the order of pairs."""
    if bits(high) + bits(low) > 63:
        high = np.unique(high, return_inverse=True)[1]
    return (high << bits(low)) | low


def suffix_order(symbols: np.ndarray, depth: int, span: int = 1) -> np.ndarray:
    """Start positions in the order of their suffixes' first ``depth`` symbols.

    The last symbol must occur nowhere else. ``span`` is how many original
    symbols each of these stands for.
    """
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols, np.zeros(3, np.int64)])
    ones, twos = np.arange(1, n, 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    pair = joined(s[:-1], s[1:])
    triples = joined(pair[:-1], s[2:])[sample]
    order = np.argsort(triples, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = triples[order[1:]] != triples[order[:-1]]
    if not fresh.all() and 3 * span < depth:
        names = np.empty(len(order), np.int64)
        names[order] = np.cumsum(fresh)
        deeper = suffix_order(np.concatenate([names[: len(ones)], [0], names[len(ones) :]]), depth, 3 * span)
        deeper = deeper[deeper != len(ones)]
        order = deeper - (deeper > len(ones))
    sample = sample[order]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    by_one, by_two = joined(s[:n], rank[1 : n + 1]), joined(pair[:n], rank[2 : n + 2])
    zeros = np.arange(0, n, 3)
    zeros = zeros[np.argsort(by_one[zeros], kind="stable")]
    # Suffixes that agree over ``depth`` symbols may stand in any order, so ranks below them needn't agree.
    before = np.searchsorted(np.sort(by_one[ones]), by_one[zeros])
    before = np.maximum.accumulate(before + np.searchsorted(np.sort(by_two[twos]), by_two[zeros]))
    out, taken = np.empty(n, np.int64), np.zeros(n, bool)
    at = before + np.arange(len(zeros))
    out[at], taken[at] = zeros, True
    out[~taken] = sample
    return out
