"""Words of UTF-8 texts: runs of bytes between ASCII white space, hashed with NumPy."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _MULTIPLIER, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that all of them are usable as hashes."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hash of each word of ``text``, in order."""
    codes = np.frombuffer(text, np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
    if not len(edges):
        return np.empty(0, np.uint64)
    starts, ends = edges[0::2], edges[1::2]
    first = starts[0]
    # The place of each byte in its word picks the power it is multiplied by; white space adds nothing.
    spans = np.diff(np.append(starts, len(codes)))
    place = np.arange(len(codes) - first) - np.repeat(starts - first, spans)
    terms = np.where(space[first:], np.uint64(0), codes[first:].astype(np.uint64) + np.uint64(1))
    terms *= _powers_to(int(spans.max()) + 1)[place]
    return mix(np.add.reduceat(terms, starts - first) + (ends - starts).astype(np.uint64) * _MIX)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words; empty when there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _MULTIPLIER + hashes[k : k + n]
    return mix(total)
