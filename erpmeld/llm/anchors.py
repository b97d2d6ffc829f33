"""Anchors: a few places of every text by which repeated passages find each other.

The anchor of a window of symbols is the smallest hash among its short runs
("grams").  Equal windows have equal anchors wherever they stand, and neighbouring
windows mostly share theirs, so comparing anchors instead of windows loses no
repeat and moves a small part of the data.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64 bits that spreads every bit."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def run_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` symbols, from hashes of its halves, quarters and so on."""
    out, done, power, length = None, 0, codes, 1
    while True:
        if width & length:
            part = power[done:]
            out = part if out is None else mixed(out[: len(part)] * _ODD + part)
            done += length
        if length * 2 > width:
            return out[: max(0, len(codes) - width + 1)]
        power = mixed(power[: max(0, len(power) - length)] * _ODD + power[length:])
        length *= 2


def window_anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` neighbouring gram hashes."""
    low, length = grams, 1
    while length * 2 <= span:
        low = np.minimum(low[: max(0, len(low) - length)], low[length:])
        length *= 2
    size = max(0, len(grams) - span + 1)
    return np.minimum(low[:size], low[span - length : span - length + size])
