"""Numpy helpers for texts and numbers kept end to end in one array."""

from __future__ import annotations

import numpy as np

#: Odd, so that it has an inverse among the 64-bit numbers.
BASE = 0x9E3779B97F4A7C15


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``starts[i]`` to ``starts[i] + lengths[i] - 1`` of every i, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def span_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes, the same for equal stretches in any array."""
    powers = np.full(len(codes) + 1, BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * powers[-2::-1])])
    # The powers count from the end of the array, so its length is taken out again.
    found = (sums[stops] - sums[starts]) * powers[starts] * np.uint64(pow(BASE, -len(codes), 1 << 64))
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(29))
