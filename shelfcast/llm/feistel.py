"""A keyed permutation of 0 to n - 1 that tasks can evaluate at any index without a lookup table."""

import hashlib
from collections.abc import Callable

import numpy as np

_ROUNDS = 8
# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class FeistelPermutation:
    """A balanced Feistel network over the next power of four, limited to `size` by cycle-walking.

    The network is reapplied to any result of `size` or more until it is in range, which takes
    fewer than four passes on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._mask = (1 << self._half_bits) - 1
        digest = hashlib.blake2b(key.encode(), digest_size=8 * _ROUNDS).digest()
        self._keys = np.frombuffer(digest, "<u8")

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._encipher)

    def inverse(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._decipher)

    def _walk(
        self, values: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only values from 0 to {self.size - 1} can be permuted.")
        pending_idx = np.arange(len(values))
        while pending_idx.size:
            values[pending_idx] = network(values[pending_idx])
            pending_idx = pending_idx[values[pending_idx] >= self.size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys:
            left, right = right, left ^ self._scramble(right ^ key)
        return (left << self._half_bits) | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ self._scramble(left ^ key), left
        return (left << self._half_bits) | right

    def _scramble(self, half: np.ndarray) -> np.ndarray:
        half = (half ^ (half >> 30)) * _MIX_MULTIPLIERS[0]
        half = (half ^ (half >> 27)) * _MIX_MULTIPLIERS[1]
        return (half ^ (half >> 31)) & self._mask
