"""A covering code that provides blocking keys (anchors) for matching similar 64-bit fingerprints.

The binary Golay code is perfect: every 23-bit word is within Hamming distance 3 (the covering
radius) of exactly one of its 4,096 codewords. An anchor is a pair of codewords, one for each of two
23-bit blocks of the fingerprint; the remaining 18 free bits are checked during comparison. A
fingerprint's home anchor is its nearest anchor.

If two fingerprints differ in at most `threshold` bits, then by the triangle inequality each is
within the covering radius plus the threshold of the other's home anchor, with the threshold shared
between the two blocks. A fingerprint only needs to be replicated to anchors within that distance.

A fingerprint's distance from an anchor in excess of the covering radius is a lower bound on its
distance from any fingerprint with that home anchor. Only the rest of the threshold, the distance
budget, is available for differences in the 18 free bits.
"""

import numpy as np

from shelfcast.llm.arrays import concatenated_ranges, offsets_from_sizes

# The Golay code's length, check bits, covering radius and generator polynomial.
_BLOCK_BITS = 23
_CHECK_BITS = 11
_RADIUS = 3
_GENERATOR = 0b1100_0111_0101

_BLOCKS = 2
_MESSAGE_BITS = _BLOCK_BITS - _CHECK_BITS

N_ANCHORS = 1 << (_BLOCKS * _MESSAGE_BITS)


class AnchorCode:
    """Enumerates the anchors within the covering radius plus `threshold` of each fingerprint."""

    def __init__(self, threshold: int):
        self._threshold = threshold
        # XORing a word with a flip mask gives a codeword if both have the same syndrome.
        flips = _words_up_to_weight(_RADIUS + threshold)
        excess = np.maximum(np.bitwise_count(flips).astype(np.int64) - _RADIUS, 0)
        bucket_ids = _syndromes(flips) * (threshold + 1) + excess
        order = np.argsort(bucket_ids)
        self._flips = flips[order]
        self._excess = excess[order]
        counts = np.bincount(bucket_ids, minlength=(threshold + 1) << _CHECK_BITS)
        self._n_within = counts.reshape(-1, threshold + 1).cumsum(axis=1)
        self._first = offsets_from_sizes(self._n_within[:, -1])

    def within_reach(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint index, anchor and distance budget of each fingerprint-anchor pair.

        The budget equals the threshold at the fingerprint's home anchor and is lower at all others.
        """
        row_idx = np.arange(len(fingerprints))
        anchor = np.zeros_like(row_idx)
        budget = np.full_like(row_idx, self._threshold)
        for block in range(_BLOCKS):
            words = (fingerprints >> (block * _BLOCK_BITS)) & ((1 << _BLOCK_BITS) - 1)
            syndromes = _syndromes(words)[row_idx]
            counts = self._n_within[syndromes, budget]
            flip_idx = concatenated_ranges(self._first[syndromes], counts)
            row_idx = np.repeat(row_idx, counts)
            messages = (words[row_idx] ^ self._flips[flip_idx]) >> _CHECK_BITS
            anchor = (np.repeat(anchor, counts) << _MESSAGE_BITS) | messages
            budget = np.repeat(budget, counts) - self._excess[flip_idx]
        return row_idx, anchor, budget


def free_bit_masks(budget: int) -> list[np.int64]:
    """Split the free bits into enough masks that `budget` bit flips leave at least one intact."""
    free_bits = np.int64(1) << np.arange(_BLOCKS * _BLOCK_BITS, 64)
    return [
        np.bitwise_or.reduce(band) for band in np.array_split(free_bits, budget + 1)
    ]


def _words_up_to_weight(weight: int) -> np.ndarray:
    words = np.zeros(1, np.int64)
    for bit in range(_BLOCK_BITS):
        words = np.concatenate(
            [words, words[np.bitwise_count(words) < weight] | (1 << bit)]
        )
    return words


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainders of polynomial division by the generator."""
    for shift in reversed(range(_MESSAGE_BITS)):
        words = words ^ (((words >> (shift + _CHECK_BITS)) & 1) * (_GENERATOR << shift))
    return words
