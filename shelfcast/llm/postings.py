"""Posting list intersection for a single index segment."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import bounded_slices, concatenated_ranges, offsets_from_sizes

_CANDIDATES_PER_STEP = 1 << 19
_POSITION_SENTINEL = 1 << 62


class Matches(NamedTuple):
    """Parallel arrays of phrase index, start position, exclusive end position and exact flag."""

    phrase: np.ndarray
    start: np.ndarray
    end: np.ndarray
    exact: np.ndarray


class PostingLists:
    """Positional posting lists, stored as one sorted array for vectorized binary search."""

    def __init__(self, terms: pa.Array, positions: pa.ListArray):
        self._terms = terms
        # Terms missing from the segment map to an extra empty list at the end.
        self._sizes = np.append(positions.value_lengths().to_numpy(), 0).astype(
            np.int64
        )
        self._firsts = offsets_from_sizes(self._sizes)
        self._positions = positions.flatten().to_numpy()
        keys = (
            np.repeat(np.arange(len(self._sizes)) << 32, self._sizes) + self._positions
        )
        self._keys = np.concatenate([[-_POSITION_SENTINEL], keys, [_POSITION_SENTINEL]])

    def matches(self, phrases: pa.ListArray, slop: int) -> Iterator[Matches]:
        """Yield all in-order matches of each phrase's words, with at most `slop` words in between.

        Candidates are the positions of a phrase's rarest term, the anchor. They are filtered against
        the other terms' posting lists, rarest first, each shifted by its distance from the anchor.
        """
        lengths = phrases.value_lengths().to_numpy()
        is_word = np.arange(lengths.max(initial=1)) < lengths[:, None]
        term_ids = np.zeros(is_word.shape, np.int64)
        term_ids[is_word] = pc.index_in(phrases.flatten(), self._terms).fill_null(
            len(self._terms)
        )
        freq_order = np.argsort(
            np.where(is_word, self._sizes[term_ids], _POSITION_SENTINEL),
            axis=1,
            kind="stable",
        )
        anchor_idx = freq_order[:, 0]
        anchor_terms = term_ids[np.arange(len(term_ids)), anchor_idx]

        for chunk in bounded_slices(self._sizes[anchor_terms], _CANDIDATES_PER_STEP):
            sizes = self._sizes[anchor_terms[chunk]]
            phrase_idx = np.repeat(np.arange(chunk.start, chunk.stop), sizes)
            anchor_pos = self._positions[
                concatenated_ranges(self._firsts[anchor_terms[chunk]], sizes)
            ]
            for rank in range(1, term_ids.shape[1]):
                offset = freq_order[phrase_idx, rank]
                shift = offset - anchor_idx[phrase_idx]
                min_pos = anchor_pos + shift - np.where(shift < 0, slop, 0)
                in_range = (
                    self._at_or_after(term_ids[phrase_idx, offset], min_pos)
                    <= min_pos + slop
                )
                is_candidate = in_range | (rank >= lengths[phrase_idx])
                phrase_idx = phrase_idx[is_candidate]
                anchor_pos = anchor_pos[is_candidate]
            start, end = self._tightest_spans(
                term_ids,
                lengths[phrase_idx],
                phrase_idx,
                anchor_idx[phrase_idx],
                anchor_pos,
            )
            gaps = end - start - lengths[phrase_idx]
            is_match = gaps <= slop
            yield Matches(
                phrase_idx[is_match],
                start[is_match],
                end[is_match],
                gaps[is_match] == 0,
            )

    def _tightest_spans(
        self,
        term_ids: np.ndarray,
        lengths: np.ndarray,
        phrase_idx: np.ndarray,
        anchor_idx: np.ndarray,
        anchor_pos: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimal span around each anchor, extending to each word's nearest occurrence."""
        first = anchor_pos.astype(np.int64)
        last = anchor_pos.astype(np.int64)
        for step in range(1, term_ids.shape[1]):
            mask = anchor_idx + step < lengths
            last[mask] = self._at_or_after(
                term_ids[phrase_idx[mask], anchor_idx[mask] + step], last[mask] + 1
            )
            mask = anchor_idx >= step
            first[mask] = self._at_or_before(
                term_ids[phrase_idx[mask], anchor_idx[mask] - step], first[mask] - 1
            )
        return first, last + 1

    def _at_or_after(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next position (inclusive), or a sentinel past the segment's end."""
        next_keys = self._keys[
            np.searchsorted(self._keys, (term_ids << 32) + positions)
        ]
        return np.minimum(next_keys - (term_ids << 32), 1 << 31)

    def _at_or_before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's previous position (inclusive), or a sentinel before the segment."""
        prev_keys = self._keys[
            np.searchsorted(self._keys, (term_ids << 32) + positions, "right") - 1
        ]
        return np.maximum(prev_keys - (term_ids << 32), -(1 << 31))
