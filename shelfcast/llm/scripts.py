"""Split text into words, defined as runs of letters from the same Unicode script."""

import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import offsets_from_sizes, run_starts

# Inclusive code point ranges of each script's Unicode blocks. "Other" covers all remaining letters.
SCRIPT_RANGES = {
    "Other": (),
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# Script ids start at 1 in the order above; 0 is reserved for non-letters.
N_SCRIPTS = len(SCRIPT_RANGES) + 1


class Vocabulary(NamedTuple):
    """Distinct lowercase words as a flat code point array, with per-word offsets and script ids."""

    letters: np.ndarray
    offsets: np.ndarray
    scripts: np.ndarray


class Words(NamedTuple):
    """Words in reading order, each with its source text index, span and vocabulary index."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    entry: np.ndarray
    vocabulary: Vocabulary


class WordSplitter:
    """Split text using script and lowercase lookup tables. Combining marks stay in their word."""

    def __init__(self):
        self._lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = self._lower.copy().view("U1")
        is_letter = np.strings.isalpha(characters)
        self._script = is_letter.astype(np.uint8)
        for script, ranges in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in ranges:
                self._script[first : last + 1] = script
                for code in first + np.flatnonzero(~is_letter[first : last + 1]):
                    if not unicodedata.category(chr(code)).startswith("M"):
                        self._script[code] = 0
        for code in np.flatnonzero(np.strings.isupper(characters)):
            self._lower[code] = ord(chr(code).lower()[0])

    def split(self, texts: Sequence[str]) -> Words:
        joined = "".join(f"{text}\n" for text in texts)
        codes = self._lower[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        scripts = self._script[codes]
        bounds = np.append(run_starts(scripts), len(codes))
        is_word = scripts[bounds[:-1]] > 0
        buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(codes)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(is_word), buffers)
        encoded = runs.filter(is_word).dictionary_encode()

        _, offset_bytes, letter_bytes = encoded.dictionary.buffers()
        offsets = (
            np.frombuffer(offset_bytes, np.int64, len(encoded.dictionary) + 1) // 4
        )
        letters = np.frombuffer(letter_bytes, np.uint32, offsets[-1])
        vocabulary = Vocabulary(letters, offsets, self._script[letters[offsets[:-1]]])

        starts = bounds[:-1][is_word]
        ends = bounds[1:][is_word]
        text_starts = offsets_from_sizes(np.array([len(text) + 1 for text in texts]))
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        base = text_starts[text_idx]
        return Words(
            text_idx, starts - base, ends - base, encoded.indices.to_numpy(), vocabulary
        )
