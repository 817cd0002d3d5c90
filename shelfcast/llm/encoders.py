"""Encoders that use a `tokenizers` tokenizer to produce one binary value of token ids per text."""

from collections.abc import Callable
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

Encoder = Callable[[pa.Array], pa.Array]

_LETTERS = "".join(
    c for c in map(chr, [*range(0x80), *range(0xC0, 0x100)]) if c.isalpha()
)
_STEM_AND_REST = rf"(?s)^(?P<stem>[{_LETTERS}]+)(?P<rest>[[:punct:][:digit:]].*|)$"
_PROBE = [f"{c} x{c}{c}.\t{c}'s {c}7{c}\r\n({c}-{c})\x0b\x0c" for c in _LETTERS]
_WORDS_PER_CALL = 128
_CACHE_BYTES = 48 << 20


def make_encoder(tokenizer: Tokenizer, dtype: str) -> Encoder:
    """Return a `WordEncoder` if the tokenizer is compatible, otherwise a full-text encoder."""
    full_text_encoder = partial(_encode_full_texts, tokenizer, dtype)
    end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if end_of_word_suffix and tokenizer.normalizer and tokenizer.pre_tokenizer:
        word_encoder = WordEncoder(tokenizer, dtype)
        probe = pa.array(_PROBE)
        if word_encoder(probe).equals(full_text_encoder(probe)):
            return word_encoder
    return full_text_encoder


class WordEncoder:
    """A faster, equivalent encoder for lowercasing BPE tokenizers with an end-of-word suffix.

    These tokenizers encode each word independently of its context, so only distinct words are
    encoded. A word's stem (its leading run of Latin letters) needs no normalization or splitting,
    so it is passed directly to the BPE model and the result is stored in a size-limited cache.
    Everything else goes through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        self._tokenizer = tokenizer
        self._dtype = np.dtype(dtype)
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [n for token, n in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        ids = _encode_distinct(words.values, self._encode_words)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        stems, suffixes = pc.extract_regex(words, _STEM_AND_REST).flatten()
        return pc.binary_join_element_wise(
            _encode_distinct(pc.utf8_lower(stems.fill_null("")), self._recall_stems),
            _encode_distinct(
                pc.coalesce(suffixes, words),
                partial(_encode_in_batches, self._encode_any),
            ),
            b"",
        )

    def _recall_stems(self, stems: pa.Array) -> pa.Array:
        if self._stems.nbytes + self._stem_ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_idx = pc.index_in(self._stems, stems)
        cache_idx = np.full(len(stems), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            input_idx.is_valid()
        ).to_numpy()
        new_stems = stems.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._stems) + np.arange(len(new_stems))
        new_ids = _encode_in_batches(self._encode_stems, new_stems)
        self._stem_ids = pa.concat_arrays([self._stem_ids, new_ids])
        self._stems = pa.concat_arrays([self._stems, new_stems])
        return self._stem_ids.take(cache_idx)

    def _forget(self) -> None:
        self._stems, self._stem_ids = pa.array([""]), pa.array([b""])

    def _encode_stems(self, stems: tuple[str, ...]) -> pa.Array:
        model_input = " ".join(stems).translate(self._spelling)
        ids = np.array(self._bare.encode_batch_fast([model_input])[0].ids, self._dtype)
        return _to_binary_array(ids, np.flatnonzero(self._ends_word[ids]) + 1)

    def _encode_any(self, words: tuple[str, ...]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ends = np.searchsorted(encoding.word_ids, np.arange(len(words)), "right")
        return _to_binary_array(np.array(encoding.ids, self._dtype), ends)

    def _as_the_model_sees(self, letter: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(letter)
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return "".join(part for part, _ in parts)


def _encode_full_texts(tokenizer: Tokenizer, dtype: str, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text.as_py(), add_special_tokens=False) for text in texts
    )
    return pa.array(
        [np.array(enc.ids, dtype).tobytes() for enc in encodings], pa.binary()
    )


def _encode_distinct(values: pa.Array, encode: Encoder) -> pa.Array:
    distinct = values.dictionary_encode()
    return encode(distinct.dictionary).take(distinct.indices)


def _encode_in_batches(
    encode: Callable[[tuple[str, ...]], pa.Array], words: pa.Array
) -> pa.Array:
    chunks = map(encode, batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL))
    return pa.chunked_array(list(chunks), pa.binary()).combine_chunks()


def _to_binary_array(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = (np.append(0, ends) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, *map(pa.py_buffer, (offsets, ids))]
    )
