"""Language identification with span-level labels for mixed-language texts.

A word's script restricts its candidate languages to those that use the script. Each candidate is
scored on the word's character n-grams, and the Viterbi algorithm finds the highest-scoring label
sequence for the whole text, with a penalty for each language switch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    bounded_slices,
    offsets_from_sizes,
    release_memory,
    run_starts,
)
from shelfcast.llm.documents import utf8
from shelfcast.llm.scripts import N_SCRIPTS, Vocabulary, Words, WordSplitter

UNDETERMINED = "und"
SWITCH_PENALTY = 10.0
MIN_SCORE = 0.5

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
# Relative offsets of the letters added as each n-gram grows from one character to four.
_NGRAM_OFFSETS = (0, -1, 1, 2)
_GOLDEN_RATIO_32 = 0x9E3779B1
_SMOOTHING_WEIGHT = 0.01
_MIN_SCRIPT_SHARE = 0.01
# Texts are processed in chunks; this caps a chunk's size in bytes times the number of languages.
_CHUNK_CELLS = 8 << 20
_MAX_CHUNK_BYTES = 2 << 20
# A text is decoded as parallel segments. Once their count hits the cap, they get longer instead.
_SEGMENT_WORDS = 256
_MAX_SEGMENTS = 128
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log prior, hashed n-gram log probabilities and scripts for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def train_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a model on n-gram and script counts, ignoring rows whose `lang` is null or 'und'.

    The model has a fixed size per language; more than `max_languages` languages raise ValueError.
    Duplicate rows are each counted. With no labelled rows, the model has no languages.
    """
    labelled = docs.select("lang", "text").filter(F.col("lang") != UNDETERMINED)
    labels = labelled.select("lang").distinct().limit(max_languages + 1).collect()
    if len(labels) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    languages = sorted(label for (label,) in labels)

    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    texts = labelled.select(language_idx.alias("language"), utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        _count_features, "language long, feature long, n double"
    )
    totals = partial_counts.groupBy("feature", "language").sum("n").toArrow()
    counts = np.zeros((_N_FEATURES + N_SCRIPTS, len(languages)))
    counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()

    ngram_counts = counts[:_N_FEATURES]
    script_counts = counts[_N_FEATURES:]
    ngram_probs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
    smoothed = (1 - _SMOOTHING_WEIGHT) * ngram_probs + _SMOOTHING_WEIGHT / _N_FEATURES
    n_words = script_counts.sum(axis=0)
    return LanguageModel(
        tuple(languages),
        np.log((n_words + 1) / (n_words.max(initial=0) + 1)),
        np.log(smoothed).astype(np.float32),
        script_counts > _MIN_SCRIPT_SHARE * n_words,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return each row's `doc_id` with `lang_pred`, `score` and `spans`, based only on its text.

    A span has `start` and `end` character offsets and a `lang`, which is 'und' for a script that no
    known language uses. `lang_pred` is the known language with the most letters, with ties broken
    alphabetically. `score` is its fraction of all letters, multiplied by the probability that those
    words are in that language. Null texts and texts without letters get 'und' with score 0, as do
    all texts if the model has no languages.
    """
    prediction = _language_id_column(model, switch_penalty)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows that score at least `min_score` in one of `languages` (default: all known).

    If the model has no languages, only rows without any letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Marked nondeterministic only to stop predicate pushdown from copying the UDF per condition.
    prediction = _language_id_column(model, SWITCH_PENALTY, evaluate_once=True)
    scored = docs.select(F.struct("*").alias("row"), prediction.alias("found"))
    is_target_language = F.col("found.lang_pred").isin(*(languages or model.languages))
    return scored.filter(
        is_target_language & (F.col("found.score") >= min_score)
    ).select("row.*")


def viterbi_decode(
    scores: np.ndarray,
    n_words: np.ndarray,
    log_priors: np.ndarray,
    switch_penalty: float,
) -> np.ndarray:
    """Return the Viterbi paths for a batch of texts, given one row of language scores per word."""
    is_last = np.zeros(len(scores), bool)
    is_last[np.cumsum(n_words[n_words > 0]) - 1] = True
    path_scores = _relative_path_scores(
        scores, _segment_starts(n_words), is_last, log_priors, switch_penalty
    )
    labels = path_scores.argmax(axis=1)
    within_penalty = path_scores >= -switch_penalty
    # Backtrack only where several languages are within the switch penalty of the best score.
    is_ambiguous = (within_penalty.sum(axis=1) > 1) & ~is_last
    word_idx = np.flatnonzero(is_ambiguous[:-1] & ~is_ambiguous[1:])
    while word_idx.size:
        no_switch_idx = word_idx[within_penalty[word_idx, labels[word_idx + 1]]]
        labels[no_switch_idx] = labels[no_switch_idx + 1]
        word_idx = word_idx[is_ambiguous[word_idx - 1]] - 1
    return labels


def _segment_starts(n_words: np.ndarray) -> np.ndarray:
    """Return the index of each segment's first word, splitting long texts into even segments."""
    n_segments = np.minimum(-(-n_words // _SEGMENT_WORDS), _MAX_SEGMENTS)
    text_idx = np.repeat(np.arange(len(n_words)), n_segments)
    segment_idx = np.arange(len(text_idx)) - offsets_from_sizes(n_segments)[text_idx]
    return (
        offsets_from_sizes(n_words)[text_idx]
        + segment_idx * n_words[text_idx] // n_segments[text_idx]
    )


def _relative_path_scores(
    scores: np.ndarray,
    starts: np.ndarray,
    is_last: np.ndarray,
    log_priors: np.ndarray,
    switch_penalty: float,
) -> np.ndarray:
    """Return, per word, the score of the best path ending in each language relative to the maximum.

    Forward passes run from all `starts` in parallel, each as if its text began there. A pass
    continues into the next segment and overwrites it until it converges with the stored scores.
    Carried scores are clipped at the switch penalty, so this usually takes only a few words, and
    the result is exact.
    """
    path_scores = np.full(scores.shape, np.nan)
    word_idx = starts
    clipped = np.maximum(log_priors, -switch_penalty)
    while word_idx.size:
        totals = clipped + scores.take(word_idx, axis=0)
        totals -= totals.max(axis=1, keepdims=True)
        clipped = np.maximum(totals, -switch_penalty)
        has_changed = (
            clipped != np.maximum(path_scores.take(word_idx, axis=0), -switch_penalty)
        ).any(axis=1)
        path_scores[word_idx] = totals
        active = np.flatnonzero(has_changed & ~is_last[word_idx])
        word_idx = word_idx[active] + 1
        clipped = clipped.take(active, axis=0)
    return path_scores


def _language_id_column(
    model: LanguageModel, switch_penalty: float, evaluate_once: bool = False
) -> Column:
    chunk_bytes = min(_MAX_CHUNK_BYTES, _CHUNK_CELLS // max(1, len(model.languages)))
    label_chunk = partial(
        _label_texts, model if model.languages else _empty_model(), switch_penalty
    )

    @F.arrow_udf(_RESULT_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter()
        for texts in batches:
            # Group texts of similar length, since a chunk's longest text sets its iteration count.
            length_order = np.argsort(pc.binary_length(texts).to_numpy())
            chunks = _decoded_chunks(texts, length_order, chunk_bytes)
            predictions = [
                label_chunk(chunk, splitter.split(chunk)) for chunk in chunks
            ]
            yield pa.concat_arrays(predictions).take(np.argsort(length_order))
        release_memory()

    return (identify.asNondeterministic() if evaluate_once else identify)(utf8("text"))


def _empty_model() -> LanguageModel:
    return LanguageModel(
        (UNDETERMINED,),
        np.zeros(1),
        np.zeros((_N_FEATURES, 1)),
        np.zeros((N_SCRIPTS, 1), bool),
    )


def _decoded_chunks(
    texts: pa.Array, row_idx: np.ndarray, chunk_bytes: int
) -> Iterator[list[str]]:
    for chunk in bounded_slices(
        pc.binary_length(texts).to_numpy()[row_idx], chunk_bytes
    ):
        yield [
            text.decode(errors="replace")
            for text in texts.take(row_idx[chunk]).to_pylist()
        ]


def _ngram_features(vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """Yield every letter's hashed feature for each n-gram size, zero-padding at word boundaries."""
    letters = vocabulary.letters
    lengths = np.diff(vocabulary.offsets)
    position = np.arange(len(letters)) - np.repeat(vocabulary.offsets[:-1], lengths)
    word_length = np.repeat(lengths, lengths)
    hashes = np.ones_like(letters)
    for offset in _NGRAM_OFFSETS:
        in_word = (position + offset >= 0) & (position + offset < word_length)
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(letters, -offset) * in_word
        ) * _GOLDEN_RATIO_32
        yield hashes >> (32 - _FEATURE_BITS)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's feature counts per language: n-grams, followed by words per script."""
    splitter = WordSplitter()
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            counts = counts_by_language.setdefault(
                language, np.zeros(_N_FEATURES + N_SCRIPTS)
            )
            row_idx = np.flatnonzero(languages == language)
            for chunk in _decoded_chunks(batch["text"], row_idx, _MAX_CHUNK_BYTES):
                *_, entries, vocabulary = splitter.split(chunk)
                word_counts = np.bincount(entries)
                counts[_N_FEATURES:] += np.bincount(
                    vocabulary.scripts, word_counts, N_SCRIPTS
                )
                letter_weights = np.repeat(word_counts, np.diff(vocabulary.offsets))
                for features in _ngram_features(vocabulary):
                    counts[:_N_FEATURES] += np.bincount(
                        features, letter_weights, _N_FEATURES
                    )
    release_memory()
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(nonzero), language),
                "feature": nonzero,
                "n": counts[nonzero],
            }
        )


def _word_scores(model: LanguageModel, vocabulary: Vocabulary) -> np.ndarray:
    """Return each word's log likelihood per language; all zeros if its script is unknown."""
    letter_scores = sum(
        model.log_probabilities.take(f, axis=0) for f in _ngram_features(vocabulary)
    )
    scores = np.add.reduceat(letter_scores, vocabulary.offsets[:-1]) / len(
        _NGRAM_OFFSETS
    )
    is_candidate = model.uses_script[vocabulary.scripts]
    scores[~is_candidate] = -np.inf
    scores[~is_candidate.any(axis=1)] = 0
    return scores


def _label_texts(
    model: LanguageModel, switch_penalty: float, texts: list[str], words: Words
) -> pa.StructArray:
    n_texts = len(texts)
    unknown_label = len(model.languages)
    label_names = pa.array([*model.languages, UNDETERMINED])
    scores = _word_scores(model, words.vocabulary).take(words.entry, axis=0)
    n_words = np.bincount(words.text, minlength=n_texts)
    labels = viterbi_decode(scores, n_words, model.log_priors, switch_penalty)
    labels[~model.uses_script.any(axis=1)[words.vocabulary.scripts[words.entry]]] = (
        unknown_label
    )

    flat_idx = words.text * len(label_names) + labels
    n_letters = np.bincount(
        flat_idx, words.end - words.start, n_texts * len(label_names)
    ).reshape(n_texts, -1)
    top_label = n_letters[:, :unknown_label].argmax(axis=1)
    top_idx = np.arange(n_texts), top_label
    has_top_label = labels == top_label[words.text]
    log_likelihoods = np.column_stack(
        [
            np.bincount(words.text[has_top_label], column, n_texts)
            for column in scores[has_top_label].T
        ]
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    score = (
        n_letters[top_idx]
        / np.maximum(n_letters.sum(axis=1), 1)
        * odds[top_idx]
        / odds.sum(axis=1)
    )

    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    return pa.StructArray.from_arrays(
        [
            label_names.take(np.where(has_letter, top_label, unknown_label)),
            pa.array(score * has_letter),
            _build_spans(words, labels, label_names, n_texts),
        ],
        ["lang_pred", "score", "spans"],
    )


def _build_spans(
    words: Words, labels: np.ndarray, label_names: pa.Array, n_texts: int
) -> pa.ListArray:
    first_idx = run_starts(words.text, labels)
    ends = np.maximum.reduceat(words.end, first_idx)
    spans = pa.StructArray.from_arrays(
        [words.start[first_idx], ends, label_names.take(labels[first_idx])],
        ["start", "end", "lang"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(words.text[first_idx], range(n_texts + 1)), spans
    )
