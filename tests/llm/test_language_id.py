import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import language_id
from shelfcast.llm.scripts import WordSplitter
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    collect_sorted_rows,
    table,
)

# Synthetic languages: two that share most of their Latin letters, and one in Cyrillic.
ALPHABETS = {"north": "aeiklmnstt", "south": "aeolmnrsuv", "east": "абвгдеклмн"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_language_text(language, n_words, seed=0):
    return generate_text(
        random.Random(f"{language}{seed}"), n_words, ALPHABETS[language]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 300, seed=n + 1), lang)
        for lang in ALPHABETS
        for n in range(30)
    ]
    rows += [
        (1, None, "north"),
        (2, "", "south"),
        (3, "unlabelled", None),
        (4, "unsure", "und"),
    ]
    return language_id.train_model(
        corpora.with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def predict_languages(spark, model, texts):
    predictions_df = language_id.identify_languages(
        documents(spark, list(enumerate(texts))), model
    )
    return sorted(predictions_df.collect())


def test_splits_mixed_language_texts_into_spans(spark, model):
    parts = [
        ("south", generate_language_text("south", 30)),
        ("east", generate_language_text("east", 1)),
        ("north", generate_language_text("north", 60)),
    ]
    mixed_latin_text = (
        f"{generate_language_text('north', 40)} {generate_language_text('south', 20)}"
    )

    mixed, latin = predict_languages(
        spark, model, ["😀 " + " – ".join(t for _, t in parts), mixed_latin_text]
    )

    text = "😀 " + " – ".join(t for _, t in parts)
    assert [(span.lang, text[span.start : span.end]) for span in mixed.spans] == parts
    assert (mixed.lang_pred, mixed.score) == ("north", pytest.approx(2 / 3, abs=0.05))
    assert [span.lang for span in latin.spans] == ["north", "south"]
    assert latin.spans[0].end == pytest.approx(
        len(generate_language_text("north", 40)), abs=10
    )


def test_labels_edge_case_texts(spark, model):
    non_alphabetic_texts = [None, "", " \n", "12 ?! 😀", "́"]
    alphabetic_texts = [
        "ελληνικά",
        generate_language_text("south", 8).upper(),
        generate_language_text("east", 30_000),
    ]

    *undetermined, greek, uppercase, long = predict_languages(
        spark, model, non_alphabetic_texts + alphabetic_texts
    )

    assert [(row.lang_pred, row.score) for row in undetermined] == [("und", 0.0)] * 5
    assert (greek.lang_pred, greek.score, greek.spans) == ("east", 0.0, [(0, 8, "und")])
    assert (uppercase.lang_pred, long.lang_pred, long.score) == ("south", "east", 1.0)
    assert predict_languages(spark, model, [None]) == [(0, "und", 0.0, [])]
    predictions = language_id.identify_languages(
        documents(spark, EDGE_CASE_DOCUMENTS), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_language_filter_drops_rejected_texts_and_preserves_columns(spark, model):
    mixed_text = " ".join(
        generate_language_text(language, 30) for language in ALPHABETS
    )
    texts = [
        generate_language_text("north", 20),
        generate_language_text("south", 20),
        mixed_text,
        "ελληνικά",
        "123",
        None,
    ]
    docs_df = documents(spark, list(enumerate(texts)))

    filtered_df = language_id.filter_by_language(docs_df, model)

    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (0,),
        (1,),
    ] and corpora.preserves_conflicting_columns(filtered_df)
    south_df = language_id.filter_by_language(docs_df, model, languages=["south"])
    assert collect_sorted_rows(south_df, "doc_id") == [(1,)]


def test_model_without_labels_rejects_only_non_alphabetic_texts(spark):
    docs_df = table(spark, [(1, "some words", None), (2, "42", None)], LABELLED_SCHEMA)
    empty_model = language_id.train_model(docs_df)
    assert (
        collect_sorted_rows(
            language_id.identify_languages(docs_df, empty_model), "lang_pred"
        )
        == [("und",)] * 2
    )
    assert collect_sorted_rows(
        language_id.filter_by_language(docs_df, empty_model), "doc_id"
    ) == [(1,)]


def test_train_model_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language_id.train_model(
            table(spark, [(1, "a", lang) for lang in "xyz"], LABELLED_SCHEMA), 2
        )


def test_splits_words_at_script_boundaries_and_preserves_combining_marks():
    text = "CaféМир हिन्दी, 漢字かな 7x"
    words = WordSplitter().split(["", text])
    actual = [text[start:end] for start, end in zip(words.start, words.end)]
    assert actual == ["Café", "Мир", "हिन्दी", "漢字", "かな", "x"]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.floats(0, 3),
    st.integers(0, 999),
)
def test_viterbi_path_score_matches_brute_force_optimum(n_words, penalty, seed):
    scores = np.random.default_rng(seed).normal(size=(sum(n_words), 3))

    labels = language_id.viterbi_decode(scores, np.array(n_words), np.zeros(3), penalty)

    def score_path(doc_scores, path):
        n_switches = sum(a != b for a, b in itertools.pairwise(path))
        return (
            sum(row[label] for row, label in zip(doc_scores, path))
            - penalty * n_switches
        )

    doc_boundaries = np.cumsum(n_words)[:-1]
    for doc_scores, path in zip(
        np.split(scores, doc_boundaries), np.split(labels, doc_boundaries)
    ):
        best_score = max(
            score_path(doc_scores, candidate)
            for candidate in itertools.product(range(3), repeat=len(doc_scores))
        )
        assert score_path(doc_scores, path) == pytest.approx(best_score)


def reference_viterbi_labels(scores, log_priors, penalty):
    """Return the Viterbi path for one text. Ties prefer the current language, then the lowest index."""
    path_scores, backpointers = log_priors, []
    for word_scores in scores:
        switch_score = path_scores.max() - penalty
        backpointers.append(
            np.where(
                path_scores >= switch_score,
                np.arange(len(path_scores)),
                path_scores.argmax(),
            )
        )
        path_scores = np.maximum(path_scores, switch_score) + word_scores
    path = [path_scores.argmax()]
    for previous_labels in reversed(backpointers):
        path.append(previous_labels[path[-1]])
    return path[::-1][1:]


@pytest.mark.parametrize("penalty", [0.0, 10.0, 1e6])
@pytest.mark.parametrize("evidence", [0.0, 1 / 64, 4.0])
def test_chunked_decoding_of_long_texts_matches_reference_viterbi(penalty, evidence):
    n_words = np.array([0, 1, 256, 257, 0, 3000, 34_000, 2])
    log_priors = np.array([-1, 0, -20.0])
    scores = np.random.default_rng(1).integers(-3, 1, (n_words.sum(), 3)) * evidence

    labels = language_id.viterbi_decode(scores, n_words, log_priors, penalty)

    scores_by_doc = np.split(scores, np.cumsum(n_words))
    expected_paths = [
        reference_viterbi_labels(doc_scores, log_priors, penalty)
        for doc_scores in scores_by_doc
    ]
    assert labels.tolist() == list(itertools.chain(*expected_paths))
