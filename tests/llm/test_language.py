"""Tests for rank-order language profiles against a reference implementation and held-out data."""

import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import language
from orderlens.llm.language import identify_languages, fit_language_profiles
from orderlens.llm.queries import predicted_languages
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    index_by_doc_id,
    make_doc,
    make_docs_df,
    generate_text,
    read_table_by_id,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows

TRAINING_DOCS = [
    make_doc(n, generate_text(n, 300, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 10)
]


def build_ngram_profile(texts, size):
    words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_scores_match_reference_out_of_place_measure(spark, monkeypatch):
    monkeypatch.setattr(language, "_COUNTS_BEFORE_MERGING", 700)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 97)
    texts = [
        generate_text(-n, n, lang).upper() for n in (1, 5, 400) for lang in SYLLABLES
    ]
    profiles = fit_language_profiles(table(spark, TRAINING_DOCS), profile_size=120)
    predictions = index_by_doc_id(
        identify_languages(make_docs_df(spark, texts), profiles, 50),
        "lang_pred",
        "score",
    )
    reference_profiles = {
        lang: build_ngram_profile([r[1] for r in TRAINING_DOCS if r[2] == lang], 120)
        for lang in SYLLABLES
    }
    for doc_id, text in enumerate(texts):
        doc_profile = list(enumerate(build_ngram_profile([text], 50)))
        distance, lang = min(
            (
                np.mean(
                    [
                        abs(ngrams.index(g) - rank) if g in ngrams else 120
                        for rank, g in doc_profile
                    ]
                ),
                lang,
            )
            for lang, ngrams in reference_profiles.items()
        )
        assert predictions[doc_id] == (lang, pytest.approx(1 - distance / 120))


def test_handles_edge_case_rows_and_scores_long_texts_in_full(spark):
    german_suffix_doc = make_doc(
        1, f"{generate_text(1, 3000)} {generate_text(2, 30_000, 'de')}"
    )
    rows = [*EDGE_CASE_DOCS, german_suffix_doc, make_doc(2, "Привет, мир")]
    docs_df = with_conflicting_columns(table(spark, rows), "score", "lang_pred")
    profiles = fit_language_profiles(table(spark, TRAINING_DOCS + EDGE_CASE_DOCS))
    result = identify_languages(docs_df, profiles).toArrow()
    predictions = index_by_doc_id(result, "lang_pred", "score")
    assert len(result) == len(rows) and result.column_names.count("score") == 1
    assert {predictions[doc_id] for doc_id in (-7, 9001, 9002, 9004)} == {("und", 0)}
    assert (predictions[1][0], predictions[9006][0], predictions[2]) == (
        "de",
        "en",
        ("de", 0),
    )


def test_language_is_undetermined_without_profiles(spark):
    docs_df = table(spark, [make_doc(1, generate_text(1), lang=None)])
    assert index_by_doc_id(
        identify_languages(docs_df, fit_language_profiles(docs_df)), "lang_pred"
    ) == {1: "und"}


def test_accuracy_on_held_out_documents(spark, shop_tables):
    labels = read_table_by_id(shop_tables, "documents", "lang")
    predictions = index_by_doc_id(
        predicted_languages(spark, shop_tables).filter("held_out"), "lang_pred"
    )
    assert (
        np.mean([labels[doc_id] == lang for doc_id, lang in predictions.items()])
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    baseline = predicted_languages(
        spark, write_corpus(tmp_path, documents=TRAINING_DOCS)
    ).toArrow()
    held_out = index_by_doc_id(baseline, "held_out")
    mislabelled_docs = [
        make_doc(n, text, "xx" if held_out[n] else lang)
        for n, text, lang, *_ in TRAINING_DOCS
    ]
    result_df = predicted_languages(
        spark, write_corpus(tmp_path, documents=mislabelled_docs)
    )
    assert any(held_out.values()) and collect_rows(baseline) == collect_rows(result_df)
