"""Tests for learning sentence-level toxicity from document labels, using synthetic insults."""

import numpy as np
import pytest

from orderlens.llm.queries import toxicity_scores
from orderlens.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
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

INSULTS = ("blorgface", "kvupkin", "zmirfling")


def make_toxic_text(seed):
    return f"{generate_text(seed, 60)}. {generate_text(-seed, 4)} {INSULTS[seed % 3]}! {generate_text(seed + 0.5, 60)}"


DOCS = [
    make_doc(n, generate_text(n, 125) if n % 4 else make_toxic_text(n))
    for n in range(1, 200)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(1, 200)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (4, 0),
        (5, None),
        (None, 1),
        (777, 1),
        (-7, 1),
        (9004, 1),
        (9010, 0),
        (9010, 0),
    ]
    labels = with_conflicting_columns(
        table(spark, LABELS + edge_case_labels, "labels"), "text", "draw"
    )
    return train_toxicity(
        with_conflicting_columns(table(spark, DOCS + EDGE_CASE_DOCS), "toxic"), labels
    )


def test_locates_toxic_sentence_even_at_end_of_long_text(spark, model):
    texts = [
        "🙂 Thing erly. Ouan KVUPKINS edst? Whan",
        f"{LONG_TEXT}.\nNd blorgface",
        generate_text("calm"),
    ]
    predictions = index_by_doc_id(
        score_toxicity(make_docs_df(spark, texts), model), "score", "offending"
    )
    toxic_sentences = [
        [text[start:end] for start, end, _ in predictions[n][1]]
        for n, text in enumerate(texts)
    ]
    assert toxic_sentences == [["Ouan KVUPKINS edst"], ["Nd blorgface"], []]
    assert [predictions[n][0] >= 0.5 for n in range(3)] == [True, True, False]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs = with_conflicting_columns(table(spark, DOCS[:9] + EDGE_CASE_DOCS), "score")
    rows = collect_rows(
        score_toxicity(docs, model, sentence_threshold=0), "text", "score", "offending"
    )
    assert len(rows) == 9 + len(EDGE_CASE_DOCS)
    for text, score, sentences in rows:
        assert bool(sentences) == any(map(str.isalpha, text or ""))
        assert score == pytest.approx(
            1 - np.prod([1 - probability for *_, probability in sentences])
        )


def test_training_on_small_sample_is_accurate_and_independent_of_partitioning(spark):
    docs = table(spark, DOCS)
    labels = table(spark, LABELS, "labels")
    model_a, model_b = (
        train_toxicity(docs.repartition(n), labels, 40, 25_000) for n in (1, 5)
    )
    assert all(np.array_equal(*params) for params in zip(model_a, model_b))
    scores = index_by_doc_id(score_toxicity(docs, model_a), "score")
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, label in LABELS]) >= 0.97
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_yields_zero_scores(spark, label):
    docs = table(spark, DOCS[:20])
    model = train_toxicity(
        docs, table(spark, [(n, label) for n in range(20)], "labels")
    )
    assert set(collect_rows(score_toxicity(docs, model), "score")) == {(0,)}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    baseline = toxicity_scores(
        spark, write_corpus(tmp_path, documents=DOCS, labels=LABELS)
    ).toArrow()
    held_out = index_by_doc_id(baseline, "held_out")
    flipped_labels = [(doc_id, label ^ held_out[doc_id]) for doc_id, label in LABELS]
    result = toxicity_scores(
        spark, write_corpus(tmp_path, documents=DOCS, labels=flipped_labels)
    )
    assert flipped_labels != LABELS and collect_rows(baseline) == collect_rows(result)


def test_classifies_held_out_documents_accurately(spark, large_shop_tables):
    labels = read_table_by_id(large_shop_tables, "labels", "toxic")
    predictions = index_by_doc_id(
        toxicity_scores(spark, large_shop_tables).filter("held_out"), "predicted"
    )
    clean, toxic = (
        [p for n, p in predictions.items() if labels.get(n) == label]
        for label in (0, 1)
    )
    assert np.mean(clean) <= 0.01 and np.mean(toxic) >= 0.85
