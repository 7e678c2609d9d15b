"""Tests for each stage of the corpus pipeline. All PII is synthetic."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, keep_known_languages
from orderlens.llm.queries import training_codec
from orderlens.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    index_by_doc_id,
    make_doc,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows

CLEAN_DOCS = [
    make_doc(n, generate_text(n, 150, lang), lang, "books")
    for n, lang in enumerate(["en", "de"] * 15)
]
PII_DOC = make_doc(
    40, f"{generate_text(40, 100, 'de')} ana@example.org", None, "archive"
)
REJECTED_DOCS = [
    make_doc(50, None),
    make_doc(51, "12 34"),
    make_doc(52, "Привет, мир", None),
]
DUPLICATE_DOCS = [
    make_doc(60, CLEAN_DOCS[0][1]),
    make_doc(61, LONG_TEXT),
    make_doc(62, f"{LONG_TEXT} thing"),
]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[*CLEAN_DOCS, PII_DOC, *REJECTED_DOCS, *DUPLICATE_DOCS]
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in STAGES:
        assert results[-1].dtypes == results[0].dtypes
        results.append(materialize(stage(spark, results[-1], data_dir)))
    _, identified_df, deduplicated_df, masked_df, mixed_df, tokens_df = results

    languages = {row[0]: row[2] for row in CLEAN_DOCS + DUPLICATE_DOCS} | {40: "de"}
    assert index_by_doc_id(identified_df, "lang") == languages
    texts = index_by_doc_id(deduplicated_df, "text")
    assert deduplicated_df.count() == len(
        texts
    ) and texts.keys() == languages.keys() - {60, 62}
    texts[40] = texts[40].replace("ana@example.org", "[EMAIL]")
    assert index_by_doc_id(masked_df, "text", "n_chars") == {
        n: (text, len(text)) for n, text in texts.items()
    }
    sample_counts = Counter(collect_rows(mixed_df, "doc_id", "text"))
    assert (
        sample_counts.keys() <= texts.items()
        and sample_counts[40, texts[40]] == max(sample_counts.values()) == 2
    )

    doc_ids, token_ids = zip(*collect_rows(tokens_df, "doc_id", "token_ids"))
    assert (
        Counter(zip(doc_ids, training_codec().decode(pa.array(token_ids)).to_pylist()))
        == sample_counts
    )
    assert sorted(collect_rows(corpus_pipeline.run(spark, data_dir))) == sorted(
        collect_rows(tokens_df)
    )


def test_every_stage_handles_edge_case_rows_and_extra_columns(spark):
    conflicting_names = (
        "score",
        "lang_pred",
        "fingerprint",
        "spans",
        "size",
        "shard",
        "token_ids",
    )
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_DOCS), *conflicting_names)
    results = {name: stage(spark, docs_df, "").toArrow() for name, stage in STAGES}
    tokens = results.pop("sentencepiece_encoding")
    assert all(
        tuple(rows.column_names) == DOCUMENT_COLUMNS for rows in results.values()
    )
    assert len(tokens) == len(results["pii_masking"]) == len(EDGE_CASE_DOCS)
    assert len(results["simhash_near_dedup"]) == len(EDGE_CASE_DOCS) - 4
    for name in ("language_id", "source_mixing"):
        texts = results[name]["text"].to_pylist()
        assert LONG_TEXT in texts and all(text.strip() for text in texts)


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    docs_df = table(
        spark, [make_doc(1, "word", None), make_doc(2, "123", None), make_doc(3, None)]
    )
    assert collect_rows(keep_known_languages(spark, docs_df, ""), "doc_id") == [(1,)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
