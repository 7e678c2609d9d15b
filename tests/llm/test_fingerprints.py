"""Tests comparing scaled sketches with the full shingle sets they sample."""

import pytest
import xxhash
from pyspark.sql.functions import col

from orderlens.llm.fingerprints import ScaledSketch, fingerprint_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

SKETCHER = ScaledSketch()


def hash_shingles(text):
    words = (text or "").encode().lower().split()
    shingles = {b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {
        b""
    }
    return {xxhash.xxh64_intdigest(shingle, 42) // 2 for shingle in shingles}


def reference_sketch(hashes, scale=8):
    return sorted(h for h in hashes if h < 2**63 // scale) or sorted(hashes)[:1]


def compare_sketches(spark, sketch_fn, *pairs):
    texts_df = spark.createDataFrame(list(pairs), "a string, b string")
    sketches_df = texts_df.select(
        *(SKETCHER.of(col(name)).alias(name) for name in "ab")
    )
    return [
        value
        for (value,) in collect_rows(sketches_df.select(sketch_fn(col("a"), col("b"))))
    ]


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_DOCS), "SKETCH")
    actual = collect_rows(
        fingerprint_documents(docs_df), "doc_id", "odd.name", "sketch"
    )
    assert_same_rows(
        actual,
        [
            (i, "extra", reference_sketch(hash_shingles(t)))
            for i, t, *_ in EDGE_CASE_DOCS
        ],
    )
    assert fingerprint_documents(table(spark, [])).isEmpty()


def test_containment_detects_passage_in_100x_longer_text(spark):
    passage = " ".join(LONG_TEXT.split()[-700:])
    half_overlap = f"{passage} {generate_text('other', 700)}"
    pairs = [
        (text, LONG_TEXT)
        for text in (passage, half_overlap, generate_text("other", 700), None)
    ]
    assert compare_sketches(spark, SKETCHER.containment, *pairs) == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        None,
    ]
    assert compare_sketches(spark, SKETCHER.resemblance, pairs[0]) == [
        pytest.approx(0.01, abs=0.004)
    ]


def test_short_and_empty_texts_match_only_when_equal_after_normalization(spark):
    pairs = [
        ("Hello  there", "hello there"),
        ("hello", "goodbye"),
        (None, ""),
        ("", "hello"),
    ]
    assert compare_sketches(spark, SKETCHER.resemblance, *pairs) == [1, 0, 1, 0]


@pytest.mark.parametrize("scale", [8, 32])
def test_merge_equals_sketch_of_union_at_same_or_coarser_scale(spark, scale):
    pairs = [
        (generate_text(1), generate_text(2)),
        (generate_text(1), "hello"),
        ("hello", "goodbye"),
        (None, ""),
    ]
    expected = [
        reference_sketch(hash_shingles(a) | hash_shingles(b), scale) for a, b in pairs
    ]
    assert compare_sketches(spark, ScaledSketch(scale).merge, *pairs) == expected


def test_sketch_estimates_distinct_shingle_count(spark):
    (estimate,) = compare_sketches(
        spark, lambda a, _: SKETCHER.shingle_count(a), (LONG_TEXT, None)
    )
    assert estimate == pytest.approx(len(hash_shingles(LONG_TEXT)), rel=0.04)
