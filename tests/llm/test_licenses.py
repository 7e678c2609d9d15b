"""Tests for license detection against reference SQL and on edited notices."""

import random
import re

import pytest

from orderlens.llm.license_templates import TEMPLATES, LicenseTemplate
from orderlens.llm.licenses import compute_license_word_idf, scan_licenses
from orderlens.llm.queries import license_labels
from orderlens.llm.statements import BASE_LICENSE_PHRASES_SQL
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    UNUSUAL_DOCS,
    assert_matches_sql,
    index_by_doc_id,
    make_doc,
    make_docs_df,
    read_table_by_id,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows

GPL_HEADER = """# you can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation; either version 2 of the
# License, or (at your option) any later version."""


def collect_license_notices(spark, texts):
    notices_by_id = index_by_doc_id(
        scan_licenses(make_docs_df(spark, texts)), "notices"
    )
    return [notices_by_id[doc_id] for doc_id in range(len(texts))]


def test_base_phrases_match_reference_sql(spark, shop_tables, tmp_path):
    rng = random.Random(4)
    fragments = [
        "under the",
        "MIT",
        "MİT",
        "license",
        "Apache License",
        "version",
        "2",
        "cc",
        "BY",
    ]
    fragments += ["nc", "cc by", "MIT License", "Version 2"]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice("   -_\n,é ")
            for _ in range(rng.randrange(40))
        )
        for _ in range(800)
    ]
    texts += read_table_by_id(shop_tables, "documents", "text").values()
    rows = [
        *UNUSUAL_DOCS,
        *(make_doc(doc_id, text) for doc_id, text in enumerate(texts)),
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    assert_matches_sql(
        license_labels(spark, data_dir), data_dir, BASE_LICENSE_PHRASES_SQL
    )


def test_every_template_matches_its_own_text(spark):
    texts = [re.sub("[{}]", "", template.text) for template in TEMPLATES]
    for index, notices in enumerate(collect_license_notices(spark, texts)):
        assert (index, TEMPLATES[index].label, 1.0) in [
            notice[1:] for notice in notices
        ]
        assert {label for _, _, label, _ in notices} == {TEMPLATES[index].label}


def test_matching_tolerates_edits_but_requires_key_phrases(spark):
    edited_header = GPL_HEADER.replace(";", ", Inc. of Boston;").replace(
        "modify", "alter"
    )
    texts = [GPL_HEADER, edited_header, GPL_HEADER.replace("version 2", "version 9")]
    texts += [
        "I think that the GNU General Public License is a b c d e f g version 2 is old"
    ]
    exact, fuzzy, wrong_version, mention_only = collect_license_notices(spark, texts)
    assert [(start, label, score) for start, _, label, score in exact] == [
        (13, "gpl-2", 1.0)
    ]
    assert [(label, 0.8 < score < 1) for *_, label, score in fuzzy] == [("gpl-2", True)]
    assert wrong_version == mention_only == []


def test_rare_words_have_the_highest_idf(spark):
    docs_df = make_docs_df(spark, ["the the licence", "the", None, "THE owl licence"])
    idf = compute_license_word_idf(
        docs_df, [LicenseTemplate("owl", "{the Owl licence} v2")]
    )
    assert sorted(idf, key=idf.get) == ["the", "licence", "owl", "v2"]
    with pytest.raises(ValueError, match="key phrase"):
        compute_license_word_idf(docs_df, [LicenseTemplate("owl", "no braces")])


def test_handles_edge_case_rows_and_detects_notice_at_end_of_long_text(spark):
    rows = [*EDGE_CASE_DOCS, make_doc(1, f"{LONG_TEXT} CC BY-SA")]
    result_df = scan_licenses(
        with_conflicting_columns(table(spark, rows), "notices", "n_words", "word")
    )
    actual = collect_rows(
        result_df.selectExpr("doc_id", "notices.start", "notices.label")
    )
    assert len(actual) == len(rows)
    assert [row for row in actual if row[1] != []] == [(1, [70_000], ["cc-by-sa"])]
