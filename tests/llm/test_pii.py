"""Tests for PII detection and masking. All PII values are synthetic or published examples."""

import hashlib
import random
import re

from orderlens.llm.pii import detect_pii, mask_pii
from orderlens.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    index_by_doc_id,
    make_doc,
    make_docs_df,
    read_table_by_id,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

CARD = "4111 1111 1111 1111"

MASKING_CASES = {
    "🙂 ana.b+c@mail.example.com.": "🙂 [EMAIL].",
    "host 192.0.2.1, not 192.0.2.256": "host [IP], not 192.0.2.256",
    f"{CARD} but 4111 1111 1111 1112": "[CARD] but 4111 1111 1111 1112",
    "4111111111111111 5500005555555559": "[CARD] [CARD]",
    "192.0.2.1 4111111111111111": "[IP] [CARD]",
    "+1 (202) 555-0143 or +1 202": "[PHONE] or +1 202",
    "GB82 WEST 1234 5698 7654 32 EUR": "[IBAN] EUR",
    "GB83WEST12345698765432": "GB83WEST12345698765432",
    "Call (202) 555-0143": "Call [PHONE]",
    "Part (202) 555-0143": "Part (202) 555-0143",
    "SSN 078-05-1120, not 000-05-1120": "SSN [SSN], not 000-05-1120",
    "scores 078-05-1120": "scores 078-05-1120",
    "111.444.777-35 and 11.222.333/0001-81": "[TAX_ID] and [TAX_ID]",
    "111.444.777-36 or 11144477735": "111.444.777-36 or 11144477735",
    "CPF 11144477735": "CPF [TAX_ID]",
    "Visa 4222222222222": "Visa [CARD]",
    "x192.0.2.1@example.org!": "[EMAIL]!",
}


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def is_luhn_valid(value):
    doubled = "".join(
        str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(extract_digits(value)))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def test_base_detections_match_reference_regexes_and_are_always_retained(
    spark, shop_tables, tmp_path
):
    rng = random.Random(2)
    fragments = [
        *"@@..+- (a٣é\n0",
        "1.",
        "25.",
        "007",
        "b.c",
        "+12345",
        "56789",
        CARD,
        " version ",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    texts += [None, "", *read_table_by_id(shop_tables, "documents", "text").values()]
    data_dir = write_corpus(
        tmp_path, documents=[make_doc(*entry) for entry in enumerate(texts)]
    )
    rows = sorted(collect_rows(personal_data_spans(spark, data_dir)))
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        matches = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(matches, key=lambda m: m[1])
        ]
        assert counts == [
            sum(kind == m[0] for m in matches) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
    assert all(sum(row[column] for row in rows) > 20 for column in range(1, 5))


def test_masking_respects_checksums_and_context(spark):
    masked = index_by_doc_id(mask_pii(make_docs_df(spark, MASKING_CASES)), "text")
    assert [masked[doc_id] for doc_id in range(len(MASKING_CASES))] == list(
        MASKING_CASES.values()
    )


def test_context_words_raise_or_lower_score(spark):
    texts = [
        "192.0.2.1",
        "Server: 192.0.2.1",
        "version 192.0.2.1",
        f"server {'x' * 50} 192.0.2.1",
    ]
    scores_df = detect_pii(make_docs_df(spark, texts)).selectExpr(
        "doc_id", "spans.score"
    )
    assert index_by_doc_id(scores_df, "score") == {
        0: [0.75],
        1: [1.0],
        2: [0.55],
        3: [0.75],
    }


def test_edge_case_rows_without_pii_are_unchanged(spark):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_DOCS), "spans")
    assert_same_rows(collect_rows(mask_pii(docs_df)), collect_rows(docs_df))
    assert collect_rows(detect_pii(docs_df), "spans") == [([],)] * len(EDGE_CASE_DOCS)


def test_masks_pii_at_end_of_long_and_repetitive_texts(spark):
    prefixes = [LONG_TEXT, *(unit * 200_000 for unit in ("a", "7", "1 ", "a@", "+1 ("))]
    prefixes += ["9" * 9000 + ".1.1.1"]
    masked = index_by_doc_id(
        mask_pii(make_docs_df(spark, [f"{prefix}, a@b.co" for prefix in prefixes])),
        "text",
    )
    assert masked == {
        doc_id: f"{prefix}, [EMAIL]" for doc_id, prefix in enumerate(prefixes)
    }
