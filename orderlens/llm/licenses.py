"""Licence detection in Spark SQL using a positional inverted index of rare words.

Most words in a notice are common, so only those with the highest inverse document frequency (IDF)
in the corpus are indexed, along with their template offsets. Each index hit in a document implies
a start position for a template. When all of a template's indexed words imply the same position,
its key phrases are verified and the rest of its text is scored. The index size is bounded by the
templates, and it is embedded in the query plan as a literal, so no document text is shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_intersect,
    array_min,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from orderlens.llm.columns import (
    let,
    lower_ascii,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from orderlens.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches runs of digits, lowercase letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_INDEXED_WORDS = 3
_POSTINGS_SCHEMA = "map<string,array<struct<template:int,offset:int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label:string,
    n_indexed:int,
    phrases:array<struct<offset:int,words:array<string>>>,
    wording:array<struct<offset:int,word:string,idf:double>>
>>"""


def _tokenize_text() -> Column:
    return extract_words(lower_ascii(text_or_empty()), LICENSE_WORD_PATTERN)


def _parse_template(template: LicenseTemplate) -> tuple[list[str], list[range]]:
    """Return a template's words and the index ranges of its key phrases."""
    words, phrases = [], []
    for i, part in enumerate(re.split("[{}]", template.text.encode().lower().decode())):
        part_words = re.findall(LICENSE_WORD_PATTERN, part)
        if i % 2:
            phrases.append(range(len(words), len(words) + len(part_words)))
        words += part_words
    if not phrases or not all(phrases):
        raise ValueError(f"a template for {template.label} lacks a key phrase")
    return words, phrases


def compute_license_word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute each template word's smoothed corpus IDF. The vocabulary bounds the result size."""
    vocabulary = sorted(
        {word for template in templates for word in _parse_template(template)[0]}
    )
    # Append an empty-string sentinel to every document to get the total document count.
    doc_terms = array_append(array_intersect(_tokenize_text(), lit(vocabulary)), "")
    doc_freqs = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> tuple[dict, list[dict]]:
    """Return postings by word and template entries, with offsets relative to the first key phrase.

    Only words from that required phrase are indexed, so no notice is missed regardless of which
    words are rarest.
    """
    postings, entries = defaultdict(list), []
    for template_id, template in enumerate(templates):
        words, phrases = _parse_template(template)
        anchor = phrases[0].start
        rarest = sorted((-idf[words[pos]], pos) for pos in phrases[0])[:_INDEXED_WORDS]
        for _, pos in rarest:
            postings[words[pos]].append(
                {"template": template_id, "offset": pos - anchor}
            )
        entries.append(
            {
                "label": template.label,
                "n_indexed": len(rarest),
                "phrases": [
                    {
                        "offset": phrase.start - anchor,
                        "words": words[phrase.start : phrase.stop],
                    }
                    for phrase in phrases
                ],
                "wording": [
                    {"offset": pos - anchor, "word": word, "idf": idf[word]}
                    for pos, word in enumerate(words)
                ],
            }
        )
    return postings, entries


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _find_candidates(
    words: Column, postings: Mapping[str, list], entries: Column
) -> Column:
    """Return the (``start``, ``template``) pairs where all the template's indexed words match."""

    def lookup_hits(word: Column, pos: Column) -> Column:
        def make_hit(posting: Column) -> Column:
            start = pos - posting["offset"]
            return struct(start.alias("start"), posting["template"].alias("template"))

        return when(
            word.isin(*postings),
            transform(_typed_literal(postings, _POSTINGS_SCHEMA)[word], make_hit),
        )

    def filter_full_matches(sorted_hits: Column) -> Column:
        def starts_full_match(hit: Column, i: Column) -> Column:
            return hit == get(
                sorted_hits, i + entries[hit["template"]]["n_indexed"] - 1
            )

        return F.filter(sorted_hits, starts_full_match)

    return let(
        sort_array(flatten(array_compact(transform(words, lookup_hits)))),
        filter_full_matches,
    )


def _verify_candidates(
    words: Column, candidates: Column, entries: Column, slack: int
) -> Column:
    """Keep the candidates that match all their key phrases, and add ``label`` and ``score``."""
    shifts = lit(list(range(-slack, slack + 1)))

    def matches_at(phrase: Column, start: Column) -> Column:
        word_matches = transform(
            phrase["words"], lambda w, i: w.eqNullSafe(get(words, start + i))
        )
        return array_min(word_matches)

    def has_key_phrases(candidate: Column) -> Column:
        phrases = entries[candidate["template"]]["phrases"]
        start = candidate["start"]

        def matches_nearby(phrase: Column) -> Column:
            return exists(
                shifts,
                lambda shift: matches_at(phrase, start + phrase["offset"] + shift),
            )

        return matches_at(phrases[0], start) & forall(phrases, matches_nearby)

    def score_candidate(candidate: Column) -> Column:
        entry = entries[candidate["template"]]

        def is_nearby(term: Column) -> Column:
            pos = candidate["start"] + term["offset"]
            return exists(
                shifts, lambda shift: term["word"].eqNullSafe(get(words, pos + shift))
            )

        def sum_idf(terms: Column) -> Column:
            return aggregate(terms, lit(0.0), lambda total, term: total + term["idf"])

        score = sum_idf(F.filter(entry["wording"], is_nearby)) / sum_idf(
            entry["wording"]
        )
        return struct(
            candidate["start"].alias("start"),
            candidate["template"].alias("template"),
            entry["label"].alias("label"),
            score.alias("score"),
        )

    return transform(F.filter(candidates, has_key_phrases), score_candidate)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 4,
) -> DataFrame:
    """Add ``n_words`` and the licence ``notices`` found in the full text, ordered by position.

    Each notice has a ``start`` (the 0-based word offset of its first key phrase), a ``template``
    index, a ``label`` and a ``score`` of at least ``min_score``. The score is the IDF-weighted
    fraction of template words that match. Those words and the remaining key phrases may be up to
    ``slack`` words from their expected positions. Matching ignores ASCII punctuation and case.

    Null and empty texts have no words and no notices. Overlapping notices are all returned.
    Duplicate rows are preserved and empty input gives empty output. Existing columns with the
    output names are overwritten.
    """
    postings, entries = _build_inverted_index(
        templates, compute_license_word_idf(docs, templates)
    )
    entries_col = _typed_literal(entries, _TEMPLATES_SCHEMA)

    def scan(words: Column) -> Column:
        notices = _verify_candidates(
            words, _find_candidates(words, postings, entries_col), entries_col, slack
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            F.filter(notices, lambda notice: notice["score"] >= min_score).alias(
                "notices"
            ),
        )

    return with_struct_fields(docs, let(_tokenize_text(), scan))
