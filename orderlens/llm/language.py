"""Language identification using rank-order profiles of character n-grams.

A profile lists a text's most frequent n-grams in rank order. A document is assigned the language
whose profile has the smallest out-of-place distance to its own. See Cavnar and Trenkle,
"N-Gram-Based Text Categorization" (1994).
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from orderlens.llm.columns import make_text_udf, with_struct_fields
from orderlens.llm.letters import SPACE, code_points, fold_code_points, folding_table
from orderlens.operators.ranking import top_per_group

UNDETERMINED = "und"

# Profiles are sent to every task. This limit allows 250 languages at the default profile size.
MAX_PROFILE_ROWS = 200_000

_BITS_PER_LETTER = 21
_CHARACTERS_AT_ONCE = 2**18
_COUNTS_BEFORE_MERGING = 2**20

GramCounts = tuple[np.ndarray, np.ndarray]


def _merge(parts: list[GramCounts]) -> GramCounts:
    if len(parts) == 1:
        return parts[0]
    ngrams, counts = map(np.concatenate, zip(*parts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_ngrams(text: str, fold_table: np.ndarray) -> GramCounts:
    """Return the distinct character 1- to 3-grams of the space-padded words, and their counts.

    Three code points fit into one integer, so n-grams are exact rather than hashed. Long texts are
    processed in chunks to bound memory use.
    """
    padded, parts = f" {text}  ", []
    for start in range(0, len(text) + 1, _CHARACTERS_AT_ONCE):
        chunk = fold_code_points(
            code_points(padded[start : start + _CHARACTERS_AT_ONCE + 2]), fold_table
        )
        unigrams = chunk[:-2].astype(np.int64)
        bigrams = unigrams << _BITS_PER_LETTER | chunk[1:-1]
        trigrams = bigrams << _BITS_PER_LETTER | chunk[2:]
        is_letter = unigrams != SPACE
        next_is_letter = chunk[1:-1] != SPACE
        ngrams = np.concatenate(
            (
                unigrams[is_letter],
                bigrams[is_letter | next_is_letter],
                trigrams[next_is_letter],
            )
        )
        parts.append(np.unique(ngrams, return_counts=True))
    return _merge(parts)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], fold_table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts by language for a partition, flushing when the buffer fills."""
    pending, n_pending = defaultdict(list), 0

    def flush() -> Iterator[pa.RecordBatch]:
        while pending:
            lang, doc_counts = pending.popitem()
            ngrams, counts = _merge(doc_counts)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )

    for batch in batches:
        for lang, text in zip(*batch.columns):
            ngrams, counts = _count_ngrams(text.as_py(), fold_table)
            pending[lang.as_py()].append((ngrams, counts))
            n_pending += len(ngrams) + 1
            if n_pending >= _COUNTS_BEFORE_MERGING:
                yield from flush()
                n_pending = 0
    yield from flush()


def fit_language_profiles(docs: DataFrame, profile_size: int = 800) -> DataFrame:
    """Return the most frequent n-grams per ``lang``, as ``gram``, count ``n`` and 1-based ``rank``.

    Every row with a non-null ``lang`` and ``text`` is counted in full, including duplicates. Ties
    are broken by length, then by code point. ``gram`` packs its code points into 21 bits each.
    """
    fold_table = folding_table()
    partial_counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(
            lambda batches: _count_partition_ngrams(batches, fold_table),
            "lang string, gram long, n long",
        )
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return top_per_group(counts, ["lang"], [desc("n"), "gram"], profile_size, "rank")


class _LanguageProfiles:
    """Lookup table of n-gram ranks by language. Rank 0 means the n-gram is not in that profile."""

    def __init__(
        self, profiles: DataFrame, document_size: int, fold_table: np.ndarray
    ) -> None:
        rows = (
            profiles.select("lang", "gram", "rank")
            .limit(MAX_PROFILE_ROWS + 1)
            .toArrow()
        )
        if len(rows) > MAX_PROFILE_ROWS:
            raise ValueError(f"the profiles have more than {MAX_PROFILE_ROWS} rows")
        self._languages, lang_indices = np.unique(
            rows["lang"].to_numpy(), return_inverse=True
        )
        ngrams, ngram_indices = np.unique(rows["gram"].to_numpy(), return_inverse=True)
        # The last row is a sentinel for out-of-vocabulary n-grams.
        self._grams = np.append(ngrams, np.iinfo(np.int64).max)
        self._ranks = np.zeros((len(self._grams), len(self._languages)), np.int32)
        self._ranks[ngram_indices, lang_indices] = rows["rank"].to_numpy()
        self._penalty = self._ranks.max(initial=document_size)
        self._document_size = document_size
        self._table = fold_table

    def identify(self, text: str | None) -> tuple[str, float, float]:
        if not len(self._languages) or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, 0.0
        ngrams, counts = _count_ngrams(text, self._table)
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self._document_size]]
        indices = np.searchsorted(self._grams, top_ngrams)
        lang_ranks = self._ranks[
            np.where(self._grams[indices] == top_ngrams, indices, -1)
        ]
        doc_ranks = np.arange(1, len(top_ngrams) + 1)[:, None]
        out_of_place = np.where(
            lang_ranks > 0, np.abs(lang_ranks - doc_ranks), self._penalty
        )
        scores = 1 - out_of_place.mean(axis=0) / self._penalty
        best_index = scores.argmax()
        runner_up_score = np.delete(scores, best_index).max(initial=0)
        return (
            self._languages[best_index],
            scores[best_index],
            scores[best_index] - runner_up_score,
        )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, document_size: int = 300
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and its ``margin`` over the next best language.

    N-grams are counted over the full text, and the ``document_size`` most frequent are compared.
    The score is 1 minus the normalized out-of-place distance, so text in an unknown script scores
    0. Ties go to the language that sorts first.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if there
    are no profiles. Rows are classified independently, so duplicates are preserved and empty input
    gives empty output. Existing columns with the output names are overwritten.
    """
    identify = _LanguageProfiles(profiles, document_size, folding_table()).identify
    identify_udf = make_text_udf(
        identify, "lang_pred string, score double, margin double"
    )
    return with_struct_fields(docs, identify_udf(col("text")))
