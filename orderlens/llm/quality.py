"""Document quality filtering: two fixed rules, then outlier detection on text statistics.

Distributions vary by language and source, so each (language, source) pair gets its own robust
model instead of hand-tuned thresholds. Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderlens.llm.columns import WORD_PATTERN, let, text_or_empty, extract_words
from orderlens.llm.covariance import RobustCovariance
from orderlens.operators.joins import join_aggregated
from orderlens.sources.scratch import materialize

REPEAT_WINDOW = 8


def _stabilized_ratio_sql(numerator: str, denominator: str, smoothing: int) -> str:
    """Return SQL for a variance-stabilised ratio, smoothed for short documents."""
    return f"asin(sqrt(({numerator}) / ({denominator} + {smoothing})))"


# The SQL for each transformed statistic, and its minimum standard deviation in any group. Document
# length is excluded because long documents are not low quality.
STATISTICS = {
    "word_length": ("ln((word_chars + 100) / (n_words + 20))", 0.08),
    "symbols": (_stabilized_ratio_sql("n_symbols", "word_chars", 100), 0.02),
    "capitals": (_stabilized_ratio_sql("n_capitals", "word_chars", 100), 0.05),
    "non_letters": (_stabilized_ratio_sql("n_non_letters", "word_chars", 100), 0.07),
    "duplicate_lines": (_stabilized_ratio_sql("n_dup_lines", "n_lines", 4), 0.13),
    "repeated_words": (_stabilized_ratio_sql("n_repeat_words", "n_words", 20), 0.13),
    "doubled_words": (_stabilized_ratio_sql("n_doubled_words", "n_words", 20), 0.07),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of ``REPEAT_WINDOW`` words."""

    def combine_hashes(hashes: Column, shift: Column) -> Column:
        length = greatest(size(hashes) - shift, lit(0))
        left = F.slice(hashes, 1, length)
        right = F.slice(hashes, shift + 1, length)
        return zip_with(left, right, lambda first, second: xxhash64(first, second))

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                *(get(ordered, index + step)["hash"] for step in (-1, 1))
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def get_span_length(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, get_span_length), lit(0), lambda acc, n: acc + n
        )

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        return when(size(array_distinct(ngrams)) == size(ngrams), 0).otherwise(
            let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
        )

    # Combine word hashes into 2-gram, 4-gram and finally 8-gram hashes.
    word_hashes = transform(words, lambda word: xxhash64(word))
    return let(aggregate(lit([1, 2, 4]), word_hashes, combine_hashes), count_repeats)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts over the full text, without a shuffle.

    Words are delimited by ASCII whitespace, and lines without a word are ignored.
    """
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized = docs.select(
        "doc_id",
        "lang",
        "source",
        extract_words(text_or_empty()).alias("words"),
        lines.alias("lines"),
    ).withColumn("characters", array_join("words", ""))
    counts = {
        "n_words": size("words"),
        "word_chars": F.length("characters"),
        "n_symbols": regexp_count("characters", lit(r"[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_doubled_words": size(
            F.filter("words", lambda word, i: word == get("words", i - 1))
        ),
        "n_capitals": regexp_count("characters", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("characters", lit(r"\P{L}")),
    }
    return tokenized.select(
        "doc_id",
        "lang",
        "source",
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )


def _peer_group_key(lang: Column, source: Column | None) -> Column:
    """Build the (language, source) group key, or a language-only key if ``source`` is ``None``."""
    return to_json(array(lang) if source is None else array(lang, source))


def _fit_peer_models(
    features: DataFrame, estimator: RobustCovariance, min_peers: int
) -> DataFrame:
    """Fit a model per (language, source), falling back to the language level for small groups."""
    lang_key = _peer_group_key(col("lang"), None)
    passed = features.filter(~col("base_failed"))
    points = passed.select(explode(array("group", lang_key)).alias("group"), "vector")
    fitted = materialize(estimator.fit(materialize(points.distinct())))
    groups = passed.select("group", lang_key.alias("language")).distinct()
    model_key = when(col("n") >= min_peers, col("group")).otherwise(col("language"))
    assignments = groups.join(fitted, "group").select("group", model_key.alias("peers"))
    models = join_aggregated(
        assignments, fitted.withColumnRenamed("group", "peers"), ["peers"]
    )
    return materialize(models.select("group", "centre", "precision"))


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    false_positive_rate: float = 1e-6,
    min_peers: int = 50,
) -> DataFrame:
    """Return ``text_statistics``, ``base_failed``, ``kept`` and ``distance`` for each input row.

    A document with fewer than ``min_words`` words or more than ``max_repeat_percent`` percent
    repeated words fails the base rules and has a null distance. The rest are kept unless their
    Mahalanobis ``distance`` under the model for their language and source exceeds the cutoff for
    ``false_positive_rate``, assuming a normal distribution. Groups with fewer than ``min_peers``
    distinct points fall back to the model for the whole language.

    Models are fitted on all documents that pass the base rules. Feature vectors are deduplicated
    first so that duplicates cannot skew the fit, but every input row still appears in the output.
    A null language or source forms its own group. Null and empty texts have no words and fail.
    Other columns are ignored, and empty input gives empty output.
    """
    estimator = RobustCovariance([min_std for _, min_std in STATISTICS.values()])
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    statistics = text_statistics(docs)
    features = materialize(
        statistics.withColumn(
            "base_failed", (col("n_words") < min_words) | is_repetitive
        )
    ).withColumns(
        {
            "group": _peer_group_key(col("lang"), col("source")),
            "vector": array(*(expr(formula) for formula, _ in STATISTICS.values())),
        }
    )

    models = _fit_peer_models(features, estimator, min_peers)
    passed = features.filter(~col("base_failed"))
    failed = features.filter("base_failed")
    scored = estimator.with_distance(
        passed, models, models.count(), ["doc_id", "vector"]
    )
    is_inlier = col("squared_distance") <= estimator.cutoff(false_positive_rate)
    return scored.unionByName(failed, allowMissingColumns=True).select(
        *statistics.columns,
        "base_failed",
        coalesce(is_inlier, lit(False)).alias("kept"),
        sqrt("squared_distance").alias("distance"),
    )
