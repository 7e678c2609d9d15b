"""Toxicity detection with multiple-instance learning: a document is toxic if any sentence is.

Labels are per document, but the model scores sentences, so it can locate the toxic spans.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, length, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from orderlens.llm.columns import make_text_udf, with_struct_fields
from orderlens.llm.letters import SPACE, code_points, fold_code_points, folding_table
from orderlens.llm.noisy_or import (
    FEATURE_BITS,
    Bag,
    NoisyOr,
    hazard_to_probability,
    fit_noisy_or,
    hazard,
)
from orderlens.sources.scratch import materialize

_SENTENCE_ENDS = ".!?\n。！？"
_CHARACTERS_AT_ONCE = 2**18

# Hash each word's 4-, 5- and 6-letter prefixes and the full word, so inflected forms share weights.
_PREFIX_LENGTHS = np.array([4, 5, 6, np.iinfo(np.int32).max])
_HASH_MULTIPLIERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))

_SENTENCE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "offending": pa.list_(_SENTENCE_TYPE)})


def _featurize_sentences(
    text: str | None, fold_table: np.ndarray
) -> tuple[Bag, np.ndarray, np.ndarray]:
    """Return hashed features and start and end offsets for the sentences that contain a word.

    Offsets span from the start of a sentence's first word to the end of its last.
    """
    codes = code_points(text or "")
    folded_codes = fold_code_points(codes, fold_table)
    letter_positions = np.flatnonzero(folded_codes != SPACE)
    word_offsets = np.flatnonzero(np.diff(letter_positions, prepend=-2) > 1)
    word_lengths = np.diff(word_offsets, append=len(letter_positions))

    index_in_word = np.arange(len(letter_positions)) - np.repeat(
        word_offsets, word_lengths
    )
    sums = np.zeros(len(letter_positions) + 1, np.uint64)
    np.cumsum(
        folded_codes[letter_positions] * _HASH_MULTIPLIERS[index_in_word & 63],
        out=sums[1:],
    )
    hashes = (
        sums[word_offsets[:, None] + np.minimum(word_lengths[:, None], _PREFIX_LENGTHS)]
        - sums[word_offsets, None]
    )
    features = hashes * _HASH_MULTIPLIERS[: len(_PREFIX_LENGTHS)] >> np.uint64(
        64 - FEATURE_BITS
    )

    word_starts = letter_positions[word_offsets]
    separators = np.flatnonzero((folded_codes == SPACE) & (codes != SPACE))
    sentence_ends = separators[
        (codes[separators, None] == code_points(_SENTENCE_ENDS)).any(axis=1)
    ]
    first_words = np.flatnonzero(
        np.diff(np.searchsorted(sentence_ends, word_starts), prepend=-1)
    )
    n_words = np.diff(first_words, append=len(word_starts))
    bag = Bag(
        features.ravel().astype(np.int32),
        (n_words * len(_PREFIX_LENGTHS)).astype(np.int32),
    )
    return (
        bag,
        word_starts[first_words],
        (word_starts + word_lengths)[first_words + n_words - 1],
    )


def _iter_text_chunks(text: str | None) -> Iterator[re.Match]:
    """Split text into chunks at sentence boundaries to limit memory use during scoring."""
    return re.finditer(
        f"(?s).{{1,{_CHARACTERS_AT_ONCE}}}[^{_SENTENCE_ENDS}]*", text or ""
    )


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_characters: int
) -> DataFrame:
    """Sample distinct, untruncated texts and their labels by hash, within both limits per class."""
    hashed_labels = labels.withColumn("draw", xxhash64("doc_id"))
    toxic, non_toxic = (
        hashed_labels.where(col("toxic") == label)
        .orderBy("draw", "doc_id")
        .limit(max_documents)
        for label in (True, False)
    )
    # max_documents bounds the size of both the broadcast and the window partitions.
    sampled_docs = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(toxic.union(non_toxic)), "doc_id")
        .where(length("text").between(1, max_characters))
        .groupBy("toxic", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumns({"length": length("text"), "content": xxhash64("text")})
    )
    running_length = F.sum("length").over(
        Window.partitionBy("toxic").orderBy("draw", "content")
    )
    within_limit = sampled_docs.drop("text").withColumn("running", running_length)
    within_limit = within_limit.where(col("running") <= max_characters)
    return sampled_docs.join(within_limit, ["toxic", "draw", "content"], "semi")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_characters: int = 16_000_000,
    l1: float = 0.14,
    l2: float = 0.01,
) -> NoisyOr:
    """Train a sentence-level model from document ``labels``, where ``toxic`` is 1 or 0.

    The model is fitted to a deterministic sample of whole texts, with at most ``max_documents`` and
    ``max_characters`` per class. Sample weights restore the original class proportions.

    Null labels, null ids and texts without words are ignored. An id with conflicting labels is
    toxic, and texts are deduplicated. If either class is missing, the model scores everything 0.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    toxic_rate = doc_labels.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0

    fold_table = folding_table()
    featurize_udf = make_text_udf(
        lambda text: _featurize_sentences(text, fold_table)[0],
        "features array<int>, sizes array<int>",
    )
    sample = (
        _sample_training_documents(docs, doc_labels, max_documents, max_characters)
        .select("draw", "content", "toxic", featurize_udf(col("text")).alias("bag"))
        .toArrow()
    )
    bags = [
        Bag(*(field.values.to_numpy() for field in bag.values()))
        for bag in sample["bag"]
    ]
    indices = np.lexsort((sample["content"].to_numpy(), sample["draw"].to_numpy()))
    indices = [i for i in indices if len(bags[i].sizes)]
    is_toxic = sample["toxic"].to_numpy()[indices]
    class_prior = np.where(is_toxic, toxic_rate, 1 - toxic_rate)
    class_size = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    sample_weights = len(indices) * class_prior / class_size
    return fit_noisy_or([bags[i] for i in indices], is_toxic, sample_weights, l1, l2)


def score_toxicity(
    docs: DataFrame, model: NoisyOr, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add each document's toxicity ``score`` and its ``offending`` sentences.

    The score is the probability that at least one sentence is toxic. The model's baseline hazard is
    subtracted from each sentence, so length alone cannot make a text toxic. Sentences that reach
    ``sentence_threshold`` are listed with their probability and span (code point offsets, end
    exclusive).

    Null texts and texts without words score 0. Rows are scored independently, so duplicates are
    preserved and empty input gives empty output. Existing columns with these names are overwritten.
    """
    fold_table = folding_table()

    def score_text(text: str | None, weights: np.ndarray) -> tuple[float, list[tuple]]:
        total_hazard, toxic_spans = 0.0, []
        for chunk in _iter_text_chunks(text):
            bag, *bounds = _featurize_sentences(chunk[0], fold_table)
            log_odds = model.bias + np.bincount(bag.owners, weights[bag.features])
            hazards = hazard(log_odds) - hazard(model.bias)
            is_toxic = hazard_to_probability(hazards) >= sentence_threshold
            offsets = (chunk.start() + bound[is_toxic] for bound in bounds)
            toxic_spans += zip(*offsets, hazard_to_probability(hazards[is_toxic]))
            total_hazard += hazards.sum()
        return hazard_to_probability(total_hazard), toxic_spans

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def score_batch(texts: pa.Array) -> pa.Array:
        weights = model.weight_table()
        return pa.array(
            [score_text(text.as_py(), weights) for text in texts], _RESULT_TYPE
        )

    return with_struct_fields(docs, score_batch(col("text")))
