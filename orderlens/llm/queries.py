"""Queries that run the corpus operators on a folder of tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from orderlens.llm.chat import format_chats
from orderlens.llm.columns import is_held_out
from orderlens.llm.language import identify_languages, fit_language_profiles
from orderlens.llm.license_templates import BASE_TEMPLATES
from orderlens.llm.licenses import scan_licenses
from orderlens.llm.mixing import MixConfig, plan_mix
from orderlens.llm.pieces import PieceCodec, encode_documents
from orderlens.llm.pii import BASE_RECOGNIZERS, detect_pii
from orderlens.llm.quality import evaluate_quality
from orderlens.llm.simhash import find_near_duplicate_groups
from orderlens.llm.toxicity import score_toxicity, train_toxicity
from orderlens.session import configure, get_unset_settings

TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
PIECE_MODEL = "piece_bpe_32k.model"

# Spark's default batch sizes assume short rows. Batches of documents take hundreds of megabytes.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and any ``TEXT_SETTINGS`` that are not already set."""
    for name, value in get_unset_settings(spark, TEXT_SETTINGS).items():
        spark.conf.set(name, value)
    return configure(spark)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table, calling ``configure_for_text`` on the session as a side effect."""
    return configure_for_text(spark).read.parquet(f"{folder}/{name}.parquet")


def training_codec(tokenizer_folder: str | None = None) -> PieceCodec:
    """Load the ``PIECE_MODEL`` codec from a local folder, which defaults to ``$TOKENIZER_DIR``."""
    folder = Path(tokenizer_folder or os.environ["TOKENIZER_DIR"])
    return PieceCodec((folder / PIECE_MODEL).read_bytes())


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation that is not a prefix of another as training text."""
    return format_chats(read_table(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters."""
    return evaluate_quality(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted without the 20% holdout set."""
    docs = read_table(spark, folder)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "margin"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, folder)).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences.

    The model is trained without the 20% holdout set.
    """
    docs = read_table(spark, folder)
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids with SentencePiece parity and round-trip checks."""
    encoded = encode_documents(read_table(spark, folder), training_codec())
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def mix_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its shards."""
    usage = plan_mix(read_table(spark, folder), TRAINING_MIX).usage()
    return usage.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base recogniser matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*recognizer_names: str) -> Column:
        return F.filter(
            "spans", lambda span: span["recognizer"].isin(*recognizer_names)
        )

    base_names = [recognizer.name for recognizer in BASE_RECOGNIZERS]
    return detect_pii(read_table(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ),
        sha2(format_spans(filter_spans(*base_names)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels and the positions of its base template matches."""

    def format_labels(notices_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{notices_col}.label")), ",")

    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_TEMPLATES)
    )
    scanned = scan_licenses(read_table(spark, folder).select("doc_id", "text"))
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )
