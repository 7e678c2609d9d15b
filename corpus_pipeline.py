"""Five-stage pipeline that turns raw documents into a mixed, tokenised training corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage's output is written as Parquet to the shared checkpoint directory and read by the next,
so losing an executor recomputes at most part of one stage. Every stage ignores columns outside the
``documents`` schema, processes texts without truncation, and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, when

from orderlens.llm.language import identify_languages, fit_language_profiles
from orderlens.llm.mixing import mix_sources
from orderlens.llm.pieces import encode_documents
from orderlens.llm.pii import mask_pii
from orderlens.llm.queries import (
    TRAINING_MIX,
    configure_for_text,
    read_table,
    training_codec,
)
from orderlens.llm.simhash import drop_near_duplicates
from orderlens.session import build_session
from orderlens.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Below this score, very few of a text's character n-grams match any language profile.
MIN_LANGUAGE_SCORE = 0.25


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_for_text(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in a language learned from the labelled rows; set ``lang`` to the prediction.

    Null texts and texts without letters are dropped. If no document is labelled, all other rows
    are kept. Duplicate rows are either all kept or all dropped.
    """
    docs = _select_document_columns(spark, docs)
    profiles = materialize(fit_language_profiles(docs))
    if profiles.isEmpty():
        return docs.filter(col("text").rlike(r"\p{L}"))
    # Use explode because a filter would make Spark run language identification twice per row.
    accepted_lang = when(col("score") >= MIN_LANGUAGE_SCORE, array("lang_pred"))
    accepted_df = identify_languages(docs, profiles).withColumn(
        "lang", explode(accepted_lang)
    )
    return accepted_df.select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(
        _select_document_columns(spark, docs), shingle_words=4, max_distance=4
    )


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and recompute ``n_chars``. Keep all rows, including null texts."""
    masked_df = mask_pii(_select_document_columns(spark, docs))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix in shuffled shards, with one row each time a document is sampled.

    Texts without words are excluded, and duplicate rows count as one document.
    """
    return mix_sources(_select_document_columns(spark, docs), TRAINING_MIX)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with verified token IDs; null and empty texts yield no tokens."""
    return encode_documents(
        _select_document_columns(spark, docs), training_codec()
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_masking", mask_documents),
    ("source_mixing", mix_documents),
    ("sentencepiece_encoding", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a tokenised training corpus.")
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
