"""Tests for properties shared by all corpus queries."""

import pytest

from orderlens.llm import queries
from orderlens.llm.mixing import MixConfig, mix_sources
from orderlens.llm.simhash import drop_near_duplicates
from tests.event_log import recorded
from tests.llm.corpus import make_doc, make_docs_df, generate_text, write_corpus

NATIVE_QUERIES = [
    queries.maximal_chats,
    queries.quality_verdicts,
    queries.mix_usage,
    queries.license_labels,
]
PYTHON_UDF_QUERIES = [
    queries.predicted_languages,
    queries.simhash_components,
    queries.toxicity_scores,
    queries.token_sequences,
    queries.personal_data_spans,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).toArrow().num_rows == 0


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, as_if_large, tmp_path, query
):
    turn = (1, 0, "user", "")
    corpus_dir = write_corpus(
        tmp_path, documents=[make_doc(1, generate_text(1))], conversations=[turn]
    )
    with recorded(spark) as run:
        assert query(spark, corpus_dir).toArrow().num_rows == 1
    assert run.plans and not run.slow_paths


def test_full_rows_are_shuffled_once_for_deduplication_and_twice_for_mixing(
    spark, as_if_large, capsys
):
    def count_full_row_shuffles(df):
        df.explain("formatted")
        plan_nodes = capsys.readouterr().out.split("\n\n")
        return sum(") Exchange\n" in node and "row#" in node for node in plan_nodes)

    docs = make_docs_df(spark, [generate_text(1)])
    assert count_full_row_shuffles(drop_near_duplicates(docs)) == 1
    assert count_full_row_shuffles(mix_sources(docs, MixConfig([1], min_shards=2))) == 2
