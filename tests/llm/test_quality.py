"""Tests for text statistics against SQL and robust models against NumPy. Junk text is synthetic."""

import numpy as np
import pytest

from orderlens.llm import covariance
from orderlens.llm.covariance import RobustCovariance, chi_square_quantile
from orderlens.llm.quality import evaluate_quality
from orderlens.llm.queries import quality_verdicts
from orderlens.llm.statements import TEXT_STATISTICS_SQL
from orderlens.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    UNUSUAL_DOCS,
    assert_matches_sql,
    index_by_doc_id,
    make_doc,
    generate_text,
    read_table_by_id,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows


def test_edge_case_text_statistics_match_reference_sql(spark, tmp_path):
    eight_gram = "a b c d e f g h"
    texts = [
        "x " * 8,
        "x " * 9,
        f"{eight_gram} 1 {eight_gram} 2 b c d e f g h 1",
        f"{eight_gram} {eight_gram.upper()}",
    ]
    texts += [
        "a\na\n \n \na \na\r\n#*$%&|<>!",
        f"{generate_text(1, 38)} {eight_gram} {eight_gram}",
    ]
    rows = [
        *UNUSUAL_DOCS,
        *(make_doc(doc_id, text) for doc_id, text in enumerate(texts)),
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    assert_matches_sql(quality_verdicts(spark, data_dir), data_dir, TEXT_STATISTICS_SQL)


def test_quality_predictions_agree_with_unseen_labels(spark, shop_tables):
    result_df = materialize(quality_verdicts(spark, shop_tables))
    assert_matches_sql(result_df, shop_tables, TEXT_STATISTICS_SQL)
    is_kept = index_by_doc_id(result_df.filter("NOT base_failed"), "kept")
    labels = read_table_by_id(shop_tables, "labels", "quality")
    low_quality_kept, high_quality_kept = (
        [is_kept[i] for i in is_kept if labels.get(i) == label] for label in (0, 1)
    )
    assert np.mean(high_quality_kept) >= 0.995 and np.mean(low_quality_kept) <= 0.1


def test_detects_outliers_per_source(spark):
    def generate_pipe_delimited_text(seed):
        return generate_text(seed).replace(" ", " | ")

    inliers = [make_doc(n, generate_text(n)) for n in range(70)]
    inliers += [
        make_doc(100 + n, generate_pipe_delimited_text(n), source="tables")
        for n in range(60)
    ]
    outliers = [
        make_doc(200, generate_pipe_delimited_text(0)),
        make_doc(201, generate_text(1).upper()),
        make_doc(202, generate_text(2), source="tables"),
    ]
    outliers += [
        make_doc(300 + n, generate_text(3).replace(" ", "### ")) for n in range(150)
    ]
    docs_df = with_conflicting_columns(
        table(spark, inliers + outliers + EDGE_CASE_DOCS), "group", "words", "kept"
    )
    expected = [(row[0], row in inliers) for row in inliers + outliers]
    expected += [(i, len((text or "").split()) >= 20) for i, text, *_ in EDGE_CASE_DOCS]
    assert_same_rows(
        collect_rows(evaluate_quality(docs_df), "doc_id", "kept"), expected
    )


@pytest.mark.parametrize("broadcast_groups", [10, 0])
def test_estimate_is_robust_to_clustered_outliers(spark, monkeypatch, broadcast_groups):
    monkeypatch.setattr(covariance, "MAX_BROADCAST_GROUPS", broadcast_groups)
    rng = np.random.default_rng(1)
    true_cov = np.array([[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 4]])
    inliers = rng.multivariate_normal([5, 5, 0], true_cov, 4000)
    # No single coordinate is extreme, and the masking effect hides these from a sample covariance.
    outliers = rng.normal([6.8, 3.2, 0], 0.05, (600, 3))
    rows = [("clean", v.tolist()) for v in inliers] + [
        ("constant", [1.0, 2.0, 3.0])
    ] * 5
    rows += [("mixed", v.tolist()) for v in np.vstack([inliers, outliers])]
    points_df = materialize(
        spark.createDataFrame(rows, "group string, vector array<double>")
    )

    estimator = RobustCovariance([0.01] * 3)
    models_df = materialize(estimator.fit(points_df))
    fitted = {
        group: (c, np.reshape(p, (3, 3))) for group, _, c, p in collect_rows(models_df)
    }
    assert np.linalg.inv(fitted["clean"][1]) == pytest.approx(true_cov, abs=0.3)
    assert np.linalg.inv(fitted["constant"][1]) == pytest.approx(
        np.eye(3) * 0.01**2, abs=1e-9
    )
    centre, precision = fitted["mixed"]
    assert centre == pytest.approx([5, 5, 0], abs=0.15)

    distances_df = estimator.with_distance(
        points_df.filter("group = 'mixed'"), models_df, 3, ["vector"]
    )
    vectors, distances = map(
        np.array, zip(*collect_rows(distances_df, "vector", "squared_distance"))
    )
    assert distances == pytest.approx(
        ((vectors - centre) @ precision * (vectors - centre)).sum(1)
    )
    assert 600 <= (distances > estimator.cutoff(1e-4)).sum() <= 602


@pytest.mark.parametrize(
    ("chance", "degrees", "tabulated"),
    [(0.95, 1, 3.841), (0.75, 7, 9.037), (0.999, 10, 29.588)],
)
def test_chi_square_quantiles(chance, degrees, tabulated):
    assert chi_square_quantile(chance, degrees) == pytest.approx(tabulated, abs=1e-3)
