"""Tests for source mixing against reference targets, and for the sampler's distribution."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from orderlens.llm.hypergeometric import sample_hypergeometric, split_quotas
from orderlens.llm.mixing import MixConfig, mix_sources, plan_mix
from orderlens.llm.queries import mix_usage
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    UNUSUAL_DOCS,
    make_doc,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SOURCE_SIZES = {"Z": 20, "a": 300, "b": 60, "c": 130, "é": 90, None: 40}
DOCS = [
    make_doc(1000 * source_index + n, generate_text(n, 5 + n % 30), source=source)
    for source_index, (source, count) in enumerate(SOURCE_SIZES.items())
    for n in range(count)
]


def collect_draws(spark, n_samples, *params):
    samples_df = spark.range(n_samples).select(
        sample_hypergeometric(*map(lit, params), col("id"))
    )
    return samples_df.toArrow()[0].to_numpy()


@pytest.mark.parametrize(
    "urn", [(20, 7, 12), (10, 8, 9), (1000, 3, 500), (5, 5, 2), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, urn):
    population, successes, draws = urn
    observed = Counter(collect_draws(spark, 20_000, *urn))
    combinations = {
        k: math.comb(successes, k) * math.comb(population - successes, draws - k)
        for k in range(draws + 1)
    }
    assert all(combinations[k] for k in observed)
    for k in combinations:
        assert observed[k] / 20_000 == pytest.approx(
            combinations[k] / math.comb(population, draws), abs=0.012
        )


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    samples = collect_draws(spark, 200, 10**11, 4 * 10**5, 5 * 10**10)
    assert samples.mean() == pytest.approx(2 * 10**5, abs=80)
    assert samples.std() == pytest.approx(math.sqrt(10**5), rel=0.15)


@pytest.mark.parametrize("n_shards", [1, 37])
def test_splits_quotas_exactly_into_balanced_shards(spark, n_shards):
    quotas = [3000, 0, 1, 700]
    quotas_df = spark.createDataFrame(enumerate(quotas), "stream int, count long")
    offsets_by_stream = defaultdict(list)
    shard_sizes = Counter()
    for shard, stream, start, count in collect_rows(
        split_quotas(quotas_df, n_shards, seed=1)
    ):
        offsets_by_stream[stream] += range(start, start + count)
        shard_sizes[shard] += count
    assert [sorted(offsets_by_stream[stream]) for stream in range(4)] == [
        list(range(n)) for n in quotas
    ]
    assert (
        sorted(shard_sizes) == list(range(n_shards))
        and np.ptp(list(shard_sizes.values())) <= 1
    )


def compute_redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, [3, 1, 2] * len(sources))), {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if rate * weight > 2 * sizes[s]
        }
        if not capped:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_each_source_is_within_half_a_document_of_its_target(spark, tmp_path):
    docs = [*DOCS, *UNUSUAL_DOCS, make_doc(-1, "", source="blank")]
    rows = mix_usage(spark, write_corpus(tmp_path, documents=docs)).collect()
    word_counts = {i: len((text or "").encode().split()) for i, text, *_ in docs}
    assert (
        len(rows) == len(docs) and {row.doc_id: row.size for row in rows} == word_counts
    )
    rows_by_source = {
        row.source: [r for r in rows if r.source == row.source] for row in rows
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epoch_counts = {row.taken / row.size for row in source_rows if row.size}
        assert epoch_counts <= {0, 1} or epoch_counts <= {1, 2}


def test_shards_are_proportional_shuffled_and_independent_of_input_partitioning(spark):
    config = MixConfig(
        {"a": 1, None: 1, "c": 2, "absent": 9}, 0.5, 3, block_words=16, min_shards=3
    )

    def collect_shard_rows(docs_df):
        return collect_rows(
            mix_sources(docs_df, config).select(
                spark_partition_id(), "source", "doc_id"
            )
        )

    rows = collect_shard_rows(table(spark, DOCS))
    assert rows == collect_shard_rows(table(spark, DOCS[::-1]).repartition(3))
    for shard in range(3):
        sources = [source for partition_id, source, _ in rows if partition_id == shard]
        shares = {
            source: count / len(sources) for source, count in Counter(sources).items()
        }
        assert shares == pytest.approx({"a": 0.25, None: 0.25, "c": 0.5}, abs=0.12)
        assert sum(a != b for a, b in zip(sources, sources[1:])) > len(sources) / 3


def test_treats_each_edge_case_row_as_one_document_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        table(spark, EDGE_CASE_DOCS), "size", "shard", "order", "epoch"
    )
    mixed_df = mix_sources(
        docs_df, MixConfig([1], volume=9, max_epochs=2, min_shards=2)
    )
    assert mixed_df.columns == docs_df.columns
    expected = {row: 2 for row in EDGE_CASE_DOCS if (row[1] or "").strip()}
    assert Counter(row[:5] for row in collect_rows(mixed_df)) == expected


def test_skips_unweighted_sources_and_rejects_negative_weights(spark):
    plan = plan_mix(table(spark, DOCS[:5]), MixConfig({"absent": 1}, min_shards=1))
    assert collect_rows(plan.usage(), "target", "taken") == [(0, 0)] * 5
    with pytest.raises(ValueError, match="negative"):
        MixConfig([1, -1])
