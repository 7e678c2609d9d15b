"""Tests comparing distributed operators with brute-force results on skewed and edge-case data."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    spark_partition_id,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from orderlens.operators.components import connected_components
from orderlens.operators.cooccurrence import Baskets
from orderlens.operators.intervals import match_points_to_intervals
from orderlens.operators.joins import join_salted, join_aggregated
from orderlens.operators.markov import compute_success_probabilities
from orderlens.operators.periods import may_overlap_days
from orderlens.operators.quantiles import exact_percentiles, value_histogram
from orderlens.operators.ranking import (
    with_global_row_number,
    rank_descending,
    sort_evenly,
    top_per_group,
)
from orderlens.operators.repeats import repeat_rows
from orderlens.operators.sequences import first_event_after, with_lead
from orderlens.operators.trailing import with_rolling_sums
from tests.event_log import recorded
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SECONDS_PER_DAY = 86_400


@pytest.fixture
def dice():
    return random.Random(11)


def generate_skewed_events(rng, num_samples):
    """Return distinct (key, epoch second) pairs, skewed to one key and clustered around midnight."""
    keys = [0, 0, 0, 1, 2, 3]
    offsets = [-2, -1, 0, 1, 2, 600, 3600, 40_000]
    return sorted(
        {
            (
                rng.choice(keys),
                rng.randrange(-9, 30, 2) * SECONDS_PER_DAY + rng.choice(offsets),
            )
            for _ in range(num_samples)
        }
    )


def create_timestamped_df(spark, rows, schema_suffix=""):
    df = spark.createDataFrame(rows, f"key long, second long{schema_suffix}")
    return df.withColumn("time", timestamp_seconds("second"))


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_join_aggregated_splits_skewed_key_across_tasks(spark, set_conf, capsys):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join_aggregated(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_join_aggregated_supports_null_safe_keys(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "key string")
    counts_df = df.groupBy("key").count()
    assert collect_rows(join_aggregated(df, counts_df, ["key"])) == [("a", 1)]
    null_safe_df = join_aggregated(df, counts_df, ["key"], null_is_key=True)
    assert_same_rows(collect_rows(null_safe_df), [("a", 1), (None, 2), (None, 2)])


def test_sort_evenly_spreads_duplicate_keys_across_partitions(spark):
    df = spark.range(40_000, numPartitions=8).select(
        (col("id") % 10 == 0).alias("value")
    )
    sorted_df = sort_evenly(df, ["value"]).withColumn("part", spark_partition_id())
    values, partition_ids = zip(*collect_rows(sorted_df))
    assert list(values) == sorted(values)
    assert max(Counter(partition_ids).values()) < 12_000


def test_global_row_number_and_descending_rank(spark, dice):
    values = [dice.choice([5, 5, None, dice.randrange(-50, 50)]) for _ in range(500)]
    df = spark.createDataFrame([(value,) for value in values], "value long")
    ascending = sorted(values, key=lambda value: -math.inf if value is None else value)
    assert_same_rows(
        collect_rows(with_global_row_number(df, ["value"], "n")),
        list(enumerate(ascending, 1)),
    )
    expected_ranks = [(value, ascending[::-1].index(value) + 1) for value in values]
    assert_same_rows(collect_rows(rank_descending(df, "value", "rank")), expected_ranks)


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_df = top_per_group(df, ["key"], ["id"], 2, "n")
    assert sorted(collect_rows(top_df)) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out


def test_repeat_rows_spreads_large_count_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("a", 1), (None, 10), ("hot", 1005)], "key string, n long"
    )
    repeated_df = repeat_rows(counts_df, "n", run_length=10)
    assert Counter(collect_rows(repeated_df)) == {
        ("a",): 1,
        (None,): 10,
        ("hot",): 1005,
    }
    assert get_max_partition_size(repeated_df) < 400


def test_exact_percentiles(spark, dice):
    def generate_value():
        large_value = 2**62 + len(rows)
        return dice.choice(
            [0, None, dice.randint(-9, 9), dice.randint(0, 10**6), large_value]
        )

    rows = [("single", 4)]
    for _ in range(2000):
        rows.append(
            (
                dice.choice(["hot", "hot", None, f"k{dice.randrange(40)}"]),
                generate_value(),
            )
        )
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    percentiles = {f"p{percentile}": percentile for percentile in (1, 50, 90, 99, 100)}
    expected = [
        (
            key,
            len(values),
            *(
                values[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in zip(groups, map(sorted, groups.values()))
    ]
    histogram = value_histogram(
        spark.createDataFrame(rows, "key string, v long"), ["key"], "v"
    )
    assert_same_rows(
        collect_rows(exact_percentiles(histogram, ["key"], "v", percentiles)), expected
    )


def test_with_lead_matches_brute_force(spark, dice):
    rows = [
        (*event, tiebreaker)
        for event in generate_skewed_events(dice, 300)
        for tiebreaker in range(dice.randint(1, 2))
    ]
    expected = [
        (*row, next_row[1:] if next_row[0] == row[0] else None)
        for row, next_row in zip(rows, [*rows[1:], (None,)])
    ]
    events_df = create_timestamped_df(spark, rows, ", tie long")
    result = with_lead(
        events_df, "key", "time", ["tie"], struct("second", "tie"), "next"
    )
    assert_same_rows(collect_rows(result.drop("time")), expected)


def test_first_event_after_matches_brute_force(spark, dice):
    events = generate_skewed_events(dice, 60)
    probes = [*generate_skewed_events(dice, 300), (99, 0)]

    def find_next_event(key, probe_ts):
        return min(
            ((ts,) for event_key, ts in events if event_key == key and ts > probe_ts),
            default=None,
        )

    expected = [(*probe, find_next_event(*probe)) for probe in probes]
    result = first_event_after(
        create_timestamped_df(spark, probes).drop("second"),
        create_timestamped_df(spark, events).select(
            "key", "time", struct("second").alias("event")
        ),
        "key",
    )
    assert_same_rows(
        collect_rows(result.select("key", unix_seconds("time"), "event")), expected
    )


def test_rolling_sums_match_brute_force(spark, dice):
    rows = [
        (*event, dice.randint(-5, 20)) for event in generate_skewed_events(dice, 400)
    ]
    window_sizes = [1, 600, 2 * SECONDS_PER_DAY, 4 * SECONDS_PER_DAY]

    def sum_window(key, end, size):
        return sum(
            value
            for row_key, ts, value in rows
            if row_key == key and end - size < ts <= end
        )

    sum_specs = {f"sum_{size}": ("value", size) for size in window_sizes}
    result = with_rolling_sums(
        create_timestamped_df(spark, rows, ", value long"), "key", "time", sum_specs
    )
    expected = [
        (*row, *(sum_window(*row[:2], size) for size in window_sizes)) for row in rows
    ]
    assert_same_rows(collect_rows(result.drop("time")), expected)


def test_connected_components_on_chain_star_and_random_edges(spark, dice):
    chain = dice.sample(range(-200, 200), 400)
    edges = [*zip(chain, chain[1:]), *((2**63 - 1, leaf) for leaf in range(1000, 1300))]
    edges += [
        (dice.randrange(2000, 2200), dice.randrange(2000, 2200)) for _ in range(90)
    ] * 2
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    ]
    edges_df = spark.createDataFrame(
        [*edges, (5000, 5000), (None, 1)], "a long, b long"
    )
    assert_same_rows(collect_rows(connected_components(edges_df, "a", "b")), expected)


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(1, 4), (2, 4), (3, 4), (3, 1), (3, 1000)]
)
def test_frequent_pairs_match_brute_force(spark, dice, min_baskets, tile_size):
    sizes = [60, 60, 45, 30, 9, 9, *(dice.randint(1, 5) for _ in range(80))]
    item_lists = [sorted(dice.sample(range(60), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in item_lists for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(item_lists)
        for item in basket
    ]
    duplicated_df = spark.createDataFrame(rows + rows[::3], "basket long, item long")
    baskets = Baskets(duplicated_df, tile_size)
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_same_rows(collect_rows(baskets.frequent_pairs(min_baskets)), expected)
    assert dict(collect_rows(baskets.item_counts())) == Counter(
        item for _, item in rows
    )
    assert baskets.count() == len(item_lists)


def test_frequent_pairs_counts_largest_baskets_without_enumerating_pairs(spark):
    # Enumerating all item pairs in these two baskets would produce ten billion rows.
    large_df = spark.range(200_000).select(col("id") % 2, floor(col("id") / 2))
    small_df = spark.createDataFrame(
        [(7, 5), (7, 99_999), (8, 5)], "basket long, item long"
    )
    assert collect_rows(Baskets(small_df.union(large_df)).frequent_pairs(3)) == [
        (5, 99_999, 3)
    ]


def test_success_probabilities_satisfy_markov_equations(spark):
    states = [("a", 1000, 300), ("b", 100, 0), ("loop", 10**6, 1), ("dead", 4, 0)]
    transitions = [("a", "a", 200), ("a", "b", 1), ("b", "a", 2), ("b", "dead", 50)]
    transitions += [("loop", "loop", 10**6 - 1)]
    result = compute_success_probabilities(
        spark.createDataFrame(states, "state string, visits long, successes long"),
        spark.createDataFrame(transitions, "state string, target string, moves long"),
    )
    probabilities = dict(collect_rows(result, "state", "chance"))
    assert probabilities["loop"] == 1 and probabilities["dead"] == 0
    for state, visits, successes in states:
        indirect_successes = sum(
            count * probabilities[target]
            for source, target, count in transitions
            if source == state
        )
        assert probabilities[state] == pytest.approx(
            (successes + indirect_successes) / visits, abs=1e-12
        )


def test_high_probability_cycle_converges_in_few_iterations(spark):
    states = [("a", 100, 1), ("b", 100, 0)]
    transitions = [("a", "b", 99), ("b", "a", 99)]
    with recorded(spark) as run:
        result = compute_success_probabilities(
            spark.createDataFrame(states, "state string, visits long, successes long"),
            spark.createDataFrame(
                transitions, "state string, target string, moves long"
            ),
        )
    probabilities = dict(collect_rows(result, "state", "chance"))
    assert probabilities == pytest.approx({"a": 100 / 199, "b": 99 / 199})
    assert sum("InsertInto" in plan for plan in run.plans) < 20


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(300).selectExpr(
        "nullif(if(id % 2 = 0, 1, id % 7), 3) AS key", "id"
    )
    lookup_df = spark.createDataFrame(
        zip([1, 2, None, 9], "abcd"), "key long, value string"
    )
    salted_df = join_salted(df, lookup_df, "key", ["id"], how)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(df.join(lookup_df, "key", how))
    )


def test_point_in_interval_join_matches_brute_force(spark, dice):
    starts = [dice.randint(-60, 60) for _ in range(150)]
    intervals = [
        (n % 2, start, start + dice.randint(-1, 31), n)
        for n, start in enumerate(starts)
    ]
    points = [(key, point) for key in range(3) for point in range(-70, 100)]
    labels_by_point = {
        (key, point): [
            label
            for interval_key, start, end, label in intervals
            if interval_key == key and start <= point <= end
        ]
        for key, point in points
    }
    result = match_points_to_intervals(
        spark.createDataFrame(points * 2, "key long, point long"),
        spark.createDataFrame(intervals, "key long, first long, last long, label long"),
        "key",
        longest=31,
    )
    expected = [
        (*point, len(labels), min(labels))
        for point, labels in labels_by_point.items()
        if labels
    ]
    assert_same_rows(collect_rows(result), expected)


def test_may_overlap_days_keeps_all_target_days_and_prunes_large_gaps(spark):
    target_days = {*range(-40, 40, 2), 500, 501, 900}
    days_df = spark.range(-50, 1000).withColumn(
        "time", timestamp_seconds(col("id") * SECONDS_PER_DAY + 5)
    )
    intervals_df = days_df.filter(col("id").isin(target_days)).select("time", "time")
    matched_days = {
        day
        for (day,) in collect_rows(
            days_df.filter(may_overlap_days(intervals_df, "time", "time")), "id"
        )
    }
    assert target_days <= matched_days <= target_days | set(range(-40, 40))
