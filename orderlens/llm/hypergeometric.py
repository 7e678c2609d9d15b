"""Allocate exact block quotas to shards using a tree of multivariate hypergeometric draws.

The result has the same distribution as randomly permuting all blocks and splitting them into equal
shards, but only counts are moved. Each tree node splits its shards in half and samples the left
half's blocks from its own, without replacement. Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from orderlens.llm.columns import let

# Outcomes over this many standard deviations from the mean have probability below double precision.
_MAX_STDDEVS = 10
_LEVELS_PER_SHUFFLE = 4


def _uniform(*seeds: Column) -> Column:
    return shiftrightunsigned(xxhash64(*seeds), 11) / 2.0**53


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items drawn without replacement.

    Uses weighted reservoir sampling over the outcomes in ascending order: each replaces the current
    choice according to its share of the cumulative probability. This takes time proportional to the
    standard deviation and needs no factorials.
    """

    def sample(params: Column) -> Column:
        total, n_good, n_draws = (params[name] for name in ("total", "good", "taken"))
        mean = n_draws * (n_good / greatest(total, lit(1)))
        max_deviation = _MAX_STDDEVS * (
            sqrt(mean * (1 - n_good / greatest(total, lit(1)))) + 1
        )
        lower_bound = greatest(
            lit(0), n_draws + n_good - total, floor(mean - max_deviation)
        )
        upper_bound = least(n_good, n_draws, ceil(mean + max_deviation))

        def update_reservoir(state: Column, k: Column) -> Column:
            choice = when(_uniform(params["seed"], k) < state["share"], k).otherwise(
                state["choice"]
            )
            pmf_ratio = (
                (n_good - k)
                / (k + 1)
                * (n_draws - k)
                / (total - n_good - n_draws + k + 1)
            )
            odds = state["share"] * pmf_ratio
            return struct((1 - 1 / (1 + odds)).alias("share"), choice.alias("choice"))

        initial_state = struct(lit(1.0), lower_bound).cast(
            "struct<share:double,choice:bigint>"
        )
        return aggregate(
            sequence(lower_bound, upper_bound), initial_state, update_reservoir
        )["choice"]

    params = struct(population, successes, draws, seed)
    return let(
        params.cast("struct<total:bigint,good:bigint,taken:bigint,seed:bigint>"), sample
    )


def _sample_left_counts(seed: int) -> Column:
    """Sample how many blocks from each of a node's quotas go to the left half of its shards."""

    def sample_quota(state: Column, quota: Column) -> Column:
        def update_state(count: Column) -> Column:
            return struct(
                (state["remaining"] - quota["count"]).alias("remaining"),
                (state["room"] - count).alias("room"),
                concat(state["counts"], array(count)).alias("counts"),
            )

        quota_seed = xxhash64(lit(seed), "shard", "n_shards", quota["stream"])
        sampled_count = sample_hypergeometric(
            state["remaining"], quota["count"], state["room"], quota_seed
        )
        return let(sampled_count, update_state)

    left_capacity = expr(
        "(CAST(n_blocks AS decimal(19, 0)) * (n_shards div 2)) div n_shards"
    )
    initial_state = struct("n_blocks", left_capacity, array())
    initial_state = initial_state.cast(
        "struct<remaining:bigint,room:bigint,counts:array<bigint>>"
    )
    return aggregate("quotas", initial_state, sample_quota)["counts"]


def _split_node() -> Column:
    def make_quota(stream: Column, first: Column, count: Column) -> Column:
        return struct(
            stream.alias("stream"), first.alias("first"), count.alias("count")
        )

    def make_node(shard: Column, n_shards: Column, quotas: Column) -> Column:
        nonempty = F.filter(quotas, lambda quota: quota["count"] > 0)
        return struct(
            shard.alias("shard"), n_shards.alias("n_shards"), nonempty.alias("quotas")
        )

    n_left = expr("n_shards div 2")
    left = zip_with(
        "quotas", "left", lambda q, n: make_quota(q["stream"], q["first"], n)
    )
    right = zip_with(
        "quotas",
        "left",
        lambda q, n: make_quota(q["stream"], q["first"] + n, q["count"] - n),
    )
    return array(
        make_node(col("shard"), n_left, left),
        make_node(col("shard") + n_left, col("n_shards") - n_left, right),
    )


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign each ``shard`` a range of ``count`` draws per ``stream``, starting at ``first``.

    ``quotas`` has one row per ``stream`` with its block ``count``. The caller must limit the number
    of streams, since the root node holds them all in one row. A stream's ranges are disjoint and
    cover its quota exactly, and shard totals differ by at most one.
    """
    quota = struct("stream", lit(0).cast("long").alias("first"), "count")
    root = quotas.filter("count > 0").agg(
        sort_array(collect_list(quota)).alias("quotas")
    )
    nodes = root.withColumns(
        {"shard": lit(0).cast("long"), "n_shards": lit(n_shards).cast("long")}
    )
    n_blocks = expr("aggregate(quotas, 0L, (total, quota) -> total + quota.count)")
    left_counts = _sample_left_counts(seed)
    children = _split_node()
    for level in range(1, (n_shards - 1).bit_length() + 1):
        sampled = nodes.withColumn("n_blocks", n_blocks).withColumn("left", left_counts)
        nodes = sampled.select(inline(children)).filter("n_shards > 0")
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(2**level, "shard")
    return nodes.select("shard", inline("quotas"))
