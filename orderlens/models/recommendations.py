"""Product recommendations using item-based collaborative filtering on co-purchases.

A product's score for a customer is its popularity plus its mean *affinity* with the customer's
purchases. Affinities are shrunk towards zero, which makes them sparse. All other products rank by
popularity alone, so each customer's exact top N can be computed without a cross join of customers
and products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlens.functions.times import Period
from orderlens.operators.cleaning import union_with_label
from orderlens.operators.joins import join_materialized
from orderlens.operators.orders import get_valid_lines
from orderlens.operators.ranking import with_global_row_number, top_per_group
from orderlens.sources.scratch import materialize

# Weight of the popularity prior, as a pseudo-count of a product's buyers.
_PRIOR_BUYERS = 20

# Subtracted from each affinity to remove noise. A product's affinities sum to less than 1, so few
# remain positive.
_SHRINKAGE = 0.002

_PURCHASES_PER_BUCKET = 32

# Target number of purchases per scoring task, so that the customers' scores fit in memory.
_PURCHASES_PER_TASK = 10_000

# Maximum number of candidates to broadcast (about 40 bytes each), taken from bestsellers' profiles.
_BROADCAST_OFFERS = 1_000_000


def _compute_affinities(bought: DataFrame, products: DataFrame) -> DataFrame:
    """Compute how far ``other``'s share of a ``product``'s co-purchases exceeds its popularity.

    Each customer's purchases are hashed into buckets of bounded size, and each purchase splits a
    weight of 1 over the rest of its bucket. This keeps the cost linear even for very large accounts.
    """
    bucket_id = pmod(
        xxhash64("id_cliente", "product"), ceil(col("n") / _PURCHASES_PER_BUCKET)
    )
    buckets = bought.groupBy("id_cliente", bucket_id).agg(
        collect_list("product").alias("hand")
    )
    pair_weights = materialize(
        buckets.select(explode("hand").alias("product"), "hand")
        .withColumn("other", explode(array_remove("hand", col("product"))))
        .groupBy("product", "other")
        .agg(F.sum(1 / (F.size("hand") - 1)).alias("votes"))
    )
    product_totals = materialize(
        pair_weights.groupBy("product").agg(F.sum("votes").alias("voters"))
    )
    baseline_popularity = products.select(col("product").alias("other"), "popularity")
    pairs_with_totals = join_materialized(
        pair_weights, product_totals, "product", ["other"]
    )
    excess_weight = col("votes") - col("voters") * col("popularity")
    affinity = excess_weight / (col("voters") + _PRIOR_BUYERS) - _SHRINKAGE
    return (
        join_materialized(pairs_with_totals, baseline_popularity, "other", ["product"])
        .select("product", "other", "popularity", affinity.alias("affinity"))
        .filter("affinity > 0")
    )


def _build_product_profiles(bought: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's ``popularity`` and the candidates (``offers``) for its buyers.

    Each product lists itself with an affinity of -inf, so it is never recommended to its buyers.
    """
    self_exclusions = products.select(
        "product", "product", "popularity", lit(float("-inf"))
    )
    own_popularity = when(col("other") == col("product"), col("popularity"))
    return (
        _compute_affinities(bought, products)
        .union(self_exclusions)
        .groupBy("product")
        .agg(
            F.max(own_popularity).alias("popularity"),
            collect_list(struct("other", "popularity", "affinity")).alias("offers"),
        )
    )


def _find_broadcast_cutoff(profiles: DataFrame) -> int:
    """Return the largest power of two N whose top N profiles fit the broadcast limit, or 0."""
    cutoffs = [2**power for power in range(_BROADCAST_OFFERS.bit_length())]
    size_exprs = (
        when(col("product") <= cutoff, F.size("offers")) for cutoff in cutoffs
    )
    sizes = profiles.agg(*map(F.sum, size_exprs)).first()
    valid_cutoffs = (
        cutoff
        for cutoff, size in zip(cutoffs, sizes)
        if (size or 0) <= _BROADCAST_OFFERS
    )
    return max(valid_cutoffs, default=0)


def _generate_candidates(
    seeds: DataFrame, profiles: DataFrame, last: int, tasks: int | None
) -> DataFrame:
    """Return the ``offers`` of each purchased seed product, and each popular seed as its own offer.

    If ``tasks`` is set, repartition by customer into that many partitions. Profiles ranked up to
    ``last`` are broadcast-joined afterwards, so only the offers of long-tail products are shuffled.
    """
    self_offer = struct(
        col("product").alias("other"), "popularity", lit(0.0).alias("affinity")
    )
    offers = when(col("kind") == "bought", col("offers")).otherwise(array(self_offer))
    is_long_tail = col("product") > last
    long_tail = join_materialized(
        seeds.filter(is_long_tail),
        profiles.filter(is_long_tail),
        "product",
        ["id_cliente"],
    )
    long_tail_offers = long_tail.select(*seeds.columns, offers.alias("carried"))
    combined = seeds.filter(~is_long_tail).unionByName(
        long_tail_offers, allowMissingColumns=True
    )
    partitioned = combined.repartition(tasks, "id_cliente") if tasks else combined
    joined = partitioned.join(
        broadcast(profiles.filter(~is_long_tail)), "product", "left"
    )
    return joined.select("id_cliente", "n", coalesce("carried", offers).alias("offers"))


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Select each customer's top ``count`` unpurchased products by popularity plus mean affinity."""
    scored = (
        candidates.select("id_cliente", "n", inline("offers"))
        .groupBy("id_cliente", col("other").alias("product"), "popularity")
        .agg(F.sum(col("affinity") / col("n")).alias("affinity"))
        .filter("affinity >= 0")
    )
    sort_keys = [(col("popularity") + col("affinity")).desc(), "product"]
    top_candidates = top_per_group(
        scored, ["id_cliente"], sort_keys, count, "suggestion_rank"
    )
    return top_candidates.select("id_cliente", "suggestion_rank", "product")


def recommend(items: DataFrame, before: date, count: int = 10) -> DataFrame:
    """Recommend ``count`` unpurchased products per customer, using purchases before a cutoff date.

    A customer gets fewer only if too few other products had been sold by that date.
    """
    keys = ["id_cliente", "produto"]
    lines = get_valid_lines(
        items.filter(col("quantidade") > 0), Period.before(before), keys
    )
    purchases = materialize(lines.select(keys).distinct())
    n_purchases = purchases.count()
    popularity = (F.count("*") / max(n_purchases, 1)).alias("popularity")
    products = materialize(
        with_global_row_number(
            purchases.groupBy("produto").agg(popularity),
            [desc("popularity"), "produto"],
            "product",
        )
    )
    customers = materialize(
        purchases.groupBy("id_cliente").agg(F.count("*").alias("n"))
    )
    indexed_purchases = join_materialized(
        purchases, products, "produto", ["id_cliente"]
    )
    bought = materialize(
        join_materialized(
            indexed_purchases.select("id_cliente", "product"),
            customers,
            "id_cliente",
            ["product"],
        )
    )

    profiles = materialize(_build_product_profiles(bought, products))
    # Product ids are popularity ranks. A customer has bought n, so the top n + count are enough.
    popular_seeds = customers.withColumn(
        "product", explode(sequence(lit(1), col("n") + count))
    )
    seeds = union_with_label("kind", bought=bought, leading=popular_seeds)

    # Explode the arrays after partitioning by customer to avoid shuffling individual candidates.
    # Only accounts too large for one task are aggregated across multiple tasks.
    fits_one_task = col("n") <= _PURCHASES_PER_TASK
    broadcast_cutoff = _find_broadcast_cutoff(profiles)
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_purchases // _PURCHASES_PER_TASK, parallelism)
    regular_candidates = _generate_candidates(
        seeds.filter(fits_one_task), profiles, broadcast_cutoff, n_partitions
    )
    skewed_candidates = _generate_candidates(
        seeds.filter(~fits_one_task), profiles, broadcast_cutoff, tasks=None
    )
    top_candidates = materialize(
        _select_top_candidates(regular_candidates, count).union(
            _select_top_candidates(skewed_candidates, count)
        )
    )
    recommendations = join_materialized(
        top_candidates, products, "product", ["id_cliente"]
    )
    return recommendations.select("id_cliente", "suggestion_rank", "produto")
