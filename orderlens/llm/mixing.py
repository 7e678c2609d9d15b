"""Mix sources by target weight into shards that are each a representative sample of the mix.

Each source is treated as a stream: its documents in seeded random order, repeated for as many
epochs as its target requires and split into blocks of roughly equal size. A hypergeometric tree
allocates each source's exact block quota across shards, each shard draws from a permutation of the
source's blocks, and documents are shuffled within each shard. Implemented entirely in Spark SQL.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    shiftright,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from orderlens.llm.columns import text_or_empty, extract_words
from orderlens.llm.groups import document_key, deduplicate_by_key, with_prefix_sums
from orderlens.llm.hypergeometric import split_quotas
from orderlens.sources.scratch import materialize

# The sources table is ranked in a single task and broadcast, so its size is limited.
MAX_SOURCES = 100_000

_BUCKET_BITS = 12

# A prime larger than any block count, so multiplying by it modulo the count permutes the blocks.
_STRIDE = 11_400_714_785_074_694_791


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how many words to sample from each source and how to shard the output.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence cycled over the sources in code-point order, nulls last. The total word budget is
    ``volume`` times the corpus word count. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    shard_blocks: int = 4096
    min_shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.volume < 0:
            raise ValueError(
                "weights are needed, and neither they nor the volume may be negative"
            )
        if (
            min(self.max_epochs, self.block_words, self.shard_blocks, self.min_shards)
            < 1
        ):
            raise ValueError(
                "epochs, block and shard sizes and min_shards must be at least 1"
            )

    def weight(self) -> Column:
        """Return each source's weight, looked up by ``source`` name or ``stream`` index."""
        if not isinstance(self.weights, Mapping):
            return lit([float(w) for w in self.weights])[
                col("stream") % len(self.weights)
            ]
        source_weights = self.weights.items()
        cases = (
            when(col("source").eqNullSafe(source), float(w))
            for source, w in source_weights
        )
        return coalesce(*cases, lit(0.0))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan without text. Documents are identified by ``key``, which holds ``doc_id``."""

    documents: DataFrame
    """Every document's ``key``, ``size``, ``source``, ``source_size`` and source's ``target``."""

    placements: DataFrame
    """One row each time a document is sampled: ``key``, ``epoch``, ``shard`` and sort ``order``."""

    n_shards: int

    def usage(self) -> DataFrame:
        """Return each document with its sampled word count (``taken``) and assigned ``shards``."""
        shards = sort_array(collect_list("shard")).alias("shards")
        doc_shards = self.documents.join(
            self.placements.groupBy("key").agg(shards), "key", "left"
        )
        doc_shards = doc_shards.withColumn("shards", coalesce("shards", array()))
        return doc_shards.withColumn("taken", col("size") * F.size("shards"))


def _key() -> Column:
    return document_key("source", "text")


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source with its ``stream`` index, ``source_size`` and ``target`` word count.

    Uses water-filling: sources are exhausted in order of size divided by weight. Each source gives
    a candidate rate in words per unit of weight, assuming that exactly the sources before it are
    exhausted. The actual rate is the maximum of these candidates.
    """
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    stream = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weighted_sources = sources.withColumn("stream", stream).withColumn(
        "weight", config.weight()
    )

    capacity = when(
        col("weight") > 0, col("source_size") * config.max_epochs
    ).otherwise(0)
    running_window = Window.orderBy(try_divide(capacity, "weight"), "stream")
    full_window = Window.partitionBy()
    budget = config.volume * F.sum("source_size").over(full_window) - (
        F.sum(capacity).over(running_window) - capacity
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    target = least(
        capacity, coalesce(F.max("rate").over(full_window), lit(0.0)) * col("weight")
    )
    source_rates = weighted_sources.withColumn(
        "rate", try_divide(budget, remaining_weight)
    )
    return materialize(
        source_rates.select("source", "stream", "source_size", target.alias("target"))
    )


def _assign_stream_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a block to each (document, epoch) whose midpoint is within its source's target."""
    hashed = documents.filter("size > 0").withColumn(
        "lot", xxhash64(lit(config.seed), "key")
    )
    bucketed = hashed.withColumn("slot", shiftright("lot", 64 - _BUCKET_BITS))
    doc_offsets = with_prefix_sums(
        bucketed, "stream", "slot", ["lot", "key"], {"before": col("size")}
    )
    start = col("epoch") * col("source_size") + col("before")
    return (
        doc_offsets.withColumn(
            "epoch", explode(expr("sequence(0, int(target / source_size))"))
        )
        .filter(start + col("size") / 2 <= col("target"))
        .select(
            "key", "stream", "epoch", floor(start / config.block_words).alias("block")
        )
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how often each document is sampled and into which shards, scanning the text once.

    Documents are never split, so a source deviates from its target by at most half a document, and
    sample counts within a source differ by at most one. The plan is deterministic for the same rows
    and seed, regardless of row order or partitioning.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never
    sampled. Rows are deduplicated on ``doc_id`` (including null), ``source`` and ``text``. Other
    columns are ignored, and empty input gives an empty plan.
    """
    size = F.size(extract_words(text_or_empty())).cast("long")
    doc_sizes = materialize(
        docs.select(_key().alias("key"), "source", size.alias("size")).distinct()
    )
    targets = _compute_source_targets(doc_sizes, config)
    target_lookup = broadcast(targets.withColumnRenamed("source", "name"))
    documents = doc_sizes.join(
        target_lookup, col("source").eqNullSafe(col("name"))
    ).drop("name")

    quotas = targets.select(
        "stream", ceil(col("target") / config.block_words).alias("count")
    )
    n_blocks = quotas.agg(F.sum("count")).first()[0] or 0
    n_shards = max(config.min_shards, -(-n_blocks // config.shard_blocks))
    permuted_expr = (
        f"bigint(CAST({_STRIDE} % quota AS decimal(18, 0)) * draw % quota) AS block"
    )
    blocks = (
        split_quotas(quotas, n_shards, config.seed)
        .join(broadcast(quotas.toDF("stream", "quota")), "stream")
        .withColumn("draw", explode(expr("sequence(first, first + count - 1)")))
        .selectExpr("int(shard) AS shard", "stream", permuted_expr)
    )

    order = xxhash64(lit(config.seed), "shard", "epoch", "key").alias("order")
    # Force a sort-merge join. Spark estimates the size of `blocks` from the tree's single root row
    # and would otherwise broadcast it at any scale.
    placements = _assign_stream_blocks(documents, config).join(
        blocks.hint("merge"), ["stream", "block"]
    )
    return MixPlan(
        documents.drop("stream"),
        placements.select("key", "epoch", "shard", order),
        n_shards,
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Apply ``plan_mix``, returning a row with all input columns each time a document is sampled.

    Each partition holds one shard in shuffled order, so writing produces one file per shard.
    """
    plan = plan_mix(docs, config)
    sampled_docs = deduplicate_by_key(docs, _key()).join(plan.placements, "key")
    shards = sampled_docs.repartitionById(plan.n_shards, "shard")
    return shards.sortWithinPartitions("order", "key").select("row.*")
