"""Exact co-occurrence counts for item pairs that meet a minimum support.

Pair generation is quadratic in basket size, so large baskets are split into tiles across tasks,
and the very largest skip pair generation. The latter is prefix filtering (Chaudhuri et al., "A
Primitive Operator for Similarity Joins in Data Cleaning", ICDE 2006): if each item defers its
k - 1 largest baskets, two items that share k baskets still co-occur in one that neither deferred.
The deferred baskets are then checked only for those candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from orderlens.operators.joins import join_aggregated
from orderlens.operators.ranking import top_per_group
from orderlens.operators.repeats import repartition_for_explode
from orderlens.sources.scratch import materialize

_ENTRY_COLUMNS = ["basket", "item"]


def _build_diagonal_tiles(item_lists: DataFrame) -> DataFrame:
    """Pair each ``items`` array with itself, giving a tile that contains each item pair twice."""
    return item_lists.select(
        "items", col("items").alias("others"), lit(True).alias("mirrored")
    )


def _build_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Split baskets into chunks of about ``tile_size`` items and build a tile per chunk pair."""
    chunks = (
        entries.withColumn("chunks", ceil(col("size") / tile_size)).groupBy(
            "basket", "chunks", pmod(xxhash64("item"), "chunks").alias("chunk")
        )
        # Tiles are hash-partitioned on their arrays, which must be deterministic across retries.
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    later_chunk = explode(sequence(col("chunk") + 1, col("chunks") - 1))
    off_diagonal = (
        chunks.filter(col("chunk") < col("chunks") - 1)
        .select("basket", later_chunk.alias("chunk"), col("items").alias("others"))
        .join(chunks.filter(col("chunk") > 0), ["basket", "chunk"])
    )
    return _build_diagonal_tiles(chunks).union(
        repartition_for_explode(off_diagonal).select("items", "others", lit(False))
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    return (
        tiles.withColumn("one", explode("items"))
        .withColumn("other", explode("others"))
        .filter(~col("mirrored") | (col("one") < col("other")))
        .groupBy(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
        .agg(F.count("*").alias("pair_count"))
    )


def _add_deferred_counts(
    pairs: DataFrame, deferred: DataFrame, entries: DataFrame
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were deferred by either."""

    def find_deferred_baskets(item_col: str, other_col: str) -> DataFrame:
        baskets = pairs.join(deferred.withColumnRenamed("item", item_col), item_col)
        other_entries = entries.withColumnRenamed("item", other_col)
        return baskets.join(other_entries, ["basket", other_col], "left_semi").select(
            "a", "b", "basket"
        )

    increments = (
        find_deferred_baskets("a", "b")
        .union(find_deferred_baskets("b", "a"))
        .distinct()
        .select("a", "b", lit(1))
    )
    return (
        pairs.union(increments)
        .groupBy("a", "b")
        .agg(F.sum("pair_count").alias("pair_count"))
    )


class Baskets:
    """Baskets materialized once from (``basket``, ``item``) entries, which may have duplicates.

    A basket of at most ``tile_size`` entries is collected into one array. The few larger ones keep
    one row per item, so no task has to hold a whole basket. A null item only contributes its
    basket to the basket count.
    """

    def __init__(self, entries: DataFrame, tile_size: int = 1000) -> None:
        self._tile_size = tile_size
        self._large_ids = materialize(
            entries.groupBy("basket")
            .count()
            .filter(col("count") > tile_size)
            .drop("count")
        )
        self._small = materialize(
            entries.join(self._large_ids, "basket", "left_anti")
            .groupBy("basket")
            .agg(collect_set("item").alias("items"))
            .drop("basket")
        )
        large_entries = (
            entries.join(self._large_ids, "basket", "left_semi").dropna().distinct()
        )
        with_size = join_aggregated(
            large_entries,
            large_entries.groupBy("basket").agg(F.count("*").alias("size")),
            ["basket"],
        )
        self._has_large = not self._large_ids.isEmpty()
        self._large = (
            materialize(with_size) if self._has_large else with_size.filter(lit(False))
        )

    def count(self) -> int:
        """Return the number of baskets."""
        return self._small.unionByName(
            self._large_ids, allowMissingColumns=True
        ).count()

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the ``count`` of baskets that contain it."""
        small_basket_items = self._small.select(explode("items").alias("item"))
        return (
            small_basket_items.union(self._large.select("item")).groupBy("item").count()
        )

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return pairs ``a`` < ``b`` sharing at least ``min_support`` baskets (``pair_count``)."""
        large_entries = self._large
        tiles = _build_diagonal_tiles(self._small)
        if self._has_large and min_support > 1:
            by_size = [desc("size"), "basket"]
            largest = top_per_group(
                large_entries, ["item"], by_size, min_support - 1, "place"
            )
            deferred = materialize(largest.select(*_ENTRY_COLUMNS))
            prefix_entries = large_entries.join(deferred, _ENTRY_COLUMNS, "left_anti")
            candidates = materialize(
                _count_pairs(tiles.union(_build_tiles(prefix_entries, self._tile_size)))
            )
            pairs = _add_deferred_counts(candidates, deferred, large_entries)
        else:
            pairs = _count_pairs(
                tiles.union(_build_tiles(large_entries, self._tile_size))
            )
        return pairs.filter(col("pair_count") >= min_support)
