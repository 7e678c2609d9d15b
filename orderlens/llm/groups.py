"""Document keys, deduplication and prefix sums for heavily skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_json, xxhash64

from orderlens.operators.ranking import top_per_group


def with_prefix_sums(
    df: DataFrame,
    key: str,
    bucket: str,
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``values`` with its exclusive prefix sum within ``key``.

    Rows are ordered by ``bucket``, then by ``order_by``. Each window partition holds either one
    bucket's rows or one key's bucket totals, so a skewed key is spread across tasks. The key and
    bucket columns must not be null.
    """

    def exclusive_sum(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    offset_cols = {name: f"_carried_{name}" for name in values}
    totals = df.groupBy(key, bucket).agg(
        *(F.sum(values[n]).alias(offset_cols[n]) for n in values)
    )
    offsets = totals.withColumns(
        {c: exclusive_sum(col(c), [key], [bucket]) for c in offset_cols.values()}
    )
    prefix_sums = {
        n: col(offset_cols[n]) + exclusive_sum(values[n], [key, bucket], order_by)
        for n in values
    }
    return (
        df.join(offsets, [key, bucket])
        .withColumns(prefix_sums)
        .drop(*offset_cols.values())
    )


def document_key(*content_cols: str) -> Column:
    """Build a composite key from ``doc_id`` and a content hash, since ids may repeat or be null.

    The key itself is never null, so it is safe to use as a join key.
    """
    null_flags = [isnull(column) for column in content_cols]
    return struct("doc_id", xxhash64(*content_cols, *null_flags).alias("content"))


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one row per ``key``, with the original columns packed into the ``row`` struct.

    Duplicates are dropped before the shuffle. Which row is kept does not depend on partitioning.
    """
    # Materialized keys have nullable fields. Match that schema here, since a cast in the join
    # would add a shuffle.
    nullable_key = key.cast(docs.select(key).dtypes[0][1])
    packed = docs.select(nullable_key.alias("key"), struct("*").alias("row"))
    tiebreaker = to_json(col("row").dropFields("text"))
    return top_per_group(packed, ["key"], [tiebreaker], 1, "place").drop("place")
