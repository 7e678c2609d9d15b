"""Point-in-interval aggregation without a range join.

As in a segment tree, each interval decomposes into a few aligned blocks with power-of-two lengths,
and a point falls in one block of each length. Intervals are pre-aggregated by block before the
join to points, so a hot key with many of both costs no more per row than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, isnotnull, lit


def match_points_to_intervals(
    points: DataFrame, intervals: DataFrame, key: str, longest: int
) -> DataFrame:
    """Return the ``count`` and minimum ``label`` of covering intervals per ``key`` and ``point``.

    An interval has a ``key``, a ``label`` and inclusive integer bounds ``first`` and ``last``,
    which are at most ``longest`` apart. Unmatched points are omitted.
    """
    levels = explode(lit(list(range((longest + 1).bit_length())))).alias("level")
    # Of the blocks contained in an interval, only a boundary block can lack its sibling.
    block_ranges = intervals.select("*", levels).withColumns(
        {
            "low": expr("-shiftright(-first, level)"),
            "high": expr("shiftright(last + 1, level)"),
        }
    )
    boundary_blocks = expr(
        "array(if(low % 2 != 0, low, NULL), if(high % 2 != 0, high - 1, NULL))"
    )
    blocks = (
        block_ranges.filter("low < high")
        .withColumn("block", explode(boundary_blocks))
        .filter(isnotnull("block"))
        .groupBy(key, "level", "block")
        .agg(count("*").alias("count"), F.min("label").alias("label"))
    )
    probes = points.select(key, "point").distinct().select("*", levels)
    return (
        probes.withColumn("block", expr("shiftright(point, level)"))
        .join(blocks, [key, "level", "block"])
        .groupBy(key, "point")
        .agg(F.sum("count").alias("count"), F.min("label").alias("label"))
    )
