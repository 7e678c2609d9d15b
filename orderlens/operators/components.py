"""Distributed connected components for graphs of any size.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). Long paths shrink geometrically, the edge count
never grows, and a node's neighbours are only aggregated to their minimum, never collected.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from orderlens.operators.joins import join_salted, join_aggregated
from orderlens.sources.parquet import write_parquet
from orderlens.sources.scratch import materialize, temporary_folder


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour.

    The join is salted because a contracting component's edges become skewed towards one ``low``.
    """
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_salted(edges, min_neighbours, "low", ["high"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = join_aggregated(edges, _min_neighbours(edges), ["high"])
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` linked to another, with its ``component`` labelled by minimum node."""
    edges = (
        raw_edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    with temporary_folder(raw_edges.sparkSession, "components") as checkpoint_dir:
        for iteration in itertools.count():
            edges = write_parquet(edges, f"{checkpoint_dir}/{iteration}")
            if _is_star_forest(edges):
                break
            edges = _small_star(_large_star(edges))
        leaves = edges.toDF("node", "component")
        roots = edges.select("low").distinct().select("low", "low")
        return materialize(leaves.union(roots))
