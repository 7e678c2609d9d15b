"""Sorting, row numbering and ranking without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from orderlens.operators.joins import join_aggregated
from orderlens.sources.scratch import materialize

Ordering = Sequence[Column | str]


def sort_evenly(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort globally, letting a large group of tied rows span several partitions.

    Range partitioning never splits equal keys, so the input partition id is used as a tiebreaker.
    """
    return df.orderBy(*order_by, spark_partition_id())


def with_global_row_number(
    df: DataFrame, order_by: Ordering, output_col: str
) -> DataFrame:
    """Number all rows from 1 without gaps; tied rows get consecutive numbers.

    Each sorted partition numbers its rows locally, offset by the sizes of the preceding partitions.
    The sorted rows are materialized first so that both steps see the same partition boundaries.
    """
    sorted_df = materialize(
        sort_evenly(df, order_by).withColumns(
            {"_part": spark_partition_id(), "_stamp": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, which bounds both the window and the broadcast.
    rows_before = F.sum("_size").over(Window.orderBy("_part")) - col("_size")
    offsets = (
        sorted_df.groupBy("_part")
        .agg(count("*").alias("_size"), F.min("_stamp").alias("_first"))
        .select("_part", (rows_before - col("_first") + 1).alias("_shift"))
    )
    row_number = (col("_stamp") + col("_shift")).alias(output_col)
    return sorted_df.join(broadcast(offsets), "_part").select(row_number, *df.columns)


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the descending rank of ``value_col``, with gaps after ties and nulls last."""
    numbered = with_global_row_number(df, [desc(value_col)], output_col)
    ranks = numbered.groupBy(value_col).agg(F.min(output_col).alias(output_col))
    return join_aggregated(
        numbered.drop(output_col), ranks, [value_col], null_is_key=True
    )


def top_rows(df: DataFrame, order_by: Ordering, n: int, output_col: str) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).alias(output_col)
    return df.orderBy(*order_by).limit(n).select(row_number, "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    For ``n`` below ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark limits each task to
    ``n`` rows per group before the shuffle, so no task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)
