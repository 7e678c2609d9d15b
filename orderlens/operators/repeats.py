"""Aggregate duplicate rows into counts, and explode counts back into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct row, with partial aggregation before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def repartition_for_explode(df: DataFrame) -> DataFrame:
    """Distribute distinct rows across all shuffle partitions ahead of an explode.

    AQE would otherwise coalesce the partitions based on their small size before the explode.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *df.columns)


def repeat_rows(df: DataFrame, count_col: str, run_length: int = 20_000) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Large counts are split into runs of up to ``run_length`` rows, exploded by different tasks.
    """
    run_starts = sequence(lit(1), col(count_col), lit(run_length))
    length = least(col(count_col) - col("_first") + 1, lit(run_length)).cast("int")
    return (
        repartition_for_explode(df.withColumn("_first", explode(run_starts)))
        .withColumn("_copy", explode(array_repeat(lit(0), length)))
        .drop(count_col, "_first", "_copy")
    )
