"""Row-level cleaning transformations shared by both feeds."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from orderlens.functions.times import Period, parse_timestamp


def resolve_column_name(df: DataFrame, candidates: Sequence[str]) -> str:
    """Return the first candidate column name present in the schema (case-sensitive)."""
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(
        f"expected one of the columns {list(candidates)}, found {df.columns}"
    )


def pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown through an expensive expression so filters reuse its result.

    Catalyst otherwise inlines the expression into every predicate that it pushes down.
    """
    return explode(array(expr))


def with_timestamp(df: DataFrame, source_col: str, output_col: str) -> DataFrame:
    """Add ``source_col`` as timestamp ``output_col``, casting temporal types and parsing others."""
    if isinstance(
        df.schema[source_col].dataType, (DateType, TimestampType, TimestampNTZType)
    ):
        return df.withColumn(output_col, col(source_col).cast("timestamp"))
    return df.withColumn(
        output_col, pushdown_barrier(parse_timestamp(col(source_col).cast("string")))
    )


def drop_null_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that push down to the scan."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def filter_period(df: DataFrame, time_col: str, period: Period) -> DataFrame:
    """Keep the rows whose ``time_col`` falls within ``period``."""
    return df.filter(period.contains(col(time_col)))


def union_with_label(label: str, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, tagging each with its keyword in first column ``label``."""
    labelled = (df.select(lit(name).alias(label), "*") for name, df in dfs.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
