"""Column-level data profiling for the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from orderlens.functions.text import digit_shape, normalize_code
from orderlens.operators.cleaning import (
    drop_null_keys,
    union_with_label,
    with_timestamp,
)
from orderlens.operators.joins import join_aggregated
from orderlens.sources.scratch import materialize


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its ``column_name`` and its ``value`` as a string."""
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    return string_df.unpivot([], df.columns, "column_name", "value")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, mode count and max string length.

    Structs are flattened into their fields. All columns share one scan and one shuffle.
    """
    flattened = df.select(
        *(
            f"{f.name}.*" if isinstance(f.dataType, StructType) else f.name
            for f in df.schema
        )
    )
    string_columns = [
        field.name for field in flattened.schema if field.dataType == StringType()
    ]
    value_counts = (
        _unpivot_columns(flattened)
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )
    # Ensure every column appears in the result, even if the table is empty.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(flattened.columns)).alias("column_name"), lit(0).alias("rows")
    )
    is_null = col("value").isNull()
    length = when(col("column_name").isin(string_columns), F.length("value"))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(is_null, col("rows")).otherwise(0)).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(col("rows"))).alias("top_count"),
            F.max(length).alias("max_length"),
        )
    )


def profile_timestamp_formats(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the timestamp formats in the feeds, with the number of valid values for each."""
    raw_timestamps = union_with_label(
        "column_name",
        data_criacao=items.select(col("data_criacao").alias("text")),
        data_processamento=payments.select(col("data_processamento").alias("text")),
    )
    return (
        with_timestamp(raw_timestamps, "text", "time")
        .groupBy("column_name", digit_shape("text").alias("shape"))
        .agg(
            count("*").alias("row_count"),
            count("time").alias("valid_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def profile_code_variants(
    items: DataFrame, payments: DataFrame, states: DataFrame
) -> DataFrame:
    """Map each raw state and payment method to its normalized code, and flag known states."""
    raw_values = union_with_label(
        "column_name",
        uf=items.select(col("uf").alias("raw_value")),
        forma_pagamento=payments.select(col("forma_pagamento").alias("raw_value")),
    )
    value_counts = (
        raw_values.groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
        .withColumn("code", normalize_code("raw_value"))
    )
    code_counts = value_counts.groupBy("column_name", "code").agg(
        F.sum("row_count").alias("code_count")
    )
    is_known_state = when(col("column_name") == "uf", col("uf").isNotNull()).alias(
        "known"
    )
    return (
        join_aggregated(
            value_counts, code_counts, ["column_name", "code"], null_is_key=True
        )
        .join(states, col("code") == col("uf"), "left")
        .select(
            "column_name",
            "raw_value",
            "code",
            "row_count",
            "code_count",
            is_known_state,
        )
    )


def find_product_variants(items: DataFrame) -> DataFrame:
    """Find product names that differ from the most frequent ``usual_name`` only in case or spacing.

    Product names are matched exactly, so variants split a product's sales in rankings.
    """
    name_counts = (
        drop_null_keys(items, "produto")
        .groupBy("produto")
        .agg(count("*").alias("line_count"))
    )
    normalized = materialize(name_counts).withColumn(
        "code", normalize_code(regexp_replace("produto", r"[ \t\xA0]+", " "))
    )
    canonical_name = F.min(struct(-col("line_count"), "produto"))["produto"]
    products = normalized.groupBy("code").agg(
        canonical_name.alias("usual_name"),
        F.sum("line_count").alias("product_line_count"),
    )
    variants = join_aggregated(normalized, products, ["code"]).filter(
        col("produto") != col("usual_name")
    )
    return variants.drop("code")


def find_heavy_hitters(df: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Find and count each column's values that occur in at least ``1 / inverse_support`` of rows.

    The first pass builds a frequent-items sketch per column, which may have false positives but no
    false negatives. The second counts only those candidates, so the long tail is never shuffled.
    """
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    sketches = string_df.freqItems(df.columns, support=1 / (2 * inverse_support)).toDF(
        *df.columns
    )
    # A sketch holds at most 2 * inverse_support values, which bounds the broadcast size.
    candidates = sketches.unpivot([], df.columns, "column_name", "values").select(
        "column_name", explode("values").alias("value")
    )
    return (
        _unpivot_columns(df)
        .join(broadcast(candidates), ["column_name", "value"], "left_semi")
        .groupBy("column_name", col("value").alias("key_value"))
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") * inverse_support >= df.agg(count("*")).scalar())
    )
