"""Checks for order lines that would distort order totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from orderlens.functions.money import line_amount
from orderlens.operators.cleaning import drop_null_keys, union_with_label
from orderlens.operators.joins import join_materialized, join_aggregated
from orderlens.operators.membership import with_bloom_filter_flag
from orderlens.operators.orders import TOTAL_KEYS, get_valid_lines
from orderlens.operators.quantiles import exact_percentiles, value_histogram
from orderlens.operators.repeats import count_duplicates
from orderlens.sources.scratch import materialize


def find_split_orders(items: DataFrame) -> DataFrame:
    """Find orders whose lines differ in state or timestamp and are reported as partial totals."""
    partial_totals = materialize(
        get_valid_lines(items)
        .groupBy(*TOTAL_KEYS)
        .agg(F.sum("valor_item").alias("piece_value"))
    )
    # Few orders are split, so filter to them before the expensive distinct counts.
    split_ids = partial_totals.groupBy("id_pedido").count().filter(col("count") > 1)
    return (
        join_aggregated(partial_totals, split_ids, ["id_pedido"], "left_semi")
        .groupBy("id_pedido")
        .agg(
            count("*").alias("piece_count"),
            count_distinct(struct("uf")).alias("state_count"),
            count_distinct("data_pedido").alias("time_count"),
            F.min("data_pedido").alias("first_time"),
            F.max("data_pedido").alias("last_time"),
            F.sum("piece_value").alias("order_value"),
        )
    )


def find_duplicate_lines(items: DataFrame) -> DataFrame:
    """Return duplicate order lines with the value added by the extra copies."""
    duplicates = count_duplicates(items).filter(col("copies") > 1)
    return duplicates.withColumn("surplus_value", line_amount() * (col("copies") - 1))


def compare_systems(items: DataFrame, legacy_items: DataFrame) -> DataFrame:
    """Reconcile orders present in both systems, returning the lines whose counts differ.

    ``value_difference`` is the change in order value when current lines replace the legacy ones.
    """
    line_keys = ["id_pedido", "produto", "valor_unitario", "quantidade"]

    def count_system_lines(system: str) -> Column:
        return count_if(col("system") == system).alias(f"{system}_count")

    # Most current lines have no legacy order, so a Bloom filter drops them before any shuffle.
    current_items = with_bloom_filter_flag(
        items, legacy_items, "id_pedido", "_may_be_shared"
    )
    lines = union_with_label(
        "system",
        legacy=legacy_items.select(line_keys),
        current=current_items.filter("_may_be_shared").select(line_keys),
    )
    line_counts = materialize(
        drop_null_keys(lines, "id_pedido")
        .groupBy(*line_keys)
        .agg(count_system_lines("legacy"), count_system_lines("current"))
    )
    in_both = (F.max("legacy_count") > 0) & (F.max("current_count") > 0)
    shared_orders = (
        line_counts.groupBy("id_pedido").agg(in_both.alias("in_both")).filter("in_both")
    )
    count_diff = col("current_count") - col("legacy_count")
    mismatches = join_aggregated(
        line_counts.filter(count_diff != 0), shared_orders, ["id_pedido"], "left_semi"
    )
    return mismatches.withColumn("value_difference", line_amount() * count_diff)


def find_price_outliers(
    items: DataFrame, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Find lines priced at least ``factor`` times above or below their product's exact median.

    A dropped decimal comma multiplies a price by 100. Products with fewer than ``min_lines``
    priced lines have no reliable median and are skipped.
    """
    price = col("valor_unitario")
    median = col("median_price")
    priced_lines = drop_null_keys(items, "produto").filter(price > 0)
    histogram = materialize(
        value_histogram(priced_lines, ["produto"], "valor_unitario")
    )
    medians = exact_percentiles(
        histogram, ["produto"], "valor_unitario", {"median_price": 50}
    )
    reliable_medians = materialize(medians.filter(col("value_count") >= min_lines))
    return (
        join_materialized(priced_lines, reliable_medians, "produto", ["id_pedido"])
        .filter((price >= median * factor) | (price * factor <= median))
        .select("id_pedido", "produto", price, median)
    )
