"""Product rankings and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    monotonically_increasing_id,
    when,
)

from orderlens.functions.money import sum_or_zero
from orderlens.functions.outcomes import LEGITIMATE_DECLINE
from orderlens.functions.times import REPORTING_YEAR, Period
from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.cooccurrence import Baskets
from orderlens.operators.joins import join_materialized
from orderlens.operators.orders import get_valid_lines
from orderlens.operators.payments import with_payment_flags
from orderlens.operators.ranking import rank_descending
from orderlens.sources.scratch import materialize


def rank_by_declined_value(
    items: DataFrame, payments: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Rank every product by the value of its lines in legitimately declined orders."""
    product_orders = (
        get_valid_lines(items, period)
        .groupBy("produto", "id_pedido")
        .agg(F.sum("valor_item").alias("value"))
    )
    order_count = count("*")
    declined_count = count_if("declined")
    product_stats = (
        with_payment_flags(
            product_orders, payments, declined=LEGITIMATE_DECLINE.matches()
        )
        .groupBy("produto")
        .agg(
            order_count.alias("order_count"),
            declined_count.alias("declined_orders"),
            (declined_count / order_count).alias("declined_share"),
            sum_or_zero(when(col("declined"), col("value"))).alias("declined_value"),
        )
    )
    return rank_descending(product_stats, "declined_value", "value_rank")


def find_product_pairs(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their lift.

    Products in fewer orders cannot meet the threshold and are not paired. The rest are encoded as
    numeric ids before pairing, because their names can be thousands of characters long.
    """
    lines = drop_null_keys(items, "id_pedido", "produto").filter(col("quantidade") > 0)
    order_products = materialize(lines.select("id_pedido", "produto").distinct())
    frequent_products = (
        order_products.groupBy("produto")
        .count()
        .filter(col("count") >= min_baskets)
        .drop("count")
    )
    # Ids are assigned in name order, which preserves the ordering within each pair.
    product_ids = materialize(
        frequent_products.orderBy("produto").withColumn(
            "item", monotonically_increasing_id()
        )
    )
    encoded = join_materialized(
        order_products, product_ids, "produto", ["id_pedido"], "left"
    )
    baskets = Baskets(
        materialize(encoded.select(col("id_pedido").alias("basket"), "item"))
    )
    product_counts = product_ids.join(baskets.item_counts(), "item")
    pairs = baskets.frequent_pairs(min_baskets)
    for side in "ab":
        pairs = pairs.join(
            product_counts.toDF(side, f"product_{side}", f"count_{side}"), side
        )
    scaled_pair_count = col("pair_count").cast("double") * baskets.count()
    lift = scaled_pair_count / (col("count_a").cast("double") * col("count_b"))
    return pairs.select(
        "product_a", "product_b", "pair_count", "count_a", "count_b", lift.alias("lift")
    )
