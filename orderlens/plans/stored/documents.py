"""Build nested order documents for support staff who follow up on declines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from orderlens.functions.money import line_amount
from orderlens.functions.outcomes import fraud_label
from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.joins import join_aggregated
from orderlens.operators.membership import with_bloom_filter_flag
from orderlens.operators.repeats import count_duplicates
from orderlens.sources.scratch import materialize

_LINE_FIELDS = ("produto", "valor_unitario", "quantidade")
_PAYMENT_FIELDS = (
    "data_processamento",
    "forma_pagamento",
    "valor_pagamento",
    "status",
    "fraude",
)


def _union_lines_and_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Union order lines and payment records, with ``is_line`` as the discriminator."""
    lines = items.select("id_pedido", lit(True).alias("is_line"), *_LINE_FIELDS)
    payment_rows = payments.withColumn("fraude", fraud_label()).select(
        "id_pedido", lit(False).alias("is_line"), *_PAYMENT_FIELDS
    )
    return drop_null_keys(
        lines.unionByName(payment_rows, allowMissingColumns=True), "id_pedido"
    )


def _collect_sorted_arrays() -> list[Column]:
    """Collect deduplicated elements into the ascending arrays ``order_lines`` and ``payments``."""
    is_line = col("is_line")
    line = when(is_line, struct(*_LINE_FIELDS, "copies"))
    payment = when(~is_line, struct(*_PAYMENT_FIELDS, "copies"))
    return [
        sort_array(collect_list(line)).alias("order_lines"),
        sort_array(collect_list(payment)).alias("payments"),
    ]


def _order_value() -> Column:
    return F.sum(line_amount() * col("copies")).alias("order_value")


def _aggregate_orders(elements: DataFrame) -> DataFrame:
    """Return the value and deduplicated elements of each order that has at least one line."""
    return (
        count_duplicates(elements)
        .groupBy("id_pedido")
        .agg(_order_value(), *_collect_sorted_arrays())
        .filter(size("order_lines") > 0)
    )


def _expand_copies(element: Column) -> Column:
    return array_repeat(element.dropFields("copies"), element["copies"].cast("int"))


def build_documents(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per order with its value, all its lines and all its payment records.

    Elements are deduplicated for the shuffle and sort, and expanded only in the output row. That
    row must still fit in one task's memory. Use ``build_pages`` if it might not.
    """
    arrays = {
        name: flatten(transform(name, _expand_copies))
        for name in ("order_lines", "payments")
    }
    return _aggregate_orders(_union_lines_and_payments(items, payments)).withColumns(
        arrays
    )


def _build_distributed_pages(elements: DataFrame, page_size: int) -> DataFrame:
    """Paginate orders of any size without collecting a whole order in one task."""
    deduplicated = materialize(count_duplicates(elements))
    orders = (
        deduplicated.groupBy("id_pedido")
        .agg(
            ceil(count("*") / page_size).alias("page_count"),
            _order_value(),
            bool_or("is_line").alias("has_line"),
        )
        .filter("has_line")
    )
    page = (pmod(xxhash64(*elements.columns), "page_count") + 1).alias("page")
    return (
        join_aggregated(deduplicated, orders, ["id_pedido"])
        .groupBy("id_pedido", page, "page_count", "order_value")
        .agg(*_collect_sorted_arrays())
    )


def build_pages(
    items: DataFrame, payments: DataFrame, page_size: int = 100
) -> DataFrame:
    """Return the same data as ``build_documents``, in pages of up to about ``page_size`` elements.

    Elements are deduplicated, with their count in ``copies``. A large order's elements are
    hash-partitioned across its pages, so that no task holds the whole order. Nearly all orders
    are known to fit on one page and need only a single shuffle.
    """
    elements = _union_lines_and_payments(items, payments)
    # Count by hash to avoid shuffling the ids. A collision can only overestimate an order's size.
    hashed = elements.withColumn("_order", xxhash64("id_pedido"))
    large_orders = hashed.groupBy("_order").count().filter(col("count") > page_size)
    flagged = with_bloom_filter_flag(
        hashed, materialize(large_orders), "_order", "_may_be_long"
    )
    small_order_rows = flagged.filter(~col("_may_be_long")).select(elements.columns)
    remaining_rows = flagged.filter("_may_be_long").select(elements.columns)
    page_columns = dict.fromkeys(("page", "page_count"), lit(1))
    single_page_orders = _aggregate_orders(
        small_order_rows.repartition("id_pedido")
    ).withColumns(page_columns)
    return _build_distributed_pages(remaining_rows, page_size).unionByName(
        single_page_orders
    )


def export_documents(documents: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the documents as JSON Lines, then read them back."""
    documents.write.json(path, mode="overwrite", ignoreNullFields=False)
    return documents.sparkSession.read.json(path, documents.schema, mode="FAILFAST")
