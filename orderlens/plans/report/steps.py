"""Run each report step in isolation on full tables, to trace how rows are changed or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlens.functions.money import line_amount
from orderlens.functions.outcomes import fraud_score, fraud_label
from orderlens.functions.text import normalize_code
from orderlens.functions.times import REPORTING_YEAR
from orderlens.operators.cleaning import (
    resolve_column_name,
    drop_null_keys,
    union_with_label,
)
from orderlens.operators.orders import TIME_COLUMNS, normalize_lines, get_valid_lines
from orderlens.operators.payments import filter_outcome, select_payment_methods
from orderlens.plans.report.declined import build_report
from orderlens.schemas import ORDER_TOTAL_TYPE
from orderlens.sources.tables import Tables


def resolved_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and its source column for every current and legacy order line."""
    tables = Tables(spark, data_dir)

    def resolve_time(items: DataFrame) -> DataFrame:
        source_column = lit(resolve_column_name(items, TIME_COLUMNS)).alias(
            "time_column"
        )
        return normalize_lines(items).select(source_column, "id_pedido", "data_pedido")

    return union_with_label(
        "table_name",
        pedidos=resolve_time(tables.items),
        pedidos_legado=resolve_time(tables.legacy_items),
    )


def parsed_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each order line."""
    lines = normalize_lines(Tables(spark, data_dir).items)
    return lines.select("id_pedido", "data_criacao", "data_pedido")


def normalized_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalised value of every state and payment method."""
    tables = Tables(spark, data_dir)
    raw_values = union_with_label(
        "column_name",
        uf=tables.items.select("id_pedido", col("uf").alias("raw_value")),
        forma_pagamento=tables.payments.select(
            "id_pedido", col("forma_pagamento").alias("raw_value")
        ),
    )
    return raw_values.withColumn("code", normalize_code("raw_value"))


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact amount of each order line."""
    amount = line_amount(ORDER_TOTAL_TYPE).alias("valor_item")
    return Tables(spark, data_dir).items.select(
        "id_pedido", "valor_unitario", "quantidade", amount
    )


def rows_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with an order id and a valid timestamp, and payments with an order id."""
    tables = Tables(spark, data_dir)
    return union_with_label(
        "table_name",
        pedidos=get_valid_lines(tables.items).select("id_pedido", "data_pedido"),
        pagamentos=drop_null_keys(tables.payments, "id_pedido").select("id_pedido"),
    )


def lines_in_reporting_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with a timestamp in the reporting year."""
    lines = get_valid_lines(Tables(spark, data_dir).items, REPORTING_YEAR, keys=())
    return lines.select("id_pedido", "produto", "uf", "data_pedido")


def fraud_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's status with the fraud label and score from its nested assessment."""
    return Tables(spark, data_dir).payments.select(
        "id_pedido",
        "status",
        fraud_label().alias("fraude"),
        fraud_score().alias("score"),
    )


def legitimate_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declined payments that were classified as legitimate."""
    return filter_outcome(Tables(spark, data_dir).payments).drop("avaliacao_fraude")


def narrowed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two payment columns that the report needs."""
    return select_payment_methods(Tables(spark, data_dir).payments)


def matched_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order totals from all years to each of the order's legitimate declines."""
    tables = Tables(spark, data_dir)
    return build_report(tables.items, tables.payments, period=None)
