"""Data erasure for customers who have not ordered within the retention period."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from orderlens.functions.money import line_amount, sum_or_zero
from orderlens.functions.times import month_start, parse_timestamp
from orderlens.operators.cleaning import union_with_label
from orderlens.operators.joins import ROW_INDEX_COLUMN, join_materialized
from orderlens.session import run_concurrently
from orderlens.sources.month_tables import (
    MONTH_COLUMN,
    MonthTable,
    in_months,
    collect_months,
)
from orderlens.sources.scratch import materialize, staged

_LINE_TABLES = ("pedidos", "pedidos_legado")


def derive_partition_month(rows: DataFrame) -> Column:
    """Return the partition month of a raw line or payment, or null if it has no valid timestamp."""
    if "data_pedido" in rows.columns:
        return month_start("data_pedido")
    timestamp_col = (
        "data_criacao" if "data_criacao" in rows.columns else "data_processamento"
    )
    return month_start(parse_timestamp(col(timestamp_col)))


def _find_orders_to_erase(
    candidate_lines: DataFrame, recent_lines: DataFrame, inactive_ids: DataFrame
) -> DataFrame:
    """Return orders with no recent lines whose candidate lines all belong to inactive customers."""
    order_customers = candidate_lines.select("id_pedido", "id_cliente").distinct()
    flagged_customers = inactive_ids.withColumn("goes", lit(True))
    return (
        join_materialized(
            order_customers, flagged_customers, "id_cliente", ["id_pedido"], "left"
        )
        .unionByName(recent_lines.select("id_pedido"), allowMissingColumns=True)
        .groupBy("id_pedido")
        .agg((count("goes") == count("*")).alias("goes"))
        .filter("goes")
        .drop("goes")
    )


def _find_months_with_keys(rows: DataFrame, doomed: DataFrame) -> set[date | None]:
    """Return the month partitions containing a key from the single-column ``doomed`` DataFrame."""
    (join_key,) = doomed.columns
    return collect_months(
        rows.select(MONTH_COLUMN, join_key)
        .distinct()
        .join(doomed, join_key, "left_semi")
    )


def _delete_matching_rows(
    table: MonthTable, rows: DataFrame, doomed: DataFrame, months: set[date | None]
) -> None:
    """Delete the rows in ``months`` whose key is in the single-column ``doomed`` DataFrame."""
    (join_key,) = doomed.columns
    affected_df = rows.filter(in_months(months))
    table.rewrite(
        months,
        join_materialized(
            affected_df, doomed, join_key, [ROW_INDEX_COLUMN], "left_anti"
        ),
    )


def erase_inactive_customer_data(
    items: MonthTable,
    legacy_items: MonthTable,
    payments: MonthTable,
    active_since: date,
) -> DataFrame:
    """Erase customers whose latest dated line is before ``active_since``, the first day of a month.

    Deletes all their order lines, plus the payments of orders with no remaining lines. Unaffected
    partitions are not rewritten. Returns the kept and erased row counts per table and month.

    Payments are deleted first, then undated lines, then dated lines. An interrupted run can
    therefore derive the pending deletes from the remaining data, without a log of erased IDs.
    """
    if active_since.day != 1:
        raise ValueError("the retention period must begin with a month")
    tables = {"pedidos": items, "pedidos_legado": legacy_items, "pagamentos": payments}
    for table in tables.values():
        table.finish()
    original_dfs = {name: table.read() for name, table in tables.items()}
    lines = union_with_label(
        "table_name", **{name: original_dfs[name] for name in _LINE_TABLES}
    )
    # Only undated lines and lines before the cutoff can belong to an inactive customer.
    is_candidate = isnull(MONTH_COLUMN) | (col(MONTH_COLUMN) < active_since)
    candidate_lines = lines.filter(is_candidate)
    recent_lines = lines.filter(~is_candidate)
    last_activity = (
        lines.groupBy("id_cliente")
        .agg(F.max(MONTH_COLUMN).alias(MONTH_COLUMN))
        .dropna()
    )
    with (
        staged(
            last_activity.filter(col(MONTH_COLUMN) < active_since).drop(MONTH_COLUMN)
        ) as inactive_ids,
        staged(
            _find_orders_to_erase(candidate_lines, recent_lines, inactive_ids)
        ) as orders_to_erase,
    ):
        months = {
            "pagamentos": _find_months_with_keys(
                original_dfs["pagamentos"], orders_to_erase
            )
        }
        for name in _LINE_TABLES:
            months[name] = _find_months_with_keys(
                original_dfs[name].filter(is_candidate), inactive_ids
            )
        # Only affected partitions need a pre-delete row count; the others are counted afterwards.
        affected_dfs = {
            name: df.filter(in_months(months[name]))
            for name, df in original_dfs.items()
        }
        original_counts = materialize(
            union_with_label("table_name", **affected_dfs)
            .groupBy("table_name", MONTH_COLUMN)
            .count()
        )

        _delete_matching_rows(
            payments, original_dfs["pagamentos"], orders_to_erase, months["pagamentos"]
        )
        # No partition is rewritten twice, so its file listing in ``original_dfs`` is still valid.
        null_partition = {None}
        dated_partitions = set().union(*months.values()) - {None}
        for partitions in (null_partition, dated_partitions):
            delete_actions = (
                partial(
                    _delete_matching_rows,
                    tables[name],
                    original_dfs[name],
                    inactive_ids,
                    months[name] & partitions,
                )
                for name in _LINE_TABLES
            )
            run_concurrently(lines.sparkSession, *delete_actions)

    remaining_df = union_with_label(
        "table_name", **{name: table.read() for name, table in tables.items()}
    )
    amount = coalesce(line_amount(), "valor_pagamento").alias("value")
    remaining_amounts = remaining_df.select(
        "table_name", MONTH_COLUMN, amount, lit(True).alias("is_kept")
    )
    return (
        remaining_amounts.unionByName(original_counts, allowMissingColumns=True)
        .groupBy("table_name", MONTH_COLUMN)
        .agg(
            count("is_kept").alias("kept_rows"),
            coalesce(F.sum("count") - count("is_kept"), lit(0)).alias("erased_rows"),
            sum_or_zero("value").alias("kept_value"),
        )
    )
