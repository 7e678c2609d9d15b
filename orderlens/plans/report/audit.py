"""Report audits: excluded rows, changes between versions and stratified sampling."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    least,
    lit,
    sha2,
    when,
)

from orderlens.functions.outcomes import LEGITIMATE_DECLINE, any_true
from orderlens.functions.times import (
    REPORTING_YEAR,
    Period,
    parse_loose_timestamp,
    parse_timestamp,
)
from orderlens.operators.cleaning import pushdown_barrier, union_with_label
from orderlens.operators.joins import join_aggregated
from orderlens.operators.orders import TOTAL_KEYS, normalize_lines, order_totals
from orderlens.operators.payments import filter_outcome, normalize_payments
from orderlens.operators.ranking import top_per_group
from orderlens.plans.report.declined import (
    build_deduplicated_report,
    join_payments,
    build_report,
)
from orderlens.schemas import REPORT_COLUMNS
from orderlens.sources.scratch import materialize


def build_line_funnel(
    items: DataFrame, payments: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Return line counts and values by ``fate``: the first rule that excludes a line, if any.

    Lines and payments are unioned and aggregated by order to avoid a join.
    """
    exclusion_reason = (
        when(col("id_pedido").isNull(), "no_id")
        .when(col("data_pedido").isNull(), "bad_time")
        .when(~period.contains(col("data_pedido")), "other_year")
    )
    lines = normalize_lines(items).select(
        exclusion_reason.alias("own_fault"),
        # Lines already excluded need no payments, so a null id groups them into one row per reason.
        when(exclusion_reason.isNull(), col("id_pedido")).alias("id_pedido"),
        lit(True).alias("is_line"),
        "valor_item",
    )
    attempts = payments.select("id_pedido", "status", "avaliacao_fraude")
    payment_outcome = (
        when(any_true(LEGITIMATE_DECLINE.matches()), "reported")
        .when(any_true(~col("status")), "not_cleared")
        .when(any_true(col("is_line").isNull()), "not_declined")
        .otherwise("no_payment")
    )
    return (
        lines.unionByName(attempts, allowMissingColumns=True)
        .groupBy("own_fault", "id_pedido")
        .agg(
            coalesce("own_fault", payment_outcome).alias("fate"),
            count("is_line").alias("line_count"),
            F.sum("valor_item").alias("line_value"),
        )
        .filter(col("line_count") > 0)
        .groupBy("fate")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("line_value").alias("line_value"),
        )
    )


def find_rows_dropped_by_time_format(
    items: DataFrame, payments: DataFrame, period: Period = REPORTING_YEAR
) -> DataFrame:
    """Build a report from the lines excluded only because of their timestamp format."""
    raw_timestamp = col("data_criacao")
    dropped = items.filter(parse_timestamp(raw_timestamp).isNull())
    reparsed = dropped.withColumn(
        "data_pedido", pushdown_barrier(parse_loose_timestamp(raw_timestamp))
    )
    return build_report(reparsed.drop("data_criacao"), payments, period)


def _classify_changes(comparison: DataFrame) -> DataFrame:
    change_type = (
        when(col("old_copies") == 0, "added")
        .when(col("new_copies") == 0, "removed")
        .when(~equal_null("old_total", "new_total"), "repriced")
        .when(col("old_copies") != col("new_copies"), "recounted")
    )
    return comparison.withColumn("change", change_type).filter(
        col("change").isNotNull()
    )


def compare_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows that differ between two report versions, for consumers of the old one.

    ``change`` is 'added', 'removed', 'repriced' if the total changed, or 'recounted' if only the
    number of copies (one per decline) changed.
    """
    total = col("valor_total_pedido")
    aggregations = []
    for version in ("old", "new"):
        is_version = col("version") == version
        aggregations.append(count_if(is_version).alias(f"{version}_copies"))
        aggregations.append(F.max(when(is_version, total)).alias(f"{version}_total"))
    combined = union_with_label("version", old=old, new=new)
    return _classify_changes(
        combined.groupBy(*TOTAL_KEYS, "forma_pagamento").agg(*aggregations)
    )


def find_changes_since(
    items: DataFrame,
    payments: DataFrame,
    cutoff_date: date,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Compare the report for payments processed before ``cutoff_date`` with the full report.

    Equivalent to ``compare_reports`` on the two versions, but reads each input only once.
    """
    declines = normalize_payments(filter_outcome(payments))
    decline_counts = declines.groupBy("id_pedido", "forma_pagamento").agg(
        count_if(Period.before(cutoff_date).contains(col("processed_at"))).alias(
            "old_copies"
        ),
        count("*").alias("new_copies"),
    )
    total = col("valor_total_pedido")
    return _classify_changes(
        join_payments(
            order_totals(items, period),
            decline_counts.filter("old_copies < new_copies"),
        ).select(
            *TOTAL_KEYS,
            "forma_pagamento",
            "old_copies",
            when(col("old_copies") > 0, total).alias("old_total"),
            "new_copies",
            total.alias("new_total"),
        )
    )


def draw_audit_sample(
    items: DataFrame,
    payments: DataFrame,
    period: Period = REPORTING_YEAR,
    rows_per_stratum: int = 5,
) -> DataFrame:
    """Draw a deterministic sample of distinct report rows, stratified by state and payment method.

    Rows are ranked by the SHA-256 of their order id, so the sample does not depend on row order or
    partitioning. ``sample_weight`` is the number of rows that each sampled row represents.
    """
    stratum_keys = ["uf", "forma_pagamento"]
    report = materialize(
        build_deduplicated_report(items, payments, period).drop("copies")
    )
    stratum_sizes = report.groupBy(*stratum_keys).agg(count("*").alias("stratum_rows"))
    sort_keys = [sha2("id_pedido", 256), "data_pedido"]
    sample = top_per_group(report, stratum_keys, sort_keys, rows_per_stratum, "draw")
    weight = col("stratum_rows") / least("stratum_rows", lit(rows_per_stratum))
    return join_aggregated(
        sample, stratum_sizes, stratum_keys, null_is_key=True
    ).select(*REPORT_COLUMNS, "stratum_rows", weight.alias("sample_weight"))
