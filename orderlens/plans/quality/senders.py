"""Diagnostics for upstream senders: record rejection causes and delivery lag."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, to_timestamp, when
from pyspark.sql.types import StringType, StructType

from orderlens.functions.times import HOUR, month_start, seconds_between
from orderlens.operators.cleaning import union_with_label, with_timestamp
from orderlens.operators.quantiles import exact_percentiles, value_histogram
from orderlens.schemas import ITEM_SCHEMA, PAYMENT_SCHEMA
from orderlens.sources.deliveries import (
    parse_csv_record,
    is_malformed,
    parse_json_record,
)
from orderlens.sources.feeds import MALFORMED_TEXT, STANDARD_CSV, CsvFormat
from orderlens.sources.scratch import materialize

_LAG_PERCENTILES = {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99, "max_hours": 100}


def _get_non_string_fields(schema: StructType) -> list[str]:
    """Return the names of non-string fields, the only ones that can fail to parse."""
    return [field.name for field in schema if field.dataType != StringType()]


def _count_causes(
    quarantine: DataFrame, parse_attempts: Mapping[str, Column]
) -> DataFrame:
    """Count records by file and cause, where the cause is the first partial parse that fails."""
    cause = coalesce(
        *(when(is_malformed(record), name) for name, record in parse_attempts.items())
    )
    return quarantine.groupBy("arquivo", cause.alias("cause")).agg(
        count("*").alias("record_count"), F.min(MALFORMED_TEXT).alias("example")
    )


def diagnose_malformed_items(
    quarantine: DataFrame, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Count quarantined lines by file and ``cause``: 'field_count' or the first bad field."""
    raw_record = col(MALFORMED_TEXT)
    parsed_by_field = {
        name: parse_csv_record(raw_record, csv_format, [name])
        for name in _get_non_string_fields(ITEM_SCHEMA)
    }
    return _count_causes(
        quarantine,
        {"field_count": parse_csv_record(raw_record, csv_format), **parsed_by_field},
    )


def diagnose_malformed_payments(quarantine: DataFrame) -> DataFrame:
    """Count quarantined payments by file and ``cause``: 'not_an_object' or the first bad field."""
    raw_record = col(MALFORMED_TEXT)
    parsed_by_field = {
        name: parse_json_record(raw_record, [name])
        for name in _get_non_string_fields(PAYMENT_SCHEMA)
    }
    parsed_object = parse_json_record(raw_record, ["id_pedido"])
    return _count_causes(
        quarantine, {"not_an_object": parsed_object, **parsed_by_field}
    )


def compute_delivery_lags(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute exact percentiles of delivery lag in whole hours, by feed and arrival month.

    Both feeds must include the arrival time ``recebido_em``. The result shows how long to wait for
    late-arriving data before a period's report is complete.
    """
    raw_timestamps = union_with_label(
        "table_name",
        pedidos_csv=items.select("recebido_em", col("data_criacao").alias("text")),
        pagamentos_json=payments.select(
            "recebido_em", col("data_processamento").alias("text")
        ),
    )
    lags = with_timestamp(raw_timestamps, "text", "time").select(
        "table_name",
        month_start("recebido_em").alias("arrival_month"),
        floor(seconds_between("time", to_timestamp("recebido_em")) / HOUR).alias(
            "hours"
        ),
    )
    group_keys = ["table_name", "arrival_month"]
    histogram = materialize(value_histogram(lags, group_keys, "hours"))
    percentiles = exact_percentiles(histogram, group_keys, "hours", _LAG_PERCENTILES)
    return percentiles.withColumnRenamed("value_count", "record_count")
