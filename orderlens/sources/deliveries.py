"""Parsers for delivered files that are archived as a table with one row per line of text.

Each row holds the file name ``arquivo``, the line number ``numero``, the arrival time
``recebido_em`` and the raw text ``linha``. Parsing returns the same records as reading the original
files with ``OnMalformed.MARK``, but distributes a large file across many tasks.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, from_json, lit, when
from pyspark.sql.types import StructType

from orderlens.functions.text import is_blank
from orderlens.operators.cleaning import pushdown_barrier, drop_null_keys
from orderlens.schemas import ITEM_SCHEMA, PAYMENT_SCHEMA
from orderlens.sources.feeds import (
    JSON_OPTIONS,
    MALFORMED_TEXT,
    PERMISSIVE_OPTIONS,
    STANDARD_CSV,
    CsvFormat,
    with_corrupt_record_column,
)


def filter_non_blank_lines(deliveries: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces."""
    return deliveries.filter(~is_blank("linha"))


def mark_headers(deliveries: DataFrame) -> DataFrame:
    """Return the non-blank lines, flagging the first one in each file with ``is_header``.

    Only lines up to the highest header line number across files, usually line 1, are joined to the
    headers, so most of the text is never shuffled.
    """
    lines = filter_non_blank_lines(deliveries)
    # Apply the join's implicit null filter up front so both uses of ``headers`` share one scan.
    headers = (
        drop_null_keys(lines, "arquivo")
        .groupBy("arquivo")
        .agg(F.min("numero").alias("numero"))
    )
    is_header_candidate = col("numero") <= headers.agg(F.max("numero")).scalar()
    header_candidates = lines.filter(is_header_candidate).join(
        headers.withColumn("is_header", lit(True)), ["arquivo", "numero"], "left"
    )
    flagged_lines = lines.filter(~is_header_candidate).unionByName(
        header_candidates, allowMissingColumns=True
    )
    return flagged_lines.fillna(False, ["is_header"])


def parse_csv_record(
    text: Column, layout: CsvFormat, typed_fields: Collection[str] = ()
) -> Column:
    """Parse a CSV order line, casting ``typed_fields`` and leaving the other fields as strings."""
    types = {
        f.name: f.dataType.simpleString() for f in ITEM_SCHEMA if f.name in typed_fields
    }
    fields = (
        f"{name} {types.get(name, 'string')}"
        for name in with_corrupt_record_column(ITEM_SCHEMA).names
    )
    return from_csv(
        text, ", ".join(fields), {**layout.record_options(), **PERMISSIVE_OPTIONS}
    )


def parse_json_record(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given payment fields from a JSON line."""
    schema = StructType([PAYMENT_SCHEMA[name] for name in field_names])
    return from_json(
        text, with_corrupt_record_column(schema), {**JSON_OPTIONS, **PERMISSIVE_OPTIONS}
    )


def is_malformed(record: Column) -> Column:
    """Return whether a ``parse_csv_record`` or ``parse_json_record`` result is malformed."""
    # Spark returns a null record for a JSON line of non-space whitespace, such as a tab.
    return record.isNull() | record[MALFORMED_TEXT].isNotNull()


def _parse_permissive_records(
    lines: DataFrame, record: Column, keep: Sequence[str]
) -> DataFrame:
    parsed_df = lines.withColumn("record", pushdown_barrier(record))
    malformed_text = when(is_malformed(col("record")), col("linha")).alias("_text")
    flattened_df = parsed_df.select("arquivo", *keep, "record.*", malformed_text)
    return flattened_df.drop(MALFORMED_TEXT).withColumnRenamed("_text", MALFORMED_TEXT)


def parse_item_deliveries(
    deliveries: DataFrame, layout: CsvFormat = STANDARD_CSV, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse order lines, flagging those with any malformed field and retaining ``keep`` columns."""
    if layout.header:
        lines = mark_headers(deliveries).filter(~col("is_header"))
    else:
        lines = filter_non_blank_lines(deliveries)
    return _parse_permissive_records(
        lines, parse_csv_record(col("linha"), layout, ITEM_SCHEMA.names), keep
    )


def parse_payment_deliveries(
    deliveries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse payments, flagging those with any malformed field and retaining ``keep`` columns."""
    record = parse_json_record(col("linha"), PAYMENT_SCHEMA.names)
    return _parse_permissive_records(filter_non_blank_lines(deliveries), record, keep)
