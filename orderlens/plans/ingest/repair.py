"""Repair of common formatting and delivery errors in order files.

When columns are mapped by position, reordered columns and decimal commas silently corrupt the data.
A file without a header also loses its first record, and a redelivered file is counted twice.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    lower,
    map_from_arrays,
    sort_array,
    struct,
    to_csv,
    translate,
    when,
)

from orderlens.functions.text import strip_byte_order_mark
from orderlens.operators.cleaning import pushdown_barrier
from orderlens.operators.joins import join_materialized
from orderlens.plans.quality.files import find_duplicate_files
from orderlens.schemas import ITEM_SCHEMA
from orderlens.sources.deliveries import (
    parse_csv_record,
    is_malformed,
    mark_headers,
    filter_non_blank_lines,
    parse_item_deliveries,
)
from orderlens.sources.feeds import (
    PRESERVE_WHITESPACE_OPTIONS,
    STANDARD_CSV,
    CsvFormat,
    well_formed,
)
from orderlens.sources.scratch import materialize

# Matches 10,5 or 1.234,50. A comma before three digits is excluded: it could separate thousands.
_DECIMAL_COMMA = r"\A[+-]?\d+(?:\.\d{3})*,\d\d?\z"


def _with_parsed_fields(
    lines: DataFrame, text: Column, csv_format: CsvFormat
) -> DataFrame:
    """Parse ``text`` into a ``fields`` array, which is null unless there are exactly seven."""
    record = col("record")
    fields = when(
        ~is_malformed(record), array(*(record[name] for name in ITEM_SCHEMA.names))
    )
    parsed = lines.withColumn(
        "record", pushdown_barrier(parse_csv_record(text, csv_format))
    )
    return parsed.withColumn("fields", fields).drop("record")


def _find_reordered_files(deliveries: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Find files whose ``header`` has the expected columns in a different order."""
    header_lines = mark_headers(deliveries).filter("is_header")
    actual = col("fields")
    expected = lit(ITEM_SCHEMA.names)
    return (
        _with_parsed_fields(
            header_lines, lower(strip_byte_order_mark("linha")), csv_format
        )
        .filter((actual != expected) & (sort_array(actual) == sort_array(expected)))
        .select("arquivo", actual.alias("header"))
    )


def _build_normalized_line(csv_format: CsvFormat) -> Column:
    """Serialize ``fields`` as CSV in schema order, with a decimal point in the price."""
    header = coalesce("header", lit(ITEM_SCHEMA.names))
    values = {
        name: map_from_arrays(header, "fields")[name] for name in ITEM_SCHEMA.names
    }
    price = values["valor_unitario"]
    normalized = translate(price, ",.", ".")
    values["valor_unitario"] = when(price.rlike(_DECIMAL_COMMA), normalized).otherwise(
        price
    )
    record = struct(*(value.alias(name) for name, value in values.items()))
    return to_csv(
        record, {**csv_format.record_options(), **PRESERVE_WHITESPACE_OPTIONS}
    )


def read_repaired_items(
    deliveries: DataFrame, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Repair the delivered files and return their well-formed order lines.

    Handles reordered columns, decimal commas, missing headers and duplicate files. Only lines that
    contain a comma or come from a reordered file are rewritten. The first line is never skipped:
    a header is dropped as malformed because its price is not numeric.
    """
    duplicates = find_duplicate_files(deliveries).select("arquivo")
    reordered = _find_reordered_files(deliveries, csv_format)
    file_issues = duplicates.withColumn("is_copy", lit(True)).join(
        reordered, "arquivo", "full"
    )
    annotated_lines = join_materialized(
        filter_non_blank_lines(deliveries),
        materialize(file_issues),
        "arquivo",
        ["numero"],
        "left",
    )
    lines = annotated_lines.filter(isnull("is_copy"))
    text = col("linha")
    repair_candidate = when(col("header").isNotNull() | text.contains(","), text)
    fixed = when(
        col("fields").isNotNull(), _build_normalized_line(csv_format)
    ).otherwise(text)
    repaired = _with_parsed_fields(lines, repair_candidate, csv_format).withColumn(
        "linha", fixed
    )
    return well_formed(
        parse_item_deliveries(repaired, replace(csv_format, header=False))
    )
