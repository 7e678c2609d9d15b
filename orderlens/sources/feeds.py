"""Readers and writers for the two feeds: order lines in CSV and payments in JSON Lines."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    format_string,
    inline,
    lit,
    replace,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.schemas import ITEM_SCHEMA, PAYMENT_SCHEMA
from orderlens.session import run_concurrently

# Corrupt record column: the raw text of a record that does not match its schema, otherwise null.
MALFORMED_TEXT = "malformed_text"


class OnMalformed(Enum):
    """How readers handle records that do not match the schema."""

    FAIL = "fail"
    """Fail on any malformed field and report the file name."""

    FAIL_IF_USED = "fail_if_used"
    """Parse only the fields that the job uses, which is faster, and fail if any is malformed."""

    MARK = "mark"
    """Keep the record with its file name in ``arquivo`` and its raw text in ``malformed_text``."""


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for order files.

    Fields are matched by position; ``check_header`` also rejects unexpected column names. The
    default ``locale`` strips commas from prices, so 10,50 parses as 1050.00; ``pt-BR`` parses it as
    10.50. ``compression`` applies only to writes, since reads infer it from the file extension.
    """

    separator: str = ";"
    header: bool = True
    compression: str = "gzip"
    locale: str = "en-US"
    check_header: bool = False

    def record_options(self) -> dict[str, str]:
        """Return the Spark CSV options for parsing a single record."""
        return {"sep": self.separator, "locale": self.locale}


STANDARD_CSV = CsvFormat()

# NaN and Infinity are not valid JSON, though Spark accepts them by default.
JSON_OPTIONS = {"allowNonNumericNumbers": "false"}

PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED_TEXT}

PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# At the default compression level, gzip dominates export time.
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


def with_corrupt_record_column(schema: StructType) -> StructType:
    """Return the schema with an extra column for the raw text of malformed records."""
    return StructType([*schema.fields, StructField(MALFORMED_TEXT, StringType())])


def _parse_every_field(records: DataFrame) -> DataFrame:
    """Prevent column pruning and predicate pushdown, which would hide malformed fields."""
    return records.select(inline(array(struct(*records.columns))))


def _load(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    policy: OnMalformed,
) -> DataFrame:
    if policy is OnMalformed.MARK:
        records = reader.options(**PERMISSIVE_OPTIONS).load(
            path, schema=with_corrupt_record_column(schema)
        )
        file_name = col("_metadata.file_name").alias("arquivo")
        return _parse_every_field(records.select(file_name, "*"))
    records = reader.load(path, schema=schema, mode="FAILFAST")
    return _parse_every_field(records) if policy is OnMalformed.FAIL else records


def read_items_csv(
    spark: SparkSession,
    path: str,
    layout: CsvFormat = STANDARD_CSV,
    on_malformed: OnMalformed = OnMalformed.FAIL,
    streaming: bool = False,
) -> DataFrame:
    """Read a file or folder of UTF-8 order lines with the fixed schema, as a batch or a stream."""
    reader = (spark.readStream if streaming else spark.read).format("csv")
    reader = reader.options(
        header=layout.header,
        enforceSchema=not layout.check_header,
        **layout.record_options(),
    )
    return _load(reader, path, ITEM_SCHEMA, on_malformed)


def read_payments_json(
    spark: SparkSession,
    path: str,
    on_malformed: OnMalformed = OnMalformed.FAIL,
    streaming: bool = False,
) -> DataFrame:
    """Read a file or folder of payments with the fixed schema, as a batch or a stream.

    Field names are case-sensitive; missing fields are null and unknown fields are ignored.
    """
    reader = (spark.readStream if streaming else spark.read).format("json")
    return _load(reader.options(**JSON_OPTIONS), path, PAYMENT_SCHEMA, on_malformed)


def write_items_csv(
    items: DataFrame, path: str, layout: CsvFormat = STANDARD_CSV
) -> None:
    """Export order lines to a new folder as CSV, one record per line.

    Leading and trailing whitespace is preserved. Line breaks in values are replaced with spaces,
    and empty strings are read back as null.
    """
    columns = []
    for field in ITEM_SCHEMA:
        value = col(field.name)
        if field.dataType == StringType():
            for line_break in "\r\n":
                value = replace(value, lit(line_break), lit(" "))
        columns.append(value.alias(field.name))
    writer = items.select(*columns).write.options(
        **PRESERVE_WHITESPACE_OPTIONS, **_FAST_GZIP
    )
    writer.csv(
        path, sep=layout.separator, header=layout.header, compression=layout.compression
    )


def write_payments_json(
    payments: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Export payments to a new folder as JSON Lines."""
    writer = payments.select(*PAYMENT_SCHEMA.names).write.options(**_FAST_GZIP)
    writer.json(path, compression=compression)


def export_feeds(items: DataFrame, payments: DataFrame, folder: str) -> tuple[str, str]:
    """Export both feeds in their standard format under a new folder, and return their paths."""
    items_path = f"{folder}/pedidos"
    payments_path = f"{folder}/pagamentos"
    run_concurrently(
        items.sparkSession,
        lambda: write_items_csv(items, items_path),
        lambda: write_payments_json(payments, payments_path),
    )
    return items_path, payments_path


def well_formed(records: DataFrame) -> DataFrame:
    """Return the records not flagged as malformed, without the corrupt record column."""
    return records.filter(col(MALFORMED_TEXT).isNull()).drop(MALFORMED_TEXT)


def malformed(records: DataFrame) -> DataFrame:
    """Return the file name and raw text of each record flagged as malformed."""
    return records.filter(col(MALFORMED_TEXT).isNotNull()).select(
        "arquivo", MALFORMED_TEXT
    )


def require_well_formed(records: DataFrame) -> DataFrame:
    """Fail the job on any record flagged as malformed, reporting its file name."""
    error_message = format_string(
        "malformed record in %s: %s", "arquivo", MALFORMED_TEXT
    )
    assertion = assert_true(col(MALFORMED_TEXT).isNull(), error_message)
    # A plain filter could be pushed below a join that is meant to remove the malformed records.
    validated_record = when(
        assertion.isNull(), struct(*records.drop(MALFORMED_TEXT).columns)
    )
    return records.select(inline(array(validated_record)))
