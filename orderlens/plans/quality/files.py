"""File-level checks for silent parse errors, schema drift and duplicate deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    map_entries,
    map_keys,
    schema_of_variant,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from orderlens.functions.outcomes import any_true
from orderlens.functions.text import strip_byte_order_mark
from orderlens.functions.times import month_start
from orderlens.operators.cleaning import pushdown_barrier
from orderlens.operators.joins import join_aggregated
from orderlens.schemas import ASSESSMENT_SCHEMA, ITEM_SCHEMA, PAYMENT_SCHEMA
from orderlens.sources.deliveries import (
    parse_csv_record,
    mark_headers,
    filter_non_blank_lines,
)
from orderlens.sources.feeds import MALFORMED_TEXT, STANDARD_CSV, CsvFormat
from orderlens.sources.scratch import materialize

_SUBCENT_PRICE_PATTERN = r"\A[+-]?\d*\.\d\d0*[1-9]\d*\z"

_ASSESSMENT_COLUMN = "avaliacao_fraude"
_SCHEMA_PATHS = [
    *PAYMENT_SCHEMA.names,
    *(f"{_ASSESSMENT_COLUMN}.{name}" for name in ASSESSMENT_SCHEMA.names),
]


def detect_silent_parse_errors(
    deliveries: DataFrame, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Validate each order file's header and count the prices that are parsed incorrectly.

    Fields are mapped by position, so an unexpected header may mean swapped columns or a lost first
    record. The reader silently drops decimal commas and limits prices to two decimal places.
    """
    is_header = col("is_header")
    header_text = lower(strip_byte_order_mark("linha"))
    fields = parse_csv_record(
        when(is_header, header_text).otherwise(col("linha")), csv_format
    )
    complete_lines = (
        mark_headers(deliveries)
        .select("arquivo", is_header, pushdown_barrier(fields).alias("fields"))
        .select("arquivo", is_header, "fields.*")
        .filter(col(MALFORMED_TEXT).isNull())
    )
    names_match = array(*ITEM_SCHEMA.names) == lit(ITEM_SCHEMA.names)
    price = when(~is_header, col("valor_unitario"))
    # The union keeps files with no complete lines in the result.
    return (
        complete_lines.unionByName(
            deliveries.select("arquivo"), allowMissingColumns=True
        )
        .groupBy("arquivo")
        .agg(
            any_true(is_header & names_match).alias("header_ok"),
            count_if(price.contains(",")).alias("comma_prices"),
            count_if(price.rlike(_SUBCENT_PRICE_PATTERN)).alias("rounded_prices"),
        )
    )


def _json_type(spark_type: Column) -> Column:
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def _json_object_to_map(value: Column) -> Column:
    """Cast a JSON object to a map, returning null for any other value."""
    return value.try_cast("map<string, variant>")


def _extract_typed_paths(fields: Column, prefix: str) -> Column:
    def infer_spark_type(entry: Column) -> Column:
        path = concat(lit(prefix), entry["key"]).alias("member_path")
        return struct(path, schema_of_variant(entry["value"]).alias("spark_type"))

    def to_json_type(field: Column) -> Column:
        json_type = _json_type(field["spark_type"]).alias("json_type")
        return struct(field["member_path"].alias("member_path"), json_type)

    typed_fields = transform(map_entries(fields), infer_spark_type)
    return coalesce(transform(typed_fields, to_json_type), array())


def _parse_json_strict(column_name: str) -> Column:
    """Parse JSON as the first field of a two-field wrapper so Spark cannot ignore trailing text."""
    return try_parse_json(concat(lit('{"line":'), column_name, lit(',"end":0}')))


def profile_schema_drift(deliveries: DataFrame) -> DataFrame:
    """Profile the JSON fields and value types in payment files by arrival month.

    On load, fields outside the schema are ignored and fields of the wrong type are rejected. Each
    file has few distinct schemas, so paths are extracted from only one sample line per schema.
    """
    month = month_start("recebido_em").alias("arrival_month")
    schema_samples = (
        deliveries.groupBy(
            month, "arquivo", schema_of_variant(_parse_json_strict("linha"))
        )
        .agg(count("*").alias("lines"), any_value("linha").alias("example"))
        .withColumn(
            "enclosure",
            pushdown_barrier(_json_object_to_map(_parse_json_strict("example"))),
        )
        .filter(sort_array(map_keys("enclosure")) == lit(["end", "line"]))
        .withColumn(
            "members", pushdown_barrier(_json_object_to_map(col("enclosure")["line"]))
        )
    )
    fields = col("members")
    paths = array_union(
        _extract_typed_paths(fields, ""),
        _extract_typed_paths(
            _json_object_to_map(fields[_ASSESSMENT_COLUMN]), f"{_ASSESSMENT_COLUMN}."
        ),
    )
    return (
        schema_samples.select("arrival_month", "arquivo", "lines", inline(paths))
        .groupBy("arrival_month", "member_path", "json_type")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("arquivo").alias("file_count"),
        )
        .withColumn("in_schema", col("member_path").isin(_SCHEMA_PATHS))
    )


def _sum_digests(digest: Column) -> Column:
    """Sum hexadecimal digests as four 64-bit words into a checksum independent of row order."""
    # Hashing a quarter of a digest is many times faster than converting it from base 16.
    words = (xxhash64(substring(digest, start, 16)) for start in (1, 17, 33, 49))
    return array(*(F.sum(word.cast("decimal(28,0)")) for word in words))


def find_duplicate_files(deliveries: DataFrame) -> DataFrame:
    """Find files with the same multiset of non-blank lines as an earlier file.

    Each file is fingerprinted by its line count and the sum of its lines' SHA-256 digests. Both use
    map-side aggregation, so no line text is shuffled and no file is collected in one place.
    """
    fingerprints = materialize(
        filter_non_blank_lines(deliveries)
        .withColumn("digest", pushdown_barrier(sha2("linha", 256)))
        .groupBy("arquivo")
        .agg(
            count("*").alias("line_count"),
            _sum_digests(col("digest")).alias("fingerprint"),
            F.min("recebido_em").alias("recebido_em"),
        )
    )
    content_keys = ["line_count", "fingerprint"]
    earliest_file = F.min(struct("recebido_em", "arquivo"))["arquivo"]
    originals = fingerprints.groupBy(*content_keys).agg(
        earliest_file.alias("original_file")
    )
    return (
        join_aggregated(fingerprints, originals, content_keys)
        .filter(col("arquivo") != col("original_file"))
        .select("arquivo", "original_file", "line_count")
    )
