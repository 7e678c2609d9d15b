"""Column expressions shared by the corpus operators."""

import string
import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``. The default tokenises on ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is faster, but is only equivalent for ASCII text."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def is_held_out(folds: int = 5) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold used for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing any columns with the same names."""
    name = temp_column_name()
    nested_df = df.withColumn(name, struct_col)
    return (
        nested_df.drop(*nested_df.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def make_text_udf(
    func: Callable[[str | None], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each text in a batch.

    Texts are converted to Python strings one at a time.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array((func(text.as_py()) for text in texts), arrow_type)

    return arrow_udf(apply, spark_type)
