"""Exact decimal arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DecimalType

from orderlens.schemas import WIDE_AMOUNT_TYPE


def line_amount(result_type: DecimalType = WIDE_AMOUNT_TYPE) -> Column:
    """Return unit price times quantity for an order line, or null if either is null.

    The default type fits every possible product. A narrower type raises an error on overflow.
    """
    return (col("valor_unitario") * col("quantidade")).cast(result_type)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(WIDE_AMOUNT_TYPE)
