"""Product queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.products import sales
from orderlens.sources.tables import Tables


def declined_value_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their value in legitimately declined orders."""
    tables = Tables(spark, data_dir)
    return sales.rank_by_declined_value(tables.items, tables.payments)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are ordered together, with support and lift."""
    return sales.find_product_pairs(Tables(spark, data_dir).items)
