"""Customer analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.customers import loyalty, reach, value
from orderlens.sources.parquet import write_parquet
from orderlens.sources.scratch import new_scratch_path
from orderlens.sources.tables import Tables


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's orders, spending and legitimate declines."""
    tables = Tables(spark, data_dir)
    return value.summarize_customers(tables.items, tables.payments)


def top_declined_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per state by value lost to legitimate declines."""
    tables = Tables(spark, data_dir)
    return value.top_customers_by_lost_value(tables.items, tables.payments)


def reorder_after_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon a customer ordered again after a legitimate decline."""
    tables = Tables(spark, data_dir)
    return loyalty.next_orders_after_decline(tables.items, tables.payments)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention, split by whether the first order was declined."""
    tables = Tables(spark, data_dir)
    return loyalty.retention_by_cohort(tables.items, tables.payments)


def approx_declined_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total and declined distinct customers per state and month, and for the year."""
    tables = Tables(spark, data_dir)
    return reach.declined_customer_counts(tables.items, tables.payments)


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily, weekly and monthly customer counts."""
    sketches = reach.build_daily_sketches(Tables(spark, data_dir).items)
    stored_sketches = write_parquet(
        sketches, new_scratch_path(spark, "daily-customers")
    )
    return reach.rolling_customer_counts(stored_sketches)
