"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.cleaning import union_with_label
from orderlens.plans.quality import files, lines, profiles, rules, senders
from orderlens.sources.deliveries import parse_item_deliveries, parse_payment_deliveries
from orderlens.sources.feeds import malformed, well_formed
from orderlens.sources.tables import Tables


def feed_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both feeds against each quality rule required to publish a report."""
    tables = Tables(spark, data_dir)
    return rules.check_feeds(tables.items, tables.payments)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and length for every column of both feeds."""
    tables = Tables(spark, data_dir)
    return union_with_label(
        "table_name",
        pedidos=profiles.profile_columns(tables.items),
        pagamentos=profiles.profile_columns(tables.payments),
    )


def date_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the timestamp formats in the feeds, with total and valid counts for each."""
    tables = Tables(spark, data_dir)
    return profiles.profile_timestamp_formats(tables.items, tables.payments)


def code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw state and payment method value with its normalized code."""
    tables = Tables(spark, data_dir)
    return profiles.profile_code_variants(tables.items, tables.payments, tables.states)


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names that differ from the most frequent spelling only in case or spacing."""
    return profiles.find_product_variants(Tables(spark, data_dir).items)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and orders that account for at least 1% of all order lines."""
    keys = Tables(spark, data_dir).items.select("id_cliente", "produto", "id_pedido")
    return profiles.find_heavy_hitters(keys)


def split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines differ in state or timestamp."""
    return lines.find_split_orders(Tables(spark, data_dir).items)


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order lines with the value added by the extra copies."""
    return lines.find_duplicate_lines(Tables(spark, data_dir).items)


def legacy_order_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that differ between the legacy and current systems for the same order."""
    tables = Tables(spark, data_dir)
    return lines.compare_systems(tables.items, tables.legacy_items)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines priced at least ten times above or below their product's median."""
    return lines.find_price_outliers(Tables(spark, data_dir).items)


def csv_silent_misreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order file for unexpected headers, decimal commas and sub-cent prices."""
    return files.detect_silent_parse_errors(Tables(spark, data_dir).item_deliveries)


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and value types in payment files by arrival month."""
    return files.profile_schema_drift(Tables(spark, data_dir).payment_deliveries)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were redelivered under a different name."""
    tables = Tables(spark, data_dir)
    return union_with_label(
        "table_name",
        pedidos_csv=files.find_duplicate_files(tables.item_deliveries),
        pagamentos_json=files.find_duplicate_files(tables.payment_deliveries),
    )


def malformed_record_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed records by file and rejection cause, with an example for the sender."""
    tables = Tables(spark, data_dir)
    items = malformed(parse_item_deliveries(tables.item_deliveries))
    payments = malformed(parse_payment_deliveries(tables.payment_deliveries))
    return union_with_label(
        "table_name",
        pedidos_csv=senders.diagnose_malformed_items(items),
        pagamentos_json=senders.diagnose_malformed_payments(payments),
    )


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the hours from event time to delivery, by feed and arrival month."""
    tables = Tables(spark, data_dir)
    items = parse_item_deliveries(tables.item_deliveries, keep=["recebido_em"])
    payments = parse_payment_deliveries(tables.payment_deliveries, keep=["recebido_em"])
    return senders.compute_delivery_lags(well_formed(items), well_formed(payments))
