"""A sales star schema whose facts reference customers and products by stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlens.operators.joins import join_materialized
from orderlens.operators.ranking import with_global_row_number
from orderlens.session import run_concurrently
from orderlens.sources.batch_tables import BatchTable

UNKNOWN_KEY = 0

_FACT_SCHEMA = """
    load_number int, id_pedido string, data_pedido timestamp, customer_key long, product_key long,
    quantidade long, valor_item decimal(38,2)
"""
_REPARTITION_KEYS = ["id_pedido", "data_pedido", "valor_item"]


class Dimension:
    """A dimension table that assigns natural keys consecutive surrogate keys, starting at 1."""

    def __init__(
        self, spark: SparkSession, folder: str, key: str, natural_key: str, kind: str
    ) -> None:
        self.table = BatchTable(spark, folder, f"{key} long, {natural_key} {kind}")
        self._key, self._value = key, natural_key

    def extend(self, load_number: int, lines: DataFrame) -> None:
        """Assign keys to new values in ascending order. The first load also adds null as key 0."""
        if self.table.has_batch(load_number):
            return
        existing_df = self.table.read()
        max_key = existing_df.agg(F.max(self._key)).first()[0]
        new_values = (
            lines.select(self._value)
            .dropna()
            .distinct()
            .join(existing_df, self._value, "left_anti")
        )
        numbered_df = with_global_row_number(new_values, [self._value], self._key)
        members = numbered_df.withColumn(self._key, col(self._key) + (max_key or 0))
        if max_key is None:
            unknown_member = lines.sparkSession.range(
                UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
            )
            members = members.unionByName(
                unknown_member.toDF(self._key), allowMissingColumns=True
            )
        self.table.append(load_number, members)

    def with_keys(self, lines: DataFrame) -> DataFrame:
        """Add each line's surrogate key, defaulting to ``UNKNOWN_KEY``."""
        keyed_df = join_materialized(
            lines, self.table.read(), self._value, _REPARTITION_KEYS, "left"
        )
        return keyed_df.fillna(UNKNOWN_KEY, [self._key])

    def with_values(self, facts: DataFrame) -> DataFrame:
        """Add each fact's natural key by joining on the surrogate key."""
        return join_materialized(facts, self.table.read(), self._key, _REPARTITION_KEYS)


class SalesWarehouse:
    """A sales fact table with customer and product dimensions, stored under one folder.

    Surrogate keys depend only on each load's contents, not on row order, and never change.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.facts = BatchTable(spark, f"{folder}/facts", _FACT_SCHEMA)
        self.customers = Dimension(
            spark, f"{folder}/customers", "customer_key", "id_cliente", "long"
        )
        self.products = Dimension(
            spark, f"{folder}/products", "product_key", "produto", "string"
        )

    def load(self, load_number: int, lines: DataFrame) -> None:
        """Append one fact per line of ``get_valid_lines`` output. Idempotent per load number."""
        run_concurrently(
            lines.sparkSession,
            lambda: self.customers.extend(load_number, lines),
            lambda: self.products.extend(load_number, lines),
        )
        keyed_df = self.customers.with_keys(self.products.with_keys(lines))
        self.facts.append(
            load_number, keyed_df.withColumn("load_number", lit(load_number))
        )

    def sales(self) -> DataFrame:
        """Return the facts joined to the customer and product dimensions."""
        return self.products.with_values(
            self.customers.with_values(self.facts.read())
        ).select(
            "load_number",
            "id_pedido",
            "data_pedido",
            "customer_key",
            "id_cliente",
            "product_key",
            "produto",
            "quantidade",
            "valor_item",
        )
