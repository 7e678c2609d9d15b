"""Upsert current order totals into the legacy system's totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from orderlens.operators.joins import join_aggregated
from orderlens.operators.orders import order_totals
from orderlens.sources.batch_tables import SNAPSHOT_INTERVAL, BatchTable

# `version` identifies the merge that wrote a row; `overrides` is true if it supersedes older rows.
_SCHEMA = """
    id_pedido string, uf string, data_pedido timestamp, valor_total_pedido decimal(20,2),
    merge_action string, version long, overrides boolean
"""


class MergedOrderTotals:
    """A table of order totals in which each order comes from exactly one source system.

    ``merge_action`` records an order's lineage: 'kept' from the legacy system, 'replaced' by the
    current system, or 'inserted' if it never existed in the legacy system.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = BatchTable(
            spark, folder, _SCHEMA, self._drop_overridden, SNAPSHOT_INTERVAL
        )

    def load_legacy(self, legacy_items: DataFrame) -> None:
        """Initialise the table with the legacy totals. No-op if it is already initialised."""
        metadata = {
            "merge_action": lit("kept"),
            "version": lit(0),
            "overrides": lit(False),
        }
        self._table.append(0, order_totals(legacy_items).withColumns(metadata))

    def merge(self, items: DataFrame) -> None:
        """Idempotently upsert each order in ``items``, replacing all of its stored totals."""
        version = self._table.last_batch() + 1
        existing = (
            self.read()
            .groupBy("id_pedido")
            .agg(bool_or(col("merge_action") != "inserted").alias("was_legacy"))
        )
        merged = join_aggregated(
            order_totals(items), existing, ["id_pedido"], "left"
        ).withColumns(
            {
                "merge_action": when(col("was_legacy"), "replaced").otherwise(
                    "inserted"
                ),
                "version": lit(version),
                "overrides": col("was_legacy").isNotNull(),
            }
        )
        self._table.append(version, merged)

    def read(self) -> DataFrame:
        """Return the current order totals."""
        return self._table.read().drop("version", "overrides")

    def _drop_overridden(self, totals: DataFrame) -> DataFrame:
        """Keep each order's latest version. Rows from the latest merge bypass the join."""
        version = col("version")
        is_latest_batch = version == self._table.last_batch()
        max_version = F.max(version).alias("latest")
        overrides = totals.filter("overrides").groupBy("id_pedido").agg(max_version)
        older_rows = join_aggregated(
            totals.filter(~is_latest_batch), overrides, ["id_pedido"], "left"
        )
        active_rows = older_rows.filter(version == coalesce("latest", version)).drop(
            "latest"
        )
        return totals.filter(is_latest_batch).unionByName(active_rows)
