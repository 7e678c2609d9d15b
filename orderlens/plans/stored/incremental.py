"""Update the report incrementally as batches of order lines and payments arrive in any order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, when

from orderlens.functions.times import REPORTING_YEAR, Period
from orderlens.operators.cleaning import with_timestamp
from orderlens.operators.orders import TOTAL_KEYS, get_valid_lines
from orderlens.operators.payments import filter_outcome, select_payment_methods
from orderlens.operators.repeats import repeat_rows
from orderlens.plans.report.declined import join_payments
from orderlens.schemas import ORDER_TOTAL_TYPE
from orderlens.session import run_concurrently
from orderlens.sources.batch_tables import (
    SNAPSHOT_INTERVAL,
    BatchTable,
    KeyedTable,
    TableLayout,
)
from orderlens.sources.parquet import write_parquet
from orderlens.sources.scratch import temporary_folder

# Each fact is a per-batch aggregate: an order subtotal, or a decline count per order and method.
_FACT_SCHEMA = """
    id_pedido string, uf string, data_pedido timestamp, subtotal decimal(30,2),
    forma_pagamento string, copies long
"""
_REPORT_SCHEMA = """
    id_pedido string, uf string, forma_pagamento string, valor_total_pedido decimal(20,2),
    data_pedido timestamp, copies long
"""
_KEYS = (*TOTAL_KEYS, "forma_pagamento")

_FINAL_BATCH = 13


def _aggregate_facts(facts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("subtotal", "copies"))
    return facts.groupBy(*_KEYS).agg(*sums)


class IncrementalReport:
    """A persisted report equivalent to a full recompute over all batches merged so far.

    Lines and payments are stored as small pre-aggregated facts even when unmatched, since the other
    side may arrive in any later batch. A merge recomputes and upserts only the orders in its batch.

    Facts are bucketed by order id, so a merge shuffles the new batch but never the history.
    Joins run per bucket and are never broadcast, which keeps batch data off the driver.
    Sorting within files separates declines from totals, so a scan of one type skips the other.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: Period = REPORTING_YEAR,
        buckets: int | None = None,
    ) -> None:
        self._period = period
        layout = TableLayout(["data_pedido"], "id_pedido", buckets)
        self._facts = BatchTable(
            spark,
            f"{folder}/facts",
            _FACT_SCHEMA,
            _aggregate_facts,
            SNAPSHOT_INTERVAL,
            layout,
        )
        self._report = KeyedTable(spark, f"{folder}/report", _REPORT_SCHEMA, _KEYS)

    def next_batch(self) -> int:
        """Return the id of the first unmerged batch, where an interrupted run resumes."""
        return self._report.last_batch() + 1

    def facts_of(self, items: DataFrame, payments: DataFrame) -> DataFrame:
        """Extract the report's facts from batch or streaming lines and payments."""
        subtotal = col("valor_item").cast(ORDER_TOTAL_TYPE).alias("subtotal")
        lines = get_valid_lines(items, self._period).select(*TOTAL_KEYS, subtotal)
        declines = select_payment_methods(filter_outcome(payments)).withColumn(
            "copies", lit(1)
        )
        return lines.unionByName(declines, allowMissingColumns=True)

    def merge(self, batch_id: int, items: DataFrame, payments: DataFrame) -> None:
        """Merge a batch of new lines and payments. Idempotent for a given ``batch_id``."""
        self.merge_facts(batch_id, self.facts_of(items, payments))

    def merge_facts(self, batch_id: int, facts: DataFrame) -> None:
        """Like ``merge``, but takes the output of ``facts_of``, which is read only once."""
        if self._report.has_batch(batch_id):
            return
        self._facts.append(batch_id, _aggregate_facts(facts))
        history = self._facts.scan()
        is_decline = col("data_pedido").isNull()

        def aggregate_history(predicate: Column, orders: DataFrame) -> DataFrame:
            order_ids = orders.select("id_pedido").hint("merge")
            return _aggregate_facts(
                history.filter(predicate).join(order_ids, "id_pedido", "left_semi")
            )

        declines = aggregate_history(is_decline, self._facts.read_batch(batch_id))
        total = col("subtotal").cast(ORDER_TOTAL_TYPE).alias("valor_total_pedido")
        totals = aggregate_history(~is_decline, declines).select(*TOTAL_KEYS, total)
        methods = declines.select("id_pedido", "forma_pagamento", "copies").hint(
            "merge"
        )
        self._report.upsert(batch_id, join_payments(totals, methods))

    def folded(self) -> DataFrame:
        """Return the deduplicated report, with each row's count in ``copies``."""
        return self._report.read()

    def rows(self) -> DataFrame:
        """Return the report with one row per qualifying payment."""
        return repeat_rows(self.folded(), "copies")


def _month_batch_number(timestamp: Column, year: int) -> Column:
    """Return the month (1-12) within ``year``, 0 before it, and the final batch after it or if null."""
    batch_id = when(F.year(timestamp) < year, 0).when(
        F.year(timestamp) == year, month(timestamp)
    )
    return batch_id.otherwise(_FINAL_BATCH)


def merge_monthly_batches(
    report: IncrementalReport, items: DataFrame, payments: DataFrame, year: int
) -> None:
    """Merge full tables into a report in monthly batches, starting at the first unmerged batch.

    Earlier years go in the first batch; later years and invalid timestamps go in the last. Each
    table is partitioned by batch once, so that a batch reads only its own files.
    """
    spark = items.sparkSession
    with temporary_folder(spark, "monthly-batches") as folder:

        def write_batches(df: DataFrame, time_column: str) -> DataFrame:
            parsed = with_timestamp(df, time_column, "_time")
            batched = parsed.withColumn(
                "batch", _month_batch_number(col("_time"), year)
            ).drop("_time")
            return write_parquet(batched, f"{folder}/{time_column}", ["batch"])

        feeds = run_concurrently(
            spark,
            lambda: write_batches(items.drop("produto", "id_cliente"), "data_criacao"),
            lambda: write_batches(
                filter_outcome(payments).drop("valor_pagamento"), "data_processamento"
            ),
        )
        for batch_id in range(report.next_batch(), _FINAL_BATCH + 1):
            report.merge(
                batch_id, *(feed.filter(col("batch") == batch_id) for feed in feeds)
            )
