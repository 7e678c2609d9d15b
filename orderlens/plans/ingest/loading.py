"""Ingestion strategies that handle bad input without failing the whole job.

The file-based functions expect malformed records to be flagged already, either by reading with
``OnMalformed.MARK`` or by parsing a deliveries table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, when

from orderlens.functions.times import REPORTING_YEAR, Period, month_start
from orderlens.operators.joins import ROW_INDEX_COLUMN, join_materialized
from orderlens.operators.orders import normalize_lines
from orderlens.plans.report.declined import build_report
from orderlens.plans.report.job import read_feeds, publish_report
from orderlens.plans.report.settings import ReportSettings
from orderlens.schemas import ORDER_TOTAL_TYPE
from orderlens.session import run_concurrently
from orderlens.sources.feeds import (
    MALFORMED_TEXT,
    OnMalformed,
    malformed,
    require_well_formed,
    well_formed,
)
from orderlens.sources.filesystem import require_inputs_outside_output
from orderlens.sources.parquet import write_parquet
from orderlens.sources.scratch import staged, temporary_folder

CLEAN_COLUMNS = (
    "id_pedido",
    "produto",
    "data_criacao",
    "data_pedido",
    "uf",
    "id_cliente",
    "valor_item",
)


def _validate_files(records: DataFrame, files: DataFrame) -> DataFrame:
    return (
        records.select("arquivo", lit(True).alias("is_record"), MALFORMED_TEXT)
        .unionByName(files.select("arquivo"), allowMissingColumns=True)
        .groupBy("arquivo")
        .agg(
            count("is_record").alias("record_count"),
            count(MALFORMED_TEXT).alias("malformed_count"),
        )
        .withColumn("accepted", col("malformed_count") == 0)
    )


def load_files_strict(
    records: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Load only fully valid files and return the validation result for each file.

    A single malformed record rejects its file. ``files`` lists every ``arquivo``, so empty files
    also get a result. Results are written to ``output_dir/verdicts``, and accepted files are loaded
    in strict mode into ``output_dir/accepted``. The input is parsed once for both outputs.
    """
    with staged(records) as parsed:
        validation_results = write_parquet(
            _validate_files(parsed, files), f"{output_dir}/verdicts"
        )
        rejected = validation_results.filter(~col("accepted")).select("arquivo")
        accepted = join_materialized(
            parsed, rejected, "arquivo", [ROW_INDEX_COLUMN], "left_anti"
        )
        write_parquet(require_well_formed(accepted), f"{output_dir}/accepted")
    return validation_results


def publish_report_with_quarantine(
    item_records: DataFrame,
    payment_records: DataFrame,
    output_path: str,
    quarantine_path: str,
    period: Period = REPORTING_YEAR,
) -> DataFrame:
    """Quarantine malformed records and publish the report from the well-formed ones.

    The quarantine has one directory per feed, with each malformed record's file name and raw text.
    Each feed is parsed once and pruned to the columns that the report and the quarantine need.
    """
    spark = item_records.sparkSession
    items = item_records.drop("produto", "id_cliente")
    payments = payment_records.drop("valor_pagamento", "data_processamento")
    with temporary_folder(spark, "parsed-feeds") as staging_dir:

        def clean_feed(feed_name: str, records: DataFrame) -> DataFrame:
            parsed = write_parquet(records, f"{staging_dir}/{feed_name}")
            write_parquet(
                malformed(parsed).hint("rebalance"), f"{quarantine_path}/{feed_name}"
            )
            return well_formed(parsed)

        feeds = run_concurrently(
            spark,
            lambda: clean_feed("pedidos", items),
            lambda: clean_feed("pagamentos", payments),
        )
        return publish_report(build_report(*feeds, period), output_path)


def run_permissive_report_job(
    spark: SparkSession, settings: ReportSettings, quarantine_path: str
) -> DataFrame:
    """Run the report job, quarantining malformed records instead of failing."""
    reserved_paths = [settings.items_path, settings.payments_path, settings.output_path]
    require_inputs_outside_output(spark, quarantine_path, reserved_paths)
    require_inputs_outside_output(spark, settings.output_path, [quarantine_path])
    feeds = read_feeds(spark, settings, OnMalformed.MARK)
    return publish_report_with_quarantine(
        *feeds, settings.output_path, quarantine_path, settings.period
    )


def write_clean_lines(
    items: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines partitioned by ``order_month``, quarantine the rest, and return both.

    Quarantined lines are stored with their original values in ``raw`` and a ``reject_reason``.
    Valid lines are written without a shuffle: each task writes a partition for every month it read.
    """
    reject_reason = when(col("id_pedido").isNull(), "no_id").when(
        col("data_pedido").isNull(), "bad_time"
    )
    lines = normalize_lines(
        items.withColumn("raw", struct(*items.columns))
    ).withColumns(
        {
            "valor_item": col("valor_item").cast(ORDER_TOTAL_TYPE),
            "reject_reason": reject_reason,
        }
    )
    is_valid = col("reject_reason").isNull()
    valid_lines = lines.filter(is_valid).select(
        *CLEAN_COLUMNS, month_start("data_pedido").alias("order_month")
    )
    rejected_lines = lines.filter(~is_valid).select(
        *CLEAN_COLUMNS, "reject_reason", "raw"
    )
    stored, quarantined = run_concurrently(
        items.sparkSession,
        lambda: write_parquet(valid_lines, table_path, ["order_month"]).drop(
            "order_month"
        ),
        lambda: write_parquet(rejected_lines.hint("rebalance"), quarantine_path).drop(
            "raw"
        ),
    )
    return stored.unionByName(quarantined, allowMissingColumns=True)
