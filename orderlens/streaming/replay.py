"""Backfill a streaming job's output by replaying stored tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, substring, xxhash64

from orderlens.operators.cleaning import resolve_column_name
from orderlens.operators.orders import TIME_COLUMNS
from orderlens.session import run_concurrently
from orderlens.sources.scratch import temporary_folder
from orderlens.streaming.job import StreamingJob

_DATE_LENGTH = len("yyyy-MM-dd")


def _arrival_key(table: DataFrame) -> Column:
    """Return the key that assigns rows to batches: the source file, or else the event date."""
    if "arquivo" in table.columns:
        return col("arquivo")
    time_col = resolve_column_name(table, [*TIME_COLUMNS, "data_processamento"])
    return substring(col(time_col).cast("string"), 1, _DATE_LENGTH)


def replay(job: StreamingJob, *tables: DataFrame, batches: int = 3) -> DataFrame:
    """Replay whole tables through a new job in several batches and return its output.

    Rows are hashed into batches by file or date, so most of the data arrives out of order.
    The job restarts from its checkpoint for each batch, as it would under a scheduler.
    """
    spark = tables[0].sparkSession

    def stage_batch(table: DataFrame, batch: int, landing_dir: str) -> DataFrame:
        assigned_batch = pmod(xxhash64(_arrival_key(table)), lit(batches))
        table.filter(assigned_batch == batch).write.parquet(landing_dir, mode="append")
        return spark.readStream.schema(table.schema).parquet(landing_dir)

    with temporary_folder(spark, "replay") as folder:
        for batch in range(batches):
            staging_tasks = (
                partial(stage_batch, table, batch, f"{folder}/{index}")
                for index, table in enumerate(tables)
            )
            job.start(*run_concurrently(spark, *staging_tasks)).awaitTermination()
    return job.result()
