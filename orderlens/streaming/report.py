"""Incremental report updates from the order line and payment streams."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.times import REPORTING_YEAR, Period
from orderlens.plans.report.job import read_feeds, publish_report
from orderlens.plans.report.settings import ReportSettings
from orderlens.plans.stored.incremental import IncrementalReport
from orderlens.sources.filesystem import require_inputs_outside_output
from orderlens.streaming.job import StreamingJob


class ReportStream(StreamingJob):
    """Merges streams of order lines and payments into a stored report.

    A late order line changes an already published total, which a stream-stream join cannot
    retract. Each micro-batch is therefore merged into an ``IncrementalReport``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = REPORTING_YEAR
    ) -> None:
        super().__init__(spark, folder)
        self._report = IncrementalReport(spark, folder, period)

    def result(self) -> DataFrame:
        """Return the report for all data processed so far."""
        return self._report.rows()

    def _changes(self, items: DataFrame, payments: DataFrame) -> DataFrame:
        return self._report.facts_of(items, payments)

    def _store(self, batch: int, changes: DataFrame) -> None:
        self._report.merge_facts(batch, changes)

    def _is_stored(self, batch: int) -> bool:
        return batch < self._report.next_batch()


def run_incremental_report_job(
    spark: SparkSession, settings: ReportSettings, state_path: str
) -> DataFrame:
    """Run the report job, reading only files not yet processed by a run on ``state_path``.

    Files are tracked by path, so a file must not change after it has been read successfully.
    """
    require_inputs_outside_output(spark, settings.output_path, [state_path])
    period = settings.period
    # State holds only the order lines of one period, so each period needs its own directory.
    folder = f"{state_path}/{period.start:%Y%m%dT%H%M%S}-{period.end:%Y%m%dT%H%M%S}"
    job = ReportStream(spark, folder, period)
    job.start(*read_feeds(spark, settings, streaming=True)).awaitTermination()
    return publish_report(job.result(), settings.output_path)
