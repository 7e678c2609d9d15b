"""Month-partitioned Parquet tables whose partitions can be rewritten without data loss.

Spark's overwrite is not atomic, so a rewrite first stages its rows in a write-ahead journal. Until
the rewrite completes, readers load the affected months from the journal, and a later run resumes
it if interrupted. A table supports only one writer at a time.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import DateType, StructField, StructType

from orderlens.sources.filesystem import (
    list_committed_subfolders,
    get_first_parquet_files,
)
from orderlens.sources.parquet import write_parquet

MONTH_COLUMN = "row_month"

LayoutTransform = Callable[[DataFrame], DataFrame]

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def in_months(months: Collection[date | None]) -> Column:
    """Build a filter for these months that supports partition pruning and is never null."""
    month = col(MONTH_COLUMN)
    is_listed = month.isNotNull() & month.isin(*filter(None, months))
    return (is_listed | month.isNull()) if None in months else is_listed


def collect_months(df: DataFrame) -> set[date | None]:
    """Collect the distinct months to the driver. The date range bounds the result size."""
    return {month for (month,) in df.select(MONTH_COLUMN).distinct().collect()}


class MonthTable:
    """A table of ``schema`` partitioned by ``row_month`` (null for rows without a timestamp)."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._data = f"{folder}/data"
        self._journal = f"{folder}/journal"
        self._schema = StructType([*schema, StructField(MONTH_COLUMN, DateType())])

    def append(self, df: DataFrame, month: Column) -> None:
        """Append rows unchanged to their month partitions as new Snappy files."""
        writer = df.withColumn(MONTH_COLUMN, month).write
        writer.parquet(
            self._data, "append", partitionBy=MONTH_COLUMN, compression="snappy"
        )

    def read(self) -> DataFrame:
        """Return every row exactly once, even after an interrupted rewrite."""
        df = self._open(self._data)
        if months := self._pending_months():
            return df.filter(~in_months(months)).union(
                self._open(f"{self._journal}/rows")
            )
        return df

    def rewrite(
        self,
        months: Collection[date | None],
        df: DataFrame,
        layout_fn: LayoutTransform | None = None,
    ) -> None:
        """Overwrite whole months with ``df``, using ``layout_fn``, if given, for the file layout.

        Call ``finish`` before reading the rows that are passed here.
        """
        if self._pending_months():
            raise RuntimeError(
                f"an earlier rewrite of {self._data} has to be finished first"
            )
        if months:
            write_parquet(df.filter(in_months(months)), f"{self._journal}/rows")
            self._note_pending(months)
            self.finish(layout_fn)

    def finish(self, layout_fn: LayoutTransform | None = None) -> None:
        """Apply any pending rewrite and clear the journal."""
        if months := self._pending_months():
            self._overwrite(months, self._open(f"{self._journal}/rows"), layout_fn)
            self._note_pending([])
        if list_committed_subfolders(self._spark, self._journal):
            write_parquet(self._no_rows(), f"{self._journal}/rows")

    def _overwrite(
        self, months: set, df: DataFrame, layout_fn: LayoutTransform | None
    ) -> None:
        folders = {
            month: f"{MONTH_COLUMN}={month or _NULL_PARTITION}" for month in months
        }
        old_files = get_first_parquet_files(self._spark, self._data, folders.values())
        output_df = layout_fn(df) if layout_fn else df
        writer = output_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self._data, "overwrite", partitionBy=MONTH_COLUMN, compression="snappy"
        )
        # Dynamic overwrite skips months with no new rows. Rescan df only if old files remain.
        if (
            old_files.items()
            & get_first_parquet_files(self._spark, self._data, folders.values()).items()
        ):
            for month in months - collect_months(df):
                write_parquet(
                    self._no_rows().drop(MONTH_COLUMN), f"{self._data}/{folders[month]}"
                )

    def _open(self, path: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(path)

    def _no_rows(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet()

    def _note_pending(self, months: Collection[date | None]) -> None:
        month_col = explode(lit(list(months)).cast("array<date>")).alias(MONTH_COLUMN)
        single_row_df = self._spark.range(1, numPartitions=1)
        write_parquet(single_row_df.select(month_col), f"{self._journal}/months")

    def _pending_months(self) -> set[date | None]:
        if "months" not in list_committed_subfolders(self._spark, self._journal):
            return set()
        return collect_months(self._open(f"{self._journal}/months").coalesce(1))
