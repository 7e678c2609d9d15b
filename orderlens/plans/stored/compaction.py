"""Compact an order table's small files into larger files sorted by order id."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    floor,
    lag,
    lit,
    struct,
    when,
)

from orderlens.functions.money import line_amount
from orderlens.operators.joins import join_aggregated
from orderlens.operators.ranking import with_global_row_number
from orderlens.sources.month_tables import (
    MONTH_COLUMN,
    MonthTable,
    in_months,
    collect_months,
)
from orderlens.sources.scratch import materialize

ROWS_PER_FILE = 500_000


def _get_file_stats(rows: DataFrame) -> DataFrame:
    """Return the row count and the minimum and maximum order id of each data file."""
    # Wrap the id in a struct so that nulls sort first instead of being ignored.
    sort_key = struct("id_pedido")
    return (
        rows.groupBy(MONTH_COLUMN, "_metadata.file_path")
        .agg(count("*"), F.min(sort_key), F.max(sort_key))
        .toDF(MONTH_COLUMN, "file", "rows", "least", "greatest")
    )


def _find_months_to_compact(
    rows: DataFrame, file_stats: DataFrame, rows_per_file: int
) -> set[date | None]:
    """Return the months with too many files, or with oversized, overlapping or unsorted files."""
    by_month = Window.partitionBy(MONTH_COLUMN)
    too_many_files = count("*").over(by_month) > ceil(
        F.sum("rows").over(by_month) / rows_per_file
    )
    overlaps = lag("greatest").over(by_month.orderBy("least", "greatest")) > col(
        "least"
    )
    needs_compaction = too_many_files | overlaps | (col("rows") > 2 * rows_per_file)
    flagged_months = collect_months(
        file_stats.withColumn("is_untidy", needs_compaction).filter("is_untidy")
    )

    # Check row-level sort order only in the remaining months, whose files are known to be small.
    sort_key = struct("id_pedido")
    by_file = Window.partitionBy("file_path").orderBy("row_index")
    remaining = rows.filter(~in_months(flagged_months))
    indexed = remaining.select(
        MONTH_COLUMN, "id_pedido", "_metadata.file_path", "_metadata.row_index"
    )
    out_of_order = indexed.withColumn(
        "descends", lag(sort_key).over(by_file) > sort_key
    ).filter("descends")
    return flagged_months | collect_months(out_of_order)


def _repartition_for_files(
    rows: DataFrame, rows_per_file: int, sizes: dict[date | None, int] | None = None
) -> DataFrame:
    """Create one sorted partition per output file. Orders may span files to cap the file size.

    ``sizes`` maps each month to its row count and is computed if not provided.
    """
    if sizes is None:
        sizes = dict(rows.groupBy(MONTH_COLUMN).count().collect())
    # Row numbers determine file boundaries, so months that fit in one file don't need them.
    large_months = {month for month, size in sizes.items() if size > rows_per_file}
    numbered = with_global_row_number(
        rows.filter(in_months(large_months)), [MONTH_COLUMN, "id_pedido"], "_position"
    )
    small_month_rows = rows.filter(in_months(sizes.keys() - large_months))

    partition_id = when(lit(False), 0)
    n_files = 0
    start_position = 1
    # Iterate in the same order as the row numbers, with the null month first.
    for month in sorted(sizes, key=lambda month: (month is not None, month)):
        file_index = 0
        if month in large_months:
            file_index = floor((col("_position") - start_position) / rows_per_file)
            start_position += sizes[month]
        partition_id = partition_id.when(
            col(MONTH_COLUMN).eqNullSafe(month), n_files + file_index
        )
        n_files += -(-sizes[month] // rows_per_file)
    combined = numbered.unionByName(small_month_rows, allowMissingColumns=True)
    repartitioned = combined.repartitionById(max(n_files, 1), partition_id.cast("int"))
    return repartitioned.drop("_position").sortWithinPartitions(
        MONTH_COLUMN, "id_pedido"
    )


def compact(table: MonthTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the months that need compaction and return control totals for every month.

    A compacted month has no more files than ``rows_per_file`` requires, none over twice that size,
    and order ids sorted within and across files, so that a lookup reads one file. Rerunning after
    an interruption completes the compaction.
    """
    repartition = partial(_repartition_for_files, rows_per_file=rows_per_file)
    table.finish(repartition)
    rows = table.read()
    file_stats = materialize(_get_file_stats(rows))
    months_to_compact = _find_months_to_compact(rows, file_stats, rows_per_file)
    # Safe to collect: there is only one row per month.
    sizes = dict(
        file_stats.filter(in_months(months_to_compact))
        .groupBy(MONTH_COLUMN)
        .sum("rows")
        .collect()
    )
    table.rewrite(months_to_compact, rows, partial(repartition, sizes=sizes))

    compacted = table.read()
    totals = compacted.groupBy(MONTH_COLUMN).agg(
        count("*").alias("line_count"),
        count_distinct("id_pedido").alias("order_count"),
        F.sum(line_amount()).alias("line_value"),
    )
    counts_before = file_stats.groupBy(MONTH_COLUMN).agg(
        count("*").alias("files_before")
    )
    counts_after = (
        _get_file_stats(compacted)
        .groupBy(MONTH_COLUMN)
        .agg(count("*").alias("files_after"), F.max("rows").alias("largest_file_rows"))
    )
    for counts in (counts_before, counts_after):
        totals = join_aggregated(totals, counts, [MONTH_COLUMN], null_is_key=True)
    return totals.withColumnRenamed(MONTH_COLUMN, "order_month")
