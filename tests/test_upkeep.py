"""Tests for warehouse loads, data erasure and compaction, including simulated failures."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from orderlens.operators.orders import get_valid_lines
from orderlens.plans.stored.compaction import compact
from orderlens.plans.stored.retention import (
    erase_inactive_customer_data,
    derive_partition_month,
)
from orderlens.plans.stored.warehouse import SalesWarehouse
from orderlens.sources.month_tables import MONTH_COLUMN, MonthTable, in_months
from tests.event_log import recorded
from tests.support import (
    get_parquet_mtimes,
    create_table_df,
    create_items_df,
    make_order_line,
    payment,
    create_payments_df,
    collect_rows,
)


def create_monthly_table(folder, *batches):
    table = MonthTable(batches[0].sparkSession, str(folder), batches[0].schema)
    for batch_df in batches:
        table.append(batch_df, derive_partition_month(batch_df))
    return table


def inject_overwrite_failure(monkeypatch, fail_on_call):
    """Make the given overwrite call empty its partitions and raise, Spark's worst-case failure."""
    original_overwrite = MonthTable._overwrite
    call_counter = count(1)

    def failing_overwrite(table, months, df, arrange):
        should_fail = next(call_counter) == fail_on_call
        original_overwrite(table, months, df.limit(0) if should_fail else df, None)
        if should_fail:
            raise ConnectionError

    monkeypatch.setattr(MonthTable, "_overwrite", failing_overwrite)


def read_order_ids_by_file(folder):
    rows_by_file = {
        path: pq.ParquetFile(path).read().to_pylist()
        for path in get_parquet_mtimes(folder)
    }
    return {
        path: [row["id_pedido"] for row in rows] for path, rows in rows_by_file.items()
    }


def test_warehouse_load_assigns_contiguous_surrogate_keys_and_is_idempotent(
    spark, tmp_path
):
    first_batch = [
        make_order_line(product="m", customer=9),
        make_order_line(product=None, customer=5),
    ]
    second_batch = [
        make_order_line(product="a", customer=None),
        make_order_line(product="m", customer=1),
    ] * 2
    for load_number, lines in [(1, first_batch), (2, second_batch), (2, second_batch)]:
        warehouse = SalesWarehouse(spark, str(tmp_path))
        warehouse.load(load_number, get_valid_lines(create_items_df(spark, *lines)))
    assert sorted(collect_rows(warehouse.customers.table.read())) == [
        (0, None),
        (1, 5),
        (2, 9),
        (3, 1),
    ]
    assert sorted(collect_rows(warehouse.products.table.read())) == [
        (0, None),
        (1, "m"),
        (2, "a"),
    ]
    keys = collect_rows(
        warehouse.facts.read(), "load_number", "customer_key", "product_key"
    )
    assert sorted(keys) == [
        (1, 1, 0),
        (1, 2, 1),
        (2, 0, 2),
        (2, 0, 2),
        (2, 3, 1),
        (2, 3, 1),
    ]


@pytest.mark.parametrize("stop", [1, 3])
def test_erasure_resumes_after_failure_and_leaves_no_erased_rows_on_disk(
    spark, tmp_path, monkeypatch, stop
):
    lines = [
        make_order_line("gone", time=time, customer=1) for time in ("2024-02-01", None)
    ]
    lines += [
        make_order_line("shared", time="2024-03-01", customer=customer_id)
        for customer_id in (1, 2)
    ]
    lines += [
        make_order_line("new", customer=2),
        make_order_line("undated", time=None, customer=3),
    ]
    legacy = create_table_df(
        spark,
        "pedidos_legado",
        [make_order_line("gone", time=datetime(2023, 1, 2), customer=1)],
    )
    payments = create_payments_df(
        spark, *map(payment, ["gone", "shared", "unknown", None])
    )
    sources = {
        "items": create_items_df(spark, *lines),
        "legacy": legacy,
        "payments": payments,
    }
    tables = [create_monthly_table(tmp_path / name, df) for name, df in sources.items()]
    unaffected_mtimes = get_parquet_mtimes(tmp_path / "items/data/row_month=2025-03-01")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_overwrite_failure(patch, stop)
        erase_inactive_customer_data(*tables, date(2025, 1, 1))
    erase_inactive_customer_data(*tables, date(2025, 1, 1))
    remaining_counts = Counter(
        order_id
        for order_ids in read_order_ids_by_file(tmp_path).values()
        for order_id in order_ids
    )
    assert remaining_counts == {
        "shared": 2,
        "new": 1,
        "undated": 1,
        "unknown": 1,
        None: 1,
    }
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )
    assert set(
        collect_rows(
            erase_inactive_customer_data(*tables, date(2025, 1, 1)), "erased_rows"
        )
    ) == {(0,)}


def create_source_tables(spark, folder, lines=(), legacy_lines=(), payments=()):
    sources = {"pedidos": lines, "pedidos_legado": legacy_lines, "pagamentos": payments}
    return [
        create_monthly_table(folder / name, create_table_df(spark, name, rows))
        for name, rows in sources.items()
    ]


def test_erasure_limits_scans_of_retained_rows(spark, tmp_path):
    lines = [make_order_line(str(n), customer=n) for n in range(3000)]
    lines.append(make_order_line("gone", time="2024-02-01", customer=-1))
    payments = [
        *(payment(str(n)) for n in range(1000)),
        payment("gone", time="2024-02-01"),
    ]
    tables = create_source_tables(spark, tmp_path, lines, payments=payments)
    with recorded(spark) as metrics:
        counts = collect_rows(
            erase_inactive_customer_data(*tables, date(2025, 1, 1)),
            "kept_rows",
            "erased_rows",
        )
    assert sorted(counts) == [(0, 1), (0, 1), (1000, 0), (3000, 0)]
    assert 0 < metrics.rows_read < 3 * len(lines) + 2.5 * len(payments)


@pytest.mark.parametrize("broadcast_bound", ["10m", "-1"])
def test_erasure_summary_handles_nulls_and_duplicates(
    spark, set_conf, tmp_path, broadcast_bound
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_bound})
    order_ids = ["gone", "gone", "anonymous", "resold", None]
    lines = [
        make_order_line(order_id, time="2024-02-01", customer=1)
        for order_id in order_ids
    ]
    lines += [
        make_order_line("gone", time=None, customer=1),
        make_order_line("resold", customer=None),
    ]
    lines += [make_order_line("anonymous", time="2024-02-01", customer=None)]
    lines += [
        make_order_line("returned", time="2024-02-01", customer=2),
        make_order_line("b", time=None, customer=3),
    ]
    legacy_lines = [make_order_line("older", time=datetime(2023, 1, 2), customer=1)] * 2
    legacy_lines += [
        make_order_line("again", price=None, time=datetime(2025, 1, 1), customer=2)
    ]
    payments = [*map(payment, [*order_ids, "returned"]), payment("older", time=None)]
    tables = create_source_tables(spark, tmp_path, lines, legacy_lines, payments)
    assert set(
        collect_rows(erase_inactive_customer_data(*tables, date(2025, 1, 1)))
    ) == {
        ("pedidos", None, 1, 1, 10),
        ("pedidos", date(2024, 2, 1), 2, 5, 20),
        ("pedidos", date(2025, 3, 1), 1, 0, 10),
        ("pedidos_legado", date(2023, 1, 1), 0, 2, 0),
        ("pedidos_legado", date(2025, 1, 1), 1, 0, 0),
        ("pagamentos", None, 0, 1, 0),
        ("pagamentos", date(2025, 3, 1), 4, 2, 40),
    }


def test_erasure_of_empty_tables_returns_empty_summary(spark, tmp_path):
    assert (
        collect_rows(
            erase_inactive_customer_data(
                *create_source_tables(spark, tmp_path), date(2025, 1, 1)
            )
        )
        == []
    )


def test_compaction_recovers_from_failure_and_skips_compacted_partitions(
    spark, tmp_path, monkeypatch
):
    march_lines = [
        make_order_line(None if n % 9 == 0 else "hot" if n % 2 else str(n))
        for n in range(45)
    ]
    batches = [
        create_items_df(spark, *march_lines[n::4], make_order_line(str(n), time=None))
        for n in range(4)
    ]
    for month, order_ids in {"04": [None, "a", "b"], "05": ["b", "a"]}.items():
        lines = (
            make_order_line(order_id, time=f"2025-{month}-01") for order_id in order_ids
        )
        batches.append(create_items_df(spark, *lines).coalesce(1))
    table = create_monthly_table(tmp_path, *batches)
    expected_rows = Counter(collect_rows(table.read()))
    april_mtimes = get_parquet_mtimes(tmp_path / "data/row_month=2025-04-01")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_overwrite_failure(patch, 1)
        compact(table, rows_per_file=10)
    assert Counter(collect_rows(table.read())) == expected_rows
    summary = compact(table, rows_per_file=10)
    counts = collect_rows(summary, "line_count", "files_after", "largest_file_rows")
    assert sorted(counts) == [(2, 1, 2), (3, 1, 3), (4, 1, 4), (45, 5, 10)]
    assert (
        Counter(collect_rows(table.read())) == expected_rows
        and april_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )

    order_ids_by_partition = defaultdict(list)
    for path, order_ids in read_order_ids_by_file(tmp_path / "data").items():
        order_ids_by_partition[path.parent] += [
            order_id or "" for order_id in order_ids
        ]
    assert all(
        order_ids == sorted(order_ids) for order_ids in order_ids_by_partition.values()
    )
    compacted_mtimes = get_parquet_mtimes(tmp_path / "data")
    compact(table, rows_per_file=10)
    assert get_parquet_mtimes(tmp_path / "data") == compacted_mtimes


@pytest.mark.parametrize(("rows_per_file", "passes"), [(2000, 5), (500, 8)])
def test_compaction_limits_table_scans(spark, tmp_path, rows_per_file, passes):
    lines = [make_order_line(str(n), time=f"2025-0{1 + n % 2}-04") for n in range(4000)]
    table = create_monthly_table(
        tmp_path, *(create_items_df(spark, *lines[n::3]) for n in range(3))
    )
    with recorded(spark) as metrics:
        counts = collect_rows(
            compact(table, rows_per_file), "order_count", "largest_file_rows"
        )
    assert counts == [(2000, rows_per_file)] * 2
    assert 0 < metrics.rows_read < (passes + 0.5) * len(lines)


def test_compaction_splits_and_summarizes_uneven_partitions_with_nulls_and_duplicates(
    spark, tmp_path
):
    order_ids_by_time = {
        None: [None, *"aaab"],
        "2025-01-04": "ba",
        "2025-02-04": "gfedcba",
    }
    lines = [
        make_order_line(order_id, time=time)
        for time in order_ids_by_time
        for order_id in order_ids_by_time[time]
    ]
    # March is stored as two files of three rows each, so it needs no compaction.
    lines += [make_order_line(None, price=None, time="2025-03-04")] * 3
    table = create_monthly_table(
        tmp_path, create_items_df(spark, *lines), create_items_df(spark, *lines)
    )
    expected_rows = Counter(collect_rows(table.read()))
    assert set(collect_rows(compact(table, rows_per_file=4).drop("files_before"))) == {
        (None, 10, 2, 100, 3, 4),
        (date(2025, 1, 1), 4, 2, 40, 1, 4),
        (date(2025, 2, 1), 14, 7, 140, 4, 4),
        (date(2025, 3, 1), 6, 0, None, 2, 3),
    }
    assert Counter(collect_rows(table.read())) == expected_rows
    february_order_ids = read_order_ids_by_file(
        tmp_path / "data/row_month=2025-02-01"
    ).values()
    assert list(map("".join, february_order_ids)) == ["aabb", "ccdd", "eeff", "gg"]


def test_compaction_of_empty_table_returns_empty_summary(spark, tmp_path):
    assert (
        collect_rows(compact(create_monthly_table(tmp_path, create_items_df(spark))))
        == []
    )


@pytest.mark.parametrize(
    "months", [[], [None], [date(2025, 3, 1)], [None, date(2025, 3, 1)]]
)
def test_in_months_is_null_safe(spark, months):
    all_months = [None, date(2025, 3, 1), date(2025, 4, 1)]
    df = spark.range(1).select(explode(lit(all_months)).alias(MONTH_COLUMN))
    assert collect_rows(df.select(in_months(months))) == [
        (month in months,) for month in all_months
    ]


def test_rewrite_clears_target_partitions_without_replacement_rows(spark, tmp_path):
    order_times = {
        "undated": None,
        "march": "2025-03-04",
        "april": "2025-04-04",
        "may": "2025-05-04",
    }
    lines = (
        make_order_line(order_id, time=time) for order_id, time in order_times.items()
    )
    table = create_monthly_table(tmp_path, create_items_df(spark, *lines))
    april_df = table.read().filter("id_pedido = 'april'")
    table.rewrite([None, date(2025, 3, 1), date(2025, 4, 1)], april_df)
    assert sum(read_order_ids_by_file(tmp_path).values(), []) == ["april", "may"]
