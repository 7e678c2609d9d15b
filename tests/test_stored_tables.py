"""Tests for the data persisted by loads and updates. Malformed records are synthetic."""

from datetime import date, datetime

import pytest

from orderlens.functions.times import Period
from orderlens.plans.ingest.loading import (
    load_files_strict,
    publish_report_with_quarantine,
    write_clean_lines,
)
from orderlens.plans.stored.documents import build_pages, export_documents
from orderlens.plans.stored.incremental import IncrementalReport, merge_monthly_batches
from orderlens.plans.stored.legacy import MergedOrderTotals
from orderlens.plans.stored.monthly import backfill_months, load_months
from orderlens.plans.stored.status import PaymentStatusTable
from orderlens.sources.batch_tables import KeyedTable
from orderlens.sources.deliveries import parse_item_deliveries, parse_payment_deliveries
from orderlens.sources.feeds import require_well_formed
from orderlens.sources.tables import Tables
from orderlens.specs import load_specification
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    get_parquet_mtimes,
    make_delivery_rows,
    create_table_df,
    create_items_df,
    make_order_line,
    payment,
    create_payments_df,
    collect_rows,
    select,
)

VALID_RECORD = "a;x;10.00;1;2025-03-04;SP;1"
INVALID_CUSTOMER_RECORD = "a;x;10.00;1;2025-03-04;SP;nobody"
DECLINED_PAYMENT_RECORD = (
    '{"id_pedido": "a", "status": false, "avaliacao_fraude": {"fraude": false}}'
)


def read_parquet_rows(spark, path, *columns):
    return collect_rows(spark.read.parquet(str(path)), *columns)


def test_strict_load_excludes_all_items_from_rejected_file(spark, tmp_path):
    delivery_rows = make_delivery_rows(
        "good", CSV_HEADER, VALID_RECORD
    ) + make_delivery_rows("bad", CSV_HEADER, VALID_RECORD, INVALID_CUSTOMER_RECORD)
    deliveries = create_table_df(
        spark, "pedidos_csv", delivery_rows + make_delivery_rows("blank", " ")
    )
    load_summary = load_files_strict(
        parse_item_deliveries(deliveries), deliveries, str(tmp_path)
    )
    expected = [("bad", 2, 1, False), ("blank", 0, 0, True), ("good", 1, 0, True)]
    assert sorted(collect_rows(load_summary)) == expected
    assert read_parquet_rows(spark, tmp_path / "accepted") == [
        ("good", *make_order_line())
    ]


def test_strict_load_excludes_all_payments_from_rejected_file(spark, tmp_path):
    delivery_rows = make_delivery_rows(
        "good", DECLINED_PAYMENT_RECORD
    ) + make_delivery_rows(
        "bad", DECLINED_PAYMENT_RECORD, '{"status": "false"}', DECLINED_PAYMENT_RECORD
    )
    deliveries = create_table_df(spark, "pagamentos_json", delivery_rows)
    load_summary = load_files_strict(
        parse_payment_deliveries(deliveries), deliveries, str(tmp_path)
    )
    assert sorted(collect_rows(load_summary)) == [
        ("bad", 3, 1, False),
        ("good", 1, 0, True),
    ]
    assert read_parquet_rows(spark, tmp_path / "accepted", "arquivo", "id_pedido") == [
        ("good", "a")
    ]


def test_require_well_formed_reports_malformed_file_name(spark):
    delivery_rows = make_delivery_rows(
        "good", CSV_HEADER, VALID_RECORD
    ) + make_delivery_rows("spoiled", CSV_HEADER, INVALID_CUSTOMER_RECORD)
    records = parse_item_deliveries(
        create_table_df(spark, "pedidos_csv", delivery_rows)
    )
    with pytest.raises(Exception, match="malformed record in spoiled"):
        require_well_formed(records).count()


def test_malformed_records_are_quarantined_with_file_name_and_raw_text(spark, tmp_path):
    items = create_table_df(
        spark,
        "pedidos_csv",
        make_delivery_rows("i", CSV_HEADER, VALID_RECORD, INVALID_CUSTOMER_RECORD),
    )
    payments = create_table_df(
        spark,
        "pagamentos_json",
        make_delivery_rows(
            "p", DECLINED_PAYMENT_RECORD, "oops", f"[{DECLINED_PAYMENT_RECORD}]"
        ),
    )
    report = publish_report_with_quarantine(
        parse_item_deliveries(items),
        parse_payment_deliveries(payments),
        str(tmp_path / "report"),
        str(tmp_path / "bad"),
    )
    assert collect_rows(report, "valor_total_pedido") == [(10,)]
    assert read_parquet_rows(spark, tmp_path / "bad/pedidos") == [
        ("i", INVALID_CUSTOMER_RECORD)
    ]
    assert set(read_parquet_rows(spark, tmp_path / "bad/pagamentos")) == {
        ("p", "oops"),
        ("p", f"[{DECLINED_PAYMENT_RECORD}]"),
    }


def test_clean_lines_are_partitioned_by_month_and_rejects_keep_raw_values(
    spark, tmp_path
):
    rejects = {
        "no_id": make_order_line(None, time="soon", uf=" sp"),
        "bad_time": make_order_line(time="2025-02-30"),
    }
    items = create_items_df(
        spark, make_order_line(), make_order_line(time="1999-12-31"), *rejects.values()
    )
    assert (
        write_clean_lines(items, str(tmp_path / "clean"), str(tmp_path / "bad")).count()
        == 4
    )
    partitions = {path.parent.name for path in get_parquet_mtimes(tmp_path / "clean")}
    assert partitions == {"order_month=2025-03-01", "order_month=1999-12-01"}
    assert (
        dict(read_parquet_rows(spark, tmp_path / "bad", "reject_reason", "raw"))
        == rejects
    )


def test_backfill_overwrites_only_target_partitions(spark, tmp_path):
    items = create_items_df(
        spark,
        *(
            make_order_line(str(month), time=f"2025-0{month}-15")
            for month in range(1, 6)
        ),
    )
    load_months(items, create_payments_df(spark, *map(payment, "123")), str(tmp_path))
    january_mtimes = get_parquet_mtimes(tmp_path / "order_month=2025-01-01")
    corrected_payments = create_payments_df(spark, *map(payment, "112245"))
    for _ in range(2):
        backfill_period = Period(date(2025, 2, 1), date(2025, 5, 1))
        table = backfill_months(
            items, corrected_payments, str(tmp_path), backfill_period
        )
        assert sorted(collect_rows(table, "id_pedido")) == [
            ("1",),
            ("2",),
            ("2",),
            ("4",),
        ]
        assert get_parquet_mtimes(tmp_path / "order_month=2025-01-01") == january_mtimes


def test_backfill_rejects_partial_months(spark, tmp_path):
    partial_month = Period(date(2025, 2, 1), date(2025, 2, 20))
    with pytest.raises(ValueError, match="first days"):
        backfill_months(
            create_items_df(spark),
            create_payments_df(spark),
            str(tmp_path),
            partial_month,
        )


def test_merge_retains_unmatched_rows_and_is_idempotent(spark, tmp_path):
    report = IncrementalReport(spark, str(tmp_path))
    columns = ("id_pedido", "valor_total_pedido", "copies")
    report.merge(
        0,
        create_items_df(spark, make_order_line("early")),
        create_payments_df(spark, payment("late")),
    )
    assert report.folded().isEmpty()
    for _ in range(2):
        report.merge(
            1,
            create_items_df(spark, make_order_line("late")),
            create_payments_df(spark, payment("early")),
        )
        assert sorted(collect_rows(report.folded(), *columns)) == [
            ("early", 10, 1),
            ("late", 10, 1),
        ]
    report.merge(
        2,
        create_items_df(spark, make_order_line("late", "5")),
        create_payments_df(spark, payment("early")),
    )
    assert sorted(collect_rows(report.folded(), *columns)) == [
        ("early", 10, 2),
        ("late", 15, 1),
    ]


def test_monthly_merge_resumes_from_first_uncommitted_batch(
    spark, tmp_path, monkeypatch
):
    items = create_items_df(
        spark,
        make_order_line("a", time="2025-02-01"),
        make_order_line("b", time="2025-03-01"),
    )
    payments = create_payments_df(
        spark, payment("a", time="2025-03-09"), payment("b", time=None)
    )
    original_upsert = KeyedTable.upsert

    def fail_on_march_batch(table, batch_id, df):
        if batch_id == 3:
            raise ConnectionError
        original_upsert(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "upsert", fail_on_march_batch)
        merge_monthly_batches(
            IncrementalReport(spark, str(tmp_path)), items, payments, 2025
        )
    mtimes_before = get_parquet_mtimes(tmp_path)
    resumed_report = IncrementalReport(spark, str(tmp_path))
    assert resumed_report.next_batch() == 3
    merge_monthly_batches(resumed_report, items, payments, 2025)
    totals = collect_rows(resumed_report.rows(), "id_pedido", "valor_total_pedido")
    assert sorted(totals) == [("a", 10), ("b", 10)]
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()


def test_merge_replaces_entire_legacy_orders_idempotently(spark, tmp_path):
    legacy_time = datetime(2024, 5, 6, 7, 8, 9, 500)
    legacy_lines = [
        make_order_line("both", time=legacy_time),
        make_order_line("both", time=legacy_time, uf="RJ"),
        make_order_line("old", time=legacy_time),
    ]
    totals = MergedOrderTotals(spark, str(tmp_path))
    totals.load_legacy(create_table_df(spark, "pedidos_legado", legacy_lines))
    for _ in range(2):
        totals.merge(
            create_items_df(
                spark,
                make_order_line("both", "3"),
                make_order_line("new", "4"),
                make_order_line("old", time="bad"),
            )
        )
        assert_same_rows(
            collect_rows(
                totals.read(), "id_pedido", "merge_action", "valor_total_pedido"
            ),
            [("both", "replaced", 3), ("new", "inserted", 4), ("old", "kept", 10)],
        )


def test_merge_preserves_previously_merged_orders(spark, tmp_path):
    totals = MergedOrderTotals(spark, str(tmp_path))
    totals.load_legacy(
        create_table_df(
            spark, "pedidos_legado", [make_order_line("a", time=datetime(2024, 5, 6))]
        )
    )
    totals.merge(
        create_items_df(
            spark,
            make_order_line("a", "3"),
            make_order_line("b", "4"),
            make_order_line("b", "4", uf="RJ"),
        )
    )
    totals.merge(create_items_df(spark, make_order_line("b", "5")))
    totals.merge(create_items_df(spark))
    result = collect_rows(
        totals.read(), "id_pedido", "merge_action", "valor_total_pedido"
    )
    assert sorted(result) == [("a", "replaced", 3), ("b", "inserted", 5)]


def test_status_upsert_ignores_stale_and_replayed_payments(spark, tmp_path):
    table = PaymentStatusTable(spark, str(tmp_path))
    newer = payment(time="2025-03-05")
    older = payment(method="boleto", status=True)
    table.upsert(create_payments_df(spark, newer))
    for record in (older, older, newer):
        table.upsert(create_payments_df(spark, record))
        assert collect_rows(table.read()) == [
            ("a", datetime(2025, 3, 5), False, False, "PIX", True)
        ]
        table.compact()
    assert len(read_parquet_rows(spark, tmp_path / "snapshot-3")) == 1


def test_pages_have_bounded_size_and_reassemble_into_documents(
    spark, awkward_tables, tmp_path
):
    tables = Tables(spark, awkward_tables)
    pages = build_pages(tables.items, tables.payments, page_size=10)
    documents = {}
    for order_id, page, page_count, order_value, *page_arrays in collect_rows(
        export_documents(pages, str(tmp_path))
    ):
        assert 1 <= page <= page_count and sum(map(len, page_arrays)) <= 25
        for document_entries, page_entries in zip(
            documents.setdefault((order_id, order_value), ([], [])), page_arrays
        ):
            document_entries += [
                tuple(fields) for *fields, copies in page_entries for _ in range(copies)
            ]
    expected = select(awkward_tables, load_specification("order_documents"))
    assert len(documents) == len(expected)
    for order_id, order_value, lines, payments in expected:
        assert_same_rows(documents[order_id, order_value][0], lines)
        assert_same_rows(documents[order_id, order_value][1], payments)
