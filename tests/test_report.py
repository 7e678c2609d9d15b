"""Unit tests for each of the report's business rules, using hand-written rows."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from orderlens.functions.outcomes import PaymentOutcome
from orderlens.functions.times import Period
from orderlens.plans.report.audit import compare_reports
from orderlens.plans.report.declined import build_sorted_report
from orderlens.plans.report.queries import declined_orders_report
from orderlens.specs import load_specification
from tests.support import (
    connect_duckdb,
    create_items_df,
    make_order_line,
    payment,
    create_payments_df,
    collect_rows,
)


@pytest.fixture
def report(spark):
    def run_report(
        lines, payments=(payment(),), columns=("valor_total_pedido",), **options
    ):
        result = build_sorted_report(
            create_items_df(spark, *lines),
            create_payments_df(spark, *payments),
            **options,
        )
        return collect_rows(result, *columns)

    return run_report


def test_normalizes_codes_and_sums_order_lines(report):
    lines = [
        make_order_line(price="19.90", quantity=3, uf=" mg "),
        make_order_line(price="0.35", quantity=2, uf="MG"),
    ]
    rows = report(lines, [payment(method=" cartão ")], columns=())
    assert rows == [("a", "MG", "CARTÃO", Decimal("60.40"), datetime(2025, 3, 4))]


def test_includes_only_orders_in_reporting_year(report):
    times = ["2024-12-31T23:59:59", "2025-01-01", "2025-12-31 23:59:59", "2026-01-01"]
    lines = [make_order_line(order=time, time=time) for time in times]
    payments = [payment(order=time, time="never") for time in times]
    assert report(lines, payments, ["id_pedido"]) == [(times[1],), (times[2],)]


def test_includes_only_declined_non_fraudulent_payments(report):
    excluded_payments = [
        payment(status=True),
        payment(fraud=True),
        payment(status=None),
        payment(fraud=None),
    ]
    assert (
        report([make_order_line()], [*excluded_payments, payment(assessed=False)]) == []
    )


def test_period_and_outcome_are_configurable(report):
    lines = [make_order_line(time="2023-05-06", price="7"), make_order_line()]
    payments = [payment(status=True, fraud=True), payment()]
    options = {
        "period": Period.year(2023),
        "outcome": PaymentOutcome(approved=True, fraud=True),
    }
    assert report(lines, payments, **options) == [(7,)]


def test_join_keys_require_exact_non_null_match(report):
    assert (
        report(
            [make_order_line("a"), make_order_line(None)],
            [payment("A"), payment(" a"), payment(None)],
        )
        == []
    )


def test_order_totals_are_grouped_by_state_and_timestamp(report):
    lines = [
        make_order_line(price="1", uf="RJ"),
        make_order_line(price="2"),
        make_order_line(price="4", time="2025-03-05"),
    ]
    assert report([*lines, make_order_line(price="8", time="2025-03-05T00:00:00")]) == [
        (1,),
        (2,),
        (12,),
    ]


def test_emits_full_total_per_decline_regardless_of_approvals(report):
    assert report(
        [make_order_line(), make_order_line()],
        [payment(), payment(), payment(status=True)],
    ) == [(20,), (20,)]


def test_ignores_null_line_amounts_but_keeps_order(report):
    assert report(
        [
            make_order_line(price=None),
            make_order_line(price="-3"),
            make_order_line(price="0"),
        ]
    ) == [(-3,)]
    assert report([make_order_line(price=None), make_order_line(quantity=None)]) == [
        (None,)
    ]


@pytest.mark.parametrize("quantities", [[1000], [60, 60], [1000, -1000]])
def test_line_or_total_overflow_raises(spark, quantities):
    items = create_items_df(
        spark,
        *(make_order_line(price="9999999999999999.99", quantity=q) for q in quantities),
    )
    with pytest.raises(ArithmeticException):
        build_sorted_report(items, create_payments_df(spark, payment())).collect()


def test_sorts_ascending_in_byte_order_with_nulls_first(report):
    states = [None, "", "AC", "ZZ", "ÁC"]
    methods = [None, "BOLETO", "PIX"]
    lines = [
        make_order_line(uf=uf, time=f"2025-03-0{day}")
        for uf in reversed(states)
        for day in (2, 1)
    ]
    payments = [payment(method=method) for method in reversed(methods)]
    assert report(lines, payments, ["uf", "forma_pagamento", "data_pedido"]) == [
        (uf, method, datetime(2025, 3, day))
        for uf in states
        for method in methods
        for day in (1, 2)
    ]


def test_sort_order_holds_across_partitions(spark, as_if_large, shop_tables):
    expected = (
        connect_duckdb(shop_tables)
        .sql(load_specification("declined_orders_report"))
        .fetchall()
    )
    assert collect_rows(declined_orders_report(spark, shop_tables)) == expected


def test_timestamps_are_utc_regardless_of_session_time_zone(
    spark, set_conf, awkward_tables
):
    expected = collect_rows(declined_orders_report(spark, awkward_tables))
    set_conf({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    assert collect_rows(declined_orders_report(spark, awkward_tables)) == expected


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, set_conf, shop_tables, capsys
):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    declined_orders_report(spark, shop_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(data_criacao,2025-01-01)" in plan
    assert (
        "Not(EqualTo(status,true)), Not(EqualTo(avaliacao_fraude.fraude,true))" in plan
    )
    assert not [
        column for column in ("produto", "id_cliente", "score") if column in plan
    ]
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    ("kind", "written", "expected"),
    [
        ("string", "2025-06-07 08:09:10", datetime(2025, 6, 7, 8, 9, 10)),
        (
            "timestamp",
            "2025-06-07 08:09:10.25",
            datetime(2025, 6, 7, 8, 9, 10, 250_000),
        ),
        (
            "timestamp_ntz",
            "2025-06-07 08:09:10.25",
            datetime(2025, 6, 7, 8, 9, 10, 250_000),
        ),
        ("date", date(2025, 6, 7), datetime(2025, 6, 7)),
    ],
)
def test_falls_back_to_legacy_timestamp_column(spark, kind, written, expected):
    items = create_items_df(spark, make_order_line()).drop("data_criacao")
    items = items.withColumn("data_pedido", lit(written).cast(kind))
    result = build_sorted_report(items, create_payments_df(spark, payment()))
    assert collect_rows(result, "data_pedido") == [(expected,)]


def test_current_timestamp_column_takes_precedence_even_when_null(spark):
    items = create_items_df(spark, make_order_line(time=None)).withColumn(
        "data_pedido", lit("2025-06-07")
    )
    assert build_sorted_report(items, create_payments_df(spark, payment())).isEmpty()


def test_missing_timestamp_column_raises(spark):
    with pytest.raises(ValueError, match="data_criacao"):
        build_sorted_report(
            create_items_df(spark, make_order_line()).drop("data_criacao"),
            create_payments_df(spark),
        )


def test_compare_reports_classifies_row_level_changes(spark):
    lines = [
        make_order_line(order_id, None, uf=None)
        for order_id in ("same", "added", "removed", "recounted")
    ]

    def build_report_version(price, *extra_order_ids):
        items = create_items_df(spark, *lines, make_order_line("repriced", price))
        common_order_ids = ("same", "repriced", "recounted")
        return build_sorted_report(
            items,
            create_payments_df(
                spark, *map(payment, common_order_ids + extra_order_ids)
            ),
        )

    changes_df = compare_reports(
        build_report_version(None, "removed"),
        build_report_version("7", "added", "recounted"),
    )
    change_types = ["added", "recounted", "removed", "repriced"]
    assert sorted(collect_rows(changes_df, "id_pedido", "change")) == list(
        zip(change_types, change_types)
    )


def test_order_with_many_declines_is_spread_across_partitions(spark, as_if_large):
    copy_index = explode(sequence(lit(1), lit(400_000)))
    payments = (
        create_payments_df(spark, payment()).withColumn("copy", copy_index).drop("copy")
    )
    report_df = build_sorted_report(create_items_df(spark, make_order_line()), payments)
    partition_sizes = Counter(
        report_df.select(spark_partition_id()).toArrow().column(0).to_pylist()
    )
    assert (
        partition_sizes.total() == 400_000 and max(partition_sizes.values()) < 150_000
    )
