"""Tests for the scan and shuffle costs that determine whether jobs scale."""

from datetime import date

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from orderlens.catalog import QUERIES
from orderlens.models import recommendations
from orderlens.operators.components import connected_components
from orderlens.operators.joins import join_salted
from orderlens.operators.payments import filter_processed_before
from orderlens.plans.quality.lines import compare_systems
from orderlens.plans.stored.documents import build_documents, build_pages
from orderlens.plans.stored.incremental import IncrementalReport
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables
from orderlens.streaming.ingest import ItemIngestStream, PaymentIngestStream
from orderlens.streaming.report import ReportStream
from orderlens.streaming.sessions import SessionStream
from orderlens.streaming.timeouts import PaymentTimeoutStream
from tests.event_log import recorded
from tests.support import (
    create_items_df,
    make_order_line,
    payment,
    create_payments_df,
    collect_rows,
    run_stream,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def replicate_rows(df, count, **column_exprs):
    """Repeat each row ``count`` times, overriding columns with SQL expressions over the copy index ``n``."""
    replicated = df.withColumn("n", explode(sequence(lit(0), lit(count - 1))))
    return replicated.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    ).drop("n")


def test_cross_join_is_detected_upstream_of_write(spark):
    with recorded(spark) as run:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).toArrow()
    assert run.slow_paths == ["CartesianProduct"]


@pytest.mark.parametrize(
    ("name", "table", "bound"),
    [
        (
            "lines_in_reporting_year",
            "pedidos",
            "GreaterThanOrEqual(data_criacao,2025-01-01)",
        ),
        ("unpaid_order_aging", "pedidos", "LessThanOrEqual(data_criacao,2026-01-01"),
        (
            "product_recommendations",
            "pedidos",
            "LessThanOrEqual(data_criacao,2025-10-01",
        ),
        (
            "decline_rate_change",
            "pagamentos",
            "GreaterThanOrEqual(data_processamento,2024-01-01)",
        ),
        ("report_changes", "pedidos", "GreaterThanOrEqual(data_criacao,2025-01-01)"),
        ("report_changes", "pagamentos", "EqualTo(status,"),
        ("product_pairs", "pedidos", "GreaterThan(quantidade,0)"),
    ],
)
def test_table_is_scanned_once_with_predicate_pushdown(
    spark, awkward_tables, name, table, bound
):
    with recorded(spark) as run:
        QUERIES[name](spark, awkward_tables).toArrow()
    (filters,) = run.pushed_filters(f"{table}.parquet")
    assert bound in filters


def test_payment_cutoff_is_pushed_down(spark, awkward_tables):
    with recorded(spark) as run:
        filter_processed_before(
            Tables(spark, awkward_tables).payments, date(2025, 10, 1)
        ).count()
    assert (
        "LessThanOrEqual(data_processamento,2025-10-01"
        in run.pushed_filters("pagamentos")[0]
    )


def test_top_n_does_not_repartition_full_report(spark, awkward_tables):
    with recorded(spark) as run:
        QUERIES["report_top_n"](spark, awkward_tables).toArrow()
    assert "REPARTITION" not in "".join(run.plans)


def test_duplicate_lines_do_not_increase_document_shuffle_size(spark):
    def measure_shuffle_bytes(n_copies):
        with recorded(spark) as run:
            documents = build_documents(
                replicate_rows(create_items_df(spark, make_order_line()), n_copies),
                create_payments_df(spark),
            )
            assert [
                len(lines) for (lines,) in collect_rows(documents, "order_lines")
            ] == [n_copies]
        return run.total("Shuffle Write Metrics", "Shuffle Bytes Written")

    assert measure_shuffle_bytes(20_000) <= 1.1 * measure_shuffle_bytes(1)


def test_large_component_edge_contraction_is_distributed_across_tasks(spark):
    # Node 1 is adjacent to every other node, so its neighbors must all be reassigned to node 0.
    star_edges = spark.range(8000).selectExpr("id AS a", "1L AS b")
    with recorded(spark) as run:
        components = connected_components(star_edges, "a", "b")
    assert collect_rows(components.groupBy("component").count()) == [(0, 8000)]
    tasks = [task for stage in run.stages.values() for task in stage]
    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 4000
    )


def test_merge_shuffle_size_is_independent_of_history_size(spark, tmp_path):
    def count_shuffled_rows(n_orders):
        report = IncrementalReport(spark, str(tmp_path / f"of {n_orders} orders"))
        feeds = (
            create_items_df(spark, make_order_line("7")),
            create_payments_df(spark, payment("7")),
        )
        report.merge(
            0,
            *(replicate_rows(feed, n_orders, id_pedido="string(n)") for feed in feeds),
        )
        with recorded(spark) as run:
            report.merge(1, *feeds)
        assert collect_rows(
            report.folded().filter("copies = 2"), "valor_total_pedido"
        ) == [(20,)]
        return run.shuffled_rows

    assert 0 < count_shuffled_rows(5000) == count_shuffled_rows(500) < 10


@pytest.mark.parametrize(
    ("job_class", "inputs"),
    [
        (ReportStream, ["items", "payments"]),
        (ItemIngestStream, ["item_deliveries"]),
        (PaymentIngestStream, ["payment_deliveries"]),
    ],
)
def test_each_streamed_row_is_read_once(
    spark, awkward_tables, tmp_path, job_class, inputs
):
    tables = [getattr(Tables(spark, awkward_tables), name) for name in inputs]
    _, query = run_stream(spark, tmp_path, job_class, *tables)
    n_read = sum(progress.numInputRows for progress in query.recentProgress)
    assert 0 < n_read <= sum(table.count() for table in tables)


def test_micro_batch_reads_only_sessions_for_affected_days(spark, tmp_path):
    hourly = "string(timestamp '2024-01-01' + make_dt_interval(0, n))"
    history = replicate_rows(
        create_items_df(spark, make_order_line()), 5000, data_criacao=hourly
    )
    run_stream(spark, tmp_path, SessionStream, history)
    sparse_batch = create_items_df(
        spark, make_order_line(time="1970-01-02"), make_order_line(time="2099-01-01")
    )
    with recorded(spark) as run:
        job, _ = run_stream(spark, tmp_path, SessionStream, sparse_batch)
    assert all(
        "LessThan(session_start,1970-01-03" in f
        for f in run.pushed_filters("job/table")
    )
    assert 0 < run.total("Input Metrics", "Records Read") < 100
    assert job.result().count() == 5002


def test_decline_recount_for_skewed_order_is_distributed_and_time_bounded(
    spark, tmp_path
):
    every_minute = "string(timestamp '2025-03-04' + make_dt_interval(0, 0, n))"
    declines = replicate_rows(
        create_payments_df(spark, payment()), 6000, data_processamento=every_minute
    )
    run_stream(spark, tmp_path, PaymentTimeoutStream, create_items_df(spark), declines)
    with recorded(spark) as run:
        late_batch = (
            create_items_df(spark, make_order_line()),
            create_payments_df(spark),
        )
        job, _ = run_stream(spark, tmp_path, PaymentTimeoutStream, *late_batch)
    assert collect_rows(job.result(), "decline_count") == [(72 * 60 + 1,)]
    scans = run.pushed_filters("job/declines")
    assert scans and all(
        "LessThan(declined_at,2025-03-08" in filters for filters in scans
    )
    tasks = [task for stage in run.stages.values() for task in stage]
    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 2000
    )


def create_basket_lines(spark):
    """Create order lines for 200 customers, each buying 10 of the 100 products in one of 4 departments."""
    product_expr = "concat(n div 10 % 4, ' ', pmod(hash(n), 100))"
    return replicate_rows(
        create_items_df(spark, make_order_line()),
        2000,
        id_cliente="n div 10",
        produto=product_expr,
    )


def test_recommendation_candidates_are_scored_within_customer_partitions(spark):
    with recorded(spark) as run:
        assert (
            recommendations.recommend(
                create_basket_lines(spark), date(2026, 1, 1)
            ).count()
            == 2000
        )
    shuffled_rows_per_stage = [
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        for tasks in run.stages.values()
    ]
    # No shuffle should exceed the number of co-purchase pairs, which is at most nine per purchase.
    assert max(shuffled_rows_per_stage) <= 9 * 2000


def test_large_account_and_rare_product_handling_preserves_recommendations(
    spark, set_conf, monkeypatch
):
    def collect_recommendations():
        return sorted(
            collect_rows(recommendations.recommend(items, date(2026, 1, 1), count=2))
        )

    set_conf({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    baskets = ["abc", "ab", "bd", "cde", "a", "ef"]
    items = create_items_df(
        spark,
        *(make_order_line(product=p, customer=n) for n in range(6) for p in baskets[n]),
    )
    expected = collect_recommendations()
    monkeypatch.setattr(recommendations, "_PURCHASES_PER_TASK", 2)
    monkeypatch.setattr(recommendations, "_BROADCAST_OFFERS", 8)
    assert collect_recommendations() == expected and len(expected) == 12


def test_salted_join_distributes_skewed_and_null_keys_without_replicating_others(spark):
    key = "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id div 40 END AS key"
    skewed_df = spark.range(16_000).selectExpr(key, "id")
    lookup_df = spark.range(-1, 400).selectExpr("id AS key", "id AS value")
    with recorded(spark) as run:
        joined = collect_rows(
            join_salted(skewed_df, lookup_df, "key", ["id"], "left"), "key", "value"
        )
    assert len(joined) == 16_000 and all(key == value for key, value in joined)
    assert run.shuffled_rows < 1.1 * 16_000
    tasks = [task for stage in run.stages.values() for task in stage]
    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 4000
    )


def test_merge_does_not_broadcast_through_driver(spark, set_conf, tmp_path):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    report = IncrementalReport(spark, str(tmp_path), buckets=2)
    feeds = (
        create_items_df(spark, make_order_line()),
        create_payments_df(spark, payment()),
    )
    with recorded(spark) as run:
        report.merge(
            0,
            *(
                replicate_rows(feed, 20_000, id_pedido="md5(string(n))")
                for feed in feeds
            ),
        )
    assert report.folded().count() == 20_000
    assert (
        max(task["Result Size"] for tasks in run.stages.values() for task in tasks)
        < 100_000
    )


def test_single_page_orders_are_shuffled_once(spark):
    order_id_expr = "string(least(n div 10, 380))"
    items = replicate_rows(
        create_items_df(spark, make_order_line()),
        4000,
        id_pedido=order_id_expr,
        produto="string(n)",
    )
    with recorded(spark) as run:
        pages = collect_rows(
            build_pages(items, create_payments_df(spark)), "page", "page_count"
        )
    assert sorted(pages) == [(1, 1)] * 380 + [(1, 2), (2, 2)]
    assert run.shuffled_rows < 1.3 * 4000
    assert run.total("Output Metrics", "Records Written") < 400


def test_orders_missing_from_legacy_system_are_not_shuffled(spark):
    items = replicate_rows(
        create_items_df(spark, make_order_line()), 20_000, id_pedido="string(n)"
    )
    legacy = create_items_df(
        spark,
        make_order_line("7"),
        make_order_line("7"),
        make_order_line("8"),
        make_order_line("gone"),
        make_order_line(None),
    )
    with recorded(spark) as run:
        differences = collect_rows(compare_systems(items, legacy))
    assert differences == [("7", "x", 10, 1, 2, 1, -10)]
    assert 0 < run.shuffled_rows < 100
