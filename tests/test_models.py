"""Tests for model quality on holdout data and for data leakage into predictions."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from orderlens.catalog import QUERIES
from orderlens.models import classifier
from orderlens.models.anomalies import rank_anomalous_orders
from orderlens.models.features import FEATURES
from orderlens.models.forecast import forecast_orders
from orderlens.models.payment_outcomes import (
    backtest,
    build_fraud_examples,
    build_recovery_examples,
)
from orderlens.models.queries import HOLDOUT_START
from orderlens.models.recommendations import recommend
from orderlens.models.segments import segment_customers
from orderlens.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    create_table_df,
    create_items_df,
    make_order_line,
    payment,
    create_payments_df,
    collect_rows,
    select,
)

HOLDOUT_ORDERS_SQL = """
    payments SEMI JOIN (
        SELECT id_pedido FROM usable_lines GROUP BY 1 HAVING min(data_pedido) >= '2025-10-01'
    ) USING (id_pedido)
"""
LABEL_QUERIES = {
    "false_decline_model": f"""
        SELECT id_pedido, bool_or(NOT status) FROM {HOLDOUT_ORDERS_SQL}
        WHERE NOT fraude AND status IS NOT NULL GROUP BY 1
    """,
    "fraud_verdict_model": f"SELECT id_pedido, bool_or(fraude) FROM {HOLDOUT_ORDERS_SQL} GROUP BY 1",
    "recovery_model": """
        SELECT id_pedido, bool_or(processed_at BETWEEN since AND since + INTERVAL 7 DAYS) IS TRUE
        FROM (SELECT id_pedido, min(processed_at) AS since FROM declines GROUP BY 1)
        LEFT JOIN approvals USING (id_pedido)
        WHERE since >= '2025-10-01' GROUP BY 1
    """,
}
MIN_AUC = {
    "false_decline_model": 0.70,
    "fraud_verdict_model": 0.78,
    "recovery_model": 0.70,
}


@pytest.fixture(params=["awkward_tables", "large_shop_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def area_under_curve(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = sum(labels)
    u_statistic = ranks[list(labels)].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def get_validated_predictions(spark, model_name, tables_path):
    """Return a model's predictions after asserting that they cover exactly the holdout set."""
    rows = collect_rows(QUERIES[model_name](spark, tables_path))
    assert_same_rows(
        [row[:2] for row in rows], select(tables_path, LABEL_QUERIES[model_name])
    )
    assert all(0 <= probability <= 1 for *_, probability in rows)
    return rows


@pytest.mark.parametrize("name", LABEL_QUERIES)
def test_models_score_all_edge_cases(spark, awkward_tables, name):
    assert get_validated_predictions(spark, name, awkward_tables)


@pytest.mark.parametrize("name", LABEL_QUERIES)
def test_holdout_predictions_meet_auc_and_calibration_thresholds(
    spark, large_shop_tables, name
):
    rows = get_validated_predictions(spark, name, large_shop_tables)
    _, labels, scores = zip(*(row for row in rows if row[1] is not None))
    assert area_under_curve(labels, scores) >= MIN_AUC[name]
    assert abs(np.mean(scores) - np.mean(labels)) <= 0.05


def test_holdout_labels_do_not_leak_into_saved_model(spark, shop_tables, tmp_path):
    tables = Tables(spark, shop_tables)
    examples = build_fraud_examples(tables.items, tables.payments)
    is_holdout = col("time") >= HOLDOUT_START
    flipped_df = examples.withColumn("fraud", col("fraud") != is_holdout)
    actual_df = backtest(
        flipped_df, "fraud", HOLDOUT_START, HOLDOUT_START, str(tmp_path / "misled")
    )
    classifier.train(examples.where(~is_holdout), "fraud", str(tmp_path / "honest"))
    expected_df = classifier.score(examples.where(is_holdout), str(tmp_path / "honest"))
    actual, expected = (
        dict(collect_rows(df, "id_pedido", "probability"))
        for df in (actual_df, expected_df)
    )
    assert actual == pytest.approx(expected, abs=1e-3)


def test_order_features_use_only_first_method_from_payments(spark):
    later_payment = payment(
        "b", "boleto", True, True, "2025-03-09", amount="99", score="0.9"
    )
    first_payment = payment("b", status=True, fraud=True, amount="5", score="0.8")
    payments = create_payments_df(
        spark,
        payment("a"),
        later_payment,
        first_payment,
        payment("b", "aaa", time=None),
    )
    examples = build_fraud_examples(
        create_items_df(spark, make_order_line("a"), make_order_line("b")), payments
    )
    features, other_features = collect_rows(examples, *FEATURES)
    assert features == other_features


def test_features_distinguish_very_large_orders(spark):
    lines = (
        [make_order_line("a", "10000")] * 20
        + [make_order_line("b", "1000000")] * 20
        + [make_order_line("c", "10000")] * 40
    )
    examples = build_fraud_examples(
        create_items_df(spark, *lines), create_payments_df(spark, *map(payment, "abc"))
    )
    assert len(set(collect_rows(examples, *FEATURES))) == 3


def test_recovery_label_requires_approval_within_a_week_but_not_order_lines(spark):
    approval_times = {
        "on time": "2025-03-11",
        "late": "2025-03-11T00:00:01",
        "early": "2025-03-03",
    }
    payments = [
        payment(order_id, status=True, time=time)
        for order_id, time in approval_times.items()
    ]
    payments += map(payment, approval_times)
    examples = build_recovery_examples(
        create_items_df(spark), create_payments_df(spark, *payments)
    )
    labels = dict(collect_rows(examples, "id_pedido", "recovered"))
    assert labels == {"on time": True, "late": False, "early": False}
    assert len(set(collect_rows(examples, *FEATURES))) == 1


def test_segments_are_compact_and_match_nearest_centroid(spark, tables):
    rows = collect_rows(QUERIES["customer_segments"](spark, tables))
    rfm_sql = """
        SELECT id_cliente, DATE '2026-01-01' - max(data_pedido)::DATE, count(DISTINCT id_pedido),
               coalesce(sum(valor_item), 0)
        FROM usable_lines WHERE id_cliente IS NOT NULL AND year(data_pedido) = 2025 GROUP BY 1
    """
    assert_same_rows([row[:4] for row in rows], select(tables, rfm_sql))
    log_rfm = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(min=0))
    points = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_few_distinct_points_get_separate_segments_ordered_by_spend(
    spark, distinct_points
):
    prices = ["1", "1.01", "1.02", "50", "900000"][:distinct_points]
    lines = [
        make_order_line(price=price, customer=i)
        for i, price in enumerate(prices + ["1"] * 50)
    ]
    segments = sorted(
        collect_rows(
            segment_customers(create_items_df(spark, *lines)), "id_cliente", "segment"
        )
    )
    assert [segment for _, segment in segments] == [*range(distinct_points), *[0] * 50]


def test_empty_segment_raises_after_max_attempts(spark, monkeypatch):
    monkeypatch.setattr("orderlens.models.segments._ATTEMPTS", 2)
    monkeypatch.setattr("pyspark.ml.clustering.KMeansSummary.clusterSizes", [2, 0])
    items = create_items_df(
        spark,
        make_order_line(price="1", customer=1),
        make_order_line(price="50", customer=2),
    )
    with pytest.raises(RuntimeError, match="empty in 2 attempts"):
        segment_customers(items)


def test_forecast_outperforms_four_week_mean_baseline(spark, large_shop_tables):
    counts_sql = """
        SELECT uf, data_pedido::DATE, count(DISTINCT id_pedido) FROM usable_lines GROUP BY ALL
    """
    daily_orders = Counter(
        {(uf, day): orders for uf, day, orders in select(large_shop_tables, counts_sql)}
    )
    rows = collect_rows(QUERIES["daily_order_forecast"](spark, large_shop_tables))
    assert len({row[:2] for row in rows}) == len(rows) == 27 * 28
    model_error = baseline_error = 0
    for uf, day, actual, forecast in rows:
        assert actual == daily_orders[uf, day] and forecast >= 0
        baseline = np.mean(
            [
                daily_orders[uf, date(2025, 12, day_of_month)]
                for day_of_month in range(4, 32)
            ]
        )
        model_error += (forecast - actual) ** 2
        baseline_error += (baseline - actual) ** 2
    assert model_error <= 0.7 * baseline_error


def test_forecast_ignores_orders_in_forecast_horizon(spark):
    states = create_table_df(spark, "ufs", [("SP", "Sudeste"), ("AC", "Norte")])
    past_lines = [
        make_order_line(str(day), time=f"2025-12-{day}") for day in range(10, 32)
    ] + [make_order_line(uf=None)]
    future_lines = [
        make_order_line(str(i), time="2026-01-01", uf="ac") for i in range(50)
    ]

    def run_forecast(lines):
        forecast_df = forecast_orders(
            create_items_df(spark, *lines), states, date(2026, 1, 1)
        )
        return sorted(collect_rows(forecast_df, "uf", "order_date", "forecast_orders"))

    assert run_forecast(past_lines) == run_forecast(past_lines + future_lines)
    assert {value for *_, value in run_forecast(future_lines)} == {0}


def test_forecast_uses_prior_years_and_ignores_misdated_lines(spark):
    states = create_table_df(spark, "ufs", [("SP", "Sudeste")])
    days = [date(2024, 1, 4) + timedelta(offset) for offset in range(728)]
    baseline_lines = [
        make_order_line(f"{day}/{i}", time=str(day)) for day in days for i in range(10)
    ]
    promo_lines = [
        make_order_line(f"{day}+{i}", time=str(day))
        for day in days[:7]
        for i in range(200)
    ]

    def forecast_first_week_total(lines):
        forecast_df = forecast_orders(
            create_items_df(spark, *lines), states, date(2026, 1, 1), days=7
        )
        return sum(value for (value,) in collect_rows(forecast_df, "forecast_orders"))

    assert forecast_first_week_total(
        [*baseline_lines, make_order_line(time="1970-01-01")]
    ) == pytest.approx(70, rel=1e-3)
    assert forecast_first_week_total(baseline_lines + promo_lines) > 80


def test_odds_ratios_match_numpy_reference(spark, tables):
    sql = """
        SELECT forma_pagamento, uf, hour(data_pedido)::TEXT, valor_pagamento::DOUBLE, NOT status
        FROM payments JOIN (
            SELECT DISTINCT ON (id_pedido) * FROM usable_lines ORDER BY data_pedido, uf NULLS LAST
        ) USING (id_pedido)
        WHERE NOT fraude AND status IS NOT NULL AND valor_pagamento > 0
    """
    *categories, amounts, declined = zip(*select(tables, sql))
    columns = {("amount", None): np.log2(amounts)}
    for factor, values in zip(("forma_pagamento", "uf", "hour"), categories):
        columns |= {
            (factor, value): np.array(values, object) == value for value in set(values)
        }
    design = np.column_stack([*columns.values(), np.ones(len(amounts))])
    penalty = np.diag([1.0] * len(columns) + [0])
    weights = np.zeros(len(columns) + 1)
    for _ in range(15):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - declined) + penalty @ weights
        )

    rows = collect_rows(QUERIES["decline_odds"](spark, tables))
    expected = dict(zip(columns, np.exp(weights)))
    assert {row[:2]: row[3] for row in rows} == pytest.approx(expected, rel=1e-5)
    assert all(row[2] == columns[row[:2]].sum() for row in rows if row[0] != "amount")


def get_purchases(tables_path, comparison_op):
    purchases = defaultdict(set)
    sql = f"""
        SELECT id_cliente, produto FROM order_lines
        WHERE id_cliente IS NOT NULL AND produto IS NOT NULL AND quantidade > 0
          AND data_pedido {comparison_op} '2025-10-01'
    """
    for customer, product in select(tables_path, sql):
        purchases[customer].add(product)
    return purchases


def get_validated_recommendations(recommendations_df, train_purchases):
    """Return recommendations by customer, asserting each has as many unpurchased products as possible."""
    catalog = set().union(*train_purchases.values())
    recommendations = defaultdict(list)
    for customer, rank, product in sorted(collect_rows(recommendations_df)):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    assert set(recommendations) <= set(train_purchases)
    for customer, purchased in train_purchases.items():
        new_products = (set(recommendations[customer]) & catalog) - purchased
        assert (
            len(new_products)
            == len(recommendations[customer])
            == min(10, len(catalog) - len(purchased))
        )
    return recommendations


def test_recommends_fewer_products_only_when_catalog_is_exhausted(
    spark, awkward_tables
):
    result = recommend(Tables(spark, awkward_tables).items, HOLDOUT_START)
    get_validated_recommendations(result, get_purchases(awkward_tables, "<"))


def test_recommends_least_popular_product_based_on_co_purchases(spark):
    lines = [
        make_order_line(product=f"popular {n % 200}", customer=100 + n)
        for n in range(2000)
    ]
    lines += [
        make_order_line(product=name, customer=n)
        for n in range(4)
        for name in ("tent", "pegs")
    ]
    lines += [make_order_line(product="tent", customer=50)]
    result = recommend(create_items_df(spark, *lines), HOLDOUT_START).where(
        "suggestion_rank = 1"
    )
    top_products = dict(collect_rows(result, "id_cliente", "produto"))
    assert top_products[50] == "pegs" and top_products[101] == "popular 0"


def test_recommendations_outperform_popularity_baseline(spark, large_shop_tables):
    train_purchases = get_purchases(large_shop_tables, "<")
    holdout_purchases = get_purchases(large_shop_tables, ">=")
    result = QUERIES["product_recommendations"](spark, large_shop_tables)
    recommendations = get_validated_recommendations(result, train_purchases)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    model_hits = baseline_hits = 0
    for customer in train_purchases.keys() & holdout_purchases.keys():
        baseline = [
            product
            for product in by_popularity
            if product not in train_purchases[customer]
        ][:10]
        model_hits += not holdout_purchases[customer].isdisjoint(
            recommendations[customer]
        )
        baseline_hits += not holdout_purchases[customer].isdisjoint(baseline)
    assert model_hits >= 1.15 * baseline_hits


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    noon = "2025-03-04T12:00:00"
    lines = [make_order_line(str(i), time=noon) for i in range(200)]
    lines += [
        make_order_line("amount", "90000", time=noon),
        make_order_line("hour", time="2025-03-04T03:00:00"),
    ]
    lines += [make_order_line("basket", "0.25", time=noon)] * 40 + [
        make_order_line("quantity", "0.01", 1000, noon)
    ]
    lines += [
        make_order_line("retries", time=noon),
        make_order_line("blank", None, None, None),
        make_order_line(None),
    ]
    payments = [payment(order_id) for order_id in {row[0] for row in lines}] + [
        payment("retries")
    ] * 20
    lines += [
        make_order_line("flagged", "90000"),
        make_order_line("unassessed", "90000"),
    ]
    payments += [payment("flagged"), payment("flagged", fraud=True)]
    payments += [payment("unassessed", fraud=None)]
    result = rank_anomalous_orders(
        create_items_df(spark, *lines), create_payments_df(spark, *payments)
    )
    rows = sorted(collect_rows(result, "unusual_rank", "id_pedido", "main_reason"))
    assert [rank for rank, *_ in rows] == list(range(1, 207))
    assert all(order_id == reason for _, order_id, reason in rows[:5])
    assert {reason for *_, reason in rows[5:]} == {None}
