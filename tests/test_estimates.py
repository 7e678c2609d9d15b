"""Test approximate aggregates against exact results, and fitted values against their definitions."""

from collections import defaultdict
from datetime import timedelta

import pytest

from orderlens.catalog import QUERIES
from tests.support import collect_rows, select


@pytest.fixture(params=["awkward_tables", "large_shop_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_near(estimate, exact):
    assert abs(estimate - exact) <= (max(3, 0.05 * exact) if exact else 0)


def test_distinct_customers_per_state(spark, tables):
    exact = select(
        tables,
        """
        SELECT uf, date_trunc('month', data_pedido)::DATE AS order_month,
               count(DISTINCT id_cliente),
               count(DISTINCT id_cliente) FILTER (id_pedido IN (SELECT id_pedido FROM declines))
        FROM usable_lines
        WHERE id_cliente IS NOT NULL AND year(data_pedido) = 2025
        GROUP BY uf, ROLLUP (order_month)
        """,
    )
    rows = collect_rows(QUERIES["approx_declined_customers"](spark, tables))
    estimates = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(exact)
    for row in exact:
        for estimate, count in zip(estimates[row[:2]], row[2:]):
            assert_near(estimate, count)


def test_rolling_customers(spark, tables):
    customers_by_day = defaultdict(set)
    activity_sql = "SELECT data_pedido::DATE, id_cliente FROM order_lines WHERE id_cliente IS NOT NULL"
    for day, customer in select(tables, activity_sql):
        customers_by_day[day].add(customer)
    rows = collect_rows(QUERIES["approx_rolling_customers"](spark, tables))
    assert len(rows) == len({day for day, *_ in rows if day.year == 2025}) == 365
    for day, *estimates in rows:
        for estimate, window_days in zip(estimates, (1, 7, 30)):
            active = set().union(
                *(customers_by_day[day - timedelta(lag)] for lag in range(window_days))
            )
            assert_near(estimate, len(active))


def test_order_value_quantiles_are_observed_totals_within_rank_tolerance(spark, tables):
    groups = select(
        tables,
        """
        SELECT uf, id_pedido IN (SELECT id_pedido FROM declines) AS declined,
               list_sort(list(valor_total_pedido))
        FROM totals
        WHERE year(data_pedido) = 2025 AND valor_total_pedido IS NOT NULL
        GROUP BY uf, declined
        """,
    )
    rows = collect_rows(QUERIES["approx_order_value_quantiles"](spark, tables))
    results_by_group = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(groups)
    for uf, declined, totals in groups:
        count, *estimates = results_by_group[uf, declined]
        assert count == len(totals) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            ranks = [rank for rank, total in enumerate(totals, 1) if total == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_approval_probabilities_satisfy_transition_equations(spark, tables):
    rows = collect_rows(QUERIES["eventual_approval_chance"](spark, tables))
    probabilities = {method: probability for method, _, probability in rows}
    outcomes = defaultdict(list)
    declines_sql = "SELECT forma_pagamento, next_status, next_method FROM attempts WHERE NOT status"
    for method, next_status, next_method in select(tables, declines_sql):
        outcomes[method].append(
            probabilities[next_method]
            if next_status is False
            else float(bool(next_status))
        )
    assert len(rows) == len(outcomes)
    for method, count, probability in rows:
        assert count == len(outcomes[method])
        assert probability == pytest.approx(sum(outcomes[method]) / count, abs=1e-12)


def test_calibration_matches_pool_adjacent_violators(spark, as_if_large, tables):
    scores = select(
        tables,
        """
        SELECT score, count(*), count(*) FILTER (fraude) FROM payments
        WHERE score IS NOT NULL AND fraude IS NOT NULL GROUP BY score ORDER BY score
        """,
    )
    pools = []
    for _, n_payments, n_frauds in scores:
        pool = (n_frauds, n_payments, 1)
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = tuple(map(sum, zip(pool, pools.pop())))
        pools.append(pool)
    expected = [
        n_frauds / n_payments
        for n_frauds, n_payments, n_scores in pools
        for _ in range(n_scores)
    ]
    rows = sorted(collect_rows(QUERIES["fraud_score_calibration"](spark, tables)))
    assert [row[:3] for row in rows] == scores
    assert [row[3] for row in rows] == pytest.approx(expected, abs=1e-12)
