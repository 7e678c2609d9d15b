"""Pre-run data quality gate: row-level validation rules with failure thresholds."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from orderlens.functions.outcomes import fraud_score, fraud_label
from orderlens.operators.cleaning import union_with_label
from orderlens.operators.orders import normalize_lines
from orderlens.operators.payments import normalize_payments


class Rule(NamedTuple):
    """A row-level condition and the percentage of rows allowed to fail it (false or null)."""

    name: str
    holds: Column
    tolerated_percent: int


class QualityError(ValueError):
    """Raised when a rule's violations exceed its threshold."""


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its violation count and ``passed`` flag, using a single scan."""

    def evaluate_rule(rule: Rule) -> Column:
        row_count = count("*")
        violation_count = count_if(~rule.holds.eqNullSafe(True))
        return struct(
            lit(rule.name).alias("rule_name"),
            row_count.alias("row_count"),
            violation_count.alias("broken_count"),
            lit(rule.tolerated_percent).alias("tolerated_percent"),
            (violation_count * 100 <= row_count * rule.tolerated_percent).alias(
                "passed"
            ),
        )

    return df.agg(array(*map(evaluate_rule, rules)).alias("verdicts")).select(
        inline("verdicts")
    )


def _check_items(items: DataFrame) -> DataFrame:
    """Check order lines for issues that would exclude them from the report or distort a total."""
    rules = [
        Rule("has_order_id", col("id_pedido").isNotNull(), 1),
        Rule("has_valid_time", col("data_pedido").isNotNull(), 2),
        Rule("has_two_letter_state", col("uf").rlike(r"\A[A-Z]{2}\z"), 5),
        Rule("has_positive_price", col("valor_unitario") > 0, 2),
        Rule("has_quantity", col("quantidade") != 0, 2),
    ]
    return check_rules(normalize_lines(items), rules)


def _check_payments(payments: DataFrame) -> DataFrame:
    """Check payments for issues that would hide a decline from the report or related analyses."""
    rules = [
        Rule("has_order_id", col("id_pedido").isNotNull(), 1),
        Rule("has_valid_time", col("processed_at").isNotNull(), 2),
        Rule("has_method", col("forma_pagamento") != "", 2),
        Rule("has_status", col("status").isNotNull(), 2),
        Rule("has_verdict", fraud_label().isNotNull(), 5),
        Rule("has_score_from_0_to_1", fraud_score().between(0, 1), 5),
    ]
    return check_rules(normalize_payments(payments), rules)


def check_feeds(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Evaluate the standard rules on both feeds, labelling the results by ``table_name``."""
    return union_with_label(
        "table_name", pedidos=_check_items(items), pagamentos=_check_payments(payments)
    )


def require_passed(results: DataFrame) -> None:
    """Raise ``QualityError`` listing the rules that failed in ``check_feeds``, if any."""
    failures = [
        f"{rule.broken_count} of {rule.row_count} rows of {rule.table_name} break {rule.rule_name}"
        for rule in results.filter(~col("passed")).collect()
    ]
    if failures:
        raise QualityError("; ".join(sorted(failures)))
