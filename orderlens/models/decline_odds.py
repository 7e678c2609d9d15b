"""Adjusted odds ratios for the factors associated with declines of legitimate payments."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    equal_null,
    exp,
    explode,
    expr,
    isnull,
    lit,
    log2,
    row_number,
    struct,
)

from orderlens.functions.outcomes import fraud_label
from orderlens.functions.text import normalize_code
from orderlens.operators.cleaning import drop_null_keys
from orderlens.operators.joins import join_aggregated
from orderlens.operators.orders import get_valid_lines
from orderlens.operators.repeats import count_duplicates
from orderlens.sources.scratch import materialize

_CATEGORICAL_COLUMNS = ("forma_pagamento", "uf", "hour")
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 50

# Each Newton step solves one equation per coefficient. MLlib's normal solver has the same limit.
MAX_LEVELS = 4096


def _aggregate_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Count legitimate payments by method, state, hour, amount and status."""
    earliest_line = F.min(struct("data_pedido", isnull("uf"), "uf")).alias("line")
    orders = get_valid_lines(items).groupBy("id_pedido").agg(earliest_line)
    valid_payments = (
        drop_null_keys(payments, "status")
        .filter(~fraud_label())
        .filter("valor_pagamento > 0")
    )
    method = normalize_code("forma_pagamento").alias("forma_pagamento")
    deduplicated = count_duplicates(
        valid_payments.select("id_pedido", method, "valor_pagamento", "status")
    )
    hour = F.hour("line.data_pedido").cast("string").alias("hour")
    return (
        join_aggregated(deduplicated, orders, ["id_pedido"])
        .groupBy(
            "forma_pagamento",
            col("line.uf").alias("uf"),
            hour,
            "valor_pagamento",
            "status",
        )
        .agg(F.sum("copies").alias("count"))
    )


def _build_factor_levels(payment_counts: DataFrame) -> DataFrame:
    """Return ``payment_count`` and a coefficient ``index`` per ``factor`` and ``factor_value``.

    Index 0 is reserved for the intercept. The amount sorts first, so it gets index 1.
    """
    levels = materialize(
        payment_counts.withColumn("amount", lit(None).cast("string"))
        .unpivot("count", [*_CATEGORICAL_COLUMNS, "amount"], "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(F.sum("count").alias("payment_count"))
    )
    if levels.count() > MAX_LEVELS:
        raise ValueError(
            f"over {MAX_LEVELS} methods and states; repair their spellings first"
        )
    return levels.withColumn(
        "index", row_number().over(Window.orderBy("factor", "factor_value"))
    )


def _encode_categories(payment_counts: DataFrame, levels: DataFrame) -> DataFrame:
    """Replace each category with its index. ``MAX_LEVELS`` bounds the broadcast size."""
    for col_name in _CATEGORICAL_COLUMNS:
        indices = levels.filter(col("factor") == col_name).select(
            "factor_value", "index"
        )
        indexed = payment_counts.join(
            broadcast(indices), equal_null(col_name, "factor_value")
        )
        payment_counts = indexed.withColumn(col_name, col("index")).drop(
            "factor_value", "index"
        )
    return payment_counts.withColumn("x", log2("valor_pagamento"))


def _newton_step(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Aggregate the gradient and Hessian of the loss in one pass and return the Newton step."""
    coefs, x = lit(weights.tolist()), col("x")
    log_odds = (
        coefs[0] + coefs[1] * x + sum(coefs[col(c)] for c in _CATEGORICAL_COLUMNS)
    )
    moments = (
        examples.withColumn("p", 1 / (1 + exp(-log_odds)))
        .groupBy(*_CATEGORICAL_COLUMNS)
        .agg(
            array(
                *(F.sum(expr("count * (p - int(!status))") * x**n) for n in range(2))
            ),
            array(*(F.sum(expr("count * p * (1 - p)") * x**n) for n in range(3))),
        )
        .toDF(*_CATEGORICAL_COLUMNS, "slope", "curvature")
    )
    active_index = explode(array(lit(0), lit(1), *_CATEGORICAL_COLUMNS))
    sums = (
        moments.withColumn("i", active_index)
        .withColumn("j", active_index)
        .groupBy("i", "j")
        .agg(
            expr("sum(slope[int(i = 1)])"),
            expr("sum(curvature[int(i = 1) + int(j = 1)])"),
        )
    )
    i, j, gradient_terms, hessian_terms = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    is_penalised = np.arange(len(weights)) > 0
    gradient = weights * is_penalised
    hessian = np.diag(is_penalised.astype(float))
    gradient[i[i == j]] += gradient_terms[i == j]
    hessian[i, j] += hessian_terms
    return np.linalg.solve(hessian, gradient)


def _fit_logistic_regression(examples: DataFrame, n_coefficients: int) -> np.ndarray:
    weights = np.zeros(n_coefficients)
    for _ in range(_MAX_ITERATIONS):
        step = _newton_step(examples, weights)
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            return weights
    raise RuntimeError(f"the regression did not converge in {_MAX_ITERATIONS} steps")


def decline_odds_ratios(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate the decline odds ratio for each method, state and hour, and for a doubled amount.

    Fits one logistic regression to all legitimate payments, with an L2 penalty of half the sum of
    squared coefficients. State and hour come from the order's earliest line. The result is empty
    unless the data contains both approved and declined payments.

    Newton's method converges in a few passes, whereas MLlib's L-BFGS takes hundreds and still gives
    imprecise coefficients for rare spellings.
    """
    payment_counts = materialize(_aggregate_payments(items, payments))
    levels = _build_factor_levels(payment_counts)
    if payment_counts.select("status").distinct().count() < 2:
        return levels.drop("index").withColumn("odds_ratio", lit(1.0)).limit(0)
    weights = _fit_logistic_regression(
        materialize(_encode_categories(payment_counts, levels)), levels.count() + 1
    )
    odds_ratio = lit(np.exp(weights).tolist())[col("index")]
    return levels.withColumn("odds_ratio", odds_ratio).drop("index")
