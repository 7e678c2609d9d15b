"""Payment method transitions and retry outcomes after a decline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from orderlens.operators.markov import compute_success_probabilities
from orderlens.operators.payments import declines_with_next_attempt
from orderlens.sources.scratch import materialize


def compute_method_transitions(payments: DataFrame) -> DataFrame:
    """Compute retry counts and approval rates by declined method and retry method."""
    return (
        declines_with_next_attempt(payments)
        .filter(col("next_status").isNotNull())
        .withColumnsRenamed(
            {"forma_pagamento": "from_method", "next_method": "to_method"}
        )
        .groupBy("from_method", "to_method")
        .agg(
            count("*").alias("retry_count"),
            count_if("next_status").alias("approved_count"),
        )
        .withColumn("approval_rate", col("approved_count") / col("retry_count"))
    )


def estimate_approval_probabilities(payments: DataFrame) -> DataFrame:
    """Estimate each declined method's probability of approval after any number of retries.

    Declined methods are the states of a Markov chain, with approval and abandonment as its
    absorbing states.
    """
    # Wrap the method in a struct so that a null method is treated like any other state.
    state = struct(col("forma_pagamento").alias("method")).alias("state")
    target = struct(col("next_method").alias("method")).alias("target")
    transitions = materialize(
        declines_with_next_attempt(payments)
        .groupBy("forma_pagamento", "next_method", "next_status")
        .agg(count("*").alias("moves"))
        .select(state, target, "next_status", "moves")
    )
    states = transitions.groupBy("state").agg(
        F.sum("moves").alias("visits"),
        F.sum(when(col("next_status"), col("moves")).otherwise(0)).alias("successes"),
    )
    return compute_success_probabilities(
        states, transitions.filter(~col("next_status"))
    ).select(
        col("state.method").alias("forma_pagamento"),
        col("visits").alias("decline_count"),
        col("chance").alias("approval_chance"),
    )
