"""The probability of eventual success from each state of an absorbing Markov chain.

The transition matrix is squared repeatedly, so each iteration doubles the number of steps it
covers. It is stored sparsely, with one row per reachable pair of states, regardless of the number
of visits observed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, isnull

from orderlens.sources.scratch import materialize

_TOLERANCE = 1e-17

# Covers more steps than a 64-bit visit count can represent.
_MAX_SQUARINGS = 64


def _simplify_transitions(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, which do not affect absorption, then merge duplicates and renormalise."""
    outgoing = transitions.filter(~equal_null("state", "target") & (col("share") > 0))
    summed = outgoing.groupBy("state", "target", "success").agg(
        F.sum("share").alias("share")
    )
    probability = col("share") / F.sum("share").over(Window.partitionBy("state"))
    return summed.withColumn("share", probability).filter(col("share") > _TOLERANCE)


def _square_transitions(transitions: DataFrame) -> DataFrame:
    next_step = transitions.toDF("target", "next", "next_success", "next_share")
    two_step = transitions.join(next_step, "target").select(
        "state", "next", "next_success", col("share") * col("next_share")
    )
    return transitions.filter(isnull("target")).union(two_step)


def compute_success_probabilities(
    states: DataFrame, transition_counts: DataFrame
) -> DataFrame:
    """Return each ``state`` with its ``visits`` and probability of eventual success, ``chance``.

    ``states`` counts the ``visits`` to each non-null ``state`` and its immediate ``successes``.
    ``transition_counts`` counts the ``moves`` from a ``state`` to a ``target``. All remaining
    visits are failures.
    """
    outgoing_counts = transition_counts.groupBy("state").agg(
        F.sum("moves").alias("moved")
    )
    absorbing = states.join(outgoing_counts, "state", "left").selectExpr(
        "state",
        "stack(2, true, successes, false, visits - successes - nvl(moved, 0)) AS (success, share)",
    )
    transient = transition_counts.select("state", "target", col("moves").alias("share"))
    transitions = transient.unionByName(absorbing, allowMissingColumns=True)
    for _ in range(_MAX_SQUARINGS):
        transitions = materialize(_simplify_transitions(transitions))
        if transitions.filter(isnotnull("target")).isEmpty():
            probabilities = transitions.filter("success").select(
                "state", col("share").alias("chance")
            )
            result = states.select("state", "visits").join(
                probabilities, "state", "left"
            )
            return result.fillna(0.0, ["chance"])
        transitions = _square_transitions(transitions)
    raise ValueError("the chain has states from which it never ends")
