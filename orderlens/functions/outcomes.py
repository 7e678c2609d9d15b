"""Payment outcome predicates. A null status or fraud label matches no outcome."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, col


def fraud_label() -> Column:
    """Return a payment's fraud label (false means legitimate), or null if it was not assessed."""
    return col("avaliacao_fraude").getField("fraude")


def fraud_score() -> Column:
    """Return a payment's raw fraud score, or null if it was not assessed."""
    return col("avaliacao_fraude").getField("score")


def any_true(condition: Column) -> Column:
    """Return whether any row in a group satisfies ``condition``, treating nulls as false."""
    return bool_or(condition.eqNullSafe(True))


@dataclass(frozen=True)
class PaymentOutcome:
    """A combination of payment status and fraud label."""

    approved: bool
    fraud: bool

    def matches(self) -> Column:
        """Return a predicate that matches payments with this outcome."""
        return (col("status") == self.approved) & (fraud_label() == self.fraud)


# Declined even though the fraud check labelled the payment legitimate.
LEGITIMATE_DECLINE = PaymentOutcome(approved=False, fraud=False)
