"""Prediction and loss expressions for logistic regression margins. All return null for a null margin."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.columns import MARGIN, PREDICTION, PROBABILITY


def probability(margin: Column) -> Column:
    """Return the positive-class probability (the sigmoid of the margin)."""
    return 1 / (1 + F.exp(-margin))


def predicted_class(margin: Column) -> Column:
    """Return 1 if the margin is positive, otherwise 0."""
    return (margin > 0).cast("long")


def prediction_columns() -> tuple[Column, Column]:
    """Derive the probability and prediction columns from the margin column, using their standard names."""
    margin = F.col(MARGIN)
    return probability(margin).alias(PROBABILITY), predicted_class(margin).alias(
        PREDICTION
    )


def log_loss(margin: Column, label: Column) -> Column:
    """Compute per-row log loss (natural log) in a numerically stable form that avoids overflow."""
    neg_signed_margin = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(neg_signed_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def ranking_key_sql(value_sql: str) -> str:
    """Build a SQL sort key that orders values from highest to lowest.

    Values are rounded to nine decimal places so that floating-point summation order does not break ties.
    """
    return f"(0D - rint({value_sql} * 1e9))"
