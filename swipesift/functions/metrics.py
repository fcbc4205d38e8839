"""Thresholding, majority voting and evaluation metrics for fraud classifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, when

from swipesift.functions.numbers import null_to_zero, ratio_or_zero

FRAUD_THRESHOLD = 0.5
_MIN_PROBABILITY = 1e-15


def is_flagged(probability: Column) -> Column:
    return probability > FRAUD_THRESHOLD


def majority_vote(n_fraud_votes: Column, n_votes: Column) -> Column:
    """Return 1 for a strict majority of fraud votes, else 0 (including ties); null if no votes."""
    return when(n_votes > 0, (2 * n_fraud_votes > n_votes).cast("long"))


def confusion_aggregates(
    flagged: Column, n_fraud: Column | None = None, n_legit: Column | None = None
) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn``, ``tn`` and ``f1`` aggregates for the fraud class.

    Rows are weighted by ``n_fraud`` and ``n_legit`` if given. Otherwise each row counts once
    according to its 0/1 ``label``.
    """
    if n_fraud is None:
        n_fraud, n_legit = col("label"), 1 - col("label")
    tp, fp, fn, tn = (
        null_to_zero(F.sum(when(condition, weight)))
        for condition in (flagged, ~flagged)
        for weight in (n_fraud, n_legit)
    )
    metrics = {"tp": tp, "fp": fp, "fn": fn, "tn": tn, "f1": f1(tp, fp, fn)}
    return [metric.alias(name) for name, metric in metrics.items()]


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute F1 for the fraud class; 0 if there are no predicted or actual positives."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def log_loss(probability: Column) -> Column:
    """Compute log loss from the probability of the true class, clipped to stay finite at 0."""
    return -log(greatest(probability, lit(_MIN_PROBABILITY)))
