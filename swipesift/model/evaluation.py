"""Evaluation metrics for predictions and for the scores logged by ensemble members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, try_divide

from swipesift.functions.metrics import (
    confusion_aggregates,
    f1,
    is_flagged,
    majority_vote,
    log_loss,
)
from swipesift.functions.numbers import ratio_or_zero
from swipesift.operators.ordering import add_running_sums
from swipesift.schema import has_label

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def evaluate_predictions(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute row, fraud and confusion counts and the F1 of ``pred`` on rows labelled 0 or 1."""
    return (
        predictions.filter(has_label())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("label") == 1).alias("n_fraud"),
            *confusion_aggregates(col("pred") == 1),
        )
    )


def _deduplicate_scores(score_log: DataFrame) -> DataFrame:
    """Deduplicate the score log, leaving at most one row per key and member."""
    return score_log.select("txkey", "model_name", "score").distinct()


def _count_labels_by_key(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate label counts so that a heavily duplicated key joins as a single row."""
    return (
        transactions.filter(has_label())
        .groupBy("txkey", *group_cols)
        .agg(F.sum("label").alias("n_fraud"), F.sum(1 - col("label")).alias("n_legit"))
    )


def _join_scores_with_labels(
    score_log: DataFrame, transactions: DataFrame
) -> DataFrame:
    return _deduplicate_scores(score_log.dropna(subset="score")).join(
        _count_labels_by_key(transactions), "txkey"
    )


def tally_votes(score_log: DataFrame) -> DataFrame:
    """Return total votes, fraud votes and the majority per key. Null scores are not counted."""
    n_votes = count("score")
    n_fraud_votes = count_if(is_flagged(col("score")))
    return (
        _deduplicate_scores(score_log)
        .groupBy("txkey")
        .agg(
            n_votes.alias("n_votes"),
            n_fraud_votes.alias("n_fraud_votes"),
            majority_vote(n_fraud_votes, n_votes).alias("pred"),
        )
    )


def evaluate_members(score_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each member's confusion counts, precision, recall and F1 on the fraud class."""
    tp, fp, fn = map(col, CONFUSION_COLUMNS[:3])
    return (
        _join_scores_with_labels(score_log, transactions)
        .groupBy("model_name")
        .agg(
            *confusion_aggregates(
                is_flagged(col("score")), col("n_fraud"), col("n_legit")
            )
        )
        .select(
            "model_name",
            *CONFUSION_COLUMNS,
            ratio_or_zero(tp, tp + fp).alias("fraud_precision"),
            ratio_or_zero(tp, tp + fn).alias("fraud_recall"),
            "f1",
        )
    )


def evaluate_votes_by_day(score_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the ensemble's scored, flagged and confusion counts and F1 per purchase day."""
    return (
        _count_labels_by_key(transactions, "locdt")
        .join(tally_votes(score_log.dropna(subset="score")), "txkey")
        .groupBy("locdt")
        .agg(*confusion_aggregates(col("pred") == 1, col("n_fraud"), col("n_legit")))
        .selectExpr(
            "locdt",
            "tp + fp + fn + tn AS n_rows",
            "tp + fp AS n_flagged",
            *CONFUSION_COLUMNS,
            "f1",
        )
    )


def _compute_operating_points(
    score_log: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute confusion counts per member, using each distinct score as an inclusive threshold."""
    counts_df = (
        _join_scores_with_labels(score_log, transactions)
        .groupBy("model_name", "score")
        .agg(F.sum("n_fraud").alias("n_fraud"), F.sum("n_legit").alias("n_legit"))
    )
    cumulative_df = add_running_sums(
        counts_df, ["model_name"], [desc("score")], ["n_fraud", "n_legit"]
    )
    tp, fp = (col(name) + col(f"{name}_before") for name in ("n_fraud", "n_legit"))
    return cumulative_df.withColumns(
        {
            "tp": tp,
            "fp": fp,
            "fn": col("n_fraud_total") - tp,
            "tn": col("n_legit_total") - fp,
        }
    )


def find_best_thresholds(score_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find the threshold that maximizes each member's F1, taking the highest on ties."""
    f1_score = f1(*map(col, CONFUSION_COLUMNS[:3])).alias("f1")
    point = struct(f1_score, col("score").alias("threshold"), *CONFUSION_COLUMNS)
    points_df = _compute_operating_points(score_log, transactions)
    best_df = points_df.groupBy("model_name").agg(F.max(point).alias("best"))
    return best_df.select(
        "model_name",
        *(f"best.{name}" for name in ("threshold", *CONFUSION_COLUMNS, "f1")),
    )


def compute_ranking_metrics(score_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each member's log loss, and its exact ROC AUC and average precision."""
    score = col("score")
    n_fraud = col("n_fraud")
    n_legit = col("n_legit")
    n_rows = F.sum(n_fraud + n_legit)
    total_loss = F.sum(n_fraud * log_loss(score) + n_legit * log_loss(1 - score))
    concordant_pairs = F.sum(n_fraud * (col("tn") + n_legit / 2))
    precision_sum = F.sum(n_fraud * (col("tp") / (col("tp") + col("fp"))))
    fraud_legit_pairs = F.sum(n_fraud).cast("double") * F.sum(n_legit)
    return (
        _compute_operating_points(score_log, transactions)
        .groupBy("model_name")
        .agg(
            n_rows.alias("n_rows"),
            F.sum(n_fraud).alias("n_fraud"),
            (total_loss / n_rows).alias("log_loss"),
            try_divide(concordant_pairs, fraud_legit_pairs).alias("roc_auc"),
            try_divide(precision_sum, F.sum(n_fraud)).alias("average_precision"),
        )
    )
