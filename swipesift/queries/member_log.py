"""Queries on the scores logged by ensemble members."""

from pyspark.sql import DataFrame, SparkSession

from swipesift.model.evaluation import (
    find_best_thresholds,
    evaluate_members,
    evaluate_votes_by_day,
    compute_ranking_metrics,
    tally_votes,
)
from swipesift.plans.scoring import count_rows_per_class, submit_logged_votes
from swipesift.queries.common_sql import average_rank_sql
from swipesift.queries.workspace import read_auxiliary_table
from swipesift.sources.scratch import new_scratch_dir
from swipesift.sources.splits import read_splits

_WITH_LOG = """
WITH scores AS (
    SELECT DISTINCT * FROM member_scores
), votes AS (
    SELECT txkey, count(score) AS n_votes, count(*) FILTER (score > 0.5) AS n_fraud_votes,
        (n_fraud_votes / nullif(n_votes, 0) > 0.5)::BIGINT AS pred
    FROM scores GROUP BY txkey
), pairs AS (
    SELECT model_name, score, label, score > 0.5 AS flagged
    FROM scores JOIN txn_train USING (txkey) WHERE score IS NOT NULL AND label IN (0, 1)
)"""
_CONFUSION = """
    count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
    count(*) FILTER (NOT flagged AND label = 1) AS fn,
    count(*) FILTER (NOT flagged AND label = 0) AS tn"""
_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"


def _read_scores_and_train(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_auxiliary_table(spark, data_dir, "member_scores"), read_splits(
        spark, data_dir, ["train"]
    )


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority vote per transaction and write non-null predictions as a submission."""
    scores_df = read_auxiliary_table(spark, data_dir, "member_scores")
    return submit_logged_votes(scores_df, new_scratch_dir(spark, "votes")).predictions


ENSEMBLE_VOTE_SQL = f"{_WITH_LOG} SELECT * FROM votes"


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by majority-vote prediction: fraud, legitimate or null (no votes)."""
    return count_rows_per_class(
        tally_votes(read_auxiliary_table(spark, data_dir, "member_scores"))
    )


PREDICTED_CLASS_COUNTS_SQL = (
    f"{_WITH_LOG} SELECT pred, count(*) AS n_rows FROM votes GROUP BY pred"
)


def f1_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's confusion matrix, precision, recall and F1 against the train labels."""
    return evaluate_members(*_read_scores_and_train(spark, data_dir))


F1_BY_MODEL_SQL = f"""{_WITH_LOG}
SELECT model_name, {_CONFUSION}, coalesce(tp / nullif(tp + fp, 0), 0) AS fraud_precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS fraud_recall, {_F1}
FROM pairs GROUP BY model_name"""


def ensemble_f1_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flagged count and F1 of the majority vote per transaction day."""
    return evaluate_votes_by_day(*_read_scores_and_train(spark, data_dir))


ENSEMBLE_F1_BY_DAY_SQL = f"""{_WITH_LOG}
SELECT locdt, count(*) AS n_rows, count(*) FILTER (flagged) AS n_flagged, {_CONFUSION}, {_F1}
FROM txn_train JOIN (SELECT txkey, pred = 1 AS flagged FROM votes WHERE n_votes > 0) USING (txkey)
WHERE label IN (0, 1) GROUP BY locdt"""


def f1_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the inclusive score threshold that maximizes each member's F1."""
    return find_best_thresholds(*_read_scores_and_train(spark, data_dir))


F1_THRESHOLD_SEARCH_SQL = f"""{_WITH_LOG}, points AS (
    SELECT model_name, score AS threshold,
        count(*) FILTER (label = 1) OVER from_top AS tp,
        count(*) FILTER (label = 0) OVER from_top AS fp,
        count(*) FILTER (label = 1) OVER member - tp AS fn,
        count(*) FILTER (label = 0) OVER member - fp AS tn, {_F1}
    FROM pairs
    WINDOW member AS (PARTITION BY model_name), from_top AS (member ORDER BY score DESC)
)
SELECT * FROM points
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1"""


def ranking_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics per member: log loss, ROC AUC and average precision."""
    return compute_ranking_metrics(*_read_scores_and_train(spark, data_dir))


RANKING_METRICS_BY_MODEL_SQL = f"""{_WITH_LOG}
SELECT model_name, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_fraud,
    avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss,
    (sum(score_rank * label) - n_fraud * (n_fraud + 1) / 2)
        / nullif(n_fraud * (n_rows - n_fraud), 0) AS roc_auc,
    avg(fraud_share) FILTER (label = 1) AS average_precision
FROM (
    SELECT *, {average_rank_sql("score", "model_name")} AS score_rank,
        avg(label) OVER (PARTITION BY model_name ORDER BY score DESC) AS fraud_share
    FROM pairs
)
GROUP BY model_name"""
