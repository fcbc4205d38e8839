"""Queries that train, inspect and apply the fraud model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipesift.features.catalogue import build_catalogue
from swipesift.features.pruning import get_weak_features
from swipesift.model.boosting import LIGHT_BOOSTING
from swipesift.model.ensemble import predict_by_majority_vote
from swipesift.model.evaluation import evaluate_predictions
from swipesift.model.explain import explain_flags
from swipesift.model.inputs import NON_INPUT_COLUMNS, InputLayout, get_input_columns
from swipesift.plans.backtest import walk_forward
from swipesift.plans.csv_stages import run_over_csv
from swipesift.plans.end_to_end import Run
from swipesift.plans.experiments import (
    compare_inputs,
    eliminate_inputs,
    fold_ensemble,
    tune,
)
from swipesift.plans.scoring import (
    select_requested_rows,
    retrain_and_score,
    score_requests,
)
from swipesift.plans.training import MemberSpec, Trainer, train_model
from swipesift.queries.common_sql import WITH_FEATURES, format_each
from swipesift.queries.workspace import (
    features_path,
    pruned_path,
    read_auxiliary_table,
    get_standard_model,
    standard_model_dir,
    table_path,
)
from swipesift.schema import RAW_SCHEMA, ROW_ID, TRAINING_SPLITS
from swipesift.sources.deliveries import lay_out
from swipesift.sources.scratch import new_scratch_dir
from swipesift.sources.splits import split_paths
from swipesift.sources.tables import read_table, create_local_df

_RAW_INPUTS = [name for name in RAW_SCHEMA.names if name not in NON_INPUT_COLUMNS]
_ALL_INPUTS = [*_RAW_INPUTS, *build_catalogue()]
_PRUNED_INPUTS = [name for name in _ALL_INPUTS if name not in get_weak_features()]


def _create_trainer(spark: SparkSession, input_path: str) -> Trainer:
    return Trainer(spark, input_path, new_scratch_dir(spark, "models"))


def _select_valid2(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "valid2")


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the pruned feature table as 144-element input vectors and save the input layout."""
    features_df = read_table(spark, pruned_path(spark, data_dir))
    train_df = features_df.filter(col("split").isin(*TRAINING_SPLITS))
    layout = InputLayout.fit(train_df, get_input_columns(features_df))
    layout.save(spark, new_scratch_dir(spark, "inputs"))
    return layout.with_inputs(features_df).select(*ROW_ID, "txkey", "label", "inputs")


MODEL_INPUT_MATRIX_SQL = f"""{WITH_FEATURES}, statuses AS (
    SELECT stscd AS status, row_number() OVER (ORDER BY stscd) - 1 AS status_no FROM features
    WHERE split IN ('train', 'valid') AND stscd IS NOT NULL GROUP BY stscd
)
SELECT split, seq, txkey, label, [{format_each("{0}::DOUBLE", _PRUNED_INPUTS)}] AS inputs
FROM (SELECT * REPLACE (status_no AS stscd) FROM features LEFT JOIN statuses ON stscd = status)"""


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the standard model (200 trees, max depth 12) and return holdout predictions and F1."""
    input_path = pruned_path(spark, data_dir)
    return train_model(spark, input_path, standard_model_dir(input_path)).drop("vote_0")


def score_requested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard model's submission for the requested valid and test transactions."""
    input_path = pruned_path(spark, data_dir)
    submission = score_requests(
        spark,
        input_path,
        table_path(data_dir, "requested_keys"),
        standard_model_dir(input_path),
        new_scratch_dir(spark, "submission"),
    )
    return submission.predictions.select("txkey", "pred")


def run_splits_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline and return its submission.

    Features are pruned based on this run's screening results.
    """
    run = Run(spark, split_paths(data_dir), new_scratch_dir(spark, "run"))
    submission = run.to_submission(table_path(data_dir, "requested_keys"))
    return submission.predictions.select("txkey", "pred")


def run_csv_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the CSV delivery's valid and test splits, passing data between stages as CSV."""
    scratch_dir = new_scratch_dir(spark, "csv-stages")
    lay_out(
        read_auxiliary_table(spark, data_dir, "txn_csv_lines"),
        f"{scratch_dir}/delivery",
    )
    return run_over_csv(
        spark, f"{scratch_dir}/delivery", scratch_dir, up_to_best_round=True
    ).selectExpr(
        *("split", "file_name", "row_no", "txkey", "label"),
        *("stscd", "prev_loctm", "mchno_conam_dev"),
        *("n_train", "rounds_used AS best_round", "probability", "pred"),
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models at cutoff days 20, 40 and 60 and compute F1 on the period after each cutoff."""
    return walk_forward(spark, split_paths(data_dir), cut_days=(20, 40, 60))


def holdout_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard model's holdout log loss per round, to show where it stops improving."""
    (member,) = get_standard_model(spark, pruned_path(spark, data_dir))
    losses = member.holdout_loss or [None] * member.settings.n_rounds
    rows = (
        (round_no, member.n_holdout, loss)
        for round_no, loss in enumerate(losses, start=1)
    )
    return create_local_df(
        spark, rows, "round_no int, n_holdout bigint, log_loss double"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the standard model's features by their share of total split gain."""
    (member,) = get_standard_model(spark, pruned_path(spark, data_dir))
    rows = (
        (*importance, rank_no)
        for rank_no, importance in enumerate(member.importances(), start=1)
    )
    return create_local_df(
        spark, rows, "feature string, importance double, rank_no int"
    )


def evaluate_saved_model_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved standard model's daily F1 on valid2, whose labels it was not trained on."""
    input_path = pruned_path(spark, data_dir)
    valid2_df = _select_valid2(read_table(spark, input_path))
    return evaluate_predictions(
        predict_by_majority_vote(
            get_standard_model(spark, input_path), valid2_df, ["locdt", "label"]
        ),
        "locdt",
    )


def explain_flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features per requested transaction flagged as fraud."""
    input_path = pruned_path(spark, data_dir)
    (member,) = get_standard_model(spark, input_path)
    requests_df = read_auxiliary_table(spark, data_dir, "requested_keys")
    return explain_flags(
        member, select_requested_rows(read_table(spark, input_path), requests_df)
    )


def best_round_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid2 using only the trees up to the round with the lowest holdout loss."""
    input_path = pruned_path(spark, data_dir)
    settings = replace(LIGHT_BOOSTING, n_rounds=30)
    members = _create_trainer(spark, input_path).fit_ensemble(
        [MemberSpec(settings, up_to_best_round=True)]
    )
    round_columns = {
        "n_rounds": lit(settings.n_rounds),
        "best_round": lit(members[0].rounds_used),
    }
    valid2_df = _select_valid2(read_table(spark, input_path)).withColumns(round_columns)
    return predict_by_majority_vote(
        members, valid2_df, ["seq", "txkey", "label", *round_columns]
    ).drop("vote_0")


def train_fold_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three members, each excluding a different fold, and return their holdout votes."""
    votes_df = fold_ensemble(_create_trainer(spark, pruned_path(spark, data_dir)))
    return votes_df.drop("probability", "n_train", "holdout_f1")


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout F1 across the raw, pruned and full feature sets."""
    input_sets = {"raw": _RAW_INPUTS, "pruned": _PRUNED_INPUTS, "full": _ALL_INPUTS}
    return compare_inputs(
        _create_trainer(spark, features_path(spark, data_dir)), input_sets
    )


def tune_boosting_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search three depths and two learning rates by holdout F1 and publish the best model."""
    return tune(_create_trainer(spark, pruned_path(spark, data_dir)))


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively drop the less important half of the features and return holdout F1 per step."""
    return eliminate_inputs(_create_trainer(spark, pruned_path(spark, data_dir)))


def retrain_with_released_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with all released labels and score the test rows that are still unlabelled."""
    scratch_dir = new_scratch_dir(spark, "retraining")
    releases_path = table_path(data_dir, "label_releases")
    submission = retrain_and_score(
        spark, pruned_path(spark, data_dir), releases_path, scratch_dir, scratch_dir
    )
    return submission.predictions.select(
        "seq",
        "txkey",
        lit(submission.counts["fitted"]).cast("long").alias("n_train"),
        lit(submission.counts["frauds"]).cast("long").alias("n_train_fraud"),
        "probability",
        "pred",
    )
