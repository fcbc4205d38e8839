"""Tests for the classifier on synthetic data with a known fraud pattern."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from swipesift.model.boosting import Boosting, Member, TrainingMatrix
from swipesift.model.ensemble import load_ensemble, list_versions
from swipesift.model.evaluation import evaluate_predictions
from swipesift.model.holdout import assign_holdout_split, split_tail_holdout
from swipesift.model.inputs import InputLayout
from swipesift.plans import training
from swipesift.plans.scoring import retrain_and_score
from swipesift.plans.training import MemberSpec, Trainer
from swipesift.schema import SchemaError
from swipesift.sources import files
from swipesift.sources.tables import create_local_df, write_table

FAST_PARAMS = Boosting(n_rounds=4, max_depth=3, min_leaf_rows=5, input_share=1.0)
INPUT_SCHEMA = (
    "split string, seq long, txkey string, stscd string, amount double, noise double, "
    "constant long, label long"
)


def generate_fraud_pattern_rows() -> list[tuple]:
    """Generate rows where a null amount, large amount or status "b" is fraud, with 2% label noise."""
    rng, rows = random.Random(8), []
    for split, n_rows in (("train", 900), ("valid", 100), ("test", 60)):
        for seq in range(0, 10 * n_rows, 10):
            status = rng.choice([None, None, None, "a", "a", "b", "c", "c"])
            amount = None if rng.random() < 0.1 else rng.uniform(-100, 100)
            is_fraud = amount is None or amount > 80 or status == "b"
            label = None if split == "test" else int(is_fraud != (rng.random() < 0.02))
            rows.append(
                (split, seq, f"{split}{seq}", status, amount, rng.random(), 1, label)
            )
    return rows


@pytest.fixture(scope="module")
def table_path(spark, tmp_path_factory) -> str:
    base_dir = str(tmp_path_factory.mktemp("planted"))
    write_table(
        create_local_df(spark, generate_fraud_pattern_rows(), INPUT_SCHEMA).coalesce(1),
        base_dir,
        "table",
        ["split"],
    )
    return f"{base_dir}/table"


@pytest.fixture(scope="module")
def shared_trainer(spark, table_path, tmp_path_factory) -> Trainer:
    return Trainer(spark, table_path, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def member(shared_trainer) -> Member:
    return shared_trainer.fit(MemberSpec(FAST_PARAMS))


@pytest.fixture
def trainer(spark, table_path, tmp_path) -> Trainer:
    return Trainer(spark, table_path, str(tmp_path))


def create_synthetic_df(spark, n_rows: int, feature_expr: str, fraud_condition: str):
    exprs = (
        "'train' AS split",
        "id AS seq",
        feature_expr,
        f"CAST({fraud_condition} AS BIGINT) AS label",
    )
    return spark.range(n_rows).selectExpr(*exprs)


def count_misclassified(member: Member, df) -> int:
    return member.score(df).filter("(probability > 0.5) != (label = 1)").count()


def keys(df) -> list[str]:
    return [row.txkey for row in sorted(df.select("split", "seq", "txkey").collect())]


def test_tail_holdout_extends_into_train_split(shared_trainer):
    ordered_keys = [row[2] for row in generate_fraud_pattern_rows()[:1000]]
    holdout = shared_trainer.holdout
    assert (keys(holdout.fitted), keys(holdout.held_out)) == (
        ordered_keys[:800],
        ordered_keys[800:],
    )
    assert (
        keys(assign_holdout_split(shared_trainer.table, 30).filter("side = 'holdout'"))
        == ordered_keys[-30:]
    )
    for fold in range(3):
        train_keys = [
            key for i, key in enumerate(ordered_keys[:800]) if 3 * i // 800 != fold
        ]
        assert keys(holdout.without_fold(fold, 3)) == train_keys


def test_default_holdout_is_capped_at_100_000_rows(spark):
    holdout = split_tail_holdout(
        create_synthetic_df(spark, 500_010, "0 AS amount", "false")
    )
    assert (holdout.n_fitted, holdout.n_held_out) == (400_010, 100_000)
    assert tuple(holdout.held_out.selectExpr("min(seq)", "count(*)").first()) == (
        400_010,
        100_000,
    )


def test_holdout_split_raises_when_training_set_is_empty(shared_trainer):
    with pytest.raises(ValueError, match="left to fit"):
        split_tail_holdout(shared_trainer.table.filter("split = 'test'"))
    with pytest.raises(ValueError, match="left to fit"):
        split_tail_holdout(shared_trainer.table, holdout_rows=1000)


def test_learns_fraud_pattern_with_nulls_and_categories(shared_trainer, member):
    assert (
        evaluate_predictions(shared_trainer.vote_on_holdout([member])).first().f1 > 0.9
    )


def test_reloaded_member_matches_fresh_fit_and_ignores_holdout_labels(
    spark, shared_trainer, member, tmp_path
):
    fresh_model = Member.fit(
        shared_trainer.holdout.fitted.repartition(3), str(tmp_path), FAST_PARAMS
    )
    holdout_df = shared_trainer.holdout.held_out
    unlabelled_df = holdout_df.withColumn("label", lit(None))
    assert sorted(
        fresh_model.score(holdout_df).select("txkey", "probability").collect()
    ) == sorted(member.score(unlabelled_df).select("txkey", "probability").collect())


def test_loss_curve_matches_log_loss_of_first_n_trees(shared_trainer, member):
    for n_trees in (1, 3, 4):
        truncated_model = replace(member, rounds_used=n_trees)
        scored = truncated_model.score(shared_trainer.holdout.held_out).collect()
        losses = [
            -math.log(r.probability if r.label else 1 - r.probability) for r in scored
        ]
        assert member.holdout_loss[n_trees - 1] == pytest.approx(
            sum(losses) / member.n_holdout
        )


def test_earliest_best_round_is_selected_and_saved(shared_trainer, member):
    assert (
        replace(member, holdout_loss=[0.5, 0.2, 0.2, 0.3])
        .up_to_best_round()
        .rounds_used
        == 2
    )
    overfit_config = replace(
        FAST_PARAMS, learning_rate=1.0, max_depth=6, min_leaf_rows=1, n_rounds=6
    )
    saved_model = shared_trainer.fit(MemberSpec(overfit_config, up_to_best_round=True))
    assert saved_model.holdout_loss[saved_model.rounds_used - 1] == min(
        saved_model.holdout_loss
    )


def test_score_handles_edge_cases_but_raises_on_missing_column(spark, member):
    edge_cases = [
        ("test", i, "a", status, 1e308, None, None, 1)
        for i, status in enumerate(["z", None])
    ]
    df = create_local_df(spark, edge_cases, INPUT_SCHEMA)
    unseen_prob, null_prob = (row.probability for row in member.score(df).collect())
    assert 0.5 < unseen_prob == null_prob < 1
    with pytest.raises(SchemaError, match="noise"):
        member.score(df.drop("noise"))


def test_category_encodings_are_unique_when_cardinality_exceeds_bins(spark):
    df = create_synthetic_df(spark, 201, "string(nullif(id, 200)) AS stscd", "false")
    vectors = InputLayout.fit(df, max_categories=8).with_vector(df).collect()
    assert len({tuple(row.features) for row in vectors}) == 201
    assert {digit for row in vectors for digit in row.features} == set(range(8))
    assert {row.inputs[0] for row in vectors} == {None, *range(200)}


def test_learns_categorical_feature_with_126_values(spark, tmp_path):
    df = create_synthetic_df(
        spark, 2520, "format_string('s%03d', id % 126) AS stscd", "id % 126 = 5"
    )
    assert (
        count_misclassified(
            Member.fit(df, str(tmp_path), replace(FAST_PARAMS, n_rounds=1)), df
        )
        == 0
    )


def test_learns_rare_null_and_attributes_importance_to_source_feature(spark, tmp_path):
    df = create_synthetic_df(
        spark, 20_000, "IF(id % 500 > 0, id, NULL) AS amount", "id % 500 = 0"
    )
    model = Member.fit(df, str(tmp_path), Boosting(n_rounds=1, max_depth=1))
    assert count_misclassified(model, df) == 0
    assert model.importances() == [("amount", 1.0)]


def test_distinguishes_very_large_feature_values(spark, tmp_path):
    df = create_synthetic_df(spark, 100, "pow(10, 3 * id) AS amount", "id > 70")
    assert (
        count_misclassified(
            Member.fit(df, str(tmp_path), replace(FAST_PARAMS, n_rounds=1)), df
        )
        == 0
    )


def test_training_matrix_partitioning_is_independent_of_core_count(spark, monkeypatch):
    def collect_partition_layout(n_cores: int) -> list:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        df = create_synthetic_df(
            spark, 20_000, "id AS amount", "id % 9 = 0"
        ).repartition(n_cores)
        vectors_df = TrainingMatrix.prepare(df, FAST_PARAMS).vectors
        return vectors_df.select(spark_partition_id(), F.hash("features")).collect()

    assert collect_partition_layout(2) == collect_partition_layout(4)


def test_log_loss_is_clipped_for_confident_wrong_predictions(
    spark, tmp_path, monkeypatch
):
    df = create_synthetic_df(spark, 100, "id AS amount", "id >= 50")
    model = Member.fit(df, str(tmp_path), replace(FAST_PARAMS, n_rounds=1))
    monkeypatch.setattr(
        Member, "_leaf_log_odds", lambda self: [np.array([-900.0, 900.0])]
    )
    evaluated_model = model.measured_on(df.withColumn("label", lit(0)), 100)
    assert evaluated_model.holdout_loss == pytest.approx([-math.log(1e-15) / 2])


def test_fits_on_single_row(spark, tmp_path):
    df = create_local_df(
        spark, [("train", 0, "a", "x", None, None, None, 0)], INPUT_SCHEMA
    )
    model = Member.fit(df, str(tmp_path), replace(FAST_PARAMS, n_rounds=2))
    assert model.score(df).first().probability < 0.5
    assert {importance for _, importance in model.importances()} == {0}


def test_predictive_features_have_highest_importance(member):
    importances = member.importances()
    assert {name for name, _ in importances[:2]} == {"amount", "stscd"}
    assert dict(importances)["constant"] == 0
    assert sum(dict(importances).values()) == pytest.approx(1)


def test_retraining_adds_model_version_and_scores_unlabelled_rows(
    spark, table_path, tmp_path
):
    base_dir = str(tmp_path)
    schema = "release_id long, txkey string, label long, release_day long"
    for n_released in (10, 25):
        released_labels = ((i, f"test{10 * i}", 0, 1) for i in range(n_released))
        write_table(
            create_local_df(spark, released_labels, schema), base_dir, "releases"
        )
        result = retrain_and_score(
            spark, table_path, f"{base_dir}/releases", base_dir, base_dir, FAST_PARAMS
        )
        assert result.counts["fitted"] == 1000 + n_released
        assert keys(result.predictions) == [
            f"test{10 * i}" for i in range(n_released, 60)
        ]
    assert list_versions(spark, base_dir) == [1, 2]
    (previous,), (latest,) = load_ensemble(spark, base_dir, version=1), load_ensemble(
        spark, base_dir
    )
    assert previous.folder != latest.folder


def test_large_fits_checkpoint_one_matrix_at_a_time_and_preserve_order(
    spark, trainer, monkeypatch
):
    def count_checkpoints() -> int:
        return len(
            files.list_names(spark, spark.sparkContext.getCheckpointDir(), "rdd-*")
        )

    def fit_matrix_spy(*args) -> Member:
        checkpoint_counts.append(count_checkpoints() - baseline)
        return original_fit_matrix(*args)

    checkpoint_counts = []
    baseline = count_checkpoints()
    original_fit_matrix = Member.fit_matrix
    monkeypatch.setattr(training, "_FITTED_ROWS_PER_CORE", 1)
    monkeypatch.setattr(Member, "fit_matrix", fit_matrix_spy)
    requested = [(1, ["amount"]), (1, ["noise"]), (2, ["amount"])]
    specs = [
        MemberSpec(replace(FAST_PARAMS, n_rounds=1, max_depth=depth), names)
        for depth, names in requested
    ]
    members = trainer.fit_each(specs)
    assert [
        (member.settings.max_depth, member.layout.names) for member in members
    ] == requested
    assert checkpoint_counts == [1, 1, 1]
