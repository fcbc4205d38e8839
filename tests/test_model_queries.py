"""Tests for every query that trains or applies a model, run on the sample tables.

Each query requests its production hyperparameters, which are recorded and checked. Training is then
limited to a few shallow trees so that all queries together finish in a few minutes.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import pairwise
from statistics import fmean
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from swipesift.model.boosting import DEFAULT_BOOSTING, Boosting, Member
from swipesift.queries import deliveries, features, models, splits, stores, streams
from swipesift.sources.tables import create_local_df
from tests.compare import assert_same_rows, requested_keys, run_sql
from tests.made_up import write_tables

N_TREES = 3
CONFUSION_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint, f1 double"
METRICS_SCHEMA = f"n_holdout bigint, n_fraud bigint, {CONFUSION_SCHEMA}"
PREDICTION_SCHEMA = "probability double, pred bigint"


class Fit(NamedTuple):
    asked: Boosting
    n_rows: int
    n_inputs: int


@pytest.fixture(scope="module")
def run(spark, small_dir) -> Iterator[Callable[..., tuple[list, list[Fit]]]]:
    """Yield a query runner that checks schema and key uniqueness, and returns rows and recorded fits."""
    fits, original_fit_matrix = [], Member.fit_matrix

    def fit_small_model(matrix, model_dir: str, settings: Boosting) -> Member:
        fits.append(Fit(settings, matrix.n_rows, len(matrix.layout.names)))
        fast_config = replace(
            settings, n_rounds=N_TREES, max_depth=min(settings.max_depth, 5)
        )
        return original_fit_matrix(matrix, model_dir, fast_config)

    def run_and_validate(
        query: Callable[..., DataFrame], schema: str, *key_cols: str
    ) -> tuple[list, list[Fit]]:
        fits.clear()
        result_df = query(spark, small_dir)
        rows = result_df.collect()
        assert ", ".join(map(" ".join, result_df.dtypes)) == schema
        assert not key_cols or len(set(values(rows, *key_cols))) == len(rows)
        if {"probability", "pred"} <= set(result_df.columns):
            assert all(
                0 <= r.probability <= 1 and r.pred == (r.probability > 0.5)
                for r in rows
            )
        return rows, list(fits)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Member, "fit_matrix", fit_small_model)
        yield run_and_validate


def values(rows: list, *columns: str) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


@pytest.fixture(scope="module")
def sql(small_dir) -> Callable[[str], list[dict]]:
    return lambda statement: run_sql(statement, small_dir).to_pylist()


@pytest.fixture(scope="module")
def sides(sql) -> dict[str, list[dict]]:
    rows = sql(splits.TAIL_HOLDOUT_SPLIT_SQL)
    return {
        side: [row for row in rows if row["side"] == side]
        for side in ("fit", "holdout")
    }


def f1(rows: list, labels: dict | None = None, key_col: str = "") -> float:
    confusion = Counter(
        (labels.get(row[key_col]) if labels else row.label, row.pred) for row in rows
    )
    return (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
    )


def assert_metrics_consistent(metrics, eval_rows: list[dict]) -> None:
    n_fraud = sum(row["label"] for row in eval_rows)
    assert metrics.tp + metrics.fp + metrics.fn + metrics.tn == len(eval_rows)
    assert metrics.tp + metrics.fn == metrics.n_fraud == n_fraud
    assert metrics.f1 == pytest.approx(
        2 * metrics.tp / (metrics.tp + metrics.fp + n_fraud)
    )


def test_default_boosting_config_uses_production_hyperparameters():
    tree_params = {"n_rounds": 200, "learning_rate": 0.3, "max_depth": 12}
    assert (
        replace(DEFAULT_BOOSTING, **tree_params, max_bins=256, input_share=1)
        == DEFAULT_BOOSTING
    )


@pytest.fixture(scope="module")
def trained(run) -> tuple[list, list[Fit]]:
    schema = (
        f"split string, seq bigint, txkey string, label bigint, {PREDICTION_SCHEMA}"
    )
    return run(models.train_fraud_model, f"{schema}, n_train bigint, holdout_f1 double")


def test_model_is_evaluated_on_tail_holdout(trained, sides):
    rows, fits = trained
    assert fits == [(DEFAULT_BOOSTING, len(sides["fit"]), 144)]
    compare_cols = "split", "seq", "label"
    assert values(rows, *compare_cols) == values(sides["holdout"], *compare_cols)
    assert set(values(rows, "n_train", "holdout_f1")) == {(len(sides["fit"]), f1(rows))}
    assert f1(rows) > 0.4


def test_scores_all_requested_keys_and_explains_flagged_transactions(
    run, sql, small_dir, trained
):
    predictions, fits = run(models.score_requested_keys, "txkey string, pred bigint")
    assert fits == []
    assert Counter(row.txkey for row in predictions) == requested_keys(small_dir)
    labels = {row["txkey"]: row["label"] for row in sql("FROM txn_valid")}
    assert f1(predictions, labels, "txkey") > 0.4
    reasons, _ = run(
        models.explain_flagged_transactions,
        "split string, seq bigint, txkey string, probability double, "
        "reason_no int, feature string, value double, log_odds_push double",
    )
    flagged = Counter(row.txkey for row in predictions if row.pred)
    assert flagged == Counter(row.txkey for row in reasons if row.reason_no == 1)


def test_saved_model_is_evaluated_per_day_on_later_split(run, sql, trained):
    schema = f"locdt bigint, n_rows bigint, n_fraud bigint, {CONFUSION_SCHEMA}"
    daily_metrics, _ = run(models.evaluate_saved_model_by_day, schema, "locdt")
    labelled = sql("FROM txn_valid2 WHERE label IN (0, 1)")
    assert {(day.locdt,): day.n_rows for day in daily_metrics} == values(
        labelled, "locdt"
    )
    tp, fp, fn, tn = (
        sum(day[name] for day in daily_metrics) for name in ("tp", "fp", "fn", "tn")
    )
    assert tp + fp + fn + tn == len(labelled)
    assert 2 * tp / (2 * tp + fp + fn) > 0.4


def test_loss_curve_and_importances_cover_all_trees_and_features(run, sides, trained):
    curve, _ = run(
        models.holdout_loss_curve, "round_no int, n_holdout bigint, log_loss double"
    )
    assert [row[:2] for row in curve] == [
        (n + 1, len(sides["holdout"])) for n in range(N_TREES)
    ]
    assert curve[-1].log_loss < curve[0].log_loss
    schema = "feature string, importance double, rank_no int"
    importances, _ = run(models.feature_importance, schema, "feature")
    assert [row.rank_no for row in importances] == list(range(1, 145))
    assert sum(row.importance for row in importances) == pytest.approx(1)


def test_end_to_end_submission_covers_all_requested_keys(run, sql, small_dir, sides):
    rows, (fit,) = run(models.run_splits_to_submission, "txkey string, pred bigint")
    assert (fit.asked, fit.n_rows) == (DEFAULT_BOOSTING, len(sides["fit"]))
    assert Counter(row.txkey for row in rows) == requested_keys(small_dir)
    assert (
        f1(rows, {row["txkey"]: row["label"] for row in sql("FROM txn_valid")}, "txkey")
        > 0.4
    )


def test_best_round_model_scores_all_rows_of_later_split(run, sql, sides):
    schema = f"seq bigint, txkey string, label bigint, n_rounds int, best_round int, {PREDICTION_SCHEMA}"
    rows, (fit,) = run(models.best_round_predictions, schema, "seq")
    assert (fit.asked.learning_rate, fit.n_rows, fit.n_inputs) == (
        0.3,
        len(sides["fit"]),
        144,
    )
    compare_cols = "seq", "txkey", "label"
    assert values(rows, *compare_cols) == values(sql("FROM txn_valid2"), *compare_cols)
    ((n_rounds, best_round),) = values(rows, "n_rounds", "best_round")
    assert 1 <= best_round <= n_rounds == fit.asked.n_rounds
    assert f1(rows) > 0.4


def test_three_fold_ensemble_predicts_by_majority_vote(run, sides):
    votes_schema = "vote_0 bigint, vote_1 bigint, vote_2 bigint, pred bigint"
    schema = f"split string, seq bigint, txkey string, label bigint, {votes_schema}"
    rows, fits = run(models.train_fold_ensemble, schema, "split", "seq")
    assert [(fit.asked.learning_rate, fit.n_inputs) for fit in fits] == [(0.3, 144)] * 3
    assert sum(fit.n_rows for fit in fits) == 2 * len(sides["fit"])
    assert values(rows, "split", "seq") == values(sides["holdout"], "split", "seq")
    assert all(row.pred == (row.vote_0 + row.vote_1 + row.vote_2 >= 2) for row in rows)
    assert f1(rows) > 0.4


def test_feature_sets_are_compared_with_same_config_and_split(run, sides):
    schema = f"feature_set string, n_inputs int, {METRICS_SCHEMA}"
    rows, fits = run(models.compare_feature_sets, schema, "feature_set")
    assert dict(row[:2] for row in rows) == {"raw": 18, "pruned": 144, "full": 294}
    assert len({fit[:2] for fit in fits}) == 1
    for row in rows:
        assert_metrics_consistent(row, sides["holdout"])
        assert row.f1 > 0.4


def test_grid_search_tries_all_combinations_and_marks_one_best(run, sides):
    schema = f"max_depth int, learning_rate double, n_rounds int, {METRICS_SCHEMA}, best boolean"
    rows, fits = run(models.tune_boosting_parameters, schema)
    grid = [(depth, rate) for depth in (4, 8, 12) for rate in (0.1, 0.3)]
    assert sorted(row[:2] for row in rows) == grid
    assert (
        sorted((fit.asked.max_depth, fit.asked.learning_rate) for fit in fits) == grid
    )
    best = min(rows, key=lambda row: (-row.f1, *row[:2]))
    assert [row for row in rows if row.best] == [best]
    assert_metrics_consistent(best, sides["holdout"])
    assert best.f1 > 0.4


def test_backward_elimination_drops_features_and_selects_one_step(run, sides):
    schema = f"step_no int, n_inputs int, {METRICS_SCHEMA}, chosen boolean, inputs array<string>"
    steps, fits = run(models.backward_feature_elimination, schema, "step_no")
    assert [len(step.inputs) for step in steps] == [fit.n_inputs for fit in fits]
    assert steps[0].n_inputs == 144
    assert all(
        set(next_step.inputs) < set(step.inputs) for step, next_step in pairwise(steps)
    )
    (chosen,) = (step for step in steps if step.chosen)
    assert_metrics_consistent(chosen, sides["holdout"])
    assert chosen.f1 > 0.4 and chosen.n_inputs < 144


def test_retraining_uses_all_labels_and_scores_unlabelled_rows(run, sql):
    schema = f"seq bigint, txkey string, n_train bigint, n_train_fraud bigint, {PREDICTION_SCHEMA}"
    rows, (fit,) = run(models.retrain_with_released_labels, schema, "seq")
    merged = sql(stores.MERGE_RELEASED_LABELS_SQL)
    label_counts = Counter(row["label"] for row in merged)
    assert (fit.asked.learning_rate, fit.n_rows, fit.n_inputs) == (
        0.3,
        label_counts[0] + label_counts[1],
        144,
    )
    assert set(values(rows, "n_train", "n_train_fraud")) == {
        (fit.n_rows, label_counts[1])
    }
    unlabelled = [
        row for row in merged if row["split"] == "test" and row["label"] is None
    ]
    assert values(rows, "seq", "txkey") == values(unlabelled, "seq", "txkey")
    assert 0 < sum(row.pred for row in rows) < len(rows) / 2


def test_every_streamed_row_is_scored(run, sql):
    rows, _ = run(
        streams.stream_score_transactions,
        f"seq bigint, txkey string, {PREDICTION_SCHEMA}",
        "seq",
    )
    source_rows = sql("FROM txn_valid2")
    assert values(rows, "seq", "txkey") == values(source_rows, "seq", "txkey")
    assert f1(rows, {row["seq"]: row["label"] for row in source_rows}, "seq") > 0.4


def test_backtest_does_not_leak_data_from_later_periods(run, sql):
    counts_schema = "cut_day bigint, n_train bigint, n_rows bigint, n_fraud bigint"
    period_metrics, fits = run(
        models.walk_forward_backtest,
        f"{counts_schema}, mean_chid_count double, {CONFUSION_SCHEMA}",
    )
    assert {(fit.asked.learning_rate, fit.n_inputs) for fit in fits} == {(0.3, 144)}
    for metrics, cutoff_day, end_day in zip(
        period_metrics, (20, 40, 60), (40, 60, 10**9), strict=True
    ):
        history = sql(f"{splits.POOLED_SPLITS_SQL} WHERE locdt < {end_day}")
        labelled, chid_counts = [
            row for row in history if row["label"] in (0, 1)
        ], values(history, "chid")
        eval_rows = [row for row in labelled if row["locdt"] >= cutoff_day]
        assert metrics[:3] == (
            cutoff_day,
            len(labelled) - len(eval_rows),
            len(eval_rows),
        )
        expected_mean_count = fmean(chid_counts[(row["chid"],)] for row in eval_rows)
        assert metrics.mean_chid_count == pytest.approx(expected_mean_count)
        assert_metrics_consistent(metrics, eval_rows)
        assert metrics.f1 > 2 * metrics.n_fraud / (metrics.n_fraud + metrics.n_rows)


def test_csv_stages_preserve_values_and_row_order(spark, run, sql, tmp_path):
    key_schema = "split string, file_name string, row_no bigint"
    data_schema = "txkey string, label bigint, stscd string, prev_loctm bigint, mchno_conam_dev double"
    schema = f"{key_schema}, {data_schema}, n_train bigint, best_round int, {PREDICTION_SCHEMA}"
    rows, (fit,) = run(models.run_csv_stages, schema, "split", "file_name", "row_no")

    csv_records = sql(
        f"FROM ({deliveries.INGEST_CSV_SPLITS_SQL}) ORDER BY file_name, row_no"
    )
    tables = defaultdict(list)
    for seq, record in enumerate(csv_records):
        tables[f"txn_{record['split']}"].append({**record, "seq": seq})
    write_tables(tmp_path, tables)
    pruned = run_sql(features.PRUNE_FEATURE_TABLES_SQL, str(tmp_path)).to_pylist()
    compare_cols = StructType.fromDDL(f"{key_schema}, {data_schema}").names
    scoring_rows = [
        csv_records[row["seq"]] | row
        for row in pruned
        if row["split"] in ("valid", "test")
    ]
    actual, expected = (
        values(data, *compare_cols).elements() for data in (rows, scoring_rows)
    )
    assert_same_rows(
        *(
            create_local_df(spark, data, f"{key_schema}, {data_schema}")
            for data in (actual, expected)
        )
    )

    n_labelled = sum(
        r["split"] in ("train", "valid") and r["label"] in (0, 1) for r in csv_records
    )
    assert fit == (DEFAULT_BOOSTING, n_labelled - n_labelled // 5, 144)
    ((n_train, best_round),) = values(rows, "n_train", "best_round")
    assert n_train == fit.n_rows and 1 <= best_round <= N_TREES
