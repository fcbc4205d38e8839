"""Train models on a stored feature table and evaluate them on its tail holdout."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from swipesift.model.boosting import DEFAULT_BOOSTING, Boosting, Member, TrainingMatrix
from swipesift.model.ensemble import (
    load_ensemble,
    publish,
    list_versions,
    predict_by_majority_vote,
)
from swipesift.model.evaluation import evaluate_predictions
from swipesift.model.holdout import split_tail_holdout
from swipesift.plans.stages import find_finished_stage, run_stage
from swipesift.schema import ROW_ID, TRAINING_SPLITS
from swipesift.sources.feature_tables import read_features
from swipesift.sources.files import fingerprint_files
from swipesift.sources.scratch import materialize, short_lived_scratch

log = logging.getLogger(__name__)

# A fit is a long sequence of short Spark jobs; concurrent fits use the idle time between them.
_MAX_CONCURRENT_FITS = 6
# Each running fit caches all its rows twice and spills to disk when they exceed memory.
_FITTED_ROWS_PER_CORE = 250_000


def get_fit_parallelism(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits of ``n_rows`` rows may run concurrently. Does not affect results."""
    row_capacity = spark.sparkContext.defaultParallelism * _FITTED_ROWS_PER_CORE
    return max(1, min(_MAX_CONCURRENT_FITS, row_capacity // max(n_rows, 1)))


def map_concurrently(
    spark: SparkSession,
    work: Callable,
    items: Iterable,
    at_once: int = _MAX_CONCURRENT_FITS,
) -> list:
    """Apply ``work`` to each item, submitting Spark jobs from up to ``at_once`` threads."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class MemberSpec:
    """Training recipe for one ensemble member. Defaults to all inputs and all training rows."""

    settings: Boosting = DEFAULT_BOOSTING
    inputs: Sequence[str] | None = None
    # The fold to exclude and the total number of folds.
    without_fold: tuple[int, int] | None = None
    up_to_best_round: bool = False
    # Whether to record the per-round holdout loss even when ``up_to_best_round`` is False.
    with_loss_curve: bool = True

    @property
    def matrix_key(self) -> tuple:
        """Grouping key for recipes that share a ``TrainingMatrix``."""
        inputs = tuple(self.inputs or ())
        return inputs, self.without_fold, self.settings.max_bins, self.settings.n_tasks


MatrixSource = Callable[[MemberSpec], TrainingMatrix]


class Trainer:
    """Fits ensemble members on one table and saves them under ``model_dir``.

    A member that is already saved for the same table, holdout and recipe is loaded instead, so a
    restarted job fits only the missing members.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        model_dir: str,
        holdout_rows: int | None = None,
    ):
        self.spark, self.model_dir = spark, model_dir
        self.table = read_features(spark, table_path, TRAINING_SPLITS)
        self.holdout = split_tail_holdout(self.table, holdout_rows)
        self._data = {
            "table": fingerprint_files(spark, [table_path]),
            "holdout_rows": holdout_rows,
        }

    def _made_from(self, recipe: MemberSpec) -> dict:
        return {**self._data, "recipe": recipe}

    def _matrix(self, recipe: MemberSpec) -> TrainingMatrix:
        train_df = self.holdout.fitted
        if recipe.without_fold:
            train_df = self.holdout.without_fold(*recipe.without_fold)
        return TrainingMatrix.prepare(train_df, recipe.settings, recipe.inputs)

    @contextmanager
    def narrowing(self, base_recipe: MemberSpec) -> Iterator[MatrixSource]:
        """Yield a matrix source for sequential fits on subsets of ``base_recipe``'s inputs.

        The base training matrix is prepared at most once.
        """
        with short_lived_scratch(self.spark):
            get_base_matrix = cache(
                partial(copy_context().run, self._matrix, base_recipe)
            )
            yield lambda recipe: get_base_matrix().narrowed(recipe.inputs)

    def _is_saved(self, recipe: MemberSpec) -> bool:
        return bool(
            find_finished_stage(
                self.spark, self.model_dir, "members", self._made_from(recipe)
            )
        )

    def _member(self, matrix: TrainingMatrix | None, recipe: MemberSpec) -> Member:
        def fit_and_save(stage_dir: str) -> dict[str, int]:
            holdout = self.holdout
            member = Member.fit_matrix(matrix, stage_dir, recipe.settings)
            if recipe.with_loss_curve or recipe.up_to_best_round:
                member = member.measured_on(holdout.held_out, holdout.n_held_out)
            (member.up_to_best_round() if recipe.up_to_best_round else member).save(
                self.spark
            )
            return {"fitted": matrix.n_rows, "holdout": holdout.n_held_out}

        stage = run_stage(
            self.spark, self.model_dir, "members", self._made_from(recipe), fit_and_save
        )
        return Member.load(self.spark, stage.folder)

    def fit_each(
        self, recipes: Sequence[MemberSpec], matrix_source: MatrixSource | None = None
    ) -> list[Member]:
        """Fit one member per recipe and return the members loaded from their saved files.

        A shared training matrix is prepared once and deleted as soon as its members are saved.
        """
        recipe_groups: dict[tuple, list[MemberSpec]] = {}
        for recipe in recipes:
            recipe_groups.setdefault(recipe.matrix_key, []).append(recipe)
        parallelism = get_fit_parallelism(self.spark, self.holdout.n_fitted)
        matrix_source = matrix_source or self._matrix

        def fit_group(group: Sequence[MemberSpec]) -> list[Member]:
            with short_lived_scratch(self.spark):
                matrix = (
                    None if all(map(self._is_saved, group)) else matrix_source(group[0])
                )
                group_parallelism = max(1, parallelism // len(recipe_groups))
                return map_concurrently(
                    self.spark, partial(self._member, matrix), group, group_parallelism
                )

        fitted_groups = map_concurrently(
            self.spark, fit_group, recipe_groups.values(), parallelism
        )
        member_iterators = dict(
            zip(recipe_groups, map(iter, fitted_groups), strict=True)
        )
        return [next(member_iterators[recipe.matrix_key]) for recipe in recipes]

    def fit(self, recipe: MemberSpec) -> Member:
        return self.fit_each([recipe])[0]

    def fit_ensemble(self, recipes: Sequence[MemberSpec]) -> list[Member]:
        """Fit the members and publish them as the latest version in ``model_dir``."""
        members = self.fit_each(recipes)
        publish(self.spark, self.model_dir, members)
        return members

    def vote_on_holdout(self, members: Sequence[Member]) -> DataFrame:
        return predict_by_majority_vote(
            members, self.holdout.held_out, [*ROW_ID, "txkey", "label"]
        )

    def try_out(
        self, recipes: Sequence[MemberSpec], matrix_source: MatrixSource | None = None
    ) -> list[tuple[Member, Row]]:
        """Fit each member and return it with its holdout metrics.

        Skips the optional loss curve and does not publish the members.
        """
        trial_recipes = [replace(recipe, with_loss_curve=False) for recipe in recipes]
        members = self.fit_each(trial_recipes, matrix_source)

        def evaluate_member(member: Member) -> tuple[Member, Row]:
            return member, evaluate_predictions(self.vote_on_holdout([member])).first()

        return map_concurrently(self.spark, evaluate_member, members)

    def report(self, members: Sequence[Member]) -> DataFrame:
        """Return the members' holdout votes, with ``n_train`` and ``holdout_f1`` on every row."""
        votes_df = materialize(self.vote_on_holdout(members))
        metrics = evaluate_predictions(votes_df).first()
        log.info("holdout F1 is %.4f: %s", metrics.f1, metrics.asDict())
        return votes_df.withColumns(
            {
                "n_train": lit(self.holdout.n_fitted).cast("long"),
                "holdout_f1": lit(metrics.f1),
            }
        )


def train_model(
    spark: SparkSession,
    table_path: str,
    model_dir: str,
    settings: Boosting = DEFAULT_BOOSTING,
    holdout_rows: int | None = None,
    n_members: int = 1,
    up_to_best_round: bool = False,
) -> DataFrame:
    """Fit, save and publish the fraud model, and return its holdout predictions.

    Each member uses a different seed and records its holdout log loss after every round. With
    ``up_to_best_round``, it predicts using only the trees up to the round with the lowest loss.
    """
    trainer = Trainer(spark, table_path, model_dir, holdout_rows)
    seeded_configs = (
        replace(settings, seed=settings.seed + k) for k in range(n_members)
    )
    recipes = [
        MemberSpec(config, up_to_best_round=up_to_best_round)
        for config in seeded_configs
    ]
    return trainer.report(trainer.fit_ensemble(recipes))


def load_or_train(
    spark: SparkSession,
    table_path: str,
    model_dir: str,
    settings: Boosting = DEFAULT_BOOSTING,
) -> list[Member]:
    """Return the latest published ensemble, training one first if none exists."""
    if list_versions(spark, model_dir):
        return load_ensemble(spark, model_dir)
    return Trainer(spark, table_path, model_dir).fit_ensemble([MemberSpec(settings)])
