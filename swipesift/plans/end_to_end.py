"""Resumable end-to-end pipeline from input splits to a submission."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipesift.features.catalogue import DEFAULT_FEATURE_SPEC, FeatureSpec
from swipesift.features.screening import WEAK_CORRELATION
from swipesift.model.boosting import DEFAULT_BOOSTING, Boosting
from swipesift.model.evaluation import evaluate_predictions
from swipesift.plans.features import (
    build_features,
    prune_by_list,
    prune_by_scores,
    screen_features,
)
from swipesift.plans.scoring import score_requests
from swipesift.plans.stages import StageResult, run_stage
from swipesift.plans.training import train_model
from swipesift.sources.csv_files import read_requests, write_submission
from swipesift.sources.files import fingerprint_files
from swipesift.sources.splits import validate_input_columns, count_rows_per_split
from swipesift.sources.tables import read_table


@dataclass(frozen=True)
class PipelineResult:
    """The predictions, submission path and stage results (by name) of a completed run."""

    predictions: DataFrame
    csv_path: str
    stages: dict[str, StageResult]


@dataclass(frozen=True)
class Run:
    """A pipeline run in which each stage reads its upstream outputs from ``work_dir``.

    A stage is skipped if it has already completed with the same inputs and settings.
    """

    spark: SparkSession
    inputs: Mapping[str, str]
    work_dir: str
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC
    threshold: float = WEAK_CORRELATION
    boosting: Boosting = DEFAULT_BOOSTING
    holdout_rows: int | None = None
    n_members: int = 1
    up_to_best_round: bool = False
    extra_types: StructType | None = None

    def features(self) -> StageResult:
        def build(stage_dir: str) -> dict[str, int]:
            options = {"spec": self.spec, "extra_types": self.extra_types}
            return count_rows_per_split(
                build_features(self.spark, self.inputs, stage_dir, **options)
            )

        dependencies = {
            "inputs": dict(self.inputs),
            "files": fingerprint_files(self.spark, list(self.inputs.values())),
            "spec": self.spec,
            "extra_types": self.extra_types.json() if self.extra_types else None,
        }
        return run_stage(self.spark, self.work_dir, "features", dependencies, build)

    def scores(self, features: StageResult) -> StageResult:
        def build(stage_dir: str) -> dict[str, int]:
            scores = screen_features(
                self.spark, features.table, stage_dir, self.threshold, self.spec
            )
            return {
                f"tier_{tier}": n
                for tier, n in scores.groupBy("tier").count().collect()
            }

        dependencies = {"features": features.folder, "threshold": self.threshold}
        return run_stage(self.spark, self.work_dir, "scores", dependencies, build)

    def pruned(
        self, features: StageResult, scores: StageResult | None = None
    ) -> StageResult:
        """Prune features by ``scores``, or by the static drop list if no scores are given."""

        def build(stage_dir: str) -> dict[str, int]:
            if scores is None:
                return count_rows_per_split(
                    prune_by_list(self.spark, features.table, stage_dir)
                )
            return count_rows_per_split(
                prune_by_scores(self.spark, features.table, scores.table, stage_dir)
            )

        dependencies = {"features": features.folder, "scores": scores and scores.folder}
        return run_stage(self.spark, self.work_dir, "pruned", dependencies, build)

    def model(self, pruned: StageResult) -> StageResult:
        options = {
            "settings": self.boosting,
            "holdout_rows": self.holdout_rows,
            "n_members": self.n_members,
            "up_to_best_round": self.up_to_best_round,
        }

        def build(stage_dir: str) -> dict[str, float]:
            return (
                evaluate_predictions(
                    train_model(self.spark, pruned.table, stage_dir, **options)
                )
                .first()
                .asDict()
            )

        dependencies = {"pruned": pruned.folder, **options}
        return run_stage(self.spark, self.work_dir, "model", dependencies, build)

    def predictions(
        self, pruned: StageResult, model: StageResult, requests_path: str
    ) -> StageResult:
        def build(stage_dir: str) -> dict[str, int]:
            submission = score_requests(
                self.spark, pruned.table, requests_path, model.folder, stage_dir
            )
            return submission.counts

        dependencies = {
            "model": model.folder,
            "requests": fingerprint_files(self.spark, [requests_path]),
        }
        return run_stage(self.spark, self.work_dir, "predictions", dependencies, build)

    def to_submission(
        self, requests_path: str, single_file: bool = False
    ) -> PipelineResult:
        """Run any missing or stale stages and write the ``submission`` to ``work_dir``."""
        validate_input_columns(self.spark, self.inputs)
        read_requests(self.spark, requests_path)

        features = self.features()
        scores = self.scores(features)
        pruned = self.pruned(features, scores)
        model = self.model(pruned)
        predictions = self.predictions(pruned, model, requests_path)
        predictions_df = read_table(self.spark, predictions.table)
        stages = {
            stage.name: stage
            for stage in (features, scores, pruned, model, predictions)
        }
        return PipelineResult(
            predictions_df,
            write_submission(predictions_df, self.work_dir, single_file),
            stages,
        )
