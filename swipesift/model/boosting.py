"""An ensemble member: an MLlib gradient-boosted tree model and its input layout."""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, exp, posexplode

from swipesift.functions.metrics import log_loss
from swipesift.model.bins import Bins
from swipesift.model.export import to_mllib_model
from swipesift.model.inputs import InputLayout
from swipesift.model.nodes import Splitter
from swipesift.model.rounds import boost
from swipesift.schema import ROW_ID
from swipesift.sources import files
from swipesift.sources.scratch import checkpoint

# Each tree level shuffles one histogram per task, so training favours a few large tasks.
_MIN_ROWS_PER_TASK = 5_000
_MOST_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. Training uses logistic loss and no early stopping.

    Leaf values are not regularized, so ``min_leaf_rows`` limits overfitting in deep trees. An
    ``input_share`` below 1 subsamples the features for each split, seeded by ``seed``.

    Rows are split into ``n_tasks`` partitions, or fewer for a small table and more for a very
    large one. Partitioning does not affect the fitted trees.
    """

    n_rounds: int = 200
    learning_rate: float = 0.3
    max_depth: int = 12
    max_bins: int = 256
    min_leaf_rows: int = 20
    input_share: float = 1.0
    n_tasks: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.learning_rate <= 1 and 0 < self.input_share <= 1):
            raise ValueError(
                "learning_rate and input_share must be above 0 and at most 1"
            )
        if (
            min(self.n_rounds, self.min_leaf_rows) < 1
            or self.max_bins < 2
            or self.max_depth < 0
        ):
            raise ValueError(
                "need a round, a row per leaf, two bins and a depth of 0 or more"
            )


DEFAULT_BOOSTING = Boosting()
# Cheaper settings for jobs that fit and compare many models.
LIGHT_BOOSTING = Boosting(n_rounds=20, max_depth=5)


def _truncate_model(
    model: GBTClassificationModel, n_trees: int
) -> GBTClassificationModel:
    """Build a model from the first ``n_trees`` trees. The required constructor is JVM-only."""
    trees = model.trees[:n_trees]
    weights = model.treeWeights
    gateway = SparkSession.active().sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    java_trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, n_trees)
    java_weights = gateway.new_array(gateway.jvm.double, n_trees)
    for i, tree in enumerate(trees):
        java_trees[i], java_weights[i] = tree._java_obj, weights[i]
    return GBTClassificationModel(
        ml.classification.GBTClassificationModel(model.uid, java_trees, java_weights)
    )


def _build_output_params(model: GBTClassificationModel, **outputs: str) -> dict:
    columns = (
        dict.fromkeys(("probabilityCol", "rawPredictionCol", "predictionCol"), "")
        | outputs
    )
    return {model.getParam(param): name for param, name in columns.items()}


def _choose_task_count(n_rows: int, requested_tasks: int, n_cores: int) -> int:
    """Choose enough tasks to cap rows per task, in full waves if the cap needs more than one."""
    baseline = max(2, min(requested_tasks, n_rows // _MIN_ROWS_PER_TASK))
    required = ceil(n_rows / _MOST_ROWS_PER_TASK)
    return max(
        baseline, ceil(required / n_cores) * n_cores if required > n_cores else required
    )


@dataclass(frozen=True)
class TrainingMatrix:
    """Checkpointed bin codes and labels, reusable by fits with the same bins and partitioning."""

    layout: InputLayout
    bins: Bins
    vectors: DataFrame
    n_rows: int

    @classmethod
    def prepare(
        cls, rows: DataFrame, settings: Boosting, inputs: Sequence[str] | None = None
    ) -> "TrainingMatrix":
        """Bin, repartition and checkpoint the training rows. All labels must be 0 or 1."""
        n_rows = rows.count()
        if n_rows == 0:
            raise ValueError("no row is left to fit")
        layout = InputLayout.fit(rows, inputs, min(settings.max_bins, n_rows))
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = _choose_task_count(n_rows, settings.n_tasks, n_cores)
        inputs_df = layout.with_inputs(rows)
        bins = Bins.fit(inputs_df, layout, n_rows)
        encoded_df = inputs_df.select(
            *ROW_ID, bins.codes(layout).alias("features"), "label"
        )
        partitioned_df = encoded_df.repartition(n_tasks, *ROW_ID).sortWithinPartitions(
            *ROW_ID
        )
        return cls(
            layout, bins, checkpoint(partitioned_df.select("features", "label")), n_rows
        )

    def narrowed(self, inputs: Sequence[str]) -> "TrainingMatrix":
        """Return the matrix ``prepare`` would build for a subset of inputs, without a rescan."""
        layout = self.layout.narrowed(inputs)
        slot_indices = {name: [] for name in self.layout.names}
        for i, slot in enumerate(self.layout.slots):
            slot_indices[self.layout.names[slot.input_no]].append(i)
        selected = [slot_indices[inputs[slot.input_no]].pop(0) for slot in layout.slots]
        if selected == list(range(len(self.layout.slots))):
            return self
        bins = Bins(
            [self.bins.borders[k] for k in selected],
            [self.bins.n_categories[k] for k in selected],
        )
        source_dtype = self.bins.code_type
        target_dtype = bins.code_type

        @arrow_udf("binary")
        def select_codes(features: pa.Array) -> pa.Array:
            all_codes = np.frombuffer(b"".join(features.to_pylist()), source_dtype)
            codes = (
                all_codes.reshape(len(features), -1)
                .take(selected, axis=1)
                .astype(target_dtype)
            )
            return pa.array([row.tobytes() for row in codes], pa.binary())

        vectors = self.vectors.withColumn("features", select_codes("features"))
        return TrainingMatrix(layout, bins, vectors, self.n_rows)


@dataclass(frozen=True)
class Member:
    """A fitted model, stored in ``folder``, that predicts with its first ``rounds_used`` trees."""

    folder: str
    layout: InputLayout
    trees: GBTClassificationModel
    settings: Boosting
    rounds_used: int
    n_holdout: int = 0
    holdout_loss: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        folder: str,
        settings: Boosting = DEFAULT_BOOSTING,
        inputs: Sequence[str] | None = None,
    ) -> "Member":
        """Fit a member. All labels must be 0 or 1. Call ``save`` to persist the result."""
        return cls.fit_matrix(
            TrainingMatrix.prepare(rows, settings, inputs), folder, settings
        )

    @classmethod
    def fit_matrix(
        cls, matrix: TrainingMatrix, folder: str, settings: Boosting
    ) -> "Member":
        bins = matrix.bins
        offsets = np.cumsum([0, *bins.sizes])
        # A feature with two categories has only one possible split, so treat it as numeric.
        category_slots = tuple(
            slot for slot, n in enumerate(bins.n_categories) if n > 2
        )
        limits = settings.max_depth, settings.min_leaf_rows, settings.input_share
        # The first tree is fitted directly to the labels, so it gets full weight.
        weights = [1.0] + [float(settings.learning_rate)] * (settings.n_rounds - 1)
        rounds = [
            (
                Splitter(
                    offsets, category_slots, *limits, (settings.seed % 2**64, round_no)
                ),
                weight,
            )
            for round_no, weight in enumerate(weights)
        ]
        trees = boost(matrix.vectors, bins, matrix.n_rows, rounds)
        model = to_mllib_model(matrix.vectors.sparkSession, trees, weights, bins)
        return cls(folder, matrix.layout, model, settings, settings.n_rounds)

    def save(self, spark: SparkSession) -> None:
        self.layout.save(spark, self.folder)
        self.trees.save(f"{self.folder}/trees")
        metadata = {
            "settings": asdict(self.settings),
            "rounds_used": self.rounds_used,
            "n_holdout": self.n_holdout,
            "holdout_loss": self.holdout_loss,
        }
        files.write_record(spark, f"{self.folder}/member.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Member":
        metadata = files.read_json(spark, f"{folder}/member.json")
        model = GBTClassificationModel.load(f"{folder}/trees")
        settings = Boosting(**metadata.pop("settings"))
        return cls(folder, InputLayout.load(spark, folder), model, settings, **metadata)

    def with_leaves(self, rows: DataFrame) -> DataFrame:
        """Add ``inputs`` and ``leaves``, the leaf index in each tree, numbered left to right."""
        output_params = _build_output_params(self.trees, leafCol="_leaves")
        leaves_df = self.trees.transform(self.layout.with_vector(rows), output_params)
        leaves = vector_to_array(col("_leaves")).cast("array<long>")
        return leaves_df.withColumn("leaves", leaves).drop("features", "_leaves")

    def _leaf_log_odds(self) -> list[np.ndarray]:
        """Return each leaf's contribution to the log-odds (twice MLlib's margin), per tree."""
        tree_dumps = re.split(r"\n +Tree \d+ ", self.trees.toDebugString)[1:]
        return [
            2 * weight * np.array(re.findall(r"Predict: (\S+)", dump), float)
            for dump, weight in zip(tree_dumps, self.trees.treeWeights, strict=True)
        ]

    def measured_on(self, holdout: DataFrame, n_holdout: int) -> "Member":
        """Return the member with its holdout log loss per round. The model is unchanged."""
        if n_holdout == 0:
            return self
        leaf_log_odds = self._leaf_log_odds()

        @arrow_udf("array<double>")
        def log_odds_by_round(leaves: pa.Array) -> pa.Array:
            leaf_indices = leaves.flatten().to_numpy().reshape(-1, len(leaf_log_odds))
            contributions = np.column_stack(
                list(map(np.take, leaf_log_odds, leaf_indices.T))
            )
            return pa.array(list(contributions.cumsum(axis=1)), pa.list_(pa.float64()))

        leaves_df = self.with_leaves(holdout)
        rounds_df = leaves_df.select("label", posexplode(log_odds_by_round("leaves")))
        true_class_prob = 1 / (1 + exp((1 - 2 * col("label")) * col("col")))
        losses = sorted(
            rounds_df.groupBy("pos").agg(avg(log_loss(true_class_prob))).collect()
        )
        return replace(
            self, n_holdout=n_holdout, holdout_loss=[loss for _, loss in losses]
        )

    def up_to_best_round(self) -> "Member":
        """Return the member truncated to the earliest round with the lowest holdout loss."""
        if not self.holdout_loss:
            return self
        return replace(
            self, rounds_used=self.holdout_loss.index(min(self.holdout_loss)) + 1
        )

    def score(self, rows: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the fraud probability. Rows with nulls or unseen categories are also scored."""
        model = self.trees
        if self.rounds_used < self.settings.n_rounds:
            model = _truncate_model(model, self.rounds_used)
        output_params = _build_output_params(model, probabilityCol="_classes")
        scored_df = model.transform(self.layout.with_vector(rows), output_params)
        fraud_prob = vector_to_array(col("_classes"))[1]
        return scored_df.withColumn(output_col, fraud_prob).drop(
            "inputs", "features", "_classes"
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return each input's share of split gain in descending order, breaking ties by name."""
        input_indices = [slot.input_no for slot in self.layout.slots]
        shares = np.bincount(
            input_indices, self.trees.featureImportances.toArray()
        ).tolist()
        return sorted(
            zip(self.layout.names, shares, strict=True), key=lambda s: (-s[1], s[0])
        )
