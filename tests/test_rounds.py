"""Tests comparing trees trained on blocks of binned rows with MLlib's and with each other."""

from dataclasses import replace

import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import spark_partition_id

from swipesift.model import boosting, rounds
from swipesift.model.boosting import Boosting, Member, TrainingMatrix
from swipesift.sources import files
from tests.support import counting_work

BOOSTING_PARAMS = Boosting(n_rounds=3, max_depth=3, max_bins=16, min_leaf_rows=50)


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(0, 3000, 1, 2).selectExpr(
        "'train' AS split",
        "id AS seq",
        "string(pmod(hash(id, 1), 7)) AS stscd",
        "IF(id % 11 > 0, hash(id, 2) / 2e9, NULL) AS amount",
        "hash(id, 3) / 2e9 AS pace",
    )
    risk_expr = (
        "coalesce(amount, 0.5) * pace + INT(stscd IN ('2', '5')) + hash(seq, 4) / 2e9"
    )
    return features_df.selectExpr("*", f"BIGINT({risk_expr} > 0.6) AS label")


@pytest.fixture(scope="module")
def matrix(rows) -> TrainingMatrix:
    return TrainingMatrix.prepare(rows, BOOSTING_PARAMS)


@pytest.fixture(scope="module")
def member(matrix) -> Member:
    return Member.fit_matrix(matrix, "unsaved", BOOSTING_PARAMS)


def probabilities(member: Member, rows) -> dict[int, float]:
    return dict(member.score(rows).select("seq", "probability").collect())


def test_predictions_and_importances_match_mllib(rows, member):
    estimator = GBTClassifier(
        maxIter=3, stepSize=0.3, maxDepth=3, maxBins=16, minInstancesPerNode=50
    )
    mllib_member = replace(member, trees=estimator.fit(member.layout.with_vector(rows)))
    assert probabilities(member, rows) == pytest.approx(
        probabilities(mllib_member, rows), abs=1e-9
    )
    assert dict(member.importances()) == pytest.approx(dict(mllib_member.importances()))


def test_distributed_node_aggregation_produces_same_trees(
    spark, rows, matrix, member, monkeypatch
):
    monkeypatch.setattr(rounds, "_LEAST_SMALL_ROWS", 700)
    monkeypatch.setattr(rounds, "_BLOCK_ROWS", 400)
    monkeypatch.setattr(rounds, "_COLLECTED_HISTOGRAMS", 1)
    monkeypatch.setattr(rounds, "_ROUNDS_PER_CHECKPOINT", 1)
    checkpoints = files.list_names(
        spark, spark.sparkContext.getCheckpointDir(), "rdd-*"
    )
    distributed_member = Member.fit_matrix(matrix, "unsaved", BOOSTING_PARAMS)
    assert probabilities(distributed_member, rows) == probabilities(member, rows)
    assert (
        files.list_names(spark, spark.sparkContext.getCheckpointDir(), "rdd-*")
        == checkpoints
    )


def test_job_count_is_independent_of_depth_for_small_nodes(spark, matrix):
    def count_jobs(max_depth: int) -> int:
        with counting_work(spark) as metrics:
            Member.fit_matrix(
                matrix, "unsaved", replace(BOOSTING_PARAMS, max_depth=max_depth)
            )
        return metrics["jobs"]

    assert count_jobs(12) == count_jobs(2)


def test_stats_of_low_cardinality_key_are_encoded_as_one_code(spark):
    stat_exprs = (f"hash(pmod(hash(id), 40), {i}) AS stat_{i}" for i in range(40))
    noise_exprs = (f"hash(id, {i}) AS noise_{i}" for i in range(4))
    feature_exprs = sorted([*stat_exprs, *noise_exprs], key=lambda expr: expr[-1])
    train_df = spark.range(0, 5000, 1, 2).selectExpr(
        "'train' AS split", "id AS seq", *feature_exprs, "BIGINT(id % 7 = 0) AS label"
    )
    matrix = TrainingMatrix.prepare(train_df, BOOSTING_PARAMS)
    block_bytes = []
    original_grow = rounds._grow

    def spy_grow(blocks, *args):
        block_bytes.append(blocks.map(lambda block: block[0].nbytes).sum())
        return original_grow(blocks, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rounds, "_grow", spy_grow)
        Member.fit_matrix(matrix, "unsaved", replace(BOOSTING_PARAMS, n_rounds=1))
    assert 0 < block_bytes[0] <= 5000 * len(feature_exprs) / 4


def test_fit_cleans_up_shuffles_without_garbage_collection(spark, matrix, monkeypatch):
    tracker = spark._jsc.sc().env().mapOutputTracker()
    partition_by = RDD.partitionBy
    shuffled_rdds = []

    def spy_partition_by(*args, **kwargs) -> RDD:
        shuffled_rdds.append(partition_by(*args, **kwargs))
        return shuffled_rdds[-1]

    monkeypatch.setattr(RDD, "partitionBy", spy_partition_by)
    monkeypatch.setattr(rounds, "_LEAST_SMALL_ROWS", 700)
    monkeypatch.setattr(rounds, "_COLLECTED_HISTOGRAMS", 1)
    baseline_id = spark._jsc.sc().newShuffleId()
    Member.fit_matrix(matrix, "unsaved", replace(BOOSTING_PARAMS, n_rounds=1))
    shuffle_ids = range(baseline_id + 1, baseline_id + 1 + len(shuffled_rdds))
    assert shuffle_ids and not any(map(tracker.containsShuffle, shuffle_ids))


def test_partition_size_is_capped_and_count_is_multiple_of_parallelism(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(boosting, "_MOST_ROWS_PER_TASK", 310)
    vectors_df = TrainingMatrix.prepare(rows, BOOSTING_PARAMS).vectors
    partition_sizes = [
        size for _, size in vectors_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 310
    assert len(partition_sizes) % spark.sparkContext.defaultParallelism == 0
