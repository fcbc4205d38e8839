"""Jobs that score transactions with saved models and write the submission."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull

from swipesift.model.boosting import LIGHT_BOOSTING, DEFAULT_BOOSTING, Boosting, Member
from swipesift.model.ensemble import publish, predict_by_majority_vote
from swipesift.model.evaluation import tally_votes
from swipesift.operators.requests import coverage, key_semi_join, classify_keys
from swipesift.operators.verdicts import with_verdicts
from swipesift.plans.stages import run_stage
from swipesift.plans.training import load_or_train
from swipesift.schema import (
    IDS,
    LABEL_RELEASES_SCHEMA,
    ROW_ID,
    SCORING_SPLITS,
    has_label,
    require_columns,
)
from swipesift.sources.csv_files import read_requests, write_submission
from swipesift.sources.feature_tables import read_features
from swipesift.sources.files import fingerprint_files
from swipesift.sources.scratch import materialize, short_lived_scratch
from swipesift.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Submission:
    """The saved predictions, exported CSV path and row counts of a scoring job."""

    predictions: DataFrame
    csv_path: str
    counts: dict[str, int]


def count_rows_per_class(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("pred").agg(count("*").alias("n_rows"))


def submit(
    predictions: DataFrame, out_dir: str, single_file: bool = False, **counts: int
) -> Submission:
    """Write the ``predictions`` table and ``submission.csv``, and report row counts per class."""
    saved_df = write_table(predictions, out_dir, "predictions")
    class_counts = dict(count_rows_per_class(saved_df).collect())
    counts |= {f"predicted_{pred}": class_counts.get(pred, 0) for pred in (0, 1)}
    csv_path = write_submission(saved_df, out_dir, single_file)
    log.info("wrote %s: %s", csv_path, counts)
    return Submission(saved_df, csv_path, counts)


def select_scorable_rows(df: DataFrame) -> DataFrame:
    """Return the valid and test splits without the label column."""
    return df.filter(col("split").isin(*SCORING_SPLITS)).drop("label")


def select_requested_rows(df: DataFrame, requests: DataFrame) -> DataFrame:
    return key_semi_join(select_scorable_rows(df), requests)


def check_requests(df: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Count keys by match status and write missing and duplicate keys to ``problem_keys``."""
    statuses = materialize(classify_keys(df, requests))
    write_table(
        statuses.filter("status IN ('missing', 'repeated')"), out_dir, "problem_keys"
    )
    return coverage(statuses)


def score_requests(
    spark: SparkSession,
    table_path: str,
    requests_path: str,
    model_dir: str,
    out_dir: str,
    settings: Boosting = DEFAULT_BOOSTING,
    single_file: bool = False,
) -> Submission:
    """Score the requested rows of the valid and test splits with the latest ensemble.

    ``settings`` is used only to train a model when none has been saved yet.
    """
    requests = read_requests(spark, requests_path)
    members = load_or_train(spark, table_path, model_dir, settings)
    features = read_features(spark, table_path, SCORING_SPLITS)
    requested_df = select_requested_rows(features, requests)
    return submit(
        predict_by_majority_vote(members, requested_df, [*ROW_ID, "txkey"]),
        out_dir,
        single_file,
        requests=requests.count(),
        available=select_scorable_rows(features).count(),
        requested=requested_df.count(),
    )


def submit_logged_votes(member_log: DataFrame, out_dir: str) -> Submission:
    """Write a submission from logged ensemble member scores, for keys with at least one vote."""
    return submit(tally_votes(member_log), out_dir)


def retrain_and_score(
    spark: SparkSession,
    table_path: str,
    releases_path: str,
    model_dir: str,
    out_dir: str,
    settings: Boosting = LIGHT_BOOSTING,
) -> Submission:
    """Apply released labels, retrain on all labelled rows and score the unlabelled test rows.

    The model is published as a new version. The counts include the number of training rows
    (``fitted``) and how many of them are fraudulent (``frauds``).
    """
    releases = read_table(spark, releases_path)
    require_columns(releases, LABEL_RELEASES_SCHEMA.names, "the table of releases")
    df = with_verdicts(read_features(spark, table_path), releases)
    df = df.withColumn("label", coalesce("verdict.label", "label")).drop("verdict")

    def build(stage_dir: str) -> dict[str, int]:
        with short_lived_scratch(spark):
            # Training scans its input several times; materialize to avoid repeating the label join.
            labelled_df = materialize(df.filter(has_label()).drop("txkey", *IDS))
            Member.fit(labelled_df, stage_dir, settings).save(spark)
            counts = labelled_df.selectExpr(
                "count(*) AS fitted", "sum(label) AS frauds"
            )
            return counts.first().asDict()

    dependencies = {
        "data": fingerprint_files(spark, [table_path, releases_path]),
        "settings": settings,
    }
    stage = run_stage(spark, model_dir, "members", dependencies, build)
    members = [Member.load(spark, stage.folder)]
    publish(spark, model_dir, members)
    unlabelled_df = df.filter((col("split") == "test") & isnull("label"))
    return submit(
        predict_by_majority_vote(members, unlabelled_df, [*ROW_ID, "txkey"]),
        out_dir,
        **stage.counts,
    )
