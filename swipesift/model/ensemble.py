"""Majority-vote prediction and versioned publishing of ensembles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipesift.functions.metrics import is_flagged, majority_vote
from swipesift.model.boosting import Member
from swipesift.sources import files


def predict_by_majority_vote(
    members: Sequence[Member], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, each ``vote_<k>``, the mean ``probability`` and the majority ``pred``.

    Uses hard voting, so one highly confident member cannot outvote two others.
    """
    probability_cols = [f"_probability_{k}" for k in range(len(members))]
    for member, output_col in zip(members, probability_cols, strict=True):
        df = member.score(df, output_col)
    votes = [is_flagged(col(name)).cast("long") for name in probability_cols]
    return df.select(
        *keep_cols,
        *(vote.alias(f"vote_{k}") for k, vote in enumerate(votes)),
        (sum(map(col, probability_cols)) / len(members)).alias("probability"),
        majority_vote(sum(votes), lit(len(members))).alias("pred"),
    )


def list_versions(spark: SparkSession, model_dir: str) -> list[int]:
    names = files.list_names(spark, f"{model_dir}/versions", "[0-9]*.json")
    return [int(name.removesuffix(".json")) for name in names]


def _version_path(model_dir: str, version: int) -> str:
    return f"{model_dir}/versions/{version:06d}.json"


def publish(spark: SparkSession, model_dir: str, members: Sequence[Member]) -> int:
    """Publish members saved under ``model_dir`` as the latest version, retaining earlier ones."""
    folders = [member.folder.removeprefix(f"{model_dir}/") for member in members]
    latest = max(list_versions(spark, model_dir), default=0)
    if latest and files.read_json(spark, _version_path(model_dir, latest)) == folders:
        return latest
    files.write_record(spark, _version_path(model_dir, latest + 1), folders)
    return latest + 1


def load_ensemble(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> list[Member]:
    """Load every member of a published version, by default the latest."""
    version = version or max(list_versions(spark, model_dir), default=None)
    if version is None:
        raise FileNotFoundError(f"no model has been published in {model_dir}")
    folders = files.read_json(spark, _version_path(model_dir, version))
    return [Member.load(spark, f"{model_dir}/{folder}") for folder in folders]
