"""Persistent tables that are updated incrementally, one batch at a time.

Writes are idempotent: each batch has an ID (``delivery``), and a store applies each ID once. An
interrupted update leaves the previous state readable, and replaying the batch completes it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from swipesift.features.catalogue import DEFAULT_FEATURE_SPEC
from swipesift.functions.clock import with_time
from swipesift.functions.numbers import null_to_zero
from swipesift.operators.group_stats import (
    GROUP,
    merge_stored_stats,
    compute_mergeable_stats,
    finalise_stats,
)
from swipesift.operators.reshape import union_all
from swipesift.operators.timeline import add_timeline_features
from swipesift.operators.verdicts import VERDICT_TYPE, unknown_releases, with_verdicts
from swipesift.schema import RAW_SCHEMA, ROW_ID
from swipesift.sources.scratch import materialize
from swipesift.sources.splits import normalize_split, spread
from swipesift.sources.versioned import VersionedTable


def _pending_batches(
    table: VersionedTable, batches: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    return {
        batch_id: df
        for batch_id, df in batches.items()
        if not table.has_applied(batch_id)
    }


def _change_status(table: VersionedTable, changed_status: str) -> Column:
    """Derive a row's status in the latest refresh from its ``added_in``/``changed_in`` versions."""
    return (
        when(col("added_in") == table.version, "inserted")
        .when(col("changed_in") == table.version, changed_status)
        .otherwise("untouched")
        .alias("status")
    )


class TransactionStore:
    """Stores the latest row per transaction key and the number of versions received."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionedTable(spark, root, ["txkey"])

    def merge(self, batch_df: DataFrame, split: str, delivery: str) -> None:
        """Upsert the latest row for each key. A null label never overwrites an existing label."""
        normalized_df = normalize_split(batch_df, split)
        if self._table.has_applied(delivery):
            return
        value_columns = [
            name for name in RAW_SCHEMA.names if name not in ("txkey", "label")
        ]
        latest_df = normalized_df.groupBy("txkey").agg(
            max_by(struct(*value_columns, *ROW_ID), "seq").alias("latest"),
            max_by("label", when(isnotnull("label"), col("seq"))).alias("label"),
            count("*").alias("n_versions"),
        )
        merged_df = self._table.with_stored(latest_df).select(
            "txkey",
            *(f"latest.{name}" for name in value_columns),
            coalesce("label", "stored.label").alias("label"),
            *(f"latest.{name}" for name in ROW_ID),
            (col("n_versions") + null_to_zero("stored.n_versions")).alias("n_versions"),
        )
        self._table.upsert(merged_df, delivery)

    def read(self) -> DataFrame:
        return self._table.read()


class LabelStore:
    """Stores a copy of the splits and updates it with late-arriving label releases."""

    def __init__(self, spark: SparkSession, root: str):
        self._rows = VersionedTable(spark, f"{root}/rows", ROW_ID, found_by=["txkey"])
        self._unknown = VersionedTable(
            spark, f"{root}/unknown_releases", ["release_id"]
        )

    def add_rows(self, df: DataFrame, delivery: str) -> None:
        tracking_columns = {
            "old_label": col("label"),
            "verdict": lit(None).cast(VERDICT_TYPE),
        }
        self._rows.upsert(df.withColumns(tracking_columns), f"rows {delivery}")

    def merge_releases(self, releases: DataFrame, delivery: str) -> None:
        """Apply only releases newer than a row's ``verdict``, so they can arrive out of order."""
        batch_id = f"releases {delivery}"
        if self._rows.has_applied(batch_id):
            return
        matched_df = materialize(
            self._rows.matching(materialize(releases.select("txkey").distinct()))
        )
        self._unknown.upsert(unknown_releases(matched_df, releases), batch_id)
        relabelled_df = (
            with_verdicts(matched_df, releases, "released")
            .filter("released IS NOT NULL AND (verdict IS NULL OR released > verdict)")
            .withColumns({"label": col("released.label"), "verdict": col("released")})
        )
        self._rows.upsert(relabelled_df.select(*matched_df.columns), batch_id)

    def read(self) -> DataFrame:
        """Return all rows with their original label (``old_label``) and label change ``status``."""
        status = (
            when(isnull("verdict"), "untouched")
            .when(isnull("old_label"), "added")
            .when(col("old_label") == col("label"), "confirmed")
            .otherwise("changed")
        )
        return self._rows.read().withColumn("status", status).drop("verdict")

    def read_unknown(self) -> DataFrame:
        """Return releases that were unmatched on arrival. Merge them again once their rows exist."""
        return self._unknown.read()


class GroupStatsStore:
    """Stores statistics per key value, updated incrementally from new rows only."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = DEFAULT_FEATURE_SPEC.keys,
    ):
        self._table = VersionedTable(spark, root, GROUP)
        self._keys = keys

    def refresh(self, batches: Mapping[str, DataFrame]) -> None:
        """Apply the batches in a single commit, skipping any that were already applied."""
        pending = _pending_batches(self._table, batches)
        if not pending:
            return
        version_columns = dict.fromkeys(
            ("added_in", "changed_in"), lit(self._table.version + 1)
        )
        new_stats = compute_mergeable_stats(
            spread(union_all(pending.values())), self._keys
        ).withColumns(version_columns)
        merged_stats = merge_stored_stats(
            self._table.with_stored(new_stats)
        ).withColumn("added_in", coalesce("stored.added_in", "added_in"))
        self._table.upsert(merged_stats.drop("stored"), *pending)

    def read(self) -> DataFrame:
        """Return all groups with their change ``status`` from the latest refresh."""
        return finalise_stats(
            self._table.read(), _change_status(self._table, "updated")
        )


class TimelineStore:
    """Stores per-row timeline features. A batch rewrites only the affected cardholders' rows."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionedTable(spark, root, ROW_ID, found_by=["chid"])

    def refresh(self, batches: Mapping[str, DataFrame]) -> None:
        """Apply the batches in a single commit, skipping any that were already applied."""
        pending = _pending_batches(self._table, batches)
        if not pending:
            return
        next_version = lit(self._table.version + 1)
        new_df = with_time(union_all(pending.values()))
        affected_df = new_df.select(
            *ROW_ID, "chid", "t", next_version.alias("added_in")
        )
        if self._table.exists:
            existing_df = self._table.matching(
                materialize(new_df.select("chid").distinct())
            )
            affected_df = materialize(
                affected_df.unionByName(existing_df.select(*affected_df.columns))
            )
        self._table.upsert(
            add_timeline_features(affected_df).withColumn("changed_in", next_version),
            *pending,
        )

    def read(self) -> DataFrame:
        """Return all rows with their change ``status`` from the latest refresh."""
        stored_df = self._table.read().select(
            "*", _change_status(self._table, "refreshed")
        )
        return stored_df.drop("added_in", "changed_in")
