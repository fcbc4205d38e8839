"""Tests for persisted state: replays are idempotent and crashes keep the last committed state."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from swipesift.plans.stages import run_stage
from swipesift.plans.stores import (
    GroupStatsStore,
    LabelStore,
    TimelineStore,
    TransactionStore,
)
from swipesift.schema import SchemaError
from swipesift.session import BROADCAST_SETTING, session_settings
from swipesift.sources import files, versioned
from swipesift.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    resolve_checkpoint_dir,
    short_lived_scratch,
)
from swipesift.sources.tables import read_table, create_local_df, write_table
from swipesift.sources.versioned import VersionedTable
from tests.made_up import create_raw_df, create_transactions_df
from tests.support import SimulatedCrash, stopping_at_record

RELEASES_SCHEMA = "release_id long, txkey string, label long, release_day long"


def test_upserts_replace_by_key_across_compactions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], max_parts=3)
    expected = {}
    for step in range(6):
        initial_load = {f"first{i}": 0 for i in range(3000)} if step == 0 else {}
        changes = {None: step, f"k{step % 4}": step, **initial_load}
        table.upsert(
            create_local_df(spark, changes.items(), "key string, value long"),
            f"step/{step}",
        )
        expected |= changes
    reopened = VersionedTable(spark, str(tmp_path), ["key"])
    rows = reopened.read().collect()
    assert (len(rows), dict(rows)) == (len(expected), expected)
    assert len({Path(uri).parents[1] for uri in reopened.read().inputFiles()}) <= 3
    assert reopened.has_applied("step/0") and not reopened.has_applied("step/6")
    with pytest.raises(SchemaError):
        reopened.upsert(
            create_local_df(spark, [("k", "v")], "key string, value string"), "retyped"
        )


def test_lookup_reads_only_buckets_of_requested_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(500).withColumn("value", lit("old")), "first")
    table.upsert(spark.range(0, 500, 2).withColumn("value", lit("new")), "second")
    data_files = [Path(urlparse(uri).path) for uri in table.read().inputFiles()]
    (target_bucket,) = {
        path.parent.name
        for path in data_files
        if 42 in pq.read_table(path)["id"].to_pylist()
    }
    other_files = [path for path in data_files if path.parent.name != target_bucket]
    for path in other_files:
        path.write_text("damaged on purpose")
    assert len(other_files) == 14
    assert table.with_stored(spark.range(42, 43)).collect() == [(42, ("new",))]


def test_multiple_deliveries_are_committed_as_one_version(spark, tmp_path):
    daily_df = create_transactions_df(spark, [{"conam": 1.0}])
    march_deliveries = {
        f"deliveries/2024/03/{day:02d}/all-card-transactions": daily_df
        for day in range(1, 31)
    }
    for deliveries in (march_deliveries, {"april": daily_df}, march_deliveries):
        GroupStatsStore(spark, str(tmp_path), ["chid"]).refresh(deliveries)
    assert VersionedTable(spark, str(tmp_path), ["key_name"]).version == 2
    assert GroupStatsStore(spark, str(tmp_path)).read().first().n_rows == 31


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    record_versions = [
        {"txkey": "a", "conam": 1.0, "label": 1},
        {"txkey": "a", "conam": 2.0},
    ]
    first_df = create_raw_df(spark, record_versions)
    second_df = create_raw_df(
        spark, [{"txkey": "a"}, {"txkey": "b", "conam": 5.0}]
    ).drop("label")

    def open_store() -> TransactionStore:
        return TransactionStore(spark, str(tmp_path))

    def read_state() -> list:
        return sorted(
            open_store()
            .read()
            .select("txkey", "conam", "label", "n_versions")
            .collect()
        )

    open_store().merge(first_df, "train", "monday")
    with stopping_at_record("_log/0000000002"):
        open_store().merge(second_df, "test", "tuesday")
    assert read_state() == [("a", 2.0, 1, 2)]

    open_store().merge(second_df, "test", "tuesday")
    open_store().merge(first_df, "train", "monday")
    assert read_state() == [("a", None, 1, 3), ("b", 5.0, None, 1)]
    with pytest.raises(SchemaError):
        open_store().merge(second_df.drop("cano"), "test", "wednesday")


@pytest.mark.parametrize("kind", [GroupStatsStore, TimelineStore])
def test_refresh_is_atomic_and_idempotent(spark, tmp_path, kind):
    train_df = create_transactions_df(spark, [{"locdt": 3, "loctm": 0, "conam": 1.0}])
    valid_df = create_transactions_df(spark, [{"chid": "quiet"}], "valid")
    test_df = create_transactions_df(
        spark, [{"locdt": 1, "loctm": 0, "conam": 3.0}], "test"
    )

    def refresh(**deliveries) -> Counter:
        kind(spark, str(tmp_path)).refresh(deliveries)
        return Counter(kind(spark, str(tmp_path)).read().collect())

    before = refresh(train=train_df, valid=valid_df)
    with stopping_at_record("_log/0000000002"):
        refresh(test=test_df)
    assert refresh(valid=valid_df) == before

    after = refresh(train=train_df, test=test_df)
    assert {row.status for row in after} > {"untouched"}
    assert refresh(test=test_df) == refresh(train=train_df) == after != before


def test_late_arriving_older_release_does_not_overwrite_label(spark, tmp_path):
    store = LabelStore(spark, str(tmp_path))
    store.add_rows(
        create_transactions_df(spark, [{"txkey": "a", "label": 0}, {"txkey": "b"}]),
        "splits",
    )
    newer_releases_df = create_local_df(
        spark, [(1, "a", 1, 20), (2, "ghost", 1, 20)], RELEASES_SCHEMA
    )
    store.merge_releases(newer_releases_df, "first")
    store.merge_releases(
        create_local_df(spark, [(3, "a", 0, 10), (4, "b", 0, None)], RELEASES_SCHEMA),
        "late",
    )
    store.merge_releases(newer_releases_df, "first, sent again")
    labels = store.read().select("txkey", "old_label", "label", "status").collect()
    assert sorted(labels) == [("a", 0, 1, "changed"), ("b", None, 0, "added")]
    assert store.read_unknown().collect() == [(2, "ghost", 1, 20)]


def test_stage_reruns_only_if_incomplete_or_config_changed(spark, tmp_path):
    def write_then_crash(output_dir: str) -> dict:
        files.write_record(spark, f"{output_dir}/half", "written")
        raise SimulatedCrash

    def run(setting: int, build=lambda output_dir: {"rows": 1}):
        return run_stage(spark, str(tmp_path), "stage", {"setting": setting}, build)

    with pytest.raises(SimulatedCrash):
        run(1, write_then_crash)
    completed_run = run(1)
    assert not completed_run.reused and not files.exists(
        spark, f"{completed_run.folder}/half"
    )
    rerun = run(1, write_then_crash)
    assert (rerun.reused, rerun.folder, rerun.counts) == (
        True,
        completed_run.folder,
        {"rows": 1},
    )
    assert not run(2).reused


def test_table_preserves_schema_when_partitioned_or_empty(spark, tmp_path):
    df = create_local_df(spark, [("007", 1)], "code string, n long")
    for name, input_df in (("filled", df), ("empty", df.filter(lit(False)))):
        write_table(input_df, str(tmp_path), name, ["code"])
        reloaded_df = read_table(spark, f"{tmp_path}/{name}")
        assert (reloaded_df.dtypes, reloaded_df.collect()) == (
            df.dtypes,
            input_df.collect(),
        )


def test_overwrite_replaces_table_only_after_write_completes(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path), "ids")
    with stopping_at_record("_schema.json"):
        write_table(spark.range(2), str(tmp_path), "ids")
    assert read_table(spark, f"{tmp_path}/ids").count() == 1
    write_table(spark.range(3), str(tmp_path), "ids")
    assert read_table(spark, f"{tmp_path}/ids").count() == 3


def test_scratch_context_removes_only_files_created_inside_it(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with short_lived_scratch(spark):
        scoped_file = write_scratch_file()
        assert scoped_file.exists()
    assert (
        existing_file.exists()
        and write_scratch_file().exists()
        and not scoped_file.exists()
    )


def mock_cluster_session(settings: dict[str, str]) -> Mock:
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, conf=settings)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert (
        resolve_checkpoint_dir(
            mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    file_uris = materialize(spark.range(3)).inputFiles()
    assert file_uris and all(
        resolve_checkpoint_dir(spark).removeprefix("file:") in uri for uri in file_uris
    )


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        resolve_checkpoint_dir(mock_cluster_session({}))


def test_large_delivery_shuffles_only_matching_stored_rows(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    key_expr = "md5(string(nullif(id, 995))) key"
    table.upsert(spark.range(1000).selectExpr(key_expr, "id"), "first")
    monkeypatch.setattr(versioned, "attach", Mock(wraps=versioned.attach))
    with session_settings(spark, {BROADCAST_SETTING: 1000}):
        matched_df = table.matching(
            materialize(spark.range(990, 2000).selectExpr(key_expr))
        )
    assert sorted(row.id for row in matched_df.collect()) == list(range(990, 1000))
    assert versioned.attach.call_args.args[0].count() == 10
